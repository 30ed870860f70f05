"""Whole, unchanged results when one key or group of copies holds a large share of rows."""

from __future__ import annotations

from builders import frame, match
from pyspark.sql import functions as F

from touchline.operators import clean, measures, model, quality
from touchline.plans.publish import edition_batch
from touchline.plans.star import Star
from touchline.sources.readers import Sources


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_hot_group_of_copies_collapses(spark):
    # made-up appearances: one row sent 3,000 times, a third of the input
    base = [dict(player_name=f"P{i}", team_name="T", match_no=i % 40, goals=i % 2, assists=1, xg=0.1,
                 dribbles=0, chances_created=0, bcm=0) for i in range(6000)]
    hot = [dict(player_name="Zévaro", team_name="T", match_no=7, goals=1, assists=0, xg=0.5,
                dribbles=2, chances_created=1, bcm=0)] * 3000
    attack = frame(spark, "attack_stats", base + hot)
    clean_attack = frame(spark, "attack_stats", base + hot[:1])
    defence = frame(spark, "defencestats", [dict(player_name="ZEVARO", team_name="T", match_no=7, tackles=3,
                                                 recoveries=1, gk_saves=0)] * 2000)
    got = model.fact_player_match(attack, defence)
    want = model.fact_player_match(clean_attack, defence.limit(1))
    assert _rows(got) == _rows(want)
    assert got.count() == 6001


def test_copies_in_a_crowded_match_collapse_first(spark, monkeypatch):
    # made-up appearances: one row sent 500 times; other matches, and rows without a match, stay as they are
    monkeypatch.setattr(clean, "CROWDED_MATCH", 100)
    rows = [("ANA", 1, 5)] * 500 + [("ANA", 1, 6), ("ANA", 2, 5), ("ANA", 2, 5), ("BEA", None, 1), ("BEA", None, 1)]
    got = clean.distinct_by_player(spark.createDataFrame(rows, "k string, m long, goals int"), "k", "m")
    assert _rows(got) == sorted(set(rows), key=repr)


def test_more_player_rows_make_more_parts_not_larger_ones(spark, small, monkeypatch):
    sources = Sources(spark, small)
    few = Star(sources).fact_player_match
    rows = sources.raw("attack_stats").count() + sources.raw("defencestats").count()
    assert edition_batch(sources, F.col("edition_id") < 0).rows("attack_stats") == sources.raw("attack_stats").count()
    assert clean.player_parts(spark, rows) is None
    monkeypatch.setattr(clean, "ROWS_PER_TASK", rows // (2 * spark.sparkContext.defaultParallelism))
    many = Star(sources).fact_player_match
    assert many.rdd.getNumPartitions() == clean.player_parts(spark, rows) >= 2 * spark.sparkContext.defaultParallelism
    assert _rows(many) == _rows(few)


def test_common_name_across_many_matches(spark):
    # made-up squad lists: one mononym appears in every match, several times per side
    attack = frame(spark, "attack_stats", [dict(player_name=n, team_name="T", match_no=m, goals=1, assists=0, xg=0)
                                           for m in range(200) for n in ("Zevaro", "Zévaro ", "Ana")])
    defence = frame(spark, "defencestats", [dict(player_name="ZEVARO", team_name="T", match_no=m, tackles=1)
                                            for m in range(200)])
    fpm = model.fact_player_match(attack, defence)
    # two attack spellings share the key, so each pairs with the one defence row
    assert fpm.where(F.col("player_key") == "ZEVARO").count() == 400
    assert fpm.agg(F.sum("tackles")).first()[0] == 400


def test_hot_match_in_goal_patch_and_counts(spark):
    fx = frame(spark, "fixtures", [match(1, "A", "B", 2, 0), match(2, "C", "D", 0, 1)])
    # made-up feed: a third of all goals filed under match 1 belong to match 2
    goals = frame(spark, "goals", [dict(goal_no=i, scored_for="A", scored_ag="B", match_no=1, half="1", goal_type="x")
                                   for i in range(2000)] +
                  [dict(goal_no=10_000 + i, scored_for="D", scored_ag="C", match_no=1, half="1", goal_type="x")
                   for i in range(1000)])
    patched = clean.patch_misfiled_goals(goals, fx)
    moved = patched.where("patched").groupBy("match_no").count().collect()
    assert [(r.match_no, r["count"]) for r in moved] == [(2, 1000)]
    assert patched.count() == 3000
    per_match = quality.reconcile_event_counts(fx, patched.drop("match_no_before", "patched"))
    assert sorted(tuple(r) for r in per_match.collect()) == [(1, 2000, 2), (2, 1000, 1)]


def test_top_k_keeps_whole_ranking_inputs(spark):
    from decimal import Decimal

    rows = [dict(edition_id=1, player_key="HOT", goals=1, assists=0, gk_saves=0, tackles=0, recoveries=0,
                 xg=Decimal("0.00"), match_type="Group Stage")] * 5000
    rows += [dict(edition_id=1, player_key=f"P{i}", goals=0, assists=1, gk_saves=0, tackles=0, recoveries=0,
                  xg=Decimal("0.00"), match_type="Group Stage") for i in range(20)]
    top = measures.goal_contributions(spark.createDataFrame(rows)).collect()
    assert top[0].player_key == "HOT" and top[0].goals == 5000 and len(top) == 10
