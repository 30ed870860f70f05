"""Laws of the operators on generated small tables, including odd rows."""

from __future__ import annotations

from collections import Counter

from builders import frame, match
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.operators import clean, model
from touchline.sources.readers import load_csv_typed, read_source
from touchline.sources.schemas import SOURCES

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

names = st.sampled_from(["Zévaro", "ZEVARO", " zevaro ", "Ana", "Aña", None, "Bo", "Ødal", "odal"])
scores = st.one_of(st.none(), st.integers(0, 5))


@SETTINGS
@given(st.lists(st.tuples(scores, scores), min_size=1, max_size=12))
def test_sides_double_rows_and_goal_diff_sums_to_zero(spark, games):
    fx = frame(spark, "fixtures", [match(i, f"H{i}", f"A{i}", h, a) for i, (h, a) in enumerate(games)])
    sides = model.score_results(model.unpivot_sides(fx, ["match_no", "winner"]))
    rows = sides.collect()
    assert len(rows) == 2 * len(games)
    per_match = Counter()
    for r in rows:
        if r.goal_diff is not None:
            per_match[r.match_no] += r.goal_diff
    assert all(v == 0 for v in per_match.values())
    assert all(r.points == {"Win": 3, "Draw": 1, "Loss": 0}[r.outcome] for r in rows)


@SETTINGS
@given(st.lists(st.tuples(names, st.integers(1, 3), st.integers(0, 3)), min_size=1, max_size=10),
       st.lists(st.tuples(names, st.integers(1, 3), st.integers(0, 3)), min_size=1, max_size=10))
def test_player_merge_keeps_metric_totals_when_keys_are_unique(spark, att, dfc):
    from touchline.functions.text import name_key

    attack = frame(spark, "attack_stats", [dict(player_name=n, team_name="T", match_no=m, goals=g) for n, m, g in att])
    defence = frame(spark, "defencestats", [dict(player_name=n, team_name="T", match_no=m, tackles=t) for n, m, t in dfc])
    fpm = model.fact_player_match(attack, defence)
    a_keys = attack.distinct().select(name_key("player_name").alias("k"), "match_no")
    d_keys = defence.distinct().select(name_key("player_name").alias("k"), "match_no")
    unique = a_keys.count() == a_keys.distinct().count() and d_keys.count() == d_keys.distinct().count()
    if unique:
        assert fpm.agg(F.sum("goals")).first()[0] == attack.distinct().agg(F.sum("goals")).first()[0]
        assert fpm.agg(F.sum("tackles")).first()[0] == defence.distinct().agg(F.sum("tackles")).first()[0]
    assert fpm.where(F.col("player_key") == "").count() == 0


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(1, 125)), min_size=1, max_size=30))
def test_every_minute_gets_one_band(spark, minutes):
    df = spark.createDataFrame([(m,) for m in minutes], "minute int")
    out = model.bucketize(df).groupBy("minute_bucket").count().collect()
    assert sum(r["count"] for r in out) == len(minutes)


def test_patch_and_remap_are_idempotent_on_odd_rows(spark, data_dir):
    import os

    import pytest

    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    fx = read_source(spark, odd, "fixtures").dropDuplicates(["match_no"])
    goals = read_source(spark, odd, "goals").dropDuplicates(["goal_no"])
    once = clean.patch_misfiled_goals(goals, fx).drop("match_no_before", "patched")
    twice = clean.patch_misfiled_goals(once, fx)
    assert twice.where("patched").count() == 0
    teams, venues = read_source(spark, odd, "teams"), read_source(spark, odd, "venues")
    r1 = clean.remap_values(fx, teams, venues)
    r2 = clean.remap_values(r1, teams, venues, with_changes=True)
    assert r2.where("changed <> 0").count() == 0


def test_csv_round_trip_is_exact(spark, small, scratch):
    fixtures = read_source(spark, small, "fixtures")
    fixtures.write.option("header", True).csv(f"{scratch}/fixtures")
    back = load_csv_typed(spark, f"{scratch}/fixtures", SOURCES["fixtures"].schema)
    a = sorted((tuple(r) for r in fixtures.collect()), key=repr)
    b = sorted((tuple(r) for r in back.collect()), key=repr)
    assert a == b
