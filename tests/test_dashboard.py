"""The dashboard's stored totals and views, by hand-worked figures and by recomputation."""

from __future__ import annotations

import pytest
from builders import frame, match
from pyspark.sql import functions as F

from touchline import queries as jobs
from touchline.functions.text import name_key
from touchline.operators.cube import ALL, dashboard_cube
from touchline.plans.dashboard import dashboard_totals, refresh
from touchline.plans.star import Star
from touchline.sources.readers import Sources


@pytest.fixture(scope="module")
def small_cup(spark) -> Star:
    """A made-up cup of two teams; Élan is also spelled Elan, and Ana plays in two positions by her namesake."""
    def side(name, team, match_no, **stats):
        return dict(player_name=name, team_name=team, match_no=match_no, **stats)

    tables = {
        "teams": [dict(team_id=1, team_name="Élan"), dict(team_id=2, team_name="Boro")], "venues": [],
        "edition_history": [dict(year=1990, champion="Old Town", teams=32, matches=10, goals=35, goals_per_match=3.5, draw_pct=0.1),
                            dict(year=1994, champion="Old Town", teams=32, matches=10, goals=20, goals_per_match=2.0, draw_pct=0.1)],
        "fixtures": [match(1, "Elan", "Boro", 2, 1), match(2, "Boro", "Élan", 0, 0), match(3, "Élan", "Boro", 3, 1, group="Final")],
        "match_stats": [dict(match_no=1, team="Élan", possession=61, shots=4, fouls=3, xg=1.5), dict(match_no=1, team="Boro", possession=39, shots=2, fouls=1, xg=0.5),
                        dict(match_no=3, team="Élan", possession=61, shots=6, fouls=0, xg=1)],
        "goals": [dict(goal_no=1, match_no=1, scored_for="Elan", scored_ag="Boro", scored_by="Ana", minute=10, half="1", goal_type="Header"),
                  dict(goal_no=2, match_no=3, scored_for="Élan", scored_ag="Boro", scored_by="Ana", minute=12, half="1", goal_type="Header")],
        "players": [dict(player_id=1, player_name="Ana", playing_role="Forward", team_name="Élan", edition_id=1),
                    dict(player_id=2, player_name="Ána", playing_role="Goalkeeper", team_name="Boro", edition_id=1),
                    dict(player_id=3, player_name="Bo", playing_role="Forward", team_name="Boro", edition_id=1), dict(player_id=4, player_name="Cy", team_name="Boro", edition_id=1)],
        "attack_stats": [side("Ana", "Elan", 1, goals=2, assists=0, xg=1), side("ana", "Élan", 3, goals=1, assists=1, xg=0.5), side("Bo", "Boro", 1, goals=1, assists=3, xg=0.2),
                         side("Cy", "Boro", 3, goals=1, assists=0, xg=0.1)],
        "defencestats": [side("Ana", "Élan", 3, gk_saves=4, tackles=0, recoveries=0)],
    }
    sources = Sources(spark, "unused")
    for name, rows in tables.items():
        sources.override(name, frame(spark, name, rows))
    return Star(sources)


def test_cube_of_a_small_cup(small_cup):
    cube = {(r.team, r.position, r.stage): tuple(r)[4:] for r in dashboard_cube(small_cup.player_views).collect()}
    number = {k: (n, p, g, a, float(x), s, who, c) for k, (n, p, g, a, x, s, who, c) in cube.items()}
    assert number[ALL, ALL, ALL] == (4, 3, 5, 4, 1.8, 4, "ANA", 4)  # Ana and Bo have four contributions each, Ana more goals
    assert number[ALL, "Forward", "Group Stage"] == (2, 2, 3, 3, 1.2, 0, "BO", 4)
    assert number["Élan", "Goalkeeper", "Knockouts"] == (1, 1, 1, 1, 0.5, 4, "ANA", 2)
    assert number["Boro", ALL, ALL] == (2, 2, 2, 3, 0.3, 0, "BO", 4)
    assert ("Boro", "Goalkeeper", ALL) not in number and len(number) == 9 + 9 + 5


def view(df, page_measure, **choice):
    """{(item, metric): value} of one measure under one choice."""
    choice = {"stage": ALL, "position": ALL, **choice}
    rows = df.where(F.col("measure") == page_measure).where(" AND ".join(f"{k} = '{v}'" for k, v in choice.items()))
    return {(r.item, r.metric): r.value for r in rows.collect()}


def test_a_team_in_any_spelling(small_cup):
    out = refresh(dashboard_totals(small_cup), team="ELAN").cache()
    assert view(out, "goals_above_expected") == {("ANA", "goals"): 3, ("ANA", "xg"): 1.5, ("ANA", "delta"): 1.5}
    assert view(out, "headline_kpis")[None, "matches"] == 3 and view(out, "final_standings") == {("Élan", "pos_order"): 1}
    quadrant = out.where("measure = 'attack_defence_quadrants' AND stage = 'All'").select("item", "text").distinct().collect()
    assert [tuple(r) for r in quadrant] == [("Élan", "high/low")]
    out.unpersist()


def test_views_equal_the_measures_over_filtered_facts(spark, small):
    out = refresh(dashboard_totals(Star(Sources(spark, small)))).cache()
    pages = out.select("page", "measure").distinct()
    assert pages.count() == 18
    for name, item, metric in (("shot_conversion", "team", "conversion"), ("goals_above_expected", "player_key", "delta"), ("goalkeeper_saves", "player_key", "saves"),
                               ("goal_timing", "minute_bucket", "vs_average"), ("group_vs_knockout", "player_key", "knockouts")):
        expected = getattr(jobs, name)(spark, small).select("edition_id", F.col(item).alias("item"), F.col(metric).cast("double").alias("value"))
        got = out.where((F.col("measure") == name) & (F.col("metric") == metric) & (F.col("stage") == ALL) & (F.col("position") == ALL))
        assert sorted(map(str, got.select("edition_id", "item", "value").collect())) == sorted(map(str, expected.collect())), name
    forwards = jobs.slice_star(spark, small).groupBy("edition_id", "player_key").agg(F.sum("goals").cast("double").alias("value"))
    got = out.where("measure = 'goals_above_expected' AND metric = 'goals' AND stage = 'Knockouts' AND position = 'Forward'").select("edition_id", "item", "value")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, forwards.collect()))
    out.unpersist()


def test_cube_rows_equal_recomputing_them(spark, small):
    star = Star(Sources(spark, small))
    cube = dashboard_cube(star.player_views).where("edition_id = 1")
    team = cube.where(F.col("team").rlike("[^\\x00-\\x7F]")).first()["team"]
    rows = star.player_match_by_edition.where((name_key("team_name") == name_key(F.lit(team))) & (F.col("edition_id") == 1) & (F.col("match_type") == "Group Stage"))
    n, players, goals = rows.agg(F.count("*"), F.count_distinct("player_key"), F.sum("goals")).first()
    got = cube.where((F.col("team") == team) & (F.col("position") == ALL) & (F.col("stage") == "Group Stage")).first()
    assert (got.appearances, got.players, got.goals) == (n, players, goals)
