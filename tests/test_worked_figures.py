"""Measures, history and checks against figures worked out by hand on made-up rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from builders import frame, match

from touchline import queries as jobs
from touchline.operators import measures, quality


def rows(df, *key):
    """{key: the other values} of every row."""
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: tuple(float(v) if isinstance(v, Decimal) else v for c, v in r.asDict().items() if c not in key)
            for r in df.collect()}


@pytest.fixture(scope="module")
def sides(spark):
    data = [(1, "A", 3, 0, 6, 4, Decimal("1.50")), (1, "A", 0, 2, None, None, None), (1, "B", 1, 2, 0, 1, Decimal("2.25")), (2, "A", 1, 1, 4, 2, Decimal("1.00"))]
    return spark.createDataFrame(data, "edition_id long, team string, goals_for int, goals_against int, shots int, fouls int, xg decimal(5,2)")


def test_team_measures(sides):
    assert rows(measures.shot_conversion(sides), "edition_id", "team") == {(1, "A"): (3, 6, 0.5), (1, "B"): (1, 0, None), (2, "A"): (1, 4, 0.25)}
    assert rows(measures.team_finishing(sides), "edition_id", "team") == {(1, "A"): (3, 1.5, 1.5), (1, "B"): (1, 2.25, -1.25), (2, "A"): (1, 1.0, 0.0)}
    assert rows(measures.fouls_per_match(sides), "edition_id", "team") == {(1, "A"): (2, 4, 2.0), (1, "B"): (1, 1, 1.0), (2, "A"): (1, 2, 2.0)}
    assert rows(measures.attack_defence_quadrants(sides), "edition_id", "team") == {
        (1, "A"): (3, 2, "high", "high"), (1, "B"): (1, 2, "low", "high"), (2, "A"): (1, 1, "high", "high")}
    assert rows(measures.top_finding(sides), "edition_id")[1] == ("A", 1.5, "A scored 1.50 goals above expected")


@pytest.fixture(scope="module")
def appearances(spark):
    data = [("P", "Group Stage", 1, 0, "0.5", 2, 3, 0), ("P", "Knockouts", 2, 1, "1.0", 0, 1, 0), ("Q", "Knockouts", 0, 3, "0.2", 4, 4, 7), ("R", "Group Stage", 0, 0, "0", 0, 0, 9)]
    return spark.createDataFrame(
        [(1, p, "T", i, stage, g, a, Decimal(x), t, r, s) for i, (p, stage, g, a, x, t, r, s) in enumerate(data)],
        "edition_id long, player_key string, team_name string, match_no long, match_type string, goals int, assists int, xg decimal(5,2), tackles int, recoveries int, gk_saves int")


def test_player_measures(spark, appearances):
    players = frame(spark, "players", [
        dict(player_id=1, player_name="p", playing_role="Forward", edition_id=1), dict(player_id=2, player_name="P", playing_role="Forward", edition_id=1),
        dict(player_id=3, player_name="q", playing_role="Goalkeeper", edition_id=1), dict(player_id=4, player_name="r", playing_role="Goalkeeper", edition_id=2)])
    assert rows(measures.goal_contributions(appearances, 2), "rank") == {1: (1, "P", 3, 1, 4), 2: (1, "Q", 0, 3, 3)}
    assert rows(measures.goals_above_expected(appearances), "player_key") == {"P": (1, 3, 1.5, 1.5), "Q": (1, 0, 0.2, -0.2), "R": (1, 0, 0.0, 0.0)}
    assert rows(measures.group_vs_knockout(appearances), "player_key") == {"P": (1, 1, 3), "Q": (1, 0, 3), "R": (1, 0, 0)}
    assert rows(measures.goalkeeper_saves(appearances, players), "player_key") == {"Q": (1, 1, 7)}
    assert rows(measures.per_match_rates(appearances), "player_key")["P"] == (1, 2, 1.5, 0.5, 1.0, 2.0)
    assert [tuple(r) for r in measures.slice_star(appearances, players).collect()] == [(1, "P", "T", 1, 2, 1)]


def test_slice_star_from_the_files(spark, scratch):
    tables = {
        "fixtures": [match(1, "A", "B", 1, 0), match(2, "A", "B", 1, 0, group="QF")],
        "players": [dict(player_id=1, player_name="Ána", playing_role="Forward", edition_id=1), dict(player_id=2, player_name="Bo", playing_role="Defender", edition_id=1)],
        "attack_stats": [dict(player_name=n, team_name="A", match_no=m, goals=m, assists=0) for n in ("Ana", "Bo") for m in (1, 2, 3)],
        "defencestats": [dict(player_name="ANA", team_name="A", match_no=m) for m in (1, 2)],
    }
    for name, data in tables.items():
        frame(spark, name, data).write.parquet(f"{scratch}/{name}.parquet")
    assert [tuple(r) for r in jobs.slice_star(spark, scratch).collect()] == [(1, "ANA", "A", 2, 2, 0)]


@pytest.fixture(scope="module")
def matches(spark):
    return frame(spark, "fixtures", [match(1, "A", "B", 2, 1), match(2, "B", "C", 0, 0), match(3, "A", "C", 1, 1, winner="C", group="Final", result_in="Pen"), match(4, "A", "D", None, None)])


def test_checks(spark, matches):
    fact = spark.createDataFrame([(1, "ANA", 2), (1, "ANA", 1), (1, "BO", 1), (2, "ANA", 9)], "edition_id long, player_key string, goals int")
    control = frame(spark, "playersstats", [dict(player="Ána", edition_id=1, goals=4), dict(player="BO", edition_id=1, goals=1), dict(player="Nobody", edition_id=1, goals=3)])
    assert rows(quality.reconcile_by_name(fact, control), "player") == {"Ána": (1, 3, 4.0)}
    names = spark.createDataFrame([("ANA",), ("ANA",), ("",), ("ZED",)], "scorer_key string")
    known = spark.createDataFrame([("ANA",), (None,)], "player_key string")
    assert [tuple(r) for r in quality.orphan_count(names, known).collect()] == [(4, 2)]
    assert rows(quality.key_uniqueness({"a": (names, "scorer_key"), "b": (matches, "match_no")}), "key_name") == {"a": (4, 3, False), "b": (4, 4, True)}
    teams = frame(spark, "teams", [dict(team_id=1, team_name="Élan"), dict(team_id=2, team_name="B")])
    goals = frame(spark, "goals", [dict(goal_no=1, goal_type="Own goal"), dict(goal_no=2, goal_type="Own Goal")])
    spelled = frame(spark, "fixtures", [match(1, "Elan", "B", 0, 0), match(2, "Élan", "Other", 0, 0)])
    assert {tuple(r) for r in quality.forbidden_values(goals, spelled, teams).collect()} == {("goals", 1, "goal_type", "Own goal"), ("fixtures", 1, "home_team", "Elan")}
    audit = quality.row_count_audit(matches.union(matches.limit(1)), matches, {"goals": goals, "match_stats": names}, {"fixtures": 4})
    assert rows(audit, "table_name") == {"fixtures": (5, 4, 1), "goals": (2, 5, -3), "match_stats": (4, 8, -4)}


def test_goals_that_decide_matches(spark):
    # A 1-0, 1-1, 2-1 (own goal of B), 3-1, 3-2; then a level game of the same number between other teams.
    data = [(1, "A", "B", "1", 10), (2, "B", "a", "1", 46), (3, "A", "B", "2", 50), (4, "A", "B", "2", None), (5, "B", "A", "ET-1", 95), (6, "C", "D", "1", 5), (7, "D", "C", "x", 1)]
    goals = spark.createDataFrame([(n, 1, t, o, "", n == 3, h, m) for n, t, o, h, m in data],
                                  "goal_no long, match_no long, team string, opponent string, scorer_key string, is_own_goal boolean, half string, minute int")
    got = {r.goal_no: (r.goal_order, r.team_goals, r.opponent_goals, r.effect, r.decisive) for r in measures.goal_impact(goals).collect()}
    assert got == {
        1: (1, 1, 0, "ahead", False), 2: (2, 1, 1, "level", False), 3: (3, 2, 1, "ahead", True), 4: (4, 3, 1, "further ahead", False), 5: (5, 2, 3, "closer", False),
        6: (1, 1, 0, "ahead", False), 7: (2, 1, 1, "level", False)}
