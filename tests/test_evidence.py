"""Evidence for whoever corrects the sources: changes of a delivery, unknown scorers, differing events; and trust in figures."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from builders import frame, match
from pyspark.sql import functions as F

from touchline.operators import measures, model, quality
from touchline.operators.confidence import possession_confidence, redrawn_rates
from touchline.operators.resolution import nearest_players, resolution_report, unresolved_names
from touchline.plans.deliveries import COMPARED, changed_rows, differing, reload_changes
from touchline.sources.readers import Sources


def delivery(spark, **tables) -> Sources:
    return Sources(spark, "unused").with_tables({n: frame(spark, n, tables.get(n, [])) for n in COMPARED})


def test_changes_between_deliveries(spark):
    fixtures = [match(1, "A", "B", 1, 0), match(2, "A", "B", 2, 0, edition_id=2), match(3, "A", "B", 0, 0, edition_id=3)]
    same = dict(player_name="Ana", match_no=1, goals=1)
    old = delivery(spark, fixtures=[*fixtures[:2], fixtures[1]], goals=[dict(goal_no=1, match_no=1, minute=3), dict(goal_no=2, match_no=9)], attack_stats=[same, dict(player_name="Bo", match_no=2, goals=None)])
    new = delivery(spark, fixtures=[fixtures[2], fixtures[1], dict(fixtures[0], potm=None)], goals=[dict(goal_no=1, match_no=1, half="3"), dict(goal_no=3, match_no=1)],
                   attack_stats=[dict(player_name="Bo", match_no=2, goals=0), same, same])
    matches = frame(spark, "fixtures", fixtures)
    got = {(r.table_name, r.edition_id): (r.added, r.removed, r.changed) for r in reload_changes(old, new, matches).collect()}
    assert got == {("fixtures", 1): (0, 0, 1), ("fixtures", 3): (1, 0, 0), ("goals", 1): (1, 0, 1), ("goals", None): (0, 1, 0), ("attack_stats", 2): (1, 1, 0)}
    swapped = {(r.table_name, r.edition_id): (r.removed, r.added, r.changed) for r in reload_changes(new, old, matches).collect()}
    assert swapped == got and reload_changes(old, old, matches).count() == 0
    row = changed_rows("fixtures", old.raw("fixtures"), new.raw("fixtures"), matches.select("match_no", F.col("edition_id").alias("__edition"))).where("change = 'changed'").first()
    assert (row.old.potm, row.new.potm) == ("Someone", None)


def test_only_matches_that_differ_are_compared_by_row(spark):
    rows = [(1, "Ana", False), (1, "Ana", True), (2, "Bo", False), (2, "Cy", True), (3, "Di", True), (None, "Ed", False)]
    both = spark.createDataFrame(rows, "match_no long, player_name string, __new boolean")
    assert {r[0] for r in differing(both, "match_no", ["match_no", "player_name"]).collect()} == {2, 3, None}


@pytest.fixture(scope="module")
def scorers(spark):
    """Made-up goals and reports; Ana Silva plays for A, Anna Sylva for B, and Cy for C in another match."""
    fixtures = frame(spark, "fixtures", [match(1, "A", "B", 1, 0), match(2, "C", "D", 1, 0)])
    players = frame(spark, "players", [
        dict(player_id=1, player_name="Ána Silva", team_name="A", edition_id=1), dict(player_id=2, player_name="Anna Sylva", team_name="B", edition_id=1),
        dict(player_id=3, player_name="Cy", team_name="C", edition_id=1), dict(player_id=4, player_name="Ana Silvo", team_name="C", edition_id=1)])
    goals = spark.createDataFrame([(1, "ana silva", None), (1, "Silva Ana", " "), (9, "Cy", "Cy"), (1, None, "Cy")], "match_no long, scorer_name string, assist_name string")
    reports = spark.createDataFrame([(1, "A. Sylva", "Cy"), (1, "Ana Silwa", None), (1, "Ana Silwa", None)], "match_no long, scored_by string, assist_by string")
    return unresolved_names(goals, reports, fixtures, players), fixtures, players


def test_unresolved_scorers_in_their_spelling(scorers):
    got = {tuple(r)[:4]: r.goals for r in resolution_report(scorers[0]).collect()}
    assert got == {("goals", 1, "scorer", "Silva Ana"): 1, ("goals", None, "scorer", "Cy"): 1, ("goals", None, "assist", "Cy"): 1, ("goals", 1, "scorer", None): 1,
                   ("goal_reports", 1, "scorer", "A. Sylva"): 1, ("goal_reports", 1, "scorer", "Ana Silwa"): 2}


def test_nearest_registered_players(scorers):
    got = {(r.match_no, r.name, r.player_name): r.distance for r in nearest_players(*scorers).collect()}
    assert got == {(1, "Silva Ana", "Ána Silva"): 0, (1, "A. Sylva", "Anna Sylva"): 0, (1, "Ana Silwa", "Ána Silva"): 1}


def test_events_that_differ_from_the_statistics(spark):
    goals = spark.createDataFrame([(1, "ANA", "BO", False), (1, "ANA", None, None), (1, "BO", None, True), (2, "", "CY", False)],
                                  "match_no long, scorer_key string, assist_key string, is_own_goal boolean")
    stats = frame(spark, "attack_stats", [dict(player_name="Ána", match_no=1, goals=1, assists=0), dict(player_name="Bo", match_no=1, goals=0, assists=1),
                                          dict(player_name=None, match_no=2, goals=5, assists=0), dict(player_name="Di", match_no=2, goals=1, assists=None)])
    got = {tuple(r) for r in quality.reconcile_player_events(goals, stats).collect()}
    assert got == {(1, "ANA", 2, 1, 0, 0), (2, "CY", 0, 0, 1, 0), (2, "DI", 0, 1, 0, 0)}


def test_podium_ranks(spark):
    fixtures = frame(spark, "fixtures", [match(1, "A", "C", 4, 2), match(2, "B", "C", 2, 0), match(3, "A", "B", 0, 2, group="Final"), match(4, "X", "C", None, None, winner="X", group="3rd Place")])
    got = {r.pos_order: tuple(r)[3:] for r in measures.podium_profile(model.dim_podium(fixtures), model.team_match_sides(fixtures)).collect()}
    # per match: B scored 2 and conceded 0, A scored 2 and conceded 2, C scored 1 and conceded 3
    assert got == {1: ("B", 2, 4, 0, 1, 1), 2: ("A", 2, 4, 4, 1, 2), 3: ("X", 0, None, None, None, None), 4: ("C", 2, 2, 6, 3, 3)}


def test_intervals_of_possession_bands(spark):
    # 60 of 100 matches have a decided side above 60% possession, 45 of them won; the rest are drawn.
    rows = [(i, 65, "Draw" if i >= 60 else "Win" if i < 45 else "Loss") for i in range(100)] + [(200, 50, "Draw"), (201, None, "Win")]
    made = {r.band: r for r in possession_confidence(spark.createDataFrame(rows, "match_no long, possession int, outcome string"), 102).collect()}
    high = made[">60"]
    assert (high.decided, high.wins, high.win_rate) == (60, 45, 0.75)
    spread = 1.96 * (0.75 * 0.25 / 60) ** 0.5
    assert high.low == pytest.approx(0.75 - spread, abs=0.02) and high.high == pytest.approx(0.75 + spread, abs=0.02)
    assert tuple(made["46-54"]) == ("46-54", 0, 0, None, None, None)


def test_intervals_hold_the_true_rate_as_often_as_stated():
    rng, held = np.random.default_rng(8), 0
    for i in range(300):
        won = rng.binomial(200, 0.7)
        rates = redrawn_rates(pd.DataFrame({"decided": [1, 1], "wins": [1, 0], "n": [won, 200 - won]}), 200, drawings=2_000, seed=i)
        low, high = np.quantile(rates, [0.025, 0.975])
        held += low <= 0.7 <= high
    assert 0.90 <= held / 300 <= 0.99
