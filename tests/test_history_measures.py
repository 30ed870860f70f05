"""Baselines and measures on small made-up inputs."""

from __future__ import annotations

from decimal import Decimal

from builders import frame, match

from touchline.operators import measures, model


def test_win_rate_by_possession_edges(spark):
    fx = frame(spark, "fixtures", [
        match(1, "A", "B", 1, 0), match(2, "C", "D", 0, 1), match(3, "E", "F", 1, 1, winner="E", group="QF", result_in="Pen"),
    ])
    ms = frame(spark, "match_stats", [
        dict(match_no=1, team="A", possession=61), dict(match_no=1, team="B", possession=39),
        dict(match_no=2, team="C", possession=60), dict(match_no=2, team="D", possession=40),
        dict(match_no=3, team="E", possession=70), dict(match_no=3, team="F", possession=30),
    ])
    ftm = model.fact_team_match(fx, ms)
    rows = {r.band: (r.decided, r.wins, r.win_rate) for r in measures.win_rate_by_possession(ftm).collect()}
    assert rows[">60"] == (1, 1, 1.0)
    assert rows["<40"] == (1, 0, 0.0)
    assert rows["55-60"] == (1, 0, 0.0) and rows["40-45"] == (1, 1, 1.0)
    slice_ = {r.band: r.is_top for r in measures.possession_slice(ftm).collect()}
    assert slice_ == {">60": False, "<40": False}


def test_top_finding_title_and_ties(spark):
    fx = frame(spark, "fixtures", [match(1, "Beta", "Alpha", 2, 2), match(2, "Gamma", "Delta", 0, 1)])
    ms = frame(spark, "match_stats", [
        dict(match_no=1, team="Beta", xg=1.5), dict(match_no=1, team="Alpha", xg=1.5),
        dict(match_no=2, team="Gamma", xg=0.25), dict(match_no=2, team="Delta", xg=None),
    ])
    row = measures.top_finding(model.fact_team_match(fx, ms)).collect()[0]
    assert (row.team, row.delta, row.title) == ("Alpha", Decimal("0.50"), "Alpha scored 0.50 goals above expected")


def test_top_k_per_edition(spark):
    rows = [dict(edition_id=e, player_key=f"P{i}", goals=i % 3, assists=1, gk_saves=0, tackles=0, recoveries=0,
                 xg=Decimal("0.00"), match_type="Group Stage") for e in (1, 2) for i in range(15)]
    df = spark.createDataFrame(rows)
    top = measures.goal_contributions(df).collect()
    assert len(top) == 20
    first = [r for r in top if r.edition_id == 1 and r.rank == 1][0]
    assert (first.player_key, first.contributions) == ("P11", 3)
