"""Model operators on small made-up matches, players and goals."""

from __future__ import annotations

from builders import frame, match
from pyspark.sql import functions as F

from touchline.operators import model


def test_unpivot_doubles_rows_and_swaps_scores(spark):
    fx = frame(spark, "fixtures", [match(1, "A", "B", 2, 1), match(2, "C", "D", None, None)])
    sides = model.unpivot_sides(fx, ["match_no"]).collect()
    assert len(sides) == 4
    home = [r for r in sides if r.match_no == 1 and r.is_home][0]
    away = [r for r in sides if r.match_no == 1 and not r.is_home][0]
    assert (home.team, home.opponent, home.goals_for, home.goals_against) == ("A", "B", 2, 1)
    assert (away.team, away.opponent, away.goals_for, away.goals_against) == ("B", "A", 1, 2)
    assert sum(r.goals_for or 0 for r in sides) == sum(r.goals_against or 0 for r in sides)


def test_score_results_penalties_and_missing_score(spark):
    fx = frame(spark, "fixtures", [
        match(1, "A", "B", 1, 1, winner="B", group="QF", result_in="Pen"),
        match(2, "C", "D", 0, 0, winner="Draw"),
        match(3, "E", "F", None, None, winner="E"),
    ])
    rows = {(r.match_no, r.team): r for r in model.score_results(model.unpivot_sides(fx, ["match_no", "winner"])).collect()}
    assert rows[(1, "A")].outcome == rows[(1, "B")].outcome == "Draw"
    assert rows[(1, "A")].points == 1 and not rows[(1, "A")].advanced and rows[(1, "B")].advanced
    assert not rows[(2, "C")].advanced and not rows[(2, "D")].advanced
    assert rows[(3, "F")].outcome == "Loss" and rows[(3, "F")].points == 0 and rows[(3, "F")].goal_diff is None


def test_fact_team_match_keeps_sides_without_stats(spark):
    fx = frame(spark, "fixtures", [match(1, "A", "B", 2, 1)])
    ms = frame(spark, "match_stats", [dict(match_no=1, team="A", possession=61, shots=9)])
    rows = {r.team: r for r in model.fact_team_match(fx, ms).collect()}
    assert rows["A"].possession == 61 and rows["A"].shots == 9
    assert rows["B"].possession is None


def test_fact_player_match_full_outer(spark):
    # made-up players: one shared with an accent variant, one per side only, two unnamed in one match
    attack = frame(spark, "attack_stats", [
        dict(player_name="Tomás Brell", team_name="A", match_no=1, goals=1, assists=0, xg=0.5, dribbles=1, chances_created=0),
        dict(player_name="Only Attack", team_name="A", match_no=1, goals=0, assists=1, xg=0.1, dribbles=0, chances_created=2),
        dict(player_name=None, team_name="A", match_no=2, goals=0, assists=0, xg=0, dribbles=0, chances_created=0),
    ])
    defence = frame(spark, "defencestats", [
        dict(player_name="Tomas Brell", team_name="B", match_no=1, tackles=3, recoveries=4, gk_saves=0),
        dict(player_name="Only Defence", team_name="A", match_no=1, tackles=1, recoveries=1, gk_saves=0),
        dict(player_name=None, team_name="A", match_no=2, tackles=2, recoveries=0, gk_saves=0),
    ])
    rows = model.fact_player_match(attack, defence).collect()
    assert len(rows) == 4
    by_key = {r.player_key: r for r in rows}
    shared = by_key["TOMAS BRELL"]
    assert (shared.goals, shared.tackles, shared.team_name) == (1, 3, "A")
    assert by_key["ONLY DEFENCE"].goals == 0 and by_key["ONLY DEFENCE"].tackles == 1
    assert by_key["ONLY ATTACK"].tackles == 0
    unnamed = by_key[None]
    assert unnamed.tackles == 2 and unnamed.match_no == 2
    assert "" not in by_key
    assert sum(r.tackles for r in rows) == 6 and sum(r.goals for r in rows) == 1


def test_dim_matches_round_order_and_flags(spark):
    fx = frame(spark, "fixtures", [
        match(1, "A", "B", 1, 0, group="A"),
        match(2, "A", "B", 1, 1, winner="A", group="SF", result_in="Pen"),
        match(3, "A", "B", None, 1, group="Final", result_in="AET"),
    ])
    rows = {r.match_no: r for r in model.dim_matches(fx).collect()}
    assert (rows[1].round_label, rows[1].round_order, rows[1].went_to_extra_time) == ("Group A", 1, False)
    assert (rows[2].round_label, rows[2].round_order, rows[2].went_to_extra_time) == ("SF", 5, True)
    assert (rows[3].round_order, rows[3].total_goals) == (1, None)
    corrected = {r.match_no: r.round_order for r in model.dim_matches(fx, model.CORRECTED_ROUND_ORDER).collect()}
    assert corrected[3] == 7
    assert "home_team" not in model.dim_matches(fx).columns


def test_fact_goals_flags_and_keys(spark):
    goals = frame(spark, "goals", [
        dict(goal_no=1, scored_for="A", scored_by="Jöe Ñu", minute=118, half="ET-2", assist_by=None,
             goal_type="Own goal", scored_ag="B", match_no=1),
        dict(goal_no=2, scored_for="A", scored_by=None, minute=None, half="2", assist_by="  Ana ",
             goal_type="free-kick", scored_ag="B", match_no=1),
    ])
    rows = {r.goal_no: r for r in model.fact_goals(goals).collect()}
    assert rows[1].is_extra_time and rows[1].is_own_goal and rows[1].assist_key is None
    assert rows[1].scorer_key == "JOE NU" and rows[1].goal_type == "Own Goal" and rows[1].minute_bucket == "90+"
    assert rows[2].scorer_key == "" and rows[2].assist_key == "ANA" and rows[2].goal_type == "Free-Kick"
    assert rows[2].minute_bucket == "90+"


def test_bucketize_upper_inclusive(spark):
    df = spark.createDataFrame([(m,) for m in (15, 16, 45, 46, 90, 91, None)], "minute int")
    got = [r.minute_bucket for r in model.bucketize(df).collect()]
    assert got == ["1-15", "16-30", "31-45", "46-60", "76-90", "90+", "90+"]


def test_dim_podium_losers(spark):
    fx = frame(spark, "fixtures", [
        match(103, "Home3", "Away3", 0, 2, group="3rd Place"),
        match(104, "HomeF", "AwayF", 2, 1, group="Final"),
        match(1, "X", "Y", 1, 0),
    ])
    rows = sorted((r.pos_order, r.position, r.team) for r in model.dim_podium(fx).collect())
    assert rows == [(1, "Champion", "HomeF"), (2, "Runner-up", "AwayF"), (3, "Third", "Away3"), (4, "Fourth", "Home3")]


def test_dim_players_keeps_namesakes(spark):
    players = frame(spark, "players", [
        dict(player_id=1, player_name="Lenno", team_name="A", edition_id=1),
        dict(player_id=2, player_name="Lenno", team_name="A", edition_id=1),
    ])
    rows = model.dim_players(players).collect()
    assert len(rows) == 2 and {r.player_key for r in rows} == {"LENNO"}
    assert model.dim_players(players).where(F.col("player_key") == "LENNO").count() == 2
