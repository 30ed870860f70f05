"""Streams: late and repeated goals kept once, group tables equal to the batch result."""

from __future__ import annotations

import datetime
import os

from builders import frame, match

from touchline.sources.readers import read_source
from touchline.streaming.goal_feed import goal_fact_rows, read_goal_fact, start_goal_feed
from touchline.streaming.group_tables import group_table_totals, read_group_tables, start_group_tables
from touchline.streaming.match_check import read_corrected_goals, read_match_check, start_match_check
from touchline.operators.clean import clean_team_names


def _goal(goal_no, match_no, logged_day, goal_type="Regular"):
    return dict(goal_no=goal_no, scored_for="A", scored_by="Ana", minute=10 + goal_no, half="1", goal_type=goal_type,
                scored_ag="B", match_no=match_no, logged_at=datetime.datetime(2031, 6, logged_day))


def test_goal_feed_keeps_each_goal_once_across_restarts(spark, scratch):
    feed, target, ckpt = (os.path.join(scratch, p) for p in ("feed", "fact", "ckpt"))
    frame(spark, "goals", [_goal(1, 7, 1), _goal(2, 7, 2, "Own goal")]).write.parquet(feed)
    start_goal_feed(spark, feed, target, ckpt).awaitTermination()
    # later files: a repeat of goal 1, a late goal 3 logged before the others, and goal 4 sent twice
    frame(spark, "goals", [_goal(1, 7, 1), _goal(3, 8, 1), _goal(4, 8, 5), _goal(4, 8, 5)]).write.mode("append").parquet(feed)
    start_goal_feed(spark, feed, target, ckpt).awaitTermination()
    start_goal_feed(spark, feed, target, ckpt).awaitTermination()
    rows = read_goal_fact(spark, target).collect()
    assert sorted(r.goal_no for r in rows) == [1, 2, 3, 4]
    own = [r for r in rows if r.goal_no == 2][0]
    assert own.goal_type == "Own Goal" and own.is_own_goal and own.scorer_key == "ANA"


def test_goal_feed_on_real_goals_equals_batch(spark, small, scratch):
    goals = read_source(spark, small, "goals")
    feed, target, ckpt = (os.path.join(scratch, p) for p in ("feed", "fact", "ckpt"))
    goals.repartitionByRange(4, "logged_at").write.parquet(feed)
    start_goal_feed(spark, feed, target, ckpt, files_per_batch=2).awaitTermination()
    streamed = sorted((tuple(r) for r in read_goal_fact(spark, target).collect()), key=repr)
    batch = sorted((tuple(r) for r in goal_fact_rows(goals.dropDuplicates(["goal_no"])).collect()), key=repr)
    assert streamed == batch


def test_group_tables_stream_equals_batch(spark, small, scratch):
    fixtures = read_source(spark, small, "fixtures")
    teams = read_source(spark, small, "teams")
    feed, target, ckpt = (os.path.join(scratch, p) for p in ("feed", "tables", "ckpt"))
    fixtures.where("kickoff < '2031-01-01'").write.parquet(feed)
    start_group_tables(spark, feed, teams, target, ckpt).awaitTermination()
    fixtures.where("kickoff >= '2031-01-01' OR kickoff IS NULL").repartition(3).write.mode("append").parquet(feed)
    start_group_tables(spark, feed, teams, target, ckpt).awaitTermination()
    start_group_tables(spark, feed, teams, target, ckpt).awaitTermination()
    streamed = sorted(tuple(r) for r in read_group_tables(spark, target).collect())
    batch = group_table_totals(clean_team_names(fixtures.dropDuplicates(["match_no"]), teams))
    assert streamed == sorted(tuple(r) for r in batch.collect())


def test_group_tables_count_missing_scores_as_losses(spark):
    teams = frame(spark, "teams", [dict(team_id=1, team_name="Ösland")])
    fx = frame(spark, "fixtures", [match(1, "Osland", "B", None, None), match(2, "B", "Ösland", 1, 1)])
    rows = {r.team: r for r in group_table_totals(clean_team_names(fx, teams)).collect()}
    t = rows["Ösland"]
    assert (t.played, t.won, t.drawn, t.lost, t.goals_for, t.goals_against, t.points) == (2, 0, 1, 1, 1, 1, 1)


def test_misfiled_goals_move_once_their_match_arrives(spark, scratch):
    goals, matches, target, ckpt = (os.path.join(scratch, p) for p in ("goals", "matches", "log", "ckpt"))

    def goal(no, match_no, team="A", against="B"):
        return dict(_goal(no, match_no, 1), scored_for=team, scored_ag=against)

    def advance():
        start_match_check(spark, goals, matches, target, ckpt, files_per_batch=100).awaitTermination()
        return {r.match_no: (r.goals_sent, r.goals_corrected, r.declared, r.agrees) for r in read_match_check(spark, target).collect()}

    # goals 1 and 2 belong to match 7; 2 was filed under 8, as was 3, whose teams play in 7 and 9
    frame(spark, "goals", [goal(1, 7), goal(2, 8, "Á", "b"), goal(3, 8, "B", "A"), goal(4, 50)]).write.parquet(goals)
    frame(spark, "fixtures", [match(8, "C", "D", 0, 0)]).write.parquet(matches)
    frame(spark, "fixtures", [match(9, "A", "B", None, None), match(8, "C", "D", 0, 0)]).coalesce(1).write.mode("append").parquet(matches)
    assert advance() == {8: (2, 0, 0, True), 9: (0, 2, None, None)}
    frame(spark, "fixtures", [match(7, "B", "A", 1, 2)]).write.mode("append").parquet(matches)
    frame(spark, "goals", [goal(1, 7), goal(5, 10)]).write.mode("append").parquet(goals)
    expected = {7: (1, 3, 3, True), 8: (2, 0, 0, True), 9: (0, 0, None, None)}
    assert advance() == expected
    moved = {r.goal_no: (r.sent_match_no, r.match_no) for r in read_corrected_goals(spark, target).collect()}
    assert moved == {1: (7, 7), 2: (8, 7), 3: (8, 7), 4: (50, 50), 5: (10, 10)}
