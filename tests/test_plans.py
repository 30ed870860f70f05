"""Physical-plan properties of the queries."""

from __future__ import annotations

import pytest
from touchline import queries as jobs
from touchline.operators import cube, quality
from touchline.oracles import ORACLE_SQL
from touchline.plans.publish import with_group
from touchline.plans.star import Star
from touchline.sources.readers import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_no_python_or_unbounded_product(spark, small, name):
    if name in ("load_sources", "build_star_schema", "full_reload"):
        pytest.skip("writes tables; its plans are the objects' plans")
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def test_scan_reads_only_needed_columns(spark, small):
    df = jobs.win_rate_by_possession(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "kickoff" not in plan and "potm" not in plan and "fouls" not in plan


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", ["fixtures", "goals", "match_stats", "players", "attack_stats"])
def test_copies_collapse_before_the_shuffle(spark, small, table):
    plan = _physical(Sources(spark, small).unique(table))
    # the tree prints children below parents: an aggregate below the first
    # exchange is the map-side step that collapses copies before the shuffle
    below = plan[plan.index("Exchange"):]
    assert "Aggregate" in below


def test_player_merge_deduplicates_each_side_map_side(spark, small):
    plan = _physical(Star(Sources(spark, small)).fact_player_match)
    assert plan.count("HashAggregate") >= 4
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan


def test_goal_patch_groups_by_goal(spark, small):
    plan = _physical(Star(Sources(spark, small)).goals_patched)
    assert "hashpartitioning(goal_no" in plan


@pytest.mark.parametrize("name", ["possession_slice", "slice_star"])
def test_stage_filter_reaches_the_scan(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    df.collect()
    assert "EqualTo(match_type,Knockouts)" in _physical(df)


def _above_first(plan: str, marker: str) -> str:
    """The part of a plan between its top and the first ``marker``, in the plan that adaptive execution starts from."""
    return plan[:plan.index(marker)]


@pytest.mark.parametrize("name", ["fact_player_match", "one_sided_rows"])
def test_player_rows_are_shuffled_once_for_copies_and_join(spark, small, name):
    s = Sources(spark, small)
    df = Star(s).fact_player_match if name == "fact_player_match" else jobs.one_sided_rows(spark, small)
    plan = _physical(df)
    assert plan.count("REPARTITION_BY_COL") == 2
    assert "SortMergeJoin" in plan and "ENSURE_REQUIREMENTS" not in _above_first(plan, "REPARTITION_BY_COL")


@pytest.mark.parametrize("name", ["fact_player_match", "one_sided_rows"])
def test_player_rows_are_shuffled_without_their_name_key(spark, small, name):
    df = Star(Sources(spark, small)).fact_player_match if name == "fact_player_match" else jobs.one_sided_rows(spark, small)
    placed = [line for line in _physical(df).splitlines() if "REPARTITION_BY_COL" in line]
    assert len(placed) == 2 and all("translate(" in line for line in placed), placed


def test_control_rows_are_shuffled_once(spark, small):
    above = _above_first(_physical(jobs.reconcile_by_name(spark, small)), "REPARTITION_BY_COL")
    assert "SortMergeJoin" in above and "ENSURE_REQUIREMENTS" not in above, above


def test_key_check_does_not_shuffle_players_to_remove_copies(spark, small):
    assert "player_id" not in _physical(jobs.fk_report(spark, small))


def test_dashboard_cube_never_shuffles_the_dealt_rows(spark, small):
    plan = _physical(cube.dashboard_cube(Star(Sources(spark, small)).player_views))
    dealt = _above_first(plan, "Generate explode")
    assert "HashAggregate" in dealt and "Exchange" not in dealt


def test_dashboard_of_all_teams_reads_only_their_totals(spark, small):
    assert "EqualTo(team,All)" in _physical(jobs.dashboard_refresh(spark, small))


def _joins(df, column: str) -> list[str]:
    return [line for line in _physical(df).splitlines() if "Join" in line and column in line]


def test_match_statistics_are_not_broadcast(spark, small):
    joins = _joins(Star(Sources(spark, small)).fact_team_match, "__stat_team")
    assert joins and all("SortMergeJoin" in line for line in joins), joins


def test_matches_are_not_broadcast(spark, small):
    star = Star(Sources(spark, small))
    joins = _joins(star.goals_patched, "__goal_match")
    assert joins and all("SortMergeJoin" in line for line in joins), joins
    assert "SortMergeJoin [match_no" in _physical(with_group("fact_goals", star.fact_goals, star.dim_matches))
    counted = _physical(quality.anti_count(star.fact_team_match, "match_no", star.dim_matches, "match_no"))
    assert "SortMergeJoin" in counted and "LeftAnti" in counted and "BroadcastHashJoin [match_no" not in counted
