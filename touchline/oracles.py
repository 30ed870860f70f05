"""SQL restatements of the queries, gathered by query name.

Each statement sits beside its query's code as a top-level constant and
runs in DuckDB over views named as the raw tables; the tests compare every
query with its statement.  Approximate profiles, the fitted model, the
dashboard and the streams have no restatement here: their results are
checked against exact or brute-force versions in the tests instead.
"""

from touchline.operators import clean, cube, measures, model, quality, quarantine, repairs, resolution
from touchline.plans import publish

ORACLE_SQL: dict[str, str] = {
    "add_name_key": clean.ADD_NAME_KEY_SQL,
    "remap_values": clean.REMAP_VALUES_SQL,
    "normalize_case": clean.NORMALIZE_CASE_SQL,
    "patch_misfiled_goals": clean.PATCH_MISFILED_GOALS_SQL,
    "unpivot_sides": model.UNPIVOT_SIDES_SQL,
    "score_results": model.SCORE_RESULTS_SQL,
    "fact_team_match": model.FACT_TEAM_MATCH_SQL,
    "dim_players": model.DIM_PLAYERS_SQL,
    "fact_player_match": model.FACT_PLAYER_MATCH_SQL,
    "dim_matches": model.DIM_MATCHES_SQL,
    "fact_goals": model.FACT_GOALS_SQL,
    "bucketize": model.BUCKETIZE_SQL,
    "dim_podium": model.DIM_PODIUM_SQL,
    "round_order_corrected": model.ROUND_ORDER_CORRECTED_SQL,
    "win_rate_by_possession": measures.WIN_RATE_BY_POSSESSION_SQL,
    "possession_slice": measures.POSSESSION_SLICE_SQL,
    "shot_conversion": measures.SHOT_CONVERSION_SQL,
    "team_finishing": measures.TEAM_FINISHING_SQL,
    "fouls_per_match": measures.FOULS_PER_MATCH_SQL,
    "attack_defence_quadrants": measures.ATTACK_DEFENCE_QUADRANTS_SQL,
    "top_finding": measures.TOP_FINDING_SQL,
    "knockout_path": measures.KNOCKOUT_PATH_SQL,
    "team_form": measures.TEAM_FORM_SQL,
    "headline_kpis": measures.HEADLINE_KPIS_SQL,
    "goals_by_stage": measures.GOALS_BY_STAGE_SQL,
    "goal_timing": measures.GOAL_TIMING_SQL,
    "corrected_goal_timing": measures.CORRECTED_GOAL_TIMING_SQL,
    "goal_contributions": measures.GOAL_CONTRIBUTIONS_SQL,
    "goals_above_expected": measures.GOALS_ABOVE_EXPECTED_SQL,
    "group_vs_knockout": measures.GROUP_VS_KNOCKOUT_SQL,
    "goalkeeper_saves": measures.GOALKEEPER_SAVES_SQL,
    "per_match_rates": measures.PER_MATCH_RATES_SQL,
    "slice_star": measures.SLICE_STAR_SQL,
    "orphan_rows": quality.ORPHAN_ROWS_SQL,
    "key_uniqueness": quality.KEY_UNIQUENESS_SQL,
    "orphan_count": quality.ORPHAN_COUNT_SQL,
    "player_reference_resolution": quality.PLAYER_REFERENCE_RESOLUTION_SQL,
    "join_coverage": quality.JOIN_COVERAGE_SQL,
    "reconcile_totals": quality.RECONCILE_TOTALS_SQL,
    "reconcile_totals_full": quality.RECONCILE_TOTALS_FULL_SQL,
    "reconcile_by_name": quality.RECONCILE_BY_NAME_SQL,
    "one_sided_rows": quality.ONE_SIDED_ROWS_SQL,
    "reconcile_event_counts": quality.RECONCILE_EVENT_COUNTS_SQL,
    "player_file_team_orphans": quality.PLAYER_FILE_TEAM_ORPHANS_SQL,
    "profile_categories": quality.PROFILE_CATEGORIES_SQL,
    "key_collisions": quality.KEY_COLLISIONS_SQL,
    "encoding_check": quality.ENCODING_CHECK_SQL,
    "forbidden_values": quality.FORBIDDEN_VALUES_SQL,
    "constraint_violations": quality.CONSTRAINT_VIOLATIONS_SQL,
    "row_count_audit": quality.ROW_COUNT_AUDIT_SQL,
    "quarantine_bad_rows": quarantine.QUARANTINE_BAD_ROWS_SQL,
    "repair_log": repairs.REPAIR_LOG_SQL,
    "dashboard_cube": cube.DASHBOARD_CUBE_SQL,
    "goal_impact": measures.GOAL_IMPACT_SQL,
    "podium_profile": measures.PODIUM_PROFILE_SQL,
    "reconcile_player_events": quality.RECONCILE_PLAYER_EVENTS_SQL,
    "scorer_resolution_by_edition": resolution.SCORER_RESOLUTION_BY_EDITION_SQL,
    "suggest_registered_players": resolution.SUGGEST_REGISTERED_PLAYERS_SQL,
    "load_sources": publish.LOAD_SOURCES_SQL,
    "build_star_schema": publish.BUILD_STAR_SCHEMA_SQL,
    "full_reload": publish.FULL_RELOAD_SQL,
}
