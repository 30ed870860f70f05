"""Cleaning operators: canonical names, title case and the misfiled-goal patch."""

from __future__ import annotations

from builders import frame, match

from touchline.operators import clean, quality


def _teams(spark):
    return frame(spark, "teams", [dict(team_id=1, team_name="Ösland"), dict(team_id=2, team_name="Varnia"),
                                  dict(team_id=3, team_name="Dorvia"), dict(team_id=4, team_name="Kelmar")])


def _venues(spark):
    return frame(spark, "venues", [dict(stadium_id=1, stadium_name="Harbour Park", country="X")])


def test_remap_values_and_idempotence(spark):
    fx = frame(spark, "fixtures", [
        match(1, "Osland", "Varnia", 2, 1, winner="Osland", stadium="Harbour park"),
        match(2, "Varnia", "Ösland", 0, 0, winner="Draw", stadium="Harbour Park"),
        match(3, "Nowhere", "Varnia", 0, 1, stadium="Other Ground"),
    ])
    out = clean.remap_values(fx, _teams(spark), _venues(spark), with_changes=True)
    rows = {r.match_no: r for r in out.collect()}
    assert (rows[1].home_team, rows[1].winner, rows[1].stadium, rows[1].changed) == ("Ösland", "Ösland", "Harbour Park", 3)
    assert (rows[2].winner, rows[2].changed) == ("Draw", 0)
    assert (rows[3].home_team, rows[3].stadium, rows[3].changed) == ("Nowhere", "Other Ground", 0)
    again = clean.remap_values(out.drop("changed"), _teams(spark), _venues(spark), with_changes=True)
    assert {r.changed for r in again.collect()} == {0}


def test_ambiguous_canonical_key_is_left_alone(spark):
    teams = frame(spark, "teams", [dict(team_id=1, team_name="Ós"), dict(team_id=2, team_name="Os")])
    fx = frame(spark, "fixtures", [match(1, "OS", "Ós", 1, 0)])
    row = clean.remap_values(fx, teams, _venues(spark)).collect()[0]
    assert (row.home_team, row.away_team) == ("OS", "Ós")


def test_patch_misfiled_goal_and_event_counts(spark):
    # made-up matches: a goal of Dorvia 0-1 Varnia filed under the neighbouring Kelmar 0-2 Ösland match
    fx = frame(spark, "fixtures", [match(62, "Kelmar", "Osland", 0, 2), match(63, "Dorvia", "Varnia", 0, 1)])
    goals = frame(spark, "goals", [
        dict(goal_no=1, scored_for="Ösland", scored_ag="Kelmar", match_no=62, half="1", goal_type="Regular"),
        dict(goal_no=2, scored_for="Osland", scored_ag="Kelmar", match_no=62, half="2", goal_type="Regular"),
        dict(goal_no=3, scored_for="Varnia", scored_ag="Dorvia", match_no=62, half="1", goal_type="Regular"),
        dict(goal_no=4, scored_for="Varnia", scored_ag="Dorvia", match_no=99, half="1", goal_type="Regular"),
    ])
    before = quality.reconcile_event_counts(fx, goals).collect()
    assert sorted((r.match_no, r.counted, r.declared) for r in before) == [(62, 3, 2), (63, 0, 1)]
    patched = clean.patch_misfiled_goals(goals, fx)
    rows = {r.goal_no: r for r in patched.collect()}
    assert (rows[3].match_no_before, rows[3].match_no, rows[3].patched) == (62, 63, True)
    assert not rows[1].patched and not rows[4].patched
    after = quality.reconcile_event_counts(fx, patched.drop("match_no_before", "patched")).collect()
    assert after == []
    again = clean.patch_misfiled_goals(patched.drop("match_no_before", "patched"), fx)
    assert not any(r.patched for r in again.collect())


def test_patch_prefers_lower_neighbour(spark):
    fx = frame(spark, "fixtures", [match(9, "A", "B", 1, 0), match(10, "C", "D", 0, 0), match(11, "A", "B", 1, 0)])
    goals = frame(spark, "goals", [dict(goal_no=1, scored_for="A", scored_ag="B", match_no=10, half="1", goal_type="x")])
    assert clean.patch_misfiled_goals(goals, fx).collect()[0].match_no == 9


def test_normalize_case_merges_variants(spark):
    df = spark.createDataFrame([("Own goal",), ("Own Goal",), ("free-kick",), (None,)], "goal_type string")
    got = [r.goal_type for r in clean.normalize_case(df, ["goal_type"]).collect()]
    assert got == ["Own Goal", "Own Goal", "Free-Kick", None]


def test_cleaning_restores_statistics_join(spark):
    # the match file drops the accent; the statistics file keeps it
    fx = frame(spark, "fixtures", [match(1, "Osland", "Varnia", 2, 1, winner="Osland")])
    stats = frame(spark, "match_stats", [dict(match_no=1, team="Ösland", possession=52),
                                         dict(match_no=1, team="Varnia", possession=48)])
    from touchline.operators import model

    before = quality.join_coverage(model.fact_team_match(fx, stats)).collect()[0]
    assert (before.row_count, before.unmatched) == (2, 1)
    cleaned = clean.remap_values(fx, _teams(spark), _venues(spark))
    after = quality.join_coverage(model.fact_team_match(cleaned, stats)).collect()[0]
    assert (after.row_count, after.unmatched) == (2, 0)
