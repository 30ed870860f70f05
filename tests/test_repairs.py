"""The log of repaired cells: what it lists, and that it can be replayed and undone."""

from __future__ import annotations

from builders import frame, match

from touchline.functions.text import title_case
from touchline.operators import clean
from touchline.operators.repairs import repair_log, replay
from touchline.sources.readers import Sources

MATCH_CELLS = ("home_team", "away_team", "winner", "stadium")


def rows(df):
    return sorted(map(str, df.collect()))


def test_every_changed_cell_is_listed(spark):
    teams = frame(spark, "teams", [dict(team_id=1, team_name="Élan"), dict(team_id=2, team_name="Boro")])
    venues = frame(spark, "venues", [dict(stadium_id=1, stadium_name="Harbour Park", country="X")])
    fixtures = frame(spark, "fixtures", [match(1, "Elan", "Boro", 2, 0, stadium="Harbour park"), match(2, "Boro", "Élan", 0, 0, stadium="Harbour Park"),
                                         match(3, "Boro", "Other", 1, 0, stadium=None)])
    goals = frame(spark, "goals", [
        dict(goal_no=7, match_no=3, scored_for="Élan", scored_ag="Boro", goal_type="Own goal"),
        dict(goal_no=8, match_no=1, scored_for="Élan", scored_ag="Boro", goal_type="Header"), dict(goal_no=9, match_no=1, scored_for="Boro", scored_ag="Elan"),
    ])
    got = {tuple(r) for r in repair_log(fixtures, goals, teams, venues).collect()}
    assert got == {
        ("fixtures", 1, "home_team", "Elan", "Élan"), ("fixtures", 1, "winner", "Elan", "Élan"), ("fixtures", 1, "stadium", "Harbour park", "Harbour Park"),
        ("goals", 7, "match_no", "3", "2"), ("goals", 7, "goal_type", "Own goal", "Own Goal"),
    }


def test_replaying_the_log_repairs_and_undoing_restores(spark, small):
    s = Sources(spark, small)
    fixtures, goals, teams, venues = (s.unique(n) for n in ("fixtures", "goals", "teams", "venues"))
    log = repair_log(fixtures, goals, teams, venues)
    repaired_matches = replay(fixtures, log, "fixtures", "match_no", MATCH_CELLS)
    repaired_goals = replay(goals, log, "goals", "goal_no", ("match_no", "goal_type"))
    patched = clean.patch_misfiled_goals(goals, fixtures).withColumn("goal_type", title_case("goal_type")).select(*goals.columns)
    assert log.count() > 0 and rows(repaired_matches) == rows(clean.remap_values(fixtures, teams, venues))
    assert rows(repaired_goals) == rows(patched)
    assert repair_log(repaired_matches, repaired_goals, teams, venues).count() == 0
    assert rows(replay(repaired_goals, log, "goals", "goal_no", ("match_no", "goal_type"), undo=True)) == rows(goals)
    assert rows(replay(repaired_matches, log, "fixtures", "match_no", MATCH_CELLS, undo=True)) == rows(fixtures)
