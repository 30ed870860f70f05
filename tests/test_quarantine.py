"""Routing raw rows to the accepted and the set-aside tables."""

from __future__ import annotations

from collections import Counter

from builders import frame, match

from touchline.operators import clean
from touchline.operators.quarantine import RAW_REFERENCES, counted_by_match, route_rows
from touchline.plans.intake import accepted_sources, quarantine_bad_rows
from touchline.plans.star import Star
from touchline.plans.storage import VersionedStore
from touchline.sources.readers import Sources


def delivery(spark) -> Sources:
    """A made-up delivery in which every rule is broken, some by rows that break two."""
    appearance = dict(team_name="BORO", match_no=1)
    tables = {
        "teams": [dict(team_id=1, team_name="Élan"), dict(team_id=2, team_name="Boro")],
        "venues": [dict(stadium_id=1, stadium_name="Harbour Park", country="X")],
        "fixtures": [
            *[match(1, "Elan", "Boro", 1, 0, stadium="harbour park")] * 3,
            match(2, "Élan", "Nowhere", 1, 0, edition_id=2, stadium="No Ground"),
            match(3, "Boro", "Élan", 1, 0, stadium="No Ground"),
        ],
        "players": [dict(player_id=1, player_name="Ána", team_name="Élan", edition_id=1), dict(player_id=2, player_name="Bo", team_name="Boro", edition_id=2),
                    dict(player_id=3, player_name="Cy", team_name="Gone", edition_id=1), dict(player_id=4, player_name=" ", team_name="Boro", edition_id=1)],
        "match_stats": [dict(match_no=1, team="elan "), dict(match_no=9, team="Nowhere"), dict(match_no=2, team="Nowhere")],
        "goals": [dict(goal_no=1, match_no=1, scored_for="Elan", scored_ag="Boro", scored_by="ANA"),
                  dict(goal_no=2, match_no=1, scored_for="Elan", scored_ag="Boro", scored_by="Bo"),
                  dict(goal_no=3, match_no=2, scored_for="Elan", scored_ag="Boro", scored_by="Bo"),
                  dict(goal_no=4, match_no=1, scored_for="Elan", scored_ag="Boro", scored_by=None),
                  dict(goal_no=5, match_no=None, scored_for="Elan", scored_ag="Boro", scored_by="Ana")],
        "attack_stats": [dict(player_name="cy", **appearance), dict(player_name=" ", **appearance), dict(player_name="Cy", **appearance), *[dict(player_name="Zed", **appearance)] * 2],
        "defencestats": [],
    }
    sources = Sources(spark, "unused")
    for name, rows in tables.items():
        sources.override(name, frame(spark, name, rows))
    return sources


def test_each_row_goes_to_one_place(spark, scratch):
    sources, store = delivery(spark), VersionedStore(spark, scratch)
    version, report = quarantine_bad_rows(sources, store)
    counts = {(r.table_name, r.status): r.rows for r in report.collect()}
    assert counts == {
        ("fixtures", "accepted"): 1, ("fixtures", "repeat"): 2, ("fixtures", "unknown_team"): 1, ("fixtures", "unknown_stadium"): 1,
        ("players", "accepted"): 3, ("players", "unknown_team"): 1,
        ("match_stats", "accepted"): 1, ("match_stats", "unknown_match"): 1, ("match_stats", "unknown_team"): 1,
        ("goals", "accepted"): 2, ("goals", "unknown_player"): 2, ("goals", "unknown_match"): 1,
        ("attack_stats", "accepted"): 2, ("attack_stats", "unknown_player"): 2, ("attack_stats", "repeat"): 1,
    }
    for name in ("fixtures", "players", "match_stats", "goals", "attack_stats", "defencestats"):
        raw = sources.raw(name)
        assert sum(n for (table, _), n in counts.items() if table == name) == raw.count()
        accepted, aside = store.read(f"sources/{name}", version), store.read(f"quarantined/{name}", version)
        assert accepted.schema == raw.schema and accepted.subtract(raw).count() == 0
        assert aside.columns == [*raw.columns, "reason", "rows"]
    aside = store.read("quarantined/goals", version).where("reason = 'unknown_player'")
    assert {r.goal_no for r in aside.collect()} == {2, 4}


def test_the_star_is_built_from_accepted_rows(spark, scratch):
    sources, store = delivery(spark), VersionedStore(spark, scratch)
    version, _ = quarantine_bad_rows(sources, store)
    star = Star(accepted_sources(sources, store, version))
    assert [(r.match_no, r.stadium) for r in star.dim_matches.collect()] == [(1, "Harbour Park")]
    assert {(r.team, r.opponent) for r in star.fact_team_match.collect()} == {("Élan", "Boro"), ("Boro", "Élan")}
    assert {r.goal_no for r in star.fact_goals.collect()} == {1, 3}


def test_copies_are_counted_in_crowded_matches_and_without_a_match(spark, monkeypatch):
    monkeypatch.setattr(clean, "CROWDED_MATCH", 3)
    rows = [(1, "a"), (1, None)] * 3 + [(2, "a"), (2, "a"), (2, "b")] + [(None, "a")] * 4 + [(None, "b")]
    counted = counted_by_match(spark.createDataFrame(rows, "match_no long, team string"), "match_no").collect()
    assert len(counted) == len(set(rows)) and {(r.match_no, r.team): r["__copies"] for r in counted} == Counter(rows)


def test_the_look_up_of_the_match_moves_no_row_again(spark):
    raw = delivery(spark).raw
    many, few = raw("fixtures").hint("merge"), raw("teams").hint("broadcast")
    routed = route_rows(raw("match_stats"), RAW_REFERENCES["match_stats"], many, few, raw("venues"), raw("players"))
    plan = routed._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("REPARTITION_BY_COL")]
    assert "SortMergeJoin" in above and "ENSURE_REQUIREMENTS" not in above, above
