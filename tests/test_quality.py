"""Data-quality checks: each fires on dirty input and is quiet on clean input."""

from __future__ import annotations

from builders import frame, match
from pyspark.sql import functions as F

from touchline.operators import model, quality
from touchline.operators.joins import not_in_flag


def test_constraint_violations(spark):
    players = frame(spark, "players", [
        dict(player_id=1, player_name="A", team_name="T", edition_id=1),
        dict(player_id=1, player_name="A", team_name="T", edition_id=1),
        dict(player_id=None, player_name="B", team_name="T", edition_id=1),
        dict(player_id=3, player_name=None, team_name="T", edition_id=1),
    ])
    rows = {(r.rule, r.key_value): r.rows for r in quality.constraint_violations({"players": players}).collect()}
    assert rows == {("duplicate_key", "1"): 2, ("null_key", None): 1, ("null_required", "3"): 1}
    clean = players.where(F.col("player_id") == 3).withColumn("player_name", F.lit("C"))
    assert quality.constraint_violations({"players": clean}).count() == 0


def test_orphan_rows_exact_match(spark):
    teams = frame(spark, "teams", [dict(team_id=1, team_name="Ösland"), dict(team_id=2, team_name="Varnia")])
    venues = frame(spark, "venues", [dict(stadium_id=1, stadium_name="Harbour Park", country="X")])
    fx = frame(spark, "fixtures", [
        match(1, "Osland", "Varnia", 1, 0, stadium="Harbour park"),
        match(1, "Osland", "Varnia", 1, 0, stadium="Harbour park"),
        match(2, "Varnia", "Ösland", 1, 0, stadium="Harbour Park"),
    ])
    rows = sorted(tuple(r) for r in quality.orphan_rows(fx, teams, venues).collect())
    assert rows == [(1, "home_team", "Osland"), (1, "stadium", "Harbour park")]


def test_not_in_semantics(spark):
    # child 1, 2, NULL against parents {1}, {1, NULL} and {}
    df = spark.createDataFrame(
        [(v, m, rows, nulls) for rows, nulls, members in ((1, 0, {1}), (2, 1, {1}), (0, 0, set()))
         for v in (1, 2, None) for m in [v in members if v is not None else None]],
        "v int, member boolean, parent_rows int, parent_nulls int",
    )
    out = df.select("v", "parent_rows", "parent_nulls",
                    not_in_flag(F.col("member"), F.col("parent_rows"), F.col("parent_nulls"), F.col("v")).alias("o"))
    got = {(r.parent_rows, r.parent_nulls, r.v): r.o for r in out.collect()}
    assert [v for (pr, pn, v), o in got.items() if (pr, pn) == (1, 0) and o] == [2]
    assert not any(o for (pr, pn, v), o in got.items() if (pr, pn) == (2, 1))
    assert sum(1 for (pr, pn, v), o in got.items() if pr == 0 and o) == 3


def test_reconcile_inner_and_full(spark):
    detail = spark.createDataFrame([("A", 1, 5), ("A", 1, 6), ("B", 1, 3), ("C", 1, 2)], "team string, edition_id long, shots int")
    control = spark.createDataFrame([("A", 1, 12.0), ("B", 1, 3.0), ("D", 1, 1.0)], "team string, edition_id long, shots double")
    inner = quality.reconcile_totals(detail, control, ["team", "edition_id"], "shots").collect()
    assert [(r.team, r.computed) for r in inner] == [("A", 11)]
    full = {r.team: r.status for r in quality.reconcile_totals(detail, control, ["team", "edition_id"], "shots", how="full").collect()}
    assert full == {"A": "mismatch", "C": "missing_control", "D": "missing_detail"}


def test_key_collisions_only_for_different_players(spark):
    players = frame(spark, "players", [
        dict(player_id=1, player_name="Tavo", team_name="T", edition_id=1),
        dict(player_id=2, player_name="Tavo Reis", team_name="T", edition_id=1),
        dict(player_id=3, player_name="Zévaro", team_name="T", edition_id=1),
        dict(player_id=4, player_name="Zevaro", team_name="T", edition_id=1),
        dict(player_id=4, player_name="Zevaro", team_name="T", edition_id=1),
        dict(player_id=5, player_name="Solo", team_name="T", edition_id=1),
        dict(player_id=5, player_name="Solo", team_name="T", edition_id=1),
    ])
    rows = [tuple(r) for r in quality.key_collisions(players).collect()]
    assert rows == [(1, "T", "ZEVARO", 2, 2, 3)]


def test_encoding_check(spark):
    teams = frame(spark, "teams", [dict(team_id=1, team_name="Ösland"), dict(team_id=2, team_name="Varnia")])
    # made-up rows; the third spells the name as mis-decoded UTF-8 on purpose
    fx = frame(spark, "fixtures", [match(1, "Ösland", "Varnia", 1, 0), match(2, "Osland", "Varnia", 1, 0),
                                   match(3, "Ã–sland", "Varnia", 1, 0)])
    rows = [tuple(r) for r in quality.encoding_check(teams, fx).collect()]
    assert rows == [("Ösland", "Osland", 1, 1, False)]


def test_one_sided_rows(spark):
    a = frame(spark, "attack_stats", [dict(player_name="Ana", team_name="T", match_no=1), dict(player_name="Bo", team_name="T", match_no=1)])
    d = frame(spark, "defencestats", [dict(player_name="ANA ", team_name="T", match_no=1), dict(player_name="Cy", team_name="T", match_no=1)])
    rows = sorted((r.side, r.name_key) for r in quality.one_sided_rows(a, d).collect())
    assert rows == [("attack", "BO"), ("defence", "CY")]


def test_profile_counts_variants(spark):
    goals = frame(spark, "goals", [dict(goal_no=i, goal_type=t, half="1") for i, t in
                                   enumerate(["Own goal", "Own Goal", "Own Goal", None, ""])])
    rows = {(r.value, r.rows, r.variants) for r in quality.profile_categories({"goals": (goals, ["goal_type"])}).collect()}
    assert rows == {("Own goal", 1, 2), ("Own Goal", 2, 2), (None, 1, 2), ("", 1, 2)}


def test_rows_not_in_both_null_modes(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "v int")

    def parent(vals):
        return spark.createDataFrame([(v,) for v in vals], "p int")

    def got(vals, mode):
        return sorted((r.v for r in quality.rows_not_in(child, "v", parent(vals), "p", mode).collect()), key=repr)

    assert got([1], "sql") == [2]
    assert got([1, None], "sql") == []
    assert got([], "sql") == sorted([1, 2, None], key=repr)
    assert got([1, 1], "sql") == [2]
    assert got([1], "strict") == sorted([2, None], key=repr)
    assert got([1, None], "strict") == sorted([2, None], key=repr)


def test_patch_by_key_is_idempotent(spark):
    from touchline.operators.clean import patch_by_key

    goals = spark.createDataFrame([(501, 71), (502, 71), (503, 72)], "goal_no long, match_no long")
    patches = spark.createDataFrame([(502, 75)], "goal_no long, match_no long")
    once = patch_by_key(goals, "goal_no", "match_no", patches)
    assert sorted(tuple(r) for r in once.collect()) == [(501, 71), (502, 75), (503, 72)]
    twice = patch_by_key(once, "goal_no", "match_no", patches)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_fk_report_counts_rows_without_parent(spark):
    children = spark.createDataFrame([(1, "x"), (1, "y"), (2, None), (3, "x"), (3, "x"), (None, "z")], "m long, p string")
    matches = spark.createDataFrame([(1,), (2,), (None,)], "m long")
    people = spark.createDataFrame([("x",), ("x",), ("Z",)], "p string")
    got = quality.fk_report({"match": (children, "m", matches, "m"), "person": (children, "p", people, "p"), "none": (children.limit(0), "m", matches, "m")})
    assert got.first().asDict() == {"match": 2, "person": 2, "none": 0}


def test_star_relationships(spark):
    fact = spark.createDataFrame([(1, "A"), (1, ""), (2, None), (4, "b"), (4, "B")], "m long, k string")
    objects = {
        "fact": fact, "empty": fact.limit(0),
        "matches": spark.createDataFrame([(1,), (2,), (3,)], "m long"),
        "people": spark.createDataFrame([("A",), ("A",), ("B",), (None,), (None,)], "k string"),
    }
    links = {"fact.m": "matches.m", "fact.k": "people.k", "empty.m": "matches.m"}
    got = {r.child: tuple(r)[1:] for r in quality.star_relationships(objects, links).collect()}
    assert got == {
        "fact.m": ("matches.m", 5, 0, 2, 0, False),
        "fact.k": ("people.k", 5, 1, 2, 1, False),
        "empty.m": ("matches.m", 0, 0, 0, 0, True),
    }


def test_goal_team_orphans(spark):
    teams = spark.createDataFrame([("Élan",), ("Boro",), ("Twin",), ("TWIN",)], "team_name string")
    goals = spark.createDataFrame([("Elan", "Boro"), ("Elan", "twin"), ("Élan", "Nowhere"), ("Boro", "Elan"), (None, "Boro")], "scored_for string, scored_ag string")
    got = {tuple(r) for r in quality.goal_team_orphans(goals, teams).collect()}
    assert got == {("scored_for", "Elan", "Élan", 2), ("scored_ag", "twin", None, 1), ("scored_ag", "Nowhere", None, 1), ("scored_ag", "Elan", "Élan", 1)}


def test_repaired_team_statistics(spark):
    fixtures = frame(spark, "fixtures", [match(1, "Élan", "Boro", 1, 0), match(2, "Élan", "Twin", 0, 0), match(3, "Boro", "Twin", 2, 2)])
    stats = frame(spark, "match_stats", [
        dict(match_no=1, team="Elan", possession=60, shots=9), dict(match_no=1, team="ELAN", possession=61), dict(match_no=1, team="Boro", possession=40),
        dict(match_no=2, team="ELAN", possession=11), dict(match_no=2, team="Élan", possession=55), dict(match_no=3, team="Élan", possession=1),
    ])
    fact = model.fact_team_match_repaired(fixtures, stats)
    got = {(r.match_no, r.team): (r.possession, r.shots, r.repaired) for r in fact.collect()}
    assert got == {
        (1, "Élan"): (61, None, True), (1, "Boro"): (40, None, False), (2, "Élan"): (55, None, False),
        (2, "Twin"): (None, None, False), (3, "Boro"): (None, None, False), (3, "Twin"): (None, None, False),
    }
    assert [tuple(r) for r in model.repair_coverage(fact).collect()] == [(1, 6, 4, 3)]
