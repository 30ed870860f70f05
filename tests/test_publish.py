"""Loading, publishing, reloading and merging through versioned stores."""

from __future__ import annotations

import pathlib

import pytest
from builders import frame, match
from pyspark.sql import functions as F

from touchline.plans import publish
from touchline.plans.star import PUBLISHED, Star
from touchline.plans.storage import VersionedStore
from touchline.sources.readers import SchemaMismatch, Sources, load_csv_typed, read_source
from touchline.sources.schemas import SOURCES


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_read_source_rejects_wrong_type(spark, small, scratch):
    goals = spark.read.parquet(f"{small}/goals.parquet").withColumn("half", F.lit(1))
    goals.write.parquet(f"{scratch}/goals.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, scratch, "goals", verify=True)


def test_read_source_rejects_missing_column(spark, small, scratch):
    spark.read.parquet(f"{small}/teams.parquet").drop("manager").write.parquet(f"{scratch}/teams.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, scratch, "teams", verify=True)


def test_csv_loads_by_position_and_fails_on_bad_values(spark, scratch):
    import os

    os.makedirs(scratch)
    path = os.path.join(scratch, "goals.csv")
    with open(path, "w", newline="") as f:
        f.write("GOAL_NO,Scored_For,scored_by,minute,half,assist,goal_type,scored_ag,match_no,logged_at\r\n")
        f.write("1,A,Ana,10,ET-1,,Regular,B,7,2031-06-01 18:10:00\r\n")
    rows = load_csv_typed(spark, path, SOURCES["goals"].schema).collect()
    assert rows[0].half == "ET-1" and rows[0].assist_by is None and rows[0].goal_no == 1
    bad = SOURCES["goals"].schema
    from pyspark.sql import types as T

    bad = T.StructType([T.StructField(f.name, T.IntegerType() if f.name == "half" else f.dataType) for f in bad.fields])
    with pytest.raises(Exception):
        load_csv_typed(spark, path, bad).collect()


def test_load_sources_writes_every_row(spark, small, scratch):
    store = VersionedStore(spark, scratch)
    version, report = publish.load_sources(spark, small, store)
    got = {r.table_name: r for r in report.collect()}
    assert set(got) == set(SOURCES)
    for name in SOURCES:
        assert got[name].rows == spark.read.parquet(f"{small}/{name}.parquet").count()
    assert got["teams"].accepted and not got["fixtures"].accepted
    assert got["attack_stats"].duplicate_keys == 0


def test_build_is_repeatable_and_all_or_nothing(spark, small, scratch):
    store = VersionedStore(spark, scratch)
    assert store.current() is None
    v1, c1 = publish.build_star_schema(spark, Sources(spark, small), store)
    first = {n: _rows(store.read(n, v1)) for n in ("dim_matches", "fact_goals", "dim_podium")}
    v2, c2 = publish.build_star_schema(spark, Sources(spark, small), store)
    assert store.current() == v2 and v1 != v2
    assert sorted(store.tables()) == sorted(PUBLISHED)
    for n, rows in first.items():
        assert _rows(store.read(n, v2)) == rows
    assert _rows(c1) == _rows(c2)


def test_failed_reload_keeps_previous_version(spark, small, scratch):
    store = VersionedStore(spark, scratch)
    good, _ = publish.build_star_schema(spark, Sources(spark, small), store)
    version, switched, report = publish.full_reload(spark, small, store)
    checks = {r.check_name: r for r in report.collect()}
    assert len(checks) == 9
    assert not switched and store.current() == good
    assert not checks["duplicate_player_key"].passed
    assert checks["team_fact_bad_match"].passed


def test_reload_switches_when_checks_pass(spark, scratch):
    import os

    src = os.path.join(scratch, "src")
    teams = frame(spark, "teams", [dict(team_id=1, team_name="Ösland"), dict(team_id=2, team_name="Varnia")])
    tables = {
        "teams": teams,
        "venues": frame(spark, "venues", [dict(stadium_id=1, stadium_name="Arena", country="X")]),
        "edition_history": frame(spark, "edition_history", [dict(year=2000, teams=32, matches=64, goals=160)]),
        "fixtures": frame(spark, "fixtures", [match(1, "Osland", "Varnia", 1, 0, stadium="ARENA")]),
        "match_stats": frame(spark, "match_stats", [dict(match_no=1, team="Ösland", possession=55),
                                                     dict(match_no=1, team="Varnia", possession=45)]),
        "goals": frame(spark, "goals", [dict(goal_no=1, scored_for="Ösland", scored_by="Ana", match_no=1,
                                             half="1", goal_type="Regular", scored_ag="Varnia")]),
        "players": frame(spark, "players", [dict(player_id=1, player_name="Ana", team_name="Ösland", edition_id=1)]),
        "attack_stats": frame(spark, "attack_stats", [dict(player_name="Ana", team_name="Ösland", match_no=1, goals=1)]),
        "defencestats": frame(spark, "defencestats", [dict(player_name="Ána", team_name="Ösland", match_no=1)]),
        "teamstats": frame(spark, "teamstats", [dict(team="Ösland", edition_id=1)]),
        "playersstats": frame(spark, "playersstats", [dict(player="Ana", team="Ösland", edition_id=1)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{src}/{name}.parquet")
    store = VersionedStore(spark, os.path.join(scratch, "star"))
    version, switched, report = publish.full_reload(spark, src, store)
    assert switched and store.current() == version
    assert all(r.passed for r in report.collect())
    assert store.read("fact_team_match").where("team = 'Ösland'").count() == 1


def test_merge_replaces_whole_editions(spark, small, scratch):
    def edition_sources(spark, root, even_only):
        keep = (F.col("edition_id") % 2 == 0) if even_only else None
        return publish.edition_batch(Sources(spark, root), keep)

    store = VersionedStore(spark, scratch)
    publish.build_star_schema(spark, edition_sources(spark, small, even_only=True), store)
    publish.merge_editions(spark, store, Star(edition_sources(spark, small, even_only=False)))
    once = {n: _rows(store.read(n)) for n in ("dim_matches", "fact_goals", "fact_player_match", "dim_players")}
    publish.merge_editions(spark, store, Star(edition_sources(spark, small, even_only=False)))
    for n, rows in once.items():
        assert _rows(store.read(n)) == rows
    full = Star(edition_sources(spark, small, even_only=False))
    for n in once:
        assert once[n] == _rows(getattr(full, n))


def _files(folder):
    return {str(p): p.stat().st_mtime_ns for p in pathlib.Path(folder).rglob("*.parquet")}


def test_merge_writes_only_the_groups_it_touches(spark, scratch, monkeypatch):
    monkeypatch.setattr(publish, "EDITIONS_PER_GROUP", 2)
    # Made-up editions 1 to 6 of one match and one goal each; the corrected batch holds edition 3 alone.
    def star(editions, score):
        tables = {
            "fixtures": [match(e, "Ösland", "Varnia", score, 0, edition_id=e) for e in editions],
            "goals": [dict(goal_no=e, match_no=e, scored_for="Ösland", scored_ag="Varnia", minute=score) for e in editions],
            "players": [dict(player_id=e, player_name=f"Ana {score}", edition_id=e) for e in editions],
            "teams": [dict(team_id=1, team_name="Ösland")], "venues": [], "edition_history": [], "match_stats": [],
            "attack_stats": [dict(player_name="Ana", match_no=e, goals=score) for e in editions], "defencestats": [],
        }
        sources = Sources(spark, "unused")
        for name, rows in tables.items():
            sources.override(name, frame(spark, name, rows))
        return Star(sources)

    store = VersionedStore(spark, scratch)
    version = publish.new_version()
    store.commit(version, publish.write_star(star(range(1, 7), 1), store, version))
    before, first = _files(scratch), version
    merged = publish.merge_editions(spark, store, star([3], 5))
    after = _files(scratch)
    assert {f: t for f, t in after.items() if f in before} == before
    written = {p.rsplit("stored_group=")[1].split("/")[0] for p in after if merged in p and "stored_group=" in p}
    assert written == {"1"}  # editions 2 and 3
    for name in publish.EDITION_SCOPED:
        assert {p.group for p in store.parts(merged) if p.table == name and p.stored == first} <= {0, 2, 3}
    fresh = VersionedStore(spark, scratch)
    assert {r.match_no: r.total_goals for r in fresh.read("dim_matches").collect()} == {1: 1, 2: 1, 3: 5, 4: 1, 5: 1, 6: 1}
    assert {r.match_no: r.minute for r in fresh.read("fact_goals").collect()} == {1: 1, 2: 1, 3: 5, 4: 1, 5: 1, 6: 1}
    assert fresh.read("fact_player_match").where("goals = 5").count() == 1 and fresh.read("fact_player_match").count() == 6
    assert fresh.read("dim_podium").count() == 0 and fresh.read("dim_matches", first).where("total_goals = 5").count() == 0


def test_merge_keeps_rows_of_no_known_match(spark, small, scratch):
    first = publish.edition_batch(Sources(spark, small), F.col("edition_id") <= 1)
    lost = first.raw("goals").limit(1).withColumns({"match_no": F.lit(-99).cast("long"), "goal_no": F.lit(-1).cast("long")})
    first.override("goals", first.raw("goals").unionByName(lost))
    store = VersionedStore(spark, scratch)
    publish.build_star_schema(spark, first, store)
    publish.merge_editions(spark, store, Star(publish.edition_batch(Sources(spark, small), F.col("edition_id") == 1)))
    assert store.read("fact_goals").where("match_no = -99").count() == 1


def test_load_sources_from_csv_matches_parquet(spark, small, scratch):
    import os

    csv_root = os.path.join(scratch, "csv")
    for name in SOURCES:
        read_source(spark, small, name).write.option("header", True).csv(f"{csv_root}/{name}.csv")
    v_csv, from_csv = publish.load_sources(spark, csv_root, VersionedStore(spark, os.path.join(scratch, "a")), fmt="csv")
    v_pq, from_pq = publish.load_sources(spark, small, VersionedStore(spark, os.path.join(scratch, "b")))
    assert _rows(from_csv) == _rows(from_pq)
    a = VersionedStore(spark, os.path.join(scratch, "a")).read("sources/goals", v_csv)
    b = VersionedStore(spark, os.path.join(scratch, "b")).read("sources/goals", v_pq)
    assert _rows(a) == _rows(b)


def test_stopped_reload_leaves_previous_version(spark, small, scratch):
    import os

    store = VersionedStore(spark, os.path.join(scratch, "star"))
    good, _ = publish.build_star_schema(spark, Sources(spark, small), store)
    before = _rows(store.read("dim_matches"))
    # a landing folder whose last table arrives with a wrongly typed column
    bad_root = os.path.join(scratch, "landing")
    for name in SOURCES:
        df = read_source(spark, small, name)
        if name == "playersstats":
            df = df.withColumn("goals", F.col("goals").cast("string"))
        df.write.parquet(f"{bad_root}/{name}.parquet")
    with pytest.raises(SchemaMismatch):
        publish.full_reload(spark, bad_root, store)
    assert store.current() == good
    assert _rows(store.read("dim_matches")) == before


def test_reload_failing_midway_leaves_previous_version(spark, small, scratch):
    import os

    store = VersionedStore(spark, os.path.join(scratch, "star"))
    good, _ = publish.build_star_schema(spark, Sources(spark, small), store)
    # made-up landing files: every table is fine except one unparsable goal total in the last one
    landing = os.path.join(scratch, "landing")
    for name in SOURCES:
        df = read_source(spark, small, name)
        if name == "playersstats":
            df = df.withColumn("goals", F.when(F.monotonically_increasing_id() == 0, F.lit("n/a"))
                               .otherwise(F.col("goals").cast("string")))
        df.write.option("header", True).csv(f"{landing}/{name}.csv")
    with pytest.raises(Exception):
        publish.full_reload(spark, landing, store, fmt="csv")
    assert store.current() == good
    assert sorted(store.tables()) == sorted(PUBLISHED)
