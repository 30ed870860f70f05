"""Data-quality checks.  Each returns a DataFrame of evidence, empty when clean.

Checks run on whole tables.  Membership tests are equi-joins (anti, semi or
flag joins) against distinct parent values rather than ``NOT IN``, which
Spark can only plan as a broadcast nested-loop join.  Counts that several
checks need come from one aggregation pass per table; detail tables are
aggregated to the control table's grain before they are joined to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import sqltext
from touchline.functions.text import fold_accents, has_non_ascii, name_key
from touchline.operators.clean import canonical_by_key, distinct_by_player
from touchline.operators.joins import not_in_flag
from touchline.sources.schemas import SOURCES


def unpivot_columns(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), label: str | None = None) -> DataFrame:
    """Long form ``keep..., column_name, value`` of ``cols`` in one scan."""
    prefix = f"{label}." if label else ""
    structs = [
        F.struct(*[F.col(k).alias(k) for k in keep], F.lit(prefix + c).alias("column_name"),
                 F.col(c).cast("string").alias("value"))
        for c in cols
    ]
    return df.select(F.inline(F.array(*structs)))


def _one_row_per_name(values: Mapping[str, DataFrame], name_col: str, value_col: str) -> DataFrame:
    out = None
    for name, df in values.items():
        part = df.select(F.lit(name).alias(name_col), F.col(value_col))
        out = part if out is None else out.unionByName(part)
    return out


# --- keys -------------------------------------------------------------------

def _key_text(cols: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def constraint_violations(tables: Mapping[str, DataFrame], specs=SOURCES) -> DataFrame:
    """Every key value that breaks a primary key or NOT NULL rule.

    Rules: ``duplicate_key`` (a key value on more than one row, exact copies
    included), ``null_key`` (rows with a NULL key column; one row per table
    with NULL ``key_value``) and ``null_required`` (rows with a NULL required
    column, per key value).  One grouped pass per table finds all three.
    """
    out = None
    for name, df in tables.items():
        spec = specs[name]
        if not spec.key:
            continue
        key_null = F.lit(False)
        for k in spec.key:
            key_null = key_null | F.col(k).isNull()
        req_null = F.lit(False)
        for r in spec.required:
            req_null = req_null | F.col(r).isNull()
        per_key = (
            df.select(
                F.when(key_null, F.lit(None)).otherwise(_key_text(spec.key)).alias("key_value"),
                key_null.alias("__kn"),
                req_null.alias("__rn"),
            )
            .groupBy("key_value", "__kn")
            .agg(F.count("*").alias("rows"), F.count_if("__rn").alias("req_rows"))
        )
        rules = per_key.select(
            "key_value",
            F.inline(
                F.array(
                    F.struct(F.lit("duplicate_key").alias("rule"),
                             F.when(~F.col("__kn") & (F.col("rows") > 1), F.col("rows")).alias("n")),
                    F.struct(F.lit("null_key").alias("rule"),
                             F.when(F.col("__kn"), F.col("rows")).alias("n")),
                    F.struct(F.lit("null_required").alias("rule"),
                             F.when(F.col("req_rows") > 0, F.col("req_rows")).alias("n")),
                )
            ),
        ).where(F.col("n").isNotNull())
        part = rules.select(
            F.lit(name).alias("table_name"), "rule",
            F.when(F.col("rule") == "null_key", F.lit(None)).otherwise(F.col("key_value")).alias("key_value"),
            F.col("n").cast("bigint").alias("rows"),
        ).groupBy("table_name", "rule", "key_value").agg(F.sum("rows").cast("bigint").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


def key_uniqueness(checks: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per named key: rows considered, distinct non-NULL values, and whether unique.

    ``checks`` maps a key name to (DataFrame, key column).  Counts are exact.
    """
    out = None
    for name, (df, col) in checks.items():
        part = df.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.col(col)).alias("unique_keys"),
        ).select(F.lit(name).alias("key_name"), "row_count", "unique_keys")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("is_unique", F.col("row_count") == F.col("unique_keys"))


def key_collisions(players: DataFrame) -> DataFrame:
    """Name keys shared by different players of one squad (same edition and team)."""
    keyed = players.withColumn("name_key", name_key("player_name"))
    g = keyed.groupBy("edition_id", "team_name", "name_key").agg(
        F.count_distinct("player_name").alias("spellings"),
        F.count_distinct("player_id").alias("entities"),
        F.count("*").alias("rows"),
    )
    return g.where(F.col("entities") > 1).select(
        "edition_id", "team_name", "name_key", "spellings", "entities", "rows"
    )


# --- orphans and membership -------------------------------------------------

def orphan_rows(fixtures: DataFrame, teams: DataFrame, venues: DataFrame) -> DataFrame:
    """Raw match cells naming a team or stadium missing from its parent table.

    Exact, case-sensitive comparison; NULL cells are not reported.
    """
    cells = unpivot_columns(fixtures, ["home_team", "away_team", "stadium"], keep=["match_no"])
    cells = cells.where(F.col("value").isNotNull()).withColumn(
        "__kind", F.when(F.col("column_name") == "stadium", "stadium").otherwise("team")
    )
    parents = teams.select(F.lit("team").alias("__kind"), F.col("team_name").alias("value")).unionByName(
        venues.select(F.lit("stadium").alias("__kind"), F.col("stadium_name").alias("value"))
    ).where(F.col("value").isNotNull()).distinct()
    orphans = cells.join(parents, ["__kind", "value"], "left_anti")
    return orphans.select("match_no", "column_name", "value").distinct()


def rows_not_in(child: DataFrame, col: str, parent: DataFrame, parent_col: str, nulls: str = "sql") -> DataFrame:
    """Child rows whose ``col`` is missing from the parent column.

    ``nulls='sql'`` follows SQL ``NOT IN``: against an empty parent every
    row qualifies; otherwise a NULL child value, or any NULL in the parent,
    makes the test unknown and the row is not reported.  ``nulls='strict'``
    reports every row whose value has no equal parent value, NULL included.
    Both are an equi left join against the distinct parent values (never the
    nested-loop plan ``NOT IN`` produces); the parent's row and NULL counts
    are two numbers read once.
    """
    values = parent.select(F.col(parent_col).alias("__p"))
    keys = values.where(F.col("__p").isNotNull()).distinct().withColumn("__member", F.lit(True))
    flagged = child.join(keys, child[col] == keys["__p"], "left").withColumn(
        "__member", F.coalesce(F.col("__member"), F.lit(False))
    )
    if nulls == "strict":
        return flagged.where(~F.col("__member")).drop("__p", "__member")
    if nulls != "sql":
        raise ValueError("nulls must be 'sql' or 'strict'")
    summary = values.agg(F.count("*").alias("rows"), F.count_if(F.col("__p").isNull()).alias("nulls")).first()
    cond = not_in_flag(F.col("__member"), F.lit(summary["rows"]), F.lit(summary["nulls"]), F.col(col))
    return flagged.where(cond).drop("__p", "__member")


def orphan_count(goal_keys: DataFrame, player_keys: DataFrame, key: str = "scorer_key", parent_key: str = "player_key") -> DataFrame:
    """Rows of ``goal_keys`` and, in the same pass, those whose key has no parent.

    Rows are counted per key before the lookup, so a key held by many rows
    (a common name) crosses the join as one row per partition.
    """
    per_key = goal_keys.groupBy(F.col(key).alias("__c")).agg(F.count("*").alias("__n"))
    parents = player_keys.select(F.col(parent_key).alias("__p")).where(F.col("__p").isNotNull()).distinct()
    flagged = per_key.join(parents, per_key["__c"] == parents["__p"], "left")
    return flagged.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("__p").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("orphans"),
    )


def anti_count(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One-row count of non-NULL child values absent from the parent column.

    The child is counted per value first, so the anti join meets one row
    per distinct value however skewed the child is.  Both sides are by then
    placed by value, so a merge join moves nothing more, and no parent, however
    large, is collected to be broadcast.
    """
    p = parent.select(F.col(parent_col).alias("__p")).where(F.col("__p").isNotNull()).distinct()
    c = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("__c")).agg(F.count("*").alias("__n"))
    missing = c.join(p.hint("merge"), c["__c"] == p["__p"], "left_anti")
    return missing.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n"))


def fk_report(edges: Mapping[str, tuple[DataFrame, str, DataFrame, str]]) -> DataFrame:
    """One row with, per named edge, the count of child rows whose key has no parent.

    ``edges`` maps a name to (child, column, parent, column).  NULL child
    values are not counted.  The per-edge counts are stacked and pivoted
    into one row.
    """
    names = list(edges)
    long = _one_row_per_name(
        {n: anti_count(*edges[n]) for n in names}, "edge", "n"
    )
    return long.groupBy().pivot("edge", names).agg(F.first("n")).select(
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )


def star_relationships(objects: Mapping[str, DataFrame], links: Mapping[str, str]) -> DataFrame:
    """One row per link: unresolved children, and parents that are not unique.

    ``links`` maps a child ``object.column`` to its parent ``object.column``.
    NULL children are counted apart and are no orphans.  Every object is
    read once and counted per value, so a value held by many rows crosses the
    lookup as one row.
    """
    def counted(ends: Iterable[str], end: str) -> DataFrame:
        columns: dict[str, list[str]] = {}
        for name, column in (e.split(".") for e in dict.fromkeys(ends)):
            columns.setdefault(name, []).append(column)
        parts = []
        for name, cols in columns.items():
            cells = [F.struct(F.lit(f"{name}.{c}").alias(end), F.col(c).cast("string").alias("value")) for c in cols]
            parts.append(objects[name].select(F.inline(F.array(*cells))).groupBy(end, "value").agg(F.count("*").alias(f"{end}_rows")))
        return reduce(DataFrame.unionByName, parts)

    children, parents = counted(links, "child"), counted(links.values(), "parent").where("value IS NOT NULL")
    named = children.sparkSession.createDataFrame(list(links.items()), "child string, parent string")
    met = children.join(named, "child").join(parents, ["parent", "value"], "left")
    per_link = met.groupBy("child").agg(
        F.sum("child_rows").alias("child_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("child_rows"))).alias("null_children"),
        F.sum(F.when(F.col("value").isNotNull() & F.col("parent_rows").isNull(), F.col("child_rows"))).alias("orphans"),
    )
    repeated = parents.groupBy("parent").agg(F.count_if(F.col("parent_rows") > 1).alias("duplicate_parents"))
    counts = ("child_rows", "null_children", "orphans", "duplicate_parents")
    out = named.join(per_link, "child", "left").join(repeated, "parent", "left")
    out = out.select("child", "parent", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return out.withColumn("valid", (F.col("orphans") == 0) & (F.col("duplicate_parents") == 0))


def goal_team_orphans(goals: DataFrame, teams: DataFrame) -> DataFrame:
    """Team names of ``goals`` that the team table does not hold, with the spelling it has for them.

    ``goals`` holds distinct goals.  ``canonical`` is NULL if no team, or more
    than one, has the name key.  NULL names are left out.
    """
    named = unpivot_columns(goals, ["scored_for", "scored_ag"]).where("value IS NOT NULL")
    counted = named.groupBy("column_name", "value").agg(F.count("*").alias("goals"))
    missing = counted.join(teams.select(F.col("team_name").alias("value")), "value", "left_anti")
    known = missing.withColumn("map_key", name_key("value")).join(canonical_by_key(teams, "team_name"), "map_key", "left")
    return known.select("column_name", "value", "canonical", "goals")


def player_reference_resolution(refs: Mapping[str, DataFrame], players: DataFrame) -> DataFrame:
    """Per role: named references to players, and those no registered player answers.

    ``refs`` maps a role to rows of (edition_id, player_key); a reference
    resolves when a player of the same edition has that name key.
    References are counted per (role, edition, key) before the lookup, so a
    common name crosses the join once per partition, not once per row.
    """
    known = players.select("edition_id", name_key("player_name").alias("player_key")).distinct()
    known = known.withColumn("__known", F.lit(True))
    all_refs = _one_row_per_name(
        {role: df.select(F.struct("edition_id", "player_key").alias("__r")) for role, df in refs.items()},
        "role", "__r",
    ).select("role", "__r.edition_id", "__r.player_key")
    counted = all_refs.groupBy("role", "edition_id", "player_key").agg(F.count("*").alias("__n"))
    j = counted.join(known, ["edition_id", "player_key"], "left")
    return j.groupBy("role").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("__known").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("unresolved"),
    )


def join_coverage(ftm: DataFrame, by: str = "edition_id", probe: str = "possession") -> DataFrame:
    """Per group: rows, and rows the statistics join left without a value."""
    return ftm.groupBy(by).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(probe).isNull()).alias("unmatched"),
    )


def one_sided_rows(attack: DataFrame, defence: DataFrame, parts: int | None = None) -> DataFrame:
    """Distinct player-match rows whose (name key, match) the other file lacks.

    Each side is shuffled once, by (key, match) and into ``parts`` if given, which
    serves both the removal of copies and the join with the other side.
    """
    cols = ["player_name", "team_name", "match_no"]

    def side(df: DataFrame) -> DataFrame:
        return distinct_by_player(df.select(*cols), "name_key", "match_no", "player_name", parts)

    def found(df: DataFrame, name: str) -> DataFrame:
        row = F.struct(F.lit(name).alias("side"), *cols, "name_key")
        return side(df).select("name_key", "match_no", row.alias(name))

    both = found(attack, "attack").join(found(defence, "defence"), ["name_key", "match_no"], "full_outer")
    return both.where("attack IS NULL OR defence IS NULL").select(F.coalesce("attack", "defence").alias("row")).select(
        "row.side", "row.player_name", "row.team_name", "row.match_no", "row.name_key")


def player_file_team_orphans(files: Mapping[str, DataFrame], teams: DataFrame) -> DataFrame:
    """Player-file rows whose team is NULL or not a team name, per file and name.

    Rows are first counted per (file, team name), so only one row per
    distinct name meets the team lookups; ``canonical`` is the team whose
    name key the raw name shares.
    """
    counted = _one_row_per_name(files, "table_name", "team_name").groupBy("table_name", "team_name").agg(
        F.count("*").alias("rows")
    )
    names = teams.select(F.col("team_name").alias("__t")).distinct()
    with_member = counted.join(names, counted["team_name"] == names["__t"], "left")
    orphans = with_member.where(F.col("__t").isNull()).drop("__t")
    canon = canonical_by_key(teams, "team_name")
    out = orphans.join(
        canon, F.when(F.col("team_name").isNotNull(), name_key("team_name")) == canon["map_key"], "left"
    )
    return out.select("table_name", "team_name", "rows", F.col("canonical"))


def encoding_check(teams: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per accented team name: match rows naming it with and without accents.

    A row counts once per name and spelling even if both sides match.  The
    match side is first reduced to row counts per distinct name, so only
    those meet the (small) team lookup.
    """
    accented = teams.where(has_non_ascii("team_name")).select(
        "team_name", fold_accents("team_name").alias("plain")
    )
    lookup = accented.select(F.col("team_name"), F.col("team_name").alias("value"), F.lit(True).alias("__acc")).unionByName(
        accented.select(F.col("team_name"), F.col("plain").alias("value"), F.lit(False).alias("__acc"))
    )
    values = fixtures.select(F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("value"))
    per_value = values.where(F.col("value").isNotNull()).groupBy("value").agg(F.count("*").alias("n"))
    hits = per_value.join(lookup, "value").groupBy("team_name").agg(
        F.sum(F.when(F.col("__acc"), F.col("n"))).alias("acc"),
        F.sum(F.when(~F.col("__acc"), F.col("n"))).alias("pln"),
    )
    out = accented.join(hits, "team_name", "left")
    return out.select(
        "team_name", "plain",
        F.coalesce("acc", F.lit(0)).cast("bigint").alias("accented_rows"),
        F.coalesce("pln", F.lit(0)).cast("bigint").alias("plain_rows"),
    ).withColumn("ok", F.col("plain_rows") == 0)


def forbidden_values(goals: DataFrame, fixtures: DataFrame, teams: DataFrame, goal_types=("Own goal", "Free kick")) -> DataFrame:
    """Raw cells still holding a spelling that cleaning must remove.

    Goal types in ``goal_types``, and team cells in fixtures that are not a
    team name but share a team's name key.
    """
    g = goals.where(F.col("goal_type").isin(list(goal_types))).select(
        F.lit("goals").alias("table_name"), F.col("goal_no").alias("id"),
        F.lit("goal_type").alias("column_name"), F.col("goal_type").alias("value"),
    )
    cells = unpivot_columns(fixtures, ["home_team", "away_team", "winner"], keep=["match_no"])
    names = teams.select(F.col("team_name").alias("__t")).distinct()
    keys = teams.select(name_key("team_name").alias("__k")).distinct()
    f = (
        cells.where(F.col("value").isNotNull())
        .join(names, F.col("value") == F.col("__t"), "left_anti")
        .join(keys, name_key("value") == F.col("__k"), "left_semi")
        .select(F.lit("fixtures").alias("table_name"), F.col("match_no").alias("id"), "column_name", "value")
    )
    return g.unionByName(f).distinct()


# --- reconciliation ---------------------------------------------------------

def reconcile_totals(
    detail: DataFrame,
    control: DataFrame,
    keys: Sequence[str],
    measure: str,
    how: str = "inner",
) -> DataFrame:
    """Keys whose summed detail differs from the control total.

    Detail is aggregated to the control grain first, so the join meets one
    row per key on each side.  ``how='inner'`` skips keys missing on either
    side (and NULL totals); ``how='full'`` reports them too, comparing
    null-safely, with ``status`` ``missing_control``, ``missing_detail`` or
    ``mismatch``.
    """
    computed = detail.groupBy(*keys).agg(F.sum(F.col(measure).cast("bigint")).alias("computed"))
    official = control.select(*keys, F.col(measure).alias("official"))
    if how == "inner":
        j = computed.join(official, list(keys), "inner")
        return j.where(F.col("computed") != F.col("official")).select(*keys, "computed", "official")
    j = computed.join(official, list(keys), "full_outer")
    differs = ~F.col("computed").eqNullSafe(F.col("official"))
    status = (
        F.when(F.col("official").isNull(), "missing_control")
        .when(F.col("computed").isNull(), "missing_detail")
        .otherwise("mismatch")
    )
    return j.where(differs).select(*keys, "computed", "official", status.alias("status"))


def reconcile_by_name(
    fact: DataFrame,
    control: DataFrame,
    name: str = "player",
    measure: str = "goals",
    by: Sequence[str] = ("edition_id",),
    fact_key: str = "player_key",
) -> DataFrame:
    """Control rows whose official total differs from the fact summed under their name key.

    Every control row pairs with all fact rows of its group whose key equals
    the key of its name (namesakes add to each other); exact repeats of a
    control row count once.  The fact is summed per (key, group) first, so the
    join meets one row per key.  Control rows are shuffled once, by (key, group),
    which serves the removal of repeats, the join and the last sum.
    """
    place = [fact_key, *by]
    fsum = fact.groupBy(*place).agg(F.sum(F.col(measure).cast("bigint")).alias("__sum"))
    ctl = distinct_by_player(control, fact_key, by[0], name).select(name, *place, F.col(measure).alias("official"))
    j = ctl.join(fsum.hint("merge"), place, "inner")
    g = j.groupBy(*place, name, "official").agg(F.sum("__sum").cast("bigint").alias("computed"))
    return g.where(F.col("computed") != F.col("official")).select(name, *by, "computed", "official")


def reconcile_event_counts(parents: DataFrame, events: DataFrame, key: str = "match_no", event_id: str = "goal_no") -> DataFrame:
    """Matches whose recorded goal count differs from their final score.

    ``parents`` are distinct matches; ``events`` the raw goals.  Matches
    with a missing score are not reported.
    """
    scored = parents.where(F.col("htg").isNotNull() & F.col("atg").isNotNull()).select(
        key, (F.col("htg") + F.col("atg")).cast("bigint").alias("declared")
    )
    counted = events.select(key, event_id).distinct().groupBy(key).agg(F.count("*").alias("counted"))
    j = scored.join(counted, key, "left").withColumn("counted", F.coalesce("counted", F.lit(0)).cast("bigint"))
    return j.where(F.col("counted") != F.col("declared")).select(key, "counted", "declared")


# --- profiling and audits ---------------------------------------------------

def reconcile_player_events(fact_goals: DataFrame, attack: DataFrame) -> DataFrame:
    """Players whose goals or assists in a match differ between the goal fact and the player statistics.

    ``attack`` holds distinct rows.  Namesakes in one match are summed on both
    sides, blank names and own goals left out; a player missing on one side
    has 0 there.  Both sides are stacked and summed once, so no join is needed.
    """
    def events(key: str, metric: str, condition: Column) -> DataFrame:
        return fact_goals.where(condition).select("match_no", F.col(key).alias("player_key"), F.lit(metric).alias("metric"), F.lit(1).alias("n"))

    scored = ~F.coalesce("is_own_goal", F.lit(False))
    stats = attack.select("match_no", name_key("player_name").alias("player_key"), F.inline(F.array(*[
        F.struct(F.lit(f"stats_{c}").alias("metric"), F.col(c).alias("n")) for c in ("goals", "assists")])))
    rows = events("scorer_key", "event_goals", scored).unionByName(events("assist_key", "event_assists", F.lit(True))).unionByName(stats)
    sums = rows.where("player_key != ''").groupBy("match_no", "player_key").agg(*[
        F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("n"))), F.lit(0)).cast("bigint").alias(m)
        for m in ("event_goals", "stats_goals", "event_assists", "stats_assists")])
    return sums.where("event_goals != stats_goals OR event_assists != stats_assists")


def profile_categories(columns: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per (column, value): rows holding it, and spellings sharing its name key.

    ``columns`` maps a table label to (DataFrame, columns).  Each table is
    unpivoted in one scan; values are counted with partial aggregation, and
    the variants are counted over the distinct values only.
    """
    out = None
    for label, (df, cols) in columns.items():
        part = unpivot_columns(df, cols, label=label)
        out = part if out is None else out.unionByName(part)
    counted = out.groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    w = Window.partitionBy("column_name", name_key("value"))
    return counted.select("column_name", "value", "rows", F.count("*").over(w).alias("variants"))


def row_count_audit(fixtures_raw: DataFrame, fixtures: DataFrame, tables: Mapping[str, DataFrame],
                    per_edition: Mapping[str, int]) -> DataFrame:
    """Each raw table's row count against the size the tournament format implies.

    ``per_edition`` gives fixed sizes per edition (matches, players, team
    totals); team-match statistics are expected twice per distinct match and
    goals to equal the sum of the distinct matches' scores.
    """
    stats = fixtures.agg(
        F.count_distinct("edition_id").alias("editions"),
        F.count("*").alias("matches"),
        F.coalesce(F.sum(F.coalesce(F.col("htg"), F.lit(0)) + F.coalesce(F.col("atg"), F.lit(0))), F.lit(0)).alias("goals"),
    )
    expected = {
        "fixtures": F.col("editions") * per_edition.get("fixtures", 104),
        "match_stats": F.col("matches") * 2,
        "goals": F.col("goals"),
        "players": F.col("editions") * per_edition.get("players", 1248),
        "teamstats": F.col("editions") * per_edition.get("teamstats", 48),
    }
    exp = stats.select(
        F.inline(F.array(*[F.struct(F.lit(t).alias("table_name"), e.cast("bigint").alias("expected")) for t, e in expected.items()]))
    )
    actual = _one_row_per_name(
        {"fixtures": fixtures_raw.agg(F.count("*").alias("n")), **{t: df.agg(F.count("*").alias("n")) for t, df in tables.items()}},
        "table_name", "n",
    ).withColumnRenamed("n", "actual")
    return actual.join(exp, "table_name").select(
        "table_name", "actual", "expected", (F.col("actual") - F.col("expected")).alias("diff")
    )


# --- SQL restatements (DuckDB, over views named as the raw tables) ----------

ORPHAN_ROWS_SQL = """
SELECT DISTINCT match_no, column_name, value FROM (
  SELECT match_no, 'home_team' AS column_name, home_team AS value FROM fixtures
    WHERE home_team IS NOT NULL AND home_team NOT IN (SELECT team_name FROM teams)
  UNION ALL SELECT match_no, 'away_team', away_team FROM fixtures
    WHERE away_team IS NOT NULL AND away_team NOT IN (SELECT team_name FROM teams)
  UNION ALL SELECT match_no, 'stadium', stadium FROM fixtures
    WHERE stadium IS NOT NULL AND stadium NOT IN (SELECT stadium_name FROM venues))"""

KEY_UNIQUENESS_SQL = f"""
SELECT key_name, row_count, unique_keys, row_count = unique_keys AS is_unique FROM (
  SELECT 'fixtures.match_no' AS key_name, count(*) AS row_count, count(DISTINCT match_no) AS unique_keys FROM fixtures
  UNION ALL SELECT 'goals.goal_no', count(*), count(DISTINCT goal_no) FROM goals
  UNION ALL SELECT 'players.player_id', count(*), count(DISTINCT player_id) FROM players
  UNION ALL SELECT 'dim_players.player_key', count(*), count(DISTINCT k)
    FROM (SELECT {sqltext.key_sql('player_name')} AS k FROM (SELECT DISTINCT * FROM players)))"""

PLAYER_REFERENCE_RESOLUTION_SQL = f"""
WITH {sqltext.FACT_GOALS},
dm AS (SELECT DISTINCT match_no, edition_id, potm FROM fx),
p AS (SELECT DISTINCT edition_id, {sqltext.key_sql('player_name')} AS k FROM players),
r AS (SELECT 'scorer' AS role, edition_id, scorer_key AS k FROM fg_ed WHERE scorer_name IS NOT NULL
      UNION ALL SELECT 'assist', edition_id, assist_key FROM fg_ed WHERE assist_key IS NOT NULL
      UNION ALL SELECT 'player_of_the_match', edition_id, {sqltext.key_sql('potm')} FROM dm WHERE potm IS NOT NULL)
SELECT role, count(*) AS rows, count(*) FILTER (WHERE p.k IS NULL) AS unresolved
FROM r LEFT JOIN p ON p.edition_id = r.edition_id AND p.k = r.k GROUP BY role"""

ORPHAN_COUNT_SQL = f"""
WITH g AS (SELECT {sqltext.key_sql('scored_by')} AS k FROM (SELECT DISTINCT * FROM goals)),
p AS (SELECT DISTINCT {sqltext.key_sql('player_name')} AS k FROM players)
SELECT count(*) AS row_count, count(*) FILTER (WHERE p.k IS NULL) AS orphans FROM g LEFT JOIN p ON p.k = g.k"""

JOIN_COVERAGE_SQL = f"""
WITH {sqltext.FTM}
SELECT edition_id, count(*) AS row_count, count(*) FILTER (WHERE possession IS NULL) AS unmatched
FROM ftm GROUP BY 1"""

_SHOTS_BY_TEAM_SQL = """
WITH fx AS (SELECT DISTINCT match_no, edition_id FROM fixtures),
c AS (SELECT m.team, x.edition_id, sum(m.shots)::BIGINT AS computed
      FROM (SELECT DISTINCT * FROM match_stats) m JOIN fx x ON x.match_no = m.match_no GROUP BY 1, 2),
o AS (SELECT DISTINCT team, edition_id, shots AS official FROM (SELECT DISTINCT * FROM teamstats))"""

RECONCILE_TOTALS_SQL = f"""{_SHOTS_BY_TEAM_SQL}
SELECT c.team, c.edition_id, c.computed, o.official FROM c JOIN o ON o.team = c.team AND o.edition_id = c.edition_id
WHERE c.computed <> o.official"""

RECONCILE_TOTALS_FULL_SQL = f"""{_SHOTS_BY_TEAM_SQL}
SELECT coalesce(c.team, o.team) AS team, coalesce(c.edition_id, o.edition_id) AS edition_id, c.computed, o.official,
  CASE WHEN o.official IS NULL THEN 'missing_control' WHEN c.computed IS NULL THEN 'missing_detail' ELSE 'mismatch' END
    AS status
FROM c FULL OUTER JOIN o ON o.team = c.team AND o.edition_id = c.edition_id
WHERE c.computed IS DISTINCT FROM o.official"""

RECONCILE_BY_NAME_SQL = f"""
WITH {sqltext.FX}, {sqltext.FPM},
f AS (SELECT fpm.*, x.edition_id FROM fpm JOIN (SELECT DISTINCT match_no, edition_id FROM fx) x ON x.match_no = fpm.match_no)
SELECT p.player, p.edition_id, sum(f.goals)::BIGINT AS computed, p.goals AS official
FROM (SELECT DISTINCT * FROM playersstats) p
JOIN f ON f.edition_id = p.edition_id AND f.player_key = {sqltext.key_sql('p.player')}
GROUP BY p.player, p.edition_id, p.goals HAVING sum(f.goals) <> p.goals"""

ONE_SIDED_ROWS_SQL = f"""
WITH a AS (SELECT DISTINCT player_name, team_name, match_no, {sqltext.key_sql('player_name')} AS name_key FROM attack_stats),
d AS (SELECT DISTINCT player_name, team_name, match_no, {sqltext.key_sql('player_name')} AS name_key FROM defencestats)
SELECT 'attack' AS side, player_name, team_name, match_no, name_key FROM a
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.name_key = a.name_key AND d.match_no = a.match_no)
UNION ALL
SELECT 'defence', player_name, team_name, match_no, name_key FROM d
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.name_key = d.name_key AND a.match_no = d.match_no)"""

RECONCILE_EVENT_COUNTS_SQL = """
WITH fx AS (SELECT DISTINCT * FROM fixtures WHERE htg IS NOT NULL AND atg IS NOT NULL),
c AS (SELECT match_no, count(DISTINCT goal_no) AS counted FROM goals GROUP BY 1)
SELECT fx.match_no, coalesce(c.counted, 0) AS counted, (fx.htg + fx.atg)::BIGINT AS declared
FROM fx LEFT JOIN c ON c.match_no = fx.match_no WHERE coalesce(c.counted, 0) <> fx.htg + fx.atg"""

RECONCILE_PLAYER_EVENTS_SQL = f"""
WITH {sqltext.FACT_GOALS},
n AS (
  SELECT match_no, scorer_key AS player_key, 1 AS eg, 0 AS sg, 0 AS ea, 0 AS sa FROM fg WHERE is_own_goal IS NOT TRUE
  UNION ALL SELECT match_no, assist_key, 0, 0, 1, 0 FROM fg
  UNION ALL SELECT match_no, {sqltext.key_sql('player_name')}, 0, goals, 0, assists FROM (SELECT DISTINCT * FROM attack_stats))
SELECT match_no, player_key, sum(eg)::BIGINT AS event_goals, sum(sg)::BIGINT AS stats_goals, sum(ea)::BIGINT AS event_assists,
  sum(sa)::BIGINT AS stats_assists FROM n WHERE player_key <> '' GROUP BY ALL HAVING sum(eg) <> sum(sg) OR sum(ea) <> sum(sa)"""

PLAYER_FILE_TEAM_ORPHANS_SQL = f"""
WITH {sqltext.TEAM_MAP},
r AS (SELECT 'attack_stats' AS table_name, team_name FROM attack_stats
      UNION ALL SELECT 'defencestats', team_name FROM defencestats)
SELECT r.table_name, r.team_name, count(*) AS rows,
  CASE WHEN r.team_name IS NULL THEN NULL ELSE min(m.canonical) END AS canonical
FROM r LEFT JOIN team_map m ON m.k = {sqltext.key_sql('r.team_name')} AND r.team_name IS NOT NULL
WHERE r.team_name IS NULL OR r.team_name NOT IN (SELECT team_name FROM teams)
GROUP BY r.table_name, r.team_name"""

PROFILE_CATEGORIES_SQL = f"""
WITH v AS (
  SELECT 'fixtures.match_type' AS column_name, match_type AS value FROM fixtures
  UNION ALL SELECT 'fixtures.group_name', group_name FROM fixtures
  UNION ALL SELECT 'fixtures.result_in', result_in FROM fixtures
  UNION ALL SELECT 'fixtures.stadium', stadium FROM fixtures
  UNION ALL SELECT 'fixtures.referee', referee FROM fixtures
  UNION ALL SELECT 'goals.goal_type', goal_type FROM goals
  UNION ALL SELECT 'goals.half', half FROM goals
  UNION ALL SELECT 'players.playing_role', playing_role FROM players),
c AS (SELECT column_name, value, count(*) AS rows FROM v GROUP BY 1, 2)
SELECT column_name, value, rows,
  count(*) OVER (PARTITION BY column_name, {sqltext.key_sql('value')}) AS variants FROM c"""

KEY_COLLISIONS_SQL = f"""
SELECT edition_id, team_name, name_key, count(DISTINCT player_name) AS spellings, count(DISTINCT player_id) AS entities,
  count(*) AS rows
FROM (SELECT *, {sqltext.key_sql('player_name')} AS name_key FROM players)
GROUP BY 1, 2, 3 HAVING count(DISTINCT player_id) > 1"""

ENCODING_CHECK_SQL = f"""
WITH t AS (SELECT team_name, {sqltext.fold_sql('team_name')} AS plain FROM teams
           WHERE regexp_matches(team_name, '[^\\x00-\\x7F]'))
SELECT t.team_name, t.plain,
  (SELECT count(*) FROM fixtures f WHERE f.home_team = t.team_name OR f.away_team = t.team_name) AS accented_rows,
  (SELECT count(*) FROM fixtures f WHERE f.home_team = t.plain OR f.away_team = t.plain) AS plain_rows,
  (SELECT count(*) FROM fixtures f WHERE f.home_team = t.plain OR f.away_team = t.plain) = 0 AS ok
FROM t"""

FORBIDDEN_VALUES_SQL = f"""
WITH k AS (SELECT DISTINCT {sqltext.key_sql('team_name')} AS k FROM teams),
cells AS (SELECT match_no, 'home_team' AS column_name, home_team AS value FROM fixtures
          UNION ALL SELECT match_no, 'away_team', away_team FROM fixtures
          UNION ALL SELECT match_no, 'winner', winner FROM fixtures)
SELECT DISTINCT 'goals' AS table_name, goal_no AS id, 'goal_type' AS column_name, goal_type AS value FROM goals
WHERE goal_type IN ('Own goal', 'Free kick')
UNION
SELECT DISTINCT 'fixtures', match_no, column_name, value FROM cells
WHERE value IS NOT NULL AND value NOT IN (SELECT team_name FROM teams) AND {sqltext.key_sql('value')} IN (SELECT k FROM k)"""


def _violations_sql(table: str, key: list[str], required: list[str]) -> str:
    key_null = " OR ".join(f"{k} IS NULL" for k in key)
    key_text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in key)
    parts = [
        f"SELECT '{table}' AS table_name, 'duplicate_key' AS rule, {key_text} AS key_value, count(*) AS rows "
        f"FROM {table} WHERE NOT ({key_null}) GROUP BY {', '.join(key)} HAVING count(*) > 1",
        f"SELECT '{table}', 'null_key', NULL, count(*) FROM {table} WHERE {key_null} HAVING count(*) > 0",
    ]
    if required:
        req_null = " OR ".join(f"{r} IS NULL" for r in required)
        parts.append(
            f"SELECT '{table}', 'null_required', CASE WHEN {key_null} THEN NULL ELSE {key_text} END, count(*) "
            f"FROM {table} WHERE {req_null} GROUP BY 3"
        )
    return "\nUNION ALL ".join(parts)


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL ".join(
    _violations_sql(t, list(SOURCES[t].key), list(SOURCES[t].required))
    for t in ("teams", "venues", "fixtures", "goals", "players", "match_stats", "teamstats")
)

ROW_COUNT_AUDIT_SQL = """
WITH e AS (SELECT count(DISTINCT edition_id) AS editions FROM fixtures),
d AS (SELECT count(*) AS matches, coalesce(sum(coalesce(htg, 0) + coalesce(atg, 0)), 0) AS goals
      FROM (SELECT DISTINCT * FROM fixtures)),
a AS (SELECT 'fixtures' AS table_name, count(*) AS actual, (SELECT 104 * editions FROM e) AS expected FROM fixtures
      UNION ALL SELECT 'match_stats', count(*), (SELECT 2 * matches FROM d) FROM match_stats
      UNION ALL SELECT 'goals', count(*), (SELECT goals FROM d) FROM goals
      UNION ALL SELECT 'players', count(*), (SELECT 1248 * editions FROM e) FROM players
      UNION ALL SELECT 'teamstats', count(*), (SELECT 48 * editions FROM e) FROM teamstats)
SELECT table_name, actual, expected::BIGINT AS expected, (actual - expected)::BIGINT AS diff FROM a"""
