"""A log of every cell that cleaning changes, which can be replayed and undone.

Cleaning must not patch silently: whoever owns the source wants to see what
was changed, and whoever doubts a repair wants to take it back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import sqltext
from touchline.functions.text import title_case
from touchline.operators import clean

LOG_COLUMNS = ("table_name", "row_id", "column_name", "old_value", "new_value")


def cell_changes(df: DataFrame, table_name: str, row_id: str, cells: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """One row for each of ``cells`` (column name: value before, value after) that differs.

    Values are compared exactly, so a change of case or accents alone counts,
    and logged as text.  One scan, whatever the number of columns.
    """
    changes = F.array(*[
        F.struct(F.lit(c).alias("column_name"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))
        for c, (old, new) in cells.items()
    ])
    changed = F.filter(changes, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return df.select(F.lit(table_name).alias("table_name"), F.col(row_id).alias("row_id"), F.inline(changed)).select(*LOG_COLUMNS)


def repair_log(fixtures: DataFrame, goals: DataFrame, teams: DataFrame, venues: DataFrame) -> DataFrame:
    """What cleaning changes in distinct matches and goals.

    In matches: team names and stadiums spelled otherwise than in their
    tables.  In goals: match numbers of misfiled goals, and the case of goal
    types.
    """
    names = (*clean.TEAM_COLUMNS, "stadium")
    with_raw = fixtures.select("*", *[F.col(c).alias(f"__raw_{c}") for c in names])
    matches = cell_changes(
        clean.remap_values(with_raw, teams, venues), "fixtures", "match_no", {c: (F.col(f"__raw_{c}"), F.col(c)) for c in names})
    patched = cell_changes(clean.patch_misfiled_goals(goals, fixtures), "goals", "goal_no", {
        "match_no": (F.col("match_no_before"), F.col("match_no")), "goal_type": (F.col("goal_type"), title_case("goal_type")),
    })
    return matches.unionByName(patched)


def replay(df: DataFrame, log: DataFrame, table_name: str, row_id: str, columns: Sequence[str], undo: bool = False) -> DataFrame:
    """``df`` with the logged changes of its ``columns`` made, or taken back with ``undo``.

    Cells that the log does not name stay as they are, so replaying twice
    changes nothing more.
    """
    value = "old_value" if undo else "new_value"
    changes = log.where(F.col("table_name") == table_name).groupBy(F.col("row_id").alias("__row")).agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", value))).alias("__values"))
    types = {f.name: f.dataType for f in df.schema.fields}
    made = {
        c: F.when(F.map_contains_key("__values", F.lit(c)), F.try_element_at("__values", F.lit(c)).cast(types[c])).otherwise(F.col(c))
        for c in columns
    }
    joined = df.join(changes, F.col(row_id) == F.col("__row"), "left")
    return joined.select(*[made.get(c, F.col(c)).alias(c) for c in df.columns])


# --- SQL restatement (DuckDB, over views named as the raw tables) -----------

_MATCH_CELLS_SQL = " UNION ALL ".join(
    f"SELECT 'fixtures' AS table_name, c.match_no AS row_id, '{c}' AS column_name, f.{c} AS old_value, c.{c} AS new_value "
    "FROM fxc c JOIN fx f USING (match_no)" for c in (*clean.TEAM_COLUMNS, "stadium"))

REPAIR_LOG_SQL = f"""
WITH {sqltext.CLEAN_FIXTURES}, {sqltext.PATCHED},
cells AS ({_MATCH_CELLS_SQL}
  UNION ALL SELECT 'goals', goal_no, 'match_no', match_no_before::VARCHAR, new_match_no::VARCHAR FROM patched
  UNION ALL SELECT 'goals', goal_no, 'goal_type', goal_type, {sqltext.title_sql('goal_type')} FROM patched)
SELECT * FROM cells WHERE old_value <> new_value"""
