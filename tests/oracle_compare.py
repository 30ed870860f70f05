"""Run a query in Spark and its SQL restatement in DuckDB; compare the rows.

Rows are compared as multisets after normalising numbers (decimals and
doubles to rounded floats) and timestamps, with columns matched by name.
"""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "teams", "venues", "edition_history", "fixtures", "match_stats", "goals", "players",
    "attack_stats", "defencestats", "teamstats", "playersstats", "goal_reports",
)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def normalise(cols: list[str], rows, order: list[str]) -> Counter:
    idx = [cols.index(c) for c in order]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def compare(spark_df, sql: str, root: str) -> tuple[bool, str]:
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(sql, root)
    if sorted(s_cols) != sorted(d_cols):
        return False, f"columns differ: spark {s_cols} sql {d_cols}"
    a, b = normalise(s_cols, s_rows, s_cols), normalise(d_cols, d_rows, s_cols)
    if a == b:
        return True, f"{len(s_rows)} rows equal"
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return False, (f"spark {len(s_rows)} rows, sql {len(d_rows)} rows; "
                   f"only in spark {only_s}; only in sql {only_d}")
