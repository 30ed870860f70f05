"""Declared schemas, keys and NOT NULL rules of the eleven raw source tables.

The schema is fixed and declared up front; nothing is inferred.  Keys are the
declared primary keys (``None`` where a table has no key); ``required`` lists
the columns declared NOT NULL besides the key.  ``copies_by`` names the
columns whose equal values identify exact copies of one row, which lets a
de-duplication shuffle on the key instead of on every column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("DECIMAL"):
        p, s = name[len("DECIMAL(") : -1].split(",")
        return T.DecimalType(int(p), int(s))
    return _TYPES[name]


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(";"):
        col, typ = part.split()
        fields.append(T.StructField(col, _type(typ), True))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] | None
    required: tuple[str, ...] = ()
    copies_by: tuple[str, ...] | None = None
    rows_unique: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SOURCES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        TableSpec(
            "teams",
            _schema("team_id BIGINT;team_name STRING;manager STRING"),
            ("team_id",),
            ("team_name",),
            ("team_id",),
            True,
        ),
        TableSpec(
            "venues",
            _schema("stadium_id BIGINT;stadium_name STRING;city STRING;country STRING"),
            ("stadium_id",),
            ("stadium_name",),
            ("stadium_id",),
            True,
        ),
        TableSpec(
            "edition_history",
            _schema(
                "year INT;host_country STRING;champion STRING;teams INT;matches INT;"
                "goals INT;goals_per_match DECIMAL(5,3);draw_pct DECIMAL(5,4)"
            ),
            ("year",),
            (),
            ("year",),
            True,
        ),
        TableSpec(
            "fixtures",
            _schema(
                "match_no BIGINT;edition_id BIGINT;season INT;match_type STRING;"
                "group_name STRING;home_team STRING;htg INT;atg INT;away_team STRING;"
                "winner STRING;potm STRING;stadium STRING;city STRING;referee STRING;"
                "result_in STRING;kickoff TIMESTAMP"
            ),
            ("match_no",),
            (),
            ("match_no",),
        ),
        TableSpec(
            "match_stats",
            _schema(
                "match_no BIGINT;team STRING;possession INT;xg DECIMAL(5,2);shots INT;"
                "on_target INT;bcm INT;yellow_c INT;red_c INT;fouls INT"
            ),
            ("match_no", "team"),
            (),
            ("match_no", "team"),
        ),
        TableSpec(
            "goals",
            _schema(
                "goal_no BIGINT;scored_for STRING;scored_by STRING;minute INT;half STRING;"
                "assist_by STRING;goal_type STRING;scored_ag STRING;match_no BIGINT;"
                "logged_at TIMESTAMP"
            ),
            ("goal_no",),
            (),
            ("goal_no",),
        ),
        TableSpec(
            "players",
            _schema(
                "player_id BIGINT;player_name STRING;player_age INT;playing_role STRING;"
                "team_name STRING;edition_id BIGINT"
            ),
            ("player_id",),
            ("player_name",),
            ("player_id",),
        ),
        TableSpec(
            "attack_stats",
            _schema(
                "player_name STRING;team_name STRING;match_no BIGINT;goals INT;assists INT;"
                "xg DECIMAL(5,2);bcm INT;dribbles INT;chances_created INT"
            ),
            None,
        ),
        TableSpec(
            "defencestats",
            _schema(
                "player_name STRING;team_name STRING;match_no BIGINT;tackles INT;"
                "recoveries INT;gk_saves INT"
            ),
            None,
        ),
        TableSpec(
            "teamstats",
            _schema(
                "team STRING;edition_id BIGINT;matches INT;goals INT;avg_pos DECIMAL(5,2);"
                "xg DECIMAL(6,2);shots DECIMAL(6,1);on_target DECIMAL(6,1);bcm DECIMAL(6,1);"
                "yellow_c DECIMAL(6,1);red_c DECIMAL(6,1);fouls DECIMAL(6,1)"
            ),
            ("team", "edition_id"),
            (),
            ("edition_id", "team"),
        ),
        TableSpec(
            "playersstats",
            _schema(
                "player STRING;player_position STRING;team STRING;edition_id BIGINT;"
                "goals DECIMAL(6,1);assists DECIMAL(6,1);xg DECIMAL(6,2);tackles DECIMAL(6,1);"
                "recoveries DECIMAL(6,1);saves DECIMAL(6,1)"
            ),
            None,
        ),
    )
}

# Tables beside the eleven sources of the star: goals as the match officials typed them.
GOAL_REPORTS = TableSpec(
    "goal_reports",
    _schema("report_no BIGINT;match_no BIGINT;team STRING;scored_by STRING;assist_by STRING"),
    ("report_no",),
    copies_by=("report_no",),
)
TABLES: dict[str, TableSpec] = {**SOURCES, GOAL_REPORTS.name: GOAL_REPORTS}
