"""Small made-up tables in the source schemas, for unit tests."""

from __future__ import annotations

import datetime
import decimal

from pyspark.sql import types as T

from touchline.sources.schemas import SOURCES

KICKOFF = datetime.datetime(2031, 6, 1, 18, 0)


def frame(spark, name: str, rows: list[dict]):
    """A DataFrame of ``rows`` in the declared schema of source ``name``; absent fields are NULL."""
    spec = SOURCES[name]

    def cell(field, v):
        if v is not None and isinstance(field.dataType, T.DecimalType):
            return decimal.Decimal(str(v))
        return v

    data = [tuple(cell(f, r.get(f.name)) for f in spec.schema.fields) for r in rows]
    return spark.createDataFrame(data, spec.schema)


def match(match_no, home, away, htg, atg, winner=None, edition_id=1, group="A", result_in="FT", stadium="Arena",
          match_type=None, **extra):
    if match_type is None:
        match_type = "Group Stage" if len(group) == 1 else "Knockouts"
    if winner is None and htg is not None and atg is not None:
        winner = home if htg > atg else away if atg > htg else "Draw"
    row = dict(match_no=match_no, edition_id=edition_id, season=2031, match_type=match_type, group_name=group,
               home_team=home, htg=htg, atg=atg, away_team=away, winner=winner, potm="Someone",
               stadium=stadium, city="City", referee="Ref", result_in=result_in, kickoff=KICKOFF)
    row.update(extra)
    return row
