"""Every query with a SQL restatement matches it on the smallest tables."""

from __future__ import annotations

import pytest
from oracle_compare import compare

from touchline import queries as jobs
from touchline.oracles import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, small, name):
    ok, msg = compare(getattr(jobs, name)(spark, small), ORACLE_SQL[name], small)
    assert ok, msg
