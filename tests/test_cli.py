"""The command-line runner lists every job and runs one."""

from __future__ import annotations

from touchline import __main__ as cli


def test_cli_knows_the_jobs():
    names = set(cli.jobs())
    assert {"win_rate_by_possession", "build_star_schema", "dashboard_refresh", "team_form"} <= names


def test_cli_writes_a_result(spark, small, scratch):
    assert cli.main(["headline_kpis", small, "--out", scratch]) == 0
    assert spark.read.parquet(scratch).count() == spark.read.parquet(f"{small}/fixtures.parquet").select("edition_id").distinct().count()
