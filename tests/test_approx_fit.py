"""Approximate profiles against exact counts, and the possession model against Newton's method."""

from __future__ import annotations

import math

import duckdb
import numpy as np

from touchline import queries as jobs


def _duck(small, sql):
    con = duckdb.connect()
    for t in ("fixtures", "goals", "attack_stats", "defencestats"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_category_profile_within_tolerance(spark, small):
    got = {r.column_name: r for r in jobs.approx_category_profile(spark, small).collect()}
    cols = [("fixtures", "stadium"), ("fixtures", "referee"), ("fixtures", "potm"), ("goals", "scored_by"),
            ("goals", "goal_type"), ("attack_stats", "player_name"), ("defencestats", "player_name")]
    assert set(got) == {f"{t}.{c}" for t, c in cols}
    for t, c in cols:
        rows, non_null, distinct = _duck(small, f"SELECT count(*), count({c}), count(DISTINCT {c}) FROM {t}")[0]
        r = got[f"{t}.{c}"]
        assert (r.rows, r.non_null) == (rows, non_null)
        assert abs(r.distinct_values - distinct) <= 0.05 * distinct


def test_goal_minute_quantiles_rank_error(spark, small):
    minutes = sorted(m for (m,) in _duck(small, "SELECT minute FROM (SELECT DISTINCT * FROM goals) WHERE minute IS NOT NULL"))
    n = len(minutes)
    for r in jobs.approx_goal_minute_quantiles(spark, small).collect():
        below = sum(1 for m in minutes if m < r.minute)
        at_most = sum(1 for m in minutes if m <= r.minute)
        assert below <= (r.q + 0.01) * n and at_most >= (r.q - 0.01) * n
        assert r.minute in minutes


def test_possession_model_matches_newton(spark, small):
    got = {r.term: r.value for r in jobs.possession_win_model(spark, small).collect()}
    ftm = jobs.fact_team_match(spark, small).where("outcome <> 'Draw' AND possession IS NOT NULL")
    data = np.array([(r.possession, 1.0 if r.outcome == "Win" else 0.0) for r in ftm.collect()])
    x = np.column_stack([np.ones(len(data)), data[:, 0]])
    y = data[:, 1]
    beta = np.zeros(2)
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-x @ beta))
        grad = x.T @ (y - p)
        hess = x.T @ (x * (p * (1 - p))[:, None])
        beta = beta + np.linalg.solve(hess, grad)
    for term, exact in (("intercept", beta[0]), ("slope", beta[1])):
        assert math.isclose(got[term], exact, rel_tol=1e-3, abs_tol=1e-4), (term, got[term], exact)
    p = 1.0 / (1.0 + np.exp(-(got["intercept"] + got["slope"] * data[:, 0])))
    assert abs(p.mean() - y.mean()) < 1e-4


def test_distinct_player_keys_within_tolerance(spark, small):
    got = {r.edition_id: r for r in jobs.approx_distinct_player_keys(spark, small).collect()}
    fpm = jobs.player_match_rows(spark, small)
    assert set(got) == {r.edition_id for r in fpm.select("edition_id").distinct().collect()}
    for e, r in got.items():
        rows = fpm.where(f"edition_id = {e}")
        keys = rows.select("player_key").distinct().count()
        assert r.rows == rows.count()
        assert abs(r.distinct_keys - keys) <= 0.05 * keys
