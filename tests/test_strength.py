"""Strengths adjusted for the schedule."""

from __future__ import annotations

import pytest
from builders import frame, match
from pyspark.sql import functions as F

from touchline.operators.strength import schedule_adjusted_strength
from touchline.plans.star import Star
from touchline.sources.readers import Sources


def test_two_groups_that_never_met(spark):
    # a beats b by 3 and c by 3, b and c draw: a stands 3 above both, and the mean is 0, so a = 2, b = c = -1.
    # x beats y by 1 and then loses by 3: y stands 1 above x on average, so x = -0.5.
    games = [match(1, "a", "b", 3, 0), match(2, "c", "a", 1, 4), match(3, "b", "c", 1, 1), match(4, "x", "y", 1, 0), match(5, "y", "x", 3, 0),
             match(6, "a", "y", None, None), match(7, "b", "a", 2, 0, edition_id=2)]
    got = {(r.edition_id, r.team): (r.matches, r.mean_goal_diff, r.strength) for r in schedule_adjusted_strength(frame(spark, "fixtures", games)).collect()}
    expected = {(1, "a"): (2, 3, 2), (1, "b"): (2, -1.5, -1), (1, "c"): (2, -1.5, -1), (1, "x"): (2, -1, -0.5), (1, "y"): (2, 1, 0.5),
                (2, "a"): (1, -2, -1), (2, "b"): (1, 2, 1)}
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=1e-9)


def test_strength_is_mean_goal_difference_plus_the_opponents_strength(spark, small):
    fixtures = Star(Sources(spark, small)).fixtures
    strengths = {(r.edition_id, r.team): r for r in schedule_adjusted_strength(fixtures).collect()}
    met = {key: [] for key in strengths}
    for r in fixtures.where("htg + atg IS NOT NULL").collect():
        met[r.edition_id, r.home_team].append(r.away_team)
        met[r.edition_id, r.away_team].append(r.home_team)
    for (edition, team), r in strengths.items():
        opponents = [strengths[edition, t].strength for t in met[edition, team]]
        assert r.matches == len(opponents) and r.strength == pytest.approx(r.mean_goal_diff + sum(opponents) / len(opponents), abs=1e-6)
    swapped = fixtures.withColumns({"home_team": F.col("away_team"), "away_team": F.col("home_team"), "htg": F.col("atg"), "atg": F.col("htg")})
    for r in schedule_adjusted_strength(swapped).collect():
        assert r.strength == pytest.approx(strengths[r.edition_id, r.team].strength, abs=1e-6)
