"""Team ratings that take the strength of the opponents into account.

A team that wins by three against weak opponents is not better than one that
wins by one against strong ones.  The strengths of an edition are those whose
differences fit the goal differences of its matches best, by least squares.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.model import unpivot_sides

SCHEMA = "edition_id long, team string, matches long, mean_goal_diff double, strength double"


def least_squares_strengths(games: np.ndarray, goal_diff: np.ndarray) -> np.ndarray:
    """Strengths from ``games[i, j]``, games of team i against j, and each team's summed goal difference.

    Each team's games times its strength, less the strengths of its
    opponents, must equal its goal difference.  Teams in groups that never
    met each other leave the level of each group open; the solution with the
    least squares puts every group's mean at 0.
    """
    equations = np.diag(games.sum(axis=1)) - games
    return np.linalg.lstsq(equations, goal_diff, rcond=None)[0]


def schedule_adjusted_strength(fixtures: DataFrame) -> DataFrame:
    """Matches, mean goal difference and strength of every team of an edition.

    ``fixtures`` holds distinct matches with cleaned team names; those
    without a score or a team are left out.  Matches are summed by pair of teams before
    an edition comes together, so what one task solves depends on the number
    of teams in the team table, not on the number of matches.  Home and away
    count alike.
    """
    played = fixtures.dropna(subset=["htg", "atg", "home_team", "away_team"])
    sides = unpivot_sides(played, ["edition_id"])
    pairs = sides.groupBy("edition_id", "team", "opponent").agg(
        F.count("*").alias("games"), F.sum(F.col("goals_for") - F.col("goals_against")).alias("goal_diff"))

    def solve(edition: pd.DataFrame) -> pd.DataFrame:
        teams = pd.Index(sorted(edition["team"].unique()))
        own, other = teams.get_indexer(edition["team"]), teams.get_indexer(edition["opponent"])
        games, goal_diff = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
        np.add.at(games, (own, other), edition["games"])
        np.add.at(goal_diff, own, edition["goal_diff"])
        matches = games.sum(axis=1)
        return pd.DataFrame({
            "edition_id": edition["edition_id"].iloc[0], "team": teams, "matches": matches.astype("int64"),
            "mean_goal_diff": goal_diff / matches, "strength": least_squares_strengths(games, goal_diff),
        })

    return pairs.groupBy("edition_id").applyInPandas(solve, SCHEMA)
