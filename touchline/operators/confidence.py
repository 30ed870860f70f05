"""How far the win rates by possession can be trusted.

A band with few matches can show any rate by chance.  The interval tells what
rates the band would get if the matches were drawn anew from those played.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.bands import POSSESSION_BANDS, range_band

DRAWINGS = 40_000
SCHEMA = "band string, decided long, wins long, win_rate double, low double, high double"


def redrawn_rates(kinds: pd.DataFrame, matches: int, drawings: int = DRAWINGS, seed: int = 0) -> np.ndarray:
    """Win rates of ``drawings`` times ``matches`` matches drawn with replacement; none for a drawing without a decided side.

    ``kinds`` counts the matches (``n``) with the same numbers of decided and won
    sides.  How many of each kind a drawing holds is multinomial, so no match is
    ever drawn by itself.
    """
    others = max(0, matches - kinds["n"].sum())
    drawn = np.random.default_rng(seed).multinomial(matches, np.append(kinds["n"], others) / (kinds["n"].sum() + others), drawings)[:, :-1]
    decided = drawn @ kinds["decided"].to_numpy()
    return np.sort((drawn @ kinds["wins"].to_numpy())[decided > 0] / decided[decided > 0])


def possession_confidence(ftm: DataFrame, matches: int, bands=POSSESSION_BANDS, share: float = 0.95) -> DataFrame:
    """Win rate of each possession band with the middle ``share`` of its redrawn rates (``low``, ``high``).

    ``matches`` is how many matches are drawn: all that were played.  A match
    brings both its sides, since one side's win is the other's loss.  The facts
    are reduced to a handful of rows for each band before anything is drawn.
    """
    rows = ftm.where("possession IS NOT NULL").select("match_no", range_band("possession", bands).alias("band"), "outcome").where("band IS NOT NULL")
    sides = rows.groupBy("band", "match_no").agg(
        F.count_if(F.col("outcome") != "Draw").alias("decided"), F.count_if(F.col("outcome") == "Win").alias("wins"))
    kinds = sides.groupBy("band", "decided", "wins").agg(F.count("*").alias("n"))

    def interval(band: pd.DataFrame) -> pd.DataFrame:
        decided, wins = int((band["decided"] * band["n"]).sum()), int((band["wins"] * band["n"]).sum())
        low = high = rate = None
        if decided:
            rate, rates = wins / decided, redrawn_rates(band, matches)
            low, high = np.quantile(rates, [(1 - share) / 2, (1 + share) / 2], method="nearest")
        return pd.DataFrame([(band["band"].iloc[0], decided, wins, rate, low, high)], columns=["band", "decided", "wins", "win_rate", "low", "high"])

    return kinds.groupBy("band").applyInPandas(interval, SCHEMA)
