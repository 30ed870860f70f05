"""The star schema as one lazily built set of DataFrames.

``Star`` wires the cleaning and modelling operators together over one
``Sources``.  Every object is a lazy DataFrame built on first use, so a
measure that needs only the team-match fact plans only that branch, and
Catalyst prunes the columns the measure does not read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import clean, cube, model
from touchline.sources.readers import Sources

# The nine objects a published star holds: three dimensions, three facts,
# the podium and the three lookup tables readers join to.
PUBLISHED = (
    "dim_players",
    "dim_matches",
    "fact_team_match",
    "fact_player_match",
    "fact_goals",
    "dim_podium",
    "teams",
    "venues",
    "edition_history",
)


class Star:
    def __init__(self, sources: Sources):
        self.src = sources

    # cleaned inputs -------------------------------------------------------
    @cached_property
    def teams(self) -> DataFrame:
        return self.src.unique("teams")

    @cached_property
    def venues(self) -> DataFrame:
        return self.src.unique("venues")

    @cached_property
    def edition_history(self) -> DataFrame:
        return self.src.unique("edition_history")

    @cached_property
    def team_map(self) -> DataFrame:
        return clean.team_map(self.teams)

    @cached_property
    def venue_map(self) -> DataFrame:
        return clean.venue_map(self.venues)

    @cached_property
    def fixtures(self) -> DataFrame:
        """Distinct matches with canonical team and stadium names."""
        return clean.remap_values(
            self.src.unique("fixtures"), self.teams, self.venues, teams_map=self.team_map, venues_map=self.venue_map
        )

    @cached_property
    def match_editions(self) -> DataFrame:
        """(match_no, edition_id, match_type) of each distinct match."""
        return self.src.unique("fixtures").select("match_no", "edition_id", "match_type")

    @cached_property
    def goals_patched(self) -> DataFrame:
        return clean.patch_misfiled_goals(self.src.unique("goals"), self.src.unique("fixtures"))

    # published objects ----------------------------------------------------
    @cached_property
    def dim_players(self) -> DataFrame:
        return model.dim_players(self.src.unique("players"))

    @cached_property
    def dim_matches(self) -> DataFrame:
        fx = clean.clean_stadiums(self.src.unique("fixtures"), self.venues, mapping=self.venue_map)
        return model.dim_matches(fx)

    @cached_property
    def fact_team_match(self) -> DataFrame:
        return model.fact_team_match(self.fixtures, self.src.unique("match_stats"))

    @cached_property
    def fact_player_match(self) -> DataFrame:
        files = ("attack_stats", "defencestats")
        return model.fact_player_match(*map(self.src.raw, files), parts=clean.player_parts(self.src.spark, sum(map(self.src.rows, files))))

    @cached_property
    def fact_goals(self) -> DataFrame:
        return model.fact_goals(self.goals_patched)

    @cached_property
    def dim_podium(self) -> DataFrame:
        return model.dim_podium(self.fixtures)

    # facts with their edition ---------------------------------------------
    @cached_property
    def player_match_by_edition(self) -> DataFrame:
        """Player-match rows of known matches with a player key, plus edition_id."""
        fpm = self.fact_player_match.where(F.col("player_key").isNotNull())
        return fpm.join(self.match_editions, "match_no", "inner")

    @cached_property
    def player_views(self) -> DataFrame:
        """Each player's totals under each choice of team, position and stage."""
        rows = clean.clean_team_names(self.player_match_by_edition, self.teams, ("team_name",), mapping=self.team_map)
        named = rows.withColumnsRenamed({"team_name": "team", "match_type": "stage", "gk_saves": "saves"})
        return cube.player_views(named, self.src.raw("players"))

    @cached_property
    def goals_by_edition(self) -> DataFrame:
        """Goal-fact rows of known matches, plus edition_id."""
        return self.fact_goals.join(
            self.match_editions.select("match_no", "edition_id"), "match_no", "inner"
        )

    def objects(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in PUBLISHED}
