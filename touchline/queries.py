"""Named jobs over a folder of raw source tables.

Each function takes ``(spark, root)``, where ``root`` holds one Parquet
file per source table, and returns the job's result as a DataFrame.  The
functions only wire sources to operators; the work lives in
``touchline.operators`` and ``touchline.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.text import name_key
from touchline.operators import approx, clean, confidence, cube, fit, measures, model, quality, repairs, resolution, strength
from touchline.plans import dashboard, intake, publish
from touchline.plans.star import Star
from touchline.plans.storage import VersionedStore, fresh_dir
from touchline.sources.readers import Sources


def _star(spark: SparkSession, root: str) -> Star:
    return Star(Sources(spark, root))


# --- cleaning ---------------------------------------------------------------

def add_name_key(spark: SparkSession, root: str) -> DataFrame:
    """Every attacking appearance row with the name key of its player."""
    a = Sources(spark, root).raw("attack_stats")
    return clean.add_name_key(a.select("player_name", "team_name", "match_no"), "player_name")


def remap_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct matches with canonical team and stadium names, and cells changed."""
    s = Sources(spark, root)
    out = clean.remap_values(s.unique("fixtures"), s.unique("teams"), s.unique("venues"), with_changes=True)
    cleaned = publish.write_table(spark, out, "fixtures_clean")
    return cleaned.select("match_no", "home_team", "away_team", "winner", "stadium", "changed")


def normalize_case(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct goal's raw and title-cased goal type."""
    g = Sources(spark, root).unique("goals").select("goal_no", F.col("goal_type").alias("goal_type_raw"))
    return g.withColumn("goal_type", F.col("goal_type_raw")).transform(
        lambda df: clean.normalize_case(df, ["goal_type"])
    )


def patch_misfiled_goals(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct goal's match number before and after the misfiling patch."""
    st = _star(spark, root)
    patched = publish.write_table(spark, st.goals_patched, "goals_patched")
    return patched.select("goal_no", "match_no_before", "match_no", "patched")


def repair_log(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of the match and goal tables that cleaning changes, before and after."""
    s = Sources(spark, root)
    log = repairs.repair_log(s.unique("fixtures"), s.unique("goals"), s.unique("teams"), s.unique("venues"))
    return publish.write_table(spark, log, "repair_log")


# --- model ------------------------------------------------------------------

def unpivot_sides(spark: SparkSession, root: str) -> DataFrame:
    """Two team-perspective rows per distinct match, names as read."""
    fx = Sources(spark, root).unique("fixtures")
    return model.unpivot_sides(fx, ["match_no"])


def score_results(spark: SparkSession, root: str) -> DataFrame:
    """Goal difference, outcome, points and advanced for each side, names as read."""
    fx = Sources(spark, root).unique("fixtures")
    sides = model.score_results(model.unpivot_sides(fx, ["match_no", "winner"]))
    return sides.select("match_no", "is_home", "team", "goal_diff", "outcome", "points", "advanced")


def fact_team_match(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the fact team match table; returns the written rows."""
    return publish.write_table(spark, _star(spark, root).fact_team_match, "fact_team_match")


def dim_players(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the dim players table; returns the written rows."""
    return publish.write_table(spark, _star(spark, root).dim_players, "dim_players")


def fact_player_match(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the fact player match table; returns the written rows."""
    return publish.write_table(spark, _star(spark, root).fact_player_match, "fact_player_match")


def dim_matches(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the dim matches table; returns the written rows."""
    return publish.write_table(spark, _star(spark, root).dim_matches, "dim_matches")


def fact_goals(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the fact goals table; returns the written rows."""
    return publish.write_table(spark, _star(spark, root).fact_goals, "fact_goals")


def bucketize(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen-minute band of each distinct goal's minute."""
    g = Sources(spark, root).unique("goals").select("goal_no", "minute")
    return model.bucketize(g, "minute", "minute_bucket")


def dim_podium(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the dim podium table; returns the written rows."""
    return publish.write_table(spark, _star(spark, root).dim_podium, "dim_podium")


def round_order_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct match's round label and its true playing order."""
    fx = Sources(spark, root).unique("fixtures")
    return fx.select(
        "match_no", "group_name",
        model.round_label().alias("round_label"),
        model.round_order(model.CORRECTED_ROUND_ORDER).alias("round_order"),
    )


# --- team measures ----------------------------------------------------------

def win_rate_by_possession(spark: SparkSession, root: str) -> DataFrame:
    """Does possession win matches: share of decided team-matches won in each of five possession bands."""
    return measures.win_rate_by_possession(_star(spark, root).fact_team_match)


def possession_slice(spark: SparkSession, root: str) -> DataFrame:
    """Possession win rates of knockout matches only, with the leading band marked.

    The match type filter is applied to the raw match rows, so it reaches the
    Parquet scan and the fact is built for knockout matches only.
    """
    src = Sources(spark, root).restrict("fixtures", F.col("match_type") == "Knockouts")
    return measures.possession_slice(Star(src).fact_team_match)


def shot_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Goals over shots for every team in every edition (NULL without shots)."""
    return measures.shot_conversion(_star(spark, root).fact_team_match)


def team_finishing(spark: SparkSession, root: str) -> DataFrame:
    """Goals minus expected goals for every team in every edition, in exact decimals."""
    return measures.team_finishing(_star(spark, root).fact_team_match)


def fouls_per_match(spark: SparkSession, root: str) -> DataFrame:
    """Fouls committed per match for every team in every edition."""
    return measures.fouls_per_match(_star(spark, root).fact_team_match)


def attack_defence_quadrants(spark: SparkSession, root: str) -> DataFrame:
    """Each team's goals scored and conceded against its edition's team means: high or low on each axis."""
    return measures.attack_defence_quadrants(_star(spark, root).fact_team_match)


def top_finding(spark: SparkSession, root: str) -> DataFrame:
    """Per edition, the team furthest above its expected goals, with a one-line dashboard title."""
    return measures.top_finding(_star(spark, root).fact_team_match)


def knockout_path(spark: SparkSession, root: str) -> DataFrame:
    """Per team and edition: matches, furthest round, and whether and how its last match was won."""
    return measures.knockout_path(_star(spark, root).fact_team_match)


def team_form(spark: SparkSession, root: str) -> DataFrame:
    """Each team's matches of an edition in kickoff order with running points and goal difference."""
    st = _star(spark, root)
    sides = model.score_results(model.unpivot_sides(st.fixtures, ["edition_id", "match_no", "match_type", "kickoff", "winner"]))
    return measures.team_form(sides)


def schedule_adjusted_strength(spark: SparkSession, root: str) -> DataFrame:
    """Every team's goal difference in an edition, adjusted for the strength of its opponents."""
    return strength.schedule_adjusted_strength(_star(spark, root).fixtures)


def podium_profile(spark: SparkSession, root: str) -> DataFrame:
    """How the top four of every edition rank among its teams in attack and in defence."""
    st = _star(spark, root)
    return measures.podium_profile(st.dim_podium, st.fact_team_match)


def possession_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Win rate of each possession band with a 95% interval."""
    st = _star(spark, root)
    return confidence.possession_confidence(st.fact_team_match, st.match_editions.count())


# --- match and goal measures ------------------------------------------------

def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Matches played, goals and goals per match of every edition."""
    return measures.headline_kpis(Sources(spark, root).unique("fixtures"))


def goals_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Mean goals per match by stage (groups pooled) of every edition, single-match stages left out."""
    return measures.goals_by_stage(Sources(spark, root).unique("fixtures"))


def goal_timing(spark: SparkSession, root: str) -> DataFrame:
    """Goals per fifteen-minute band of every edition, each band against the edition's mean band."""
    return measures.goal_timing(_star(spark, root).goals_by_edition)


def corrected_goal_timing(spark: SparkSession, root: str) -> DataFrame:
    """Goals per band of every edition with first-half stoppage time, second-half stoppage time and extra time in bands of their own."""
    return measures.corrected_goal_timing(_star(spark, root).goals_by_edition)


def goal_impact(spark: SparkSession, root: str) -> DataFrame:
    """The score after every goal, what the goal changed, and the one that won the match."""
    return measures.goal_impact(_star(spark, root).fact_goals)


# --- player measures --------------------------------------------------------

def goal_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Top ten players of every edition by goals plus assists."""
    return measures.goal_contributions(_star(spark, root).player_match_by_edition)


def goals_above_expected(spark: SparkSession, root: str) -> DataFrame:
    """Goals minus expected goals for every player in every edition."""
    return measures.goals_above_expected(_star(spark, root).player_match_by_edition)


def group_vs_knockout(spark: SparkSession, root: str) -> DataFrame:
    """Each player's goal contributions per edition, group stage against knockouts."""
    return measures.group_vs_knockout(_star(spark, root).player_match_by_edition)


def goalkeeper_saves(spark: SparkSession, root: str) -> DataFrame:
    """Top five goalkeepers of every edition by saves."""
    st = _star(spark, root)
    return measures.goalkeeper_saves(st.player_match_by_edition, st.src.raw("players"))


def per_match_rates(spark: SparkSession, root: str) -> DataFrame:
    """Goals, assists, tackles and recoveries per appearance for every player in every edition."""
    return measures.per_match_rates(_star(spark, root).player_match_by_edition)


def slice_star(spark: SparkSession, root: str) -> DataFrame:
    """Forwards' appearances in knockout matches: the player-match fact filtered through its dimensions.

    The stage filter is applied to the raw match rows, so it reaches the
    scan, and both player files are cut to these matches before they are
    de-duplicated and merged.
    """
    src = Sources(spark, root).restrict("fixtures", F.col("match_type") == "Knockouts")
    matches = src.raw("fixtures").select("match_no").distinct()
    st = Star(src.with_tables({n: src.raw(n).join(matches, "match_no", "left_semi") for n in ("attack_stats", "defencestats")}))
    return measures.slice_star(st.player_match_by_edition, st.src.raw("players"))


# --- checks -----------------------------------------------------------------

def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw match cells naming a team or stadium that the team and venue tables lack."""
    s = Sources(spark, root)
    return quality.orphan_rows(s.raw("fixtures"), s.unique("teams"), s.unique("venues"))


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Declared keys of the raw tables, and the player name key over distinct players."""
    s = Sources(spark, root)
    return quality.key_uniqueness({
        "fixtures.match_no": (s.raw("fixtures"), "match_no"),
        "goals.goal_no": (s.raw("goals"), "goal_no"),
        "players.player_id": (s.raw("players"), "player_id"),
        "dim_players.player_key": (s.raw("players").distinct().select(name_key("player_name").alias("k")), "k"),
    })


def orphan_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct goals, and those whose scorer key matches no registered player."""
    s = Sources(spark, root)
    goals = s.unique("goals").select(name_key("scored_by").alias("scorer_key"))
    players = s.raw("players").select(name_key("player_name").alias("player_key"))
    return quality.orphan_count(goals, players)


def player_reference_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Scorers, assisters and players of the match that match no registered player of their edition."""
    st = _star(spark, root)
    goals = st.goals_by_edition
    return quality.player_reference_resolution({
        "scorer": goals.where(F.col("scorer_name").isNotNull()).select("edition_id", F.col("scorer_key").alias("player_key")),
        "assist": goals.where(F.col("assist_key").isNotNull()).select("edition_id", F.col("assist_key").alias("player_key")),
        "player_of_the_match": st.dim_matches.where(F.col("player_of_the_match").isNotNull()).select(
            "edition_id", name_key("player_of_the_match").alias("player_key")),
    }, st.src.raw("players"))


def _unresolved(st: Star) -> DataFrame:
    return resolution.unresolved_names(st.fact_goals, st.src.unique("goal_reports"), st.match_editions, st.src.raw("players"))


def scorer_resolution_by_edition(spark: SparkSession, root: str) -> DataFrame:
    """Scorers and assisters of each edition that match no registered player, as the files spell them."""
    return resolution.resolution_report(_unresolved(_star(spark, root)))


def suggest_registered_players(spark: SparkSession, root: str) -> DataFrame:
    """The registered players whose names are nearest to each unresolved scorer or assister."""
    st = _star(spark, root)
    return resolution.nearest_players(_unresolved(st), st.src.unique("fixtures"), st.src.raw("players"))


def reconcile_player_events(spark: SparkSession, root: str) -> DataFrame:
    """Players whose goals or assists in a match differ between the goal file and their statistics."""
    st = _star(spark, root)
    return quality.reconcile_player_events(st.fact_goals, st.src.unique("attack_stats"))


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per edition, team-match rows and those the match statistics left without values."""
    return quality.join_coverage(_star(spark, root).fact_team_match)


def fk_report(spark: SparkSession, root: str) -> DataFrame:
    """One row: unresolved child rows on each of the star's four foreign keys."""
    st = _star(spark, root)
    # two keys of the merged player fact are checked; it is merged once
    player_match = publish.write_table(spark, st.fact_player_match.select("match_no", "player_key"), "player_match_keys")
    # a player is known by one row as by many, so copies of it stay
    registered = model.dim_players(st.src.raw("players"))
    return quality.fk_report({
        "ftm_bad_match": (st.fact_team_match, "match_no", st.dim_matches, "match_no"),
        "fpm_bad_match": (player_match, "match_no", st.dim_matches, "match_no"),
        "fpm_bad_player": (player_match, "player_key", registered, "player_key"),
        "dim_bad_venue": (st.dim_matches, "stadium", st.venues, "stadium_name"),
    })


STAR_LINKS = {
    "fact_team_match.match_no": "dim_matches.match_no",
    "fact_player_match.match_no": "dim_matches.match_no",
    "fact_goals.match_no": "dim_matches.match_no",
    "fact_player_match.player_key": "dim_players.player_key",
    "fact_goals.scorer_key": "dim_players.player_key",
    "fact_goals.assist_key": "dim_players.player_key",
    "dim_matches.stadium": "venues.stadium_name",
    "fact_team_match.team": "teams.team_name",
    "fact_goals.team": "teams.team_name",
}


def star_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Whether each relationship of the star is one-to-many and leaves no child unresolved."""
    return quality.star_relationships(_star(spark, root).objects(), STAR_LINKS)


def goal_team_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Team names of the goal file that the team table spells differently or does not hold."""
    st = _star(spark, root)
    return quality.goal_team_orphans(st.src.unique("goals"), st.teams)


def team_match_repaired_stats(spark: SparkSession, root: str) -> DataFrame:
    """The team-match fact with statistics found under any spelling of the team.

    Writes the fact, and beside it each edition's count of sides without
    statistics before and after the repair.
    """
    st = _star(spark, root)
    fact = publish.write_table(spark, model.fact_team_match_repaired(st.fixtures, st.src.unique("match_stats")), "team_match_repaired")
    publish.write_table(spark, model.repair_coverage(fact), "team_match_repair_coverage")
    return fact


def _stats_with_edition(st: Star) -> DataFrame:
    return st.src.unique("match_stats").join(st.match_editions.select("match_no", "edition_id"), "match_no")


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    """Team-editions whose summed match shots differ from the official team total."""
    st = _star(spark, root)
    return quality.reconcile_totals(
        _stats_with_edition(st), st.src.unique("teamstats"), ["team", "edition_id"], "shots"
    )


def reconcile_totals_full(spark: SparkSession, root: str) -> DataFrame:
    """Shot reconciliation without blind spots: mismatches and team-editions missing on either side."""
    st = _star(spark, root)
    return quality.reconcile_totals(
        _stats_with_edition(st), st.src.unique("teamstats"), ["team", "edition_id"], "shots", how="full"
    )


def reconcile_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Control-table players whose official goals differ from the goals summed under their name key."""
    st = _star(spark, root)
    fact = st.fact_player_match.join(st.match_editions.select("match_no", "edition_id"), "match_no")
    return quality.reconcile_by_name(fact, st.src.raw("playersstats"))


def one_sided_rows(spark: SparkSession, root: str) -> DataFrame:
    """Player-match rows found in only one of the attacking and defensive statistics files."""
    s = Sources(spark, root)
    files = ("attack_stats", "defencestats")
    return quality.one_sided_rows(*map(s.raw, files), parts=clean.player_parts(spark, sum(map(s.rows, files))))


def reconcile_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matches whose recorded goals differ from their final score: the evidence for misfiled goals."""
    s = Sources(spark, root)
    return quality.reconcile_event_counts(s.unique("fixtures"), s.raw("goals"))


def player_file_team_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Player-file rows whose team name is NULL or not a team, per file and name, with the team it should be."""
    s = Sources(spark, root)
    return quality.player_file_team_orphans(
        {"attack_stats": s.raw("attack_stats"), "defencestats": s.raw("defencestats")}, s.unique("teams")
    )


def profile_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every value of the categorical columns with its row count and the spellings sharing its key."""
    s = Sources(spark, root)
    return quality.profile_categories({
        "fixtures": (s.raw("fixtures"), ["match_type", "group_name", "result_in", "stadium", "referee"]),
        "goals": (s.raw("goals"), ["goal_type", "half"]),
        "players": (s.raw("players"), ["playing_role"]),
    })


def key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Name keys shared by different players of one squad, where keying by name would merge people."""
    return quality.key_collisions(Sources(spark, root).raw("players"))


def encoding_check(spark: SparkSession, root: str) -> DataFrame:
    """Per accented team name, match rows naming it with and without its accents."""
    s = Sources(spark, root)
    return quality.encoding_check(s.unique("teams"), s.raw("fixtures"))


def forbidden_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw cells still holding a spelling the cleaning must remove."""
    s = Sources(spark, root)
    return quality.forbidden_values(s.raw("goals"), s.raw("fixtures"), s.unique("teams"))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every key value that breaks a primary key or NOT NULL rule of the raw tables."""
    s = Sources(spark, root)
    names = ["teams", "venues", "fixtures", "goals", "players", "match_stats", "teamstats"]
    return quality.constraint_violations({n: s.raw(n) for n in names})


def row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each raw table's row count against the size the tournament format implies."""
    s = Sources(spark, root)
    return quality.row_count_audit(
        s.raw("fixtures"), s.unique("fixtures"),
        {n: s.raw(n) for n in ("match_stats", "goals", "players", "teamstats")},
        {"fixtures": 104, "players": 1248, "teamstats": 48},
    )


# --- history ----------------------------------------------------------------


# --- approximate profiles and the possession model ---------------------------

def approx_category_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, non-NULL rows and approximate distinct values of the categorical and name columns."""
    s = Sources(spark, root)
    return approx.approx_category_profile({
        "fixtures": (s.raw("fixtures"), ["stadium", "referee", "potm"]),
        "goals": (s.raw("goals"), ["scored_by", "goal_type"]),
        "attack_stats": (s.raw("attack_stats"), ["player_name"]),
        "defencestats": (s.raw("defencestats"), ["player_name"]),
    })


def approx_goal_minute_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles and quartiles of the minute goals are scored in."""
    goals = Sources(spark, root).unique("goals").select("minute")
    return approx.approx_quantiles(goals, "minute")


def player_match_rows(spark: SparkSession, root: str) -> DataFrame:
    """Player-match fact rows of known matches with a player key, with their edition."""
    return _star(spark, root).player_match_by_edition


def approx_distinct_player_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per edition, player-match rows and the approximate number of distinct players."""
    return approx.approx_distinct_by(_star(spark, root).player_match_by_edition, "edition_id", "player_key")


def possession_win_model(spark: SparkSession, root: str) -> DataFrame:
    """Logistic fit of winning a decided match on possession: intercept and slope."""
    return fit.possession_win_model(_star(spark, root).fact_team_match, spark)


# --- loading, publishing and reloading --------------------------------------

def _store(spark: SparkSession, label: str) -> VersionedStore:
    return VersionedStore(spark, fresh_dir(spark, label))


def load_sources(spark: SparkSession, root: str) -> DataFrame:
    """Typed copies of all eleven sources, with each table's size and key violations."""
    _, report = publish.load_sources(spark, root, _store(spark, "sources"))
    return report


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that go on and rows set aside, counted by table and reason; writes both."""
    _, counts = intake.quarantine_bad_rows(Sources(spark, root), _store(spark, "intake"))
    return counts


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Repair, model and publish the star; one row per published object with its size."""
    _, counts = publish.build_star_schema(spark, Sources(spark, root), _store(spark, "star"))
    return counts


def full_reload(spark: SparkSession, root: str) -> DataFrame:
    """Reload every source, rebuild and check the star; switch only when all checks pass."""
    _, _, report = publish.full_reload(spark, root, _store(spark, "star"))
    return report


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every dashboard measure and headline, for all data and for every stage and position."""
    return dashboard.refresh(dashboard.store_totals(_star(spark, root)))


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """Stored totals and leading player for every choice of team, position and stage."""
    return publish.write_table(spark, cube.dashboard_cube(_star(spark, root).player_views), "dashboard_cube")
