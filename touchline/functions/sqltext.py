"""SQL text of the star's building blocks, for restating queries in DuckDB.

These fragments restate, in plain SQL over views named as the raw tables,
what the Spark operators compute: the name key, title case, cleaned
matches, the three facts and the patched goals.  Query modules build their
restatements from them; the tests run both and compare.
"""

from __future__ import annotations

from touchline.functions.text import ACCENTED, UNACCENTED


def key_sql(x: str) -> str:
    """Name key: NULL as '', accents removed, spaces trimmed, upper case."""
    return (
        f"upper(trim(translate(strip_accents(coalesce({x}, '')), "
        f"'{ACCENTED}', '{UNACCENTED}'), ' '))"
    )


def fold_sql(x: str) -> str:
    """Accents removed, case and spacing kept."""
    return f"translate(strip_accents({x}), '{ACCENTED}', '{UNACCENTED}')"


def title_sql(x: str) -> str:
    """Title case: a word starts at the beginning or after a non letter/digit."""
    lx = f"lower({x})"
    return (
        f"array_to_string(list_transform(range(1, length({x}) + 1), lambda i: "
        f"CASE WHEN i = 1 OR NOT regexp_matches(substr({lx}, i - 1, 1), '^[\\pL\\pN]$') "
        f"THEN upper(substr({lx}, i, 1)) ELSE substr({lx}, i, 1) END), '')"
    )


def band_sql(x: str) -> str:
    return (
        f"CASE WHEN {x} <= 15 THEN '1-15' WHEN {x} <= 30 THEN '16-30' WHEN {x} <= 45 THEN '31-45' "
        f"WHEN {x} <= 60 THEN '46-60' WHEN {x} <= 75 THEN '61-75' WHEN {x} <= 90 THEN '76-90' ELSE '90+' END"
    )


# Distinct matches, and the maps that spell team and stadium names as the
# team and venue tables do.
FX = "fx AS (SELECT DISTINCT * FROM fixtures)"
TEAM_MAP = (
    f"team_map AS (SELECT {key_sql('team_name')} AS k, min(team_name) AS canonical FROM teams "
    "GROUP BY 1 HAVING count(DISTINCT team_name) = 1)"
)
VENUE_MAP = (
    "venue_map AS (SELECT lower(stadium_name) AS k, min(stadium_name) AS canonical FROM venues "
    "GROUP BY 1 HAVING count(DISTINCT stadium_name) = 1)"
)
FXC = f"""fxc AS (
  SELECT f.* REPLACE (
    coalesce(h.canonical, f.home_team) AS home_team,
    coalesce(a.canonical, f.away_team) AS away_team,
    coalesce(w.canonical, f.winner) AS winner,
    coalesce(v.canonical, f.stadium) AS stadium)
  FROM fx f
  LEFT JOIN team_map h ON h.k = {key_sql('f.home_team')}
  LEFT JOIN team_map a ON a.k = {key_sql('f.away_team')}
  LEFT JOIN team_map w ON w.k = {key_sql('f.winner')}
  LEFT JOIN venue_map v ON v.k = lower(f.stadium))"""
CLEAN_FIXTURES = f"{FX}, {TEAM_MAP}, {VENUE_MAP}, {FXC}"


def sides_sql(src: str) -> str:
    """Two scored team-perspective rows per match of ``src``."""
    cols = "match_no, edition_id, match_type, group_name, winner, stadium, city, referee, result_in"
    return f"""sides AS (
  SELECT *, (goals_for - goals_against) AS goal_diff,
    CASE WHEN goals_for > goals_against THEN 'Win' WHEN goals_for = goals_against THEN 'Draw' ELSE 'Loss' END AS outcome,
    CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points,
    coalesce(winner = team, false) AS advanced
  FROM (
    SELECT {cols}, home_team AS team, away_team AS opponent, htg AS goals_for, atg AS goals_against, true AS is_home FROM {src}
    UNION ALL
    SELECT {cols}, away_team, home_team, atg, htg, false FROM {src}))"""


FTM = f"""{CLEAN_FIXTURES}, {sides_sql('fxc')},
ms AS (SELECT DISTINCT * FROM match_stats),
ftm AS (
  SELECT s.match_no, s.edition_id, s.match_type, s.group_name, s.team, s.opponent, s.goals_for, s.goals_against,
    s.goal_diff, s.outcome, s.points, s.advanced, s.is_home, s.stadium, s.city, s.referee, s.result_in,
    m.possession, m.xg, m.shots, m.on_target, m.bcm, m.yellow_c, m.red_c, m.fouls
  FROM sides s LEFT JOIN ms m ON m.match_no = s.match_no AND m.team = s.team)"""

FPM = f"""a AS (SELECT *, {key_sql('player_name')} AS ka FROM (SELECT DISTINCT * FROM attack_stats)),
d AS (SELECT *, {key_sql('player_name')} AS kd FROM (SELECT DISTINCT * FROM defencestats)),
fpm AS (
  SELECT coalesce(nullif(a.ka, ''), nullif(d.kd, '')) AS player_key,
    CASE WHEN a.match_no IS NOT NULL THEN a.team_name ELSE d.team_name END AS team_name,
    coalesce(a.match_no, d.match_no) AS match_no,
    coalesce(a.goals, 0) AS goals, coalesce(a.assists, 0) AS assists, coalesce(a.xg, 0) AS xg,
    coalesce(a.dribbles, 0) AS dribbles, coalesce(a.chances_created, 0) AS chances_created,
    coalesce(d.tackles, 0) AS tackles, coalesce(d.recoveries, 0) AS recoveries, coalesce(d.gk_saves, 0) AS gk_saves
  FROM a FULL OUTER JOIN d ON a.ka = d.kd AND a.match_no = d.match_no)"""

FPM_ED = f"""{FX}, {FPM},
fpm_ed AS (
  SELECT f.*, x.edition_id, x.match_type FROM fpm f JOIN (SELECT DISTINCT match_no, edition_id, match_type FROM fx) x
  ON x.match_no = f.match_no WHERE f.player_key IS NOT NULL)"""

PATCHED = f"""g AS (SELECT DISTINCT * FROM goals),
gk AS (SELECT *, least({key_sql('scored_for')}, {key_sql('scored_ag')}) AS glo,
                 greatest({key_sql('scored_for')}, {key_sql('scored_ag')}) AS ghi FROM g),
fk AS (SELECT match_no, least({key_sql('home_team')}, {key_sql('away_team')}) AS lo,
                        greatest({key_sql('home_team')}, {key_sql('away_team')}) AS hi FROM fx),
patched AS (
  SELECT gk.*, gk.match_no AS match_no_before,
    CASE WHEN own.match_no IS NULL OR (own.lo = gk.glo AND own.hi = gk.ghi) THEN gk.match_no
         WHEN prv.lo = gk.glo AND prv.hi = gk.ghi THEN gk.match_no - 1
         WHEN nxt.lo = gk.glo AND nxt.hi = gk.ghi THEN gk.match_no + 1
         ELSE gk.match_no END AS new_match_no
  FROM gk LEFT JOIN fk own ON own.match_no = gk.match_no
  LEFT JOIN fk prv ON prv.match_no = gk.match_no - 1
  LEFT JOIN fk nxt ON nxt.match_no = gk.match_no + 1)"""

FACT_GOALS = f"""{FX}, {PATCHED},
fg AS (
  SELECT goal_no, new_match_no AS match_no, scored_for AS team, scored_ag AS opponent,
    {key_sql('scored_by')} AS scorer_key, scored_by AS scorer_name,
    nullif({key_sql('assist_by')}, '') AS assist_key, assist_by AS assist_name, minute, half,
    half LIKE 'ET%' AS is_extra_time, {title_sql('goal_type')} AS goal_type,
    {title_sql('goal_type')} = 'Own Goal' AS is_own_goal, {band_sql('minute')} AS minute_bucket
  FROM patched),
fg_ed AS (SELECT fg.*, x.edition_id FROM fg JOIN (SELECT DISTINCT match_no, edition_id FROM fx) x ON x.match_no = fg.match_no)"""
