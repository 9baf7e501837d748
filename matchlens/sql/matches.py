"""Reference SQL for appearance-based queries."""

_ISO = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"
_DATE = (f"CASE WHEN regexp_matches(match_date, {_ISO}) "
         "THEN CAST(try_strptime(match_date, '%Y-%m-%d') AS DATE) END")


def _no_nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


MATCH_DATE_PARSE = f"""
SELECT raw_date, d AS match_date, d IS NOT NULL AS is_valid, n_rows
FROM (SELECT match_date AS raw_date,
             CASE WHEN regexp_matches(match_date, {_ISO})
                  THEN CAST(try_strptime(match_date, '%Y-%m-%d') AS DATE) END AS d,
             count(*) AS n_rows
      FROM appearances GROUP BY match_date)
"""

DISTINCT_COUNTS = """
SELECT count(DISTINCT player_id) AS n_players, count(DISTINCT team) AS n_teams,
       count(DISTINCT stadium) AS n_stadiums, count(DISTINCT match_id) AS n_matches
FROM appearances
"""

POSITION_BASELINE = f"""
SELECT position, avg(goals) AS position_avg_goals, avg(assists) AS position_avg_assists,
       avg(coalesce({_no_nan('player_rating')}, 0)) AS position_avg_rating, count(*) AS n_rows
FROM appearances GROUP BY position
"""

PLAYERS_PER_POSITION = """
SELECT position, count(DISTINCT player_name) AS n_players FROM appearances GROUP BY position
"""

TEAM_MATCH_ROLLUP = f"""
WITH latest AS (
  SELECT * FROM appearances
  QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY ingested_at DESC) = 1),
s AS (
  SELECT match_id, {_DATE} AS match_date, team, opponent_team, match_result, goals_team,
         goals_opponent, coalesce({_no_nan('expected_goals_xg')}, 0) AS xg, shots,
         coalesce({_no_nan('player_rating')}, 0) AS rating, age, height_cm,
         {_no_nan('market_value_eur')} AS mv, tournament_stage
  FROM latest)
SELECT match_id, match_date, team, opponent_team, max(match_result) AS result,
       CAST(max(goals_team) AS DOUBLE) AS goals_for, CAST(max(goals_opponent) AS DOUBLE) AS goals_against,
       CAST(sum(xg) AS DOUBLE) AS xg, CAST(sum(shots) AS DOUBLE) AS shots, avg(rating) AS rating,
       avg(age) AS squad_age, avg(height_cm) AS squad_height, avg(mv) AS squad_value,
       max(tournament_stage) AS stage
FROM s WHERE match_date IS NOT NULL
GROUP BY match_id, match_date, team, opponent_team
"""

_PAIRS = f"""
WITH r AS ({TEAM_MATCH_ROLLUP}),
n AS (SELECT match_id, count(*) AS n_sides FROM r GROUP BY match_id),
o AS (SELECT r.*, row_number() OVER (PARTITION BY match_id ORDER BY team, opponent_team, match_date) AS k FROM r),
p AS (SELECT n.match_id, n.n_sides,
             a.team AS t1, a.opponent_team AS o1, a.match_date AS d1, a.result AS r1,
             a.goals_for AS f1, a.goals_against AS g1,
             b.team AS t2, b.opponent_team AS o2, b.match_date AS d2, b.result AS r2,
             b.goals_for AS f2, b.goals_against AS g2
      FROM n LEFT JOIN o a ON a.match_id = n.match_id AND a.k = 1
             LEFT JOIN o b ON b.match_id = n.match_id AND b.k = 2),
checked AS (
  SELECT *, CASE
    WHEN n_sides <> 2 THEN 'side_count'
    WHEN t1 = t2 THEN 'same_team'
    WHEN o1 IS DISTINCT FROM t2 OR o2 IS DISTINCT FROM t1 THEN 'opponent_mismatch'
    WHEN d1 IS DISTINCT FROM d2 THEN 'date_mismatch'
    WHEN f1 IS DISTINCT FROM g2 OR f2 IS DISTINCT FROM g1 THEN 'score_mismatch'
    WHEN coalesce(r1 NOT IN ('W', 'D', 'L'), TRUE) OR coalesce(r2 NOT IN ('W', 'D', 'L'), TRUE)
      THEN 'unknown_result'
    WHEN NOT ((r1 = 'W' AND r2 = 'L') OR (r1 = 'L' AND r2 = 'W') OR (r1 = 'D' AND r2 = 'D'))
      THEN 'result_mismatch'
  END AS problem FROM p)
"""

TWO_SIDES_CHECK = _PAIRS + """
SELECT match_id, n_sides, problem FROM checked WHERE problem IS NOT NULL
"""

MATCH_SEQUENCE = _PAIRS + """
SELECT match_id, d1 AS match_date,
       row_number() OVER (ORDER BY d1, match_id) - 1 AS seq
FROM checked WHERE problem IS NULL
"""

H2H_STATE = _PAIRS + """
SELECT t1 AS team_1, t2 AS team_2, count(*) AS matches,
       count(*) FILTER (WHERE r1 = 'W') AS wins_1, count(*) FILTER (WHERE r2 = 'W') AS wins_2,
       count(*) FILTER (WHERE r1 = 'D') AS draws, CAST(sum(f1 - g1) AS DOUBLE) AS gd_1
FROM checked WHERE problem IS NULL GROUP BY t1, t2
"""

MATCH_SQL = {
    "match_date_parse": MATCH_DATE_PARSE,
    "distinct_counts": DISTINCT_COUNTS,
    "position_baseline": POSITION_BASELINE,
    "players_per_position": PLAYERS_PER_POSITION,
    "team_match_rollup": TEAM_MATCH_ROLLUP,
    "two_sides_check": TWO_SIDES_CHECK,
    "match_sequence": MATCH_SEQUENCE,
    "h2h_state": H2H_STATE,
}
