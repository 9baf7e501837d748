"""From player rows to matches.

Player rows roll up to one row per team per match; a match is valid when its
two team rows mirror each other (opponents, date, score and result agree).
Valid matches are the only input of the replay that builds pre-match features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.ordering import position_in_group
from matchlens.operators.refine import latest_deliveries

ROLLUP_COLUMNS = ["match_id", "match_date", "team", "opponent_team", "result", "goals_for",
                  "goals_against", "xg", "shots", "rating", "squad_age", "squad_height",
                  "squad_value", "stage"]
SIDE_FIELDS = ["team", "opponent_team", "match_date", "result", "goals_for", "goals_against",
               "xg", "shots", "rating", "squad_age", "squad_height", "squad_value", "stage"]


def team_match_rollup(silver: DataFrame, latest_only: bool = True) -> DataFrame:
    """One row per (match_id, match_date, team, opponent_team).

    Uses the latest delivery of each (player, match) and drops rows without a
    valid date. Result and stage are the greatest texts, score the greatest
    values; xG and shots are summed, rating and squad measures averaged.
    """
    rows = latest_deliveries(silver) if latest_only else silver
    rows = rows.filter(F.col("match_date").isNotNull())
    return rows.groupBy("match_id", "match_date", "team", "opponent_team").agg(
        F.max("match_result").alias("result"),
        F.max("goals_team").cast("double").alias("goals_for"),
        F.max("goals_opponent").cast("double").alias("goals_against"),
        F.sum("expected_goals_xg").cast("double").alias("xg"),
        F.sum("shots").cast("double").alias("shots"),
        F.avg("player_rating").alias("rating"),
        F.avg("age").alias("squad_age"),
        F.avg("height_cm").alias("squad_height"),
        F.avg("market_value_eur").alias("squad_value"),
        F.max("tournament_stage").alias("stage"),
    ).select(*ROLLUP_COLUMNS)


def _differ(a, b):
    return ~a.eqNullSafe(b)


def pair_sides(rollup: DataFrame) -> DataFrame:
    """One row per match with its two sides as structs ``s1`` and ``s2``
    (ordered by team name), the number of team rows and the first failing
    check, or null when the match is valid."""
    side = F.struct(*[F.col(c) for c in SIDE_FIELDS])
    order = F.struct("team", "opponent_team", "match_date")
    paired = rollup.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n_sides"),
        F.min_by(side, order).alias("s1"),
        F.max_by(side, order).alias("s2"),
    )
    s1, s2 = F.col("s1"), F.col("s2")
    known = F.array(F.lit("W"), F.lit("D"), F.lit("L"))
    mirrored_result = (((s1["result"] == "W") & (s2["result"] == "L"))
                       | ((s1["result"] == "L") & (s2["result"] == "W"))
                       | ((s1["result"] == "D") & (s2["result"] == "D")))
    problem = (
        F.when(F.col("n_sides") != 2, F.lit("side_count"))
        .when(s1["team"].eqNullSafe(s2["team"]), F.lit("same_team"))
        .when(_differ(s1["opponent_team"], s2["team"]) | _differ(s2["opponent_team"], s1["team"]),
              F.lit("opponent_mismatch"))
        .when(_differ(s1["match_date"], s2["match_date"]), F.lit("date_mismatch"))
        .when(_differ(s1["goals_for"], s2["goals_against"]) | _differ(s2["goals_for"], s1["goals_against"]),
              F.lit("score_mismatch"))
        .when(~F.coalesce(F.array_contains(known, s1["result"]), F.lit(False))
              | ~F.coalesce(F.array_contains(known, s2["result"]), F.lit(False)),
              F.lit("unknown_result"))
        .when(~F.coalesce(mirrored_result, F.lit(False)), F.lit("result_mismatch"))
    )
    return paired.withColumn("problem", problem)


def two_sides_check(rollup: DataFrame) -> DataFrame:
    """Matches whose team rows do not form two mirrored sides, with the reason."""
    return pair_sides(rollup).filter(F.col("problem").isNotNull()) \
        .select("match_id", "n_sides", "problem")


def valid_matches(rollup: DataFrame) -> DataFrame:
    """Valid matches, one row each: match_id, match_date and sides s1, s2."""
    return pair_sides(rollup).filter(F.col("problem").isNull()) \
        .select("match_id", F.col("s1.match_date").alias("match_date"), "s1", "s2")


def valid_team_rows(matches: DataFrame) -> DataFrame:
    """The two team rows of every valid match, in rollup columns."""
    return matches.select("match_id", F.inline(F.array("s1", "s2"))).select(*ROLLUP_COLUMNS)


def match_sequence(matches: DataFrame) -> DataFrame:
    """0-based global replay order of matches by (match_date, match_id).

    Counts matches per day, takes running offsets over days and numbers the
    matches inside each day, so no task holds more than one day.
    """
    return position_in_group(matches.select("match_id", "match_date"), [], "match_date",
                             ["match_id"]).select("match_id", "match_date", "seq")
