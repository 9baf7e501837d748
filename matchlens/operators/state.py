"""Current team and head-to-head state, as published for serving.

The team state is what ``team_prior_form`` would give a team's next match:
Elo after its last match, record, last-five form and all-time squad means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions import round_half_away
from matchlens.operators.history import elo_ratings, form_lookback, sequenced_team_rows
from matchlens.operators.matches import valid_team_rows
from matchlens.schemas import H2H_STATE_COLUMNS, TEAM_STATE_COLUMNS


def team_state_current(matches: DataFrame, elo: DataFrame | None = None,
                       form_n: int = 5) -> DataFrame:
    """One row per team with at least one valid match: its state after it."""
    elo = elo if elo is not None else elo_ratings(matches)
    # Ratings and form have a row per team and match, which is too much to broadcast.
    seqd = sequenced_team_rows(valid_team_rows(matches)) \
        .join(elo.select("match_id", "team", "elo_after").hint("merge"), ["match_id", "team"])
    per_team = seqd.groupBy("team").agg(
        F.max_by("elo_after", "seq").alias("elo"),
        F.count(F.lit(1)).alias("matches_played"),
        F.sum("_win").cast("long").alias("wins"),
        F.avg("squad_value").alias("squad_value"),
        F.avg("squad_age").alias("squad_age"),
        F.avg("squad_height").alias("squad_height"),
        F.max("match_date").alias("last_match_date"),
    )
    form = form_lookback(seqd, form_n).hint("merge")
    joined = per_team.join(
        form, (per_team["team"] == form["team"]) & (form["target_seq"] == per_team["matches_played"]),
        "left").drop(form["team"])
    return joined.withColumn("winrate", F.col("wins") / F.col("matches_played")) \
        .select(*TEAM_STATE_COLUMNS)


def h2h_state(matches: DataFrame) -> DataFrame:
    """Head-to-head totals of every pair that met, keyed by the sorted pair.

    Sides of a valid match are ordered by name, so ``s1`` is ``team_1``.
    """
    s1, s2 = F.col("s1"), F.col("s2")
    return matches.groupBy(s1["team"].alias("team_1"), s2["team"].alias("team_2")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(s1["result"] == "W").alias("wins_1"),
        F.count_if(s2["result"] == "W").alias("wins_2"),
        F.count_if(s1["result"] == "D").alias("draws"),
        F.sum(s1["goals_for"] - s1["goals_against"]).cast("double").alias("gd_1"),
    ).select(*H2H_STATE_COLUMNS)


# Decimal places of each published team-state column.
TEAM_STATE_PLACES = {"elo": 2, "squad_value": 2, "winrate": 4, "form5_ppg": 4, "form5_gf": 4,
                     "form5_ga": 4, "form5_xg": 4, "form5_rating": 4, "form5_shots": 4,
                     "squad_age": 3, "squad_height": 3}
H2H_STATE_PLACES = {"gd_1": 1}


def rounded(df: DataFrame, places: dict[str, int]) -> DataFrame:
    return df.withColumns({c: round_half_away(c, p) for c, p in places.items()})


def sorted_team_list(team_state: DataFrame) -> DataFrame:
    """Teams a user can pick, numbered by name (code point order).

    The list has one row per team, a table bounded by the number of teams.
    """
    teams = team_state.select("team").distinct()
    return teams.select(F.row_number().over(Window.orderBy("team")).cast("int").alias("pos"), "team")


def top_elo_teams(team_state: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` teams with the highest current Elo, ties by name."""
    top = team_state.orderBy(F.col("elo").desc(), F.col("team").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("elo").desc(), F.col("team").asc()))
        .cast("int").alias("rank"), "team", "elo", "matches_played", "winrate")
