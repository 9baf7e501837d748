"""Exact chances of a knockout tournament, round by round."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def entrants(team_state: DataFrame, most: int = 32) -> DataFrame:
    """The strongest teams by Elo (ties by name), numbered from 1: as many as fill a bracket, ``most`` or fewer."""
    best = Window.orderBy(F.col("elo").desc(), "team")
    top = team_state.orderBy(F.col("elo").desc(), "team").limit(most).select("team", "elo", F.row_number().over(best).alias("seed"))
    size = 1 << max(0, top.count().bit_length() - 1)
    return top.where(F.col("seed") <= size)


def pairings(teams: DataFrame) -> DataFrame:
    """Every pair of entrants as a fixture of a knockout match; ``fixture_id`` names both seeds."""
    a = teams.select(F.col("team").alias("team_a"), F.col("seed").alias("seed_a"))
    b = teams.select(F.col("team").alias("team_b"), F.col("seed").alias("seed_b"))
    later = a.withColumn("seed_b", F.explode(F.sequence(F.col("seed_a"), F.lit(teams.count())))).where("seed_b > seed_a")
    return later.join(b, "seed_b").select((F.col("seed_a") * 1000 + F.col("seed_b")).cast("long").alias("fixture_id"),
                                          "team_a", "team_b", F.lit(1).cast("long").alias("stage_knockout"), F.lit("ok").alias("status"))


def tournament_odds(teams: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each entrant's chance to be among the last ``teams_left``, for every round.

    With n teams left, place p meets place n + 1 - p, and the winner goes on in the better
    place. ``predictions`` hold ``fixture_id``, ``p_a`` and ``p_draw`` of all pairings; a
    draw is decided by an even chance. Each round joins the chances of the two places that
    meet: an entrant goes on if it got there and beats whoever did on the other side.
    """
    wins = F.col("p_a") + F.col("p_draw") / 2
    pair = F.struct(F.floor(F.col("fixture_id") / 1000).alias("a"), (F.col("fixture_id") % 1000).alias("b"))
    beats = predictions.select(pair.alias("p"), wins.alias("w")).select(F.inline(F.array(
        F.struct(F.col("p.a").alias("seed"), F.col("p.b").alias("rival"), F.col("w").alias("beats")),
        F.struct(F.col("p.b").alias("seed"), F.col("p.a").alias("rival"), (1 - F.col("w")).alias("beats")))))
    now, left, rounds = teams.select("seed", F.col("seed").alias("place"), F.lit(1.0).alias("reach")), teams.count(), []
    while left > 1:
        other = now.select(F.col("seed").alias("rival"), (left + 1 - F.col("place")).alias("place"), F.col("reach").alias("_met"))
        now = (now.join(other, "place").join(beats, ["seed", "rival"]).groupBy("seed", "place", "reach")
               .agg(F.sum(F.col("_met") * F.col("beats")).alias("_on"))
               .select("seed", F.least("place", left + 1 - F.col("place")).alias("place"), (F.col("reach") * F.col("_on")).alias("reach"))
               .checkpoint())
        left //= 2
        rounds.append(now.select("seed", F.lit(left).alias("teams_left"), F.col("reach").alias("p_reach")))
    if not rounds:
        return teams.select("team", "seed", "elo", F.lit(1).alias("teams_left"), F.lit(1.0).alias("p_reach"))
    return reduce(DataFrame.unionAll, rounds).join(teams, "seed").select("team", "seed", "elo", "teams_left", "p_reach")
