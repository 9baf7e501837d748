"""League tables from valid matches and the organisers' listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions import points


def standings(team_rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Final table of every competition and season: record, goals, points and rank.

    Names count without outer spaces and in lower case; matches whose listing lacks
    either name are left out. Of several listings of a match the smallest counts.
    Teams rank by points, goal difference and goals; equal teams share a rank.
    """
    name = lambda c: F.nullif(F.lower(F.trim(c)), F.lit(""))
    listed = (listings.select("match_id", name("competition").alias("competition"), name("season").alias("season")).dropna()
              .groupBy("match_id").agg(F.min(F.struct("competition", "season")).alias("_listed")))
    record = team_rows.join(listed, "match_id").groupBy("_listed.competition", "_listed.season", "team").agg(
        F.count("*").alias("played"), *[F.count_if(F.col("result") == code).alias(c) for c, code in (("won", "W"), ("drawn", "D"), ("lost", "L"))],
        F.sum("goals_for").cast("long").alias("goals_for"), F.sum("goals_against").cast("long").alias("goals_against"),
        F.sum(points("result")).cast("long").alias("points"))
    ahead = Window.partitionBy("competition", "season").orderBy(
        F.col("points").desc(), (F.col("goals_for") - F.col("goals_against")).desc(), F.col("goals_for").desc())
    return record.withColumn("rank", F.rank().over(ahead))
