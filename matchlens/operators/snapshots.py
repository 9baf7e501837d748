"""Elo ratings at the end of each month, replayed from any month on."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions import elo_score
from matchlens.operators.history import elo_change

RATING = "month date, team string, elo double, matches_played long"


def rated_matches(matches: DataFrame) -> DataFrame:
    """What a rating needs of valid matches: one narrow row each."""
    return matches.select("match_id", "match_date", F.col("s1.team").alias("team_1"), F.col("s2.team").alias("team_2"),
                          elo_score(F.col("s1.result")).alias("score_1"))


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ratings: dict[str, tuple[float, int]] = {}
    month = None

    def snapshot() -> pd.DataFrame:
        return pd.DataFrame([(month, team, elo, n) for team, (elo, n) in ratings.items()], columns=["month", "team", "elo", "matches_played"])

    for rows in batches:
        for now, t1, t2, s1, elo, n in zip(*(rows[c] for c in ("month", "team_1", "team_2", "score_1", "elo", "matches_played"))):
            if t2 is None:
                ratings[t1] = elo, int(n)
                continue
            if now != month:
                if month is not None:
                    yield snapshot()
                month = now
            (r1, n1), (r2, n2) = ratings.get(t1, (1500.0, 0)), ratings.get(t2, (1500.0, 0))
            change = elo_change(r1, r2, s1)
            ratings[t1], ratings[t2] = (r1 + change, n1 + 1), (r2 - change, n2 + 1)
    if month is not None:
        yield snapshot()


def monthly_ratings(matches: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Each team's rating and number of matches at the end of every month with a match.

    ``start`` holds the ratings before the first of ``matches``; they enter the replay as
    its first rows. Teams are listed from their first match on. One ordered task applies
    the matches and keeps two numbers per team.
    """
    none = lambda kind: F.lit(None).cast(kind)
    rows = matches.select("match_date", "match_id", F.trunc("match_date", "month").alias("month"), "team_1", "team_2", "score_1",
                          none("double").alias("elo"), none("long").alias("matches_played"))
    if start is not None:
        rows = rows.unionByName(start.select("team", "elo", "matches_played").withColumnRenamed("team", "team_1"), allowMissingColumns=True)
    return rows.repartition(1).sortWithinPartitions(F.col("match_date").asc_nulls_first(), "match_id").mapInPandas(_replay, RATING)
