"""Point-in-time team history: record, form, rest, head-to-head and Elo.

Every feature of a match is computed from strictly earlier valid matches in
(match_date, match_id) order, so an earlier match on the same day counts and
nothing depends on later matches. Only Elo is a true recurrence (each update
reads both teams' current ratings); it is a sequential fold over narrow rows.
All other history is a position-based window (see ``ordering``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.functions import elo_score, knockout_flag, outcome_code, points, side_coin
from matchlens.operators.matches import valid_team_rows
from matchlens.operators.ordering import lookback, position_in_group
from matchlens.operators.features import feature_columns

# Form values a team carries into its first match (points, goals for,
# goals against, xG, rating, shots), and the rest given to a debut.
DEBUT_FORM = {"form5_ppg": 1.33, "form5_gf": 1.3, "form5_ga": 1.3, "form5_xg": 1.3,
              "form5_rating": 7.0, "form5_shots": 12.0}
DEBUT_REST_DAYS = 7.0
FORM_SOURCE = {"form5_ppg": "_pts", "form5_gf": "goals_for", "form5_ga": "goals_against",
               "form5_xg": "xg", "form5_rating": "rating", "form5_shots": "shots"}


def _with_flags(team_rows: DataFrame) -> DataFrame:
    return team_rows.withColumns({
        "_win": F.when(F.col("result") == "W", F.lit(1)).otherwise(F.lit(0)),
        "_pts": points("result"),
        "_gd": F.col("goals_for") - F.col("goals_against"),
    })


def sequenced_team_rows(team_rows: DataFrame) -> DataFrame:
    """Team rows with ``seq`` (earlier matches of the team) and ``_win_before``."""
    return position_in_group(_with_flags(team_rows), ["team"], "match_date", ["match_id"],
                             sums=["_win"])


def form_lookback(sequenced: DataFrame, n: int = 5) -> DataFrame:
    """Means over the ``n`` latest earlier rows of a team, and the date of the
    latest one, keyed by (team, target_seq)."""
    aggs = {name: F.avg(src) for name, src in FORM_SOURCE.items()}
    aggs["_prev_date"] = F.min_by("match_date", "_lag")
    return lookback(sequenced.select("team", "seq", "match_date", *set(FORM_SOURCE.values())),
                    ["team"], "seq", n, aggs)


def team_prior_form(team_rows: DataFrame, n: int = 5) -> DataFrame:
    """For each team row: matches played, win rate, last-``n`` form and rest
    days before that match."""
    seqd = sequenced_team_rows(team_rows)
    form = form_lookback(seqd, n).withColumnRenamed("target_seq", "seq")
    out = seqd.select("match_id", "team", "match_date", "seq", "_win_before") \
        .join(form, ["team", "seq"], "left")
    debut = F.col("seq") == 0
    return out.select(
        "match_id", "team",
        F.col("seq").alias("matches_played"),
        F.when(debut, F.lit(0.5)).otherwise(F.col("_win_before") / F.col("seq")).alias("winrate"),
        *[F.when(debut, F.lit(v)).otherwise(F.col(k)).alias(k) for k, v in DEBUT_FORM.items()],
        F.when(debut, F.lit(DEBUT_REST_DAYS))
        .otherwise(F.datediff("match_date", "_prev_date").cast("double")).alias("rest_days"),
    )


def h2h_prior(team_rows: DataFrame) -> DataFrame:
    """Head-to-head record of each team row against its opponent before the match."""
    seqd = position_in_group(_with_flags(team_rows), ["team", "opponent_team"], "match_date",
                             ["match_id"], sums=["_win", "_gd"])
    none = F.col("seq") == 0
    return seqd.select(
        "match_id", "team", "opponent_team",
        F.col("seq").alias("h2h_matches"),
        F.when(none, F.lit(0.5)).otherwise(F.col("_win_before") / F.col("seq")).alias("h2h_winrate"),
        F.when(none, F.lit(0.0)).otherwise(F.col("_gd_before") / F.col("seq")).alias("h2h_gd"),
    )


ELO_OUTPUT = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("match_date", T.DateType()),
    T.StructField("team", T.StringType()), T.StructField("elo_before", T.DoubleType()),
    T.StructField("elo_after", T.DoubleType()),
])


def elo_change(rating_1: float, rating_2: float, score_1: float, k: float = 32.0, scale: float = 400.0) -> float:
    """What the first team gains, and the second loses, by a match."""
    return k * (score_1 - 1.0 / (1.0 + 10.0 ** ((rating_2 - rating_1) / scale)))


def _elo_fold(k: float, initial: float, scale: float):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratings: dict[str, float] = {}
        pool_seen = object()
        for pdf in batches:
            if pdf.empty:
                continue
            match_ids, dates, teams, before, after = [], [], [], [], []
            for pool, mid, day, t1, t2, s1 in zip(pdf["pool"], pdf["match_id"], pdf["match_date"],
                                                  pdf["team_1"], pdf["team_2"], pdf["score_1"]):
                if pool != pool_seen:
                    ratings, pool_seen = {}, pool
                r1 = ratings.get(t1, initial)
                r2 = ratings.get(t2, initial)
                delta = elo_change(r1, r2, s1, k, scale)
                ratings[t1], ratings[t2] = r1 + delta, r2 - delta
                match_ids += [mid, mid]
                dates += [day, day]
                teams += [t1, t2]
                before += [r1, r2]
                after += [r1 + delta, r2 - delta]
            yield pd.DataFrame({"match_id": match_ids, "match_date": dates, "team": teams,
                                "elo_before": before, "elo_after": after})
    return fold


def elo_ratings(matches: DataFrame, k: float = 32.0, initial: float = 1500.0,
                scale: float = 400.0, pool: str | None = None) -> DataFrame:
    """Elo rating of both teams before and after every valid match.

    Matches are applied one at a time in (match_date, match_id) order. Only a
    narrow row per match enters the fold, and the fold keeps one number per
    team, so memory does not grow with history. Independent rating pools
    (``pool``: a league or season column) fold in parallel; one pool is one
    ordered stream, which is inherent to the recurrence.
    """
    narrow = matches.select(
        (F.col(pool) if pool else F.lit("")).cast("string").alias("pool"),
        "match_id", "match_date",
        F.col("s1.team").alias("team_1"), F.col("s2.team").alias("team_2"),
        elo_score(F.col("s1.result")).alias("score_1"))
    ordered = narrow.repartition("pool").sortWithinPartitions("pool", "match_date", "match_id")
    return ordered.mapInPandas(_elo_fold(k, initial, scale), ELO_OUTPUT)


def elo_by_pool(matches: DataFrame, listings: DataFrame, poolings: tuple[str, ...] = ("competition", "season")) -> DataFrame:
    """Elo ratings with independent pools, once for each column of ``poolings``.

    ``listings`` names each match's competition and season. Names that differ only in
    case or outer spaces are one pool. Matches that are not listed, or whose name is
    null or blank, form a pool of their own with a null name; of several listings of
    one match the smallest name counts.
    """
    def rated(pooling: str) -> DataFrame:
        name = F.nullif(F.lower(F.trim(pooling)), F.lit(""))
        pools = listings.groupBy("match_id").agg(F.min(name).alias("pool"))
        pooled = matches.join(pools, "match_id", "left").withColumn("_pool", F.coalesce("pool", F.lit("")))
        return elo_ratings(pooled, pool="_pool").join(pools, "match_id", "left").select(
            F.lit(pooling).alias("pooling"), "pool", "match_id", "match_date", "team", "elo_before", "elo_after")

    return reduce(DataFrame.unionByName, map(rated, poolings))


def prematch_features(matches: DataFrame, seed: int = 42, form_n: int = 5,
                      elo: DataFrame | None = None) -> DataFrame:
    """The point-in-time training table: for every valid match, the 26
    pre-match features of side A and side B and the outcome target.

    Side A is a fair, reproducible coin per match (see ``side_coin``), so the
    classes are not biased by name order.
    """
    rows = valid_team_rows(matches)
    elo = elo if elo is not None else elo_ratings(matches)
    state = (team_prior_form(rows, form_n)
             .join(h2h_prior(rows).drop("opponent_team"), ["match_id", "team"])
             .join(elo.select("match_id", "team", "elo_before"), ["match_id", "team"]))

    coin = side_coin("match_id", seed)
    sided = matches.select(
        "match_id", "match_date",
        F.when(coin, F.col("s1")).otherwise(F.col("s2")).alias("a"),
        F.when(coin, F.col("s2")).otherwise(F.col("s1")).alias("b"),
        knockout_flag(F.greatest(F.col("s1.stage"), F.col("s2.stage"))).alias("stage_knockout"),
    )
    sa = state.select(*[F.col(c).alias(f"A_{c}") for c in state.columns])
    sb = state.select(*[F.col(c).alias(f"B_{c}") for c in state.columns])
    joined = (sided
              .join(sa, (F.col("match_id") == F.col("A_match_id")) & (F.col("a.team") == F.col("A_team")))
              .join(sb, (F.col("match_id") == F.col("B_match_id")) & (F.col("b.team") == F.col("B_team"))))

    own_squad = {"squad_value", "squad_age", "squad_height"}

    def side(prefix, struct_name):
        def get(measure):
            if measure in own_squad:
                return F.col(f"{struct_name}.{measure}")
            return F.col(f"{prefix}_elo_before") if measure == "elo" else F.col(f"{prefix}_{measure}")
        return get

    return joined.select(
        "match_id", "match_date", F.col("a.team").alias("team_a"), F.col("b.team").alias("team_b"),
        *feature_columns(side("A", "a"), side("B", "b"), F.col("A_h2h_matches"),
                         F.col("A_h2h_winrate"), F.col("A_h2h_gd"), F.col("stage_knockout")),
        outcome_code(F.col("a.result")).alias("target"),
    )
