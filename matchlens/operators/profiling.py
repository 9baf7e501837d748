"""Profiling of the appearance layers for modelling.

Shape, label balance, distinct entities, column summaries, pairwise
correlations and a label-leakage screen, all as aggregates that never bring
rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions import finite_or_null
from matchlens.operators.ordering import position_in_group

MATCH_LABELS = ["scored_goal", "team_won", "team_draw", "team_lost"]
DESCRIBED = ["scored_goal", "team_won", "goals", "assists", "player_rating"]
# Player, aggregate and label columns whose pairwise correlations are profiled.
CORRELATED = [
    "age", "height_cm", "weight_kg", "market_value_eur", "minutes_played", "shots",
    "shots_on_target", "expected_goals_xg", "expected_assists_xa", "successful_passes",
    "pass_accuracy", "dribbles_attempted", "successful_dribbles", "tackles", "interceptions",
    "player_rating", "performance_score", "player_games_played", "player_total_goals",
    "player_goals_per_game", "player_avg_rating", "team_win_rate", "player_recent_goals",
    "scored_goal", "team_won",
]
LEAKAGE_TARGETS = ["scored_goal", "team_won"]
SUSPECT_CORR, PREDICTIVE_CORR = 0.95, 0.3


def table_shape(layers: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each named layer."""
    parts = [df.select(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("n_rows"),
                       F.lit(len(df.columns)).cast("long").alias("n_columns"))
             for name, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_balance(silver: DataFrame, labels=MATCH_LABELS) -> DataFrame:
    """Count and share of each value of each label."""
    long = silver.select(F.explode(F.array(*[
        F.struct(F.lit(lbl).alias("label"), F.col(lbl).cast("int").alias("value")) for lbl in labels
    ])).alias("_p")).select("_p.*")
    counts = long.groupBy("label", "value").agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy("label")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(total))


def distinct_counts(bronze: DataFrame) -> DataFrame:
    """Exact numbers of distinct players, teams, stadiums and matches."""
    return bronze.agg(
        F.count_distinct("player_id").alias("n_players"),
        F.count_distinct("team").alias("n_teams"),
        F.count_distinct("stadium").alias("n_stadiums"),
        F.count_distinct("match_id").alias("n_matches"))


def describe_columns(df: DataFrame, columns=DESCRIBED) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("_p")).select("_p.*")
    out = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
        F.percentile("v", 0.25).alias("q25"), F.percentile("v", 0.5).alias("q50"),
        F.percentile("v", 0.75).alias("q75"), F.max("v").alias("max"))
    return out.withColumn("std", F.when(F.col("count") >= 2, F.col("std")))


def _comoment_partials(n_cols: int, shift: list[float]):
    """Per partition, pairwise-complete co-moment sums of shifted values.

    For every ordered pair (i, j): rows where both are finite, and the sums of
    x, x^2 and x*y of the shifted values over those rows. Matrix products over
    each Arrow batch; one 625-row partial per batch leaves the task.
    """
    import numpy as np
    import pandas as pd

    center = np.asarray(shift, dtype="float64")

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            ok = np.isfinite(x)
            m = ok.astype("float64")
            xc = np.where(ok, x - center, 0.0)
            n = m.T @ m
            sx = xc.T @ m
            sxx = (xc * xc).T @ m
            sxy = xc.T @ xc
            # Smallest and largest x over the rows where y is finite too: equal for a constant side.
            low = np.stack([np.where(ok & ok[:, [k]], x, np.inf).min(axis=0) for k in range(n_cols)], axis=1)
            high = np.stack([np.where(ok & ok[:, [k]], x, -np.inf).max(axis=0) for k in range(n_cols)], axis=1)
            i, j = np.meshgrid(np.arange(n_cols), np.arange(n_cols), indexing="ij")
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": n.ravel(), "sx": sx.ravel(),
                                "sy": sx.T.ravel(), "sxx": sxx.ravel(), "syy": sxx.T.ravel(),
                                "sxy": sxy.ravel(), "lx": low.ravel(), "hx": high.ravel(),
                                "ly": low.T.ravel(), "hy": high.T.ravel()})
    return run


def correlation_matrix(df: DataFrame, columns=CORRELATED) -> DataFrame:
    """Pearson correlation of every ordered pair of columns as a long table.

    Over rows where both values are finite; null when fewer than two such rows
    or either side has zero variance there. Each task reduces its rows to
    co-moment sums with NumPy (values shifted by the column means for
    numerical stability); a grouped sum over (i, j) merges the partials.
    """
    vals = df.select(*[finite_or_null(F.col(c).cast("double")).alias(c) for c in columns])
    means = vals.agg(*[F.avg(c).alias(c) for c in columns]).first()
    shift = [float(means[c]) if means[c] is not None else 0.0 for c in columns]
    schema = "i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double, lx double, hx double, ly double, hy double"
    partial = vals.mapInPandas(_comoment_partials(len(columns), shift), schema)
    sums = partial.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in
                                            ["n", "sx", "sy", "sxx", "syy", "sxy"]],
                                          *[F.min(c).alias(c) for c in ["lx", "ly"]], *[F.max(c).alias(c) for c in ["hx", "hy"]])
    n = F.col("n")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    corr = F.when((n >= 2) & (F.col("lx") < F.col("hx")) & (F.col("ly") < F.col("hy")) & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
    names = F.array(*[F.lit(c) for c in columns])
    return sums.select(names[F.col("i")].alias("x"), names[F.col("j")].alias("y"),
                       F.when(corr.isNotNull(), F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0))).alias("corr"),
                       n.cast("long").alias("n_pairs"))


def leakage_screen(correlations: DataFrame, targets=LEAKAGE_TARGETS, top: int = 10) -> DataFrame:
    """Per target, the columns most positively correlated with it, flagged."""
    rows = correlations.filter(F.col("y").isin(*targets)) \
        .select(F.col("y").alias("target"), F.col("x").alias("feature"), "corr")
    order = Window.partitionBy("target").orderBy(F.col("corr").desc_nulls_last(), F.col("feature"))
    ranked = rows.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= top) \
        .filter(F.col("feature") != F.col("target"))
    flag = (F.when(F.abs("corr") > SUSPECT_CORR, F.lit("suspect"))
            .when(F.abs("corr") > PREDICTIVE_CORR, F.lit("predictive")).otherwise(F.lit("none")))
    return ranked.select("target", F.col("_r").cast("int").alias("rank"), "feature",
                         "corr", flag.alias("flag"))


def content_hash(df: DataFrame, seed: int, columns: list[str] | None = None):
    """A 64-bit hash of a row's own values and a seed: equal rows hash alike,
    whatever their order or partition."""
    cols = columns or df.columns
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42, columns: list[str] | None = None) -> DataFrame:
    """Reproducible Bernoulli sample decided by each row's content and the seed.

    Name the ``columns`` to go by where others are averages: their last digits
    depend on the order in which rows were added up.
    """
    scale = 1 << 40
    u = F.pmod(content_hash(df, seed, columns), F.lit(scale))
    return df.filter(u < F.lit(int(fraction * scale)))


def stratified_split(df: DataFrame, label: str, id_cols: list[str], test_fraction: float = 0.3,
                     seed: int = 42) -> DataFrame:
    """Random train/test split keeping each class's share: per class with n_c
    rows, exactly round(test_fraction * n_c) go to test.

    Rows are ranked within their class by a seeded hash of their identity.
    Ranks are computed per (class, hash bucket) with running offsets over the
    buckets, so a dominant class never lands in one task.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    rows = df.select(*id_cols, F.col(label).cast("int").alias("value"), h.alias("_h"),
                     F.pmod(h, F.lit(4096)).alias("_bucket"))
    ranked = position_in_group(rows, ["value"], "_bucket", ["_h", *id_cols], seq_col="_rank", size_col="_n")
    n_test = F.floor(F.col("_n") * test_fraction + 0.5)
    return ranked.select(F.lit(label).alias("label"), *id_cols, "value",
                      F.when(F.col("_rank") < n_test, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def player_roster(gold: DataFrame) -> DataFrame:
    """Distinct (name, position, team, nationality) entries, sorted by name."""
    cols = ["player_name", "position", "team", "nationality"]
    return gold.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def players_per_position(gold: DataFrame) -> DataFrame:
    """Distinct player names per position, largest first."""
    return (gold.groupBy("position").agg(F.count_distinct("player_name").alias("n_players"))
            .orderBy(F.col("n_players").desc(), F.col("position").asc_nulls_first()))


def category_codes(df: DataFrame, columns=("position", "preferred_foot")) -> DataFrame:
    """0-based code of each distinct non-null value per column, in code point
    order; null, when present, gets -1."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ])).alias("_p")).select("_p.*").distinct()
    rank = F.dense_rank().over(Window.partitionBy("column_name", F.col("value").isNull())
                               .orderBy("value")) - 1
    return long.select("column_name", "value",
                       F.when(F.col("value").isNull(), F.lit(-1)).otherwise(rank).cast("int").alias("code"))
