"""Time-ordered splits of the match feature table and feature scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.matches import match_sequence
from matchlens.schemas import MATCH_FEATURES

SPLIT_CUTS = (0.7, 0.8)


def temporal_split(features: DataFrame, cuts=SPLIT_CUTS) -> DataFrame:
    """train below floor(0.7 n), calibration below floor(0.8 n), test after,
    by 0-based position in (match_date, match_id) order."""
    seq = match_sequence(features.select("match_id", "match_date"))
    seq = seq.withColumn("_n", features.select(F.count(F.lit(1)).cast("double")).scalar())
    train_end = F.floor(F.col("_n") * F.lit(float(cuts[0])))
    cal_end = F.floor(F.col("_n") * F.lit(float(cuts[1])))
    split = (F.when(F.col("seq") < train_end, F.lit("train"))
             .when(F.col("seq") < cal_end, F.lit("calibration")).otherwise(F.lit("test")))
    return seq.select("match_id", "seq", split.alias("split"))


def with_split(features: DataFrame, splits: DataFrame) -> DataFrame:
    return features.join(splits.select("match_id", "seq", "split"), "match_id")


def expanding_folds(splits: DataFrame, k: int = 3) -> DataFrame:
    """k expanding-window folds over the train rows in time order.

    With m train rows and b = m // (k + 1), fold f validates on the f-th of the
    last k blocks of b rows and trains on every row before that block.
    """
    train = splits.filter(F.col("split") == "train")
    counted = train.withColumn("_m", train.select(F.count(F.lit(1))).scalar())
    m = F.col("_m")
    b = F.floor(m / F.lit(k + 1))
    folds = []
    for f in range(1, k + 1):
        start = m - F.lit(k + 1 - f) * b
        end = m - F.lit(k - f) * b
        role = (F.when(F.col("seq") < start, F.lit("train"))
                .when(F.col("seq") < end, F.lit("validation")))
        folds.append(F.struct(F.lit(f).alias("fold"), role.alias("role")))
    train = counted
    return (train.select("match_id", F.inline(F.array(*folds)))
            .filter(F.col("role").isNotNull()).select("fold", "match_id", "role"))


def split_summary(features: DataFrame, splits: DataFrame) -> DataFrame:
    """Size, date range and non-draw count of each split."""
    return with_split(features, splits).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_matches"), F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"), F.count_if(F.col("target") != 1).alias("n_nondraw"))


def standardize_features(train_rows: DataFrame, features=MATCH_FEATURES) -> DataFrame:
    """Mean and population deviation of each feature over training rows;
    scale is the deviation, or 1 when it is 0."""
    stats = train_rows.agg(*[
        e for i, c in enumerate(features)
        for e in (F.avg(F.col(c).cast("double")).alias(f"m{i}"),
                  F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}"))])
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"),
                        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"))
               for i, c in enumerate(features)]
    out = stats.select(F.inline(F.array(*entries)))
    return out.withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def apply_scaling(df: DataFrame, scaling: DataFrame, features=MATCH_FEATURES) -> DataFrame:
    """Replace each feature by (x - mean) / scale.

    The scaling table has one row per feature; it is folded into a single
    struct read once as a scalar subquery, so no join is needed.
    """
    packed = scaling.agg(*[
        F.first(F.when(F.col("feature") == c, F.struct("mean", "scale")), ignorenulls=True).alias(f"f{i}")
        for i, c in enumerate(features)])
    params = packed.select(F.struct(*[F.col(f"f{i}") for i in range(len(features))])).scalar()
    return df.withColumns({
        c: (F.col(c).cast("double") - params[f"f{i}"]["mean"]) / params[f"f{i}"]["scale"]
        for i, c in enumerate(features)})
