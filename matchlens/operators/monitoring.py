"""Monitoring tables: daily quality of the feed, its corrections, and drift of the model's features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.functions import strict_date
from matchlens.operators.ordering import position_in_group
from matchlens.schemas import BRONZE_SCHEMA


def _missing(field: T.StructField):
    """1 for a null, a NaN or an empty text, else 0."""
    gone = F.col(field.name).isNull()
    if isinstance(field.dataType, T.DoubleType):
        gone = gone | F.isnan(field.name)
    elif isinstance(field.dataType, T.StringType):
        gone = gone | (F.col(field.name) == "")
    return gone.cast("int")


def delivery_quality(bronze: DataFrame) -> DataFrame:
    """Volume, repeats, corrections, delay and unusable values per arrival day.

    Rows equal in player, match and arrival time are repeats. A delivery is a
    correction if the same player and match arrived before. Only earlier arrivals
    count, so a day's record is final once the day is over.
    """
    arrival = F.to_date("ingested_at")
    deliveries = bronze.groupBy("player_id", "match_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count_if(strict_date("match_date").isNull()).alias("_bad_dates"),
        F.count_if(~F.coalesce(F.col("match_result").isin("W", "D", "L"), F.lit(False))).alias("_unknown"),
        F.sum(sum((_missing(f) for f in BRONZE_SCHEMA.fields[1:]), _missing(BRONZE_SCHEMA.fields[0]))).alias("_missing"),
        F.max(F.datediff(arrival, strict_date("match_date"))).alias("_delay"))
    first = F.min("ingested_at").over(Window.partitionBy("player_id", "match_id"))
    return deliveries.withColumn("_corrects", first < F.col("ingested_at")).groupBy(arrival.alias("arrival_date")).agg(
        F.sum("_copies").alias("n_rows"), F.count_distinct("match_id").alias("n_matches"),
        F.sum(F.col("_copies") - 1).alias("n_repeats"), F.count_if("_corrects").alias("n_corrections"),
        F.sum("_bad_dates").alias("n_bad_dates"), F.sum("_unknown").alias("n_unknown_results"),
        F.sum("_missing").alias("n_missing"), F.max("_delay").cast("int").alias("max_delay_days"))


#: Ranges of values into which each feature is cut, so that no task sorts a whole feature.
VALUE_RANGES = 64


def _long(rows: DataFrame, features: Sequence[str], side: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
    return rows.select(F.inline(pairs)).where("value is not null").groupBy("feature", F.round("value", 6).alias("rounded")).agg(
        F.count("*").alias(side), F.sum("value").alias(f"{side}_sum"))


def feature_skew(train: DataFrame, serving: DataFrame, features: Sequence[str]) -> DataFrame:
    """How far the values that a model is served lie from those it learned: one row per feature.

    ``ks`` is the greatest distance between the two cumulative distributions, with values
    rounded to 6 places. Both sides are counted per value and merged, so neither is collected.
    """
    sides = _long(train, features, "train").join(_long(serving, features, "serving"), ["feature", "rounded"], "full").na.fill(0)
    sides = sides.checkpoint()
    cuts = sides.groupBy("feature").agg(
        F.percentile_approx("rounded", [i / VALUE_RANGES for i in range(1, VALUE_RANGES)]).alias("_cuts"),
        F.sum("train").alias("n_train"), F.sum("serving").alias("n_serving"),
        F.sum("train_sum").alias("_train"), F.sum("serving_sum").alias("_serving"))
    placed = sides.join(F.broadcast(cuts.select("feature", "_cuts")), "feature").withColumn(
        "_range", F.size(F.filter("_cuts", lambda c: c < F.col("rounded"))))
    counted = position_in_group(placed.drop("_cuts"), ["feature"], "_range", ["rounded"], sums=["train", "serving"])
    shares = [(F.col(f"{s}_before") + F.col(s)) / F.nullif(F.col(f"n_{s}"), F.lit(0)) for s in ("train", "serving")]
    distance = counted.join(F.broadcast(cuts.drop("_cuts")), "feature").groupBy("feature").agg(F.max(F.abs(shares[0] - shares[1])).alias("ks"))
    names = train.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    mean = lambda s: F.col(f"_{s}") / F.nullif(F.col(f"n_{s}"), F.lit(0))
    return names.join(cuts, "feature", "left").join(distance, "feature", "left").select(
        "feature", F.coalesce("n_train", F.lit(0)).alias("n_train"), F.coalesce("n_serving", F.lit(0)).alias("n_serving"),
        mean("train").alias("mean_train"), mean("serving").alias("mean_serving"), "ks")


def correction_log(bronze: DataFrame) -> DataFrame:
    """Every value that a later delivery of a player's match changed, with the value before and after.

    Rows equal in player, match and arrival time are copies. Null differs from every value,
    NaN equals NaN, and text is compared exactly.
    """
    keys = ["player_id", "match_id", "ingested_at"]
    fields = [f for f in BRONZE_SCHEMA.fields if f.name not in keys]
    before = Window.partitionBy(*keys[:2]).orderBy("ingested_at")
    rows = bronze.select(*keys, F.struct(*[f.name for f in fields]).alias("_new"))
    # Copies arrive at the same time, so all but the first of them follow a row of their own time.
    # Dropping them here spares another shuffle of whole rows.
    pairs = rows.withColumns({"_old": F.lag("_new").over(before), "previous_at": F.lag("ingested_at").over(before)}).where("previous_at < ingested_at")

    def change(f: T.StructField):
        old, new = F.col(f"_old.{f.name}"), F.col(f"_new.{f.name}")
        text = isinstance(f.dataType, T.StringType)
        as_text = lambda c: c if text else F.lit(None).cast("string")
        as_number = lambda c: F.lit(None).cast("double") if text else c.cast("double")
        return F.when(~old.eqNullSafe(new), F.struct(F.lit(f.name).alias("column_name"), as_text(old).alias("old_text"), as_text(new).alias("new_text"),
                                                      as_number(old).alias("old_number"), as_number(new).alias("new_number")))

    changes = pairs.select(*keys, "previous_at", F.inline(F.array_compact(F.array(*map(change, fields)))))
    return changes.select(*keys, "column_name", "previous_at", "old_text", "new_text", "old_number", "new_number")
