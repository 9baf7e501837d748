"""Splits, folds and encodings on small tables worked out by hand."""

import datetime as dt
import math

from pyspark.sql import functions as F

from matchlens.operators import encoding, profiling, splits


def test_stratified_split_keeps_each_share(spark):
    rows = spark.range(100).select("id", (F.col("id") < 30).cast("int").alias("won"))
    found = profiling.stratified_split(rows, "won", ["id"])
    sizes = {(r.value, r.split): r["count"] for r in found.groupBy("value", "split").count().collect()}
    assert sizes == {(1, "test"): 9, (1, "train"): 21, (0, "test"): 21, (0, "train"): 49}
    again = profiling.stratified_split(rows.repartition(7), "won", ["id"])
    assert found.exceptAll(again).count() == 0


def test_splits_and_folds_follow_time(spark):
    # Two matches a day, listed backwards.
    rows = [(i, dt.date(2024, 1, 1) + dt.timedelta(days=i // 2)) for i in reversed(range(20))]
    found = splits.temporal_split(spark.createDataFrame(rows, "match_id long, match_date date"))
    assert {r.match_id: (r.seq, r.split) for r in found.collect()} == {
        i: (i, "train" if i < 14 else "calibration" if i < 16 else "test") for i in range(20)}
    folds = {}
    for r in splits.expanding_folds(found).collect():
        folds.setdefault((r.fold, r.role), set()).add(r.match_id)
    # 14 train rows make blocks of 3; the last three blocks validate.
    assert folds == {(1, "train"): set(range(5)), (1, "validation"): {5, 6, 7}, (2, "train"): set(range(8)),
                     (2, "validation"): {8, 9, 10}, (3, "train"): set(range(11)), (3, "validation"): {11, 12, 13}}


def test_target_encoding_shrinks_rare_values_to_the_prior(spark):
    rows = [("Forward", 1)] * 20 + [("Defender", 0)] * 19 + [(None, 1)]
    table = spark.createDataFrame(rows, "position string, won int")
    enc = encoding.target_encoding(table, labels=["won"], columns=["position"])
    found = {r.value: r.encoded for r in enc.collect()}
    prior, weight = 21 / 40, 1 / (1 + math.exp(0.1))
    assert math.isclose(found["Forward"], 0.5 + 0.5 * prior) and math.isclose(found["Defender"], (1 - weight) * prior)
    assert math.isclose(found[None], prior)
    unseen = spark.createDataFrame([("Keeper",), ("Forward",)], "position string")
    used = [r.position for r in encoding.apply_target_encoding(unseen, enc, "won", ["position"]).collect()]
    assert sorted(used) == sorted([prior, found["Forward"]])
