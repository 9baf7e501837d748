"""Encodings of the categorical player columns and the player feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.schemas import PLAYER_CATEGORICAL, PLAYER_FEATURES, PLAYER_LABELS

# Smoothing of the target encoding: a category's weight is
# 1 / (1 + exp(-(n - MIN_SAMPLES_LEAF) / SMOOTHING)).
MIN_SAMPLES_LEAF = 20
SMOOTHING = 10.0


def target_encoding(gold: DataFrame, labels=PLAYER_LABELS, columns=PLAYER_CATEGORICAL) -> DataFrame:
    """Smoothed label mean per (label, column, value); null is its own value
    and encodes as the prior."""
    long = gold.select(F.explode(F.array(*[
        F.struct(F.lit(lbl).alias("label"), F.lit(c).alias("column_name"),
                 F.col(c).alias("value"), F.col(lbl).cast("double").alias("y"))
        for lbl in labels for c in columns])).alias("_p")).select("_p.*")
    per_value = long.groupBy("label", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("category_mean"), F.sum("y").alias("_sum"))
    priors = per_value.groupBy("label", "column_name").agg(
        (F.sum("_sum") / F.sum("n")).alias("prior"))
    out = per_value.join(priors, ["label", "column_name"])
    w = 1.0 / (1.0 + F.exp(-(F.col("n") - MIN_SAMPLES_LEAF) / F.lit(SMOOTHING)))
    encoded = F.when(F.col("value").isNull(), F.col("prior")) \
        .otherwise(w * F.col("category_mean") + (1 - w) * F.col("prior"))
    return out.select("label", "column_name", "value", "n", "category_mean",
                      encoded.alias("encoded"), "prior")


def apply_target_encoding(df: DataFrame, encoding: DataFrame, label: str,
                          columns=PLAYER_CATEGORICAL, suffix: str = "") -> DataFrame:
    """Replace each categorical column by its encoded value for ``label``, or add
    that under the column's name and a ``suffix``;
    null and unseen values get the label's prior. The encoding table holds one
    row per distinct category value, so it goes to the rows: dealt by category,
    most rows would end up in a few tasks."""
    enc = encoding.filter(F.col("label") == label)
    prior = enc.select(F.max("prior")).scalar()
    out = df
    for c in columns:
        m = enc.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("encoded").alias(f"_e_{c}"))
        out = out.join(F.broadcast(m), out[c] == m[f"_v_{c}"], "left") \
            .withColumn(c + suffix, F.coalesce(F.col(f"_e_{c}"), prior)).drop(f"_v_{c}", f"_e_{c}")
    return out


def clean_number(c) -> F.Column:
    """Null, NaN and infinities become 0; integers become doubles."""
    v = F.col(c).cast("double") if isinstance(c, str) else c.cast("double")
    return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(0.0)).otherwise(v)


def player_feature_matrix(gold: DataFrame, labels: str | list[str], encoding: DataFrame, *keep: str) -> DataFrame:
    """The 79 player features as one array per gold row and label, encoded for the label
    and cleaned, with the label value, row identity and the columns to ``keep``.

    Several labels share one pass over the gold rows. Values are cleaned inside the array:
    code that names 79 columns each time grows too long for the JVM to compile.
    """
    labels, rows, each = [labels] if isinstance(labels, str) else labels, gold, []
    for label in labels:
        rows = apply_target_encoding(rows, encoding, label, suffix=f"_{label}")
        features = [f"{c}_{label}" if c in PLAYER_CATEGORICAL else c for c in PLAYER_FEATURES]
        each.append(F.struct(F.lit(label).alias("label"), F.col(label).cast("int").alias("label_value"),
                             F.transform(F.array(*[F.col(c).cast("double") for c in features]), clean_number).alias("features")))
    ids = ["player_id", "match_id", "ingested_at", *keep]
    return rows.select(*ids, F.inline(F.array(*each))).select("label", "label_value", *ids, "features")
