"""Evaluation of logged or freshly scored forecasts.

Every metric takes a table of (model, p_a, p_draw, p_b, outcome) rows, so it
can be checked without a trained model. Metrics are grouped aggregates; the
exact ROC AUC counts tied and ordered pairs from per-score class counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions import clip, outcome_code, probability_bin
from matchlens.operators.ordering import position_in_group

TWO_WAY_EPS = 1e-12
NONDRAW_CLIP = 1e-6
LOG_LOSS_CLIP = 1e-15


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Each model's latest forecast per match (greatest issued_at, then forecast_id)."""
    packed = F.struct(*[F.col(c) for c in forecasts.columns])
    return (forecasts.groupBy("match_id", "model")
            .agg(F.max_by(packed, F.struct("issued_at", "forecast_id")).alias("_row"))
            .select("_row.*"))


def scored_rows(forecasts: DataFrame) -> DataFrame:
    """Latest forecasts with an observed outcome: the rows every metric uses."""
    return latest_forecasts(forecasts).filter(F.col("outcome").isNotNull())


def _two_way(df: DataFrame) -> DataFrame:
    """Non-draw rows with q, the two-way probability that A wins, and y."""
    return df.filter(F.col("outcome").isin(0, 2)).withColumns({
        "q": F.col("p_a") / (F.col("p_a") + F.col("p_b") + F.lit(TWO_WAY_EPS)),
        "y": F.when(F.col("outcome") == 0, F.lit(1.0)).otherwise(F.lit(0.0)),
    })


def nondraw_metrics(scored: DataFrame, group: str = "model") -> DataFrame:
    """Accuracy, Brier score and log loss of side A winning, on non-draw rows."""
    c = clip(F.col("q"), NONDRAW_CLIP, 1 - NONDRAW_CLIP)
    return _two_way(scored).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when((F.col("q") > 0.5) == (F.col("y") == 1), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg((F.col("q") - F.col("y")) ** 2).alias("brier"),
        F.avg(-(F.col("y") * F.log(c) + (1 - F.col("y")) * F.log(1 - c))).alias("log_loss"),
    )


def calibration_bins(scored: DataFrame, group: str = "model", bins: int = 10) -> DataFrame:
    """Per group and bin of q: rows, mean q and observed rate, on non-draw rows."""
    return _two_way(scored).withColumn("bin", probability_bin("q", bins)).groupBy(group, "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("q").alias("mean_pred"), F.avg("y").alias("observed"))


def calibration_error(scored: DataFrame, group: str = "model", bins: int = 10) -> DataFrame:
    """Expected calibration error over equal-width bins of q."""
    per_bin = calibration_bins(scored, group, bins)
    return per_bin.groupBy(group).agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.abs(F.col("observed") - F.col("mean_pred"))).alias("_w"),
    ).select(group, F.col("n").cast("long").alias("n"), (F.col("_w") / F.col("n")).alias("ece"))


def calibration_curve(scored: DataFrame, group: str = "model", bins: int = 10,
                      min_count: int = 5) -> DataFrame:
    """Reliability curve: bins holding at least ``min_count`` rows."""
    return calibration_bins(scored, group, bins).filter(F.col("n") >= min_count) \
        .select(group, "bin", "n", "mean_pred", "observed")


def _complete(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("p_a").isNotNull() & F.col("p_draw").isNotNull() & F.col("p_b").isNotNull())


def multiclass_accuracy(scored: DataFrame, group: str = "model") -> DataFrame:
    """Share of rows whose most likely outcome happened (lowest index wins ties)."""
    pred = (F.when((F.col("p_a") >= F.col("p_draw")) & (F.col("p_a") >= F.col("p_b")), F.lit(0))
            .when(F.col("p_draw") >= F.col("p_b"), F.lit(1)).otherwise(F.lit(2)))
    return _complete(scored).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(pred == F.col("outcome"), 1.0).otherwise(0.0)).alias("accuracy"))


def multiclass_log_loss(scored: DataFrame, group: str = "model") -> DataFrame:
    """Mean -ln of the probability given to the observed outcome (clipped)."""
    p = (F.when(F.col("outcome") == 0, F.col("p_a")).when(F.col("outcome") == 1, F.col("p_draw"))
         .otherwise(F.col("p_b")))
    return _complete(scored).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(-F.log(clip(p, LOG_LOSS_CLIP, 1 - LOG_LOSS_CLIP))).alias("log_loss"))


def multiclass_brier(scored: DataFrame, group: str = "model") -> DataFrame:
    """Squared error summed over the three outcomes, averaged over rows."""
    def sq(p, k):
        return (F.col(p) - F.when(F.col("outcome") == k, 1.0).otherwise(0.0)) ** 2
    return _complete(scored).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(sq("p_a", 0) + sq("p_draw", 1) + sq("p_b", 2)).alias("brier"))


def _counts(tp, fp, fn, tn):
    def div(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))
    return [div(tp + tn, tp + fp + fn + tn).alias("accuracy"), div(tp, tp + fp).alias("precision"),
            div(tp, tp + fn).alias("recall"), div(2 * tp, 2 * tp + fp + fn).alias("f1")]


def binary_metrics(df: DataFrame, score: str, label: str, group: str | None = None,
                   threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall and F1 of ``score > threshold`` against a 0/1 label."""
    pred = F.col(score) > threshold
    pos = F.col(label) == 1
    keys = [group] if group else []
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn"))
    return agg.select(*keys, "n", *_counts(*[F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn")]))


def forecast_binary_metrics(scored: DataFrame) -> DataFrame:
    """Binary metrics of each model's forecast that side A wins, at p_a > 0.5."""
    rows = scored.withColumn("_y", F.when(F.col("outcome") == 0, 1).otherwise(0))
    return binary_metrics(rows, "p_a", "_y", "model")


def roc_auc(df: DataFrame, score: str, label: str, group: str | None = None) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half.

    Rows are reduced to class counts per distinct score; the number of
    negatives below each score is a running sum over those scores, computed
    per score bucket so one group's scores never sit in one task.
    """
    keys = [group] if group else []
    g = keys if keys else ["_all"]
    base = df if keys else df.withColumn("_all", F.lit(0))
    per_score = base.groupBy(*g, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    per_score = per_score.withColumn("_bucket", F.floor(F.col("_s") * 1000))
    ranked = position_in_group(per_score, g, "_bucket", ["_s"], sums=["_neg"], seq_col="_rank")
    pair_wins = F.col("_pos") * (F.col("_neg_before") + 0.5 * F.col("_neg"))
    out = ranked.groupBy(*g).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.sum(pair_wins).alias("_wins"))
    out = out.select(*g, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"),
                     F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                            F.col("_wins") / F.col("n_pos").cast("double") / F.col("n_neg").cast("double")).alias("auc"))
    return out if keys else out.drop("_all")


def forecast_roc_auc(scored: DataFrame) -> DataFrame:
    rows = scored.withColumn("_y", F.when(F.col("outcome") == 0, 1).otherwise(0))
    return roc_auc(rows, "p_a", "_y", "model")


def legacy_baseline_metrics(scored: DataFrame, model: str = "legacy_v1") -> DataFrame:
    """Metrics of a two-way model that never predicts a draw: one row, also if it has no scored forecast."""
    rows = scored.filter(F.col("model") == model)
    acc3 = rows.agg(
        F.lit(model).alias("model"), F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.when(F.when(F.col("p_a") > 0.5, 0).otherwise(2) == F.col("outcome"), 1.0)
              .otherwise(0.0)).alias("accuracy_3"))
    nd = nondraw_metrics(rows)
    ece = calibration_error(rows).select("model", F.col("ece").alias("nd_ece"))
    out = acc3.join(nd, "model", "left").join(ece, "model", "left")
    return out.select(F.col("n_rows").cast("long"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_nondraw"),
                      "accuracy_3", F.col("accuracy").alias("nd_accuracy"),
                      F.col("brier").alias("nd_brier"), F.col("log_loss").alias("nd_log_loss"), "nd_ece")


def model_comparison(scored: DataFrame, group: str = "model") -> DataFrame:
    """The seven evaluation metrics side by side, one row per model."""
    models = scored.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"))
    acc = multiclass_accuracy(scored, group).select(group, F.col("accuracy").alias("accuracy_3"))
    ll = multiclass_log_loss(scored, group).select(group, F.col("log_loss").alias("log_loss_3"))
    br = multiclass_brier(scored, group).select(group, F.col("brier").alias("brier_3"))
    nd = nondraw_metrics(scored, group).select(
        group, F.col("n").alias("n_nondraw"), F.col("accuracy").alias("nd_accuracy"),
        F.col("brier").alias("nd_brier"), F.col("log_loss").alias("nd_log_loss"))
    ece = calibration_error(scored, group).select(group, F.col("ece").alias("nd_ece"))
    out = models
    for part in (acc, ll, br, nd, ece):
        out = out.join(part, group, "left")
    return out.select(group, F.col("n_rows").cast("long"),
                      F.coalesce(F.col("n_nondraw"), F.lit(0)).cast("long").alias("n_nondraw"),
                      "accuracy_3", "log_loss_3", "brier_3", "nd_accuracy", "nd_brier",
                      "nd_log_loss", "nd_ece")


def probability_rows(df: DataFrame, model: str, label: str = "target") -> DataFrame:
    """Scored match rows (p_a, p_draw, p_b) in the metric input shape."""
    return df.select(F.lit(model).alias("model"), "p_a", "p_draw", "p_b",
                     F.col(label).cast("long").alias("outcome"))


def settle_forecasts(forecasts: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare every logged forecast with its match as played.

    ``status`` is the first that applies of no_match, other_teams, filled (no outcome was
    logged), conflict and agrees. The observed outcome replaces the logged one where the
    teams fit. ``in_time`` says whether the forecast was issued before the match day.
    """
    played = matches.select("match_id", "match_date", F.col("s1.team").alias("_t1"), F.col("s2.team").alias("_t2"), F.col("s1.result").alias("_r1"))
    joined = forecasts.join(played, "match_id", "left")
    straight = (F.col("team_a") == F.col("_t1")) & (F.col("team_b") == F.col("_t2"))
    swapped = (F.col("team_a") == F.col("_t2")) & (F.col("team_b") == F.col("_t1"))
    first = outcome_code("_r1").cast("long")
    observed = F.when(straight, first).when(swapped, 2 - first)
    status = (F.when(F.col("match_date").isNull(), "no_match").when(observed.isNull(), "other_teams").when(F.col("outcome").isNull(), "filled")
              .when(F.col("outcome") != observed, "conflict").otherwise("agrees"))
    return joined.select("forecast_id", "match_id", "model", F.coalesce(observed, F.col("outcome").cast("long")).alias("outcome"),
                         status.alias("status"), (F.col("issued_at") < F.col("match_date").cast("timestamp")).alias("in_time"))
