"""Forecast who scores, from what is known before the match.

The 79 features of a player's row hold what happened in that match, its shots and rating
among them, so a model of them can't look ahead. This one sees the player's earlier
matches, the strength of both teams so far, and what is on the team sheet.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators.encoding import clean_number
from matchlens.operators.ordering import position_in_group

COUNTED = ["goals", "shots", "minutes_played", "expected_goals_xg"]
SHEET = ["age", "height_cm", "weight_kg", "market_value_eur"]
CATEGORIES = ["position", "preferred_foot", "tournament_stage"]
FEATURES = ["goals_a_match", "shots_a_match", "xg_a_match", "minutes_a_match", "known_matches", "elo_lead", "form_lead", "defence_lead",
            "log_value", "age", "height_cm", "weight_kg"]
# A player's averages start from those of this many average matches.
PRIOR_MATCHES = 5.0


def scorer_features(appearances: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per player and match: identity, ``scored``, ``split``, categories and ``FEATURES``.

    ``appearances`` holds one refined row per player and match, ``matches`` the pre-match
    features with ``seq`` and ``split``. What the match itself brings is only in ``scored``.
    """
    teams = matches.select("match_id", "seq", "split", "team_a", "team_b", "elo_diff", "form5_gf_diff", "form5_ga_diff")
    rows = (appearances.where("match_date is not null")
            .select("player_id", "match_id", "match_date", "team", F.col("scored_goal").alias("scored"),
                    *[F.when(F.col(c) != "", F.col(c)).otherwise("unknown").alias(c) for c in CATEGORIES], *[clean_number(c).alias(c) for c in COUNTED + SHEET])
            .join(teams, "match_id").withColumn("period", F.shiftright("seq", 8)))
    known = position_in_group(rows, ["player_id"], "period", ["seq"], sums=COUNTED, seq_col="known_matches")
    # An average match, from the training part alone.
    usual = rows.where("split != 'test'").agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in COUNTED]).first()
    average = lambda c: (F.col(f"{c}_before") + PRIOR_MATCHES * usual[c]) / (F.col("known_matches") + PRIOR_MATCHES)
    side = F.when(F.col("team") == F.col("team_a"), 1.0).when(F.col("team") == F.col("team_b"), -1.0).otherwise(0.0)
    return known.select(
        "player_id", "match_id", "match_date", "scored", "split", *CATEGORIES,
        average("goals").alias("goals_a_match"), average("shots").alias("shots_a_match"), average("expected_goals_xg").alias("xg_a_match"),
        average("minutes_played").alias("minutes_a_match"), F.log1p(F.col("known_matches").cast("double")).alias("known_matches"),
        clean_number(side * F.col("elo_diff")).alias("elo_lead"), clean_number(side * F.col("form5_gf_diff")).alias("form_lead"),
        clean_number(side * F.col("form5_ga_diff")).alias("defence_lead"),
        F.log1p(F.greatest("market_value_eur", F.lit(0.0))).alias("log_value"), "age", "height_cm", "weight_kg")


def fit_scorers(train: DataFrame) -> PipelineModel:
    """Logistic regression of ``scored``; categories never seen in training count as one of their own."""
    codes, flags = [f"{c}_code" for c in CATEGORIES], [f"{c}_flags" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=codes, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=codes, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES, outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
        VectorAssembler(inputCols=["scaled", *flags], outputCol="features"),
        LogisticRegression(labelCol="scored", regParam=1e-4, maxIter=200, tol=1e-9),
    ]).fit(train)


def forecast_scorers(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``p_goal``, the chance to score, for every row."""
    return model.transform(rows).select("player_id", "match_id", "match_date", "scored", vector_to_array("probability")[1].alias("p_goal"))


def save_scorers(spark: SparkSession, model: PipelineModel, path: str) -> str:
    """Save a fitted model with the list of its features."""
    model.write().save(f"{path}/model")
    spark.createDataFrame([(CATEGORIES + FEATURES,)], "features array<string>").write.parquet(f"{path}/features")
    return path


def load_scorers(spark: SparkSession, path: str, rows: DataFrame) -> PipelineModel:
    """Load a saved model; fails if ``rows`` lack one of its features."""
    missing = set(spark.read.parquet(f"{path}/features").first()["features"]) - set(rows.columns)
    if missing:
        raise ValueError(f"the scorer model needs columns that are not there: {sorted(missing)}")
    return PipelineModel.load(f"{path}/model")
