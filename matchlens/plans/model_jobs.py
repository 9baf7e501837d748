"""Model jobs: train, tune, calibrate, evaluate, save and serve match models,
and the player-row models behind the legacy baseline."""

from __future__ import annotations

import json
import random
import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.ml import outcome as oc, scorers
from matchlens.ml.player import answer_requests, fit_player_model, save_player_model, score_players
from matchlens.ml.scorelines import fit_scorelines, forecast_scorelines
from matchlens.operators import encoding, evaluation, legacy, monitoring, profiling, refine, serving, splits, tournament
from matchlens.operators import state as st
from matchlens.operators.matches import valid_team_rows
from matchlens.plans import layers
from matchlens.schemas import MATCH_FEATURES, PLAYER_CATEGORICAL, PLAYER_FEATURES, PLAYER_LABELS
from matchlens.session import fresh_path
from matchlens.sources.tables import (overwrite_table, publish_together, published_parts, read_table, replace_table,
                                      scan_table, table_folder)

REPORT_METRICS = ["accuracy_3", "log_loss_3", "brier_3", "nd_accuracy", "nd_ece"]
# Grids of the boosted candidates: rounds, depth, learning rate, row and
# column sampling, and (second grid only) the minimum leaf size.
BOOSTED_GRID = {"rounds": [100, 200, 300, 500], "depth": [2, 3, 4, 5],
                "rate": [0.01, 0.03, 0.05, 0.1], "row_sample": [0.6, 0.8, 1.0],
                "col_sample": [0.6, 0.8, 1.0]}
MIN_LEAF_GRID = [10, 30, 50]


def split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persisted feature table with seq and split columns."""
    f = layers.features(spark, data_dir)
    return splits.with_split(f, splits.temporal_split(f)).cache()


def _part(table: DataFrame, name: str) -> DataFrame:
    return table.filter(F.col("split") == name)


def _metrics(scored: DataFrame, name: str) -> DataFrame:
    return evaluation.model_comparison(evaluation.probability_rows(scored, name))


def _metric_values(scored: DataFrame) -> dict[str, float]:
    row = _metrics(scored, "m").first()
    return {m: row[m] for m in REPORT_METRICS}


# ---- logistic regression with time-ordered cross-validation -----------------

def _scaled(table: DataFrame) -> DataFrame:
    scaling = splits.standardize_features(_part(table, "train"))
    return splits.apply_scaling(table, scaling).cache()


def tune_logistic(table: DataFrame, folds: DataFrame, c_values=None):
    """(best C, [(C, cv loss)]) over the C grid; ties go to the smaller C."""
    c_values = c_values or oc.c_grid()
    results = list(zip(c_values, oc.cross_validate(table, folds, [("logistic", {"c": c}) for c in c_values])))
    return min(results, key=lambda r: (r[1], r[0]))[0], results


def outcome_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split probabilities of the logistic model with C chosen by CV."""
    table = _scaled(split_table(spark, data_dir))
    folds = splits.expanding_folds(table.select("match_id", "seq", "split"))
    best, _ = tune_logistic(table, folds)
    model = oc.fit_logistic(_part(table, "train"), best)
    return model.transform(_part(table, "test")).select(
        "match_id", *oc.PROB_COLS, F.lit(float(best)).alias("c"))


# ---- boosted trees -----------------------------------------------------------

def outcome_boosted(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Test-split probabilities of the three-class boosted model."""
    table = split_table(spark, data_dir)
    model = oc.fit_boosted(_part(table, "train"), params)
    return model.transform(_part(table, "test")).select("match_id", *oc.PROB_COLS)


def draw_settings(seed: int = 42, n_a: int = 20, n_b: int = 20) -> list[tuple[str, int, dict]]:
    """The logistic C grid, then two seeded random draws from the boosted grids."""
    rng = random.Random(seed)
    out = [("logistic", i + 1, {"c": c}) for i, c in enumerate(oc.c_grid())]
    for family, n, with_leaf in (("grid_a", n_a, False), ("grid_b", n_b, True)):
        for i in range(n):
            s = {k: float(rng.choice(v)) for k, v in BOOSTED_GRID.items()}
            if with_leaf:
                s["min_leaf"] = float(rng.choice(MIN_LEAF_GRID))
            out.append((family, i + 1, s))
    return out


def random_search(spark: SparkSession, data_dir: str, n_a: int = 20, n_b: int = 20) -> DataFrame:
    """Score every candidate setting by mean fold log loss, mark the best and
    refit it on all train rows."""
    table = _scaled(split_table(spark, data_dir))
    folds = splits.expanding_folds(table.select("match_id", "seq", "split"))
    settings = draw_settings(42, n_a, n_b)

    losses = oc.cross_validate(table, folds, [("logistic" if f == "logistic" else "boosted", p) for f, _, p in settings])
    results = [(*setting, loss) for setting, loss in zip(settings, losses)]
    best = min(range(len(results)), key=lambda i: (results[i][3], i))
    family, _, params, _ = results[best]
    train = _part(table, "train")
    refit = oc.fit_logistic(train, params["c"]) if family == "logistic" else oc.fit_boosted(train, params)
    path = fresh_path(spark, "search_best_model")
    oc.save_model(refit, path, spark)
    schema = "family string, setting int, params map<string,double>, cv_log_loss double, is_best boolean"
    return spark.createDataFrame(
        [(f, i, {k: float(v) for k, v in p.items()}, float(loss), n == best)
         for n, (f, i, p, loss) in enumerate(results)], schema)


# ---- calibration, refit check, importance, persistence ------------------------

def platt_calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    table = split_table(spark, data_dir)
    base = oc.fit_boosted(_part(table, "train"))
    calibrated = oc.fit_platt(base, _part(table, "calibration"))
    return calibrated.transform(_part(table, "test")).select("match_id", *oc.PROB_COLS)


def write_report(spark: SparkSession, report: dict, path: str) -> str:
    spark.createDataFrame([(json.dumps(report, default=str),)], "report string").coalesce(1) \
        .write.mode("overwrite").text(path)
    return path


def read_report(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


def metrics_refit_check(spark: SparkSession, data_dir: str, tolerance: float = 1e-6,
                        report_path: str | None = None) -> DataFrame:
    """Refit the stored model settings uncalibrated and compare test metrics
    with the stored report; drifting metrics are warned about, never fatal."""
    table = split_table(spark, data_dir)
    train, test = _part(table, "train"), _part(table, "test")
    if report_path is None:
        model = oc.fit_boosted(train)
        report = {"model": "boosted", "params": model.params,
                  "test_metrics": _metric_values(model.transform(test))}
        report_path = write_report(spark, report, fresh_path(spark, "training_report"))
    stored = read_report(spark, report_path)
    refit = oc.fit_boosted(train, stored["params"])
    now = _metric_values(refit.transform(test))
    rows = []
    for m in REPORT_METRICS:
        before, after = stored["test_metrics"][m], now[m]
        delta = None if before is None or after is None else after - before
        warn = delta is not None and abs(delta) > tolerance
        if warn:
            warnings.warn(f"metric {m} drifted: stored {before}, refit {after}")
        rows.append((m, before, after, delta, warn))
    return spark.createDataFrame(rows, "metric string, stored double, refit double, delta double, warn boolean")


def feature_importance_top(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The k features with most tree splits in the boosted model, as a share
    of the top one; all 26 counts are written as a JSON report."""
    table = split_table(spark, data_dir)
    model = oc.fit_boosted(_part(table, "train"))
    counts = model.split_counts()
    all_counts = spark.createDataFrame(
        [(i + 1, f, int(counts[f])) for i, f in enumerate(MATCH_FEATURES)],
        "position int, feature string, splits bigint")
    all_counts.coalesce(1).write.mode("overwrite").json(fresh_path(spark, "feature_importance"))
    top = all_counts.orderBy(F.col("splits").desc(), "position").limit(k)
    peak = all_counts.select(F.max("splits")).scalar()
    divisor = F.when(peak == 0, F.lit(1)).otherwise(peak)
    return top.select(F.row_number().over(Window.orderBy(F.col("splits").desc(), "position")).cast("int").alias("rank"),
                      "feature", "splits", (F.col("splits") * 100.0 / divisor).alias("pct"))


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the boosted model with its contract, reload it and compare scores."""
    table = split_table(spark, data_dir)
    test = _part(table, "test")
    model = oc.fit_boosted(_part(table, "train"))
    path = oc.save_model(model, fresh_path(spark, "match_model"), spark)
    loaded = oc.load_model(path, spark, table=test)
    a = model.transform(test).select("match_id", *[F.col(p).alias(f"o_{p}") for p in oc.PROB_COLS])
    b = loaded.transform(test).select("match_id", *oc.PROB_COLS)
    j = b.join(a, "match_id")
    same = F.lit(True)
    for p in oc.PROB_COLS:
        same = same & F.col(p).eqNullSafe(F.col(f"o_{p}"))
    return j.select("match_id", *oc.PROB_COLS, same.alias("same"))


# ---- the full training run and its report ---------------------------------------

def train_outcome_model(spark: SparkSession, data_dir: str, calibrate: bool = False) -> dict:
    """Tune logistic C and compare with the boosted model by CV log loss,
    refit the winner on train rows, optionally calibrate it, evaluate on test,
    save the model and write the run report. Returns the report."""
    base = split_table(spark, data_dir)
    table = _scaled(base)
    folds = splits.expanding_folds(table.select("match_id", "seq", "split"))
    best_c, c_losses = tune_logistic(table, folds)
    logistic_loss = min(loss for c, loss in c_losses if c == best_c)
    boosted_loss = oc.cross_validate(base, folds, [("boosted", oc.DEFAULT_BOOSTED)])[0]
    train, cal, test = (_part(table, s) for s in ("train", "calibration", "test"))
    if boosted_loss < logistic_loss:
        chosen, params = "boosted", dict(oc.DEFAULT_BOOSTED)
        model = oc.fit_boosted(_part(base, "train"))
        train, cal, test = (_part(base, s) for s in ("train", "calibration", "test"))
    else:
        chosen, params = "logistic", {"c": best_c}
        model = oc.fit_logistic(train, best_c)
    uncal = _metric_values(model.transform(test))
    cal_model = oc.fit_platt(model, cal)
    calibrated = _metric_values(cal_model.transform(test))
    path = oc.save_model(model, fresh_path(spark, "match_model"), spark)
    sizes = {r["split"]: r["n_matches"] for r in splits.split_summary(base.drop("split", "seq"), base).collect()}
    report = {
        "model": chosen, "params": params, "calibrated": calibrate,
        "cv_log_loss": {"logistic": logistic_loss, "boosted": boosted_loss},
        "split_sizes": sizes, "test_metrics": calibrated if calibrate else uncal,
        "uncalibrated_metrics": uncal, "calibrated_metrics": calibrated,
        "features": MATCH_FEATURES, "model_path": path,
    }
    report["report_path"] = write_report(spark, report, fresh_path(spark, "training_report"))
    return report


def outcome_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job; return the test metrics of the chosen model,
    calibrated and uncalibrated, one row each."""
    r = train_outcome_model(spark, data_dir)
    rows = [(f"{r['model']}_uncalibrated", *[r["uncalibrated_metrics"][m] for m in REPORT_METRICS]),
            (f"{r['model']}_calibrated", *[r["calibrated_metrics"][m] for m in REPORT_METRICS])]
    return spark.createDataFrame(rows, "model string, " + ", ".join(f"{m} double" for m in REPORT_METRICS))


REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("params", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("calibrated", T.BooleanType()),
    T.StructField("cv_log_loss", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("split_sizes", T.MapType(T.StringType(), T.LongType())),
    T.StructField("test_metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("uncalibrated_metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("calibrated_metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("model_path", T.StringType()),
])


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training, then read its JSON report back with a declared schema."""
    r = train_outcome_model(spark, data_dir)
    return spark.read.schema(REPORT_SCHEMA).json(r["report_path"])


# ---- player-row models and the legacy baseline -----------------------------------

def _stored(df: DataFrame, name: str) -> DataFrame:
    return scan_table(df.sparkSession, overwrite_table(df, fresh_path(df.sparkSession, name)))


def _player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What player models, lookups and team profiles need of gold, stored, so that gold is derived once."""
    ids = ["player_id", "match_id", "match_date", "ingested_at", "player_name", "team"]
    return _stored(layers.gold(spark, data_dir).select(*ids, *PLAYER_LABELS, *PLAYER_FEATURES), "player_rows")


def _player_split(spark: SparkSession, data_dir: str, label: str, rows: DataFrame | None = None):
    """(Feature matrix with a ``split`` column, encodings fitted on its train rows), both stored.

    ``rows`` are those of ``_player_rows``, if they are there already. A row joins its side
    of the split as one array of features, which is cheaper to shuffle than 79 columns.
    """
    ids = ["player_id", "match_id", "ingested_at"]
    rows = _player_rows(spark, data_dir) if rows is None else rows
    # Copies of a row share one side of the split.
    parts = _stored(profiling.stratified_split(rows, label, ids).groupBy(*ids).agg(F.min("split").alias("split")), f"{label}_split")
    train = rows.select(*ids, label, *PLAYER_CATEGORICAL).join(_part(parts, "train"), ids)
    enc = _stored(encoding.target_encoding(train, labels=[label]), f"{label}_encodings")
    return _stored(encoding.player_feature_matrix(rows, label, enc).join(parts, ids), f"{label}_matrix"), enc


def _player_model_job(spark: SparkSession, data_dir: str, label: str, balance: bool) -> DataFrame:
    matrix, enc = _player_split(spark, data_dir, label)
    model = fit_player_model(_part(matrix, "train"), balance)
    save_player_model(model, enc, fresh_path(spark, f"{label}_model"))
    scored = _stored(score_players(model, _part(matrix, "test")).select("score", "label_value"), f"{label}_scores")
    auc = evaluation.roc_auc(scored, "score", "label_value").select("auc")
    bm = evaluation.binary_metrics(scored, "score", "label_value")
    return bm.select(F.col("n").alias("n_test"), F.lit(1).alias("_k"), "accuracy", "precision",
                     "recall", "f1").join(auc.withColumn("_k", F.lit(1)), "_k") \
        .select("n_test", "auc", "accuracy", "precision", "recall", "f1")


def goal_scorer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _player_model_job(spark, data_dir, "scored_goal", balance=True)


def team_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _player_model_job(spark, data_dir, "team_won", balance=False)


def player_goal_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each requested player scores, by the saved goal-scorer model."""
    rows = _player_rows(spark, data_dir)
    matrix, enc = _player_split(spark, data_dir, "scored_goal", rows)
    model = fit_player_model(_part(matrix, "train"), balance=True)
    path = save_player_model(model, enc, fresh_path(spark, "scored_goal_model"))
    found = answer_requests(path, "scored_goal", read_table(spark, data_dir, "player_queries"), rows)
    return found.select("query_id", "source", "player_id", "match_id", F.col("score").alias("p_goal"),
                        (F.col("score") > 0.5).alias("will_score"))


def scorer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who scores in the test matches, by a saved model that knows only what came before each match."""
    current = refine.silver_refine(refine.latest_deliveries(layers.bronze(spark, data_dir)))
    rows = scorers.scorer_features(current, split_table(spark, data_dir)).checkpoint()
    path = scorers.save_scorers(spark, scorers.fit_scorers(rows.where("split != 'test'")), fresh_path(spark, "scorer-model"))
    return scorers.forecast_scorers(scorers.load_scorers(spark, path, rows), _part(rows, "test"))


def team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy score per team: the team_won model applied to its profile row."""
    rows = _player_rows(spark, data_dir)
    matrix, _ = _player_split(spark, data_dir, "team_won", rows)
    model = fit_player_model(_part(matrix, "train"), balance=False)
    enc = _stored(encoding.target_encoding(rows, labels=["team_won"]), "team_encodings")
    teams = legacy.legacy_team_features(rows, enc).select("team", F.array(*PLAYER_FEATURES).alias("features"))
    return _stored(score_players(model, teams).select("team", "score"), "team_scores")


def pairwise_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    table = split_table(spark, data_dir)
    return legacy.pairwise_strength(_part(table, "test"), team_scores(spark, data_dir))


def legacy_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy baseline beside the boosted match model on the test split."""
    table = split_table(spark, data_dir)
    test = _part(table, "test")
    pairs = legacy.pairwise_strength(test, team_scores(spark, data_dir)) \
        .join(test.select("match_id", "target"), "match_id")
    legacy_rows = pairs.select(F.lit("legacy").alias("model"), F.col("p").alias("p_a"),
                               F.lit(None).cast("double").alias("p_draw"),
                               (1 - F.col("p")).alias("p_b"), F.col("target").cast("long").alias("outcome"))
    boosted = oc.fit_boosted(_part(table, "train")).transform(test)
    rows = legacy_rows.unionByName(evaluation.probability_rows(boosted, "boosted"))
    acc3 = legacy_rows.groupBy("model").agg(F.avg(F.when(
        F.when(F.col("p_a") > 0.5, 0).otherwise(2) == F.col("outcome"), 1.0).otherwise(0.0)).alias("_acc"))
    out = evaluation.model_comparison(rows).join(acc3, "model", "left")
    return out.withColumn("accuracy_3", F.coalesce("accuracy_3", "_acc")).drop("_acc")


# ---- serving -----------------------------------------------------------------------

def match_model(spark: SparkSession, data_dir: str):
    """The model that serves fixtures, fitted on the train split."""
    return oc.fit_match_model(_part(split_table(spark, data_dir), "train"))


def fixture_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid fixture in both orientations and average them."""
    model = match_model(spark, data_dir)
    return predict_fixtures(model, *layers.state(spark, data_dir),
                            read_table(spark, data_dir, "fixtures"))


def predict_fixtures(model, team_state: DataFrame, h2h: DataFrame, fixtures: DataFrame) -> DataFrame:
    valid = serving.fixture_validation(fixtures, team_state)
    return _symmetric(model, serving.fixture_features(valid, team_state, h2h))


def _symmetric(model, features: DataFrame) -> DataFrame:
    scored = model.transform(features).select(
        "fixture_id", "orientation", "team_a", "team_b",
        F.col("p_a").alias("p0"), F.col("p_draw").alias("p1"), F.col("p_b").alias("p2"))
    return serving.symmetric_prediction(scored)


def scoreline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every valid fixture with expected goals and the outcome chances that follow from them."""
    matches = layers.matches(spark, data_dir)
    # Every team with a valid match has a state, so its name is all that is checked here.
    teams = valid_team_rows(matches).select("team").distinct()
    valid = serving.fixture_validation(read_table(spark, data_dir, "fixtures"), teams)
    return forecast_scorelines(fit_scorelines(matches), valid)


def tournament_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances of the 32 strongest teams in every round of a knockout tournament."""
    team, h2h = layers.state(spark, data_dir)
    teams = tournament.entrants(team.checkpoint()).checkpoint()
    features = serving.fixture_features(tournament.pairings(teams), team, h2h)
    return tournament.tournament_odds(teams, _symmetric(match_model(spark, data_dir), features).checkpoint())


def serving_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both state tables and the match model together, then answer all fixtures from them."""
    team, h2h = layers.state(spark, data_dir)
    paths = {"team_state": overwrite_table(st.rounded(team, st.TEAM_STATE_PLACES), fresh_path(spark, "serving-team-state")),
             "h2h_state": overwrite_table(st.rounded(h2h, st.H2H_STATE_PLACES), fresh_path(spark, "serving-h2h-state")),
             "match_model": oc.save_model(match_model(spark, data_dir), fresh_path(spark, "serving-model"), spark)}
    publish_together(spark, "serving", paths)
    return answer_fixtures(spark, read_table(spark, data_dir, "fixtures"))


def answer_fixtures(spark: SparkSession, fixtures: DataFrame) -> DataFrame:
    """Answer fixture requests from what is published, which is all that a reader needs."""
    parts = published_parts(spark, "serving")
    team, h2h = scan_table(spark, parts["team_state"]), scan_table(spark, parts["h2h_state"])
    valid = serving.fixture_validation(fixtures, team)
    features = serving.fixture_features(valid, team, h2h)
    known = features.where("orientation = 'ab'").select("fixture_id", "elo_a", "elo_b", "winrate_a", "winrate_b", "h2h_matches", "h2h_gd_a")
    scored = _symmetric(oc.load_model(parts["match_model"], spark, features), features).select("fixture_id", *oc.PROB_COLS, "favourite")
    return valid.select("fixture_id", "status", "team_a", "team_b").join(known, "fixture_id", "left").join(scored, "fixture_id", "left")


def feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record how far the features of requested fixtures lie from those of the train split."""
    team, h2h = layers.state(spark, data_dir)
    valid = serving.fixture_validation(read_table(spark, data_dir, "fixtures"), team)
    served = serving.fixture_features(valid, team, h2h).where("orientation = 'ab'")
    skew = monitoring.feature_skew(_part(split_table(spark, data_dir), "train"), served, MATCH_FEATURES)
    return replace_table(skew, table_folder(spark, "monitoring/feature_skew"))


# ---- schema and SQL access ----------------------------------------------------------

def contract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature names the player model expects against those the gold table supplies.

    Each is missing, extra or common, with the number of names of that ``status`` and of
    gold rows that hold a value for it: a feature can be there by name and yet be empty.
    """
    gold = layers.gold(spark, data_dir)
    supplied = gold.agg(*[F.count(c).alias(c) for c in gold.columns]).unpivot([], gold.columns, "feature", "n_values")
    expected = spark.createDataFrame([(c, True) for c in PLAYER_FEATURES], "feature string, expected boolean")
    status = F.when(F.col("n_values").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("common")
    return (expected.join(supplied, "feature", "full").withColumn("status", status)
            .select("feature", "status", F.count(F.lit(1)).over(Window.partitionBy("status")).alias("n_status"),
                    F.coalesce("n_values", F.lit(0)).alias("n_values")))


LAYER_QUERY = ("SELECT team, elo, matches_played, winrate FROM team_state "
               "WHERE matches_played >= :min_matches ORDER BY elo DESC, team")


def layer_sql_query(spark: SparkSession, data_dir: str, query: str = LAYER_QUERY,
                    args: dict | None = None) -> DataFrame:
    """Register the layers and state tables as views and run a parameterised query."""
    team, h2h = layers.state(spark, data_dir)
    views = {"bronze": layers.bronze(spark, data_dir), "silver": layers.silver(spark, data_dir),
             "gold": layers.gold(spark, data_dir), "team_state": team, "h2h_state": h2h}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {"min_matches": 1})
