"""One job per query: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the delivered tables as Parquet
(appearances, fixtures, player_queries, forecasts).
"""

from __future__ import annotations

import datetime
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import asof, competitions, conversion, encoding, evaluation, legacy, lookup, matches as mt, profiling
from matchlens.operators import monitoring, refine, serving, similarity, splits, state as st
from matchlens.operators.history import elo_by_pool, elo_ratings, h2h_prior, team_prior_form
from matchlens.plans import layers
from matchlens.schemas import BRONZE_SCHEMA, PLAYER_LABELS
from matchlens.session import fresh_path, shared_dir
from matchlens.sources.tables import (current_table, ensure_namespaces, overwrite_table, read_appearances,
                                      read_table, replace_table, scan_table, shape, table_folder)

log = logging.getLogger(__name__)

STAGE_COLUMNS = ["player_id", "match_id", "ingested_at", "match_date", "player_name", "team",
                 "opponent_team", "position", "match_result", "tournament_stage", "goals_team",
                 "goals_opponent", "minutes_played", "goals", "shots", "market_value_eur",
                 "expected_goals_xg", "player_rating", "performance_score"]


def _replaced(df: DataFrame, name: str) -> DataFrame:
    """Replace the stored table ``name``, log its size, and return it as stored."""
    table = replace_table(df, table_folder(df.sparkSession, name))
    log.info("%s: %d rows, %d columns", name, *shape(table))
    return table


# ---- ingestion and layers -------------------------------------------------

def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layer namespaces, load the delivered files with the declared
    schema, replace the bronze table and return it (projected)."""
    ensure_namespaces(spark)
    return _replaced(layers.bronze(spark, data_dir), "bronze").select(*STAGE_COLUMNS)


def csv_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Replace the bronze table by the CSV deliveries under ``path`` and return it (projected)."""
    ensure_namespaces(spark)
    return _replaced(read_appearances(spark, path, "csv"), "bronze").select(*STAGE_COLUMNS)


def number_conversion(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Convert delivered number texts and replace the table of rejected values."""
    converted = conversion.convert_numbers(rows, columns).checkpoint()
    _replaced(conversion.rejected_values(converted, ["player_id", "match_id", "ingested_at"]), "monitoring/rejected_numbers")
    return converted


def appearance_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into the current appearance table (latest per key).

    Every delivery folder feeds a current table of its own.
    """
    name = "appearances-" + hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    current = current_table(spark, table_folder(spark, name))
    return _replaced(refine.merge_deliveries(current, layers.bronze(spark, data_dir)), name).select(*STAGE_COLUMNS)


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the feed's daily quality record among the monitoring tables and return it."""
    ensure_namespaces(spark)
    return _replaced(monitoring.delivery_quality(layers.bronze(spark, data_dir)), "monitoring/delivery_quality")


def match_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine.match_date_parse(layers.bronze(spark, data_dir))


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the silver table and return its projection."""
    return _replaced(layers.silver(spark, data_dir), "silver").select(
        "player_id", "match_id", "ingested_at", "match_date", "goals", "shots", "assists",
        "key_passes", "market_value_eur", "expected_goals_xg", "expected_assists_xa",
        "pass_accuracy", "save_percentage", "player_rating", "performance_score", "scored_goal",
        "team_won", "team_draw", "team_lost", "goal_difference", "goal_per_shot",
        "assist_per_key_pass", "high_value_player")


def gold_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the gold table and return its projection."""
    return _replaced(layers.gold(spark, data_dir), "gold").select(
        "player_id", "match_id", "ingested_at", "match_date", "team", "opponent_team", "position",
        "player_games_played", "player_total_goals", "player_total_assists", "player_avg_rating",
        "player_avg_minutes", "player_goals_per_game", "team_total_wins", "team_total_goals",
        "team_games_played", "team_win_rate", "player_recent_goals", "player_recent_avg_rating",
        "player_goals_vs_opponent", "position_avg_goals", "position_avg_assists",
        "position_avg_rating", "goals_vs_position_avg", "rating_vs_position_avg")


def layer_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze, silver and gold in one run and report their shapes."""
    ensure_namespaces(spark)
    bronze = _replaced(layers.bronze(spark, data_dir), "bronze")
    silver = _replaced(refine.silver_refine(bronze), "silver")
    gold = _replaced(refine.gold_enrich(silver), "gold")
    return profiling.table_shape({"bronze": bronze, "silver": silver, "gold": gold})


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shape({"bronze": layers.bronze(spark, data_dir),
                                  "silver": layers.silver(spark, data_dir),
                                  "gold": layers.gold(spark, data_dir)})


def median_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine.median_value(layers.bronze(spark, data_dir)).withColumnRenamed(
        "median_market_value_eur", "median_market_value")


def position_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine.position_baseline(layers.silver(spark, data_dir))


# ---- profiling -------------------------------------------------------------

def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_balance(layers.silver(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_counts(layers.bronze(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_columns(layers.silver(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(layers.gold(spark, data_dir))


def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.leakage_screen(profiling.correlation_matrix(layers.gold(spark, data_dir)))


def profile_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.sample_rows(layers.gold(spark, data_dir), columns=BRONZE_SCHEMA.fieldNames()).select(
        "player_id", "match_id", "ingested_at", "match_date", "team", "position", "goals",
        "player_rating", "scored_goal", "player_games_played")


def player_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.player_roster(layers.silver(spark, data_dir))


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scouting list: for every player the ten others whose play is most alike."""
    shared_dir(spark)
    return similarity.similar_players(similarity.play_profiles(refine.latest_deliveries(layers.bronze(spark, data_dir))))


def players_per_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.players_per_position(layers.silver(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.category_codes(layers.silver(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = layers.silver(spark, data_dir)
    ids = ["player_id", "match_id", "ingested_at"]
    return profiling.stratified_split(rows, "scored_goal", ids).unionByName(
        profiling.stratified_split(rows, "team_won", ids))


def appearance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling profile of the gold table as one long table:
    (section, name, value) rows for shape, balance, entities, summaries,
    correlations and the leakage screen."""
    g = layers.gold(spark, data_dir)
    sil = layers.silver(spark, data_dir)
    corr = profiling.correlation_matrix(g)
    parts = [
        g.select(F.lit("shape").alias("section"), F.lit("rows").alias("name"),
                 F.count(F.lit(1)).cast("double").alias("value")),
        g.limit(1).select(F.lit("shape").alias("section"), F.lit("columns").alias("name"),
                          F.lit(float(len(g.columns))).alias("value")),
        profiling.class_balance(sil).select(F.lit("label_share").alias("section"),
                                            F.concat_ws("=", "label", F.col("value").cast("string")).alias("name"),
                                            F.col("share").alias("value")),
        profiling.distinct_counts(layers.bronze(spark, data_dir)).select(F.inline(F.array(*[
            F.struct(F.lit("distinct").alias("section"), F.lit(c).alias("name"),
                     F.col(c).cast("double").alias("value"))
            for c in ["n_players", "n_teams", "n_stadiums", "n_matches"]]))),
        profiling.describe_columns(sil).select(F.inline(F.array(*[
            F.struct(F.lit("describe").alias("section"),
                     F.concat_ws(".", "column_name", F.lit(s)).alias("name"),
                     F.col(s).cast("double").alias("value"))
            for s in ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]]))),
        corr.select(F.lit("correlation").alias("section"), F.concat_ws("~", "x", "y").alias("name"),
                    F.col("corr").alias("value")),
        profiling.leakage_screen(corr).select(
            F.concat(F.lit("leakage_"), F.col("flag")).alias("section"),
            F.concat_ws("~", "target", "feature").alias("name"), F.col("corr").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- match tables and history ---------------------------------------------

def team_match_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.rollup(spark, data_dir)


def two_sides_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failing matches: write them with their reason, return them."""
    bad = mt.two_sides_check(layers.rollup(spark, data_dir))
    path = overwrite_table(bad, fresh_path(spark, "quarantined_matches"))
    return scan_table(spark, path)


def match_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.match_sequence(layers.matches(spark, data_dir))


def elo_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return elo_ratings(layers.matches(spark, data_dir))


def elo_pool_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo replay rated apart within each competition, and again within each season."""
    return elo_by_pool(layers.matches(spark, data_dir), read_table(spark, data_dir, "match_listings"))


def team_prior_form_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_prior_form(mt.valid_team_rows(layers.matches(spark, data_dir)))


def h2h_prior_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return h2h_prior(mt.valid_team_rows(layers.matches(spark, data_dir)))


def prematch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table, persisted to the shared folder for model search."""
    path = overwrite_table(layers.features(spark, data_dir), fresh_path(spark, "prematch_features"))
    return scan_table(spark, path)


def team_state_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.state(spark, data_dir)[0]


def h2h_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.state(spark, data_dir)[1]


def state_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the rounded team and head-to-head state tables; return the team table."""
    team, h2h = layers.state(spark, data_dir)
    _replaced(st.rounded(h2h, st.H2H_STATE_PLACES), "h2h_state")
    return _replaced(st.rounded(team, st.TEAM_STATE_PLACES), "team_state")


def published_state(spark: SparkSession) -> tuple[DataFrame | None, DataFrame | None]:
    """(team state, head-to-head state) as last published, for readers that know only the names."""
    return current_table(spark, table_folder(spark, "team_state")), current_table(spark, table_folder(spark, "h2h_state"))


def team_state_asof(spark: SparkSession, data_dir: str, dates: list[datetime.date] | None = None) -> DataFrame:
    """Team state as known on each date; by default the days of fixture requests and every New Year with arrivals."""
    silver = layers.silver(spark, data_dir)
    if dates is None:
        asked = read_table(spark, data_dir, "fixtures").select(F.to_date("requested_at").alias("day"))
        years = silver.select(F.trunc("ingested_at", "year").alias("day"))
        dates = [r["day"] for r in asked.union(years).where("day is not null").distinct().collect()]
    shared_dir(spark)
    return asof.team_state_as_of(silver, dates)


def competition_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = mt.valid_team_rows(layers.matches(spark, data_dir))
    return competitions.standings(rows, read_table(spark, data_dir, "match_listings"))


def forecast_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the table of settled forecasts and return it; conflicts are logged."""
    settled = _replaced(evaluation.settle_forecasts(layers.forecasts(spark, data_dir), layers.matches(spark, data_dir)), "settled_forecasts")
    log.info("%d forecasts were logged with another outcome than played", settled.where("status = 'conflict'").count())
    return settled


def correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the feed's audit trail among the monitoring tables and return it."""
    ensure_namespaces(spark)
    return _replaced(monitoring.correction_log(layers.bronze(spark, data_dir)), "monitoring/correction_log")


def sorted_team_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.sorted_team_list(layers.state(spark, data_dir)[0])


def top_elo_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.top_elo_teams(layers.state(spark, data_dir)[0])


# ---- splits ----------------------------------------------------------------

def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.temporal_split(layers.features(spark, data_dir))


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.expanding_folds(splits.temporal_split(layers.features(spark, data_dir)))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    f = layers.features(spark, data_dir)
    return splits.split_summary(f, splits.temporal_split(f))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    f = layers.features(spark, data_dir)
    train = splits.with_split(f, splits.temporal_split(f)).filter(F.col("split") == "train")
    return splits.standardize_features(train)


def participants(spark: SparkSession, data_dir: str) -> DataFrame:
    f = layers.features(spark, data_dir)
    test = splits.with_split(f, splits.temporal_split(f)).filter(F.col("split") == "test")
    return legacy.participants(test)


def team_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.team_profile(layers.silver(spark, data_dir))


def profiles_in_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.profiles_in_split(team_profile(spark, data_dir), participants(spark, data_dir)) \
        .select("team", "n_rows", "goals_sum", "assists_sum", "win_rows")


def legacy_team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    g = layers.gold(spark, data_dir)
    return legacy.legacy_team_features(g, encoding.target_encoding(g))


# ---- encodings ------------------------------------------------------------

def target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.target_encoding(layers.silver(spark, data_dir))


def player_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    # The encodings see labels and categories only, which silver holds already. Each column reads them anew.
    enc = encoding.target_encoding(layers.silver(spark, data_dir))
    enc = scan_table(spark, overwrite_table(enc, fresh_path(spark, "encodings")))
    return encoding.player_feature_matrix(layers.gold(spark, data_dir), PLAYER_LABELS, enc)


def latest_player_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.latest_player_row(layers.gold(spark, data_dir))


def player_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.player_lookup(read_table(spark, data_dir, "player_queries"), layers.gold(spark, data_dir))


# ---- serving ----------------------------------------------------------------

def fixture_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate fixture requests; rejected ones are written with their status."""
    team, _ = layers.state(spark, data_dir)
    checked = serving.fixture_validation(read_table(spark, data_dir, "fixtures"), team)
    path = overwrite_table(checked, fresh_path(spark, "fixture_validation"))
    return scan_table(spark, path)


def fixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    team, h2h = layers.state(spark, data_dir)
    valid = serving.fixture_validation(read_table(spark, data_dir, "fixtures"), team)
    return serving.fixture_features(valid, team, h2h).drop("team_a", "team_b")


def matchup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    team, h2h = layers.state(spark, data_dir)
    valid = serving.fixture_validation(read_table(spark, data_dir, "fixtures"), team)
    return serving.matchup_report(valid, team, h2h)


# ---- forecast evaluation ----------------------------------------------------

def _scored(spark, data_dir):
    return evaluation.scored_rows(layers.forecasts(spark, data_dir))


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.latest_forecasts(layers.forecasts(spark, data_dir))


def match_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.match_verdict(layers.forecasts(spark, data_dir)).drop()


def nondraw_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.nondraw_metrics(_scored(spark, data_dir))


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.calibration_error(_scored(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.calibration_curve(_scored(spark, data_dir))


def multiclass_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.multiclass_accuracy(_scored(spark, data_dir))


def multiclass_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.multiclass_log_loss(_scored(spark, data_dir))


def multiclass_brier(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.multiclass_brier(_scored(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.forecast_binary_metrics(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.forecast_roc_auc(_scored(spark, data_dir))


def legacy_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.legacy_baseline_metrics(_scored(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven metrics per logged model, also written as a JSON report."""
    table = evaluation.model_comparison(_scored(spark, data_dir))
    path = fresh_path(spark, "model_comparison_report")
    table.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(table.schema).json(path)
