"""Bronze to silver to gold refinement of appearance rows.

Silver types the date, adds label flags, goal difference and efficiency
ratios, fills the rate columns and flags players valued above the median.
Gold adds running player and team totals, recent form, the record against
each opponent and the comparison with the position baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.functions import nan_to_null, result_flag, strict_date
from matchlens.schemas import BRONZE_COLUMNS, SILVER_COLUMNS

ZERO_FILLED = ["expected_goals_xg", "expected_assists_xa", "pass_accuracy",
               "save_percentage", "player_rating", "performance_score"]
#: Whole appearance rows that one task sorts, about; they take some 900 bytes each.
ROWS_A_TASK = 250_000


def median_value(df: DataFrame, column: str = "market_value_eur",
                 accuracy: int = 100) -> DataFrame:
    """One-row approximate median of a column over all rows, nulls and NaN
    skipped; ``accuracy`` 100 keeps the rank within 1% of the row count."""
    values = nan_to_null(column)
    return df.select(
        F.percentile_approx(values, 0.5, accuracy).cast("double").alias(f"median_{column}"),
        F.count(values).alias("n_values"),
    )


def match_date_parse(bronze: DataFrame) -> DataFrame:
    """Which match-date texts are real ``yyyy-MM-dd`` days, with row counts."""
    return (bronze.groupBy(F.col("match_date").alias("raw_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("raw_date", strict_date("raw_date").alias("match_date"),
                    strict_date("raw_date").isNotNull().alias("is_valid"), "n_rows"))


def silver_refine(bronze: DataFrame, median_accuracy: int = 100) -> DataFrame:
    """Bronze rows to silver rows: one output row per input row, 84 columns."""
    doubles = [f.name for f in bronze.schema.fields if isinstance(f.dataType, T.DoubleType)]
    cleaned = bronze.withColumns({c: nan_to_null(c) for c in doubles})
    cleaned = cleaned.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in ZERO_FILLED})
    cleaned = cleaned.withColumn("match_date", strict_date("match_date"))
    median = median_value(bronze, "market_value_eur", median_accuracy) \
        .select("median_market_value_eur").scalar()
    added = {
        "scored_goal": F.when(F.col("goals") > 0, F.lit(1)).otherwise(F.lit(0)).cast("int"),
        "team_won": result_flag("match_result", "W"),
        "team_draw": result_flag("match_result", "D"),
        "team_lost": result_flag("match_result", "L"),
        "goal_difference": F.col("goals_team") - F.col("goals_opponent"),
        "goal_per_shot": F.when(F.col("shots") > 0, F.col("goals") / F.col("shots"))
                          .otherwise(F.lit(0.0)),
        "assist_per_key_pass": F.when(F.col("key_passes") > 0, F.col("assists") / F.col("key_passes"))
                                .otherwise(F.lit(0.0)),
        "high_value_player": F.when(F.col("market_value_eur") > median, F.lit(1))
                              .otherwise(F.lit(0)).cast("int"),
    }
    return cleaned.withColumns(added).select(*SILVER_COLUMNS)


def position_baseline(silver: DataFrame) -> DataFrame:
    """Mean goals, assists and rating per exact position text, null its own group."""
    return silver.groupBy("position").agg(
        F.avg("goals").alias("position_avg_goals"),
        F.avg("assists").alias("position_avg_assists"),
        F.avg("player_rating").alias("position_avg_rating"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _team_running_totals(silver: DataFrame) -> DataFrame:
    """Running team totals over player rows, peers on the same date included.

    Rows are first reduced to one per (team, date), so the running window
    runs over a table bounded by teams x days rather than over every player
    row of a team; a team that plays a large share of all matches never puts
    its rows into one task.
    """
    per_day = silver.groupBy("team", "match_date").agg(
        F.sum("team_won").alias("_wins"), F.sum("goals_team").alias("_goals"),
        F.count(F.lit(1)).alias("_rows"))
    upto = Window.partitionBy("team").orderBy(F.col("match_date").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        F.col("team").alias("_t_team"), F.col("match_date").alias("_t_date"),
        F.sum("_wins").over(upto).alias("team_total_wins"),
        F.sum("_goals").over(upto).alias("team_total_goals"),
        F.sum("_rows").over(upto).alias("team_games_played"),
    )


def dealt_by_key(rows: DataFrame, keys) -> DataFrame:
    """The rows shuffled by ``keys``, into more parts for more rows, so that no task's share grows with the table."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = rows.count() // ROWS_A_TASK
    return rows.repartition(parts, *keys) if parts > usual else rows


def gold_enrich(silver: DataFrame) -> DataFrame:
    """Silver rows plus the 18 gold history and position columns (102 columns)."""
    # Windows of one order stand together, so that whole rows are sorted twice, not three times.
    by_player = Window.partitionBy("player_id").orderBy(F.col("match_date").asc_nulls_first())
    player_upto = by_player.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    recent = Window.partitionBy("player_id").orderBy(
        F.col("match_date").asc_nulls_first(), "match_id", "ingested_at").rowsBetween(-3, -1)
    vs_opp = Window.partitionBy("player_id", "opponent_team") \
        .orderBy(F.col("match_date").asc_nulls_first()) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)

    player = dealt_by_key(silver, ["player_id"]).withColumn("player_goals_vs_opponent", F.sum("goals").over(vs_opp)).withColumns({
        "_recent_goals": F.sum("goals").over(recent),
        "_recent_rating": F.avg("player_rating").over(recent),
    }).withColumns({
        "player_games_played": F.count(F.lit(1)).over(player_upto),
        "player_total_goals": F.sum("goals").over(player_upto),
        "player_total_assists": F.sum("assists").over(player_upto),
        "player_avg_rating": F.avg("player_rating").over(player_upto),
        "player_avg_minutes": F.avg("minutes_played").over(player_upto),
    }).withColumn("player_goals_per_game", F.col("player_total_goals") / F.col("player_games_played"))

    # A row per team and match day goes to the player rows: dealt by team and day, those
    # would all be shuffled a second time, whole.
    team = _team_running_totals(silver)
    joined = player.join(
        F.broadcast(team),
        (player["team"].eqNullSafe(team["_t_team"]))
        & (player["match_date"].eqNullSafe(team["_t_date"])),
        "left")

    baseline = position_baseline(silver).drop("n_rows").withColumnRenamed("position", "_b_position")
    # A row per position: dealt by position, most rows would end up in a few tasks.
    joined = joined.join(F.broadcast(baseline), joined["position"] == baseline["_b_position"], "left")

    return joined.withColumns({
        "team_win_rate": F.col("team_total_wins") / F.col("team_games_played"),
        "player_recent_goals": F.coalesce(F.col("_recent_goals"), F.lit(0)).cast("long"),
        "player_recent_avg_rating": F.coalesce(F.col("_recent_rating"), F.lit(0.0)),
        "goals_vs_position_avg": F.col("goals") - F.col("position_avg_goals"),
        "rating_vs_position_avg": F.col("player_rating") - F.col("position_avg_rating"),
    }).select(*SILVER_COLUMNS, *[
        "player_games_played", "player_total_goals", "player_total_assists", "player_avg_rating",
        "player_avg_minutes", "player_goals_per_game", "team_total_wins", "team_total_goals",
        "team_games_played", "team_win_rate", "player_recent_goals", "player_recent_avg_rating",
        "player_goals_vs_opponent", "position_avg_goals", "position_avg_assists",
        "position_avg_rating", "goals_vs_position_avg", "rating_vs_position_avg",
    ])


def latest_deliveries(rows: DataFrame, keys=("player_id", "match_id"),
                      order_col: str = "ingested_at") -> DataFrame:
    """One row per key: the delivery with the greatest ``order_col``.

    A row number over each key's deliveries (a handful of rows per key)
    keeps the plan column-prunable: a consumer that needs ten columns makes
    the scan and the shuffle carry only those ten.
    """
    latest = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return rows.withColumn("_latest", F.row_number().over(latest)) \
        .filter(F.col("_latest") == 1).drop("_latest")


def merge_deliveries(current: DataFrame | None, incoming: DataFrame,
                     keys=("player_id", "match_id"), order_col: str = "ingested_at") -> DataFrame:
    """Merge new deliveries into a current table: later deliveries replace
    earlier ones per key. Idempotent, and independent of batch boundaries."""
    union = incoming if current is None else current.unionByName(incoming)
    return latest_deliveries(dealt_by_key(union, keys), keys, order_col).select(*incoming.columns)


__all__ = ["median_value", "match_date_parse", "silver_refine", "position_baseline",
           "gold_enrich", "latest_deliveries", "merge_deliveries", "BRONZE_COLUMNS"]
