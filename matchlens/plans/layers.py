"""Layer jobs: read delivered files from a data folder and build the bronze,
silver and gold layers, the match tables and the current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.operators.history import elo_ratings, prematch_features
from matchlens.operators.matches import team_match_rollup, valid_matches
from matchlens.operators.refine import gold_enrich, silver_refine
from matchlens.operators.state import h2h_state, team_state_current
from matchlens.sources.tables import read_appearances, read_table, table_path


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_appearances(spark, table_path(data_dir, "appearances"))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_refine(bronze(spark, data_dir))


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_enrich(silver(spark, data_dir))


def rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_match_rollup(silver(spark, data_dir))


def matches(spark: SparkSession, data_dir: str, persist: bool = True) -> DataFrame:
    """Valid matches, one narrow row each. Every history feature, the Elo
    fold and the state read this table several times, so by default it is
    checkpointed once to the shared folder instead of re-deriving it from
    the appearance files in each branch of the plan."""
    df = valid_matches(rollup(spark, data_dir))
    if persist:
        from matchlens.session import shared_dir
        shared_dir(spark)
        df = df.checkpoint(eager=True)
    return df


def features(spark: SparkSession, data_dir: str, persist: bool = True) -> DataFrame:
    """Pre-match feature table; with ``persist`` it is checkpointed to the
    shared folder so model search does not replay the history per fit."""
    df = prematch_features(matches(spark, data_dir))
    if persist:
        from matchlens.session import shared_dir
        shared_dir(spark)
        df = df.checkpoint(eager=True)
    return df


def state(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(team state, head-to-head state) after all valid matches."""
    m = matches(spark, data_dir)
    return team_state_current(m, elo_ratings(m)), h2h_state(m)


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecasts")
