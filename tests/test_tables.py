"""Stored tables keep their place: writers replace them, readers find them by name."""

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from matchlens.operators import monitoring
from matchlens.plans import jobs, layers
from matchlens.schemas import BRONZE_SCHEMA
from matchlens.session import shared_dir
from matchlens.sources.tables import current_table, replace_table, table_folder


def bronze(spark, rows):
    """Appearance rows with the given values; every other column is null."""
    return spark.createDataFrame([tuple(r.get(c) for c in BRONZE_SCHEMA.fieldNames()) for r in rows], BRONZE_SCHEMA)


def test_second_write_replaces_the_first(spark):
    folder = table_folder(spark, "test-numbers")
    assert current_table(spark, folder) is None
    first = replace_table(spark.range(5), folder)
    replace_table(spark.range(3), folder)
    assert current_table(spark, folder).count() == 3 and first.count() == 5
    os.makedirs(f"{folder}/version-99999999-unfinished")
    assert current_table(spark, folder).count() == 3


def test_cluster_without_shared_folder_is_refused():
    conf = SimpleNamespace(get=lambda key, default: default)
    context = SimpleNamespace(master="spark://host:7077", getConf=lambda: conf)
    with pytest.raises(ValueError):
        shared_dir(SimpleNamespace(conf=conf, sparkContext=context))


def test_published_state_is_found_by_name(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    written = jobs.state_publish(spark, data)
    team, h2h = jobs.published_state(spark)
    assert team.count() > 0 and team.exceptAll(written).count() == written.exceptAll(team).count() == 0
    assert team.where(F.col("elo") != F.round("elo", 2)).count() == 0
    assert h2h.count() == layers.state(spark, data)[1].count()


def test_upsert_merges_into_the_stored_table(spark, tmp_path):
    def deliver(*rows):
        bronze(spark, [dict(player_id=p, match_id=1, ingested_at=dt.datetime(2024, 1, day), goals=g) for p, day, g in rows]) \
            .write.mode("overwrite").parquet(f"{tmp_path}/appearances.parquet")
        return {r.player_id: r.goals for r in jobs.appearance_upsert(spark, str(tmp_path)).collect()}

    assert deliver((1, 2, 0), (2, 2, 5), (1, 3, 1)) == {1: 1, 2: 5}
    assert deliver((1, 1, 9), (2, 4, 6), (3, 4, 7)) == {1: 1, 2: 6, 3: 7}


def test_daily_quality_record(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    full = {f.name: "x" if f.dataType.simpleString() == "string" else 1.0 if f.dataType.simpleString() == "double" else 1
            for f in BRONZE_SCHEMA}
    row = lambda at, **kw: {**full, "match_date": "2024-01-01", "match_result": "W", "ingested_at": at, **kw}
    rows = [row(day(2)), row(day(2)), row(day(2, 5)), row(day(4), match_date="2024-02-31", city=""),
            row(day(4), player_id=2, match_result="w", expected_goals_xg=float("nan"), age=None)]
    found = {r.arrival_date.day: tuple(r)[1:] for r in monitoring.delivery_quality(bronze(spark, rows)).collect()}
    # rows, matches, repeats, corrections, bad dates, unknown results, missing values, delay
    assert found == {2: (3, 1, 1, 1, 0, 0, 0, 1), 4: (2, 1, 0, 1, 1, 1, 3, 3)}
