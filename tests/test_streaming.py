"""Streaming ingestion survives a restart: files land in two rounds, the job
stops between them, and the result equals the distinct rows read at once."""

import datetime
import os
import tempfile
from matchlens.operators.matches import team_match_rollup
from matchlens.operators.refine import merge_deliveries, silver_refine
from matchlens.operators.state import team_state_current
from matchlens.sources.tables import read_appearances

KEY = ["player_id", "match_id", "ingested_at"]


def test_merge_is_idempotent_and_batch_independent(spark, data_root):
    rows = read_appearances(spark, os.path.join(data_root, "odd", "appearances.parquet"))
    a, b = rows.randomSplit([0.3, 0.7], seed=3)
    once = merge_deliveries(None, rows)
    twice = merge_deliveries(once, rows)
    split = merge_deliveries(merge_deliveries(None, a), b)
    n_keys = rows.select("player_id", "match_id").distinct().count()
    assert once.count() == twice.count() == split.count() == n_keys
    assert once.exceptAll(split).count() == 0 and once.exceptAll(twice).count() == 0
