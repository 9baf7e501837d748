"""Spark jobs against reference SQL in DuckDB over the same tables."""

import os

import duckdb
import pandas as pd
import pytest

from matchlens.plans import jobs
from matchlens.sql import oracle_queries
from tests.helpers import rows_equal

KEYS = {
    "latest_forecasts": ["match_id", "model"], "nondraw_metrics": ["model"],
    "calibration_error": ["model"], "calibration_curve": ["model", "bin"],
    "multiclass_accuracy": ["model"], "multiclass_log_loss": ["model"],
    "multiclass_brier": ["model"], "binary_metrics": ["model"], "roc_auc": ["model"],
    "match_verdict": ["forecast_id"], "match_date_parse": ["raw_date"],
    "distinct_counts": ["n_players"], "position_baseline": ["position"],
    "players_per_position": ["position"],
    "team_match_rollup": ["match_id", "match_date", "team", "opponent_team"],
    "two_sides_check": ["match_id"], "match_sequence": ["match_id"],
    "h2h_state": ["team_1", "team_2"],
}
JOBS = {
    "elo_ratings": jobs.elo_ratings_job, "team_prior_form": jobs.team_prior_form_job,
    "h2h_prior": jobs.h2h_prior_job,
}


def _as_text(v):
    if v is None or v is pd.NaT or (not isinstance(v, str) and pd.isna(v)):
        return None
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.tz_convert("UTC").tz_localize(None) if hasattr(v, "tz_convert") else v.replace(tzinfo=None)
    text = str(v)
    return text[:10] if text.endswith("00:00:00") else text


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ["appearances", "forecasts", "fixtures", "player_queries"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(KEYS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    expected = _duck(folder).execute(oracle_queries()[name]).df()
    job = JOBS.get(name) or getattr(jobs, name)
    got = job(spark, folder).toPandas()
    for df in (expected, got):
        for c in df.columns:
            if c.endswith("date") or str(df[c].dtype).startswith("datetime64"):
                df[c] = df[c].map(_as_text)
    problems = rows_equal(got, expected, KEYS[name], tol=1e-9)
    assert not problems, problems[:10]
