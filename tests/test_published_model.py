"""The match model that Spark fits, and answering fixtures from what is published."""

import numpy as np
import pytest
from matchlens.plans import model_jobs


def test_a_new_publication_replaces_the_one_before(spark, data_root, sf001):
    model_jobs.serving_refresh(spark, sf001).count()
    answers = model_jobs.serving_refresh(spark, f"{data_root}/sf0.001").toPandas()
    again = model_jobs.answer_fixtures(spark, spark.read.parquet(f"{data_root}/sf0.001/fixtures.parquet")).toPandas()
    key = ["fixture_id"]
    assert answers.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))
    teams = {r.team for r in spark.read.parquet(f"{data_root}/sf0.001/appearances.parquet").select("team").distinct().collect()}
    ok = answers[answers["status"] == "ok"]
    assert len(ok) and set(ok["team_a"]) | set(ok["team_b"]) <= teams
    assert np.allclose(ok["p_a"] + ok["p_draw"] + ok["p_b"], 1, atol=1e-9)
    assert answers[answers["status"] != "ok"][["elo_a", "p_a", "h2h_matches"]].isna().all(axis=None)
