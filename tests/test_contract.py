"""The player model's feature names against the gold table."""

from matchlens.plans import layers, model_jobs
from matchlens.schemas import PLAYER_FEATURES


def test_contract_counts_values_of_each_feature(spark, monkeypatch):
    gold = spark.createDataFrame([(1, None, "x"), (None, None, "y")], f"{PLAYER_FEATURES[0]} long, {PLAYER_FEATURES[1]} double, other string")
    monkeypatch.setattr(layers, "gold", lambda *_: gold)
    found = {r.feature: (r.status, r.n_status, r.n_values) for r in model_jobs.contract_diff(spark, "").collect()}
    assert found[PLAYER_FEATURES[0]] == ("common", 2, 1) and found[PLAYER_FEATURES[1]] == ("common", 2, 0)
    assert found["other"] == ("extra", 1, 2) and found[PLAYER_FEATURES[2]] == ("missing", len(PLAYER_FEATURES) - 2, 0)
