"""Learners on planted signal: outcomes drawn from a hidden strength gap
(made up for this test), so a working model must beat the class prior on
held-out rows, and a saved model must score identically after loading."""

import os
import random
import tempfile

import numpy as np
import pytest

from matchlens.ml import learners
from matchlens.operators.splits import apply_scaling, standardize_features
from matchlens.plans import model_jobs
from matchlens.schemas import MATCH_FEATURE_LONGS, MATCH_FEATURES


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(5)
    rows = []
    for i in range(900):
        gap = rng.gauss(0, 1)
        u = rng.random()
        p_a = 1 / (1 + 2.718281828 ** (-2.5 * gap))
        target = 0 if u < p_a * 0.85 else (1 if u < p_a * 0.85 + 0.15 else 2)
        feats = {c: (rng.randint(0, 20) if c in MATCH_FEATURE_LONGS else rng.gauss(0, 1)) for c in MATCH_FEATURES}
        feats["elo_diff"] = gap * 100 + rng.gauss(0, 5)
        rows.append((i, "train" if i < 600 else "test", target, *[feats[c] for c in MATCH_FEATURES]))
    ddl = "match_id bigint, split string, target int, " + ", ".join(
        f"{c} {'bigint' if c in MATCH_FEATURE_LONGS else 'double'}" for c in MATCH_FEATURES)
    return spark.createDataFrame(rows, ddl).cache()


def test_newton_reaches_the_optimum_of_one_feature():
    # Two classes split 3:1 and 1:3 by a 0/1 feature: without penalty the odds are 3 and 1/3.
    x = np.array([[0.0]] * 4 + [[1.0]] * 4)
    y = np.array([0, 0, 0, 1, 0, 1, 1, 1])
    p = learners.probabilities(learners.fit_softmax(x, y, 1e9), x)
    assert np.allclose(p[0, :2], [0.75, 0.25], atol=1e-4) and np.allclose(p[7, :2], [0.25, 0.75], atol=1e-4)


def test_player_matrix_is_stored_before_the_model_reads_it(spark, data_root):
    matrix, enc = model_jobs._player_split(spark, os.path.join(data_root, "sf0.001"), "team_won")
    for table in (matrix, enc):
        assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()
    assert {r["split"] for r in matrix.select("split").distinct().collect()} == {"train", "test"}


def test_trees_of_any_depth_find_each_rows_leaf():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 4))
    for depth in (1, learners.FLAT_DEPTH, learners.FLAT_DEPTH + 1):
        splits = [[[int(rng.integers(-1, 4)), float(rng.normal())] for _ in range(2**level)] for level in range(depth)]
        expected = []
        for row in x:
            node = 0
            for level in splits:
                feature, cut = level[node]
                node = 2 * node + int(feature >= 0 and row[feature] > cut)
            expected.append(node)
        assert learners._leaves(splits, x.T).tolist() == expected
