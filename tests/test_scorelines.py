"""The scoreline model against a dense Newton fit, and outcome chances against all scores."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens.ml.scorelines import fit_scorelines, forecast_scorelines, score_chances
from matchlens.operators.matches import SIDE_FIELDS, valid_team_rows
from matchlens.session import shared_dir


def played(spark, games):
    """Valid matches of the given (team, opponent, goals, goals against); all other columns are null."""
    shared_dir(spark)
    known = {"team": "string", "opponent_team": "string", "goals_for": "long", "goals_against": "long"}
    rows = spark.createDataFrame([(n, *g) for n, g in enumerate(games)], "match_id long, a string, b string, x long, y long")
    side = lambda *names: F.struct(*[
        (F.col(names[list(known).index(c)]).cast(known[c]) if c in known else F.lit(None).cast("string")).alias(c) for c in SIDE_FIELDS])
    return rows.select("match_id", F.lit(None).cast("date").alias("match_date"), side("a", "b", "x", "y").alias("s1"), side("b", "a", "y", "x").alias("s2"))


def dense_fit(games):
    names = sorted({t for g in games for t in g[:2]})
    n = len(names)
    rows, goals = [], []
    for a, b, x, y in games:
        for own, other, scored in ((a, b, x), (b, a, y)):
            row = np.zeros(2 * n + 1)
            row[0], row[1 + names.index(own)], row[1 + n + names.index(other)] = 1, 1, -1
            rows.append(row)
            goals.append(scored)
    m, goals, pull = np.array(rows), np.array(goals), np.diag([0.0] + [1.0] * 2 * n)
    point = np.zeros(2 * n + 1)
    point[0] = math.log(goals.mean())
    for _ in range(50):
        mean = np.exp(m @ point)
        point = point + np.linalg.solve(m.T @ (mean[:, None] * m) + pull, m.T @ (goals - mean) - pull @ point)
    return point[0], {t: (point[1 + i], point[1 + n + i]) for i, t in enumerate(names)}


def test_fit_equals_a_dense_newton_fit(spark):
    draw = random.Random(5)
    # Two groups that never meet, and one team that never scores.
    games = [(f"{g}{a}", f"{g}{b}", draw.randrange(4) if a else 0, draw.randrange(3)) for g in "xy" for a in range(4) for b in range(a + 1, 4)
             for _ in range(3)]
    matches = played(spark, games)
    assert valid_team_rows(matches).count() == 2 * len(games)
    model = fit_scorelines(matches)
    base, teams = dense_fit(games)
    assert model.base == pytest.approx(base, abs=1e-9)
    assert {r.team: (r.attack, r.defence) for r in model.teams.collect()} == {t: pytest.approx(v, abs=1e-9) for t, v in teams.items()}


def test_without_goals_every_fixture_is_a_draw(spark):
    model = fit_scorelines(played(spark, [("a", "b", 0, 0)]))
    fixtures = spark.createDataFrame([(1, "a", "b", "ok"), (2, None, "b", "missing_team")], "fixture_id long, team_a string, team_b string, status string")
    [row] = forecast_scorelines(model, fixtures).collect()
    assert (row.goals_a, row.goals_b, row.p_a, row.p_draw, row.p_b) == (0, 0, 0, 1, 0)


def test_chances_equal_a_sum_over_all_scores(spark):
    means = [(1.3, 0.7), (0.7, 1.3), (0.0, 2.0), (900.0, 880.0)]
    found = spark.createDataFrame(means, "a double, b double").select("a", "b", score_chances(F.col("a"), F.col("b")).alias("p")).collect()
    for a, b, p in found:
        k = range(1500)
        pa, pb = ([math.exp(s * math.log(m) - m - math.lgamma(s + 1)) if m else float(s == 0) for s in k] for m in (a, b))
        below = np.concatenate([[0], np.cumsum(pb)[:-1]])
        assert p.p_a == pytest.approx(float(np.dot(pa, below)), abs=1e-9) and p.p_draw == pytest.approx(float(np.dot(pa, pb)), abs=1e-9)
        assert p.p_a + p.p_draw + p.p_b == pytest.approx(1, abs=1e-9)
