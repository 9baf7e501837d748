"""Scoreline model: attack and defence of every team, fitted to all goals.

The goals of one side are Poisson with mean exp(base + its attack - the opponent's
defence). Attack and defence are pulled towards 0, so teams with few matches stay
close to the average. Spark adds up the goals per pair of teams and every sum the fit
needs; the driver holds two numbers a team, as it does for any linear model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.operators.matches import valid_team_rows
from matchlens.operators.ordering import position_in_group

# The fit ends when no slope exceeds this share of the goals, or when steps gain nothing more.
TOLERANCE, MOST_STEPS = 1e-12, 60


class ScorelineModel(NamedTuple):
    base: float       # log of an average side's goals; minus infinity if nobody ever scored
    teams: DataFrame  # team, attack, defence


def goals_by_pair(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Goals and matches of each team (``i``) against each opponent (``j``), by the teams' numbers."""
    a, b = (teams.select(F.col("team").alias(name), F.col("number").alias(to)) for name, to in (("team", "i"), ("opponent_team", "j")))
    sums = valid_team_rows(matches).groupBy("team", "opponent_team").agg(
        F.sum("goals_for").cast("double").alias("goals"), F.count(F.lit(1)).cast("double").alias("n"))
    return sums.join(a, "team").join(b, "opponent_team").select("i", "j", "goals", "n")


class _Sums:
    """Sums over all pairs, by attacking and by defending team. Tasks send one row per team they hold."""

    def __init__(self, pairs: DataFrame, n_teams: int):
        self.pairs, self.n = pairs, n_teams

    def of(self, value) -> tuple[np.ndarray, np.ndarray]:
        """``value`` maps a batch of pairs to one number each."""
        n = self.n

        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(2 * n)
            for batch in batches:
                i, j, v = batch["i"].to_numpy(), batch["j"].to_numpy(), value(batch)
                total += np.bincount(np.concatenate([i, n + j]), np.concatenate([v, v]), 2 * n)
            at = np.flatnonzero(total)
            yield pd.DataFrame({"at": at, "total": total[at]})

        rows = self.pairs.mapInPandas(partial, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
        total = np.zeros(2 * n)
        total[rows["at"].to_numpy(int)] = rows["total"].to_numpy(float)
        return total[:n], total[n:]


def _means(batch: pd.DataFrame, point: np.ndarray, n: int) -> np.ndarray:
    return batch["n"].to_numpy() * np.exp(_along(batch, point, n))


def _along(batch: pd.DataFrame, point: np.ndarray, n: int) -> np.ndarray:
    return point[0] + point[1:n + 1][batch["i"].to_numpy()] - point[n + 1:][batch["j"].to_numpy()]


def _slopes(by_attack: np.ndarray, by_defence: np.ndarray) -> np.ndarray:
    return np.concatenate([[by_attack.sum()], by_attack, -by_defence])


def _solve(product, target: np.ndarray, diagonal: np.ndarray, accuracy: float) -> np.ndarray:
    """Conjugate gradients for the Newton step, scaled by the matrix's diagonal."""
    x, rest = np.zeros_like(target), target.copy()
    scaled = rest / diagonal
    way, size = scaled.copy(), rest @ scaled
    start = size
    for _ in range(len(target)):
        if size <= accuracy ** 2 * start:
            break
        image = product(way)
        length = size / (way @ image)
        x, rest = x + length * way, rest - length * image
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        way = scaled + size / before * way
    return x


def fit_scorelines(matches: DataFrame) -> ScorelineModel:
    """Maximise the likelihood of all goals minus half the sum of squares of attack and defence."""
    spark = matches.sparkSession
    names = valid_team_rows(matches).select("team").distinct().withColumn("initial", F.substring("team", 1, 1))
    teams = position_in_group(names, [], "initial", ["team"], seq_col="number").select("team", "number").checkpoint()
    n = teams.count()
    pairs = goals_by_pair(matches, teams).checkpoint()
    sums = _Sums(pairs, n)
    scored = _slopes(*sums.of(lambda batch: batch["goals"].to_numpy()))
    played = sums.of(lambda batch: batch["n"].to_numpy())[0].sum()
    if scored[0] == 0:
        return ScorelineModel(-math.inf, teams.select("team", F.lit(0.0).alias("attack"), F.lit(0.0).alias("defence")))
    pull = np.concatenate([[0.0], np.ones(2 * n)])

    def look(point):
        expected = _slopes(*sums.of(lambda batch: _means(batch, point, n)))
        return scored @ point - expected[0] - pull @ point ** 2 / 2, expected

    point = np.concatenate([[math.log(scored[0] / played)], np.zeros(2 * n)])
    value, expected = look(point)
    for _ in range(MOST_STEPS):
        slope = scored - expected - pull * point
        worst = np.abs(slope).max() / scored[0]
        if worst <= TOLERANCE:
            break
        here = point
        product = lambda way: _slopes(*sums.of(lambda batch: _means(batch, here, n) * _along(batch, way, n))) + pull * way
        step = _solve(product, slope, np.abs(expected) + pull, min(0.1, max(worst, 1e-6)))
        # Halve a step that overshoots; near the top only rounding is left to gain.
        for _ in range(40):
            found, means = look(point + step)
            if found >= value - 1e-12 * abs(value):
                break
            step = step / 2
        else:
            break
        point, value, expected = point + step, found, means
    values = spark.createDataFrame(pd.DataFrame({"number": np.arange(n), "attack": point[1:n + 1], "defence": point[n + 1:]}))
    return ScorelineModel(float(point[0]), teams.join(values, "number").select("team", "attack", "defence"))


def score_chances(goals_a: Column, goals_b: Column) -> Column:
    """Chances that A scores more than, as many as and fewer than B, as fields ``p_a``, ``p_draw``, ``p_b``.

    Goes through the scores 0, 1, 2, ... of both sides until what is left is below 1e-15.
    Logarithms keep the chances of single scores exact for large means too.
    """
    most = F.greatest(goals_a, goals_b)
    scores = F.sequence(F.lit(0), F.ceil(most + 10 * F.sqrt(most) + 30).cast("int"))
    rate = lambda mean: F.when(mean > 0, F.log(mean)).otherwise(-math.inf)
    zero = F.lit(0.0)
    start = F.struct((-goals_a).alias("log_a"), (-goals_b).alias("log_b"), zero.alias("below_a"), zero.alias("below_b"),
                     zero.alias("p_a"), zero.alias("p_draw"), zero.alias("p_b"))

    def add(s, score):
        a, b = F.exp(s["log_a"]), F.exp(s["log_b"])
        following = F.log(score + F.lit(1.0))
        return F.struct((s["log_a"] + rate(goals_a) - following).alias("log_a"), (s["log_b"] + rate(goals_b) - following).alias("log_b"),
                        (s["below_a"] + a).alias("below_a"), (s["below_b"] + b).alias("below_b"),
                        (s["p_a"] + a * s["below_b"]).alias("p_a"), (s["p_draw"] + a * b).alias("p_draw"),
                        (s["p_b"] + b * s["below_a"]).alias("p_b"))

    return F.aggregate(scores, start, add, lambda s: F.struct(s["p_a"].alias("p_a"), s["p_draw"].alias("p_draw"), s["p_b"].alias("p_b")))


def forecast_scorelines(model: ScorelineModel, valid_fixtures: DataFrame) -> DataFrame:
    """Expected goals and outcome chances of every fixture with status ok."""
    a, b = (model.teams.select(F.col("team").alias(f"team_{s}"), F.col("attack").alias(f"attack_{s}"),
                               F.col("defence").alias(f"defence_{s}")) for s in "ab")
    goals = lambda own, other: F.exp(F.lit(model.base) + F.col(f"attack_{own}") - F.col(f"defence_{other}"))
    return (valid_fixtures.where("status = 'ok'").join(a, "team_a").join(b, "team_b")
            .select("fixture_id", "team_a", "team_b", goals("a", "b").alias("goals_a"), goals("b", "a").alias("goals_b"))
            .withColumn("p", score_chances(F.col("goals_a"), F.col("goals_b"))).select("*", "p.*").drop("p"))
