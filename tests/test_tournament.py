"""Knockout chances against enumerating every course of a tournament."""

import itertools
import random

import pytest

from matchlens.operators.tournament import entrants, pairings, tournament_odds
from matchlens.session import shared_dir


def enumerated(n, beats):
    """Chance of each seed to be among the last teams, from all courses of the bracket."""
    reach = {}

    def play(places, chance):
        left = len(places)
        if left == 1:
            return
        pairs = [(places[i], places[left - 1 - i]) for i in range(left // 2)]
        for winners in itertools.product((0, 1), repeat=left // 2):
            p = chance
            for (a, b), w in zip(pairs, winners):
                p *= beats[a, b] if w == 0 else beats[b, a]
            on = [pair[w] for pair, w in zip(pairs, winners)]
            for seed in on:
                reach[seed, left // 2] = reach.get((seed, left // 2), 0.0) + p
            play(on, p)

    play(list(range(1, n + 1)), 1.0)
    return reach


@pytest.mark.parametrize("teams, n", [(11, 8), (2, 2), (1, 1)])
def test_chances_equal_enumeration(spark, teams, n):
    shared_dir(spark)
    rng = random.Random(teams)
    state = spark.createDataFrame([(f"team {i:02}", 1500.0 + i // 2) for i in range(teams)], "team string, elo double")
    bracket = entrants(state)
    fixtures = pairings(bracket)
    assert bracket.count() == n and fixtures.count() == n * (n - 1) // 2
    rows = [(r.fixture_id, *sorted((rng.random() * 0.6, rng.random() * 0.4))) for r in fixtures.collect()]
    beats = {}
    for fixture, p_a, p_draw in rows:
        a, b = divmod(fixture, 1000)
        beats[a, b] = p_a + p_draw / 2
        beats[b, a] = 1 - beats[a, b]
    predictions = spark.createDataFrame(rows, "fixture_id long, p_a double, p_draw double")
    found = {(r.seed, r.teams_left): r.p_reach for r in tournament_odds(bracket, predictions).collect()}
    expected = enumerated(n, beats) or {(1, 1): 1.0}
    assert found == pytest.approx(expected)
    for left in {key[1] for key in found}:
        assert sum(p for key, p in found.items() if key[1] == left) == pytest.approx(left)


def test_ties_go_by_name(spark):
    state = spark.createDataFrame([("b", 1500.0), ("a", 1500.0), ("c", 1600.0)], "team string, elo double")
    assert [(r.team, r.seed) for r in entrants(state).orderBy("seed").collect()] == [("c", 1), ("a", 2)]
