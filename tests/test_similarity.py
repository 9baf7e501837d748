"""Similar players against a comparison of all pairs."""

import random

import pytest

from matchlens.operators import similarity
from matchlens.session import shared_dir


@pytest.mark.parametrize("players, k", [(300, 10), (5, 10), (0, 3)])
def test_neighbours_equal_a_search_of_all_pairs(spark, monkeypatch, players, k):
    shared_dir(spark)
    monkeypatch.setattr(similarity, "SEARCH_ROWS", 50)
    draw = random.Random(players)
    # A third of the players share one point; whole numbers make many equal distances.
    at = {i: [0.0, 0.0, 0.0] if i % 3 == 0 else [float(draw.randrange(-6, 7)) for _ in range(3)] for i in range(players)}
    profiles = spark.createDataFrame(list(at.items()), "player_id long, at array<double>")
    found = {}
    for r in similarity.similar_players(profiles, k).collect():
        found.setdefault(r.player_id, []).append((r.distance, r.similar_id))
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for i, own in at.items():
        nearest = sorted((square(own, other), j) for j, other in at.items() if j != i)[:k]
        assert sorted(found[i]) == [(pytest.approx(s ** 0.5), j) for s, j in nearest]
    assert len(found) == players


def test_profiles_are_scaled_rates(spark):
    shared_dir(spark)
    rows = [(1, 90, 2, 1), (1, 90, None, 1), (2, 45, 1, None), (2, 45, 2, 1), (3, 89, 9, 9), (None, 90, 1, 1), (4, None, 1, 1)]
    rows = spark.createDataFrame(rows, "player_id long, minutes_played long, goals long, saves long")
    found = {r.player_id: r.at for r in similarity.play_profiles(rows, ["goals", "saves"]).collect()}
    assert found == {1: [-1.0, 0.0], 2: [1.0, 0.0]}
