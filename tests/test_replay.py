"""A four-match worked example of the time-ordered replay: debuts, a draw, a
rematch and two matches of one team on one day."""

import datetime as dt

import pytest
from pyspark.sql import Row

from matchlens.operators.history import elo_by_pool, elo_ratings, h2h_prior, prematch_features, team_prior_form
from matchlens.operators.matches import pair_sides, valid_matches, valid_team_rows
from matchlens.operators.state import h2h_state, team_state_current

MATCHES = [(1, "2026-06-01", "A", 2, "B", 0), (2, "2026-06-04", "B", 1, "C", 1),
           (3, "2026-06-08", "A", 0, "C", 1), (4, "2026-06-08", "A", 1, "B", 1)]


def _result(f, a):
    return "W" if f > a else ("D" if f == a else "L")


@pytest.fixture(scope="module")
def matches(spark):
    rows = []
    for mid, day, t1, g1, t2, g2 in MATCHES:
        d = dt.date.fromisoformat(day)
        for team, opp, f, a in ((t1, t2, g1, g2), (t2, t1, g2, g1)):
            rows.append(Row(match_id=mid, match_date=d, team=team, opponent_team=opp,
                            result=_result(f, a), goals_for=float(f), goals_against=float(a),
                            xg=float(f), shots=10.0, rating=7.0, squad_age=25.0, squad_height=180.0,
                            squad_value=1e6, stage="Group Stage"))
    return valid_matches(spark.createDataFrame(rows))


def test_elo_before_and_final(matches):
    elo = {(r.match_id, r.team): r for r in elo_ratings(matches).collect()}
    assert elo[(1, "A")].elo_before == pytest.approx(1500)
    assert elo[(2, "B")].elo_before == pytest.approx(1484)
    assert elo[(3, "A")].elo_before == pytest.approx(1516)
    assert elo[(3, "C")].elo_before == pytest.approx(1499.263693, abs=1e-6)
    assert elo[(4, "A")].elo_before == pytest.approx(1499.229860, abs=1e-6)
    assert elo[(4, "B")].elo_before == pytest.approx(1484.736307, abs=1e-6)
    assert elo[(4, "A")].elo_after == pytest.approx(1498.562794, abs=1e-6)
    assert elo[(4, "B")].elo_after == pytest.approx(1485.403373, abs=1e-6)
    assert elo[(3, "C")].elo_after == pytest.approx(1516.033833, abs=1e-6)
    finals = [elo[(4, "A")].elo_after, elo[(4, "B")].elo_after, elo[(3, "C")].elo_after]
    assert sum(finals) == pytest.approx(4500, abs=1e-9)


def test_prior_form(matches):
    f = {(r.match_id, r.team): r for r in team_prior_form(valid_team_rows(matches)).collect()}
    debut = f[(1, "A")]
    assert (debut.matches_played, debut.winrate, debut.form5_ppg, debut.form5_gf, debut.rest_days) == \
        (0, 0.5, 1.33, 1.3, 7.0)
    b2 = f[(2, "B")]
    assert (b2.matches_played, b2.winrate, b2.form5_ppg, b2.form5_gf, b2.form5_ga, b2.rest_days) == \
        (1, 0.0, 0.0, 0.0, 2.0, 3.0)
    c3 = f[(3, "C")]
    assert (c3.matches_played, c3.form5_ppg, c3.form5_gf, c3.form5_ga, c3.rest_days) == (1, 1.0, 1.0, 1.0, 4.0)
    a4 = f[(4, "A")]
    assert (a4.matches_played, a4.winrate, a4.form5_ppg, a4.form5_gf, a4.form5_ga, a4.rest_days) == \
        (2, 0.5, 1.5, 1.0, 0.5, 0.0)
    b4 = f[(4, "B")]
    assert (b4.matches_played, b4.winrate, b4.form5_ppg, b4.form5_gf, b4.form5_ga, b4.rest_days) == \
        (2, 0.0, 0.5, 0.5, 1.5, 4.0)


def test_h2h_prior_and_state(matches):
    h = {(r.match_id, r.team): r for r in h2h_prior(valid_team_rows(matches)).collect()}
    assert (h[(4, "A")].h2h_matches, h[(4, "A")].h2h_winrate, h[(4, "A")].h2h_gd) == (1, 1.0, 2.0)
    assert (h[(4, "B")].h2h_matches, h[(4, "B")].h2h_winrate, h[(4, "B")].h2h_gd) == (1, 0.0, -2.0)
    assert (h[(1, "A")].h2h_matches, h[(1, "A")].h2h_winrate, h[(1, "A")].h2h_gd) == (0, 0.5, 0.0)
    state = sorted(tuple(r) for r in h2h_state(matches).collect())
    assert state == [("A", "B", 2, 1, 0, 1, 2.0), ("A", "C", 1, 0, 1, 0, -1.0), ("B", "C", 1, 0, 0, 1, 0.0)]


def test_team_state_is_next_match_prior(spark, matches):
    state = {r.team: r for r in team_state_current(matches).collect()}
    a = state["A"]
    assert a.elo == pytest.approx(1498.562794, abs=1e-6)
    assert (a.matches_played, a.wins, a.last_match_date) == (3, 1, dt.date(2026, 6, 8))
    assert a.form5_ppg == pytest.approx(4 / 3)
    # A hypothetical fifth match of A sees exactly this state as its prior.
    extra = valid_team_rows(matches).unionByName(spark.createDataFrame([
        Row(match_id=5, match_date=dt.date(2026, 6, 20), team="A", opponent_team="C", result="D",
            goals_for=0.0, goals_against=0.0, xg=0.0, shots=1.0, rating=7.0, squad_age=25.0,
            squad_height=180.0, squad_value=1e6, stage="Final")]))
    prior = [r for r in team_prior_form(extra).collect() if r.match_id == 5][0]
    assert prior.matches_played == a.matches_played
    assert prior.winrate == pytest.approx(a.winrate)
    for m in ["ppg", "gf", "ga", "xg", "rating", "shots"]:
        assert getattr(prior, f"form5_{m}") == pytest.approx(getattr(a, f"form5_{m}"))


def test_prematch_features_sides_and_target(matches):
    rows = prematch_features(matches).collect()
    assert len(rows) == 4
    for r in rows:
        assert {r.team_a, r.team_b} <= {"A", "B", "C"} and r.team_a != r.team_b
        assert r.elo_diff == pytest.approx(r.elo_a - r.elo_b)
        assert r.stage_knockout == 0
    m4 = [r for r in rows if r.match_id == 4][0]
    assert m4.target == 1 and m4.rest_days_a + m4.rest_days_b == 4.0


def test_broken_matches_are_reported(spark):
    base = dict(match_date=dt.date(2026, 1, 1), goals_for=1.0, goals_against=0.0, xg=1.0, shots=1.0,
                rating=7.0, squad_age=25.0, squad_height=180.0, squad_value=1e6, stage="Group Stage")
    rows = [Row(match_id=10, team="X", opponent_team="Y", result="W", **base),
            Row(match_id=11, team="X", opponent_team="Y", result="W", **base),
            Row(match_id=11, team="Y", opponent_team="X", result="w",
                **{**base, "goals_for": 0.0, "goals_against": 1.0}),
            Row(match_id=12, team="X", opponent_team="Y", result="W", **base),
            Row(match_id=12, team="Y", opponent_team="Z", result="L",
                **{**base, "goals_for": 0.0, "goals_against": 1.0})]
    got = {r.match_id: (r.n_sides, r.problem) for r in pair_sides(spark.createDataFrame(rows)).collect()}
    assert got == {10: (1, "side_count"), 11: (2, "unknown_result"), 12: (2, "opponent_mismatch")}


def test_pools_are_rated_apart(spark, matches):
    listings = spark.createDataFrame(
        [(1, "Cup", "2020/21"), (2, " CUP ", "2020/21"), (3, " ", "2020/21"), (9, "Cup", "2020/21")],
        "match_id long, competition string, season string")
    rows = elo_by_pool(matches, listings).collect()
    found = {(r.pooling, r.match_id, r.team): r for r in rows}
    assert len(found) == len(rows) == 2 * elo_ratings(matches).count()
    assert {r.match_id: r.pool for r in rows if r.pooling == "competition"} == {1: "cup", 2: "cup", 3: None, 4: None}
    # Match 2 goes on from match 1; match 3 opens the pool without a name, match 4 goes on in it.
    assert found["competition", 2, "B"].elo_before == pytest.approx(1484)
    assert found["competition", 3, "A"].elo_before == 1500
    assert found["competition", 4, "A"].elo_before == found["competition", 3, "A"].elo_after
    assert found["season", 4, "A"].elo_before == 1500


def test_one_pool_equals_the_plain_replay(spark, matches):
    listings = matches.selectExpr("match_id", "'League' AS competition")
    pooled = elo_by_pool(matches, listings, ("competition",)).drop("pooling", "pool")
    plain = elo_ratings(matches)
    assert sorted(map(tuple, pooled.select(plain.columns).collect())) == sorted(map(tuple, plain.collect()))
