"""Serving features, symmetric predictions and verdicts on small tables."""

import datetime as dt

import pytest

from matchlens.operators.serving import (fixture_features, fixture_validation, match_verdict,
                                         symmetric_prediction)
from matchlens.schemas import MATCH_FEATURE_LONGS, MATCH_FEATURES, TEAM_STATE_COLUMNS

BASE = dict(elo=1500.0, matches_played=10, winrate=0.5, form5_ppg=1.5, form5_gf=1.4, form5_ga=1.2,
            form5_xg=1.3, form5_rating=7.1, form5_shots=12.5, squad_value=5e7, squad_age=27.0,
            squad_height=181.0, last_match_date=dt.date(2026, 1, 1), wins=5)
STATE_DDL = ("team string, elo double, matches_played bigint, winrate double, form5_ppg double, "
             "form5_gf double, form5_ga double, form5_xg double, form5_rating double, "
             "form5_shots double, squad_value double, squad_age double, squad_height double, "
             "last_match_date date, wins bigint")
H2H_DDL = "team_1 string, team_2 string, matches bigint, wins_1 bigint, wins_2 bigint, draws bigint, gd_1 double"


def _state(spark, teams):
    return spark.createDataFrame([tuple({**BASE, "team": t, **kw}[c] for c in TEAM_STATE_COLUMNS)
                                  for t, kw in teams], STATE_DDL)


def _features(spark, teams, h2h_rows, fixtures):
    state = _state(spark, teams)
    h2h = spark.createDataFrame(h2h_rows, H2H_DDL)
    fx = spark.createDataFrame(fixtures, "fixture_id bigint, requested_at timestamp, team_a string, "
                                         "team_b string, stage_knockout bigint")
    valid = fixture_validation(fx, state)
    return valid, fixture_features(valid, state, h2h)


def test_contract_order_types_and_base_values(spark):
    _, f = _features(spark, [("A", {}), ("B", {})], [], [(1, None, "A", "B", 0)])
    assert f.columns[4:] == MATCH_FEATURES
    types = dict(f.dtypes)
    for c in MATCH_FEATURES:
        assert types[c] == ("bigint" if c in MATCH_FEATURE_LONGS else "double")
    ab = [r for r in f.collect() if r.orientation == "ab"][0]
    assert ab.elo_diff == 0.0 and ab.rest_days_a == 4.0 and ab.h2h_winrate_a == 0.5 and ab.h2h_matches == 0


def test_differences_negate_when_sides_swap(spark):
    teams = [("A", dict(elo=1650.0, form5_ppg=2.1, winrate=0.7, squad_value=8e7)),
             ("B", dict(elo=1480.0, form5_ppg=1.1, winrate=0.4, squad_value=3e7))]
    _, f = _features(spark, teams, [], [(1, None, "A", "B", 1)])
    rows = {r.orientation: r for r in f.collect()}
    ab, ba = rows["ab"], rows["ba"]
    assert ab.elo_diff == pytest.approx(170.0)
    for c in MATCH_FEATURES:
        if c.endswith("_diff"):
            assert getattr(ba, c) == pytest.approx(-getattr(ab, c))
    assert (ab.elo_a, ab.elo_b) == (ba.elo_b, ba.elo_a)


def test_h2h_seen_from_either_side(spark):
    teams = [("Argentina", {}), ("Brazil", {})]
    h2h = [("Argentina", "Brazil", 4, 3, 1, 0, 4.0)]
    _, f = _features(spark, teams, h2h, [(1, None, "Argentina", "Brazil", 0)])
    rows = {r.team_a: r for r in f.collect()}
    arg, bra = rows["Argentina"], rows["Brazil"]
    assert (arg.h2h_matches, arg.h2h_winrate_a, arg.h2h_gd_a) == (4, 0.75, 1.0)
    assert (bra.h2h_matches, bra.h2h_winrate_a, bra.h2h_gd_a) == (4, 0.25, -1.0)


def test_validation_statuses(spark):
    teams = [("Real O'Hara", {}), ("Union City", {})]
    fixtures = [(1, None, "  real o'hara ", "UNION CITY", None), (2, None, "Union City", None, 0),
                (3, None, "Union City", "union city", 0), (4, None, "Nowhere FC", "Union City", 0),
                (5, None, "", "Union City", 1)]
    valid, f = _features(spark, teams, [], fixtures)
    got = {r.fixture_id: (r.status, r.team_a, r.team_b, r.stage_knockout) for r in valid.collect()}
    assert got[1] == ("ok", "Real O'Hara", "Union City", 1)
    assert got[2][0] == "missing_team" and got[5][0] == "missing_team"
    assert got[3][0] == "same_team"
    assert got[4] == ("unknown_team", None, "Union City", 0)
    assert {r.fixture_id for r in f.collect()} == {1}


def test_mirrored_average_is_symmetric(spark):
    ddl = "fixture_id bigint, orientation string, team_a string, team_b string, p0 double, p1 double, p2 double"
    scored = spark.createDataFrame([(1, "ab", "A", "B", 0.5, 0.3, 0.2), (1, "ba", "B", "A", 0.1, 0.3, 0.6)], ddl)
    r = symmetric_prediction(scored).first()
    assert (r.team_a, r.team_b) == ("A", "B")
    assert (r.p_a, r.p_draw, r.p_b) == pytest.approx((0.55, 0.30, 0.15))
    assert r.p_a + r.p_draw + r.p_b == pytest.approx(1.0, abs=1e-9)
    assert r.favourite == "A" and not r.is_close


def test_verdicts(spark):
    ddl = "forecast_id bigint, team_a string, team_b string, p_a double, p_draw double, p_b double"
    rows = [(1, "A", "B", 0.36, 0.30, 0.34), (2, "A", "B", 0.55, 0.20, 0.25), (3, "A", "B", 0.25, 0.20, 0.55)]
    got = {r.forecast_id: r for r in match_verdict(spark.createDataFrame(rows, ddl)).collect()}
    assert got[1].is_close and got[1].favourite is None
    assert (got[2].favourite, got[2].rival) == ("A", "B") and got[2].margin == pytest.approx(30.0)
    assert (got[3].favourite, got[3].rival) == ("B", "A")
