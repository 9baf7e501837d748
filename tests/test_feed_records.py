"""Monitoring, standings, settlement and number conversion on small made-up tables."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens.operators import competitions, conversion, evaluation, monitoring
from matchlens.schemas import BRONZE_SCHEMA
from matchlens.session import shared_dir
from matchlens.sources.tables import read_appearances


def test_feature_skew_equals_a_plain_distance(spark, monkeypatch):
    shared_dir(spark)
    rng = np.random.default_rng(3)
    a = [(float(x), int(i % 7), None) for i, x in enumerate(np.round(rng.normal(size=500), 2))]
    b = [(float(x), int(i % 5), 1.0) for i, x in enumerate(np.round(rng.normal(0.3, 2, size=130), 2))] + [(None, 3, None)]
    tables = [spark.createDataFrame(rows, "x double, y long, z double") for rows in (a, b)]
    found = {r.feature: r for r in monitoring.feature_skew(*tables, ["x", "y", "z"]).collect()}
    for k, name in enumerate("xy"):
        left, right = (np.array([r[k] for r in rows if r[k] is not None], float) for rows in (a, b))
        expected = max(abs((left <= v).mean() - (right <= v).mean()) for v in np.union1d(left, right))
        assert found[name].ks == pytest.approx(expected) and found[name].n_serving == len(right)
        assert (found[name].mean_train, found[name].mean_serving) == pytest.approx((left.mean(), right.mean()))
    assert (found["z"].n_train, found["z"].n_serving, found["z"].mean_train, found["z"].ks) == (0, 130, None, None)
    assert all(r.ks == 0 for r in monitoring.feature_skew(tables[0], tables[0].union(tables[0]), ["x", "y"]).collect())


def test_correction_log(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    base = dict.fromkeys(BRONZE_SCHEMA.fieldNames())
    row = lambda d, **values: tuple({**base, "player_id": 1, "match_id": 2, "ingested_at": day(d), **values}.values())
    nan = float("nan")
    rows = [row(1, goals=1, club_name="", player_rating=nan), row(1, goals=1, club_name="", player_rating=nan),
            row(3, goals=1, club_name=None, player_rating=nan), row(2, goals=2, club_name="", player_rating=nan), row(4, goals=1, player_rating=0.0)]
    found = monitoring.correction_log(spark.createDataFrame(rows, BRONZE_SCHEMA))
    got = {(r.ingested_at.day, r.column_name, r.previous_at.day, r.old_text, r.new_text, str(r.old_number), str(r.new_number)) for r in found.collect()}
    assert got == {(2, "goals", 1, None, None, "1.0", "2.0"), (3, "goals", 2, None, None, "2.0", "1.0"),
                   (3, "club_name", 2, "", None, "None", "None"), (4, "player_rating", 3, None, None, "nan", "0.0")}


def test_standings(spark):
    games = [(1, "A", 2, "B", 0), (2, "B", 3, "C", 1), (3, "C", 1, "A", 1), (4, "A", 5, "C", 0), (5, "D", 1, "E", 1), (6, "A", 9, "B", 0)]
    result = lambda f, a: "W" if f > a else "L" if f < a else "D"
    rows = [(m, t, result(f, a), float(f), float(a)) for m, x, fx, y, fy in games for t, f, a in ((x, fx, fy), (y, fy, fx))]
    listings = [(1, " Cup ", "2024/25"), (2, "CUP", "2024/25"), (3, "cup", "2024/25 "), (4, "cup", None), (5, "cup", "2024/25"), (6, " ", "2024/25")]
    found = competitions.standings(spark.createDataFrame(rows, "match_id long, team string, result string, goals_for double, goals_against double"),
                                   spark.createDataFrame(listings, "match_id long, competition string, season string"))
    assert sorted((r["rank"], r.team, r.points, r.goals_for, r.goals_against, r.played) for r in found.collect()) == [
        (1, "A", 4, 3, 1, 2), (2, "B", 3, 3, 3, 2), (3, "D", 1, 1, 1, 1), (3, "E", 1, 1, 1, 1), (5, "C", 1, 2, 4, 2)]


def test_settlement(spark):
    side = "struct<team:string,result:string>"
    matches = spark.createDataFrame([(1, dt.date(2024, 5, 2), ("A", "W"), ("B", "L")), (2, dt.date(2024, 5, 2), ("A", "D"), ("C", "D"))],
                                    f"match_id long, match_date date, s1 {side}, s2 {side}")
    early, late = dt.datetime(2024, 5, 1, 23), dt.datetime(2024, 5, 2)
    forecasts = [(1, 1, "A", "B", 0, early), (2, 1, "B", "A", 0, late), (3, 1, "B", "A", None, early), (4, 1, "A", "C", 2, early), (5, 9, "A", "B", None, early), (6, 2, "C", "A", 1, early)]
    table = spark.createDataFrame(forecasts, "forecast_id long, match_id long, team_a string, team_b string, outcome long, issued_at timestamp").withColumn("model", F.lit("m"))
    found = {r.forecast_id: (r.status, r.outcome, r.in_time) for r in evaluation.settle_forecasts(table, matches).collect()}
    assert found == {1: ("agrees", 0, True), 2: ("conflict", 2, False), 3: ("filled", 2, True), 4: ("other_teams", 2, True), 5: ("no_match", None, None), 6: ("agrees", 1, True)}


def test_number_texts(spark):
    texts = {"1.5": 1.5, " 7 ": 7.0, "1e2": 100.0, "-.5": -0.5, "+3.": 3.0, "NaN": float("nan"), "-Infinity": float("-inf"), None: None}
    wrong = ["n/a", "", "12,5", "0x1F", "1 000", "1d", "1.2.3", ".", "e5", "infinity", "\t1", "a=b", "١"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *wrong])], "id long, x string")
    converted = conversion.convert_numbers(rows, ["x"])
    found = converted.orderBy("id").collect()
    assert [str(r.x) for r in found] == [str(v) for v in texts.values()] + ["None"] * len(wrong)
    assert [r.rejected for r in found] == [[]] * len(texts) + [[f"x={t}"] for t in wrong]
    listed = conversion.rejected_values(converted, ["id"]).orderBy("id").collect()
    assert [(r.id, r.column_name, r.text) for r in listed] == [(len(texts) + i, "x", t) for i, t in enumerate(wrong)]


def test_baseline_metrics_have_one_row_without_forecasts(spark):
    scored = spark.createDataFrame([("m", 0.6, None, 0.4, 0), ("m", 0.7, None, 0.3, 1)], "model string, p_a double, p_draw double, p_b double, outcome long")
    assert [tuple(r) for r in evaluation.legacy_baseline_metrics(scored, "other").collect()] == [(0, 0, None, None, None, None, None)]
    found = evaluation.legacy_baseline_metrics(scored, "m").first()
    assert (found.n_rows, found.n_nondraw, found.accuracy_3, found.nd_accuracy) == (2, 1, 0.5, 1.0)


def test_correction_log_shuffles_whole_rows_once(spark, sf001):
    log = monitoring.correction_log(read_appearances(spark, f"{sf001}/appearances.parquet"))
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
