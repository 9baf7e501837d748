"""Correlations, leakage ranks and samples on small hand-made tables."""

from matchlens.operators import profiling


def test_constant_column_has_no_correlation(spark):
    rows = spark.createDataFrame([(0.1, float(i), None if i == 2 else -2.0 * i) for i in range(7)], "a double, b double, c double")
    found = {(r.x, r.y): r["corr"] for r in profiling.correlation_matrix(rows, ["a", "b", "c"]).collect()}
    assert found["a", "a"] is None and found["a", "b"] is None
    assert abs(found["b", "b"] - 1) < 1e-9 and abs(found["b", "c"] + 1) < 1e-9


def test_leakage_rank_is_the_place_among_all_columns(spark):
    rows = spark.createDataFrame([("goals", "goals", 1.0), ("x", "goals", 0.9), ("y", "goals", 0.4)], "x string, y string, corr double")
    found = profiling.leakage_screen(rows, ["goals"]).orderBy("rank").collect()
    assert [(r["rank"], r.feature, r.flag) for r in found][0][:2] == (2, "x") and len(found) == 2


def test_sample_goes_by_the_named_columns(spark):
    rows = spark.range(2000).selectExpr("id", "id * 0.1D as mean")
    one = profiling.sample_rows(rows, columns=["id"])
    two = profiling.sample_rows(rows.selectExpr("id", "mean + 1e-12 as mean").repartition(5), columns=["id"])
    ids = {r.id for r in one.collect()}
    assert ids == {r.id for r in two.collect()} and 120 < len(ids) < 280
