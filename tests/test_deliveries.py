"""Delivered files: columns of every file are checked, CSV keeps every value."""

import datetime

import pytest
from pyspark.sql import functions as F

from matchlens.schemas import BRONZE_SCHEMA
from matchlens.sources.tables import read_appearances, read_csv_deliveries


def test_every_parquet_file_is_checked(spark, sf001, tmp_path):
    rows = read_appearances(spark, f"{sf001}/appearances.parquet").limit(20)
    rows.coalesce(1).write.parquet(f"{tmp_path}/a")
    assert read_appearances(spark, f"{tmp_path}/*").count() == 20
    rows.drop("goals").coalesce(1).write.parquet(f"{tmp_path}/b")
    with pytest.raises(ValueError, match="missing column goals"):
        read_appearances(spark, f"{tmp_path}/*")


def test_csv_keeps_every_value(spark, tmp_path):
    # Texts made up to need quoting, with white space and signs that CSV treats specially.
    texts = [None, "", " ", "a,b", ' "q" ', "back\\slash\\", "two\nlines\r\nmore", "ÉÜ", "null", '""', "#x", "NaN"]
    nan, inf = float("nan"), float("inf")
    moment = datetime.datetime(2024, 2, 29, 23, 59, 59, 123456)
    rows = [(i, t, [1.5, nan, inf, -inf, None, 1e-300][i % 6], moment if i % 5 else None, t) for i, t in enumerate(texts)]
    schema = "id long, name string, score double, at timestamp, other string"
    table = spark.createDataFrame(rows, schema)
    write = dict(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    table.where("id < 6").write.csv(f"{tmp_path}/a b", **write)
    table.where("id >= 6").select("other", "at", "id", "name", "score").write.csv(f"{tmp_path}/c", **write)
    found = read_csv_deliveries(spark, f"{tmp_path}/*", table.schema).orderBy("id").collect()
    assert [str(tuple(r)) for r in found] == [str(r) for r in rows]


@pytest.mark.parametrize("text, message", [
    ("id,name\n1,a\n", None), ("name,id\na,1\n", None), ("id\n1\n", "name"), ("id,name,more\n1,a,b\n", "more"), ("id,id\n1,2\n", "name"), ("id,name\nx,a\n", "MALFORMED")])
def test_csv_that_does_not_fit_fails(spark, tmp_path, text, message):
    (tmp_path / "x.csv").write_text(text)
    read = lambda: read_csv_deliveries(spark, str(tmp_path), spark.createDataFrame([], "id long, name string").schema).collect()
    if message is None:
        assert [tuple(r) for r in read()] == [(1, "a")]
    else:
        with pytest.raises(Exception, match=message):
            read()
