"""Helpers shared by the corpus operators: word counts, stored intermediate tables, checked broadcasts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from matchlens.session import fresh_path

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Tables up to this many rows are sent whole to every task; larger ones are joined by shuffle.
BROADCAST_ROWS = 100_000

#: Rows go to Python in batches of about this size.
BATCH_BYTES = 8 << 20


def word_count(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage: what follows survives lost executors without
    recomputing what came before, and the planner knows the table's real size.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcasting if it has few enough rows; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def in_small_batches(df: DataFrame) -> DataFrame:
    """The same table, whose session sends Python at most ``BATCH_BYTES`` at once from now on, as texts can be long."""
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if not 0 < int(conf.get(name).rstrip("b")) <= BATCH_BYTES:
        conf.set(name, BATCH_BYTES)
    return df


def map_column(df: DataFrame, source: str, result: str, kind: str, make: Callable[[], Callable]) -> DataFrame:
    """Replace or add one column, computed batch by batch in Python from another.

    ``make`` runs once in each worker and returns the function of a batch's column, so
    that models are set up once. All other columns pass through.
    """
    kept = [c for c in df.columns if c.lower() != result.lower()]
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema if f.name in kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                names = [n for n in part.schema.names if n in kept]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), convert(part.column(source))], names=[*names, result])

    return in_small_batches(df).mapInArrow(run, f"{schema}, `{result}` {kind}" if schema else f"`{result}` {kind}")


def pieces(text: str | bytes, white: re.Pattern, size: int = 1 << 20) -> Iterator[str | bytes]:
    """Cut a text behind white space into parts of about ``size`` characters; none of its words is cut."""
    start = 0
    while len(text) - start > size and (found := white.search(text, start + size)):
        yield text[start:found.end()]
        start = found.end()
    yield text[start:]
