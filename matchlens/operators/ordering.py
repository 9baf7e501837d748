"""Skew-safe ordering inside groups.

A window partitioned by team puts every row of a team into one task; with a
team that plays a large share of all matches that task becomes the job. The
helpers here never do that. They count rows per (group, day) first, take
running totals over that small table, and only then number rows inside one
group's day. Looking back a fixed number of rows is an equi-join on the
position, which spreads evenly over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def position_in_group(df: DataFrame, keys: Sequence[str], day: str,
                      order: Sequence[str], sums: Sequence[str] = (),
                      seq_col: str = "seq", size_col: str | None = None) -> DataFrame:
    """Add ``seq_col``, the 0-based position of each row within its group in
    (day, *order) order, and ``<c>_before`` for each column in ``sums``: the
    sum of that column over strictly earlier rows of the group (nulls skipped,
    0 when there are none). ``size_col`` names a column for the group's row count,
    if wanted. ``day`` must not be null; (day, *order) should be
    unique within a group for positions to be deterministic.
    """
    keys = list(keys)
    per_day = df.groupBy(*keys, day).agg(
        F.count(F.lit(1)).alias("_n_day"),
        *[F.sum(c).alias(f"_day_{c}") for c in sums])
    earlier_days = Window.partitionBy(*keys).orderBy(day) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        *keys, day,
        F.coalesce(F.sum("_n_day").over(earlier_days), F.lit(0)).alias("_n_off"),
        *[F.coalesce(F.sum(f"_day_{c}").over(earlier_days), F.lit(0)).alias(f"_off_{c}")
          for c in sums],
        *([F.sum("_n_day").over(Window.partitionBy(*keys)).alias(size_col)] if size_col else []))
    within = Window.partitionBy(*keys, day).orderBy(*order)
    within_before = within.rowsBetween(Window.unboundedPreceding, -1)
    # The rows are dealt by group and day for the window anyway. Offsets may be as many
    # as rows, far more than Spark expects of them, so they are not for broadcasting.
    out = df.join(offsets.hint("merge"), on=[*keys, day], how="inner")
    out = out.withColumns({
        seq_col: (F.col("_n_off") + F.row_number().over(within) - 1).cast("long"),
        **{f"{c}_before": F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(within_before), F.lit(0))
           for c in sums},
    })
    return out.drop("_n_off", *[f"_off_{c}" for c in sums])


def lookback(df: DataFrame, keys: Sequence[str], seq_col: str, n: int,
             aggregates: dict[str, Column], target_col: str = "target_seq") -> DataFrame:
    """Aggregate over the ``n`` rows just before each position in a group.

    Each row is copied to the ``n`` positions that follow it (a bounded fan-out
    of ``n``) and grouped by (group, target position). ``aggregates`` are
    aggregate expressions over the source rows' columns; ``_lag`` (1 for the
    row just before the target) is available to them. Returns one row per
    (group, target position) that has at least one earlier row.
    """
    keys = list(keys)
    copies = df.withColumn("_lag", F.explode(F.sequence(F.lit(1), F.lit(n)))) \
        .withColumn(target_col, F.col(seq_col) + F.col("_lag"))
    return copies.groupBy(*keys, target_col).agg(
        *[expr.alias(name) for name, expr in aggregates.items()])
