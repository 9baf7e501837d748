"""Numbers delivered as text: clean values, and a record of what was no number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An optional sign, ASCII digits with at most one point, an optional exponent; or a special value.
NUMBER = r"^(?:[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity)$"


def text_to_number(text: Column) -> Column:
    """The text as a double, spaces around it ignored; null if it is no number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER), trimmed.try_cast("double"))


def convert_numbers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn text columns into doubles and add ``rejected``: ``column=text`` for every value that is no number.

    Such values become null. A null stays null and is not rejected.
    """
    numbers = {c: text_to_number(F.col(c)) for c in columns}
    wrong = F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & n.isNull(), F.concat(F.lit(f"{c}="), F.col(c))) for c, n in numbers.items()]))
    return rows.withColumns({**numbers, "rejected": wrong})


def rejected_values(converted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each rejected value: the row's key, the column and the text."""
    at = F.position(F.lit("="), F.col("_value"))
    return converted.select(*keys, F.explode("rejected").alias("_value")).select(
        *keys, F.substring("_value", F.lit(1), at - 1).alias("column_name"), F.substring("_value", at + 1, F.length("_value")).alias("text"))
