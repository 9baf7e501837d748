"""Scalar column expressions.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text naming a real calendar day as a date, else null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def nan_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column | str) -> Column:
    """The value when it is a finite number, else null (NaN and +-inf too)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def result_flag(result: Column | str, code: str) -> Column:
    """1 when the result text is exactly ``code``, else 0 (null included)."""
    c = F.col(result) if isinstance(result, str) else result
    return F.when(c == F.lit(code), F.lit(1)).otherwise(F.lit(0)).cast("int")


def points(result: Column | str) -> Column:
    """League points of a result: W 3, D 1, L 0; anything else is null."""
    c = F.col(result) if isinstance(result, str) else result
    return (F.when(c == "W", F.lit(3.0)).when(c == "D", F.lit(1.0))
            .when(c == "L", F.lit(0.0)))


def elo_score(result: Column | str) -> Column:
    """Score of a result in the Elo update: W 1, D 0.5, L 0."""
    c = F.col(result) if isinstance(result, str) else result
    return (F.when(c == "W", F.lit(1.0)).when(c == "D", F.lit(0.5))
            .when(c == "L", F.lit(0.0)))


def outcome_code(result_a: Column | str) -> Column:
    """Outcome class seen from side A: 0 A won, 1 draw, 2 B won."""
    c = F.col(result_a) if isinstance(result_a, str) else result_a
    return (F.when(c == "W", F.lit(0)).when(c == "D", F.lit(1))
            .when(c == "L", F.lit(2))).cast("int")


def knockout_flag(stage: Column | str) -> Column:
    """0 for a group-stage text (lower-cased prefix ``group``), else 1; null gives 1."""
    c = F.col(stage) if isinstance(stage, str) else stage
    return F.when(F.lower(c).startswith("group"), F.lit(0)).otherwise(F.lit(1)).cast("long")


def side_coin(match_id: Column | str, seed: int = 42) -> Column:
    """A fair, reproducible coin per match: true when the first hex digit of
    md5("<seed>:<match_id>") is 0-7."""
    c = F.col(match_id) if isinstance(match_id, str) else match_id
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.substring(digest, 1, 1) < F.lit("8")


def probability_bin(q: Column | str, bins: int = 10) -> Column:
    """Equal-width bin of a probability: how many i in 1..bins-1 have q >= i / bins.

    The edges are computed as doubles, so 0.3 falls in bin 2 and 1.0 in the last bin.
    """
    c = F.col(q) if isinstance(q, str) else q
    terms = [F.when(c >= F.lit(i * (1.0 / bins)), F.lit(1)).otherwise(F.lit(0))
             for i in range(1, bins)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def clip(c: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(c, F.lit(low)), F.lit(high))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the divisor is 0 or null."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def round_half_away(c: Column | str, places: int) -> Column:
    """Round half away from zero on the value's shortest decimal form (2.675 -> 2.68)."""
    col = F.col(c) if isinstance(c, str) else c
    as_decimal = col.cast("string").cast("decimal(38,18)")
    return F.when(F.isnan(col) | (F.abs(col) == F.lit(float("inf"))), col).otherwise(
        F.round(as_decimal, places).cast("double"))


def norm_name(c: Column | str) -> Column:
    """Team name as typed, trimmed of white space and lower-cased, for matching."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))
