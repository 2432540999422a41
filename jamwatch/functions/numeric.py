"""Numeric expressions: finiteness, exact sums and output rounding.

Window means and totals are compared with thresholds on *exact* sums of the
decimal numbers that the readings' doubles stand for.  A value with at most eight
decimals is turned into an integer count of the smallest unit (59.79 becomes
exactly 5979000000) and summed as a long.  The digits of any other value, a part,
are kept as a decimal with their range of ten powers of ten, so that no value is
too large or too fine.  Comparisons run on the units, and on the parts where a
window has any.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_INF = float("inf")


def is_finite(col: Column) -> Column:
    """True for non-null values that are neither NaN nor infinite.

    Spark orders NaN above +inf, so a single ``abs(x) < inf`` rejects both.
    """
    return col.isNotNull() & (F.abs(col) < F.lit(_INF))


# Smallest units in one, and the largest magnitude counted in them: a long holds
# the sum of 900,000 such values, and of 18 million flows of 5000 vehicles an hour.
UNITS = 100_000_000
_QUANTIZE_LIMIT = 1e5
_DIGITS = "decimal(38,0)"
PARTS = f"array<struct<band:int,part:{_DIGITS}>>"


def exact(col: Column) -> Column:
    """The value in integer units (a long), or null when those do not give back the same value."""
    units = F.floor(col * F.lit(float(UNITS)) + F.lit(0.5))
    return F.when((F.abs(col) < F.lit(_QUANTIZE_LIMIT)) & (units / F.lit(float(UNITS)) == col), units)


def exact_sum(col: Column) -> Column:
    """Sum of the units of the values that :func:`exact` holds."""
    return F.coalesce(F.sum(exact(col)), F.lit(0).cast("long"))


def odd(col: Column) -> Column:
    """The value if :func:`exact` does not hold it, else null."""
    return F.when(exact(col).isNull(), col)


def gathered_parts(odd_col: Column, copies: Column | int = 1) -> Column:
    """Aggregate: the parts of a group's :func:`odd` values, each counted ``copies`` times."""
    text = odd_col.cast("string")
    number = F.substring_index(text, "E", 1)
    power = F.when(F.contains(text, F.lit("E")), F.substring_index(text, "E", -1).cast("int")).otherwise(0)
    last = power - F.length(F.substring_index(number, ".", -1))
    digits = F.concat(F.replace(number, F.lit("."), F.lit("")), F.repeat(F.lit("0"), F.pmod(last, F.lit(10))))
    part = F.struct(F.floor(last / F.lit(10)).cast("int").alias("band"), (digits.cast(_DIGITS) * copies).cast(_DIGITS).alias("part"))
    return F.collect_list(F.when(odd_col.isNotNull(), part))


def is_negative(units: str, parts: str) -> str:
    """SQL for whether units and parts add up to less than zero.

    Parts are added from the highest band down.  A sum of over 26 digits cannot
    change its sign any more through lower bands, so it keeps a fixed size there.
    """
    settled = f"{10**36}BD"
    limit = f"CASE s.band - p.band WHEN 1 THEN {10**26}BD WHEN 2 THEN {10**16}BD ELSE 1BD END"
    step = f"IF(s.band - p.band = 1, {10**10}BD, {10**20}BD)"
    moved = (
        f"CASE WHEN s.band = p.band OR s.sum = 0 THEN s.sum "
        f"WHEN abs(s.sum) >= {limit} THEN IF(s.sum < 0, -{settled}, {settled}) ELSE CAST(s.sum * {step} AS {_DIGITS}) END"
    )
    own = f"named_struct('band', -1, 'part', CAST(({units}) * 100 AS {_DIGITS}))"
    return (
        f"IF(size({parts}) = 0, ({units}) < 0, aggregate(sort_array(concat({parts}, array({own})), false), "
        f"named_struct('band', 1000, 'sum', CAST(0 AS {_DIGITS})), "
        f"(s, p) -> named_struct('band', p.band, 'sum', CAST({moved} + p.part AS {_DIGITS})), s -> s.sum < 0))"
    )


def unit_ratio_double(unit_sum: Column, den: Column) -> Column:
    """A sum of units divided by ``den``, as the double nearest each step."""
    return (unit_sum.cast("double") / F.lit(float(UNITS))) / den.cast("double")


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, ties away from zero (on the decimal text)."""
    return F.round(col, scale)
