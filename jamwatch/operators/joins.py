"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

# Largest side, in rows and in bytes of values, shipped to every executor; beyond
# it the join shuffles (and adaptive execution splits skewed keys).
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 128_000_000


def _value_bytes(value: Column, kind: DataType) -> Column:
    """About how many bytes a value takes in memory."""
    if isinstance(kind, StringType | BinaryType):
        return F.octet_length(value)
    if isinstance(kind, StructType):
        return sum((_value_bytes(value[field.name], field.dataType) for field in kind), F.lit(8))
    if isinstance(kind, ArrayType | MapType):
        fixed = isinstance(kind, ArrayType) and not isinstance(kind.elementType, StringType | BinaryType | StructType | ArrayType)
        return 8 * F.size(value) if fixed else F.octet_length(F.to_json(value))
    return F.lit(8)


def sized_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes, else ``df`` unchanged.

    Both are found by one cheap job on the small side, run before the join is
    planned, so the hint never ships an unbounded table.
    """
    width = sum((F.coalesce(_value_bytes(df[name], df.schema[name].dataType), F.lit(0)) for name in df.columns), F.lit(0))
    size = df.agg(F.count("*").alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    return F.broadcast(df) if size["rows"] <= max_rows and size["bytes"] <= max_bytes else df
