"""Sharding along a Hilbert curve through several metadata dimensions.

Each dimension is cut into equally filled steps, a Hilbert curve visits the
cells, and the documents, in curve order, are cut into runs of equal length.
Neighbours on the curve are close in every dimension, so each shard covers a
small box and a filter on any of the dimensions skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jamwatch.llm.columns import stored

#: Sub-groups of a curve cell: a cell that holds a third of all rows is ordered in this many tasks.
SPREAD = 64


def text_cuts(df: DataFrame, name: str, steps: int) -> list[str]:
    """The values that cut the rows of a text column, in order, into ``steps`` equally filled steps.

    Whole values are compared, as many may begin alike.  The distinct ones are
    counted in ranges of their order, so no task sees them all.
    """
    counts = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    # Stored, as the ranges are sampled anew whenever they are computed.
    ranged = stored(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "text-values")
    parts = ranged.groupBy("part").agg(F.sum("n").alias("own"))
    starts = parts.select(
        "part", (F.sum("own").over(Window.orderBy("part")) - F.col("own")).alias("start"),
        F.sum("own").over(Window.partitionBy()).alias("total"),
    )
    end = F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    passed = ranged.join(F.broadcast(starts), "part").withColumn("end", end)
    cuts = passed.where(f"least(end * {steps} div total, {steps - 1}) > (end - n) * {steps} div total")
    return [row["value"] for row in cuts.select("value").collect()]


def quantise(df: DataFrame, names: Sequence[str], bits: int) -> DataFrame:
    """Each numeric or text column replaced by its step, 0 to 2**bits - 1, on equally filled steps.

    Nulls go to step 0.  Only the 2**bits - 1 cuts of each column reach the driver.
    """
    shares = [i / 2**bits for i in range(1, 2**bits)]
    texts = [name for name in names if isinstance(df.schema[name].dataType, StringType)]
    numbers = [F.percentile_approx(name, shares, 10_000).alias(name) for name in names if name not in texts]
    cuts = {name: text_cuts(df, name, 2**bits) for name in texts} | (df.agg(*numbers).first().asDict() if numbers else {})

    def step(name: str) -> Column:
        own = sorted(set(cuts[name] or []))
        passed = F.filter(F.array(*map(F.lit, own)), lambda cut: cut <= F.col(name)) if own else F.array()
        return F.when(F.col(name).isNull(), 0).otherwise(F.size(passed)).cast("int")

    return df.withColumns({name: step(name) for name in names})


def hilbert_index(steps: Sequence[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a point with ``bits``-bit coordinates, in any number of dimensions.

    The coordinates are turned and reflected from the highest bit down, Gray
    coded, and their bits interleaved.
    """
    n = len(steps)
    point = F.array(*(step.cast("long") for step in steps))
    turns = F.array(
        *(F.struct(F.lit(1 << b).cast("long").alias("bit"), F.lit(i).alias("dim"))
          for b in range(bits - 1, 0, -1) for i in range(n))
    )

    def turn(at: Column, move: Column) -> Column:
        low, first, own = move["bit"] - 1, F.get(at, F.lit(0)), F.get(at, move["dim"])
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        is_set = own.bitwiseAND(move["bit"]) != 0
        head = first.bitwiseXOR(F.when(is_set, low).otherwise(swap))
        return F.transform(
            at,
            lambda x, i: F.when(i == 0, head).when((i == move["dim"]) & ~is_set, x.bitwiseXOR(swap)).otherwise(x),
        )

    turned = F.aggregate(turns, point, turn) if bits > 1 else point
    # Gray code: coordinate i becomes the exclusive or of coordinates 0 to i.
    gray = F.transform(
        turned,
        lambda _, i: F.aggregate(F.slice(turned, 1, i + 1), F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x)),
    )
    masks = F.array(*(F.lit(1 << b).cast("long") for b in range(bits - 1, 0, -1)))
    last = F.element_at(gray, -1)
    flip = F.aggregate(
        masks, F.lit(0).cast("long"),
        lambda a, bit: F.when(last.bitwiseAND(bit) != 0, a.bitwiseXOR(bit - 1)).otherwise(a),
    ) if bits > 1 else F.lit(0).cast("long")
    places = F.array(
        *(F.struct(F.lit(1 << b).cast("long").alias("bit"), F.lit(i).alias("dim"))
          for b in range(bits - 1, -1, -1) for i in range(n))
    )
    return F.aggregate(
        places, F.lit(0).cast("long"),
        lambda a, p: a * 2 + (F.get(gray, p["dim"]).bitwiseXOR(flip).bitwiseAND(p["bit"]) != 0).cast("long"),
    )


def curve_shards(
    rows: DataFrame, dimensions: Sequence[str], shards: int, id_col: str = "doc_id", bits: int = 4
) -> DataFrame:
    """``rows`` with ``curve`` (position on the curve), ``shard`` and ``slot`` (0, 1, ... in the shard).

    ``dimensions`` are numeric or text columns.  Shards are consecutive runs of the
    curve whose row counts differ by at most one; rows of one cell follow
    their ids within ``SPREAD`` hashed sub-groups, repeated ids in any order.
    Nulls count as the lowest step and an empty table stays empty.
    """
    names = [f"_step_{name}" for name in dimensions]
    steps = stored(
        quantise(rows.select("*", *(F.col(d).alias(n) for d, n in zip(dimensions, names))), names, bits),
        "curve-steps",
    )
    # The curve is computed once for each cell: at most 2**(bits * dimensions) rows, whatever the input.
    # Stored, as the optimizer would otherwise filter every row on its curve position before the distinct.
    cells = stored(
        steps.select(names).distinct().withColumn("curve", hilbert_index([F.col(n) for n in names], bits)),
        "curve-cells",
    )
    placed = (
        steps.join(F.broadcast(cells), names)
        .drop(*names)
        .withColumn("_part", F.pmod(F.xxhash64(id_col), F.lit(SPREAD)))
    )
    # Both tables are bounded by the number of curve cells, whatever the number of rows.
    parts = placed.groupBy("curve", "_part").agg(F.count("*").alias("_n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    cells = parts.groupBy("curve").agg(F.sum("_n").alias("_n")).select(
        "curve", F.coalesce(F.sum("_n").over(before.orderBy("curve")), F.lit(0)).alias("_cell_start")
    )
    starts = parts.join(F.broadcast(cells), "curve").select(
        "curve", "_part",
        (F.col("_cell_start")
         + F.coalesce(F.sum("_n").over(before.partitionBy("curve").orderBy("_part")), F.lit(0))).alias("_start"),
    )
    total = placed.count()
    rank = F.row_number().over(Window.partitionBy("curve", "_part").orderBy(id_col)) - 1
    position = F.col("_start") + F.col("_rank")
    return (
        placed.withColumn("_rank", rank)
        .join(F.broadcast(starts), ["curve", "_part"])
        .withColumn("shard", F.expr(f"int((_start + _rank) * {shards} div {max(total, 1)})"))
        .withColumn("slot", position - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}"))
        .drop("_part", "_rank", "_start")
    )


def document_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Shard of every document by language, source and length, with its size and checksum.

    ``size`` is the text's UTF-8 bytes plus one and ``text_crc32`` the checksum
    of those bytes; a null text has none.  Adding a shard moves rows between
    all shards, so ``grown_shard`` is null.
    """
    bytes_ = F.coalesce(F.encode("text", "utf-8"), F.lit(b""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(bytes_) + 1).cast("long").alias("size"),
        F.crc32(bytes_).alias("text_crc32"),
        "lang",
        "source",
    )
    return curve_shards(rows, ["lang", "source", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def write_shards(documents: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write the documents as one folder per shard, each file sorted along the curve.

    ``path`` must not exist yet.
    """
    keys = assigned.select("doc_id", "shard", "slot")
    (documents.drop("shard", "slot").join(keys, "doc_id")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
