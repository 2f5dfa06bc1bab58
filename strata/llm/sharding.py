"""Put the rows of a table into shards along a Hilbert curve.

Several metadata columns are quantised to grid coordinates, rows are sorted by the index
of their cell on the curve, and the order is cut into equal runs. Rows near each other in
every dimension share a shard, so minimum and maximum statistics prune on any of them.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import stage

#: Bits of each grid coordinate.
BITS = 5


def _offsets(counts: DataFrame) -> DataFrame:
    """For each sorted range (_range, _rows), the rows before it and in all: _before, _total.

    One row per range, as many as the sort had tasks: small enough to number in one task and to broadcast.
    """
    every = Window.partitionBy(F.lit(0))
    return counts.select("_range", F.sum("_rows").over(every).alias("_total"), (F.sum("_rows").over(every.orderBy("_range")) - F.col("_rows")).alias("_before"))


def _string_lines(df: DataFrame, column: str, parts: int) -> list[str]:
    """Values that cut the rows, sorted by a string column, into at most `parts` runs of about equal size.

    Whole strings are ranked, each distinct one once and with the weight of its rows.
    """
    values = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = stage(values.repartitionByRange("value").withColumn("_range", F.spark_partition_id()), "sharding-values")
    offsets = _offsets(ranged.groupBy("_range").agg(F.sum("n").alias("_rows")))
    up_to = F.sum("n").over(Window.partitionBy("_range").orderBy("value")) - 1
    run = F.expr(f"(_before + _up_to) * {parts} div _total")
    runs = ranged.withColumn("_up_to", up_to).join(F.broadcast(offsets), "_range").groupBy(run.alias("run")).agg(F.max("value").alias("line"))
    return [r.line for r in runs.collect()]


def hilbert_index(axes: list[Column], bits: int = BITS) -> Column:
    """Index on the Hilbert curve of a cell given by its coordinates, each from 0 to 2^bits - 1.

    From the highest bit down, each axis whose bit is set reflects the first axis below
    that bit, and each other one swaps its lower bits with it; then follow a Gray code
    over the axes and the interleaving of their bits.
    """
    n = len(axes)

    def turn(x: Column, step: Column) -> Column:
        bit = F.lit(bits - 1) - F.floor(step / n).cast("int")
        axis = (step % n).cast("int")
        here, first = F.get(x, axis), F.get(x, F.lit(0))
        low = F.call_function("shiftleft", F.lit(1), bit) - 1
        swap = first.bitwiseXOR(here).bitwiseAND(low)
        is_set = F.call_function("shiftright", here, bit).bitwiseAND(F.lit(1)) == 1
        return F.transform(x, lambda v, i: F.when(is_set, F.when(i == 0, v.bitwiseXOR(low)).otherwise(v))
                           .when((i == 0) | (i == axis), v.bitwiseXOR(swap)).otherwise(v))

    start = F.array(*[a.cast("int") for a in axes])
    turned = F.aggregate(F.sequence(F.lit(0), F.lit((bits - 1) * n - 1)), start, turn)
    gray = F.transform(turned, lambda v, i: F.aggregate(F.slice(turned, 1, i + 1), F.lit(0), lambda a, b: a.bitwiseXOR(b)))

    def finish(g: Column) -> Column:
        last = F.get(g, F.lit(n - 1))
        flip = F.aggregate(F.sequence(F.lit(1), F.lit(bits - 1)), F.lit(0), lambda t, q: F.when(
            F.call_function("shiftright", last, q).bitwiseAND(F.lit(1)) == 1, t.bitwiseXOR(F.call_function("shiftleft", F.lit(1), q) - 1)).otherwise(t))
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(bits * n - 1)), F.lit(0).cast("long"),
            lambda out, k: out * 2 + F.call_function("shiftright", F.get(g, (k % n).cast("int")).bitwiseXOR(flip), F.lit(bits - 1) - F.floor(k / n).cast("int")).bitwiseAND(F.lit(1)))

    # The array goes through a one-element transform, so that it is computed once and named in the rest.
    return F.get(F.transform(F.array(gray), finish), F.lit(0))


def hilbert_cells(df: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """Add `cell`, the curve index of each row's metadata, with about as many rows below as above each grid line.

    `df` is read again for the grid lines, so pass a stored or narrow table. A null gets
    coordinate 0. Columns may be numbers, times, dates or strings.
    """
    kinds, axes = dict(df.dtypes), range(len(dimensions))
    values = [F.col(c) if kinds[c] == "string" else F.col(c).cast("timestamp").cast("double") if kinds[c] == "date" else F.col(c).cast("double") for c in dimensions]
    parts = [i / 2**bits for i in range(1, 2**bits)]
    numbers = [i for i in axes if kinds[dimensions[i]] != "string"]
    found = df.agg(F.count(F.lit(1)), *[F.percentile_approx(values[i], parts, 10_000) for i in numbers]).first()[1:]
    lines = dict(zip(numbers, found)) | {i: _string_lines(df, dimensions[i], 2**bits) for i in axes if i not in numbers}
    # Equal lines (a value that many rows share) count once.
    places = [F.coalesce(reduce(lambda a, b: a + b, [(values[i] > F.lit(cut)).cast("int") for cut in sorted(set(lines[i] or []))], F.lit(0)), F.lit(0)) for i in axes]
    cells = df.withColumns({f"_x{i}": p for i, p in enumerate(places)})
    return cells.withColumn("cell", hilbert_index([F.col(f"_x{i}") for i in axes], bits)).drop(*[f"_x{i}" for i in axes])


def hilbert_shards(df: DataFrame, dimensions: list[str], key: str, shards: int) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (the row's place in it, without gaps).

    Row counts of shards differ by one at most. `key` breaks ties between rows of one
    cell, so a cell that holds most of the table is split like any other range; rows equal
    in it too are told apart by nothing and may swap places. Rows are numbered by sorted
    ranges: each range is numbered in its own task and then moved by the rows before it.
    An empty table stays empty.
    """
    cells = hilbert_cells(df, dimensions)
    ranged = cells.repartitionByRange("cell", key).sortWithinPartitions("cell", key)
    ordered = stage(ranged.withColumn("_at", F.monotonically_increasing_id()), "sharding-order")
    # The id holds the number of the range above 33 bits and the place in it below.
    number = F.shiftright("_at", 33)
    offsets = _offsets(ordered.groupBy(number.alias("_range")).agg(F.count(F.lit(1)).alias("_rows")))
    return (
        ordered.join(F.broadcast(offsets), number == F.col("_range"))
        .withColumn("_place", F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
        .withColumn("shard", F.expr(f"cast(_place * {shards} div _total as int)"))
        .withColumn("slot", F.expr(f"_place - (shard * _total + {shards - 1}) div {shards}"))
        .drop("_at", "_place", "_range", "_before", "_total")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards along a curve over source, language and size; counts at most one apart."""
    text = F.col("text")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "source", "lang", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    sharded = hilbert_shards(stage(docs, "sharding-metadata"), ["source", "lang", "size"], "doc_id", 24)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "cell")
