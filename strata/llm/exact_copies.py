"""Find texts that are equal but for blanks, by sorting their content.

Sampled splitters cut the order of the texts into ranges, each range is sorted in its own
task (on disk where it must), and every text is compared in full with its neighbour. Equal
texts stand side by side, the one to keep first. A range may end anywhere, also inside a
large group of copies, so no group is ever too large for a task; groups that go on in the
next range are put together at the end, at most two for each range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import prepare, stage

#: Characters that do not count when texts are compared.
BLANKS = " \t\n\x0b\x0c\r"
#: Leading characters that place a text; its digest orders texts that share them, so splitters stay short.
HEAD = 64


def _in_content_order(docs: DataFrame, text: Column, key: Column) -> DataFrame:
    """`docs` with _plain (the text without blanks) and _digest, in ranges sorted by content.

    Of equal texts, the longest original comes first, then the least key; a null key comes last.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    plain = docs.withColumn("_plain", F.translate(text, BLANKS, "")).withColumn("_length", F.length(text)).withColumn("_digest", F.sha2(F.col("_plain"), 256))
    order = [F.substring("_plain", 1, HEAD), F.col("_digest"), F.col("_length").desc(), key.asc_nulls_last()]
    return plain.repartitionByRange(*order).sortWithinPartitions(*order).drop("_length")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with the rows at which a new text begins."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("_plain").cast(pa.large_binary())
        new = np.ones(len(texts), bool)
        new[0] = last is None or texts[0].as_py() != last
        new[1:] = pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
        last = texts[-1].as_py()
        yield batch, np.flatnonzero(new)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with the size and the first row of its group, as far as this range holds it."""
    number, open_ids, digest, at_edge = TaskContext.get().partitionId(), [], None, True

    def rows(ids: pa.Array, digests: pa.Array, starts: np.ndarray, edge: bool) -> pa.RecordBatch:
        sizes = np.diff(np.append(starts, len(ids)))
        kept = np.zeros(len(ids), bool)
        kept[starts] = True
        return pa.RecordBatch.from_arrays(
            [ids, ids.take(pa.array(np.repeat(starts, sizes))), pa.array(np.repeat(sizes, sizes), pa.int64()), pa.array(kept), digests,
             pa.array(np.full(len(ids), edge)), pa.array(np.full(len(ids), number, np.int32))],
            ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "edge", "part"])

    def closed(edge: bool) -> pa.RecordBatch:
        ids = pa.concat_arrays(open_ids)
        return rows(ids, pa.array([digest] * len(ids), pa.string()), np.array([0]), edge)

    for batch, starts in _compared(batches):
        ids, digests = batch.column("doc_id"), batch.column("_digest")
        if not len(starts):
            open_ids.append(ids)
            continue
        first, last = int(starts[0]), int(starts[-1])
        open_ids.append(ids.slice(0, first))
        if digest is not None:
            yield closed(at_edge)
            at_edge = False
        if last > first:
            if at_edge:  # the first group of the range begins and ends in this batch
                second = int(starts[1])
                yield rows(ids.slice(first, second - first), digests.slice(first, second - first), np.array([0]), True)
                first, starts, at_edge = second, starts[1:], False
            if last > first:
                yield rows(ids.slice(first, last - first), digests.slice(first, last - first), starts[:-1] - first, False)
        open_ids, digest = [ids.slice(last)], digests[last].as_py()
    if digest is not None:
        yield closed(True)


def _firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of every group in this range; `_opens` marks the first row of the range."""
    opens, number = True, TaskContext.get().partitionId()
    for batch, starts in _compared(batches):
        found = batch.take(pa.array(starts)).drop_columns(["_plain"])
        flags = np.zeros(len(starts), bool)
        flags[:1], opens = opens, False
        yield found.append_column("_opens", pa.array(flags)).append_column("_part", pa.array(np.full(len(starts), number, np.int32)))


def exact_copies(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every row of `docs` (doc_id, an integer, and text).

    Texts are equal if they are the same without ASCII blanks; a null text counts as empty,
    and all empty texts are one group. Returns one row per row, repeated ones too: doc_id,
    keep_id (the row that stays: most characters, then least doc_id, null last), group_size,
    kept and text_sha256 of the text without blanks. Exactly one row of each group is kept.
    """
    prepare(docs.sparkSession)
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = _in_content_order(ids, F.col("text"), F.col("doc_id")).select("doc_id", "_plain", "_digest")
    found = stage(ordered.mapInArrow(_groups, "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string, edge boolean, part int"), "exact-copies")
    # Groups that lie in several ranges; there are fewer of them than ranges.
    spread = found.where("edge and kept").groupBy(F.col("text_sha256").alias("digest")).agg(
        F.count(F.lit(1)).alias("ranges"), F.sum("group_size").alias("size"), F.min(F.struct("part", "keep_id")).alias("first")).where("ranges > 1")
    return found.join(F.broadcast(spread), F.col("edge") & (F.col("text_sha256") == F.col("digest")), "left").select(
        "doc_id", F.when(F.col("digest").isNull(), F.col("keep_id")).otherwise(F.col("first.keep_id")).alias("keep_id"), F.coalesce("size", "group_size").alias("group_size"),
        (F.col("kept") & (F.col("digest").isNull() | (F.col("part") == F.col("first.part")))).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each group of equal texts, all its columns as they were."""
    prepare(docs.sparkSession)
    names = [f"c{i}" for i in range(len(docs.columns))]
    key, text = (F.col(names[docs.columns.index(c)]) for c in ("doc_id", "text"))
    ordered = _in_content_order(docs.toDF(*names), text, key)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ordered.drop("_plain").schema)
    firsts = stage(ordered.mapInArrow(_firsts, f"{fields}, _opens boolean, _part int"), "exact-firsts")
    # The first text of a range may have begun in an earlier one.
    opening = firsts.where("_opens").select("_digest").distinct()
    least = firsts.join(F.broadcast(opening), "_digest", "left_semi").groupBy("_digest").agg(F.min("_part").alias("_first"))
    return firsts.join(F.broadcast(least), "_digest", "left").where("_first is null or _part = _first").select(*names).toDF(*docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
