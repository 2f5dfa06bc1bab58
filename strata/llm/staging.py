"""Helpers that the corpus operators share: stored intermediate tables and text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import run_folder, ship_package

#: Bytes of text that one vectorised step handles at a time; one longer document makes a step of its own.
SLICE_BYTES = 1 << 18

#: A word is a run of bytes other than the ASCII blanks; `bytes.split()` cuts at the same ones.
WORD = r"[^\x20\x09-\x0D]+"


def stage(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the session's shared folder and read back.

    The stored table cuts the lineage: a lost executor costs only the tasks that read it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_own_ids(df: DataFrame, key: str, name: str) -> DataFrame:
    """`df` with its integer column `key` as `name`, where each row without a key has an id of its own below all others.

    Those rows are stored, so that they keep their ids however often the table is read.
    """
    keyed = df.withColumn(name, F.col(key).cast("long"))
    own = F.lit(-(1 << 63)) + F.monotonically_increasing_id()
    others = stage(keyed.where(F.col(name).isNull()).withColumn(name, own), "rows-without-key")
    return keyed if others.isEmpty() else keyed.where(F.col(name).isNotNull()).unionByName(others)


def prepare(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers."""
    ship_package(spark)


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of documents of at most SLICE_BYTES: (first row, texts as UTF-8; null is empty).

    A longer document is a run of its own.
    """
    start, size, run = 0, 0, []
    for i, text in enumerate(batch.column(column).cast(pa.binary())):
        data = text.as_py() or b""
        if run and size + len(data) > SLICE_BYTES:
            yield start, run
            start, size, run = i, 0, []
        run.append(data)
        size += len(data)
    if run:
        yield start, run


def giving_back(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """`run`, after which the Python worker, which goes on to other tasks, gives free memory back to the machine."""

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return wrapped


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a hash."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


class WordHashes(dict):
    """64-bit hashes of words, the same in every process; the dictionary starts anew when it is large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shared_bits(numbers: DataFrame, bits: int) -> Broadcast:
    """A broadcast table of 2^bits bits, set for each number of the only column of `numbers`.

    Its size does not depend on the data. Workers test numbers with `has_bits`.
    """
    word, bit = F.shiftright(numbers[0], 6), F.call_function("shiftleft", F.lit(1).cast("long"), numbers[0].bitwiseAND(F.lit(63)).cast("int"))
    found = numbers.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return numbers.sparkSession.sparkContext.broadcast(table.tobytes())


def has_bits(table: bytes, numbers: np.ndarray) -> np.ndarray:
    """Which of `numbers` are set in a table of `shared_bits`."""
    words = np.frombuffer(table, np.uint64)
    return ((words[numbers >> 6] >> (numbers & 63).astype(np.uint64)) & np.uint64(1)).astype(bool)


def squeezed(data: bytes, level: int = 1) -> bytes:
    """Compressed bytes, a good deal smaller than what Spark's own shuffle compression leaves of text."""
    return zstandard.ZstdCompressor(level=level).compress(data)


def unsqueezed(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def squeezed_texts(docs: DataFrame, column: str) -> DataFrame:
    """`docs` with a column of bytes (not null) compressed, for tables that are about to be shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index(column)
            yield batch.set_column(at, column, pa.array([squeezed(t.as_py(), level=6) for t in batch.column(at)], pa.binary()))

    return docs.mapInArrow(giving_back(run), docs.schema)
