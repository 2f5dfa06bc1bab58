"""Join documents whose sets of word 5-grams have a Jaccard similarity of 0.8 or more.

The documents are the rows of a sparse matrix, the 5-grams its columns; the matrix times
its transpose counts the 5-grams that two documents share. Blocks of rows that can hold
similar documents are found first, then each block is multiplied on its own, in slices of
rows whose sizes allow the similarity at all.

Only texts of documents in such blocks are moved, compressed, and their 5-grams are made
where they are compared. A filter of one bit for each possible id, folded to a fixed size,
keeps the other texts where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.staging import WordHashes, giving_back, has_bits, mix64, prepare, shared_bits, squeezed, stage, text_slices, unsqueezed, with_own_ids

WORDS = 5
#: Least similarity, in percent.
PERCENT = 80
#: Documents share a block if in one of BANDS tries the same ROWS 5-grams come first in
#: both. At a similarity of 0.8 all tries fail in fewer than 1 of 20 million pairs.
BANDS, ROWS = 32, 4
#: Text of one tile of a block, in bytes; a task multiplies two tiles at most.
TILE = 12 << 20
#: Bits of the filter of document ids, as a power of two.
FILTER_BITS = 27

_POWERS = mix64(np.arange(1, WORDS + 1)) | np.uint64(1)
_SEEDS = mix64(np.arange(1000, 1000 + BANDS * ROWS))
_FACTORS = mix64(np.arange(5000, 5000 + BANDS * ROWS)) | np.uint64(1)


_HASHES = WordHashes()


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct 5-word runs of a text, A-Z lower-cased.

    A text of one to four words has one, the whole sequence; one without words has none.
    """
    words = text.lower().split()
    n = len(words)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, n)
    if n < WORDS:
        return mix64(np.array([int((hashes * _POWERS[:n]).sum()) ^ n], np.uint64)) if n else hashes
    return np.unique(mix64(sum(hashes[i : n - WORDS + 1 + i] * _POWERS[i] for i in range(WORDS))))


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """BANDS keys for each set; none may be empty."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.stack([np.minimum.reduceat((values ^ seed) * factor, starts) for seed, factor in zip(_SEEDS, _FACTORS)], 1)
    keys = np.zeros((len(sets), BANDS), np.uint64)
    for i in range(ROWS):
        keys = mix64(keys * np.uint64(31) + least[:, i::ROWS])
    return mix64(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch):
            sets = [shingle_set(t) for t in texts]
            full = [s for s in sets if len(s)]
            keys = iter(band_keys(full)) if full else iter(())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(mix64(s * np.uint64(3)).sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "content", "bands"])


def _folded(ids):
    """Document ids as numbers of FILTER_BITS bits; the same for a column and for an array."""
    shift = (lambda n: ids >> n) if isinstance(ids, np.ndarray) else (lambda n: F.shiftright(ids, n))
    both = (lambda a, b: a ^ b) if isinstance(ids, np.ndarray) else (lambda a, b: a.bitwiseXOR(b))
    mask = (1 << FILTER_BITS) - 1
    folded = both(both(ids, shift(FILTER_BITS)), shift(2 * FILTER_BITS))
    return folded & mask if isinstance(ids, np.ndarray) else folded.bitwiseAND(F.lit(mask))


def _block_texts(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """doc_id, block, size and compressed text of the documents in `blocks` (id, component)."""
    wanted = shared_bits(blocks.select(_folded(F.col("id")).alias("id")), FILTER_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            few = batch.filter(pa.array(has_bits(wanted.value, _folded(batch.column("doc_id").to_numpy()))))
            texts = [t.as_py() or b"" for t in few.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([few.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array([squeezed(t, level=6) for t in texts], pa.binary())], ["doc_id", "size", "text"])

    texts = docs.where("doc_id is not null").mapInArrow(giving_back(run), "doc_id long, size long, text binary")
    return texts.join(blocks.select(F.col("id").alias("doc_id"), F.col("component").alias("block")), "doc_id").dropDuplicates(["doc_id"])


def _sets(table: pa.Table) -> list[np.ndarray]:
    return [shingle_set(unsqueezed(t.as_py())) for t in table.column("text")]


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int = PERCENT) -> Iterator[tuple[int, np.ndarray]]:
    """For each set of `left`, the positions in `right` of those similar enough; none may be empty.

    Multiplies slices of the incidence matrix: rows of `left` of about one size meet the rows
    of `right` whose sizes allow the similarity, and for each 5-gram of a row all entries
    there are counted by document.
    """
    by_size, sizes = sorted(range(len(left)), key=lambda i: len(left[i])), np.array([len(s) for s in right])
    while by_size:
        least = len(left[by_size[0]])
        slice_ends = next((k for k, i in enumerate(by_size) if 100 * least < percent * len(left[i])), len(by_size))
        now, by_size = by_size[:slice_ends], by_size[slice_ends:]
        fits = np.flatnonzero((100 * sizes >= percent * least) & (percent * sizes <= 100 * len(left[now[-1]])))
        if not len(fits):
            continue
        values, owners = np.concatenate([right[k] for k in fits]), np.repeat(np.arange(len(fits)), sizes[fits])
        order = np.argsort(values, kind="stable")
        values, owners = values[order], owners[order]
        for i in now:
            low, high = np.searchsorted(values, left[i], "left"), np.searchsorted(values, left[i], "right")
            counts = high - low
            shared = np.bincount(owners[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())], minlength=len(fits))
            yield i, fits[100 * shared >= percent * (sizes[fits] + len(left[i]) - shared)]


def _tie(table: pa.Table) -> pa.Table:
    """Which documents of a cell are similar to the heads of their blocks, which stand beside them."""
    sets, blocks = _sets(table), table.column("block").to_pylist()
    is_head = table.column("head").to_pylist()
    heads = {block: s for block, s, h in zip(blocks, sets, is_head) if h}
    tied = [h or any(len(hits) for _, hits in similar_pairs([s], [heads[block]])) for block, s, h in zip(blocks, sets, is_head)]
    return table.drop_columns(["head", "cell"]).append_column("tied", pa.array(tied, pa.bool_())).filter(table.column("stays"))


def _multiply(table: pa.Table) -> pa.Table:
    """Links of one pair of tiles: each document not yet tied to its block's head against all of the tile."""
    open_rows = table.column("open").to_numpy(zero_copy_only=False)
    ids, roots, sets = table.column("doc_id").to_numpy(), table.column("root").to_numpy(), _sets(table)
    rows, columns = np.flatnonzero(open_rows), np.flatnonzero(~open_rows)
    found: set[tuple[int, int]] = set()
    for i, hits in similar_pairs([sets[r] for r in rows], [sets[c] for c in columns]):
        found.update((int(ids[rows[i]]), int(root)) for root in np.unique(roots[columns[hits]]))
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _block_links(texts: DataFrame) -> DataFrame:
    """All links within blocks that their components need, as (a, b).

    `texts`: doc_id, block, size and compressed text, where `block` is the least id in it, the
    head. Most documents of a group of near copies link to the head; those need no comparison
    with each other. The others, the open ones, are compared with the whole block. Blocks
    and their open documents are cut into tiles, so no task holds a whole large block.
    """
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    parts = texts.groupBy("block").agg(F.ceil(F.sum("size") / TILE).cast("int").alias("parts"), F.sum("size").alias("all"))
    cells = max(texts.sparkSession.sparkContext.defaultParallelism, -(-(parts.agg(F.sum("all")).first()[0] or 0) // TILE))
    # The head goes to every part of its block, but comes back from one only.
    placed = texts.join(parts.select("block", F.greatest("parts", F.lit(1)).alias("parts")), "block").withColumn("head", F.col("doc_id") == F.col("block"))
    dealt = placed.withColumn("part", F.explode(F.when(F.col("head"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))))
    dealt = dealt.select("doc_id", "block", "size", "text", "head", (~F.col("head") | (F.col("part") == 0)).alias("stays"), F.pmod(F.xxhash64("block", "part"), F.lit(cells)).cast("int").alias("cell"))
    tied = stage(dealt.groupBy("cell").applyInArrow(_tie, "doc_id long, block long, size long, text binary, stays boolean, tied boolean").drop("stays"), "shingle-blocks")
    sizes = tied.groupBy("block").agg(F.sum("size").alias("all"), F.sum(F.when(~F.col("tied"), F.col("size"))).alias("rest"))
    tiles = sizes.where("rest > 0").select("block", F.ceil(F.col("all") / TILE).cast("int").alias("columns"), F.ceil(F.col("rest") / TILE).cast("int").alias("rows"))
    open_blocks = tied.join(tiles, "block")

    def spread(side: str, own: str, other: str) -> DataFrame:
        """Each document in one tile of its side, copied for each tile of the other."""
        return open_blocks.where(~F.col("tied") if side == "open" else F.lit(True)).select(
            "block", F.pmod(F.xxhash64("doc_id"), F.col(own)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
            "doc_id", F.when(F.col("tied"), F.col("block")).otherwise(F.col("doc_id")).alias("root"), "text", F.lit(side == "open").alias("open"))

    # As one key, so that the tiles of a large block go to different tasks.
    pairs = spread("open", "rows", "columns").unionByName(spread("all", "columns", "rows")).withColumn("tile", F.struct("block", "rows", "columns")).drop("block", "rows", "columns")
    links = pairs.groupBy("tile").applyInArrow(_multiply, "a long, b long")
    return tied.where("tied").select(F.col("doc_id").alias("a"), F.col("block").alias("b")).union(links)


def similar_documents(docs: DataFrame) -> DataFrame:
    """The class of every document among those linked by similar 5-gram sets.

    `docs` needs doc_id (an integer) and text. Returns doc_id, n_shingles and component_id, the least
    doc_id reachable over links, itself included. Documents without words link to nothing,
    not even each other. Documents with equal sets are one row of the matrix. Rows repeated
    under one doc_id give as many rows back. A row without a doc_id
    belongs to the class of an equal set that has one, else to none (null).
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stage(docs.mapInArrow(giving_back(_sketch), "doc_id long, n_shingles long, content long, bands array<long>"), "shingle-sketches")
    # One row per distinct set.
    firsts = sketches.where("n_shingles > 0").groupBy("content", "n_shingles").agg(F.min("doc_id").alias("first"))
    members = stage(sketches.drop("bands").join(firsts, ["content", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "shingle-members")
    keys = sketches.join(members.where("doc_id = first and n_shingles > 0").select("doc_id").distinct(), "doc_id").select("doc_id", F.explode("bands").alias("band"))
    heads = keys.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last").drop("last")
    blocks = components(keys.join(heads, "band").where("doc_id > head").select(F.col("doc_id").alias("a"), F.col("head").alias("b")))
    classes = components(_block_links(stage(_block_texts(docs, blocks), "shingle-texts")))
    return members.join(classes, members["first"] == classes["id"], "left").select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` without near copies: of each class the document with the least doc_id stays.

    Documents without a doc_id are compared like all others and come before them.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    key, text = (names[docs.columns.index(c)] for c in ("doc_id", "text"))
    plain = with_own_ids(docs.toDF(*names), key, "id")
    first = similar_documents(plain.select(F.col("id").alias("doc_id"), F.col(text).alias("text"))).where("doc_id = component_id").select(F.col("doc_id").alias("kept"))
    return plain.join(first, plain["id"] == first["kept"], "left_semi").select(*names).toDF(*docs.columns)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy classes of all documents."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
