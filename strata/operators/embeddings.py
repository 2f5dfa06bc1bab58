"""Embedding batches and the vector index built from them.

* Embedding: the default hashing encoder runs as Spark expressions plus one Arrow UDF;
  a supplied encoder (``list[str] -> array (n, dim)``) runs in an iterator pandas UDF,
  loaded once per task.
* Index: all batches merged to one vector per chunk of a single dimension.
* Checks: batch statistics, validation counts and self-retrieval, all as aggregations.
* Cells: Lloyd's k-means, with the centroids (bounded by the number of cells) shipped
  to the tasks and partial sums combined by Spark, iterated to a fixed point.
"""

from __future__ import annotations

from typing import Callable, Iterator, Optional

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from strata.functions import vectors as V
from strata.sinks.tables import store

Encoder = Callable[[list], np.ndarray]


class EmptyInputError(RuntimeError):
    """A job was asked to embed or index nothing."""


def _ts(run_ts):
    return F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()


def encoder_embedding(text_col, encoder: Encoder, batch_size: int = 32):
    """Vector column from a supplied encoder, called on batches of texts on the executors."""

    @F.pandas_udf(ArrayType(FloatType()))
    def _encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            vals = texts.fillna("").tolist()
            out = []
            for lo in range(0, len(vals), batch_size):
                mat = np.asarray(encoder(vals[lo:lo + batch_size]), dtype=np.float32)
                out.extend(list(mat))
            yield pd.Series(out)

    return _encode(F.col(text_col) if isinstance(text_col, str) else text_col)


def embedding_column(text_col, encoder: Optional[Encoder] = None, dim: int = V.DEFAULT_DIM):
    if encoder is None:
        return V.hashing_embedding(text_col, dim)
    return encoder_embedding(text_col, encoder)


def embeddable_chunks(gold: DataFrame) -> DataFrame:
    """Gold rows with text, one per chunk_id (rows sharing a chunk_id are copies)."""
    return gold.where(F.col("chunk_text").isNotNull() & (F.col("chunk_text") != "")).dropDuplicates(["chunk_id"])


def embed_chunks(gold: DataFrame, run_ts=None, encoder: Optional[Encoder] = None,
                 dim: int = V.DEFAULT_DIM, keep_columns=("doc_id", "chunk_index")) -> DataFrame:
    """Add a vector and the embedding time to every chunk with text."""
    chunks = embeddable_chunks(gold)
    return chunks.select(
        "chunk_id", *keep_columns,
        embedding_column("chunk_text", encoder, dim).alias("embedding"),
        _ts(run_ts).alias("embedding_timestamp"),
    )


def embedded_chunk_ids(embeddings: DataFrame, dim: int = V.DEFAULT_DIM) -> DataFrame:
    """Chunk ids that already hold a usable vector (non-null, `dim` values)."""
    return embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") == dim)).select("chunk_id").distinct()


def new_chunks(gold: DataFrame, embeddings: DataFrame, dim: int = V.DEFAULT_DIM) -> DataFrame:
    """Chunks with text that no earlier batch embedded."""
    return embeddable_chunks(gold).join(embedded_chunk_ids(embeddings, dim), "chunk_id", "left_anti")


def embed_new_chunks(gold: DataFrame, embeddings: DataFrame, run_ts=None, encoder: Optional[Encoder] = None,
                     dim: int = V.DEFAULT_DIM, keep_columns=("doc_id", "chunk_index")) -> DataFrame:
    """Embed only the chunks missing from earlier batches."""
    return embed_chunks(new_chunks(gold, embeddings, dim), run_ts, encoder, dim, keep_columns)


def normalize_embeddings(embeddings: DataFrame) -> DataFrame:
    """Per row: the stored vector's norm and the vector scaled to unit length."""
    n = V.vector_norm("embedding")
    return embeddings.select(
        "chunk_id", "batch_id", n.alias("norm"), V.l2_normalize("embedding", n).alias("embedding")
    )


def index_stats(embeddings: DataFrame) -> DataFrame:
    """Per batch: rows, vectors, distinct chunks, smallest and largest width, zero vectors."""
    has = F.col("embedding").isNotNull()
    return embeddings.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has).alias("vectors"),
        F.countDistinct("chunk_id").alias("chunks"),
        F.min(F.when(has, F.size("embedding"))).cast("int").alias("min_dim"),
        F.max(F.when(has, F.size("embedding"))).cast("int").alias("max_dim"),
        F.count_if(F.coalesce(V.is_zero_vector("embedding"), F.lit(False))).alias("zero_vectors"),
    )


UNIT_TOLERANCE = 1e-3


def index_validation(embeddings: DataFrame, dim: int = V.DEFAULT_DIM, tolerance: float = UNIT_TOLERANCE) -> DataFrame:
    """Counts of rows failing each pre-index check, one row per check."""
    e = F.col("embedding")
    zero = F.coalesce(V.is_zero_vector("embedding"), F.lit(False))
    norm = V.vector_norm("embedding")
    agg = embeddings.agg(
        F.count_if(e.isNull()).alias("null_vector"),
        F.count_if(e.isNotNull() & (F.size(e) != dim)).alias("wrong_dimension"),
        F.count_if(e.isNotNull() & zero).alias("zero_vector"),
        F.count_if(e.isNotNull() & ~zero & (F.abs(norm - 1.0) > tolerance)).alias("not_unit"),
        (F.count(F.lit(1)) - F.countDistinct("chunk_id")).alias("duplicate_chunk"),
    )
    checks = ["null_vector", "wrong_dimension", "zero_vector", "not_unit", "duplicate_chunk"]
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("failing")) for c in checks
    ])).alias("_c"))
    return stacked.select("_c.check", "_c.failing", (F.col("_c.failing") == 0).alias("passed"))


INDEX_COLUMNS = ("chunk_id", "doc_id", "file_path", "chunk_text", "chunk_index", "content_hash",
                 "embedding", "embedding_timestamp")


def index_rejects(embeddings: DataFrame, dim: int = V.DEFAULT_DIM) -> DataFrame:
    """Rows that cannot enter an index of width `dim`, with the reason."""
    reason = F.when(F.col("embedding").isNull(), "null").when(F.size("embedding") != dim, "wrong_dimension")
    return embeddings.withColumn("reason", reason).where(F.col("reason").isNotNull())


def usable_vectors(embeddings: DataFrame, dim: int = V.DEFAULT_DIM) -> DataFrame:
    return embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") == dim))


def build_index(embeddings: DataFrame, dim: int = V.DEFAULT_DIM, extra_columns=()) -> DataFrame:
    """One vector per chunk_id of width `dim`: the latest embedding_timestamp wins.

    Vectors are kept as stored. The dedup is a ``row_number() == 1`` filter, limited
    per map task before the shuffle.
    """
    w = Window.partitionBy("chunk_id").orderBy(F.desc("embedding_timestamp"), F.asc("batch_id"))
    return usable_vectors(embeddings, dim).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*INDEX_COLUMNS, *extra_columns)


def embedding_coverage(gold: DataFrame, embeddings: DataFrame, dim: int = V.DEFAULT_DIM) -> DataFrame:
    """Per chunk id of gold or of the index: does the index hold a vector of its current text?

    The index is what `build_index` keeps (the latest usable vector per chunk id). Status
    'current': the vector was made from the chunk's present text; 'stale': from another
    text, so it answers for old content; 'missing': a gold chunk with text
    has no usable vector; 'orphaned': a vector whose chunk id is no longer in gold (its
    chunk would come back as a search hit with no source). Both sides are reduced to key
    columns before the one full outer join on chunk_id.
    """
    g = embeddable_chunks(gold).select(
        "chunk_id", F.col("doc_id").alias("_gdoc"), F.sha2("chunk_text", 256).alias("_ghash"), F.lit(True).alias("_g"))
    idx = build_index(embeddings, dim).select(
        "chunk_id", F.col("doc_id").alias("_idoc"), F.sha2("chunk_text", 256).alias("_ihash"),
        "embedding_timestamp", F.lit(True).alias("_i"))
    status = (
        F.when(F.col("_g").isNull(), "orphaned")
        .when(F.col("_i").isNull(), "missing")
        .when(F.col("_ghash").eqNullSafe(F.col("_ihash")), "current")
        .otherwise("stale")
    )
    return g.join(idx, "chunk_id", "full_outer").select(
        "chunk_id", F.coalesce("_gdoc", "_idoc").alias("doc_id"), status.alias("status"), "embedding_timestamp",
    )


# --------------------------------------------------------------------------- self retrieval
SELF_TIE_EPS = 1e-12


def _arrow_matrix(arr: pa.Array, dim: int) -> np.ndarray:
    vals, offs, _ = V.list_array_parts(arr)
    return np.asarray(vals, dtype=np.float64).reshape(len(offs) - 1, dim)


def _ordered_blocks(index: DataFrame, dim: int, block_rows: int) -> DataFrame:
    """The index stored in blocks of about `block_rows` vectors that lie close together.

    Adds `length` (squared), `place` (the projection on one fixed direction) and `block`. Blocks
    follow the order of length class and place; chunk_id cuts large groups of equal vectors.
    """
    direction = np.random.default_rng(0).choice([-1.0, 1.0], dim) / np.sqrt(dim)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _arrow_matrix(batch.column("embedding"), dim)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.einsum("ij,ij->i", x, x)), pa.array(x @ direction)],
                                             names=["chunk_id", "embedding", "length", "place"])

    vectors = index.select("chunk_id", "embedding")
    schema = "chunk_id string, embedding %s, length double, place double" % vectors.schema["embedding"].dataType.simpleString()
    length_class = F.coalesce(F.round(F.log("length") * 4), F.lit(-1e9))
    # Counting and finding the borders of the blocks read the stored table, so the index is made once.
    measured = store(vectors.mapInArrow(measure, schema), "self_retrieval")
    ordered = measured.repartitionByRange(max(1, -(-measured.count() // block_rows)), length_class, "place", "chunk_id")
    return store(ordered.withColumn("block", F.spark_partition_id()), "self_retrieval")


def rival_blocks(vectors: DataFrame) -> DataFrame:
    """Pairs (qb, cb) of blocks where a vector of `cb` can score higher for one of `qb` than that one itself.

    q.c > |q|^2 is the same as |c - q|^2 < |c|^2 - |q|^2: a rival is longer than q and lies no
    further away than that. Places are never further apart than their vectors, so blocks whose
    places are cannot hold rivals. Each block is paired with itself.
    """
    bounds = vectors.groupBy("block").agg(F.min("length").alias("short"), F.max("length").alias("long"), F.min("place").alias("lo"), F.max("place").alias("hi"))
    q, c = bounds.alias("q"), bounds.alias("c")
    reach = F.col("c.long") - F.col("q.short")
    gap = F.greatest(F.col("c.lo") - F.col("q.hi"), F.col("q.lo") - F.col("c.hi"), F.lit(0.0))
    # The factor covers rounding in sums of products.
    near = (reach > SELF_TIE_EPS) & (gap * gap <= reach * 1.00001)
    return q.join(c, (F.col("q.block") == F.col("c.block")) | near).select(F.col("q.block").alias("qb"), F.col("c.block").alias("cb"))


def self_retrieval_check(index: DataFrame, dim: int = V.DEFAULT_DIM, block_rows: int = 4096) -> DataFrame:
    """Per index row: its self score and the rank its own chunk gets when it is the query.

    The result is exact, but few vectors are compared: only blocks that can hold a better
    vector, see `rival_blocks`. One task scores a pair of blocks and emits counts of strictly
    better vectors, which Spark adds up.
    """
    vectors = _ordered_blocks(index, dim, block_rows)
    pairs = rival_blocks(vectors)
    q = vectors.select("chunk_id", "embedding", F.col("block").alias("qb")).join(pairs, "qb")
    c = vectors.select(F.col("chunk_id").alias("cid"), F.col("embedding").alias("cvec"), F.col("block").alias("cb")).join(pairs, "cb")

    def tile(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        if len(qpdf) == 0:
            return pd.DataFrame({"chunk_id": pd.Series(dtype=object), "self_score": pd.Series(dtype="float64"),
                                 "better": pd.Series(dtype="int64")})
        qm = np.stack([np.asarray(v, dtype=np.float64) for v in qpdf["embedding"]])
        self_s = np.einsum("ij,ij->i", qm, qm)
        if len(cpdf) == 0:
            better = np.zeros(len(qpdf), dtype=np.int64)
        else:
            cm = np.stack([np.asarray(v, dtype=np.float64) for v in cpdf["cvec"]])
            d = qm @ cm.T
            same = qpdf["chunk_id"].to_numpy()[:, None] == cpdf["cid"].to_numpy()[None, :]
            thr = self_s + SELF_TIE_EPS * np.maximum(1.0, np.abs(self_s))
            better = ((d > thr[:, None]) & ~same).sum(axis=1).astype(np.int64)
        return pd.DataFrame({"chunk_id": qpdf["chunk_id"].to_numpy(), "self_score": self_s, "better": better})

    counts = (
        q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb"))
        .applyInPandas(tile, "chunk_id string, self_score double, better long")
    )
    return counts.groupBy("chunk_id").agg(
        F.first("self_score").alias("self_score"),
        (F.sum("better") + 1).cast("long").alias("self_rank"),
    )


# --------------------------------------------------------------------------- cells
DEFAULT_CELLS = 64


def _nearest(x: np.ndarray, x2: np.ndarray, cents: np.ndarray) -> np.ndarray:
    c2 = (cents * cents).sum(axis=1)
    d = x2[:, None] - 2.0 * (x @ cents.T) + c2[None, :]
    return np.argmin(d, axis=1)


def train_cells(vecs: DataFrame, cells: int = DEFAULT_CELLS, dim: int = V.DEFAULT_DIM, max_iter: int = 100,
                vector_col: str = "embedding", order_col: str = "chunk_id", to_the_end: bool = False) -> np.ndarray:
    """Lloyd's k-means over a vector column; returns the centroids (cells x dim).

    Seeds are the vectors of the `cells` smallest `order_col` values, so the result is
    repeatable. Each pass reads the vectors once: tasks keep partial sums per cell and
    Spark adds them up, so only the centroid table reaches the driver. Iterations stop
    when no assignment changes (a fixed point: every vector's own centroid is its
    nearest) or after `max_iter` passes; with `to_the_end` that is an error. A cell that loses all its vectors keeps its
    previous centroid.
    """
    spark = vecs.sparkSession
    vecs = vecs.select(order_col, F.col(vector_col).alias("embedding"))
    seeds = vecs.orderBy(order_col).limit(cells).collect()
    cents = np.stack([np.asarray(r["embedding"], dtype=np.float64) for r in seeds]) if seeds else np.zeros((0, dim))
    prev = None
    for _ in range(max_iter):
        bc = spark.sparkContext.broadcast((prev, cents))

        def pass_(batches):
            p, c = bc.value
            for b in batches:
                x = _arrow_matrix(b.column("embedding"), dim)
                x2 = (x * x).sum(axis=1)
                cur = _nearest(x, x2, c)
                changed = int((_nearest(x, x2, p) != cur).sum()) if p is not None else len(cur)
                sums = np.zeros((c.shape[0], dim))
                np.add.at(sums, cur, x)
                cnt = np.bincount(cur, minlength=c.shape[0])
                used = np.flatnonzero(cnt)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(used, -1).astype(np.int32)),
                    pa.array(np.append(cnt[used], changed).astype(np.int64)),
                    pa.array(list(sums[used]) + [np.empty(0)], type=pa.list_(pa.float64())),
                ], names=["cell", "n", "s"])

        part = vecs.mapInArrow(pass_, "cell int, n long, s array<double>")
        totals = (
            part.select("cell", "n", F.posexplode_outer("s").alias("d", "v"))
            .groupBy("cell", "d").agg(F.sum("v").alias("v"), F.sum("n").alias("n"))
            .collect()
        )
        bc.unpersist()
        changed = sum(r["n"] for r in totals if r["cell"] == -1)
        new = cents.copy()
        sums = np.zeros_like(cents)
        counts = np.zeros(cents.shape[0])
        for r in totals:
            if r["cell"] >= 0:
                sums[r["cell"], r["d"]] = r["v"]
                counts[r["cell"]] = r["n"]
        filled = counts > 0
        new[filled] = sums[filled] / counts[filled][:, None]
        if prev is not None and changed == 0:
            break
        prev, cents = cents, new
    else:
        if to_the_end:
            raise RuntimeError("cells still change after %d passes; allow more" % max_iter)
    return cents


def nearest_cells(df: DataFrame, centroids: np.ndarray, keep, dim: int = V.DEFAULT_DIM,
                  vector_col: str = "embedding", n_cells: int = 1, by_inner_product: bool = False) -> DataFrame:
    """The `n_cells` nearest centroids of each row's vector, as (keep..., cell, probe) rows.

    The centroid table is shipped to the tasks; probe 0 is the nearest cell. Nearest means
    smallest Euclidean distance, or with `by_inner_product` the largest dot product, which
    is the order that matters for a query looking for high-scoring vectors.
    """
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(centroids)
    keep = list(keep)
    n = int(min(n_cells, centroids.shape[0]))

    def assign(batches):
        c = bc.value
        c2 = (c * c).sum(axis=1)
        for b in batches:
            x = _arrow_matrix(b.column(vector_col), dim)
            if by_inner_product:
                d = -(x @ c.T)
            else:
                d = (x * x).sum(axis=1)[:, None] - 2.0 * (x @ c.T) + c2[None, :]
            order = np.argsort(d, axis=1, kind="stable")[:, :n]
            rows = np.repeat(np.arange(b.num_rows), n)
            take = pa.array(rows)
            cols = [b.column(k).take(take) for k in keep]
            yield pa.RecordBatch.from_arrays(
                cols + [pa.array(order.reshape(-1).astype(np.int32)), pa.array(np.tile(np.arange(n, dtype=np.int32), b.num_rows))],
                names=keep + ["cell", "probe"])

    schema = ", ".join("%s %s" % (f.name, f.dataType.simpleString()) for f in df.select(*keep).schema.fields)
    return df.select(*keep, vector_col).mapInArrow(assign, schema + ", cell int, probe int")


def cluster_vectors(index: DataFrame, cells: int = DEFAULT_CELLS, dim: int = V.DEFAULT_DIM,
                    max_iter: int = 1000) -> DataFrame:
    """Assign every non-zero index vector to one of at most `cells` cells (k-means).

    The vectors are checkpointed once, the centroids trained to a fixed point with
    `train_cells`, then each vector gets its nearest centroid.
    """
    vecs = index.where(~V.is_zero_vector("embedding")).select("chunk_id", "embedding").checkpoint()
    cents = train_cells(vecs, cells, dim, max_iter, to_the_end=True)
    return nearest_cells(vecs, cents, ["chunk_id"], dim).select("chunk_id", "cell")


# Reference SQL (DuckDB) for batch statistics and validation.
_ZERO_SQL = "(embedding IS NOT NULL AND list_bool_and(list_transform(embedding, lambda x: x = 0)))"
_NORM_SQL = "sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE))))"
INDEX_STATS_SQL = (
    "SELECT batch_id, count(*) AS rows, count(embedding) AS vectors, count(DISTINCT chunk_id) AS chunks, "
    "CAST(min(len(embedding)) AS INTEGER) AS min_dim, CAST(max(len(embedding)) AS INTEGER) AS max_dim, "
    "count(*) FILTER (WHERE %s) AS zero_vectors FROM chunk_embeddings GROUP BY batch_id" % _ZERO_SQL
)
INDEX_VALIDATION_SQL = (
    "WITH c AS (SELECT count(*) FILTER (WHERE embedding IS NULL) AS null_vector, "
    "count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) <> 1024) AS wrong_dimension, "
    "count(*) FILTER (WHERE %s) AS zero_vector, "
    "count(*) FILTER (WHERE embedding IS NOT NULL AND NOT %s AND abs(%s - 1) > 0.001) AS not_unit, "
    "count(*) - count(DISTINCT chunk_id) AS duplicate_chunk FROM chunk_embeddings) "
    "SELECT 'null_vector' AS \"check\", null_vector AS failing, null_vector = 0 AS passed FROM c UNION ALL "
    "SELECT 'wrong_dimension', wrong_dimension, wrong_dimension = 0 FROM c UNION ALL "
    "SELECT 'zero_vector', zero_vector, zero_vector = 0 FROM c UNION ALL "
    "SELECT 'not_unit', not_unit, not_unit = 0 FROM c UNION ALL "
    "SELECT 'duplicate_chunk', duplicate_chunk, duplicate_chunk = 0 FROM c" % (_ZERO_SQL, _ZERO_SQL, _NORM_SQL)
)
