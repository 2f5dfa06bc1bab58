"""Documents that resemble each other, by the mean of their chunks' vectors.

Every document is compared with every other one, each pair once: vectors are stored in
blocks, each pair of blocks is one matrix product, and its scores serve the documents of both
sides. Tasks read the blocks they compare, so no vector is moved or copied for each pair, and
hand on the best few of each document only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import vectors as V
from strata.operators.search import packed
from strata.sinks.tables import store

#: Documents of one block; a task holds a few pairs of blocks and the scores of one, about 128 MB in all.
BLOCK = 1024


def document_vectors(embeddings: DataFrame, dim: int = V.DEFAULT_DIM) -> DataFrame:
    """doc_id and vector: the mean direction of each document's chunks, at unit length.

    One vector counts per chunk_id, the latest; those of another length, of zeros only or
    without a document are left out, as are documents whose vectors cancel out. A task adds
    up the chunks it holds, so one long document is no burden for any.
    """
    newest = Window.partitionBy("chunk_id").orderBy(F.desc("embedding_timestamp"))
    usable = embeddings.where((F.col("doc_id") != "") & (F.size("embedding") == dim) & F.exists("embedding", lambda x: x != 0))
    latest = usable.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").select("doc_id", F.col("embedding").cast("array<double>").alias("vector"))

    def added(names: np.ndarray, vectors: np.ndarray) -> pa.Table:
        docs, at = np.unique(names, return_inverse=True)
        sums = np.zeros((len(docs), dim))
        np.add.at(sums, at, vectors)
        return pa.table({"doc_id": pa.array(docs, pa.string()), "vector": pa.array(list(sums), pa.list_(pa.float64()))})

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = V.list_array_parts(batch.column("vector"))[0].reshape(-1, dim)
                yield from added(np.array(batch.column("doc_id").to_pylist(), object), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).to_batches()

    def mean(table: pa.Table) -> pa.Table:
        total = added(np.array(table.column("doc_id").to_pylist(), object), V.list_array_parts(table.column("vector"))[0].reshape(-1, dim))
        vector = V.list_array_parts(total.column("vector"))[0]
        length = np.linalg.norm(vector)
        # What rounding leaves of vectors that cancel out is not a direction.
        return total.set_column(1, "vector", pa.array([vector / max(length, 1e-300)], pa.list_(pa.float64()))) if length > 1e-9 else total.slice(0, 0)

    schema = "doc_id string, vector array<double>"
    return latest.mapInArrow(partial, schema).groupBy("doc_id").applyInArrow(mean, schema)


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest scores of each row, of equal ones the first; NaN never counts."""
    k = min(k, scores.shape[1])
    least = np.partition(np.where(np.isnan(scores), -np.inf, scores), -k, axis=1)[:, -k]
    rows, columns = np.nonzero(scores >= least[:, None])
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]


def related_documents(vectors: DataFrame, k: int = 5, dim: int = V.DEFAULT_DIM, block: int = BLOCK) -> DataFrame:
    """The k documents most similar to each one: doc_id, rank, related_doc_id, similarity.

    `vectors`: doc_id (unique) and vector at unit length. Similarity is the cosine, rounded
    to 6 places, and the same in both directions; ties go to the smaller related_doc_id.
    """
    # An id stands in one block only, so the first one names the block.
    blocks = store(packed(vectors.select("doc_id", "vector"), block).select(F.col("doc_id")[0].alias("block"), "doc_id", "vector"), "document_vectors")
    left, right = (blocks.select(*[F.col(c).alias(side + c) for c in blocks.columns]) for side in "ab")
    pairs = left.hint("shuffle_replicate_nl").join(right, F.col("ablock") <= F.col("bblock"))
    schema = "doc_id string, related_doc_id string, similarity double"

    def side_of(pair: pa.RecordBatch, side: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids in order, and their vectors."""
        ids = np.array(pair.column(side + "doc_id").flatten().to_pylist(), object)
        order = np.argsort(ids)
        return ids[order], V.list_array_parts(pair.column(side + "vector").flatten())[0].reshape(-1, dim)[order]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            (ids, matrix), (others, other) = side_of(pair, "a"), side_of(pair, "b")
            scores, same = np.round(matrix @ other.T, 6), ids[0] == others[0]
            if same:
                scores = np.triu(scores, 1) + np.triu(scores, 1).T  # one score for both directions
                np.fill_diagonal(scores, np.nan)
            for docs, related, s in ((ids, others, scores), (others, ids, scores.T))[: 1 if same else 2]:
                i, j = _best(s, k)
                kept = ~np.isnan(s[i, j])
                yield pa.RecordBatch.from_arrays([pa.array(docs[i][kept], pa.string()), pa.array(related[j][kept], pa.string()), pa.array(s[i, j][kept])],
                                                 names=["doc_id", "related_doc_id", "similarity"])

    scored = pairs.mapInArrow(compare, schema)
    order = Window.partitionBy("doc_id").orderBy(F.desc("similarity"), "related_doc_id")
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select("doc_id", "rank", "related_doc_id", "similarity")
