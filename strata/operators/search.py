"""Exact top-k similarity search over a chunk corpus, for whole tables of requests.

Design
------
* The corpus is the deduplicated gold table (one row per (doc_id, chunk_index)).
* Requests are grouped by the text actually encoded, so a question asked by a tenth of
  all requests is scored once; each request then takes the first k hits of its text.
* Scoring is a matrix product inside the tasks. Questions are a stored table that every
  task reads in blocks of bounded size, so the corpus is prepared once and never shuffled
  for scoring, however many questions there are. A task keeps the best k chunks per
  question over all its rows and gives their ids out once. The number of tasks does not
  grow with the corpus, so neither do these candidates.
* A final ``row_number`` over these few candidates per question gives the global top k
  with ties broken by (doc_id, chunk_index). Only those get their texts.
* A corpus with stored vectors, such as a published index, is searched by those, with
  questions encoded by the encoder that made them.

Scores are ``dot(q, c) / sqrt(|q|^2 |c|^2)`` over the integer bucket counts in double,
which equals the dot product of the two unit vectors; a zero vector scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from typing import Optional

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from strata.functions import text as T
from strata.functions import vectors as V
from strata.operators import embeddings as E
from strata.sinks.tables import store

DEFAULT_K = 5
MIN_SCORE = 0.40
RELATIVE_FACTOR = 0.80
# Questions scored at once inside a task (as doubles, 8 MiB at 1024 values each).
QUERY_BLOCK = 1024
# Chunks scored at once inside a task.
CORPUS_SUB_BATCH = 1024
# Candidates a task holds before it gives them out early.
MOST_HELD = 1_000_000
# Tasks per core that search a corpus or list documents.
TASKS_PER_CORE = 4
# Parts into which a requested document is dealt, and the most chunks in a part if that takes more of them.
DOCUMENT_PARTS = 64
PART_CHUNKS = 250
# Rows that a task lists. So few have few different texts, which Parquet then keeps once each.
LISTED_ROWS = 500_000
# Requests for one document that a task serves together.
SHARED_ROWS = 16

BEST_SCHEMA = "qid string, k long, doc_id string, chunk_index int, chunk_id string, score double"


# --------------------------------------------------------------------------- corpus
def search_corpus(gold: DataFrame) -> DataFrame:
    """Searchable chunks: non-null doc_id, non-empty text, one row per (doc_id, chunk_index),
    the latest gold_timestamp, ties to the smallest chunk_id."""
    w = Window.partitionBy("doc_id", "chunk_index").orderBy(F.desc("gold_timestamp"), F.asc("chunk_id"))
    return (
        gold.where(F.col("doc_id").isNotNull() & F.col("chunk_text").isNotNull() & (F.col("chunk_text") != ""))
        .select("chunk_id", "doc_id", "file_path", "chunk_text", "chunk_index", "content_hash", "gold_timestamp")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


# --------------------------------------------------------------------------- scoring core
def _similarities(chunks: np.ndarray, questions: np.ndarray, counts: bool = False) -> np.ndarray:
    """Cosine of every chunk row with every question row; 0 where either is a zero vector.

    With `counts` both hold whole numbers. No product of theirs exceeds the norms, and up to
    2**24 single precision adds them exactly.
    """
    norms = np.sqrt(np.multiply.outer((chunks * chunks).sum(axis=1), (questions * questions).sum(axis=1)))
    if counts and norms.max(initial=0) < 2**24:
        used = np.flatnonzero(questions.any(axis=0))
        chunks, questions = chunks[:, used].astype(np.float32), questions[:, used].astype(np.float32)
    return np.divide(chunks @ questions.T, norms, out=np.zeros_like(norms), where=norms > 0)


def _best_rows(chunks: pd.DataFrame, scores: np.ndarray, ks: np.ndarray, floors: np.ndarray) -> pd.DataFrame:
    """Rows of `chunks` that can be among the ks[q] best of question q and reach floors[q].

    Rows that tie with the last place all stay; `_cut` settles them.
    """
    n = len(chunks)
    rows, questions = [], []
    for q in np.flatnonzero(scores.max(axis=0) >= floors) if n else ():
        column, k = scores[:, q], int(min(ks[q], n))
        least = max(floors[q], np.partition(column, n - k)[n - k]) if k else np.inf
        hits = np.flatnonzero(column >= least)
        rows.append(hits)
        questions.append(np.full(len(hits), q))
    rows = np.concatenate(rows) if rows else np.empty(0, np.int64)
    questions = np.concatenate(questions) if questions else np.empty(0, np.int64)
    return chunks.iloc[rows].assign(q=questions, score=scores[rows, questions])


def _cut(found: pd.DataFrame, ks: np.ndarray) -> pd.DataFrame:
    """The ks[q] best rows of every question q, ties by (doc_id, chunk_index, chunk_id)."""
    found = found.sort_values(["q", "score", "doc_id", "chunk_index", "chunk_id"], ascending=[True, False, True, True, True])
    return found[found.groupby("q").cumcount().to_numpy() < ks[found["q"].to_numpy()]]


def _matrix(vectors: pa.Array, dim: int, stored: bool) -> np.ndarray:
    """Rows as doubles: stored vectors as they are, or counts of token buckets."""
    values, offsets, _ = V.list_array_parts(vectors)
    return values.astype(np.float64).reshape(-1, dim) if stored else V.buckets_to_dense_numpy(values, offsets, dim)


def _chunk_vectors(corpus: DataFrame, dim: int) -> tuple[DataFrame, bool]:
    """The corpus with column `vector`, and whether those are stored embeddings or token buckets."""
    stored = "embedding" in corpus.columns
    if stored:
        corpus = corpus.where(F.col("embedding").isNotNull() & (F.size("embedding") == dim))
    vector = F.col("embedding") if stored else V.token_buckets("chunk_text", dim)
    return corpus.select("doc_id", "chunk_index", "chunk_id", vector.alias("vector")), stored


def packed(rows: DataFrame, size: int) -> DataFrame:
    """`rows` as lists of at most `size`: one list per column, and `number`, counted within the partition."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, size) for batch in batches for at in range(0, batch.num_rows, size))
        for number, part in enumerate(parts):
            lists = [pa.ListArray.from_arrays([0, part.num_rows], column) for column in part.columns]
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *lists], names=["number", *part.schema.names])

    fields = [StructField(f.name, ArrayType(f.dataType)) for f in rows.schema]
    return rows.mapInArrow(pack, StructType([StructField("number", LongType()), *fields]))


def score_corpus(corpus: DataFrame, questions: DataFrame, collect, schema: str, dim: int,
                  encoder: Optional[E.Encoder], size: int) -> DataFrame:
    """Score every chunk against every question (qid, qkey, k) by their vectors; see `score_tiles`."""
    chunks, stored = _chunk_vectors(corpus, dim)
    if encoder is not None and not stored:
        raise ValueError("an encoder needs a corpus with stored embeddings")
    asked = E.embedding_column("qkey", encoder, dim) if stored else V.token_buckets("qkey", dim)
    encoded = questions.select("qid", F.col("k").cast("long").alias("k"), asked.alias("asked"))
    return score_tiles(chunks, encoded, collect, schema, size, lambda asked: _matrix(asked, dim, stored),
                       lambda vectors, matrix: _similarities(_matrix(vectors, dim, stored), matrix, not stored))


def score_tiles(chunks: DataFrame, questions: DataFrame, collect, schema: str, size: int, prepare, score,
                tile: Optional[int] = None) -> DataFrame:
    """Score every chunk against every question; `collect` turns a task's scores into rows.

    The questions (qid, k, asked) are stored as a table, which each task of the corpus reads in
    blocks of `size`. So the corpus is prepared once and stays where it is, and neither the
    driver nor a task ever holds more than one block. `prepare(asked)` is called once per task
    and block, and `score(vector, prepared)`, for `tile` chunks at once, gives a row per chunk and a column per question.
    `collect(ids, ks, scored)` is called once per task and block; it gets an iterator of
    (chunks, scores), in the order of the corpus, with the ids of the chunks as a record batch,
    and yields DataFrames.
    """
    # Full blocks need one stream of questions. Read as more than one partition, they would have Spark prepare the corpus again for each.
    blocks = store(packed(questions.repartition(1), size), "questions").coalesce(1)
    tiles = blocks.hint("shuffle_replicate_nl").crossJoin(packed(chunks, tile or CORPUS_SUB_BATCH).drop("number"))
    arrow_schema, columns = to_arrow_schema(chunks.sparkSession.createDataFrame([], schema).schema), chunks.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))
        for _, block in groupby(rows, key=lambda tile: tile.column("number")[0].as_py()):
            first = next(block)
            ids, ks = first.column("qid").flatten().to_pylist(), first.column("k").flatten().to_numpy()
            prepared = prepare(first.column("asked").flatten())

            def scored():
                for tile in chain([first], block):
                    part = pa.RecordBatch.from_arrays([tile.column(c).flatten() for c in columns], names=columns)
                    yield part.drop_columns(["vector"]), score(part.column("vector"), prepared)

            for out in collect(ids, ks, scored()):
                yield pa.RecordBatch.from_pandas(out, schema=arrow_schema, preserve_index=False)

    return tiles.mapInArrow(run, schema)


def running_best(ids: list, ks: np.ndarray, scored: Iterator) -> Iterator[pd.DataFrame]:
    """The best chunks of a whole task for each question, given out once (or whenever very many are held).

    Chunks come in the order that settles ties, so once a question has its k chunks, others must score higher.
    """
    floors, full = np.full(len(ks), -np.inf), np.zeros(len(ks), bool)
    nothing = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    (q, at, score), chunks, n = nothing, [], 0

    def labelled() -> pd.DataFrame:
        return pa.Table.from_batches(chunks).take(at).to_pandas().assign(qid=np.array(ids, object)[q], k=ks[q], score=score)

    for part, scores in scored:
        least = floors.copy()
        for k in np.unique(ks[~full]):
            if k < part.num_rows:
                some = np.flatnonzero(~full & (ks == k))
                least[some] = np.partition(scores[:, some], part.num_rows - k, axis=0)[part.num_rows - k]
        row, found = np.nonzero((scores > least) | (~full & (scores == least)))
        if not len(row):
            continue
        rows, place = np.unique(row, return_inverse=True)
        chunks.append(part.take(pa.array(rows)))
        q, at, score = np.concatenate([q, found]), np.concatenate([at, n + place]), np.concatenate([score, scores[row, found]])
        n += len(rows)
        order = np.lexsort((at, -score, q))
        q, at, score = q[order], at[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        last = place == ks[q] - 1
        floors[q[last]], full[q[last]] = np.maximum(floors[q[last]], score[last]), True
        q, at, score = (x[place < ks[q]] for x in (q, at, score))
        if len(q) > MOST_HELD:  # the floors stay, so later chunks must still beat what was given out
            yield labelled()
            (q, at, score), chunks, n = nothing, [], 0
    if len(q):
        yield labelled()


def best_of_each_task(corpus: DataFrame, questions: DataFrame, dim: int = V.DEFAULT_DIM,
                      query_block: int = QUERY_BLOCK, encoder: Optional[E.Encoder] = None) -> DataFrame:
    """Ids and scores of the chunks that can be among each question's best, from a number of tasks that does not grow."""
    return score_corpus(in_few_tasks(corpus), questions, running_best, BEST_SCHEMA, dim, encoder, query_block)


def in_few_tasks(corpus: DataFrame) -> DataFrame:
    """The corpus in a number of tasks that does not grow, each in the order that settles ties."""
    return corpus.coalesce(_tasks(corpus.sparkSession)).sortWithinPartitions("doc_id", "chunk_index", "chunk_id")


def top_k_chunks(corpus: DataFrame, questions: DataFrame, dim: int = V.DEFAULT_DIM,
                 query_block: int = QUERY_BLOCK, encoder: Optional[E.Encoder] = None) -> DataFrame:
    """Exact top-k corpus chunks per question.

    `corpus` needs doc_id, chunk_index, chunk_id (together unique) and chunk_text. If it also has `embedding`,
    as a published index does, those vectors are searched and `encoder` (by default the
    hashing encoder) must be the one that made them. `questions` needs qid (unique), qkey
    (the text to encode) and k (>= 1). Returns qid, rank, doc_id, chunk_index, chunk_id,
    chunk_text, score for the min(k, corpus size) best chunks.
    """
    return best_of_all(best_of_each_task(corpus, questions, dim, query_block, encoder), corpus)


def best_of_all(found: DataFrame, corpus: DataFrame) -> DataFrame:
    """The k best of the chunks that tasks `found` for each question, ranked, with their texts."""
    keys = ["doc_id", "chunk_index", "chunk_id"]
    w = Window.partitionBy("qid").orderBy(F.desc("score"), *keys)
    best = found.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.col("k"))
    texts = corpus.select(*[F.col(c).alias("_" + c) for c in keys], "chunk_text")
    return best.join(texts, [F.col(c).eqNullSafe(F.col("_" + c)) for c in keys]).select("qid", "rank", *keys, "chunk_text", "score")


def _tasks(spark: SparkSession) -> int:
    return TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def _score_totals(ids: list, ks: np.ndarray, scored: Iterator) -> Iterator[pd.DataFrame]:
    """Per question: chunks, sum and maximum of the scores, and positive scores by tenth."""
    n, total, most, tenths = 0, np.zeros(len(ids)), np.full(len(ids), -np.inf), np.zeros((len(ids), 10), np.int64)
    for chunks, scores in scored:
        n += chunks.num_rows
        total += scores.sum(axis=0)
        most = np.maximum(most, scores.max(axis=0, initial=-np.inf))
        row, q = np.nonzero(scores > 0)
        bins = np.minimum((scores[row, q] * 10).astype(np.int64), 9)
        tenths += np.bincount(q * 10 + bins, minlength=10 * len(ids)).reshape(-1, 10)
    if n:
        yield pd.DataFrame({"qid": ids, "chunks": n, "total": total, "most": most, "tenths": list(tenths)})


def score_distribution(requests: DataFrame, corpus: DataFrame, text_col: str = "rewritten", dim: int = V.DEFAULT_DIM,
                       query_block: int = QUERY_BLOCK, encoder: Optional[E.Encoder] = None) -> DataFrame:
    """How every request scores against every chunk, as one row per request.

    Returns query_id, chunks (scored), positive (scores above 0), mean_score, max_score
    and histogram (positive scores in [0, 0.1), [0.1, 0.2) ... [0.9, 1]). A request
    without a question, or an empty corpus, gives 0 chunks and nulls.
    """
    req = requests.select("query_id", F.md5(text_col).alias("qid"), F.col(text_col).alias("qkey"))
    questions = req.where("qid IS NOT NULL").groupBy("qid").agg(F.min("qkey").alias("qkey"), F.lit(0).alias("k"))
    parts = score_corpus(corpus, questions, _score_totals, "qid string, chunks long, total double, most double, tenths array<long>", dim, encoder, query_block)
    sums = parts.groupBy("qid").agg(
        F.sum("chunks").alias("chunks"), F.sum("total").alias("total"), F.max("most").alias("max_score"),
        F.array(*[F.sum(F.get("tenths", F.lit(i))) for i in range(10)]).alias("histogram"))
    return req.drop("qkey").join(sums, "qid", "left").select(
        "query_id", F.coalesce("chunks", F.lit(0)).alias("chunks"),
        F.coalesce(F.aggregate("histogram", F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0)).alias("positive"),
        (F.col("total") / F.col("chunks")).alias("mean_score"), "max_score", "histogram")


# --------------------------------------------------------------------------- requests
def _k_or_default(k_col="k", default: int = DEFAULT_K):
    return F.coalesce(F.col(k_col).cast("int"), F.lit(default))


def request_hits(requests: DataFrame, corpus: DataFrame, text_col: str, k_default: int = DEFAULT_K, **kw) -> DataFrame:
    """Top-k hits per request, encoding `text_col` of each request.

    Requests need query_id, the text column and k (null means the default). Requests
    with a null text or k < 1 give no rows. Requests sharing a text are scored once.
    Returns query_id, rank, doc_id, chunk_index, chunk_id, chunk_text, score. Further
    arguments (dim, encoder) go to `top_k_chunks`.
    """
    req = (
        requests.select("query_id", F.md5(text_col).alias("qid"), F.col(text_col).alias("qkey"), _k_or_default("k", k_default).alias("k"))
        .where(F.col("qkey").isNotNull() & (F.col("k") >= 1))
    )
    questions = req.groupBy("qid").agg(F.min("qkey").alias("qkey"), F.max("k").alias("k"))
    hits = top_k_chunks(corpus, questions, **kw)
    return (
        req.select("query_id", "qid", "k").join(hits, "qid")
        .where(F.col("rank") <= F.col("k"))
        .select("query_id", "rank", "doc_id", "chunk_index", "chunk_id", "chunk_text", "score")
    )


def rewritten_requests(requests: DataFrame) -> DataFrame:
    """Requests with their rewritten question in column `rewritten`."""
    return requests.withColumn("rewritten", T.rewrite_query("query"))


def is_doc_request():
    return F.col("doc_id").isNotNull() & (F.col("doc_id") != "")


def knn_top_k(requests: DataFrame, corpus: DataFrame, k_default: int = DEFAULT_K, **kw) -> DataFrame:
    """Exact k nearest chunks per rewritten question, before thresholds.

    Requests naming a document, with a null question or with k < 1 are left out.
    """
    req = rewritten_requests(requests.where(~is_doc_request()))
    return request_hits(req, corpus, "rewritten", k_default, **kw).select(
        "query_id", "rank", "doc_id", "chunk_index", "score", "chunk_id", "chunk_text"
    )


def gate_and_cutoff(hits: DataFrame, min_score: float = MIN_SCORE, factor: float = RELATIVE_FACTOR) -> DataFrame:
    """Apply the absolute floor to each request's best score and the relative cutoff.

    Adds best_score; keeps hits of passing requests whose unrounded score is at least
    `factor` x best, renumbered from 1, with the score rounded to 4 places.
    """
    w = Window.partitionBy("query_id")
    best = hits.withColumn("best_score", F.max("score").over(w))
    kept = best.where((F.col("best_score") >= min_score) & (F.col("score") >= F.lit(factor) * F.col("best_score")))
    rw = Window.partitionBy("query_id").orderBy("rank")
    return kept.withColumn("rank", F.row_number().over(rw).cast("int")).withColumn("score", F.round("score", 4))


def out_of_context_gate(requests: DataFrame, corpus: DataFrame, min_score: float = MIN_SCORE, **kw) -> DataFrame:
    """Best unrounded score per answerable request and whether it reaches the floor."""
    top1 = knn_top_k(requests, corpus, **kw)
    best = top1.where(F.col("rank") == 1).select("query_id", F.col("score").alias("best_score"))
    return best.select("query_id", "best_score", (F.col("best_score") >= min_score).alias("passed"))


def relative_cutoff(requests: DataFrame, corpus: DataFrame, min_score: float = MIN_SCORE,
                    factor: float = RELATIVE_FACTOR, **kw) -> DataFrame:
    """Hits of passing requests at or above `factor` x best, renumbered, scores rounded."""
    hits = knn_top_k(requests, corpus, **kw)
    return gate_and_cutoff(hits, min_score, factor).select("query_id", "rank", "doc_id", "chunk_index", "score")


def document_chunks(requests: DataFrame, corpus: DataFrame, score=None) -> DataFrame:
    """Every corpus chunk of each requested document, ranked by chunk_index from 1.

    The requested ids are first reduced to distinct values, so the corpus is read only
    for documents someone asked for. Chunks are numbered once per document, however many
    requests ask for it; a document asked for twice is listed twice. Documents are dealt out
    in parts, to a number of tasks that grows with the rows to list, so a long document that
    many requests name is no burden for any.
    """
    req = requests.where(is_doc_request()).select("query_id", "doc_id")
    wanted = corpus.join(req.select("doc_id").distinct(), "doc_id", "left_semi")
    n = F.count(F.lit(1))
    n_parts = F.greatest(F.least(n, F.lit(DOCUMENT_PARTS)), F.ceil(n / PART_CHUNKS)).cast("int")
    sizes = store(wanted.groupBy("doc_id").agg(n.alias("_chunks"), n_parts.alias("_parts")), "document_sizes")
    asked = req.join(sizes, "doc_id")
    rows = asked.agg(F.sum("_chunks")).first()[0] or 0
    w = Window.partitionBy("doc_id").orderBy("chunk_index")
    chunks = (
        corpus.join(sizes, "doc_id")
        .select("doc_id", "chunk_index", "chunk_id", "chunk_text", "_parts", F.row_number().over(w).cast("int").alias("rank"))
        .withColumn("_part", F.col("rank") % F.col("_parts")).drop("_parts")
        .repartition(max(_tasks(corpus.sparkSession), rows // LISTED_ROWS), "doc_id", "_part")
    )
    parts = asked.select("query_id", "doc_id", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    # Merged, as a broadcast of short documents would leave the listing to the few tasks that read the requests.
    out = chunks.join(parts.hint("merge"), ["doc_id", "_part"]).select("doc_id", "query_id", "chunk_index", "chunk_id", "chunk_text", "rank")
    return out.withColumn("score", F.lit(score).cast("double"))


def first_askers(requests: DataFrame) -> DataFrame:
    """Requests with `asked_as`: the smallest query_id that names the same document; a question stands for itself."""
    named = F.coalesce(is_doc_request(), F.lit(False))
    same = Window.partitionBy(F.when(named, F.col("doc_id")), F.when(~named, F.col("query_id")))
    return requests.withColumn("asked_as", F.min("query_id").over(same))


def share(requests: DataFrame, results: DataFrame) -> DataFrame:
    """`results` (one row per asked_as) given to every request of `first_askers`.

    A result can be as long as a document and wanted by many requests. It is moved once for
    every SHARED_ROWS of them, but at most once per task, so neither one task nor the disk has
    to hold it for all. Each task begins with the results that most requests share: a Parquet
    file keeps texts once each only if its first rows repeat them.
    """
    tasks, same = _tasks(requests.sparkSession), Window.partitionBy("asked_as")
    place, n = F.row_number().over(same.orderBy("query_id")) - 1, F.count(F.lit(1)).over(same)
    asked = requests.withColumn("_order", -n).withColumn("_copy", place % F.least(F.ceil(n / SHARED_ROWS), F.lit(tasks)))
    keys = ["_order", "asked_as", "_copy"]
    copies = asked.select(*keys).distinct()
    # Joins hold all matches of a row on the left at once, so the short rows stand there: each has one result.
    dealt = copies.join(results.hint("merge"), "asked_as").repartition(tasks, *keys)
    return asked.join(dealt.hint("merge"), keys).drop("_order", "_copy")


def unknown_document_requests(requests: DataFrame, corpus_ids: DataFrame) -> DataFrame:
    """Requests naming a non-empty doc_id that has no chunk."""
    return requests.where(is_doc_request()).join(corpus_ids, "doc_id", "left_anti")


HIT_COLUMNS = ("rank", "score", "doc_id", "chunk_index", "chunk_text")


def semantic_search(requests: DataFrame, corpus: DataFrame, k_default: int = DEFAULT_K,
                    min_score: float = MIN_SCORE, factor: float = RELATIVE_FACTOR, **kw) -> DataFrame:
    """Answer search requests: one status per request and its ranked hits.

    * doc_id set: every chunk of that document by chunk_index, score 1.0 ('ok'), or
      'not_found' when it has none;
    * else a null question or k < 1: 'invalid_request';
    * else the rewritten question's top k; below the floor: 'out_of_context'; otherwise
      the hits at or above `factor` x best, renumbered, scores rounded ('ok').
    Requests without hits give one row with null hit columns.
    """
    req = requests.select("query_id", "query", "k", "doc_id")
    columns = ["query_id", "status", *HIT_COLUMNS]
    # A request for a document has either all its chunks or none, so its rows need not be brought together.
    listed = document_chunks(req, corpus, score=1.0).withColumn("status", F.lit("ok"))
    unknown = unknown_document_requests(req, corpus.select("doc_id").distinct()).select("query_id", F.lit("not_found").alias("status"))
    asked = req.where(~F.coalesce(is_doc_request(), F.lit(False)))
    hits = gate_and_cutoff(knn_top_k(asked, corpus, k_default, **kw), min_score, factor).select("query_id", *HIT_COLUMNS)
    # Each question keeps its hit rows, or one row of nulls; the status follows from
    # whether it got any hit, so the hits are computed once.
    status = (
        F.when(F.col("query").isNull() | (_k_or_default("k", k_default) < 1), "invalid_request")
        .when(F.col("rank").isNotNull(), "ok")
        .otherwise("out_of_context")
    )
    answered = asked.drop("doc_id").join(hits, "query_id", "left").withColumn("status", status)
    return listed.select(*columns).unionByName(answered.select(*columns)).unionByName(unknown, allowMissingColumns=True)


STATUS_MESSAGES = {
    "ok": None,
    "out_of_context": "Out of context — no relevant match found",
    "not_found": "Invalid doc_id — no document found",
    "invalid_request": "Invalid request",
}


def search_response(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """One nested response per request: query, status, count, ordered results, message."""
    per_request = answers.groupBy("query_id").agg(
        F.first("status").alias("status"),
        F.array_sort(F.collect_list(F.when(F.col("rank").isNotNull(), F.struct(
            F.col("rank"), F.col("score"), F.col("doc_id"), F.col("chunk_index"), F.col("chunk_text").alias("text")
        )))).alias("results"),
    )
    msg = F.lit(None).cast("string")
    for s, m in STATUS_MESSAGES.items():
        if m is not None:
            msg = F.when(F.col("status") == s, F.lit(m)).otherwise(msg)
    empty = F.array().cast("array<struct<rank:int,score:double,doc_id:string,chunk_index:int,text:string>>")
    return (
        requests.select("query_id", "query")
        .join(per_request, "query_id", "left")
        .select(
            "query_id", "query", "status",
            F.coalesce(F.size("results"), F.lit(0)).cast("int").alias("count"),
            F.coalesce(F.col("results"), empty).alias("results"),
            msg.alias("message"),
        )
    )


def search_responses(requests: DataFrame, corpus: DataFrame, **kw) -> DataFrame:
    """`search_response` for every request, with each document looked up and nested once."""
    asked = first_askers(requests)
    first = asked.where("query_id = asked_as")
    responses = search_response(first, semantic_search(first, corpus, **kw)).drop("query").withColumnRenamed("query_id", "asked_as")
    return share(asked.select("query_id", "query", "asked_as"), responses).select("query_id", "query", "status", "count", "results", "message")


def plain_search(requests: DataFrame, corpus: DataFrame, k_default: int = DEFAULT_K, **kw) -> DataFrame:
    """Top-k chunks per request on the question as written: no rewrite, thresholds or rounding."""
    return request_hits(requests, corpus, "query", k_default, **kw).select(
        "query_id", "rank", "score", "chunk_id", "doc_id", "chunk_index", "chunk_text"
    )


def answer_passages(answers: DataFrame, corpus: DataFrame) -> DataFrame:
    """Readable passages in place of single hits: each with the chunks beside it, close hits joined.

    `answers` are hits with query_id, rank, score, doc_id and chunk_index. A passage is a
    run of consecutive chunks of one document among the hits and their neighbours. Returns
    query_id, rank (in the order of the best hits), doc_id, first_chunk, last_chunk, hits,
    score (of the best hit) and passage, the texts put together as they are.
    """
    hits = answers.where("rank IS NOT NULL").select("query_id", "doc_id", "rank", "score", F.col("chunk_index").alias("_hit"))
    around = hits.withColumn("chunk_index", F.explode(F.array(*[F.col("_hit") + i for i in (-1, 0, 1)])))
    is_hit = F.col("chunk_index") == F.col("_hit")
    chunks = around.groupBy("query_id", "doc_id", "chunk_index").agg(F.min(F.when(is_hit, F.struct("rank", "score"))).alias("hit"))
    chunks = chunks.join(corpus.select("doc_id", "chunk_index", "chunk_text"), ["doc_id", "chunk_index"])
    # Consecutive chunks keep one distance to their place in the document's list.
    place = F.row_number().over(Window.partitionBy("query_id", "doc_id").orderBy("chunk_index"))
    passages = chunks.withColumn("_run", F.col("chunk_index") - place).groupBy("query_id", "doc_id", "_run").agg(
        F.min("chunk_index").alias("first_chunk"), F.max("chunk_index").alias("last_chunk"), F.count("hit").cast("int").alias("hits"), F.min("hit").alias("best"),
        F.array_sort(F.collect_list(F.struct("chunk_index", "chunk_text"))).alias("texts"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("best.rank")).cast("int")
    return passages.select("query_id", rank.alias("rank"), "doc_id", "first_chunk", "last_chunk", "hits", "best.score", F.array_join("texts.chunk_text", "").alias("passage"))


RELEVANCE_BANDS = (("high", 0.85), ("moderate", 0.70), ("weak", 0.65))


def relevance_bands(answers: DataFrame) -> DataFrame:
    """Label each hit with its relevance band by (rounded) score."""
    return answers.where(F.col("rank").isNotNull()).select("query_id", "rank", "score", band_of(F.col("score")).alias("band"))


def band_of(score_col) -> F.Column:
    """Relevance band of a score column."""
    band = F.lit("out_of_context")
    for name, lo in reversed(RELEVANCE_BANDS):
        band = F.when(score_col >= lo, F.lit(name)).otherwise(band)
    return band


def relevance_band_audit(requests: DataFrame, corpus: DataFrame, min_score: float = MIN_SCORE,
                         factor: float = RELATIVE_FACTOR, k_default: int = DEFAULT_K, **kw) -> DataFrame:
    """How the thresholds treat each relevance band, over the unthresholded top k.

    Per band of the score rounded to 4 places: hits before any threshold, hits the
    absolute floor and the relative cutoff keep, and requests with a hit in the band.
    Shows what the floor and factor defaults cut before they are changed.
    """
    hits = knn_top_k(requests, corpus, k_default, **kw).select("query_id", "score")
    best = F.max("score").over(Window.partitionBy("query_id"))
    flagged = hits.select(
        "query_id", band_of(F.round("score", 4)).alias("band"),
        ((best >= min_score) & (F.col("score") >= F.lit(factor) * best)).alias("_kept"),
    )
    return flagged.groupBy("band").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if("_kept").alias("kept_hits"),
        F.countDistinct("query_id").alias("requests"),
    )


def embed_requests(requests: DataFrame, dim: int = V.DEFAULT_DIM, encoder: Optional[E.Encoder] = None) -> DataFrame:
    """Query vectors of the rewritten question, one per request with a question, by `encoder` or hashing."""
    return (
        rewritten_requests(requests).where(F.col("query").isNotNull())
        .select("query_id", E.embedding_column("rewritten", encoder, dim).alias("vector"))
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)
CORPUS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY doc_id, chunk_index "
    "ORDER BY gold_timestamp DESC, chunk_id) AS rn FROM gold_chunks WHERE doc_id IS NOT NULL "
    "AND chunk_text IS NOT NULL AND chunk_text <> '') WHERE rn = 1"
)
REWRITE_SQL = (
    "CASE WHEN {q} IS NULL THEN NULL ELSE coalesce(nullif(trim(regexp_replace(regexp_replace(regexp_replace("
    "lower({q}), '\\b(" + "|".join(T.QUERY_FILLER_PHRASES) + ")\\b', '', 'g'), '[^a-z0-9 ]', ' ', 'g'), "
    "' +', ' ', 'g'), ' '), ''), 'default') END"
)
BUCKET_SQL = "CAST(CAST('0x' || substr(md5({t}), 1, 8) AS UBIGINT) % 1024 AS INTEGER)"

REWRITE_QUERY_SQL = "SELECT query_id, %s AS rewritten FROM search_requests" % REWRITE_SQL.format(q="query")


def _knn_sql(requests_sql: str) -> str:
    """Exact top k over the corpus for a request CTE with (query_id, qtext, k)."""
    tok = "unnest(regexp_extract_all(lower({c}), '[a-z0-9]+'))"
    return (
        "WITH corpus AS (" + CORPUS_SQL + "), req AS (" + requests_sql + "), "
        "qt AS (SELECT query_id, " + tok.format(c="qtext") + " AS t FROM req), "
        "qb AS (SELECT query_id, " + BUCKET_SQL.format(t="t") + " AS b, count(*) AS c FROM qt GROUP BY ALL), "
        "qn AS (SELECT query_id, sum(c * c) AS n2 FROM qb GROUP BY ALL), "
        "ct AS (SELECT doc_id, chunk_index, " + tok.format(c="chunk_text") + " AS t FROM corpus), "
        "cb AS (SELECT doc_id, chunk_index, " + BUCKET_SQL.format(t="t") + " AS b, count(*) AS c FROM ct GROUP BY ALL), "
        "cn AS (SELECT doc_id, chunk_index, sum(c * c) AS n2 FROM cb GROUP BY ALL), "
        "dots AS (SELECT qb.query_id, cb.doc_id, cb.chunk_index, sum(qb.c * cb.c) AS dot FROM qb JOIN cb USING (b) GROUP BY ALL), "
        "scores AS (SELECT r.query_id, r.k, c.doc_id, c.chunk_index, c.chunk_id, c.chunk_text, "
        "coalesce(d.dot / sqrt(qn.n2 * cn.n2), 0.0) AS score FROM req r CROSS JOIN corpus c "
        "LEFT JOIN dots d ON d.query_id = r.query_id AND d.doc_id = c.doc_id AND d.chunk_index = c.chunk_index "
        "LEFT JOIN qn ON qn.query_id = r.query_id "
        "LEFT JOIN cn ON cn.doc_id = c.doc_id AND cn.chunk_index = c.chunk_index), "
        "ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id, chunk_index) AS INTEGER) AS rank FROM scores) "
        "SELECT * FROM ranked WHERE rank <= k"
    )


_KNN_REQUESTS_SQL = (
    "SELECT query_id, " + REWRITE_SQL.format(q="query") + " AS qtext, coalesce(k, 5) AS k FROM search_requests "
    "WHERE (doc_id IS NULL OR doc_id = '') AND query IS NOT NULL AND coalesce(k, 5) >= 1"
)

KNN_TOP_K_SQL = "SELECT query_id, rank, doc_id, chunk_index, score FROM (%s)" % _knn_sql(_KNN_REQUESTS_SQL)

PLAIN_SEARCH_SQL = "SELECT query_id, rank, score, chunk_id, doc_id, chunk_index, chunk_text FROM (%s)" % _knn_sql(
    "SELECT query_id, query AS qtext, coalesce(k, 5) AS k FROM search_requests "
    "WHERE query IS NOT NULL AND coalesce(k, 5) >= 1"
)

OUT_OF_CONTEXT_GATE_SQL = (
    "SELECT query_id, score AS best_score, score >= 0.4 AS passed FROM (%s) WHERE rank = 1" % _knn_sql(_KNN_REQUESTS_SQL)
)

_CUTOFF_SQL = (
    "SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY rank) AS INTEGER) AS rank, doc_id, "
    "chunk_index, chunk_text, round(score, 4) AS score FROM (SELECT *, max(score) OVER (PARTITION BY query_id) AS best "
    "FROM (%s)) WHERE best >= 0.4 AND score >= 0.8 * best" % _knn_sql(_KNN_REQUESTS_SQL)
)

RELATIVE_CUTOFF_SQL = "SELECT query_id, rank, doc_id, chunk_index, score FROM (%s)" % _CUTOFF_SQL

DOCUMENT_CHUNKS_SQL = (
    "SELECT r.query_id, CAST(row_number() OVER (PARTITION BY r.query_id ORDER BY c.chunk_index) AS INTEGER) AS rank, "
    "c.doc_id, c.chunk_index, c.chunk_text, CAST(NULL AS DOUBLE) AS score FROM summary_requests r "
    "JOIN (" + CORPUS_SQL + ") c ON c.doc_id = r.doc_id WHERE r.doc_id IS NOT NULL AND r.doc_id <> ''"
)

SEMANTIC_SEARCH_SQL = (
    "WITH hits AS (SELECT query_id, rank, score, doc_id, chunk_index, chunk_text FROM (" + _CUTOFF_SQL + ") "
    "UNION ALL SELECT r.query_id, CAST(row_number() OVER (PARTITION BY r.query_id ORDER BY c.chunk_index) AS INTEGER), "
    "1.0, c.doc_id, c.chunk_index, c.chunk_text FROM search_requests r JOIN (" + CORPUS_SQL + ") c "
    "ON c.doc_id = r.doc_id WHERE r.doc_id IS NOT NULL AND r.doc_id <> ''), "
    "st AS (SELECT r.query_id, CASE WHEN r.doc_id IS NOT NULL AND r.doc_id <> '' THEN "
    "(CASE WHEN h.query_id IS NOT NULL THEN 'ok' ELSE 'not_found' END) "
    "WHEN r.query IS NULL OR coalesce(r.k, 5) < 1 THEN 'invalid_request' "
    "WHEN h.query_id IS NOT NULL THEN 'ok' ELSE 'out_of_context' END AS status FROM search_requests r "
    "LEFT JOIN (SELECT DISTINCT query_id FROM hits) h ON h.query_id = r.query_id) "
    "SELECT st.query_id, st.status, h.rank, h.score, h.doc_id, h.chunk_index, h.chunk_text "
    "FROM st LEFT JOIN hits h ON h.query_id = st.query_id"
)

RELEVANCE_BANDS_SQL = (
    "SELECT query_id, rank, score, CASE WHEN score >= 0.85 THEN 'high' WHEN score >= 0.70 THEN 'moderate' "
    "WHEN score >= 0.65 THEN 'weak' ELSE 'out_of_context' END AS band FROM (" + SEMANTIC_SEARCH_SQL + ") "
    "WHERE rank IS NOT NULL"
)

UNKNOWN_DOCUMENTS_SQL = (
    "WITH known AS (SELECT DISTINCT doc_id FROM gold_chunks WHERE chunk_text IS NOT NULL AND chunk_text <> '' "
    "AND doc_id IS NOT NULL) "
    "SELECT 'search' AS source, query_id, doc_id FROM search_requests WHERE doc_id IS NOT NULL AND doc_id <> '' "
    "AND doc_id NOT IN (SELECT doc_id FROM known) UNION ALL "
    "SELECT 'summary' AS source, query_id, doc_id FROM summary_requests WHERE doc_id IS NOT NULL AND doc_id <> '' "
    "AND doc_id NOT IN (SELECT doc_id FROM known)"
)
