"""Keyword search: rank chunks by the words they share with a request (BM25).

Only words that someone asked for are counted over the corpus. Chunks are then scored where
they lie, against blocks of questions, as in vector search: a tile of chunks gives a matrix
of word counts, whose product with the questions' words is the score. Each task hands on its
best chunks only, so no row is ever made for a chunk and a question that share a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators import search as S

#: A word: letters with their marks, digits, and the signs in names such as C++ and C#.
WORD = r"[\p{L}\p{M}\p{Nd}+#]+"
#: How soon repetitions of a word stop to count, and how much long chunks are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Questions, and chunks of one slice of the corpus, that a task scores at once.
QUESTION_BLOCK, SLICE_CHUNKS = 1024, 1024


def words_of(text) -> Column:
    """All words of a text in order, lower-cased; accents count."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def _question_words(asked: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different words of a block of questions, and how much each counts for each question (words x questions)."""
    pairs, question = asked.flatten(), np.repeat(np.arange(len(asked)), asked.value_lengths().to_numpy())
    words = pairs.field("word").dictionary_encode()
    weights = np.zeros((len(words.dictionary), len(asked)))
    weights[words.indices.to_numpy(), question] = pairs.field("rarity").to_numpy()
    return words.dictionary, weights


def _word_scores(texts: pa.Array, block: tuple[pa.Array, np.ndarray], mean_length: float) -> np.ndarray:
    """Score of every chunk (a list of words) for every question; -inf where they share no word."""
    vocabulary, weights = block
    lengths = texts.value_lengths().to_numpy()
    word = pc.fill_null(pc.index_in(texts.flatten(), value_set=vocabulary), -1).to_numpy()
    used, column = np.unique(word[word >= 0], return_inverse=True)
    row = np.repeat(np.arange(len(texts)), lengths)[word >= 0]
    times = np.bincount(row * len(used) + column, minlength=len(texts) * len(used)).reshape(len(texts), len(used))
    held = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / mean_length)
    scores = (SATURATION + 1) * times / (times + held[:, None]) @ weights[used]
    return np.where(scores > 0, np.round(scores, 6), -np.inf)  # every shared word adds something


def keyword_search(requests: DataFrame, corpus: DataFrame, k_default: int = S.DEFAULT_K) -> DataFrame:
    """The k chunks that share the most telling words with each request.

    Requests need query_id, query and k (null means the default); a null query or k < 1
    gives no rows, nor does a request that shares no word with any chunk. Scores are rounded
    to 6 places; ties go to the smaller (doc_id, chunk_index). Word order and letter case
    do not matter. Returns query_id, rank, score, chunk_id, doc_id, chunk_index, chunk_text.
    """
    words = corpus.select("doc_id", "chunk_index", "chunk_id", words_of("chunk_text").alias("vector"))
    totals = words.agg(F.count(F.lit(1)).alias("chunks"), F.avg(F.size("vector")).alias("length")).first()
    req = requests.select("query_id", F.md5("query").alias("qid"), "query", F.coalesce(F.col("k").cast("int"), F.lit(k_default)).alias("k")) \
        .where("query IS NOT NULL AND k >= 1")
    asked = req.groupBy("qid").agg(F.min("query").alias("query"), F.max("k").cast("long").alias("k")) \
        .select("qid", "k", F.explode(F.array_distinct(words_of("query"))).alias("word"))
    held = words.select(F.explode(F.array_distinct("vector")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log1p((F.lit(totals["chunks"]) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    questions = asked.join(held, "word").groupBy("qid", "k").agg(F.collect_list(F.struct("word", rarity.alias("rarity"))).alias("asked"))
    mean_length = totals["length"]
    found = S.score_tiles(S.in_few_tasks(words), questions, S.running_best, S.BEST_SCHEMA, QUESTION_BLOCK, _question_words,
                          lambda texts, block: _word_scores(texts, block, mean_length), SLICE_CHUNKS)
    hits = S.best_of_all(found.where(F.col("score") >= 0), corpus)
    return req.select("query_id", "qid", "k").join(hits, "qid").where("rank <= k") \
        .select("query_id", "rank", "score", "chunk_id", "doc_id", "chunk_index", "chunk_text")


KEYWORD_SEARCH_SQL = (
    "WITH corpus AS (" + S.CORPUS_SQL + "), w AS (SELECT doc_id, chunk_index, "
    "regexp_extract_all(lower(chunk_text), '[\\p{L}\\p{M}\\p{Nd}+#]+') AS words FROM corpus), "
    "a AS (SELECT count(*) AS chunks, avg(len(words)) AS mean FROM w), "
    "tf AS (SELECT doc_id, chunk_index, len(words) AS l, unnest(words) AS word FROM w), "
    "f AS (SELECT doc_id, chunk_index, l, word, count(*) AS f FROM tf GROUP BY ALL), "
    "df AS (SELECT word, count(*) AS n FROM f GROUP BY ALL), "
    "q AS (SELECT query_id, coalesce(k, 5) AS k, unnest(list_distinct(regexp_extract_all(lower(query), '[\\p{L}\\p{M}\\p{Nd}+#]+'))) AS word "
    "FROM search_requests WHERE query IS NOT NULL AND coalesce(k, 5) >= 1), "
    "s AS (SELECT query_id, k, doc_id, chunk_index, round(sum(ln(1 + (chunks - n + 0.5) / (n + 0.5)) * 2.2 * f / "
    "(f + 1.2 * (0.25 + 0.75 * l / mean))), 6) AS score FROM q JOIN f USING (word) JOIN df USING (word), a GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id, chunk_index) AS rank FROM s) "
    "SELECT query_id, CAST(rank AS INTEGER) AS rank, score, chunk_id, doc_id, chunk_index, chunk_text "
    "FROM r JOIN corpus USING (doc_id, chunk_index) WHERE rank <= k"
)
