"""How well search finds what is known to be there.

Passages whose documents are known serve as questions. Which texts contain a passage is
found without comparing all pairs: the rarest run of words inside the passage names the few
texts that can hold it, and only those are read in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import text as T
from strata.functions import vectors as V
from strata.operators import search as S
from strata.session import run_folder
from strata.sinks import tables as K

#: Words, or letters of very short passages, in the runs by which texts are found.
RUN = 3
#: Scores closer than this are equal.
TOLERANCE = 1e-6
#: Scores are compared in whole units of this size.
_UNIT = 1e-12


def _runs(parts: Column, n: Column) -> Column:
    """All runs of n neighbours in an array of texts, each as one text."""
    places = F.when(F.size(parts) >= n, F.sequence(F.lit(1), F.size(parts) - n + 1))
    return F.array_distinct(F.transform(places, lambda i: F.array_join(F.slice(parts, i, n), "\n")))


def _texts_with_rarest_run(passages: DataFrame, texts: DataFrame, separator: str, inner: bool) -> DataFrame:
    """(qid, doc_id) where the text holds the passage's rarest run of parts.

    With `inner`, the first and last part do not count: in the text they may be longer words.
    """
    parts = F.split("passage", separator)
    if inner:
        parts = F.slice(parts, F.lit(2), F.size(parts) - 2)
    sized = passages.select("qid", parts.alias("parts")).withColumn("n", F.least(F.size("parts"), F.lit(RUN)))
    wanted = sized.select("qid", "n", F.explode(_runs(F.col("parts"), F.col("n"))).alias("run"))
    sizes = F.array(*[F.lit(r["n"]) for r in wanted.select("n").distinct().collect()]).cast("array<int>")
    held = texts.select("doc_id", F.split("content", separator).alias("parts"), F.explode(sizes).alias("n")) \
        .select("doc_id", F.explode(_runs(F.col("parts"), F.col("n"))).alias("run")).join(wanted.select("run").distinct(), "run", "left_semi")
    staged = run_folder(texts.sparkSession, "passage_runs")
    K.write_overwrite(held, staged)
    held = texts.sparkSession.read.schema(held.schema).parquet(staged)
    counts = held.groupBy("run").agg(F.count(F.lit(1)).alias("texts"))
    rarest = wanted.join(counts, "run", "left").groupBy("qid").agg(F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "run")).alias("rarest"))
    return rarest.where("rarest.texts > 0").select("qid", F.col("rarest.run").alias("run")).join(held, "run").select("qid", "doc_id")


def texts_containing(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Every pair (qid, doc_id) where the text contains the passage, also in the middle of words.

    `passages`: qid (unique) and passage; `texts`: doc_id (unique) and content; both cleaned,
    with single spaces. Empty passages are in no text.
    """
    words = F.size(F.split("passage", " "))
    found = _texts_with_rarest_run(passages.where(words > 2), texts, " ", True)
    short = passages.where((words <= 2) & (F.length("passage") > 0))
    if not short.isEmpty():
        found = found.unionByName(_texts_with_rarest_run(short, texts, "", False))
    return found.join(passages, "qid").join(texts, "doc_id").where(F.col("content").contains(F.col("passage"))).select("qid", "doc_id")


def _best_relevant(pairs: DataFrame, questions: DataFrame, corpus: DataFrame, dim: int) -> DataFrame:
    """For each question the number of relevant documents and the best score among their chunks."""

    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        def counts(row) -> np.ndarray:
            return np.bincount(np.asarray(row, np.int64), minlength=dim).astype(float)

        return pd.Series([x @ y / (np.linalg.norm(x) * np.linalg.norm(y) or 1.0) for x, y in ((counts(p), counts(q)) for p, q in zip(a, b))], dtype=float)

    scored = pairs.join(questions, "qid").join(corpus, "doc_id").select(
        "qid", "doc_id", cosine(V.token_buckets("question", dim), V.token_buckets("chunk_text", dim)).alias("score"))
    return scored.groupBy("qid", "doc_id").agg(F.max("score").alias("score")).groupBy("qid").agg(F.count(F.lit(1)).alias("relevant"), F.max("score").alias("best"))


def _documents_above(ids: list, least: np.ndarray, scored: Iterator) -> Iterator[pd.DataFrame]:
    """Per question, the documents of a task with a chunk above its mark; chunks come by document."""
    total, last, flags = np.zeros(len(ids), np.int64), None, np.zeros((1, len(ids)), bool)
    for chunks, scores in scored:
        docs = chunks.column("doc_id").to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
        now = np.logical_or.reduceat(scores / _UNIT > least, starts, axis=0)
        if docs[0] == last:
            now[0] |= flags[-1]
        else:
            total += flags[-1]
        total += now[:-1].sum(axis=0)
        last, flags = docs[-1], now
    yield pd.DataFrame({"qid": ids, "higher": total + flags[-1]})


def evaluate_retrieval(passages: DataFrame, silver: DataFrame, gold: DataFrame, k: int = S.DEFAULT_K, dim: int = V.DEFAULT_DIM) -> DataFrame:
    """Where search ranks the documents that really contain each passage.

    `passages`: item_id and text. A document counts with its best chunk. Returns one row per
    passage: item_id, relevant (documents that contain it), rank (of the best of them; equal
    scores share the better rank) and found (rank within k). Both are null when no document
    contains the passage. Repeated passages are evaluated once and reported each.
    """
    asked = passages.select("item_id", F.md5(F.coalesce("text", F.lit(""))).alias("qid"), "text")
    questions = asked.groupBy("qid").agg(F.min("text").alias("text")).select("qid", T.rewrite_query("text").alias("question"), T.clean_text("text").alias("passage"))
    corpus = gold.select("doc_id", "chunk_index", "chunk_id", "chunk_text")
    pairs = texts_containing(questions.select("qid", "passage"), silver.select("doc_id", "content"))
    best = _best_relevant(pairs, questions.select("qid", "question"), corpus, dim)
    marks = questions.join(best, "qid").select("qid", F.col("question").alias("qkey"), F.floor((F.col("best") + TOLERANCE) / _UNIT).cast("long").alias("k"))
    by_document = corpus.repartition("doc_id").sortWithinPartitions("doc_id")
    higher = S.score_corpus(by_document, marks, _documents_above, "qid string, higher long", dim, None, S.QUERY_BLOCK).groupBy("qid").agg(F.sum("higher").alias("higher"))
    rank = F.col("higher") + 1
    return asked.select("item_id", "qid").join(best, "qid", "left").join(higher, "qid", "left").select(
        "item_id", F.coalesce("relevant", F.lit(0)).alias("relevant"), rank.alias("rank"), (rank <= k).alias("found"))


def retrieval_report(evaluated: DataFrame) -> DataFrame:
    """One row: questions with relevant documents, the share of them found, and the mean reciprocal rank."""
    asked = evaluated.where("relevant > 0")
    return asked.agg(F.count(F.lit(1)).alias("questions"), F.avg(F.col("found").cast("int")).alias("share_found"), F.avg(1 / F.col("rank")).alias("mean_reciprocal_rank"))


def compare_answers(old: DataFrame, new: DataFrame) -> DataFrame:
    """How the answers to each request differ between two searches, such as two encoders.

    Both are answers as `semantic_search` gives them. Returns query_id, old_status, new_status,
    shared, lost and gained (hits of both, of the old and of the new answer only) and same_best,
    null where an answer has no hits. Hits are told apart by document and chunk index.
    """
    def side(answers: DataFrame, name: str) -> DataFrame:
        return answers.select("query_id", "doc_id", "chunk_index", *[
            (F.col(c) if s == name else F.lit(None).cast(kind)).alias("%s_%s" % (s, c))
            for s in ("old", "new") for c, kind in (("rank", "int"), ("status", "string"))])

    columns = ("old_rank", "new_rank", "old_status", "new_status")
    hits = side(old, "old").unionByName(side(new, "new")).groupBy("query_id", "doc_id", "chunk_index").agg(*[F.max(c).alias(c) for c in columns])
    is_old, is_new = F.col("old_rank").isNotNull(), F.col("new_rank").isNotNull()
    both_best = F.count_if((F.col("old_rank") == 1) & (F.col("new_rank") == 1)) > 0
    return hits.groupBy("query_id").agg(
        F.max("old_status").alias("old_status"), F.max("new_status").alias("new_status"),
        F.count_if(is_old & is_new).alias("shared"), F.count_if(is_old & ~is_new).alias("lost"), F.count_if(~is_old & is_new).alias("gained"),
        F.when((F.count("old_rank") > 0) & (F.count("new_rank") > 0), both_best).alias("same_best"))


def comparison_report(compared: DataFrame) -> DataFrame:
    """Totals over all requests: requests, those answered before and after, hits shared, lost and gained, and equal best hits."""
    return compared.agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("old_status") == "ok").alias("old_answered"), F.count_if(F.col("new_status") == "ok").alias("new_answered"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("shared", "lost", "gained")], F.count_if("same_best").alias("same_best"))
