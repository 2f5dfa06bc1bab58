"""Find the phrases of each language whose words stand together far more often than chance would have it.

Texts are walks through a de Bruijn graph: its nodes are runs of words, and each place in a
text adds weight to the edge of the longest run that starts there. Edges are counted once;
all shorter runs follow from them:

* a run occurs as often as weight leaves its node, plus the times a piece of text ends
  before the edge has its full length,
* where the whole weight of a run flows into one longer run, the path between them has no
  branch, and only the longer one is a phrase of its own.

Most runs of words are rare and cannot matter. A first pass counts neighbouring words in
hashed buckets; where a pair is rare, an edge ends as it does at the end of a piece. A
bucket may hold several pairs and then lets a rare one through, which costs time but
changes no count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import WordHashes, has_bits, mix64, prepare, shared_bits, stage, text_slices

#: Most words of a phrase.
WORDS = 5
#: Buckets of neighbouring words, as a power of two. One bit for each goes to the workers: 16 MiB at any size.
BUCKET_BITS = 27
#: Places in texts whose pairs a worker counts at a time, and phrases that it holds.
PLACES, HELD = 2_000_000, 300_000

#: Every sign at which a piece ends becomes a line feed.
_ENDS = bytes.maketrans(b".,;:!?\x0a\x0b\x0c\x0d", b"\n" * 10)
#: Stands between pieces; no word can be a full stop.
_END = b"."
_HASHES = WordHashes()


def _words(texts: list[bytes]) -> list[bytes]:
    """Words of all texts, A-Z lower-cased, with _END after each piece."""
    return b"\n".join([*texts, b""]).lower().translate(_ENDS).replace(b"\n", b" . ").split()


def _buckets(lang: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each place: is the next word in the same piece, and the bucket of the pair."""
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    inside = hashes != np.uint64(_HASHES[_END])
    own = np.uint64(_HASHES[lang.encode()])
    pairs = mix64(hashes[:-1] * np.uint64(3) + mix64(hashes[1:] ^ own)) >> np.uint64(64 - BUCKET_BITS)
    return inside[:-1] & inside[1:], pairs.astype(np.int64)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of each run of texts, one language at a time."""
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for first, texts in text_slices(batch):
            own = langs[first : first + len(texts)]
            for lang in set(own):
                yield lang, _words([t for t, other in zip(texts, own) if other == lang])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, places = [], 0

    def counted() -> pa.RecordBatch:
        buckets, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(counts, pa.int64())], ["bucket", "n"])

    for lang, words in _by_language(batches):
        inside, pairs = _buckets(lang, words)
        held.append(pairs[inside])
        places += len(held[-1])
        if places >= PLACES:
            yield counted()
            held, places = [], 0
    if held:
        yield counted()


def common_pairs(docs: DataFrame, least: int) -> Broadcast:
    """One bit for every bucket: do its pairs occur `least` times or more?"""
    counts = docs.mapInArrow(_count_pairs, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return shared_bits(counts.select("bucket"), BUCKET_BITS)


def _edge_lengths(common: np.ndarray) -> np.ndarray:
    """Words of the longest run at each place, given whether each word and its next are a common pair."""
    lengths = np.ones(len(common) + 1, np.int64)
    for _ in range(WORDS - 1):
        lengths[:-1] = 1 + common * lengths[1:]
    return np.minimum(lengths, WORDS)


def longest_runs(docs: DataFrame, least: int) -> DataFrame:
    """The edges: lang, run (words with spaces between), words and n, the places where no longer run starts.

    Runs have five words at most and end early at the end of a piece and at pairs that are
    rarer than `least`.
    """
    shared = common_pairs(docs, least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, runs in held.items():
                texts = list(runs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(texts), pa.string()), pa.array(texts, pa.binary()), pa.array([t.count(b" ") + 1 for t in texts], pa.int32()), pa.array(runs.values(), pa.int64())],
                    ["lang", "run", "words", "n"])
            held.clear()

        for lang, words in _by_language(batches):
            inside, pairs = _buckets(lang, words)
            common = inside & has_bits(shared.value, pairs)
            lengths = _edge_lengths(common)
            runs = held.setdefault(lang, Counter())
            runs.update(compress(words, (lengths == 1).tolist()))
            del runs[_END]
            places = np.flatnonzero(lengths > 1)
            runs.update(b" ".join(words[i : i + n]) for i, n in zip(places.tolist(), lengths[places].tolist()))
            if sum(map(len, held.values())) > HELD:
                yield from counted()
        yield from counted()

    edges = docs.mapInArrow(run, "lang string, run binary, words int, n long")
    return edges.groupBy("lang", F.col("run").cast("string").alias("run"), "words").agg(F.sum("n").alias("n"))


def run_counts(edges: DataFrame, least: int) -> DataFrame:
    """How often every run of one to five words occurs, if `least` times or more: lang, phrase, words, f."""
    starts = edges.select("lang", "run", "n", F.explode(F.sequence(F.lit(1), "words")).alias("words"))
    return starts.groupBy("lang", F.call_function("substring_index", "run", F.lit(" "), F.col("words")).alias("phrase"), "words").agg(F.sum("n").alias("f")).where(F.col("f") >= least)


def scored_phrases(docs: DataFrame, least: int = 100) -> DataFrame:
    """All phrases of two to five words that occur `least` times or more in a language and in no fixed longer phrase.

    `docs` needs text and lang; a null language is `und`. Pieces end at .,;:!? and line
    ends; words are separated by spaces and tabs, and A-Z count as a-z. Null and empty
    texts have no words. Returns lang, phrase, a (its count), l and r (counts of the two
    parts at the cut that explains it best), n (all words of the language) and score,
    floor(1000 a n / (l r)), the lowest of all cuts.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    edges = stage(longest_runs(docs, least), "phrase-edges")
    counts = stage(run_counts(edges, least), "phrase-counts")
    found = counts.where("words > 1").withColumnRenamed("f", "a")
    # A run that always continues, or always follows, in the same way is part of a longer path.
    longer = found.where("words > 2").withColumn("_words", F.split("phrase", " "))
    inner = longer.select("lang", F.explode(F.array(*[F.array_join(F.slice("_words", i, F.col("words") - 1), " ") for i in (1, 2)])).alias("phrase"), "a").distinct()
    whole = found.join(inner, ["lang", "phrase", "a"], "left_anti")
    cuts = whole.withColumn("_words", F.split("phrase", " ")).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", *[F.array_join(F.slice("_words", *at), " ").alias(name) for name, at in (("left", (F.lit(1), F.col("k"))), ("right", (F.col("k") + 1, F.col("words") - F.col("k"))))])
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    totals = edges.groupBy("lang").agg(F.sum("n").alias("n"))
    # 38 digits hold the products exactly for counts of up to a million million.
    score = F.expr("cast(1000 * cast(a as decimal(16,0)) * cast(n as decimal(16,0)) as decimal(38,0)) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    best = cuts.join(totals, "lang").withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language in `documents` that stand out most."""
    phrases = scored_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order).cast("long")).where("rank <= 2000").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
