"""Score texts for toxicity with a weighted lexicon.

Words and word beginnings that occur in toxic texts far more often than in others are
learnt from labelled documents. Texts are folded first, so that look-alike letters and
digits in place of letters (1d10t) do not hide a word. An Aho-Corasick automaton then finds
all entries in one pass. Entries inside an exception phrase do not count, and the sum of
their weights is set against the length of the text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shingle_join import shingle_set
from strata.llm.staging import mix64, prepare, stage

#: Labelled documents that a lexicon is learnt from, at most. Every document is scored.
SAMPLE = 20_000
#: Toxic documents that must hold an entry or phrase.
SUPPORT = 8
#: Least log-odds of an entry: e to this power times as frequent in toxic texts.
LEAST_WEIGHT = 3.5
#: Lengths of word beginnings that can be entries, in letters.
STEMS = range(4, 9)
#: A score from which a text counts as toxic.
THRESHOLD = 0.7

#: Letters that look like a Latin one, in order; i and l also look like each other and like 1.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "l": "i",
}


class _Folding(dict):
    """Character table for str.translate: look-alikes fold, other letters stay, the rest is blank."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms
            c = chr(code - 0xFEE0).lower()
        self[code] = value = LOOK_ALIKES.get(c, c if c.isalpha() else " ")
        return value


_FOLDING = _Folding()


def fold(text: str) -> str:
    """Lower-cased words without disguise, each between single blanks."""
    return " " + " ".join(text.lower().translate(_FOLDING).split()) + " "


def _terms(text: str) -> set[str]:
    """What a folded text offers to the lexicon: " word " and the beginnings " wor"."""
    words = set(text.split())
    return {f" {w} " for w in words if len(w) >= STEMS[0]} | {f" {w[:n]}" for w in words for n in STEMS if n < len(w)}


@dataclass
class Lexicon:
    """Weighted entries, exception phrases, and how evidence becomes a score."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    slope: float = 1.0
    middle: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in {*self.weights, *self.exceptions}:
            found.add_word(phrase, (len(phrase), self.weights.get(phrase, 0.0), phrase in self.exceptions))
        if len(found):
            found.make_automaton()
        return found

    def evidence(self, text: str, automaton: ahocorasick.Automaton) -> tuple[float, int]:
        """Weight found in a folded text for its length, as a logarithm; and the number of entries."""
        hits, excused = [], []
        for end, (size, weight, is_exception) in automaton.iter(text) if len(automaton) else ():
            (excused if is_exception else hits).append((end - size + 1, end, weight))
        if excused:
            hits = [h for h in hits if not any(a <= h[0] and h[1] <= b for a, b, _ in excused)]
        return log(1e-5 + sum(h[2] for h in hits) / (100 + text.count(" "))), len(hits)

    def score(self, evidence: float) -> float:
        return 1 / (1 + exp(-max(-30.0, min(30.0, self.slope * (evidence - self.middle)))))


def held_out(doc_id: Column) -> Column:
    """Rows that no model may learn from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _count(texts: DataFrame, found) -> DataFrame:
    """Sum what `found(folded text)` yields over toxic and other texts: term, toxic, other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch.column("folded"), batch.column("toxic")):
                counts[label.as_py()].update(found(text.as_py()))
            terms = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([counts[k][t] for t in terms], pa.int64()) for k in (1, 0))], ["term", "toxic", "other"])

    return texts.mapInArrow(run, "term string, toxic long, other long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Folded texts of the sample with their label; of near copies only one, as they would pass for evidence."""
    chosen = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    chosen = chosen.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    # SAMPLE rows of two numbers: small enough to send to every task.
    sample = docs.join(F.broadcast(chosen), docs["doc_id"] == F.col("id")).select("id", F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"), "toxic")
    seeds = mix64(np.arange(1, 5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            sets = [shingle_set(t.encode()) for t in texts]
            marks = [[int(mix64(s ^ seed).min().view(np.int64)) for seed in seeds] if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(map(fold, texts), pa.string()), batch.column("toxic"), pa.array(marks, pa.list_(pa.int64()))], ["id", "folded", "toxic", "marks"])

    key = docs.schema["doc_id"].dataType.simpleString()
    texts = stage(sample.mapInArrow(run, f"id {key}, folded string, toxic int, marks array<long>"), "toxicity-sample")
    seen, keep = set(), []
    for row in texts.select("id", "marks").orderBy("id").collect():
        if not seen.intersection(row.marks):
            keep.append((row.id,))
        seen.update(row.marks)
    return texts.join(F.broadcast(docs.sparkSession.createDataFrame(keep, f"id {key}")), "id", "left_semi") if keep else texts.limit(0)


def learn_lexicon(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn entries, exception phrases and the scale of the score from a sample of labelled texts.

    `labels`: doc_id, toxic (0 or 1). Known harmless phrases can be given. Without labels
    of both kinds the lexicon is empty and every score is 0.5 or less.
    """
    prepare(docs.sparkSession)
    texts = stage(_training_texts(docs, labels), "toxicity-texts")
    totals = dict(texts.groupBy("toxic").count().collect())
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        return Lexicon({}, middle=0.0)

    # Terms of enough toxic texts come first; only these are then counted in the others.
    often = {r.term: r.toxic for r in _count(texts.where("toxic = 1"), _terms).where(F.col("toxic") >= SUPPORT).collect()}
    elsewhere = dict(_count(texts.where("toxic = 0"), lambda text: _terms(text) & often.keys()).select("term", "other").collect())
    weight = {t: log((n + 0.5) / (toxic + 1)) - log((elsewhere.get(t, 0) + 0.5) / (other + 1)) for t, n in often.items()}
    weight = {t: w for t, w in weight.items() if w >= LEAST_WEIGHT}
    weights: dict[str, float] = {}
    for term in sorted(weight, key=lambda t: (len(t), t)):
        # A beginning gives way to a longer form that is in nearly all of its texts, and stands for its other forms.
        longer = [t for t in weight if len(t) > len(term) and t.startswith(term) and often[t] >= 0.95 * often[term]]
        if not longer and not any(term[:n] in weights for n in range(1 + STEMS[0], len(term))):
            weights[term] = weight[term]

    lexicon = Lexicon(weights)
    found = lexicon.automaton()

    def phrases(text: str) -> set[str]:
        """The entries of a text with the word before, and with the word after."""
        near = set()
        for end, (size, _, _) in found.iter(text) if len(found) else ():
            first = end - size + 1
            last = text.index(" ", first + 1)
            near |= {text[text.rfind(" ", 0, first) if first else 0 : last + 1], text[first : text.find(" ", last + 1) + 1]}
        return {p for p in near if p.count(" ") == 3}

    harmless = _count(texts, phrases).where((F.col("other") >= SUPPORT) & (F.col("other") >= 9 * F.col("toxic"))).select("term").collect()
    lexicon.exceptions = {r.term for r in harmless} | {fold(p) for p in exceptions}
    matcher = lexicon.automaton()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([lexicon.evidence(t.as_py(), matcher)[0] for t in batch.column("folded")], pa.float64()), batch.column("toxic")], ["x", "y"])

    points = np.array(texts.mapInArrow(measure, "x double, y int").collect(), float)
    lexicon.slope, lexicon.middle = _fit(points[:, 0], points[:, 1])
    return lexicon


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of y on x by Newton's method, with a little weight against steep slopes: slope, middle."""
    features, theta = np.stack([x - x.mean(), np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ theta, -30, 30)))
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2), features.T @ (y - p) - 0.01 * theta)
        theta += step
        if np.abs(step).max() < 1e-6:
            break
    slope = max(theta[0], 1e-3)
    return float(slope), float(x.mean() - theta[1] / slope)


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1), n_hits. A null text counts as empty."""
    prepare(docs.sparkSession)
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.automaton()
        for batch in batches:
            found = [lexicon.evidence(fold(t.as_py() or ""), matcher) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([lexicon.score(e) for e, _ in found], pa.float64()), pa.array([n for _, n in found], pa.int64())], ["doc_id", "score", "n_hits"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {key}, score double, n_hits long")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, with the lexicon learnt from those that are not held out."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_texts(docs, learn_lexicon(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "n_hits")
