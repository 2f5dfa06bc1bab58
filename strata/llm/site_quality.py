"""Judge the quality of documents from their own writing and from the sites they come from.

A classifier gives the evidence of each document. Hosts, and paths within hosts, get a
posterior share of good documents: the mean of their documents' probabilities, drawn
towards the level above (path to host, host to all) the more, the fewer documents they
have and the less such sites differ. The posterior of the path then takes the place of
the global share in the odds of each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import stage
from strata.llm.text_statistics import COUNTS, text_counts
from strata.llm.toxicity import held_out

#: Labelled documents that the classifier is fitted on, at most. All documents are judged.
SAMPLE = 20_000
#: Ratios of two text counts that the classifier sees, beside the logarithm of the length.
RATIOS = [
    ("word_chars", "n_words"), ("n_symbols", "word_chars"), ("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"), ("n_upper", "word_chars"), ("n_digits", "word_chars"), ("n_punctuation", "word_chars"),
]
#: Probabilities stay this far from 0 and 1, so that no single document decides for a site.
MARGIN = 1e-3


def features(counts: np.ndarray) -> np.ndarray:
    """Feature rows from rows of COUNTS: root and plain ratios, their squares left to the data."""
    column = {name: counts[:, i].astype(float) for i, name in enumerate(COUNTS)}
    ratios = np.stack([column[a] / np.maximum(column[b], 1) for a, b in RATIOS], 1)
    return np.column_stack([np.log1p(column["n_words"]), column["n_words"] < 50, ratios, np.sqrt(ratios)])


class LogisticModel:
    """Logistic regression on standardised features, fitted by Newton's method."""

    def __init__(self, x: np.ndarray, y: np.ndarray, penalty: float = 1.0):
        self.mean, self.spread = x.mean(0), np.maximum(x.std(0), 1e-6)
        z, self.theta = self._scaled(x), np.zeros(x.shape[1] + 1)
        cost = penalty * np.eye(len(self.theta))
        cost[-1, -1] = 1e-6
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(z @ self.theta, -30, 30)))
            step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + cost, z.T @ (y - p) - cost @ self.theta)
            self.theta += step
            if np.abs(step).max() < 1e-6:
                break

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((x - self.mean) / self.spread, -10, 10), np.ones(len(x))])

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self._scaled(x) @ self.theta


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _drawn_in(sites: DataFrame, above: str) -> DataFrame:
    """Add the posterior of each site given the mean `above` it.

    `sites`: total (of probabilities), squares, n. The strength of the pull is how many
    documents the level above counts as: the spread within sites over that between them,
    estimated by moments over all sites of the level.
    """
    mean = F.col("total") / F.col("n")
    within = F.sum(F.col("squares") - F.col("n") * mean * mean) / F.greatest(F.sum(F.col("n") - 1), F.lit(1))
    between = F.avg((mean - F.col(above)) ** 2) - within * F.avg(1 / F.col("n"))
    pull = sites.agg(F.greatest(within, F.lit(1e-6)).alias("within"), F.greatest(between, F.lit(1e-6)).alias("between")).first()
    strength = (pull.within or 1e-6) / (pull.between or 1e-6)
    return sites.withColumn("posterior", (F.col("total") + strength * F.col(above)) / (F.col("n") + strength))


def site_posteriors(judged: DataFrame) -> DataFrame:
    """Share of good documents for every host and path: host, path, path_share, and global share `all_share`.

    `judged`: host, path, p. Sites are aggregated before anything is joined, so a site
    with a third of all documents is one row like any other.
    """
    sums = [F.sum("p").alias("total"), F.sum(F.col("p") ** 2).alias("squares"), F.count(F.lit(1)).cast("double").alias("n")]
    paths = stage(judged.groupBy("host", "path").agg(*sums), "quality-paths")
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("total", "squares", "n")])
    total, n = paths.agg(F.sum("total"), F.sum("n")).first()
    hosts = stage(_drawn_in(hosts.withColumn("all_share", F.lit((total or 0.0) / (n or 1.0))), "all_share"), "quality-hosts")
    above = hosts.select(F.col("host").alias("_host"), F.col("posterior").alias("host_share"), "all_share")
    return _drawn_in(paths.join(above, paths["host"].eqNullSafe(above["_host"])).drop("_host"), "host_share").select("host", "path", "host_share", F.col("posterior").alias("path_share"), "all_share")


def judge_quality(docs: DataFrame, labels: DataFrame, host: str, path: str) -> DataFrame:
    """Quality of every document: doc_id, evidence, host_share, path_share, score (0 to 1).

    `docs`: doc_id, text and the columns named by `host` and `path` (null is a site like
    others). `labels`: doc_id, quality (1 is good). Null and empty texts are judged by
    their counts, which are zero. Without labels of both kinds every evidence is 0.
    """
    sites = docs.select("doc_id", "text", F.col(host).alias("host"), F.col(path).alias("path"))
    counted = stage(text_counts(sites, ["doc_id", "host", "path"]), "quality-counts")
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).select(F.col("doc_id").alias("id"), "quality")
    # SAMPLE rows of two numbers: small enough to send to every task.
    rows = np.array(counted.join(F.broadcast(known), F.col("doc_id") == F.col("id")).select(*COUNTS, "quality").collect(), float).reshape(-1, len(COUNTS) + 1)
    model = LogisticModel(features(rows[:, :-1]), rows[:, -1]) if len(set(rows[:, -1])) > 1 else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(c).to_numpy() for c in COUNTS], 1)
            odds = model.log_odds(features(counts)) if model else np.zeros(len(counts))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "host", "path")), pa.array(odds, pa.float64())], ["doc_id", "host", "path", "evidence"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counted.select("doc_id", "host", "path").schema)
    p = F.least(F.greatest(1 / (1 + F.exp(-F.col("evidence"))), F.lit(MARGIN)), F.lit(1 - MARGIN))
    judged = stage(counted.mapInArrow(run, f"{kinds}, evidence double").withColumn("p", p), "quality-evidence")
    shares = site_posteriors(judged).select(F.col("host").alias("_host"), F.col("path").alias("_path"), "host_share", "path_share", "all_share")
    odds = F.col("evidence") + _logit(F.col("path_share")) - _logit(F.col("all_share"))
    return judged.join(shares, judged["host"].eqNullSafe(F.col("_host")) & judged["path"].eqNullSafe(F.col("_path"))).select(
        "doc_id", "evidence", "host_share", "path_share", (1 / (1 + F.exp(-odds))).alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents; a source is a host, its languages are its paths."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    judged = judge_quality(docs, labels, "source", "lang")
    good = F.col("score") >= 0.5
    return judged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", good.cast("int").alias("predicted"), good.alias("kept"), "evidence", "host_share", "path_share")
