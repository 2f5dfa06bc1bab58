"""Reject documents whose writing statistics lie far outside those of their language and source.

For every language and source, a minimum-covariance-determinant estimate describes the
bulk of the documents: centre and covariance of the three quarters that lie closest
together. Bad documents, up to a quarter of a group, do not move it. A document goes if
its Mahalanobis distance from that centre is too large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import stage
from strata.llm.text_statistics import text_counts

#: Share of a group that its estimate rests on.
CORE = 0.75
#: Groups with fewer documents are pooled with the other small ones of their language, then with all small ones.
LEAST_GROUP = 200
#: Distance beyond which a document is rejected; in seven normal dimensions, 1 of 50 million lies there.
CUTOFF = 7.0


def _share(part: str, whole: str) -> Column:
    return F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))


def statistics() -> dict[str, tuple[Column, float]]:
    """The vector of a document: name, expression over the text counts, and a spread that is always granted."""
    return {
        "word_length": (F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)), 0.1),
        "symbols": (_share("n_symbols", "word_chars"), 0.03),
        "punctuation": (_share("n_punctuation", "word_chars"), 0.04),
        "upper_case": (_share("n_upper", "word_chars"), 0.06),
        "digits": (_share("n_digits", "word_chars"), 0.1),
        "repeated_lines": (_share("n_dup_lines", "n_lines"), 0.2),
        "repeated_words": (_share("n_repeat_words", "n_words"), 0.2),
    }


def with_groups(vectors: DataFrame, least: int = LEAST_GROUP) -> DataFrame:
    """Add `part`, the group a document is judged in: language and source, or a pool for small ones."""
    sizes = vectors.groupBy("lang", "source").count()
    language = Window.partitionBy("lang", F.col("count") < least)
    pools = sizes.withColumn("pool", F.sum("count").over(language)).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        F.when(F.col("count") >= least, F.to_json(F.struct("lang", "source", F.lit(2).alias("level"))))
        .when(F.col("pool") >= least, F.to_json(F.struct("lang", F.lit(1).alias("level")))).otherwise("{}").alias("part"),
    )
    return vectors.join(pools, vectors["lang"].eqNullSafe(pools["_lang"]) & vectors["source"].eqNullSafe(pools["_source"])).drop("_lang", "_source")


def _moments(names: list[str], weight: Column) -> list[Column]:
    sums = [F.sum(F.when(weight, F.col(a))).alias(f"s_{a}") for a in names]
    products = [F.sum(F.when(weight, F.col(a) * F.col(b))).alias(f"p_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names) if i <= j]
    return [F.count_if(weight).alias("n"), *sums, *products]


def _estimates(moments: DataFrame, names: list[str], granted: list[float]) -> DataFrame:
    """Centre, inverse covariance and log determinant per group; each group is one row here."""

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.to_dict("records"):
                n = max(row["n"], 1)
                centre = np.array([row[f"s_{a}"] or 0.0 for a in names]) / n
                spread = np.array([[row[f"p_{min(i, j)}_{max(i, j)}"] or 0.0 for j in range(len(names))] for i in range(len(names))]) / n - np.outer(centre, centre)
                # The core is narrower than the whole group; 1.6 makes up for it in the normal case.
                spread = 1.6 * spread + np.diag(np.square(granted))
                rows.append((row["part"], centre.tolist(), np.linalg.inv(spread).ravel().tolist(), float(np.linalg.slogdet(spread)[1])))
            yield pd.DataFrame(rows, columns=["part", "centre", "inverse", "log_det"])

    return moments.fillna(0.0).mapInPandas(solve, "part string, centre array<double>, inverse array<double>, log_det double")


def distance(names: list[str]) -> tuple[Column, Column]:
    """A row's offset from the `centre` beside it (to be named _off), and its Mahalanobis length."""
    off = F.transform(F.arrays_zip(F.array(*names).alias("x"), F.col("centre").alias("c")), lambda z: z["x"] - z["c"])
    k = len(names)
    terms = F.transform(F.sequence(F.lit(0), F.lit(k * k - 1)), lambda i: F.get(F.col("inverse"), i) * F.get(F.col("_off"), F.floor(i / k).cast("int")) * F.get(F.col("_off"), (i % k).cast("int")))
    return off, F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def with_distance(vectors: DataFrame, estimates: DataFrame, names: list[str]) -> DataFrame:
    off, length = distance(names)
    return vectors.join(estimates, "part").withColumn("_off", off).withColumn("distance", length).drop("_off", "centre", "inverse", "log_det")


def core_estimates(vectors: DataFrame, names: list[str], granted: list[float]) -> DataFrame:
    """Minimum-covariance-determinant estimates per `part`.

    The first core is what lies closest to the medians. Each pass then takes the three
    quarters nearest to the last estimate, which never raises its determinant, until it no
    longer falls. All documents take part in every pass; only one number returns to the driver.
    """
    medians = vectors.groupBy("part").agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"s_{a}") for a in names], F.lit(1).alias("n"))
    start = medians.withColumns({f"p_{i}_{j}": F.col(f"s_{a}") * F.col(f"s_{b}") for i, a in enumerate(names) for j, b in enumerate(names) if i <= j})
    estimates, before = stage(_estimates(start, names, granted), "outlier-estimates"), None
    while True:
        near = with_distance(vectors, estimates, names)
        reach = near.groupBy("part").agg(F.percentile_approx("distance", CORE, 1000).alias("reach"))
        moments = near.join(reach, "part").groupBy("part").agg(*_moments(names, F.col("distance") <= F.col("reach")))
        estimates = stage(_estimates(moments, names, granted), "outlier-estimates")
        now = estimates.agg(F.sum("log_det")).first()[0]
        if now is None or (before is not None and now >= before - 1e-3 * max(1, abs(now))):
            break
        before = now
    return estimates


def judge_documents(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Word counts, base rules and the outlier verdict for every document.

    `docs` needs doc_id, text, lang and source. Returns doc_id, the counts, base_failed
    (under 50 words, or more than half of them in repeated runs), distance (null where
    the base rules failed; such documents take no part in the estimates) and kept. Null
    and empty texts fail the base rules. Nulls in lang or source form groups of their own.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    parts = statistics()
    names, granted = list(parts), [floor for _, floor in parts.values()]
    counted = stage(
        text_counts(docs, ["doc_id", "lang", "source"]).withColumn("base_failed", base_failed).withColumns({a: e for a, (e, _) in parts.items()}), "outlier-counts")
    vectors = stage(with_groups(counted.where(~F.col("base_failed"))), "outlier-vectors")
    judged = with_distance(vectors, core_estimates(vectors, names, granted), names)
    out = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*out, (F.col("distance") <= cutoff).alias("kept"), "distance").unionByName(
        counted.where("base_failed").select(*out, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance")))


def keep_regular(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """The rows of `docs` that the base rules and the outlier test keep, all columns as they are."""
    # Rows are told apart by their content too, as ids may be missing or repeated.
    row = F.struct(docs["doc_id"].alias("id"), F.xxhash64(docs["text"], docs["lang"], docs["source"]).alias("content"))
    kept = judge_documents(docs.select(row.alias("doc_id"), "text", "lang", "source"), cutoff).where("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, row == kept["_kept"], "left_semi")


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for all documents."""
    return judge_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
