"""Store-listing queries and document metadata on hand-made rows."""

import datetime as dt
import os

from strata.operators import metadata as MD
from strata.operators import store as O
from strata.plans import jobs

T = dt.datetime(2026, 1, 1)


def _objects(spark, rows):
    return spark.createDataFrame(rows, "key string, size bigint, last_modified timestamp")


def test_latest_complete_build_ignores_newer_incomplete_one(spark):
    h = dt.timedelta(hours=1)
    objs = _objects(spark, [
        ("vector-index/index_20260101_000000.idx", 10, T), ("vector-index/metadata_20260101_000000.parquet", 5, T + h),
        ("vector-index/index_20260301_000000.idx", 10, T + 5 * h),
        ("vector-index/index_20260201_000000.idx", 10, T + 3 * h), ("vector-index/metadata_20260201_000000.parquet", 0, T + 3 * h),
        ("gold-embeddings/embeddings_20260101_000000.parquet", 9, T), ("gold-embeddings/tmp/x.parquet", 9, T + 9 * h),
        ("gold/part-0.parquet", 3, T + 2 * h), ("datasets/instructions_20260101_000000.jsonl", 1, T),
    ])
    latest = O.load_latest_index(objs).collect()
    assert [(r["stamp"], r["published_at"]) for r in latest] == [("20260101_000000", T + h)]
    mm = O.index_metadata_mismatch(objs).first()
    assert (mm["latest_index"], mm["matched"]) == ("vector-index/index_20260301_000000.idx", False)
    kinds = {r["kind"]: r["key"] for r in O.latest_artifact(objs).collect()}
    assert kinds["embeddings"] == "gold-embeddings/embeddings_20260101_000000.parquet"
    assert kinds["gold"] == "gold/part-0.parquet"
    assert O.index_as_of(objs, T).count() == 0
    assert O.index_as_of(objs, T + 2 * h).first()["stamp"] == "20260101_000000"
    batches = O.embedding_batch_objects(objs).collect()
    assert [(r["key"], r["batch_id"]) for r in batches] == [("gold-embeddings/embeddings_20260101_000000.parquet", "20260101_000000")]


def test_json_validation():
    assert MD._json_info('{"b": 1, "a": {"z": 2}, "b": 3}') == (True, ["a", "b"])
    assert MD._json_info("﻿ [1, 2] ") == (True, None)
    assert MD._json_info('{"a": NaN}') == (False, None)
    assert MD._json_info('{"a": 1} trailing') == (False, None)
    assert MD._json_info("   ") == (False, None)


def test_language_labels_on_labelled_documents(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = jobs.table(spark, d, "documents").selectExpr("CAST(doc_id AS STRING) AS doc_id", "text AS content", "lang")
    labels = MD.detect_language(docs, "content").join(docs.select("doc_id", "lang"), "doc_id").collect()
    accuracy = sum(1 for r in labels if r["language"] == r["lang"]) / len(labels)
    assert accuracy >= 0.9
