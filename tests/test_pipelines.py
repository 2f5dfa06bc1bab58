"""Whole pipelines: reruns add nothing, new files cost only their own chunks, snapshots."""

import datetime as dt
import hashlib

import pytest


from strata.plans import pipelines as P
from strata.sinks import tables as K
from strata.sources import landing as L

T0 = dt.datetime(2026, 4, 1, 8, 0, 0)

# Made-up documents for the tests.
DOCS = {
    "raw/one.txt": b"Technical skills: Python, Spark. " * 40,
    "raw/two.txt": b"Worked as an intern at a university lab. " * 5,
    "raw/copy.txt": b"TECHNICAL   skills: python, spark. " * 40,
}


def _landing(spark, files):
    return spark.createDataFrame([(p, T0, len(b), bytearray(b)) for p, b in files.items()], L.LANDING_SCHEMA)


def _counts(spark, root):
    p = P.layer_paths(root)
    return {k: spark.read.parquet(p[k]).count() for k in ("silver", "gold", "embeddings")}


def test_rerun_adds_nothing_and_new_file_costs_its_chunks(spark, tmp_path):
    root = str(tmp_path / "lake")
    r1 = P.run_all_layers(_landing(spark, DOCS), root, T0)
    first = _counts(spark, root)
    assert r1.counts["rows_written"] == 3 and r1.counts["silver_added"] == 2
    ids1 = sorted(r["chunk_id"] for r in spark.read.parquet(root + "/gold").collect())
    snap1 = K.read_latest_snapshot(spark, root + "/index").count()

    r2 = P.run_all_layers(_landing(spark, DOCS), root, T0 + dt.timedelta(hours=1))
    assert _counts(spark, root) == first
    assert r2.counts["silver_added"] == 0 and r2.counts["gold_added"] == 0 and r2.counts["rows_embedded"] == 0
    assert sorted(r["chunk_id"] for r in spark.read.parquet(root + "/gold").collect()) == ids1

    more = dict(DOCS, **{"raw/three.txt": b"education: b.tech 2020"})
    r3 = P.run_all_layers(_landing(spark, more), root, T0 + dt.timedelta(hours=2))
    assert r3.counts["silver_added"] == 1 and r3.counts["rows_embedded"] == 1
    assert K.read_latest_snapshot(spark, root + "/index").count() == snap1 + 1


def test_publish_refuses_other_encoder_and_ignores_unpublished(spark, tmp_path):
    root = str(tmp_path / "index")
    emb = spark.createDataFrame(
        [("c1", "d", "p", "t", 0, "h", [1.0, 0.0], T0, "b1"), ("c1", "d", "p", "t", 0, "h", [0.0, 1.0], T0 + dt.timedelta(1), "b2"),
         ("c2", "d", "p", "t", 1, "h", None, T0, "b1"), ("c3", "d", "p", "t", 2, "h", [1.0], T0, "b1")],
        "chunk_id string, doc_id string, file_path string, chunk_text string, chunk_index int, content_hash string, "
        "embedding array<float>, embedding_timestamp timestamp, batch_id string")
    rep, manifest = P.build_and_publish(emb, root, T0, "enc", 2)
    assert rep.counts["rejected_null"] == 1 and rep.counts["rejected_wrong_dimension"] == 1
    assert manifest.first()["vectors"] == 1
    snap = K.read_latest_snapshot(spark, root).collect()
    assert [(r["chunk_id"], list(r["embedding"])) for r in snap] == [("c1", [0.0, 1.0])]
    with pytest.raises(K.PublishRefused):
        P.build_and_publish(emb, root, T0 + dt.timedelta(1), "other", 2)
    emb.write.parquet(root + "/snapshots/99991231_235959-unpublished")
    assert K.read_latest_snapshot(spark, root).count() == 1


def test_upserts_and_deletions(spark):
    silver = spark.createDataFrame(
        [("d1", "raw/a.txt", "alpha", T0, hashlib.sha256(b"alpha").hexdigest(), T0, "doc-etl", "unknown"),
         ("d9", " raw/gone.txt ", "gone", T0, "h9", T0, "doc-etl", "unknown"),
         ("d8", None, "no path", T0, "h8", T0, "doc-etl", "unknown")],
        "doc_id string, file_path string, content string, ingested_at timestamp, content_hash string, "
        "silver_timestamp timestamp, source_system string, language string")
    raw = spark.createDataFrame([("raw/a.txt", "ALPHA", T0), ("raw/b.txt", "beta", T0)],
                                "file_path string, content string, ingested_at timestamp")
    merged = P.upsert_silver(silver, raw, T0)
    assert merged.count() == 4
    again = P.upsert_silver(merged, raw, T0)
    assert again.count() == 4
    landing = spark.createDataFrame([("raw/a.txt",), ("raw/b.txt",)], "path string")
    kept = {r["doc_id"] for r in P.kept_rows(silver, landing).collect()}
    assert kept == {"d1", "d8"}
    report = P.deletion_report(silver, silver.limit(0), landing).collect()
    assert [(r["layer"], r["file_path"], r["rows"]) for r in report] == [("silver", " raw/gone.txt ", 1)]

