"""Streaming jobs: the final tables equal their batch counterparts; restarts add nothing."""

import datetime as dt

from strata.operators import search as S
from strata.plans import pipelines as P
from strata.sources import landing as L
from strata.streaming.ingest import incremental_ingest, new_paths
from strata.streaming.search import stream_search

T0 = dt.datetime(2026, 5, 1)


def test_incremental_ingest_equals_batch_and_survives_restart(spark, tmp_path):
    # Made-up landing files, one of them old (restored from a backup).
    files = [("raw/f%d.txt" % i, T0 - dt.timedelta(days=400 * (i == 3)), 5, bytearray(b"doc %d" % i)) for i in range(6)]
    files.append(("raw/blank.txt", T0, 2, bytearray(b"  ")))
    landing = spark.createDataFrame(files, L.LANDING_SCHEMA)
    src = str(tmp_path / "src")
    for i in range(3):
        landing.where("length(path) %% 3 = %d" % i).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(L.LANDING_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    raw, rej, ck = str(tmp_path / "raw"), str(tmp_path / "rej"), str(tmp_path / "ck")
    incremental_ingest(stream, raw, rej, ck)
    incremental_ingest(spark.readStream.schema(L.LANDING_SCHEMA).parquet(src), raw, rej, ck)
    got = sorted((r["file_path"], r["content"]) for r in spark.read.parquet(raw).collect())
    batch_root = str(tmp_path / "batch")
    P.ingest_raw(landing, T0, batch_root + "/raw", batch_root + "/rej")
    want = sorted((r["file_path"], r["content"]) for r in spark.read.parquet(batch_root + "/raw").collect())
    assert got == want and len(got) == 6
    assert [r["file_path"] for r in spark.read.parquet(rej).collect()] == ["raw/blank.txt"]


def test_stream_search_equals_batch(spark, tmp_path):
    gold = spark.createDataFrame(
        [("c%d" % i, "d%d" % (i % 2), "p", t, i, "h", T0, T0) for i, t in
         enumerate(["python spark", "java spark", "python sql", "kafka streams"])],
        "chunk_id string, doc_id string, file_path string, chunk_text string, chunk_index int, "
        "content_hash string, ingested_at timestamp, gold_timestamp timestamp")
    corpus = S.search_corpus(gold)
    reqs = spark.createDataFrame([(1, "python", 2, None), (2, "weather", None, None), (3, None, None, "d1"),
                                  (4, None, 3, None)], "query_id bigint, query string, k int, doc_id string")
    src = str(tmp_path / "req")
    reqs.repartition(2).write.parquet(src)
    ans, ck = str(tmp_path / "ans"), str(tmp_path / "ck")
    stream_search(spark.readStream.schema(reqs.schema).option("maxFilesPerTrigger", 1).parquet(src), corpus, ans, ck)
    stream_search(spark.readStream.schema(reqs.schema).parquet(src), corpus, ans, ck)
    cols = ["query_id", "status", "rank", "score", "doc_id", "chunk_index", "chunk_text"]
    got = sorted(tuple(r) for r in spark.read.parquet(ans).select(*cols).collect())
    want = sorted(tuple(r) for r in S.semantic_search(reqs, corpus).select(*cols).collect())
    assert got == want


def test_known_paths_stay_on_the_executors(spark):
    """Paths already taken are not broadcast, as their number grows with every batch."""
    known = spark.createDataFrame([("a",), ("a",)], "file_path string")
    new = new_paths(spark.createDataFrame([("a", 1), ("b", 2)], "file_path string, n int"), known)
    assert [tuple(r) for r in new.collect()] == [("b", 2)]
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
