"""Runs that meet bad input, other clock zones, tables in many files, or an earlier crash."""

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from strata.operators import metadata
from strata.plans import jobs, pipelines
from strata.sinks import tables
from strata.sources import landing

T = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)


def _files(spark, *files):
    rows = [("s3a://made-up/raw/" + name, T, len(body), bytearray(body)) for name, body in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_run_time_does_not_depend_on_the_clock_zone():
    code = ("import datetime as d; from pyspark.sql.types import TimestampType as T; from strata.session import run_time;"
            "print(abs(T().toInternal(run_time()) / 1e6 - d.datetime.now(d.timezone.utc).timestamp()) < 5)")
    env = {**os.environ, "TZ": "America/New_York", "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    assert subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True).stdout.split()[-1] == "True"


def test_streams_read_tables_of_one_or_many_files(spark, tmp_path):
    rows = spark.range(40).selectExpr("id as query_id")
    rows.repartition(4).write.parquet(str(tmp_path / "many.parquet"))
    rows.coalesce(1).write.parquet(str(tmp_path / "source"))
    (part,) = (tmp_path / "source").glob("part-*")
    os.link(part, tmp_path / "one.parquet")
    for name in ("many", "one"):
        stream = jobs.table_stream(spark, str(tmp_path), name, rows.schema, 2)
        stream.writeStream.format("parquet").option("path", str(tmp_path / ("out_" + name))).option(
            "checkpointLocation", str(tmp_path / ("state_" + name))).trigger(availableNow=True).start().awaitTermination()
        assert spark.read.parquet(str(tmp_path / ("out_" + name))).distinct().count() == 40


def test_extractor_text_that_cannot_be_stored_is_one_failure(spark):
    files = _files(spark, ("a.pdf", b"good"), ("b.pdf", b"bad"))
    out = landing.read_pdf_files(files, lambda b: "\ud800" if b == b"bad" else "fine").collect()
    found = {r["file_path"][-5:]: (r["content"], bool(r["error"])) for r in out}
    assert found == {"a.pdf": ("fine", False), "b.pdf": (None, True)}


def test_json_with_odd_keys_and_deep_nesting(spark):
    deep = b'{"top": ' + b"[" * 20000 + b'"]"' + b"]" * 20000 + b"}"
    files = _files(spark, ("a.json", b'{"\\ud800": 1}'), ("b.json", deep), ("c.json", deep[:-2]))
    found = {r["path"][-6:]: (r["valid"], r["top_keys"]) for r in metadata.parse_json_documents(files).collect()}
    assert found == {"a.json": (True, ["?"]), "b.json": (True, ["top"]), "c.json": (False, None)}


def test_metadata_of_marked_up_documents(spark):
    raw = spark.createDataFrame([("a", '<div class="cv">KEMI GARARA<br/>marketing 2020, since March 2021'), ("b", "t" * 300)], "file_path string, content string")
    found = {r["file_path"]: tuple(r)[1:] for r in metadata.document_metadata(raw).collect()}
    assert found == {"a": ("KEMI GARARA", "KEMI GARARA", "March 2021"), "b": ("t" * 300, None, None)}


def test_index_catches_up_after_an_interrupted_run(spark, tmp_path):
    root = str(tmp_path / "lake")
    nothing = pipelines.run_all_layers(_files(spark, ("a.png", b"x")), root, T)
    assert nothing["files_skipped"] == 1
    pipelines.run_all_layers(_files(spark, ("a.txt", b"first text")), root, T)
    # The second run ends after embedding, before publishing.
    publish, pipelines.build_and_publish = pipelines.build_and_publish, lambda *a, **k: 1 / 0
    both = _files(spark, ("a.txt", b"first text"), ("b.txt", b"second text"))
    try:
        pipelines.run_all_layers(both, root, T + dt.timedelta(hours=1))
    except ZeroDivisionError:
        pass
    finally:
        pipelines.build_and_publish = publish
    pipelines.run_all_layers(both, root, T + dt.timedelta(hours=2))
    assert tables.read_latest_snapshot(spark, root + "/index").count() == 2
    assert tables.latest_manifest_row(spark, root + "/index")["snapshot"] == "20260501_140000"


def test_metadata_has_a_row_for_every_vector(spark, tmp_path):
    vector = [1.0] + [0.0] * 3
    rows = [("c%d" % (i % 3), "d", "f", "text %d" % i, i, "h", T, T, vector if i else None, T + dt.timedelta(hours=i), "b") for i in range(5)]
    batches = spark.createDataFrame(rows, "chunk_id string, doc_id string, file_path string, chunk_text string, chunk_index int, content_hash string, "
                                    "ingested_at timestamp, gold_timestamp timestamp, embedding array<float>, embedding_timestamp timestamp, batch_id string")
    out = pipelines.publish_with_metadata(batches, str(tmp_path / "index"), T, dim=4)
    assert sorted((r["chunk_id"], r["chunk_index"]) for r in out.collect()) == [("c0", 3), ("c1", 4), ("c2", 2)]
    assert "embedding" not in out.columns


def test_damaged_files_are_not_counted(spark, tmp_path):
    """One part of each table is deliberately cut inside its data pages."""
    for name in ("raw_docs", "silver_docs", "gold_chunks"):
        folder = tmp_path / (name + ".parquet")
        spark.range(2000).select(F.sha2(F.col("id").cast("string"), 256).alias("text")).repartition(2).write.parquet(str(folder))
        part = sorted(folder.glob("part-*"))[0]
        body = bytearray(part.read_bytes())
        body[4:2000] = bytes(1996)
        part.write_bytes(bytes(body))
        for crc in folder.glob(".*.crc"):
            crc.unlink()
    rows = {r["layer"]: r["rows"] for r in jobs.tolerant_layer_scan_job(spark, str(tmp_path)).collect()}
    assert rows == {"raw_docs": 1000, "silver_docs": 1000, "gold_chunks": 1000}


def test_commits_tell_how_many_rows_changed(spark, tmp_path):
    before, after = str(tmp_path / "before"), str(tmp_path / "layer")
    assert tables.last_commit(spark, after) is None
    spark.range(10).write.parquet(before)
    stored = spark.read.parquet(before)
    tables.commit_version(stored.where("id < 7"), after, replaces=stored)
    assert tables.last_commit(spark, after).select("rows", "rows_before", "change").first() == (7, 10, -3)
    tables.commit_version(stored.union(spark.range(10, 12)), after, replaces=stored)
    assert tables.last_commit(spark, after).first().change == 2


def test_appends_without_new_rows_write_nothing(spark, tmp_path):
    path = str(tmp_path / "layer")
    assert tables.append_new(spark.range(0), path, ["id"]) == 0 and not os.path.exists(path)
    assert tables.append_new(spark.range(5), path, ["id"]) == 5
    files = set(os.listdir(path))
    assert tables.append_new(spark.range(5), path, ["id"]) == 0 and set(os.listdir(path)) == files
    assert tables.append_new(spark.range(7), path, ["id"]) == 2 and spark.read.parquet(path).count() == 7
