"""Small jobs over made-up stored tables, each with its expected rows written out."""

import datetime as dt
import hashlib
import json
import random

import pytest

from strata.functions import text as T
from strata.plans import jobs
from strata.sinks import tables as K

T0, T1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
EXPERIENCE, SKILLS = (instruction for _, instruction in T.INSTRUCTION_RULES[:2])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    gold = [
        ("a0", "a", "p", "technical skills: spark", 0, "h", T0, T0), ("a1", "a", "p", "  worked with “spark” jobs\n", 1, "h", T0, T0),
        ("b0", "b", "p", "x" * 700, 0, "h", T0, T0), ("b1", "b", "p", "", 1, "h", T0, T0), ("c0", None, "p", None, 0, "h", T0, T0), ("d0", "d", "p", "", 0, "h", T0, T0)]
    spark.createDataFrame(gold, "chunk_id string, doc_id string, file_path string, chunk_text string, chunk_index int, content_hash string, ingested_at timestamp, gold_timestamp timestamp") \
        .write.parquet(folder + "/gold_chunks.parquet")
    requests = "query_id long, query string, k int, doc_id string"
    spark.createDataFrame([(1, "Spark, spark!", 2, None), (2, None, None, "zzz"), (3, "?", None, "a"), (4, "jobs", None, "d")], requests).write.parquet(folder + "/search_requests.parquet")
    spark.createDataFrame([(7, "worked with jobs", 2, None), (8, None, None, "nowhere"), (9, None, None, "b"), (10, "technical skills", None, "")], requests).write.parquet(folder + "/summary_requests.parquet")
    objects = [("raw/cv.PDF", 1023, T0), ("raw/old/notes", 1536, T1), ("rawer/x.txt", 5, T0), ("raw/big.txt", 3 * 1048576, T0), ("gold/a.parquet", 7, T0)]
    spark.createDataFrame(objects, "key string, size long, last_modified timestamp").write.parquet(folder + "/store_objects.parquet")
    return folder


def test_list_raw_files(spark, tables):
    found = {r.key: (r.size, r.size_label) for r in jobs.list_raw_files_job(spark, tables).collect()}
    assert found == {"raw/cv.PDF": (1023, "1023 B"), "raw/old/notes": (1536, "1.50 KB"), "raw/big.txt": (3145728, "3.00 MB")}


def test_unknown_documents(spark, tables):
    """A document whose only chunk is empty cannot be answered from either."""
    assert sorted(map(tuple, jobs.unknown_documents_job(spark, tables).collect())) == [("search", 2, "zzz"), ("search", 4, "d"), ("summary", 8, "nowhere")]


def test_top_document(spark, tables):
    assert {r.query_id: r.doc_id for r in jobs.top_document_job(spark, tables).collect()} == {7: "a", 10: "a"}


def test_preview_layer(spark, tables):
    found = [(r.chunk_id, r.preview) for r in jobs.preview_layer_job(spark, tables, 4).collect()]
    assert found == [("c0", None), ("a0", "technical skills: spark"), ("a1", "  worked with “spark” jobs\n"), ("b0", "x" * 200)]


def test_embed_queries(spark, tables):
    """Two equal words fall into one bucket, which takes the whole length; requests without a question get no vector."""
    found = {r.query_id: [x for x in r.vector if x] for r in jobs.embed_queries_job(spark, tables).collect()}
    assert found[1] == [1.0] and found[4] == [1.0] and set(found) == {1, 3, 4}


def record(chunk, doc, index, instruction, output):
    return {"instruction": instruction, "input": "", "output": output, "metadata": {"doc_id": doc, "chunk_id": chunk, "chunk_index": index}}


RECORDS = {
    "a0": record("a0", "a", 0, SKILLS, "technical skills: spark"), "a1": record("a1", "a", 1, EXPERIENCE, "worked with “spark” jobs"),
    "b0": record("b0", "b", 0, T.DEFAULT_INSTRUCTION, "x" * 600), "b1": record("b1", "b", 1, T.DEFAULT_INSTRUCTION, ""), "d0": record("d0", "d", 0, T.DEFAULT_INSTRUCTION, "")}


def test_instruction_records(spark, tables):
    assert {r.chunk_id: json.loads(r.record) for r in jobs.instruction_record_job(spark, tables).collect()} == RECORDS
    assert {r.metadata.chunk_id: r.asDict(recursive=True) for r in jobs.build_instruction_dataset_job(spark, tables).collect()} == RECORDS


def test_write_jsonl_replaces_the_export(spark, tmp_path):
    path = str(tmp_path / "out")
    assert K.write_jsonl(spark.createDataFrame([("old", 1)], "a string, b int"), path) == 1
    assert K.write_jsonl(spark.createDataFrame([("l'été\n\"x\"", 1), ("y", None)], "a string, b int"), path) == 2
    lines = sorted((json.loads(r.value) for r in spark.read.text(path).collect()), key=str)
    assert lines == sorted([{"a": "l'été\n\"x\"", "b": 1}, {"a": "y"}], key=str)


def test_responses_keep_the_texts_of_a_document_once(spark, tmp_path):
    """Forty requests name one document of 2 MB; stored, their responses take far less than forty documents."""
    rng = random.Random(1)
    texts = ["%0500x" % rng.getrandbits(2000) for _ in range(4000)]  # made up, and hard to compress
    gold = [("c%d" % i, "long", text, i, "p", "h", T0) for i, text in enumerate(texts)]
    spark.createDataFrame(gold, "chunk_id string, doc_id string, chunk_text string, chunk_index int, file_path string, content_hash string, gold_timestamp timestamp") \
        .write.parquet(str(tmp_path / "gold_chunks.parquet"))
    requests = [(i, None, None, "long") for i in range(40)] + [(i, "nothing like it", None, None) for i in range(40, 60)]
    spark.createDataFrame(requests, "query_id long, query string, k int, doc_id string").write.parquet(str(tmp_path / "search_requests.parquet"))
    jobs.search_response_job(spark, str(tmp_path)).write.parquet(str(tmp_path / "responses"))
    found = spark.read.parquet(str(tmp_path / "responses")).where("query_id < 40").selectExpr("query_id", "md5(array_join(results.text, '')) AS digest").collect()
    assert sorted(map(tuple, found)) == [(i, hashlib.md5("".join(texts).encode()).hexdigest()) for i in range(40)]
    assert sum(f.stat().st_size for f in (tmp_path / "responses").glob("*.parquet")) < 6 * sum(map(len, texts))
