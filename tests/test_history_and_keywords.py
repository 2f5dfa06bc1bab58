"""Versions of files, replacement of changed texts, tracing, keyword search and published indexes on made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import vectors as V
from strata.operators import documents as D
from strata.operators import history as H
from strata.operators import keywords as W
from strata.operators import search as S
from strata.plans import jobs
from strata.plans import pipelines as P
from strata.sinks import tables as K

from compare import duckdb_over, rows_of_duckdb, rows_of_spark

NOW = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def day(n):
    return dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def raw(spark):
    """Made-up runs: a.txt changes and changes back, b.txt is a copy of its first text, c.txt is seen once."""
    rows = [
        ("a.txt", "First <b>text</b>", 1), (" b.txt ", "first text", 1), ("c.txt", "x" * 1200, 1), (None, "lost", 1), ("d.txt", None, 1),
        ("a.txt", "second text", 2), ("b.txt", "FIRST   text", 2), ("a.txt", "first text", 3), ("a.txt", "first text", 3), ("a.txt", "other", 4), ("b.txt", "third", 4),
    ]
    return spark.createDataFrame([(p, t, day(n)) for p, t, n in rows], "file_path string, content string, ingested_at timestamp")


def test_a_text_that_returns_is_a_new_version(raw):
    rows = H.document_history(raw).orderBy("file_path", "version").select("file_path", "version", F.day("valid_from"), F.day("valid_to"), "sightings").collect()
    assert [tuple(r) for r in rows] == [
        ("a.txt", 1, 1, 2, 1), ("a.txt", 2, 2, 3, 1), ("a.txt", 3, 3, 4, 1), ("a.txt", 4, 4, None, 1),
        ("b.txt", 1, 1, 4, 2), ("b.txt", 2, 4, None, 1), ("c.txt", 1, 1, None, 1)]


def test_changed_files_replace_their_text(spark, raw, tmp_path):
    """Run by run and all at once give the same rows; a repeated run changes nothing."""
    steps, once = str(tmp_path / "steps"), str(tmp_path / "once")
    texts = []
    for n in (1, 2, 3, 4, 4):
        P.replace_changed(raw.where(F.day("ingested_at") == n), steps, NOW)
        silver = K.read_current(spark, steps + "/silver")
        texts.append({(r.content[:11], r.file_path) for r in silver.collect()})
    assert texts[0] == {("first text", "a.txt"), ("x" * 11, "c.txt")}
    assert texts[1] == {("first text", "b.txt"), ("second text", "a.txt"), ("x" * 11, "c.txt")}
    assert texts[2] == {("first text", "a.txt"), ("x" * 11, "c.txt")}
    assert texts[3] == texts[4] == {("other", "a.txt"), ("third", "b.txt"), ("x" * 11, "c.txt")}
    P.replace_changed(raw, once, NOW)
    for name in ("silver", "gold", "files"):
        one, other = (K.read_current(spark, "%s/%s" % (root, name)) for root in (steps, once))
        assert one.count() == other.count() and one.exceptAll(other.select(*one.columns)).isEmpty()
    gold = K.read_current(spark, once + "/gold")
    assert gold.groupBy("file_path").count().where("count = 3").first()["file_path"] == "c.txt"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_replaced_documents_match_reference_sql(spark, tables_dirs, which):
    found = jobs.replace_changed_documents_job(spark, tables_dirs[which]).drop("chunk_id", "gold_timestamp")
    assert rows_of_spark(found, found.columns, 9) == rows_of_duckdb(duckdb_over(tables_dirs[which]), D.REPLACE_CHANGED_DOCUMENTS_SQL, found.columns, 9)


def test_trace_names_the_first_missing_layer(spark):
    """Made-up layers in which one file is missing from each."""
    names = ["done.txt", "half.txt", "no_chunk.txt", "no_doc.txt", "no_raw.txt", "picture.png", "copy.txt"]
    landing = spark.createDataFrame([(n,) for n in names], "path string")
    raw = spark.createDataFrame([(n, "text of " + n.replace("copy", "done"), day(1)) for n in names if n not in ("no_raw.txt", "picture.png")],
                                "file_path string, content string, ingested_at timestamp")
    silver = D.raw_to_silver(raw.where("file_path NOT IN ('no_doc.txt', 'copy.txt')"), NOW)
    gold = spark.createDataFrame([(n, i, "t", "%s-%d" % (n, i)) for n in ("done.txt", "half.txt") for i in (0, 1)], "file string, chunk_index int, chunk_text string, chunk_id string")
    gold = gold.join(silver.select(F.col("file_path").alias("file"), "doc_id"), "file")
    vectors = spark.createDataFrame([("done.txt-0", [1.0] * 4), ("done.txt-1", [1.0] * 4), ("half.txt-0", [1.0] * 4), ("half.txt-1", [1.0])], "chunk_id string, embedding array<float>")
    found = {r.path: tuple(r)[1:] for r in H.trace_files(landing, raw, silver, gold, vectors, dim=4).collect()}
    assert found == {
        "done.txt": (True, 1, 1, 2, 2, None), "copy.txt": (True, 1, 1, 2, 2, None), "half.txt": (True, 1, 1, 2, 1, "embeddings"), "no_chunk.txt": (True, 1, 1, 0, 0, "gold"),
        "no_doc.txt": (True, 1, 0, 0, 0, "silver"), "no_raw.txt": (True, 0, 0, 0, 0, "raw"), "picture.png": (False, 0, 0, 0, 0, "unsupported")}


def test_keywords_find_exact_terms(spark, monkeypatch):
    """C++ is a word of its own, accents count, and slices of a few chunks give the same scores."""
    texts = ["Knows C++ and Java", "Knows C and Java", "résumé of a cook", "resume of a cook", "the the the", "c++ c++ C++ the"]
    gold = spark.createDataFrame([("c%d" % i, "d%d" % i, None, t, 0, "h", NOW) for i, t in enumerate(texts)],
                                 "chunk_id string, doc_id string, file_path string, chunk_text string, chunk_index int, content_hash string, gold_timestamp timestamp")
    requests = spark.createDataFrame([(1, "c++", None), (2, "RÉSUMÉ", 3), (3, "java KNOWS", 1), (4, None, 5), (5, "zebra", 5), (6, "the", 0)], "query_id long, query string, k int")

    def answers():
        return [tuple(r) for r in W.keyword_search(requests, S.search_corpus(gold)).orderBy("query_id", "rank").select("query_id", "rank", "doc_id", "score").collect()]

    found = answers()
    assert [r[:3] for r in found] == [(1, 1, "d5"), (1, 2, "d0"), (2, 1, "d2"), (3, 1, "d0")]
    monkeypatch.setattr(W, "SLICE_CHUNKS", 2)
    assert answers() == found


def test_keywords_make_no_row_for_each_chunk_and_question(spark):
    """A word that all chunks and questions share joins no rows: only each task's best chunks move."""
    gold = spark.range(60).selectExpr("concat('c', id) AS chunk_id", "concat('d', id) AS doc_id", "'f' AS file_path", "concat('the word ', id) AS chunk_text",
                                      "0 AS chunk_index", "'h' AS content_hash", "current_timestamp() AS gold_timestamp")
    requests = spark.range(50).selectExpr("id AS query_id", "concat('the ', id) AS query", "1 AS k")
    found = W.keyword_search(requests, S.search_corpus(gold))
    assert {(r.query_id, r.doc_id) for r in found.collect()} == {(i, "d%d" % i) for i in range(50)}
    assert "Join [word" not in found._jdf.queryExecution().executedPlan().toString()


def test_published_index_answers_with_its_encoder(spark, tables_dirs, tmp_path):
    """A changed gold table does not change the answers, and another encoder is refused."""
    vectors = V.trigram_encoder(["Abcabc", "ab", "ABC"])
    assert abs((vectors[0] ** 2).sum() - 1) < 1e-12 and not vectors[1].any() and vectors[2].max() == 1
    gold = spark.read.parquet(tables_dirs["sf0.01"] + "/gold_chunks.parquet").limit(300)
    index = str(tmp_path / "index")
    how = {"encoder": V.trigram_encoder, "encoder_name": V.TRIGRAM_ENCODER_NAME}
    P.refresh_index(gold, str(tmp_path / "embeddings"), index, NOW, dim=V.TRIGRAM_DIM, **how)
    chunk = S.search_corpus(gold).where("length(chunk_text) > 100").orderBy("doc_id", "chunk_index").first()
    requests = spark.createDataFrame([(1, chunk.chunk_text, 1, None), (2, None, 1, None)], "query_id long, query string, k int, doc_id string")
    rows = {r.query_id: r for r in P.search_published(requests, index, S.semantic_search, **how).collect()}
    assert rows[1].status == "ok" and rows[1].score > 0.9 and rows[2].status == "invalid_request"
    with pytest.raises(K.PublishRefused):
        P.search_published(requests, index, S.semantic_search)
    with pytest.raises(K.PublishRefused):
        P.search_published(requests, index, S.semantic_search, encoder=lambda texts: V.trigram_encoder(texts)[:, :9], encoder_name=V.TRIGRAM_ENCODER_NAME)


def test_landing_zone_without_supported_files(spark, tables_dirs, tmp_path):
    """A made-up listing of one picture gives empty layers, not an error."""
    for name in ("landing_files", "chunk_embeddings"):
        rows = spark.read.parquet("%s/%s.parquet" % (tables_dirs["sf0.01"], name))
        (rows.where("path LIKE '%.png'") if name == "landing_files" else rows).write.parquet(str(tmp_path / (name + ".parquet")))
    assert jobs.ingest_raw_job(spark, str(tmp_path)).count() == 0
    assert jobs.run_all_layers_job(spark, str(tmp_path)).count() == 0
