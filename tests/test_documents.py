"""Raw-to-silver and silver-to-gold transforms on hand-made rows."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from strata.operators import documents as D
from strata.operators import quality as Q

RAW = "file_path string, content string, ingested_at timestamp"
SILVER = ("doc_id string, file_path string, content string, ingested_at timestamp, content_hash string, "
          "silver_timestamp timestamp, source_system string, language string")
T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_raw_filter_and_rejects_partition_the_table(spark):
    rows = [("a.txt", "text", T0), (None, "x", T0), ("b.txt", None, T0), ("c.txt", "   ", T0),
            ("d.txt", "\n\n", T0), ("", "blank path", T0), ("a.txt", "text", T0)]
    raw = _raw(spark, rows)
    kept = Q.raw_quality_filter(raw).collect()
    rej = {r["file_path"]: r["reason"] for r in Q.raw_quality_rejects(raw).collect()}
    assert len(kept) == 4  # both copies of a.txt, the line-break-only text and the blank path
    assert len(kept) + len(rej) == len(rows)
    assert rej == {None: "null_path", "b.txt": "null_content", "c.txt": "blank_content"}


def test_dedupe_latest_prefers_recent_then_smallest_path(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [(" z.txt ", "<p>Red&nbsp;Fox</p>", T0), ("y.txt", "  RED\t\tfox ", later),
            ("x.txt", "red fox", later), ("w.txt", "<br/>", later), ("  ", "ignored", later)]
    out = D.dedupe_latest(_raw(spark, rows)).collect()
    assert len(out) == 1
    assert (out[0]["file_path"], out[0]["content"], out[0]["ingested_at"]) == ("x.txt", "red fox", later)


@settings(max_examples=10, deadline=None)
@given(st.permutations(list(range(6))), st.integers(min_value=1, max_value=6))
def test_dedupe_does_not_depend_on_order_or_partitioning(spark, order, parts):
    base = [("p%d.txt" % i, "Same  TEXT" if i % 2 else "other text", T0 + dt.timedelta(hours=i % 3)) for i in range(6)]
    rows = [base[i] for i in order]
    got = sorted(tuple(r) for r in D.dedupe_latest(_raw(spark, rows).repartition(parts)).collect())
    want = sorted(tuple(r) for r in D.dedupe_latest(_raw(spark, base)).collect())
    assert got == want


def test_raw_to_silver_ids_depend_on_content_only(spark):
    a = D.raw_to_silver(_raw(spark, [("a.txt", "Hello  World", T0)]), T0).first()
    b = D.raw_to_silver(_raw(spark, [("b.txt", "hello world", T0 + dt.timedelta(days=1))]), T0).first()
    assert a["doc_id"] == b["doc_id"] and a["content_hash"] == b["content_hash"]
    assert (a["source_system"], a["language"]) == ("doc-etl", "unknown")


def test_chunk_lengths(spark):
    docs = spark.createDataFrame([("d%d" % n, "x" * n) for n in (1, 500, 501, 1250)], "doc_id string, content string")
    got = {}
    for r in D.chunk_documents(docs).collect():
        got.setdefault(r["doc_id"], []).append((r["chunk_index"], len(r["chunk_text"])))
    assert {k: [n for _, n in sorted(v)] for k, v in got.items()} == {
        "d1": [1], "d500": [500], "d501": [500, 1], "d1250": [500, 500, 250]}


def test_chunks_count_code_points_and_concatenate_back(spark):
    text = ("ab😀" * 300) + "tail"
    docs = spark.createDataFrame([("d", text)], "doc_id string, content string")
    chunks = sorted((r["chunk_index"], r["chunk_text"]) for r in D.chunk_documents(docs).collect())
    assert "".join(c for _, c in chunks) == text
    assert all(len(c) == 500 for _, c in chunks[:-1])


def test_silver_to_gold_picks_latest_version_and_skips_bad_rows(spark):
    rows = [
        ("d1", "p1", "old text", T0, "h1", T0, "doc-etl", "unknown"),
        ("d1", "p1", "new text", T0, "h2", T0 + dt.timedelta(hours=1), "doc-etl", "unknown"),
        ("d2", " ", "no path", T0, "h3", T0, "doc-etl", "unknown"),
        ("d3", "p3", "\n\t ", T0, "h4", T0, "doc-etl", "unknown"),
        ("d4", "p4", None, T0, None, T0, "doc-etl", "unknown"),
    ]
    gold = D.silver_to_gold(spark.createDataFrame(rows, SILVER), T0).collect()
    assert [(r["doc_id"], r["chunk_text"], r["content_hash"]) for r in gold] == [("d1", "new text", "h2")]
    again = D.silver_to_gold(spark.createDataFrame(rows, SILVER), T0 + dt.timedelta(days=1)).first()
    assert again["chunk_id"] == gold[0]["chunk_id"]


def test_overlapping_windows_share_fifty_tokens(spark):
    words = ["w%d" % i for i in range(1000)]
    docs = spark.createDataFrame([("d", " ".join(words)), ("s", "one two")], "doc_id string, content string")
    out = {(r["doc_id"], r["chunk_index"]): r for r in D.overlapping_chunks(docs).collect()}
    assert sorted(k for k in out if k[0] == "d") == [("d", 0), ("d", 1), ("d", 2)]
    w0, w1 = out[("d", 0)]["chunk_text"].split(), out[("d", 1)]["chunk_text"].split()
    assert len(w0) == 512 and w0[-50:] == w1[:50]
    assert out[("s", 0)]["token_count"] == 2


def test_duplicate_content_report(spark):
    later = T0 + dt.timedelta(hours=2)
    rows = [("b.txt", "Copy", T0), ("a.txt", "copy", later), ("a.txt", "copy", later), ("c.txt", "unique", T0)]
    out = D.duplicate_content_report(_raw(spark, rows)).collect()
    assert len(out) == 1
    assert (out[0]["n_rows"], list(out[0]["paths"]), out[0]["kept_path"]) == (3, ["a.txt", "b.txt"], "a.txt")


def test_gold_completeness(spark):
    silver = spark.createDataFrame([("d1", "p", "x" * 1001, T0, "h", T0, "l", "u"),
                                    ("d2", "p", "y" * 10, T0, "h2", T0, "l", "u")], SILVER)
    gold = spark.createDataFrame([("c", "d1", 0), ("c", "d1", 1), ("c", "d1", 2), ("c", "d1", 2), ("c", "d2", 1)],
                                 "chunk_id string, doc_id string, chunk_index int")
    out = {r["doc_id"]: (r["expected"], r["present"], r["complete"])
           for r in D.gold_completeness_check(silver, gold).collect()}
    assert out == {"d1": (3, 3, True), "d2": (1, 1, False)}


def test_dedupe_gold_chunks_keeps_latest(spark):
    g = spark.createDataFrame([
        ("c2", "d", "p", "t", 0, "h", T0, T0 + dt.timedelta(hours=1)),
        ("c1", "d", "p", "t", 0, "h", T0, T0 + dt.timedelta(hours=1)),
        ("c0", "d", "p", "t", 0, "h", T0, T0),
        ("c9", None, "p", "t", 0, "h", T0, T0),
    ], ", ".join("%s %s" % c for c in zip(D.GOLD_COLUMNS, ["string"] * 4 + ["int", "string", "timestamp", "timestamp"])))
    assert [r["chunk_id"] for r in D.dedupe_gold_chunks(g).collect()] == ["c1"]
