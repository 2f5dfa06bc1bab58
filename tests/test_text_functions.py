"""Column functions on small hand-made rows, including odd ones."""

import hashlib

import pytest
from pyspark.sql import functions as F

from strata.functions import text as T


def _one(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], "x %s" % dtype)
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


@pytest.mark.parametrize("raw, cleaned", [
    ("<p>Red&nbsp;Fox</p>\n", "red fox"),
    ("  RED\t\tfox ", "red fox"),
    ("1 < 2 and 3 > 2", "1 2"),
    ("<script>go()</script>A &amp; B", "go() a &amp; b"),
    ("<a\nhref>x", "x"),
    ("A&NBSP;B", "a&nbsp;b"),
    ("<br/>", ""),
    ("keep nbsp", "keep nbsp"),
    (None, ""),
])
def test_clean_text(spark, raw, cleaned):
    assert _one(spark, T.clean_text, [raw]) == [cleaned]


def test_clean_text_laws(spark):
    texts = ["  Mixed CASE\r\n\x07text  ", "<b>bold</b>  and\ttabs", "a" * 3 + "\x00" + "b"]
    for out in _one(spark, T.clean_text, texts):
        assert out == out.strip(" ") and "  " not in out and out == out.lower()


def test_content_hash_is_sha256_of_utf8(spark):
    text = "résumé ✨ text"
    assert _one(spark, T.content_hash, [text]) == [hashlib.sha256(text.encode("utf-8")).hexdigest()]


@pytest.mark.parametrize("query, rewritten", [
    ("What are the technical skills?", "are the technical skills"),
    ("Please tell me about C++", "c"),
    ("what?", "default"),
    ("", "default"),
    ("whatever", "whatever"),
    ("tell  me more", "tell me more"),
    ("Résumé details", "r sum"),
    ("DO YOU KNOW   Spark", "spark"),
    (None, None),
])
def test_rewrite_query(spark, query, rewritten):
    assert _one(spark, T.rewrite_query, [query]) == [rewritten]


@pytest.mark.parametrize("text, kind", [
    ("Worked at a university", 0),
    ("internet skills", 0),
    ("PROGRAMMING", 1),
    ("b.tech 2020", 2),
    ("bxtech", None),
])
def test_classify_instruction(spark, text, kind):
    want = T.DEFAULT_INSTRUCTION if kind is None else T.INSTRUCTION_RULES[kind][1]
    assert _one(spark, T.classify_instruction, [text]) == [want]


def test_truncate_output_strips_unicode_space_and_caps(spark):
    vals = [" \t x y \n", " " + "z" * 700 + " ", "　 inner  space "]
    out = _one(spark, T.truncate_output, vals)
    assert out[0] == "x y"
    assert out[1] == "z" * 600
    assert out[2] == "inner  space"
    assert out == [v.strip()[:600] for v in vals]


@pytest.mark.parametrize("path, ext", [("B.TXT", "txt"), ("a.tar.gz", "gz"), ("cv.pdf.bak", "bak"), ("noext", "noext")])
def test_file_extension(spark, path, ext):
    assert _one(spark, T.file_extension, [path]) == [ext]


@pytest.mark.parametrize("size, label", [
    (0, "0 B"), (1023, "1023 B"), (1024, "1.00 KB"), (1536, "1.50 KB"), (1048576, "1.00 MB"),
    (5 * 1024 ** 3, "5120.00 MB"), (None, None),
])
def test_format_file_size(spark, size, label):
    assert _one(spark, T.format_file_size, [size], "bigint") == [label]


def test_document_id_is_uuid_shaped_and_stable(spark):
    ids = _one(spark, T.document_id, ["a" * 64, "a" * 64, "b" * 64])
    assert ids[0] == ids[1] != ids[2]
    parts = ids[0].split("-")
    assert [len(p) for p in parts] == [8, 4, 4, 4, 12] and all(c in "0123456789abcdef-" for c in ids[0])
