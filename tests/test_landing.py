"""Landing-zone readers and raw ingestion on hand-made files."""

import datetime as dt

import pytest

from strata.functions.pdf import PdfExtractionError, extract_pdf_text
from strata.plans import pipelines as P
from strata.sources import landing as L

T0 = dt.datetime(2026, 2, 1)

# A made-up minimal PDF for the tests.
PDF = (b"%PDF-1.4\n1 0 obj << /Type /Catalog >> endobj\n3 0 obj << /Length 40 >> stream\n"
       b"BT /F1 11 Tf (Hello \\(PDF\\) world) Tj ET\nendstream endobj\n"
       b"4 0 obj << /Length 30 >> stream\nBT [(Sec) -20 (ond)] TJ ET\nendstream endobj\ntrailer << >>\n%%EOF\n")


def _landing(spark, files):
    return spark.createDataFrame([(p, T0, len(b), bytearray(b)) for p, b in files], L.LANDING_SCHEMA)


FILES = [
    ("raw/a.txt", b"alpha"), ("raw/B.TXT", b"Beta"), ("raw/two words.txt", b"two words"),
    ("raw/ok.json", b'{"a": 1}'), ("raw/broken.json", b'{"a": '), ("raw/bytes.txt", b"a\xffb"),
    ("raw/bom.txt", b"\xef\xbb\xbfhi"), ("raw/pages.pdf", PDF), ("raw/corrupt.pdf", PDF[:40]),
    ("raw/spaces.txt", b"   "), ("raw/newline.txt", b"\n\n"), ("raw/empty.txt", b""),
    ("raw/notes.md", b"# notes"), ("raw/noextension", b"data"),
]


@pytest.mark.parametrize("commands, text", [
    (rb"(call (now) please) Tj", "call (now) please"), (rb"[(a (b (c))) -20 (d\))] TJ (e) Tj", "a (b (c))d)e"),
    (rb"/F1 12 Tf (x) Tj (no text) gs [(y) <4142> (z)]TJ", "xyz"), (rb"(Tj) Tj", "Tj"), (rb"() Tj", "")])
def test_pdf_strings(commands, text):
    """Made-up content streams."""
    assert extract_pdf_text(b"%PDF-1.4\nstream\n" + commands + b"\nendstream\n%%EOF") == text


def test_pdf_images_hold_no_text():
    """Made-up image bytes that look like the start of a string."""
    image = b"3 0 obj << /Subtype /Image /Width 9 >> stream\n\xeb(\xbd\x91\nendstream endobj\n"
    assert extract_pdf_text(b"%PDF-1.4\n" + image + b"%%EOF") == ""
    assert extract_pdf_text(b"%PDF-1.4\n" + image + b"4 0 obj << >> stream\n(text) Tj\nendstream endobj\n%%EOF") == "text"


def test_pdf_string_without_end():
    with pytest.raises(PdfExtractionError):
        extract_pdf_text(b"%PDF-1.4\nstream\n(never (closed) Tj\nendstream\n%%EOF")


def test_pdf_extractor():
    assert extract_pdf_text(PDF) == "Hello (PDF) world\nSecond"
    with pytest.raises(PdfExtractionError):
        extract_pdf_text(PDF[:40])


def test_read_by_format_and_decoding(spark):
    out = {r["file_path"]: r for r in L.read_by_format(_landing(spark, FILES)).collect()}
    assert set(out) == {"raw/a.txt", "raw/B.TXT", "raw/two words.txt", "raw/ok.json", "raw/broken.json",
                        "raw/bytes.txt", "raw/bom.txt", "raw/pages.pdf", "raw/corrupt.pdf", "raw/spaces.txt",
                        "raw/newline.txt"}
    assert out["raw/bytes.txt"]["content"] == "a�b"
    assert out["raw/bom.txt"]["content"] == "﻿hi"
    assert out["raw/broken.json"]["content"] == '{"a": '
    assert out["raw/pages.pdf"]["content"] == "Hello (PDF) world\nSecond"
    assert out["raw/corrupt.pdf"]["content"] is None and "truncated" in out["raw/corrupt.pdf"]["error"]


def test_ingest_raw_counts_rejects_and_keeps_old_table(spark, tmp_path):
    landing = _landing(spark, FILES)
    raw, rejects = str(tmp_path / "raw"), str(tmp_path / "rejects")
    rep = P.ingest_raw(landing, T0, raw, rejects)
    assert rep.counts == {"files_found": 13, "files_skipped": 2, "files_rejected": 2, "rows_written": 9}
    kept = {r["file_path"] for r in spark.read.parquet(raw).collect()}
    assert "raw/newline.txt" in kept and "raw/spaces.txt" not in kept and "raw/corrupt.pdf" not in kept
    reasons = {r["file_path"]: r["reason"] for r in spark.read.parquet(rejects).collect()}
    assert reasons == {"raw/spaces.txt": "blank_content", "raw/corrupt.pdf": "extraction_failed"}
    rep2 = P.ingest_raw(_landing(spark, [("raw/notes.md", b"x")]), T0, raw, rejects + "2")
    assert rep2.counts["rows_written"] == 0
    assert {r["file_path"] for r in spark.read.parquet(raw).collect()} == kept


def test_supplied_extractor_and_failures(spark):
    def extractor(data):
        if b"boom" in data:
            raise ValueError("cannot parse")
        return data.decode("latin-1").upper()

    landing = _landing(spark, [("x.pdf", b"ok text"), ("y.PDF", b"boom")])
    out = {r["file_path"]: (r["content"], r["error"]) for r in L.read_pdf_files(landing, extractor).collect()}
    assert out["x.pdf"] == ("OK TEXT", None)
    assert out["y.PDF"][0] is None and "cannot parse" in out["y.PDF"][1]
