"""A small PDF text extractor for uncompressed, text-only PDF files.

It reads the literal strings shown by ``Tj`` and ``TJ`` operators in each content
stream, in file order, one line per stream; images hold no text. It raises on files without a PDF header
or an end-of-file marker in the last 1,024 bytes, where PDF readers look for it
(truncated uploads), on strings that do not end and on compressed content streams,
which it cannot read. Deployments with a full PDF library pass their own extractor instead; any
``bytes -> str`` callable works.
"""

from __future__ import annotations

import re

_STREAM = re.compile(rb"stream\r?\n(.*?)\r?\nendstream", re.S)
_IMAGE = re.compile(rb"/Subtype\s*/Image\b")
#: The start of a string, a whole hexadecimal string, or an operator.
_TOKEN = re.compile(rb"\(|<[0-9A-Fa-f\s]*>|[A-Za-z'\"*]+")
_PARENTHESIS = re.compile(rb"\\.|[()]", re.S)
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f",
            b"(": b"(", b")": b")", b"\\": b"\\"}


class PdfExtractionError(ValueError):
    """The bytes are not a PDF this extractor can read."""


def _unescape(s: bytes) -> bytes:
    out = bytearray()
    i = 0
    while i < len(s):
        c = s[i:i + 1]
        if c == b"\\" and i + 1 < len(s):
            nxt = s[i + 1:i + 2]
            if nxt in _ESCAPES:
                out += _ESCAPES[nxt]
                i += 2
                continue
            m = re.match(rb"[0-7]{1,3}", s[i + 1:i + 4])
            if m:
                out.append(int(m.group(0), 8) & 0xFF)
                i += 1 + len(m.group(0))
                continue
            if nxt in (b"\n", b"\r"):
                i += 2
                continue
            out += nxt
            i += 2
            continue
        out += c
        i += 1
    return bytes(out)


def _string_end(stream: bytes, start: int) -> int:
    """Where the string that begins at `start` ends; parentheses inside it may nest."""
    depth = 1
    for m in _PARENTHESIS.finditer(stream, start):
        depth += {b"(": 1, b")": -1}.get(m.group(), 0)
        if depth == 0:
            return m.start()
    raise PdfExtractionError("a text string does not end")


def _shown_strings(stream: bytes) -> list[bytes]:
    """The strings that Tj and TJ operators of a content stream show; those of other operators are no text."""
    shown, waiting, at = [], [], 0
    while m := _TOKEN.search(stream, at):
        at = m.end()
        if m.group() == b"(":
            end = _string_end(stream, at)
            waiting.append(_unescape(stream[at:end]))
            at = end + 1
        elif not m.group().startswith(b"<"):
            shown += waiting if m.group() in (b"Tj", b"TJ") else []
            waiting = []
    return shown


def extract_pdf_text(data: bytes) -> str:
    """Text of every content stream of a simple PDF, streams separated by a line break."""
    if data is None:
        raise PdfExtractionError("no bytes")
    data = bytes(data)
    if not data.startswith(b"%PDF-"):
        raise PdfExtractionError("missing %PDF header")
    if b"%%EOF" not in data[-1024:]:
        raise PdfExtractionError("truncated file: no %%EOF marker")
    if b"/FlateDecode" in data or b"/ObjStm" in data:
        raise PdfExtractionError("compressed streams are not supported")
    lines = []
    for block in _STREAM.finditer(data):
        dictionary = data[data.rfind(b"obj", 0, block.start()) + 3:block.start()]
        if _IMAGE.search(dictionary):
            continue
        parts = _shown_strings(block.group(1))
        if parts:
            lines.append(b"".join(parts).decode("utf-8", errors="replace"))
    return "\n".join(lines)
