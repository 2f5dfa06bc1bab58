"""Document metadata: JSON validation, title/author/date extraction, language labels.

Language detection counts, per document, how many distinct stop words of each
language occur, with ``array_intersect`` on the token set, entirely inside Spark; no
shuffle and no Python. JSON validation is the one per-file Python helper (a strict
RFC 8259 parse), run in an Arrow-batched UDF.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from strata.functions import text as T
from strata.sources.landing import decode_utf8

# Common function words per language, used to label documents.
STOP_WORDS = {
    "en": ("the", "and", "of", "to", "in", "for", "with", "is", "on", "at", "by", "from", "as", "an",
           "this", "that", "are", "was", "be", "or", "it", "all", "using", "have", "not"),
    "fr": ("le", "la", "les", "des", "et", "est", "en", "du", "un", "une", "dans", "pour", "qui",
           "que", "sur", "pas", "au", "aux", "avec", "ce", "elle", "il", "par", "ou", "de"),
    "es": ("el", "la", "los", "las", "y", "es", "en", "del", "un", "una", "que", "por", "con",
           "para", "se", "no", "al", "lo", "como", "su", "sus", "pero", "de", "mas", "muy"),
    "de": ("der", "die", "das", "und", "ist", "nicht", "ein", "eine", "zu", "den", "dem", "mit",
           "von", "auf", "sich", "des", "im", "für", "auch", "es", "an", "werden", "aus", "bei", "nach"),
}
# Scripts recognised by their letters when a document has no stop-word evidence.
SCRIPT_LANGUAGES = (
    ("ru", r"\p{IsCyrillic}"), ("zh", r"\p{IsHan}"), ("ja", r"[\p{IsHiragana}\p{IsKatakana}]"),
    ("ar", r"\p{IsArabic}"),
)
UNKNOWN_LANGUAGE = "unknown"
MIN_STOP_WORDS = 2


def detect_language(docs: DataFrame, text_col: str = "content") -> DataFrame:
    """Label each document with the language whose stop words it uses most.

    Ties go to the earlier language in STOP_WORDS; with fewer than MIN_STOP_WORDS
    distinct stop words, a document is labelled by script (Cyrillic, Han, kana,
    Arabic) or 'unknown'.
    """
    toks = F.array_distinct(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{N}]+"))
    scored = docs.select("doc_id", text_col, toks.alias("_t"))
    hits = [F.size(F.array_intersect("_t", F.array(*[F.lit(w) for w in ws]))).alias("_n_" + lang)
            for lang, ws in STOP_WORDS.items()]
    scored = scored.select("doc_id", text_col, *hits)
    langs = list(STOP_WORDS)
    best = F.greatest(*[F.col("_n_" + l) for l in langs])
    label = None
    for lang in langs:
        cond = F.col("_n_" + lang) == best
        label = F.when(cond, F.lit(lang)) if label is None else label.when(cond, F.lit(lang))
    script = F.lit(UNKNOWN_LANGUAGE)
    for lang, pattern in reversed(SCRIPT_LANGUAGES):
        script = F.when(F.coalesce(F.col(text_col), F.lit("")).rlike(pattern), F.lit(lang)).otherwise(script)
    return scored.select(
        "doc_id",
        F.when(best >= MIN_STOP_WORDS, label).otherwise(script).alias("language"),
        best.cast("int").alias("evidence"),
    )


_MONTH = ("(?:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?|sept?(?:ember)?|"
          "oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)")
_DATE_PATTERNS = (
    r"\b(\d{4}-\d{2}-\d{2})\b",
    r"(?i)\b(%s\.? \d{1,2}, \d{4})\b" % _MONTH,
    r"(?i)\b(%s\.? \d{4})\b" % _MONTH,
    r"\b((?:19|20)\d{2})\b",
)


def document_metadata(raw: DataFrame) -> DataFrame:
    """Title, author and date of each raw document, from its text.

    title: the first non-blank line without markup (trimmed); author: an
    'Author:' or 'By' line, else a first line that looks like a person's name (two or
    three words of letters); date: the first ISO date, 'Month d, yyyy', 'Month yyyy' or
    four-digit year, in that order of preference.
    """
    # A tag ends a line, so the parts of a marked-up heading stay apart.
    content = F.regexp_replace(F.coalesce(F.col("content"), F.lit("")), r"</?[A-Za-z][^<>]*>", "\n")
    first_line = F.regexp_extract(content, r"^\s*([^\n\r]*\S)", 1)
    title = F.nullif(F.trim(first_line), F.lit(""))
    tagged = F.regexp_extract(content, r"(?im)^\s*(?:author|by)\s*[:\-]?\s+(\S[^\n\r]*?)\s*$", 1)
    name_like = F.when(first_line.rlike(r"^\p{L}[\p{L}'’\-]*(?: \p{L}[\p{L}'’\-]*){1,2}$"), F.trim(first_line))
    author = F.coalesce(F.nullif(tagged, F.lit("")), name_like)
    date = None
    for p in _DATE_PATTERNS:
        d = F.nullif(F.regexp_extract(content, p, 1), F.lit(""))
        date = d if date is None else F.coalesce(date, d)
    return raw.where(F.col("file_path").isNotNull()).select("file_path", title.alias("title"), author.alias("author"),
                                                            date.alias("date"))


_JSON_RESULT = StructType([StructField("valid", BooleanType()), StructField("top_keys", ArrayType(StringType()))])


def _reject_constant(name):
    raise ValueError("not JSON: %s" % name)


_STRING = r'"(?:[^"\\]|\\.)*"'
_INNERMOST = re.compile(_STRING + r'|([\[{](?:[^\[\]{}"]|' + _STRING + r')*[\]}])', re.S)


def _flattened(body):
    """A deeply nested text with every valid container below the top replaced by 0."""
    def inner(m):
        if m.group(1) is None or m.end() - m.start() == len(m.string):
            return m.group()
        json.loads(m.group(1), parse_constant=_reject_constant)
        return " 0 "

    while True:
        flatter = _INNERMOST.sub(inner, body).strip(" \t\n\r")
        if flatter == body:
            return body
        body = flatter


def _json_info(text):
    """(valid, sorted distinct top-level keys or None) under a strict RFC 8259 parse."""
    if text is None:
        return False, None
    if text.startswith("\ufeff"):
        text = text[1:]
    body = text.strip(" \t\n\r")
    if not body:
        return False, None
    captured = []

    def hook(items):
        captured.append([k for k, _ in items])
        return dict(items)

    try:
        try:
            value = json.loads(body, object_pairs_hook=hook, parse_constant=_reject_constant)
        except RecursionError:
            value = json.loads(_flattened(body), object_pairs_hook=hook, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None
    if isinstance(value, dict):
        # Half of a surrogate pair is legal in JSON, but no column can hold it.
        return True, sorted({k.encode("utf-8", "replace").decode("utf-8") for k in captured[-1]})
    return True, None


def parse_json_documents(landing: DataFrame) -> DataFrame:
    """Non-empty '.json' landing files: whether the text is one JSON value and its top keys."""

    @F.pandas_udf(_JSON_RESULT)
    def _parse(texts: pd.Series) -> pd.DataFrame:
        valid, keys = [], []
        for t in texts:
            v, k = _json_info(t)
            valid.append(v)
            keys.append(k)
        return pd.DataFrame({"valid": valid, "top_keys": keys})

    files = landing.where((F.col("length") > 0) & (T.file_extension("path") == "json"))
    parsed = files.select("path", _parse(decode_utf8(F.col("content"))).alias("_j"))
    return parsed.select("path", F.col("_j.valid").alias("valid"), F.col("_j.top_keys").alias("top_keys"))
