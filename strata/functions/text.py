"""Column expressions for text: cleaning, hashing, ids, query rewriting, export text.

Every function maps Columns to a Column built from Spark's own expressions, so it
stays inside whole-stage code generation and can be pushed through the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Filler phrases removed from search questions, each matched between word boundaries.
QUERY_FILLER_PHRASES = (
    "tell me", "about", "explain", "what", "were", "can you", "give",
    "details", "information", "please", "describe", "do you know",
)

# Word used when nothing is left of a question after rewriting.
DEFAULT_QUERY = "default"

# Instruction rules for training records: keywords (case-insensitive substrings) and
# the instruction they select, checked in this order; the first match wins.
INSTRUCTION_RULES = (
    (("experience", "intern", "worked"), "Summarize the professional work experience in this text:"),
    (("skills", "technical", "programming"), "Extract all technical skills mentioned in this text:"),
    (("education", "university", "b.tech"), "Summarize the academic background contained in the text:"),
)
DEFAULT_INSTRUCTION = "Provide a clear and concise summary of the following text:"

# Longest training target, in characters.
OUTPUT_MAX_CHARS = 600

# Supported landing file extensions.
SUPPORTED_EXTENSIONS = ("pdf", "txt", "json")

# Whitespace stripped from training targets: Unicode White_Space plus the four
# information separators U+001C..U+001F, the set Python's str.strip() removes.
_UNICODE_SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and line breaks stay)."""
    return F.trim(_col(c))


def is_blank(c) -> Column:
    """True when the value is null or empty after trimming spaces."""
    c = _col(c)
    return c.isNull() | (F.length(F.trim(c)) == 0)


def has_visible_char(c) -> Column:
    """True when the text holds some character above U+0020."""
    return F.coalesce(_col(c).rlike(r"[^\x{00}-\x{20}]"), F.lit(False))


def clean_text(c) -> Column:
    """Normalise document text for silver.

    In order: null becomes ''; every control character, every '<' through the next
    '>', and every literal '&nbsp;' become a space; whitespace runs collapse to one
    space; the text is lower-cased and trimmed of spaces. U+00A0 and other entities
    survive, and the function is not idempotent ('&NBSP;' only matches after lower-casing
    on a second pass). Content hashes depend on this exact order.
    """
    c = F.coalesce(_col(c), F.lit(""))
    c = F.regexp_replace(c, r"\p{Cntrl}", " ")
    c = F.regexp_replace(c, r"<[^>]*>", " ")
    c = F.regexp_replace(c, r"&nbsp;", " ")
    c = F.regexp_replace(c, r"\s+", " ")
    return F.trim(F.lower(c))


def content_hash(c) -> Column:
    """Lower-case hex SHA-256 of the text encoded as UTF-8."""
    return F.sha2(_col(c), 256)


def uuid_from_hex(hex_col) -> Column:
    """Format the first 32 hex digits of a digest as an 8-4-4-4-12 UUID-shaped string."""
    h = _col(hex_col)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def document_id(content_hash_col) -> Column:
    """Stable document id: a function of the content hash alone, so reruns keep it."""
    return uuid_from_hex(F.sha2(F.concat(F.lit("doc:"), _col(content_hash_col)), 256))


def chunk_id(doc_id_col, chunk_size: int, chunk_index_col) -> Column:
    """Stable chunk id: a function of (doc_id, chunk size, chunk index)."""
    key = F.concat_ws(":", _col(doc_id_col), F.lit(str(chunk_size)), _col(chunk_index_col).cast("string"))
    return uuid_from_hex(F.sha2(key, 256))


def file_extension(path_col) -> Column:
    """Lower-cased text after the last '.', or the whole path when it has none."""
    return F.lower(F.substring_index(_col(path_col), ".", -1))


def key_extension(key_col) -> Column:
    """Lower-cased text after the last '.' of an object key, or '' without a '.'."""
    k = _col(key_col)
    return F.when(F.instr(k, ".") > 0, F.lower(F.substring_index(k, ".", -1))).otherwise(F.lit(""))


def is_supported_extension(ext_col) -> Column:
    return _col(ext_col).isin(*SUPPORTED_EXTENSIONS)


def rewrite_query(c, phrases=QUERY_FILLER_PHRASES, default: str = DEFAULT_QUERY) -> Column:
    """Compact search text: lower-case, drop filler phrases, keep only [a-z0-9 ].

    The filler phrases are removed between Unicode word boundaries; every other
    character outside [a-z0-9 ] becomes a space; space runs collapse; an empty
    result becomes `default`. A null question stays null.
    """
    c = _col(c)
    alternation = "|".join(phrases)
    x = F.lower(c)
    x = F.regexp_replace(x, r"(?U)\b(" + alternation + r")\b", "")
    x = F.regexp_replace(x, r"[^a-z0-9 ]", " ")
    x = F.trim(F.regexp_replace(x, r" +", " "))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(x == "", F.lit(default)).otherwise(x)
    )


def classify_instruction(c, rules=INSTRUCTION_RULES, default: str = DEFAULT_INSTRUCTION) -> Column:
    """Pick an instruction by case-insensitive keyword substrings; the first rule wins."""
    low = F.lower(_col(c))
    expr = None
    for keywords, instruction in rules:
        cond = None
        for kw in keywords:
            hit = F.instr(low, kw) > 0
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(instruction)) if expr is None else expr.when(cond, F.lit(instruction))
    return expr.otherwise(F.lit(default))


def strip_unicode_space(c) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, breaks, U+00A0, ...)."""
    return F.regexp_replace(_col(c), "^" + _UNICODE_SPACE + "+|" + _UNICODE_SPACE + "+$", "")


def truncate_output(c, max_chars: int = OUTPUT_MAX_CHARS) -> Column:
    """Training target text: stripped of outer Unicode whitespace, then capped."""
    return F.substring(strip_unicode_space(c), 1, max_chars)


def format_file_size(size_col) -> Column:
    """'<n> B' below 1 KiB, else '<x.xx> KB' below 1 MiB, else '<x.xx> MB'."""
    s = _col(size_col).cast("long")
    kb = F.format_string("%.2f KB", F.round(s / F.lit(1024.0), 2))
    mb = F.format_string("%.2f MB", F.round(s / F.lit(1048576.0), 2))
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < 1024, F.concat(s.cast("string"), F.lit(" B")))
        .when(s < 1048576, kb)
        .otherwise(mb)
    )


def preview(c, n_chars: int = 200) -> Column:
    """First `n_chars` code points of a text; null stays null."""
    return F.substring(_col(c), 1, n_chars)
