"""Document transforms: raw to silver (clean, hash, deduplicate, enrich) and silver to gold
(pick the current version of each document, cut it into chunks, add lineage).

All of it is built from Spark expressions and windows. Deduplication uses a
``row_number() == 1`` filter, which Spark plans as a partial ``WindowGroupLimit`` before
the shuffle, so a content hash repeated under thousands of paths (a template file) is
cut down to one row per map task before it is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import text as T
from strata.operators import quality as Q

CHUNK_SIZE = 500
DEFAULT_SOURCE_LABEL = "doc-etl"
LANGUAGE_PLACEHOLDER = "unknown"

SILVER_COLUMNS = (
    "doc_id", "file_path", "content", "ingested_at", "content_hash",
    "silver_timestamp", "source_system", "language",
)
GOLD_COLUMNS = (
    "chunk_id", "doc_id", "file_path", "chunk_text", "chunk_index",
    "content_hash", "ingested_at", "gold_timestamp",
)

# Windows of tokens for overlapping chunks.
WINDOW_TOKENS = 512
WINDOW_OVERLAP = 50
_NON_SPACE_RUN = r"[^\p{IsWhite_Space}\x{1C}-\x{1F}]+"


def _ts(run_ts) -> F.Column:
    if isinstance(run_ts, dt.datetime):
        return F.lit(run_ts).cast("timestamp")
    return F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()


def clean_documents(raw: DataFrame) -> DataFrame:
    """One row per raw row: file_path, ingested_at and the cleaned content."""
    return raw.select("file_path", "ingested_at", T.clean_text("content").alias("cleaned"))


def drop_empty_content(raw: DataFrame) -> DataFrame:
    """Cleaned raw rows with non-null content whose cleaned text is non-empty."""
    return (
        raw.where(F.col("content").isNotNull())
        .select("file_path", "ingested_at", T.clean_text("content").alias("cleaned"))
        .where(F.length("cleaned") > 0)
    )


def hash_documents(raw: DataFrame) -> DataFrame:
    """Non-empty cleaned raw rows with their content hash (file_path untouched)."""
    return (
        drop_empty_content(raw)
        .select("file_path", "ingested_at", T.content_hash("cleaned").alias("content_hash"))
    )


def hashed_silver_candidates(raw: DataFrame) -> DataFrame:
    """Raw rows that pass the silver check, cleaned and hashed (path trimmed)."""
    return (
        Q.silver_quality_filter(raw)
        .select("file_path", "ingested_at", T.clean_text("content").alias("content"))
        .where(F.length("content") > 0)
        .withColumn("content_hash", T.content_hash("content"))
    )


def dedupe_latest(raw: DataFrame) -> DataFrame:
    """One row per content hash: the latest ingested_at, ties to the smallest path.

    Output columns: content_hash, file_path (trimmed), ingested_at, content (cleaned).
    The choice is a total order on the rows of a hash, so it does not depend on row
    order or partitioning.
    """
    w = Window.partitionBy("content_hash").orderBy(F.desc("ingested_at"), F.asc("file_path"))
    return (
        hashed_silver_candidates(raw)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("content_hash", "file_path", "ingested_at", "content")
    )


def enrich_silver(deduped: DataFrame, run_ts=None, label: str = DEFAULT_SOURCE_LABEL) -> DataFrame:
    """Add the id, processing time, source label and language placeholder, in silver order."""
    return deduped.select(
        T.document_id("content_hash").alias("doc_id"),
        "file_path",
        "content",
        "ingested_at",
        "content_hash",
        _ts(run_ts).alias("silver_timestamp"),
        F.lit(label).alias("source_system"),
        F.lit(LANGUAGE_PLACEHOLDER).alias("language"),
    )


def raw_to_silver(raw: DataFrame, run_ts=None, label: str = DEFAULT_SOURCE_LABEL) -> DataFrame:
    """Validate, clean, hash, deduplicate and enrich a raw table into silver rows."""
    return enrich_silver(dedupe_latest(raw), run_ts, label)


def duplicate_content_report(raw: DataFrame) -> DataFrame:
    """Content hashes held by two or more raw rows, their paths and the copy kept.

    One aggregation: the kept path is the minimum of (newest first, then path), which
    Spark combines map-side, so a hash repeated under many paths never meets in one
    task as whole rows.
    """
    cand = hashed_silver_candidates(raw).select(
        "content_hash", "file_path",
        F.struct((-F.unix_micros("ingested_at")).alias("age"), F.col("file_path").alias("p")).alias("_order"),
    )
    return (
        cand.groupBy("content_hash")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("file_path")).alias("paths"),
            F.min("_order").getField("p").alias("kept_path"),
        )
        .where(F.col("n_rows") >= 2)
    )


def current_documents(silver: DataFrame) -> DataFrame:
    """The silver rows that become gold: chunkable rows, one per doc_id.

    A doc_id appended by several runs keeps its row with the latest silver_timestamp,
    ties to the smallest content_hash.
    """
    w = Window.partitionBy("doc_id").orderBy(F.desc("silver_timestamp"), F.asc("content_hash"))
    return (
        silver.where(Q.chunkable_row_ok())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def chunk_documents(docs: DataFrame, chunk_size: int = CHUNK_SIZE, text_col: str = "content") -> DataFrame:
    """One row per consecutive `chunk_size`-code-point slice of the text, from index 0.

    No overlap, trimming or word boundaries; the last slice may be shorter; a
    character outside the Basic Multilingual Plane counts as one. Other columns of
    `docs` are carried along, minus the text column.
    """
    others = [c for c in docs.columns if c != text_col]
    pattern = "(?s).{1,%d}" % chunk_size
    return docs.select(
        *others,
        F.posexplode(F.regexp_extract_all(F.col(text_col), F.lit(pattern), 0)).alias("chunk_index", "chunk_text"),
    ).withColumn("chunk_index", F.col("chunk_index").cast("int"))


def silver_to_gold(silver: DataFrame, run_ts=None, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Validate silver, chunk the current version of each document, add lineage."""
    docs = current_documents(silver).select("doc_id", "file_path", "content", "content_hash", "ingested_at")
    chunks = chunk_documents(docs, chunk_size)
    return chunks.select(
        T.chunk_id("doc_id", chunk_size, "chunk_index").alias("chunk_id"),
        "doc_id", "file_path", "chunk_text", "chunk_index", "content_hash", "ingested_at",
        _ts(run_ts).alias("gold_timestamp"),
    )


def overlapping_chunks(docs: DataFrame, window: int = WINDOW_TOKENS, overlap: int = WINDOW_OVERLAP,
                       text_col: str = "content") -> DataFrame:
    """Windows of `window` whitespace-separated tokens, each overlapping the previous by `overlap`.

    Window i holds tokens [i*(window-overlap), i*(window-overlap)+window); a document of
    n >= 1 tokens has max(1, ceil((n - overlap) / (window - overlap))) windows.
    """
    step = window - overlap
    toks = docs.select("doc_id", F.regexp_extract_all(F.col(text_col), F.lit(_NON_SPACE_RUN), 0).alias("_tok"))
    toks = toks.withColumn("_n", F.size("_tok")).where(F.col("_n") >= 1)
    n_windows = F.greatest(F.lit(1), F.ceil((F.col("_n") - overlap) / F.lit(float(step))).cast("int"))
    # Windows are built inside one array expression and then exploded, so the token
    # array of a long document is not copied into every window row.
    def one(i):
        part = F.slice(F.col("_tok"), i * step + 1, window)
        return F.struct(
            i.cast("int").alias("chunk_index"),
            F.array_join(part, " ").alias("chunk_text"),
            F.size(part).cast("int").alias("token_count"),
        )

    windows = toks.select("doc_id", F.explode(F.transform(F.sequence(F.lit(0), n_windows - 1), one)).alias("_w"))
    return windows.select("doc_id", "_w.chunk_index", "_w.chunk_text", "_w.token_count")


def dedupe_gold_chunks(gold: DataFrame) -> DataFrame:
    """One gold row per (doc_id, chunk_index): the latest gold_timestamp, ties to the smallest chunk_id."""
    w = Window.partitionBy("doc_id", "chunk_index").orderBy(F.desc("gold_timestamp"), F.asc("chunk_id"))
    return (
        gold.where(F.col("doc_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*GOLD_COLUMNS)
    )


def gold_completeness_check(silver: DataFrame, gold: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Per current silver document: expected chunks, distinct chunk indexes present, complete flag."""
    docs = current_documents(silver).select(
        "doc_id", F.ceil(F.length("content") / F.lit(float(chunk_size))).cast("int").alias("expected")
    )
    present = (
        gold.where(F.col("doc_id").isNotNull())
        .select("doc_id", "chunk_index").distinct()
        .groupBy("doc_id")
        .agg(
            F.count("chunk_index").cast("int").alias("present"),
            F.min("chunk_index").alias("_lo"),
            F.max("chunk_index").alias("_hi"),
        )
    )
    out = docs.join(present, "doc_id", "left")
    present_n = F.coalesce(F.col("present"), F.lit(0))
    complete = (present_n == F.col("expected")) & (
        (F.col("expected") == 0) | ((F.col("_lo") == 0) & (F.col("_hi") == F.col("expected") - 1))
    )
    return out.select("doc_id", "expected", present_n.alias("present"), complete.alias("complete"))


def assign_ids(silver: DataFrame) -> DataFrame:
    """One stable, UUID-shaped key per distinct non-null content hash."""
    return (
        silver.where(F.col("content_hash").isNotNull())
        .select("content_hash").distinct()
        .select("content_hash", T.document_id("content_hash").alias("doc_key"))
    )


# Reference SQL (DuckDB) for the transforms above.
CLEAN_SQL = (
    "trim(lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce({x}, ''), "
    "'[[:cntrl:]]', ' ', 'g'), '<[^>]*>', ' ', 'g'), '&nbsp;', ' ', 'g'), '\\s+', ' ', 'g')), ' ')"
)
UUID_SQL = "concat_ws('-', substr({h}, 1, 8), substr({h}, 9, 4), substr({h}, 13, 4), substr({h}, 17, 4), substr({h}, 21, 12))"
DOCUMENT_ID_SQL = UUID_SQL.format(h="sha256('doc:' || {c})")

CLEAN_TEXT_SQL = "SELECT file_path, ingested_at, %s AS cleaned FROM raw_docs" % CLEAN_SQL.format(x="content")

DROP_EMPTY_CONTENT_SQL = (
    "SELECT * FROM (SELECT file_path, ingested_at, %s AS cleaned FROM raw_docs WHERE content IS NOT NULL) "
    "WHERE length(cleaned) > 0" % CLEAN_SQL.format(x="content")
)

CONTENT_HASH_SQL = (
    "SELECT file_path, ingested_at, sha256(cleaned) AS content_hash FROM (%s)" % DROP_EMPTY_CONTENT_SQL
)

HASHED_CANDIDATES_SQL = (
    "SELECT *, sha256(content) AS content_hash FROM (SELECT trim(file_path, ' ') AS file_path, ingested_at, "
    "%s AS content FROM raw_docs WHERE file_path IS NOT NULL AND length(trim(file_path, ' ')) > 0 "
    "AND content IS NOT NULL) WHERE length(content) > 0" % CLEAN_SQL.format(x="content")
)

DEDUPE_LATEST_SQL = (
    "SELECT content_hash, file_path, ingested_at, content FROM (SELECT *, row_number() OVER "
    "(PARTITION BY content_hash ORDER BY ingested_at DESC, file_path) AS rn FROM (%s)) WHERE rn = 1"
    % HASHED_CANDIDATES_SQL
)

DUPLICATE_CONTENT_REPORT_SQL = (
    "SELECT content_hash, count(*) AS n_rows, list_sort(list_distinct(list(file_path))) AS paths, "
    "(list(file_path ORDER BY ingested_at DESC, file_path))[1] AS kept_path FROM (%s) "
    "GROUP BY content_hash HAVING count(*) >= 2" % HASHED_CANDIDATES_SQL
)

# Current documents of all files and their chunks, when every run of raw_docs has been applied.
REPLACE_CHANGED_DOCUMENTS_SQL = (
    "WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY ingested_at DESC, content_hash) AS rn "
    "FROM (%s)) WHERE rn = 1), h AS (SELECT * EXCLUDE (n) FROM (SELECT *, row_number() OVER (PARTITION BY content_hash "
    "ORDER BY ingested_at DESC, file_path) AS n FROM f) WHERE n = 1) "
    "SELECT %s AS doc_id, file_path, CAST(i AS INTEGER) AS chunk_index, substring(content, CAST(i * 500 + 1 AS BIGINT), 500) AS chunk_text, "
    "content_hash, ingested_at FROM (SELECT *, unnest(range(0, CAST(ceil(length(content) / 500.0) AS BIGINT))) AS i FROM h)"
    % (HASHED_CANDIDATES_SQL, DOCUMENT_ID_SQL.format(c="content_hash"))
)

ASSIGN_IDS_SQL = (
    "SELECT content_hash, %s AS doc_key FROM (SELECT DISTINCT content_hash FROM silver_docs "
    "WHERE content_hash IS NOT NULL)" % DOCUMENT_ID_SQL.format(c="content_hash")
)

CURRENT_DOCUMENTS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY "
    "silver_timestamp DESC, content_hash) AS rn FROM silver_docs WHERE doc_id IS NOT NULL "
    "AND length(trim(doc_id, ' ')) > 0 AND file_path IS NOT NULL AND length(trim(file_path, ' ')) > 0 "
    "AND content IS NOT NULL AND regexp_matches(content, '[^\\x00-\\x20]')) WHERE rn = 1"
)

CHUNK_TEXT_SQL = (
    "SELECT doc_id, CAST(i AS INTEGER) AS chunk_index, substring(content, CAST(i * 500 + 1 AS BIGINT), 500) AS chunk_text "
    "FROM (SELECT doc_id, content, unnest(range(0, CAST(ceil(length(content) / 500.0) AS BIGINT))) AS i "
    "FROM (%s))" % CURRENT_DOCUMENTS_SQL
)

GOLD_COMPLETENESS_CHECK_SQL = (
    "WITH d AS (SELECT doc_id, CAST(ceil(length(content) / 500.0) AS INTEGER) AS expected FROM (%s)), "
    "p AS (SELECT doc_id, count(DISTINCT chunk_index) AS present, min(chunk_index) AS lo, max(chunk_index) AS hi "
    "FROM gold_chunks WHERE doc_id IS NOT NULL GROUP BY doc_id) "
    "SELECT d.doc_id, d.expected, CAST(coalesce(p.present, 0) AS INTEGER) AS present, "
    "coalesce(coalesce(p.present, 0) = d.expected AND p.lo = 0 AND p.hi = d.expected - 1, false) AS complete "
    "FROM d LEFT JOIN p USING (doc_id)" % CURRENT_DOCUMENTS_SQL
)

DEDUPE_GOLD_CHUNKS_SQL = (
    "SELECT chunk_id, doc_id, file_path, chunk_text, chunk_index, content_hash, ingested_at, gold_timestamp "
    "FROM (SELECT *, row_number() OVER (PARTITION BY doc_id, chunk_index ORDER BY gold_timestamp DESC, chunk_id) "
    "AS rn FROM gold_chunks WHERE doc_id IS NOT NULL) WHERE rn = 1"
)

OVERLAPPING_CHUNKS_SQL = (
    "WITH t AS (SELECT doc_id, regexp_extract_all(content, '[^\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}"
    "\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+') AS tok FROM (%s)), "
    "w AS (SELECT doc_id, tok, unnest(range(0, greatest(1, CAST(ceil((len(tok) - 50) / 462.0) AS BIGINT)))) AS i "
    "FROM t WHERE len(tok) >= 1) "
    "SELECT doc_id, CAST(i AS INTEGER) AS chunk_index, array_to_string(tok[i * 462 + 1 : i * 462 + 512], ' ') AS chunk_text, "
    "CAST(len(tok[i * 462 + 1 : i * 462 + 512]) AS INTEGER) AS token_count FROM w" % CURRENT_DOCUMENTS_SQL
)
