"""Row-quality predicates for the raw, silver and gold layers.

Each predicate is defined once as a Column and reused by the filter, its rejects and
the pipelines, so Catalyst sees one condition and can push its null checks into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import text as T


def raw_row_ok() -> Column:
    """A raw row is usable when it has a path and content that is not only spaces.

    Only U+0020 is trimmed, so a text of line breaks or tabs passes; a blank path
    passes too (silver rejects it later).
    """
    return (
        F.col("file_path").isNotNull()
        & F.col("content").isNotNull()
        & (F.length(F.trim(F.col("content"))) > 0)
    )


def raw_reject_reason() -> Column:
    return (
        F.when(F.col("file_path").isNull(), F.lit("null_path"))
        .when(F.col("content").isNull(), F.lit("null_content"))
        .otherwise(F.lit("blank_content"))
    )


def raw_quality_filter(raw: DataFrame) -> DataFrame:
    """Keep raw rows with a path and non-blank content; columns unchanged."""
    return raw.where(raw_row_ok())


def raw_quality_rejects(raw: DataFrame) -> DataFrame:
    """The complement of the raw filter, each row with the first failing reason."""
    return raw.where(~F.coalesce(raw_row_ok(), F.lit(False))).withColumn("reason", raw_reject_reason())


def silver_row_ok() -> Column:
    return ~T.is_blank("file_path") & F.col("content").isNotNull()


def silver_quality_filter(raw: DataFrame) -> DataFrame:
    """Keep raw rows fit for silver (non-blank path, non-null content); trim the path."""
    return raw.where(silver_row_ok()).withColumn("file_path", F.trim("file_path"))


def gold_row_ok() -> Column:
    return ~T.is_blank("doc_id") & ~T.is_blank("file_path") & F.col("content").isNotNull()


def gold_quality_filter(silver: DataFrame) -> DataFrame:
    """Keep silver rows fit for chunking: non-blank id and path, non-null content."""
    return silver.where(gold_row_ok())


def chunkable_row_ok() -> Column:
    """Silver rows that yield chunks: the gold check plus some character above U+0020."""
    return gold_row_ok() & T.has_visible_char("content")


# Reference SQL (DuckDB) for the filters above, over the stored raw and silver tables.
RAW_ROW_OK_SQL = "file_path IS NOT NULL AND content IS NOT NULL AND length(trim(content, ' ')) > 0"

RAW_QUALITY_FILTER_SQL = "SELECT file_path, content, ingested_at FROM raw_docs WHERE " + RAW_ROW_OK_SQL

RAW_QUALITY_REJECTS_SQL = (
    "SELECT file_path, content, ingested_at, CASE WHEN file_path IS NULL THEN 'null_path' "
    "WHEN content IS NULL THEN 'null_content' ELSE 'blank_content' END AS reason "
    "FROM raw_docs WHERE NOT coalesce(" + RAW_ROW_OK_SQL + ", false)"
)

SILVER_QUALITY_FILTER_SQL = (
    "SELECT trim(file_path, ' ') AS file_path, content, ingested_at FROM raw_docs "
    "WHERE file_path IS NOT NULL AND length(trim(file_path, ' ')) > 0 AND content IS NOT NULL"
)

GOLD_ROW_OK_SQL = (
    "doc_id IS NOT NULL AND length(trim(doc_id, ' ')) > 0 AND file_path IS NOT NULL "
    "AND length(trim(file_path, ' ')) > 0 AND content IS NOT NULL"
)

GOLD_QUALITY_FILTER_SQL = "SELECT * FROM silver_docs WHERE " + GOLD_ROW_OK_SQL
