"""Readers for the landing zone: a listing of files with their bytes.

A landing DataFrame has the columns of Spark's ``binaryFile`` source, renamed:
``path, modification_time, length, content``. ``read_landing`` produces it from a
folder; any table with those columns (for example a stored snapshot of the landing
zone) works the same. Text and JSON are decoded by Spark itself; only PDF extraction
calls Python, through an Arrow-batched UDF on the executors, and a failing file is
recorded with its error instead of failing the job.
"""

from __future__ import annotations

from typing import Callable, Optional

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.functions import text as T
from strata.functions.pdf import extract_pdf_text

Extractor = Callable[[bytes], str]

LANDING_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def read_landing(spark: SparkSession, folder: str, recursive: bool = False,
                 ignore_corrupt: bool = False, ignore_missing: bool = False) -> DataFrame:
    """Every file directly under `folder` (or below it with `recursive`) as landing rows.

    Spark's file source never lists empty files or names starting with '_' or '.'.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if ignore_corrupt:
        reader = reader.option("ignoreCorruptFiles", "true")
    if ignore_missing:
        reader = reader.option("ignoreMissingFiles", "true")
    df = reader.load(folder if recursive else folder.rstrip("/") + "/*")
    return df.select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def list_landing(landing: DataFrame) -> DataFrame:
    """The listing only: path, size and modification time (no bytes are read)."""
    return landing.select("path", "length", "modification_time")


def with_extension(landing: DataFrame) -> DataFrame:
    return landing.withColumn("extension", T.file_extension("path"))


def decode_utf8(content: Column) -> Column:
    """Bytes as UTF-8 text; each invalid sequence becomes U+FFFD, a byte-order mark stays."""
    return F.make_valid_utf8(content.cast("string"))


def file_extensions(landing: DataFrame) -> DataFrame:
    return landing.select("path", T.file_extension("path").alias("extension"))


def filter_supported_files(landing: DataFrame) -> DataFrame:
    """Non-empty landing files with their extension and whether it is supported."""
    return (
        landing.where(F.col("length") > 0)
        .select("path", T.file_extension("path").alias("extension"))
        .withColumn("supported", T.is_supported_extension("extension"))
    )


def file_size_limit(landing: DataFrame, max_bytes: int) -> DataFrame:
    """Supported landing files and whether their size is within (0, max_bytes]."""
    return (
        landing.where(T.is_supported_extension(T.file_extension("path")))
        .select("path", "length", ((F.col("length") <= F.lit(max_bytes)) & (F.col("length") > 0)).alias("accepted"))
    )


def _of_extension(landing: DataFrame, ext: str) -> DataFrame:
    return landing.where((F.col("length") > 0) & (T.file_extension("path") == ext))


def read_text_files(landing: DataFrame, extension: str = "txt") -> DataFrame:
    """One row per non-empty file of the extension: file_path and its decoded text."""
    return _of_extension(landing, extension).select(
        F.col("path").alias("file_path"), decode_utf8(F.col("content")).alias("content")
    )


def read_json_files(landing: DataFrame) -> DataFrame:
    """JSON files read exactly like text: the JSON is not parsed."""
    return read_text_files(landing, "json")


_PDF_RESULT = StructType([StructField("content", StringType()), StructField("error", StringType())])


def pdf_text_column(content: Column, extractor: Optional[Extractor] = None, is_pdf: Optional[Column] = None) -> Column:
    """Struct(content, error) from a supplied `bytes -> str` extractor, per file.

    Runs as an Arrow-batched pandas UDF; the extractor is called once per file, and an
    exception becomes the error text with a null content. Rows where `is_pdf` is false
    give nulls without a call.
    """
    fn = extractor or extract_pdf_text

    @F.pandas_udf(_PDF_RESULT)
    def _extract(blobs: pd.Series, wanted: pd.Series) -> pd.DataFrame:
        texts, errors = [], []
        for b, call in zip(blobs, wanted):
            if not call:
                texts.append(None)
                errors.append(None)
                continue
            try:
                t = fn(bytes(b) if b is not None else None)
                if t is not None:
                    t.encode("utf-8")  # text that cannot be stored is this file's failure, not the job's
                texts.append(t)
                errors.append(None)
            except Exception as e:
                texts.append(None)
                errors.append("%s: %s" % (type(e).__name__, e) if str(e) else type(e).__name__)
        return pd.DataFrame({"content": texts, "error": errors})

    return _extract(content, F.lit(True) if is_pdf is None else is_pdf)


def read_pdf_files(landing: DataFrame, extractor: Optional[Extractor] = None) -> DataFrame:
    """One row per non-empty PDF: file_path, extracted content (null on failure) and error."""
    pdfs = _of_extension(landing, "pdf").select("path", "content")
    out = pdfs.select(F.col("path").alias("file_path"), pdf_text_column(F.col("content"), extractor).alias("_r"))
    return out.select("file_path", F.col("_r.content").alias("content"), F.col("_r.error").alias("error"))


def read_by_format(landing: DataFrame, extractor: Optional[Extractor] = None) -> DataFrame:
    """All supported non-empty files in one table: file_path, format, content, error.

    Text and JSON go through Spark's decoder; PDFs through the extractor, which gets no
    bytes of other files. The file bytes are scanned once.
    """
    is_pdf = F.col("format") == "pdf"
    files = landing.where(F.col("length") > 0).withColumn("format", T.file_extension("path")).where(F.col("format").isin("txt", "json", "pdf"))
    read = files.withColumn("_pdf", pdf_text_column(F.when(is_pdf, F.col("content")), extractor, is_pdf))
    return read.select(
        F.col("path").alias("file_path"), "format",
        F.when(is_pdf, F.col("_pdf.content")).otherwise(decode_utf8(F.col("content"))).alias("content"),
        F.col("_pdf.error").alias("error"),
    )


# Reference SQL (DuckDB) for the listing-only queries.
EXTENSION_SQL = "lower(regexp_extract(path, '[^.]*$'))"
FILE_EXTENSION_SQL = "SELECT path, %s AS extension FROM landing_files" % EXTENSION_SQL
FILTER_SUPPORTED_FILES_SQL = (
    "SELECT path, %s AS extension, %s IN ('pdf', 'txt', 'json') AS supported FROM landing_files WHERE length > 0"
    % (EXTENSION_SQL, EXTENSION_SQL)
)
FILE_SIZE_LIMIT_SQL = (
    "SELECT path, length, length <= 10485760 AND length > 0 AS accepted FROM landing_files "
    "WHERE %s IN ('pdf', 'txt', 'json')" % EXTENSION_SQL
)
