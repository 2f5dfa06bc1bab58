"""Reading stored layers (raw, silver, gold, embedding batches)."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet", tolerant: bool = False,
               schema: Optional[str] = None) -> DataFrame:
    """The current contents of a stored layer.

    With `tolerant`, data files that vanish between listing and reading, or that cannot
    be decoded, are skipped instead of failing the scan. That hides data loss, so it is
    opt-in.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if tolerant:
        reader = reader.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
    return reader.load(path)


EMBEDDING_BATCH_SCHEMA = (
    "chunk_id string, doc_id string, file_path string, chunk_text string, chunk_index int, "
    "content_hash string, ingested_at timestamp, gold_timestamp timestamp, embedding array<float>, "
    "embedding_timestamp timestamp"
)


def read_embedding_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every Parquet batch directly under `folder`, as one DataFrame.

    One multi-file read with a fixed schema; files in subfolders are not read.
    """
    return spark.read.schema(EMBEDDING_BATCH_SCHEMA).parquet(folder.rstrip("/") + "/*.parquet")
