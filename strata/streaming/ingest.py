"""Continuous ingestion of landing files into the raw layer.

A streaming DataFrame of landing rows (``path, modification_time, length, content``,
for example ``read_landing_stream``) is processed in micro-batches with
``foreachBatch``. The file source records in its checkpoint which files it has handed
out, so a restart neither repeats nor skips files; each micro-batch is also anti-joined
on ``file_path`` against the raw table before it is appended, so a batch replayed after
a crash adds nothing twice. There is no watermark: a file is taken whenever it appears,
however old its modification time.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.pipelines import classify_landing
from strata.session import try_read
from strata.sinks.tables import write_overwrite
from strata.sources.landing import Extractor


def read_landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Files appearing under `folder` as a stream of landing rows (Spark's binaryFile source)."""
    reader = spark.readStream.format("binaryFile")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(folder)
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def new_paths(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of `batch` whose file is not in `existing`."""
    # Joined by sorting: a broadcast would bring all paths so far to the driver, again for every batch.
    return batch.join(existing.select("file_path").distinct().hint("merge"), "file_path", "left_anti")


def _append_new_paths(batch: DataFrame, path: str) -> None:
    existing = try_read(batch.sparkSession, path)
    (batch if existing is None else new_paths(batch, existing)).write.mode("append").parquet(path)


def incremental_ingest(stream: DataFrame, raw_path: str, rejects_path: str, checkpoint: str,
                       extractor: Optional[Extractor] = None, wait: bool = True):
    """Ingest every file of the stream once; returns the streaming query.

    Each micro-batch is classified exactly as batch ingestion does (supported
    extensions, UTF-8 decoding, the PDF extractor, blank and failed files rejected);
    kept files are appended to raw with the micro-batch time as ``ingested_at`` and
    rejects to the quarantine. With `wait`, it runs until no new file remains
    (``availableNow``) and returns after the query stops.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        at = dt.datetime.now(dt.timezone.utc)
        # Stored, as raw and rejects both read it; a batch that runs again replaces its own folder.
        staged = "%s_classified/batch=%d" % (rejects_path.rstrip("/"), batch_id)
        write_overwrite(classify_landing(batch, extractor), staged)
        classified = batch.sparkSession.read.parquet(staged)
        kept = classified.where(F.col("status") == "kept").select(
            "file_path", "content", F.lit(at).cast("timestamp").alias("ingested_at"))
        rejects = classified.where(F.col("status") == "rejected").withColumn(
            "ingested_at", F.lit(at).cast("timestamp"))
        _append_new_paths(kept, raw_path)
        _append_new_paths(rejects, rejects_path)

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query



