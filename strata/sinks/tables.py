"""Writing layers, embedding batches, index snapshots and exports.

Parquet folders have no transaction log, so two conventions keep readers safe:

* **Versioned tables** (``commit_version`` / ``read_current``): a rewrite goes to a new
  version folder; a one-row commit record is appended to ``_commits`` only after the
  data is complete, and readers take the newest committed version. Older versions
  stay until their owner removes them.
* **Index snapshots** (``publish_snapshot`` / ``read_latest_snapshot``): the same
  pattern with a manifest row that also records encoder name, dimension and count.

Counts reported by a write come from an ``Observation`` on the written DataFrame, so
the data is computed once. A commit record also holds the rows of the table it replaces:
the difference is what an upsert added or a rewrite removed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import Optional, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.session import run_folder, stamp, try_read

COMMIT_SCHEMA = "version string, committed_at timestamp, rows long, rows_before long"
MANIFEST_SCHEMA = "snapshot string, published_at timestamp, vectors long, dimension int, encoder string, path string"


#: Parquet tests the size of pages and row groups after every row, not every hundred: rows can hold whole documents.
#: Columns with whole texts get neither dictionaries nor bounds, which would each keep copies of them.
LONG_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.block.size.row.check.min": "1"} | {
    "%s#%s" % (setting, column): "false" for column in ("context", "prompt")
    for setting in ("parquet.enable.dictionary", "parquet.column.statistics.enabled")}

#: For rows that hold all texts of a document each, and follow others with the same texts: dictionaries may be as long as
#: a document, and a page takes two rows, as Parquet drops a dictionary if no text in the first page repeats.
SHARED_TEXTS = {"parquet.page.size.row.check.min": "2", "parquet.block.size.row.check.min": "1", "parquet.dictionary.page.size": str(512 * 1024 * 1024)}


class PublishRefused(RuntimeError):
    """A snapshot would mix encoders or dimensions with the published ones."""


def _observed_write(df: DataFrame, writer_fn, name: str = "write") -> int:
    obs = Observation("%s_%s" % (name, uuid.uuid4().hex[:8]))
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer_fn(observed)
    return int(obs.get.get("rows", 0))


def _write_nonempty(df: DataFrame, writer_fn, name: str) -> int:
    """Write `df` only when it has rows; return rows written.

    The rows are stored in the shared folder first, which counts them. So the upstream
    work runs once, also when an executor is lost between the count and the write.
    """
    staged = run_folder(df.sparkSession, name)
    rows = write_overwrite(df, staged)
    if rows:
        writer_fn(df.sparkSession.read.schema(df.schema).parquet(staged))
    return rows


def write_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Replace the data (and schema) at `path`; return rows written."""
    return _observed_write(df, lambda d: d.write.mode("overwrite").format(fmt).save(path), "overwrite")


def store(df: DataFrame, job: str) -> DataFrame:
    """`df` written to a new folder of this run and read back: computed once, whatever reads it."""
    folder = run_folder(df.sparkSession, job)
    df.write.options(**LONG_ROWS).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def append_new(df: DataFrame, path: str, keys: Sequence[str], fmt: str = "parquet") -> int:
    """Append only rows whose key is not yet in the table at `path` (rerun-safe).

    The new rows are anti-joined on `keys` against the existing table before writing,
    so running the same input twice adds nothing. Nulls never match.
    """
    existing = try_read(df.sparkSession, path, fmt)
    new = df if existing is None else df.join(existing.select(*keys).where(
        " AND ".join("%s IS NOT NULL" % k for k in keys)).distinct(), list(keys), "left_anti")
    return _write_nonempty(new.select(*df.columns),
                           lambda d: d.write.mode("append").format(fmt).save(path), "append_new")


def commit_version(df: DataFrame, table_root: str, committed_at: Optional[dt.datetime] = None,
                   replaces: Optional[DataFrame] = None) -> str:
    """Write `df` as a new version of the table and commit it; return the version folder.

    `replaces` is the stored table that `df` was made from; its rows are counted from the
    file footers and recorded, see `last_commit`.
    """
    spark = df.sparkSession
    at = committed_at or dt.datetime.now(dt.timezone.utc)
    version = "%s-%s" % (at.strftime("%Y%m%d_%H%M%S_%f"), uuid.uuid4().hex[:8])
    folder = "%s/v=%s" % (table_root.rstrip("/"), version)
    rows = _observed_write(df, lambda d: d.write.mode("errorifexists").parquet(folder), "version")
    before = None if replaces is None else replaces.count()
    commit = spark.createDataFrame([(version, at, rows, before)], COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(table_root.rstrip("/") + "/_commits")
    return folder


def current_version(spark: SparkSession, table_root: str) -> Optional[str]:
    commits = try_read(spark, table_root.rstrip("/") + "/_commits")
    if commits is None:
        return None
    row = commits.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else "%s/v=%s" % (table_root.rstrip("/"), row["v"])


def last_commit(spark: SparkSession, table_root: str) -> Optional[DataFrame]:
    """The newest commit record with `change`: rows added by it, or removed if negative."""
    commits = try_read(spark, table_root.rstrip("/") + "/_commits")
    return None if commits is None else (
        commits.orderBy(F.desc("version")).limit(1).withColumn("change", F.col("rows") - F.col("rows_before")))


def read_current(spark: SparkSession, table_root: str) -> Optional[DataFrame]:
    """The newest committed version of a versioned table, or None."""
    folder = current_version(spark, table_root)
    return None if folder is None else spark.read.parquet(folder)


def write_embedding_batch(embeddings: DataFrame, root: str, run_ts: dt.datetime) -> int:
    """Write one embedding batch under ``batch_id=<yyyyMMdd_HHmmss>``; nothing for no rows."""
    # A partitioned write makes no folder and no file for no rows, so nothing is checked first.
    out = embeddings.withColumn("batch_id", F.lit(stamp(run_ts)))
    return _observed_write(out, lambda d: d.write.mode("append").partitionBy("batch_id").parquet(root), "batch")


def latest_manifest_row(spark: SparkSession, root: str):
    manifest = try_read(spark, root.rstrip("/") + "/manifest")
    if manifest is None:
        return None
    return manifest.orderBy(F.desc("published_at"), F.desc("snapshot")).first()


def publish_snapshot(index: DataFrame, root: str, run_ts: dt.datetime, encoder: str, dimension: int) -> DataFrame:
    """Write vectors and metadata together as one snapshot, then append its manifest row.

    Refuses when the encoder or dimension differs from the latest published snapshot.
    Readers only see the snapshot once the manifest row exists. Returns that row.
    """
    spark = index.sparkSession
    last = latest_manifest_row(spark, root)
    if last is not None and (last["encoder"] != encoder or last["dimension"] != dimension):
        raise PublishRefused(
            "snapshot encoder/dimension %s/%d differs from the published %s/%d"
            % (encoder, dimension, last["encoder"], last["dimension"])
        )
    snap = stamp(run_ts)
    folder = "%s/snapshots/%s-%s" % (root.rstrip("/"), snap, uuid.uuid4().hex[:8])
    vectors = _observed_write(index, lambda d: d.write.mode("errorifexists").parquet(folder), "snapshot")
    row = spark.createDataFrame([(snap, run_ts, vectors, dimension, encoder, folder)], MANIFEST_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(root.rstrip("/") + "/manifest")
    return row.drop("path")


def read_latest_snapshot(spark: SparkSession, root: str) -> Optional[DataFrame]:
    """Vectors and metadata of the newest published snapshot (ignores unpublished folders)."""
    last = latest_manifest_row(spark, root)
    return None if last is None else spark.read.parquet(last["path"])


def write_jsonl(records: DataFrame, path: str) -> int:
    """One JSON object per line, replacing the previous export; return records written."""
    return _observed_write(records, lambda d: d.write.mode("overwrite").json(path), "jsonl")
