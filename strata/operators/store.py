"""Queries over an object-store listing (key, size, last_modified).

They pick artifacts the way a reader of the store would: the newest object of a kind,
the newest *complete* index build, or the build that was current at a past time. All
are aggregations over the listing; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import text as T

INDEX_PREFIX = "vector-index/index_"
INDEX_SUFFIX = ".idx"
METADATA_PREFIX = "vector-index/metadata_"
METADATA_SUFFIX = ".parquet"
EMBEDDINGS_PREFIX = "gold-embeddings/"

STAMP_PATTERN = r"^\d{8}_\d{6}$"


class NoCompleteIndexError(RuntimeError):
    """The store holds no index build with both its vectors and its metadata."""


class NoEmbeddingBatchError(RuntimeError):
    """The store holds no embedding batch to merge."""


def artifact_kind():
    k = F.col("key")
    return (
        F.when(k.startswith(INDEX_PREFIX) & k.endswith(INDEX_SUFFIX), "index")
        .when(k.startswith(METADATA_PREFIX) & k.endswith(METADATA_SUFFIX), "metadata")
        .when(k.startswith(EMBEDDINGS_PREFIX) & ~F.substring(k, len(EMBEDDINGS_PREFIX) + 1, 1 << 30).contains("/")
              & k.endswith(".parquet"), "embeddings")
        .when(k.startswith("gold/") & k.endswith(".parquet"), "gold")
        .when(k.startswith("datasets/") & k.endswith(".jsonl"), "dataset")
    )


def latest_artifact(objects: DataFrame) -> DataFrame:
    """Per artifact kind, the key with the latest last_modified, ties to the greatest key."""
    kinds = objects.withColumn("kind", artifact_kind()).where(F.col("kind").isNotNull())
    best = kinds.groupBy("kind").agg(F.max(F.struct("last_modified", "key")).alias("_b"))
    return best.select("kind", F.col("_b.key").alias("key"), F.col("_b.last_modified").alias("last_modified"))


def _stamp_between(prefix: str, suffix: str):
    k = F.col("key")
    inner = F.expr("substring(key, %d, length(key) - %d)" % (len(prefix) + 1, len(prefix) + len(suffix)))
    return F.when(k.startswith(prefix) & k.endswith(suffix), inner)


def index_builds(objects: DataFrame) -> DataFrame:
    """Every index build: stamp, index and metadata keys and times, and completeness."""
    idx = objects.select(
        _stamp_between(INDEX_PREFIX, INDEX_SUFFIX).alias("stamp"),
        F.col("key").alias("index_key"), F.col("size").alias("index_size"),
        F.col("last_modified").alias("index_modified"),
    ).where(F.col("stamp").rlike(STAMP_PATTERN))
    meta = objects.select(
        _stamp_between(METADATA_PREFIX, METADATA_SUFFIX).alias("stamp"),
        F.col("key").alias("metadata_key"), F.col("size").alias("metadata_size"),
        F.col("last_modified").alias("metadata_modified"),
    ).where(F.col("stamp").rlike(STAMP_PATTERN))
    builds = idx.join(meta, "stamp", "left")
    complete = (
        F.col("metadata_key").isNotNull() & (F.col("index_size") > 0) & (F.coalesce(F.col("metadata_size"), F.lit(0)) > 0)
    )
    return builds.withColumn("complete", complete)


def load_latest_index(objects: DataFrame) -> DataFrame:
    """The complete build with the greatest stamp, and when it was fully published.

    An incomplete newer build is ignored rather than mixed with older metadata.
    """
    b = index_builds(objects).where("complete")
    best = b.agg(F.max(F.struct(
        "stamp", "index_key", "metadata_key", F.greatest("index_modified", "metadata_modified").alias("published_at")
    )).alias("_b"))
    return best.where(F.col("_b").isNotNull()).select("_b.stamp", "_b.index_key", "_b.metadata_key", "_b.published_at")


def require_index(latest: DataFrame) -> DataFrame:
    """Fail clearly when no complete build exists."""
    if latest.isEmpty():
        raise NoCompleteIndexError("no complete index build (index and metadata of one stamp) in the store")
    return latest


def index_as_of(objects: DataFrame, as_of) -> DataFrame:
    """The complete build current at `as_of`: both objects modified at or before it."""
    t = F.lit(as_of).cast("timestamp")
    b = index_builds(objects).where(
        F.col("complete") & (F.col("index_modified") <= t) & (F.col("metadata_modified") <= t)
    )
    best = b.agg(F.max(F.struct("stamp", "index_key", "metadata_key")).alias("_b"))
    return best.where(F.col("_b").isNotNull()).select("_b.stamp", "_b.index_key", "_b.metadata_key")


def index_metadata_mismatch(objects: DataFrame) -> DataFrame:
    """Whether the newest index object and the newest metadata object share a stamp."""
    kinds = objects.withColumn("kind", artifact_kind()).where(F.col("kind").isin("index", "metadata"))
    agg = kinds.agg(
        F.max(F.when(F.col("kind") == "index", F.struct("last_modified", "key"))).alias("_i"),
        F.max(F.when(F.col("kind") == "metadata", F.struct("last_modified", "key"))).alias("_m"),
    )
    li, lm = F.col("_i.key"), F.col("_m.key")
    si = F.expr("substring(_i.key, %d, length(_i.key) - %d)" % (len(INDEX_PREFIX) + 1, len(INDEX_PREFIX) + len(INDEX_SUFFIX)))
    sm = F.expr("substring(_m.key, %d, length(_m.key) - %d)" % (len(METADATA_PREFIX) + 1, len(METADATA_PREFIX) + len(METADATA_SUFFIX)))
    return agg.select(
        li.alias("latest_index"), lm.alias("latest_metadata"),
        F.coalesce(li.isNotNull() & lm.isNotNull() & (si == sm), F.lit(False)).alias("matched"),
    )


def embedding_batch_objects(objects: DataFrame) -> DataFrame:
    """Parquet objects directly under the embeddings prefix, with their batch id."""
    k = F.col("key")
    rest = F.substring(k, len(EMBEDDINGS_PREFIX) + 1, 1 << 30)
    batch = F.regexp_extract(rest, r"^embeddings_(.*)\.parquet$", 1)
    return objects.where(k.startswith(EMBEDDINGS_PREFIX) & ~rest.contains("/") & k.endswith(".parquet")).select(
        "key", "size", "last_modified",
        F.when(rest.rlike(r"^embeddings_.*\.parquet$"), batch).alias("batch_id"),
    )


def require_batches(batches: DataFrame) -> DataFrame:
    if batches.isEmpty():
        raise NoEmbeddingBatchError("no embedding batch found under the embeddings prefix")
    return batches


def list_raw_files(objects: DataFrame, prefix: str = "raw/") -> DataFrame:
    """Objects under the raw prefix with extension and a readable size."""
    return objects.where(F.col("key").startswith(prefix)).select(
        "key", "size", "last_modified",
        T.key_extension("key").alias("extension"),
        T.format_file_size("size").alias("size_label"),
    )


def format_sizes(objects: DataFrame) -> DataFrame:
    return objects.select("key", T.format_file_size("size").alias("size_label"))


# Reference SQL (DuckDB) over the store listing.
_KIND_SQL = (
    "CASE WHEN starts_with(key, 'vector-index/index_') AND ends_with(key, '.idx') THEN 'index' "
    "WHEN starts_with(key, 'vector-index/metadata_') AND ends_with(key, '.parquet') THEN 'metadata' "
    "WHEN starts_with(key, 'gold-embeddings/') AND NOT contains(substr(key, 17), '/') AND ends_with(key, '.parquet') "
    "THEN 'embeddings' WHEN starts_with(key, 'gold/') AND ends_with(key, '.parquet') THEN 'gold' "
    "WHEN starts_with(key, 'datasets/') AND ends_with(key, '.jsonl') THEN 'dataset' END"
)
LATEST_ARTIFACT_SQL = (
    "SELECT kind, key, last_modified FROM (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY last_modified DESC, "
    "key DESC) AS rn FROM (SELECT *, %s AS kind FROM store_objects) WHERE kind IS NOT NULL) WHERE rn = 1" % _KIND_SQL
)
_BUILDS_SQL = (
    "WITH i AS (SELECT substr(key, 20, length(key) - 23) AS stamp, key AS index_key, size AS index_size, "
    "last_modified AS index_modified FROM store_objects WHERE starts_with(key, 'vector-index/index_') AND ends_with(key, '.idx')), "
    "m AS (SELECT substr(key, 23, length(key) - 30) AS stamp, key AS metadata_key, size AS metadata_size, "
    "last_modified AS metadata_modified FROM store_objects WHERE starts_with(key, 'vector-index/metadata_') "
    "AND ends_with(key, '.parquet')), "
    "b AS (SELECT * FROM i JOIN m USING (stamp) WHERE regexp_matches(stamp, '^[0-9]{8}_[0-9]{6}$') "
    "AND index_size > 0 AND metadata_size > 0) "
)
LOAD_LATEST_INDEX_SQL = (
    _BUILDS_SQL + "SELECT stamp, index_key, metadata_key, greatest(index_modified, metadata_modified) AS published_at "
    "FROM b ORDER BY stamp DESC LIMIT 1"
)
INDEX_AS_OF_SQL = (
    _BUILDS_SQL + "SELECT stamp, index_key, metadata_key FROM b WHERE index_modified <= TIMESTAMPTZ '2026-07-01 00:00:00+00' "
    "AND metadata_modified <= TIMESTAMPTZ '2026-07-01 00:00:00+00' ORDER BY stamp DESC LIMIT 1"
)
INDEX_METADATA_MISMATCH_SQL = (
    "WITH k AS (SELECT *, %s AS kind FROM store_objects), "
    "li AS (SELECT key FROM k WHERE kind = 'index' ORDER BY last_modified DESC, key DESC LIMIT 1), "
    "lm AS (SELECT key FROM k WHERE kind = 'metadata' ORDER BY last_modified DESC, key DESC LIMIT 1) "
    "SELECT (SELECT key FROM li) AS latest_index, (SELECT key FROM lm) AS latest_metadata, "
    "coalesce((SELECT substr(key, 20, length(key) - 23) FROM li) = (SELECT substr(key, 23, length(key) - 30) FROM lm), false) "
    "AS matched" % _KIND_SQL
)
READ_EMBEDDING_BATCHES_SQL = (
    "SELECT key, size, last_modified, CASE WHEN regexp_matches(substr(key, 17), '^embeddings_.*\\.parquet$') "
    "THEN regexp_extract(substr(key, 17), '^embeddings_(.*)\\.parquet$', 1) END AS batch_id FROM store_objects "
    "WHERE starts_with(key, 'gold-embeddings/') AND NOT contains(substr(key, 17), '/') AND ends_with(key, '.parquet')"
)
SIZE_LABEL_SQL = (
    "CASE WHEN size IS NULL THEN NULL WHEN size < 1024 THEN CAST(size AS VARCHAR) || ' B' "
    "WHEN size < 1048576 THEN printf('%.2f KB', round(size / 1024.0, 2)) "
    "ELSE printf('%.2f MB', round(size / 1048576.0, 2)) END"
)
FORMAT_FILE_SIZE_SQL = "SELECT key, %s AS size_label FROM store_objects" % SIZE_LABEL_SQL
LIST_RAW_FILES_SQL = (
    "SELECT key, size, last_modified, CASE WHEN contains(key, '.') THEN lower(regexp_extract(key, '[^.]*$')) ELSE '' END "
    "AS extension, %s AS size_label FROM store_objects WHERE starts_with(key, 'raw/')" % SIZE_LABEL_SQL
)
