"""End-to-end dataflows that read and write stored layers.

Each pipeline takes DataFrames and folder paths from the caller and returns a small
report plus the rows it produced. Layers are Parquet folders: raw is overwritten per
ingestion run; silver and gold are appended with an anti-join on their keys, so a
rerun on unchanged input adds nothing and keeps ids (ids are derived from content).
Rewrites that must replace a table (upserts, deletions, gold dedup) go to a new
committed version (see ``strata.sinks.tables``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from typing import Callable, Dict, Optional

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import vectors as V
from strata.operators import documents as D
from strata.operators import embeddings as E
from strata.operators import history as H
from strata.session import run_folder, stamp, try_read
from strata.sinks import tables as K
from strata.sources import landing as L


@dataclass
class RunReport:
    """Counts a pipeline step reports, by name."""
    counts: Dict[str, int] = field(default_factory=dict)

    def __getitem__(self, k):
        return self.counts[k]


# --------------------------------------------------------------------------- ingestion
def classify_landing(landing: DataFrame, extractor: Optional[L.Extractor] = None) -> DataFrame:
    """Every non-empty landing file with its fate: kept, rejected (with reason) or skipped.

    Columns: file_path, format, content, error, status, reason.
    """
    read = L.read_by_format(landing, extractor)
    blank = F.col("content").isNull() | (F.length(F.trim("content")) == 0)
    reason = (
        F.when(F.col("error").isNotNull(), "extraction_failed")
        .when(F.col("content").isNull(), "null_content")
        .when(blank, "blank_content")
    )
    supported = read.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "kept").otherwise("rejected")
    )
    skipped = (
        L.filter_supported_files(landing).where(~F.col("supported"))
        .select(F.col("path").alias("file_path"), F.col("extension").alias("format"),
                F.lit(None).cast("string").alias("content"), F.lit(None).cast("string").alias("error"),
                F.lit("skipped").alias("status"), F.lit("unsupported_extension").alias("reason"))
    )
    return supported.unionByName(skipped)


def run_counts(classified: DataFrame) -> DataFrame:
    """files_found, files_skipped, files_rejected and rows_written as (metric, value) rows."""
    agg = classified.agg(
        F.count(F.lit(1)).alias("files_found"),
        F.count_if(F.col("status") == "skipped").alias("files_skipped"),
        F.count_if(F.col("status") == "rejected").alias("files_rejected"),
        F.count_if(F.col("status") == "kept").alias("rows_written"),
    )
    names = ["files_found", "files_skipped", "files_rejected", "rows_written"]
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("long").alias("value")) for n in names
    ])).alias("_m")).select("_m.metric", "_m.value")


def ingest_raw(landing: DataFrame, run_ts: dt.datetime, raw_path: str, rejects_path: str,
               extractor: Optional[L.Extractor] = None) -> RunReport:
    """Files to the raw layer: overwrite raw with the kept files, quarantine the rejects.

    Rejected files (blank, unreadable, failed extraction) go to `rejects_path` with a
    reason; files with unsupported extensions are listed next to it (``_skipped``).

    The classification is written once to a staging folder next to the rejects, so the
    PDF extractor runs once per file even though raw, rejects and counts all read it.
    With no supported file, an existing raw table is untouched, and a new one is made empty.
    """
    spark = landing.sparkSession
    staged_path = rejects_path.rstrip("/") + "_classified"
    K.write_overwrite(classify_landing(landing, extractor), staged_path)
    staged = spark.read.parquet(staged_path)
    counts = {r["metric"]: r["value"] for r in run_counts(staged).collect()}
    supported = counts["files_found"] - counts["files_skipped"]
    if supported == 0:
        counts["rows_written"] = 0
        if try_read(spark, raw_path) is None:
            K.write_overwrite(spark.createDataFrame([], "file_path string, content string, ingested_at timestamp"), raw_path)
        return RunReport(counts)
    K.write_overwrite(staged.where(F.col("status") == "rejected"), rejects_path)
    K.write_overwrite(staged.where(F.col("status") == "skipped").select("file_path", "format", "reason"),
                      rejects_path.rstrip("/") + "_skipped")
    raw = staged.where(F.col("status") == "kept").select(
        "file_path", "content", F.lit(run_ts).cast("timestamp").alias("ingested_at")
    )
    counts["rows_written"] = K.write_overwrite(raw, raw_path)
    return RunReport(counts)


# --------------------------------------------------------------------------- layers
def append_silver(raw: DataFrame, silver_path: str, run_ts: dt.datetime, label: str = D.DEFAULT_SOURCE_LABEL) -> RunReport:
    """raw_to_silver, appending only content hashes silver does not hold yet."""
    added = K.append_new(D.raw_to_silver(raw, run_ts, label), silver_path, ["content_hash"])
    return RunReport({"rows_added": added})


def append_gold(silver: DataFrame, gold_path: str, run_ts: dt.datetime) -> RunReport:
    """silver_to_gold, appending only (doc_id, chunk_index) pairs gold does not hold yet."""
    added = K.append_new(D.silver_to_gold(silver, run_ts), gold_path, ["doc_id", "chunk_index"])
    return RunReport({"rows_added": added})


def merge_new_rows(existing: DataFrame, new: DataFrame, keys) -> DataFrame:
    """Existing rows unchanged, plus new rows whose key is not among the existing non-null keys."""
    cond = " AND ".join("%s IS NOT NULL" % k for k in keys)
    present = existing.select(*keys).where(cond).distinct()
    return existing.unionByName(new.join(present, list(keys), "left_anti").select(*existing.columns))


def upsert_silver(existing: DataFrame, raw: DataFrame, run_ts: dt.datetime, label: str = D.DEFAULT_SOURCE_LABEL) -> DataFrame:
    return merge_new_rows(existing.select(*D.SILVER_COLUMNS), D.raw_to_silver(raw, run_ts, label), ["content_hash"])


def upsert_gold(existing: DataFrame, silver: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return merge_new_rows(existing.select(*D.GOLD_COLUMNS), D.silver_to_gold(silver, run_ts), ["doc_id", "chunk_index"])


def replace_changed(raw: DataFrame, root: str, run_ts: dt.datetime, label: str = D.DEFAULT_SOURCE_LABEL) -> RunReport:
    """Bring the stored silver and gold tables under `root` to the current text of every file.

    `raw` holds one ingestion run or several. A table of files remembers which text each
    file holds, so a changed file replaces its old text: the text goes from silver and its
    chunks from gold as soon as no other file holds it. Documents that stay keep their rows
    and ids; their path and time follow the file that stands for them. Files that a run
    does not contain keep their text. The files are committed last, so a run that was
    interrupted can be repeated, as can any run that was complete.
    """
    spark, root = raw.sparkSession, root.rstrip("/")
    known, silver, gold = (K.read_current(spark, "%s/%s" % (root, t)) for t in ("files", "silver", "gold"))
    sightings = D.hashed_silver_candidates(raw).select("file_path", "content_hash", "ingested_at")
    if known is not None:
        sightings = sightings.unionByName(known)
    staged = run_folder(spark, "current_files")
    K.write_overwrite(H.current_files(sightings), staged)
    files = spark.read.parquet(staged)
    holders = H.text_holders(files)

    def held(rows: DataFrame, columns) -> DataFrame:
        return rows.drop("file_path", "ingested_at").join(holders, "content_hash").select(*columns)

    new = D.raw_to_silver(raw, run_ts, label)
    docs = new if silver is None else silver.select(*D.SILVER_COLUMNS).unionByName(new.join(silver.select("content_hash"), "content_hash", "left_anti").select(*D.SILVER_COLUMNS))
    K.commit_version(held(docs, D.SILVER_COLUMNS), root + "/silver", replaces=silver)
    current = K.read_current(spark, root + "/silver")
    if gold is None:
        chunks = D.silver_to_gold(current, run_ts)
    else:
        unseen = current.join(gold.select("content_hash").distinct(), "content_hash", "left_anti")
        chunks = gold.select(*D.GOLD_COLUMNS).unionByName(D.silver_to_gold(unseen, run_ts))
    K.commit_version(held(chunks, D.GOLD_COLUMNS), root + "/gold", replaces=gold)
    K.commit_version(files, root + "/files", replaces=known)
    return RunReport({t: K.last_commit(spark, "%s/%s" % (root, t)).first()["rows"] for t in ("files", "silver", "gold")})


def deleted_rows(layer: DataFrame, landing: DataFrame) -> DataFrame:
    """Rows whose trimmed, non-empty file_path names no landing file (exact match)."""
    paths = landing.select(F.col("path").alias("_p")).distinct()
    cand = layer.withColumn("_p", F.trim("file_path")).where(F.col("_p").isNotNull() & (F.col("_p") != ""))
    return cand.join(paths, "_p", "left_anti")


def kept_rows(layer: DataFrame, landing: DataFrame) -> DataFrame:
    """The complement of deleted_rows: rows with a live source or with no path."""
    paths = landing.select(F.col("path").alias("_p")).distinct().withColumn("_live", F.lit(True))
    tagged = layer.withColumn("_p", F.trim("file_path")).join(paths, "_p", "left")
    keep = F.col("_p").isNull() | (F.col("_p") == "") | F.col("_live").isNotNull()
    return tagged.where(keep).drop("_p", "_live")


def deletion_report(silver: DataFrame, gold: DataFrame, landing: DataFrame) -> DataFrame:
    """Per layer and dropped path: how many rows go."""
    def per(layer_df, name):
        return deleted_rows(layer_df, landing).groupBy(F.col("file_path")).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("layer"), "file_path", "rows")
    return per(silver, "silver").unionByName(per(gold, "gold"))


# --------------------------------------------------------------------------- embeddings and index
def embed_batch(gold: DataFrame, embeddings_root: str, run_ts: dt.datetime,
                existing: Optional[DataFrame] = None, encoder: Optional[E.Encoder] = None,
                dim: int = V.DEFAULT_DIM, keep_columns=E.INDEX_COLUMNS[1:6]) -> RunReport:
    """Embed the chunks no earlier batch holds and write them as one batch (none if none)."""
    todo = E.embeddable_chunks(gold) if existing is None else E.new_chunks(gold, existing, dim)
    emb = E.embed_chunks(todo, run_ts, encoder, dim, keep_columns)
    return RunReport({"rows_embedded": K.write_embedding_batch(emb, embeddings_root, run_ts)})


def build_and_publish(embeddings: DataFrame, index_root: str, run_ts: dt.datetime,
                      encoder_name: str = V.HASHING_ENCODER_NAME, dim: int = V.DEFAULT_DIM,
                      rejects_path: Optional[str] = None, merged: bool = False):
    """Merge all batches into one snapshot of width `dim` and publish it.

    `merged` says that no chunk id occurs twice, so the vectors are published without a shuffle.

    Reports rejected rows by reason, vector and metadata counts and the dimension;
    raises when there is nothing to index. Returns (report, manifest row DataFrame).
    """
    if embeddings.isEmpty():
        raise E.EmptyInputError("no embedding rows to index")
    rej = E.index_rejects(embeddings, dim)
    counts = {r["reason"]: r["n"] for r in rej.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    if rejects_path:
        K.write_overwrite(rej, rejects_path)
    index = E.usable_vectors(embeddings, dim).select(*E.INDEX_COLUMNS) if merged else E.build_index(embeddings, dim)
    manifest = K.publish_snapshot(index, index_root, run_ts, encoder_name, dim)
    m = manifest.first()
    report = RunReport({
        "rejected_null": counts.get("null", 0), "rejected_wrong_dimension": counts.get("wrong_dimension", 0),
        "vectors": m["vectors"], "metadata_rows": m["vectors"], "dimension": dim,
    })
    return report, manifest


def publish_with_metadata(embeddings: DataFrame, index_root: str, run_ts: dt.datetime,
                          encoder_name: str = V.HASHING_ENCODER_NAME, dim: int = V.DEFAULT_DIM) -> DataFrame:
    """Publish the merged index, and its rows without vectors as a table of their own.

    The metadata is made from the stored snapshot, so both hold the same rows, and is
    written under the same stamp. Its rows are counted on their own; a count that
    differs from that of the vectors is an error. Returns the metadata.
    """
    spark = embeddings.sparkSession
    index = E.build_index(embeddings, dim, extra_columns=("ingested_at", "gold_timestamp"))
    vectors = K.publish_snapshot(index, index_root, run_ts, encoder_name, dim).first()["vectors"]
    path = "%s/metadata/%s" % (index_root.rstrip("/"), stamp(run_ts))
    columns = [c for c in E.INDEX_COLUMNS if c not in ("embedding", "embedding_timestamp")]
    metadata = K.read_latest_snapshot(spark, index_root).select(*columns, "ingested_at", "gold_timestamp", "embedding_timestamp")
    rows = K.write_overwrite(metadata, path)
    if rows != vectors:
        raise RuntimeError("%d metadata rows for %d vectors" % (rows, vectors))
    return spark.read.parquet(path)


def refresh_index(gold: DataFrame, embeddings_root: str, index_root: str, run_ts: dt.datetime,
                  encoder: Optional[E.Encoder] = None, encoder_name: str = V.HASHING_ENCODER_NAME,
                  dim: int = V.DEFAULT_DIM):
    """Embed the current gold chunks into a new batch and publish a snapshot of that batch."""
    from strata.operators.search import search_corpus

    corpus = search_corpus(gold).drop("gold_timestamp")
    emb = E.embed_chunks(corpus, run_ts, encoder, dim, keep_columns=E.INDEX_COLUMNS[1:6])
    written = K.write_embedding_batch(emb, embeddings_root, run_ts)
    if written == 0:
        raise E.EmptyInputError("no gold chunk with text to embed")
    spark = gold.sparkSession
    # Only this run's batch folder is listed; basePath keeps batch_id as a column.
    batch = (
        spark.read.option("basePath", embeddings_root)
        .parquet("%s/batch_id=%s" % (embeddings_root.rstrip("/"), stamp(run_ts)))
    )
    # Chunk ids are unique within a run; more rows than it wrote come from an earlier attempt with the same stamp.
    return build_and_publish(batch, index_root, run_ts, encoder_name, dim, merged=batch.count() == written)


def search_published(requests: DataFrame, index_root: str, search: Callable[..., DataFrame],
                     encoder: Optional[E.Encoder] = None, encoder_name: str = V.HASHING_ENCODER_NAME, **kw) -> DataFrame:
    """Answer requests from the newest published index.

    `search` is any function of (requests, corpus, encoder=..., dim=...), such as those for
    searches and summaries. Questions must be encoded as the index was: an `encoder_name`
    or a vector length other than the published one is an error, as is an index that does not exist.
    """
    spark = requests.sparkSession
    published = K.latest_manifest_row(spark, index_root)
    if published is None:
        raise E.EmptyInputError("no index is published at %s" % index_root)
    if published["encoder"] != encoder_name:
        raise K.PublishRefused("the index was made by encoder %s, not %s" % (published["encoder"], encoder_name))
    chunks = spark.read.parquet(published["path"]).where("doc_id IS NOT NULL AND chunk_text <> ''")
    width = published["dimension"] if encoder is None else np.shape(encoder([""]))[1]
    if width != published["dimension"]:
        raise K.PublishRefused("the index holds vectors of %d values, the encoder makes %d" % (published["dimension"], width))
    return search(requests, chunks, encoder=encoder, dim=published["dimension"], **kw)


def run_all_layers(landing: DataFrame, root: str, run_ts: dt.datetime, extractor: Optional[L.Extractor] = None,
                   encoder: Optional[E.Encoder] = None, encoder_name: str = V.HASHING_ENCODER_NAME,
                   dim: int = V.DEFAULT_DIM) -> RunReport:
    """Landing files to a published index in one application.

    raw (overwrite), silver and gold (append new keys), one embedding batch of the gold
    chunks not yet embedded, and an index snapshot over all batches. A rerun on the same
    files leaves silver, gold and index rows and ids unchanged and embeds nothing new.
    """
    spark = landing.sparkSession
    p = {k: "%s/%s" % (root.rstrip("/"), k) for k in ("raw", "raw_rejects", "silver", "gold", "embeddings", "index")}
    report = ingest_raw(landing, run_ts, p["raw"], p["raw_rejects"], extractor)
    counts = dict(report.counts)
    if counts["files_found"] == counts["files_skipped"]:
        return RunReport(counts)  # no supported file: the layers stay as they are
    raw = spark.read.parquet(p["raw"])
    counts["silver_added"] = append_silver(raw, p["silver"], run_ts)["rows_added"]
    silver = spark.read.parquet(p["silver"])
    counts["gold_added"] = append_gold(silver, p["gold"], run_ts)["rows_added"]
    gold = spark.read.parquet(p["gold"])
    existing = try_read(spark, p["embeddings"])
    counts["rows_embedded"] = embed_batch(gold, p["embeddings"], run_ts, existing, encoder, dim)["rows_embedded"]
    embeddings = try_read(spark, p["embeddings"])
    if embeddings is None:
        return RunReport(counts)
    # A batch newer than the snapshot was left by a run that ended before publishing.
    newest = embeddings.agg(F.max(F.col("batch_id").cast("string"))).first()[0]
    latest = K.latest_manifest_row(spark, p["index"])
    if latest is None or newest > latest["snapshot"]:
        rep, _ = build_and_publish(embeddings, p["index"], run_ts, encoder_name, dim)
        counts.update(rep.counts)
    return RunReport(counts)


def layer_paths(root: str) -> Dict[str, str]:
    return {k: "%s/%s" % (root.rstrip("/"), k) for k in ("raw", "raw_rejects", "silver", "gold", "embeddings", "index")}
