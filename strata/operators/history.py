"""What became of source files: their versions over all runs, and how far each got."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import text as T
from strata.functions import vectors as V
from strata.operators import documents as D


def current_files(sightings: DataFrame) -> DataFrame:
    """The text each file holds now: its latest sighting, ties to the smallest content_hash.

    `sightings`: file_path, content_hash, ingested_at.
    """
    w = Window.partitionBy("file_path").orderBy(F.desc("ingested_at"), F.asc("content_hash"))
    return sightings.select("file_path", "content_hash", "ingested_at").withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def text_holders(files: DataFrame) -> DataFrame:
    """For each text that some file holds, the file that stands for it: the newest, ties to the smallest path."""
    newest = F.min(F.struct((-F.unix_micros("ingested_at")).alias("age"), "file_path", "ingested_at")).alias("file")
    return files.groupBy("content_hash").agg(newest).select("content_hash", "file.file_path", "file.ingested_at")


def document_history(raw: DataFrame) -> DataFrame:
    """Every version of each file with the time it was current.

    Rows are validated, cleaned and hashed as for silver, so changes of only case, spacing
    or tags make no version. A version is a run of sightings with one text; a text that
    returns after another is a new version. Returns file_path, version (from 1),
    content_hash, valid_from, valid_to (null for the last) and sightings.
    """
    seen = D.hashed_silver_candidates(raw).groupBy("file_path", "ingested_at").agg(F.min("content_hash").alias("content_hash"))
    by_time = Window.partitionBy("file_path").orderBy("ingested_at")
    changed = F.coalesce(F.lag("content_hash").over(by_time) != F.col("content_hash"), F.lit(True))
    numbered = seen.withColumn("_new", changed.cast("int")).withColumn("version", F.sum("_new").over(by_time).cast("int"))
    versions = numbered.groupBy("file_path", "version", "content_hash").agg(F.min("ingested_at").alias("valid_from"), F.count(F.lit(1)).alias("sightings"))
    next_from = F.lead("valid_from").over(Window.partitionBy("file_path").orderBy("version"))
    return versions.select("file_path", "version", "content_hash", "valid_from", next_from.alias("valid_to"), "sightings")


def monitor_runs(raw: DataFrame) -> DataFrame:
    """Every ingestion run beside the one before it, so that lost files and failed reads stand out.

    Returns ingested_at, previous_run (null for the first), rejected (rows unfit for
    silver), files, new_files, changed_files and missing_files (those of the previous run
    that this one lacks). A file with several texts in a run counts with the smallest hash.
    """
    runs = raw.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("rows"))
    # One row per run; numbering them takes a single task.
    runs = runs.withColumn("previous_run", F.lag("ingested_at").over(Window.orderBy("ingested_at"))) \
        .withColumn("next_run", F.lead("ingested_at").over(Window.orderBy("ingested_at")))
    seen = D.hashed_silver_candidates(raw).groupBy("ingested_at", "file_path").agg(F.min("content_hash").alias("content_hash"), F.count(F.lit(1)).alias("valid"))
    by_time = Window.partitionBy("file_path").orderBy("ingested_at")
    placed = seen.join(runs.drop("rows"), "ingested_at").select(
        "*", F.lag("ingested_at").over(by_time).alias("seen_before"), F.lag("content_hash").over(by_time).alias("hash_before"), F.lead("ingested_at").over(by_time).alias("seen_next"))
    kept = F.coalesce(F.col("seen_before") == F.col("previous_run"), F.lit(False))
    gone = F.col("next_run").isNotNull() & F.coalesce(F.col("seen_next") != F.col("next_run"), F.lit(True))
    counts = placed.groupBy("ingested_at").agg(
        F.sum("valid").alias("valid"), F.count(F.lit(1)).alias("files"), F.count_if(~kept).alias("new_files"),
        F.count_if(kept & (F.col("hash_before") != F.col("content_hash"))).alias("changed_files"))
    missing = placed.where(gone).groupBy(F.col("next_run").alias("ingested_at")).agg(F.count(F.lit(1)).alias("missing_files"))
    zero = {c: F.coalesce(c, F.lit(0)) for c in ("files", "new_files", "changed_files", "missing_files")}
    return runs.join(counts, "ingested_at", "left").join(missing, "ingested_at", "left").select(
        "ingested_at", "previous_run", (F.col("rows") - F.coalesce("valid", F.lit(0))).alias("rejected"), *[v.alias(c) for c, v in zero.items()])


def trace_files(landing: DataFrame, raw: DataFrame, silver: DataFrame, gold: DataFrame, embeddings: DataFrame,
                dim: int = V.DEFAULT_DIM) -> DataFrame:
    """How far every landing file got, and the first layer it is missing from.

    Returns path, supported, raw_rows (fit for silver), documents (of the file, or of an
    equal text under another name), chunks, embedded (those with a vector of `dim` values)
    and missing_from: unsupported, raw, silver, gold, embeddings, or null for a file that
    can be found. Each table is counted by its own key before it is joined.
    """
    paths = landing.select("path", F.trim("path").alias("file_path"), T.is_supported_extension(T.file_extension("path")).alias("supported"))
    texts = D.hashed_silver_candidates(raw).groupBy("file_path", "content_hash").agg(F.count(F.lit(1)).alias("rows"))
    named = silver.where(~T.is_blank("doc_id")).select("doc_id", F.trim("file_path").alias("file_path"), "content_hash")
    owned = named.where("file_path IS NOT NULL").select("file_path", "doc_id").union(
        texts.join(named.select("content_hash", "doc_id").distinct(), "content_hash").select("file_path", "doc_id")).distinct()
    with_vector = embeddings.where(F.size("embedding") == dim).select("chunk_id", F.lit(1).alias("_vector")).distinct()
    pairs = gold.where("doc_id IS NOT NULL AND chunk_text <> ''").select("doc_id", "chunk_index", "chunk_id").distinct() \
        .join(with_vector, "chunk_id", "left").groupBy("doc_id", "chunk_index").agg(F.max("_vector").alias("_vector"))
    chunks = pairs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("chunks"), F.count("_vector").alias("embedded"))
    found = owned.join(chunks, "doc_id", "left").groupBy("file_path").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("chunks").alias("chunks"), F.sum("embedded").alias("embedded"))
    counts = ["raw_rows", "documents", "chunks", "embedded"]
    rows = paths.join(texts.groupBy("file_path").agg(F.sum("rows").alias("raw_rows")), "file_path", "left").join(found, "file_path", "left") \
        .select("path", F.coalesce("supported", F.lit(False)).alias("supported"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    missing = F.when(~F.col("supported"), "unsupported").when(F.col("raw_rows") == 0, "raw").when(F.col("documents") == 0, "silver") \
        .when(F.col("chunks") == 0, "gold").when(F.col("embedded") < F.col("chunks"), "embeddings")
    return rows.withColumn("missing_from", missing)


_SEEN_SQL = "SELECT file_path, ingested_at, min(content_hash) AS content_hash FROM (%s) GROUP BY ALL" % D.HASHED_CANDIDATES_SQL

DOCUMENT_HISTORY_SQL = (
    "WITH s AS (" + _SEEN_SQL + "), c AS (SELECT *, lag(content_hash) OVER w IS DISTINCT FROM content_hash AS new FROM s "
    "WINDOW w AS (PARTITION BY file_path ORDER BY ingested_at)), "
    "v AS (SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY file_path ORDER BY ingested_at) AS version FROM c) "
    "SELECT file_path, CAST(version AS INTEGER) AS version, content_hash, min(ingested_at) AS valid_from, "
    "lead(min(ingested_at)) OVER (PARTITION BY file_path ORDER BY version) AS valid_to, count(*) AS sightings "
    "FROM v GROUP BY file_path, version, content_hash"
)

MONITOR_RUNS_SQL = (
    "WITH s AS (" + _SEEN_SQL + "), r AS (SELECT ingested_at, count(*) AS n, lag(ingested_at) OVER (ORDER BY ingested_at) AS p FROM raw_docs GROUP BY ingested_at), "
    "v AS (SELECT ingested_at, count(*) AS n FROM (" + D.HASHED_CANDIDATES_SQL + ") GROUP BY ALL) "
    "SELECT r.ingested_at, r.p AS previous_run, r.n - coalesce(v.n, 0) AS rejected, "
    "(SELECT count(*) FROM s WHERE s.ingested_at = r.ingested_at) AS files, "
    "(SELECT count(*) FROM s WHERE s.ingested_at = r.ingested_at AND NOT EXISTS (SELECT 1 FROM s o WHERE o.file_path = s.file_path AND o.ingested_at = r.p)) AS new_files, "
    "(SELECT count(*) FROM s JOIN s o USING (file_path) WHERE s.ingested_at = r.ingested_at AND o.ingested_at = r.p AND o.content_hash <> s.content_hash) AS changed_files, "
    "(SELECT count(*) FROM s WHERE s.ingested_at = r.p AND NOT EXISTS (SELECT 1 FROM s o WHERE o.file_path = s.file_path AND o.ingested_at = r.ingested_at)) AS missing_files "
    "FROM r LEFT JOIN v ON v.ingested_at = r.ingested_at"
)

TRACE_FILES_SQL = (
    "WITH h AS (" + D.HASHED_CANDIDATES_SQL + "), d AS (SELECT * FROM silver_docs WHERE length(trim(doc_id, ' ')) > 0), "
    "o AS (SELECT trim(file_path, ' ') AS file_path, doc_id FROM d UNION SELECT h.file_path, d.doc_id FROM h JOIN d USING (content_hash)), "
    "g AS (SELECT doc_id, chunk_index, bool_or(chunk_id IN (SELECT chunk_id FROM chunk_embeddings WHERE len(embedding) = 1024)) AS e "
    "FROM gold_chunks WHERE chunk_text <> '' GROUP BY ALL), "
    "t AS (SELECT l.path, coalesce(lower(regexp_extract(l.path, '[^.]*$')) IN ('pdf', 'txt', 'json'), false) AS supported, "
    "(SELECT count(*) FROM h WHERE h.file_path = trim(l.path, ' ')) AS raw_rows, "
    "(SELECT count(*) FROM o WHERE o.file_path = trim(l.path, ' ')) AS documents, "
    "(SELECT count(*) FROM o JOIN g USING (doc_id) WHERE o.file_path = trim(l.path, ' ')) AS chunks, "
    "(SELECT count(*) FROM o JOIN g USING (doc_id) WHERE g.e AND o.file_path = trim(l.path, ' ')) AS embedded FROM landing_files l) "
    "SELECT *, CASE WHEN NOT supported THEN 'unsupported' WHEN raw_rows = 0 THEN 'raw' WHEN documents = 0 THEN 'silver' "
    "WHEN chunks = 0 THEN 'gold' WHEN embedded < chunks THEN 'embeddings' END AS missing_from FROM t"
)
