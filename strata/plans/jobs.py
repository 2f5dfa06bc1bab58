"""Ready-to-run jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns its result as a DataFrame. Jobs with side
effects (layer writes, batches, snapshots, exports) write into a fresh run folder under
the session's checkpoint root and return what they wrote, read back. Parameters a job
would normally get from its caller (run time, thresholds, size limits) use the
defaults documented on each job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import text as T
from strata.functions import vectors as V
from strata.operators import documents as D
from strata.operators import embeddings as E
from strata.operators import evaluation as N
from strata.operators import export as X
from strata.operators import history as H
from strata.operators import keywords as W
from strata.operators import quality as Q
from strata.operators import related as R
from strata.operators import search as S
from strata.operators import store as O
from strata.operators import summaries as M
from strata.plans import pipelines as P
from strata.session import run_folder, run_time, ship_package
from strata.sinks import tables as K
from strata.sources import landing as L

# Time at which `index_as_of_job` resolves the current build.
INDEX_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
# Size limit applied by `file_size_limit_job`, in bytes.
MAX_FILE_BYTES = 10 * 1024 * 1024


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet("%s/%s.parquet" % (tables_dir.rstrip("/"), name))


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema, max_files_per_trigger: int = 1):
    """A stored table, one file or a folder of files, read as a stream of its files."""
    ship_package(spark)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet("%s/%s.parquet*" % (tables_dir.rstrip("/"), name))
    )


def _corpus(spark, d):
    return S.search_corpus(table(spark, d, "gold_chunks"))


# --------------------------------------------------------------------------- landing zone
def file_extension_job(spark, d):
    """Lower-cased extension of every landing file (text after the last dot)."""
    return L.file_extensions(table(spark, d, "landing_files"))


def filter_supported_files_job(spark, d):
    """Landing files labelled supported (pdf, txt, json in any case) or skipped."""
    return L.filter_supported_files(table(spark, d, "landing_files"))


def file_size_limit_job(spark, d, max_bytes: int = MAX_FILE_BYTES):
    """Supported landing files and whether each is within the size limit (default 10 MiB)."""
    return L.file_size_limit(table(spark, d, "landing_files"), max_bytes)


def read_text_files_job(spark, d):
    """Landing .txt files decoded to text, bad bytes replaced."""
    return L.read_text_files(table(spark, d, "landing_files"))


def read_json_files_job(spark, d):
    """Landing .json files read as opaque text, like text files."""
    return L.read_json_files(table(spark, d, "landing_files"))


def read_pdf_files_job(spark, d, extractor=None):
    """Text of every landing PDF from the extractor; failures keep their error and also go to a rejects table."""
    root = run_folder(spark, "read_pdf_files")
    K.write_overwrite(L.read_pdf_files(table(spark, d, "landing_files"), extractor), root + "/read")
    read = spark.read.parquet(root + "/read")
    K.commit_version(read.where("error IS NOT NULL"), root + "/rejects")
    return read


def read_by_format_job(spark, d, extractor=None):
    """All supported landing files in one table, each read by its format."""
    return L.read_by_format(table(spark, d, "landing_files"), extractor)


def run_counts_job(spark, d, extractor=None):
    """Counts of one ingestion run: files found, skipped, rejected and written."""
    return P.run_counts(P.classify_landing(table(spark, d, "landing_files"), extractor))


def ingest_raw_job(spark, d, extractor=None):
    """Overwrite a fresh raw layer from the landing files; returns the raw rows written."""
    root = run_folder(spark, "ingest_raw")
    P.ingest_raw(table(spark, d, "landing_files"), run_time(), root + "/raw", root + "/raw_rejects", extractor)
    return spark.read.parquet(root + "/raw")


def parse_json_documents_job(spark, d):
    """Landing JSON files checked for validity, with their top-level keys."""
    from strata.operators.metadata import parse_json_documents
    return parse_json_documents(table(spark, d, "landing_files"))


def extract_document_metadata_job(spark, d):
    """Title, author and date found in each raw document."""
    from strata.operators.metadata import document_metadata
    return document_metadata(table(spark, d, "raw_docs"))


# --------------------------------------------------------------------------- raw and silver
def raw_quality_filter_job(spark, d):
    """Raw rows with a path and non-blank content."""
    return Q.raw_quality_filter(table(spark, d, "raw_docs"))


def raw_quality_rejects_job(spark, d):
    """Raw rows failing the raw quality check, each with its reason, in a table whose commit record counts them."""
    root = run_folder(spark, "raw_quality_rejects")
    K.commit_version(Q.raw_quality_rejects(table(spark, d, "raw_docs")), root + "/raw_rejects")
    return K.read_current(spark, root + "/raw_rejects")


def silver_quality_filter_job(spark, d):
    """Raw rows fit for silver (non-blank path, content present), path trimmed."""
    return Q.silver_quality_filter(table(spark, d, "raw_docs"))


def clean_text_job(spark, d):
    """Raw content normalised: control characters, tags and entities removed, spaces collapsed, lower case."""
    return D.clean_documents(table(spark, d, "raw_docs"))


def drop_empty_content_job(spark, d):
    """Raw documents whose cleaned text is not empty."""
    return D.drop_empty_content(table(spark, d, "raw_docs"))


def content_hash_job(spark, d):
    """SHA-256 of each cleaned document, the deduplication key."""
    return D.hash_documents(table(spark, d, "raw_docs"))


def dedupe_latest_job(spark, d):
    """One raw document per content hash: latest ingestion, ties to the smallest path."""
    return D.dedupe_latest(table(spark, d, "raw_docs"))


def duplicate_content_report_job(spark, d):
    """Audit of documents that share a cleaned text and which copy is kept."""
    return D.duplicate_content_report(table(spark, d, "raw_docs"))


def enrich_silver_job(spark, d):
    """Deduplicated documents with id, processing time, source label and language, in silver order."""
    return D.enrich_silver(D.dedupe_latest(table(spark, d, "raw_docs")), run_time())


def raw_to_silver_job(spark, d):
    """Append the silver rows of the raw table to a fresh silver layer; returns them."""
    root = run_folder(spark, "raw_to_silver")
    P.append_silver(table(spark, d, "raw_docs"), root + "/silver", run_time())
    return _read_or_empty(spark, root + "/silver", D.SILVER_COLUMNS, table(spark, d, "silver_docs"))


def upsert_silver_job(spark, d):
    """Merge the raw table into a copy of silver as a new committed version."""
    root = run_folder(spark, "upsert_silver")
    silver = table(spark, d, "silver_docs")
    K.commit_version(P.upsert_silver(silver, table(spark, d, "raw_docs"), run_time()), root + "/silver", replaces=silver)
    return K.read_current(spark, root + "/silver")


def document_history_job(spark, d):
    """Every version of each source file over all ingestion runs, with the time it was current."""
    return H.document_history(table(spark, d, "raw_docs"))


def replace_changed_documents_job(spark, d):
    """Gold after all ingestion runs: exactly the chunks of the texts that files hold now.

    The newest run is applied to the tables that the earlier ones left, as a daily job would.
    """
    root, raw = run_folder(spark, "replace_changed_documents"), table(spark, d, "raw_docs")
    newest = F.lit(raw.agg(F.max("ingested_at")).first()[0]).cast("timestamp")
    for run in (raw.where(F.col("ingested_at") < newest), raw.where(F.col("ingested_at") == newest)):
        P.replace_changed(run, root, run_time())
    return K.read_current(spark, root + "/gold")


def monitor_runs_job(spark, d):
    """Every ingestion run compared with the one before it: rejected rows, new, changed and missing files."""
    return H.monitor_runs(table(spark, d, "raw_docs"))


def trace_files_job(spark, d):
    """How far every landing file got through the layers, and the first one it is missing from."""
    return H.trace_files(*[table(spark, d, t) for t in ("landing_files", "raw_docs", "silver_docs", "gold_chunks", "chunk_embeddings")])


def assign_ids_job(spark, d):
    """Document and chunk ids derived from content, stable across reruns."""
    return D.assign_ids(table(spark, d, "silver_docs"))


def gold_quality_filter_job(spark, d):
    """Silver rows fit for chunking: id and path non-blank, content present."""
    return Q.gold_quality_filter(table(spark, d, "silver_docs"))


def detect_language_job(spark, d):
    """Language label of each silver document from stop-word evidence."""
    from strata.operators.metadata import detect_language
    return detect_language(table(spark, d, "silver_docs"))


# --------------------------------------------------------------------------- gold
def chunk_text_job(spark, d):
    """Silver documents cut into consecutive 500-character chunks from index 0."""
    docs = D.current_documents(table(spark, d, "silver_docs")).select("doc_id", "content")
    return D.chunk_documents(docs)


def overlapping_chunks_job(spark, d):
    """Silver documents cut into 512-token windows overlapping by 50 tokens."""
    return D.overlapping_chunks(D.current_documents(table(spark, d, "silver_docs")).select("doc_id", "content"))


def silver_to_gold_job(spark, d):
    """Append the gold rows of the silver table to a fresh gold layer; returns them."""
    root = run_folder(spark, "silver_to_gold")
    P.append_gold(table(spark, d, "silver_docs"), root + "/gold", run_time())
    return _read_or_empty(spark, root + "/gold", D.GOLD_COLUMNS, table(spark, d, "gold_chunks"))


def upsert_gold_job(spark, d):
    """Merge chunks of silver into a copy of gold as a new committed version, adding only new chunks."""
    root = run_folder(spark, "upsert_gold")
    gold = table(spark, d, "gold_chunks")
    K.commit_version(P.upsert_gold(gold, table(spark, d, "silver_docs"), run_time()), root + "/gold", replaces=gold)
    return K.read_current(spark, root + "/gold")


def dedupe_gold_chunks_job(spark, d):
    """Rewrite a copy of gold without rerun copies, as a new committed version."""
    root = run_folder(spark, "dedupe_gold_chunks")
    gold = table(spark, d, "gold_chunks")
    K.commit_version(D.dedupe_gold_chunks(gold), root + "/gold", replaces=gold)
    return K.read_current(spark, root + "/gold")


def gold_completeness_check_job(spark, d):
    """Per silver document: are exactly its expected chunks in gold?"""
    return D.gold_completeness_check(table(spark, d, "silver_docs"), table(spark, d, "gold_chunks"))


def propagate_deletions_job(spark, d):
    """Rewrite copies of silver and gold without rows of deleted files; report what went."""
    root = run_folder(spark, "propagate_deletions")
    landing = table(spark, d, "landing_files").select("path")
    silver, gold = table(spark, d, "silver_docs"), table(spark, d, "gold_chunks")
    K.commit_version(P.kept_rows(silver, landing), root + "/silver", replaces=silver)
    K.commit_version(P.kept_rows(gold, landing), root + "/gold", replaces=gold)
    return P.deletion_report(silver, gold, landing)


def preview_layer_job(spark, d, n: int = 50):
    """A small repeatable preview of gold with shortened chunk text."""
    g = table(spark, d, "gold_chunks")
    return (
        g.orderBy(F.asc_nulls_first("doc_id"), F.asc_nulls_first("chunk_index"),
                  F.asc_nulls_first("chunk_id"), F.asc_nulls_first("gold_timestamp"))
        .limit(n)
        .select("chunk_id", "doc_id", "chunk_index", T.preview("chunk_text").alias("preview"))
    )


def tolerant_layer_scan_job(spark, d):
    """Each stored layer read with missing and corrupt files skipped, as row counts per layer."""
    from strata.sources.layers import read_layer
    out = None
    for name in ("raw_docs", "silver_docs", "gold_chunks"):
        df = read_layer(spark, "%s/%s.parquet" % (d.rstrip("/"), name), tolerant=True)
        # Every column is hashed, so that rows which cannot be read are not counted from file footers.
        digest = F.xxhash64(*df.columns)
        part = df.agg((F.count_if(digest >= 0) + F.count_if(digest < 0)).alias("rows")).select(F.lit(name).alias("layer"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


# --------------------------------------------------------------------------- export
def classify_instruction_job(spark, d):
    """The instruction text chosen for each gold chunk by keyword rules."""
    return X.classify_instructions(table(spark, d, "gold_chunks"))


def truncate_output_job(spark, d):
    """Training target of each gold chunk: stripped text capped at 600 characters."""
    return X.truncated_outputs(table(spark, d, "gold_chunks"))


def instruction_record_job(spark, d):
    """Each instruction record serialised as one JSON object text."""
    return X.instruction_json(table(spark, d, "gold_chunks"))


def build_instruction_dataset_job(spark, d):
    """Write the JSONL export of the whole gold table and return the records written."""
    path = run_folder(spark, "instruction_dataset") + "/instructions"
    K.write_jsonl(X.instruction_records(table(spark, d, "gold_chunks")), path)
    return spark.read.schema(X.RECORD_SCHEMA).json(path)


# --------------------------------------------------------------------------- embeddings and index
def embed_chunks_job(spark, d):
    """Embed every gold chunk into one batch named by the run time; returns the batch."""
    root = run_folder(spark, "embed_chunks")
    ts = run_time()
    emb = E.embed_chunks(table(spark, d, "gold_chunks"), ts)
    if K.write_embedding_batch(emb, root, ts) == 0:
        raise E.EmptyInputError("no gold chunk with text to embed")
    return spark.read.parquet(root).drop("batch_id")


def embed_new_chunks_job(spark, d):
    """Embed only gold chunks that no stored batch holds; returns the new batch (maybe empty)."""
    root = run_folder(spark, "embed_new_chunks")
    ts = run_time()
    emb = E.embed_new_chunks(table(spark, d, "gold_chunks"), table(spark, d, "chunk_embeddings"), ts)
    if K.write_embedding_batch(emb, root, ts) == 0:
        return spark.createDataFrame([], "chunk_id string, doc_id string, chunk_index int, "
                                         "embedding array<float>, embedding_timestamp timestamp")
    return spark.read.parquet(root).drop("batch_id")


def l2_normalize_job(spark, d):
    """Stored vectors with their norm, scaled to unit length."""
    return E.normalize_embeddings(table(spark, d, "chunk_embeddings"))


def index_stats_job(spark, d):
    """Per embedding batch: rows, vectors, chunks, widths and zero vectors."""
    return E.index_stats(table(spark, d, "chunk_embeddings"))


def index_validation_job(spark, d):
    """Pre-index checks over all batches: nulls, width, zero, unit length, duplicates."""
    return E.index_validation(table(spark, d, "chunk_embeddings"))


def embedding_coverage_job(spark, d):
    """Per chunk: is its current text in the index (current, stale, missing, orphaned)?"""
    return E.embedding_coverage(table(spark, d, "gold_chunks"), table(spark, d, "chunk_embeddings"))


def build_index_job(spark, d):
    """Merge all batches into one snapshot, publish it and return its rows."""
    root = run_folder(spark, "build_index")
    P.build_and_publish(table(spark, d, "chunk_embeddings"), root + "/index", run_time(),
                        rejects_path=root + "/index_rejects")
    return K.read_latest_snapshot(spark, root + "/index")


def index_metadata_job(spark, d):
    """Publish the index and its metadata under one stamp; returns the metadata, without vectors."""
    root = run_folder(spark, "index_metadata")
    return P.publish_with_metadata(table(spark, d, "chunk_embeddings"), root + "/index", run_time())


def publish_index_job(spark, d):
    """Publish the merged index as a snapshot and append its manifest row; returns the row."""
    root = run_folder(spark, "publish_index")
    _, manifest = P.build_and_publish(table(spark, d, "chunk_embeddings"), root + "/index", run_time())
    return manifest


def refresh_index_job(spark, d):
    """Embed the current gold table and publish a fresh snapshot; returns the snapshot rows."""
    root = run_folder(spark, "refresh_index")
    P.refresh_index(table(spark, d, "gold_chunks"), root + "/embeddings", root + "/index", run_time())
    return K.read_latest_snapshot(spark, root + "/index")


def run_all_layers_job(spark, d, extractor=None):
    """Landing files to raw, silver, gold, embeddings and an index snapshot in one run."""
    root = run_folder(spark, "run_all_layers")
    P.run_all_layers(table(spark, d, "landing_files"), root, run_time(), extractor)
    snap = K.read_latest_snapshot(spark, root + "/index")
    if snap is None:  # no file held any text: an index without rows
        snap = E.build_index(table(spark, d, "chunk_embeddings").limit(0))
    return snap.select(*E.INDEX_COLUMNS)


def self_retrieval_check_job(spark, d):
    """Every indexed vector used as a query: its self score and the rank of its own chunk."""
    return E.self_retrieval_check(E.build_index(table(spark, d, "chunk_embeddings")))


def cluster_vectors_job(spark, d):
    """Indexed vectors assigned to k-means cells, for cell-based search."""
    return E.cluster_vectors(E.build_index(table(spark, d, "chunk_embeddings")))


# --------------------------------------------------------------------------- store listing
def list_raw_files_job(spark, d):
    """Inventory of the store's raw prefix: key, size, time and readable size."""
    return O.list_raw_files(table(spark, d, "store_objects"))


def format_file_size_job(spark, d):
    """Object sizes rendered as B, KB or MB labels."""
    return O.format_sizes(table(spark, d, "store_objects"))


def latest_artifact_job(spark, d):
    """The newest object of each artifact kind in the store."""
    return O.latest_artifact(table(spark, d, "store_objects"))


def load_latest_index_job(spark, d):
    """The newest complete index build in the store; fails when there is none."""
    return O.require_index(O.load_latest_index(table(spark, d, "store_objects")))


def index_as_of_job(spark, d, as_of: dt.datetime = INDEX_AS_OF):
    """The index build that was current at a past time (default 2026-07-01 UTC)."""
    return O.index_as_of(table(spark, d, "store_objects"), as_of)


def index_metadata_mismatch_job(spark, d):
    """Whether the newest index and newest metadata objects come from one build."""
    return O.index_metadata_mismatch(table(spark, d, "store_objects"))


def read_embedding_batches_job(spark, d):
    """Embedding batch objects directly under the embeddings prefix; fails when there is none."""
    return O.require_batches(O.embedding_batch_objects(table(spark, d, "store_objects")))


# --------------------------------------------------------------------------- search
def rewrite_query_job(spark, d):
    """Search requests with their question rewritten into compact search text."""
    return table(spark, d, "search_requests").select("query_id", T.rewrite_query("query").alias("rewritten"))


def embed_queries_job(spark, d):
    """Search requests with the vector of their question, same encoder as the chunks."""
    return S.embed_requests(table(spark, d, "search_requests"))


def knn_top_k_job(spark, d):
    """Exact top k chunks per rewritten question, before thresholds."""
    return S.knn_top_k(table(spark, d, "search_requests"), _corpus(spark, d)).select(
        "query_id", "rank", "doc_id", "chunk_index", "score")


def similarity_scores_job(spark, d):
    """How every request scores against every chunk: count, mean, maximum and histogram per request.

    Shows where thresholds would cut, without a row for each request and chunk.
    """
    return S.score_distribution(S.rewritten_requests(table(spark, d, "search_requests")), _corpus(spark, d))


def out_of_context_gate_job(spark, d):
    """Per search request: best score and whether it reaches the relevance floor."""
    return S.out_of_context_gate(table(spark, d, "search_requests"), _corpus(spark, d))


def relative_cutoff_job(spark, d):
    """Hits of passing requests scoring at least 80% of the best, renumbered."""
    return S.relative_cutoff(table(spark, d, "search_requests"), _corpus(spark, d))


def semantic_search_job(spark, d):
    """Every search request answered with a status and ranked chunks (the flagship)."""
    return S.semantic_search(table(spark, d, "search_requests"), _corpus(spark, d))


def search_response_job(spark, d):
    """One nested response per search request: query, status, count, results, message."""
    _expect_long_rows(spark, K.SHARED_TEXTS)
    return S.search_responses(table(spark, d, "search_requests"), _corpus(spark, d))


def plain_search_job(spark, d):
    """Top k chunks per request on the question as written, no thresholds."""
    return S.plain_search(table(spark, d, "search_requests"), _corpus(spark, d))


def relevance_bands_job(spark, d):
    """Each search hit labelled with the relevance band of its score."""
    return S.relevance_bands(S.semantic_search(table(spark, d, "search_requests"), _corpus(spark, d)))


def relevance_band_audit_job(spark, d):
    """Per relevance band: hits before thresholds, hits the thresholds keep, requests."""
    return S.relevance_band_audit(table(spark, d, "search_requests"), _corpus(spark, d))


def approximate_search_job(spark, d):
    """Approximate top k per request from the nearest k-means cells, exact scores."""
    from strata.operators.approximate import approximate_search
    return approximate_search(table(spark, d, "search_requests"), _corpus(spark, d))


def keyword_search_job(spark, d):
    """The k chunks that share the most telling words with each request, for names and exact terms."""
    return W.keyword_search(table(spark, d, "search_requests"), _corpus(spark, d))


def search_published_index_job(spark, d):
    """Search requests answered from a published snapshot of gold, by the encoder that made it."""
    root = run_folder(spark, "search_published_index")
    how = {"encoder": V.trigram_encoder, "encoder_name": V.TRIGRAM_ENCODER_NAME}
    P.refresh_index(table(spark, d, "gold_chunks"), root + "/embeddings", root + "/index", run_time(), dim=V.TRIGRAM_DIM, **how)
    return P.search_published(table(spark, d, "search_requests"), root + "/index", S.semantic_search, **how)


def answer_passages_job(spark, d):
    """Questions answered with passages: hits with the text around them, close hits joined."""
    requests, corpus = table(spark, d, "search_requests").where("doc_id IS NULL OR doc_id = ''"), _corpus(spark, d)
    return S.answer_passages(S.semantic_search(requests, corpus), corpus)


def evaluate_retrieval_job(spark, d):
    """How high search ranks the documents that contain each benchmark passage.

    The corpus is `documents`, taken through silver and gold. The share of passages found
    and the mean reciprocal rank are stored beside the result, as table `report`.
    """
    root = run_folder(spark, "evaluate_retrieval")
    raw = table(spark, d, "documents").select(
        F.col("doc_id").cast("string").alias("file_path"), F.col("text").alias("content"), F.lit(run_time()).cast("timestamp").alias("ingested_at"))
    P.append_silver(raw, root + "/silver", run_time())
    silver = spark.read.parquet(root + "/silver")
    P.append_gold(silver, root + "/gold", run_time())
    K.write_overwrite(N.evaluate_retrieval(table(spark, d, "benchmark"), silver, spark.read.parquet(root + "/gold")), root + "/ranks")
    ranks = spark.read.parquet(root + "/ranks")
    K.commit_version(N.retrieval_report(ranks), root + "/report")
    return ranks


def compare_encoders_job(spark, d):
    """How every request's answer would change with the smaller trigram encoder, before anything is embedded anew.

    Totals over all requests are stored beside the result, as table `report`.
    """
    root, corpus = run_folder(spark, "compare_encoders"), _corpus(spark, d)
    requests = table(spark, d, "search_requests").where("(doc_id IS NULL OR doc_id = '') AND query IS NOT NULL AND coalesce(k, 1) >= 1")
    K.write_overwrite(corpus.withColumn("embedding", E.embedding_column("chunk_text", V.trigram_encoder)), root + "/embedded")
    new = S.semantic_search(requests, spark.read.parquet(root + "/embedded"), encoder=V.trigram_encoder, dim=V.TRIGRAM_DIM)
    K.write_overwrite(N.compare_answers(S.semantic_search(requests, corpus), new), root + "/compared")
    compared = spark.read.parquet(root + "/compared")
    K.commit_version(N.comparison_report(compared), root + "/report")
    return compared


def related_documents_job(spark, d):
    """The five documents most similar in content to each indexed document."""
    return R.related_documents(R.document_vectors(table(spark, d, "chunk_embeddings")))


def unknown_documents_job(spark, d):
    """Search requests naming a document that has no chunk."""
    known = table(spark, d, "gold_chunks").where(
        F.col("chunk_text").isNotNull() & (F.col("chunk_text") != "")).select("doc_id").distinct()
    s = S.unknown_document_requests(table(spark, d, "search_requests"), known).select(
        F.lit("search").alias("source"), "query_id", "doc_id")
    m = S.unknown_document_requests(table(spark, d, "summary_requests"), known).select(
        F.lit("summary").alias("source"), "query_id", "doc_id")
    return s.unionByName(m)


# --------------------------------------------------------------------------- summaries
def route_summary_requests_job(spark, d):
    """Each summary request labelled document mode, question mode or invalid."""
    return M.route_summary_requests(table(spark, d, "summary_requests")).select("query_id", "mode")


def document_chunks_job(spark, d):
    """Every chunk of each requested document, in reading order."""
    return S.document_chunks(table(spark, d, "summary_requests"), _corpus(spark, d)).select(
        "query_id", "rank", "doc_id", "chunk_index", "chunk_text", "score")


def assemble_context_job(spark, d):
    """The context text and chunk count each summary request sends to the generator."""
    _expect_long_rows(spark)
    return M.assemble_contexts(table(spark, d, "summary_requests"), _corpus(spark, d)).select(
        "query_id", "context", "chunks_used")


def summary_sources_job(spark, d):
    """The distinct documents that contributed context to each summary."""
    ctx = M.assemble_contexts(table(spark, d, "summary_requests"), _corpus(spark, d))
    return ctx.select("query_id", "sources", F.size("sources").cast("int").alias("n_sources"))


def summary_citations_job(spark, d):
    """Per summary request, the chunk ids and ranks its context came from."""
    return M.summary_citations(table(spark, d, "summary_requests"), _corpus(spark, d))


def top_document_job(spark, d):
    """The document of the best hit of each question-mode summary request."""
    routed = M.route_summary_requests(table(spark, d, "summary_requests"))
    hits = M.question_hits(routed, _corpus(spark, d))
    return hits.groupBy("query_id").agg(F.min_by("doc_id", "rank").alias("doc_id"))


def build_prompt_job(spark, d):
    """The generator prompt of each answerable summary request."""
    _expect_long_rows(spark)
    ctx = M.assemble_contexts(table(spark, d, "summary_requests"), _corpus(spark, d))
    return M.build_prompts(ctx).select("query_id", "kind", "prompt")


def generate_summaries_job(spark, d):
    """Generator output or error per prompt, from one stored generation run."""
    req = table(spark, d, "summary_requests")
    return M.stored_summaries(req, K.store(M.context_texts(req, _corpus(spark, d)), "summary_contexts"))


def summarize_requests_job(spark, d):
    """Every summary request answered with one status row, context and summary."""
    _expect_long_rows(spark)
    return M.summarize_requests(table(spark, d, "summary_requests"), _corpus(spark, d))


def _summaries_of(spark, d, mode: str):
    _expect_long_rows(spark)
    req = M.route_summary_requests(table(spark, d, "summary_requests")).where(F.col("mode") == mode).drop("mode")
    return M.summarize_requests(req, _corpus(spark, d), keep_failed_context=True)


def summarize_by_query_job(spark, d):
    """Summaries of the retrieved chunks of question-mode requests."""
    return _summaries_of(spark, d, "query").select("query_id", "status", "doc_id", "chunks_used", "context", "summary", "message")


def summarize_document_job(spark, d):
    """Summaries of whole requested documents, every chunk in reading order."""
    return _summaries_of(spark, d, "document").select("query_id", "status", "doc_id", "chunks_used", "context", "summary")


def summarize_collection_job(spark, d):
    """Every document of the collection summarised, however long, in rounds of 16 pieces a call."""
    from strata.operators.collection import summarize_collection
    return summarize_collection(_corpus(spark, d))


# --------------------------------------------------------------------------- streaming
def incremental_ingest_job(spark, d, extractor=None):
    """Landing files ingested as a stream, each once, with a checkpoint; returns the raw rows."""
    from strata.streaming.ingest import incremental_ingest
    root = run_folder(spark, "incremental_ingest")
    stream = table_stream(spark, d, "landing_files", L.LANDING_SCHEMA)
    incremental_ingest(stream, root + "/raw", root + "/rejects", root + "/checkpoint", extractor)
    return spark.read.parquet(root + "/raw")


def stream_search_requests_job(spark, d):
    """Search requests answered as a stream, each exactly once; returns the answers."""
    from strata.streaming.search import stream_search
    root = run_folder(spark, "stream_search_requests")
    schema = table(spark, d, "search_requests").schema
    stream = table_stream(spark, d, "search_requests", schema)
    stream_search(stream, _corpus(spark, d), root + "/answers", root + "/checkpoint")
    return spark.read.parquet(root + "/answers").select(
        "query_id", "status", "rank", "score", "doc_id", "chunk_index", "chunk_text")


def standing_searches_job(spark, d):
    """Search requests as saved searches over gold arriving as a stream: the best documents for each."""
    from strata.streaming.standing import standing_searches
    root = run_folder(spark, "standing_searches")
    stream = table_stream(spark, d, "gold_chunks", table(spark, d, "gold_chunks").schema, max_files_per_trigger=16)
    return standing_searches(stream, table(spark, d, "search_requests"), root, root + "/checkpoint")


# --------------------------------------------------------------------------- helpers
def _expect_long_rows(spark, settings=K.LONG_ROWS):
    """Results with whole documents in a row need writers that look at their size more often, unless the session says how often."""
    for name, value in settings.items():
        if spark.conf.get(name, None) in (None, K.LONG_ROWS.get(name), K.SHARED_TEXTS.get(name)):
            spark.conf.set(name, value)


def _read_or_empty(spark, path, columns, like: DataFrame):
    from strata.session import try_read
    df = try_read(spark, path)
    if df is None:
        return spark.createDataFrame([], like.select(*columns).schema)
    return df.select(*columns)

