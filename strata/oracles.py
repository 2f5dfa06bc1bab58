"""Reference SQL (DuckDB dialect) stating what some queries return, used by the tests.

Each statement lives beside the code of its query; this module only collects them by
query name. Views are named after the stored tables.
"""

from strata.operators import documents as D
from strata.operators import embeddings as E
from strata.operators import export as X
from strata.operators import history as H
from strata.operators import keywords as W
from strata.operators import quality as Q
from strata.operators import search as S
from strata.operators import store as O
from strata.sources import landing as L

ORACLE_SQL = {
    "raw_quality_filter": Q.RAW_QUALITY_FILTER_SQL,
    "raw_quality_rejects": Q.RAW_QUALITY_REJECTS_SQL,
    "silver_quality_filter": Q.SILVER_QUALITY_FILTER_SQL,
    "gold_quality_filter": Q.GOLD_QUALITY_FILTER_SQL,
    "clean_text": D.CLEAN_TEXT_SQL,
    "drop_empty_content": D.DROP_EMPTY_CONTENT_SQL,
    "content_hash": D.CONTENT_HASH_SQL,
    "dedupe_latest": D.DEDUPE_LATEST_SQL,
    "duplicate_content_report": D.DUPLICATE_CONTENT_REPORT_SQL,
    "document_history": H.DOCUMENT_HISTORY_SQL,
    "monitor_runs": H.MONITOR_RUNS_SQL,
    "trace_files": H.TRACE_FILES_SQL,
    "keyword_search": W.KEYWORD_SEARCH_SQL,
    "assign_ids": D.ASSIGN_IDS_SQL,
    "chunk_text": D.CHUNK_TEXT_SQL,
    "overlapping_chunks": D.OVERLAPPING_CHUNKS_SQL,
    "gold_completeness_check": D.GOLD_COMPLETENESS_CHECK_SQL,
    "dedupe_gold_chunks": D.DEDUPE_GOLD_CHUNKS_SQL,
    "classify_instruction": X.CLASSIFY_INSTRUCTION_SQL,
    "truncate_output": X.TRUNCATE_OUTPUT_SQL,
    "build_instruction_dataset": X.BUILD_INSTRUCTION_DATASET_SQL,
    "preview_layer": X.PREVIEW_LAYER_SQL,
    "file_extension": L.FILE_EXTENSION_SQL,
    "filter_supported_files": L.FILTER_SUPPORTED_FILES_SQL,
    "file_size_limit": L.FILE_SIZE_LIMIT_SQL,
    "latest_artifact": O.LATEST_ARTIFACT_SQL,
    "load_latest_index": O.LOAD_LATEST_INDEX_SQL,
    "index_as_of": O.INDEX_AS_OF_SQL,
    "index_metadata_mismatch": O.INDEX_METADATA_MISMATCH_SQL,
    "read_embedding_batches": O.READ_EMBEDDING_BATCHES_SQL,
    "format_file_size": O.FORMAT_FILE_SIZE_SQL,
    "list_raw_files": O.LIST_RAW_FILES_SQL,
    "index_stats": E.INDEX_STATS_SQL,
    "index_validation": E.INDEX_VALIDATION_SQL,
    "rewrite_query": S.REWRITE_QUERY_SQL,
    "knn_top_k": S.KNN_TOP_K_SQL,
    "plain_search": S.PLAIN_SEARCH_SQL,
    "out_of_context_gate": S.OUT_OF_CONTEXT_GATE_SQL,
    "relative_cutoff": S.RELATIVE_CUTOFF_SQL,
    "semantic_search": S.SEMANTIC_SEARCH_SQL,
    "relevance_bands": S.RELEVANCE_BANDS_SQL,
    "document_chunks": S.DOCUMENT_CHUNKS_SQL,
    "unknown_documents": S.UNKNOWN_DOCUMENTS_SQL,
}
