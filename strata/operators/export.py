"""Instruction-tuning export: one training record per gold chunk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import text as T

RECORD_SCHEMA = (
    "instruction string, input string, output string, "
    "metadata struct<doc_id: string, chunk_id: string, chunk_index: int>"
)


def classify_instructions(gold: DataFrame) -> DataFrame:
    """One instruction per distinct chunk_id with text, chosen by keyword rules."""
    return (
        gold.where(F.col("chunk_text").isNotNull())
        .select("chunk_id", "chunk_text").dropDuplicates(["chunk_id"])
        .select("chunk_id", T.classify_instruction("chunk_text").alias("instruction"))
    )


def truncated_outputs(gold: DataFrame, max_chars: int = T.OUTPUT_MAX_CHARS) -> DataFrame:
    """Training target per distinct chunk_id: text stripped of outer Unicode space, capped."""
    return (
        gold.where(F.col("chunk_text").isNotNull())
        .select("chunk_id", "chunk_text").dropDuplicates(["chunk_id"])
        .select("chunk_id", T.truncate_output("chunk_text", max_chars).alias("output"))
    )


def instruction_records(gold: DataFrame, max_chars: int = T.OUTPUT_MAX_CHARS) -> DataFrame:
    """One record per gold row with text (repeated rows give repeated records)."""
    return gold.where(F.col("chunk_text").isNotNull()).select(
        T.classify_instruction("chunk_text").alias("instruction"),
        F.lit("").alias("input"),
        T.truncate_output("chunk_text", max_chars).alias("output"),
        F.struct("doc_id", "chunk_id", F.col("chunk_index").cast("int").alias("chunk_index")).alias("metadata"),
    )


def instruction_json(gold: DataFrame, max_chars: int = T.OUTPUT_MAX_CHARS) -> DataFrame:
    """Each record serialised as one JSON object text, keyed by its chunk_id."""
    recs = gold.where(F.col("chunk_text").isNotNull()).select(
        "chunk_id",
        F.struct(
            T.classify_instruction("chunk_text").alias("instruction"),
            F.lit("").alias("input"),
            T.truncate_output("chunk_text", max_chars).alias("output"),
            F.struct("doc_id", "chunk_id", F.col("chunk_index").cast("int").alias("chunk_index")).alias("metadata"),
        ).alias("_r"),
    )
    return recs.select("chunk_id", F.to_json("_r").alias("record"))


# Reference SQL (DuckDB) for the export columns.
_INSTRUCTION_SQL = (
    "CASE WHEN contains(lower(chunk_text), 'experience') OR contains(lower(chunk_text), 'intern') "
    "OR contains(lower(chunk_text), 'worked') THEN '" + T.INSTRUCTION_RULES[0][1] + "' "
    "WHEN contains(lower(chunk_text), 'skills') OR contains(lower(chunk_text), 'technical') "
    "OR contains(lower(chunk_text), 'programming') THEN '" + T.INSTRUCTION_RULES[1][1] + "' "
    "WHEN contains(lower(chunk_text), 'education') OR contains(lower(chunk_text), 'university') "
    "OR contains(lower(chunk_text), 'b.tech') THEN '" + T.INSTRUCTION_RULES[2][1] + "' "
    "ELSE '" + T.DEFAULT_INSTRUCTION + "' END"
)
_SPACE_CLASS_SQL = (
    "[\\t\\n\\x0b\\x0c\\r\\x{1c}-\\x{1f} \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}"
    "\\x{202f}\\x{205f}\\x{3000}]"
)
_OUTPUT_SQL = "substring(regexp_replace(chunk_text, '^%s+|%s+$', '', 'g'), 1, 600)" % (_SPACE_CLASS_SQL, _SPACE_CLASS_SQL)

CLASSIFY_INSTRUCTION_SQL = (
    "SELECT DISTINCT chunk_id, %s AS instruction FROM gold_chunks WHERE chunk_text IS NOT NULL" % _INSTRUCTION_SQL
)
TRUNCATE_OUTPUT_SQL = "SELECT DISTINCT chunk_id, %s AS output FROM gold_chunks WHERE chunk_text IS NOT NULL" % _OUTPUT_SQL
BUILD_INSTRUCTION_DATASET_SQL = (
    "SELECT %s AS instruction, '' AS input, %s AS output, "
    "{'doc_id': doc_id, 'chunk_id': chunk_id, 'chunk_index': chunk_index} AS metadata "
    "FROM gold_chunks WHERE chunk_text IS NOT NULL" % (_INSTRUCTION_SQL, _OUTPUT_SQL)
)
PREVIEW_LAYER_SQL = (
    "SELECT chunk_id, doc_id, chunk_index, substring(chunk_text, 1, 200) AS preview FROM gold_chunks "
    "ORDER BY doc_id NULLS FIRST, chunk_index NULLS FIRST, chunk_id NULLS FIRST, gold_timestamp NULLS FIRST LIMIT 50"
)
