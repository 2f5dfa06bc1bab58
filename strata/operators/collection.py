"""Summaries of whole documents of any length, by a generator that reads only a few chunks at once.

The chunks of a document are summarised in groups, the summaries again in groups, until one is
left. All documents go through a round together, so the number of Spark jobs follows the longest
one only. Each round is stored before the next one reads it: a retry never asks the generator again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.summaries import Generator
from strata.session import run_folder
from strata.sinks import tables as K

#: Pieces that the generator reads in one call.
GROUP = 16
#: Characters that `line_heads` keeps of each line.
HEAD = 30


def line_heads(texts: list[str]) -> list[str]:
    """The first characters of every line, joined by spaces. Stands in where no generator is given."""
    return [" ".join(line[:HEAD] for line in text.split("\n")) for text in texts]


def numbered_pieces(corpus: DataFrame, folder: str) -> DataFrame:
    """doc_id, place (the chunk's position in its document from 0), text and pieces (the document's chunks).

    Chunks are sorted by ranges and numbered inside them, so a very long document is spread over tasks.
    """
    ranged = corpus.select("doc_id", "chunk_index", F.col("chunk_text").alias("text")).repartitionByRange("doc_id", "chunk_index")
    K.write_overwrite(ranged.withColumn("part", F.spark_partition_id()), folder)
    stored = corpus.sparkSession.read.parquet(folder)
    whole = Window.partitionBy("doc_id")
    parts = stored.groupBy("doc_id", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "doc_id", "part", F.sum("n").over(whole).alias("pieces"), (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("doc_id", "part").orderBy("chunk_index")) - 1
    return stored.withColumn("place", place).join(parts, ["doc_id", "part"]).select("doc_id", (F.col("before") + F.col("place")).alias("place"), "text", "pieces")


def summarize_collection(corpus: DataFrame, generator: Generator = line_heads, group: int = GROUP) -> DataFrame:
    """One summary per document: doc_id, chunks, rounds, calls (of the generator) and summary.

    `corpus` holds one row per (doc_id, chunk_index). A round joins `group` pieces after another
    by line feeds for each call. At least one round is made. When a call fails or gives nothing,
    the document's rounds, calls and summary are null, and no more calls are made for it in later
    rounds; the other documents go on.
    """
    if group < 2:
        raise ValueError("a group needs two pieces at least, or the rounds never end")
    spark, root = corpus.sparkSession, run_folder(corpus.sparkSession, "summarize_collection")

    @F.pandas_udf("text string, error string")
    def summary(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            try:
                (answer,) = generator([text])
                out.append((answer, None if answer is not None else "no summary"))
            except Exception as e:
                out.append((None, "%s: %s" % (type(e).__name__, e)))
        return pd.DataFrame(out, columns=["text", "error"])

    pieces = numbered_pieces(corpus, root + "/chunks")
    documents = pieces.where("place = 0").select("doc_id", F.col("pieces").alias("chunks"))
    left, rounds, finished = documents.agg(F.max("chunks")).first()[0] or 0, 0, None
    pieces = pieces.withColumn("calls", F.lit(0).cast("long"))
    while finished is None or left > 1:
        rounds += 1
        calls = F.ceil(F.col("pieces") / group)
        joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "text"))), lambda x: x["text"]), "\n")
        groups = pieces.groupBy("doc_id", F.floor(F.col("place") / group).alias("place"), calls.alias("pieces"), (F.col("calls") + calls).alias("calls")).agg(joined.alias("text"))
        folder = "%s/round=%d" % (root, rounds)
        K.write_overwrite(groups.select("doc_id", "place", "pieces", "calls", summary("text").alias("made")), folder)
        made = spark.read.parquet(folder).select("doc_id", "place", "pieces", "calls", "made.text", "made.error")
        done = made.where("pieces = 1 AND error IS NULL").select("doc_id", F.lit(rounds).alias("rounds"), "calls", F.col("text").alias("summary"))
        finished = done if finished is None else finished.unionByName(done)
        failed = made.where("error IS NOT NULL").select("doc_id").distinct()
        pieces = made.where("pieces > 1").drop("error").join(failed, "doc_id", "left_anti")
        left = -(-left // group)
    return documents.join(finished, "doc_id", "left").select("doc_id", "chunks", "rounds", "calls", "summary")
