"""Mix the sources of a corpus to target weights.

Every source gets a target number of words; its documents are then repeated at the rate
target / size: floor(rate) times, plus one more copy with a probability equal to the
fraction, drawn from a hash of the document id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import WORD, stage

#: Draws fall into this many steps; a source's last copied step is chosen to meet its target.
STEPS = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, .. `cycle`, repeating, over the sources by code point, null last.

    `sources` has one row per source, so the single-task numbering is over names only.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Share the size of the whole corpus over its sources by weight.

    `sources`: source, source_size, weight. A target stops at `max_repeats` times the
    source's size, and what is left over is shared again by weight until no source is
    above. Each pass is one aggregation; only two sums return to the driver. Adds `target`.
    """
    most = F.col("source_size") * max_repeats
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        at_cap = most <= F.col("weight") * F.lit(level)
        capped, weight, n = sources.agg(
            F.sum(F.when(at_cap, most).otherwise(0)), F.sum(F.when(at_cap, 0.0).otherwise(F.col("weight"))), F.count_if(at_cap)
        ).first()
        if n == full or not weight:
            return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(level)))
        level, full = (total - capped) / weight, n


def repetitions(sized: DataFrame, weights=cyclic_weights, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    `sized`: doc_id, source, size (a stored table: it is read three times). Adds
    source_size, target, copies. The draw of a document is a hash of its id. Its cut-off
    is the fraction of the rate, shifted by as much as the sizes of the documents drawn
    would miss the target; with many documents the shift vanishes. Documents of size 0 are
    taken as often as others of their draw; sources without words keep one copy of each.
    """
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(STEPS)).cast("int")
    drawn = sized.withColumn("draw", draw)
    # Sums per source and step meet before they are summed per source: at most STEPS rows each.
    steps = stage(drawn.groupBy("source", "draw").agg(F.sum("size").alias("size")), "mixing-steps")
    targets = source_targets(weights(steps.groupBy("source").agg(F.sum("size").alias("source_size"))), max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    targets = stage(targets.withColumn("whole", F.floor(rate + 1e-12).cast("int")).withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size")), "mixing-targets")

    # The steps up to `last` fit into what each source still lacks; step `also` fills the gap best.
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    filled = steps.join(targets.select(F.col("source").alias("of"), "extra"), F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("upto", upto)
    fits, every = F.col("upto") <= F.col("extra"), Window.partitionBy("source")
    filled = filled.withColumn("last", F.coalesce(F.max(F.when(fits, F.col("draw"))).over(every), F.lit(-1)))
    filled = filled.withColumn("gap", F.col("extra") - F.coalesce(F.max(F.when(fits, F.col("upto"))).over(every), F.lit(0)))
    miss = F.when((F.col("draw") > F.col("last")) & (F.abs(F.col("gap") - F.col("size")) < F.col("gap")), F.struct(F.abs(F.col("gap") - F.col("size")), "draw"))
    cut = filled.groupBy(F.col("source").alias("of")).agg(F.max("last").alias("last"), F.min_by("draw", miss).alias("also"))
    rates = targets.join(cut, targets["source"].eqNullSafe(cut["of"])).drop("of").withColumnRenamed("source", "of")
    return (
        drawn.join(rates, F.col("source").eqNullSafe(F.col("of")))
        # A text without words fits any gap, also that of a source at its limit.
        .withColumn("copies", F.least(F.lit(max_repeats), F.col("whole") + ((F.col("draw") <= F.col("last")) | F.col("draw").eqNullSafe(F.col("also"))).cast("int")))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )


def mix_sources(docs: DataFrame, weights=cyclic_weights, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The documents of the mix: each row of `docs` as often as its source's rate says.

    `docs` needs doc_id, text and source; all its columns and their order are kept. Rows
    repeated under one doc_id share their draw. Null texts count as empty, a null source
    is a source of its own, and an empty table gives an empty mix.
    """
    names = docs.columns
    # Columns travel under names of their own, so that any names in the input do no harm.
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    key, text, source = (F.col(f"c{names.index(c)}") for c in ("doc_id", "text", "source"))
    sized = stage(plain.select(key.alias("doc_id"), source.alias("source"), word_count(text).alias("size")), "mixing-sizes")
    # One row per id, so that repeated rows are not multiplied by each other.
    copies = repetitions(sized, weights, max_repeats, seed).groupBy("doc_id", "source").agg(F.max("copies").alias("copies"))
    mixed = plain.join(copies, key.eqNullSafe(copies["doc_id"]) & source.eqNullSafe(copies["source"]))
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*plain.columns).toDF(*names)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words the mix takes of it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")
    return repetitions(sized).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
