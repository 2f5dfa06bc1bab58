"""A manifest of a table as a tree of hashes, with the proof of every row.

Rows are the leaves. Sixteen neighbours make a parent: a grouped aggregation spreads them
over sixteen columns, and the hash of these columns put together is the parent's. Leaving
out a child's own column gives its siblings, which are all that is needed to compute the
parent from the child. Each group of rows has a tree of its own, and the roots of these
are the leaves of one more tree. Who holds the root can check any single row against it.

Trees are climbed level by level, each a sixteenth of the one before, and walked down again
to hand every row its path. No parent has more than sixteen children, so a large group is
as good as a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import stage

#: Children of a node.
FANOUT = 16
_SLOTS = [f"slot{i}" for i in range(FANOUT)]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_hash(columns: list[Column]) -> Column:
    """Hash of a row: every value after its length in bytes, so that no two rows read alike; `-` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add `place`: the number of each row within its `tree`, from 0, in the order given.

    Ranges of the whole order are numbered in their own tasks; a tree that spans several
    continues where the range before it ended.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The id holds the number of the range above 33 bits and the place in it below.
    numbered = stage(ranged.withColumn("_at", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_at", 33)), "manifest-order")
    earlier = Window.partitionBy("tree").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    pieces = numbered.groupBy("tree", "_range").agg(F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_rows"))
    pieces = pieces.select("tree", "_range", "_start", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return numbered.join(pieces, ["tree", "_range"]).withColumn("place", F.col("_at") - F.col("_start") + F.col("_before")).drop("_at", "_range", "_start", "_before")


def _parents(nodes: DataFrame) -> DataFrame:
    """The level above `nodes` (tree, place, node: a struct with a hash): tree, place, a column for each child, hash."""
    slot = F.col("place") % FANOUT
    rows = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(*[F.max(F.when(slot == i, F.col("node"))).alias(s) for i, s in enumerate(_SLOTS)])
    # A node without any neighbour is the root of its tree already.
    joined = F.sha2(F.concat_ws("", *[F.col(f"{s}.hash") for s in _SLOTS]), 256)
    return rows.withColumn("alone", (F.col("place") == 0) & F.col("slot1").isNull()).withColumn("hash", F.when(F.col("alone"), F.col("slot0.hash")).otherwise(joined))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """All levels above `nodes`, up to the one where each tree is a single node."""
    levels = []
    while True:
        levels.append(stage(_parents(nodes), "manifest-level"))
        if levels[-1].where("place > 0").isEmpty():
            return levels
        nodes = levels[-1].select("tree", "place", F.struct("hash").alias("node"))


def _descend(tops: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Hand the path of each tree's top (tree, path and more columns) down to the nodes that `levels` stand on.

    Returns tree, node, path and the other columns. A path lists, from the node up, the hashes before and after it.
    """
    nodes = tops.withColumn("place", F.lit(0).cast("long"))
    others = [c for c in tops.columns if c not in ("tree", "path")]
    for level in reversed(levels):
        def child(i: int) -> Column:
            before, after = (F.concat_ws("", *[F.col(f"{s}.hash") for s in side]) for side in (_SLOTS[:i], _SLOTS[i + 1 :]))
            step = F.array(F.struct(before.alias("before"), after.alias("after")))
            path = F.when(F.col("alone"), F.col("path")).otherwise(F.concat(step, F.col("path")))
            return F.when(F.col(_SLOTS[i]).isNotNull(), F.struct((F.col("place") * FANOUT + i).alias("place"), F.col(_SLOTS[i]).alias("node"), path.alias("path")))

        found = nodes.drop("node").join(level.drop("hash"), ["tree", "place"]).select("tree", *others, F.explode(F.array_compact(F.array(*map(child, range(FANOUT))))).alias("child"))
        nodes = found.select("tree", *others, "child.*")
    return nodes.drop("place")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All hashes of a path in one text, from the leaf's neighbours up to the root's children."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def manifest(rows: DataFrame, group: Column, key: Column, leaf: Column, keep: list[Column]) -> DataFrame:
    """Leaf, root and path of every row: the columns `keep`, leaf, subroot (of its group), root, path.

    Rows of one `group` are leaves in ascending order of `key`, equal keys in the order of
    their hashes; groups are ordered by their text, null first. `fold(leaf, path)` gives
    `root` for an unchanged row. An empty table gives no rows.
    """
    item = F.struct(leaf.alias("hash"), F.struct(*keep).alias("kept"))
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")).alias("tree"), key.alias("key"), item.alias("node"))
    levels = _climb(_placed(leaves, ["key", "node.hash"]).select("tree", "place", "node"))
    groups = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.struct("hash", F.col("tree").alias("name")).alias("node"))
    upper = _climb(_placed(groups, ["name"]).select("tree", "place", "node"))
    root = upper[-1].select("tree", F.col("hash").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    tops = _descend(root, upper).select(F.col("node.name").alias("tree"), "root", F.col("node.hash").alias("subroot"), "path")
    return _descend(tops, levels).select("node.kept.*", F.col("node.hash").alias("leaf"), "subroot", "root", "path")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, tried on texts that lost their capital letters.

    One document in five is checked with A-Z lower-cased; it must fail unless it had no capitals.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")

    def leaf(text: Column) -> Column:
        return row_hash([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, leaf(F.translate("text", _UPPER, _LOWER)))
    rows = manifest(docs, F.col("source"), F.col("doc_id"), leaf(F.col("text")), [F.col("doc_id"), changed.alias("changed")])
    folded = rows.withColumn("folded_root", fold(F.coalesce("changed", "leaf"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
