"""Audit replicas of a web archive and find damaged records without comparing all of them.

Records are hashed where they lie. The records of an archive file are cut, in the order of their
offsets, into ranges, whose hashes are hashed again into a tree per file. Replicas with equal
roots are equal. Where roots differ, only the ranges below them that differ are followed down to
the records. Records themselves decide where a range starts, not how many bytes or records lie
before them, so a lost or longer record touches its own range and not those behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import stage

#: Records of a lowest range, and ranges that the next higher one joins, on average.
FAN_OUT = 16


def warc_record(record_id: Column, url: Column, body: Column) -> Column:
    """A WARC response record as bytes. Nulls become empty fields."""
    payload = F.coalesce(body.cast("string"), F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:"), F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url.cast("string"), F.lit("")), F.lit("\r\nContent-Length: "), F.length(payload).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), payload, F.lit("\r\n\r\n").cast("binary"))


def archive_index(pages: DataFrame, file: Column) -> DataFrame:
    """Where each page's record lies in its archive file, and its hash.

    `pages`: page_id, url, html. `file` names the archive file of a page; the records of a
    file follow each other by page_id, equal ones by hash. Returns page_id, file, offset, size, sha256.
    Bodies are hashed where they are read; only short rows move.
    """
    record = warc_record(F.col("page_id"), F.col("url"), F.col("html"))
    hashed = pages.select("page_id", F.coalesce(file.cast("string"), F.lit("")).alias("file"), F.length(record).cast("long").alias("size"), F.sha2(record, 256).alias("sha256"))
    before = F.sum("size").over(Window.partitionBy("file").orderBy("page_id", "sha256").rowsBetween(Window.unboundedPreceding, -1))
    return hashed.withColumn("offset", F.coalesce(before, F.lit(0).cast("long")))


def levels_for(*indexes: DataFrame) -> int:
    """Levels from the root down that it takes until the ranges of the longest file are small."""
    most, levels = max(i.groupBy("file").count().agg(F.max("count")).first()[0] or 0 for i in indexes), 1
    while most > FAN_OUT**levels:
        levels += 1
    return levels


def offset_ranges(index: DataFrame, height: int) -> DataFrame:
    """Add range0, range1, ..: the ranges that a record lies in, from the smallest up to the whole file.

    A hash of its page tells whether a range starts with a record: one in FAN_OUT starts a
    range, one in FAN_OUT of these also one of the next level, and so on. A range is named by
    the hash it starts with. Repeated records of a page, and records without one, which go by
    their own hash, are numbered, so that many equal ones are cut into ranges too.
    """
    page = F.coalesce(F.col("page_id").cast("string"), F.col("sha256"))
    copy = F.row_number().over(Window.partitionBy("file", "_page").orderBy("offset"))
    so_far = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    drawn = index.repartition("file").withColumn("_page", page).withColumn("_copy", copy).withColumn("_draw", F.xxhash64("_page", "_copy"))

    def start(level: int) -> Column:
        starts = F.pmod("_draw", F.lit(FAN_OUT ** (level + 1)).cast("long")) == 0
        return F.coalesce(F.last(F.when(starts, F.col("_draw")), ignorenulls=True).over(so_far), F.lit(0))

    ranges = {f"range{level}": start(level) for level in range(height - 1)}
    return drawn.withColumns({**ranges, f"range{height - 1}": F.lit(0).cast("long")}).drop("_page", "_copy", "_draw")


def hash_tree(ranged: DataFrame, height: int) -> list[DataFrame]:
    """Trees of all files of an index with ranges, from the roots down: `height` tables of file, node, up, sha256.

    The hash of a lowest range covers those of its records in the order of their offsets, the
    hash of a higher one those of the ranges it joins. `up` is the range that the node lies in.
    """
    names = [f"range{level}" for level in range(height)]
    parts, levels = ranged.select("file", *names, "offset", "sha256"), []
    for level, name in enumerate(names):
        ordered = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("offset", "sha256"))), lambda x: x["sha256"]), " ")
        parts = stage(parts.groupBy("file", *names[level:]).agg(F.min("offset").alias("offset"), F.sha2(ordered, 256).alias("sha256")), "fixity-level")
        levels.append(parts.select("file", F.col(name).alias("node"), F.col(names[min(level + 1, height - 1)]).alias("up"), "sha256"))
    return levels[::-1]


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes that are not the same on both sides: file, node."""
    both = left.select("file", "node", F.col("sha256").alias("l")).join(right.select("file", "node", F.col("sha256").alias("r")), ["file", "node"], "full")
    return both.where(~F.col("l").eqNullSafe(F.col("r"))).select("file", "node").distinct()


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica departs from the original, found from the roots down.

    Both are indexes as `archive_index` gives, of the same files. Records are matched by file,
    page_id and hash, so one that only lies elsewhere is intact. Returns page_id, file,
    offset (in the original; of an extra record, in the replica), fault (changed, missing or
    extra), and both hashes. Equal replicas give no rows, and so do two empty ones.
    """
    indexes = [stage(i, "fixity-index") for i in (original, replica)]
    height = levels_for(*indexes)
    indexes = [stage(offset_ranges(i, height), "fixity-ranges") for i in indexes]
    trees = [hash_tree(i, height) for i in indexes]
    bad = None
    for left, right in zip(*trees):
        if bad is not None:
            above = bad.select("file", F.col("node").alias("up"))
            left, right = (side.join(above, ["file", "up"], "left_semi") for side in (left, right))
        bad = stage(_differing(left, right), "fixity-differing")
    near = None
    for index, is_found in zip(indexes, (False, True)):
        side = index.withColumnRenamed("range0", "node").join(bad, ["file", "node"], "left_semi").select("file", "page_id", "offset", "sha256", F.lit(is_found).alias("is_found"))
        near = side if near is None else near.unionByName(side)
    # Records of one page that are equal on both sides cancel out one by one; what is left is paired in order.
    copy = F.row_number().over(Window.partitionBy("file", "page_id", "sha256", "is_found").orderBy("offset"))
    sides = F.count(F.lit(1)).over(Window.partitionBy("file", "page_id", "sha256", "copy"))
    turn = F.row_number().over(Window.partitionBy("file", "page_id", "is_found").orderBy("offset"))
    left = near.repartition("file", "page_id").withColumn("copy", copy).withColumn("sides", sides).where("sides = 1").withColumn("turn", turn)
    of = {(c, s): F.max(F.when(F.col("is_found") == s, F.col(c))) for c in ("offset", "sha256") for s in (False, True)}
    pairs = left.groupBy("file", "page_id", "turn").agg(
        F.coalesce(of["offset", False], of["offset", True]).alias("offset"), of["sha256", False].alias("expected_sha256"), of["sha256", True].alias("found_sha256"))
    fault = F.when(F.col("found_sha256").isNull(), "missing").when(F.col("expected_sha256").isNull(), "extra").otherwise("changed")
    return pairs.select("page_id", "file", "offset", fault.alias("fault"), "expected_sha256", "found_sha256")
