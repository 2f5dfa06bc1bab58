"""Link embeddings of one label whose cosine similarity is 0.98 or more.

An inverted multi-index: each half of the vectors has a codebook of its own, and a pair of
codewords is a cell. A vector is stored in its nearest cell and visits others from near
to far, until the cells left could hold less than the allowed share of its neighbours.
What it meets there is compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.staging import prepare, stage

COSINE = 0.98
#: Vectors that the codebooks are fitted on, at most; every vector is indexed.
SAMPLE = 20_000
#: Vectors wanted in a cell on average; sets the number of codewords.
CELL = 256
#: How far beyond the expected offset of a neighbour, in standard deviations, cells are still
#: visited. At 5, fewer than one in a million neighbours of random direction is missed.
DEVIATIONS = 5.0
#: Vectors of a tile; larger cells are cut, and a task compares two tiles.
TILE = 8192


def is_usable(vector: Column) -> Column:
    """Not null, not zero, and all components finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def codebook(points: np.ndarray, size: int, seed: int = 7) -> np.ndarray:
    """At most `size` k-means centres of the distinct points."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(seed).permutation(len(points))[:size]]
    while True:
        nearest = _squares(points, centres).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in points.T], 1)
        moved = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
        if np.abs(moved - centres).max(initial=0) < 1e-3:
            return moved
        centres = moved


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def visits(unit: np.ndarray, books: tuple[np.ndarray, np.ndarray], reach: np.ndarray) -> Iterator[tuple[int, list[int]]]:
    """For each unit vector, its own cell and then the others within its `reach`, nearest first.

    The distance of a cell is that of its border, in both halves together.
    """
    half, margins, own = books[0].shape[1], [], []
    for book, part in zip(books, (unit[:, :half], unit[:, half:])):
        squares = _squares(part, book)
        nearest = squares.argmin(1)
        apart = 2 * np.sqrt(_squares(book, book))[nearest]
        gap = squares - squares[np.arange(len(part)), nearest][:, None]
        margins.append(np.where(apart > 0, gap / np.maximum(apart, 1e-12), 0.0))
        own.append(nearest)
    width = len(books[1])
    for i in range(len(unit)):
        home = int(own[0][i]) * width + int(own[1][i])
        near = [np.flatnonzero(m[i] <= reach[i]) for m in margins]
        far = np.add.outer(margins[0][i][near[0]] ** 2, margins[1][i][near[1]] ** 2)
        a, b = np.nonzero(far <= reach[i] ** 2)
        order = np.argsort(far[a, b], kind="stable")
        cells = near[0][a[order]] * width + near[1][b[order]]
        yield home, [home, *(int(c) for c in cells if c != home)]


def _compare(table: pa.Table) -> pa.Table:
    """Links of the visitors in one pair of tiles, and one common root for what hangs together there."""
    is_member = table.column("member").to_numpy(zero_copy_only=False)
    ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
    unit = np.stack([v.values.to_numpy() for v in table.column("vector")])
    unit = unit / np.linalg.norm(unit, axis=1)[:, None]
    members, visitors = np.flatnonzero(is_member), np.flatnonzero(~is_member)
    names, where = np.unique(ids, return_inverse=True)  # a vector can be both
    root, links = np.arange(len(names)), np.zeros(len(visitors), np.int64)
    for at in range(0, len(visitors), 256):
        rows = visitors[at : at + 256]
        near = unit[rows] @ unit[members].T >= COSINE
        near &= ids[rows][:, None] != ids[members]
        links[at : at + 256] = near @ copies[members]
        for i in np.flatnonzero(near.any(1)):
            nodes = np.append(where[members[near[i]]], where[rows[i]])
            roots = root[nodes]
            if roots.min() != roots.max():
                root[np.isin(root, roots)] = roots.min()
    counts = np.zeros(len(ids), np.int64)
    counts[visitors] = links
    return pa.table({"id": ids, "links": counts, "root": names[root[where]]})


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Number of links and component of every vector.

    `vectors`: vec_id (an integer), embedding (an array of numbers), label. Only vectors of
    equal length and label link; unusable vectors and null labels link with nothing. Equal
    vectors are indexed once and counted as often as they occur. Returns vec_id, n_links,
    component_id (the least vec_id reachable), kept (whether that is the vector itself).
    """
    spark = vectors.sparkSession
    prepare(spark)
    rows = stage(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("string").alias("label")), "vector-rows")
    can_link = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("vector"))
    usable = rows.where(can_link)
    same = ["label", F.size("vector").alias("length"), F.xxhash64("vector").alias("h1"), F.hash("vector").alias("h2")]
    keyed = usable.select("vec_id", *same)
    groups = keyed.groupBy("label", "length", "h1", "h2").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = stage(groups.join(usable.select(F.col("vec_id").alias("id"), "vector"), "id").dropDuplicates(["id"]), "vector-distinct")
    longest, most = distinct.groupBy("label").agg(F.max("length").alias("length"), F.count(F.lit(1)).alias("n")).agg(F.max("length"), F.max("n")).first()
    if longest is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))

    def units(column) -> np.ndarray:
        full = np.zeros((len(column), longest + longest % 2))
        for i, v in enumerate(column):
            v = np.asarray(v, float)
            full[i, : len(v)] = v / np.linalg.norm(v)
        return full

    sample = units([r[0] for r in distinct.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").collect()])
    half, words = sample.shape[1] // 2, max(1, int(np.ceil(np.sqrt(most / CELL))))
    books = spark.sparkContext.broadcast((codebook(sample[:, :half], words), codebook(sample[:, half:], words)))
    radius = np.sqrt(2 - 2 * COSINE)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                # A neighbour's offset towards a border depends on the vector's own length, not on that of others.
                reach = radius * np.minimum(1, DEVIATIONS / np.sqrt(batch.column("length").to_numpy()))
                found = list(visits(units([v.values.to_numpy() for v in batch.column("vector")]), books.value, reach))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([h for h, _ in found], pa.int32()), pa.array([c for _, c in found], pa.list_(pa.int32()))], [*batch.schema.names, "home", "cells"])

    cells = stage(distinct.select("id", "copies", "label", "length", "vector").mapInArrow(index, "id long, copies long, label string, length int, vector array<double>, home int, cells array<int>"), "vector-cells")
    place = ["label", "length", "cell"]
    members, visitors = cells.withColumn("cell", F.col("home")), cells.withColumn("cell", F.explode("cells"))
    sizes = members.groupBy(*place).count().join(visitors.groupBy(*place).agg(F.count(F.lit(1)).alias("visitors")), place)
    tiles = sizes.select(*place, F.ceil(F.col("count") / TILE).cast("int").alias("columns"), F.ceil(F.col("visitors") / TILE).cast("int").alias("rows"))

    def spread(side: DataFrame, own: str, other: str, member: bool) -> DataFrame:
        return side.join(tiles, place).select(
            *place, F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), "id", "copies", "vector", F.lit(member).alias("member"))

    pairs = spread(visitors, "rows", "columns", False).unionByName(spread(members, "columns", "rows", True))
    met = stage(pairs.groupBy(*place, "rows", "columns").applyInArrow(_compare, "id long, links long, root long"), "vector-links")
    links = met.groupBy("id").agg(F.sum("links").alias("links"))
    classes = components(met.select(F.col("id").alias("a"), F.col("root").alias("b")))
    firsts = groups.join(links, "id", "left").join(classes, "id", "left").select("label", "length", "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = keyed.join(firsts, ["label", "length", "h1", "h2"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~can_link).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
