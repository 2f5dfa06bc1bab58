"""Exact copies, phrases and manifests against plain computations on small tables."""

import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import exact_copies, manifest, phrases

from made_up import prose

BLANKS = re.compile(r"[\x20\x09-\x0D]")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_copies(rows):
    """doc_id -> (keep_id, group_size, kept, digest), by grouping whole texts."""
    groups = {}
    for i, text in rows:
        groups.setdefault(BLANKS.sub("", text or ""), []).append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), (n, i) == min(g), sha(plain)) for plain, g in groups.items() for n, i in g}


def test_copies_equal_plain_grouping(spark, odd_documents):
    """A third of the rows is one text, so its group spans several ranges."""
    rows = [(r.doc_id, r.text) for r in odd_documents.select("doc_id", "text").collect()]
    rows += [(1000 + i, "same text" + " " * (i % 3 == 1)) for i in range(400)] + [(2000 + i, prose(7, 80) + str(i % 90)) for i in range(300)]
    rows += [(3000, "tab\there"), (3001, "tabhere"), (3002, "\x0btab here\r\n"), (3003, "tab here"), (3004, "TABhere")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for batch in ("10000", "7"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        try:
            found = {r.doc_id: tuple(r)[1:] for r in exact_copies.exact_copies(docs).collect()}
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert found == expected_copies(rows)
    assert {r.doc_id for r in exact_copies.without_copies(docs).collect()} == {i for i, r in found.items() if r[2]}


def test_copies_in_ranges_of_a_few_rows(spark):
    """Groups longer than a range are put together again."""
    rows = [(i, "ab"[i % 2] * (1 + i % 2)) for i in range(500)] + [(900, "c")]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = exact_copies.exact_copies(docs)
        assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected_copies(rows)
        assert sorted(r.doc_id for r in exact_copies.without_copies(docs).collect()) == [0, 1, 900]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_copies_keep_columns_and_odd_rows(spark, odd_documents):
    """Rows without an id and repeated rows each count, and exactly one row of a group stays."""
    docs = odd_documents.union(odd_documents.where("doc_id = 7")).union(odd_documents.where("doc_id = 12").withColumn("doc_id", F.lit(None).cast("long")))
    kept = exact_copies.without_copies(docs)
    assert kept.schema == docs.schema
    assert kept.where("doc_id in (7, 8)").count() == 1 and kept.where("doc_id = 12").count() == 1 and kept.where("doc_id is null").count() == 0
    found = exact_copies.exact_copies(docs)
    assert found.count() == docs.count() and found.where("kept").count() == found.select("text_sha256").distinct().count()
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0 and exact_copies.without_copies(docs.limit(0)).count() == 0


def expected_phrases(rows, least):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.setdefault(lang, Counter()).update(" ".join(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = {}
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= least and " " in p}
        for p, a in found.items():
            if any(f" {p} " in f" {q} " and q != p and 100 * b >= 100 * a for q, b in found.items()):
                continue
            words = p.split(" ")
            cuts = [(" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]
            score, k = min((1000 * a * totals[lang] // (f[x] * f[y]), k) for k, (x, y) in enumerate(cuts))
            out[lang, p] = (a, f[cuts[k][0]], f[cuts[k][1]], totals[lang], score)
    return out


def test_phrases_equal_plain_counting(spark, odd_documents):
    """Made-up text with fixed phrases, a language without a name, and pieces that end early."""
    rows = [(r.lang, r.text) for r in odd_documents.select("lang", "text").collect()]
    rows += [("en", f"The Old Stone Bridge at {prose(i, 3)}. old stone {prose(i + 50, 6)}, a a a a a a a\nold\tstone bridge; at\x0bnoon") for i in range(40)]
    rows += [(None, "na na na na na na: " * 5), ("und", "na na batman"), ("fr", "l'été À é É" * 9)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    for least in (2, 9):
        found = phrases.scored_phrases(docs, least).collect()
        assert {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in found} == expected_phrases(rows, least)
        assert len(found) > 20
    assert phrases.scored_phrases(docs.limit(0)).count() == 0


def expected_tree(nodes):
    """Root and, for each leaf, the path as (before, after) pairs from the leaf up."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(where):
            run, slot = nodes[at // 16 * 16 : at // 16 * 16 + 16], at % 16
            paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
        nodes, where = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)], [at // 16 for at in where]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 17, None: 1, "b": 16}, {"a": 300, "": 2, **{f"s{i}": 1 for i in range(20)}}])
def test_manifest_equals_plain_tree(spark, sizes):
    ids = iter(range(10_000, 0, -1))
    rows = [(next(ids), source, None if n % 7 == 3 else "é" * (n % 5)) for source, size in sizes.items() for n in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    leaf = manifest.row_hash([docs["doc_id"], docs["text"]])
    found = {r.doc_id: r for r in manifest.manifest(docs, docs["source"], docs["doc_id"], leaf, [docs["doc_id"]]).withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()}
    assert len(found) == len(rows)

    def leaf_of(i, text):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))

    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((i, leaf_of(i, text)) for i, source, text in rows if source == s) for s in order]
    trees = [expected_tree([h for _, h in g]) for g in groups]
    root, upper = expected_tree([t[0] for t in trees])
    for g, (subroot, paths), above in zip(groups, trees, upper):
        for (i, h), path in zip(g, paths):
            r = found[i]
            assert (r.leaf, r.subroot, r.root, r.folded) == (h, subroot, root, root)
            assert [tuple(step) for step in r.path] == path + above


def test_manifest_tells_changed_documents(spark, odd_documents, tmp_path):
    docs = odd_documents.select("doc_id", "text", "lang", "source", F.length("text").alias("n_chars"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = manifest.document_manifest(spark, str(tmp_path)).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == len(texts)
    for r in rows:
        changed = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and re.search("[A-Z]", texts[r.doc_id])
        assert r.verified == (not changed)
    assert manifest.manifest(docs.limit(0), F.col("source"), F.col("doc_id"), F.lit("x"), [F.col("doc_id")]).count() == 0
