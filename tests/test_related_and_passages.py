"""Related documents against a plain comparison of all pairs, and passages around made-up hits."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from strata.operators import related as R
from strata.operators import search as S


def test_related_documents_equal_plain_comparison(spark):
    """Random made-up vectors with copies, a document of many chunks, zeros, and blocks of a few documents."""
    rng, day = np.random.default_rng(3), dt.datetime(2026, 1, 1)
    vectors = {"d%02d" % i: rng.normal(size=(1 + (i == 7) * 60 + i % 3, 8)) for i in range(40)}
    vectors["copy"], vectors["far"] = 3 * vectors["d05"], -vectors["d05"]
    rows = [("%s-%d" % (d, n), d, v.tolist(), day) for d, m in vectors.items() for n, v in enumerate(m)]
    rows += [rows[0], (rows[1][0], "d01", [9.0] * 8, day - dt.timedelta(1)), ("z", "zero", [0.0] * 8, day), ("s", "short", [1.0] * 7, day), ("n", None, [1.0] * 8, day),
             ("u", "cancels", [1.0] * 8, day), ("v", "cancels", [-1.0] * 8, day), ("e", "", [1.0] * 8, day), ("x", "null", None, day)]
    table = spark.createDataFrame(rows, "chunk_id string, doc_id string, embedding array<double>, embedding_timestamp timestamp").repartition(3)
    means = {d: (m / np.linalg.norm(m, axis=1, keepdims=True)).mean(0) for d, m in vectors.items()}
    expected = set()
    for d, a in means.items():
        scores = sorted((-round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 6), o) for o, b in means.items() if o != d)
        expected |= {(d, n + 1, o, -s) for n, (s, o) in enumerate(scores[:5])}
    for block in (2048, 9):
        found = {tuple(r) for r in R.related_documents(R.document_vectors(table, dim=8), dim=8, block=block).collect()}
        assert {r[:3] for r in found} == {r[:3] for r in expected}
        assert np.allclose(sorted(r[3] for r in found), sorted(r[3] for r in expected), atol=2e-6)
        both = {(a, b): s for a, _, b, s in found}
        assert all(both.get((b, a), s) == s for (a, b), s in both.items())
    assert R.related_documents(R.document_vectors(table.limit(0), dim=8), dim=8).count() == 0


def test_related_documents_do_not_copy_vectors(spark):
    """Blocks are read where they are compared; no vector is moved once for every other block."""
    vectors = spark.range(12).selectExpr("concat('d', id) AS doc_id", "array(cos(id), sin(id)) AS vector")
    found = R.related_documents(vectors, dim=2, block=3)
    assert found.count() == 60
    assert "explode" not in found._jdf.queryExecution().executedPlan().toString()


def test_close_hits_share_a_passage(spark):
    """Hits 2 and 4 meet at chunk 3, hit 8 stands alone at the end, and chunk 6 is missing."""
    corpus = spark.createDataFrame([("d", i, "<%d>" % i) for i in range(9) if i != 6] + [("e", 0, "only")], "doc_id string, chunk_index int, chunk_text string")
    hits = spark.createDataFrame([(1, 1, 0.9, "d", 8), (1, 2, 0.8, "d", 4), (1, 3, 0.7, "e", 0), (1, 4, 0.6, "d", 2), (2, None, None, None, None)],
                                 "query_id long, rank int, score double, doc_id string, chunk_index int")
    found = [tuple(r) for r in S.answer_passages(hits, corpus).orderBy("query_id", "rank").collect()]
    assert found == [(1, 1, "d", 7, 8, 1, 0.9, "<7><8>"), (1, 2, "d", 1, 5, 2, 0.8, "<1><2><3><4><5>"), (1, 3, "e", 0, 0, 1, 0.7, "only")]
