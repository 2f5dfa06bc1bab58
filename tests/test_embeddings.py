"""Embeddings, index checks, k-means cells, self retrieval and approximate search."""

import datetime as dt
import hashlib
import os
import re
import time

import numpy as np

from strata.functions import vectors as V
from strata.operators import embeddings as E
from strata.operators import search as S
from strata.plans import jobs

T0 = dt.datetime(2026, 6, 1)
EMB = ("chunk_id string, doc_id string, file_path string, chunk_text string, chunk_index int, content_hash string, "
       "embedding array<float>, embedding_timestamp timestamp, batch_id string")


def test_hashing_embedding_matches_python(spark):
    texts = ["Python, Spark & SQL!", "", "ÀÉ accents only é", "spark spark"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [np.asarray(r[0]) for r in df.select(V.hashing_embedding("t")).collect()]
    for t, g in zip(texts, got):
        v = np.zeros(1024)
        for tok in re.findall("[a-z0-9]+", t.lower()):
            v[int(hashlib.md5(tok.encode()).hexdigest()[:8], 16) % 1024] += 1
        n = np.linalg.norm(v)
        want = v / n if n > 0 else v
        assert g.shape == (1024,) and np.allclose(g, want.astype(np.float32))


def test_l2_normalize_rows(spark):
    df = spark.createDataFrame([("a", "b", [3.0, 4.0]), ("z", "b", [0.0, 0.0]), ("n", "b", None)],
                               "chunk_id string, batch_id string, embedding array<float>")
    out = {r["chunk_id"]: r for r in E.normalize_embeddings(df).collect()}
    assert out["a"]["norm"] == 5.0 and np.allclose(out["a"]["embedding"], [0.6, 0.8])
    assert out["z"]["norm"] == 0.0 and list(out["z"]["embedding"]) == [0.0, 0.0]
    assert out["n"]["norm"] is None and out["n"]["embedding"] is None


def test_l2_normalize_computes_the_norm_once(spark):
    """A vector of 40,000 values is done at once; a norm for each value would take minutes."""
    df = spark.range(1).selectExpr("'a' AS chunk_id", "'b' AS batch_id", "array_repeat(CAST(2 AS FLOAT), 40000) AS embedding")
    began = time.monotonic()
    row = E.normalize_embeddings(df).first()
    assert row["norm"] == 400.0 and set(row["embedding"]) == {np.float32(0.005)}
    assert time.monotonic() - began < 15


def test_index_checks(spark):
    rows = [("c1", "d", "p", "t", 0, "h", [1.0, 0.0], T0, "b1"), ("c1", "d", "p", "t", 0, "h", [1.0, 0.0], T0, "b2"),
            ("c2", "d", "p", "t", 1, "h", [0.0, 0.0], T0, "b1"), ("c3", "d", "p", "t", 2, "h", [2.0, 0.0], T0, "b1"),
            ("c4", "d", "p", "t", 3, "h", None, T0, "b1"), ("c5", "d", "p", "t", 4, "h", [1.0], T0, "b2")]
    df = spark.createDataFrame(rows, EMB)
    checks = {r["check"]: r["failing"] for r in E.index_validation(df, dim=2).collect()}
    assert checks == {"null_vector": 1, "wrong_dimension": 1, "zero_vector": 1, "not_unit": 1, "duplicate_chunk": 1}
    stats = {r["batch_id"]: r for r in E.index_stats(df).collect()}
    assert (stats["b2"]["rows"], stats["b2"]["min_dim"], stats["b2"]["max_dim"]) == (2, 1, 2)
    assert stats["b1"]["zero_vectors"] == 1 and stats["b1"]["vectors"] == 3


def test_self_retrieval(spark):
    rng = np.random.default_rng(7)
    vecs = rng.normal(size=(40, 8))
    vecs /= np.linalg.norm(vecs, axis=1, keepdims=True)
    vecs[5] = vecs[4]
    rows = [("c%02d" % i, "d", "p", "t", i, "h", [float(x) for x in v], T0, "b") for i, v in enumerate(vecs)]
    rows.append(("zero", "d", "p", "t", 99, "h", [0.0] * 8, T0, "b"))
    index = E.build_index(spark.createDataFrame(rows, EMB), dim=8)
    out = {r["chunk_id"]: r for r in E.self_retrieval_check(index, dim=8, block_rows=16).collect()}
    assert len(out) == 41
    f32 = np.asarray([r[6] for r in rows], dtype=np.float32).astype(np.float64)
    for i, (cid, *_rest) in enumerate(rows):
        d = f32 @ f32[i]
        want = 1 + int(sum(1 for j in range(len(rows)) if j != i and d[j] > d[i] + 1e-12))
        assert out[cid]["self_rank"] == want
    assert out["zero"]["self_score"] == 0.0


def test_self_retrieval_compares_few_blocks_and_misses_nothing(spark):
    rng = np.random.default_rng(11)
    unit = rng.normal(size=(1500, 8))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit[:200] * (1 + 1e-3 * rng.random((200, 1)))  # a little longer: they beat their originals
    vecs = np.vstack([unit, near, np.repeat(unit[:1], 300, axis=0), unit[300:330] * 3, np.zeros((2, 8))]).astype(np.float32)
    index = spark.createDataFrame([("c%04d" % i, v.tolist()) for i, v in enumerate(vecs)], "chunk_id string, embedding array<float>")
    x = vecs.astype(np.float64)
    own = (x * x).sum(axis=1)
    want = 1 + (x @ x.T > (own + 1e-12 * np.maximum(1, own))[:, None]).sum(axis=1)
    got = {r.chunk_id: r.self_rank for r in E.self_retrieval_check(index, dim=8, block_rows=50).collect()}
    assert got == {"c%04d" % i: n for i, n in enumerate(want)} and max(want) > 2

    same_length = index.where("chunk_id < 'c1500'")
    blocks = E._ordered_blocks(same_length, 8, 50)
    n = blocks.select("block").distinct().count()
    assert n > 20 and E.rival_blocks(blocks).count() < n * n / 5
    assert blocks.groupBy("block").count().agg({"count": "max"}).first()[0] < 200


def test_refresh_publishes_each_chunk_once_when_repeated(spark, tmp_path):
    from strata.plans import pipelines as P
    from strata.sinks.tables import read_latest_snapshot

    gold = spark.createDataFrame([("c%d" % i, "d%d" % (i % 3), "p", "text %d" % i, i, "h", T0, T0) for i in range(9)],
                                 "chunk_id string, doc_id string, file_path string, chunk_text string, chunk_index int, "
                                 "content_hash string, ingested_at timestamp, gold_timestamp timestamp")
    for _ in range(2):  # the second run writes into the same batch folder
        report, _ = P.refresh_index(gold, str(tmp_path / "batches"), str(tmp_path / "index"), T0, dim=16)
        assert report["vectors"] == 9
        assert sorted(r.chunk_id for r in read_latest_snapshot(spark, str(tmp_path / "index")).collect()) == ["c%d" % i for i in range(9)]


def test_cells_are_a_fixed_point(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(5, 6)) * 4
    pts = np.concatenate([c + rng.normal(size=(30, 6)) for c in centers])
    rows = [("c%03d" % i, "d", "p", "t", i, "h", [float(x) for x in p], T0, "b") for i, p in enumerate(pts)]
    index = E.build_index(spark.createDataFrame(rows, EMB), dim=6)
    cells = {r["chunk_id"]: r["cell"] for r in E.cluster_vectors(index, cells=8, dim=6).collect()}
    again = {r["chunk_id"]: r["cell"] for r in E.cluster_vectors(index, cells=8, dim=6).collect()}
    assert cells == again and len(set(cells.values())) <= 8
    x = np.asarray([r[6] for r in rows], dtype=np.float32).astype(np.float64)
    lab = np.asarray([cells[r[0]] for r in rows])
    cents = {c: x[lab == c].mean(axis=0) for c in set(lab)}
    for i in range(len(x)):
        d = {c: np.sum((x[i] - m) ** 2) for c, m in cents.items()}
        assert d[lab[i]] <= min(d.values()) * (1 + 1e-6) + 1e-12


def test_embedding_coverage_matches_python(spark):
    import pyarrow.parquet as pq

    for sub in ("odd", "sf0.01"):
        d = os.path.join(os.environ["TEST_DATA_DIR"], sub)
        gold = {}
        for r in pq.read_table(os.path.join(d, "gold_chunks.parquet")).to_pylist():
            if r["chunk_text"]:
                gold[r["chunk_id"]] = (r["doc_id"], r["chunk_text"])
        idx = {}
        for r in pq.read_table(os.path.join(d, "chunk_embeddings.parquet")).to_pylist():
            if r["embedding"] is None or len(r["embedding"]) != 1024:
                continue
            key = (r["embedding_timestamp"], [-ord(c) for c in r["batch_id"]])
            old = idx.get(r["chunk_id"])
            if old is None or key > old[0]:
                idx[r["chunk_id"]] = (key, r["doc_id"], r["chunk_text"])
        want = {}
        for cid in set(gold) | set(idx):
            if cid not in gold:
                want[cid] = (idx[cid][1], "orphaned")
            elif cid not in idx:
                want[cid] = (gold[cid][0], "missing")
            else:
                want[cid] = (gold[cid][0], "current" if gold[cid][1] == idx[cid][2] else "stale")
        got = {r["chunk_id"]: (r["doc_id"], r["status"])
               for r in jobs.embedding_coverage_job(spark, d).collect()}
        assert got == want
