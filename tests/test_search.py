"""Search: thresholds, exact top k against a NumPy brute force, both scoring paths, statuses."""

import datetime as dt
import hashlib
import re

import numpy as np
import pytest

from strata.operators import search as S

T0 = dt.datetime(2026, 3, 1)
GOLD = ("chunk_id string, doc_id string, file_path string, chunk_text string, chunk_index int, "
        "content_hash string, ingested_at timestamp, gold_timestamp timestamp")
REQ = "query_id bigint, query string, k int, doc_id string"

# Made-up chunk texts for the tests.
TEXTS = [
    "python spark engineer with spark streaming", "java developer", "python data analyst",
    "university education in physics", "worked as an intern at a bank", "", "!!! ???",
    "spark spark spark", "technical skills python java spark", "python",
]


def _gold(spark, texts=TEXTS):
    rows = [("c%02d" % i, "d%d" % (i % 3), "p", t, i, "h", T0, T0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, GOLD)


def _vec(text, dim=1024):
    v = np.zeros(dim)
    for tok in re.findall("[a-z0-9]+", text.lower()):
        v[int(hashlib.md5(tok.encode()).hexdigest()[:8], 16) % dim] += 1
    return v


def _brute(texts, keys, query, k):
    q = _vec(query)
    rows = []
    for t, key in zip(texts, keys):
        c = _vec(t)
        den = np.sqrt((q * q).sum() * (c * c).sum())
        rows.append((-(q @ c / den if den > 0 else 0.0), key))
    rows.sort()
    return [(key, -s) for s, key in rows[:k]]


@pytest.mark.parametrize("block", [S.QUERY_BLOCK, 2])
def test_plain_search_equals_brute_force(spark, block):
    corpus = S.search_corpus(_gold(spark))
    reqs = spark.createDataFrame([(1, "python spark", 3, None), (2, "java", 20, None), (3, "", 2, None),
                                  (4, "python spark", 1, None), (5, None, 3, None), (6, "x", 0, None)], REQ)
    got = {}
    for r in S.plain_search(reqs, corpus, query_block=block).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], (r["doc_id"], r["chunk_index"]), r["score"]))
    keep = [(t, ("d%d" % (i % 3), i)) for i, t in enumerate(TEXTS) if t != ""]
    texts, keys = [t for t, _ in keep], [k for _, k in keep]
    for qid, q, k in [(1, "python spark", 3), (2, "java", 20), (3, "", 2), (4, "python spark", 1)]:
        want = _brute(texts, keys, q, k)
        hits = sorted(got[qid])
        assert [h[1] for h in hits] == [w[0] for w in want]
        assert np.allclose([h[2] for h in hits], [w[1] for w in want])
    assert 5 not in got and 6 not in got


def _hits(spark, rows):
    return spark.createDataFrame(rows, "query_id bigint, rank int, doc_id string, chunk_index int, chunk_text string, score double")


@pytest.mark.parametrize("scores, kept", [
    ([1.0, 0.96, 0.60, 0.0], [1.0, 0.96]),
    ([0.39, 0.38], []),
    ([0.40, 0.33, 0.31], [0.40, 0.33]),
    ([1.0, 0.80, 0.79], [1.0, 0.80]),
])
def test_gate_and_cutoff(spark, scores, kept):
    rows = [(1, i + 1, "d", i, "t", s) for i, s in enumerate(scores)]
    out = sorted((r["rank"], r["score"]) for r in S.gate_and_cutoff(_hits(spark, rows)).collect())
    assert out == [(i + 1, s) for i, s in enumerate(kept)]


def test_ties_go_to_smaller_document_and_index(spark):
    gold = spark.createDataFrame([("a", "d2", "p", "same words", 0, "h", T0, T0),
                                  ("b", "d1", "p", "same words", 5, "h", T0, T0),
                                  ("c", "d1", "p", "same words", 3, "h", T0, T0)], GOLD)
    reqs = spark.createDataFrame([(1, "same words", 1, None)], REQ)
    r = S.plain_search(reqs, S.search_corpus(gold)).collect()
    assert [(x["doc_id"], x["chunk_index"]) for x in r] == [("d1", 3)]


def test_semantic_search_statuses(spark):
    corpus = S.search_corpus(_gold(spark))
    reqs = spark.createDataFrame([
        (1, "What are the technical skills?", None, None),
        (2, "weather forecast tomorrow", 5, None),
        (3, None, 5, None),
        (4, "python", 0, None),
        (5, None, None, "d1"),
        (6, "anything", 3, "unknown-doc"),
    ], REQ)
    out = S.semantic_search(reqs, corpus).collect()
    status = {r["query_id"]: r["status"] for r in out}
    assert status == {1: "ok", 2: "out_of_context", 3: "invalid_request", 4: "invalid_request", 5: "ok", 6: "not_found"}
    doc = sorted((r["rank"], r["chunk_index"], r["score"]) for r in out if r["query_id"] == 5)
    assert [d[1] for d in doc] == [1, 4, 7] and all(d[2] == 1.0 for d in doc) and [d[0] for d in doc] == [1, 2, 3]
    for qid in (2, 3, 4, 6):
        assert [r["rank"] for r in out if r["query_id"] == qid] == [None]


def test_search_response_nests_ordered_results(spark):
    corpus = S.search_corpus(_gold(spark))
    reqs = spark.createDataFrame([(1, "python spark", 3, None), (2, "weather", 3, None)], REQ)
    resp = {r["query_id"]: r for r in S.search_response(reqs, S.semantic_search(reqs, corpus)).collect()}
    assert resp[1]["count"] == len(resp[1]["results"]) >= 1
    assert [x["rank"] for x in resp[1]["results"]] == list(range(1, resp[1]["count"] + 1))
    assert resp[1]["message"] is None
    assert (resp[2]["count"], list(resp[2]["results"]), resp[2]["status"]) == (0, [], "out_of_context")
    assert resp[2]["message"] == S.STATUS_MESSAGES["out_of_context"]


def test_duplicate_questions_are_answered_separately(spark):
    corpus = S.search_corpus(_gold(spark))
    reqs = spark.createDataFrame([(i, "python spark", k, None) for i, k in [(1, 1), (2, 4), (3, None)]], REQ)
    counts = {}
    for r in S.knn_top_k(reqs, corpus).collect():
        counts[r["query_id"]] = counts.get(r["query_id"], 0) + 1
    assert counts == {1: 1, 2: 4, 3: 5}


@pytest.mark.parametrize("block", [S.QUERY_BLOCK, 2])
def test_score_distribution_equals_brute_force(spark, block):
    corpus = S.search_corpus(_gold(spark))
    asked = {1: "python spark", 2: "java", 3: "", 4: "python spark", 5: None, 6: "weather"}
    reqs = spark.createDataFrame(list(asked.items()), "query_id bigint, rewritten string")
    got = {r["query_id"]: r for r in S.score_distribution(reqs, corpus, query_block=block).collect()}
    assert sorted(got) == sorted(asked)
    assert (got[5]["chunks"], got[5]["positive"], got[5]["max_score"]) == (0, 0, None)
    for qid, q in asked.items():
        if q is None:
            continue
        a, scores = _vec(q), []
        for c in map(_vec, filter(None, TEXTS)):
            den = np.sqrt((a * a).sum() * (c * c).sum())
            scores.append(a @ c / den if den else 0.0)
        assert (got[qid]["chunks"], got[qid]["positive"]) == (len(scores), sum(s > 0 for s in scores))
        assert np.allclose([got[qid]["mean_score"], got[qid]["max_score"]], [np.mean(scores), max(scores)])
        assert sum(got[qid]["histogram"]) == got[qid]["positive"]


def test_published_index_is_searched_with_its_own_encoder(spark, tmp_path):
    import datetime as dt

    from strata.plans import pipelines as P
    from strata.sinks.tables import PublishRefused, read_latest_snapshot

    def letters(texts):
        """A small encoder: counts of a few letters."""
        return np.array([[t.count(c) for c in "aeinrst"] for t in texts], dtype=np.float32)

    now = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    root = str(tmp_path / "index")
    P.refresh_index(_gold(spark), str(tmp_path / "batches"), root, now, letters, "letters", 7)
    asked = ["python spark", "strange interest", "rain"]
    reqs = spark.createDataFrame([(i, q, 3, None) for i, q in enumerate(asked)], REQ)
    got = {(r["query_id"], r["rank"]): (r["doc_id"], r["chunk_index"], r["score"]) for r in P.search_published(
        reqs, root, S.plain_search, letters, "letters", query_block=2).collect()}
    stored = read_latest_snapshot(spark, root).collect()
    for i, q in enumerate(asked):
        a = letters([q])[0].astype(float)

        def cosine(v):
            den = np.linalg.norm(a) * np.linalg.norm(v)
            return a @ v / den if den else 0.0

        want = sorted((-round(cosine(np.array(r["embedding"])), 12), r["doc_id"], r["chunk_index"]) for r in stored)[:3]
        assert [got[i, n][:2] for n in (1, 2, 3)] == [w[1:] for w in want]
        assert np.allclose([got[i, n][2] for n in (1, 2, 3)], [-w[0] for w in want])
    with pytest.raises(PublishRefused):
        P.search_published(reqs, root, S.plain_search)


def test_relevance_band_audit_counts(spark):
    import os

    from strata.plans import jobs

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    req, corpus = jobs.table(spark, d, "search_requests"), jobs._corpus(spark, d)
    per_q = {}
    for r in S.knn_top_k(req, corpus).collect():
        per_q.setdefault(r["query_id"], []).append(r["score"])
    want = {}
    for q, scores in per_q.items():
        best = max(scores)
        for s in scores:
            r4 = round(s, 4)
            band = "high" if r4 >= 0.85 else "moderate" if r4 >= 0.70 else "weak" if r4 >= 0.65 else "out_of_context"
            h, k, qs = want.get(band, (0, 0, set()))
            want[band] = (h + 1, k + int(best >= S.MIN_SCORE and s >= S.RELATIVE_FACTOR * best), qs | {q})
    got = {r["band"]: (r["hits"], r["kept_hits"], r["requests"])
           for r in S.relevance_band_audit(req, corpus).collect()}
    assert got == {b: (h, k, len(qs)) for b, (h, k, qs) in want.items()}
    kept = sum(k for _, k, _ in got.values())
    assert kept == S.gate_and_cutoff(S.knn_top_k(req, corpus)).count()


def test_thousands_of_questions_with_many_hits_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(S, "CORPUS_SUB_BATCH", 128)  # several parts in each task, and more hits than a task holds
    words = ["w%d" % i for i in range(40)]
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(words, 6)) for _ in range(1200)]
    asked = sorted({" ".join(rng.choice(words, 3)) for _ in range(2500)})
    corpus = spark.createDataFrame([("d%04d" % i, 0, "c%04d" % i, t) for i, t in enumerate(texts)],
                                   "doc_id string, chunk_index int, chunk_id string, chunk_text string").repartition(2)
    questions = spark.createDataFrame([(str(i), q, 100) for i, q in enumerate(asked)], "qid string, qkey string, k int")
    found = S.top_k_chunks(corpus, questions)
    got = found.select("qid", "rank", "doc_id", "score").toPandas().sort_values(["qid", "rank"])
    assert len(got) == 100 * len(asked)
    x, q = np.array([_vec(t) for t in texts]), np.array([_vec(t) for t in asked])
    scores = (q @ x.T) / np.sqrt(np.outer((q * q).sum(axis=1), (x * x).sum(axis=1)))
    for qid, hits in got.groupby("qid"):
        want = np.argsort(-scores[int(qid)], kind="stable")[:100]
        assert list(hits["doc_id"]) == ["d%04d" % i for i in want]
        assert np.allclose(hits["score"], scores[int(qid)][want])


def test_candidates_do_not_grow_with_the_parts_of_a_corpus(spark):
    corpus = spark.createDataFrame([("d%03d" % i, 0, "c%03d" % i, "python") for i in range(300)],
                                   "doc_id string, chunk_index int, chunk_id string, chunk_text string").repartition(100)
    questions = spark.createDataFrame([("a", "python", 2)], "qid string, qkey string, k int")
    found = S.best_of_each_task(corpus, questions)
    assert "chunk_text" not in found.columns
    assert found.count() <= 2 * S.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    assert [(r["doc_id"], r["chunk_text"]) for r in S.top_k_chunks(corpus, questions).orderBy("rank").collect()] == [("d000", "python"), ("d001", "python")]


def test_a_long_document_is_listed_by_many_tasks(spark):
    from pyspark.sql import functions as F

    gold = spark.createDataFrame([("c%03d" % i, "long", "p", "text %d" % i, i, "h", T0, T0) for i in range(300)], GOLD)
    reqs = spark.createDataFrame([(i, None, None, "long") for i in range(5)], REQ)
    for listed in (S.document_chunks(reqs, S.search_corpus(gold)), S.semantic_search(reqs, S.search_corpus(gold))):
        rows = listed.withColumn("task", F.spark_partition_id()).collect()
        assert sorted((r["query_id"], r["rank"], r["chunk_text"]) for r in rows) == [(q, i + 1, "text %d" % i) for q in range(5) for i in range(300)]
        assert len({r["task"] for r in rows}) > 4


def test_responses_with_one_document_are_made_by_many_tasks(spark):
    from pyspark.sql import functions as F

    corpus = S.search_corpus(_gold(spark))
    reqs = spark.createDataFrame([(i, None, None, "d1") for i in range(100)] + [(100, "python", 2, None), (101, "x", 2, "none"), (102, None, 2, None)], REQ)
    got = S.search_responses(reqs, corpus)
    want = S.search_response(reqs, S.semantic_search(reqs, corpus))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert got.where("query_id < 100").select(F.spark_partition_id()).distinct().count() > 2
