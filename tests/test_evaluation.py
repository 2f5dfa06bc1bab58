"""Retrieval quality on made-up passages whose ranks can be counted by hand."""

import datetime as dt

import numpy as np

from strata.functions import text as T
from strata.operators import documents as D
from strata.operators import evaluation as N
from strata.operators import search as S

NOW = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def test_texts_containing_equals_plain_search(spark):
    """Passages may begin and end inside words, be short, or stand nowhere."""
    texts = {"a": "the old mill by the river stands still", "b": "by the river", "c": "mill by the riverside", "d": "old", "e": "the cold miller by the river"}
    passages = ["ill by the river", "old mill", "he old mill by", "river", "e", "old", "mill on the river", "", "by the river stands", "old mil"]
    found = N.texts_containing(spark.createDataFrame([(str(i), p) for i, p in enumerate(passages)], "qid string, passage string"),
                               spark.createDataFrame(list(texts.items()), "doc_id string, content string"))
    assert sorted(map(tuple, found.collect())) == sorted((str(i), d) for i, p in enumerate(passages) for d, t in texts.items() if p and p in t)


def test_ranks_equal_plain_scoring(spark, monkeypatch):
    """The best relevant document is beaten by others that repeat the question's words."""
    texts = ["copper lamp near the harbour wall " + "filler words go on and on " * 40, "copper lamp", "copper lamp harbour", "harbour wall copper lamp near near", "nothing here", "wall"]
    raw = spark.createDataFrame([(str(i), t, NOW) for i, t in enumerate(texts)], "file_path string, content string, ingested_at timestamp")
    silver = D.raw_to_silver(raw, NOW)
    gold = D.silver_to_gold(silver, NOW)
    passages = [(1, "lamp near the harbour"), (2, "Copper  LAMP harbour"), (3, "absent passage here"), (4, None), (5, "wall"), (5, "wall")]
    monkeypatch.setattr(S, "CORPUS_SUB_BATCH", 2)
    rows = N.evaluate_retrieval(spark.createDataFrame(passages, "item_id long, text string"), silver, gold, k=2)
    content = {r.doc_id: r.content for r in silver.collect()}
    chunks = [(r.doc_id, r.chunk_text) for r in gold.collect()]
    shown = {r.item_id: (r.question, r.passage) for r in spark.createDataFrame(passages, "item_id long, text string").select(
        "item_id", T.rewrite_query("text").alias("question"), T.clean_text("text").alias("passage")).collect()}

    def cosine(a, b):
        words = sorted({*a.split(), *b.split()})
        x, y = (np.array([t.split().count(w) for w in words], float) for t in (a, b))
        return x @ y / np.sqrt((x @ x) * (y @ y))

    expected = []
    for item, _ in passages:
        question, passage = shown[item]
        relevant = {d for d, t in content.items() if passage and passage in t}
        if not relevant:
            expected.append((item, 0, None, None))
            continue
        scores = {d: max(cosine(question, t) for doc, t in chunks if doc == d) for d in content}
        rank = 1 + sum(s > max(scores[d] for d in relevant) + 1e-6 for s in scores.values())
        expected.append((item, len(relevant), rank, rank <= 2))
    assert sorted(map(tuple, rows.collect())) == sorted(expected)
    assert any(r[2] and r[2] > 1 for r in expected)
    report = N.retrieval_report(rows).first()
    ranks = [r[2] for r in expected if r[1]]
    assert report.questions == 4 and abs(report.mean_reciprocal_rank - np.mean([1 / r for r in ranks])) < 1e-12
