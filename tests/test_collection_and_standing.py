"""Summaries in rounds, saved searches over arriving chunks, and answers compared between encoders."""

import datetime as dt
import math

from pyspark.sql import functions as F

from strata.functions import vectors as V
from strata.operators import embeddings as E
from strata.operators import evaluation as N
from strata.operators import search as S
from strata.operators.collection import line_heads, summarize_collection

T0 = dt.datetime(2026, 3, 1)
GOLD = "chunk_id string, doc_id string, chunk_text string, chunk_index int, file_path string, content_hash string, gold_timestamp timestamp"


def gold(spark, rows):
    return spark.createDataFrame([("%s-%d-%d" % (doc, i, n), doc, text, i, "p", "h", T0) for n, (doc, i, text) in enumerate(rows)], GOLD)


def expected_summary(texts, group):
    rounds = calls = 0
    while rounds == 0 or len(texts) > 1:
        texts = [line_heads(["\n".join(texts[i:i + group])])[0] for i in range(0, len(texts), group)]
        rounds, calls = rounds + 1, calls + len(texts)
    return rounds, calls, texts[0]


def test_summaries_in_rounds(spark):
    """Made-up documents from one chunk to many, with gaps in their numbering and one the generator refuses."""
    docs = {"d%d" % n: [("é%d text %d\nsecond line that is longer than thirty characters" % (n, i)) for i in range(n)] for n in (1, 3, 4, 5, 17, 70)}
    docs["bad"] = ["fine"] * 9 + ["refuse this"] + ["fine"] * 9
    rows = [(doc, 3 * i, text) for doc, texts in docs.items() for i, text in enumerate(texts)]

    def generator(texts):
        if "refuse" in texts[0]:
            raise ValueError("refused")
        return line_heads(texts)

    found = {r.doc_id: tuple(r)[1:] for r in summarize_collection(gold(spark, rows).repartition(5), generator, group=4).collect()}
    assert found == {doc: (len(t), *((None,) * 3 if doc == "bad" else expected_summary(t, 4))) for doc, t in docs.items()}
    assert found["d70"][1] == math.ceil(math.log(70, 4))
    assert summarize_collection(gold(spark, rows).limit(0)).count() == 0


def test_compared_answers(spark):
    columns = "query_id long, status string, rank int, doc_id string, chunk_index int"
    old = spark.createDataFrame([(1, "ok", 1, "a", 0), (1, "ok", 2, "a", 1), (2, "ok", 1, "b", 0), (3, "out_of_context", None, None, None), (4, "ok", 1, "c", 0)], columns)
    new = spark.createDataFrame([(1, "ok", 1, "a", 1), (1, "ok", 2, "d", 0), (2, "ok", 1, "b", 0), (3, "out_of_context", None, None, None), (4, "out_of_context", None, None, None)], columns)
    found = N.compare_answers(old, new)
    assert sorted(map(tuple, found.collect())) == [
        (1, "ok", "ok", 1, 1, 1, False), (2, "ok", "ok", 1, 0, 0, True), (3, "out_of_context", "out_of_context", 0, 0, 0, None), (4, "ok", "out_of_context", 0, 1, 0, None)]
    assert tuple(N.comparison_report(found).first()) == (4, 3, 2, 2, 2, 1, 1)


def test_an_encoder_compared_with_itself_changes_nothing(spark):
    corpus = S.search_corpus(gold(spark, [("a", 0, "spark jobs"), ("a", 1, "spark"), ("b", 0, "rice")]))
    requests = spark.createDataFrame([(1, "spark", None, None), (2, "weather", 3, None)], "query_id long, query string, k int, doc_id string")
    embedded = corpus.withColumn("embedding", E.embedding_column("chunk_text", V.trigram_encoder))
    old, new = (S.semantic_search(requests, embedded, encoder=V.trigram_encoder, dim=V.TRIGRAM_DIM) for _ in range(2))
    found = N.compare_answers(old, new).agg(F.sum("shared"), F.sum("lost"), F.sum("gained")).first()
    assert found[0] > 0 and found[1:] == (0, 0)
