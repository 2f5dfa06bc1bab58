from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import fixity, site_quality, toxicity, vector_links
from strata.llm.components import components

from made_up import prose


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (201, 200)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([centres, centres[:20] + 0.05 * rng.normal(size=(20, 16)), centres[:5] + 0.1 * rng.normal(size=(5, 16)), centres[:3], 2 * centres[:2]])
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, [None] + [1.0] * 15, 1), (904, rows[0][1], None), (905, rows[0][1], 2), (906, [1.0], 1)]
    found = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.98
    component = np.arange(len(rows))
    for _ in rows:
        component = np.array([component[near[i]].min() for i in range(len(rows))])
    assert [found[i].n_links for i in range(len(rows))] == list(near.sum(1) - 1)
    assert [found[i].component_id for i in range(len(rows))] == list(component)
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _, _ in odd)
    assert vector_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_one_long_vector_hides_no_links(spark, monkeypatch):
    """Random vectors with a close neighbour each, beside a single one of 4,096 values."""
    monkeypatch.setattr(vector_links, "CELL", 8)
    rng = np.random.default_rng(6)
    base = rng.normal(size=(800, 64))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([base, base + 0.1 * rng.normal(size=base.shape)]))] + [(5000, rng.normal(size=4096).tolist(), 1)]
    found = {r.vec_id: r.n_links for r in vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:-1]]) / np.linalg.norm([r[1] for r in rows[:-1]], axis=1)[:, None]
    assert [found[i] for i in range(1600)] == list((unit @ unit.T >= 0.98).sum(1) - 1) and found[5000] == 0


def test_index_recall_at_many_cells(spark):
    """With 9 by 9 cells most are left out, and yet hardly a neighbour is missed."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(3000, 64))
    near = base + 0.1 * rng.normal(size=base.shape)
    unit = np.concatenate([base, near]) / np.linalg.norm(np.concatenate([base, near]), axis=1)[:, None]
    books = tuple(vector_links.codebook(part, 9) for part in (unit[:3000, :32], unit[:3000, 32:]))
    found = list(vector_links.visits(unit, books, np.full(len(unit), 5 * 0.2 / 8)))
    hits = [found[i + 3000][0] in found[i][1] for i in range(3000) if unit[i] @ unit[i + 3000] >= 0.98]
    assert np.mean(hits) > 0.999


def made_up_labels(spark):
    """Invented comments: every third holds an invented insult, sometimes in disguise."""
    rows = []
    for i in range(900):
        bad = i % 3 == 0
        word = ["grumpwit", "grumpw1t", "grumpwіt", "grumpwitted"][i // 3 % 4] if bad else "velvet"
        harmless = " fizzle pop" if i % 3 == 1 else ""
        rows.append((i, f"{prose(i, 30)} {word}{' fizzle you' if bad else harmless} {prose(i + 5000, 25)}", int(bad)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, b) for i, _, b in rows], "doc_id long, toxic int"), {i: b for i, _, b in rows}


def test_toxicity_on_held_out_texts(spark):
    docs, labels, truth = made_up_labels(spark)
    lexicon = toxicity.learn_lexicon(docs, labels)
    extra = spark.createDataFrame([(-1, None), (-2, ""), (-3, "grumpwit"), (-4, "fizzle pop")], docs.schema)
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs.union(extra), lexicon).collect()}
    held = [r.doc_id for r in docs.where(toxicity.held_out(F.col("doc_id"))).collect()]
    assert len(held) > 200
    assert np.mean([(scores[i] >= toxicity.THRESHOLD) == truth[i] for i in held]) > 0.99
    assert scores[-1] < 0.5 and scores[-2] < 0.5 and scores[-4] < 0.5 and scores[-3] > 0.9
    assert all(0 <= s <= 1 for s in scores.values())


def test_exception_phrases_excuse_their_words():
    lexicon = toxicity.Lexicon({toxicity.fold("grumpwit"): 5.0}, {toxicity.fold("grumpwit soup")})
    found = lexicon.automaton()
    assert lexicon.evidence(toxicity.fold("I like Grumpwit soup"), found)[1] == 0
    assert lexicon.evidence(toxicity.fold("Grumpw1t! soup, grumpwit."), found)[1] == 1


def test_no_labels_give_low_scores(spark):
    docs = spark.createDataFrame([(1, "any text")], "doc_id long, text string")
    lexicon = toxicity.learn_lexicon(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_texts(docs, lexicon).first().score <= 0.5


def test_quality_of_documents_and_sites(spark):
    """Invented sites: texts full of signs are bad; one site has only such, one has a single document."""
    rows = [(i, prose(i, 70) if i % 4 else prose(i, 70).replace(" ", " | "), "mixed", "x") for i in range(600)]
    rows += [(1000 + i, prose(i, 60).replace(" ", " | "), "bad", None) for i in range(60)] + [(2000, prose(9, 70), "small", "y"), (2001, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    truth = {i: int(bool(t) and "|" not in t) for i, t, _, _ in rows}
    labels = spark.createDataFrame(list(truth.items())[:-1], "doc_id long, quality int")
    judged = {r.doc_id: r for r in site_quality.judge_quality(docs, labels, "host", "path").collect()}
    assert len(judged) == len(rows)
    assert np.mean([(judged[i].score >= 0.5) == truth[i] for i in truth]) > 0.99
    assert judged[1000].path_share < 0.3 < judged[1].path_share
    # One good document alone says little about its site.
    assert judged[2000].path_share < 0.999
    assert site_quality.judge_quality(docs.limit(0), labels, "host", "path").count() == 0


def test_damaged_records_are_found(spark):
    """Deliberately damaged copies of invented pages."""
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", prose(i, 900)) for i in range(150)] + [(150, None, None)], "page_id long, url string, html string")
    file = F.floor(F.col("page_id") / 60)
    original = fixity.archive_index(pages, file)
    damaged = pages.withColumn("html", F.when(F.col("page_id").isin(3, 77), F.overlay("html", F.lit("#"), F.lit(9))).otherwise(F.col("html"))).where("page_id not in (119, 150)")
    faults = {r.page_id: r.fault for r in fixity.damaged_records(original, fixity.archive_index(damaged, file)).collect()}
    assert faults == {3: "changed", 77: "changed", 119: "missing", 150: "missing"}
    assert fixity.damaged_records(original, original).count() == 0
    assert fixity.damaged_records(original.limit(0), original.limit(0)).count() == 0
    rows = original.where("file = '0'").orderBy("offset").collect()
    assert all(a.offset + a.size == b.offset for a, b in zip(rows, rows[1:]))


def test_records_behind_a_lost_or_longer_one_are_intact(spark):
    """Deliberately damaged copies of invented pages: records lost, added and resized in the middle of files."""
    rows = [(i, f"http://example.org/{i}", prose(i, 60)) for i in range(0, 1200, 2)] + [(8, "http://example.org/again", "a"), (8, "http://example.org/again", "a"), (None, None, "b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    file = F.floor(F.col("page_id") / 600)
    resized = F.when(F.col("page_id") == 40, F.concat("html", F.lit(" and more"))).when(F.col("page_id") == 700, F.lit("cut")).otherwise(F.col("html"))
    replica = pages.withColumn("html", resized).where("page_id is null or page_id not in (8, 10, 900)").union(spark.createDataFrame([(8, "http://example.org/again", "a"), (8, rows[4][1], rows[4][2]), (301, "x", "y")], pages.schema))
    original, found = fixity.archive_index(pages, file), fixity.archive_index(replica, file)
    faults = sorted((r.page_id, r.fault) for r in fixity.damaged_records(original, found).collect())
    assert faults == [(8, "missing"), (10, "missing"), (40, "changed"), (301, "extra"), (700, "changed"), (900, "missing")]
    height = fixity.levels_for(original, found)
    lowest = [fixity.hash_tree(fixity.offset_ranges(i, height), height)[-1] for i in (original, found)]
    assert lowest[0].count() > 20 and lowest[0].subtract(lowest[1]).count() <= 6


@pytest.mark.parametrize("seed", [1, 2])
def test_damage_equals_comparing_all_records(spark, seed):
    """Deliberately damaged copies of invented pages, a third of them equal ones without an id."""
    rng = np.random.default_rng(seed)
    rows = [(int(i), f"u{i}", prose(int(i), 5)) for i in rng.integers(0, 900, 600)] + [(None, None, "same")] * 300
    damaged = [(i, u, t + "~" if rng.random() < 0.02 else t) for i, u, t in rows if rng.random() > 0.02]
    file = F.floor(F.coalesce("page_id", F.lit(0)) / 500)
    indexes = [fixity.archive_index(spark.createDataFrame(r, "page_id long, url string, html string"), file).cache() for r in (rows, damaged)]
    found = fixity.damaged_records(*indexes).collect()
    before, after = (Counter((r.file, r.page_id, r.sha256) for r in i.collect()) for i in indexes)
    assert Counter((r.file, r.page_id, r.expected_sha256) for r in found if r.expected_sha256) == before - after
    assert Counter((r.file, r.page_id, r.found_sha256) for r in found if r.found_sha256) == after - before
    sizes = fixity.offset_ranges(indexes[0], 3).where("page_id is null").groupBy("range0").count().agg(F.max("count")).first()[0]
    assert sizes < 150
