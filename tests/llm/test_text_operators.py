import hashlib
import os

import pytest
from pyspark.sql import functions as F

from strata.llm import byte_bpe, mixing, outliers, repeated_text, sharding, shingle_join
from strata.llm.text_statistics import count_text, repeated_words

from made_up import prose


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_mix_meets_targets_and_repeats_documents(spark, odd_documents):
    sized = odd_documents.select("doc_id", "source", mixing.word_count(odd_documents["text"]).alias("size"))
    taken = mixing.repetitions(sized).collect()
    total = sum(r["size"] for r in taken)
    targets = {r.source: r.target for r in taken}
    assert sum(targets.values()) == pytest.approx(total)
    assert all(r.target <= 3 * r.source_size + 1e-9 and r.copies <= 3 for r in taken)
    # Weights 1, 2, 3, 1 in code point order, null last; c holds most words, so others reach their limit.
    sizes = {r.source: r.source_size for r in taken}
    assert targets["a"] == min(3 * sizes["a"], targets["a"]) and targets["b"] == 3 * sizes["b"]
    mixed = mixing.mix_sources(odd_documents)
    assert mixed.columns == odd_documents.columns
    copies = {r.doc_id: r.copies for r in taken}
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in copies.items() if n}


@pytest.mark.parametrize("sizes", [[100, 1, 1, 2000], [5, 5, 5], [0, 40, 0, 3, 700, 9, 12], [1000], [0, 0]])
def test_targets_equal_sharing_the_excess_step_by_step(spark, sizes):
    names = [None, *"abcdefg"]
    sources = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(mixing.cyclic_weights(sources)).collect()}

    order = sorted((n for n in names[:len(sizes)] if n), key=str) + [None]
    weight, size = {n: i % 3 + 1 for i, n in enumerate(order)}, dict(zip(names, sizes))
    want, left, open_sources = dict.fromkeys(order, 0.0), float(sum(sizes)), list(order)
    while left > 1e-9 and open_sources:
        share = left / sum(weight[n] for n in open_sources)
        for n in open_sources:
            want[n] += share * weight[n]
        left = sum(max(0.0, want[n] - 3 * size[n]) for n in open_sources)
        want = {n: min(t, 3.0 * size[n]) for n, t in want.items()}
        open_sources = [n for n in open_sources if want[n] < 3 * size[n]]
    assert got == pytest.approx(want)


def test_mix_of_many_documents_is_near_target(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "concat('s', id % 4) as source", "1 + id % 97 as size")
    rows = mixing.repetitions(docs).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, rel=0.01)


def test_shards_are_even_and_gapless(spark, odd_documents):
    rows = sharding.hilbert_shards(odd_documents.drop("size"), ["source", "lang", "_kept"], "doc_id", 4).collect()
    assert len(rows) == odd_documents.count()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 2)])
def test_curve_visits_neighbours(spark, dimensions, bits):
    """Consecutive cells differ by one step in one dimension, and every cell has its own index."""
    names = [f"x{i}" for i in range(dimensions)]
    cells = spark.range(2 ** (bits * dimensions)).selectExpr(*[f"cast(floor(id / {2 ** (bits * i)}) % {2**bits} as int) as {n}" for i, n in enumerate(names)])
    rows = sorted((r["h"], *r[:dimensions]) for r in cells.withColumn("h", sharding.hilbert_index([cells[n] for n in names], bits)).collect())
    assert [r[0] for r in rows] == list(range(len(rows)))
    assert all(sum(abs(a - b) for a, b in zip(p[1:], q[1:])) == 1 for p, q in zip(rows, rows[1:]))


def test_strings_are_placed_by_their_rank(spark):
    """Long shared prefixes do not put all addresses into one grid cell, whatever a single odd value looks like."""
    sites = ["https://www.example.org/%02d" % i for i in range(16)]
    rows = [(i, sites[i % 16]) for i in range(640)] + [(i, sites[3]) for i in range(640, 900)] + [(900, ""), (901, None)]
    cells = sharding.hilbert_cells(spark.createDataFrame(rows, "doc_id long, site string"), ["site"]).collect()
    place = {r.site: r.cell for r in cells}
    assert len({(r.site, r.cell) for r in cells}) == len(place) == 18
    assert [place[s] for s in sites] == sorted({place[s] for s in sites})


def test_shards_equal_sorting_and_cutting(spark, odd_documents):
    docs = odd_documents.drop("size")
    cells = sorted((r.cell, r.doc_id) for r in sharding.hilbert_cells(docs, ["source", "lang", "_kept"]).collect())
    expected, before = {}, [-(-len(cells) * s // 5) for s in range(6)]
    for s in range(5):
        expected |= {doc: (s, slot) for slot, (_, doc) in enumerate(cells[before[s]:before[s + 1]])}
    found = sharding.hilbert_shards(docs, ["source", "lang", "_kept"], "doc_id", 5).collect()
    assert {r.doc_id: (r.shard, r.slot) for r in found} == expected


def test_encoding_equals_tiktoken(spark, odd_documents):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    exact = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rows = by_id(byte_bpe.encode_documents(odd_documents, path))
    for i, text in texts_of(odd_documents).items():
        assert rows[i].ids == exact.encode_ordinary(text)
        assert rows[i].n_tokens == len(rows[i].ids)
        assert rows[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_encoder_on_repetitive_pieces():
    """A long piece of one sign needs steps back; it must decode to itself and stay stable."""
    bpe = byte_bpe.ByteBPE({**{bytes([i]): i for i in range(256)}, b"ab": 256, b"aba": 257, b"bab": 258, b"aa": 259})
    for piece in (b"abab" * 50, b"a" * 301, b"bababa", b"\xff\x00ab"):
        ids = bpe.encode_piece(piece)
        assert b"".join(bpe.tokens[i] for i in ids) == piece
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((bpe.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        assert ids == [bpe.ranks[p] for p in parts]


def removed_by_hand(texts):
    seen, out = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        grams = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = [False] * len(data)
        for p, gram in enumerate(grams):
            if gram in seen:
                gone[p : p + 50] = [True] * 50
        seen.update(grams)
        out[i] = bytes(b for b, g in zip(data, gone) if not g), sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
    return out


def test_repeated_passages_match_brute_force(odd_documents):
    rows, texts = by_id(repeated_text.remove_repeats(odd_documents)), texts_of(odd_documents)
    expected = removed_by_hand(texts)
    assert {i: (bytes(r.kept_bytes), r.n_spans) for i, r in rows.items()} == expected
    assert all(r.n_removed == r.n_bytes - len(r.kept_bytes) for r in rows.values())
    plain = repeated_text.without_repeats(odd_documents)
    assert plain.columns == odd_documents.columns
    assert {r.doc_id: r.text for r in plain.collect()} == {i: kept.decode("utf-8", "ignore") for i, (kept, _) in expected.items()}


def test_texts_without_id_are_documents_of_their_own(spark):
    """Made-up texts: three without an id, of different lengths and two of them equal, and later ones that repeat parts of them."""
    long, short = prose(1, 400), prose(2, 30)
    rows = [(None, long), (None, short), (None, short), (1, f"{prose(3, 40)} {long[900:1500]} {prose(4, 40)}"), (2, f"{prose(5, 40)} {short} {prose(6, 40)}")]
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    expected = removed_by_hand({i: text for i, (_, text) in enumerate(rows)})
    assert sorted((r.doc_id or 0, bytes(r.kept_bytes), r.n_spans) for r in found) == sorted((rows[i][0] or 0, *e) for i, e in expected.items())


def test_cuts_leave_other_characters_alone(spark):
    """Made-up texts with replacement characters, and a cut that begins and ends inside characters."""
    shared = "é" + prose(1, 20) + "é"
    rows = [(1, "a \ufffd b"), (2, shared), (3, f"\ufffd {chr(0x129)}{shared[1:-1]}{chr(0xe8)} \ufffd"), (4, f"x{chr(0x169)}{shared[1:-1]}{chr(0xe8)}")]
    found = {r.doc_id: r.text for r in repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: "a \ufffd b", 2: shared, 3: "\ufffd  \ufffd", 4: "x"}


def test_common_passages_are_cut_alike(spark, monkeypatch):
    """A made-up footer in every text, with words of its own before and after it."""
    monkeypatch.setattr(repeated_text, "COMMON_PHRASES", 20)
    docs = spark.createDataFrame([(i, f"{prose(i, 15)} {prose(999, 30)} {prose(i + 500, 15)}") for i in range(150)], "doc_id long, text string").repartition(3)
    assert len(repeated_text.common_triggers(docs.select("doc_id", F.col("text").cast("binary").alias("text")))) > 3
    rows = by_id(repeated_text.remove_repeats(docs))
    assert {i: (bytes(r.kept_bytes), r.n_spans) for i, r in rows.items()} == removed_by_hand(texts_of(docs))


def test_classes_match_brute_force(odd_documents):
    sets = {}
    for i, text in texts_of(odd_documents).items():
        words = text.encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    rows = by_id(shingle_join.similar_documents(odd_documents))
    assert {i: (r.n_shingles, r.component_id) for i, r in rows.items()} == {i: (len(s), component[i]) for i, s in sets.items()}
    kept = shingle_join.keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, c in component.items() if i == c}


def test_documents_without_id_are_compared_like_others(spark):
    """Made-up texts: two without an id are unique, two are copies of each other, one has a near copy with an id."""
    near = prose(1, 300)
    rows = [(None, prose(2, 90)), (None, prose(3, 90)), (None, prose(4, 90)), (None, prose(4, 90)), (None, near), (5, near + " end"), (6, prose(5, 90)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted((r.doc_id or 0, r.text or "") for r in shingle_join.keep_one_of_each(docs).collect())
    assert kept == sorted([(0, prose(2, 90)), (0, prose(3, 90)), (0, prose(4, 90)), (0, near), (6, prose(5, 90)), (0, "")])


def test_chains_of_near_copies_are_one_class(spark):
    """Each text of the chain is close to the next one only, so few link to the first."""
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[: 8 * i] and [f"v{k}" for k in range(8 * i)] + words[8 * i :] or words)) for i in range(12)]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_counts_of_a_text():
    text = "a b c a b c\nsame line\n\nsame line\n# <x> é".encode()
    assert count_text(text)[:5] == (13, 27, 3, 1, 6)
    assert repeated_words(b"x x x x".split()) == 4
    assert count_text(b"")[:5] == (0, 0, 0, 0, 0)


def test_outliers_go_and_the_rest_stays(spark):
    """900 regular made-up texts of two languages, and 40 full of symbols."""
    rows = [(i, prose(i, 80 + i % 50), "en" if i % 3 else "de", "s") for i in range(900)]
    rows += [(1000 + i, prose(i, 90).replace(" ", " ### "), "en", "s") for i in range(40)] + [(2000, None, None, None), (2001, "too short", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = by_id(outliers.judge_documents(docs))
    assert len(judged) == len(rows)
    assert {i for i, r in judged.items() if r.kept} == set(range(900))
    assert judged[2000].base_failed and judged[2001].base_failed and judged[2000].n_words == 0
    assert outliers.keep_regular(docs).count() == 900
    # Without ids, or with one id for all, each row is still judged by itself.
    for doc_id in (None, 7):
        assert outliers.keep_regular(docs.withColumn("doc_id", F.lit(doc_id).cast("long"))).count() == 900


def test_empty_tables(spark, odd_documents):
    none = odd_documents.where("doc_id < 0")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for function in (mixing.mix_sources, outliers.keep_regular, repeated_text.without_repeats, shingle_join.keep_one_of_each, lambda d: byte_bpe.encode_documents(d, path),
                     lambda d: sharding.hilbert_shards(d, ["source", "_kept"], "doc_id", 3)):
        assert function(none).count() == 0
