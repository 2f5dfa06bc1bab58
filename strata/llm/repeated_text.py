"""Remove passages that an earlier document already holds, to the byte.

Every string of 50 bytes that also starts in a document with a smaller id is removed. The
method is prefix-free parsing: a rolling hash picks trigger positions that depend only on
the text around them, and the triggers cut texts into overlapping phrases. Each string of
50 bytes lies in exactly one phrase, and equal strings lie at the same place around equal
triggers. So

1. phrases seen before are dropped from the dictionary whole: their documents repeat them,
2. of the distinct phrases left, only those that share a trigger with a phrase of another
   document can share a string; their suffixes are put in order, and suffixes that agree
   for 50 bytes or more stand side by side there, the earliest document first,
3. the parse, which phrase stands where, carries both findings back to the documents.

The dictionary is dealt out by trigger, so that each task orders the suffixes of its part.
The order used is that of the hashes of their first 50 bytes, which brings the same
suffixes together as the alphabetical one. Copies, however many, cost one entry each.

A trigger inside a very common passage would bring phrases of most documents to one task.
Phrases of such triggers are therefore cut into their single strings, each a phrase of its
own that is dealt out by its content. And of equal phrases in one batch of documents only
the first goes to the dictionary, the others are known to be repeats at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import SLICE_BYTES, giving_back, mix64, prepare, squeezed, squeezed_texts, stage, text_slices, unsqueezed, with_own_ids

#: Shortest passage that counts as repeated, in bytes.
LENGTH = 50
#: Bytes that decide a trigger; each passage holds LENGTH - TRIGGER + 1 candidates.
TRIGGER = 16
#: Text per task, in bytes.
PART_BYTES = 16 << 20
#: Text whose phrases a worker holds before it sends them on, in bytes.
PARSED_BYTES = 12 << 20
#: A trigger is common from this many phrases on, and in large corpora from one in a million of all phrases.
COMMON_PHRASES = 10_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = mix64(np.arange(1, 257))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first n powers, kept for later calls if they are few."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    if len(known) <= 2 * SLICE_BYTES:
        _powers[base] = known
    return known[:n]


class RollingHash:
    """Hashes of any stretch of some bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=self.sums[1:])
        self.back = _powers_of(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of [start, end) for each pair."""
        return mix64((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def _string_hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the strings that start at the places `at`, in ascending order."""
    found, cuts = [np.zeros(0, np.uint64)], np.searchsorted(at, np.arange(0, len(data) + SLICE_BYTES, SLICE_BYTES))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        here = at[a:b] - k * SLICE_BYTES
        found.append(RollingHash(data[k * SLICE_BYTES : (k + 1) * SLICE_BYTES + LENGTH]).of(here, here + LENGTH))
    return np.concatenate(found)


def _cuts(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The joined texts, where each begins, and start, end and trigger of their phrases."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    if len(data) < LENGTH:
        return data, offsets, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), strides=(1,)).astype(np.uint64)
    windows = mix64(words[:-8] * np.uint64(0xD6E8FEB86659FD93) + words[8:])
    # The least hash of each stretch of windows wins, of equal ones the first.
    least = (windows & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(windows), dtype=np.uint64)
    span, width = LENGTH - TRIGGER + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(at) + 1, bool)  # strings that end in the text they start in
    for first, size in zip(offsets, sizes):
        inside[first : first + max(0, size - LENGTH + 1)] = True
    inside[len(at)] = False
    new = inside[:-1].copy()
    new[1:] &= ~inside[:-2] | (at[1:] != at[:-1])
    starts = np.flatnonzero(new)
    # Texts of exactly LENGTH bytes in a row still lie apart, as each ends in strings that leave it.
    last = inside[:-1] & ~np.concatenate([inside[1:-1] & ~new[1:], [False]])
    ends = np.flatnonzero(last) + 1
    return data, offsets, starts, ends, mix64(windows[at[starts]] + np.uint64(1))


def phrases(texts: list[bytes], common: np.ndarray = np.zeros(0, np.uint64)) -> tuple[np.ndarray, ...]:
    """Cut texts into phrases: (text, start, strings, trigger, content) arrays.

    `start` is the byte in its text where the first of `strings` consecutive 50-byte
    strings begins, `trigger` and `content` are hashes. Shorter texts have none. Phrases of
    the triggers in `common` (sorted) come as single strings, with their content for a trigger.
    """
    data, offsets, starts, ends, trigger = _cuts(texts)
    single = np.zeros(0, np.int64)
    if len(common):
        often = common[np.minimum(np.searchsorted(common, trigger), len(common) - 1)] == trigger
        single = _spread(starts[often], (ends - starts)[often])
        starts, ends, trigger = np.append(starts[~often], single), np.append(ends[~often], single + 1), trigger[~often]
    owner = np.searchsorted(offsets, starts, "right") - 1
    content = RollingHash(data).of(starts, ends + LENGTH - 1)
    return owner, starts - offsets[owner], ends - starts, np.append(trigger, content[len(trigger) :]), content


def _packed(part: np.ndarray, name: str, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row for each value of `part`, holding the columns' values there in compressed form.

    First go the lowest bytes of all values, then the next: the high ones are mostly zero.
    """
    order = np.argsort(part, kind="stable")
    keys, firsts = np.unique(part[order], return_index=True)
    cuts = list(zip(firsts, np.append(firsts[1:], len(part))))
    packed = [pa.array([squeezed(c[order[a:b]].view(np.uint8).reshape(b - a, -1).T.tobytes()) for a, b in cuts], pa.binary()) for c in columns.values()]
    return pa.table([pa.array(keys, pa.int32()), *packed], [name, *columns])


def _unpacked(table: pa.Table, **kinds: type) -> list[np.ndarray]:
    """The values of all rows, column by column."""
    found = []
    for name, kind in kinds.items():
        size = np.dtype(kind).itemsize
        rows = [np.frombuffer(unsqueezed(x.as_py()), np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for x in table.column(name)]
        found.append(np.concatenate(rows) if rows else np.zeros(0, kind))
    return found


def _marks(part: int, doc: np.ndarray, start: np.ndarray, strings: np.ndarray, parts: int, is_open: bool) -> pa.Table:
    """Marks of runs of strings, packed for the tasks that hold their documents."""
    order = np.lexsort((start, doc))
    packed = _packed(doc[order] % parts, "home", {"doc": doc[order], "start": start[order].astype(np.int32), "strings": strings[order].astype(np.int32)})
    return packed.append_column("part", pa.array([part] * len(packed), pa.int32())).append_column("open", pa.array([is_open] * len(packed), pa.bool_()))


_MARKS = "home int, doc binary, start binary, strings binary, part int, open boolean"
_PLACES = {"doc": np.int64, "start": np.int32, "strings": np.int32}


def _sorted_marks(marks: pa.Table) -> list[np.ndarray]:
    """Document, start, number of strings and part of all marks, by document."""
    sizes = [len(unsqueezed(x.as_py())) // 4 for x in marks.column("start")]
    columns = [*_unpacked(marks, **_PLACES), np.repeat(marks.column("part").to_numpy(), sizes)]
    order = np.argsort(columns[0], kind="stable")
    return [c[order] for c in columns]


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, .. for each start, `size` of them."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _later(order_by: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which entries have an equal one in a document with a smaller id."""
    order = np.lexsort((doc, order_by))
    first = np.concatenate([[True], order_by[order][1:] != order_by[order][:-1]]) if len(order) else np.zeros(0, bool)
    least = doc[order][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))] if len(order) else doc
    later = np.zeros(len(doc), bool)
    later[order] = doc[order] > least
    return later


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[bytes]]]:
    """Runs of texts that are handled at once: first row, first byte, texts.

    Longer texts come in pieces that overlap by one byte less than a string, so that each string lies in one piece.
    """
    for first, texts in text_slices(batch):
        if len(texts[0]) <= SLICE_BYTES:
            yield first, 0, texts
            continue
        for at in range(0, len(texts[0]) - LENGTH + 1, SLICE_BYTES):
            yield first, at, [texts[0][at : at + SLICE_BYTES + LENGTH - 1]]


def common_triggers(docs: DataFrame) -> np.ndarray:
    """The triggers of very many phrases, sorted; at most a million.

    Those that a batch of documents holds once are not worth counting there.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_cuts(texts)[-1] for _, _, texts in _pieces(batch)]
            triggers, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            again = times > 1
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(triggers[again].view(np.int64), 0)), pa.array(np.append(times[again], times.sum()).astype(np.int64)),
                pa.array(np.append(np.zeros(again.sum(), bool), True))], ["trigger", "phrases", "total"])

    counts = stage(docs.mapInArrow(giving_back(count), "trigger long, phrases long, total boolean").groupBy("trigger", "total").agg(F.sum("phrases").alias("phrases"))
                   .where(F.col("total") | (F.col("phrases") >= COMMON_PHRASES)), "repeat-triggers")
    least = max(COMMON_PHRASES, (counts.where("total").agg(F.sum("phrases")).first()[0] or 0) // 1_000_000)
    rows = counts.where(~F.col("total") & (F.col("phrases") >= least)).select("trigger").collect()
    return np.sort(np.array([r.trigger for r in rows], np.int64).view(np.uint64))


def find_repeats(docs: DataFrame, parts: int) -> DataFrame:
    """Where the repeated strings of all documents start, packed by `home` = doc_id modulo `parts`.

    `docs`: doc_id, text as bytes.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_triggers(docs))

    def dealt(found: list[tuple[np.ndarray, ...]]) -> list[pa.RecordBatch]:
        doc, start, strings, trigger, content = (np.concatenate(c) for c in zip(*found))
        # Phrases that an earlier one of these documents holds need no dictionary: they go anywhere, without content.
        known = _later(content, doc)
        content = np.where(known, 0, content)
        return _packed(np.where(known, doc, (trigger.astype(np.uint64) >> np.uint64(32)).astype(np.int64)) % parts, "part", {
            "doc": doc.astype(np.int64), "start": start.astype(np.int32), "strings": strings.astype(np.int32),
            "trigger": trigger.astype(np.uint64).astype(np.uint32), "content": content.astype(np.uint64)}).to_batches()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, at, texts in _pieces(batch):
                owner, start, *rest = phrases(texts, common.value)
                found.append((ids[first + owner], at + start, *rest))
                held += sum(map(len, texts))
                if held >= PARSED_BYTES:
                    yield from dealt(found)
                    found, held = [], 0
        if found:
            yield from dealt(found)

    def dictionary(table: pa.Table) -> pa.Table:
        doc, start, strings, trigger, content = _unpacked(table, **_PLACES, trigger=np.uint32, content=np.uint64)
        later, part = (content == 0) | _later(content, doc), table.column("part")[0].as_py()
        left = np.flatnonzero(~later)
        # A distinct phrase stays open if its trigger also stands in another document's.
        order = left[np.argsort(trigger[left], kind="stable")]
        edges = np.flatnonzero(np.append(True, trigger[order][1:] != trigger[order][:-1])[: len(order)])
        is_open = order
        if len(order):
            differ = np.minimum.reduceat(doc[order], edges) != np.maximum.reduceat(doc[order], edges)
            is_open = order[np.repeat(differ, np.diff(np.append(edges, len(order))))]
        return pa.concat_tables([_marks(part, doc[i], start[i], strings[i], parts, o) for i, o in ((np.flatnonzero(later), False), (is_open, True))])

    def open_phrases(texts: pa.Table, marks: pa.Table) -> pa.Table:
        """The text of the open phrases, sent back to the parts they come from."""
        doc, start, strings, part = _sorted_marks(marks)
        data, at = [], np.zeros(len(doc), np.int64)
        size = 0
        for i, text in zip(texts.column("doc_id").to_pylist(), texts.column("text")):
            a, b = np.searchsorted(doc, [i, i + 1])
            if a < b:
                data.append(np.frombuffer(unsqueezed(text.as_py()), np.uint8))
                at[a:b] = size + start[a:b]
                size += len(data[-1])
        text = np.concatenate([np.zeros(0, np.uint8), *data])
        packed = _packed(part, "part", {"doc": doc, "start": start, "strings": strings})
        order, spans = np.argsort(part, kind="stable"), strings + (LENGTH - 1)
        ends = np.searchsorted(part[order], packed.column("part").to_numpy(), "right")
        cuts = zip(np.append(0, ends), ends)
        return packed.append_column("text", pa.array([squeezed(text[_spread(at[order[a:b]], spans[order[a:b]])].tobytes()) for a, b in cuts], pa.binary()))

    def suffixes(table: pa.Table) -> pa.Table:
        """Order the suffixes of a part's open phrases, and mark those that stand beside an earlier document's."""
        doc, start, strings, text = _unpacked(table, **_PLACES, text=np.uint8)
        spans = (strings + (LENGTH - 1)).astype(np.int64)
        at = _spread(np.cumsum(spans) - spans, strings)
        owner = np.repeat(np.arange(len(doc)), strings)
        later = _later(_string_hashes(text, at), doc[owner])
        # Consecutive strings of a phrase become one mark.
        joined = np.append(False, later[:-1] & (owner[1:] == owner[:-1]))[: len(later)]
        first = np.flatnonzero(later & ~joined)
        run = np.add.reduceat(later.astype(np.int64), first) if len(first) else first
        return _marks(table.column("part")[0].as_py(), doc[owner[first]], start[owner[first]] + (at[first] - (np.cumsum(spans) - spans)[owner[first]]), run, parts, False)

    packed = "doc binary, start binary, strings binary"
    parsed = docs.mapInArrow(giving_back(parse), f"part int, {packed}, trigger binary, content binary")
    marks = stage(parsed.groupBy("part").applyInArrow(dictionary, _MARKS), "repeat-dictionary")
    by_home = squeezed_texts(docs.where(F.length("text") >= LENGTH), "text").groupBy(F.pmod("doc_id", F.lit(parts)).cast("int").alias("home"))
    shared = by_home.cogroup(marks.where("open").groupBy("home")).applyInArrow(open_phrases, f"part int, {packed}, text binary")
    return marks.where("not open").unionByName(stage(shared.groupBy("part").applyInArrow(suffixes, _MARKS), "repeat-suffixes"))


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """`gone` widened to all bytes of each UTF-8 character that it touches."""
    begins = (data & 0xC0) != 0x80
    begins[:1] = True
    first = np.flatnonzero(begins)
    return np.repeat(np.logical_or.reduceat(gone, first), np.diff(np.append(first, len(data))))


def _cut_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """`docs` with columns c0, c1, .. for its own, without the text, and the outcome beside them.

    With `whole_characters`, what a cut leaves of a character goes too. Columns travel under names of their own, so that any names in the input do no harm.
    """
    prepare(docs.sparkSession)
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    key, text = (f"c{docs.columns.index(c)}" for c in ("doc_id", "text"))
    plain = with_own_ids(plain, key, "id").withColumn("bytes", F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")).drop(text)
    size = plain.agg(F.sum(F.length("bytes"))).first()[0] or 0
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // PART_BYTES)) | 1
    marks = find_repeats(plain.select(F.col("id").alias("doc_id"), F.col("bytes").alias("text")), parts)
    kept_fields = [f for f in plain.schema if f.name not in ("id", "bytes")]

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        doc, start, strings, _ = _sorted_marks(marks)
        kept, counts = [], []
        for i, text in zip(texts.column("id").to_pylist(), texts.column("bytes")):
            data = unsqueezed(text.as_py())
            a, b = np.searchsorted(doc, [i, i + 1])
            if a == b:
                kept.append(data)
                counts.append((len(data), 0, 0))
                continue
            steps = np.zeros(len(data) + 1, np.int64)
            np.add.at(steps, start[a:b], 1)
            np.add.at(steps, start[a:b] + strings[a:b] - 1 + LENGTH, -1)
            gone = np.cumsum(steps[:-1]) > 0
            counts.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
            values = np.frombuffer(data, np.uint8)
            kept.append(values[~(_whole_characters(values, gone) if whole_characters else gone)].tobytes())
        out = texts.select([f.name for f in kept_fields]).append_column("kept_bytes", pa.array(kept, pa.binary()))
        for k, name in enumerate(("n_bytes", "n_removed", "n_spans")):
            out = out.append_column(name, pa.array([c[k] for c in counts], pa.int64()))
        return out

    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in kept_fields] + ["kept_bytes binary, n_bytes long, n_removed long, n_spans long"])
    return squeezed_texts(plain, "bytes").groupBy(F.pmod("id", F.lit(parts)).cast("int").alias("home")).cogroup(marks.groupBy("home")).applyInArrow(cut, schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What stays of every text after removing repeated passages.

    `docs` needs doc_id (an integer) and text. Returns doc_id, kept_bytes (binary: a cut may
    fall inside a character), n_bytes, n_removed and n_spans. Nothing matches inside one
    document alone. A null text counts as empty. Rows repeated under one doc_id must hold
    the same text; they stay alike. Rows without a doc_id are documents of their own, which
    come before all others. An empty table gives an empty one.
    """
    out = _cut_repeats(docs.select("doc_id", "text"))
    return out.select(F.col("c0").alias("doc_id"), "kept_bytes", "n_bytes", "n_removed", "n_spans")


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with its columns as they are and repeated passages cut from the texts.

    Characters that a cut broke are left out; all others stay as they are.
    """
    text = F.col("kept_bytes").cast("string")
    names = docs.columns
    return _cut_repeats(docs, whole_characters=True).select(*[text if c == "text" else F.col(f"c{i}") for i, c in enumerate(names)]).toDF(*names)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For all documents: how much of the text repeats earlier documents, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
