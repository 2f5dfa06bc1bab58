"""Counts that describe how a text is written, for filters and classifiers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.staging import prepare

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!?.,;:"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"

#: What is counted, in the order of `count_text`.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_punctuation"]


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a run of `window` words which occurs twice or more, its first occurrence included."""
    runs = list(zip(*(words[i:] for i in range(window))))
    times = Counter(runs)
    if len(times) == len(runs):
        return 0
    covered, upto = 0, 0
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered += i + window - max(i, upto)
            upto = i + window
    return covered


def count_text(text: bytes) -> tuple[int, ...]:
    """COUNTS of a UTF-8 text. Words are runs of anything but ASCII blanks, lines end at line feeds."""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]

    def share(of: bytes) -> int:
        return len(joined) - len(joined.translate(None, of))

    return (
        len(words), len(joined.decode("utf-8", "replace")), share(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
        len(lines), len(set(words)), share(UPPER), share(DIGITS), share(PUNCTUATION),
    )


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """COUNTS of every whole text, beside the columns `keep` of `docs`. A null text has zeros."""
    prepare(docs.sparkSession)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [count_text(text.as_py() or b"") for text in batch.column(0).cast(pa.binary())]
            columns = zip(*rows) if rows else [()] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *(pa.array(c, pa.int64()) for c in columns)], [*keep, *COUNTS])

    return docs.select(docs["text"].cast("string"), *keep).mapInArrow(run, ", ".join([*fields, *(f"{c} long" for c in COUNTS)]))
