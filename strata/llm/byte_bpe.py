"""Encode texts with a byte-level BPE vocabulary, and decode the ids.

Each piece of the split pattern is encoded from left to right. At every position the
longest token of the vocabulary is tried first; it holds if it can stand next to the token
before it, that is, if merging would never join across their border. If no token fits,
the last one gives way to a shorter one. A sequence in which all neighbours are
compatible is exactly what merging by rank gives, and positions found to lead nowhere are
not tried again, so the time grows in proportion to the piece.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import prepare

#: How texts are cut before encoding: contractions, words, numbers, other signs and blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pieces, and pairs of tokens, that a worker remembers.
REMEMBERED = 200_000
#: Longer pieces are rare and not remembered.
LONGEST_REMEMBERED = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBPE:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        # halves[t]: the two tokens whose merge makes t last; None for single bytes.
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.matcher = ahocorasick.Automaton()
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            parts = self._merge_to_two(token)
            if parts is not None:
                self.halves[rank] = parts or None
                self.matcher.add_word(token.decode("latin-1"), rank)
        self.matcher.make_automaton()
        # shorter[t]: the next shorter token that t starts with.
        self.shorter: dict[int, int] = {}
        for rank in self.halves:
            token = self.tokens[rank]
            self.shorter[rank] = next((r for n in range(len(token) - 1, 0, -1) if (r := ranks.get(token[:n])) in self.halves), -1)
        self._compatible: dict[tuple[int, int], bool] = {}
        self.pieces = _Pieces(self)

    def _merge_to_two(self, token: bytes) -> tuple[int, int] | tuple[()] | None:
        """The last two parts in merging a token's bytes; () for one byte, None if merging never makes the token."""
        parts = [token[i : i + 1] for i in range(len(token))]
        if len(parts) == 1:
            return ()
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= self.ranks[token]:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def compatible(self, left: int, right: int) -> bool:
        """Do two tokens stay apart when their joined bytes are merged by rank?

        Towards the border, each token grew through ever larger parts. The border is
        crossed if two parts that touched at some time have a merge that comes before
        either of them grew on; of two equal merges the left one comes first.
        """
        key = (left, right)
        known = self._compatible.get(key)
        if known is None:
            known = self._stay_apart(left, right)
            if len(self._compatible) >= REMEMBERED:
                self._compatible.clear()
            self._compatible[key] = known
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        never = 1 << 60
        left_grows = right_grows = never  # ranks of the merges in which the two parts go up
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right], never)
            if joined < left_grows and joined <= right_grows and joined != never:
                return False
            # Step back over the later of the two merges that made the present parts.
            a, b = self.halves[left], self.halves[right]
            if a is None and b is None:
                return True
            if b is None or (a is not None and left >= right):
                left_grows, left = left, a[1]
            else:
                right_grows, right = right, b[0]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        text, end = piece.decode("latin-1"), len(piece)
        dead = bytearray(end + 1)
        ids: list[int] = []
        at, token = 0, next(self.matcher.iter_long(text))[1]
        while True:
            after = at + len(self.tokens[token])
            if not dead[after] and (not ids or self.compatible(ids[-1], token)):
                ids.append(token)
                at = after
                if at == end:
                    return ids
                token = next(self.matcher.iter_long(text, at))[1]
                continue
            token = self.shorter[token]
            while token < 0:  # nothing fits here: the token before must be a shorter one
                dead[at] = 1
                token = ids.pop()
                at -= len(self.tokens[token])
                token = self.shorter[token]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids, in the form `encode` gives, stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Pieces(dict):
    """Encoded ids by piece, made on demand."""

    def __init__(self, bpe: ByteBPE):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.bpe.encode_piece(piece.encode("utf-8")), "<u4").tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


_BUILT: dict[int, ByteBPE] = {}


def _encoder(ranks) -> ByteBPE:
    """The encoder of a broadcast vocabulary, built once per worker."""
    if ranks.id not in _BUILT:
        _BUILT.clear()
        _BUILT[ranks.id] = ByteBPE(ranks.value)
    return _BUILT[ranks.id]


class _Ranks:
    """A broadcast vocabulary with an id that workers can tell it by."""

    def __init__(self, spark: SparkSession, path: str):
        self.shared = spark.sparkContext.broadcast(read_ranks(path))
        self.id = hash((spark.sparkContext.applicationId, path, os.path.getmtime(path)))

    @property
    def value(self) -> dict[bytes, int]:
        return self.shared.value


def encode_documents(docs: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """Token ids of every whole text, and proof that they decode to it.

    `docs` needs doc_id and text; other columns are left out. `vocabulary` is the path of
    a rank file that the driver reads and sends to the executors. Returns doc_id,
    n_tokens, ids_sha256 (of the ids as little-endian 32-bit integers), decoded_sha256 (of
    the decoded bytes) and, on request, ids. A null text counts as empty, without ids.
    """
    prepare(docs.sparkSession)
    ranks = _Ranks(docs.sparkSession, vocabulary)
    key = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {key}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(ranks)
        for batch in batches:
            counts, hashes, decoded, ids = [], [], [], []
            for text in batch.column("text"):
                found = bpe.encode(text.as_py() or "")
                counts.append(len(found) // 4)
                hashes.append(hashlib.sha256(found).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(found)).hexdigest())
                if with_ids:
                    ids.append(np.frombuffer(found, "<i4"))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hashes, pa.string()), pa.array(decoded, pa.string())]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][: len(columns)])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, fields)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents in a multilingual vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_documents(docs, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), with_ids=False)
