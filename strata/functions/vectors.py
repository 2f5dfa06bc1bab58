"""Vector expressions and the built-in hashing encoder.

The default encoder is feature hashing: lower-case the text, take every token matching
``[a-z0-9]+``, add one to bucket ``int(first 8 hex digits of md5(token)) mod dim`` and
scale to unit length (an all-zero vector stays zero). Tokenising and hashing run as
Spark expressions; only the final bucket-count-to-dense step is an Arrow UDF, because
Spark has no native "histogram into a fixed-width array" expression.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

DEFAULT_DIM = 1024
HASHING_ENCODER_NAME = "md5-token-hashing"
TRIGRAM_DIM = 256
TRIGRAM_ENCODER_NAME = "trigram-256"
TOKEN_PATTERN = "[a-z0-9]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_buckets(text_col, dim: int = DEFAULT_DIM) -> Column:
    """Array of hashing-encoder bucket ids, one per token, in text order.

    A null text gives null; a text without tokens gives an empty array.
    """
    toks = F.regexp_extract_all(F.lower(_col(text_col)), F.lit(TOKEN_PATTERN), 0)
    return F.transform(
        toks,
        lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("long"), F.lit(dim)).cast("int"),
    )


def trigram_encoder(texts: list[str]) -> np.ndarray:
    """Encode texts by their runs of three characters, lower-cased, hashed into 256 buckets, at unit length.

    Words that differ in their endings come close to each other; a text under three characters is all zeros.
    """
    buckets: dict[str, int] = {}
    out = np.zeros((len(texts), TRIGRAM_DIM))
    for row, text in zip(out, texts):
        text = text.lower()
        for run, times in Counter(map("".join, zip(text, text[1:], text[2:]))).items():
            if run not in buckets:
                buckets[run] = int(hashlib.md5(run.encode("utf-8")).hexdigest()[:8], 16) % TRIGRAM_DIM
            row[buckets[run]] += times
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def buckets_to_dense_numpy(values: np.ndarray, offsets: np.ndarray, dim: int) -> np.ndarray:
    """Count bucket ids per row into an (n, dim) float64 matrix."""
    n = len(offsets) - 1
    lengths = np.diff(offsets)
    rows = np.repeat(np.arange(n, dtype=np.int64), lengths)
    flat = np.bincount(rows * dim + values.astype(np.int64), minlength=n * dim)
    return flat.reshape(n, dim).astype(np.float64)


def list_array_parts(arr: pa.Array):
    """Values, offsets and validity of an Arrow list array, offsets rebased to 0."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    offsets = np.asarray(arr.offsets.to_numpy(zero_copy_only=False), dtype=np.int64)
    start, end = offsets[0], offsets[-1]
    values = np.asarray(arr.values.slice(start, end - start).to_numpy(zero_copy_only=False))
    valid = np.asarray(arr.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    return values, offsets - start, valid


def _dense_unit_vectors(buckets: pa.Array, dim: int) -> pa.Array:
    values, offsets, valid = list_array_parts(buckets)
    mat = buckets_to_dense_numpy(values, offsets, dim)
    norm = np.sqrt((mat * mat).sum(axis=1))
    safe = np.where(norm > 0, norm, 1.0)
    unit = (mat / safe[:, None]).astype(np.float32)
    n = unit.shape[0]
    out_offsets = pa.array(np.arange(0, (n + 1) * dim, dim, dtype=np.int32))
    mask = pa.array(~valid) if not valid.all() else None
    return pa.ListArray.from_arrays(out_offsets, pa.array(unit.reshape(-1)), mask=mask)


def dense_hashed_vector(buckets_col, dim: int = DEFAULT_DIM) -> Column:
    """Dense unit-length float vector of width `dim` from an array of bucket ids."""

    @F.arrow_udf(ArrayType(FloatType()))
    def _dense(b: pa.Array) -> pa.Array:
        return _dense_unit_vectors(b, dim)

    return _dense(_col(buckets_col))


def hashing_embedding(text_col, dim: int = DEFAULT_DIM) -> Column:
    """The default encoder's unit vector for a text column."""
    return dense_hashed_vector(token_buckets(text_col, dim), dim)


def vector_norm(vec_col) -> Column:
    """Euclidean length of a float array, accumulated in double."""
    v = _col(vec_col)
    return F.sqrt(F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def l2_normalize(vec_col, norm_col=None) -> Column:
    """Divide each value by the vector's norm, as float; zero vectors stay zero."""
    v = _col(vec_col)
    norm = vector_norm(v) if norm_col is None else _col(norm_col)
    # Bound as the only element of an array, the norm is computed once per vector and not once per value.
    return F.transform(F.array(norm), lambda n: F.when(n > 0, F.transform(v, lambda x: (x.cast("double") / n).cast("float"))).otherwise(v))[0]


def is_zero_vector(vec_col) -> Column:
    """True when every value is 0 (null for a null vector)."""
    v = _col(vec_col)
    return F.forall(v, lambda x: x == 0)


def dot(a_col, b_col) -> Column:
    """Dot product of two equal-length float arrays, accumulated in double."""
    return F.aggregate(
        F.zip_with(_col(a_col), _col(b_col), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )
