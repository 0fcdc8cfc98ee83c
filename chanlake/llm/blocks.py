"""Documents in blocks of bounded size, and hashed keys exchanged between the blocks.

Finding text that repeats anywhere in a corpus needs every piece of text to meet its equals. Here documents are dealt
to blocks of a few MB; a block sends each key at most once however many of its documents hold it, so a passage shared
by a third of all documents costs one entry per block, never one per document, and no task gathers a hot key's rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 6 << 20
CHUNK_BYTES = 1 << 20
KEYS_SCHEMA = "bucket long, block long, keys binary"
_BASE = 0x9E3779B97F4A7C55
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def in_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """(doc_id, text, block) rows and the number of blocks. A null text is empty; a null id counts as the largest."""
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"),
                       F.col(id_col).isNull().alias("no_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / block_bytes))
    return rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n))), n


def bucket_count(n_blocks: int) -> int:
    """Into how many buckets blocks deal their keys. A bucket takes the keys of eight blocks, so that blocks send fewer and
    fuller rows; of small tables it takes fewer, for the sake of parallel work."""
    return max(min(n_blocks, 64), math.ceil(n_blocks / 8))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit names evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        grown = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.multiply.accumulate(grown)
    return _powers[base][:n]


class SpanNames:
    """64-bit names of any spans of one sequence, from prefix sums of a polynomial hash; equal content, equal name."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(len(values)), out=self.sums[1:])
        self.back = powers(len(values) + 1, _INVERSE)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + length)


def text_column(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a table and the offsets at which each begins, without a copy."""
    texts = table.column("text").combine_chunks().cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if len(texts) and texts.buffers()[2] else np.zeros(0, np.uint8)
    return data, offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents of about `size` bytes, so that arrays per byte stay small; a longer one stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield i, j
        i = j


def pack(values: np.ndarray) -> bytes:
    """Integers by byte position: sorted keys repeat their leading bytes, which shuffle compression then removes."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type = np.uint64) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def bucket_ranges(keys: np.ndarray, n: int) -> Iterator[tuple[int, slice]]:
    """Cut sorted keys into n buckets of equal hash range."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
    cuts = np.r_[0, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(keys)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield int(bucket[a]), slice(a, b)


def first_of_runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Index of the first element of each run of equal keys."""
    return np.flatnonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]]) if len(sorted_keys) else np.zeros(0, np.int64)


def owned_once(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Distinct keys, sorted; the lowest bit tells whether more than one document of the block holds the key."""
    keys = keys & ~np.uint64(1)
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    first = first_of_runs(keys)
    several = np.maximum.reduceat(docs, first) != np.minimum.reduceat(docs, first) if len(first) else np.zeros(0, bool)
    return keys[first] | several.astype(np.uint64)


def key_rows(block: int, keys: np.ndarray, n: int) -> pa.Table:
    parts = list(bucket_ranges(keys, n))
    return pa.table({"bucket": pa.array([b for b, _ in parts], pa.int64()), "block": pa.array([block] * len(parts), pa.int64()),
                     "keys": pa.array([pack(keys[s]) for _, s in parts], pa.binary())})


def shared_keys(sent: DataFrame) -> DataFrame:
    """Tell each block which of its keys more than one document holds: (bucket, block, keys)."""

    def answer(table: pa.Table) -> pa.Table:
        parts = [unpack(x) for x in table.column("keys").to_pylist()]
        keys = np.concatenate(parts)
        source = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
        order = np.argsort(keys, kind="stable")
        names = keys[order] >> np.uint64(1)
        first = first_of_runs(names)
        count = np.diff(np.r_[first, len(names)])
        shared = (count > 1) | (np.maximum.reduceat(keys[order] & np.uint64(1), first) > 0)
        hit = np.zeros(len(keys), bool)
        hit[order] = np.repeat(shared, count)
        ends = np.cumsum([len(x) for x in parts])
        found = [keys[e - len(x):e][hit[e - len(x):e]] & ~np.uint64(1) for x, e in zip(parts, ends)]
        return pa.table({"bucket": table.column("bucket"), "block": table.column("block"), "keys": pa.array([pack(x) for x in found], pa.binary())})

    return sent.groupBy("bucket").applyInArrow(answer, KEYS_SCHEMA)


def received(table: pa.Table) -> np.ndarray:
    """The keys sent to a block, sorted."""
    parts = [unpack(x) for x in table.column("keys").to_pylist() if x]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def is_in(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Membership of many keys in a sorted list. A bitmap of hash bits settles most misses without a search."""
    out = np.zeros(len(keys), bool)
    if len(sorted_keys) and len(keys):
        shift = np.uint64(64 - min(26, max(10, len(sorted_keys).bit_length() + 4)))
        seen = np.zeros(1 << (64 - int(shift)), bool)
        seen[sorted_keys >> shift] = True
        maybe = np.flatnonzero(seen[keys >> shift])
        at = np.minimum(np.searchsorted(sorted_keys, keys[maybe]), len(sorted_keys) - 1)
        out[maybe] = sorted_keys[at] == keys[maybe]
    return out


def covered(starts: np.ndarray, width: np.ndarray | int, n: int) -> np.ndarray:
    """Which of n positions lie in any of the spans that begin at `starts`."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return np.cumsum(edges[:-1]) > 0
