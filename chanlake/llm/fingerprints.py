"""Document fingerprints from improbable features, comparable part by part.

Windows of 64 bytes are ranked by how rare their entropy is in the corpus. The rarest of each neighbourhood are the
features of a text; each sets a few bits of a Bloom filter, and a full filter is followed by the next. Texts that share
passages share features, so the overlap of their filters, less what chance gives, tells how alike they are.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm import blocks as b
from chanlake.llm.components import saved

WINDOW = 64
BINS = 256
POPULAR = 16  # neighbourhoods in which a window must be the rarest to be a feature
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
HASHES = 5
CHUNK = 128 << 10
ROWS_AT_ONCE = 500
_SUM = np.round(1024 * np.arange(WINDOW + 1) * np.log2(np.maximum(1, np.arange(WINDOW + 1)))).astype(np.int32)


def entropy_bins(data: np.ndarray) -> np.ndarray:
    """Entropy class of the window at each position, from counts that change by one byte out and one byte in."""
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for d in range(1, WINDOW):
        same = (data[:-d] == data[d:]).view(np.uint8)
        ahead[:-d] += same
        behind[d:] += same
    n = len(data) - WINDOW + 1
    leaving, coming = ahead[:n - 1] + 1, behind[WINDOW:]
    change = _SUM[leaving - 1] - _SUM[leaving] + _SUM[coming + 1] - _SUM[coming]
    total = np.cumsum(np.r_[_SUM[np.bincount(data[:WINDOW])].sum(), change])
    return ((_SUM[WINDOW] - total) * (BINS - 1) // _SUM[WINDOW]).astype(np.int64)


def joined(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts side by side in chunks: number of the first text, bytes, and where each text begins and the last one ends."""
    i = 0
    while i < len(texts):
        j, size = i + 1, len(texts[i])
        while j < len(texts) and size + len(texts[j]) <= CHUNK:
            size, j = size + len(texts[j]), j + 1
        yield i, np.frombuffer(b"".join(texts[i:j]), np.uint8), np.r_[0, np.cumsum([len(x) for x in texts[i:j]])]
        i = j


def inside(offsets: np.ndarray, n: int, width: int) -> np.ndarray:
    """Which of the first n positions begin `width` bytes of a single text."""
    left = np.repeat(offsets[1:], np.diff(offsets))[:n] - np.arange(n)
    return left >= width


def entropy_rarity(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank of each entropy class, the rarest in the whole corpus first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            for _, data, offsets in joined([x for x in batch.column(0).to_pylist() if len(x) >= WINDOW]):
                bins = entropy_bins(data)
                total += np.bincount(bins[inside(offsets, len(bins), WINDOW)], minlength=BINS)
        yield pa.record_batch({"bin": pa.array(range(BINS), pa.int64()), "n": total})

    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    found = texts.mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BINS, np.int64)
    counts[[r.bin for r in found]] = [r.n for r in found]
    return np.argsort(np.argsort(counts, kind="stable"), kind="stable")


def digests(texts: list[bytes], rarity: np.ndarray) -> list[np.ndarray]:
    """Bloom filters of each text, as rows of bits. A text shorter than a window is one feature, an empty one has none."""
    out = []
    for _, data, offsets in joined(texts):
        ends, size = offsets[1:], np.diff(offsets)
        short = np.flatnonzero((size > 0) & (size < WINDOW))
        at, stop = offsets[short], ends[short]
        if (size >= WINDOW).any():
            bins = entropy_bins(data)
            whole = inside(offsets, len(bins), WINDOW)
            key = np.where(whole, rarity[bins] << 32 | np.arange(len(bins)), np.int64(1) << 62)
            long = np.flatnonzero(size >= WINDOW)
            rarest = np.minimum.reduceat(key, offsets[long])  # at least one feature for each text
            best, width = key, 1
            while width < WINDOW and len(best) > width:
                best, width = np.minimum(best[:-width], best[width:]), width * 2
            best = best[inside(offsets, len(best), 2 * WINDOW - 1)] if width == WINDOW else best[:0]
            where, popular = np.unique(best, return_counts=True)
            found = np.unique(np.r_[rarest, where[popular >= POPULAR]]) & 0xFFFFFFFF
            at, stop = np.r_[at, found], np.r_[stop, found + WINDOW]
        order = np.argsort(at)
        at, stop = at[order], stop[order]
        names = b.SpanNames(data).of(at, stop) if len(at) else np.zeros(0, np.uint64)
        bits = (names[:, None] >> np.arange(0, 11 * HASHES, 11, dtype=np.uint64)) & np.uint64(FILTER_BITS - 1)
        bounds = np.searchsorted(at, offsets)
        for s, e in zip(bounds[:-1], bounds[1:]):
            filters = np.zeros((-(-(e - s) // FEATURES_PER_FILTER), FILTER_BITS), bool)
            filters[np.arange(e - s)[:, None] // FEATURES_PER_FILTER, bits[s:e].astype(np.int64)] = True
            out.append(filters)
    return out


def likeness(a: np.ndarray, c: np.ndarray) -> float:
    """0 to 1: how much the filters of the shorter digest have in common with their best match, beyond chance."""
    if len(a) == len(c) and (a == c).all():
        return 1.0
    if not len(a) or not len(c):
        return 0.0
    a, c = (a, c) if len(a) <= len(c) else (c, a)
    size_a, size_c = a.sum(1)[:, None], c.sum(1)[None, :]
    common, chance = a.astype(np.float32) @ c.astype(np.float32).T, size_a * size_c / FILTER_BITS
    share = (common - chance) / np.maximum(np.minimum(size_a, size_c) - chance, 1e-9)
    return float(np.clip(share, 0, 1).max(1).mean())


def fingerprint_columns(docs: DataFrame, columns: dict[str, str], pairs: dict[str, tuple[str, str]], rarity: np.ndarray, keep: list[str]) -> DataFrame:
    """Fingerprints of several text columns, and the likeness of pairs of these columns.

    `columns` maps a text column to the name of its fingerprint (base64 of its filters), `pairs` the name of a likeness
    to two text columns; the columns in `keep` stay. A null text is empty; an empty text has an empty fingerprint, which is
    like another empty one only. Equal texts have equal fingerprints. Every row gives a row. The result is written to the
    shared folder and read from there.
    """
    texts = sorted({*columns, *(x for p in pairs.values() for x in p)})
    shared = docs.sparkSession.sparkContext.broadcast(rarity)
    kept = docs.select(*keep)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), *(f"`{x}` string" for x in columns.values()), *(f"`{x}` double" for x in pairs)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                own = {k: batch.column(len(keep) + i).to_pylist() for i, k in enumerate(texts)}
                distinct = list(dict.fromkeys(x for v in own.values() for x in v))
                found = dict(zip(distinct, digests(distinct, shared.value)))
                out = [batch.column(i) for i in range(len(keep))]
                out += [pa.array([base64.b64encode(np.packbits(found[x])).decode() for x in own[k]], pa.string()) for k in columns]
                out += [pa.array([likeness(found[x], found[y]) for x, y in zip(own[p], own[q])], pa.float64()) for p, q in pairs.values()]
                yield pa.record_batch(out, [*keep, *columns.values(), *pairs])

    rows = docs.select(*keep, *[F.coalesce(F.col(x).cast("string"), F.lit("")).cast("binary").alias(x) for x in texts]).mapInArrow(run, schema)
    conf, batch_rows = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(batch_rows)
    conf.set(batch_rows, min(ROWS_AT_ONCE, int(before)))  # rows hold several whole texts, so few go to Python at once
    try:
        return saved(rows, "fingerprints")
    finally:
        conf.set(batch_rows, before)
