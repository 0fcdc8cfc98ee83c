"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Links are found by hashing balls that meet in the middle. With one third of the 64 bits masked, two fingerprints that
differ in at most three bits, one of them masked, differ in at most two others: each emits itself and every variant
with one bit flipped, and both emit the same variant. Spark shuffles the variants; fingerprints that collide are
compared bit by bit. A variant that many fingerprints share is not compared pair by pair: its fingerprints go through
a second pass over unmasked balls, where one member is linked to all others, which finds the same links in linear work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import blocks as b
from chanlake.llm.components import saved, smallest_reachable
from chanlake.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
CROWDED = 24  # fingerprints that share a variant, from which the second pass takes over
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of a text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined, hash_of = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle_words + 1)
    stops = ends[len(words) - n:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 15):
        hashes = [hash_of(joined[s:e], 42) for s, e in zip(starts[i:min(n, i + (1 << 15))].tolist(), stops[i:i + (1 << 15)])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": found.view(np.int64)})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


def masked_variants() -> tuple[np.ndarray, np.ndarray]:
    """Bits to keep and bits to flip for each variant: one third of the bits masked, at most one other flipped."""
    keep, flip = [], []
    for lo, hi in ((0, 21), (21, 42), (42, 64)):
        flips = np.r_[np.uint64(0), np.delete(_BITS, np.s_[lo:hi])]
        keep.append(np.full(len(flips), ~np.bitwise_or.reduce(_BITS[lo:hi])))
        flip.append(flips)
    return np.concatenate(keep), np.concatenate(flip)


def wide_variants() -> tuple[np.ndarray, np.ndarray]:
    """No bit masked, at most two flipped. Only fingerprints of even weight need those with two: three differing bits
    change the parity, so one of the two fingerprints is even."""
    flip = np.r_[np.uint64(0), _BITS, (_BITS[:, None] ^ _BITS[None, :])[np.triu_indices(64, 1)]]
    return np.full(len(flip), ~np.uint64(0)), flip


NEAR_CENTRE = 65  # wide variants before this one flip at most one bit


def send(prints: DataFrame, wide: bool, n: int) -> DataFrame:
    """Deal the variants of fingerprints to n buckets, as packed fingerprints and numbers of variants."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep, flip = wide_variants() if wide else masked_variants()
        for batch in batches:
            every = batch.column(0).to_numpy().view(np.uint64)
            step = 2_000_000 // len(flip)
            for i in range(0, len(every), step):
                some = every[i:i + step, None]
                bucket = b.mix((some & keep) ^ flip) % np.uint64(n)
                if wide:
                    bucket[(np.bitwise_count(some[:, 0]) % 2 == 1), NEAR_CENTRE:] = n
                bucket = bucket.ravel().astype(np.uint32)
                order = np.argsort(bucket, kind="stable")[:np.count_nonzero(bucket < n)]
                first = b.first_of_runs(bucket[order])
                rows = [order[s:e] for s, e in zip(first, np.r_[first[1:], len(order)])]
                yield pa.record_batch({"bucket": pa.array(bucket[order[first]].astype(np.int64)),
                                       "prints": pa.array([some[r // len(flip), 0].tobytes() for r in rows], pa.binary()),
                                       "variants": pa.array([(r % len(flip)).astype(np.uint16 if wide else np.uint8).tobytes() for r in rows], pa.binary())})

    return prints.mapInArrow(run, "bucket long, prints binary, variants binary")


def read(table: pa.Table, wide: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys in order, with the fingerprint and the variant of each."""
    keep, flip = wide_variants() if wide else masked_variants()
    prints = np.frombuffer(b"".join(table.column("prints").to_pylist()), np.uint64)
    which = np.frombuffer(b"".join(table.column("variants").to_pylist()), np.uint16 if wide else np.uint8)
    keys = (prints & keep[which]) ^ flip[which]
    order = np.lexsort((which, keys)) if wide else np.argsort(keys)
    return keys[order], prints[order], which[order]


def pair_table(a: np.ndarray, c: np.ndarray) -> pa.Table:
    pairs = np.unique(np.stack([a, c], 1), axis=0) if len(a) else np.zeros((0, 2), np.uint64)
    return pa.table({"a": pairs[:, 0].copy().view(np.int64), "b": pairs[:, 1].copy().view(np.int64)})


def close_pairs(table: pa.Table, max_bits: int) -> pa.Table:
    """Compare the fingerprints that share a variant; (x, x) marks each member of a crowded variant."""
    keys, prints, _ = read(table, wide=False)
    first = b.first_of_runs(keys)
    size = np.diff(np.r_[first, len(keys)])
    alone = np.repeat(size, size)
    crowded = np.unique(prints[alone > CROWDED])
    some = (alone > 1) & (alone <= CROWDED)
    keys, prints = keys[some], prints[some]
    found = [(crowded, crowded)]
    for step in range(1, CROWDED):
        if len(keys) <= step:
            break
        near = (keys[step:] == keys[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= max_bits) & (prints[step:] != prints[:-step])
        found.append((np.maximum(prints[step:][near], prints[:-step][near]), np.minimum(prints[step:][near], prints[:-step][near])))
    return pair_table(*(np.concatenate(x) for x in zip(*found)))


def star_pairs(table: pa.Table) -> pa.Table:
    """Link all members of a ball to one within a bit of its centre: they differ from it in three bits at most."""
    keys, prints, which = read(table, wide=True)
    first = b.first_of_runs(keys)
    size = np.diff(np.r_[first, len(keys)])
    hub, ok = np.repeat(prints[first], size), np.repeat((which[first] < NEAR_CENTRE) & (size > 1), size)
    return pair_table(prints[ok], hub[ok])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest id that links lead to.

    Fingerprints link if they differ in at most `max_bits` bits (0 to 3). Texts without words, null ones included, have
    fingerprint zero and link like any other. Every row gives a row, repeated ones too; a null id stays null and never
    names a component that has another id. An empty table gives an empty result. Other columns are ignored.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "nodes")
    n = max(1, nodes.count() // 15_000)  # two million variants a bucket
    spread = nodes.select("fingerprint").repartition(F.col("fingerprint"))
    found = saved(send(spread, False, n).groupBy("bucket").applyInArrow(lambda t: close_pairs(t, max_bits), "a long, b long").distinct(), "pairs")
    links = found.where("a <> b")
    crowded = found.where("a = b").select("a")
    if max_bits == 3 and (many := crowded.count()):
        wide = send(crowded.repartition(F.col("a")), True, max(1, many // 1000))
        links = links.union(wide.groupBy("bucket").applyInArrow(star_pairs, "a long, b long"))
    elif 0 < max_bits < 3 and crowded.count():
        exact = crowded.select("a", F.explode(F.array(*[F.col("a").bitwiseXOR(F.lit(int(x))) for x in flips(max_bits)])).alias("b"))
        links = links.union(exact.join(crowded.select(F.col("a").alias("b")), "b", "left_semi").select("a", "b"))
    roots = smallest_reachable(links)
    grouped = nodes.join(roots, nodes.fingerprint == roots.node, "left").select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def flips(max_bits: int) -> np.ndarray:
    """All changes of one to `max_bits` (at most 2) bits."""
    one = _BITS.view(np.int64)
    return {0: one[:0], 1: one, 2: np.r_[one, (one[:, None] ^ one[None, :])[np.triu_indices(64, 1)]]}[max_bits]


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of `documents`."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
