"""Compresses vectors to short codes: each part of a vector becomes the number of the nearest entry of a small codebook.

Parts that begin alike share work. The distinct parts of many vectors, in lexicographic order, form a trie: a node adds
the distances of one more component to those of its parent, for all entries at once. The trie is walked depth first in
blocks of neighbouring nodes, so memory stays small. At its leaves each distinct part takes the nearest entry and counts
as often as it occurs.

Vectors never move: every round reads them where they are, and only sums for each codebook entry are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.functions.joins import join_dimension
from chanlake.llm.components import saved
from chanlake.sources.tables import read_table

SCALE = 256
LARGEST = 1 << 24  # in scaled units; squared distances then stay exact in 64 bits
GROUP_ROWS = 1 << 14
BLOCK_NODES = 1 << 11


@dataclass
class Codebooks:
    """Entries as whole vectors of integers, one row each; part p of a vector is components cuts[p] to cuts[p + 1]."""

    entries: np.ndarray
    cuts: list[int]

    def parts(self) -> Iterator[slice]:
        return map(slice, self.cuts[:-1], self.cuts[1:])

    def sha256(self) -> str:
        """Digest of all components in decimal, in order of part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(str(x) for part in self.parts() for x in self.entries[:, part].ravel().tolist()).encode()).hexdigest()


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the entry nearest to each part (the lower one of equals), and its squared distance. No part may repeat,
    and parts must be in lexicographic order."""
    n, width = parts.shape
    differ = parts[1:] != parts[:-1]
    branch = np.r_[0, differ.argmax(1)] if width else np.zeros(n, int)  # the depth at which a part leaves the one before it
    nearest, distance = np.zeros(n, np.int64), np.zeros(n, np.int64)

    def descend(first: int, last: int, depth: int, sums: np.ndarray) -> None:
        """Parts first to last lie below as many nodes as `sums` has rows: distances over `depth` components, for each entry."""
        if depth == width:
            nearest[first:last] = at = sums.argmin(1)
            distance[first:last] = sums[np.arange(last - first), at]
            return
        begins = branch[first:last] <= depth
        begins[0] = True
        children = np.flatnonzero(begins) + first
        new_parent = branch[children] < depth
        new_parent[0] = True
        parent = np.cumsum(new_parent) - 1
        for i in range(0, len(children), BLOCK_NODES):
            block = children[i:i + BLOCK_NODES]
            below = sums[parent[i:i + BLOCK_NODES]] + (parts[block, depth, None] - entries[:, depth]) ** 2
            descend(block[0], children[i + BLOCK_NODES] if i + BLOCK_NODES < len(children) else last, depth + 1, below)

    if n:
        descend(0, n, 0, np.zeros((1, len(entries)), np.int64))
    return nearest, distance


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, the distinct row of each row, and how often each occurs."""
    if not parts.shape[1]:
        return parts[:1], np.zeros(len(parts), np.int64), np.array([len(parts)])
    order = np.lexsort(parts.T[::-1])
    new = np.r_[True, (parts[order[1:]] != parts[order[:-1]]).any(1)]
    which = np.empty(len(parts), np.int64)
    which[order] = np.cumsum(new) - 1
    return parts[order[new]], which, np.bincount(which)


def complete(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def scaled(vectors: pa.Array, dims: int) -> np.ndarray:
    """Components as integers floor(256 * x), one row for each vector."""
    numbers = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return np.clip(numbers, -LARGEST, LARGEST).astype(np.int64).reshape(-1, dims)


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined to tables of about GROUP_ROWS rows: the more parts a trie holds, the more they share."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= GROUP_ROWS:
            yield pa.Table.from_batches(waiting).combine_chunks()
            waiting, rows = [], 0
    if rows:
        yield pa.Table.from_batches(waiting).combine_chunks()


def column(table: pa.Table, name: str) -> pa.Array:
    found = table.column(name).combine_chunks()
    return found if isinstance(found, pa.Array) else pa.concat_arrays(found.chunks)


def improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry becomes the mean of the parts nearest to it, rounded down; an entry without parts stays as it is."""
    dims = books.cuts[-1]
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        counts, sums = np.zeros(known.entries.shape, np.int64), np.zeros(known.entries.shape, np.int64)
        for table in groups(batches):
            numbers = scaled(column(table, "vector"), dims)
            for part in known.parts():
                distinct, _, count = distinct_parts(numbers[:, part])
                nearest, _ = nearest_entries(distinct, known.entries[:, part])
                np.add.at(counts[:, part], nearest, count[:, None])
                np.add.at(sums[:, part], nearest, count[:, None] * distinct)
        entry, dim = np.nonzero(counts)
        yield pa.record_batch({"entry": entry, "dim": dim, "n": counts[entry, dim], "total": sums[entry, dim]})

    found = vectors.select("vector").mapInArrow(run, "entry long, dim long, n long, total long")
    entries = books.entries.copy()
    for entry, dim, n, total in found.groupBy("entry", "dim").agg(F.sum("n"), F.sum("total")).collect():
        entries[entry, dim] = total // n
    return Codebooks(entries, books.cuts)


def train_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16, entries: int = 64,
                    rounds: int = 2) -> Codebooks | None:
    """Codebooks for `parts` equal parts, from the `entries` vectors with the smallest ids and `rounds` improvements over all.

    Components count as floor(256 * x), at most 2**24 either way. Vectors that are null or hold nulls, NaN or infinities are
    left out, and so are those that differ in length from the vector with the smallest id. Null ids come last, equal ids in
    order of their vectors. Fewer vectors make smaller codebooks; without any the result is None.
    """
    known = vectors.where(complete(F.col(vector_col))).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = [r.vector for r in known.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    if not first:
        return None
    dims = len(first[0])
    start = scaled(pa.array([x for x in first if len(x) == dims], pa.list_(pa.float64())), dims) if dims else np.zeros((1, 0), np.int64)
    books = Codebooks(start, [dims * p // parts for p in range(parts + 1)])
    for _ in range(rounds):
        books = improved(known.where(F.size("vector") == dims), books)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, vector_col: str = "embedding", keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The columns `keep` of each vector, its code (one byte for each part) and its error (squared distance to what the
    code stands for, in scaled units).

    Rows without a complete vector of the codebooks' length are left out; repeated rows each give a row.
    """
    dims = books.cuts[-1]
    if len(books.entries) > 256:
        raise ValueError("a code has one byte for each part, so a codebook holds at most 256 entries")
    kept = [f"kept_{i}" for i in range(len(keep))]
    rows = vectors.where(complete(F.col(vector_col)) & (F.size(vector_col) == dims)).select(*[F.col(c).alias(k) for c, k in zip(keep, kept)], F.col(vector_col).alias("vector"))
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for table in groups(batches):
            numbers = scaled(column(table, "vector"), dims) if dims else np.zeros((table.num_rows, 0), np.int64)
            codes, error = np.zeros((len(numbers), len(known.cuts) - 1), np.uint8), np.zeros(len(numbers), np.int64)
            for p, part in enumerate(known.parts()):
                distinct, which, _ = distinct_parts(numbers[:, part])
                nearest, distance = nearest_entries(distinct, known.entries[:, part])
                codes[:, p] = nearest[which]
                error += distance[which]
            out = table.select(kept).append_column("code", pa.array([x.tobytes() for x in codes], pa.binary())).append_column("error", pa.array(error))
            yield from out.to_batches()

    schema = [f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*kept).schema]
    coded = rows.mapInArrow(run, ", ".join([*schema, "code binary", "error long"]))
    return coded.select(*[F.col(k).alias(c) for k, c in zip(kept, keep)], "code", "error")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete vector of `embeddings` as a code of 16 parts, its error, and the error of all vectors with its label."""
    vectors = read_table(spark, tables_dir, "embeddings")
    books = train_codebooks(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = saved(encode_vectors(vectors, books, keep=("vec_id", "label")), "codes")
    totals = saved(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return (join_dimension(coded, totals, F.col("label").eqNullSafe(F.col("of_label")), "inner")
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")))
