"""Byte-level BPE for texts of any length: halves are encoded on their own and joined, and decoding joins bytes the same way.

Token sequences form a monoid: the tokens of two neighbouring strings determine those of the whole. Only tokens near the
seam can change. A join therefore encodes a small window around the seam anew and widens it until the tokens at both
edges go with their neighbours outside. Two tokens go together if encoding their bytes gives the same two tokens, and a
sequence of such pairs is the only one that merging by ranks can end with, so nothing outside can change either. A string
without any break costs time in proportion to its length, where merging it as a whole would search it again for each merge.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.sources.tables import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # published with the rank files
SHORT = 64  # length of strings that are remembered
PIECES = 250_000  # remembered in each worker
PARTS = 100_000  # and of strings and pairs within pieces
ROWS_AT_ONCE = 256
LEAF = 4096  # tokens decoded at once


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token for each line, in base64, and its id. Lower ids merge first."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Remembered(dict):
    """Results of a function by its argument. All are forgotten when there are too many."""

    def __init__(self, function: Callable, limit: int = PARTS):
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        found = self[key] = self.function(key)
        return found


class TreeTokens:
    """Encodes and decodes by joining halves. Short strings recur, so their tokens are remembered.

    As a broadcast value it lives as long as a Python worker, so later tasks know what earlier ones have seen.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self.split = ranks, regex.compile(split)
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.pieces = Remembered(self.packed, PIECES)
        self.halves = Remembered(self.joined)
        self.windows = Remembered(self.merged)
        self.together = Remembered(self.stay)

    def __reduce__(self):
        return TreeTokens, (self.ranks, self.split.pattern)

    def merged(self, data: bytes) -> list[int]:
        """Merge single bytes by lowest rank, the first of equal ones."""
        n, ranks = len(data), self.ranks
        after, before = [*range(1, n + 1), n], [*range(-1, n)]  # where the next and the previous token begin
        waiting = [(ranks[data[i:i + 2]], i, i + 2) for i in range(n - 1) if data[i:i + 2] in ranks]
        heapify(waiting)
        while waiting:
            _, i, end = heappop(waiting)
            middle = after[i]
            if middle >= end or after[middle] != end:  # one of the two tokens has changed since
                continue
            after[i], before[end], after[middle] = end, i, n + 1
            if end < n and (pair := data[i:after[end]]) in ranks:
                heappush(waiting, (ranks[pair], i, after[end]))
            if i and (pair := data[before[i]:end]) in ranks:
                heappush(waiting, (ranks[pair], before[i], end))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[data[i:after[i]]])
            i = after[i]
        return ids

    def stay(self, pair: tuple[int, int]) -> bool:
        """Whether two neighbouring tokens stay as they are."""
        return self.windows[self.bytes_of[pair[0]] + self.bytes_of[pair[1]]] == [*pair]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        if self.together[left[-1], right[0]]:
            return left + right
        i, j, step = len(left) - 1, 1, 1  # the window holds left[i:] and right[:j]
        while True:
            data = b"".join([self.bytes_of[x] for x in left[i:] + right[:j]])
            window = self.windows[data] if len(data) <= SHORT else self.merged(data)
            grow_left = i > 0 and not self.together[left[i - 1], window[0]]
            grow_right = j < len(right) and not self.together[window[-1], right[j]]
            if not grow_left and not grow_right:
                return left[:i] + window + right[j:]
            i, j, step = max(0, i - step * grow_left), min(len(right), j + step * grow_right), 2 * step

    def joined(self, data: bytes) -> list[int]:
        """Ids of one piece of text, which tokens never cross, from its halves."""
        if data in self.ranks:
            return [self.ranks[data]]
        middle = 1 << (len(data) - 1).bit_length() - 1  # a power of two, so that long runs of one character meet without a rest
        return self.join(*[self.halves[x] if len(x) <= SHORT else self.joined(x) for x in (data[:middle], data[middle:])])

    def packed(self, piece: str) -> bytes:
        ids = self.joined(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        return b"".join([self.pieces[x] if len(x) <= SHORT else self.packed(x) for x in self.split.findall(text)])

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF:
            return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def token_ids(text: Column, tokens: Broadcast) -> Column:
    """The ids of a text as little-endian 32-bit integers, in one binary value; null and empty texts have none.

    `tokens` is a TreeTokens that the caller has broadcast.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([tokens.value.encode(x or "") for x in texts], dtype=object)

    return encode.asNondeterministic()(text.cast("string"))  # so that several uses of the column don't encode again


def token_text(ids: Column, tokens: Broadcast) -> Column:
    """The bytes that such ids stand for. Ids may end within a character, so these are bytes, not text; null gives none."""

    @F.pandas_udf("binary")
    def decode(values: pd.Series) -> pd.Series:
        return pd.Series([tokens.value.decode(np.frombuffer(x or b"", "<u4")) for x in values], dtype=object)

    return decode(ids)


def round_trips(docs: DataFrame, tokens: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, ids as `token_ids` gives them, and decoded, the bytes that these ids stand for.

    Both happen in one Python worker, a few hundred texts at a time, so that memory stays small.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.slice(start, ROWS_AT_ONCE)
                ids = [tokens.value.encode(x.as_py() or "") for x in some.column(1)]
                decoded = [tokens.value.decode(np.frombuffer(x, "<u4")) for x in ids]
                yield pa.record_batch({"doc_id": some.column(0), "ids": pa.array(ids, pa.binary()), "decoded": pa.array(decoded, pa.binary())})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids binary, decoded binary")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids of every text of `documents`, by the ranks in the folder TOKENIZER_DIR, and of these ids decoded."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = round_trips(read_table(spark, tables_dir, "documents"), spark.sparkContext.broadcast(TreeTokens(ranks)))
    return rows.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
