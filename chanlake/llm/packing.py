"""Packs documents into training sequences of a fixed length, with little padding.

Documents are tokenized once, cut where they exceed a sequence, and only lengths travel from there. How many pieces
each length has is a small table whatever the corpus holds; shortest-pack-first packing works on that table alone: it
takes lengths longest first and puts each into the emptiest packs that have room, counting equal packs together. Then
every piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import json
import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chanlake.llm.components import saved
from chanlake.sources.tables import read_table

SEQUENCE = 2048
END_ID = 1
GROUPS = 4096  # ranks are counted within so many groups of documents for each length
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # of byte-level BPE
# A token may begin at any space, except one between other white space.
_ODD_SPACE = re.compile(r"\s (?:\s|\Z)")


def fast_encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """The same byte-level BPE for tiktoken, which encodes short strings several times faster."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the vocabulary writes as themselves
    others = [x for x in range(256) if x not in own]
    byte_of = {chr(x): x for x in own} | {chr(256 + k): x for k, x in enumerate(others)}
    parsed = json.loads(tokenizer_json)
    special = {x["content"] for x in parsed["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, k)): v for k, v in parsed["model"]["vocab"].items() if k not in special}
    return tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


class WordTokens(dict):
    """Token ids of text between spaces, as bytes. Words recur, so most are looked up instead of tokenized again."""

    def __init__(self, tokenizer_json: str, limit: int = 400_000):
        self.tokenizer, self.fast, self.limit = Tokenizer.from_str(tokenizer_json), fast_encoder(tokenizer_json), limit
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self.fast.encode_ordinary(word)
        found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if _ODD_SPACE.search(text) or any(x in text for x in self.specials):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[x] for x in map(" ".__add__, rest)]) if first else b"".join([self[" " + x] for x in rest])


def pieces(docs: DataFrame, tokenizer_json: str, id_col: str, text_col: str, sequence: int, end_id: int) -> DataFrame:
    """Cut every document's ids, its end id included, into pieces of at most one sequence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = WordTokens(tokenizer_json), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokens.encode(text.as_py() or "") + end
                total = len(ids) // 4
                rows += [(doc_id, s, min(sequence, total - s), zlib.crc32(ids[4 * s:4 * (s + sequence)]), total) for s in range(0, total, sequence)]
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5,
                                  ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, PIECES)


def pack_histogram(counts: dict[int, int], sequence: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packs as (number of equal packs, lengths in each), from the number of pieces of each length."""
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by room that is left
    rooms: list[int] = []

    def put(room: int, number: int, lengths: tuple[int, ...]) -> None:
        if not packs[room]:
            bisect.insort(rooms, room)
        packs[room].append((number, lengths))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if rooms and rooms[-1] >= length:
                room = rooms[-1]
                number, lengths = packs[room].pop()
                if not packs[room]:
                    rooms.pop()
                used = min(left, number)
                if number > used:
                    put(room, number - used, lengths)
                put(room - length, used, (*lengths, length))
            else:
                used = left
                fit = sequence // length
                if left >= fit > 1:  # whole packs of one length at once, as placing them one by one would end
                    used = left // fit * fit
                    put(sequence - fit * length, used // fit, (length,) * fit)
                else:
                    put(sequence - length, used, (length,)) if fit == 1 else put(sequence - length * left, 1, (length,) * left)
            left -= used
    return [x for room in packs.values() for x in room]


def places(packs: list[tuple[int, tuple[int, ...]]]) -> dict[str, np.ndarray]:
    """Slots of all packs in order of (length, rank): ranks from `rank` on lie in packs from `pack` on, at `offset`."""
    rows, ranks, first = [], defaultdict(int), 0
    for number, lengths in packs:
        offset = 0
        for length in lengths:
            rows.append((length, ranks[length], first, offset))
            ranks[length] += number
            offset += length
        first += number
    return dict(zip(("length", "rank", "pack", "offset"), np.array(sorted(rows), np.int64).reshape(-1, 4).T))


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", sequence: int = SEQUENCE,
                   end_id: int = END_ID) -> DataFrame:
    """Per piece: doc_id, start (ids of its document before it), length, ids_crc32 (of its little-endian 32-bit ids),
    doc_tokens, sequence_id and offset (its place in the sequence).

    A document's ids are those of its whole text and `end_id`; a null or empty text has only the latter. Each id lies in
    exactly one piece; a document longer than `sequence` is cut into whole sequences and a rest. Every row gives pieces,
    repeated ones and ones without an id too. An empty table gives an empty result. Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(GROUPS))
    cut = saved(pieces(docs, tokenizer_json, id_col, text_col, sequence, end_id).withColumn("group", group), "pieces")
    counts = saved(cut.groupBy("length", "group").count(), "lengths")
    table = places(pack_histogram({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}, sequence))
    before = counts.select("length", "group", (F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "start")) - 1
    ranked = cut.withColumn("within", within).join(before, ["length", "group"]).withColumn("rank", F.col("before") + F.col("within"))
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = shared.value
        key = slots["length"] << 44 | slots["rank"]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(key, length << 44 | rank, side="right") - 1
            columns = {k: batch.column(k) for k in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")}
            yield pa.record_batch(columns | {"sequence_id": slots["pack"][at] + rank - slots["rank"][at], "offset": slots["offset"][at]})

    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank").mapInArrow(place, PIECES + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All `documents` packed into sequences of 2048 tokens of the byte-level tokenizer in the folder TOKENIZER_DIR."""
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
