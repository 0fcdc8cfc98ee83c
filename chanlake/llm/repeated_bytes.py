"""Removes byte strings that an earlier document already holds, found with suffix arrays.

A suffix array of a whole corpus does not fit one machine, so Spark brings together only text that may repeat:
1. Each string of `length` bytes picks its anchor, the substring of `ANCHOR` bytes with the smallest hash. Blocks of
   documents exchange anchors and learn which ones another document holds too.
2. Neighbouring strings with one shared anchor travel together as a fragment. Equal strings have equal anchors, so they
   meet in one bucket. There a suffix array over the distinct fragments, and its common prefixes, show which strings
   are equal and the smallest document that has each.
3. Every byte covered by a string that a smaller document has is removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import blocks as b
from chanlake.llm.suffix_order import shares_prefix, suffix_array
from chanlake.sources.tables import read_table

ANCHOR = 20
BUCKETS_PER_BLOCK = 6  # a suffix array takes many times the memory of its text, so buckets are smaller than blocks
FRAGMENTS_SCHEMA = "bucket long, block long, text binary, sizes binary, names binary, docs binary, anchors binary"
COVERED_SCHEMA = "block long, names binary, first binary, last binary"


def fragments(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of strings that pick the same anchor: first string, end of the last one, anchor, name and document of each."""
    parts = []
    for i, j in b.chunks(offsets):
        text, base = data[offsets[i]:offsets[j]], offsets[i]
        if len(text) < length:
            continue
        names = b.SpanNames(text)
        at = np.arange(len(text) - ANCHOR + 1)
        hashes = names.of(at, at + ANCHOR)
        # Hash in the upper half, position in the lower: the minimum is then the leftmost smallest anchor.
        least, width, span = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), 1, length - ANCHOR + 1
        while width * 2 <= span:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if width < span:
            least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        crossing = np.zeros(len(text) + 1, np.int64)  # strings that would reach into the next document
        ends = offsets[i + 1:j + 1] - base
        np.add.at(crossing, np.maximum(ends - length + 1, offsets[i:j] - base), 1)
        np.add.at(crossing, ends, -1)
        whole = np.cumsum(crossing)[:len(anchor)] == 0
        start = np.flatnonzero(whole & np.r_[True, (anchor[1:] != anchor[:-1]) | ~whole[:-1]])
        stop = np.flatnonzero(whole & np.r_[(anchor[1:] != anchor[:-1]) | ~whole[1:], True]) + length
        parts.append((start + base, stop + base, hashes[anchor[start]], names.of(start, stop),
                      np.searchsorted(offsets, start + base, side="right") - 1))
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)]
    return dict(zip(("start", "stop", "anchor", "name", "doc"), columns))


def gather(data: np.ndarray, start: np.ndarray, size: np.ndarray, gap: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Copy spans one after another, each followed by `gap` positions; the source index of each byte (-1 in gaps)."""
    first = np.cumsum(size + gap) - (size + gap)
    source = np.arange(int((size + gap).sum())) - np.repeat(first - start, size + gap)
    if gap:
        source[np.repeat(first + size, gap)] = -1
    return source, first


def least_by(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row the smallest value among the rows with its key."""
    out = np.empty_like(values)
    if len(keys):
        order = np.argsort(keys, kind="stable")
        first = b.first_of_runs(keys[order])
        out[order] = np.repeat(np.minimum.reduceat(values[order], first), np.diff(np.r_[first, len(keys)]))
    return out


def compare_fragments(table: pa.Table, length: int) -> pa.Table:
    """For each fragment of a bucket, the range of its strings that a smaller document has."""
    read = lambda name, kind: np.concatenate([b.unpack(x, kind) for x in table.column(name).to_pylist()])
    names, docs, sizes, anchors = read("names", np.uint64), read("docs", np.int64), read("sizes", np.int32).astype(np.int64), read("anchors", np.uint32)
    text = np.frombuffer(b"".join(table.column("text").to_pylist()), np.uint8)
    counts = [len(x) // 8 for x in table.column("names").to_pylist()]
    block = np.repeat(table.column("block").to_numpy(), counts)
    least = least_by(names, docs)
    late = np.flatnonzero(least < docs)  # the same fragment stands in a smaller document
    found = [(block[late], names[late], np.zeros(len(late), np.int32), (sizes[late] - length + 1).astype(np.int32))]
    own = np.flatnonzero(least == docs)
    one = own[np.unique(names[own], return_index=True)[1]]
    _, which, several = np.unique(anchors[one], return_inverse=True, return_counts=True)
    one = one[several[which] > 1]  # an anchor with one fragment only has nothing left to compare
    if len(one):
        source, first = gather(text, (np.cumsum(sizes) - sizes)[one], sizes[one], gap=1)
        joined = np.where(source < 0, 0, text[source] + np.uint8(1)).astype(np.uint8)  # UTF-8 never uses byte 255
        part = np.repeat(np.arange(len(one)), sizes[one] + 1)
        inside = np.arange(len(joined)) - first[part]
        order = suffix_array(joined, length)
        order = order[inside[order] <= sizes[one][part[order]] - length]
        runs = np.flatnonzero(~shares_prefix(np.r_[joined, np.zeros(8, np.uint8)], order, length))
        who = docs[one][part[order]]
        held = np.zeros(len(joined), bool)
        held[order] = np.repeat(np.minimum.reduceat(who, runs), np.diff(np.r_[runs, len(order)])) < who
        start = np.flatnonzero(held & ~np.r_[False, held[:-1]])
        stop = np.flatnonzero(held & ~np.r_[held[1:], False]) + 1
        row = one[part[start]]
        found.append((block[row], names[row], inside[start].astype(np.int32), (stop - start + inside[start]).astype(np.int32)))
    to, names, start, stop = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((names, to))
    to, names, start, stop = to[order], names[order], start[order], stop[order]
    cuts = np.r_[b.first_of_runs(to), len(to)]
    spans = [slice(a, z) for a, z in zip(cuts[:-1], cuts[1:])]
    return pa.table({"block": pa.array([int(to[s.start]) for s in spans], pa.int64()), **{
        k: pa.array([b.pack(v[s]) for s in spans], pa.binary()) for k, v in (("names", names), ("first", start), ("last", stop))}})


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                        block_bytes: int = b.BLOCK_BYTES) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, kept (the bytes that stay) and spans (start and end of each removed run).

    A byte of the UTF-8 text goes if it is covered by a string of `length` bytes (28 to 200) that also starts in a
    document with a smaller id; strings are judged on the input and never reach into another document. Null texts are
    empty; texts shorter than `length` lose nothing. Rows that repeat an id never remove bytes from each other, and each
    gives a row. Rows with a null id count as the largest id and keep it null. An empty table gives an empty result.
    Other columns are ignored.
    """
    if not ANCHOR + 8 <= length <= 200:
        raise ValueError("length must lie between 28 and 200")
    rows, n = b.in_blocks(docs, id_col, text_col, block_bytes)
    grouped = rows.groupBy("block")

    def send_anchors(table: pa.Table) -> pa.Table:
        found = fragments(*b.text_column(table), length)
        return b.key_rows(table.column("block")[0].as_py(), b.owned_once(found["anchor"], table.column("doc_id").to_numpy()[found["doc"]]), n)

    def send_fragments(table: pa.Table, shared: pa.Table) -> pa.Table:
        out = {k.split()[0]: [] for k in FRAGMENTS_SCHEMA.split(", ")}
        if table.num_rows and shared.num_rows:
            data, offsets = b.text_column(table)
            found = fragments(data, offsets, length)
            keep = np.flatnonzero(b.is_in(found["anchor"] & ~np.uint64(1), b.received(shared)))
            docs_of = table.column("doc_id").to_numpy()[found["doc"][keep]]
            order = np.lexsort((docs_of, found["name"][keep], found["anchor"][keep]))
            keep, docs_of = keep[order], docs_of[order]
            first = b.first_of_runs(found["name"][keep])
            keep, docs_of = keep[first], docs_of[first]
            start, size = found["start"][keep], found["stop"][keep] - found["start"][keep]
            for bucket, s in b.bucket_ranges(found["anchor"][keep], n * BUCKETS_PER_BLOCK):
                source, _ = gather(data, start[s], size[s])
                for k, v in zip(out, (bucket, table.column("block")[0].as_py(), data[source].tobytes(), b.pack(size[s].astype(np.int32)),
                                      b.pack(found["name"][keep[s]]), b.pack(docs_of[s]), b.pack((found["anchor"][keep[s]] >> np.uint64(1)).astype(np.uint32)))):
                    out[k].append(v)
        return pa.table(out, pa.schema([(k, pa.int64() if k in ("bucket", "block") else pa.binary()) for k in out]))

    def remove(table: pa.Table, held: pa.Table) -> pa.Table:
        data, offsets = b.text_column(table)
        ids = table.column("doc_id").to_numpy()
        found = fragments(data, offsets, length)
        who = ids[found["doc"]]
        late = least_by(found["name"], who) < who
        edges = np.zeros(int(offsets[-1] - offsets[0]) + 1, np.int32)
        np.add.at(edges, found["start"][late] - offsets[0], 1)
        np.add.at(edges, found["stop"][late] - offsets[0], -1)
        if held.num_rows:
            names, first, last = (np.concatenate([b.unpack(x, kind) for x in held.column(k).to_pylist()]) for k, kind in (("names", np.uint64), ("first", np.int32), ("last", np.int32)))
            order = np.argsort(names, kind="stable")
            names, first, last = names[order], first[order], last[order]
            rest = np.flatnonzero(~late & b.is_in(found["name"], names))
            a, z = np.searchsorted(names, found["name"][rest]), np.searchsorted(names, found["name"][rest], side="right")
            which, _ = gather(names, a, z - a)
            start = np.repeat(found["start"][rest], z - a) - offsets[0]
            np.add.at(edges, start + first[which], 1)
            np.add.at(edges, start + last[which] + length - 1, -1)
        gone = np.cumsum(edges[:-1]) > 0
        kept, spans = [], []
        for s, e in zip(offsets[:-1] - offsets[0], offsets[1:] - offsets[0]):
            text = data[s + offsets[0]:e + offsets[0]]
            turn = np.flatnonzero(np.diff(np.r_[False, gone[s:e], False])) if gone[s:e].any() else np.zeros(0, np.int64)
            spans.append([{"start": int(x), "end": int(y)} for x, y in zip(turn[::2], turn[1::2])])
            kept.append((text[~gone[s:e]] if len(turn) else text).tobytes())
        return pa.table({"doc_id": table.column("doc_id"), "no_id": table.column("no_id"), "n_bytes": np.diff(offsets),
                         "kept": pa.array(kept, pa.binary()), "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    shared = b.shared_keys(grouped.applyInArrow(send_anchors, b.KEYS_SCHEMA))
    sent = grouped.cogroup(shared.groupBy("block")).applyInArrow(send_fragments, FRAGMENTS_SCHEMA)
    held = sent.groupBy("bucket").applyInArrow(lambda table: compare_fragments(table, length), COVERED_SCHEMA)
    out = grouped.cogroup(held.groupBy("block")).applyInArrow(
        remove, "doc_id long, no_id boolean, n_bytes long, kept binary, spans array<struct<start: long, end: long>>")
    return out.select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "n_bytes",
                      (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "kept", "spans")


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole `documents` without the bytes that 50-byte strings of earlier documents cover; digests of what is kept."""
    out = drop_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
