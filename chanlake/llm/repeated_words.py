"""Removes word passages that an earlier document already holds, found by recompression.

Recompression shortens a text in rounds. A round first names each run of equal symbols, then names pairs: every symbol
gets a side by its own hash, and a left symbol followed by a right one becomes one new symbol. Names are content
hashes, so all tasks of a job agree on them without a shared dictionary. Decisions depend only on neighbouring
symbols, so two equal passages get equal symbols inside, whatever surrounds them.

The job runs in three steps over the same blocks of documents:
1. Every window of `window` words picks the highest symbol whose name the window alone decides. Blocks exchange the
   names of the picked symbols and learn which ones another document holds too.
2. Windows with such a shared symbol may repeat: blocks exchange the names of these windows and learn the smallest document
   that holds each. This also settles repeats inside one block.
3. Each word covered by a window that a smaller document holds is removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import blocks as b
from chanlake.sources.tables import read_table

ROUNDS = 2
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_names(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of all words of some documents, and the document (by position) of each word."""
    names, docs = [], []
    for i, j in b.chunks(offsets):
        part = data[offsets[i]:offsets[j]]
        begins = offsets[i:j + 1] - offsets[i]
        start, end = word_spans(part, begins)
        names.append(b.SpanNames(part).of(start, end))
        docs.append(np.searchsorted(begins, start, side="right") - 1 + i)
    return (np.concatenate(names), np.concatenate(docs)) if names else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def word_spans(part: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of the words between white space; a word never reaches into the next document."""
    word = np.r_[~_SPACE[part], False]
    edge = np.zeros(len(part) + 1, bool)
    edge[begins] = True
    before = np.r_[False, word[:-1]]
    return np.flatnonzero(word & (edge | ~before)), np.flatnonzero(before & (edge | ~word))


def recompress(names: np.ndarray, start: np.ndarray, seen: np.ndarray, until: np.ndarray, docs: np.ndarray, level: int):
    """One round. Each symbol has a name, its first word, and the words [seen, until) that decide its name."""
    if len(names) < 2:
        return names, start, seen, until, docs
    # Runs: a run is known to be whole only with the symbol on either side in view.
    first = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]) | (docs[1:] != docs[:-1])])
    last = np.r_[first[1:], len(names)] - 1
    length = (last - first + 1).astype(np.uint64)
    runs = np.where(length > 1, b.mix(names[first] + length * np.uint64(0xA24BAED4963EE407)), names[first])
    left, right = np.maximum(first - 1, 0), np.minimum(last + 1, len(names) - 1)
    lo, hi, start, docs = np.minimum(seen[left], seen[first]), np.maximum(until[right], until[last]), start[first], docs[first]
    # Pairs: sides come from the name alone; a symbol left single needs its neighbour in view to be known as single.
    side = (b.mix(runs + np.uint64(level * 0x632BE59BD9B4E019 & (1 << 64) - 1)) & np.uint64(1)).astype(bool)
    joined = np.r_[~side[:-1] & side[1:] & (docs[:-1] == docs[1:]), False]
    kept = ~np.r_[False, joined[:-1]]
    after, before = np.minimum(np.arange(len(runs)) + 1, len(runs) - 1), np.maximum(np.arange(len(runs)) - 1, 0)
    pairs = b.mix(runs * np.uint64(3) + b.mix(runs[after] + np.uint64(level)))
    lo = np.where(joined | ~side, lo, lo[before])
    hi = np.where(joined | ~side, hi[after], hi)
    return np.where(joined, pairs, runs)[kept], start[kept], lo[kept], hi[kept], docs[kept]


def window_symbols(names: np.ndarray, docs: np.ndarray, window: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows inside one document, and the key of the symbol that each window picks.

    A window picks the leftmost symbol of the highest level that it decides alone, so equal windows pick equal symbols.
    The key joins the symbol's name with the words that decide it, all of which lie in the window.
    """
    n = len(names)
    at = np.arange(n - window + 1) if n >= window else np.zeros(0, np.int64)
    at = at[docs[at] == docs[at + window - 1]]
    ends = np.arange(-1, n + 1)  # a symbol beyond either end stands for text that no window sees
    symbols = (np.r_[np.uint64(0), names, np.uint64(0)], ends, ends, ends + 1, np.r_[-1, docs, -2])
    spans = b.SpanNames(names)
    keys = np.zeros(len(at), np.uint64)
    for level in range(rounds + 1):
        if level:
            symbols = recompress(*symbols, level)
        name, _, seen, until, _ = symbols
        pick = np.minimum(np.searchsorted(seen, at), len(seen) - 1) if len(at) else at
        known = (seen[pick] >= at) & (until[pick] <= at + window)
        use, which = np.flatnonzero(known), pick[known]
        keys[use] = b.mix(name[which] + spans.of(seen[which], until[which]) + np.uint64(level))
    return at, keys


def drop_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13,
                        block_bytes: int = b.BLOCK_BYTES) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept_text (the words that stay, joined by one space).

    Words are separated by ASCII white space. A word goes if it is covered by a window of `window` consecutive words
    that also starts in a document with a smaller id; windows are judged on the input. Texts that are null, empty or
    shorter than a window lose nothing (a null text has no words). Rows that repeat an id never remove words from each
    other, and each gives a row. Rows with a null id count as the largest id and keep it null. An empty table gives an
    empty result. Other columns are ignored.
    """
    rows, n = b.in_blocks(docs, id_col, text_col, block_bytes)
    grouped, buckets = rows.groupBy("block"), b.bucket_count(n)

    def windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, b.SpanNames, np.ndarray]:
        names, owner = word_names(*b.text_column(table))
        return names, owner, *window_symbols(names, owner, window)

    def send_symbols(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        _, owner, at, keys = windows(table)
        keep = np.r_[True, (keys[1:] != keys[:-1]) | (owner[at[1:]] != owner[at[:-1]])] if len(at) else np.zeros(0, bool)
        return b.key_rows(table.column("block")[0].as_py(), b.owned_once(keys[keep], ids[owner[at[keep]]]), buckets)

    def send_windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        out = {"bucket": [], "block": [], "keys": [], "docs": []}
        if table.num_rows and shared.num_rows:
            ids = table.column("doc_id").to_numpy()
            names, owner, at, keys = windows(table)
            at = at[b.is_in(keys & ~np.uint64(1), b.received(shared))]
            found = b.SpanNames(names).of(at, at + window) & ~np.uint64(1)
            order = np.argsort(found, kind="stable")
            found, who = found[order], ids[owner[at[order]]]
            first = b.first_of_runs(found)
            least = np.minimum.reduceat(who, first) if len(first) else who
            several = np.maximum.reduceat(who, first) != least if len(first) else np.zeros(0, bool)
            found = found[first] | several.astype(np.uint64)
            for bucket, s in b.bucket_ranges(found, buckets):
                for k, v in zip(out, (bucket, table.column("block")[0].as_py(), b.pack(found[s]), b.pack(least[s]))):
                    out[k].append(v)
        return pa.table(out, pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("docs", pa.binary())]))

    def held_before(table: pa.Table) -> pa.Table:
        """Tell each block the smallest document with each of its windows, where a larger one of the block has it too."""
        parts = [b.unpack(x) for x in table.column("keys").to_pylist()]
        who = np.concatenate([b.unpack(x, np.int64) for x in table.column("docs").to_pylist()])
        keys = np.concatenate(parts)
        names = keys >> np.uint64(1)
        order = np.argsort(names, kind="stable")
        first = b.first_of_runs(names[order])
        least = np.empty(len(keys), np.int64)
        least[order] = np.repeat(np.minimum.reduceat(who[order], first), np.diff(np.r_[first, len(keys)]))
        late, ends = (least < who) | (keys & np.uint64(1) > 0), np.cumsum([len(x) for x in parts])
        tell = [slice(e - len(x), e) for x, e in zip(parts, ends)]
        return pa.table({"bucket": table.column("bucket"), "block": table.column("block"),
                         "keys": pa.array([b.pack(keys[s][late[s]] & ~np.uint64(1)) for s in tell], pa.binary()),
                         "docs": pa.array([b.pack(least[s][late[s]]) for s in tell], pa.binary())})

    def remove(table: pa.Table, held: pa.Table) -> pa.Table:
        data, offsets = b.text_column(table)
        ids = table.column("doc_id").to_numpy()
        names, owner = word_names(data, offsets)
        at = np.arange(max(0, len(names) - window + 1))
        at = at[owner[at] == owner[at + window - 1]]
        keys = b.SpanNames(names).of(at, at + window) & ~np.uint64(1)
        told = [(b.unpack(k), b.unpack(d, np.int64)) for k, d in zip(held.column("keys").to_pylist(), held.column("docs").to_pylist()) if k]
        late = np.zeros(len(at), bool)
        if told:
            known, least = (np.concatenate(x) for x in zip(*told))
            order = np.argsort(known)
            known, least = known[order], least[order]
            repeated = np.flatnonzero(b.is_in(keys, known))
            late[repeated] = least[np.searchsorted(known, keys[repeated])] < ids[owner[at[repeated]]]
        gone = b.covered(at[late], window, len(names))
        bounds = np.searchsorted(owner, np.arange(len(ids) + 1))
        removed = np.r_[0, np.cumsum(gone)]
        kept = []
        for i in range(len(ids)):
            words = data[offsets[i]:offsets[i + 1]].tobytes().split()
            s, e = bounds[i], bounds[i + 1]
            if removed[e] > removed[s]:
                words = [words[k] for k in np.flatnonzero(~gone[s:e])]
            kept.append(b" ".join(words))
        return pa.table({"doc_id": table.column("doc_id"), "no_id": table.column("no_id"), "n_words": np.diff(bounds),
                         "n_removed": np.diff(removed[bounds]), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    shared = b.shared_keys(grouped.applyInArrow(send_symbols, b.KEYS_SCHEMA))
    sent = grouped.cogroup(shared.groupBy("block")).applyInArrow(send_windows, b.KEYS_SCHEMA + ", docs binary")
    held = sent.groupBy("bucket").applyInArrow(held_before, b.KEYS_SCHEMA + ", docs binary")
    out = grouped.cogroup(held.groupBy("block")).applyInArrow(
        remove, "doc_id long, no_id boolean, n_words long, n_removed long, kept_text string")
    return out.select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "n_words", "n_removed", "kept_text")


def repeated_word_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole `documents` without the words that 13-word windows of earlier documents cover; digests of what is kept."""
    out = drop_repeated_words(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
