"""Finds benchmark items inside documents with a suffix automaton.

All items form one automaton over their words. Documents stream through it in any number of tasks, without a shuffle:
each word extends the longest suffix read so far that also stands in an item. Once that match is as long as a window,
its last words are benchmark text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.sources.tables import read_table

MAX_ITEM_BYTES = 16 << 20
RESULT = ("doc_id long, n_words long, n_hit long, items array<string>, contaminated boolean, "
          "spans array<struct<start: long, end: long>>, n_removed long, text string")
# Letters A-Z in lower case; other ASCII characters than letters and digits become spaces.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_WORD = re.compile(rb"[^ ]+")
_AFTER = re.compile(rb"[^\sA-Za-z0-9\x80-\xff]*[ \t]*")  # symbols that end a passage, and the blanks behind it


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def spans_of(hit: np.ndarray) -> list[tuple[int, int]]:
    turns = np.flatnonzero(np.diff(np.r_[False, hit, False])).tolist() if hit.any() else []
    return list(zip(turns[::2], turns[1::2]))


class ItemAutomaton:
    """Generalised suffix automaton of all items, with the items that hold each window."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window, self.vocabulary = window, {}
        self.next, self.link, self.length = [{}], [-1], [0]
        texts = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)]) for name, text in items]
        last = 0
        for k, (_, words) in enumerate(texts):
            for word in [*words, -1 - k]:  # a mark that no document has keeps matches inside one item
                last = self._extend(last, word)
        self.shortest = min((min(len(w), window) for _, w in texts if w), default=window)
        self.owners: dict[tuple[int, int], set[str]] = {}
        for name, words in texts:
            size, state = min(len(words), window), 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= size:
                    self.owners.setdefault((self._holding(state, size), size), set()).add(name)
        self.ends: dict[int, list[int]] = {}
        for state, size in self.owners:
            self.ends.setdefault(state, []).append(size)

    def _extend(self, last: int, word: int) -> int:
        new = self._state({}, 0, self.length[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            to = self.next[at][word]
            if self.length[to] != self.length[at] + 1:
                copy = self._state(dict(self.next[to]), self.link[to], self.length[at] + 1)
                self.link[to] = copy
                while at >= 0 and self.next[at].get(word) == to:
                    self.next[at][word] = copy
                    at = self.link[at]
                to = copy
            self.link[new] = to
        return new

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _holding(self, state: int, size: int) -> int:
        """The state whose words include the last `size` words of this one."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def clean(self, text: str | None, hit: np.ndarray, longest: int) -> tuple[int, str | None]:
        """How many words lie in spans of more than `longest` hit words, and the text without these spans."""
        spans = [(s, e) for s, e in spans_of(hit) if e - s > longest]
        if not spans:
            return 0, text
        raw = text.encode("utf-8", "replace")
        words, kept, last = [m.span() for m in _WORD.finditer(raw.translate(WORD_BYTES))], [], 0
        for start, end in spans:
            kept.append(raw[last:words[start][0]])
            last = _AFTER.match(raw, words[end - 1][1]).end()
        return sum(e - s for s, e in spans), b"".join([*kept, raw[last:]]).decode("utf-8")

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and the items that have these windows."""
        hit, found = np.zeros(len(words), bool), set()
        if len(words) < self.shortest:
            return hit, found
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        turns = np.flatnonzero(np.diff(np.r_[False, ids >= 0, False]))
        for start, end in zip(turns[::2], turns[1::2]):
            if end - start >= self.shortest:
                state = matched = 0
                for i, word in enumerate(ids[start:end].tolist(), int(start) + 1):
                    while state and word not in self.next[state]:
                        state = self.link[state]
                        matched = self.length[state]
                    if word in self.next[state]:
                        state, matched = self.next[state][word], matched + 1
                    at = state if matched >= self.shortest else 0
                    while at:
                        for size in self.ends.get(at, ()):
                            if size <= matched:
                                hit[i - size:i] = True
                                found |= self.owners[at, size]
                        at = self.link[at]
        return hit, found


def shared_automaton(items: DataFrame, item_id_col: str, item_text_col: str, window: int) -> Broadcast:
    texts = items.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("null")), F.col(item_text_col).cast("string").alias("item_text"))
    size = texts.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    if size > MAX_ITEM_BYTES:
        raise ValueError(f"benchmark items hold {size} bytes of text; at most {MAX_ITEM_BYTES} fit one automaton: pass them in parts")
    return items.sparkSession.sparkContext.broadcast(ItemAutomaton([tuple(x) for x in texts.collect()], window))


def find_benchmark_text(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                        item_text_col: str = "text", window: int = 13, share: float = 0.05, longest: int = 12) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, items (sorted), contaminated, spans (word positions of benchmark text),
    n_removed and text (without the spans of more than `longest` words, which are n_removed words).

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. A window is `window` consecutive
    words of an item, or the whole of a shorter item. A document is contaminated if windows cover at least `share` of its
    words. Null and empty texts have no words; such items match nothing. Items with a null id count as 'null', equal ids
    as one item. Every row gives a row. Without items nothing is hit. Other columns are ignored.

    All tasks get the whole automaton, so the items may hold `MAX_ITEM_BYTES` of text in total; more raises an error.
    """
    shared = shared_automaton(items, item_id_col, item_text_col, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hit, found = shared.value.scan(words := words_of(text.as_py()))
                n_hit, (n_removed, left) = int(hit.sum()), shared.value.clean(text.as_py(), hit, longest)
                rows.append({"doc_id": doc_id, "n_words": len(words), "n_hit": n_hit, "items": sorted(found), "contaminated": n_hit > 0 and n_hit >= share * len(words),
                             "spans": [{"start": s, "end": e} for s, e in spans_of(hit)], "n_removed": n_removed, "text": left})
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, RESULT)


SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("contaminated", pa.bool_()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    ("n_removed", pa.int64()), ("text", pa.string())])


def benchmark_free(text: Column, items: DataFrame, item_id_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                   share: float = 0.05, longest: int = 12) -> Column:
    """The same contaminated, n_removed and text as a column, for filters that keep all other columns.

    Here text is null if nothing was removed.
    """
    shared = shared_automaton(items, item_id_col, item_text_col, window)

    @F.pandas_udf("contaminated boolean, n_removed long, text string")
    def clean(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hit, _ = shared.value.scan(words_of(text))
            n_removed, left = shared.value.clean(text, hit, longest)
            rows.append((bool(hit.any() and hit.sum() >= share * len(hit)), n_removed, left if n_removed else None))
        return pd.DataFrame(rows, columns=["contaminated", "n_removed", "text"])

    return clean.asNondeterministic()(text.cast("string"))  # so that a filter on it does not scan each text again


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document of `documents` is text of `benchmark`, and of which items; a digest of what is kept."""
    out = find_benchmark_text(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                      "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
