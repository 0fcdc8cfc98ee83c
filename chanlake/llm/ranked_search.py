"""Ranks all documents for each of many search texts by their shared terms, and keeps the best of each.

A first scan counts documents, terms, and the documents that hold each searched term. A second one searches: a task
gathers documents to shards of bounded size and lists, for each searched term, the documents that hold it with the term's
share of their score. A sparse table over these lists gives the largest share in any interval of documents at once. The
sum of the largest shares bounds every score in the interval, so the search takes the most promising intervals first: it
scores the document with the largest share exactly, splits the interval there, and stops when no interval can hold a
better document. Texts are never shuffled, only the best documents of each task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.sources.tables import read_table

SHARD_POSTINGS = 1 << 19
SHARD_DOCS = 1 << 16
AT_ONCE = 64  # intervals split in one step
SEARCH_BYTES = 4 << 20  # of search texts that all tasks get at once
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_TERM_BYTES).split() if text else []


@dataclass
class Searches:
    """Search texts as numbers of terms, with what the whole corpus says about these terms."""

    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]
    weights: np.ndarray | None = None
    documents: int = 0
    length: int = 0


class Shard:
    """Some documents and, for each searched term, which of them hold it and what it adds to their scores."""

    def __init__(self, searches: Searches, docs: list[tuple], lengths: list[int], term: list[int], doc: list[int], count: list[int]):
        # Positions follow the order of ids, so that of equal scores the first position wins.
        order = sorted(range(len(docs)), key=docs.__getitem__)
        self.docs, self.n = [docs[i] for i in order], len(docs)
        position = np.empty(self.n, np.int64)
        position[order] = np.arange(self.n)
        key = np.array(term, np.int64) * self.n + position[np.array(doc, np.int64)]
        order = np.argsort(key)
        self.key, count = key[order], np.array(count, np.int64)[order]
        words = np.array(lengths, np.int64)[np.array(doc, np.int64)[order]]
        m = 10 + 90 * words * searches.documents // searches.length
        self.share = searches.weights[self.key // self.n] * (1_000_000_000 * count // (1000 * count + 8 * m))
        self.begins = np.searchsorted(self.key, np.arange(len(searches.weights) + 1) * self.n)
        # best[k][i]: which of the 2**k postings from i on has the largest share
        self.best = [np.arange(len(key), dtype=np.int32)]
        longest = int(np.diff(self.begins).max(initial=0))
        while 2 << len(self.best) - 1 <= longest:
            half, last = 1 << len(self.best) - 1, self.best[-1]
            self.best.append(self.larger(last[:-half], last[half:]))

    def larger(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(self.share[b] > self.share[a], b, a)

    def largest(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The posting with the largest share in each range, and that share; 0 for an empty range."""
        size = end - begin
        level = np.frexp(np.maximum(size, 1))[1] - 1
        at = np.zeros(size.shape, np.int64)
        for k in np.unique(level[size > 0]):
            here = (level == k) & (size > 0)
            at[here] = self.larger(self.best[k][begin[here]], self.best[k][end[here] - (1 << int(k))])
        return at, np.where(size > 0, self.share[at], 0)

    def search(self, terms: np.ndarray, limit: int, found: list[tuple]) -> list[tuple]:
        """The `limit` best of `found` and this shard's documents, as (-score, *document)."""
        terms = terms[self.begins[terms] < self.begins[terms + 1]]
        if not len(terms):
            return found
        first = terms * self.n  # keys of a term begin there
        low, high = np.zeros(1, np.int64), np.full(1, self.n)
        begin, end = self.begins[terms][None], self.begins[terms + 1][None]
        at, share = self.largest(begin, end)
        while len(low):
            bound = share.sum(1)
            if len(found) == limit:
                least, *last = found[-1]
                open_ = bound > -least
                for i in np.flatnonzero(bound == -least):
                    open_[i] = self.docs[low[i]] < tuple(last)
            else:
                open_ = bound > 0
            if not open_.all():
                low, high, begin, end, at, share, bound = (x[open_] for x in (low, high, begin, end, at, share, bound))
                if not len(low):
                    break
            now = np.argpartition(-bound, AT_ONCE)[:AT_ONCE] if len(low) > AT_ONCE else np.arange(len(low))
            doc = self.key[at[now, share[now].argmax(1)]] % self.n
            key = first + doc[:, None]
            place = np.searchsorted(self.key, key)
            has = self.key[np.minimum(place, len(self.key) - 1)] == key
            score = np.where(has, self.share[np.minimum(place, len(self.key) - 1)], 0).sum(1)
            found = sorted(found + [(-s, *self.docs[d]) for s, d in zip(score.tolist(), doc.tolist()) if len(found) < limit or -s <= found[-1][0]])[:limit]
            new_begin, new_end = np.concatenate([begin[now], place + has]), np.concatenate([place, end[now]])
            new_at, new_share = self.largest(new_begin, new_end)
            keep = np.ones(len(low), bool)
            keep[now] = False
            low, high = np.concatenate([low[keep], low[now], doc + 1]), np.concatenate([high[keep], doc, high[now]])
            begin, end = np.concatenate([begin[keep], new_begin]), np.concatenate([end[keep], new_end])
            at, share = np.concatenate([at[keep], new_at]), np.concatenate([share[keep], new_share])
        return found


def counted_documents(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[tuple[tuple, int, Counter]]:
    """Each document that has terms: (whether the id is missing, the id), how many terms, and how often each searched one."""
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if words := terms_of(text.as_py()):
                counts = Counter(map(vocabulary.get, words))
                counts.pop(None, None)
                yield (doc_id is None, doc_id or 0), len(words), counts


def with_statistics(rows: DataFrame, searches: Searches) -> Searches:
    """Count documents and terms of the whole corpus, and weigh the searched terms by how few documents hold them."""
    shared = rows.sparkSession.sparkContext.broadcast(searches.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(len(shared.value), np.int64), 0, 0
        for _, n, counts in counted_documents(batches, shared.value):
            documents, length = documents + 1, length + n
            for term in counts:
                holding[term] += 1
        term = np.flatnonzero(holding)
        yield pa.record_batch({"term": np.r_[-2, -1, term], "n": np.r_[documents, length, holding[term]]})

    totals = dict(map(tuple, rows.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))
    documents, length = totals.get(-2, 0), totals.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * totals.get(t, 0) + 1))) for t in range(len(searches.vocabulary))]
    return Searches(searches.vocabulary, searches.terms, np.array(weights, np.int64), documents, length)


def best_documents(rows: DataFrame, texts: list[bytes | None], limit: int) -> DataFrame:
    """(search, doc_id, score) of the best documents that each task found for each text; `search` is the text's position."""
    vocabulary: dict[bytes, int] = {}
    terms = [np.array(sorted({vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(text)}), np.int64) for text in texts]
    shared = rows.sparkSession.sparkContext.broadcast(with_statistics(rows, Searches(vocabulary, terms)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = shared.value
        found: list[list[tuple]] = [[] for _ in searches.terms]
        docs, lengths, term, doc, count = waiting = [], [], [], [], []

        def search() -> None:
            if term:
                shard = Shard(searches, *waiting)
                for i, wanted in enumerate(searches.terms):
                    found[i] = shard.search(wanted, limit, found[i])
            for x in waiting:
                x.clear()

        for doc_id, n, counts in counted_documents(batches, searches.vocabulary):
            if counts:
                term += counts.keys()
                count += counts.values()
                doc += [len(docs)] * len(counts)
                docs.append(doc_id)
                lengths.append(n)
                if len(term) >= SHARD_POSTINGS or len(docs) >= SHARD_DOCS:
                    search()
        search()
        rows = [(i, None if no_id else doc_id, -score) for i, best in enumerate(found) for score, no_id, doc_id in best]
        if rows:
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows)], ["search", "doc_id", "score"])

    return rows.mapInArrow(run, "search long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text", limit: int = 10) -> DataFrame:
    """The `limit` best documents for each row of `items`: item_id, rank (from 1), doc_id, score.

    A term counts more the fewer documents hold it, the more often it occurs in the document and the shorter the document
    is. Each term of an item counts once. Equal scores rank by ascending id, a missing id last. Documents without a common
    term do not appear, so null and empty texts on either side give no rows. Repeated documents are ranked each; repeated
    items each have their own ranks. Other columns are ignored. Items of any number are searched in turns of a few MB.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    wanted = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text")).where("text is not null")
    turns = math.ceil((wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / SEARCH_BYTES)
    out = None
    for turn in range(max(turns, 1)):
        block = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(turns, 1))) == turn).collect()
        found = best_documents(rows, [r.text.encode() for r in block], limit)
        rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], f"search long, item_id {wanted.schema['item_id'].dataType.simpleString()}")
        ranked = found.withColumn("rank", rank).where(F.col("rank") <= limit).join(F.broadcast(names), "search").select("item_id", "rank", "doc_id", "score")
        out = ranked if out is None else out.union(ranked)
    return out


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents of `documents` that match each text of `benchmark` best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
