"""Ranked search, vector codes and tree tokens against plain versions, on small tables that the tests build."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from chanlake.llm import ranked_search
from chanlake.llm.ranked_search import rank_documents
from chanlake.llm.tree_tokens import SPLIT, TreeTokens, read_ranks, round_trips, token_ids, token_text
from chanlake.llm.vector_codes import Codebooks, distinct_parts, encode_vectors, nearest_entries, train_codebooks

DOCS = "doc_id long, text string, score string, rank int"  # with names that the operators use themselves
VECTORS = "vec_id long, embedding array<double>, code string, error int"


def plain_ranking(docs: list[tuple], items: list[tuple], limit: int) -> list[tuple]:
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: re.findall(r"[0-9a-z\u0080-\U0010FFFF]+", (text or "").translate(low))
    counts = [(i, Counter(terms(text))) for i, text, *_ in docs]
    n, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n // max(length, 1)
            found = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in {*terms(text)} if c[t])
            scores += [(-found, i is None, i)] if found else []
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:limit], 1)]
    return out


@pytest.mark.parametrize("shard", [ranked_search.SHARD_DOCS, 7])
def test_ranking_matches_scoring_every_document(spark, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", shard)
    monkeypatch.setattr(ranked_search, "AT_ONCE", 3)
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.7)) % 90}" for _ in range(400)] + ["Été", "x-y", "été"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(120)] + ["same text w1 w3"] * 25 + [None, "", " ?! ", "w1 " * 5000]
    docs = [(500 - i, t, "", i) for i, t in enumerate(texts)] + [(None, "w1 w2 rare", None, None), (499, texts[1], "", 0)]
    items = [(str(i), " ".join(rng.choices(words, k=k))) for i, k in enumerate([1, 3, 10, 40, 40])] + [("rare", "RARE rare"), ("null", None), ("none", "!"), (None, "same text")]
    got = rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id string, text string"), limit=10).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain_ranking(docs, items, 10)))


def test_many_search_texts_take_turns(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SEARCH_BYTES", 30)
    docs, items = [(i, f"word{i % 7} common", "", 0) for i in range(30)], [(i, f"word{i} common") for i in range(9)]
    got = rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id int, text string"), limit=3).collect()
    assert sorted(map(tuple, got)) == sorted(plain_ranking(docs, items, 3))


def test_empty_tables_rank_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a", "", 0)], DOCS), spark.createDataFrame([("i", "a")], "item_id string, text string")
    assert rank_documents(docs.limit(0), items).count() == 0 == rank_documents(docs, items.limit(0)).count()


def test_nearest_entries_match_all_distances():
    rng = np.random.default_rng(0)
    for width, n in ((1, 50), (4, 9000), (3, 1)):
        parts, entries = rng.integers(-9, 9, (n, width)), rng.integers(-9, 9, (20, width))
        distinct, which, count = distinct_parts(parts)
        assert count.sum() == n and (distinct[which] == parts).all() and sorted(set(map(tuple, parts.tolist()))) == list(map(tuple, distinct.tolist()))
        wanted = ((parts[:, None] - entries) ** 2).sum(2)
        nearest, distance = nearest_entries(distinct, entries)
        assert (nearest[which] == wanted.argmin(1)).all() and (distance[which] == wanted.min(1)).all()


def test_vector_codes_match_plain_rounds(spark):
    rng = np.random.default_rng(3)
    good = [(int(i), rng.normal(0, 0.1, 12).tolist(), "", 0) for i in rng.permutation(300)]
    odd = [(301, None, "", 0), (302, [None] + [0.0] * 11, "", 0), (303, [float("nan")] * 12, "", 0), (304, [float("inf")] * 12, "", 0), (305, [1.0], "", 0), (306, [], "", 0)]
    frame = spark.createDataFrame(good + odd + [(None, good[0][1], None, None), good[5]], VECTORS).repartition(5)
    books = train_codebooks(frame, parts=3, entries=8, rounds=2)
    numbers = np.array([np.floor(256 * np.array(r[1])) for r in sorted(good) + [good[0], good[5]]], int)
    entries = numbers[np.argsort([r[0] for r in sorted(good)] + [999, good[5][0]], kind="stable")[:8]].copy()
    for _ in range(2):
        for part in (slice(0, 4), slice(4, 8), slice(8, 12)):
            near = ((numbers[:, None, part] - entries[:, part]) ** 2).sum(2).argmin(1)
            for e in set(near):
                entries[e, part] = numbers[near == e][:, part].sum(0) // (near == e).sum()
    assert (books.entries == entries).all()
    got = encode_vectors(frame, books, keep=("vec_id", "code")).toPandas()
    assert len(got) == 302 and list(got.columns) == ["vec_id", "code", "code", "error"]
    distance = {i: sum(((x[p] - entries[:, p]) ** 2).sum(1).min() for p in (slice(0, 4), slice(4, 8), slice(8, 12))) for i, x in zip(sorted(r[0] for r in good), numbers)}
    assert all(distance[i] == e for i, e in zip(got["vec_id"], got["error"]) if i == i)


def test_no_vectors_no_codebooks(spark):
    assert train_codebooks(spark.createDataFrame([(1, None, "", 0)], VECTORS)) is None
    one = spark.createDataFrame([(1, [0.5, 0.25], "", 0)] * 2, VECTORS)
    books = train_codebooks(one, parts=4)
    assert isinstance(books, Codebooks) and [(bytes(r.code), r.error) for r in encode_vectors(one, books).collect()] == [(bytes(4), 0)] * 2


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_tree_tokens_match_the_library(ranks):
    tokens, library = TreeTokens(ranks), tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    assert all(tokens.merged(token) == [rank] for token, rank in ranks.items())  # what joining by pairs relies on
    rng = random.Random(9)
    strings = ["a", "e", "th", "ing", " ", "  ", "\n", "é", "漢", "=", "-", "'", "'r", "s", "10", "😀", "\x1c", "　"]
    texts = ["".join(rng.choices(strings if i % 2 else strings[:4], k=rng.randint(0, 90))) for i in range(3000)]
    texts += ["a" * 5000, "abc" * 999, "=-" * 700, "漢字" * 800, "".join(rng.choices("aeinorst", k=4000)), " " * 999]
    for text in texts:
        ids = np.frombuffer(tokens.encode(text), "<u4")
        assert ids.tolist() == library.encode_ordinary(text) and tokens.decode(ids) == text.encode()


def test_token_columns_take_odd_rows(spark, ranks):
    rows = [(1, "Hello  world", "x", 0), (2, None, None, None), (3, "", "", 1), (None, "long \n" * 20_000, "", 0), (1, "Hello  world", "x", 0)]
    tokens = spark.sparkContext.broadcast(TreeTokens(ranks))
    docs = spark.createDataFrame(rows, DOCS).withColumn("ids", token_ids(F.col("text"), tokens)).withColumn("again", token_text(F.col("ids"), tokens))
    assert [(r.doc_id, bytes(r.again)) for r in docs.collect()] == [(r[0], (r[1] or "").encode()) for r in rows]
    assert [(r.doc_id, r.ids, r.decoded) for r in round_trips(docs, tokens).collect()] == [(r.doc_id, r.ids, r.again) for r in docs.collect()]
    assert docs.limit(0).collect() == [] == round_trips(docs.limit(0), tokens).collect() and [len(r.ids) for r in docs.where("doc_id = 2 or doc_id = 3").collect()] == [0, 0]
