"""Repeated words, bytes and lines, and near-duplicates, against brute force on small odd tables."""

import random

import numpy as np
import pytest

from chanlake.llm.components import smallest_reachable
from chanlake.llm.repeated_bytes import drop_repeated_bytes
from chanlake.llm.repeated_lines import drop_repeated_lines
from chanlake.llm.repeated_words import drop_repeated_words
from chanlake.llm.simhash import fingerprint, near_duplicates
from chanlake.llm.suffix_order import suffix_array

SCHEMA = "doc_id long, text string, n_words int, block string"  # with names that the operators use themselves


def made_up_documents() -> list[tuple]:
    """Texts made up for the test: copies, overlaps, runs of one word, white space only, null, empty and very long ones."""
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(300)]
    passage = " ".join(rng.choices(words, k=40))
    texts = [None, "", " \n\t ", "a " * 60, "a " * 61, passage, passage, f"x y {passage} z", passage.upper(), "b" * 300, "c" + "b" * 200,
             " ".join(rng.choices(words, k=20_000)) + " " + passage]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 60))) + "\n" + " ".join(passage.split()[k:k + 20]) for k in range(0, 40, 3)]
    rows = [(100 - i, t, 1, "x") for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, passage, 2, None), (None, "only here " * 5, None, None)]


def covered(docs: list[tuple[int, list]], width: int) -> list[list[bool]]:
    first: dict[tuple, int] = {}
    for i, x in docs:
        for k in range(len(x) - width + 1):
            key = tuple(x[k:k + width])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, x in docs:
        gone = [False] * len(x)
        for k in range(len(x) - width + 1):
            if first[tuple(x[k:k + width])] < i:
                gone[k:k + width] = [True] * width
        out.append(gone)
    return out


def test_repeated_words_match_brute_force(spark):
    rows = made_up_documents()
    got = drop_repeated_words(spark.createDataFrame(rows, SCHEMA), window=13, block_bytes=20_000).collect()
    docs = [(1 << 63 if r[0] is None else r[0], (r[1] or "").split()) for r in rows]
    wanted = [(r[0], len(w), sum(g), " ".join(x for x, y in zip(w, g) if not y)) for r, (_, w), g in zip(rows, docs, covered(docs, 13))]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, wanted))


def test_repeated_bytes_match_brute_force(spark):
    rows = made_up_documents()
    got = drop_repeated_bytes(spark.createDataFrame(rows, SCHEMA), length=50, block_bytes=20_000).collect()
    docs = [(1 << 63 if r[0] is None else r[0], list((r[1] or "").encode())) for r in rows]
    wanted = [(r[0], len(w), sum(g), bytes(x for x, y in zip(w, g) if not y)) for r, (_, w), g in zip(rows, docs, covered(docs, 50))]
    assert sorted(repr((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept))) for r in got) == sorted(map(repr, wanted))
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in got)


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(100):
        text = np.r_[rng.integers(0, 4, rng.integers(1, 60)), 0].astype(np.uint8)
        found = [text.tobytes()[i:].split(b"\0")[0] for i in suffix_array(text, 80)]
        assert found == sorted(found)


def test_repeated_lines_keep_other_columns(spark):
    rows = [(1, "a\nb\nc\nd", 7, "p"), (2, "x\na\nb\n\nc\ny", None, "q"), (3, "k\nk\nk\nk", 1, None), (4, None, 1, "r"), (5, "", 1, "s"), (6, "a\nb", 0, "t")]
    got = {r.doc_id: tuple(r) for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: rows[0], 2: (2, "x\ny", None, "q"), 3: (3, "k", 1, None), 4: rows[3], 5: rows[4], 6: rows[5]}


def test_near_duplicates_match_pairwise_comparison(spark):
    rng = random.Random(5)
    base = [f"t{rng.randint(0, 500)}" for _ in range(400)]
    texts = [None, "", "one", "One", " ".join(base)]
    for _ in range(60):
        copy = list(base)
        copy[rng.randrange(400)] = "changed"
        texts.append(" ".join(copy))
    rows = [(i, t, 0, "") for i, t in enumerate(texts)]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = [fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert got == {i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, root))}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    got = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got[i] == 1 for i in range(2, 41)) and all(got[i] == 100 for i in range(101, 150))


@pytest.mark.parametrize("operator", [drop_repeated_words, drop_repeated_bytes, drop_repeated_lines, near_duplicates])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
