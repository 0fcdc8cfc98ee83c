"""Suffix arrays of byte texts by two-stage sorting.

Only suffixes smaller than their successor are sorted directly. Every other suffix is larger than its successor, so
one ascending scan over the buckets of first bytes puts each in place from the position of that successor.
"""

from __future__ import annotations

import numpy as np


def eight_bytes(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts like them; `text` has eight bytes to spare."""
    return np.ndarray(len(text) - 7, ">u8", text, strides=(1,))[at].astype(np.uint64)


def smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; equal bytes follow the first that differs."""
    change = np.r_[np.flatnonzero(text[:-1] != text[1:]), len(text) - 1]
    following = change[np.searchsorted(change, np.arange(len(text)))]
    return np.r_[text[:-1] < text[1:], True][following]


def sort_directly(text: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their first `depth` bytes: eight bytes at a time, ties only."""
    key = eight_bytes(text, at)
    order = np.argsort(key)
    at, key = at[order], key[order]
    new = np.r_[True, key[1:] != key[:-1]] if len(at) else np.zeros(0, bool)
    for step in range(8, depth, 8):
        tied = np.flatnonzero(~new | ~np.r_[new[1:], True])
        if not len(tied):
            break
        group, rows = np.cumsum(new)[tied], at[tied]
        key = eight_bytes(text, np.minimum(rows + step, len(text) - 8))
        order = np.lexsort((key, group))
        at[tied], key = rows[order], key[order]
        new[tied] |= np.r_[True, (key[1:] != key[:-1]) | (group[1:] != group[:-1])]
    return at


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All positions of `text` (bytes; 0 ends a part) in suffix order, right to `depth` bytes within a part."""
    n = len(text)
    padded = np.r_[text, np.zeros(depth + 8, np.uint8)]
    small = smaller_than_successor(text)
    direct = np.r_[np.flatnonzero(small & (text == 0)), sort_directly(padded, np.flatnonzero(small & (text > 0)), depth)]
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for first in range(256):
        larger = waiting[first]
        fresh = np.concatenate(larger) if larger else np.zeros(0, np.int64)
        while len(fresh):  # a run of equal bytes is induced from its end backwards
            fresh = fresh[fresh > 0] - 1
            fresh = fresh[text[fresh] == first]
            larger.append(fresh)
        bucket = np.concatenate([*larger, direct[bounds[first]:bounds[first + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > first]
        value = text[before]
        before = before[np.argsort(value, kind="stable")]
        found, starts = np.unique(np.sort(value), return_index=True)
        for v, a, b in zip(found, starts, np.r_[starts[1:], len(before)]):
            waiting[v].append(before[a:b])
        waiting[first] = []
    order = np.concatenate(out)
    assert len(order) == n
    return order


def shares_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix of an order has its first `length` (at least 8) bytes in common with the one before it."""
    same = np.ones(len(order), bool)
    same[:1] = False
    for step in [*range(0, length - 8, 8), length - 8]:
        word = eight_bytes(text, order + step)
        same[1:] &= word[1:] == word[:-1]
    return same
