"""Suffix arrays of byte blocks by two-stage sorting, and the repeats in them."""

from __future__ import annotations

import numpy as np

WORD = 8


def eight_bytes(text: np.ndarray, beyond: int) -> np.ndarray:
    """The eight bytes from each position on as one number, zeros past the end."""
    padded = np.concatenate((text, np.zeros(beyond + WORD, np.uint8))).astype(np.uint64)
    words = padded
    for width in (1, 2, 4):
        words = words[:-width] << np.uint64(8 * width) | words[width:]
    return words


def rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor; the last one's is empty."""
    turns = np.flatnonzero(np.concatenate((text[1:] != text[:-1], [True])))
    up = np.concatenate((text[turns[:-1]] < text[turns[:-1] + 1], [False]))
    return np.repeat(up, np.diff(turns, prepend=-1))


def sort_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``at`` in the order of the ``depth`` bytes that follow each."""
    order = at[np.argsort(words[at], kind="stable")]
    first = words[order]
    if not len(order):
        return order
    # A group's number is the place of its first member, so splits keep numbers apart.
    new = np.concatenate(([True], first[1:] != first[:-1]))
    group = np.flatnonzero(new)[np.cumsum(new) - 1]
    open_ = np.arange(len(order))  # places whose order is not settled
    for offset in range(WORD, depth, WORD):
        groups = group[open_]
        same = groups[1:] == groups[:-1]
        tied = np.concatenate((same, [False])) | np.concatenate(([False], same))
        open_ = open_[tied]
        if not len(open_):
            break
        groups, members = groups[tied], order[open_]
        keys = words[members + offset]
        by = np.lexsort((keys, groups))
        order[open_], keys = members[by], keys[by]
        new = np.concatenate(([True], (groups[1:] != groups[:-1]) | (keys[1:] != keys[:-1])))
        group[open_] = open_[np.flatnonzero(new)][np.cumsum(new) - 1]
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``text`` (bytes) in the order of their suffixes, which
    are compared over ``depth`` bytes at least.

    Suffixes smaller than their successors are sorted directly.  A scan of the
    buckets by first byte puts the others in order: each follows from the
    place of its successor, which is smaller and so has been passed.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    up = rising(text)
    direct = sort_directly(eight_bytes(text, depth), np.flatnonzero(up), depth)
    ends = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))
    found = []
    for byte in range(256):
        falling = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        parts, last = [falling], falling
        while len(last):  # runs of the same byte lead back into this bucket
            last = last[last > 0] - 1
            last = last[(text[last] == byte) & ~up[last]]
            parts.append(last)
        bucket = np.concatenate((*parts, direct[ends[byte]: ends[byte + 1]]))
        found.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[~up[before] & (text[before] > byte)]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            starts = np.flatnonzero(np.diff(text[before], prepend=-1))
            for some in np.split(before, starts[1:]):
                induced[text[some[0]]].append(some)
    return np.concatenate(found)


def repeated_starts(text: np.ndarray, starts: np.ndarray, again: np.ndarray, length: int) -> np.ndarray:
    """Which of the marked ``starts`` begin ``length`` bytes that begin more than
    once: neighbours in the suffix array with so long a common prefix, and
    suffixes that stand for several, marked in ``again``.  Returns a mask over
    ``text``."""
    order = suffix_array(text, length)
    order = order[starts[order]]
    words = eight_bytes(text, length)
    equal = np.arange(max(0, len(order) - 1))
    for offset in (*range(0, length - WORD, WORD), max(0, length - WORD)):
        equal = equal[words[order[equal] + offset] == words[order[equal + 1] + offset]]
    marked = np.zeros(len(text), bool)
    marked[order[equal]] = marked[order[equal + 1]] = True
    marked[order[again[order]]] = True
    return marked
