"""Suffix arrays and common prefixes of byte strings, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes in order, rank of each suffix) by Larsson-Sadakane refinement.

    Suffixes are first sorted by seven bytes.  Each round doubles the sorted depth
    by sorting every group of equals by the ranks that stand one depth further on;
    suffixes that are alone in their group are never touched again.
    """
    n = len(text)
    # Nine bits a byte: 0 stands for the end of the text and sorts before every byte.
    padded = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)])
    key = np.zeros(n, np.uint64)
    for i in range(7):
        key = (key << np.uint64(9)) | padded[i:i + n]
    order = np.argsort(key)
    # A rank is the last place of the group, so a split group keeps its highest rank.
    ends = np.append(np.flatnonzero(np.diff(key[order]) != 0), n - 1)
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(ends, np.diff(np.append(-1, ends)))
    depth = 7
    while True:
        counts = np.bincount(rank, minlength=n)
        open_places = np.flatnonzero(counts[rank[order]] > 1)
        if not len(open_places):
            return order, rank
        suffixes = order[open_places]
        beyond = suffixes + depth
        following = np.where(beyond < n, rank[np.minimum(beyond, n - 1)], -1)
        group = rank[suffixes]
        again = np.argsort(group * (n + 1) + following)
        suffixes, group, following = suffixes[again], group[again], following[again]
        order[open_places] = suffixes
        last = np.append((np.diff(group) != 0) | (np.diff(following) != 0), True)
        ends = np.flatnonzero(last)
        rank[suffixes] = np.repeat(open_places[ends], np.diff(np.append(-1, ends)))
        depth *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix, in order, with the one before it.

    Kasai's observation in permuted form: where the characters in front of a suffix
    and of its predecessor are equal, the length is one less than that of the
    suffix one place earlier in the text.  Only the others are compared.
    """
    n = len(text)
    before = np.where(rank > 0, order[np.maximum(rank, 1) - 1], -1)
    places = np.arange(n)
    inherits = (places > 0) & (before > 0)
    inherits &= text[np.maximum(places - 1, 0)] == text[np.maximum(before - 1, 0)]
    compared = np.flatnonzero(~inherits)
    length = np.zeros(n, np.int64)
    words = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(8, text.dtype)), 8)
    active = compared[before[compared] >= 0]
    while len(active):
        one, other = active + length[active], before[active] + length[active]
        inside = np.minimum(n - one, n - other)
        equal = np.ones(len(active), bool)
        step = np.zeros(len(active), np.int64)
        block = words[np.minimum(one, n)] == words[np.minimum(other, n)]
        for i in range(8):
            equal &= block[:, i] & (i < inside)
            step += equal
        length[active] += step
        active = active[step == 8]
    last = np.maximum.accumulate(np.where(inherits, 0, places))
    return (length[last] - (places - last))[order]
