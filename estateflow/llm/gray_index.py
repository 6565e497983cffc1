"""A hierarchical index over 64-bit fingerprints in Gray order.

Neighbours in Gray order share most bits. Each node stands for a run of
neighbours and holds the bits all of them share. Two nodes whose shared bits
already differ in too many places have no close fingerprints below them, so
the whole groups are passed over.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from estateflow.llm.components import local_components

FAN_OUT = 8
#: Pairs of nodes opened at once.
CHUNK_PAIRS = 20_000


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each fingerprint in the reflected Gray code."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Level(NamedTuple):
    """Nodes side by side: the range of their children, the bits these share, and the mask of those bits."""

    first: np.ndarray
    last: np.ndarray
    bits: np.ndarray
    mask: np.ndarray
    group: np.ndarray


def _run_starts(group: np.ndarray) -> np.ndarray:
    """Whether each entry begins a run of at most ``FAN_OUT`` entries of one group."""
    new = np.concatenate([[True], group[1:] != group[:-1]])
    begin = np.maximum.accumulate(np.where(new, np.arange(len(group)), 0))
    return (np.arange(len(group)) - begin) % FAN_OUT == 0


def build_levels(prints: np.ndarray, group: np.ndarray) -> list[Level]:
    """The index of fingerprints sorted by group and Gray rank, from the leaves up to one root for each group."""
    every = np.arange(len(prints))
    levels = [Level(every, every + 1, prints, np.full(len(prints), ~np.uint64(0)), group)]
    while (levels[-1].group[1:] == levels[-1].group[:-1]).any():
        below = levels[-1]
        first = np.flatnonzero(_run_starts(below.group))
        either, both = np.bitwise_or.reduceat(below.bits, first), np.bitwise_and.reduceat(below.bits, first)
        mask = np.bitwise_and.reduceat(below.mask, first) & ~(either ^ both)
        levels.append(Level(first, np.append(first[1:], len(below.bits)), both & mask, mask, below.group[first]))
    return levels


def _spans(levels: list[Level], label: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The smallest and largest component below each node."""
    spans = [(label, label)]
    for level in levels[1:]:
        spans.append((np.minimum.reduceat(spans[-1][0], level.first), np.maximum.reduceat(spans[-1][1], level.first)))
    return spans


def link_close(prints: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a group which differ in at most ``max_bits`` bits.

    Links that close a loop are left out, so there are fewer links than
    fingerprints, however many are close to each other.
    """
    order = np.lexsort((gray_rank(prints), group))
    prints, group = prints[order], group[order]
    n = len(prints)
    label = np.arange(n)
    # Neighbours in Gray order come first: once they are joined, crowded groups need no further comparison.
    for step in range(1, min(FAN_OUT, n)):
        a = np.flatnonzero((group[step:] == group[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= max_bits))
        label = local_components(n, a, a + step, label)
    levels = build_levels(prints, group)
    spans, found_a, found_b, found = _spans(levels, label), [], [], 0
    roots = np.arange(len(levels[-1].group))
    stack = [(len(levels) - 1, roots, roots)]
    while stack:
        depth, u, v = stack.pop()
        if len(u) > CHUNK_PAIRS:
            stack.append((depth, u[CHUNK_PAIRS:], v[CHUNK_PAIRS:]))
            u, v = u[:CHUNK_PAIRS], v[:CHUNK_PAIRS]
        low, high = spans[depth]
        joined = (low[u] == high[u]) & (low[v] == high[v]) & (low[u] == low[v])
        level = levels[depth]
        apart = np.bitwise_count((level.bits[u] ^ level.bits[v]) & level.mask[u] & level.mask[v]) > max_bits
        u, v = u[~joined & ~apart], v[~joined & ~apart]
        if depth == 0:
            found_a.append(u)
            found_b.append(v)
            found += len(u)
            if found > n:
                label = local_components(n, np.concatenate(found_a), np.concatenate(found_b), label)
                spans, found_a, found_b, found = _spans(levels, label), [], [], 0
        elif len(u):
            wide = level.last[v] - level.first[v]
            count = (level.last[u] - level.first[u]) * wide
            pair = np.repeat(np.arange(len(u)), count)
            offset = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
            a, b = level.first[u][pair] + offset // wide[pair], level.first[v][pair] + offset % wide[pair]
            stack.append((depth - 1, a[a <= b], b[a <= b]))
    if found:
        label = local_components(n, np.concatenate(found_a), np.concatenate(found_b), label)
    linked = np.flatnonzero(label != np.arange(n))
    return prints[linked], prints[label[linked]]
