"""Signature trees over sets: which of them are linked, without comparing all pairs.

Every set has a bitmap of its hashed tokens. Tree nodes hold the OR of their
sets' bitmaps and the range of their sizes. Two trees are walked together, and a
pair of nodes is left as soon as the greatest overlap that its bitmaps and
sizes allow can't reach the similarity asked for.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

FANOUT = 8
#: Node pairs expanded at a time, and bitmap words compared at a time; they bound the memory of a walk.
STEP, WORDS = 512, 1 << 20

LinkTest = Callable[[int, int], bool]


def bitmap_width(size: int) -> int:
    """Bits for a set: the power of two from two to four times its size, 64 at least."""
    return max(64, 1 << (2 * size - 1).bit_length())


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """A set's tokens as bits in 64-bit words. Wider bitmaps fold into narrower ones by OR of their halves."""
    bits = np.zeros(bitmap_width(len(tokens)), np.uint8)
    bits[tokens & np.uint64(len(bits) - 1)] = 1
    return np.packbits(bits, bitorder="little").view(np.uint64)


class Groups:
    """Disjoint groups of the sets found linked so far."""

    def __init__(self, count: int):
        self.label = np.arange(count)

    def join(self, a: int, b: int) -> None:
        low, high = sorted((self.label[a], self.label[b]))
        if low != high:
            self.label[self.label == high] = low


class _Tree:
    """Levels from single sets up to at most ``FANOUT`` nodes, in order of size."""

    def __init__(self, members: np.ndarray, bits: np.ndarray, sizes: np.ndarray):
        order = np.argsort(sizes, kind="stable")
        self.members = members[order]
        bits, sizes = bits[order], sizes[order]
        # Tokens beyond the first on a bit may overlap unseen.
        unseen = sizes - np.bitwise_count(bits).sum(1)
        self.levels = [(bits, sizes, sizes, unseen)]
        while len(bits) > FANOUT:
            starts = np.arange(0, len(bits), FANOUT)
            bits = np.bitwise_or.reduceat(bits, starts)
            _, least, most, unseen = self.levels[-1]
            self.levels.append((bits, np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts), np.maximum.reduceat(unseen, starts)))


def _possible(one: _Tree, other: _Tree, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether node pairs may hold sets with an overlap of ``percent`` of their union."""
    at_once = max(1, WORDS // one.levels[level][0].shape[1])
    if len(a) > at_once:
        return np.concatenate([_possible(one, other, level, a[i : i + at_once], b[i : i + at_once], percent) for i in range(0, len(a), at_once)])
    bits_a, least_a, most_a, unseen_a = (column[a] for column in one.levels[level])
    bits_b, least_b, most_b, unseen_b = (column[b] for column in other.levels[level])
    overlap = np.bitwise_count(bits_a & bits_b).sum(1) + np.minimum(unseen_a, unseen_b)
    overlap = np.minimum(overlap, np.minimum(most_a, most_b))
    return (100 + percent) * overlap >= percent * (least_a + least_b)


def _walk(one: _Tree, other: _Tree, groups: Groups, percent: int, test: LinkTest | None) -> None:
    """Walk two trees of equal height from the top, depth first, and join what is linked."""
    same, top = one is other, len(one.levels) - 1
    a, b = (x.ravel() for x in np.indices((len(one.levels[top][0]), len(other.levels[top][0]))))
    waiting = [(top, a, b)]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > STEP * FANOUT**2:
            waiting += [(level, a[i : i + STEP * FANOUT**2], b[i : i + STEP * FANOUT**2]) for i in range(0, len(a), STEP * FANOUT**2)]
            continue
        if same:
            keep = a < b if level == 0 else a <= b
            a, b = a[keep], b[keep]
        if level == 0:
            apart = groups.label[one.members[a]] != groups.label[other.members[b]]
            a, b = a[apart], b[apart]
        may = _possible(one, other, level, a, b, percent)
        a, b = a[may], b[may]
        if level == 0:
            for x, y in zip(one.members[a].tolist(), other.members[b].tolist(), strict=True):
                if groups.label[x] != groups.label[y] and (test is None or test(x, y)):
                    groups.join(x, y)
        elif len(a):
            below_a, below_b = len(one.levels[level - 1][0]), len(other.levels[level - 1][0])
            for i in range(0, len(a), STEP):
                kids_a = (a[i : i + STEP, None, None] * FANOUT + np.arange(FANOUT)[:, None] + np.zeros(FANOUT, int)).ravel()
                kids_b = (b[i : i + STEP, None, None] * FANOUT + np.arange(FANOUT) + np.zeros((FANOUT, 1), int)).ravel()
                inside = (kids_a < below_a) & (kids_b < below_b)
                waiting.append((level - 1, kids_a[inside], kids_b[inside]))


def linked_groups(bitmaps: list[np.ndarray], sizes: np.ndarray, percent: int, test: LinkTest | None = None) -> np.ndarray:
    """Group sets that links connect; returns the first member of each one's group.

    ``test`` decides whether two sets are linked; without it, all pairs whose
    bitmaps allow it are. Pairs within one group need no test, so a large group
    of copies costs little more than its size.
    """
    groups = Groups(len(sizes))
    widths = np.array([len(b) for b in bitmaps])
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        bits = np.stack([bitmaps[i] for i in own])
        tree = _Tree(own, bits, sizes[own])
        _walk(tree, tree, groups, percent, test)
        # Sets of similar size have bitmaps of the same width or of the next one. One tree
        # over both then holds the folded and the narrow ones.
        wider = np.flatnonzero(widths == 2 * width)
        if len(wider):
            wide = np.stack([bitmaps[i] for i in wider])
            folded = wide[:, :width] | wide[:, width:]
            near_own, near_wide = sizes[own] * 100 >= percent * sizes[wider].min(), percent * sizes[wider] <= 100 * sizes[own].max()
            if near_own.any() and near_wide.any():
                one, other = _Tree(own[near_own], bits[near_own], sizes[own][near_own]), _Tree(wider[near_wide], folded[near_wide], sizes[wider][near_wide])
                _level(one, other)
                _walk(one, other, groups, percent, test)
    return groups.label


def _level(one: _Tree, other: _Tree) -> None:
    """Give the lower tree more levels, each with a single node, until both are equally high."""
    low, high = sorted((one, other), key=lambda t: len(t.levels))
    while len(low.levels) < len(high.levels):
        bits, least, most, unseen = low.levels[-1]
        low.levels.append((np.bitwise_or.reduce(bits)[None], least.min()[None], most.max()[None], unseen.max()[None]))
