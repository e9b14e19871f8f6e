"""Suffix arrays in levels of growing size, and the places where long strings can repeat.

Sorting every suffix of a large corpus is out of reach, so suffixes meet by
their anchor: the position whose following bytes have the smallest hash among
all that start inside the first ``width`` bytes. Equal strings have equal
anchors, so a suffix array per group of anchors finds every repeat.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cabmetrics.llm.hashing import Hasher, mixed

#: Positions in one array that anchors are chosen from; their numbers take 20 bits.
MOST_BYTES = 1 << 20
#: Bytes hashed to choose an anchor. Shorter strings bring unlike texts together, longer ones give more anchors.
ANCHOR_BYTES = 64


@dataclass
class AnchoredRuns:
    """Runs of neighbouring starts with one anchor: all strings of a run begin from ``first`` to ``last``."""

    anchor: np.ndarray
    content: np.ndarray  # hash of all bytes of the run's strings and of the anchor's place among them
    first: np.ndarray
    last: np.ndarray


def anchored_runs(data: np.ndarray, ends: np.ndarray, width: int, hasher: Hasher) -> AnchoredRuns:
    """Split the starts of all ``width``-byte strings into runs by anchor.

    ``ends`` has, for each byte, the end of its text; no string crosses it.
    """
    count = len(data) - width + 1
    if count <= 0:
        return AnchoredRuns(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    sums = hasher.prefix_sums(data)
    hashes = hasher.windows(sums, ANCHOR_BYTES)
    # Hash above, position below: the smallest value is the first of the smallest hashes.
    low = np.uint64(MOST_BYTES - 1)
    ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    span = width - ANCHOR_BYTES + 1
    # The least of a sliding window from the running minima of fixed blocks, forwards and backwards.
    blocks = np.concatenate([ranked, np.full(-len(ranked) % span, 2**64 - 1, np.uint64)]).reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(behind[:count], ahead[span - 1 : span - 1 + count]) & low).astype(np.int64)
    whole = np.arange(count) + width <= ends[:count]
    turns = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (whole[1:] != whole[:-1])]))
    last = np.concatenate([turns[1:], [count]]) - 1
    first, last = turns[whole[turns]], last[whole[turns]]
    place = place[first]
    return AnchoredRuns(hashes[place], hasher.between(sums, first, last + width) + mixed((place - first).astype(np.uint64)), first, last)


@dataclass
class _Level:
    """A suffix array: sorted distinct suffixes, cut at the length searched for, and one owner of each."""

    suffixes: np.ndarray
    owners: np.ndarray
    repeated: np.ndarray


class SuffixIndex:
    """A logarithmic family of suffix arrays that grows batch by batch.

    A new batch is sorted, scanned against each level for equal strings of
    ``width`` bytes, and becomes a level itself. Levels of about equal size are
    merged, so there are never more than about log n.
    """

    def __init__(self, width: int):
        self.width = width
        self.levels: list[_Level] = []

    def add(self, texts: list[bytes], owners: np.ndarray) -> np.ndarray:
        """Add all strings of ``width`` bytes in ``texts``; return the owners of those now known to repeat.

        ``owners`` numbers the strings in order of text and start. An owner is
        returned once at least, whenever its first repeat comes.
        """
        lengths = np.array([len(text) for text in texts])
        starts = np.concatenate([np.arange(n - self.width + 1) + before for n, before in zip(lengths, np.cumsum(lengths) - lengths, strict=True)])
        windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(texts), np.uint8), self.width)
        suffixes = np.ascontiguousarray(windows[starts]).view(f"S{self.width}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes, owners = suffixes[order], owners[order]
        new = np.concatenate([[True], suffixes[1:] != suffixes[:-1]])
        group = np.cumsum(new) - 1
        repeated = np.bincount(group) > 1
        distinct = suffixes[new]
        known = np.zeros(len(distinct), bool)
        found = []
        for level in self.levels:
            at = np.minimum(np.searchsorted(level.suffixes, distinct), len(level.suffixes) - 1)
            match = level.suffixes[at] == distinct
            fresh = at[match][~level.repeated[at[match]]]
            found.append(level.owners[fresh])
            level.repeated[fresh] = True
            known |= match
        found.append(owners[(repeated | known)[group]])
        if not known.all():
            self.levels.append(_Level(distinct[~known], owners[new][~known], repeated[~known]))
        while len(self.levels) > 1 and len(self.levels[-2].suffixes) <= 2 * len(self.levels[-1].suffixes):
            self._merge()
        return np.concatenate(found)

    def _merge(self) -> None:
        one, other = self.levels.pop(), self.levels.pop()
        suffixes = np.concatenate([other.suffixes, one.suffixes])
        order = np.argsort(suffixes, kind="stable")
        self.levels.append(_Level(suffixes[order], np.concatenate([other.owners, one.owners])[order], np.concatenate([other.repeated, one.repeated])[order]))
