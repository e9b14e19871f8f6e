"""Word sequences that occur far more often than their parts would by chance.

Prefix polynomials over the bytes of many texts at once give every sequence of
words a fingerprint without building its string. Only fingerprints are counted,
each with a pointer to one text that holds the sequence. For the frequent ones,
that text is read again: its words have to give the same fingerprint, and only
there does a phrase become a string.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.llm.storage import stored

BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
GAP = re.compile(b"[ \t.,;:!?\n-\r]")
IS_BREAK, IS_WORD = np.zeros(256, bool), np.ones(256, bool)
IS_BREAK[list(BREAKS)] = True
IS_WORD[list(BREAKS + BLANKS)] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of text hashed at a time; some 100 bytes of memory go with each.
BLOCK = 1 << 19
#: Sequences that a task adds up at a time; some 40 bytes of memory go with each.
COUNTED_AT_ONCE = 3 << 20
UNKNOWN_LANGUAGE = "und"
#: Moduli of the two halves of a fingerprint and of its check. Their bits decide how much is shuffled.
PRIMES = (2**29 - 3, 2**29 - 33, 2**24 - 3)
HALF_BITS = 29


# ---------------------------------------------------------------- fingerprints


class Polynomial:
    """A hash of byte strings modulo a prime, taken from differences of prefix sums."""

    def __init__(self, prime: int, seed: int):
        draw = np.random.default_rng(seed)
        self.prime = np.uint64(prime)
        self.values = draw.integers(1, prime, 256, dtype=np.uint64)
        self.base = int(draw.integers(2**20, prime))
        self.up = self.down = np.ones(1, np.uint64)

    def modulo(self, numbers: np.ndarray) -> np.ndarray:
        return numbers - numbers // self.prime * self.prime

    def _powers(self, base: int, count: int) -> np.ndarray:
        found = np.ones(1, np.uint64)
        while len(found) < count:
            found = np.concatenate([found, self.modulo(found * np.uint64(pow(base, len(found), int(self.prime))))])
        return found

    def between(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the strings from ``starts`` to ``ends``; an empty one has 0."""
        if len(text) >= len(self.up):
            self.up = self._powers(self.base, len(text) + 1)
            self.down = self._powers(pow(self.base, -1, int(self.prime)), len(text) + 1)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.modulo(self.values[text] * self.up[: len(text)]), out=sums[1:])
        return self.modulo(self.modulo(sums[ends] - sums[starts]) * self.down[starts])


class Part(NamedTuple):
    """A text, or a part of a long one that is followed by the words its last sequences need."""

    data: bytes
    own: int  # bytes at whose words sequences may start
    row: int


class Sequences(NamedTuple):
    """All sequences of words in some texts; one without words stands for each text and counts its words."""

    fingerprint: np.ndarray
    check: np.ndarray
    row: np.ndarray
    times: np.ndarray
    words: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


class Fingerprinter:
    """Finds and hashes the word sequences of texts."""

    def __init__(self, longest: int):
        self.longest = longest
        self.context = re.compile(b"(?:[ \t]+[^ \t.,;:!?\n-\r]+){0,%d}" % (longest - 1))
        self.polynomials = [Polynomial(prime, seed) for seed, prime in enumerate(PRIMES)]
        self.languages: dict[str, list[int]] = {}

    def language(self, name: str) -> list[int]:
        if name not in self.languages:
            digest = int.from_bytes(hashlib.sha256(name.encode()).digest())
            self.languages[name] = [digest % int(p.prime) for p in self.polynomials]
        return self.languages[name]

    def parts(self, texts: list[bytes]) -> Iterator[list[Part]]:
        """The texts in lists of about ``BLOCK`` bytes; longer texts are cut between words."""
        waiting, size = [], 0
        for row, text in enumerate(texts):
            start = 0
            while start < len(text):
                gap = GAP.search(text, start + BLOCK)
                end = gap.start() if gap else len(text)
                part = Part(text[start : self.context.match(text, end).end()], end - start, row)
                waiting.append(part)
                size += len(part.data)
                start = end
                if size >= BLOCK:
                    yield waiting
                    waiting, size = [], 0
        if waiting:
            yield waiting

    def sequences(self, parts: list[Part], languages: list[str]) -> Sequences:
        """Every sequence of up to ``longest`` words without a break; ``languages`` go by row."""
        data = np.frombuffer(b"\n".join(part.data for part in parts) + b"\n", np.uint8)
        lengths = np.array([len(part.data) + 1 for part in parts])
        offsets = np.cumsum(lengths) - lengths
        solid = np.zeros(len(data) + 1, np.int8)
        solid[1:] = IS_WORD[data]
        edges = np.flatnonzero(np.diff(solid))
        first, last = edges[::2], edges[1::2]
        part_of = np.searchsorted(offsets, first, "right") - 1
        own = first - offsets[part_of] < np.array([part.own for part in parts])[part_of]
        piece = np.cumsum(IS_BREAK[data])[first]

        # The words alone, in lower case, with one space behind each.
        kept = IS_WORD[data]
        kept[last] = True
        text = LOWER[data]
        text[last] = 32
        text = text[kept]
        ends = np.cumsum(last - first + 1) - 1
        starts = ends - (last - first)

        begin, end, owner, words = [np.zeros(len(parts), np.int64)], [np.zeros(len(parts), np.int64)], [np.arange(len(parts))], [np.zeros(len(parts), np.int64)]
        for size in range(1, self.longest + 1):
            at = np.flatnonzero(own[: len(own) - size + 1] & (piece[: len(own) - size + 1] == piece[size - 1 :]))
            begin.append(starts[at])
            end.append(ends[at + size - 1])
            owner.append(part_of[at])
            words.append(np.full(len(at), size))
        begin, end, owner, words = (np.concatenate(column) for column in (begin, end, owner, words))
        times = np.ones(len(begin), np.int64)
        times[: len(parts)] = np.bincount(part_of[own], minlength=len(parts))

        seeds = np.array([self.language(languages[part.row]) for part in parts], np.uint64)
        high, low, check = (p.modulo(p.between(text, begin, end) + seeds[owner, i]) for i, p in enumerate(self.polynomials))
        fingerprint = (high << np.uint64(HALF_BITS) | low).view(np.int64)
        rows = np.array([part.row for part in parts])[owner]
        return Sequences(fingerprint, check.astype(np.int32), rows, times, words, begin, end, text)


# ---------------------------------------------------------------- counting and reading


class Counts(NamedTuple):
    """Sequences by fingerprint, how often each one was seen, and one text that holds it."""

    fingerprint: np.ndarray
    check: np.ndarray
    doc: np.ndarray
    times: np.ndarray

    @classmethod
    def merged(cls, found: list[Counts]) -> Counts:
        """Add up what several counts say of the same sequences; sorted by fingerprint.

        Empties ``found``, so that each column is in memory no longer than needed.
        """
        columns = [list(column) for column in zip(*found)]
        found.clear()
        fingerprint, check = np.concatenate(columns[0]), np.concatenate(columns[1])
        columns[0] = columns[1] = []
        order = np.argsort(fingerprint)
        new = np.ones(len(order), bool)
        new[1:] = np.diff(fingerprint[order]) != 0
        other = np.diff(check[order]) != 0
        if (other & ~new[1:]).any():  # different sequences share a fingerprint
            order = np.lexsort((check, fingerprint))
            new[1:] = (np.diff(fingerprint[order]) != 0) | (np.diff(check[order]) != 0)
        at = np.flatnonzero(new)
        first = order[at]
        fingerprint, check = fingerprint[first], check[first]
        times = np.add.reduceat(np.concatenate(columns.pop())[order], at, dtype=np.int64)
        return cls(fingerprint, check, np.concatenate(columns.pop())[first], times)


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on in as few bytes each as the largest one needs."""
    needed = max(1, (int(numbers.max()).bit_length() + 7) // 8)
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :needed].tobytes()


def unpacked(data: bytes, count: int) -> np.ndarray:
    numbers = np.zeros((count, 8), np.uint8)
    part = np.frombuffer(data, np.uint8).reshape(count, -1)
    numbers[:, : part.shape[1]] = part
    return numbers.view("<u8").ravel()


PACKED = ["range", "count", "steps", "checks", "docs", "times"]


def count_sequences(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """Fingerprints that occur ``least`` times or more: ``fingerprint``, ``check``, ``doc`` and ``times``.

    Most sequences are rare and there are as many as words, so they travel
    packed: sorted, in ranges of fingerprints, as steps from one to the next. A
    task then adds up one range after another.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word takes some six bytes and starts up to ``longest`` sequences.
    ranges = 1 + size * longest // 6 // COUNTED_AT_ONCE
    width = 4**HALF_BITS // ranges + 1

    def ranged(found: list[Counts]) -> Iterator[pa.RecordBatch]:
        counts = Counts.merged(found)
        edges = np.searchsorted(counts.fingerprint, np.arange(ranges + 1) * width)
        for number, (start, end) in enumerate(zip(edges, edges[1:])):
            if start < end:
                fingerprint, check, doc, times = (column[start:end] for column in counts)
                steps = np.diff(fingerprint, prepend=number * width)
                columns = [number], [end - start], *([packed(column)] for column in (steps, check, doc.view(np.uint64), times))
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], PACKED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprinter = Fingerprinter(longest)
        found, size = [], 0
        for batch in batches:
            docs, languages = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for parts in fingerprinter.parts(batch.column(2).to_pylist()):
                some = fingerprinter.sequences(parts, languages)
                found.append(Counts(some.fingerprint, some.check, docs[some.row], some.times.astype(np.int32)))
                size += len(some.times)
                if size >= COUNTED_AT_ONCE:
                    yield from ranged(found)
                    size = 0
        if found:
            yield from ranged(found)

    def frequent(found: list[Counts]) -> pa.RecordBatch:
        counts = Counts.merged(found)
        at = np.flatnonzero(counts.times >= least)
        return pa.RecordBatch.from_arrays([pa.array(column[at]) for column in counts], list(Counts._fields))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found = None, []
        for row in (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))):
            if row[0] != current and found:
                yield frequent(found)
            current = row[0]
            steps, check, doc, times = (unpacked(data, row[1]) for data in row[2:])
            fingerprint = np.cumsum(steps.view(np.int64)) + current * width
            found.append(Counts(fingerprint, check.astype(np.int32), doc.view(np.int64), times.view(np.int64)))
        if found:
            yield frequent(found)

    parts = texts.mapInArrow(count, "range bigint, count bigint, steps binary, checks binary, docs binary, times binary")
    return parts.repartition("range").sortWithinPartitions("range").mapInArrow(add_up, "fingerprint bigint, check int, doc bigint, times bigint")


def read_phrases(texts: DataFrame, longest: int) -> DataFrame:
    """The phrases whose fingerprints are listed in ``wanted``, read from the texts that hold them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprinter = Fingerprinter(longest)
        for batch in batches:
            languages, wanted = batch.column(1).to_pylist(), batch.column(3)
            for parts in fingerprinter.parts(batch.column(2).to_pylist()):
                some = fingerprinter.sequences(parts, languages)
                asked = wanted.take(pa.array(sorted({part.row for part in parts}))).flatten()
                fingerprint, check, times = (asked.field(i).to_numpy() for i in range(3))
                order = np.argsort(fingerprint)
                near = order[np.minimum(np.searchsorted(fingerprint, some.fingerprint, sorter=order), len(order) - 1)]
                at = np.flatnonzero((fingerprint[near] == some.fingerprint) & (check[near] == some.check))
                at = at[np.unique(near[at], return_index=True)[1]]
                text = some.text.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([languages[row] for row in some.row[at]], pa.string()),
                        pa.array([text[start:end].decode() for start, end in zip(some.start[at], some.end[at])], pa.string()),
                        pa.array(some.words[at]),
                        pa.array(times[near[at]]),
                    ],
                    ["lang", "phrase", "words", "times"],
                )

    return texts.mapInArrow(read, "lang string, phrase string, words bigint, times bigint")


def frequent_phrases(docs: DataFrame, least: int = 10, longest: int = 3, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times or more in its language.

    Returns ``lang``, ``phrase``, ``words`` and ``times``. The phrase without
    words stands for the language itself: ``times`` is its number of words.
    """
    language = F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE))
    # Whole numbers point to texts in fewer bytes than hashes do.
    whole = docs.schema[id_col].dataType.typeName() in ("byte", "short", "integer", "long")
    doc = F.coalesce(F.col(id_col).cast("long") if whole else F.xxhash64(id_col), F.xxhash64(text_col))
    texts = docs.where(F.length(text_col) > 0).select(doc.alias("doc"), language.alias("lang"), F.col(text_col).cast("binary").alias("text"))
    frequent = stored(count_sequences(texts, longest, least))
    wanted = frequent.groupBy(F.col("doc").alias("wanted_doc")).agg(F.collect_list(F.struct("fingerprint", "check", "times")).alias("wanted"))
    holders = texts.join(wanted.hint("merge"), F.col("doc") == F.col("wanted_doc")).select("doc", "lang", "text", "wanted")
    # Texts that share an id may both hold a phrase.
    return stored(read_phrases(holders, longest).groupBy("lang", "phrase").agg(F.max("words").alias("words"), F.max("times").alias("times")))


# ---------------------------------------------------------------- collocations


def mine_collocations(
    docs: DataFrame, least: int = 10, longest: int = 3, covered_pct: int = 50, top: int = 2000,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases per language whose words belong together most.

    A phrase of 2 to ``longest`` words counts if it occurs ``a >= least``
    times. Its score is ``1000000 * a * a / (l * r)``, rounded down, with ``l``
    and ``r`` the frequencies of the parts it is cut into; the cut with the
    lowest score counts, the first of equal ones. A phrase inside a longer one
    that has at least ``covered_pct`` percent of its occurrences is left out.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``.

    Texts are cut into words at blanks and tabs, and no phrase goes across
    punctuation or line ends. A null language is ``und``; null and empty texts
    hold nothing, repeated rows count each time, other columns are ignored, and
    an empty table gives no rows.
    """
    phrases = frequent_phrases(docs, least, longest, id_col, text_col, lang_col)
    candidates = phrases.where("words > 1")

    def frequency(part: str, name: str) -> DataFrame:
        return phrases.select(F.col("lang").alias(f"{part}_lang"), F.col("phrase").alias(f"{part}_phrase"), F.col("times").alias(name))

    cuts = candidates.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cast(cut AS int))"))
    cuts = cuts.withColumn("rest", F.expr("substr(phrase, length(first) + 2)"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(frequency(part, name), (F.col("lang") == F.col(f"{part}_lang")) & (F.col(part) == F.col(f"{part}_phrase")))
    # Decimals hold the products, which soon pass 64 bits.
    a, l, r = (F.col(name).cast("decimal(16,0)") for name in ("times", "l", "r"))
    cuts = cuts.withColumn("over", a * a * 1_000_000).withColumn("under", l * r).withColumn("score", F.expr("over div under"))
    scored = cuts.groupBy("lang", "phrase", F.col("times").alias("a")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))

    inside = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),"
        " at -> array_join(slice(split(phrase, ' '), cast(at AS int), cast(size AS int)), ' '))))"
    )
    covered = candidates.where("words > 2").select(F.col("lang").alias("longer_lang"), F.explode(inside).alias("part"), "times")
    covered = covered.groupBy("longer_lang", "part").agg(F.max("times").alias("longer"))
    alone = scored.join(covered, (F.col("lang") == F.col("longer_lang")) & (F.col("phrase") == F.col("part")), "left")
    alone = alone.where(F.coalesce(100 * F.col("longer") < covered_pct * F.col("a"), F.lit(True)))

    # The best of a share of a language's phrases first, so that no task ranks them all.
    best_first = [F.col("least.score").desc(), F.col("a").desc(), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    alone = alone.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best_first))).where(F.col("rank") <= top)
    ranked = alone.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first))).where(F.col("rank") <= top)
    sizes = phrases.where("words = 0").select(F.col("lang").alias("size_lang"), F.col("times").alias("n"))
    return ranked.join(sizes, F.col("lang") == F.col("size_lang")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "least.l", "least.r", "n", "least.score"
    )
