"""Collocations against counting every phrase as a string."""

import random
import re
from collections import Counter

import numpy as np

from cabmetrics.llm import collocations
from cabmetrics.llm.collocations import frequent_phrases, mine_collocations

SCHEMA = "doc_id bigint, text string, lang string, phrase string, times string, rank string, fingerprint string, doc string"


def words_of(text):
    """Pieces of a text as lists of words."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def counted(rows, longest):
    times = {}
    for _, text, lang in rows:
        counts = times.setdefault(lang or "und", Counter())
        for words in words_of(text):
            counts[""] += len(words)
            counts.update(" ".join(words[i : i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
    return times


def expected(rows, least, top):
    result = []
    for lang, times in counted(rows, 3).items():
        candidates = {p: a for p, a in times.items() if " " in p and a >= least}
        found = []
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            if any(f" {phrase} " in f" {longer} " and longer != phrase and 100 * b >= 50 * a for longer, b in candidates.items()):
                continue
            cuts = [(times[" ".join(words[:k])], times[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, times[""], -score))
    return sorted(result)


def made_up_rows(seed, count):
    draw = random.Random(seed)
    vocabulary = ["New", "york", "the", "of", "état", "major", "x", "Z", "日本", "a-b", "it's"]
    ends = [" ", " ", "  ", " \t", " ", ". ", ",", "\n", "! ", " ? "]
    texts = ["".join(draw.choice(vocabulary[: 3 + i % 9]) + draw.choice(ends) for _ in range(draw.randint(0, 60))) for i in range(count)]
    return [(i, text, ("en", "fr", None)[i % 3]) for i, text in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame([(*row, *["x"] * 5) for row in rows], SCHEMA)


def test_scores_match_counting_strings(spark):
    rows = made_up_rows(3, 240)
    rows += [rows[7], rows[7], (None, "new york the new york", "en"), (500, None, "en"), (501, "", None), (502, " \t.", "de")]
    found = mine_collocations(frame(spark, rows), top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = expected(rows, 10, 40)
    assert sorted(tuple(row) for row in found.collect()) == want and len(want) > 60


def test_very_long_texts_are_read_whole(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK", 50)
    monkeypatch.setattr(collocations, "COUNTED_AT_ONCE", 300)
    rows = [(1, " ".join(text for _, text, _ in made_up_rows(4, 90)), "en"), (2, "word " * 400 + "endless" * 100, "en")]
    found = frequent_phrases(frame(spark, rows), least=3)
    want = {(phrase, times) for phrase, times in counted(rows, 3)["en"].items() if times >= 3}
    assert {(r.phrase, r.times) for r in found.collect()} == want


def test_sequences_that_share_a_fingerprint_are_counted_apart():
    columns = np.array([[5, 5, 3, 5, 5], [1, 2, 1, 1, 2], [10, 11, 12, 13, 14], [1, 1, 1, 2, 4]])
    found = collocations.Counts.merged([collocations.Counts(*columns[:, :2]), collocations.Counts(*columns[:, 2:])])
    assert list(zip(found.fingerprint, found.check, found.times)) == [(3, 1, 1), (5, 1, 3), (5, 2, 5)]


def test_no_documents(spark):
    assert mine_collocations(frame(spark, [(1, None, None)])).collect() == []
    assert mine_collocations(frame(spark, [(1, "a b", None)]).where("false")).collect() == []
