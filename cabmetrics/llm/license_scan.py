"""License scanning with a positional index of rare words.

Phrases that name or state a license form templates. In each text, a phrase is
looked up by its rarest word, the one with the highest inverse document
frequency in the corpus; the postings of its other words, shifted by their
place in the phrase, are intersected with those places. A template holds only
if its mandatory key phrases do.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters a-z, digits and everything outside ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}


@dataclass(frozen=True)
class LicenseTemplate:
    """A license label, the phrases that must all occur, and phrases that add certainty."""

    label: str
    key_phrases: tuple[str, ...]
    other_phrases: tuple[str, ...] = ()


#: Well-known licenses by the wording that their texts and notices share.
COMMON_LICENSES = (
    LicenseTemplate("apache", ("apache license",), ("licensed under the apache license", "version 2 0", "without warranties or conditions of any kind")),
    LicenseTemplate("mit", ("mit license",), ("permission is hereby granted free of charge",)),
    LicenseTemplate("mit", ("permission is hereby granted free of charge", "the software is provided as is")),
    LicenseTemplate("bsd", ("redistribution and use in source and binary forms",), ("redistributions of source code must retain",)),
    LicenseTemplate("mpl", ("mozilla public license",), ("subject to the terms of the mozilla public license",)),
    LicenseTemplate("lgpl", ("lesser general public license",)),
    LicenseTemplate("agpl", ("affero general public license",)),
    LicenseTemplate("creative-commons", ("creative commons",), ("creative commons attribution",)),
    LicenseTemplate("public-domain", ("public domain",), ("released into the public domain",)),
)


def words_of(text: str) -> list[str]:
    return WORD.findall(text.translate(LOWER))


def phrase_places(postings: dict[str, list[int]], phrase: Sequence[str], idf: dict[str, float]) -> list[int]:
    """Start words of a phrase: its rarest word's places, kept where every other word stands at its distance."""
    by_rarity = sorted(range(len(phrase)), key=lambda i: (-idf.get(phrase[i], math.inf), i))
    starts = [at - by_rarity[0] for at in postings.get(phrase[by_rarity[0]], ())]
    for i in by_rarity[1:]:
        if not starts:
            break
        there = set(postings.get(phrase[i], ()))
        starts = [start for start in starts if start + i in there]
    return starts


def license_word_idf(docs: DataFrame, vocabulary: frozenset[str], text_col: str = "text") -> dict[str, float]:
    """Inverse document frequency of the vocabulary's words over all texts.

    At most one number per word of the templates comes back to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = dict.fromkeys(vocabulary, 0), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                texts += 1
                for word in vocabulary.intersection(words_of(text or "")):
                    seen[word] += 1
        yield pa.RecordBatch.from_pydict({"word": ["", *seen], "texts": [texts, *seen.values()]})

    counts = docs.select(text_col).mapInArrow(count, "word string, texts bigint").groupBy("word").agg(F.sum("texts").alias("texts"))
    found = {row["word"]: row["texts"] for row in counts.collect()}
    every = found.pop("", 0)
    return {word: math.log((every + 1) / (n + 1)) for word, n in found.items()}


def scan_licenses(
    docs: DataFrame,
    base_phrases: dict[str, str],
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find license phrases in every whole text.

    ``base_phrases`` maps phrases to labels; each counts wherever its words
    stand one after the other. Returns one row per input row: ``id_col``,
    ``n_words``, ``n_base`` (places of base phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, words counted from 0, else
    null), ``base_labels`` and ``labels`` (also the templates'; distinct,
    sorted, comma-joined) and ``score``: the greatest share, weighted by
    rarity, of a label's phrases that occur, 0 without any label.

    Null texts count as empty. Repeated rows are answered one by one. An empty
    table gives no rows; other columns are ignored.
    """
    every = [*[LicenseTemplate(label, (phrase,)) for phrase, label in base_phrases.items()], *templates]
    phrases = {phrase: tuple(words_of(phrase)) for t in every for phrase in (*t.key_phrases, *t.other_phrases)}
    vocabulary = frozenset(word for words in phrases.values() for word in words)
    idf = license_word_idf(docs, vocabulary, text_col)
    weight = {phrase: sum(idf.get(word, 0.0) for word in words) + 1e-9 for phrase, words in phrases.items()}

    def scan_text(text: str) -> dict:
        words = words_of(text)
        postings: dict[str, list[int]] = defaultdict(list)
        if not vocabulary.isdisjoint(words):
            for at, word in enumerate(words):
                if word in vocabulary:
                    postings[word].append(at)
        places = {phrase: phrase_places(postings, own, idf) for phrase, own in phrases.items()} if postings else {}
        base = [at for phrase in base_phrases for at in places.get(phrase, ())]
        base_labels = {label for phrase, label in base_phrases.items() if places.get(phrase)}
        labels, score = set(base_labels), 0.0
        for template in every:
            if all(places.get(phrase) for phrase in template.key_phrases):
                labels.add(template.label)
                own = (*template.key_phrases, *template.other_phrases)
                score = max(score, sum(weight[p] for p in own if places.get(p)) / sum(weight[p] for p in own))
        return {
            "n_words": len(words), "n_base": len(base), "first_word": min(base, default=None), "last_word": max(base, default=None),
            "base_labels": ",".join(sorted(base_labels)), "labels": ",".join(sorted(labels)), "score": min(1.0, score),
        }

    counted = ("n_words", "n_base", "first_word", "last_word")
    found_type = pa.schema([*[(name, pa.int64()) for name in counted], ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.RecordBatch.from_pylist([scan_text(text.as_py() or "") for text in batch.column(1)], found_type)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], [id_col, *found_type.names])

    kind = docs.schema[id_col].dataType.simpleString()
    columns = ", ".join(f"{name} bigint" for name in counted)
    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {kind}, {columns}, base_labels string, labels string, score double")
