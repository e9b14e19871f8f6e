import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, id string, key string, size string, score string, spans string"


def prose(seed: int, words: int) -> str:
    """Made-up words that hardly ever repeat in a row."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghilmnoprstuv") for _ in range(draw.randint(2, 9))) for _ in range(words))


def sentences(seed: int, count: int) -> str:
    """Made-up prose in sentences of different lengths."""
    draw = random.Random(seed)
    return " ".join(prose(1000 * seed + i, draw.randint(3, 14)).capitalize() + "." for i in range(count))


@pytest.fixture(scope="session")
def as_documents(spark):
    """A documents table with columns whose names operators use inside."""

    def build(texts, sources=None):
        rows = [(i, text, "en", sources[i] if sources else "a", "x", "x", "x", "x", "x") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, repeated, very long and nearly equal texts."""
    long, base = prose(1, 30_000), prose(2, 120).split()
    changed = [*base[:60], "changed", *base[61:]]
    return [None, "", " \n\t ", "one", "One", "one  two\nthree", "one two three", long, long, " ".join(base), " ".join(changed), "é" * 150 + "ß" * 150, "a" * 1000, "a" * 1000 + "b"]
