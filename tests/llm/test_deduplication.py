import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmetrics.llm.components import connected_components
from cabmetrics.llm.exact_dedup import chunks, exact_duplicates
from cabmetrics.llm.jaccard_join import similar_documents
from cabmetrics.llm.signature_tree import bitmap, linked_groups
from cabmetrics.llm.suffix_dedup import remove_repeated_passages
from cabmetrics.llm.suffix_index import SuffixIndex
from tests.llm.conftest import prose


def test_chunks_make_up_the_text(as_documents, odd_texts):
    rows = as_documents(odd_texts).where("text is not null").select("text", chunks(F.col("text"), 64, 512).alias("chunks")).collect()
    assert all("".join(r.chunks) == r.text for r in rows)
    assert max(len(r.chunks) for r in rows) > 100


def test_exact_duplicates_equal_brute_force(as_documents, odd_texts):
    texts = [*odd_texts, *odd_texts[3:7]]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(i)
    expected = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates(as_documents(texts)).collect()} == expected


def brute_components(texts, percent=75):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return {(i, len(s), label[i]) for i, s in enumerate(sets)}


def test_similar_documents_equal_brute_force(as_documents, odd_texts):
    texts = list(odd_texts)
    for seed in range(12):  # chains of copies that drift away from the first
        words = prose(100 + seed, 60 + 10 * seed).split()
        for step in range(6):
            words[(7 * step) % len(words)] = f"new{step}"
            texts.append(" ".join(words[step:]))
    assert {tuple(r) for r in similar_documents(as_documents(texts)).collect()} == brute_components(texts)


def test_groups_larger_than_a_block_stay_whole(as_documents, monkeypatch):
    monkeypatch.setattr("cabmetrics.llm.jaccard_join.BLOCK", 8)
    base = prose(5, 100).split()
    texts = [" ".join([*base[:i], f"w{i}", *base[i + 1 :]]) for i in range(60)]
    # Copies that drift away: the far ones are linked with their neighbours only.
    drifting = prose(6, 100).split()
    for step in range(40):
        drifting[(11 * step) % 100] = f"d{step}"
        texts.append(" ".join(drifting))
    assert {tuple(r) for r in similar_documents(as_documents(texts)).collect()} == brute_components(texts)


def test_tree_walk_finds_what_all_pairs_find():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 2**63, draw.integers(1, 200)).astype(np.uint64)) for _ in range(150)]
    sets += [np.unique(np.concatenate([s[: len(s) - len(s) // 9], draw.integers(0, 2**63, len(s) // 20).astype(np.uint64)])) for s in sets[:90]]

    def linked(a, b):
        both = len(np.intersect1d(sets[a], sets[b]))
        return 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both)

    label = np.arange(len(sets))
    for a in range(len(sets)):
        for b in range(a):
            if linked(a, b):
                label[label == max(label[a], label[b])] = min(label[a], label[b])
    found = linked_groups([bitmap(s) for s in sets], np.array([len(s) for s in sets]), 75, linked)
    assert (found == label).all()
    assert len(set(label)) < len(sets)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def brute_removal(texts, width):
    count = Counter(text[i : i + width] for text in texts for i in range(len(text) - width + 1))
    for row, text in enumerate(texts):
        gone = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if count[text[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        yield row, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(text, gone, strict=True) if not g)


def test_repeated_passages_equal_brute_force(as_documents, odd_texts):
    shared = prose(9, 80)
    texts = [t for t in odd_texts if len(t or "") < 5000]
    texts += [prose(20, 50) + shared[:200] + prose(21, 50), shared[:199] + "Z" + prose(22, 9), "é" + shared[50:260] + shared[40:300], shared[1:201], prose(23, 90)]
    found = remove_repeated_passages(as_documents(texts)).collect()
    got = {(r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in found}
    assert got == set(brute_removal([(t or "").encode() for t in texts], 200))


def test_passage_in_very_many_texts_equals_brute_force(as_documents, monkeypatch):
    monkeypatch.setattr("cabmetrics.llm.suffix_dedup.RUNS_AT_ANCHOR", 5)
    shared = prose(40, 70)
    texts = [f"{prose(50 + i, 20)}{'xyz'[i % 3 :]}{shared}{'uvw'[: i % 4]}{prose(90 + i, 20)}" for i in range(30)]
    found = remove_repeated_passages(as_documents(texts)).collect()
    assert {(r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in found} == set(brute_removal([t.encode() for t in texts], 200))


def test_text_longer_than_one_array(as_documents):
    shared = prose(31, 60)
    texts = [prose(30, 200_000) + shared, shared]
    found = {r.doc_id: r for r in remove_repeated_passages(as_documents(texts)).collect()}
    assert len(texts[0]) > 1 << 20
    assert found[0].n_removed == found[1].n_removed == len(shared.encode())


def test_suffix_index_finds_repeats_across_batches():
    index, texts = SuffixIndex(20), [prose(i, 12).encode() for i in range(30)]
    texts[17], texts[25] = texts[3][5:40], texts[3][10:45]
    found, number, owners = [], 0, {}
    for text in texts:
        own = np.arange(number, number + len(text) - 19)
        owners.update({int(o): text[i : i + 20] for i, o in enumerate(own)})
        number += len(own)
        found.append(index.add([text], own))
    count = Counter(owners.values())
    assert set(np.concatenate(found).tolist()) == {o for o, s in owners.items() if count[s] > 1}
    assert len(index.levels) <= 12


def test_empty_tables(as_documents):
    nothing = as_documents(["x"]).where("false")
    for operator in (exact_duplicates, similar_documents, remove_repeated_passages):
        assert operator(nothing).collect() == []


@pytest.mark.parametrize("length", [512, 1024, 4096])
def test_different_long_words_never_link(as_documents, length):
    """Made-up words of two letters on which polynomials modulo a power of two agree."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(length))
    other = word.translate(str.maketrans("ab", "ba"))
    rest = prose(77, 3)
    found = similar_documents(as_documents([f"{word} {rest}", f"{other} {rest}", f"{word}  {rest}"]))
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 1, 2: 0}
