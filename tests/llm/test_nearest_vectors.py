"""Nearest vectors against comparing all pairs. All vectors are made up."""

import numpy as np

from cabmetrics.llm import nearest_vectors as module
from cabmetrics.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, asked string, vector string, hash string, list string, score string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, *["x"] * 5) for i, v in rows], SCHEMA)


def all_pairs(rows, queries, count):
    """Exact neighbours, from the vectors as they are."""
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float32).astype(np.float64)
    result = {}
    for i, vector in queries:
        distance = np.sqrt(((vectors - np.array(vector, np.float32).astype(np.float64)) ** 2).sum(1))
        order = [j for j in np.lexsort((ids, distance)) if ids[j] != i]
        result[i] = [(int(ids[j]), distance[j]) for j in order[:count]]
    return result


def answers(found):
    result = {}
    for r in found.orderBy("query_id", "rank").collect():
        result.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(result[r.query_id])
    return result


def test_recall_in_many_lists(spark, monkeypatch):
    monkeypatch.setattr(module, "ROWS_PER_LIST", 100)
    monkeypatch.setattr(module, "BLOCK_ROWS", 64)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(25, 40)) * 2
    vectors = centres[draw.integers(0, 25, 3000)] + draw.normal(size=(3000, 40))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    table = frame(spark, rows)
    found, want = answers(nearest_vectors(table, table.where("vec_id % 20 = 0"))), all_pairs(rows, rows[::20], 10)
    assert found.keys() == want.keys() and all(len(near) == 10 for near in found.values())
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 10 * len(want)
    for query, near in found.items():
        exact = dict(all_pairs(rows, [rows[query]], len(rows))[query])
        assert all(abs(exact[i] - score) < 1e-12 for i, score in near)


def test_equal_vectors_and_odd_rows(spark):
    many, other, third = [1.0, 0.0, 2.0], [1.0, 0.5, 2.0], [-3.0, 0.25, 1.0]
    rows = [(i, many) for i in range(40)] + [(40, other), (41, third), (42, other)]
    odd = [(50, None), (51, [0.0, 0.0, 0.0]), (52, [1.0, None, 2.0]), (53, [float("nan"), 1.0, 1.0]), (54, [float("inf"), 1.0, 1.0]), (55, [1.0]), (None, many), (7, many)]
    table = frame(spark, rows + odd)
    assert answers(nearest_vectors(table, table)) == all_pairs(rows, rows, 10)


def test_few_or_no_vectors(spark):
    table = frame(spark, [(1, [1.0, 2.0]), (2, [2.0, 2.0])])
    assert answers(nearest_vectors(table, table)) == {1: [(2, 1.0)], 2: [(1, 1.0)]}
    assert nearest_vectors(table, table.where("false")).collect() == nearest_vectors(table.where("false"), table).collect() == []
    assert nearest_vectors(table.where("vec_id = 1"), table.where("vec_id = 1")).collect() == []
