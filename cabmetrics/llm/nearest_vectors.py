"""Nearest neighbours by Euclidean distance: inverted lists with an adaptive dimension scan.

Every vector belongs to the list of its nearest centroid, and a query looks
through the lists of the centroids nearest to it. Within a list, vectors lie
rotated and in blocks of columns. After each block the distance so far tells
how far apart two vectors probably are, as a random rotation spreads their
difference evenly over all columns; pairs that are almost surely too far apart
are given up. What remains is measured on the original vectors.

Centroids, and how many lists to look through, are learned from a bounded
sample. Vectors that are there many times are searched once, and lists beyond
``BLOCK_ROWS`` vectors are split, so that no task holds a whole large one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.llm.storage import stored

#: Vectors that centroids and probes are learned from, at most about this many.
SAMPLE_ROWS = 1 << 16
#: Sampled vectors whose neighbours tell how many lists to look through.
TRIAL_QUERIES = 256
ROWS_PER_LIST = 1000
MOST_LISTS = 4096
BLOCK_ROWS = 4096
QUERIES_AT_ONCE = 64
COLUMNS_PER_BLOCK = 16
SEED = 7


# ---------------------------------------------------------------- the index


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of two matrices, up to rounding."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


@dataclass
class ListIndex:
    """Centroids of the lists, and the number of lists that a query looks through."""

    centroids: np.ndarray
    probes: int

    def nearest_lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest lists of each vector, in no order."""
        found = [np.zeros((0, count), np.int64)]
        for start in range(0, len(vectors), 1024):
            distances = squared_distances(vectors[start : start + 1024], self.centroids)
            nearest = distances.argmin(1)[:, None] if count == 1 else np.argpartition(distances, count - 1, axis=1)[:, :count]
            found.append(nearest)
        return np.concatenate(found)

    @classmethod
    def learn(cls, sample: np.ndarray, lists: int, neighbours: int, recall: float) -> ListIndex:
        """Fit centroids by k-means, and find how many lists hold ``recall`` of the sample's own neighbours."""
        draw = np.random.default_rng(SEED)
        lists = min(lists, len(sample))
        index = cls(sample[draw.choice(len(sample), lists, replace=False)], lists)
        for _ in range(10):
            member = index.nearest_lists(sample, 1)[:, 0]
            order = np.argsort(member, kind="stable")
            filled, first = np.unique(member[order], return_index=True)
            sums = np.add.reduceat(sample[order], first)
            index.centroids[filled] = sums / np.diff(np.append(first, len(sample)))[:, None]
        member = index.nearest_lists(sample, 1)[:, 0]
        trial = sample[draw.choice(len(sample), min(TRIAL_QUERIES, len(sample)), replace=False)]
        rank_of_list = squared_distances(trial, index.centroids).argsort(1).argsort(1)
        ranks = []
        for query, rank in zip(trial, rank_of_list):
            distances = squared_distances(query[None], sample)[0]
            nearest = np.argsort(distances)[1 : neighbours + 1]  # the first is the vector itself
            ranks.append(rank[member[nearest]])
        ranks = np.sort(np.concatenate(ranks))
        index.probes = int(ranks[int(np.ceil(recall * len(ranks))) - 1]) + 1 if len(ranks) else lists
        return index


class BlockScan:
    """The vectors of one block of a list, ready to be compared with queries."""

    def __init__(self, vectors: np.ndarray, rotation: np.ndarray, certainty: float):
        self.vectors, self.rotation, self.certainty = vectors, rotation, certainty
        rotated = vectors @ rotation
        width = vectors.shape[1]
        self.blocks = [np.ascontiguousarray(rotated[:, at : at + COLUMNS_PER_BLOCK]) for at in range(0, width, COLUMNS_PER_BLOCK)]

    def measured(self, queries: np.ndarray, query: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Distances of pairs on the original vectors."""
        return np.sqrt(((queries[query] - self.vectors[row]) ** 2).sum(1))

    def nearest(self, queries: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query, row and distance of up to ``count`` nearest vectors (more where distances are equal)."""
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            some = queries[start : start + QUERIES_AT_ONCE]
            query, row, distance = self._scan(some, some @ self.rotation, min(count, len(self.vectors)))
            yield query + start, row, distance

    def _scan(self, queries: np.ndarray, rotated: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        width = queries.shape[1]
        partial = squared_distances(rotated[:, :COLUMNS_PER_BLOCK], self.blocks[0])
        # The vectors that look nearest now bound the distance of the nearest ones.
        likely = np.argpartition(partial, count - 1, axis=1)[:, :count]
        numbers = np.arange(len(queries))
        bound = self.measured(queries, numbers.repeat(count), likely.ravel()).reshape(likely.shape).max(1)

        def may_be_near(partial: np.ndarray, query: np.ndarray, seen: int) -> np.ndarray:
            share = seen / width
            slack = (1 + self.certainty / np.sqrt(seen)) ** 2 if seen < width else 1 + 1e-9
            return partial <= bound[query] ** 2 * share * slack + 1e-12

        query, row = np.nonzero(may_be_near(partial, numbers[:, None], min(COLUMNS_PER_BLOCK, width)))
        partial = partial[query, row]
        for at, block in enumerate(self.blocks[1:], 1):
            columns = slice(at * COLUMNS_PER_BLOCK, (at + 1) * COLUMNS_PER_BLOCK)
            partial = partial + ((rotated[query, columns] - block[row]) ** 2).sum(1)
            near = may_be_near(partial, query, min((at + 1) * COLUMNS_PER_BLOCK, width))
            query, row, partial = query[near], row[near], partial[near]
        # The likely ones stay, whatever the tests said of them.
        pairs = np.unique(np.concatenate([query * len(self.vectors) + row, (numbers[:, None] * len(self.vectors) + likely).ravel()]))
        query, row = np.divmod(pairs, len(self.vectors))
        distance = self.measured(queries, query, row)
        order = np.lexsort((distance, query))
        query, row, distance = query[order], row[order], distance[order]
        first = np.searchsorted(query, numbers)
        last_kept = distance[first + count - 1]
        kept = distance <= last_kept[query]
        return query[kept], row[kept], distance[kept]


# ---------------------------------------------------------------- tables


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared, with a hash of the vector."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0))
    return rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.xxhash64(vector_col).alias("hash"))


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, count: int = 10, recall: float = 0.97, certainty: float = 2.1, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Find the ``count`` nearest rows of ``vectors`` for every row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    Euclidean distance; equal distances go to the smaller id. A row with the
    query's own id is never its neighbour. ``recall`` is the share of true
    neighbours that the lists looked through have to hold in the sample, and a
    higher ``certainty`` gives up fewer vectors early.

    Null and zero vectors, those that hold null or infinite numbers, those of
    another length than most, and rows without id take no part. Repeated rows
    count once, other columns are ignored, and empty tables give no rows.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    # A vector that is there more often than neighbours are asked for can do without its other ids.
    by_id = Window.partitionBy("hash", "vector").orderBy("id")
    first_ids = usable(vectors, id_col, vector_col).withColumn("copy", F.dense_rank().over(by_id)).where(F.col("copy") <= count + 1)
    distinct = stored(first_ids.groupBy("hash", "vector").agg(F.sort_array(F.collect_set("id")).alias("ids")))
    sizes = distinct.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], f"query_id {id_type}, rank int, vec_id {id_type}, score double")
    width, total = sizes
    distinct = distinct.where(F.size("vector") == width)

    sampled = F.pmod(F.xxhash64("hash"), F.lit(1 << 30)) < int(min(1, SAMPLE_ROWS / total) * (1 << 30))
    sample = matrix(distinct.where(sampled).select("vector").toArrow().column(0).combine_chunks(), width)
    index = ListIndex.learn(sample, max(1, min(total // ROWS_PER_LIST, MOST_LISTS)), count, recall)
    rotation = np.linalg.qr(np.random.default_rng(SEED).normal(size=(width, width)))[0]

    def in_lists(rows: DataFrame, probes: int) -> DataFrame:
        """Add ``lists``, the nearest ones of each vector."""

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nearest = index.nearest_lists(matrix(batch.column("vector"), width), probes).astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(0, nearest.size + 1, probes, dtype=np.int32), nearest.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "lists"])

        names = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema.fields)
        return rows.mapInArrow(assign, f"{names}, lists array<int>")

    members = in_lists(distinct.select("vector", "ids"), 1).select(F.col("lists")[0].alias("list"), "vector", "ids")
    # One number per list, of which there are at most MOST_LISTS.
    blocks = [1] * len(index.centroids)
    for row in members.groupBy("list").count().where(F.col("count") > BLOCK_ROWS).collect():
        blocks[row.list] = -(-row["count"] // BLOCK_ROWS)
    blocks_of = F.array(*[F.lit(n) for n in blocks])[F.col("list")] if max(blocks) > 1 else F.lit(1)

    asked = usable(queries, id_col, vector_col).where(F.size("vector") == width)
    once = stored(asked.groupBy("hash", "vector").agg(F.min("id").alias("asked")))
    probing = in_lists(once.select("asked", "vector"), index.probes).select("asked", "vector", F.explode("lists").alias("list"))
    probing = probing.select("list", F.explode(F.sequence(F.lit(0), blocks_of - 1)).alias("block"), "asked", "vector")
    members = members.select("list", F.pmod(F.xxhash64("vector"), blocks_of).cast("int").alias("block"), "vector", "ids")
    stream = members.unionByName(probing, allowMissingColumns=True).select("list", "block", "asked", "vector", "ids")
    stream = stream.repartition("list", "block").sortWithinPartitions("list", "block", F.col("asked").asc_nulls_first())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, scan, ids = None, [], None, None
        for batch in batches:
            keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).is_valid().to_numpy(zero_copy_only=False)])
            edges = [0, *np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1, batch.num_rows]
            for start, end in zip(edges, edges[1:]):
                part, block, is_query = batch.slice(start, end - start), tuple(keys[:2, start]), keys[2, start]
                if block != current:
                    current, waiting, scan = block, [], None
                if not is_query:
                    waiting.append(part.select(["vector", "ids"]))
                elif waiting:
                    if scan is None:
                        held = pa.Table.from_batches(waiting).combine_chunks()
                        scan = BlockScan(matrix(held.column(0).combine_chunks(), width), rotation, certainty)
                        ids = held.column(1).combine_chunks()
                    for query, row, distance in scan.nearest(matrix(part.column("vector"), width), count + 1):
                        found = ids.take(pa.array(row))
                        each = np.repeat(np.arange(len(row)), found.value_lengths().to_numpy())
                        yield pa.RecordBatch.from_arrays(
                            [part.column("asked").take(pa.array(query[each])), found.flatten(), pa.array(distance[each])], ["asked", "vec_id", "score"]
                        )

    found = stream.mapInArrow(search, f"asked {id_type}, vec_id {id_type}, score double")

    def best(rows: DataFrame, key: str, most: int) -> DataFrame:
        nearest_first = Window.partitionBy(key).orderBy("score", "vec_id")
        return rows.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= most)

    # Queries with one and the same vector share what was found for it; each leaves out itself.
    same = asked.join(once.withColumnsRenamed({"hash": "once_hash", "vector": "once_vector"}), (F.col("hash") == F.col("once_hash")) & (F.col("vector") == F.col("once_vector")))
    same = same.select(F.col("id").alias("query_id"), F.col("asked").alias("same_as")).distinct()
    answers = best(found, "asked", count + 1).drop("rank").join(same, F.col("asked") == F.col("same_as")).where("query_id <> vec_id")
    return best(answers, "query_id", count).select("query_id", "rank", "vec_id", "score")
