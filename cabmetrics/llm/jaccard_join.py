"""Similarity join of documents on their sets of word shingles, with signature trees.

Two documents are linked if their shingle sets overlap by a given percentage
of their union. Every such pair shares one of the few rarest shingles of both,
so documents meet by those. Where they meet, a walk over signature trees finds
which of them their bitmaps let be similar. Groups that this connects are then
tested on their whole sets, by the same walk. No pair of different sets that is
linked goes unseen, unless its two documents are connected already.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabmetrics.llm.components import connected_components
from cabmetrics.llm.hashing import LOWER_VALUES, PIECE, Hasher, mixed, word_hashes
from cabmetrics.llm.signature_tree import bitmap, linked_groups
from cabmetrics.llm.storage import stored

#: Shingles that so many are known to be the most frequent; they count as least rare. Any
#: order of rarity gives the same links, this one keeps unlike documents from meeting.
COMMON_SHINGLES = 65_536
#: Documents compared in one task at a time. Larger groups are cut into blocks of this
#: size, and every two blocks meet.
BLOCK = 1024


def shingle_sets(texts: Iterator[str | None], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words; of all its words if it has fewer."""
    hasher = Hasher(LOWER_VALUES)

    def of_chunk(chunk: list[bytes]) -> Iterator[np.ndarray]:
        data = np.frombuffer(b"\n".join(chunk), np.uint8)
        hashes, places = word_hashes(hasher, data)
        bounds = np.cumsum([0, *[len(text) + 1 for text in chunk]])
        first = np.searchsorted(places, bounds)
        count = max(0, len(hashes) - words + 1)
        runs = np.zeros(count, np.uint64)
        for i in range(words):
            runs = mixed(runs + hashes[i : i + count])
        for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if end - start >= words:
                yield np.unique(runs[start : end - words + 1])
            else:
                whole = np.full(min(1, end - start), end - start, np.uint64)
                for i in range(start, end):
                    whole = mixed(whole + hashes[i])
                yield whole

    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append((text or "").encode())
        size += len(chunk[-1])
        if size >= PIECE:
            yield from of_chunk(chunk)
            chunk, size = [], 0
    if chunk:
        yield from of_chunk(chunk)


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    return shingle_sets((text.as_py() for text in batch.column(1)), words)


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """The shingles found in most documents, the least frequent of them first.

    Counts cover all texts, but leave out what fewer than four documents of a
    batch share. At most ``COMMON_SHINGLES`` numbers come back to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch, words))
            values, counts = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            often = counts >= 4
            yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "texts"])

    counts = docs.mapInArrow(count, "shingle bigint, texts bigint").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    top = counts.orderBy(F.desc("texts"), "shingle").limit(COMMON_SHINGLES).select("shingle").collect()
    return np.array([row[0] for row in reversed(top)], np.int64).view(np.uint64)


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: ``id``, ``n`` (set size), ``key`` (equal for equal sets), ``bits`` and its ``rarest`` shingles.

    Two sets whose overlap reaches ``percent`` of their union share one of the
    ``n - ceil(percent * n / 100) + 1`` rarest shingles of each.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = common.value
        by_value = np.argsort(frequent)
        ordered = frequent[by_value]
        for batch in batches:
            sizes, keys, bits, rarest = [], [], [], []
            for tokens in _sets(batch, words):
                n = len(tokens)
                rank = np.zeros(n, np.int64)
                if len(ordered) and n:
                    at = np.minimum(np.searchsorted(ordered, tokens), len(ordered) - 1)
                    rank = np.where(ordered[at] == tokens, by_value[at] + 1, 0)
                chosen = np.argsort(rank, kind="stable")[: n + 1 - -(-percent * n // 100)] if n else rank
                sizes.append(n)
                keys.append(np.array([tokens.sum(), mixed(tokens).sum()], np.uint64).tobytes())
                bits.append(bitmap(tokens).tobytes())
                rarest.append(tokens[chosen].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bits, pa.binary()), pa.array(rarest, pa.list_(pa.int64()))],
                ["id", "n", "key", "bits", "rarest"],
            )

    return docs.mapInArrow(sign, f"id {docs.dtypes[0][1]}, n bigint, key binary, bits binary, rarest array<bigint>")


def in_units(members: DataFrame, sizes: DataFrame, group: str, with_sets: Callable[[DataFrame], DataFrame], link: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Apply ``link`` to the rows of every group and return what it connects as ``a`` and ``b``.

    ``members`` has ``id``, ``group_size`` and the column ``group``;
    ``with_sets`` adds what ``link`` needs to such rows. ``sizes`` is a stored
    table with every group's ``group_size``. ``link`` gets the rows of one unit
    and returns, for each, the first row it is connected to.

    A group of up to ``BLOCK`` rows is one unit. A larger one is cut into
    blocks by a hash of the id, and each block is a unit together with the
    first. That connects nearly all of a group of copies at the cost of its
    size. Rows that are then still apart from the group's largest part meet
    the whole group, block by block, so no link is lost.
    """
    blocks = F.ceil(F.col("group_size") / BLOCK)
    block = F.pmod(F.xxhash64("id"), blocks)
    one = F.lit(1).cast("long")
    with_first = F.when((blocks > 1) & (block == 0), F.sequence(one, F.greatest(blocks - 1, one))).otherwise(F.array(block))
    links = _connect(with_sets(members).withColumn("unit", F.explode(with_first)), group, link)
    if sizes.where(F.col("group_size") > BLOCK).isEmpty():
        return links

    links = stored(links)
    parts = connected_components(links).select(F.col("node").alias("part_of"), F.col("component").alias("part"))
    large = members.where(F.col("group_size") > BLOCK).join(parts.hint("merge"), F.col("id") == F.col("part_of"), "left")
    large = stored(large.select("id", group, "group_size", F.coalesce("part", "id").alias("part")))
    part_sizes = large.groupBy(group, "part").agg(F.count(F.lit(1)).alias("rows"))
    largest = part_sizes.groupBy(F.col(group).alias("of")).agg(F.max(F.struct("rows", "part")).alias("largest"), F.sum("rows").alias("all"))
    largest = stored(largest.select("of", F.col("largest.part").alias("main"), (F.col("all") - F.col("largest.rows")).alias("apart")).where("apart > 0"))
    if largest.isEmpty():
        return links

    # A unit is a block of the whole group and a block of the rows apart; those rows take both roles.
    apart_blocks = F.ceil(F.col("apart") / BLOCK)
    apart_block = F.pmod(F.xxhash64("id"), apart_blocks)
    nought = F.lit(0).cast("long")
    as_all = F.transform(F.sequence(nought, apart_blocks - 1), lambda i: F.struct(block.alias("whole"), i.alias("apart")))
    as_apart = F.transform(F.sequence(nought, blocks - 1), lambda i: F.struct(i.alias("whole"), apart_block.alias("apart")))
    rest = large.join(largest, F.col(group) == F.col("of"))
    rest = rest.select("id", group, "group_size", F.when(F.col("part") == F.col("main"), as_all).otherwise(F.array_union(as_all, as_apart)).alias("units"))
    rest = stored(rest).withColumnsRenamed({"id": "rest_id", group: "rest_of"}).select("rest_id", "rest_of", "units")
    met = with_sets(large.join(largest.select("of"), F.col(group) == F.col("of"), "left_semi").select("id", group, "group_size"))
    met = met.join(rest.hint("merge"), (F.col("id") == F.col("rest_id")) & (F.col(group) == F.col("rest_of"))).drop("rest_id", "rest_of")
    return links.union(_connect(met.withColumn("unit", F.explode("units")).drop("units"), group, link))


def _connect(units: DataFrame, group: str, link: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Apply ``link`` to the rows that share ``group`` and ``unit``."""
    id_type = dict(units.dtypes)["id"]
    spread = units.withColumn("unit", F.xxhash64(group, "unit")).drop(group, "group_size").repartition("unit").sortWithinPartitions("unit")

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs_of_equal(batches, "unit"):
            if len(unit) > 1:
                roots = link(unit)
                moved = np.flatnonzero(roots != np.arange(len(roots)))
                ids = unit.column("id").combine_chunks()
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(moved)), ids.take(pa.array(roots[moved]))], ["a", "b"])

    return spread.mapInArrow(connect, f"a {id_type}, b {id_type}")


def runs_of_equal(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Join sorted batches and cut them again where ``column`` changes."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = table.column(column).to_numpy()
        if held and held[-1].column(column)[-1].as_py() != values[0]:
            yield pa.concat_tables(held)
            held = []
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield pa.concat_tables([*held, table.slice(start, end - start)])
            held = []
        held.append(table.slice(cuts[-1]))
    if held:
        yield pa.concat_tables(held)


def candidate_links(signed: DataFrame, percent: int) -> DataFrame:
    """Connect documents that share a rare shingle and whose bitmaps let them be similar."""
    same = Window.partitionBy("shingle").orderBy("id")
    meetings = signed.select("id", F.explode("rarest").alias("shingle"))
    # Most shingles occur once. Looking at the neighbouring row tells without gathering a group.
    shared = meetings.withColumns({"before": F.lag("id").over(same), "after": F.lead("id").over(same)})
    shared = stored(shared.where("before is not null or after is not null").select("id", "shingle"))
    # Copies share many shingles with the same others; one of those shingles is enough.
    member = F.xxhash64("id").cast("decimal(38,0)")
    groups = shared.groupBy("shingle").agg(F.count(F.lit(1)).alias("group_size"), F.sum(member).alias("members"))
    groups = stored(groups.groupBy("group_size", "members").agg(F.min("shingle").alias("chosen")).drop("members"))
    members = shared.join(groups, F.col("shingle") == F.col("chosen")).drop("chosen")
    signed = signed.select(F.col("id").alias("signed_id"), "n", "bits").hint("merge")

    def with_bitmaps(rows: DataFrame) -> DataFrame:
        return rows.join(signed, F.col("id") == F.col("signed_id")).drop("signed_id")

    def link(unit: pa.Table) -> np.ndarray:
        return linked_groups([np.frombuffer(b, np.uint64) for b in unit.column("bits").to_pylist()], unit.column("n").to_numpy(), percent)

    return in_units(members, groups, "shingle", with_bitmaps, link)


def verified_links(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Test documents of one cluster on their whole sets and connect those that are linked."""
    id_type = docs.dtypes[0][1]
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).withColumnRenamed("component", "of")
    clusters = stored(clusters.join(stored(sizes), F.col("component") == F.col("of")).select(F.col("node").alias("id"), "component", "group_size"))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array([t.tobytes() for t in _sets(batch, words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens, batch.column(2), batch.column(3)], ["id", "tokens", "component", "group_size"])

    def with_tokens(rows: DataFrame) -> DataFrame:
        # The clusters grow with the corpus, so they are never broadcast.
        texts = docs.toDF("text_id", "text").join(rows.hint("merge"), F.col("text_id") == F.col("id")).select("id", "text", "component", "group_size")
        return texts.mapInArrow(tokenise, f"id {id_type}, tokens binary, component {id_type}, group_size bigint")

    def link(unit: pa.Table) -> np.ndarray:
        sets = [np.frombuffer(t, np.uint64) for t in unit.column("tokens").to_pylist()]

        def linked(a: int, b: int) -> bool:
            overlap = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            return 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)

        return linked_groups([bitmap(s) for s in sets], np.array([len(s) for s in sets]), percent, linked)

    return in_units(clusters, clusters, "component", with_tokens, link)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that chains of links connect.

    A document's set holds its distinct runs of ``words`` words, lower-cased in
    A-Z; with fewer words, all of them as one run. Two documents are linked if
    their sets overlap by ``percent`` of their union at least.

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the smallest id
    that links reach from a document, itself included. Null and empty texts and
    those of white space only have no shingles and no links. Rows that repeat
    an id are one document each for counting, with one answer; rows without an
    id are left unlinked. An empty table gives no rows; other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(signatures(texts, words, percent))
    # Equal sets are one node: the smallest id stands for all. Neither side of these joins is
    # ever broadcast, as both grow with the corpus.
    classes = stored(signed.where("n > 0 and id is not null").groupBy("key", "n").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    firsts = classes.select("first")
    distinct = stored(signed.join(firsts.hint("merge"), F.col("id") == F.col("first"), "left_semi"))
    clusters = connected_components(candidate_links(distinct, percent))
    found = connected_components(verified_links(texts, clusters, words, percent))

    reached = classes.join(found, F.col("first") == F.col("node"), "left").where("copies > 1 or node is not null")
    reached = stored(reached.select(F.col("key").alias("of"), F.col("n").alias("size"), F.coalesce("component", "first").alias("component")))
    return signed.join(reached, (F.col("key") == F.col("of")) & (F.col("n") == F.col("size")) & F.col("id").isNotNull(), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
