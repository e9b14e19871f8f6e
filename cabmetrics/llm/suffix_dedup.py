"""Removal of long passages that occur more than once anywhere in a corpus.

All strings of a given number of bytes are compared, wherever they start. They
are gathered in runs that share an anchor. A run that repeats as a whole is
found by its hash. Where only part of a run can repeat, at the edges of shared
passages, its bytes go to a suffix index that finds the strings themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabmetrics.llm.hashing import BYTE_VALUES, Hasher
from cabmetrics.llm.storage import stored
from cabmetrics.llm.suffix_index import MOST_BYTES, SuffixIndex, anchored_runs

#: Run edges indexed as one batch; each has some 60 strings.
INDEX_BATCH = 1000
#: Suffix indexes per shuffle partition.
INDEX_PARTS = 4
#: Runs with one anchor that may meet in one index, some 12 kB each. Where more share an
#: anchor, as around a passage that very many texts hold, their strings spread by content.
RUNS_AT_ANCHOR = 4096


def _chunks(texts: list[bytes], width: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Group texts to arrays of up to ``MOST_BYTES``; longer texts come in parts that overlap by ``width - 1``."""
    chunk: list[tuple[int, int, bytes]] = []
    size = 0
    for row, text in enumerate(texts):
        for start in range(0, max(1, len(text) - width + 1), MOST_BYTES - width + 1):
            part = text[start : start + MOST_BYTES]
            if size + len(part) > MOST_BYTES:
                yield chunk
                chunk, size = [], 0
            if len(part) >= width:
                chunk.append((row, start, part))
                size += len(part)
    if chunk:
        yield chunk


def _joined(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite spans of one row that touch or overlap."""
    if not len(rows):
        return rows, starts, ends
    order = np.lexsort((starts, rows))
    rows, starts, ends = rows[order], starts[order], ends[order]
    # Rows are set apart on one line, so the furthest end so far never reaches the next row.
    room = int(ends.max()) + 2
    reach = np.maximum.accumulate(ends + rows * room)
    new = np.concatenate([[True], starts[1:] + rows[1:] * room > reach[:-1]])
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(rows) - 1]])
    return rows[new], starts[new], reach[last] - rows[new] * room


def _runs(texts: DataFrame, width: int) -> DataFrame:
    """The distinct runs of each batch of texts, and the spans of those that the batch repeats.

    A passage that very many texts share leaves a task once per batch.
    """
    columns = ["id", "version", "start", "end", "anchor", "content"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(BYTE_VALUES)
        for batch in batches:
            parts = [[np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2]
            for chunk in _chunks([(text.as_py() or "").encode() for text in batch.column(2)], width):
                lengths = np.array([len(part) for _, _, part in chunk])
                ends = np.cumsum(lengths)
                runs = anchored_runs(np.frombuffer(b"".join(part for _, _, part in chunk), np.uint8), np.repeat(ends, lengths), width, hasher)
                part = np.searchsorted(ends, runs.first, side="right")
                shift = np.array([start for _, start, _ in chunk]) - (ends - lengths)
                parts.append([np.array([row for row, _, _ in chunk])[part], runs.first + shift[part], runs.last + shift[part] + width, runs.anchor, runs.content])
            row, start, end, anchor, content = (np.concatenate(column) for column in zip(*parts, strict=True))
            order = np.lexsort((content, anchor))
            same = np.concatenate([[False], (anchor[order][1:] == anchor[order][:-1]) & (content[order][1:] == content[order][:-1])])
            repeated = same | np.concatenate([same[1:], [False]])[: len(same)]
            one = order[~same[: len(order)]]
            again = order[repeated[: len(order)]]
            spans = _joined(row[again], start[again], end[again])
            sure = np.zeros(len(row), bool)
            sure[again] = True
            for rows, starts, ends_, hashes in ((spans[0], spans[1], spans[2], None), (row[one], start[one], end[one], one)):
                places = pa.array(rows)
                none = pa.nulls(len(rows), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(places), batch.column(1).take(places), pa.array(starts, pa.int64()), pa.array(ends_, pa.int64()),
                        none if hashes is None else pa.array(anchor[hashes].view(np.int64)),
                        none if hashes is None else pa.array(content[hashes].view(np.int64)),
                        pa.array(np.ones(len(rows), bool) if hashes is None else sure[hashes]),
                    ],
                    [*columns, "repeated"],
                )

    id_type = texts.dtypes[0][1]
    return texts.mapInArrow(find, f"id {id_type}, version bigint, start bigint, end bigint, anchor bigint, content bigint, repeated boolean")


def _edge_spans(edges: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Spans of repeated strings inside runs that don't repeat as a whole.

    Equal strings have equal anchors, so runs meet by anchor. Runs whose anchor
    is ``crowded`` are cut into their strings, which meet by their own hash; no
    index then holds more than a share of them.
    """
    id_type = texts.dtypes[0][1]
    wanted = edges.groupBy("id", "version").agg(F.collect_list(F.struct("anchor", "start", "end", "crowded")).alias("runs"))
    of_text = _with_text(texts, wanted, "runs", "inner")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(BYTE_VALUES)
        for batch in batches:
            for i in range(batch.num_rows):
                text = (batch.column(2)[i].as_py() or "").encode()
                parts: list[tuple[int, int, bytes]] = []
                for run in batch.column(3)[i].as_py():
                    start, data = run["start"], text[run["start"] : run["end"]]
                    if run["crowded"]:
                        hashes = hasher.windows(hasher.prefix_sums(np.frombuffer(data, np.uint8)), width).view(np.int64)
                        parts += [(start + at, meeting, data[at : at + width]) for at, meeting in enumerate(hashes.tolist())]
                    else:
                        parts.append((start, run["anchor"], data))
                rows = pa.array([i] * len(parts))
                starts, meetings, strings = zip(*parts, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(starts), pa.array(meetings), pa.array(strings, pa.binary())],
                    ["id", "version", "start", "meeting", "bytes"],
                )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SuffixIndex(width)
        rows: list[pa.Table] = []
        found = [np.zeros(0, np.int64)]
        count = 0
        for batch in batches:
            for at in range(0, batch.num_rows, INDEX_BATCH):
                part = batch.slice(at, INDEX_BATCH)
                texts_ = part.column(4).to_pylist()
                rows.append(pa.Table.from_batches([part.select(["id", "version", "start"])]))
                owners = np.concatenate([(i << 21) + np.arange(len(text) - width + 1) for i, text in enumerate(texts_, start=count)])
                found.append(index.add(texts_, owners))
                count += len(texts_)
        if rows:
            owners = np.unique(np.concatenate(found))
            run, offset = owners >> 21, owners & ((1 << 21) - 1)
            run, start, end = _joined(run, offset, offset + width)
            table = pa.concat_tables(rows).take(pa.array(run)).combine_chunks()
            base = table.column("start").to_numpy()
            for batch in pa.table([table.column("id"), table.column("version"), pa.array(base + start), pa.array(base + end)], ["id", "version", "start", "end"]).to_batches():
                yield batch

    cut_runs = of_text.mapInArrow(cut, f"id {id_type}, version bigint, start bigint, meeting bigint, bytes binary")
    # Each string of a run takes up its full width in an index, so these tasks get less input than others.
    parts = INDEX_PARTS * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_runs.repartition(parts, "meeting").mapInArrow(search, f"id {id_type}, version bigint, start bigint, end bigint")


def _with_text(texts: DataFrame, found: DataFrame, column: str, how: str) -> DataFrame:
    """Join rows found by id and version back to their texts."""
    found = found.select(F.col("id").alias("found_id"), F.col("version").alias("found_version"), column).hint("merge")
    joined = texts.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version")), how)
    return joined.select("id", "version", "text", column)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 200) -> DataFrame:
    """Remove every byte that a string of ``width`` bytes covers which also starts elsewhere.

    Texts are compared as UTF-8. Strings may overlap, may repeat inside one
    document and never cross two; all their occurrences go, judged on the input.

    Returns one row per input row: ``id_col``, ``n_bytes``, ``n_removed``,
    ``spans`` (maximal removed runs as ``start`` and ``end`` in bytes) and
    ``kept``, the remaining bytes. Null texts count as empty. A repeated row is
    one more document. An empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("version"), F.col(text_col).alias("text"))
    runs = stored(_runs(texts, width))

    group = Window.partitionBy("anchor")
    order = group.orderBy("content")
    beside = {"before": F.lag("content").over(order), "after": F.lead("content").over(order), "least": F.min("content").over(group), "greatest": F.max("content").over(group), "at_anchor": F.count(F.lit(1)).over(group)}
    met = runs.where("anchor is not null").withColumns(beside)
    again = F.coalesce(F.col("content") == F.col("before"), F.lit(False)) | F.coalesce(F.col("content") == F.col("after"), F.lit(False))
    met = met.withColumn("again", again).where("again or least <> greatest")
    # Of equal runs one goes to the index, as a partner for the runs that hold part of it.
    met = met.withColumn("edge", (F.col("least") != F.col("greatest")) & ~F.coalesce(F.col("content") == F.col("before"), F.lit(False)))
    met = stored(met.select("id", "version", "start", "end", "anchor", "repeated", "again", "edge", (F.col("at_anchor") > RUNS_AT_ANCHOR).alias("crowded")))

    columns = ["id", "version", "start", "end"]
    spans = runs.where("anchor is null").select(*columns).union(met.where("again and not repeated").select(*columns))
    spans = spans.union(_edge_spans(met.where("edge"), texts, width))
    by_text = spans.groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return _cut_spans(_with_text(texts, by_text, "spans", "left"), id_col)


def _cut_spans(texts: DataFrame, id_col: str) -> DataFrame:
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, found in zip(batch.column(2), batch.column(3), strict=True):
                data = (text.as_py() or "").encode()
                united: list[dict[str, int]] = []
                for span in sorted(found.as_py() or (), key=lambda s: s["start"]):
                    if united and span["start"] <= united[-1]["end"]:
                        united[-1]["end"] = max(united[-1]["end"], span["end"])
                    else:
                        united.append(span)
                edges = [0, *[edge for span in united for edge in (span["start"], span["end"])], len(data)]
                sizes.append(len(data))
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(len(data) - len(kept[-1]))
                spans.append(united)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, span_type), pa.array(kept, pa.binary())],
                [id_col, "n_bytes", "n_removed", "spans", "kept"],
            )

    return texts.mapInArrow(cut, f"`{id_col}` {texts.dtypes[0][1]}, n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
