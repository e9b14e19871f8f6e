"""Streaming trip loads and aggregates.

Trip files are read as file streams, one per physical layout (current and
older files), cast to one layout by column name and unioned. The streaming
aggregates keep mergeable per-key sums (counts and scaled-integer sums) as
state in the checkpoint. There is no watermark on purpose: a trip that
arrives late for an old day still updates that day, and the state stays
bounded because the keys are days, hours or months, not trips.

Every query runs with ``availableNow``: it processes all files present, in
as many micro-batches as ``maxBytesPerTrigger`` gives, and stops. Run again
with the same checkpoint, it picks up only files that arrived since, so a
stop at any point loses and doubles nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabmetrics.functions.rounding import exact_ratio, scaled_long
from cabmetrics.operators.marts import daily_sum_columns, finish_daily, join_daily_weather, sort_by_date
from cabmetrics.operators.quality import KEPT
from cabmetrics.operators.staging import stage_trips, with_rejection_reason
from cabmetrics.plans.warehouse import Warehouse
from cabmetrics.schemas import LANDED_TRIPS
from cabmetrics.sources.trips import conform, raw_trips

# Bytes of new files per micro-batch and file layout. Every batch reads and
# stores all state partitions again, however few rows it brings, so batches are
# measured by size: many small files cost no more of them than a few large ones,
# and the work lost to a failure stays bounded.
BYTES_PER_TRIGGER = 4 * 1024**3


def trip_file_stream(
    spark: SparkSession,
    folder: str,
    file_groups: Sequence[tuple[str, StructType]],
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream trip files of ``folder`` in the ``LANDED_TRIPS`` layout.

    ``file_groups`` are (name pattern of files or folders, physical schema)
    pairs, one per layout; a group may have no files yet. Each micro-batch takes new files
    of at most ``bytes_per_trigger`` together per group, and at least one file.
    """
    streams = []
    for pattern, schema in file_groups:
        stream = (
            spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", bytes_per_trigger)
            .parquet(f"{folder.rstrip('/')}/{pattern}")
        )
        streams.append(conform(stream, LANDED_TRIPS))
    return reduce(lambda a, b: a.unionByName(b), streams)


def _run(writer, query_name: str) -> None:
    query = writer.queryName(query_name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_raw_trips(wh: Warehouse, landed_stream: DataFrame, table: str = "raw.taxi_trips") -> DataFrame:
    """Append the positive rows of each arriving batch to the raw trip table.

    The file sink records committed files in its metadata log, so readers see
    every row exactly once even if a batch is retried after a failure. The
    stream has a folder of its own, because a batch load that replaced the
    table would delete that log; the catalog name points to what ran last.
    """
    path = wh.path(f"streamed.{table}")
    _run(
        raw_trips(landed_stream)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", wh.stream_checkpoint("raw_trips"))
        .outputMode("append"),
        "stream_raw_trips",
    )
    wh.register(table, path)
    return wh.spark.read.parquet(path)


def _replace_each_batch(wh: Warehouse, table: str, finish: Callable[[DataFrame], DataFrame]):
    """foreachBatch handler: the batch is the full aggregate; rewrite ``table`` from it.

    Rewriting the whole (day-sized) table makes a retried batch harmless.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        wh.replace_table(finish(batch), table)

    return handle


def _aggregate_stream(
    wh: Warehouse,
    grouped: DataFrame,
    table: str,
    finish: Callable[[DataFrame], DataFrame],
    name: str,
) -> DataFrame:
    _run(
        grouped.writeStream.outputMode("complete")
        .option("checkpointLocation", wh.stream_checkpoint(name))
        .foreachBatch(_replace_each_batch(wh, table, finish)),
        name,
    )
    return wh.table(table)


def stream_mart(wh: Warehouse, landed_stream: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """Keep the daily mart up to date as trips stream in.

    State is the per-day sums of the batch mart; each batch rounds them and
    stores them. Every run then joins the staged weather as it is now, so
    weather that arrives after the trips gets into the mart too.
    """
    sums = stage_trips(raw_trips(landed_stream)).groupBy("pickup_date").agg(*daily_sum_columns())
    days = _aggregate_stream(wh, sums, "streamed.daily_trips", finish_daily, "mart_daily_metrics")
    wh.replace_table(join_daily_weather(days, stg_weather), "streamed.mart_daily_metrics")
    return sort_by_date(wh.table("streamed.mart_daily_metrics"))


def _finish_hourly(batch: DataFrame) -> DataFrame:
    return batch.select(
        "pickup_hour",
        "time_of_day",
        "payment_method",
        F.expr(exact_ratio("_fare", "trips", 2)).alias("avg_fare"),
        "trips",
    )


def stream_hourly_breakdown(wh: Warehouse, landed_stream: DataFrame) -> DataFrame:
    """Mean staged fare and trips per (hour, time of day, payment method) as trips stream in."""
    sums = (
        stage_trips(raw_trips(landed_stream))
        .groupBy("pickup_hour", "time_of_day", "payment_method")
        .agg(F.sum(F.expr(scaled_long("fare_amount", 2))).alias("_fare"), F.count(F.lit(1)).alias("trips"))
    )
    out = _aggregate_stream(wh, sums, "hourly_payment_breakdown", _finish_hourly, "hourly_payment_breakdown")
    return out.orderBy("pickup_hour")


def stream_rejection_counts(wh: Warehouse, landed_stream: DataFrame) -> DataFrame:
    """Running kept and rejected row counts per (file month, reason)."""
    counts = (
        with_rejection_reason(landed_stream)
        .groupBy("file_month", F.coalesce("reason", F.lit(KEPT)).alias("reason"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return _aggregate_stream(wh, counts, "trip_rejection_summary", lambda b: b, "trip_rejection_summary")
