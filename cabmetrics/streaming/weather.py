"""Streaming weather landing: newest valid response per month wins, whatever the arrival order.

Responses are validated as they arrive (a stateless step). Invalid ones are
appended to the quarantine table. Valid ones feed a streaming ``max_by``
aggregate keyed by request start month, ordered by (requested_at,
payload_id): its state holds the current response of each month. In update
mode a micro-batch emits only the months whose current response changed, and
only those month partitions are replaced. An older response arriving late
changes no state, so it replaces nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.plans.warehouse import Warehouse
from cabmetrics.schemas import LANDED_WEATHER, WEATHER_PAYLOADS
from cabmetrics.sources.weather import decode_days, validate_payloads
from cabmetrics.streaming.trips import BYTES_PER_TRIGGER, _run

QUARANTINE_TABLE = "quarantine.weather_payloads"


def payload_file_stream(
    spark: SparkSession, pattern: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream stored weather responses from the files and folders that a path pattern matches."""
    return (
        spark.readStream.schema(WEATHER_PAYLOADS)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(pattern)
    )


def _land_changed_months(wh: Warehouse):
    def handle(batch: DataFrame, batch_id: int) -> None:
        chosen = batch.select(F.col("current.*"))
        rows = decode_days(validate_payloads(chosen).where("is_valid"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_month")
            .parquet(wh.weather_landing)
        )

    return handle


def stream_weather_landing(wh: Warehouse, payload_stream: DataFrame) -> DataFrame:
    """Land decoded weather by request start month as responses arrive; return the landed rows."""
    validated = validate_payloads(payload_stream)
    _run(
        validated.where(~F.col("is_valid"))
        .select("payload_id", "start_month", "requested_at", "http_status", "reason")
        .writeStream.format("parquet")
        .option("path", wh.path(f"streamed.{QUARANTINE_TABLE}"))
        .option("checkpointLocation", wh.stream_checkpoint("weather_quarantine"))
        .outputMode("append"),
        "weather_quarantine",
    )
    current = (
        validated.where("is_valid")
        .groupBy("start_month")
        .agg(
            F.max_by(
                F.struct(*WEATHER_PAYLOADS.fieldNames()),
                F.struct("requested_at", "payload_id"),
            ).alias("current")
        )
    )
    _run(
        current.writeStream.outputMode("update")
        .option("checkpointLocation", wh.stream_checkpoint("weather_landing"))
        .foreachBatch(_land_changed_months(wh)),
        "weather_landing",
    )
    return wh.spark.read.schema(LANDED_WEATHER).parquet(wh.weather_landing)
