"""Runnable streaming jobs over a source folder; each returns its result table once caught up.

Each job streams the files present in the folder with ``availableNow`` and
returns the table it maintains. Run it again with the same warehouse and it
resumes from its checkpoint, processing only newly arrived files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmetrics.operators.staging import stage_weather
from cabmetrics.plans.source_folder import STREAMED_TRIP_FILES, SourceFolder
from cabmetrics.plans.warehouse import Warehouse
from cabmetrics.schemas import RAW_WEATHER_COLUMNS
from cabmetrics.sources.weather import weather_rows
from cabmetrics.streaming import trips, weather


def _trip_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return trips.trip_file_stream(spark, source_dir, STREAMED_TRIP_FILES)


def stream_load_raw_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append arriving trip files to raw.taxi_trips; return the table."""
    wh = Warehouse.for_job(spark, source_dir, "stream_load_raw_trips")
    return trips.stream_raw_trips(wh, _trip_stream(spark, source_dir))


def stream_mart_daily_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the daily mart as trips stream in; return it in date order."""
    wh = Warehouse.for_job(spark, source_dir, "stream_mart_daily_metrics")
    payloads = SourceFolder(spark, source_dir).weather_payloads()
    stg_weather = stage_weather(weather_rows(payloads).select(*RAW_WEATHER_COLUMNS))
    return trips.stream_mart(wh, _trip_stream(spark, source_dir), stg_weather)


def stream_hourly_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the hourly fare and trip breakdown as trip files stream in; return it."""
    wh = Warehouse.for_job(spark, source_dir, "stream_hourly_breakdown")
    return trips.stream_hourly_breakdown(wh, _trip_stream(spark, source_dir))


def stream_rejection_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running kept and rejected row counts per file month and reason; return them."""
    wh = Warehouse.for_job(spark, source_dir, "stream_rejection_counts")
    return trips.stream_rejection_counts(wh, _trip_stream(spark, source_dir))


def stream_weather_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land weather responses as they arrive, newest valid one per month; return the landed rows."""
    wh = Warehouse.for_job(spark, source_dir, "stream_weather_landing")
    stream = weather.payload_file_stream(spark, SourceFolder(spark, source_dir).weather_files)
    return weather.stream_weather_landing(wh, stream)
