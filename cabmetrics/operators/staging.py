"""Staging: cleaned trips and weather.

Both are narrow transformations (filter + projection) with no shuffle, so a
staged relation is as cheap as the scan under it. The same SQL definitions
back the DataFrame functions and the named staging views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.functions.trips import (
    EPOCH_COLUMNS,
    OUTLIER_FILTER,
    TRIP_SECONDS,
    calendar_date,
    rejection_reason_sql,
    staged_select_list,
)
from cabmetrics.functions.weather import staged_weather_select_list


def with_trip_seconds(raw: DataFrame) -> DataFrame:
    """Add the per-row epoch helpers and the trip length they give."""
    timed = raw.selectExpr("*", *[f"{sql} AS {name}" for name, sql in EPOCH_COLUMNS])
    return timed.withColumn("trip_seconds", F.expr(TRIP_SECONDS))


def stage_trips(raw: DataFrame) -> DataFrame:
    """Clean raw trips: drop outliers, then derive the fifteen staged columns.

    The bounds apply to unrounded values (a fare of 2.499 is dropped) and the
    trip length is whole seconds after cutting fractions off both timestamps.
    Repeated rows stay.
    """
    return with_trip_seconds(raw).where(F.expr(OUTLIER_FILTER)).selectExpr(*staged_select_list())


def kept_trips(positive_landed: DataFrame) -> DataFrame:
    """The landed rows behind the staged trips, all columns, with their epoch seconds.

    Takes landed rows that passed the load filter (the raw table drops zones
    and file months, so questions about them start one step earlier).
    """
    return with_trip_seconds(positive_landed).where(F.expr(OUTLIER_FILTER))


def stage_trips_with_zone(positive_landed: DataFrame) -> DataFrame:
    """Staged pickup date of every kept trip, with its pickup zone."""
    return kept_trips(positive_landed).selectExpr(
        f"{calendar_date('pickup_s')} AS pickup_date", "PULocationID AS pickup_zone"
    )


def trip_features(raw: DataFrame) -> DataFrame:
    """Every staged column for every raw row, plus whether it passes the outlier filter."""
    return with_trip_seconds(raw).selectExpr(
        *staged_select_list(), f"coalesce({OUTLIER_FILTER}, false) AS passes_filters"
    )


def with_rejection_reason(landed: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing load or staging check, NULL for kept rows."""
    return with_trip_seconds(landed).withColumn("reason", F.expr(rejection_reason_sql()))


def stage_weather(raw_weather: DataFrame) -> DataFrame:
    """Clean raw weather: rename, round, average temperatures, flag bad days.

    One row per input row; repeated dates stay repeated.
    """
    return raw_weather.selectExpr(*staged_weather_select_list())


def staging_trips_sql(raw_table: str) -> str:
    """SQL text of the trip staging view over ``raw_table``."""
    select_list = ",\n  ".join(staged_select_list())
    epochs = ", ".join(f"{sql} AS {name}" for name, sql in EPOCH_COLUMNS)
    return (
        f"SELECT\n  {select_list}\n"
        f"FROM (SELECT *, {TRIP_SECONDS} AS trip_seconds FROM (SELECT *, {epochs} FROM {raw_table}))\n"
        f"WHERE {OUTLIER_FILTER}"
    )


def staging_weather_sql(raw_table: str) -> str:
    """SQL text of the weather staging view over ``raw_table``."""
    select_list = ",\n  ".join(staged_weather_select_list())
    return f"SELECT\n  {select_list}\nFROM {raw_table}"


def publish_trip_view(spark: SparkSession, raw_trips_table: str, trips_view: str) -> None:
    """Create the trip staging view as a SQL view over the raw table.

    A SQL view stores its query text and is resolved again on every read, so
    it always reflects the raw table, also after the table is replaced.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {trips_view} AS {staging_trips_sql(raw_trips_table)}")


def publish_weather_view(spark: SparkSession, raw_weather_table: str, weather_view: str) -> None:
    """Create the weather staging view, in the same way."""
    spark.sql(f"CREATE OR REPLACE VIEW {weather_view} AS {staging_weather_sql(raw_weather_table)}")
