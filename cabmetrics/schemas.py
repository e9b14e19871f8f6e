"""Column layouts of every relation the jobs read or write."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# A monthly trip file as delivered, plus the month of the file it came in.
# Older files store passenger_count and RatecodeID as integers and lack
# airport_fee; readers cast every file to this layout by column name.
LANDED_TRIPS = _schema(
    ("VendorID", LongType()),
    ("tpep_pickup_datetime", TimestampNTZType()),
    ("tpep_dropoff_datetime", TimestampNTZType()),
    ("passenger_count", DoubleType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", DoubleType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", LongType()),
    ("DOLocationID", LongType()),
    ("payment_type", LongType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("airport_fee", DoubleType()),
    ("file_month", StringType()),
)

# Physical layout of the older monthly files: integer passenger_count and
# RatecodeID, no airport_fee.
LEGACY_TRIP_FILE = StructType(
    [
        StructField(f.name, LongType() if f.name in ("passenger_count", "RatecodeID") else f.dataType, True)
        for f in LANDED_TRIPS.fields
        if f.name != "airport_fee"
    ]
)

# raw.taxi_trips: the thirteen columns the load keeps.
RAW_TRIP_COLUMNS = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "RatecodeID",
]
RAW_TRIPS = StructType([LANDED_TRIPS[name] for name in RAW_TRIP_COLUMNS])

WEATHER_PAYLOADS = _schema(
    ("payload_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("start_date", StringType()),
    ("end_date", StringType()),
    ("http_status", LongType()),
    ("body", StringType()),
)

# Landed weather rows: one per day of a chosen payload, keyed by the month the
# request started in.
LANDED_WEATHER = _schema(
    ("date", DateType()),
    ("temp_max_c", DoubleType()),
    ("temp_min_c", DoubleType()),
    ("precipitation", DoubleType()),
    ("wind_speed", DoubleType()),
    ("weather_code", LongType()),
    ("weather_label", StringType()),
    ("file_month", StringType()),
)
RAW_WEATHER_COLUMNS = [f.name for f in LANDED_WEATHER.fields if f.name != "file_month"]

INGEST_LOG = _schema(
    ("run_id", LongType()),
    ("dataset", StringType()),
    ("file_month", StringType()),
    ("file_name", StringType()),
    ("status", StringType()),
    ("started_at", TimestampNTZType()),
    ("finished_at", TimestampNTZType()),
    ("message", StringType()),
)

LANDED_FILES = _schema(
    ("file_id", LongType()),
    ("run_id", LongType()),
    ("file_name", StringType()),
    ("row_count", LongType()),
    ("written_at", TimestampNTZType()),
)

STG_TRIPS = _schema(
    ("pickup_at", TimestampNTZType()),
    ("dropoff_at", TimestampNTZType()),
    ("pickup_date", DateType()),
    ("pickup_hour", LongType()),
    ("day_of_week", LongType()),
    ("passenger_count", DoubleType()),
    ("trip_distance_miles", DoubleType()),
    ("trip_duration_minutes", DoubleType()),
    ("fare_amount", DoubleType()),
    ("tip_amount", DoubleType()),
    ("total_amount", DoubleType()),
    ("tip_pct", DoubleType()),
    ("avg_speed_mph", DoubleType()),
    ("payment_method", StringType()),
    ("time_of_day", StringType()),
)

STG_WEATHER = _schema(
    ("weather_date", DateType()),
    ("temp_max_c", DoubleType()),
    ("temp_min_c", DoubleType()),
    ("temp_avg_c", DoubleType()),
    ("precipitation_mm", DoubleType()),
    ("wind_speed_kmh", DoubleType()),
    ("weather_label", StringType()),
    ("is_bad_weather_day", BooleanType()),
)

MART_DAILY_METRICS = _schema(
    ("pickup_date", DateType()),
    ("total_trips", LongType()),
    ("total_passengers", DoubleType()),
    ("total_revenue", DoubleType()),
    ("avg_fare", DoubleType()),
    ("avg_tip_pct", DoubleType()),
    ("avg_distance_miles", DoubleType()),
    ("avg_duration_min", DoubleType()),
    ("avg_speed_mph", DoubleType()),
    ("pct_card_payments", DoubleType()),
    ("morning_rush_trips", LongType()),
    ("evening_rush_trips", LongType()),
    ("night_trips", LongType()),
    ("temp_avg_c", DoubleType()),
    ("temp_max_c", DoubleType()),
    ("temp_min_c", DoubleType()),
    ("precipitation_mm", DoubleType()),
    ("wind_speed_kmh", DoubleType()),
    ("weather_label", StringType()),
    ("is_bad_weather_day", BooleanType()),
    ("bad_weather_revenue", DoubleType()),
)
MART_COLUMNS = MART_DAILY_METRICS.fieldNames()
