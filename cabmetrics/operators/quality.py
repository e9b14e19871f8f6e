"""Data-quality profiles and checks on raw trips and weather.

Profiles are single global (or per-month) aggregates: partial aggregation in
every task, one tiny shuffle. Means and sums of stored doubles are taken
exactly on their decimal values (``DECIMAL(24, 6)``) and rounded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions.rounding import exact_decimal, exact_ratio, rounded_mean
from cabmetrics.functions.trips import LOAD_REASONS, PICKUP
from cabmetrics.operators.staging import with_rejection_reason
from cabmetrics.schemas import LANDED_TRIPS, RAW_TRIP_COLUMNS

KEPT = "kept"


def _round_decimal(dec_sql: str, places: int) -> str:
    """Round an exact decimal half away from zero (Spark's decimal HALF_UP) and return a double."""
    return f"CAST(round({dec_sql}, {places}) AS DOUBLE)"


def trip_profile_sums() -> list:
    """Aggregates of the raw trip table that its profile is finished from."""
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.min(PICKUP).alias("earliest_pickup"),
        F.max(PICKUP).alias("latest_pickup"),
        F.min("fare_amount").alias("_min_fare"),
        F.max("fare_amount").alias("_max_fare"),
        F.sum(F.expr(exact_decimal("fare_amount"))).alias("_fare_sum"),
        F.count("fare_amount").alias("_fare_n"),
        F.sum(F.expr(exact_decimal("tip_amount"))).alias("_tip_sum"),
        F.count("tip_amount").alias("_tip_n"),
        F.count_if(F.col("payment_type") == 1).alias("_card"),
    ]


def _trip_profile_finish(keys: list[str]) -> list:
    return [
        *keys,
        "total_rows",
        "earliest_pickup",
        "latest_pickup",
        F.expr(_round_decimal(exact_decimal("_min_fare"), 2)).alias("min_fare"),
        F.expr(_round_decimal(exact_decimal("_max_fare"), 2)).alias("max_fare"),
        F.expr(rounded_mean("_fare_sum", "_fare_n", 0, 2)).alias("avg_fare"),
        F.expr(rounded_mean("_tip_sum", "_tip_n", 0, 2)).alias("avg_tip"),
        F.expr(exact_ratio("_card", "total_rows", factor=100)).alias("pct_card_payments"),
    ]


def trip_profile(raw: DataFrame) -> DataFrame:
    """One-row profile of the raw trip table: size, pickup range, fares, tips, card share."""
    return finish_trip_profile(raw.agg(*trip_profile_sums()))


def finish_trip_profile(sums: DataFrame) -> DataFrame:
    """The trip profile from its sums, however they were taken."""
    return sums.select(*_trip_profile_finish([]))


def trip_profile_by_month(positive_landed: DataFrame) -> DataFrame:
    """The trip profile per landed file month, to spot a bad file before the models run."""
    return (
        positive_landed.groupBy("file_month")
        .agg(*trip_profile_sums())
        .select(*_trip_profile_finish(["file_month"]))
    )


def weather_profile(raw_weather: DataFrame) -> DataFrame:
    """One-row profile of raw weather: rows (a repeated date counts twice), range, mean high, rain."""
    return raw_weather.agg(
        F.count(F.lit(1)).alias("days"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.sum(F.expr(exact_decimal("temp_max_c"))).alias("_high_sum"),
        F.count("temp_max_c").alias("_high_n"),
        F.sum(F.expr(exact_decimal("precipitation"))).alias("_rain_sum"),
    ).select(
        "days",
        "start_date",
        "end_date",
        F.expr(rounded_mean("_high_sum", "_high_n", 0, 1)).alias("avg_high_c"),
        F.expr(_round_decimal("_rain_sum", 1)).alias("total_rain_mm"),
    )


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` where ``column`` is NULL (the failing rows of a not-null test)."""
    return df.where(F.col(column).isNull())


def check_not_null(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """One-row not-null data test: table, column, failure count, passed."""
    return not_null_result(df.agg(F.count_if(F.col(column).isNull()).alias("failures")), table_name, column)


def not_null_result(failures: DataFrame, table_name: str, column: str) -> DataFrame:
    """The result row of a not-null test from its number of ``failures``."""
    return failures.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def rejected_trips(landed: DataFrame) -> DataFrame:
    """Every landed row the raw load or the staging filter drops, with the first reason."""
    return (
        with_rejection_reason(landed)
        .where(F.col("reason").isNotNull())
        .select(
            *RAW_TRIP_COLUMNS,
            "file_month",
            F.when(F.col("reason").isin(LOAD_REASONS), "load").otherwise("staging").alias("stage"),
            "reason",
        )
    )


def rejection_summary(landed: DataFrame) -> DataFrame:
    """Rows per (file_month, reason), with 'kept' for rows that reach staging."""
    return (
        with_rejection_reason(landed)
        .groupBy("file_month", F.coalesce("reason", F.lit(KEPT)).alias("reason"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def stray_month_trips(landed: DataFrame) -> DataFrame:
    """Trips whose pickup month differs from their file's month, per (file, pickup) month."""
    return (
        landed.withColumn("pickup_month", F.date_format(PICKUP, "yyyy-MM"))
        .where(F.col("pickup_month") != F.col("file_month"))
        .groupBy("file_month", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )


def likely_repeated(rows: DataFrame) -> DataFrame:
    """All rows that occur at least twice, and few others.

    Counting hashes takes a fraction of the memory and shuffle that whole rows
    would. Hashes seen twice set bits in a table of at most 2^20 words, which is
    broadcast: its size is bounded however many rows are repeated.
    """
    row_hash = F.xxhash64(*rows.columns)
    word = F.shiftrightunsigned("_hash", 44)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_hash").bitwiseAND(63).cast("int"))
    repeated = rows.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    marked = repeated.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    likely = rows.withColumn("_hash", row_hash).join(F.broadcast(marked), word == F.col("_word"))
    return likely.where(F.col("_bits").bitwiseAND(bit) != 0).select(*rows.columns)


def repeated_trip_rows(landed: DataFrame) -> DataFrame:
    """Distinct landed rows that occur at least twice (NULL equals NULL), with their copies.

    Only rows that are likely to be repeated are grouped over all twenty
    columns; map-side partial aggregation folds copies inside each task before
    the shuffle, so one hot row stays cheap.
    """
    return (
        likely_repeated(landed.select(*LANDED_TRIPS.fieldNames()))
        .groupBy(*LANDED_TRIPS.fieldNames())
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def weather_date_conflicts(raw_weather: DataFrame) -> DataFrame:
    """Dates held more than once, with how many distinct value combinations they carry."""
    values = ["temp_max_c", "temp_min_c", "precipitation", "wind_speed", "weather_code", "weather_label"]
    versions = raw_weather.groupBy("date", *values).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("date")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
        .select("date", "rows", "versions", (F.col("versions") > 1).alias("conflicting"))
    )


def weather_coverage_gaps(stg_trips: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """Trip dates with no weather row ('missing') or several ('repeated')."""
    trips = stg_trips.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))
    weather = stg_weather.groupBy(F.col("weather_date").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("weather_rows")
    )
    joined = trips.join(weather, "pickup_date", "left").withColumn(
        "weather_rows", F.coalesce("weather_rows", F.lit(0)).cast("bigint")
    )
    return joined.where(F.col("weather_rows") != 1).select(
        "pickup_date",
        "weather_rows",
        F.when(F.col("weather_rows") == 0, "missing").otherwise("repeated").alias("status"),
        "trips",
    )


def weather_code_labels(raw_weather: DataFrame) -> DataFrame:
    """Every weather code (NULL included) with its label and how many rows carry it."""
    return raw_weather.groupBy("weather_code").agg(
        F.min("weather_label").alias("weather_label"), F.count(F.lit(1)).alias("days")
    )
