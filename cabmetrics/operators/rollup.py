"""Sums of trips per file month, day, hour and payment method.

All of them add up exactly, so daily and hourly figures come from these few rows
instead of from trips, and a new or corrected file month only replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions.rounding import exact_ratio, scaled_long
from cabmetrics.functions.trips import CARD_PAYMENT, staged_select_list, time_of_day_sql
from cabmetrics.operators.marts import MART_DAY_PARTS
from cabmetrics.operators.staging import kept_trips
from cabmetrics.sources.trips import positive_trips

ROLLUP_KEYS = ["file_month", "pickup_date", "pickup_hour", "payment_method"]

#: Stored sum, the staged column it adds up, and the decimals of that column.
SCALED_SUMS = [
    ("fare_cents", "fare_amount", 2),
    ("revenue_cents", "total_amount", 2),
    ("distance_hundredths", "trip_distance_miles", 2),
    ("duration_hundredths", "trip_duration_minutes", 2),
    ("speed_tenths", "avg_speed_mph", 1),
    ("tip_pct_tenths", "tip_pct", 1),
]
COUNTS = ["total_trips", "total_passengers", "tip_pct_n", "speed_n"]


def roll_up_trips(landed: DataFrame) -> DataFrame:
    """Sums of the trips that staging keeps; sums are whole numbers of cents, tenths or hundredths."""
    staged = kept_trips(positive_trips(landed)).selectExpr("file_month", *staged_select_list())
    return staged.groupBy(*ROLLUP_KEYS).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("passenger_count").alias("total_passengers"),
        F.count("tip_pct").alias("tip_pct_n"),
        F.count("avg_speed_mph").alias("speed_n"),
        *[F.coalesce(F.sum(F.expr(scaled_long(column, places))), F.lit(0)).alias(name) for name, column, places in SCALED_SUMS],
    )


def rollup_figures(rollup: DataFrame) -> DataFrame:
    """The stored sums in their own units."""
    names = ["fares", "revenue", "miles", "minutes", "speeds", "tip_pcts"]
    sums = [(F.col(stored) / F.lit(10.0**places)).alias(name) for name, (stored, _, places) in zip(names, SCALED_SUMS)]
    return rollup.select(
        *ROLLUP_KEYS, F.col("total_trips").alias("trips"), F.col("total_passengers").alias("passengers"), *sums, F.col("tip_pct_n").alias("tip_pct_trips")
    )


def daily_sums_of(rollup: DataFrame) -> DataFrame:
    """The per-day sums that the daily mart is finished from."""
    trips = F.col("total_trips")
    return (
        rollup.withColumn("time_of_day", F.expr(time_of_day_sql("pickup_hour")))
        .groupBy("pickup_date")
        .agg(
            *[F.sum(name).alias(name) for name in (*COUNTS, *(name for name, _, _ in SCALED_SUMS))],
            F.sum(F.when(F.col("payment_method") == CARD_PAYMENT, trips).otherwise(0)).alias("card_trips"),
            *[F.sum(F.when(F.col("time_of_day") == part, trips).otherwise(0)).alias(name) for name, part in MART_DAY_PARTS],
        )
    )


def hourly_breakdown_of(rollup: DataFrame) -> DataFrame:
    """Mean staged fare and trips per pickup hour, time of day and payment method."""
    sums = rollup.groupBy("pickup_hour", F.expr(time_of_day_sql("pickup_hour")).alias("time_of_day"), "payment_method").agg(
        F.sum("fare_cents").alias("fare_cents"), F.sum("total_trips").alias("trips")
    )
    average = F.expr(exact_ratio("fare_cents", "trips", 2)).alias("avg_fare")
    return sums.select("pickup_hour", "time_of_day", "payment_method", average, "trips").orderBy("pickup_hour")
