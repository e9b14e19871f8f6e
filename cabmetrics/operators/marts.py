"""The daily KPI mart: trips aggregated per pickup date, joined to that day's weather.

Plan shape: staged trips -> partial HashAggregate per task -> one shuffle of
partial sums keyed by pickup_date -> final aggregate -> join with the
day-bounded weather side (broadcast after a size check) -> sort. Partial
aggregation leaves one row per day per task, so a pickup date that holds a
large share of all trips causes no skew.

Sums are kept as exact integers (values times 10^places) and rounded once at
the end, so results do not depend on how partitions are merged. The sums are
all mergeable, which is what lets the streaming mart keep them as state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions.rounding import rounded_mean, scaled_long
from cabmetrics.functions.trips import CARD_PAYMENT
from cabmetrics.operators.joins import broadcast_if_bounded
from cabmetrics.schemas import MART_COLUMNS

# Day parts the mart counts; midday and late night have no column.
MART_DAY_PARTS = [
    ("morning_rush_trips", "Morning rush"),
    ("evening_rush_trips", "Evening rush"),
    ("night_trips", "Night"),
]

WEATHER_COLUMNS = [
    "temp_avg_c",
    "temp_max_c",
    "temp_min_c",
    "precipitation_mm",
    "wind_speed_kmh",
    "weather_label",
    "is_bad_weather_day",
]


def daily_sum_columns() -> list:
    """Mergeable per-day aggregates of staged trips (counts and scaled integer sums)."""
    cols = [
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("passenger_count").alias("total_passengers"),
        F.sum(F.expr(scaled_long("total_amount", 2))).alias("revenue_cents"),
        F.sum(F.expr(scaled_long("tip_pct", 1))).alias("tip_pct_tenths"),
        F.count("tip_pct").alias("tip_pct_n"),
        F.sum(F.expr(scaled_long("trip_distance_miles", 2))).alias("distance_hundredths"),
        F.sum(F.expr(scaled_long("trip_duration_minutes", 2))).alias("duration_hundredths"),
        F.sum(F.expr(scaled_long("avg_speed_mph", 1))).alias("speed_tenths"),
        F.count("avg_speed_mph").alias("speed_n"),
        F.count_if(F.col("payment_method") == CARD_PAYMENT).alias("card_trips"),
    ]
    cols += [F.count_if(F.col("time_of_day") == part).alias(name) for name, part in MART_DAY_PARTS]
    return cols


def daily_sums(stg_trips: DataFrame) -> DataFrame:
    """Per pickup date, the mergeable sums the mart is finished from."""
    return stg_trips.groupBy("pickup_date").agg(*daily_sum_columns())


def finish_daily(sums: DataFrame) -> DataFrame:
    """Turn per-day sums into the rounded daily KPI columns.

    Distance and duration are never NULL after staging, so their means divide
    by the trip count; tip share and speed may be NULL and divide by their own
    non-NULL counts.
    """
    return sums.select(
        "pickup_date",
        "total_trips",
        "total_passengers",
        F.expr("CAST(revenue_cents AS DOUBLE) / 100D").alias("total_revenue"),
        F.expr(rounded_mean("revenue_cents", "total_trips", 2, 2)).alias("avg_fare"),
        F.expr(rounded_mean("tip_pct_tenths", "tip_pct_n", 1, 1)).alias("avg_tip_pct"),
        F.expr(rounded_mean("distance_hundredths", "total_trips", 2, 2)).alias("avg_distance_miles"),
        F.expr(rounded_mean("duration_hundredths", "total_trips", 2, 1)).alias("avg_duration_min"),
        F.expr(rounded_mean("speed_tenths", "speed_n", 1, 1)).alias("avg_speed_mph"),
        F.expr(rounded_mean("card_trips * 100", "total_trips", 0, 1)).alias("pct_card_payments"),
        *[name for name, _ in MART_DAY_PARTS],
    )


#: Mart columns that come from trips alone.
TRIP_FIGURES = MART_COLUMNS[: MART_COLUMNS.index(WEATHER_COLUMNS[0])]


def join_daily_weather(daily: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """Left-join daily KPIs to staged weather on the date.

    Each matching weather row gives one output row, so a date that the weather
    holds twice is repeated; a day without weather gets NULL weather columns.
    Weather days without trips do not appear.
    """
    weather = broadcast_if_bounded(stg_weather.select("weather_date", *WEATHER_COLUMNS))
    joined = daily.join(weather, daily["pickup_date"] == weather["weather_date"], "left")
    return joined.select(
        *[c for c in daily.columns],
        *WEATHER_COLUMNS,
        F.when(F.col("is_bad_weather_day"), F.col("total_revenue")).alias("bad_weather_revenue"),
    ).select(*MART_COLUMNS)


def build_mart(stg_trips: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """The daily KPI mart (unsorted); see ``sort_by_date`` for presentation order."""
    return join_daily_weather(finish_daily(daily_sums(stg_trips)), stg_weather)


def sort_by_date(mart: DataFrame) -> DataFrame:
    """The mart in pickup_date order, as readers expect it."""
    return mart.orderBy("pickup_date")


def one_sorted_partition(mart: DataFrame) -> DataFrame:
    """The day-grain mart in one partition, sorted by date, for writing as one ordered file.

    ``repartition(1)`` moves only the finished day rows (the aggregation
    before it stays parallel, unlike ``coalesce(1)``), and sorting inside the
    single partition needs no range-partition sampling pass.
    """
    return mart.repartition(1).sortWithinPartitions("pickup_date")
