"""Demand over time and place: weather impact per day, cabs on the road, zone balance.

Trips are reduced to counts per day, moment or zone before anything else, so a
date or zone that holds a large share of all trips ends up as few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.functions.trips import hour_of_day, wall_clock_seconds
from cabmetrics.operators.insights import BAD, FAIR, date_cohorts
from cabmetrics.operators.joins import broadcast_if_bounded

#: How far from a bad day its comparable fair days may lie.
COMPARABLE_DAYS = 28

_SECOND = 1_000_000
_MINUTE = 60 * _SECOND
_DAY = 86_400 * _SECOND


def bad_weather_day_impact(stg_trips: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """Per bad day: its trips against the mean of near fair days on the same weekday.

    Fair days count up to ``COMPARABLE_DAYS`` before and after. Without any,
    the expectation and what follows from it are NULL.
    """
    daily = stg_trips.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))
    days = daily.join(broadcast_if_bounded(date_cohorts(stg_weather)), "pickup_date")
    # One window per weekday over day rows: no join of days with days.
    near = (
        Window.partitionBy(F.dayofweek("pickup_date"))
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-COMPARABLE_DAYS, COMPARABLE_DAYS)
    )
    fair_trips = F.when(F.col("cohort") == FAIR, F.col("trips"))
    compared = days.select(
        "pickup_date",
        "cohort",
        "trips",
        F.count(fair_trips).over(near).alias("comparable_days"),
        F.sum(fair_trips).over(near).alias("_fair"),
    ).where(F.col("cohort") == BAD)
    expected = F.col("_fair") / F.col("comparable_days")
    return compared.select(
        "pickup_date",
        "trips",
        "comparable_days",
        F.when(F.col("comparable_days") > 0, expected).alias("expected_trips"),
    ).select(
        "*",
        (F.col("trips") - F.col("expected_trips")).alias("extra_trips"),
        ((F.col("trips") - F.col("expected_trips")) / F.col("expected_trips") * 100).alias("uplift_pct"),
    )


def _microseconds(timestamp: str) -> str:
    """Wall-clock microseconds since 1970 of a zone-less timestamp."""
    fraction = f"CAST(extract(SECOND FROM {timestamp}) % 1 * {_SECOND} AS BIGINT)"
    return f"({wall_clock_seconds(timestamp)} * {_SECOND} + {fraction})"


def peak_trips_on_road(stg_trips: DataFrame) -> DataFrame:
    """Per calendar date: the most trips under way at once, when that first was so, and all hours driven.

    Trips are cut at midnight. Their starts and ends become changes of the
    number under way, summed per moment. A running sum within each minute and
    one over a date's minutes then give the peak, so no task orders the
    moments of a whole date.
    """
    spans = stg_trips.selectExpr(f"{_microseconds('pickup_at')} AS start", f"{_microseconds('dropoff_at')} AS stop")
    days = f"explode(sequence(CAST(floor(start / {_DAY}D) AS BIGINT), CAST(floor((stop - 1) / {_DAY}D) AS BIGINT))) AS day"
    pieces = spans.selectExpr("start", "stop", days).selectExpr(
        "day", f"greatest(start - day * {_DAY}, 0L) AS start", f"least(stop - day * {_DAY}, {_DAY}L) AS stop"
    )
    changes = pieces.selectExpr(
        "day", "stack(2, start, 1L, stop - start, stop, -1L, 0L) AS (moment, change, driven)"
    )
    moments = changes.groupBy("day", "moment").agg(F.sum("change").alias("change"), F.sum("driven").alias("driven"))
    moments = moments.withColumn("minute", F.expr(f"moment div {_MINUTE}"))
    in_minute = Window.partitionBy("day", "minute").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    # At the end of a date all trips are cut, so its last moment starts nothing and can't be a peak.
    minutes = (
        moments.withColumn("level", F.sum("change").over(in_minute))
        .groupBy("day", "minute")
        .agg(
            F.sum("change").alias("change"),
            F.max(F.struct("level", (-F.col("moment")).alias("earlier"))).alias("top"),
            F.sum(F.col("driven").cast("decimal(38,0)")).alias("driven"),
        )
    )
    before = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    level = F.col("top.level") + F.coalesce(F.sum("change").over(before), F.lit(0))
    peaks = (
        minutes.select("day", "driven", F.struct(level.alias("trips"), "top.earlier").alias("peak"))
        .groupBy("day")
        .agg(F.max("peak").alias("peak"), F.sum("driven").alias("driven"))
    )
    return peaks.selectExpr(
        "date_from_unix_date(CAST(day AS INT)) AS date",
        "peak.trips AS peak_trips",
        "CAST(date_from_unix_date(CAST(day AS INT)) AS TIMESTAMP_NTZ)"
        f" + make_dt_interval(0, 0, 0, CAST(-peak.earlier AS DECIMAL(18,0)) / {_SECOND}) AS peak_at",
        f"CAST(driven AS DOUBLE) / {3600 * _SECOND}D AS driven_hours",
    )


def zone_hour_balance(trips: DataFrame) -> DataFrame:
    """Per zone and hour of day: trips that start, trips that end, and the difference.

    ``trips`` has ``PULocationID``, ``DOLocationID``, ``pickup_s`` and
    ``dropoff_s`` (see ``operators.staging.kept_trips``).
    """
    ends = trips.selectExpr(
        f"stack(2, PULocationID, CAST({hour_of_day('pickup_s')} AS BIGINT), 1L, 0L, "
        f"DOLocationID, CAST({hour_of_day('dropoff_s')} AS BIGINT), 0L, 1L) AS (zone, hour, departed, arrived)"
    )
    return (
        ends.groupBy("zone", "hour")
        .agg(F.sum("departed").alias("departures"), F.sum("arrived").alias("arrivals"))
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )
