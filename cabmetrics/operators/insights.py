"""Answers drawn from the mart and staged trips: KPIs, cohorts, breakdowns, trends.

Mart-based functions read a day-grain table (one row per pickup date, more
when a weather date repeats), so they are small global aggregates. Trip-based
breakdowns aggregate staged trips down to (date, key) partial sums first and
only then join day-grain data, so no trip-level row crosses a join.

"Exact" means: values with ``d`` decimals are summed as integers scaled by
``10^d`` and divided once, giving the double nearest the exact mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.functions.rounding import exact_ratio, scaled_long
from cabmetrics.operators.joins import broadcast_if_bounded

BAD = "bad"
FAIR = "fair"


def _ssum(column: str, places: int, alias: str):
    return F.sum(F.expr(scaled_long(column, places))).alias(alias)


# ---------------------------------------------------------------- cohorts


def weather_cohorts(mart: DataFrame) -> DataFrame:
    """Mart rows split into 'bad' and 'fair' days; days without weather are in neither."""
    return mart.where(F.col("is_bad_weather_day").isNotNull()).select(
        "pickup_date",
        "total_trips",
        "total_revenue",
        F.when(F.col("is_bad_weather_day"), BAD).otherwise(FAIR).alias("cohort"),
    )


def date_cohorts(stg_weather: DataFrame) -> DataFrame:
    """Per weather date: 'bad' if any of its weather rows is a bad day, else 'fair'."""
    return stg_weather.groupBy(F.col("weather_date").alias("pickup_date")).agg(
        F.when(F.bool_or("is_bad_weather_day"), BAD).otherwise(FAIR).alias("cohort")
    )


def trips_with_cohort(stg_trips: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """Staged trips tagged with their date's cohort; trips on dates without weather drop out.

    The cohort side has one row per weather date, so it is broadcast after a
    size check and the trip side is never shuffled for the join.
    """
    cohorts = broadcast_if_bounded(date_cohorts(stg_weather))
    return stg_trips.join(cohorts, "pickup_date", "inner")


def weather_demand_uplift(mart: DataFrame) -> DataFrame:
    """Mean trips per fair and per bad day, and the relative difference in percent."""
    flag = F.col("is_bad_weather_day")
    sums = mart.agg(
        F.sum(F.when(~flag, F.col("total_trips"))).alias("good_sum"),
        F.count_if(~flag).alias("good_n"),
        F.sum(F.when(flag, F.col("total_trips"))).alias("bad_sum"),
        F.count_if(flag).alias("bad_n"),
    )
    delta = (
        "CASE WHEN good_n = 0 OR bad_n = 0 OR good_sum = 0 THEN NULL ELSE "
        "CAST((bad_sum * good_n - good_sum * bad_n) * 100 AS DOUBLE) / CAST(bad_n * good_sum AS DOUBLE) END"
    )
    return sums.select(
        F.expr(exact_ratio("good_sum", "good_n")).alias("avg_good"),
        F.expr(exact_ratio("bad_sum", "bad_n")).alias("avg_bad"),
        F.expr(delta).alias("delta_pct"),
    )


def _at_index(idx: str):
    """Value at 0-based sorted position ``idx`` of a cohort, from value-count runs."""
    return F.max(F.when((F.col("_start") <= F.expr(idx)) & (F.expr(idx) <= F.col("_end")), F.col("v")))


def cohort_box_stats(cohorts: DataFrame) -> DataFrame:
    """Box-plot numbers of daily trip counts per cohort (see ``box_stats``)."""
    return box_stats(cohorts, "cohort")


def box_stats(rows: DataFrame, group: str, value: str = "total_trips") -> DataFrame:
    """Box-plot numbers of ``value`` per ``group``: quartiles, whiskers, outliers.

    Quantile p sits at position ``p*n - 0.5`` (clamped to ``0..n-1``) of the
    sorted values, interpolated linearly; whiskers are the extreme values
    inside the 1.5 x IQR fences. Values are first reduced to (value, count)
    runs, so the per-group windows see distinct values only (at most one per
    day for daily counts). Windows and the final aggregate share one
    partitioning by group: one shuffle, no join.
    """
    runs = rows.groupBy(F.col(group).alias("_g"), F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    ordered = Window.partitionBy("_g").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("_g")
    runs = (
        runs.withColumn("_end", F.sum("c").over(ordered) - 1)
        .withColumn("_start", F.col("_end") - F.col("c") + 1)
        .withColumn("_n", F.sum("c").over(whole))
    )
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = f"least(greatest({p}D * _n - 0.5D, 0D), CAST(_n - 1 AS DOUBLE))"
        lo = _at_index(f"CAST(floor({pos}) AS BIGINT)").over(whole)
        hi = _at_index(f"CAST(ceil({pos}) AS BIGINT)").over(whole)
        frac = F.expr(f"{pos} - floor({pos})")
        runs = runs.withColumn(name, lo + frac * (hi - lo))
    iqr = F.col("q3") - F.col("q1")
    inside = (F.col("v") >= F.col("q1") - 1.5 * iqr) & (F.col("v") <= F.col("q3") + 1.5 * iqr)
    return runs.groupBy("_g").agg(
        F.sum("c").cast("bigint").alias("n_days"),
        F.min("v").alias("min_trips"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.max("v").alias("max_trips"),
        F.sum(F.when(~inside, F.col("c")).otherwise(0)).cast("bigint").alias("n_outliers"),
    ).withColumnRenamed("_g", group)


def weather_label_box_stats(mart: DataFrame) -> DataFrame:
    """Box-plot numbers of daily trip counts per weather label (mart rows with a label)."""
    return box_stats(mart.where(F.col("weather_label").isNotNull()), "weather_label")


def hourly_weather_uplift(stg_trips: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """Per pickup hour: mean trips per fair and per bad day, and the relative difference.

    A cohort's days are the dates with weather and at least one staged trip;
    an hour with no trip on some of them counts zero there. Trips are reduced
    to (date, hour) counts before the day-grain cohort join.
    """
    return _weather_uplift_by(stg_trips, stg_weather, "pickup_hour")


def zone_weather_uplift(zoned_trips: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """Per pickup zone: mean trips per fair and per bad day, and the relative difference.

    ``zoned_trips`` are staged trips that keep their pickup zone (see
    ``operators.staging.stage_trips_with_zone``). Days are counted as in
    ``hourly_weather_uplift``; a zone with no trip on a day counts zero there.
    """
    return _weather_uplift_by(zoned_trips, stg_weather, "pickup_zone")


def _weather_uplift_by(trips: DataFrame, stg_weather: DataFrame, key: str) -> DataFrame:
    per_key = trips.groupBy("pickup_date", key).agg(F.count(F.lit(1)).alias("_trips"))
    cohorts = broadcast_if_bounded(date_cohorts(stg_weather))
    tagged = per_key.join(cohorts, "pickup_date", "inner")
    # Each date counts once, with its first key; the few keys then add up the days of all of them.
    first = F.row_number().over(Window.partitionBy("pickup_date").orderBy(key)) == 1
    sums = (
        tagged.withColumn("_first", first)
        .groupBy(key)
        .agg(
            F.sum(F.when(F.col("cohort") == FAIR, F.col("_trips")).otherwise(0)).alias("_fair"),
            F.sum(F.when(F.col("cohort") == BAD, F.col("_trips")).otherwise(0)).alias("_bad"),
            F.count_if(F.col("_first") & (F.col("cohort") == FAIR)).alias("_fair_first"),
            F.count_if(F.col("_first") & (F.col("cohort") == BAD)).alias("_bad_first"),
        )
    )
    every_key = Window.partitionBy()
    delta = (
        "CASE WHEN fair_days = 0 OR bad_days = 0 OR _fair = 0 THEN NULL ELSE "
        "CAST((_bad * fair_days - _fair * bad_days) * 100 AS DOUBLE) / CAST(bad_days * _fair AS DOUBLE) END"
    )
    return (
        sums.withColumn("fair_days", F.sum("_fair_first").over(every_key))
        .withColumn("bad_days", F.sum("_bad_first").over(every_key))
        .select(
            key,
            "fair_days",
            "bad_days",
            F.expr(exact_ratio("_fair", "fair_days")).alias("avg_trips_fair"),
            F.expr(exact_ratio("_bad", "bad_days")).alias("avg_trips_bad"),
            F.expr(delta).alias("delta_pct"),
        )
        .orderBy(key)
    )


def headline_kpis(mart: DataFrame) -> DataFrame:
    """Total trips and revenue, and unweighted means of daily fare, tip share and card share."""
    return mart.agg(
        F.sum("total_trips").alias("total_trips"),
        _ssum("total_revenue", 2, "_rev"),
        _ssum("avg_fare", 2, "_fare"),
        F.count("avg_fare").alias("_fare_n"),
        _ssum("avg_tip_pct", 1, "_tip"),
        F.count("avg_tip_pct").alias("_tip_n"),
        _ssum("pct_card_payments", 1, "_card"),
        F.count("pct_card_payments").alias("_card_n"),
        F.count(F.lit(1)).alias("_rows"),
    ).select(
        "total_trips",
        F.expr("CASE WHEN _rows = 0 THEN NULL ELSE CAST(_rev AS DOUBLE) / 100D END").alias("total_revenue"),
        F.expr(exact_ratio("_fare", "_fare_n", 2)).alias("avg_fare"),
        F.expr(exact_ratio("_tip", "_tip_n", 1)).alias("avg_tip_pct"),
        F.expr(exact_ratio("_card", "_card_n", 1)).alias("pct_card_payments"),
    )


def daypart_averages(mart: DataFrame) -> DataFrame:
    """Mean daily morning-rush, evening-rush and night trips as three labelled rows."""
    parts = [("Morning rush", "morning_rush_trips"), ("Evening rush", "evening_rush_trips"), ("Night", "night_trips")]
    sums = mart.agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for _, c in parts]
    )
    means = sums.select(*[F.expr(exact_ratio(c, "_n")).alias(label) for label, c in parts])
    return means.unpivot([], [label for label, _ in parts], "period", "avg_trips")


def bad_weather_revenue_share(mart: DataFrame) -> DataFrame:
    """Share of all mart revenue earned on bad-weather days."""
    return mart.agg(
        F.count_if(F.col("is_bad_weather_day")).alias("bad_days"),
        F.coalesce(F.sum(F.expr(scaled_long("bad_weather_revenue", 2))), F.lit(0)).alias("_bad"),
        F.sum(F.expr(scaled_long("total_revenue", 2))).alias("_total"),
    ).select(
        "bad_days",
        F.expr("CAST(_bad AS DOUBLE) / 100D").alias("bad_revenue"),
        F.expr("CAST(_total AS DOUBLE) / 100D").alias("total_revenue"),
        F.expr(exact_ratio("_bad", "_total", factor=100)).alias("share_pct"),
    )


def weather_label_demand(mart: DataFrame) -> DataFrame:
    """Days, mean trips and mean revenue per day for each weather label."""
    return (
        mart.where(F.col("weather_label").isNotNull())
        .groupBy("weather_label")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("total_trips").alias("_trips"),
            _ssum("total_revenue", 2, "_rev"),
        )
        .select(
            "weather_label",
            "days",
            F.expr(exact_ratio("_trips", "days")).alias("avg_trips"),
            F.expr(exact_ratio("_rev", "days", 2)).alias("avg_revenue"),
        )
    )


def precipitation_vs_demand(mart: DataFrame) -> DataFrame:
    """Per-day points: precipitation against trips, with label, revenue, fare and temperature."""
    return mart.select(
        "pickup_date", "precipitation_mm", "total_trips", "weather_label", "total_revenue", "avg_fare", "temp_avg_c"
    )


def revenue_trend(mart: DataFrame) -> DataFrame:
    """Daily revenue and trips, marked by bad-weather days, in date order."""
    return mart.select("pickup_date", "total_revenue", "total_trips", "is_bad_weather_day").orderBy("pickup_date")


def card_share_trend(mart: DataFrame) -> DataFrame:
    """Daily card-payment share in date order."""
    return mart.select("pickup_date", "pct_card_payments").orderBy("pickup_date")


# Precipitation bands (mm, lower bound inclusive, upper exclusive; None is
# open-ended) used to ask the weather question with more than two cohorts.
PRECIPITATION_BANDS = [
    ("dry", 0.0, 0.1),
    ("light", 0.1, 2.5),
    ("moderate", 2.5, 10.0),
    ("heavy", 10.0, None),
]


def demand_by_precipitation_band(mart: DataFrame, bands=PRECIPITATION_BANDS) -> DataFrame:
    """Days, mean trips and mean revenue per day in each precipitation band.

    Mart rows without precipitation are left out; every other row counts
    (a repeated weather date counts twice, as in the mart).
    """
    band = None
    for name, low, high in bands:
        cond = F.col("precipitation_mm") >= low
        if high is not None:
            cond = cond & (F.col("precipitation_mm") < high)
        band = F.when(cond, name) if band is None else band.when(cond, name)
    order = {name: i for i, (name, _, _) in enumerate(bands)}
    order_col = None
    for name, i in order.items():
        order_col = F.when(F.col("band") == name, i) if order_col is None else order_col.when(F.col("band") == name, i)
    return (
        mart.where(F.col("precipitation_mm").isNotNull())
        .withColumn("band", band)
        .where(F.col("band").isNotNull())
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("total_trips").alias("_trips"),
            _ssum("total_revenue", 2, "_rev"),
        )
        .select(
            "band",
            order_col.cast("bigint").alias("band_order"),
            "days",
            F.expr(exact_ratio("_trips", "days")).alias("avg_trips"),
            F.expr(exact_ratio("_rev", "days", 2)).alias("avg_revenue"),
        )
    )


ROLLING_DAYS = 7


def rolling_demand_trend(mart: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Per pickup date: trips and revenue, and their means over the trailing ``days`` calendar days.

    The trailing window covers dates ``d - days + 1 .. d`` (by calendar, not
    by row); missing days count as zero. Instead of an ordered window (which
    would pull every day into one task), each day is sent to the ``days``
    dates whose window contains it and summed per target date, so the range
    aggregation runs in parallel like any other group-by.
    """
    # A date with several weather rows stands in the mart once for each, every time with the day's totals.
    days_once = mart.groupBy("pickup_date").agg(F.max("total_trips").alias("trips"), F.max("total_revenue").alias("total_revenue"))
    per_day = days_once.groupBy("pickup_date").agg(F.sum("trips").alias("trips"), _ssum("total_revenue", 2, "_rev"))
    spread = per_day.select(
        "pickup_date",
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_offset"),
        F.col("trips").alias("_w_trips"),
        F.col("_rev").alias("_w_rev"),
    ).withColumn("pickup_date", F.date_add("pickup_date", F.col("_offset")))
    windows = spread.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("days_in_window"),
        F.sum("_w_trips").alias("_w_trips"),
        F.sum("_w_rev").alias("_w_rev"),
    )
    return (
        per_day.join(windows, "pickup_date", "inner")
        .select(
            "pickup_date",
            "trips",
            F.expr("CAST(_rev AS DOUBLE) / 100D").alias("revenue"),
            "days_in_window",
            (F.col("_w_trips") / F.lit(float(days))).alias("trips_7d_avg"),
            (F.col("_w_rev").cast("double") / F.lit(100.0 * days)).alias("revenue_7d_avg"),
        )
        .orderBy("pickup_date")
    )


# ---------------------------------------------------------------- trip breakdowns


def hourly_payment_breakdown(stg_trips: DataFrame) -> DataFrame:
    """Mean staged fare and trip count per pickup hour, time of day and payment method."""
    return (
        stg_trips.groupBy("pickup_hour", "time_of_day", "payment_method")
        .agg(_ssum("fare_amount", 2, "_fare"), F.count(F.lit(1)).alias("trips"))
        .select(
            "pickup_hour",
            "time_of_day",
            "payment_method",
            F.expr(exact_ratio("_fare", "trips", 2)).alias("avg_fare"),
            "trips",
        )
        .orderBy("pickup_hour")
    )


def weekday_profile(stg_trips: DataFrame) -> DataFrame:
    """Trips, active days, trips per day and mean fare and total for each weekday."""
    per_day = stg_trips.groupBy("day_of_week", "pickup_date").agg(
        F.count(F.lit(1)).alias("_trips"), _ssum("fare_amount", 2, "_fare"), _ssum("total_amount", 2, "_total")
    )
    return per_day.groupBy("day_of_week").agg(
        F.sum("_trips").alias("trips"),
        F.count(F.lit(1)).alias("days"),
        F.sum("_fare").alias("_fare"),
        F.sum("_total").alias("_total"),
    ).select(
        "day_of_week",
        "trips",
        "days",
        F.expr(exact_ratio("trips", "days")).alias("avg_trips_per_day"),
        F.expr(exact_ratio("_fare", "trips", 2)).alias("avg_fare"),
        F.expr(exact_ratio("_total", "trips", 2)).alias("avg_total"),
    )


def monthly_metrics(stg_trips: DataFrame) -> DataFrame:
    """Trips, revenue, active days and trips per active day per calendar month of pickup."""
    per_day = stg_trips.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("_trips"), _ssum("total_amount", 2, "_rev")
    )
    return (
        per_day.groupBy(F.date_format("pickup_date", "yyyy-MM").alias("month"))
        .agg(
            F.sum("_trips").alias("total_trips"),
            F.sum("_rev").alias("_rev"),
            F.count(F.lit(1)).alias("active_days"),
        )
        .select(
            "month",
            "total_trips",
            F.expr("CAST(_rev AS DOUBLE) / 100D").alias("total_revenue"),
            "active_days",
            F.expr(exact_ratio("total_trips", "active_days")).alias("avg_trips_per_day"),
        )
    )


def _daily_mix(stg_trips: DataFrame, key: str, with_revenue: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("trips")]
    if with_revenue:
        aggs.append(_ssum("total_amount", 2, "_rev"))
    mix = stg_trips.groupBy("pickup_date", key).agg(*aggs)
    day = Window.partitionBy("pickup_date")
    mix = mix.withColumn("_day_trips", F.sum("trips").over(day))
    cols = ["pickup_date", key, "trips"]
    if with_revenue:
        cols.append(F.expr("CAST(_rev AS DOUBLE) / 100D").alias("revenue"))
    cols.append(F.expr(exact_ratio("trips", "_day_trips", factor=100)).alias("share_pct"))
    return mix.select(*cols)


def daily_payment_mix(stg_trips: DataFrame) -> DataFrame:
    """Trips, revenue and share of the day per pickup date and payment method."""
    return _daily_mix(stg_trips, "payment_method", with_revenue=True)


def daily_daypart_mix(stg_trips: DataFrame) -> DataFrame:
    """Trips and share of the day per pickup date in all five times of day."""
    return _daily_mix(stg_trips, "time_of_day", with_revenue=False)


def cohort_hourly_breakdown(stg_trips: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """Trips, days, mean fare and mean tip share per (cohort, pickup hour).

    Trips are reduced to one row per (date, hour) before the cohort join, so
    the join sees at most 24 rows per day.
    """
    per_hour = stg_trips.groupBy("pickup_date", "pickup_hour").agg(
        F.count(F.lit(1)).alias("_trips"),
        _ssum("fare_amount", 2, "_fare"),
        _ssum("tip_pct", 1, "_tip"),
        F.count("tip_pct").alias("_tip_n"),
    )
    cohorts = broadcast_if_bounded(date_cohorts(stg_weather))
    return (
        per_hour.join(cohorts, "pickup_date", "inner")
        .groupBy("cohort", "pickup_hour")
        .agg(
            F.sum("_trips").alias("trips"),
            F.count(F.lit(1)).alias("days"),
            F.sum("_fare").alias("_fare"),
            F.sum("_tip").alias("_tip"),
            F.sum("_tip_n").alias("_tip_n"),
        )
        .select(
            "cohort",
            "pickup_hour",
            "trips",
            "days",
            F.expr(exact_ratio("_fare", "trips", 2)).alias("avg_fare"),
            F.expr(exact_ratio("_tip", "_tip_n", 1)).alias("avg_tip_pct"),
        )
    )
