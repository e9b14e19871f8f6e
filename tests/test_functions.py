"""Boundary values of the column expressions, one expression at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabmetrics.functions.rounding import half_away_div, rnd, rounded_mean
from cabmetrics.functions.trips import payment_method_sql, time_of_day_sql, wall_clock_seconds
from cabmetrics.functions.weather import bad_weather_sql, weather_label_sql


TRIP_SECONDS = f"{wall_clock_seconds('tpep_dropoff_datetime')} - {wall_clock_seconds('tpep_pickup_datetime')}"


def _one(spark, sql, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(F.expr(sql)).collect()]


@pytest.mark.parametrize(
    "value, places, expected",
    [(1.005, 2, 1.0), (0.285, 2, 0.28), (2.675, 2, 2.68), (-0.25, 1, -0.3), (5.004, 2, 5.0), (None, 2, None)],
)
def test_rnd_scales_in_double_and_rounds_half_away(spark, value, places, expected):
    assert _one(spark, rnd("x", places), [(value,)], "x double") == [expected]


def test_half_away_div_on_integers(spark):
    rows = [(5, 2), (-5, 2), (4, 3), (-4, 3), (7, 2), (-7, 2), (0, 5)]
    got = _one(spark, half_away_div("a", "b"), rows, "a bigint, b bigint")
    assert got == [3, -3, 1, -1, 4, -4, 0]


def test_rounded_mean_is_exact_on_halves(spark):
    # 0.01 + 0.02 over 2 trips is 0.015: exactly a half, so it rounds up to 0.02.
    got = _one(spark, rounded_mean("s", "n", 2, 2), [(3, 2), (1, 0)], "s bigint, n bigint")
    assert got == [0.02, None]


def test_weather_labels_first_match(spark):
    codes = [0, 1, 3, 45, 61, 67, 71, 77, 80, 85, 99, -1, 4, 44, 68, 70, 78, 79, None]
    expected = (
        ["Clear", "Partly cloudy", "Partly cloudy"]
        + ["Foggy / drizzle"] * 3
        + ["Snowy"] * 2
        + ["Stormy"] * 3
        + ["Overcast"] * 8
    )
    assert _one(spark, weather_label_sql("c"), [(c,) for c in codes], "c bigint") == expected


def test_bad_weather_flag_never_null(spark):
    rows = [(5.0, "Foggy / drizzle"), (5.004, "Stormy"), (0.4, "Snowy"), (None, "Overcast"), (None, None), (6.0, None)]
    got = _one(spark, bad_weather_sql("p", "l"), rows, "p double, l string")
    assert got == [False, True, True, False, False, True]


def test_time_of_day_buckets(spark):
    hours = [0, 5, 6, 9, 10, 15, 16, 19, 20, 23]
    expected = ["Late night"] * 2 + ["Morning rush"] * 2 + ["Midday"] * 2 + ["Evening rush"] * 2 + ["Night"] * 2
    assert _one(spark, time_of_day_sql("h"), [(h,) for h in hours], "h int") == expected


def test_payment_methods(spark):
    codes = [1, 2, 3, 4, 0, 5, None]
    expected = ["Credit card", "Cash", "No charge", "Dispute", "Unknown", "Unknown", "Unknown"]
    assert _one(spark, payment_method_sql("p"), [(c,) for c in codes], "p bigint") == expected


def test_trip_seconds_count_second_boundaries(spark):
    rows = [
        (dt.datetime(2022, 12, 31, 5, 0, 0, 900000), dt.datetime(2022, 12, 31, 5, 1, 0, 100000)),
        (dt.datetime(2023, 1, 2, 23, 59, 30), dt.datetime(2023, 1, 3, 0, 0, 30)),
        (dt.datetime(2023, 3, 12, 1, 30), dt.datetime(2023, 3, 12, 3, 30)),
        (dt.datetime(2023, 1, 1, 8, 0), dt.datetime(2023, 1, 1, 7, 59)),
        (dt.datetime(1969, 12, 31, 23, 59, 58, 500000), dt.datetime(1970, 1, 1, 0, 0, 0, 500000)),
    ]
    schema = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
    # The third pair spans a clock change in some zones; wall-clock time gives 2 hours.
    assert _one(spark, TRIP_SECONDS, rows, schema) == [60, 60, 7200, -60, 2]


def test_trip_seconds_ignore_session_time_zone(spark):
    rows = [(dt.datetime(2023, 3, 12, 1, 30), dt.datetime(2023, 3, 12, 3, 30))]
    schema = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, TRIP_SECONDS, rows, schema) == [7200]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_calendar_fields_match_spark_date_functions(spark):
    from cabmetrics.functions.trips import calendar_date, hour_of_day, weekday_from_sunday

    df = spark.sql(
        "SELECT explode(sequence(TIMESTAMP_NTZ'1969-12-25 22:59:59.999', TIMESTAMP_NTZ'2024-03-12 04:00:00', "
        "INTERVAL 7 HOURS 13 MINUTES 17 SECONDS)) AS ts"
    ).selectExpr("ts", f"{wall_clock_seconds('ts')} AS s")
    check = df.selectExpr(
        f"{calendar_date('s')} = to_date(ts) AS d",
        f"{hour_of_day('s')} = hour(ts) AS h",
        f"{weekday_from_sunday('s')} = dayofweek(ts) - 1 AS w",
    )
    assert check.where("NOT (d AND h AND w)").count() == 0
    assert check.count() > 60000


def test_fast_rounding_matches_decimal_rounding(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = []

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=20))
    def collect(batch):
        values.extend(batch)

    collect()
    # Exact halves and near-halves at every scale the jobs use.
    values += [k / 1000 for k in range(-3000, 3000)] + [0.49999999999999994, -0.49999999999999994, 2.5, -2.5]

    def expected(x, places):
        scaled = Decimal(repr(x * 10**places)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        return float(scaled) / 10**places + 0.0

    df = spark.createDataFrame([(v,) for v in values], "x double")
    for places in (1, 2):
        got = [r[0] for r in df.select(F.expr(rnd("x", places))).collect()]
        assert got == [expected(v, places) for v in values]
