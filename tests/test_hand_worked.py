"""The whole batch chain on a hand-built trip and weather set with hand-worked results."""

import datetime as dt

import pytest

from cabmetrics.operators import insights, quality
from cabmetrics.operators.marts import build_mart, sort_by_date
from cabmetrics.operators.staging import stage_trips, stage_weather, trip_features
from cabmetrics.schemas import MART_COLUMNS, RAW_WEATHER_COLUMNS
from cabmetrics.sources.trips import raw_trips
from cabmetrics.sources.weather import weather_rows
from handmade import T1, T2, T3, T4, payloads_df, trips_df

D = dt.date


@pytest.fixture(scope="module")
def chain(spark):
    raw = raw_trips(trips_df(spark))
    stg = stage_trips(raw)
    raw_w = weather_rows(payloads_df(spark)).select(*RAW_WEATHER_COLUMNS)
    stg_w = stage_weather(raw_w)
    mart = sort_by_date(build_mart(stg, stg_w))
    return raw, stg, raw_w, stg_w, mart


def test_row_counts(chain):
    raw, stg, raw_w, stg_w, mart = chain
    assert raw.count() == 11
    assert stg.count() == 5
    assert raw_w.count() == 4


def test_staged_trip_columns(chain):
    stg = chain[1]
    cols = [
        "pickup_date", "pickup_hour", "day_of_week", "trip_duration_minutes", "tip_pct",
        "avg_speed_mph", "payment_method", "time_of_day",
    ]
    got = sorted(tuple(r) for r in stg.select(*cols).collect())
    assert got == sorted([
        (D(2023, 1, 1), 8, 0, 15.0, 20.0, 12.0, "Credit card", "Morning rush"),
        (D(2023, 1, 1), 17, 0, 30.0, 0.0, 10.0, "Cash", "Evening rush"),
        (D(2023, 1, 2), 23, 1, 1.0, 20.0, 6.0, "No charge", "Night"),
        (D(2023, 1, 3), 10, 2, 240.0, 10.0, 25.0, "Dispute", "Midday"),
        (D(2022, 12, 31), 5, 6, 1.0, 25.0, 30.0, "Unknown", "Late night"),
    ])


def test_staged_weather(chain):
    stg_w = chain[3]
    cols = ["weather_date", "weather_label", "temp_avg_c", "precipitation_mm", "is_bad_weather_day"]
    got = sorted(tuple(r) for r in stg_w.select(*cols).collect())
    assert got == [
        (D(2023, 1, 1), "Foggy / drizzle", 7.0, 5.0, False),
        (D(2023, 1, 2), "Snowy", -1.0, 0.4, True),
        (D(2023, 1, 3), "Stormy", 5.0, 5.0, True),
        (D(2023, 1, 4), "Overcast", 3.0, None, False),
    ]


def test_mart_rows(chain):
    mart = chain[4]
    assert mart.columns == MART_COLUMNS
    rows = {r.pickup_date: r for r in mart.collect()}
    assert list(rows) == [D(2022, 12, 31), D(2023, 1, 1), D(2023, 1, 2), D(2023, 1, 3)]
    expected = {
        "total_trips": [1, 2, 1, 1],
        "total_passengers": [1.0, 3.0, 6.0, 1.0],
        "total_revenue": [6.5, 46.0, 4.5, 551.5],
        "avg_fare": [6.5, 23.0, 4.5, 551.5],
        "avg_tip_pct": [25.0, 10.0, 20.0, 10.0],
        "avg_distance_miles": [0.5, 4.0, 0.1, 100.0],
        "avg_duration_min": [1.0, 22.5, 1.0, 240.0],
        "avg_speed_mph": [30.0, 11.0, 6.0, 25.0],
        "pct_card_payments": [0.0, 50.0, 0.0, 0.0],
        "morning_rush_trips": [0, 1, 0, 0],
        "evening_rush_trips": [0, 1, 0, 0],
        "night_trips": [0, 0, 1, 0],
        "is_bad_weather_day": [None, False, True, True],
        "bad_weather_revenue": [None, None, 4.5, 551.5],
        "weather_label": [None, "Foggy / drizzle", "Snowy", "Stormy"],
    }
    for column, values in expected.items():
        assert [rows[d][column] for d in rows] == values, column


def test_profiles(chain):
    raw, _, raw_w, _, _ = chain
    p = quality.trip_profile(raw).first()
    assert p.total_rows == 11
    assert p.earliest_pickup == dt.datetime(2022, 12, 31, 5, 0, 0, 900000)
    assert p.latest_pickup == dt.datetime(2023, 1, 3, 10, 0)
    assert (p.min_fare, p.max_fare, p.avg_fare, p.avg_tip) == (2.5, 500.0, 56.73, 6.59)
    assert p.pct_card_payments == pytest.approx(700 / 11, rel=1e-15)
    w = quality.weather_profile(raw_w).first()
    assert (w.days, w.start_date, w.end_date, w.avg_high_c, w.total_rain_mm) == (
        4, D(2023, 1, 1), D(2023, 1, 4), 6.3, 10.4
    )


def test_mart_insights(chain):
    mart = chain[4]
    k = insights.headline_kpis(mart).first()
    assert (k.total_trips, k.total_revenue, k.avg_fare, k.avg_tip_pct, k.pct_card_payments) == (
        5, 608.5, 146.375, 16.25, 12.5
    )
    u = insights.weather_demand_uplift(mart).first()
    assert (u.avg_good, u.avg_bad, u.delta_pct) == (2.0, 1.0, -50.0)
    parts = {r.period: r.avg_trips for r in insights.daypart_averages(mart).collect()}
    assert parts == {"Morning rush": 0.25, "Evening rush": 0.25, "Night": 0.25}


def test_not_null_check_catches_injected_null(spark, chain):
    raw = chain[0]
    assert quality.check_not_null(raw, "raw.taxi_trips", "fare_amount").first().failures == 0
    with_null = raw.unionByName(raw.limit(1).withColumn("fare_amount", raw.fare_amount * None))
    row = quality.check_not_null(with_null, "raw.taxi_trips", "fare_amount").first()
    assert (row.failures, row.passed) == (1, False)


def test_rejections_account_for_every_row(spark):
    landed = trips_df(spark)
    summary = {r.reason: r.rows for r in quality.rejection_summary(landed).collect()}
    assert summary == {
        "kept": 5,
        "passengers_not_positive": 1,
        "distance_not_positive": 1,
        "fare_not_positive": 1,
        "total_not_positive": 1,
        "passengers_range": 1,
        "fare_range": 1,
        "distance_range": 1,
        "duration_range": 3,
    }
    stages = {(r.stage, r.reason) for r in quality.rejected_trips(landed).collect()}
    assert ("load", "fare_not_positive") in stages and ("staging", "duration_range") in stages


def test_trip_features_keep_every_raw_row(spark):
    features = trip_features(raw_trips(trips_df(spark)))
    assert features.count() == 11
    assert features.where("passes_filters").count() == 5
    zero = features.where("trip_duration_minutes = 0").first()
    assert zero.avg_speed_mph is None and zero.passes_filters is False


def test_output_layouts(chain):
    from cabmetrics.schemas import MART_DAILY_METRICS, RAW_TRIPS, STG_TRIPS, STG_WEATHER

    raw, stg, _, stg_w, mart = chain

    def types(schema):
        return [(f.name, f.dataType) for f in schema.fields]

    assert types(raw.schema) == types(RAW_TRIPS)
    assert types(stg.schema) == types(STG_TRIPS)
    assert types(stg_w.schema) == types(STG_WEATHER)
    assert types(mart.schema) == types(MART_DAILY_METRICS)


def test_only_repeated_rows_are_grouped_whole(spark):
    """Rows that differ in one column only, and a few that are equal though NULL, NaN or a negative zero."""
    different = [(*T1[:10], float(fare), *T1[11:]) for fare in range(1000, 3000)]
    nulls = (*T2[:18], None, T2[19])
    nans = (*T3[:18], float("nan"), T3[19])
    zeros = [(*T4[:18], zero, T4[19]) for zero in (0.0, -0.0)]
    landed = trips_df(spark, [*different, T1, T1, T1, nulls, nulls, nans, nans, *zeros])
    likely = quality.likely_repeated(landed)
    assert 9 <= likely.count() < 20
    copies = quality.repeated_trip_rows(landed).select("fare_amount", "copies").collect()
    assert sorted(tuple(row) for row in copies) == [(2.5, 2), (15.0, 3), (25.0, 2), (500.0, 2)]
