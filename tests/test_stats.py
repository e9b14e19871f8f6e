"""Approximate and model-based answers, checked against brute force or known truth.

Mart and weather rows built here are made up for the tests.
"""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmetrics.operators import insights, stats
from cabmetrics.plans import jobs
from cabmetrics.plans.source_folder import SourceFolder
from cabmetrics.schemas import LANDED_TRIPS, MART_DAILY_METRICS
from compare import multiset

D = dt.date


def _quantile_ok(values: np.ndarray, v: float, p: float) -> bool:
    n = len(values)
    below = int((values < v).sum())
    at_or_below = int((values <= v).sum())
    return below < p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_cohort_fare_quartiles_within_rank_tolerance(spark, sf001):
    src = SourceFolder(spark, sf001)
    stg = jobs._stg_trips(src)
    trips = insights.trips_with_cohort(stg, jobs._stg_weather(src))
    got = stats.approx_cohort_fare_quartiles(stg, jobs._stg_weather(src)).collect()
    assert {r.cohort for r in got} == {"bad", "fair"}
    for r in got:
        values = np.array([x[0] for x in trips.where(F.col("cohort") == r.cohort).select("total_amount").collect()])
        assert r.n_trips == len(values)
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert v in set(values.tolist())
            assert _quantile_ok(values, v, p), (r.cohort, p, v)


def test_hourly_median_fare_within_rank_tolerance(spark, sf001):
    stg = jobs._stg_trips(SourceFolder(spark, sf001))
    groups = {}
    for row in stg.select("pickup_hour", "payment_method", "fare_amount").collect():
        groups.setdefault((row[0], row[1]), []).append(row[2])
    got = stats.approx_hourly_median_fare(stg).collect()
    assert len(got) == len(groups)
    for r in got:
        values = np.array(groups[(r.pickup_hour, r.payment_method)])
        assert r.trips == len(values)
        assert _quantile_ok(values, r.median_fare, 0.5)


def test_distinct_estimate_within_two_percent(spark, sf001):
    landed = SourceFolder(spark, sf001).landed_trips()
    exact = landed.distinct().count()
    got = stats.approx_distinct_trips(landed).first()
    assert got.total_rows == landed.count()
    assert abs(got.distinct_rows - exact) <= 0.02 * exact


def test_fingerprint_tells_null_positions_apart(spark):
    rows = spark.createDataFrame([(None, 1), (1, None), (None, 1)], "a bigint, b bigint")
    n = rows.select(stats.row_fingerprint(["a", "b"]).alias("h")).distinct().count()
    assert n == 2


def test_sample_is_reproducible_subset_of_expected_size(spark, sf001):
    stg = jobs._stg_trips(SourceFolder(spark, sf001))
    n = stg.count()
    first = jobs.sample_staged_trips(spark, sf001, 0.05, 7).collect()
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        second = jobs.sample_staged_trips(spark, sf001, 0.05, 7).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    assert multiset(first) == multiset(second)
    assert multiset(first) != multiset(jobs.sample_staged_trips(spark, sf001, 0.05, 8).collect())
    bound = 4 * np.sqrt(n * 0.05 * 0.95)
    assert abs(len(first) - n * 0.05) <= bound
    assert not multiset(first) - multiset(stg.collect())


def _mart(spark, rows):
    cols = MART_DAILY_METRICS.fieldNames()
    full = []
    for r in rows:
        d = dict.fromkeys(cols)
        d.update(r)
        full.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(full, MART_DAILY_METRICS)


def test_correlation_matches_numpy(spark, sf001):
    mart = jobs._mart(SourceFolder(spark, sf001))
    pts = np.array([(r.precipitation_mm, r.total_trips) for r in mart.collect()
                    if r.precipitation_mm is not None], dtype=float)
    got = stats.precip_trip_correlation(mart).first()
    assert got.n_days == len(pts)
    assert got.correlation == pytest.approx(np.corrcoef(pts[:, 0], pts[:, 1])[0, 1], rel=1e-9)
    one = _mart(spark, [{"pickup_date": D(2023, 1, 1), "total_trips": 5, "precipitation_mm": 1.0}])
    assert stats.precip_trip_correlation(one).first().correlation is None


def test_regression_matches_least_squares(spark, sf001):
    mart = jobs._mart(SourceFolder(spark, sf001))
    rows = np.array([(r.precipitation_mm, r.temp_avg_c, r.total_trips) for r in mart.collect()
                     if r.precipitation_mm is not None and r.temp_avg_c is not None], dtype=float)
    design = np.column_stack([np.ones(len(rows)), rows[:, 0], rows[:, 1]])
    coef, *_ = np.linalg.lstsq(design, rows[:, 2], rcond=None)
    got = {r.term: r for r in stats.weather_demand_regression(mart).collect()}
    for term, value in zip(["intercept", "precipitation_mm", "temp_avg_c"], coef):
        assert got[term].coefficient == pytest.approx(value, rel=1e-8, abs=1e-8)
        assert got[term].n_days == len(rows)


def test_regression_is_null_when_columns_are_dependent(spark):
    rows = [{"pickup_date": D(2023, 1, d), "total_trips": 10 + d, "precipitation_mm": float(d),
             "temp_avg_c": 2.0 * d} for d in range(1, 8)]
    got = stats.weather_demand_regression(_mart(spark, rows)).collect()
    assert [r.coefficient for r in got] == [None, None, None]


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1, 2, 3, 10], (4, 1, 1.5, 2.5, 6.5, 1, 10, 10, 0)),
        ([1, 2, 3, 4, 100], (5, 1, 1.75, 3.0, 28.0, 1, 4, 100, 1)),
        ([7], (1, 7, 7.0, 7.0, 7.0, 7, 7, 7, 0)),
    ],
)
def test_box_stats_follow_the_plotting_quantile_rule(spark, values, expected):
    cohorts = spark.createDataFrame(
        [(D(2023, 1, i + 1), v, 0.0, "fair") for i, v in enumerate(values)],
        "pickup_date date, total_trips bigint, total_revenue double, cohort string",
    )
    r = insights.cohort_box_stats(cohorts).first()
    assert (r.n_days, r.min_trips, r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker,
            r.max_trips, r.n_outliers) == expected


def test_uplift_with_an_empty_cohort_is_null(spark):
    rows = [{"pickup_date": D(2023, 1, 1), "total_trips": 5, "is_bad_weather_day": False}]
    r = insights.weather_demand_uplift(_mart(spark, rows)).first()
    assert (r.avg_good, r.avg_bad, r.delta_pct) == (5.0, None, None)


def test_landed_layout_is_twenty_columns():
    assert len(LANDED_TRIPS.fields) == 20
