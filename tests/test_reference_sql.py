"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the sf0.01 tables and on the small odd-row tables (NULLs, repeated
rows, repeated keys). Doubles are compared to 15 significant digits.
"""

import pytest

from cabmetrics.operators.reference_sql import BY_JOB
from cabmetrics.plans import jobs
from compare import diff, duckdb_rows

# Jobs that write tables are checked in test_landing; here each runs once per folder.
JOBS = sorted(BY_JOB)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    cols, ref_rows = duckdb_rows(sf001, BY_JOB[name])
    assert df.columns == cols
    problem = diff(df.collect(), ref_rows)
    assert problem is None, problem


@pytest.mark.parametrize(
    "name",
    ["mart_daily_metrics", "stg_taxi_trips", "trip_profile_by_month", "repeated_trip_rows",
     "trip_rejection_summary", "cohort_box_stats", "weather_date_conflicts", "payload_validation",
     "headline_kpis", "cohort_hourly_breakdown", "land_trip_months"],
)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    cols, ref_rows = duckdb_rows(odd_dir, BY_JOB[name])
    assert df.columns == cols
    problem = diff(df.collect(), ref_rows)
    assert problem is None, problem


def test_ordered_results_come_sorted(spark, sf001):
    for name, key in [("mart_daily_metrics", "pickup_date"), ("revenue_trend", "pickup_date"),
                      ("hourly_payment_breakdown", "pickup_hour")]:
        values = [r[key] for r in getattr(jobs, name)(spark, sf001).collect()]
        assert values == sorted(values), name
