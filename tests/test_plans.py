"""Physical plans: filters and columns reach the scan, day-grain sides are broadcast,
trips cross at most one shuffle per aggregate, and no Python runs per row."""

import re

import pytest

from cabmetrics.plans import jobs
from cabmetrics.plans.source_folder import SourceFolder
from compare import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(scope="module")
def mart_plan(spark, sf001):
    return plan_text(jobs._mart(SourceFolder(spark, sf001)))


def test_trip_filters_are_pushed_into_both_scans(mart_plan):
    pushed = [line for line in mart_plan.splitlines() if line.startswith("PushedFilters")]
    trip_scans = [line for line in pushed if "fare_amount" in line]
    assert len(trip_scans) == 2
    for line in trip_scans:
        for predicate in ("GreaterThan(fare_amount,0.0)", "GreaterThan(total_amount,0.0)",
                          "GreaterThanOrEqual(fare_amount,2.5)", "LessThanOrEqual(trip_distance,100.0)"):
            assert predicate in line


def test_only_needed_columns_are_read(mart_plan):
    schemas = [line for line in mart_plan.splitlines() if line.startswith("ReadSchema") and "fare_amount" in line]
    assert len(schemas) == 2
    for line in schemas:
        for unused in ("VendorID", "PULocationID", "DOLocationID", "store_and_fwd_flag", "congestion_surcharge",
                       "extra", "mta_tax", "tolls_amount", "improvement_surcharge", "RatecodeID"):
            assert re.search(rf"\b{unused}:", line) is None, unused


def test_weather_is_broadcast_and_trips_shuffle_once(mart_plan):
    assert "BroadcastHashJoin" in mart_plan
    assert "SortMergeJoin" not in mart_plan
    assert mart_plan.count("HashAggregate") >= 2
    hash_exchanges = re.findall(r"Arguments: hashpartitioning\(pickup_date", mart_plan)
    assert len(hash_exchanges) == 1


def test_no_python_in_any_job_plan(spark, sf001):
    for name in ("mart_daily_metrics", "hourly_payment_breakdown", "cohort_hourly_breakdown",
                 "approx_cohort_fare_quartiles", "repeated_trip_rows", "trip_profile", "weekday_profile"):
        df = getattr(jobs, name)(spark, sf001)
        plan = plan_text(df)
        assert not any(node in plan for node in PYTHON_NODES), name


def test_trip_work_runs_in_generated_code(spark, sf001):
    mart = jobs._mart(SourceFolder(spark, sf001))
    mart.collect()
    final_plan = plan_text(mart)
    assert "isFinalPlan=true" in final_plan
    for node in ("* HashAggregate", "* Filter", "* Project", "* ColumnarToRow"):
        assert node in final_plan, node


def test_cohort_breakdown_joins_day_hour_rows_not_trips(spark, sf001):
    plan = plan_text(jobs.cohort_hourly_breakdown(spark, sf001))
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate" in plan[join_at:]
    assert "SortMergeJoin" not in plan


def test_zone_uplift_joins_date_zone_rows_not_trips(spark, sf001):
    plan = plan_text(jobs.zone_weather_uplift(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate" in plan[join_at:]
    assert not any(node in plan for node in PYTHON_NODES)
