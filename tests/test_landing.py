"""Jobs that write: reruns, restarts after a stop, merges and the single-file export."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from cabmetrics.plans import jobs, pipeline
from cabmetrics.plans.source_folder import SourceFolder
from cabmetrics.plans.warehouse import WAREHOUSE_CONF, Warehouse
from compare import diff, plan_text


@pytest.fixture
def warehouse(spark, tmp_path):
    """A persistent warehouse shared by every job call inside one test."""
    spark.conf.set(WAREHOUSE_CONF, str(tmp_path / "warehouse"))
    yield str(tmp_path / "warehouse")
    spark.conf.unset(WAREHOUSE_CONF)


def _rows(df):
    return df.collect()


def test_second_landing_run_lands_nothing(spark, sf0001, warehouse):
    first = jobs.land_trip_months(spark, sf0001)
    months = sorted(r.file_month for r in first.select("file_month").distinct().collect())
    assert months == ["2023-04", "2023-06"]
    source = SourceFolder(spark, sf0001).landed_trips().where(F.col("file_month").isin(months))
    assert diff(_rows(first), _rows(source)) is None
    assert jobs.land_trip_months(spark, sf0001).count() == 0


def test_restart_after_stop_replaces_partial_month(spark, sf0001, warehouse):
    src = SourceFolder(spark, sf0001)
    wh = Warehouse.for_job(spark, sf0001, "land_trip_months")
    history = pipeline.landing_log(wh, src.ingest_log())
    # A run that stopped mid-write: a 'started' row and part of the month on disk.
    pipeline.record_landings(wh, history, pipeline.TRIPS, ["2023-04"], "started", wh.trip_landing)
    partial = src.landed_trips(["2023-04"]).limit(5)
    partial.write.mode("overwrite").partitionBy("file_month").parquet(wh.trip_landing)
    landed = pipeline.land_trip_months(wh, src, ["2023-04", "1999-01"])
    expected = src.landed_trips(["2023-04"])
    assert diff(_rows(landed), _rows(expected)) is None
    on_disk = pipeline.read_landed_trips(wh, ["2023-04"])
    assert on_disk.count() == expected.count()
    assert pipeline.land_trip_months(wh, src, ["2023-04"]).count() == 0


def test_merge_equals_full_build_and_rerun_changes_nothing(spark, sf0001, warehouse):
    full = _rows(jobs.mart_daily_metrics(spark, sf0001))
    merged = _rows(jobs.merge_mart_new_months(spark, sf0001))
    assert diff(merged, full) is None
    again = _rows(jobs.merge_mart_new_months(spark, sf0001))
    assert diff(again, full) is None


def test_export_writes_one_file_and_reruns_match(spark, sf0001, warehouse):
    first = _rows(jobs.refresh_all(spark, sf0001))
    second = _rows(jobs.refresh_all(spark, sf0001))
    assert first == second
    assert [r.pickup_date for r in first] == sorted(r.pickup_date for r in first)
    wh = Warehouse.for_job(spark, sf0001, "refresh_all")
    export_dir = wh.path(pipeline.EXPORT_FOLDER).replace("file:", "")
    assert len(glob.glob(os.path.join(export_dir, "*.parquet"))) == 1
    assert diff(first, _rows(jobs.mart_daily_metrics(spark, sf0001))) is None
    assert spark.table(wh.name("quality.trip_profile")).collect() == jobs.trip_profile(spark, sf0001).collect()
    assert spark.table(wh.name("quality.weather_profile")).first().days > 0
    assert spark.table(wh.name("quality.not_null_checks")).first().passed


def test_staging_views_follow_replaced_raw_table(spark, sf0001, warehouse):
    jobs.stg_taxi_trips(spark, sf0001)
    wh = Warehouse.for_job(spark, sf0001, "stg_taxi_trips")
    view = wh.name(pipeline.TRIP_VIEW)
    before = spark.table(view).count()
    pipeline.load_raw_trips(wh, SourceFolder(spark, sf0001).landed_trips(["2023-01"]))
    after = spark.table(view).count()
    assert 0 < after < before


def test_missing_trip_files_fail(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no data files"):
        jobs.load_raw_trips(spark, str(tmp_path / "missing"))
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError, match="no data files"):
        jobs.load_raw_trips(spark, str(tmp_path / "empty"))


def test_mart_for_months_reads_only_those_months(spark, sf0001):
    df = jobs.mart_for_months(spark, sf0001, ["2023-02"])
    plan = plan_text(df)
    scans = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert len(scans) == 2
    assert sum("EqualTo(file_month,2023-02)" in line for line in scans) == 2
    src = SourceFolder(spark, sf0001)
    expected = pipeline.stg_from_landed(src.landed_trips(["2023-02"])).count()
    assert df.agg(F.sum("total_trips")).first()[0] == expected


def test_unconfigured_calls_are_independent_runs(spark, sf0001):
    first = _rows(jobs.land_trip_months(spark, sf0001))
    second = _rows(jobs.land_trip_months(spark, sf0001))
    assert first and diff(first, second) is None


@pytest.mark.parametrize("order", [("land", "merge"), ("merge", "land")])
def test_landing_and_merging_share_a_warehouse(spark, sf0001, warehouse, order):
    src = SourceFolder(spark, sf0001)
    whole = _rows(jobs.mart_for_months(spark, sf0001, pipeline._months(src.landed_trips())))
    steps = {"land": jobs.land_trip_months, "merge": jobs.merge_mart_new_months}
    results = {name: _rows(steps[name](spark, sf0001)) for name in order}
    assert {r.file_month for r in results["land"]} == {"2023-04", "2023-06"}
    assert diff(results["merge"], whole) is None


def test_what_a_stopped_write_leaves_is_no_table(spark, sf0001, warehouse):
    for table in (pipeline.LANDING_LOG_TABLE, pipeline.MART_TABLE, pipeline.RAW_TRIPS_TABLE):
        os.makedirs(os.path.join(warehouse, table.replace(".", "/"), "_temporary"))
    merged = _rows(jobs.merge_mart_new_months(spark, sf0001))
    assert diff(_rows(jobs.refresh_all(spark, sf0001)), merged) is None


def test_weather_view_needs_no_trips(spark, sf0001, tmp_path):
    os.symlink(f"{sf0001}/weather_payloads.parquet", tmp_path / "weather_payloads.parquet")
    assert diff(_rows(jobs.stg_weather(spark, str(tmp_path))), _rows(jobs.stg_weather(spark, sf0001))) is None


def test_tables_of_others_are_never_replaced(spark, sf0001, warehouse):
    name = Warehouse(spark, warehouse).name(pipeline.MART_TABLE)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    spark.range(3).write.saveAsTable(name)
    try:
        with pytest.raises(ValueError, match="didn't create"):
            jobs.mart_daily_metrics(spark, sf0001)
        assert spark.table(name).count() == 3
    finally:
        spark.sql(f"DROP TABLE {name}")


def test_repaired_landings_are_complete(spark, sf0001, warehouse):
    before = {r.file_month: r for r in jobs.landing_reconciliation(spark, sf0001).collect()}
    repaired = jobs.repair_landings(spark, sf0001).where("repaired").collect()
    assert repaired
    after = {r.file_month: r for r in jobs.landing_reconciliation(spark, sf0001).collect()}
    for row in repaired:
        assert not before[row.file_month].complete and after[row.file_month].complete
        assert row.rows_after == after[row.file_month].source_rows
    months = [row.file_month for row in repaired]
    wh, src = Warehouse(spark, warehouse), SourceFolder(spark, sf0001)
    assert diff(_rows(pipeline.read_landed_trips(wh, months)), _rows(src.landed_trips(months))) is None
    assert jobs.repair_landings(spark, sf0001).where("repaired").count() == 0
    jobs.land_trip_months(spark, sf0001)
    assert jobs.landing_reconciliation(spark, sf0001).where("NOT complete AND source_rows > 0").count() == 0
