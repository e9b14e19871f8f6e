"""Streaming jobs: files arriving in any order and a restart end where the batch jobs do.

The test splits the given trip tables into one file per month and lets them
arrive in two runs (newest months first), with the second run resuming from
the first run's checkpoint.
"""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cabmetrics.plans import jobs
from cabmetrics.plans.source_folder import STREAMED_TRIP_FILES
from cabmetrics.plans.warehouse import WAREHOUSE_CONF, Warehouse
from cabmetrics.streaming import jobs as stream_jobs
from cabmetrics.streaming import trips
from compare import diff
from handmade import payloads_df, trips_df


def _split_by_month(src_file, dest_dir, stem):
    table = pq.read_table(src_file)
    files = []
    for month in sorted(set(table.column("file_month").to_pylist()), reverse=True):
        part = table.filter(pc.equal(table.column("file_month"), month))
        path = os.path.join(dest_dir, f"{stem}.{month}.parquet")
        files.append((path, part))
    return files


@pytest.fixture
def arriving(tmp_path, sf0001):
    """A source folder where monthly trip files arrive in two waves."""
    folder = tmp_path / "landing"
    folder.mkdir()
    for name in ("weather_payloads.parquet", "ingest_log.parquet"):
        shutil.copy(os.path.join(sf0001, name), folder / name)
    pending = _split_by_month(os.path.join(sf0001, "taxi_trips.parquet"), str(folder), "taxi_trips")
    pending += _split_by_month(os.path.join(sf0001, "taxi_trips_legacy.parquet"), str(folder), "taxi_trips_legacy")
    return str(folder), pending


def _deliver(files):
    for path, table in files:
        pq.write_table(table, path)


@pytest.fixture
def warehouse(spark, tmp_path):
    spark.conf.set(WAREHOUSE_CONF, str(tmp_path / "warehouse"))
    yield
    spark.conf.unset(WAREHOUSE_CONF)


@pytest.mark.parametrize(
    "stream_name, batch_name",
    [
        ("stream_load_raw_trips", "load_raw_trips"),
        ("stream_mart_daily_metrics", "mart_daily_metrics"),
        ("stream_hourly_breakdown", "hourly_payment_breakdown"),
        ("stream_rejection_counts", "trip_rejection_summary"),
    ],
)
def test_stream_resumes_and_matches_batch(spark, arriving, warehouse, stream_name, batch_name):
    folder, files = arriving
    _deliver(files[: len(files) // 2])
    run = getattr(stream_jobs, stream_name)
    partial = run(spark, folder).collect()
    assert partial
    _deliver(files[len(files) // 2:])
    final = run(spark, folder).collect()
    expected = getattr(jobs, batch_name)(spark, folder).collect()
    problem = diff(final, expected)
    assert problem is None, problem


@pytest.fixture
def small_files(spark, tmp_path):
    """A source folder whose trips lie in many small files."""
    folder = str(tmp_path / "small_files")
    trips_df(spark).repartition(12).write.parquet(f"{folder}/taxi_trips.parquet")
    payloads_df(spark).write.parquet(f"{folder}/weather_payloads.parquet")
    return folder


@pytest.mark.parametrize(
    "stream_name, batch_name, table",
    [
        ("stream_mart_daily_metrics", "mart_daily_metrics", "streamed.daily_trips"),
        ("stream_rejection_counts", "trip_rejection_summary", "trip_rejection_summary"),
        ("stream_hourly_breakdown", "hourly_payment_breakdown", "hourly_payment_breakdown"),
    ],
)
def test_small_files_share_a_micro_batch(spark, small_files, warehouse, stream_name, batch_name, table):
    final = getattr(stream_jobs, stream_name)(spark, small_files).collect()
    batches = Warehouse.for_job(spark, small_files, stream_name).versions(table)
    assert len(batches) == 1
    problem = diff(final, getattr(jobs, batch_name)(spark, small_files).collect())
    assert problem is None, problem


def test_many_micro_batches_give_the_same_counts(spark, small_files, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    stream = trips.trip_file_stream(spark, small_files, STREAMED_TRIP_FILES, bytes_per_trigger=1)
    counts = trips.stream_rejection_counts(wh, stream).collect()
    assert len(wh.versions("trip_rejection_summary")) > 5
    problem = diff(counts, jobs.trip_rejection_summary(spark, small_files).collect())
    assert problem is None, problem


@pytest.mark.parametrize("newest_first", [True, False])
def test_weather_stream_keeps_newest_response_whatever_the_order(spark, tmp_path, sf0001, warehouse, newest_first):
    folder = tmp_path / "payloads"
    folder.mkdir()
    table = pq.read_table(os.path.join(sf0001, "weather_payloads.parquet"))
    direction = "descending" if newest_first else "ascending"
    ordered = table.take(pc.sort_indices(table, sort_keys=[("requested_at", direction)]))
    half = ordered.num_rows // 2
    pq.write_table(ordered.slice(0, half), str(folder / "weather_payloads.a.parquet"))
    stream_jobs.stream_weather_landing(spark, str(folder))
    pq.write_table(ordered.slice(half), str(folder / "weather_payloads.b.parquet"))
    final = stream_jobs.stream_weather_landing(spark, str(folder)).collect()
    expected = jobs.land_weather_months(spark, sf0001).collect()
    problem = diff(final, expected)
    assert problem is None, problem
