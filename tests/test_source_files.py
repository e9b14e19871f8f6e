"""Source tables as single files, as folders, and in mixed layouts give the same rows."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cabmetrics.plans import jobs
from cabmetrics.plans.source_folder import TRIP_FILES_CONF, SourceFolder
from compare import diff, plan_text


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return [spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("taxi_trips", "taxi_trips_legacy")]


def test_folders_of_files(spark, sf0001, tables, tmp_path):
    shutil.copy(os.path.join(sf0001, "ingest_log.parquet"), tmp_path)
    for df, name in zip(tables, ("taxi_trips", "taxi_trips_legacy")):
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.read.parquet(f"{sf0001}/weather_payloads.parquet").repartition(4).write.parquet(str(tmp_path / "weather_payloads.parquet"))
    assert diff(jobs.mart_daily_metrics(spark, str(tmp_path)).collect(), jobs.mart_daily_metrics(spark, sf0001).collect()) is None
    state = SourceFolder(spark, str(tmp_path)).state()
    spark.read.parquet(f"{sf0001}/taxi_trips.parquet").limit(1).write.mode("append").parquet(str(tmp_path / "taxi_trips.parquet"))
    assert SourceFolder(spark, str(tmp_path)).state() != state


def test_layouts_mixed_in_one_folder_under_odd_names(spark, sf0001, tables, tmp_path):
    current, legacy = tables
    folder = tmp_path / "my trips"
    folder.mkdir()
    parts = [
        legacy.where("file_month < '2022-10'"),
        current.where("file_month < '2023-03'"),
        legacy.where("file_month >= '2022-10'"),
        current.where("file_month >= '2023-03'").withColumn("PULocationID", F.col("PULocationID").cast("int")).withColumn("new_fee", F.lit(1.0)),
    ]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        written = next(name for name in os.listdir(tmp_path / f"part{i}") if name.endswith(".parquet"))
        shutil.copy(tmp_path / f"part{i}" / written, folder / f"{'dbca'[i]} month #{i}.snappy")
    spark.conf.set(TRIP_FILES_CONF, "my trips")
    try:
        found = SourceFolder(spark, str(tmp_path)).landed_trips()
        assert plan_text(found, "simple").count("FileScan") == 3
        rows = found.collect()
    finally:
        spark.conf.unset(TRIP_FILES_CONF)
    assert diff(rows, SourceFolder(spark, sf0001).landed_trips().collect()) is None


def test_folders_by_month_are_pruned(spark, sf0001, tables, tmp_path):
    for df, name in zip(tables, ("taxi_trips", "taxi_trips_legacy")):
        df.write.partitionBy("file_month").parquet(str(tmp_path / f"{name}.parquet"))
    found = SourceFolder(spark, str(tmp_path)).landed_trips(["2023-02", "2022-08"])
    assert plan_text(found).count("PartitionFilters: [file_month") == 2
    assert diff(found.collect(), SourceFolder(spark, sf0001).landed_trips(["2023-02", "2022-08"]).collect()) is None


def test_missing_weather_fails(spark, sf0001, tmp_path):
    shutil.copy(os.path.join(sf0001, "taxi_trips.parquet"), tmp_path)
    with pytest.raises(FileNotFoundError, match="weather_payloads"):
        jobs.mart_daily_metrics(spark, str(tmp_path))


def test_other_files_are_no_trips(spark, sf0001, tmp_path):
    shutil.copy(os.path.join(sf0001, "ingest_log.parquet"), tmp_path / "taxi_trips.parquet")
    with pytest.raises(ValueError, match="no trip files"):
        jobs.trip_profile(spark, str(tmp_path))
