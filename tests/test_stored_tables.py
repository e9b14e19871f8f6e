"""Tables in use while they are replaced, stored sums, and weather kept by day."""

import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from cabmetrics.plans import jobs, pipeline
from cabmetrics.plans.source_folder import SourceFolder
from cabmetrics.plans.warehouse import WAREHOUSE_CONF, Warehouse
from compare import diff, plan_text
from handmade import payload, payloads_df, weather_body


@pytest.fixture
def warehouse(spark, tmp_path):
    """A persistent warehouse shared by every job call inside one test."""
    spark.conf.set(WAREHOUSE_CONF, str(tmp_path / "warehouse"))
    yield Warehouse(spark, str(tmp_path / "warehouse"))
    spark.conf.unset(WAREHOUSE_CONF)


def test_readers_see_all_old_or_all_new_rows(spark, warehouse):
    warehouse.replace_table(spark.range(5).toDF("n"), "raw.numbers")
    name = warehouse.name("raw.numbers")
    started_before = spark.table(name)
    failing = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("n"))
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace_table(failing, "raw.numbers")
    assert spark.table(name).count() == warehouse.table("raw.numbers").count() == 5
    # The new rows are made from the old ones, which are still there.
    warehouse.replace_table(spark.table(name).where("n > 1"), "raw.numbers")
    assert started_before.count() == 5
    assert spark.table(name).count() == warehouse.table("raw.numbers").count() == 3


def test_warehouses_keep_their_own_views(spark, sf0001, odd_dir, tmp_path):
    first = jobs.stg_weather(spark, sf0001)
    trips = jobs.stg_taxi_trips(spark, sf0001)
    before = trips.count(), first.count()
    assert jobs.stg_taxi_trips(spark, odd_dir).count() > before[0]
    assert (trips.count(), first.count()) == before


def test_new_months_and_new_weather_are_merged_without_reading_old_trips(spark, sf0001, warehouse, tmp_path, monkeypatch):
    source = tmp_path / "source"
    source.mkdir()
    for name in ("taxi_trips_legacy", "ingest_log", "landed_files"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), source)
    trips, payloads = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("taxi_trips", "weather_payloads"))
    trips.where("file_month < '2023-04'").write.parquet(str(source / "taxi_trips.first.parquet"))
    payloads.where("start_date < '2022-10'").write.parquet(str(source / "weather_payloads.parquet"))
    jobs.mart_daily_metrics(spark, str(source))

    trips.where("file_month >= '2023-04'").write.parquet(str(source / "taxi_trips.second.parquet"))
    payloads.where("start_date >= '2022-10'").write.mode("append").parquet(str(source / "weather_payloads.parquet"))
    read, roll_up = [], pipeline.roll_up_trips
    monkeypatch.setattr(pipeline, "roll_up_trips", lambda landed: read.append(landed) or roll_up(landed))
    merged = jobs.merge_mart_new_months(spark, str(source)).collect()
    assert {r.file_month for r in read[0].select("file_month").distinct().collect()} == {"2023-04", "2023-05", "2023-06"}
    log = warehouse.table(pipeline.LANDING_LOG_TABLE).where("dataset = 'mart'")
    assert {r.file_month for r in log.collect()} == {"2023-04", "2023-05", "2023-06"}

    hourly = jobs.hourly_payment_breakdown(spark, str(source))
    assert "taxi_trips" not in plan_text(hourly) and len(read) == 1
    spark.conf.unset(WAREHOUSE_CONF)
    assert diff(merged, jobs.mart_daily_metrics(spark, sf0001).collect()) is None
    assert diff(hourly.collect(), jobs.hourly_payment_breakdown(spark, sf0001).collect()) is None


def test_landing_a_few_days_keeps_the_others(spark, sf0001, warehouse):
    payloads = SourceFolder(spark, sf0001).weather_payloads()
    pipeline.land_weather_months(warehouse, payloads)
    before = pipeline.read_landed_weather(warehouse).collect()
    assert jobs.land_weather_months(spark, sf0001, "2023-03-10", "2023-03-12").count() == 3
    assert diff(pipeline.read_landed_weather(warehouse).collect(), before) is None


def test_weather_days_in_any_order(spark, sf0001, warehouse, tmp_path):
    payloads = SourceFolder(spark, sf0001).weather_payloads()
    at_once = pipeline.upsert_weather_days(warehouse, payloads).collect()
    versions = warehouse.versions(pipeline.WEATHER_DAYS_TABLE)
    assert diff(pipeline.upsert_weather_days(warehouse, payloads).collect(), at_once) is None
    assert warehouse.versions(pipeline.WEATHER_DAYS_TABLE) == versions
    other = Warehouse(spark, str(tmp_path / "other"))
    for number in random.Random(2).sample(range(4), 4):
        stored = pipeline.upsert_weather_days(other, payloads.where(F.pmod(F.xxhash64("payload_id"), F.lit(4)) == number))
    assert diff(stored.collect(), at_once) is None


def test_corrected_days_by_hand(spark, warehouse):
    """Made-up responses: the second one corrects a day, and holds another one twice."""
    first = payload(1, "2023-01-01", "2023-01-02", weather_body([("2023-01-01", 10, 4, 5.0, 12, 3), ("2023-01-02", 9, 3, 1.0, 8, 0)]))
    second = payload(2, "2023-01-02", "2023-01-03", weather_body([("2023-01-02", 8, 3, None, 8, 95), ("2023-01-03", 1, 0, 0, 1, 71), ("2023-01-03", 2, 0, 0, 1, 71)]))
    pipeline.upsert_weather_days(warehouse, payloads_df(spark, [first]))
    rows = pipeline.upsert_weather_days(warehouse, payloads_df(spark, [second])).orderBy("date").collect()
    assert [(r.temp_max_c, r.precipitation, r.weather_label, r.payload_id, r.responses) for r in rows] == [
        (10.0, 5.0, "Partly cloudy", 1, 1), (8.0, None, "Stormy", 2, 2), (2.0, 0.0, "Snowy", 2, 1),
    ]
