"""The stored mart: reused while no source changes, rebuilt or corrected when one does."""

import os
import shutil

import pytest
from cabmetrics.operators.staging import stage_weather
from cabmetrics.plans import jobs, pipeline
from cabmetrics.plans.source_folder import SourceFolder
from cabmetrics.plans.warehouse import WAREHOUSE_CONF, Warehouse
from cabmetrics.sources.weather import current_responses, first_responses, rows_of_responses
from compare import diff, plan_text


@pytest.fixture
def warehouse(spark, tmp_path):
    """A persistent warehouse shared by every job call inside one test."""
    spark.conf.set(WAREHOUSE_CONF, str(tmp_path / "warehouse"))
    yield Warehouse(spark, str(tmp_path / "warehouse"))
    spark.conf.unset(WAREHOUSE_CONF)


@pytest.fixture
def source(sf0001, tmp_path):
    """A copy of the source files that a test may add files to."""
    folder = tmp_path / "source"
    folder.mkdir()
    for name in ("taxi_trips", "taxi_trips_legacy", "weather_payloads", "ingest_log", "landed_files"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), folder)
    return str(folder)


def _add_trips(spark, source):
    """One more file with the trips of a month, as a late delivery would bring."""
    spark.read.parquet(f"{source}/taxi_trips.parquet").where("file_month = '2023-02'").toPandas().to_parquet(
        f"{source}/taxi_trips.late.parquet", coerce_timestamps="us"
    )


def test_questions_read_the_stored_mart_until_a_source_changes(spark, source, warehouse):
    before = jobs.headline_kpis(spark, source).first()
    again = jobs.headline_kpis(spark, source)
    assert "taxi_trips" not in plan_text(again) and again.first() == before
    _add_trips(spark, source)
    assert jobs.headline_kpis(spark, source).first().total_trips > before.total_trips


def test_dashboard_is_the_same_from_a_new_and_a_stored_mart(spark, source, warehouse):
    first = jobs.publish_dashboard(spark, source).collect()
    assert len(first) == len({(r.panel, r.metric) for r in first}) == 11
    files = set(os.listdir(warehouse.path(pipeline.MART_TABLE)))
    assert diff(jobs.publish_dashboard(spark, source).collect(), first) is None
    assert set(os.listdir(warehouse.path(pipeline.MART_TABLE))) == files
    kpis = jobs.headline_kpis(spark, source).first().asDict()
    assert {r.metric: r.value for r in first if r.panel == "headline"} == kpis
    for name in ("precipitation_vs_demand", "cohort_box_stats", "revenue_trend", "card_share_trend"):
        assert diff(warehouse.table(name).collect(), getattr(jobs, name)(spark, source).collect()) is None


def test_restated_weather_equals_a_new_mart(spark, source, warehouse):
    payloads = SourceFolder(spark, source).weather_payloads()

    def by_date(responses):
        found = {}
        for row in stage_weather(rows_of_responses(payloads, responses)).collect():
            found.setdefault(row.weather_date, []).append(str(row))
        return {date: sorted(rows) for date, rows in found.items()}

    old, new = by_date(first_responses(payloads)), by_date(current_responses(payloads))
    affected = {date for date in old.keys() | new.keys() if old.get(date) != new.get(date)}
    changed = jobs.restate_mart_weather(spark, source).collect()
    stored = warehouse.table(pipeline.MART_TABLE).collect()
    assert jobs.restate_mart_weather(spark, source).count() == 0

    spark.conf.unset(WAREHOUSE_CONF)
    full = jobs.mart_daily_metrics(spark, source).collect()
    assert diff(stored, full) is None
    assert changed and diff(changed, [r for r in full if r.pickup_date in affected]) is None
