"""Runnable jobs: each takes a Spark session and a source folder and returns a DataFrame.

A source folder holds the delivered trip files (``taxi_trips.parquet`` and
the older-layout ``taxi_trips_legacy.parquet``), the stored weather responses
(``weather_payloads.parquet``) and the landing log (``ingest_log.parquet``).

Read-only jobs build their answer lazily from the sources (the whole chain is
one Catalyst plan: scan -> filter -> project -> partial aggregate -> shuffle
-> final aggregate -> small join). Jobs whose purpose is to write (landing,
raw tables, mart, export, quarantine, merges, streams) do so in the warehouse
chosen by :class:`~cabmetrics.plans.warehouse.Warehouse` and return what they
wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.operators import demand, insights, models, quality, stats
from cabmetrics.operators.marts import build_mart, sort_by_date
from cabmetrics.operators.rollup import hourly_breakdown_of, rollup_figures
from cabmetrics.operators.staging import kept_trips, publish_weather_view, stage_trips_with_zone, stage_weather
from cabmetrics.operators.staging import trip_features as staged_trip_features
from cabmetrics.plans import pipeline
from cabmetrics.plans.source_folder import SourceFolder
from cabmetrics.plans.warehouse import WAREHOUSE_CONF, Warehouse
from cabmetrics.schemas import RAW_WEATHER_COLUMNS
from cabmetrics.sources.ingest_log import landing_reconciliation as _landing_reconciliation
from cabmetrics.sources.ingest_log import landing_status as _landing_status
from cabmetrics.sources.trips import ROW_KEY, positive_trips, raw_trips
from cabmetrics.sources.weather import payload_validation as _payload_validation
from cabmetrics.sources.weather import weather_rows

# Default trip month for jobs that work on selected months: the month the
# workload was first built around.
DEFAULT_MONTHS = ("2023-01",)
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def _src(spark: SparkSession, source_dir: str) -> SourceFolder:
    return SourceFolder(spark, source_dir)


def _wh(spark: SparkSession, source_dir: str, job: str) -> Warehouse:
    return Warehouse.for_job(spark, source_dir, job)


# ---------------------------------------------------------------- lazy building blocks


def _raw_trips(src: SourceFolder) -> DataFrame:
    return raw_trips(src.landed_trips())


def _stg_trips(src: SourceFolder) -> DataFrame:
    return pipeline.stg_from_landed(src.landed_trips())


def _raw_weather(src: SourceFolder) -> DataFrame:
    return weather_rows(src.weather_payloads()).select(*RAW_WEATHER_COLUMNS)


def _stg_weather(src: SourceFolder) -> DataFrame:
    return stage_weather(_raw_weather(src))


def _mart(src: SourceFolder) -> DataFrame:
    """The stored mart of the configured warehouse, kept current; without one, a mart for this answer only."""
    if src.spark.conf.get(WAREHOUSE_CONF, None):
        return pipeline.current_mart(_wh(src.spark, src.path, "mart"), src)
    return build_mart(_stg_trips(src), _stg_weather(src))


# ---------------------------------------------------------------- landing and raw tables


def land_trip_months(spark: SparkSession, source_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Land the source trip months (None: all) without a committed landing; return the landed rows."""
    return pipeline.land_trip_months(_wh(spark, source_dir, "land_trip_months"), _src(spark, source_dir), months)


def land_weather_months(spark: SparkSession, source_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Decode stored weather responses, from ``start`` to ``end``, and land one partition per request start month."""
    src = _src(spark, source_dir)
    return pipeline.land_weather_months(_wh(spark, source_dir, "land_weather_months"), src.weather_payloads(), start, end)


def load_raw_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace raw.taxi_trips with the positive rows of every trip file."""
    src = _src(spark, source_dir)
    return pipeline.load_raw_trips(_wh(spark, source_dir, "load_raw_trips"), src.landed_trips())


def load_raw_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land weather, then replace raw.weather with every landed row."""
    src = _src(spark, source_dir)
    wh = _wh(spark, source_dir, "load_raw_weather")
    pipeline.land_weather_months(wh, src.weather_payloads())
    return pipeline.load_raw_weather(wh, pipeline.read_landed_weather(wh))


def upsert_weather_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all stored weather responses into one current row per date; return the stored rows."""
    return pipeline.upsert_weather_days(_wh(spark, source_dir, "upsert_weather_days"), _src(spark, source_dir).weather_payloads())


def trip_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every trip record once, by pickup month, from trip files of any layout; return the archive."""
    return pipeline.store_trip_archive(_wh(spark, source_dir, "trip_archive"), _src(spark, source_dir))


def landing_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing history per dataset and month: attempts, committed, last status, open attempts."""
    return _landing_status(_src(spark, source_dir).ingest_log())


def landing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: rows in the trip files against rows landed and committed."""
    src = _src(spark, source_dir)
    history, files = src.ingest_log(), src.landed_files()
    if spark.conf.get(WAREHOUSE_CONF, None):  # what was landed there counts too
        wh = _wh(spark, source_dir, "landing_reconciliation")
        history, files = pipeline.landing_log(wh, history), pipeline.landed_file_log(wh, files)
    return _landing_reconciliation(src.landed_trips(), history, files)


def repair_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land incomplete trip months again; return the rows each one held before and after."""
    return pipeline.repair_landings(_wh(spark, source_dir, "repair_landings"), _src(spark, source_dir))


def payload_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored weather response: validity, reason, day count, whether current for its month."""
    return _payload_validation(_src(spark, source_dir).weather_payloads())


# ---------------------------------------------------------------- profiles and checks


def trip_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the raw trip table: rows, pickup range, fare range and means, card share."""
    return quality.trip_profile(_raw_trips(_src(spark, source_dir)))


def weather_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the raw weather table: rows, date range, mean daily high, total rain."""
    return quality.weather_profile(_raw_weather(_src(spark, source_dir)))


def trip_profile_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip profile per landed file month, to spot a bad file before the models run."""
    return quality.trip_profile_by_month(positive_trips(_src(spark, source_dir).landed_trips()))


def check_fare_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null test on raw.taxi_trips.fare_amount (failing rows go to quarantine)."""
    src = _src(spark, source_dir)
    wh = _wh(spark, source_dir, "check_fare_not_null")
    return pipeline.run_not_null_check(wh, _raw_trips(src), pipeline.RAW_TRIPS_TABLE, "fare_amount")


def rejected_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine every dropped trip row with its first reason; return the quarantine table."""
    src = _src(spark, source_dir)
    wh = _wh(spark, source_dir, "rejected_trips")
    wh.replace_table(quality.rejected_trips(src.landed_trips()), pipeline.TRIP_QUARANTINE_TABLE)
    return wh.table(pipeline.TRIP_QUARANTINE_TABLE)


def trip_rejection_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept and rejected rows per file month and reason; every landed row is counted once."""
    return quality.rejection_summary(_src(spark, source_dir).landed_trips())


def stray_month_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips whose pickup month differs from their file's month, per (file, pickup) month."""
    return quality.stray_month_trips(_src(spark, source_dir).landed_trips())


def repeated_trip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows that occur more than once, identical in all twenty columns, with their copies."""
    return quality.repeated_trip_rows(_src(spark, source_dir).landed_trips())


def weather_date_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather dates held more than once, and whether their values disagree."""
    return quality.weather_date_conflicts(_raw_weather(_src(spark, source_dir)))


def weather_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip dates with no weather row or with several (NULL or repeated weather in the mart)."""
    src = _src(spark, source_dir)
    return quality.weather_coverage_gaps(_stg_trips(src), _stg_weather(src))


def weather_code_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed weather code, NULL included, with its label and row count."""
    return quality.weather_code_labels(_raw_weather(_src(spark, source_dir)))


# ---------------------------------------------------------------- staging


def stg_taxi_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw tables, publish the staging views, and return the trip view."""
    src = _src(spark, source_dir)
    wh = _wh(spark, source_dir, "stg_taxi_trips")
    pipeline.load_raw_trips(wh, src.landed_trips())
    pipeline.load_raw_weather(wh, _raw_weather(src))
    pipeline.publish_staging_views(wh)
    return spark.table(wh.name(pipeline.TRIP_VIEW))


def stg_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw weather, publish its staging view, and return it; trips aren't needed."""
    src = _src(spark, source_dir)
    wh = _wh(spark, source_dir, "stg_weather")
    pipeline.load_raw_weather(wh, _raw_weather(src))
    publish_weather_view(spark, wh.name(pipeline.RAW_WEATHER_TABLE), wh.name(pipeline.WEATHER_VIEW))
    return spark.table(wh.name(pipeline.WEATHER_VIEW))


def trip_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged column for every raw trip, with whether it passes the outlier filter."""
    return staged_trip_features(_raw_trips(_src(spark, source_dir)))


# ---------------------------------------------------------------- mart and its uses


def mart_daily_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the daily KPI mart; return it in pickup_date order."""
    src = _src(spark, source_dir)
    return pipeline.build_whole_mart(_wh(spark, source_dir, "mart_daily_metrics"), src)


def export_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the mart, export it to one Parquet file, and return the exported rows."""
    src = _src(spark, source_dir)
    wh = _wh(spark, source_dir, "export_mart")
    return pipeline.export_mart(wh, pipeline.current_mart(wh, src))


def refresh_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole pipeline end to end; return the exported mart."""
    return pipeline.refresh_all(_wh(spark, source_dir, "refresh_all"), _src(spark, source_dir))


def mart_for_months(spark: SparkSession, source_dir: str, months=DEFAULT_MONTHS) -> DataFrame:
    """The daily mart from the trip files of ``months`` only."""
    src = _src(spark, source_dir)
    return sort_by_date(pipeline.mart_for_months(src, _stg_weather(src), list(months)))


def merge_mart_new_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored mart up to date with new trip months and new weather."""
    src = _src(spark, source_dir)
    return pipeline.merge_mart_new_months(_wh(spark, source_dir, "merge_mart_new_months"), src)


def publish_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every chart series and return every single figure of the dashboard, from the current mart."""
    return pipeline.publish_dashboard(_wh(spark, source_dir, "publish_dashboard"), _src(spark, source_dir))


def restate_mart_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correct the stored mart after weather was fetched again or came late; return the days that changed."""
    return pipeline.restate_mart_weather(_wh(spark, source_dir, "restate_mart_weather"), _src(spark, source_dir))


def weather_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart days split into bad-weather and fair-weather cohorts."""
    return insights.weather_cohorts(_mart(_src(spark, source_dir)))


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total trips and revenue, and unweighted means of daily fare, tip share and card share."""
    return insights.headline_kpis(_mart(_src(spark, source_dir)))


def weather_demand_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean trips per fair and per bad day, and the relative difference: does bad weather raise demand?"""
    return insights.weather_demand_uplift(_mart(_src(spark, source_dir)))


def cohort_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot numbers of daily trips for fair and bad days."""
    return insights.cohort_box_stats(insights.weather_cohorts(_mart(_src(spark, source_dir))))


def weather_label_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot numbers of daily trips per weather label."""
    return insights.weather_label_box_stats(_mart(_src(spark, source_dir)))


def hourly_weather_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup hour: mean trips per fair and per bad day, and the relative difference."""
    src = _src(spark, source_dir)
    return insights.hourly_weather_uplift(_stg_trips(src), _stg_weather(src))


def zone_weather_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup zone: mean trips per fair and per bad day, and the relative difference."""
    src = _src(spark, source_dir)
    zoned = stage_trips_with_zone(positive_trips(src.landed_trips()))
    return insights.zone_weather_uplift(zoned, _stg_weather(src))


def daypart_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daily morning-rush, evening-rush and night trips as three rows."""
    return insights.daypart_averages(_mart(_src(spark, source_dir)))


def precipitation_vs_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-day points of precipitation against trips, with label, revenue, fare and temperature."""
    return insights.precipitation_vs_demand(_mart(_src(spark, source_dir)))


def revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and trips marked by bad-weather days, in date order."""
    return insights.revenue_trend(_mart(_src(spark, source_dir)))


def card_share_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily card-payment share, in date order."""
    return insights.card_share_trend(_mart(_src(spark, source_dir)))


def bad_weather_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of all mart revenue earned on bad-weather days."""
    return insights.bad_weather_revenue_share(_mart(_src(spark, source_dir)))


def weather_label_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days, mean trips and mean revenue per day for each weather label."""
    return insights.weather_label_demand(_mart(_src(spark, source_dir)))


def demand_by_precipitation_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days, mean trips and mean revenue per day for dry, light, moderate and heavy precipitation."""
    return insights.demand_by_precipitation_band(_mart(_src(spark, source_dir)))


def rolling_demand_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips and revenue with their trailing 7-calendar-day means."""
    return insights.rolling_demand_trend(_mart(_src(spark, source_dir)))


def precip_trip_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of daily precipitation and daily trips."""
    return stats.precip_trip_correlation(_mart(_src(spark, source_dir)))


def weather_demand_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of daily trips on precipitation and mean temperature."""
    return stats.weather_demand_regression(_mart(_src(spark, source_dir)))


def daily_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips forecast for the days after the last delivered month from weekday, weather and recent demand."""
    src = _src(spark, source_dir)
    # The day rows are read several times, so trips are aggregated into them once.
    mart = _wh(spark, source_dir, "daily_demand_forecast").cut_lineage(_mart(src))
    last_month = src.landed_trips().agg(F.max("file_month")).first()[0]
    return models.daily_demand_forecast(mart, _stg_weather(src), last_month=last_month)


def trip_duration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and store a model of trip length; return its estimates for the latest month's trips."""
    src = _src(spark, source_dir)
    trips = models.trip_starts(kept_trips(positive_trips(src.landed_trips())), _stg_weather(src))
    return pipeline.train_duration_model(_wh(spark, source_dir, "trip_duration_model"), trips)


def weather_day_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather days grouped into types by temperature, precipitation and wind (k-means)."""
    return models.weather_day_clusters(_stg_weather(_src(spark, source_dir)))


# ---------------------------------------------------------------- trip breakdowns


def bad_weather_day_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips that the weather added or cost on each bad day, against near fair days of the same weekday."""
    src = _src(spark, source_dir)
    return demand.bad_weather_day_impact(_stg_trips(src), _stg_weather(src))


def peak_trips_on_road(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date: the most trips under way at once, when, and all hours driven."""
    return demand.peak_trips_on_road(_stg_trips(_src(spark, source_dir)))


def zone_hour_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips that start and end per zone and hour of day, to see where cabs pile up or run short."""
    return demand.zone_hour_balance(kept_trips(positive_trips(_src(spark, source_dir).landed_trips())))


def hourly_payment_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean staged fare and trips per pickup hour, time of day and payment method."""
    src = _src(spark, source_dir)
    if spark.conf.get(WAREHOUSE_CONF, None):
        return hourly_breakdown_of(pipeline.current_rollup(_wh(spark, source_dir, "hourly_payment_breakdown"), src))
    return insights.hourly_payment_breakdown(_stg_trips(src))


def trip_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored sums per file month, day, hour and payment method up to date; return them."""
    return rollup_figures(pipeline.current_rollup(_wh(spark, source_dir, "trip_rollup"), _src(spark, source_dir)))


def weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, active days, trips per day and mean fare and total per weekday."""
    return insights.weekday_profile(_stg_trips(_src(spark, source_dir)))


def monthly_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and active days per calendar month of pickup."""
    return insights.monthly_metrics(_stg_trips(_src(spark, source_dir)))


def daily_payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and share of the day per pickup date and payment method."""
    return insights.daily_payment_mix(_stg_trips(_src(spark, source_dir)))


def daily_daypart_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and share of the day per pickup date in all five times of day."""
    return insights.daily_daypart_mix(_stg_trips(_src(spark, source_dir)))


def cohort_hourly_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, days, mean fare and mean tip share per cohort and pickup hour."""
    src = _src(spark, source_dir)
    return insights.cohort_hourly_breakdown(_stg_trips(src), _stg_weather(src))


def approx_cohort_fare_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of trip totals on bad and fair days (mergeable sketch)."""
    src = _src(spark, source_dir)
    return stats.approx_cohort_fare_quartiles(_stg_trips(src), _stg_weather(src))


def approx_hourly_median_fare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median staged fare per pickup hour and payment method (mergeable sketch)."""
    return stats.approx_hourly_median_fare(_stg_trips(_src(spark, source_dir)))


def approx_distinct_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and a HyperLogLog estimate of distinct landed rows."""
    return stats.approx_distinct_trips(_src(spark, source_dir).landed_trips())


def sample_staged_trips(
    spark: SparkSession, source_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """A repeatable random sample of staged trips."""
    landed = _src(spark, source_dir).landed_trips(keys=ROW_KEY)
    return pipeline.stg_from_landed(stats.sample_rows(landed, fraction, seed))
