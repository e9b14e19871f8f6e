"""Jobs with side effects: landing, raw tables, staging views, mart, export, merge.

Every write goes through Spark's commit protocol, so a lost executor only
re-runs its tasks. Whole-table writes replace the table; month landings use
dynamic partition overwrite, so re-landing a month replaces a partial copy
instead of adding to it. A month counts as landed only once a 'committed' row
for it is in the landing log, and that row is written after the data.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabmetrics.operators.insights import (
    card_share_trend,
    cohort_box_stats,
    daypart_averages,
    headline_kpis,
    precipitation_vs_demand,
    revenue_trend,
    weather_cohorts,
    weather_demand_uplift,
)
from cabmetrics.operators.marts import TRIP_FIGURES, build_mart, daily_sums, finish_daily, join_daily_weather, one_sorted_partition, sort_by_date
from cabmetrics.operators.models import estimate_duration, fit_duration_model
from cabmetrics.operators.quality import (
    check_not_null,
    finish_trip_profile,
    not_null_failures,
    not_null_result,
    trip_profile_sums,
    weather_profile,
)
from cabmetrics.operators.rollup import ROLLUP_KEYS, daily_sums_of, roll_up_trips
from cabmetrics.operators.staging import publish_trip_view, publish_weather_view, stage_trips, stage_weather
from cabmetrics.plans.source_folder import SourceFolder
from cabmetrics.plans.warehouse import Warehouse
from cabmetrics.schemas import INGEST_LOG, LANDED_TRIPS, LANDED_WEATHER, RAW_WEATHER_COLUMNS
from cabmetrics.sources.ingest_log import COMMITTED, STARTED, committed_months, landing_reconciliation
from cabmetrics.sources.trips import FILE_KEY, archive_trips, file_months, raw_trips
from cabmetrics.sources.weather import (
    current_responses,
    days_of_responses,
    first_responses,
    newest_per_date,
    rejected_payloads,
    rows_of_responses,
    weather_days,
    weather_rows,
)

log = logging.getLogger(__name__)

RAW_TRIPS_TABLE = "raw.taxi_trips"
RAW_WEATHER_TABLE = "raw.weather"
#: One row of aggregates observed while the raw trip table was written.
RAW_TRIP_SUMS_TABLE = "quality.trip_sums"
TRIP_VIEW = "stg_taxi_trips"
WEATHER_VIEW = "stg_weather"
MART_TABLE = "mart_daily_metrics"
ROLLUP_TABLE = "rollup.trips"
#: The file months that are in the rollup, each with the state of its files.
ROLLUP_MONTHS_TABLE = "rollup.months"
TRIP_ARCHIVE_TABLE = "archive.trips"
WEATHER_DAYS_TABLE = "weather.days"
DURATION_MODEL_FOLDER = "models/trip_duration"
DURATION_ERROR_TABLE = "quality.trip_duration_error"
#: What the stored mart was built from: the state of the source files, trip months and weather responses.
MART_SOURCES_TABLE = "quality.mart_sources"
LANDING_LOG_TABLE = "raw.landing_log"
LANDED_FILES_TABLE = "raw.landed_files"
TRIP_QUARANTINE_TABLE = "quarantine.rejected_trips"
PAYLOAD_QUARANTINE_TABLE = "quarantine.weather_payloads"
NOT_NULL_FAILURES_TABLE = "quarantine.not_null_failures"
NOT_NULL_RESULTS_TABLE = "quality.not_null_checks"
TRIP_PROFILE_TABLE = "quality.trip_profile"
WEATHER_PROFILE_TABLE = "quality.weather_profile"
EXPORT_FOLDER = "export/mart_daily_metrics"
TRIPS = "trips"
# Landed months and months merged into the mart are separate facts, so they
# are logged under separate names.
MART_MONTHS = "mart"


# ---------------------------------------------------------------- landing log


def landing_log(wh: Warehouse, source_log: DataFrame) -> DataFrame:
    """The delivered landing history plus the attempts this warehouse recorded."""
    if wh.exists(LANDING_LOG_TABLE):
        return source_log.unionByName(wh.table(LANDING_LOG_TABLE))
    return source_log


def _months(df: DataFrame) -> list[str]:
    """Distinct file months of ``df`` (one value per calendar month, so the list stays small)."""
    return sorted(r.file_month for r in df.select("file_month").distinct().collect() if r.file_month)


def landed_file_log(wh: Warehouse, source_files: DataFrame) -> DataFrame:
    """The delivered list of landed data files plus those this warehouse wrote."""
    if wh.exists(LANDED_FILES_TABLE):
        return source_files.unionByName(wh.table(LANDED_FILES_TABLE))
    return source_files


def record_landings(
    wh: Warehouse, history: DataFrame, dataset: str, months: Sequence[str], status: str, folder: str, runs: dict[str, int] | None = None
) -> dict[str, int]:
    """Append one landing-log row per month with ``status``; return the attempts' ids, which ``runs`` may give."""
    if not months:
        return {}
    if runs is None:
        last = history.agg(F.max("run_id")).first()[0] or 0
        runs = {month: last + i for i, month in enumerate(months, 1)}
    now = dt.datetime.now().replace(microsecond=0)
    finished = now if status != STARTED else None
    rows = [(runs[m], dataset, m, f"{folder}/file_month={m}", status, now, finished, None) for m in months]
    wh.append_table(wh.spark.createDataFrame(rows, INGEST_LOG), LANDING_LOG_TABLE)
    return runs


def _land_rows(wh: Warehouse, src: SourceFolder, trips: DataFrame, months: Sequence[str], folder: str) -> None:
    """Write the rows of ``months`` as partitions of ``folder``, and log them: started, files with row counts, committed.

    Rows are counted in the files as written, of which only the footers are
    read. The last log row makes the landing valid, all of it at once.
    """
    history = landing_log(wh, src.ingest_log())
    runs = record_landings(wh, history, TRIPS, months, STARTED, folder)
    (
        trips.where(F.col("file_month").isin(list(months)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_month")
        .parquet(folder)
    )
    attempts = wh.spark.createDataFrame(list(runs.items()), "file_month string, run_id bigint")
    written = wh.spark.read.schema(LANDED_TRIPS).parquet(folder).where(F.col("file_month").isin(list(months)))
    last = landed_file_log(wh, src.landed_files()).agg(F.coalesce(F.max("file_id"), F.lit(0))).first()[0]
    files = written.groupBy("file_month", F.col("_metadata.file_path").alias("file_name")).agg(F.count(F.lit(1)).alias("row_count"))
    files = files.join(attempts, "file_month").select(
        (F.monotonically_increasing_id() + last + 1).alias("file_id"), "run_id", "file_name", "row_count", F.localtimestamp().alias("written_at")
    )
    wh.append_table(files, LANDED_FILES_TABLE)
    record_landings(wh, history, TRIPS, months, COMMITTED, folder, runs)
    log.info("landed trip months %s", months)


def land_trip_months(
    wh: Warehouse, src: SourceFolder, months: Sequence[str] | None = None
) -> DataFrame:
    """Land the requested trip months that have no committed landing yet.

    ``months`` None or empty means every month the source holds; unknown keys
    are skipped with a warning. Each month becomes its own ``file_month=``
    partition, replacing any partial copy from a stopped run; then one
    'committed' log row per month is appended. A second run lands nothing.
    Returns the rows landed by this run.
    """
    trips = src.landed_trips()
    available = _months(trips)
    requested = list(months) if months else available
    for m in requested:
        if m not in available:
            log.warning("unknown trip month %s: no source files, skipping", m)
    done = set(_months(committed_months(landing_log(wh, src.ingest_log()), TRIPS)))
    to_land = [m for m in requested if m in available and m not in done]
    if to_land:
        _land_rows(wh, src, trips, to_land, wh.trip_landing)
    else:
        log.info("no trip month to land")
    return read_landed_trips(wh, to_land)


def read_landed_trips(wh: Warehouse, months: Sequence[str]) -> DataFrame:
    """Landed trip rows of ``months``, each from the partition of its latest committed landing."""
    landed = wh.spark.createDataFrame([], LANDED_TRIPS)
    if not months or not wh.exists(LANDING_LOG_TABLE):
        return landed
    valid = wh.table(LANDING_LOG_TABLE).where((F.col("dataset") == TRIPS) & (F.col("status") == COMMITTED) & F.col("file_month").isin(list(months)))
    latest = valid.groupBy("file_month").agg(F.max_by("file_name", F.struct("started_at", "run_id")).alias("folder"))
    by_root: dict[str, list[str]] = {}
    for row in latest.collect():
        by_root.setdefault(row.folder.rsplit("/", 1)[0], []).append(row.folder)
    parts = [wh.spark.read.schema(LANDED_TRIPS).option("basePath", root).parquet(*folders) for root, folders in by_root.items()]
    return reduce(DataFrame.unionByName, parts) if parts else landed


def repair_landings(wh: Warehouse, src: SourceFolder) -> DataFrame:
    """Land every month again whose committed landing is incomplete; return what each one held before and after.

    A repaired month is written to a folder of its own, and the log row that
    commits it moves readers there. Months that are gone from the source keep
    what they hold. A second run repairs nothing.
    """
    trips = src.landed_trips()

    def landings() -> DataFrame:
        return landing_reconciliation(trips, landing_log(wh, src.ingest_log()), landed_file_log(wh, src.landed_files()))

    before = landings().where("NOT complete AND run_id IS NOT NULL").collect()  # one row per month
    broken = [row.file_month for row in before if row.source_rows > 0]
    if broken:
        _land_rows(wh, src, trips, broken, f"{wh.trip_landing}_repaired/{uuid.uuid4().hex[:12]}")
    after = {row.file_month: row for row in landings().where(F.col("file_month").isin(broken)).collect()} if broken else {}
    rows = [
        (row.file_month, row.run_id, row.landed_rows, after[row.file_month].landed_rows if row.file_month in after else row.landed_rows, row.file_month in after)
        for row in before
    ]
    return wh.spark.createDataFrame(rows, "file_month string, replaced_run_id bigint, rows_before bigint, rows_after bigint, repaired boolean")


def land_weather_months(
    wh: Warehouse, payloads: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Decode stored weather responses and land one partition per request start month.

    Invalid responses go to the quarantine table with their reason. Only the
    months present in this run are replaced (dynamic partition overwrite), and
    with ``start`` or ``end`` only their days in that range. Returns those days.
    """
    wh.replace_table(rejected_payloads(payloads), PAYLOAD_QUARANTINE_TABLE)
    rows = weather_rows(payloads, start, end)
    landed = rows
    if (start or end) and wh.has_files(wh.weather_landing):
        # Days outside the range stay as they were landed; they lie in the partitions that are replaced.
        inside = F.lit(True)
        if start:
            inside &= F.col("date") >= F.to_date(F.lit(start))
        if end:
            inside &= F.col("date") <= F.to_date(F.lit(end))
        others = read_landed_weather(wh).where(~F.coalesce(inside, F.lit(False))).join(rows.select("file_month").distinct(), "file_month", "left_semi")
        landed = wh.cut_lineage(rows.unionByName(others))
    (
        landed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_month")
        .parquet(wh.weather_landing)
    )
    return rows


def read_landed_weather(wh: Warehouse) -> DataFrame:
    """Every landed weather row, with the month partition it was landed under."""
    return wh.spark.read.schema(LANDED_WEATHER).parquet(wh.weather_landing)


# ---------------------------------------------------------------- raw tables


def load_raw_trips(wh: Warehouse, landed: DataFrame) -> DataFrame:
    """Replace raw.taxi_trips with the positive rows of ``landed`` (13 columns).

    What the profile and the not-null test need is observed during the write
    and stored as one row, so neither reads the table again.
    """
    raw = raw_trips(landed)
    sums = [*trip_profile_sums(), F.count_if(F.col("fare_amount").isNull()).alias("failures")]
    observed = wh.replace_table(raw, RAW_TRIPS_TABLE, observe=sums)
    schema = raw.agg(*sums).schema
    wh.note(RAW_TRIP_SUMS_TABLE, tuple(observed[name] for name in schema.names), schema)
    log.info("loaded %d rows into %s", observed["rows"], RAW_TRIPS_TABLE)
    return wh.table(RAW_TRIPS_TABLE)


def load_raw_weather(wh: Warehouse, landed_weather: DataFrame) -> DataFrame:
    """Replace raw.weather with every landed weather row, unfiltered."""
    observed = wh.replace_table(landed_weather.select(*RAW_WEATHER_COLUMNS), RAW_WEATHER_TABLE)
    log.info("loaded %d rows into %s", observed["rows"], RAW_WEATHER_TABLE)
    return wh.table(RAW_WEATHER_TABLE)


def report_profiles(wh: Warehouse, raw_weather_df: DataFrame) -> tuple[dict, dict]:
    """Store and log the trip and weather profiles (one row each).

    The trip profile comes from what was observed while the raw table was
    written, that of the few weather rows from an aggregate. Each row is kept as a table
    (``quality.trip_profile``, ``quality.weather_profile``) so a run's report
    outlives the run.
    """
    reports = []
    for name, profile in (
        (TRIP_PROFILE_TABLE, finish_trip_profile(wh.table(RAW_TRIP_SUMS_TABLE))),
        (WEATHER_PROFILE_TABLE, weather_profile(raw_weather_df)),
    ):
        row = profile.first()
        wh.replace_table(wh.spark.createDataFrame([row], profile.schema), name)
        log.info("%s: %s", name, row.asDict())
        reports.append(row.asDict())
    return reports[0], reports[1]


def run_not_null_check(wh: Warehouse, df: DataFrame, table: str, column: str, failures: DataFrame | None = None) -> DataFrame:
    """Run a not-null data test on the rows of ``table``, store its result row, and quarantine failing rows.

    ``failures`` holds their number if it is known already; rows are then read only to quarantine them.
    """
    result = check_not_null(df, table, column) if failures is None else not_null_result(failures, table, column)
    row = result.first()
    if row.failures > 0:
        wh.replace_table(not_null_failures(df, column), NOT_NULL_FAILURES_TABLE)
        log.warning("not_null %s.%s failed on %d rows", table, column, row.failures)
    else:
        log.info("not_null %s.%s passed", table, column)
    checked = wh.spark.createDataFrame([row], result.schema)
    wh.replace_table(checked, NOT_NULL_RESULTS_TABLE)
    return checked


# ---------------------------------------------------------------- mart


def current_rollup(wh: Warehouse, src: SourceFolder) -> DataFrame:
    """The stored sums per file month, brought up to date by reading only months whose files changed."""
    trips = src.landed_trips(keys=FILE_KEY)
    # One row per calendar month, so the comparison fits the driver.
    now = {r.file_month: r.files for r in file_months(trips).collect()}
    held = wh.table(ROLLUP_MONTHS_TABLE).first().files if wh.exists(ROLLUP_TABLE) and wh.exists(ROLLUP_MONTHS_TABLE) else {}
    changed = [month for month in now if held.get(month or "") != now[month]]
    gone = [month for month in held if month not in now and month]
    if held and not changed and not gone:
        return wh.table(ROLLUP_TABLE)
    if None in changed or len(changed) == len(now) or not held:
        rows = roll_up_trips(trips)
    else:
        rows = wh.table(ROLLUP_TABLE).where(~F.col("file_month").isin(changed + gone))
        if changed:
            rows = rows.unionByName(roll_up_trips(trips.where(F.col("file_month").isin(changed))))
    wh.replace_table(rows.repartition(1).sortWithinPartitions(*ROLLUP_KEYS), ROLLUP_TABLE)
    wh.note(ROLLUP_MONTHS_TABLE, ({month or "": files for month, files in now.items()},), "files map<string,string>")
    log.info("rolled up trip months %s", changed)
    return wh.table(ROLLUP_TABLE)


def rolled_up_months(wh: Warehouse) -> list[str]:
    """The file months whose trips are in the stored sums."""
    return [month for month in wh.table(ROLLUP_MONTHS_TABLE).first().files if month]


def mart_of(daily: DataFrame, payloads: DataFrame) -> DataFrame:
    """The daily mart from sums per day and the current weather."""
    return join_daily_weather(finish_daily(daily), stage_weather(weather_rows(payloads)))


def store_mart(wh: Warehouse, mart: DataFrame, months: Sequence[str], responses: DataFrame, state: str | None = None) -> DataFrame:
    """Replace the stored mart table, rows in pickup_date order; return it sorted.

    What it was built from is noted: the trip ``months``, the weather
    ``responses``, and the ``state`` of the source files if it covers them all.
    """
    wh.replace_table(one_sorted_partition(mart), MART_TABLE)
    held = sorted(r.payload_id for r in responses.collect())  # one per month
    wh.note(MART_SOURCES_TABLE, (state, sorted(months), held), "state string, months array<string>, responses array<bigint>")
    return sort_by_date(wh.table(MART_TABLE))


def build_whole_mart(wh: Warehouse, src: SourceFolder) -> DataFrame:
    """Build the mart from all source files and store it."""
    state = src.state()
    payloads = src.weather_payloads()
    if wh.lasting:
        daily = daily_sums_of(current_rollup(wh, src))
        months = rolled_up_months(wh)
    else:
        daily, months = daily_sums(stg_from_landed(src.landed_trips())), []
    return store_mart(wh, mart_of(daily, payloads), months, current_responses(payloads), state)


def current_mart(wh: Warehouse, src: SourceFolder) -> DataFrame:
    """The stored mart if it was built from exactly the present source files, else a new one."""
    if wh.exists(MART_TABLE) and wh.exists(MART_SOURCES_TABLE) and wh.table(MART_SOURCES_TABLE).first().state == src.state():
        log.info("%s is current", MART_TABLE)
        return wh.table(MART_TABLE)
    return build_whole_mart(wh, src)


def publish_dashboard(wh: Warehouse, src: SourceFolder) -> DataFrame:
    """Store the chart series and return the single figures, all from the current mart."""
    mart = current_mart(wh, src)
    series = {
        "precipitation_vs_demand": precipitation_vs_demand(mart),
        "cohort_box_stats": cohort_box_stats(weather_cohorts(mart)),
        "revenue_trend": revenue_trend(mart),
        "card_share_trend": card_share_trend(mart),
    }
    for name, rows in series.items():
        wh.replace_table(rows, name)

    def figures(panel: str, one_row: DataFrame) -> DataFrame:
        values = one_row.select(*[F.col(c).cast("double").alias(c) for c in one_row.columns])
        return values.unpivot([], values.columns, "metric", "value").select(F.lit(panel).alias("panel"), "metric", "value")

    dayparts = daypart_averages(mart).select(F.lit("time_of_day"), "period", "avg_trips")
    return figures("headline", headline_kpis(mart)).union(figures("weather", weather_demand_uplift(mart))).union(dayparts)


def restate_mart_weather(wh: Warehouse, src: SourceFolder) -> DataFrame:
    """Bring the stored mart's weather up to date; return its rows of the dates that changed.

    Weather from the responses that the mart holds is compared with that of
    the current ones. Dates that differ get their weather joined anew to their
    stored trip figures; trips aren't read. Without a stored mart, one is built
    first with each month's first response. A second run changes nothing.
    """
    payloads = src.weather_payloads()
    current = current_responses(payloads)
    if not wh.exists(MART_TABLE):
        first = first_responses(payloads)
        weather = stage_weather(rows_of_responses(payloads, first))
        rollup = current_rollup(wh, src)
        store_mart(wh, join_daily_weather(finish_daily(daily_sums_of(rollup)), weather), rolled_up_months(wh), first)
    sources = wh.table(MART_SOURCES_TABLE)
    held = sources.select(F.explode("responses").alias("payload_id"))
    old, new = (stage_weather(rows_of_responses(payloads, chosen)) for chosen in (held, current))
    rows = old.withColumn("_copies", F.lit(-1)).unionByName(new.withColumn("_copies", F.lit(1)))
    differing = rows.groupBy(*old.columns).agg(F.sum("_copies").alias("_copies")).where("_copies <> 0")
    dates = wh.cut_lineage(differing.select(F.col("weather_date").alias("pickup_date")).distinct())

    stored = wh.table(MART_TABLE)
    figures = stored.join(dates, "pickup_date", "left_semi").select(*TRIP_FIGURES).dropDuplicates(["pickup_date"])
    corrected = wh.cut_lineage(join_daily_weather(figures, new))
    if corrected.isEmpty():
        log.info("the weather of %s is current", MART_TABLE)
    else:
        kept = stored.join(dates, "pickup_date", "left_anti")
        store_mart(wh, kept.unionByName(corrected), sources.first().months, current)
    return sort_by_date(corrected)


def train_duration_model(wh: Warehouse, trips: DataFrame) -> DataFrame:
    """Learn trip length from all months but the latest, store the model, and estimate the latest month's trips.

    The mean absolute error is stored beside that of always answering the
    median length of the trips learned from. With a single month there is
    nothing to learn from, and no row. The stored model is a Spark ML
    ``PipelineModel`` that takes the columns of ``operators.models.trip_starts``.
    """
    latest = trips.agg(F.max("file_month")).first()[0]
    train, test = trips.where(F.col("file_month") < latest), trips.where(F.col("file_month") == latest)
    median = train.agg(F.percentile_approx("trip_duration_minutes", 0.5)).first()[0]
    if median is None:
        return test.limit(0).select("pickup_at", "trip_distance_miles", "trip_duration_minutes", F.lit(0.0).alias("estimated_minutes"))
    model = fit_duration_model(train)
    model.write().overwrite().save(wh.path(DURATION_MODEL_FOLDER))
    estimates = estimate_duration(model, test)
    errors = estimates.agg(
        F.count(F.lit(1)).alias("test_trips"),
        F.avg(F.abs(F.col("estimated_minutes") - F.col("trip_duration_minutes"))).alias("model_error"),
        F.avg(F.abs(median - F.col("trip_duration_minutes"))).alias("median_error"),
    )
    report = wh.spark.createDataFrame([errors.first()], errors.schema)
    wh.replace_table(report, DURATION_ERROR_TABLE)
    log.info("trip length model: %s", report.first().asDict())
    return estimates


def export_mart(wh: Warehouse, mart: DataFrame) -> DataFrame:
    """Copy the whole mart to exactly one Parquet file, replacing the previous export.

    One file is safe here: the mart has one row per day (a few more where a
    weather date repeats).
    """
    path = wh.path(EXPORT_FOLDER)
    one_sorted_partition(mart).write.mode("overwrite").parquet(path)
    exported = wh.spark.read.parquet(path)
    log.info("exported %d mart rows to %s", exported.count(), path)
    return sort_by_date(exported)


def publish_staging_views(wh: Warehouse) -> None:
    """Publish this warehouse's staging views over its raw tables."""
    publish_trip_view(wh.spark, wh.name(RAW_TRIPS_TABLE), wh.name(TRIP_VIEW))
    publish_weather_view(wh.spark, wh.name(RAW_WEATHER_TABLE), wh.name(WEATHER_VIEW))


def stg_from_landed(landed: DataFrame) -> DataFrame:
    """Staged trips from landed rows: load filter, outlier filter, staged columns."""
    return stage_trips(raw_trips(landed))


def refresh_all(wh: Warehouse, src: SourceFolder) -> DataFrame:
    """Land, load, profile, stage, build, test and export, in that order.

    Each step replaces what it writes, and landing skips committed months, so
    a rerun, or a run restarted after a stop at any step, ends in the same
    state and returns the same exported rows.
    """
    land_trip_months(wh, src)
    land_weather_months(wh, src.weather_payloads())
    raw_t = load_raw_trips(wh, src.landed_trips())
    raw_w = load_raw_weather(wh, read_landed_weather(wh))
    report_profiles(wh, raw_w)
    publish_staging_views(wh)
    mart = build_whole_mart(wh, src)
    run_not_null_check(wh, raw_t, RAW_TRIPS_TABLE, "fare_amount", wh.table(RAW_TRIP_SUMS_TABLE))
    return export_mart(wh, mart)


def mart_for_months(src: SourceFolder, stg_weather: DataFrame, months: Sequence[str]) -> DataFrame:
    """The daily mart built from the trip files of ``months`` only.

    The month filter is pushed into every trip scan (and prunes ``file_month=``
    partition folders where files are stored that way). Stray pickups inside
    those files form their own days. Weather is all of ``stg_weather``.
    """
    if not months:
        raise ValueError("months must be a non-empty list of 'YYYY-MM' keys")
    return build_mart(stg_from_landed(src.landed_trips(months)), stg_weather)


def merge_mart_new_months(wh: Warehouse, src: SourceFolder) -> DataFrame:
    """Bring the stored mart up to date with new trip months and new weather.

    Trips are read only for months whose sums aren't stored yet. Without a
    stored mart, one is built first from the months committed in the landing
    log. Only dates whose figures or weather changed get new rows; the result
    equals a full build. A rerun with nothing new changes nothing, and landing
    isn't affected: merged months still get landed.
    """
    history = landing_log(wh, src.ingest_log())
    payloads = src.weather_payloads()
    state = src.state()
    rollup = current_rollup(wh, src)
    months, responses = rolled_up_months(wh), current_responses(payloads)
    if not wh.exists(MART_TABLE):
        old = [month for month in _months(committed_months(history, TRIPS)) if month in months]
        store_mart(wh, mart_of(daily_sums_of(rollup.where(F.col("file_month").isin(old))), payloads), old, responses)
    old = wh.table(MART_SOURCES_TABLE).first().months
    stored, merged = wh.table(MART_TABLE), wh.cut_lineage(mart_of(daily_sums_of(rollup), payloads))
    rows = stored.withColumn("_copies", F.lit(-1)).unionByName(merged.withColumn("_copies", F.lit(1)))
    differing = rows.groupBy(*stored.columns).agg(F.sum("_copies").alias("_copies")).where("_copies <> 0")
    dates = wh.cut_lineage(differing.select("pickup_date").distinct())
    new = [month for month in months if month not in old]
    if new or not dates.isEmpty():
        kept = stored.join(dates, "pickup_date", "left_anti")
        changed = merged.join(dates, "pickup_date", "left_semi")
        store_mart(wh, kept.unionByName(changed), months, responses, state)
        record_landings(wh, history, MART_MONTHS, new, COMMITTED, wh.path(MART_TABLE))
        log.info("merged trip months %s into %s", new, MART_TABLE)
    return sort_by_date(wh.table(MART_TABLE))


# ---------------------------------------------------------------- stored by record, and by day


def store_trip_archive(wh: Warehouse, src: SourceFolder) -> DataFrame:
    """Replace the archive, which holds every trip record once, in a folder per pickup month."""
    wh.replace_table(archive_trips(src.landed_trips()), TRIP_ARCHIVE_TABLE, partition_by="pickup_month")
    columns = [name for name in LANDED_TRIPS.fieldNames() if name != "file_month"]
    schema = StructType([LANDED_TRIPS[name] for name in columns]).add("pickup_month", "string").add("first_file_month", "string").add("deliveries", "long")
    return wh.table(TRIP_ARCHIVE_TABLE, schema).select(*schema.names)


def upsert_weather_days(wh: Warehouse, payloads: DataFrame) -> DataFrame:
    """Merge stored responses into the table of one weather row per date; return its rows.

    Dates that no new response holds keep their rows, and a second run changes nothing.
    """
    new = days_of_responses(payloads)
    if wh.exists(WEATHER_DAYS_TABLE):
        stored = wh.table(WEATHER_DAYS_TABLE)
        merged = wh.cut_lineage(newest_per_date(stored.unionByName(new)))
        if merged.exceptAll(stored).isEmpty():
            log.info("%s is current", WEATHER_DAYS_TABLE)
            return weather_days(stored)
        new = merged
    wh.replace_table(new.repartition(1).sortWithinPartitions("date"), WEATHER_DAYS_TABLE)
    return weather_days(wh.table(WEATHER_DAYS_TABLE))
