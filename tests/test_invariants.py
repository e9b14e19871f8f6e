"""Results that must agree with each other, and must not depend on partitioning."""

from pyspark.sql import functions as F

from cabmetrics.operators import insights, quality
from cabmetrics.operators.marts import build_mart
from cabmetrics.plans import jobs
from cabmetrics.plans.source_folder import SourceFolder
from compare import diff


def test_mart_does_not_depend_on_partitioning(spark, sf001):
    src = SourceFolder(spark, sf001)
    stg, stg_w = jobs._stg_trips(src), jobs._stg_weather(src)
    baseline = build_mart(stg, stg_w).collect()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("1", "37"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            shuffled = build_mart(stg.repartition(int(partitions) + 3), stg_w).collect()
            assert diff(shuffled, baseline, digits=17) is None
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_counts_add_up_across_jobs(spark, sf001):
    src = SourceFolder(spark, sf001)
    landed = src.landed_trips()
    stg = jobs._stg_trips(src)
    staged = stg.count()
    mart = jobs._mart(src)
    distinct_days = mart.dropDuplicates(["pickup_date"])
    assert distinct_days.agg(F.sum("total_trips")).first()[0] == staged
    assert insights.hourly_payment_breakdown(stg).agg(F.sum("trips")).first()[0] == staged
    assert insights.daily_daypart_mix(stg).agg(F.sum("trips")).first()[0] == staged
    summary = quality.rejection_summary(landed)
    assert summary.agg(F.sum("rows")).first()[0] == landed.count()
    assert summary.where("reason = 'kept'").agg(F.sum("rows")).first()[0] == staged
    assert quality.rejected_trips(landed).count() == landed.count() - staged


def test_day_shares_add_up_to_100(spark, sf001):
    stg = jobs._stg_trips(SourceFolder(spark, sf001))
    for mix in (insights.daily_payment_mix(stg), insights.daily_daypart_mix(stg)):
        totals = mix.groupBy("pickup_date").agg(F.sum("share_pct").alias("s")).collect()
        assert all(abs(r.s - 100.0) < 1e-9 for r in totals)


def test_a_date_holding_a_third_of_all_trips(spark, sf001, tmp_path):
    import datetime as dt
    import os
    import shutil

    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from cabmetrics.operators.reference_sql import BY_JOB
    from compare import duckdb_rows

    folder = tmp_path / "skewed"
    folder.mkdir()
    for name in ("taxi_trips_legacy.parquet", "weather_payloads.parquet", "ingest_log.parquet"):
        shutil.copy(os.path.join(sf001, name), folder / name)
    trips = pq.read_table(os.path.join(sf001, "taxi_trips.parquet"))
    pickup = trips.column("tpep_pickup_datetime")
    day_start = pa.scalar(dt.datetime(2023, 3, 14), type=pickup.type)
    day_end = pa.scalar(dt.datetime(2023, 3, 15), type=pickup.type)
    hot = trips.filter(pc.and_(pc.greater_equal(pickup, day_start), pc.less(pickup, day_end)))
    copies = max(1, (trips.num_rows // 2) // max(hot.num_rows, 1))
    skewed = pa.concat_tables([trips] + [hot] * copies)
    pq.write_table(skewed, str(folder / "taxi_trips.parquet"))
    assert (hot.num_rows * (copies + 1)) * 3 >= skewed.num_rows

    for name in ("mart_daily_metrics", "cohort_hourly_breakdown", "repeated_trip_rows"):
        df = getattr(jobs, name)(spark, str(folder))
        cols, ref_rows = duckdb_rows(str(folder), BY_JOB[name])
        assert df.columns == cols
        problem = diff(df.collect(), ref_rows)
        assert problem is None, (name, problem)
