"""The command-line entry runs a job and writes its result."""

import pytest

from cabmetrics.__main__ import available_jobs, main
from cabmetrics.plans import jobs


def test_every_job_is_reachable_from_the_command_line():
    names = set(available_jobs())
    assert {"mart_daily_metrics", "refresh_all", "land_trip_months", "stream_mart_daily_metrics"} <= names
    assert not any(name.startswith("_") for name in names)


def test_cli_writes_the_result(spark, sf0001, tmp_path):
    out = tmp_path / "kpis"
    main(["headline_kpis", sf0001, "--output", str(out)])
    rows = spark.read.parquet(str(out)).collect()
    assert len(rows) == 1 and rows[0].total_trips > 0


def test_cli_passes_parameters_to_jobs_that_take_them(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    main(["mart_for_months", sf0001, "--months", "2023-02", "--output", out])
    assert spark.read.parquet(out).where("pickup_date between '2023-02-01' and '2023-02-28'").count() == 28
    main(["land_weather_months", sf0001, "--start", "2023-02-03", "--end", "2023-02-04", "--output", out])
    assert sorted(str(r.date) for r in spark.read.parquet(out).collect()) == ["2023-02-03", "2023-02-04"]
    main(["sample_staged_trips", sf0001, "--fraction", "1", "--seed", "3", "--output", out])
    assert spark.read.parquet(out).count() == jobs.stg_taxi_trips(spark, sf0001).count()
    with pytest.raises(SystemExit):
        main(["headline_kpis", sf0001, "--months", "2023-02"])
