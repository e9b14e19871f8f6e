"""Run one job from the command line.

    python -m cabmetrics mart_daily_metrics /data/landing
    PYTHONPATH=. spark-submit --conf spark.cabmetrics.warehouse.dir=s3a://bucket/wh \\
        cabmetrics/__main__.py refresh_all s3a://bucket/landing --output s3a://bucket/out/mart

Without ``--output`` the first rows are shown; with it the whole result is
written there as Parquet (the result never passes through the driver).
"""

from __future__ import annotations

import argparse
import inspect
import logging

from cabmetrics.plans import jobs
from cabmetrics.session import build_session
from cabmetrics.streaming import jobs as stream_jobs


#: Options that are passed on to the jobs that take them.
JOB_PARAMETERS = ("months", "start", "end", "fraction", "seed")


def available_jobs() -> dict:
    """Every runnable job by name, batch and streaming."""
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job, show or write its result."""
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="cabmetrics", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("source_dir", help="folder with the trip files, weather responses and landing log")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; leave unset under spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--months", type=lambda text: text.split(","), help="trip months, e.g. 2023-01,2023-02")
    parser.add_argument("--start", help="first weather date, e.g. 2023-01-01")
    parser.add_argument("--end", help="last weather date")
    parser.add_argument("--fraction", type=float, help="share of the trips to sample")
    parser.add_argument("--seed", type=int, help="seed of the sample")
    args = parser.parse_args(argv)
    job = registry[args.job]
    given = {name: value for name in JOB_PARAMETERS if (value := getattr(args, name)) is not None}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} doesn't take {', '.join(sorted(unknown))}")

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(args.master)
    result = job(spark, args.source_dir, **given)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
