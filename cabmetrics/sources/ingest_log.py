"""The landing log: one row per attempt to land a monthly file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Attempt statuses in the landing log; only COMMITTED means a month is complete.
COMMITTED = "committed"
FAILED = "failed"
STARTED = "started"


def committed_months(log: DataFrame, dataset: str) -> DataFrame:
    """Distinct file months of ``dataset`` with at least one committed attempt.

    A failed attempt, or one left at 'started' by a writer that stopped, does
    not count: only a committed landing means the month is complete.
    """
    return (
        log.where((F.col("dataset") == dataset) & (F.col("status") == COMMITTED))
        .select("file_month")
        .distinct()
    )


def landing_status(log: DataFrame) -> DataFrame:
    """Per (dataset, file_month): attempts, committed, last status, last commit, open attempt."""
    return log.groupBy("dataset", "file_month").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.col("status") == COMMITTED).alias("committed"),
        F.max_by("status", F.struct("started_at", "run_id")).alias("last_status"),
        F.max(F.when(F.col("status") == COMMITTED, F.col("finished_at"))).alias("last_committed_at"),
        F.bool_or(F.col("finished_at").isNull()).alias("open_attempt"),
    )


def landing_reconciliation(landed_trips: DataFrame, log: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Per month: rows in the trip files against the rows its valid landing wrote.

    The latest committed attempt is the valid one, as it replaced what earlier
    ones landed. A month is complete if all rows are there and every file of
    the landing has a row count.
    """
    no_run = F.lit(None).cast("struct<started_at:timestamp_ntz,run_id:bigint>")
    sources = landed_trips.groupBy("file_month").agg(F.count(F.lit(1)).alias("source_rows"), no_run.alias("landing"))
    committed = F.when(F.col("status") == COMMITTED, F.struct("started_at", "run_id"))
    attempts = log.where(F.col("dataset") == "trips").select("file_month", F.lit(0).cast("long").alias("source_rows"), committed.alias("landing"))
    months = (
        sources.unionByName(attempts)
        .groupBy("file_month")
        .agg(F.sum("source_rows").alias("source_rows"), F.max("landing").alias("landing"))
        .select("file_month", "source_rows", F.col("landing.run_id").alias("run_id"))
    )
    files = landed_files.groupBy("run_id").agg(
        F.sum("row_count").alias("landed_rows"), F.count_if(F.col("row_count").isNull()).alias("uncounted_files")
    )
    counted = months.join(files, "run_id", "left").select(
        "file_month",
        "source_rows",
        "run_id",
        F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"),
        F.coalesce("uncounted_files", F.lit(0)).alias("uncounted_files"),
    )
    missing = F.col("source_rows") - F.col("landed_rows")
    complete = F.col("run_id").isNotNull() & (missing == 0) & (F.col("uncounted_files") == 0)
    return counted.select("*", missing.alias("missing_rows"), complete.alias("complete"))
