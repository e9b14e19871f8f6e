"""Intermediate tables that survive the loss of an executor, and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables that the innermost ``temporary_tables`` block deletes at its end.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def shared_folder(df: DataFrame) -> str:
    """The session's checkpoint folder; in local mode below the warehouse folder where none is set."""
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and context.master.partition("[")[0] != "local":
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(configured or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints")
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, however
    often they use the table, and nothing before it runs again.
    """
    path = f"{shared_folder(df)}/tables/{uuid.uuid4().hex}"
    if (temporary := _temporary.get()) is not None:
        temporary.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the tables that ``stored`` writes inside the block once it ends.

    What was computed from them has to be written before that. Yields the list
    of their folders; one that is taken off the list stays.
    """
    tables: list[str] = []
    before = _temporary.set(tables)
    try:
        yield tables
    finally:
        _temporary.reset(before)
        for table in tables:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_within(df: DataFrame, rows: int) -> DataFrame:
    """Mark a stored, narrow table for broadcast if it has at most ``rows`` rows; larger ones join by shuffle."""
    return F.broadcast(df) if df.count() <= rows else df
