"""Spark session set-up for the trip analytics jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Recommended settings. The jobs read the zone-less trip timestamps as
# wall-clock values whatever the session zone; UTC is pinned so ad-hoc SQL on
# the same session agrees with them. AQE coalesces the many small shuffle partitions left
# by day-grain aggregates and splits skewed ones (one pickup date can hold a
# large share of all trips). A generated method above HotSpot's 8,000-byte
# limit is never JIT-compiled and runs interpreted; with this limit Spark
# falls back to per-operator code for such a stage instead.
RECOMMENDED_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    master: str | None = None,
    app_name: str = "cabmetrics",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to the data (a few hundred MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
