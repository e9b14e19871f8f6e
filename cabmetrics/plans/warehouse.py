"""Where jobs keep what they write: landing zones, tables, quarantine, exports, stream state.

Set ``spark.cabmetrics.warehouse.dir`` to a shared folder (HDFS, object
store) to give all jobs one persistent warehouse: landings, logs and stream
checkpoints then carry over between runs, which is what makes reruns and
restarts resume. Without it, every job call is a self-contained run in a
fresh folder under ``spark.sql.warehouse.dir`` (keyed by application, source
folder, job and run), so ad-hoc runs never see or disturb each other's state.

A table is a Parquet folder per version: replacing it writes a new folder beside
the old one, and only a finished write counts. The catalog name is a view on the
folder in use and moves to the new one in a single statement. So whoever reads
meanwhile sees all old or all new rows. Older versions stay for running readers;
delete them by the rules of your storage.

Every warehouse has a catalog database of its own, so warehouses never see each
other's names. ``Warehouse.name("raw.taxi_trips")`` is the name to use in SQL.
"""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

WAREHOUSE_CONF = "spark.cabmetrics.warehouse.dir"
DATABASE_CONF = "spark.cabmetrics.warehouse.database"


def source_key(source_dir: str) -> str:
    """Readable, collision-safe folder name for a source folder."""
    tail = re.sub(r"[^A-Za-z0-9._-]", "_", source_dir.rstrip("/").split("/")[-1])[:40]
    digest = hashlib.sha1(source_dir.encode()).hexdigest()[:8]
    return f"{tail}-{digest}"


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str
    #: False for a folder that only one job call uses; keeping sums there for later runs would be in vain.
    lasting: bool = True

    @classmethod
    def for_job(cls, spark: SparkSession, source_dir: str, job: str) -> "Warehouse":
        """The configured shared warehouse, or a fresh folder for this one job call."""
        configured = spark.conf.get(WAREHOUSE_CONF, None)
        if configured:
            return cls(spark, configured.rstrip("/"))
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        app = spark.sparkContext.applicationId
        run = uuid.uuid4().hex[:12]
        return cls(spark, f"{base}/cabmetrics/{app}/{source_key(source_dir)}/{job}/{run}", lasting=False)

    # ------------------------------------------------------------ locations

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    @property
    def trip_landing(self) -> str:
        return self.path("landing/trips")

    @property
    def weather_landing(self) -> str:
        return self.path("landing/weather")

    def stream_checkpoint(self, query: str) -> str:
        return self.path(f"_streams/{query}")

    # ------------------------------------------------------------ catalog

    @property
    def database(self) -> str:
        """The catalog database of this warehouse; set ``spark.cabmetrics.warehouse.database`` to name it yourself."""
        configured = self.spark.conf.get(DATABASE_CONF, None)
        return configured or f"cabmetrics_{hashlib.sha1(self.root.encode()).hexdigest()[:12]}"

    def name(self, table: str) -> str:
        """Catalog name of a table or view: ``raw.taxi_trips`` is ``<database>.raw_taxi_trips``."""
        return f"{self.database}.{table.replace('.', '_')}"

    def register(self, table: str, folder: str) -> None:
        """Let the catalog name of ``table`` stand for the rows in ``folder``, from one moment to the next."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        name = self.name(table)
        if self.spark.catalog.tableExists(name) and self.spark.catalog.getTable(name).tableType != "VIEW":
            raise ValueError(f"the catalog holds a table {name} that this warehouse didn't create")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{folder.replace('`', '``')}`")

    # ------------------------------------------------------------ tables

    def versions(self, table: str) -> list[str]:
        """Folders of all finished writes of ``table``, oldest first.

        Spark leaves a ``_SUCCESS`` file at the end of a write; a folder
        without one is what a stopped run left behind. PySpark has no public
        call for this, so it asks Hadoop's FileSystem for the warehouse URI
        (HDFS, object stores and local paths alike).
        """
        jvm = self.spark.sparkContext._jvm
        found = []
        for pattern in ("/_SUCCESS", "/version-*/_SUCCESS"):
            path = jvm.org.apache.hadoop.fs.Path(self.path(table) + pattern)
            finished = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
            found += sorted(status.getPath().getParent().getName() for status in finished or [])
        return [f"{self.path(table)}/{name}" if name.startswith("version-") else self.path(table) for name in found]

    def exists(self, table: str) -> bool:
        """Whether a write of ``table`` has finished here."""
        return bool(self.versions(table))

    def replace_table(
        self, df: DataFrame, table: str, partition_by: str | None = None, observe: Sequence[Column] = ()
    ) -> dict[str, Any]:
        """Write ``df`` as the whole content of ``table``; readers see the old rows until all new ones are there.

        Returns what was observed during the write, without a second pass: the
        number of ``rows``, and the aggregates in ``observe``. For small notes
        that jobs leave for later runs, see :meth:`note`.
        """
        obs = Observation(f"rows_{table.replace('.', '_')}")
        folder = self._new_version(table)
        df.observe(obs, F.count(F.lit(1)).alias("rows"), *observe).write.partitionBy(*[partition_by] if partition_by else []).parquet(folder)
        observed = obs.get
        if observed["rows"] or not partition_by:  # an empty partitioned table has no files to take columns from
            self.register(table, folder)
        log.info("replaced %s: %d rows", table, observed["rows"])
        return observed

    def note(self, table: str, row: tuple, schema: str | StructType) -> None:
        """Keep one row for later runs, in the same way but without a catalog name."""
        self.spark.createDataFrame([row], schema).coalesce(1).write.parquet(self._new_version(table))

    def _new_version(self, table: str) -> str:
        before = self.versions(table)
        number = int(before[-1].rsplit("version-", 1)[1][:8]) + 1 if before and "version-" in before[-1] else 1
        return f"{self.path(table)}/version-{number:08d}-{uuid.uuid4().hex[:8]}"

    def append_table(self, df: DataFrame, table: str) -> None:
        """Add rows to a log, which is never replaced."""
        df.write.mode("append").parquet(self.path(table))

    def cut_lineage(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` in the cluster's checkpoint folder and drop its lineage.

        Needed before replacing a table the plan still reads. The folder is
        the session's ``spark.checkpoint.dir``; only when none is set does the
        warehouse provide one.
        """
        sc = self.spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(self.path("_checkpoints"))
        return df.checkpoint(eager=True)

    def table(self, table: str, schema: StructType | None = None) -> DataFrame:
        """The rows of the latest finished write; ``schema`` spares looking into its files."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.versions(table)[-1])

    def has_files(self, path: str) -> bool:
        """Whether a landing folder holds anything yet."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
