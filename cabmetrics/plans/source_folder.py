"""The source folder: delivered trip files, stored weather responses and the landing log.

Each table is a file or a folder of files, and more of them can arrive over time
(``taxi_trips.parquet``, ``taxi_trips.2023-07.parquet``, ...). Trip files may
come in any mix of column types; see :mod:`cabmetrics.sources.files`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.schemas import INGEST_LOG, LANDED_FILES, LANDED_TRIPS, LEGACY_TRIP_FILE, WEATHER_PAYLOADS
from cabmetrics.sources.files import data_files, read_layouts
from cabmetrics.sources.trips import conform, one_layout

TRIP_FILES_CONF = "spark.cabmetrics.trip.files"
#: Names of the files and folders that hold trips, unless the setting above says otherwise.
TRIP_FILES = "taxi_trips*"
WEATHER_PAYLOADS_FILE = "weather_payloads*"
#: Streams have to know their columns beforehand: name and layout of each group of trip files.
STREAMED_TRIP_FILES = (
    ("taxi_trips.*parquet", LANDED_TRIPS),
    ("taxi_trips_legacy.*parquet", LEGACY_TRIP_FILE),
)
INGEST_LOG_FILE = "ingest_log.parquet"
LANDED_FILES_FILE = "landed_files.parquet"


@dataclass(frozen=True)
class SourceFolder:
    spark: SparkSession
    path: str

    @property
    def trip_files(self) -> str:
        return f"{self.path.rstrip('/')}/{self.spark.conf.get(TRIP_FILES_CONF, TRIP_FILES)}"

    @property
    def weather_files(self) -> str:
        return f"{self.path.rstrip('/')}/{WEATHER_PAYLOADS_FILE}"

    def landed_trips(self, months: Sequence[str] | None = None, keys: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
        """All delivered trip rows with their file month, in one layout."""
        return one_layout(self._trips_by_layout, months, keys)

    @cached_property
    def _trips_by_layout(self) -> list[DataFrame]:
        """The trip files found when they were first asked for; one job reads their footers once."""
        return read_layouts(self.spark, self.trip_files)

    def state(self) -> str:
        """A text that changes when a trip or weather file is added, removed or replaced.

        Only names, sizes and change times are read, and Spark sums them up.
        """
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
        file_hash = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        parts = []
        for pattern in (self.trip_files, self.weather_files):
            data_files(self.spark, pattern)  # fails clearly if there are none
            parts.append(files.load(pattern).select(file_hash.alias("hash")))
        found = parts[0].union(parts[1]).agg(F.count(F.lit(1)).alias("files"), F.sum("hash").alias("hashes")).first()
        return f"{found.files} files, {found.hashes}"

    def weather_payloads(self) -> DataFrame:
        """All stored weather responses; fails if there are none."""
        frames = [conform(df, WEATHER_PAYLOADS) for df in read_layouts(self.spark, self.weather_files)]
        return reduce(DataFrame.unionByName, frames)

    def ingest_log(self) -> DataFrame:
        return conform(self.spark.read.parquet(f"{self.path}/{INGEST_LOG_FILE}"), INGEST_LOG)

    def landed_files(self) -> DataFrame:
        return conform(self.spark.read.parquet(f"{self.path}/{LANDED_FILES_FILE}"), LANDED_FILES)
