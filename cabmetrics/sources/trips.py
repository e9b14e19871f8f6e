"""Reading monthly trip files.

Monthly files do not all share physical types: older ones store
passenger_count and RatecodeID as integers and have no airport_fee. Spark
cannot read such a mix with one schema, so the files are grouped by the types in
their footers, each group is read on its own and cast by column name to
``LANDED_TRIPS``, and the groups are combined with ``unionByName``. The plan
stays one scan per layout.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cabmetrics.functions.trips import DROPOFF, PICKUP, POSITIVE_FILTER
from cabmetrics.schemas import LANDED_TRIPS, RAW_TRIP_COLUMNS

#: Keys that a read can add: of a row by its place, and of the file it lies in, which changes when the file does.
ROW_KEY = {"row_key": ("_metadata.file_name", "_metadata.row_index")}
FILE_KEY = {"file_key": ("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, casting each; absent columns become NULL."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            column = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                column = column.cast(field.dataType)
        else:
            column = F.lit(None).cast(field.dataType)
        cols.append(column.alias(field.name))
    return df.select(*cols)


def one_layout(
    trip_files: Sequence[DataFrame], months: Sequence[str] | None = None, keys: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Trip files as read by ``read_layouts``, in one DataFrame in the ``LANDED_TRIPS`` layout.

    ``months`` keeps only those file months; the predicate is pushed into each
    scan (and prunes ``file_month=`` directories when files are stored that
    way). Files that hold no trips make it fail. ``keys`` adds hashes of what
    Spark knows about each row's file, such as ``ROW_KEY``.
    """
    keys = keys or {}
    layout = StructType([*LANDED_TRIPS.fields, *[StructField(name, LongType()) for name in keys]])
    frames = []
    for df in trip_files:
        if PICKUP not in df.columns or DROPOFF not in df.columns:
            raise ValueError(f"no trip files: {df.inputFiles()[0]} has no column {PICKUP} or {DROPOFF}")
        if months is not None:
            df = df.where(F.col("file_month").isin(list(months)))
        for name, parts in keys.items():
            df = df.withColumn(name, F.xxhash64(*parts))
        frames.append(conform(df, layout))
    return reduce(lambda a, b: a.unionByName(b), frames)


def positive_trips(landed: DataFrame) -> DataFrame:
    """Rows whose passenger count, distance, fare and total are all above 0 (NULL fails)."""
    return landed.where(F.expr(POSITIVE_FILTER))


def raw_trips(landed: DataFrame) -> DataFrame:
    """The raw trip table: positive rows, thirteen columns, values unchanged."""
    return positive_trips(landed).select(*RAW_TRIP_COLUMNS)


def file_months(landed: DataFrame) -> DataFrame:
    """Every file month with its ``source_rows`` and ``files``, a text that changes when a file holding it does.

    ``landed`` has ``file_key``. Only the month column is read.
    """
    per_file = landed.groupBy("file_month", "file_key").agg(F.count(F.lit(1)).alias("source_rows"))
    files = F.concat_ws(" ", F.sum(F.col("file_key").cast("decimal(38,0)")).cast("string"), F.count(F.lit(1)).cast("string"))
    return per_file.groupBy("file_month").agg(F.sum("source_rows").alias("source_rows"), files.alias("files"))


def archive_trips(landed: DataFrame, parts_per_month: int = 32) -> DataFrame:
    """Each different trip record once, with its pickup month, first file month and number of deliveries.

    Records are the same if all trip columns are equal, NULL matching NULL. One
    shuffle by pickup month and hour both brings them together and sorts them
    for storing by month; ``parts_per_month`` spreads each month over that many
    tasks and files.
    """
    columns = [name for name in LANDED_TRIPS.fieldNames() if name != "file_month"]
    month = F.date_format(PICKUP, "yyyy-MM").alias("pickup_month")
    part = F.pmod(F.xxhash64(PICKUP), F.lit(parts_per_month)).alias("part")
    dealt = landed.select("*", month, part).repartition("pickup_month", "part")
    records = dealt.groupBy("pickup_month", "part", *columns).agg(
        F.min("file_month").alias("first_file_month"), F.count(F.lit(1)).alias("deliveries")
    )
    return records.select(*columns, "pickup_month", "first_file_month", "deliveries")
