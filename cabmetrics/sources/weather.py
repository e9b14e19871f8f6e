"""Decoding stored daily-weather API responses.

A response body is one JSON object whose ``daily`` member holds parallel
arrays, one element per day. Decoding is a table-level job: every stored
response is parsed with ``from_json``, checked, and the chosen response of each
month is turned into one row per day with ``posexplode``. Nothing runs as a
Python UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.functions.weather import month_key_sql, weather_label_sql
from cabmetrics.schemas import LANDED_WEATHER

# The arrays of ``daily`` and the landed column each one fills. ``time`` holds
# ISO dates; weathercode arrives as integers or as floats such as 3.0, so all
# measures are parsed as doubles and the code is cast to a whole number.
DAILY_ARRAYS = [
    ("time", "date"),
    ("temperature_2m_max", "temp_max_c"),
    ("temperature_2m_min", "temp_min_c"),
    ("precipitation_sum", "precipitation"),
    ("windspeed_10m_max", "wind_speed"),
    ("weathercode", "weather_code"),
]

_DAILY_SCHEMA = "struct<daily: struct<time: array<string>, " + ", ".join(
    f"{name}: array<double>" for name, _ in DAILY_ARRAYS[1:]
) + ">>"

# Reasons a stored response is rejected, in the order they are checked.
REJECT_REASONS = ["http_status", "not_json", "missing_array", "length_mismatch"]


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``start_month``, ``reason``, ``is_valid``, ``n_days`` and the parsed ``daily``.

    ``reason`` is the first failing check: status not 200, body not a JSON
    object, ``daily`` or one of its six arrays absent, arrays of unequal length.
    """
    parsed = payloads.withColumn("_doc", F.from_json("body", _DAILY_SCHEMA))
    daily = F.col("_doc.daily")
    missing = daily.isNull()
    for name, _ in DAILY_ARRAYS:
        missing = missing | daily[name].isNull()
    n_time = F.size(daily["time"])
    mismatch = F.lit(False)
    for name, _ in DAILY_ARRAYS[1:]:
        mismatch = mismatch | (F.size(daily[name]) != n_time)
    reason = (
        F.when(F.col("http_status") != 200, "http_status")
        .when(F.json_object_keys("body").isNull(), "not_json")
        .when(missing, "missing_array")
        .when(mismatch, "length_mismatch")
    )
    return (
        parsed.withColumn("start_month", F.expr(month_key_sql("start_date")))
        .withColumn("reason", reason)
        .withColumn("is_valid", F.col("reason").isNull())
        .withColumn("n_days", F.when(F.col("is_valid"), n_time.cast("bigint")))
        .withColumn("daily", daily)
        .drop("_doc")
    )


def mark_current(validated: DataFrame) -> DataFrame:
    """Add ``is_current``: the valid response with the latest ``requested_at`` of its month.

    Ties go to the larger ``payload_id``. The window holds one month's
    responses, a handful of rows.
    """
    latest_first = Window.partitionBy("start_month", "is_valid").orderBy(
        F.col("requested_at").desc(), F.col("payload_id").desc()
    )
    return validated.withColumn(
        "is_current", F.col("is_valid") & (F.row_number().over(latest_first) == 1)
    )


def current_responses(payloads: DataFrame) -> DataFrame:
    """``payload_id`` of the response in use for each month."""
    return mark_current(validate_payloads(payloads)).where("is_current").select("payload_id")


def first_responses(payloads: DataFrame) -> DataFrame:
    """``payload_id`` of the first valid response of each month; ties go to the smaller id."""
    valid = validate_payloads(payloads).where("is_valid").groupBy("start_month")
    return valid.agg(F.min(F.struct("requested_at", "payload_id")).alias("first")).select("first.payload_id")


def rows_of_responses(payloads: DataFrame, chosen: DataFrame) -> DataFrame:
    """Landed weather rows of the responses whose ``payload_id`` is in ``chosen``."""
    return decode_days(validate_payloads(payloads).join(chosen, "payload_id", "left_semi"))


def payload_validation(payloads: DataFrame) -> DataFrame:
    """One row per stored response: month, validity, reason, day count, whether current."""
    return mark_current(validate_payloads(payloads)).select(
        "payload_id", "start_month", "is_valid", "reason", "n_days", "is_current"
    )


def decode_days(chosen: DataFrame, *carried: str) -> DataFrame:
    """One labelled weather row per array position of each chosen response.

    ``carried`` names columns of the response to keep; ``_pos`` is the position.
    """
    exploded = chosen.select(
        *[name for name in carried if name != "_pos"],
        F.col("start_month").alias("file_month"),
        "daily",
        F.posexplode(F.col("daily.time")).alias("_pos", "_time"),
    )
    cols = [F.expr("try_to_date(_time)").alias("date")]
    for name, column in DAILY_ARRAYS[1:]:
        value = F.get(F.col(f"daily.{name}"), F.col("_pos"))
        if column == "weather_code":
            value = value.cast("bigint")
        cols.append(value.alias(column))
    rows = exploded.select(*cols, "file_month", *carried)
    rows = rows.withColumn("weather_label", F.expr(weather_label_sql("weather_code")))
    return rows.select(*LANDED_WEATHER.fieldNames(), *carried)


def weather_rows(payloads: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Landed weather rows of the current response of every month.

    ``start``/``end`` (ISO dates, inclusive) keep only days in that range. A
    date may appear under two months when requests overlap.
    """
    chosen = mark_current(validate_payloads(payloads)).where("is_current")
    rows = decode_days(chosen)
    if start is not None:
        rows = rows.where(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        rows = rows.where(F.col("date") <= F.to_date(F.lit(end)))
    return rows


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Invalid responses with the reason they were rejected, for the quarantine table."""
    return (
        validate_payloads(payloads)
        .where(~F.col("is_valid"))
        .select("payload_id", "start_month", "requested_at", "http_status", "reason")
    )


#: What a date's row is taken from: the latest request, and the last position within it.
_NEWEST = ["requested_at", "payload_id", "position"]


def days_of_responses(payloads: DataFrame) -> DataFrame:
    """One row per date that valid responses hold, with the values of the latest one and the ids of all."""
    valid = validate_payloads(payloads).where("is_valid")
    rows = decode_days(valid, "requested_at", "payload_id", "_pos").withColumnRenamed("_pos", "position").where("date IS NOT NULL")
    return newest_per_date(rows.withColumn("payload_ids", F.array("payload_id")))


def newest_per_date(rows: DataFrame) -> DataFrame:
    """Merge weather rows by date; merging is the same in any order, and merging a row again changes nothing."""
    values = [name for name in LANDED_WEATHER.fieldNames() if name not in ("date", "file_month")]
    newest = F.max_by(F.struct(*values, *_NEWEST), F.struct(*_NEWEST)).alias("newest")
    ids = F.array_sort(F.array_distinct(F.flatten(F.collect_list("payload_ids")))).alias("payload_ids")
    return rows.groupBy("date").agg(newest, ids).select("date", "newest.*", "payload_ids")


def weather_days(days: DataFrame) -> DataFrame:
    """The current weather of each date, the response it comes from, and how many hold the date."""
    return days.select(
        "date", *[name for name in LANDED_WEATHER.fieldNames() if name not in ("date", "file_month")],
        "payload_id", F.size("payload_ids").cast("bigint").alias("responses"),
    )
