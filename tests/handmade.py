"""Small hand-built inputs whose results are worked out by hand.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from cabmetrics.schemas import LANDED_TRIPS, WEATHER_PAYLOADS

T = dt.datetime


def trip(pickup, dropoff, passengers, distance, fare, tip, total, payment, month="2023-01"):
    return (
        2, pickup, dropoff, passengers, distance, 1.0, "N", 132, 48, payment,
        fare, 0.0, 0.5, tip, 0.0, 1.0, total, 2.5, 0.0, month,
    )


T1 = trip(T(2023, 1, 1, 8, 0), T(2023, 1, 1, 8, 15), 1.0, 3.0, 15.0, 3.0, 19.5, 1)
T2 = trip(T(2023, 1, 1, 17, 0), T(2023, 1, 1, 17, 30), 2.0, 5.0, 25.0, 0.0, 26.5, 2)
T3 = trip(T(2023, 1, 2, 23, 59, 30), T(2023, 1, 3, 0, 0, 30), 6.0, 0.1, 2.5, 0.5, 4.5, 3)
T4 = trip(T(2023, 1, 3, 10, 0), T(2023, 1, 3, 14, 0), 1.0, 100.0, 500.0, 50.0, 551.5, 4)
T5 = trip(T(2022, 12, 31, 5, 0, 0, 900000), T(2022, 12, 31, 5, 1, 0, 100000), 1.0, 0.5, 4.0, 1.0, 6.5, 0)


def _t1(**changes):
    row = list(T1)
    names = LANDED_TRIPS.fieldNames()
    for key, value in changes.items():
        row[names.index(key)] = value
    return tuple(row)


# Dropped by the raw load (a non-positive or missing value).
LOAD_DROPS = [
    _t1(passenger_count=None),
    _t1(trip_distance=0.0),
    _t1(fare_amount=-15.0),
    _t1(total_amount=0.0),
]
# Kept by the load, dropped by the staging outlier filter.
STAGING_DROPS = [
    _t1(passenger_count=7.0),
    _t1(fare_amount=2.499),
    _t1(trip_distance=100.01),
    _t1(tpep_dropoff_datetime=T(2023, 1, 1, 8, 0, 0)),
    _t1(tpep_dropoff_datetime=T(2023, 1, 1, 8, 0, 59)),
    _t1(tpep_dropoff_datetime=T(2023, 1, 1, 12, 0, 1)),
]
TRIPS = [T1, T2, T3, T4, T5] + LOAD_DROPS + STAGING_DROPS


def trips_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else TRIPS, LANDED_TRIPS)


def weather_body(days):
    """A response body in the API's shape: ``days`` is a list of (date, max, min, rain, wind, code)."""
    keys = ["time", "temperature_2m_max", "temperature_2m_min", "precipitation_sum", "windspeed_10m_max", "weathercode"]
    daily = {k: [d[i] for d in days] for i, k in enumerate(keys)}
    return json.dumps({"latitude": 40.7, "timezone": "America/New_York", "daily": daily})


WEATHER_DAYS = [
    ("2023-01-01", 10, 4, 5.0, 12, 63),
    ("2023-01-02", 1, -3, 0.4, 20, 73),
    ("2023-01-03", 8, 2, 5.004, 30, 80),
    ("2023-01-04", 6, 0, None, 5, None),
]


def payload(pid, start, end, body, status=200, requested=T(2023, 2, 1, 9, 0)):
    return (pid, requested, start, end, status, body)


def payloads_df(spark, rows=None):
    if rows is None:
        rows = [payload(1, "2023-01-01", "2023-01-04", weather_body(WEATHER_DAYS))]
    return spark.createDataFrame(rows, WEATHER_PAYLOADS)
