"""Decoding, validating and choosing stored weather responses.

Every response body below is made up for the test; some are deliberately broken.
"""

import datetime as dt
import json

from cabmetrics.sources.weather import payload_validation, weather_rows
from handmade import payload, payloads_df, weather_body

T = dt.datetime
GOOD = weather_body([("2023-03-01", 5.4, -4.7, 0.0, 32.9, 3.0), ("2023-03-02", 6.2, -1.9, None, 35.7, 1)])
REFETCH = weather_body([("2023-03-01", 5.5, -4.7, 0.1, 32.9, 3), ("2023-03-02", 6.2, -1.9, 0.0, 35.7, None)])
SHORT = json.dumps({"daily": {"time": ["2023-04-01", "2023-04-02"], "temperature_2m_max": [1, 2],
                              "temperature_2m_min": [0, 0], "precipitation_sum": [0, 0],
                              "windspeed_10m_max": [1, 1], "weathercode": [3]}})
NO_CODE = json.dumps({"daily": {"time": ["2023-05-01"], "temperature_2m_max": [1], "temperature_2m_min": [0],
                                "precipitation_sum": [0], "windspeed_10m_max": [1]}})
ROWS = [
    payload(10, "2023-03-01", "2023-03-31", GOOD, requested=T(2023, 7, 3, 9, 0)),
    payload(11, "2023-03-01", "2023-03-31", REFETCH, requested=T(2023, 7, 3, 12, 0)),
    payload(12, "2023-03-01", "2023-03-31", GOOD[:40], requested=T(2023, 7, 3, 13, 0)),
    payload(13, "2023-04-01", "2023-04-02", SHORT),
    payload(14, "2023-05-01", "2023-05-01", NO_CODE),
    payload(15, "2023-07-01", "2023-07-31", '{"error": true, "reason": "out of range"}', status=400),
    payload(16, "2023-06-01", "2023-06-02", "[1, 2, 3]"),
    payload(17, "2023-02-01", "2023-02-01", weather_body([("2023-02-01", 1, 0, 0, 1, 71)]), requested=T(2023, 7, 3)),
    payload(18, "2023-02-01", "2023-02-01", weather_body([("2023-02-01", 2, 0, 0, 1, 85)]), requested=T(2023, 7, 3)),
]


def test_validation_reasons_and_current_choice(spark):
    got = {r.payload_id: (r.reason, r.n_days, r.is_current) for r in payload_validation(payloads_df(spark, ROWS)).collect()}
    assert got == {
        10: (None, 2, False),
        11: (None, 2, True),
        12: ("not_json", None, False),
        13: ("length_mismatch", None, False),
        14: ("missing_array", None, False),
        15: ("http_status", None, False),
        16: ("not_json", None, False),
        17: (None, 1, False),
        18: (None, 1, True),
    }


def test_reasons_are_the_documented_ones(spark):
    from cabmetrics.sources.weather import REJECT_REASONS

    reasons = {r.reason for r in payload_validation(payloads_df(spark, ROWS)).collect()} - {None}
    assert reasons == set(REJECT_REASONS)


def test_landed_rows_take_the_latest_valid_response(spark):
    rows = weather_rows(payloads_df(spark, ROWS)).orderBy("date").collect()
    got = [(str(r.date), r.temp_max_c, r.precipitation, r.weather_code, r.weather_label, r.file_month) for r in rows]
    assert got == [
        ("2023-02-01", 2.0, 0.0, 85, "Stormy", "2023-02"),
        ("2023-03-01", 5.5, 0.1, 3, "Partly cloudy", "2023-03"),
        ("2023-03-02", 6.2, 0.0, None, "Overcast", "2023-03"),
    ]


def test_date_range_keeps_inclusive_days(spark):
    rows = weather_rows(payloads_df(spark, ROWS), start="2023-03-02", end="2023-03-02").collect()
    assert [str(r.date) for r in rows] == ["2023-03-02"]


def test_overlapping_requests_repeat_dates(spark):
    may = weather_body([("2023-05-31", 20, 10, 0, 5, 0), ("2023-06-01", 21, 11, 0, 5, 0)])
    june = weather_body([("2023-06-01", 21, 11, 0, 5, 0), ("2023-06-02", 22, 12, 0, 5, 0)])
    rows = weather_rows(payloads_df(spark, [payload(1, "2023-05-01", "2023-06-01", may),
                                            payload(2, "2023-06-01", "2023-06-02", june)])).collect()
    dates = sorted(str(r.date) for r in rows)
    assert dates == ["2023-05-31", "2023-06-01", "2023-06-01", "2023-06-02"]


def test_landing_status_breaks_start_ties_by_run_id(spark):
    from cabmetrics.schemas import INGEST_LOG
    from cabmetrics.sources.ingest_log import landing_status

    t = T(2023, 7, 1, 10, 0)
    # Landing attempts made up for the test: two start at the same instant.
    log = spark.createDataFrame(
        [
            (1, "trips", "2023-05", "f", "failed", T(2023, 7, 1, 9, 0), T(2023, 7, 1, 9, 5), "timed out"),
            (3, "trips", "2023-05", "f", "committed", t, T(2023, 7, 1, 10, 9), None),
            (2, "trips", "2023-05", "f", "started", t, None, None),
            (4, "trips", "2023-06", "f", "started", t, None, None),
        ],
        INGEST_LOG,
    )
    got = {r.file_month: r for r in landing_status(log).collect()}
    may, june = got["2023-05"], got["2023-06"]
    assert (may.attempts, may.committed, may.last_status, may.last_committed_at, may.open_attempt) == (
        3, True, "committed", T(2023, 7, 1, 10, 9), True
    )
    assert (june.committed, june.last_status, june.last_committed_at, june.open_attempt) == (False, "started", None, True)
