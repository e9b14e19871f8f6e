"""Trip-level expressions: load filter, outlier bounds, and staged features.

Each builder returns Spark SQL text over the raw trip columns, so the staging
view and the DataFrame jobs share one definition.
"""

from __future__ import annotations

from cabmetrics.functions.rounding import rnd

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Payment type codes and the names staging gives them; any other code,
# NULL included, is UNKNOWN_PAYMENT.
PAYMENT_METHODS = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute"}
UNKNOWN_PAYMENT = "Unknown"
CARD_PAYMENT = "Credit card"

# Times of day by pickup hour, inclusive ranges; other hours are LATE_NIGHT.
TIMES_OF_DAY = [
    ("Morning rush", 6, 9),
    ("Midday", 10, 15),
    ("Evening rush", 16, 19),
    ("Night", 20, 23),
]
LATE_NIGHT = "Late night"

# Columns the raw load requires to be strictly positive, with the reason a
# failing row is quarantined under, in the order they are checked.
LOAD_CHECKS = [
    ("passengers_not_positive", "passenger_count"),
    ("distance_not_positive", "trip_distance"),
    ("fare_not_positive", "fare_amount"),
    ("total_not_positive", "total_amount"),
]

# Staging outlier bounds, inclusive, on unrounded values, in check order:
# (reason, column, low, high). trip_seconds is the derived trip length.
OUTLIER_BOUNDS = [
    ("fare_range", "fare_amount", "2.5D", "500D"),
    ("distance_range", "trip_distance", "0.1D", "100D"),
    ("duration_range", "trip_seconds", "60", "14400"),
    ("passengers_range", "passenger_count", "1D", "6D"),
]


def wall_clock_seconds(ts: str) -> str:
    """Whole seconds since 1970-01-01 00:00 of a zone-less timestamp, fraction cut off.

    For ``timestamp_ntz`` values ``unix_timestamp`` counts wall-clock seconds
    (no session time zone, so no clock change, shifts it) as plain arithmetic
    on the stored microseconds. It truncates toward zero, so a value before
    1970 with a fraction of a second needs one second less to cut the
    fraction off toward the earlier second boundary.
    """
    before_1970_with_fraction = (
        f"{ts} < TIMESTAMP_NTZ'1970-01-01 00:00:00' AND date_trunc('SECOND', {ts}) <> {ts}"
    )
    return f"(unix_timestamp({ts}) - CAST({before_1970_with_fraction} AS BIGINT))"


# Helper columns computed once per row before staging: wall-clock epoch
# seconds of pickup and dropoff. Calendar fields and the trip length are
# arithmetic on them, so the (conditional) epoch expression runs once.
EPOCH_COLUMNS = [("pickup_s", wall_clock_seconds(PICKUP)), ("dropoff_s", wall_clock_seconds(DROPOFF))]

# Seconds from pickup to dropoff after cutting fractions of a second off both.
TRIP_SECONDS = "(dropoff_s - pickup_s)"


def day_number(seconds: str) -> str:
    """Days since 1970-01-01 from wall-clock epoch seconds (floored, so earlier dates are negative)."""
    return f"floor({seconds} / 86400D)"


def calendar_date(seconds: str) -> str:
    """The calendar date of wall-clock epoch seconds."""
    return f"date_from_unix_date(CAST({day_number(seconds)} AS INT))"


def hour_of_day(seconds: str) -> str:
    """The hour, 0-23, of wall-clock epoch seconds."""
    return f"(pmod({seconds}, 86400) div 3600)"


def weekday_from_sunday(seconds: str) -> str:
    """0 for Sunday through 6 for Saturday; 1970-01-01 was a Thursday (4)."""
    return f"pmod({day_number(seconds)} + 4, 7)"


POSITIVE_FILTER = " AND ".join(f"{column} > 0" for _, column in LOAD_CHECKS)

OUTLIER_FILTER = " AND ".join(
    f"{column} BETWEEN {low} AND {high}" for _, column, low, high in OUTLIER_BOUNDS
)


def rejection_reason_sql() -> str:
    """First failing load or staging check of a landed row, NULL when the row is kept.

    A NULL in a checked column fails that check. Expects ``trip_seconds``
    (see ``EPOCH_COLUMNS`` and ``TRIP_SECONDS``).
    """
    branches = [
        f"WHEN NOT coalesce({column} > 0, false) THEN '{reason}'" for reason, column in LOAD_CHECKS
    ]
    branches += [
        f"WHEN NOT coalesce({column} BETWEEN {low} AND {high}, false) THEN '{reason}'"
        for reason, column, low, high in OUTLIER_BOUNDS
    ]
    return "CASE " + " ".join(branches) + " END"


LOAD_REASONS = [reason for reason, _ in LOAD_CHECKS]


def payment_method_sql(code: str = "payment_type") -> str:
    """Payment method name of a payment type code; unknown codes and NULL give 'Unknown'."""
    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in PAYMENT_METHODS.items())
    return f"CASE {code} {whens} ELSE '{UNKNOWN_PAYMENT}' END"


def time_of_day_sql(hour: str) -> str:
    """Time-of-day label of an hour; hours outside the listed ranges are 'Late night'."""
    whens = " ".join(f"WHEN {hour} BETWEEN {lo} AND {hi} THEN '{name}'" for name, lo, hi in TIMES_OF_DAY)
    return f"CASE {whens} ELSE '{LATE_NIGHT}' END"


def staged_columns() -> list[tuple[str, str]]:
    """The fifteen staged trip columns as (name, SQL) over raw columns plus the epoch helpers and ``trip_seconds``."""
    return [
        ("pickup_at", PICKUP),
        ("dropoff_at", DROPOFF),
        # Calendar fields come from the epoch seconds by arithmetic: same
        # values as to_date/hour/dayofweek, without building date-time objects.
        ("pickup_date", calendar_date("pickup_s")),
        ("pickup_hour", f"CAST({hour_of_day('pickup_s')} AS BIGINT)"),
        ("day_of_week", f"CAST({weekday_from_sunday('pickup_s')} AS BIGINT)"),
        ("passenger_count", "passenger_count"),
        ("trip_distance_miles", rnd("trip_distance", 2)),
        ("trip_duration_minutes", rnd("trip_seconds / 60D", 2)),
        ("fare_amount", rnd("fare_amount", 2)),
        ("tip_amount", rnd("tip_amount", 2)),
        ("total_amount", rnd("total_amount", 2)),
        ("tip_pct", rnd("try_divide(tip_amount, fare_amount) * 100D", 1)),
        ("avg_speed_mph", rnd("try_divide(trip_distance, trip_seconds / 3600D)", 1)),
        ("payment_method", payment_method_sql()),
        ("time_of_day", time_of_day_sql(hour_of_day("pickup_s"))),
    ]


def staged_select_list() -> list[str]:
    """``staged_columns`` as ``SQL AS name`` items for ``selectExpr``."""
    return [f"{sql} AS {name}" for name, sql in staged_columns()]
