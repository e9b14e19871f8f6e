"""Weather expressions: WMO code labels, staged weather columns, bad-weather flag."""

from __future__ import annotations

from cabmetrics.functions.rounding import rnd

# WMO weather-code ranges (inclusive; None means no upper end) and their labels,
# in the order they are tried; the first match wins. 'Rainy' can never match,
# because 'Foggy / drizzle' already takes 61-67; it is kept so the table reads
# as the labelling rule does, and callers may pass corrected ranges.
WEATHER_CODE_LABELS = [
    ("Clear", 0, 0),
    ("Partly cloudy", 1, 3),
    ("Foggy / drizzle", 45, 67),
    ("Rainy", 61, 67),
    ("Snowy", 71, 77),
    ("Stormy", 80, None),
]
# Label of every other code, a missing one included.
DEFAULT_WEATHER_LABEL = "Overcast"

# A day is bad weather when precipitation exceeds this many millimetres or
# its label is one of BAD_WEATHER_LABELS.
BAD_WEATHER_PRECIPITATION_MM = 5
BAD_WEATHER_LABELS = ("Snowy",)


def weather_label_sql(code: str, rules=WEATHER_CODE_LABELS, default: str = DEFAULT_WEATHER_LABEL) -> str:
    """Label of a WMO weather code: the first matching range wins, else ``default``."""
    whens = []
    for label, low, high in rules:
        cond = f"{code} >= {low}" if high is None else f"{code} BETWEEN {low} AND {high}"
        whens.append(f"WHEN {cond} THEN '{label}'")
    return f"CASE {' '.join(whens)} ELSE '{default}' END"


def bad_weather_sql(precipitation: str, label: str) -> str:
    """True on heavy precipitation (unrounded) or a bad label; never NULL."""
    labels = ", ".join(f"'{x}'" for x in BAD_WEATHER_LABELS)
    return (
        f"coalesce({precipitation} > {BAD_WEATHER_PRECIPITATION_MM}D OR {label} IN ({labels}), false)"
    )


def staged_weather_columns() -> list[tuple[str, str]]:
    """The eight staged weather columns as (name, SQL) over raw weather columns."""
    return [
        ("weather_date", "CAST(date AS DATE)"),
        ("temp_max_c", rnd("temp_max_c", 1)),
        ("temp_min_c", rnd("temp_min_c", 1)),
        ("temp_avg_c", rnd("(temp_max_c + temp_min_c) / 2D", 1)),
        ("precipitation_mm", rnd("precipitation", 2)),
        ("wind_speed_kmh", rnd("wind_speed", 1)),
        ("weather_label", "weather_label"),
        ("is_bad_weather_day", bad_weather_sql("precipitation", "weather_label")),
    ]


def staged_weather_select_list() -> list[str]:
    """``staged_weather_columns`` as ``SQL AS name`` items for ``selectExpr``."""
    return [f"{sql} AS {name}" for name, sql in staged_weather_columns()]


def month_key_sql(date_text: str) -> str:
    """'YYYY-MM' storage key of an ISO date string: its first seven characters."""
    return f"substring({date_text}, 1, 7)"
