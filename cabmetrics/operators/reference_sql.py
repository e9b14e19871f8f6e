"""Reference SQL for DuckDB, used by the tests to check the Spark jobs.

Each ``*_SQL`` constant computes one job's result from the raw source tables,
registered as views named ``taxi_trips``, ``taxi_trips_legacy``,
``weather_payloads`` and ``ingest_log``. The SQL is written independently of
the Spark code (DuckDB's own JSON, date and integer functions) and spells out
the same rules: rounding half away from zero after scaling in double, exact
scaled-integer sums, whole-second trip lengths.
"""

from __future__ import annotations


def _d(x) -> str:
    return f"CAST({x} AS DOUBLE)"


def _rnd(x: str, places: int) -> str:
    """Scale in double, round half away from zero, scale back; ``+ 0.0`` clears -0.0."""
    s = _d(10**places)
    return f"(round(({x}) * {s}, 0) / {s} + 0.0)"


def _scaled(x: str, places: int) -> str:
    return f"CAST(round(({x}) * {_d(10**places)}, 0) AS BIGINT)"


def _half_away(num: str, den: str) -> str:
    return (
        f"(CASE WHEN ({num}) >= 0 THEN (2 * ({num}) + ({den})) // (2 * ({den})) "
        f"ELSE -((-2 * ({num}) + ({den})) // (2 * ({den}))) END)"
    )


def _mean(s: str, n: str, vp: int, op: int) -> str:
    if op >= vp:
        num, den = f"({s}) * {10 ** (op - vp)}", f"({n})"
    else:
        num, den = f"({s})", f"({n}) * {10 ** (vp - op)}"
    return f"(CASE WHEN ({n}) = 0 THEN NULL ELSE {_d(_half_away(num, den))} / {_d(10**op)} END)"


def _ratio(num: str, den: str, places: int = 0, factor: int = 1) -> str:
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"{_d(f'({num}) * {factor}')} / ({_d(den)} * {_d(10**places)}) END)"
    )


_TRIP_COLS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE) AS passenger_count, "
    "trip_distance, CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, "
    "payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
    "congestion_surcharge"
)
RAW13 = (
    "tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, fare_amount, extra, mta_tax, "
    "tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type, RatecodeID"
)
LANDED20 = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, file_month"
)

_TOD = (
    "CASE WHEN hour(tpep_pickup_datetime) BETWEEN 6 AND 9 THEN 'Morning rush' "
    "WHEN hour(tpep_pickup_datetime) BETWEEN 10 AND 15 THEN 'Midday' "
    "WHEN hour(tpep_pickup_datetime) BETWEEN 16 AND 19 THEN 'Evening rush' "
    "WHEN hour(tpep_pickup_datetime) BETWEEN 20 AND 23 THEN 'Night' ELSE 'Late night' END"
)
_PAY = (
    "CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
    "WHEN 4 THEN 'Dispute' ELSE 'Unknown' END"
)
_KEEP = (
    "fare_amount BETWEEN 2.5 AND 500 AND trip_distance BETWEEN 0.1 AND 100 "
    "AND trip_seconds BETWEEN 60 AND 14400 AND passenger_count BETWEEN 1 AND 6"
)
_STAGED = f"""
    tpep_pickup_datetime AS pickup_at,
    tpep_dropoff_datetime AS dropoff_at,
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
    CAST(dayofweek(tpep_pickup_datetime) AS BIGINT) AS day_of_week,
    passenger_count,
    {_rnd('trip_distance', 2)} AS trip_distance_miles,
    {_rnd(f'trip_seconds / {_d(60)}', 2)} AS trip_duration_minutes,
    {_rnd('fare_amount', 2)} AS fare_amount,
    {_rnd('tip_amount', 2)} AS tip_amount,
    {_rnd('total_amount', 2)} AS total_amount,
    {_rnd(f'tip_amount / NULLIF(fare_amount, 0) * {_d(100)}', 1)} AS tip_pct,
    {_rnd(f'trip_distance / NULLIF(trip_seconds / {_d(3600)}, 0)', 1)} AS avg_speed_mph,
    {_PAY} AS payment_method,
    {_TOD} AS time_of_day"""

_REASON = """CASE
    WHEN NOT coalesce(passenger_count > 0, false) THEN 'passengers_not_positive'
    WHEN NOT coalesce(trip_distance > 0, false) THEN 'distance_not_positive'
    WHEN NOT coalesce(fare_amount > 0, false) THEN 'fare_not_positive'
    WHEN NOT coalesce(total_amount > 0, false) THEN 'total_not_positive'
    WHEN NOT coalesce(fare_amount BETWEEN 2.5 AND 500, false) THEN 'fare_range'
    WHEN NOT coalesce(trip_distance BETWEEN 0.1 AND 100, false) THEN 'distance_range'
    WHEN NOT coalesce(trip_seconds BETWEEN 60 AND 14400, false) THEN 'duration_range'
    WHEN NOT coalesce(passenger_count BETWEEN 1 AND 6, false) THEN 'passengers_range'
  END"""

TRIP_CTES = f"""
landed AS (
  SELECT {_TRIP_COLS}, airport_fee, file_month FROM taxi_trips
  UNION ALL
  SELECT {_TRIP_COLS}, CAST(NULL AS DOUBLE) AS airport_fee, file_month FROM taxi_trips_legacy
),
landed_timed AS (
  SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_seconds FROM landed
),
raw_trips AS (
  SELECT {RAW13} FROM landed
  WHERE passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0
),
timed AS (
  SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_seconds FROM raw_trips
),
stg AS (
  SELECT {_STAGED}
  FROM timed WHERE {_KEEP}
)"""

_DAILY_JSON = (
    '{"daily":{"time":["VARCHAR"],"temperature_2m_max":["DOUBLE"],"temperature_2m_min":["DOUBLE"],'
    '"precipitation_sum":["DOUBLE"],"windspeed_10m_max":["DOUBLE"],"weathercode":["DOUBLE"]}}'
)
_ARRAYS = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum", "windspeed_10m_max", "weathercode"]
_LABEL = (
    "CASE WHEN weather_code = 0 THEN 'Clear' WHEN weather_code BETWEEN 1 AND 3 THEN 'Partly cloudy' "
    "WHEN weather_code BETWEEN 45 AND 67 THEN 'Foggy / drizzle' WHEN weather_code BETWEEN 71 AND 77 THEN 'Snowy' "
    "WHEN weather_code >= 80 THEN 'Stormy' ELSE 'Overcast' END"
)

WEATHER_CTES = f"""
payloads AS (
  SELECT payload_id, requested_at, http_status, body, substr(start_date, 1, 7) AS start_month,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj
  FROM weather_payloads
),
decoded AS (
  SELECT *, json_transform(CASE WHEN is_obj THEN body END, '{_DAILY_JSON}').daily AS d FROM payloads
),
checked AS (
  SELECT *, CASE
      WHEN http_status <> 200 THEN 'http_status'
      WHEN NOT is_obj THEN 'not_json'
      WHEN d IS NULL OR d.time IS NULL {''.join(f' OR d.{a} IS NULL' for a in _ARRAYS)} THEN 'missing_array'
      WHEN {' OR '.join(f'len(d.{a}) <> len(d.time)' for a in _ARRAYS)} THEN 'length_mismatch'
    END AS reason
  FROM decoded
),
ranked AS (
  SELECT *, reason IS NULL AS is_valid,
         row_number() OVER (PARTITION BY start_month, reason IS NULL ORDER BY requested_at DESC, payload_id DESC) AS rk
  FROM checked
),
unnested AS (
  SELECT start_month, unnest(d.time) AS t, unnest(d.temperature_2m_max) AS temp_max_c,
         unnest(d.temperature_2m_min) AS temp_min_c, unnest(d.precipitation_sum) AS precipitation,
         unnest(d.windspeed_10m_max) AS wind_speed, unnest(d.weathercode) AS code
  FROM ranked WHERE is_valid AND rk = 1
),
landed_weather AS (
  SELECT CAST(t AS DATE) AS date, temp_max_c, temp_min_c, precipitation, wind_speed,
         CAST(trunc(code) AS BIGINT) AS weather_code, start_month AS file_month
  FROM unnested
),
labelled_weather AS (
  SELECT date, temp_max_c, temp_min_c, precipitation, wind_speed, weather_code, {_LABEL} AS weather_label, file_month
  FROM landed_weather
),
raw_weather AS (
  SELECT date, temp_max_c, temp_min_c, precipitation, wind_speed, weather_code, weather_label FROM labelled_weather
),
stg_weather AS (
  SELECT CAST(date AS DATE) AS weather_date,
    {_rnd('temp_max_c', 1)} AS temp_max_c,
    {_rnd('temp_min_c', 1)} AS temp_min_c,
    {_rnd(f'(temp_max_c + temp_min_c) / {_d(2)}', 1)} AS temp_avg_c,
    {_rnd('precipitation', 2)} AS precipitation_mm,
    {_rnd('wind_speed', 1)} AS wind_speed_kmh,
    weather_label,
    coalesce(precipitation > 5 OR weather_label IN ('Snowy'), false) AS is_bad_weather_day
  FROM raw_weather
)"""


def _daily_cte(source: str = "stg") -> str:
    return f"""
daily_sums AS (
  SELECT pickup_date, count(*) AS total_trips, sum(passenger_count) AS total_passengers,
    sum({_scaled('total_amount', 2)}) AS rc,
    sum({_scaled('tip_pct', 1)}) AS tt, count(tip_pct) AS tn,
    sum({_scaled('trip_distance_miles', 2)}) AS dh,
    sum({_scaled('trip_duration_minutes', 2)}) AS uh,
    sum({_scaled('avg_speed_mph', 1)}) AS st, count(avg_speed_mph) AS sn,
    count(*) FILTER (WHERE payment_method = 'Credit card') AS card,
    count(*) FILTER (WHERE time_of_day = 'Morning rush') AS morning_rush_trips,
    count(*) FILTER (WHERE time_of_day = 'Evening rush') AS evening_rush_trips,
    count(*) FILTER (WHERE time_of_day = 'Night') AS night_trips
  FROM {source} GROUP BY pickup_date
),
mart AS (
  SELECT d.pickup_date, CAST(d.total_trips AS BIGINT) AS total_trips, d.total_passengers,
    {_d('d.rc')} / {_d(100)} AS total_revenue,
    {_mean('d.rc', 'd.total_trips', 2, 2)} AS avg_fare,
    {_mean('d.tt', 'd.tn', 1, 1)} AS avg_tip_pct,
    {_mean('d.dh', 'd.total_trips', 2, 2)} AS avg_distance_miles,
    {_mean('d.uh', 'd.total_trips', 2, 1)} AS avg_duration_min,
    {_mean('d.st', 'd.sn', 1, 1)} AS avg_speed_mph,
    {_mean('d.card * 100', 'd.total_trips', 0, 1)} AS pct_card_payments,
    CAST(d.morning_rush_trips AS BIGINT) AS morning_rush_trips,
    CAST(d.evening_rush_trips AS BIGINT) AS evening_rush_trips,
    CAST(d.night_trips AS BIGINT) AS night_trips,
    w.temp_avg_c, w.temp_max_c, w.temp_min_c, w.precipitation_mm, w.wind_speed_kmh, w.weather_label,
    w.is_bad_weather_day,
    CASE WHEN w.is_bad_weather_day THEN {_d('d.rc')} / {_d(100)} END AS bad_weather_revenue
  FROM daily_sums d LEFT JOIN stg_weather w ON d.pickup_date = w.weather_date
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


ALL_CTES = _with(TRIP_CTES, WEATHER_CTES, _daily_cte())

# ---------------------------------------------------------------- raw and staged

LOAD_RAW_TRIPS_SQL = _with(TRIP_CTES) + "SELECT * FROM raw_trips"
STG_TAXI_TRIPS_SQL = _with(TRIP_CTES) + "SELECT * FROM stg"
TRIP_FEATURES_SQL = _with(TRIP_CTES) + f"SELECT {_STAGED}, coalesce({_KEEP}, false) AS passes_filters FROM timed"
LAND_WEATHER_MONTHS_SQL = _with(WEATHER_CTES) + "SELECT * FROM labelled_weather"
LOAD_RAW_WEATHER_SQL = _with(WEATHER_CTES) + "SELECT * FROM raw_weather"
STG_WEATHER_SQL = _with(WEATHER_CTES) + "SELECT * FROM stg_weather"
PAYLOAD_VALIDATION_SQL = _with(WEATHER_CTES) + """SELECT payload_id, start_month, is_valid, reason,
  CASE WHEN is_valid THEN CAST(len(d.time) AS BIGINT) END AS n_days, is_valid AND rk = 1 AS is_current
FROM ranked"""

# ---------------------------------------------------------------- mart and its copies

MART_DAILY_METRICS_SQL = ALL_CTES + "SELECT * FROM mart ORDER BY pickup_date"
MART_FOR_MONTHS_SQL = (
    _with(
        TRIP_CTES.replace("FROM taxi_trips\n", "FROM taxi_trips WHERE file_month IN ('2023-01')\n").replace(
            "FROM taxi_trips_legacy\n", "FROM taxi_trips_legacy WHERE file_month IN ('2023-01')\n"
        ),
        WEATHER_CTES,
        _daily_cte(),
    )
    + "SELECT * FROM mart ORDER BY pickup_date"
)

# ---------------------------------------------------------------- profiles and checks


def _profile(keys: str) -> str:
    group = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    return f"""SELECT {sel}CAST(count(*) AS BIGINT) AS total_rows,
  min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup,
  CAST(round(CAST(min(fare_amount) AS DECIMAL(24, 6)), 2) AS DOUBLE) AS min_fare,
  CAST(round(CAST(max(fare_amount) AS DECIMAL(24, 6)), 2) AS DOUBLE) AS max_fare,
  {_mean(f'sum({_scaled("fare_amount", 6)})', 'count(fare_amount)', 6, 2)} AS avg_fare,
  {_mean(f'sum({_scaled("tip_amount", 6)})', 'count(tip_amount)', 6, 2)} AS avg_tip,
  {_ratio('count(*) FILTER (WHERE payment_type = 1)', 'count(*)', factor=100)} AS pct_card_payments"""


TRIP_PROFILE_SQL = _with(TRIP_CTES) + _profile("") + " FROM raw_trips"
TRIP_PROFILE_BY_MONTH_SQL = (
    _with(TRIP_CTES)
    + _profile("file_month")
    + " FROM landed WHERE passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0"
    + " GROUP BY file_month"
)
WEATHER_PROFILE_SQL = _with(WEATHER_CTES) + f"""SELECT CAST(count(*) AS BIGINT) AS days, min(date) AS start_date,
  max(date) AS end_date,
  {_mean(f'sum({_scaled("temp_max_c", 6)})', 'count(temp_max_c)', 6, 1)} AS avg_high_c,
  CAST(round(sum(CAST(precipitation AS DECIMAL(24, 6))), 1) AS DOUBLE) AS total_rain_mm
FROM raw_weather"""
CHECK_FARE_NOT_NULL_SQL = _with(TRIP_CTES) + """SELECT 'raw.taxi_trips' AS table_name, 'fare_amount' AS column_name,
  CAST(count(*) FILTER (WHERE fare_amount IS NULL) AS BIGINT) AS failures,
  count(*) FILTER (WHERE fare_amount IS NULL) = 0 AS passed
FROM raw_trips"""
LANDING_STATUS_SQL = """SELECT dataset, file_month, CAST(count(*) AS BIGINT) AS attempts,
  bool_or(status = 'committed') AS committed,
  arg_max(status, (started_at, run_id)) AS last_status,
  max(finished_at) FILTER (WHERE status = 'committed') AS last_committed_at,
  bool_or(finished_at IS NULL) AS open_attempt
FROM ingest_log GROUP BY dataset, file_month"""
LAND_TRIP_MONTHS_SQL = _with(TRIP_CTES) + f"""SELECT {LANDED20} FROM landed
WHERE file_month NOT IN (SELECT file_month FROM ingest_log WHERE dataset = 'trips' AND status = 'committed')"""
REJECTED_TRIPS_SQL = _with(TRIP_CTES) + f"""SELECT {RAW13}, file_month,
  CASE WHEN reason IN ('passengers_not_positive', 'distance_not_positive', 'fare_not_positive', 'total_not_positive')
       THEN 'load' ELSE 'staging' END AS stage, reason
FROM (SELECT *, {_REASON} AS reason FROM landed_timed) WHERE reason IS NOT NULL"""
TRIP_REJECTION_SUMMARY_SQL = _with(TRIP_CTES) + f"""SELECT file_month, coalesce(reason, 'kept') AS reason,
  CAST(count(*) AS BIGINT) AS rows
FROM (SELECT *, {_REASON} AS reason FROM landed_timed) GROUP BY ALL"""
STRAY_MONTH_TRIPS_SQL = _with(TRIP_CTES) + """SELECT file_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
  CAST(count(*) AS BIGINT) AS rows, min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM landed WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> file_month GROUP BY ALL"""
REPEATED_TRIP_ROWS_SQL = _with(TRIP_CTES) + f"""SELECT {LANDED20}, CAST(count(*) AS BIGINT) AS copies
FROM landed GROUP BY ALL HAVING count(*) >= 2"""
WEATHER_DATE_CONFLICTS_SQL = _with(WEATHER_CTES) + """SELECT date, CAST(sum(n) AS BIGINT) AS rows,
  CAST(count(*) AS BIGINT) AS versions, count(*) > 1 AS conflicting
FROM (SELECT date, temp_max_c, temp_min_c, precipitation, wind_speed, weather_code, weather_label, count(*) AS n
      FROM raw_weather GROUP BY ALL)
GROUP BY date HAVING sum(n) >= 2"""
WEATHER_COVERAGE_GAPS_SQL = _with(TRIP_CTES, WEATHER_CTES) + """SELECT t.pickup_date,
  CAST(coalesce(w.n, 0) AS BIGINT) AS weather_rows,
  CASE WHEN coalesce(w.n, 0) = 0 THEN 'missing' ELSE 'repeated' END AS status,
  CAST(t.trips AS BIGINT) AS trips
FROM (SELECT pickup_date, count(*) AS trips FROM stg GROUP BY 1) t
LEFT JOIN (SELECT weather_date, count(*) AS n FROM stg_weather GROUP BY 1) w ON t.pickup_date = w.weather_date
WHERE coalesce(w.n, 0) <> 1"""
WEATHER_CODE_LABELS_SQL = _with(WEATHER_CTES) + """SELECT weather_code, min(weather_label) AS weather_label,
  CAST(count(*) AS BIGINT) AS days FROM raw_weather GROUP BY weather_code"""

# ---------------------------------------------------------------- insights over the mart

WEATHER_COHORTS_SQL = ALL_CTES + """SELECT pickup_date, total_trips, total_revenue,
  CASE WHEN is_bad_weather_day THEN 'bad' ELSE 'fair' END AS cohort
FROM mart WHERE is_bad_weather_day IS NOT NULL"""
HEADLINE_KPIS_SQL = ALL_CTES + f"""SELECT CAST(sum(total_trips) AS BIGINT) AS total_trips,
  {_d(f'sum({_scaled("total_revenue", 2)})')} / {_d(100)} AS total_revenue,
  {_ratio(f'sum({_scaled("avg_fare", 2)})', 'count(avg_fare)', 2)} AS avg_fare,
  {_ratio(f'sum({_scaled("avg_tip_pct", 1)})', 'count(avg_tip_pct)', 1)} AS avg_tip_pct,
  {_ratio(f'sum({_scaled("pct_card_payments", 1)})', 'count(pct_card_payments)', 1)} AS pct_card_payments
FROM mart"""
WEATHER_DEMAND_UPLIFT_SQL = ALL_CTES + f"""SELECT {_ratio('gs', 'gn')} AS avg_good, {_ratio('bs', 'bn')} AS avg_bad,
  CASE WHEN gn = 0 OR bn = 0 OR gs = 0 THEN NULL
       ELSE {_d('(bs * gn - gs * bn) * 100')} / {_d('bn * gs')} END AS delta_pct
FROM (SELECT sum(total_trips) FILTER (WHERE NOT is_bad_weather_day) AS gs,
             count(*) FILTER (WHERE NOT is_bad_weather_day) AS gn,
             sum(total_trips) FILTER (WHERE is_bad_weather_day) AS bs,
             count(*) FILTER (WHERE is_bad_weather_day) AS bn FROM mart)"""


def _quantile(p: float) -> str:
    pos = f"least(greatest({p} * n - 0.5, 0.0), n - 1.0)"
    lo, hi = f"xs[CAST(floor({pos}) AS BIGINT) + 1]", f"xs[CAST(ceil({pos}) AS BIGINT) + 1]"
    return f"({lo} + ({pos} - floor({pos})) * ({hi} - {lo}))"


COHORT_BOX_STATS_SQL = ALL_CTES + f""", cohorts AS (
  SELECT CASE WHEN is_bad_weather_day THEN 'bad' ELSE 'fair' END AS cohort, total_trips
  FROM mart WHERE is_bad_weather_day IS NOT NULL
), lists AS (
  SELECT cohort, list(total_trips ORDER BY total_trips) AS xs, CAST(count(*) AS BIGINT) AS n FROM cohorts GROUP BY cohort
), q AS (
  SELECT cohort, xs, n, {_quantile(0.25)} AS q1, {_quantile(0.5)} AS median, {_quantile(0.75)} AS q3 FROM lists
)
SELECT cohort, n AS n_days, xs[1] AS min_trips, q1, median, q3,
  list_min(list_filter(xs, lambda x: x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1))) AS lower_whisker,
  list_max(list_filter(xs, lambda x: x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1))) AS upper_whisker,
  xs[len(xs)] AS max_trips,
  CAST(len(list_filter(xs, lambda x: x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))) AS BIGINT) AS n_outliers
FROM q"""
WEATHER_LABEL_BOX_STATS_SQL = ALL_CTES + f""", lists AS (
  SELECT weather_label, list(total_trips ORDER BY total_trips) AS xs, CAST(count(*) AS BIGINT) AS n
  FROM mart WHERE weather_label IS NOT NULL GROUP BY weather_label
), q AS (
  SELECT weather_label, xs, n, {_quantile(0.25)} AS q1, {_quantile(0.5)} AS median, {_quantile(0.75)} AS q3 FROM lists
)
SELECT weather_label, n AS n_days, xs[1] AS min_trips, q1, median, q3,
  list_min(list_filter(xs, lambda x: x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1))) AS lower_whisker,
  list_max(list_filter(xs, lambda x: x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1))) AS upper_whisker,
  xs[len(xs)] AS max_trips,
  CAST(len(list_filter(xs, lambda x: x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))) AS BIGINT) AS n_outliers
FROM q"""
DAYPART_AVERAGES_SQL = ALL_CTES + f"""SELECT 'Morning rush' AS period, {_ratio('sum(morning_rush_trips)', 'count(*)')} AS avg_trips FROM mart
UNION ALL SELECT 'Evening rush', {_ratio('sum(evening_rush_trips)', 'count(*)')} FROM mart
UNION ALL SELECT 'Night', {_ratio('sum(night_trips)', 'count(*)')} FROM mart"""
PRECIPITATION_VS_DEMAND_SQL = ALL_CTES + """SELECT pickup_date, precipitation_mm, total_trips, weather_label,
  total_revenue, avg_fare, temp_avg_c FROM mart"""
REVENUE_TREND_SQL = ALL_CTES + """SELECT pickup_date, total_revenue, total_trips, is_bad_weather_day
FROM mart ORDER BY pickup_date"""
CARD_SHARE_TREND_SQL = ALL_CTES + "SELECT pickup_date, pct_card_payments FROM mart ORDER BY pickup_date"
BAD_WEATHER_REVENUE_SHARE_SQL = ALL_CTES + f"""SELECT CAST(count(*) FILTER (WHERE is_bad_weather_day) AS BIGINT) AS bad_days,
  {_d(f'coalesce(sum({_scaled("bad_weather_revenue", 2)}), 0)')} / {_d(100)} AS bad_revenue,
  {_d(f'sum({_scaled("total_revenue", 2)})')} / {_d(100)} AS total_revenue,
  {_ratio(f'coalesce(sum({_scaled("bad_weather_revenue", 2)}), 0)', f'sum({_scaled("total_revenue", 2)})', factor=100)} AS share_pct
FROM mart"""
WEATHER_LABEL_DEMAND_SQL = ALL_CTES + f"""SELECT weather_label, CAST(count(*) AS BIGINT) AS days,
  {_ratio('sum(total_trips)', 'count(*)')} AS avg_trips,
  {_ratio(f'sum({_scaled("total_revenue", 2)})', 'count(*)', 2)} AS avg_revenue
FROM mart WHERE weather_label IS NOT NULL GROUP BY weather_label"""

DEMAND_BY_PRECIPITATION_BAND_SQL = ALL_CTES + f"""SELECT band, CAST(band_order AS BIGINT) AS band_order,
  CAST(count(*) AS BIGINT) AS days, {_ratio('sum(total_trips)', 'count(*)')} AS avg_trips,
  {_ratio(f'sum({_scaled("total_revenue", 2)})', 'count(*)', 2)} AS avg_revenue
FROM (SELECT *, CASE WHEN precipitation_mm < 0.1 THEN 'dry' WHEN precipitation_mm < 2.5 THEN 'light'
                     WHEN precipitation_mm < 10 THEN 'moderate' ELSE 'heavy' END AS band,
                CASE WHEN precipitation_mm < 0.1 THEN 0 WHEN precipitation_mm < 2.5 THEN 1
                     WHEN precipitation_mm < 10 THEN 2 ELSE 3 END AS band_order
      FROM mart WHERE precipitation_mm >= 0)
GROUP BY band, band_order"""
ROLLING_DEMAND_TREND_SQL = ALL_CTES + f""", per_day AS (
  SELECT pickup_date, max(total_trips) AS trips, max({_scaled("total_revenue", 2)}) AS rc FROM mart GROUP BY 1
)
SELECT a.pickup_date, CAST(a.trips AS BIGINT) AS trips, {_d('a.rc')} / {_d(100)} AS revenue,
  CAST(count(*) AS BIGINT) AS days_in_window,
  {_d('sum(b.trips)')} / {_d(7)} AS trips_7d_avg,
  {_d('sum(b.rc)')} / {_d(700)} AS revenue_7d_avg
FROM per_day a JOIN per_day b ON b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY a.pickup_date, a.trips, a.rc ORDER BY a.pickup_date"""

# ---------------------------------------------------------------- trip breakdowns

HOURLY_PAYMENT_BREAKDOWN_SQL = _with(TRIP_CTES) + f"""SELECT pickup_hour, time_of_day, payment_method,
  {_ratio(f'sum({_scaled("fare_amount", 2)})', 'count(*)', 2)} AS avg_fare, CAST(count(*) AS BIGINT) AS trips
FROM stg GROUP BY ALL ORDER BY pickup_hour"""
WEEKDAY_PROFILE_SQL = _with(TRIP_CTES) + f"""SELECT day_of_week, CAST(count(*) AS BIGINT) AS trips,
  CAST(count(DISTINCT pickup_date) AS BIGINT) AS days,
  {_ratio('count(*)', 'count(DISTINCT pickup_date)')} AS avg_trips_per_day,
  {_ratio(f'sum({_scaled("fare_amount", 2)})', 'count(*)', 2)} AS avg_fare,
  {_ratio(f'sum({_scaled("total_amount", 2)})', 'count(*)', 2)} AS avg_total
FROM stg GROUP BY day_of_week"""
MONTHLY_METRICS_SQL = _with(TRIP_CTES) + f"""SELECT strftime(pickup_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS total_trips,
  {_d(f'sum({_scaled("total_amount", 2)})')} / {_d(100)} AS total_revenue,
  CAST(count(DISTINCT pickup_date) AS BIGINT) AS active_days,
  {_ratio('count(*)', 'count(DISTINCT pickup_date)')} AS avg_trips_per_day
FROM stg GROUP BY 1"""
DAILY_PAYMENT_MIX_SQL = _with(TRIP_CTES) + f"""SELECT pickup_date, payment_method, CAST(trips AS BIGINT) AS trips,
  {_d('rc')} / {_d(100)} AS revenue, {_ratio('trips', 'sum(trips) OVER (PARTITION BY pickup_date)', factor=100)} AS share_pct
FROM (SELECT pickup_date, payment_method, count(*) AS trips, sum({_scaled("total_amount", 2)}) AS rc FROM stg GROUP BY ALL)"""
DAILY_DAYPART_MIX_SQL = _with(TRIP_CTES) + f"""SELECT pickup_date, time_of_day, CAST(trips AS BIGINT) AS trips,
  {_ratio('trips', 'sum(trips) OVER (PARTITION BY pickup_date)', factor=100)} AS share_pct
FROM (SELECT pickup_date, time_of_day, count(*) AS trips FROM stg GROUP BY ALL)"""
COHORT_HOURLY_BREAKDOWN_SQL = _with(TRIP_CTES, WEATHER_CTES) + f"""SELECT c.cohort, s.pickup_hour,
  CAST(count(*) AS BIGINT) AS trips, CAST(count(DISTINCT s.pickup_date) AS BIGINT) AS days,
  {_ratio(f'sum({_scaled("s.fare_amount", 2)})', 'count(*)', 2)} AS avg_fare,
  {_ratio(f'sum({_scaled("s.tip_pct", 1)})', 'count(s.tip_pct)', 1)} AS avg_tip_pct
FROM stg s JOIN (SELECT weather_date, CASE WHEN bool_or(is_bad_weather_day) THEN 'bad' ELSE 'fair' END AS cohort
                 FROM stg_weather GROUP BY 1) c ON s.pickup_date = c.weather_date
GROUP BY ALL"""

HOURLY_WEATHER_UPLIFT_SQL = _with(TRIP_CTES, WEATHER_CTES) + f""", cohort_of AS (
  SELECT weather_date, CASE WHEN bool_or(is_bad_weather_day) THEN 'bad' ELSE 'fair' END AS cohort
  FROM stg_weather GROUP BY 1
), tagged AS (
  SELECT s.pickup_date, s.pickup_hour, c.cohort FROM stg s JOIN cohort_of c ON s.pickup_date = c.weather_date
), days AS (
  SELECT count(DISTINCT pickup_date) FILTER (WHERE cohort = 'fair') AS fd,
         count(DISTINCT pickup_date) FILTER (WHERE cohort = 'bad') AS bd FROM tagged
), sums AS (
  SELECT pickup_hour, count(*) FILTER (WHERE cohort = 'fair') AS f, count(*) FILTER (WHERE cohort = 'bad') AS b
  FROM tagged GROUP BY pickup_hour
)
SELECT pickup_hour, CAST(fd AS BIGINT) AS fair_days, CAST(bd AS BIGINT) AS bad_days,
  {_ratio('f', 'fd')} AS avg_trips_fair, {_ratio('b', 'bd')} AS avg_trips_bad,
  CASE WHEN fd = 0 OR bd = 0 OR f = 0 THEN NULL ELSE {_d('(b * fd - f * bd) * 100')} / {_d('bd * f')} END AS delta_pct
FROM sums, days ORDER BY pickup_hour"""

ZONE_WEATHER_UPLIFT_SQL = _with(TRIP_CTES, WEATHER_CTES) + f""", cohort_of AS (
  SELECT weather_date, CASE WHEN bool_or(is_bad_weather_day) THEN 'bad' ELSE 'fair' END AS cohort
  FROM stg_weather GROUP BY 1
), zoned AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID AS pickup_zone FROM landed_timed
  WHERE passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0 AND {_KEEP}
), tagged AS (
  SELECT z.pickup_date, z.pickup_zone, c.cohort FROM zoned z JOIN cohort_of c ON z.pickup_date = c.weather_date
), days AS (
  SELECT count(DISTINCT pickup_date) FILTER (WHERE cohort = 'fair') AS fd,
         count(DISTINCT pickup_date) FILTER (WHERE cohort = 'bad') AS bd FROM tagged
), sums AS (
  SELECT pickup_zone, count(*) FILTER (WHERE cohort = 'fair') AS f, count(*) FILTER (WHERE cohort = 'bad') AS b
  FROM tagged GROUP BY pickup_zone
)
SELECT pickup_zone, CAST(fd AS BIGINT) AS fair_days, CAST(bd AS BIGINT) AS bad_days,
  {_ratio('f', 'fd')} AS avg_trips_fair, {_ratio('b', 'bd')} AS avg_trips_bad,
  CASE WHEN fd = 0 OR bd = 0 OR f = 0 THEN NULL ELSE {_d('(b * fd - f * bd) * 100')} / {_d('bd * f')} END AS delta_pct
FROM sums, days ORDER BY pickup_zone"""

BAD_WEATHER_DAY_IMPACT_SQL = _with(TRIP_CTES, WEATHER_CTES) + """, cohort_of AS (
  SELECT weather_date, bool_or(is_bad_weather_day) AS bad FROM stg_weather GROUP BY 1
), days AS (
  SELECT pickup_date, bad, count(*) AS trips FROM stg JOIN cohort_of ON pickup_date = weather_date GROUP BY 1, 2
), compared AS (
  SELECT b.pickup_date, b.trips, count(f.trips) AS comparable_days, avg(f.trips) AS expected_trips
  FROM days b LEFT JOIN days f
    ON NOT f.bad AND dayofweek(f.pickup_date) = dayofweek(b.pickup_date) AND abs(f.pickup_date - b.pickup_date) <= 28
  WHERE b.bad GROUP BY 1, 2
)
SELECT *, trips - expected_trips AS extra_trips, (trips - expected_trips) / expected_trips * 100 AS uplift_pct
FROM compared"""

# Counts, for every trip start and every midnight, the trips under way then.
PEAK_TRIPS_ON_ROAD_SQL = _with(TRIP_CTES) + """, pieces AS (
  SELECT CAST(d AS DATE) AS date, greatest(pickup_at, d) AS t0, least(dropoff_at, d + INTERVAL 1 DAY) AS t1
  FROM (SELECT pickup_at, dropoff_at,
          unnest([date_trunc('day', pickup_at)::TIMESTAMP, date_trunc('day', pickup_at)::TIMESTAMP + INTERVAL 1 DAY]) AS d
        FROM stg)
  WHERE dropoff_at > d
), levels AS (
  SELECT m.date, m.t0 AS peak_at, count(*) AS peak_trips
  FROM (SELECT DISTINCT date, t0 FROM pieces) m JOIN pieces p ON p.date = m.date AND p.t0 <= m.t0 AND p.t1 > m.t0
  GROUP BY 1, 2
), peaks AS (
  SELECT date, max(peak_trips) AS peak_trips, arg_min(peak_at, (-peak_trips, peak_at)) AS peak_at FROM levels GROUP BY 1
)
SELECT date, peak_trips, peak_at, CAST(driven AS DOUBLE) / 3600000000 AS driven_hours
FROM peaks JOIN (SELECT date, sum(epoch_us(t1) - epoch_us(t0)) AS driven FROM pieces GROUP BY 1) USING (date)"""

ZONE_HOUR_BALANCE_SQL = _with(TRIP_CTES) + f""", kept AS (
  SELECT * FROM landed_timed
  WHERE passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0 AND {_KEEP}
), ends AS (
  SELECT PULocationID AS zone, hour(tpep_pickup_datetime) AS hour, 1 AS d, 0 AS a FROM kept
  UNION ALL SELECT DOLocationID, hour(tpep_dropoff_datetime), 0, 1 FROM kept
)
SELECT zone, hour, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
  CAST(sum(a) - sum(d) AS BIGINT) AS net
FROM ends GROUP BY zone, hour"""

LANDING_RECONCILIATION_SQL = _with(TRIP_CTES) + """, months AS (
  SELECT file_month FROM landed UNION SELECT file_month FROM ingest_log WHERE dataset = 'trips'
), rows_of AS (
  SELECT file_month, count(*) AS n FROM landed GROUP BY 1
), landings AS (
  SELECT file_month, run_id FROM ingest_log WHERE dataset = 'trips' AND status = 'committed'
  QUALIFY row_number() OVER (PARTITION BY file_month ORDER BY started_at DESC, run_id DESC) = 1
), files AS (
  SELECT run_id, sum(row_count) AS n, count(*) FILTER (WHERE row_count IS NULL) AS uncounted FROM landed_files GROUP BY 1
)
SELECT file_month, coalesce(r.n, 0) AS source_rows, run_id, CAST(coalesce(f.n, 0) AS BIGINT) AS landed_rows,
  coalesce(uncounted, 0) AS uncounted_files, CAST(coalesce(r.n, 0) - coalesce(f.n, 0) AS BIGINT) AS missing_rows,
  run_id IS NOT NULL AND coalesce(r.n, 0) = coalesce(f.n, 0) AND coalesce(uncounted, 0) = 0 AS complete
FROM months LEFT JOIN rows_of r USING (file_month) LEFT JOIN landings USING (file_month) LEFT JOIN files f USING (run_id)"""

REPAIR_LANDINGS_SQL = f"""SELECT file_month, run_id AS replaced_run_id, landed_rows AS rows_before,
  CAST(CASE WHEN source_rows > 0 THEN source_rows ELSE landed_rows END AS BIGINT) AS rows_after, source_rows > 0 AS repaired
FROM ({LANDING_RECONCILIATION_SQL}) WHERE NOT complete AND run_id IS NOT NULL"""

# ---------------------------------------------------------------- stored by record, by sums and by day

_RECORD = LANDED20.removesuffix(", file_month")
TRIP_ARCHIVE_SQL = _with(TRIP_CTES) + f"""SELECT {_RECORD}, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
  min(file_month) AS first_file_month, count(*) AS deliveries
FROM landed GROUP BY {_RECORD}"""

TRIP_ROLLUP_SQL = _with(TRIP_CTES) + f""", kept AS (
  SELECT file_month, {_STAGED} FROM landed_timed
  WHERE {_KEEP} AND passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0
)
SELECT file_month, pickup_date, pickup_hour, payment_method, count(*) AS trips, sum(passenger_count) AS passengers,
  {', '.join(f"CAST(sum(CAST({column} AS DECIMAL(18, 2))) AS DOUBLE) AS {name}" for name, column in (
      ("fares", "fare_amount"), ("revenue", "total_amount"), ("miles", "trip_distance_miles"),
      ("minutes", "trip_duration_minutes"), ("speeds", "avg_speed_mph")))},
  CAST(coalesce(sum(CAST(tip_pct AS DECIMAL(18, 2))), 0) AS DOUBLE) AS tip_pcts, count(tip_pct) AS tip_pct_trips
FROM kept GROUP BY ALL"""

UPSERT_WEATHER_DAYS_SQL = _with(WEATHER_CTES) + f""", days AS (
  SELECT payload_id, requested_at, CAST(t.t AS DATE) AS date, d.temperature_2m_max[t.i] AS temp_max_c,
    d.temperature_2m_min[t.i] AS temp_min_c, d.precipitation_sum[t.i] AS precipitation, d.windspeed_10m_max[t.i] AS wind_speed,
    CAST(trunc(d.weathercode[t.i]) AS BIGINT) AS weather_code, t.i AS position
  FROM ranked, unnest(list_transform(d.time, lambda x, i: {{'t': x, 'i': i}})) AS u(t) WHERE is_valid
)
SELECT date, temp_max_c, temp_min_c, precipitation, wind_speed, weather_code, {_LABEL} AS weather_label, payload_id,
  (SELECT count(DISTINCT o.payload_id) FROM days o WHERE o.date = days.date) AS responses
FROM days WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date ORDER BY requested_at DESC, payload_id DESC, position DESC) = 1"""

# Job name -> reference SQL, for every job whose result the SQL states exactly.
BY_JOB = {
    "load_raw_trips": LOAD_RAW_TRIPS_SQL,
    "stg_taxi_trips": STG_TAXI_TRIPS_SQL,
    "trip_features": TRIP_FEATURES_SQL,
    "land_weather_months": LAND_WEATHER_MONTHS_SQL,
    "load_raw_weather": LOAD_RAW_WEATHER_SQL,
    "stg_weather": STG_WEATHER_SQL,
    "payload_validation": PAYLOAD_VALIDATION_SQL,
    "mart_daily_metrics": MART_DAILY_METRICS_SQL,
    "export_mart": MART_DAILY_METRICS_SQL,
    "refresh_all": MART_DAILY_METRICS_SQL,
    "merge_mart_new_months": MART_DAILY_METRICS_SQL,
    "mart_for_months": MART_FOR_MONTHS_SQL,
    "trip_profile": TRIP_PROFILE_SQL,
    "trip_profile_by_month": TRIP_PROFILE_BY_MONTH_SQL,
    "weather_profile": WEATHER_PROFILE_SQL,
    "check_fare_not_null": CHECK_FARE_NOT_NULL_SQL,
    "landing_status": LANDING_STATUS_SQL,
    "land_trip_months": LAND_TRIP_MONTHS_SQL,
    "rejected_trips": REJECTED_TRIPS_SQL,
    "trip_rejection_summary": TRIP_REJECTION_SUMMARY_SQL,
    "stray_month_trips": STRAY_MONTH_TRIPS_SQL,
    "repeated_trip_rows": REPEATED_TRIP_ROWS_SQL,
    "weather_date_conflicts": WEATHER_DATE_CONFLICTS_SQL,
    "weather_coverage_gaps": WEATHER_COVERAGE_GAPS_SQL,
    "weather_code_labels": WEATHER_CODE_LABELS_SQL,
    "weather_cohorts": WEATHER_COHORTS_SQL,
    "headline_kpis": HEADLINE_KPIS_SQL,
    "weather_demand_uplift": WEATHER_DEMAND_UPLIFT_SQL,
    "cohort_box_stats": COHORT_BOX_STATS_SQL,
    "daypart_averages": DAYPART_AVERAGES_SQL,
    "precipitation_vs_demand": PRECIPITATION_VS_DEMAND_SQL,
    "revenue_trend": REVENUE_TREND_SQL,
    "card_share_trend": CARD_SHARE_TREND_SQL,
    "bad_weather_revenue_share": BAD_WEATHER_REVENUE_SHARE_SQL,
    "weather_label_demand": WEATHER_LABEL_DEMAND_SQL,
    "hourly_payment_breakdown": HOURLY_PAYMENT_BREAKDOWN_SQL,
    "weekday_profile": WEEKDAY_PROFILE_SQL,
    "monthly_metrics": MONTHLY_METRICS_SQL,
    "daily_payment_mix": DAILY_PAYMENT_MIX_SQL,
    "daily_daypart_mix": DAILY_DAYPART_MIX_SQL,
    "cohort_hourly_breakdown": COHORT_HOURLY_BREAKDOWN_SQL,
    "demand_by_precipitation_band": DEMAND_BY_PRECIPITATION_BAND_SQL,
    "rolling_demand_trend": ROLLING_DEMAND_TREND_SQL,
    "weather_label_box_stats": WEATHER_LABEL_BOX_STATS_SQL,
    "hourly_weather_uplift": HOURLY_WEATHER_UPLIFT_SQL,
    "zone_weather_uplift": ZONE_WEATHER_UPLIFT_SQL,
    "bad_weather_day_impact": BAD_WEATHER_DAY_IMPACT_SQL,
    "peak_trips_on_road": PEAK_TRIPS_ON_ROAD_SQL,
    "zone_hour_balance": ZONE_HOUR_BALANCE_SQL,
    "landing_reconciliation": LANDING_RECONCILIATION_SQL,
    "repair_landings": REPAIR_LANDINGS_SQL,
    "trip_archive": TRIP_ARCHIVE_SQL,
    "trip_rollup": TRIP_ROLLUP_SQL,
    "upsert_weather_days": UPSERT_WEATHER_DAYS_SQL,
}
