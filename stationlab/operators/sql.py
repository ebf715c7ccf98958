"""DuckDB SQL that states what the observation queries return, over tables named as landed.

These are the specifications the Spark plans are tested against. They are built from
the same constants as the plans (column list, number pattern) so both read one rule.
"""

from __future__ import annotations

from stationlab.functions.numeric import NUMBER_PATTERN, SUSPECT_PATTERN
from stationlab.schema import DEFAULT_FIELDS, HOURLY_FIELDS


def numeric_sql(col: str) -> str:
    """DuckDB expression: the reading as a double when it is a plain number, else NULL."""
    return f"""CASE WHEN regexp_matches("{col}", '{NUMBER_PATTERN}') THEN CAST(trim("{col}") AS DOUBLE) END"""


def _is_numeric_sql(col: str) -> str:
    return f"""coalesce(regexp_matches("{col}", '{NUMBER_PATTERN}'), false)"""


_NOT_HEADER = "LATITUDE IS DISTINCT FROM 'LATITUDE'"


def monthly_means_sql(fields: list[str]) -> str:
    means = ",\n  ".join(f'avg({numeric_sql(f)}) AS "{f}"' for f in fields)
    return f"""SELECT substr(DATE, 1, 7) AS month, LATITUDE AS latitude, LONGITUDE AS longitude,
  {means}
FROM observations WHERE {_NOT_HEADER}
GROUP BY 1, 2, 3"""


MONTHLY_AVERAGES_SQL = monthly_means_sql(DEFAULT_FIELDS)

MONTHLY_AVERAGES_ALL_FIELDS_SQL = monthly_means_sql(HOURLY_FIELDS)

MONTHLY_VALID_COUNTS_SQL = f"""SELECT substr(DATE, 1, 7) AS month, LATITUDE AS latitude, LONGITUDE AS longitude,
  count(*) AS n_rows,
  sum(CASE WHEN {_is_numeric_sql('HourlyDryBulbTemperature')} THEN 1 ELSE 0 END)::BIGINT AS n_dry,
  sum(CASE WHEN {_is_numeric_sql('HourlyWetBulbTemperature')} THEN 1 ELSE 0 END)::BIGINT AS n_wet,
  sum(CASE WHEN {_is_numeric_sql('HourlyWindSpeed')} THEN 1 ELSE 0 END)::BIGINT AS n_wind
FROM observations WHERE {_NOT_HEADER}
GROUP BY 1, 2, 3"""

MONTH_KEYED_READINGS_SQL = f"""SELECT strftime(strptime(DATE, '%Y-%m-%dT%H:%M:%S'), '%Y-%m') AS month,
  LATITUDE AS latitude, LONGITUDE AS longitude,
  HourlyDryBulbTemperature, HourlyWetBulbTemperature, HourlyWindSpeed
FROM observations WHERE {_NOT_HEADER}"""

_typed = ",\n  ".join(f'{numeric_sql(f)} AS "{f}"' for f in HOURLY_FIELDS)
TYPED_HOURLY_READINGS_SQL = f"""SELECT STATION AS station_id, strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS observed_at,
  LATITUDE AS latitude, LONGITUDE AS longitude, REPORT_TYPE AS report_type,
  {_typed}
FROM observations WHERE {_NOT_HEADER}"""

_profile = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, count(*) AS n_rows,
  count(*) FILTER (WHERE "{f}" IS NULL) AS n_null,
  count(*) FILTER (WHERE regexp_matches("{f}", '{NUMBER_PATTERN}')) AS n_numeric,
  count(*) FILTER (WHERE regexp_matches("{f}", '{SUSPECT_PATTERN}')) AS n_suspect,
  count(*) FILTER (WHERE "{f}" IS NOT NULL AND NOT regexp_matches("{f}", '{NUMBER_PATTERN}')
                     AND NOT regexp_matches("{f}", '{SUSPECT_PATTERN}')) AS n_other
FROM observations WHERE {_NOT_HEADER}""" for f in HOURLY_FIELDS)
FIELD_QUALITY_PROFILE_SQL = _profile

STATION_CATALOG_SQL = f"""SELECT STATION AS station_id, count(*) AS n_rows, min(DATE) AS first_date, max(DATE) AS last_date,
  count(DISTINCT (LATITUDE, LONGITUDE))::INTEGER AS n_locations, count(DISTINCT NAME)::INTEGER AS n_names
FROM observations WHERE {_NOT_HEADER}
GROUP BY STATION"""

STATION_YEAR_COVERAGE_SQL = f"""SELECT LATITUDE AS latitude, LONGITUDE AS longitude, CAST(substr(DATE, 1, 4) AS INTEGER) AS year,
  count(*) AS n_rows, count(DISTINCT substr(DATE, 1, 7))::INTEGER AS n_months,
  min(DATE) AS first_date, max(DATE) AS last_date
FROM observations WHERE {_NOT_HEADER}
GROUP BY 1, 2, 3"""

_station_means = ",\n  ".join(f'avg("{f}") AS "{f}"' for f in DEFAULT_FIELDS)
STATION_MEAN_OF_MONTHS_SQL = f"""SELECT latitude, longitude,
  {_station_means}
FROM ({MONTHLY_AVERAGES_SQL}) m
GROUP BY latitude, longitude"""

STATION_FIELD_MEANS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, latitude, longitude, "{f}" AS value FROM ({STATION_MEAN_OF_MONTHS_SQL}) s"""
    for f in DEFAULT_FIELDS)

HEATMAP_POINTS_SQL = f"""SELECT field, latitude, longitude, TRY_CAST(longitude AS DOUBLE) AS x,
  TRY_CAST(latitude AS DOUBLE) AS y, value
FROM ({STATION_FIELD_MEANS_SQL}) v"""

HEATMAP_COLOR_SCALE_SQL = f"""WITH v AS ({STATION_FIELD_MEANS_SQL}),
b AS (SELECT field, min(value) AS vmin, max(value) AS vmax FROM v GROUP BY field)
SELECT v.field, latitude, longitude, value, vmin, vmax,
  CASE WHEN vmax <> vmin THEN (value - vmin) / (vmax - vmin) END AS position
FROM v JOIN b USING (field)"""


_long_means = "\n  UNION ALL ".join(
    f"""SELECT '{f}' AS field, month, latitude, longitude, "{f}" AS mean FROM monthly"""
    for f in DEFAULT_FIELDS)

MONTHLY_FIELD_ANOMALIES_SQL = f"""WITH monthly AS ({MONTHLY_AVERAGES_SQL}),
long AS ({_long_means}),
station AS (SELECT field, latitude, longitude, avg(mean) AS station_mean FROM long GROUP BY 1, 2, 3)
SELECT l.field, l.month, l.latitude, l.longitude, l.mean, s.station_mean, l.mean - s.station_mean AS anomaly
FROM long l JOIN station s
  ON l.field = s.field AND l.latitude IS NOT DISTINCT FROM s.latitude
  AND l.longitude IS NOT DISTINCT FROM s.longitude"""

_hour_flags = ",\n    ".join(
    f'max(CASE WHEN {_is_numeric_sql(f)} THEN 1 ELSE 0 END) AS "{f}"' for f in DEFAULT_FIELDS)
_month_counts = "\n  UNION ALL ".join(
    f"""SELECT '{f}' AS field, month, latitude, longitude, hours_in_month, hours_reported,
    "{f}" AS hours_valid FROM per_month""" for f in DEFAULT_FIELDS)

STATION_MONTH_COMPLETENESS_SQL = f"""WITH per_hour AS (
  SELECT substr(DATE, 1, 7) AS month, LATITUDE AS latitude, LONGITUDE AS longitude,
    substr(DATE, 1, 13) AS hour,
    {_hour_flags}
  FROM observations WHERE {_NOT_HEADER}
  GROUP BY 1, 2, 3, 4),
per_month AS (
  SELECT month, latitude, longitude,
    CAST(day(last_day(CAST(month || '-01' AS DATE))) * 24 AS INTEGER) AS hours_in_month,
    count(*) AS hours_reported,
    {", ".join(f'sum("{f}")::BIGINT AS "{f}"' for f in DEFAULT_FIELDS)}
  FROM per_hour GROUP BY 1, 2, 3),
long AS ({_month_counts})
SELECT field, month, latitude, longitude, hours_in_month, hours_reported, hours_valid,
  hours_valid / hours_in_month AS completeness
FROM long"""

STATION_GAP_REPORT_SQL = f"""WITH hours AS (
  SELECT DISTINCT LATITUDE AS latitude, LONGITUDE AS longitude,
    date_diff('hour', TIMESTAMP '1970-01-01 00:00:00', date_trunc('hour', strptime(DATE, '%Y-%m-%dT%H:%M:%S'))) AS hour
  FROM observations WHERE {_NOT_HEADER}),
steps AS (
  SELECT latitude, longitude, hour, lag(hour) OVER (PARTITION BY latitude, longitude ORDER BY hour) AS previous
  FROM hours)
SELECT latitude, longitude,
  strftime(TIMESTAMP '1970-01-01 00:00:00' + to_hours(previous + 1), '%Y-%m-%dT%H') AS gap_start,
  strftime(TIMESTAMP '1970-01-01 00:00:00' + to_hours(hour - 1), '%Y-%m-%dT%H') AS gap_end,
  CAST(hour - previous - 1 AS INTEGER) AS missing_hours
FROM steps WHERE hour - previous - 1 >= 6"""

STATION_DAILY_EXTREMES_SQL = f"""WITH readings AS (
  SELECT LATITUDE AS latitude, LONGITUDE AS longitude, DATE AS date,
    {numeric_sql('HourlyDryBulbTemperature')} AS value
  FROM observations WHERE {_NOT_HEADER}),
ranked AS (
  SELECT *, substr(date, 1, 10) AS day,
    row_number() OVER (PARTITION BY latitude, longitude, substr(date, 1, 10) ORDER BY value, date) AS low_rank,
    row_number() OVER (PARTITION BY latitude, longitude, substr(date, 1, 10) ORDER BY value DESC, date) AS high_rank,
    count(*) OVER (PARTITION BY latitude, longitude, substr(date, 1, 10)) AS n_readings
  FROM readings WHERE value IS NOT NULL)
SELECT l.latitude, l.longitude, l.day, l.n_readings, l.value AS min_value, l.date AS min_at,
  h.value AS max_value, h.date AS max_at
FROM ranked l JOIN ranked h
  ON l.latitude IS NOT DISTINCT FROM h.latitude AND l.longitude IS NOT DISTINCT FROM h.longitude
  AND l.day = h.day AND l.low_rank = 1 AND h.high_rank = 1"""

_LOCATED = """(SELECT *, {lat} AS lat, {lon} AS lon FROM ({means}))
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180""".format(
    lat=numeric_sql("latitude"), lon=numeric_sql("longitude"), means=monthly_means_sql(DEFAULT_FIELDS))

_LONG_MEANS = "UNPIVOT ({rows}) ON {fields} INTO NAME field VALUE mean"

WIND_ROSE_SQL = f"""WITH readings AS (
  SELECT LATITUDE AS latitude, LONGITUDE AS longitude, {numeric_sql("HourlyWindSpeed")} AS speed,
    trim("HourlyWindDirection") AS cell, {numeric_sql("HourlyWindDirection")} AS degrees
  FROM observations WHERE {_NOT_HEADER}),
sectors AS (
  SELECT *, CASE WHEN speed = 0 THEN 'calm' WHEN cell = 'VRB' THEN 'variable'
    WHEN degrees BETWEEN 0 AND 360 THEN
      ['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW'
      ][1 + CAST(floor((degrees + 11.25) / 22.5) AS INT) % 16] END AS sector
  FROM readings WHERE speed >= 0)
SELECT latitude, longitude, sector, count(*) AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY latitude, longitude) AS share, avg(speed) AS mean_speed
FROM sectors WHERE sector IS NOT NULL GROUP BY latitude, longitude, sector"""

STATION_TRENDS_SQL = f"""WITH means AS ({_LONG_MEANS.format(
    rows=monthly_means_sql(DEFAULT_FIELDS), fields=", ".join(DEFAULT_FIELDS))}),
seasonal AS (
  SELECT *, mean - avg(mean) OVER same_month AS anomaly, count(*) OVER same_month AS years,
    CAST(month[1:4] AS INT) - 2000 + (CAST(month[6:7] AS INT) - 1) / 12 AS moment
  FROM means WINDOW same_month AS (PARTITION BY field, latitude, longitude, month[6:7]))
SELECT field, latitude, longitude, count(*) AS n_months, min(month) AS first_month, max(month) AS last_month,
  CASE WHEN max(years) >= 2 THEN 10 * regr_slope(anomaly, moment) END AS trend
FROM seasonal GROUP BY field, latitude, longitude"""

# Every split of every series is measured by the squared deviations on its two sides.
STATION_BREAKS_SQL = f"""WITH means AS ({_LONG_MEANS.format(
    rows=monthly_means_sql(DEFAULT_FIELDS), fields=", ".join(DEFAULT_FIELDS))}),
seasonal AS (
  SELECT *, mean - avg(mean) OVER same_month AS anomaly, count(*) OVER same_month AS years
  FROM means WINDOW same_month AS (PARTITION BY field, latitude, longitude, month[6:7])),
series AS (
  SELECT field, latitude, longitude, list(month ORDER BY month) AS months, list(anomaly ORDER BY month) AS anomalies
  FROM seasonal WHERE years >= 2 GROUP BY ALL HAVING count(*) >= 24 AND max(anomaly) - min(anomaly) > 1e-9),
splits AS (SELECT *, len(months) AS n, unnest(range(12, len(months) - 11)) AS k FROM series),
sides AS (SELECT *, anomalies[:k] AS earlier, anomalies[k + 1:] AS later FROM splits),
judged AS (
  SELECT field, latitude, longitude, n AS n_months, months[k + 1] AS break_month,
    list_avg(later) - list_avg(earlier) AS shift,
    1 - (k * list_var_pop(earlier) + (n - k) * list_var_pop(later)) / (n * list_var_pop(anomalies)) AS strength
  FROM sides)
SELECT * FROM judged
QUALIFY row_number() OVER (PARTITION BY field, latitude, longitude ORDER BY round(strength, 11) DESC, break_month) = 1"""

GRIDDED_MONTHLY_MAPS_SQL = f"""WITH means AS ({_LONG_MEANS.format(
    rows=f"SELECT * FROM {_LOCATED}", fields=", ".join(DEFAULT_FIELDS))})
SELECT field, month, CAST(CASE WHEN lat = 90 THEN 85 ELSE 5 * floor(lat / 5) END AS INT) AS cell_latitude,
  CAST(CASE WHEN lon = 180 THEN -180 ELSE 5 * floor(lon / 5) END AS INT) AS cell_longitude,
  avg(mean) AS value, count(*) AS n_stations
FROM means GROUP BY ALL"""

# Great-circle distance by the haversine formula, over all pairs of stations of a month.
NEIGHBOUR_CHECK_SQL = f"""WITH means AS (
  SELECT month, latitude, longitude, radians(lat) AS lat, radians(lon) AS lon, "HourlyDryBulbTemperature" AS mean
  FROM {_LOCATED} AND "HourlyDryBulbTemperature" IS NOT NULL)
SELECT a.month, a.latitude, a.longitude, any_value(a.mean) AS mean, count(b.mean) AS n_neighbours,
  avg(b.mean) AS neighbour_mean, any_value(a.mean) - avg(b.mean) AS difference
FROM means a LEFT JOIN means b ON a.month = b.month
  AND (a.latitude <> b.latitude OR a.longitude <> b.longitude)
  AND 2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2
    + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 500
GROUP BY a.month, a.latitude, a.longitude"""

STATION_READINGS_SQL = f"""SELECT LATITUDE AS latitude, LONGITUDE AS longitude, DATE AS observed_at,
  {", ".join(DEFAULT_FIELDS)}
FROM observations WHERE {_NOT_HEADER}"""
