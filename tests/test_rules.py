"""Hand-built rows for each rule: station identity, per-field skipping, months, means of months."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stationlab.functions import coerce_numeric, month_key, python_str_literal, url_file_name
from stationlab.operators import maps, monthly, series
from stationlab.operators.observations import drop_header_rows
from stationlab.schema import DEFAULT_FIELDS, STATION_COLUMNS, FieldRequestError, resolve_fields
from stationlab.session import setting

DRY, WET, WIND = DEFAULT_FIELDS


def obs_rows(spark, rows):
    """Observation rows from (STATION, DATE, LATITUDE, LONGITUDE, dry, wet, wind); other cells NULL."""
    full = []
    for st, date, lat, lon, dry, wet, wind in rows:
        cells = dict.fromkeys(STATION_COLUMNS)
        cells.update(STATION=st, DATE=date, LATITUDE=lat, LONGITUDE=lon, REPORT_TYPE="FM-15", SOURCE="7")
        cells.update({DRY: dry, WET: wet, WIND: wind})
        full.append(tuple(cells[c] for c in STATION_COLUMNS))
    return spark.createDataFrame(full, ",".join(f"{c} string" for c in STATION_COLUMNS))


EDGE = [
    ("STATION", "DATE", "LATITUDE", "LONGITUDE", "HourlyDryBulbTemperature", "HourlyWetBulbTemperature",
     "HourlyWindSpeed"),
    ("A", "2004-01-01T00:00:00", "10.5", "-20.25", "10", "8", "0"),
    ("A", "2004-01-15T12:00:00", "10.5", "-20.25", "20", None, "6"),
    ("A", "2004-01-31T23:59:59", "10.5", "-20.25", "76s", None, "3"),
    ("B", "2004-02-01T00:00:00", "10.5", "-20.25", "45", None, "9"),
    ("C", "2004-01-01T00:00:00", "10.50", "-20.25", "-4", None, None),
    ("C", "2005-01-01T00:00:00", "10.50", "-20.25", None, None, None),
]


def test_monthly_averages_edge_rows(spark):
    got = {(r.month, r.latitude): (r[DRY], r[WET], r[WIND])
           for r in monthly.monthly_averages(obs_rows(spark, EDGE)).collect()}
    assert got == {
        ("2004-01", "10.5"): (15.0, 8.0, 3.0),
        ("2004-02", "10.5"): (45.0, None, 9.0),
        ("2004-01", "10.50"): (-4.0, None, None),
        ("2005-01", "10.50"): (None, None, None),
    }


def test_mean_of_months_is_not_pooled(spark):
    m = monthly.monthly_means_of(obs_rows(spark, EDGE), DEFAULT_FIELDS)
    got = {r.latitude: (r[DRY], r[WET], r[WIND]) for r in series.station_mean_of_months(m).collect()}
    assert got["10.5"] == (30.0, 8.0, 6.0)
    assert got["10.50"] == (-4.0, None, None)


def test_all_null_station_stays_in_map_values(spark):
    m = monthly.monthly_means_of(obs_rows(spark, EDGE), DEFAULT_FIELDS)
    values = maps.station_field_means(series.station_mean_of_months(m)).collect()
    assert len(values) == 6
    assert {(v.field, v.latitude) for v in values if v.value is None} == {(WET, "10.50"), (WIND, "10.50")}
    scale = {(r.field, r.latitude): r.position for r in maps.heatmap_color_scale(
        maps.station_field_means(series.station_mean_of_months(m))).collect()}
    assert scale[(DRY, "10.5")] == 1.0 and scale[(DRY, "10.50")] == 0.0
    assert scale[(WET, "10.5")] is None


def test_header_rows_dropped_null_latitude_kept(spark):
    rows = EDGE + [("D", "2004-03-01T00:00:00", None, "1.0", "1", "1", "1")]
    assert drop_header_rows(obs_rows(spark, rows)).count() == len(rows) - 1


def test_bad_date_fails_the_job(spark):
    df = obs_rows(spark, [("A", "2004-01-01 00:00:00", "1", "2", "1", "1", "1")])
    with pytest.raises(Exception):
        monthly.monthly_averages(df).collect()
    df = obs_rows(spark, [("A", "bad", "1", "2", "1", "1", "1")])
    with pytest.raises(Exception):
        df.select(month_key("DATE")).collect()


@pytest.mark.parametrize("text,value", [
    (" 5 ", 5.0), ("+3", 3.0), (".5", 0.5), ("1e3", 1000.0), ("5.", 5.0), ("-4", -4.0), ("0.00", 0.0),
])
def test_numeric_cells(spark, text, value):
    assert spark.range(1).select(coerce_numeric(F.lit(text))).first()[0] == value


@pytest.mark.parametrize("text", ["", "76s", "T", "*", "M", "2.50V", "1d", "NaN", "inf", "VRB", "1_0", None])
def test_non_numeric_cells(spark, text):
    assert spark.range(1).select(coerce_numeric(F.lit(text).cast("string"))).first()[0] is None


def test_field_request_resolution():
    assert resolve_fields("WindSpeed, BulbTemperature") == DEFAULT_FIELDS
    assert resolve_fields("wind") == ["HourlyWindDirection", "HourlyWindGustSpeed", "HourlyWindSpeed"]
    assert resolve_fields("Temperature, Bulb,") == [
        "HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyWetBulbTemperature"]
    assert len(resolve_fields("Hourly")) == 16
    for bad in ("Sunrise", "Snow", " , ", ""):
        with pytest.raises(FieldRequestError):
            resolve_fields(bad)


@pytest.mark.parametrize("url,name", [
    ("http://x/y/a+b%20c.csv", "a+b c.csv"),
    ("https://h/lcd/2011/..%2F9004.csv", "../9004.csv"),
    ("https://h/lcd/2011/81102512038%2B.csv", "81102512038+.csv"),
    ("https://h/lcd/2011/bad%zz.csv", "bad%zz.csv"),
])
def test_url_file_name(spark, url, name):
    assert spark.range(1).select(url_file_name(F.lit(url))).first()[0] == name


def test_station_series_order_and_raw_values(spark):
    rows = [("A", "2004-01-02T00:00:00", "1", "2", "76s", None, "3"),
            ("A", "2004-01-01T00:00:00", "1", "2", "5", "4", "3"),
            ("A", "2004-01-01T00:00:00", "1", "2", None, "4", "3"),
            ("A", "2004-01-01T00:00:00", "1", "2", None, "4", "3")]
    r = series.station_series(obs_rows(spark, rows)).first()
    assert [(x.observed_at, list(x["values"])) for x in r.readings] == [
        ("2004-01-01T00:00:00", [None, "4", "3"]), ("2004-01-01T00:00:00", [None, "4", "3"]),
        ("2004-01-01T00:00:00", ["5", "4", "3"]), ("2004-01-02T00:00:00", ["76s", None, "3"])]


def test_quantiles_within_rank_error(spark, sf001):
    from stationlab.plans.observations import run_approx_monthly_quantiles
    from stationlab.operators.monthly import _keyed

    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    exact = _keyed(obs, [DRY]).filter(F.col(DRY).isNotNull()).groupBy("month", "latitude", "longitude").agg(
        F.sort_array(F.collect_list(DRY)).alias("v"))
    got = run_approx_monthly_quantiles(spark, sf001).join(exact, ["month", "latitude", "longitude"]).collect()
    assert got
    for r in got:
        v = r.v
        assert r.n == len(v)
        tol = max(1, math.ceil(0.01 * r.n))
        for q, p in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * r.n)
            ranks = [i + 1 for i, x in enumerate(v) if x == p]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_distinct_locations_within_five_percent(spark, sf001):
    from stationlab.plans.observations import run_approx_distinct_locations_by_month

    obs = drop_header_rows(spark.read.parquet(f"{sf001}/observations.parquet"))
    exact = obs.groupBy(F.substring("DATE", 1, 7).alias("month")).agg(
        F.count_distinct("LATITUDE", "LONGITUDE").alias("exact"))
    for r in run_approx_distinct_locations_by_month(spark, sf001).join(exact, "month").collect():
        assert abs(r.n_locations - r.exact) <= math.ceil(0.05 * r.exact)


def test_completeness_counts_each_hour_once_and_uses_month_length(spark):
    obs = obs_rows(spark, [
        ("STATION", "DATE", "LATITUDE", "LONGITUDE", DRY, WET, WIND),
        ("A", "2024-02-01T00:15:00", "1.5", "2.5", "10", "76s", None),
        ("A", "2024-02-01T00:45:00", "1.5", "2.5", "11", "8", None),
        ("A", "2024-02-29T23:00:00", "1.5", "2.5", "*", None, "5"),
        ("A", "2023-02-03T05:00:00", "1.5", "2.5", "1", "1", "1"),
    ])
    got = {(r.field, r.month): r for r in monthly.station_month_completeness(obs).collect()}
    leap = got[(DRY, "2024-02")]
    assert (leap.hours_in_month, leap.hours_reported, leap.hours_valid) == (29 * 24, 2, 1)
    assert got[(WET, "2024-02")].hours_valid == 1
    assert got[(WIND, "2024-02")].hours_valid == 1
    assert got[(DRY, "2023-02")].hours_in_month == 28 * 24
    assert got[(DRY, "2023-02")].completeness == pytest.approx(1 / (28 * 24))
    assert len(got) == 6


def test_anomalies_are_against_the_unweighted_mean_of_months(spark):
    obs = obs_rows(spark, [
        ("A", "2024-01-01T00:00:00", "1", "2", "10", None, "1"),
        ("A", "2024-01-02T00:00:00", "1", "2", "20", None, "1"),
        ("A", "2024-01-03T00:00:00", "1", "2", "30", None, "1"),
        ("A", "2024-02-01T00:00:00", "1", "2", "40", None, "x"),
    ])
    rows = monthly.monthly_field_anomalies(monthly.monthly_averages(obs)).collect()
    got = {(r.field, r.month): r for r in rows}
    assert got[(DRY, "2024-01")].station_mean == pytest.approx(30.0)
    assert got[(DRY, "2024-01")].anomaly == pytest.approx(-10.0)
    assert got[(DRY, "2024-02")].anomaly == pytest.approx(10.0)
    assert got[(WET, "2024-01")].anomaly is None and got[(WET, "2024-01")].station_mean is None
    assert got[(WIND, "2024-02")].mean is None and got[(WIND, "2024-01")].anomaly == pytest.approx(0.0)


def test_duplicates_are_exact_even_when_row_hashes_collide(spark):
    from stationlab.operators.profiles import duplicate_observations

    # NULL cells add nothing to the row hash, so moving a value between two NULL
    # columns gives equal hashes for different rows; only the exact pass tells them apart.
    obs = obs_rows(spark, [
        ("A", "2024-01-01T00:00:00", "1", "2", "5", None, None),
        ("A", "2024-01-01T00:00:00", "1", "2", None, "5", None),
        ("A", "2024-01-01T00:00:00", "1", "2", None, None, "5"),
        ("B", "2024-01-01T00:00:00", "1", "2", "7", None, None),
        ("B", "2024-01-01T00:00:00", "1", "2", "7", None, None),
        ("B", "2024-01-01T00:00:00", "1", "2", "7", None, None),
        ("STATION", "DATE", "LATITUDE", "LONGITUDE", DRY, WET, WIND),
        ("STATION", "DATE", "LATITUDE", "LONGITUDE", DRY, WET, WIND),
    ])
    rows = duplicate_observations(obs).collect()
    assert len(rows) == 1
    assert rows[0].copies == 3 and rows[0].cells[0] == "B"
    assert rows[0].cells[STATION_COLUMNS.index(DRY)] == "7" and len(rows[0].cells) == len(STATION_COLUMNS)


def test_gap_report_crosses_year_ends_and_keeps_the_threshold(spark):
    from stationlab.operators.profiles import station_gap_report

    obs = obs_rows(spark, [
        ("STATION", "DATE", "LATITUDE", "LONGITUDE", DRY, WET, WIND),
        ("A", "2023-12-31T20:10:00", "1", "2", None, None, None),
        ("A", "2023-12-31T20:50:00", "1", "2", "1", None, None),
        ("A", "2024-01-01T03:00:00", "1", "2", None, None, None),
        ("A", "2024-01-01T09:00:00", "1", "2", None, None, None),
        ("A", "2024-02-28T23:59:59", "1", "2", None, None, None),
        ("A", "2024-03-01T00:00:00", "1", "2", None, None, None),
        ("B", "2024-01-01T00:00:00", "1", "3", None, None, None),
    ])
    got = sorted((r.latitude, r.longitude, r.gap_start, r.gap_end, r.missing_hours)
                 for r in station_gap_report(obs).collect())
    assert got == [
        ("1", "2", "2023-12-31T21", "2024-01-01T02", 6),
        ("1", "2", "2024-01-01T10", "2024-02-28T22", 58 * 24 + 13),
        ("1", "2", "2024-02-29T00", "2024-02-29T23", 24),
    ]


def test_daily_extremes_skip_flags_and_take_the_earliest_of_equal_values(spark):
    from stationlab.operators.profiles import station_daily_extremes

    obs = obs_rows(spark, [
        ("STATION", "DATE", "LATITUDE", "LONGITUDE", DRY, WET, WIND),
        ("A", "2024-01-01T05:30:00", "1", "2", "9", None, None),
        ("A", "2024-01-01T02:00:00", "1", "2", "9", None, None),
        ("A", "2024-01-01T03:00:00", "1", "2", "99s", None, None),
        ("A", "2024-01-01T04:00:00", "1", "2", "-3", None, None),
        ("A", "2024-01-01T23:00:00", "1", "2", "-3", None, None),
        ("A", "2024-01-02T00:00:00", "1", "2", None, None, None),
    ])
    rows = station_daily_extremes(obs).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.day, r.n_readings, r.min_value, r.min_at, r.max_value, r.max_at) == (
        "2024-01-01", 4, -3.0, "2024-01-01T04:00:00", 9.0, "2024-01-01T02:00:00")


def test_text_is_escaped_as_python_prints_it(spark):
    # Made-up strings with characters that do not print.
    texts = ["a b", "\x00\x7f", "it's", "\t\\n x", "\U000e0001 é 中 😀", "", "q\"'­　"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r.i: r.literal for r in df.select("i", python_str_literal("t").alias("literal")).collect()}
    assert got == {i: repr(t) for i, t in enumerate(texts)}


def test_series_means_and_layers_of_hand_computed_rows(spark):
    """Station 10.5/-20.25 has January (10 + 20) / 2 = 15 and February 45, so its map value is 30, not 25."""
    means = monthly.monthly_averages(obs_rows(spark, EDGE))
    months = {r.latitude: [(m.month, list(m["values"])) for m in r.months]
              for r in series.station_monthly_series(means).collect()}
    assert months == {
        "10.5": [("2004-01", [15.0, 8.0, 3.0]), ("2004-02", [45.0, None, 9.0])],
        "10.50": [("2004-01", [-4.0, None, None]), ("2005-01", [None, None, None])]}
    of_months = series.station_mean_of_months(means)
    assert {r.latitude: (r[DRY], r[WET], r[WIND]) for r in of_months.collect()} == {
        "10.5": (30.0, 8.0, 6.0), "10.50": (-4.0, None, None)}
    layers = {r.field: r for r in maps.field_layers(maps.station_field_means(of_months)).collect()}
    assert {f: [tuple(p) for p in r.points] for f, r in layers.items()} == {
        DRY: [("10.5", "-20.25", 30.0), ("10.50", "-20.25", -4.0)],
        WET: [("10.5", "-20.25", 8.0), ("10.50", "-20.25", None)],
        WIND: [("10.5", "-20.25", 6.0), ("10.50", "-20.25", None)]}
    assert (layers[WIND].label, layers[WIND].title, layers[WIND].image_name) == (
        "WindSpeed", "WindSpeed Heatmap", "WindSpeed_heatmap_plot.png")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_impossible_dates_fail(spark, ansi):
    with setting(spark, "spark.sql.ansi.enabled", ansi), pytest.raises(Exception, match="2004-02-30"):
        spark.range(1).select(month_key(F.concat(F.lit("2004-02-30T00:00:0"), F.col("id")))).collect()
