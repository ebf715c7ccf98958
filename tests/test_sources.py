"""Station files, archives, listing pages and text files against plain-Python readings of the rules."""

from __future__ import annotations

import ast
import io
from datetime import datetime
import os
import zipfile
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from stationlab.plans import analyse
from stationlab.schema import HEADER_LINE, STATION_COLUMNS
from stationlab.functions import python_str_literal
from stationlab.sources import text_io


def _current(df: pd.DataFrame, keys, order):
    return df.sort_values(order).groupby(keys).tail(1)


def _body(lines):
    return ("\n".join(lines) + "\n").encode("utf-8")


def test_headers_and_short_lines(spark):
    row = ",".join(['"x"'] * 125)
    # Made-up bodies for the test: a good file, a CRLF file with a byte-order mark, a
    # file with two columns swapped, an HTML maintenance page, and an empty body.
    swapped = HEADER_LINE.replace('"STATION","DATE"', '"DATE","STATION"')
    bodies = [
        (1, _body([HEADER_LINE, row, '"a","b"'])),
        (2, ("\ufeff" + HEADER_LINE + "\r\n" + row + "\r\n").encode("utf-8")),
        (3, _body([swapped, row])),
        (4, b"<html><body>maintenance</body></html>"),
        (5, b""),
    ]
    df = spark.createDataFrame([(i, 2004, f"https://h/{i}.csv", datetime(2024, 1, 1), 200, None, b)
                                for i, b in bodies],
                               "file_id bigint, year int, url string, fetched_at timestamp_ntz, "
                               "http_status int, error string, content binary")
    from stationlab.sources.station_files import validate_csv_headers

    got = {r.file_id: (r.header_ok, r.data_lines, r.short_lines) for r in validate_csv_headers(df).collect()}
    assert got == {1: (True, 2, 1), 2: (True, 1, 0), 3: (False, 1, 0), 4: (False, 0, 0), 5: (False, 0, 0)}


class _Links(HTMLParser):
    def __init__(self):
        super().__init__()
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        d = dict(attrs)
        if tag == "a" and "href" in d:
            self.hrefs.append(d["href"] or "")


def test_text_round_trips(spark, sf001, tmp_out):
    from stationlab.operators import monthly, series

    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    ms = series.station_monthly_series(monthly.monthly_means_of(obs, ["HourlyDryBulbTemperature",
                                                                     "HourlyWetBulbTemperature",
                                                                     "HourlyWindSpeed"]))
    text_io.write_lines(text_io.monthly_average_lines(ms), f"{tmp_out}/avg")
    back = {(r.latitude, r.longitude, r.position): (r.HourlyDryBulbTemperature, r.HourlyWetBulbTemperature,
                                                     r.HourlyWindSpeed)
            for r in text_io.read_monthly_averages(spark, f"{tmp_out}/avg").collect()}
    expected = {}
    for r in ms.collect():
        for i, m in enumerate(r.months):
            expected[(r.latitude, r.longitude, i)] = tuple(m["values"])
    assert back == expected
    for line in spark.read.text(f"{tmp_out}/avg").collect():
        t = ast.literal_eval(line.value.replace("nan", "None"))
        assert isinstance(t, tuple) and len(t) == 3
    lines = analyse.run_write_station_series(spark, sf001).collect()
    ss = {(r.latitude, r.longitude): r for r in
          __import__("stationlab.plans.observations", fromlist=["x"]).run_station_series(spark, sf001).collect()}
    for r in lines:
        s = ss[(r.latitude, r.longitude)]
        assert r.line == repr((r.latitude, r.longitude,
                               [[v if v is not None else "" for v in x["values"]] for x in s.readings]))


def test_text_literals_read_back_as_written(spark):
    values = ["33.2", "1\u00a0", "a\\x41", "\\\\n", "\x00\x1f", "\u2028", "\U000e0001 \U0001f300", "it's", 'a "b" \'c\'', "\t\n\r", ""]
    literal = python_str_literal("v")
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", literal.alias("literal"), text_io.py_str_value(literal).alias("back")).collect()
    assert [(r.literal, r.back) for r in rows] == [(repr(v), v) for v in values]


def test_averages_of_a_station_with_odd_coordinates_read_back(spark, tmp_out):
    series = spark.sql("select '1\u00a0' latitude, '-8.5' longitude, "
                       "array(named_struct('month', '2002-01', 'values', array(1.5D, null))) months")
    text_io.write_lines(text_io.monthly_average_lines(series), f"{tmp_out}/avg")
    (row,) = text_io.read_monthly_averages(spark, f"{tmp_out}/avg", ["a", "b"]).collect()
    assert tuple(row) == ("1\u00a0", "-8.5", 0, 1.5, None)
