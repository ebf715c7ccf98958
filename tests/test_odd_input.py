"""Bodies, names and documents that are damaged give a defined result instead of failing a job."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationlab.functions.jsonvals import parse_order_items
from stationlab.functions.text import decode_url_name
from stationlab.operators.maps import heatmap_points
from stationlab.schema import STATION_COLUMNS
from stationlab.sources.fetch import fetch_one
from stationlab.sources.station_files import with_lines


def test_a_latin_1_body_is_read(spark):
    header = ",".join(f'"{c}"' for c in STATION_COLUMNS)
    bodies = [(1, f"{header}\r\nM\xfcnchen\n".encode("latin-1")), (2, b"\xff\xfe"), (3, b""),
              (4, ("﻿" + header).encode())]
    rows = with_lines(spark.createDataFrame(bodies, "file_id long, content binary")).collect()
    assert {r.file_id: r.header_ok for r in rows} == {1: True, 2: False, 3: False, 4: True}
    assert rows[0].lines[1] == "M�nchen"


def test_names_that_do_not_decode_stay(spark):
    names = ["a%FFb.csv", "a%C3%A9.csv", "a%zz.csv", "a+b.csv", "x%EF%BF%BD.csv"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(decode_url_name("n")).collect()] == [
        "a%FFb.csv", "aé.csv", "a%zz.csv", "a+b.csv", "x�.csv"]


def test_a_number_beyond_double_rejects_its_document_only(spark):
    df = spark.createDataFrame([('{"a": %s}' % ("9" * 400),), ('{"a": 2}',)], "body string")
    assert [r[0] for r in df.select(F.size(parse_order_items("body"))).collect()][1] == 1


def test_coordinates_that_are_no_plain_number_give_null(spark):
    df = spark.createDataFrame([("f", "33.2D", "NaN", 1.0), ("f", "33.2", "-80.5", 1.0)],
                               "field string, latitude string, longitude string, value double")
    assert [(r.x, r.y) for r in heatmap_points(df).collect()] == [(None, None), (-80.5, 33.2)]


def test_local_files_are_not_fetched():
    assert fetch_one("file:///etc/hostname") == (None, "url scheme not allowed", None)
