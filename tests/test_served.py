"""Jobs that serve all triggers at once, on made-up stations, archives and listings."""

from __future__ import annotations

import io
import json
import zipfile
from datetime import datetime

from pyspark.sql import functions as F

from stationlab.plans import served
from stationlab.schema import STATION_COLUMNS

HEADER = ",".join(STATION_COLUMNS)
AT = datetime(2024, 1, 1)
REQUESTS = "request_id long, workflow string, conf string"


def body(*rows):
    """A station file: (date, latitude, dry bulb, wind speed) in their columns, other cells empty."""
    lines = [HEADER]
    for date, lat, dry, wind in rows:
        cells = {"DATE": date, "LATITUDE": lat, "LONGITUDE": "5", "HourlyDryBulbTemperature": dry, "HourlyWindSpeed": wind}
        lines.append(",".join(cells.get(c, "") for c in STATION_COLUMNS))
    return bytearray("\n".join(lines).encode())


def zipped(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, content in members.items():
            z.writestr(f"{name}.csv", bytes(content))
    return bytearray(out.getvalue())


def triggers(spark, workflow, *confs):
    return spark.createDataFrame([(i, workflow, json.dumps(c)) for i, c in enumerate(confs)], REQUESTS)


def test_each_request_gets_its_own_archive_and_fields(spark, tmp_out):
    first = body(("2002-01-01T00:00:00", "1", "10", "3"), ("2002-01-02T00:00:00", "1", "20", "T"),
                 ("2002-02-01T00:00:00", "1", "40", "5"))
    second = body(("2002-02-02T00:00:00", "1", "60", ""), ("2002-02-01T00:00:00", "2", "", ""))
    archives = spark.createDataFrame(
        [(1, "2002.zip", AT, zipped(a=first)), (2, "2002_b.zip", AT, zipped(b=second)), (3, "2003.zip", AT, bytearray(b"cut"))],
        "archive_id long, archive_name string, landed_at timestamp_ntz, content binary")
    requests = triggers(
        spark, "analytics_pipeline",
        {"archive_path": "/x/2002.zip", "req_fields": "DryBulb"}, {"archive_path": "/x/2002.zip", "req_fields": "DryBulb,WindSpeed"},
        {"archive_path": "/x/2002_b.zip", "req_fields": "DryBulb"}, {"archive_path": "/x/2003.zip", "req_fields": "DryBulb"})
    got = {tuple(r) for r in served.analyse_requested_archives(requests, archives, tmp_out).collect()}
    assert got == {
        ("/x/2002.zip", "DryBulbTemperature", "1", "5", (15 + 50) / 2, 2), ("/x/2002.zip", "DryBulbTemperature", "2", "5", None, 2),
        ("/x/2002.zip", "WindSpeed", "1", "5", 4.0, 1), ("/x/2002.zip", "WindSpeed", "2", "5", None, 1),
        ("/x/2002_b.zip", "DryBulbTemperature", "1", "5", 60.0, 1), ("/x/2002_b.zip", "DryBulbTemperature", "2", "5", None, 1)}
    assert [r.request_id for r in spark.read.parquet(f"{tmp_out}/waiting").collect()] == [3]


def test_whole_years_are_packed_and_analysed(spark, tmp_out):
    pages = spark.createDataFrame(
        [(1, "http://h/", 2002, 200, "<a href=a.csv>a</a><a href=b.csv>b</a><a href=c.csv.gz>c</a>"),
         (2, "http://other/", 2002, 200, "<a href=a.csv>a</a>"), (3, "http://h/", 2003, 404, "<a href=z.csv>z</a>")],
        "page_id long, base_url string, year int, http_status int, html string")
    one = lambda lat, dry: body(("2002-01-01T00:00:00", lat, dry, "1"))
    files = spark.createDataFrame(
        [(1, "http://h/2002/a.csv", datetime(2024, 1, 1), 200, one("1", "10")),
         (2, "http://h/2002/a.csv", datetime(2024, 1, 2), 200, one("1", "20")),
         (3, "http://other/2002/a.csv", datetime(2024, 1, 3), 200, one("3", "30")),
         (4, "http://h/2002/b.csv", datetime(2024, 1, 1), 200, bytearray(b"<html>")),
         (5, "http://h/2002/c.csv.gz", datetime(2024, 1, 1), 200, bytearray(b"gz"))],
        "file_id long, url string, fetched_at timestamp, http_status int, content binary").withColumn(
        "year", F.lit(2002))
    requests = triggers(spark, "fetch_data", {"url": "http://h/", "year": 2002, "archive_dir": "/a +b%"},
                        {"year": 2002}, {"year": 2003})
    result = served.mirror_and_analyse(requests, pages, files, tmp_out)
    got = {(r.archive_path, r.latitude, r.value) for r in result.where("field = 'DryBulbTemperature'").collect()}
    assert got == {("/a +b%/2002.zip", "1", 20.0), ("/tmp/archives/2002.zip", "3", 30.0)}
    assert [r.request_id for r in spark.read.parquet(f"{tmp_out}/waiting").collect()] == [2]
