"""What jobs write beside their result: archives, set-aside rows and tables by year."""

from __future__ import annotations

import glob
import os
import zipfile
from datetime import datetime

import pandas as pd

from stationlab.plans import observations, requests
from stationlab.session import checkpoint_root, local_path
from stationlab.sources import archives as ar
from stationlab.sources.station_files import listing_backlog


def newest(spark, pattern):
    found = glob.glob(f"{local_path(checkpoint_root(spark))}/stationlab/{pattern}")
    return spark.read.parquet(max(found, key=os.path.getmtime))


def test_a_grown_or_shrunk_year_replaces_its_archives(spark, tmp_out):
    members = lambda n: spark.createDataFrame(
        [(2002, f"{k}.csv", bytearray(os.urandom(900))) for k in range(n)], "year int, member_name string, content binary")
    for n in (3, 20, 5):
        ar.write_archives(members(n), f"{tmp_out}/zips", target_bytes=4000)
        names = []
        for path in glob.glob(f"{local_path(tmp_out)}/zips/*.zip"):
            with zipfile.ZipFile(path) as z:
                names += z.namelist()
        assert sorted(names) == sorted(f"{k}.csv" for k in range(n))


def test_packing_holds_one_portion_of_members_at_a_time(tmp_out):
    folder = f"{tmp_out}/zips"
    os.makedirs(local_path(folder))
    portions = [pd.DataFrame({"year": [2002], "member_name": [f"{k}.csv"], "archive_name": ["2002.zip"],
                              "content": [b"x" * 1000]}) for k in range(50)]
    report = pd.concat(ar._packer(folder)(iter(portions)))
    (part,) = set(report["part"])  # one file, whatever the number of portions
    with zipfile.ZipFile(f"{local_path(folder)}/{part}") as z:
        assert z.testzip() is None and len(z.namelist()) == 50


def test_rejected_requests_are_written_with_a_reason(spark, odd):
    checked = requests.run_validate_run_requests(spark, odd)
    rejected = {r.request_id for r in checked.where("not valid").collect()}
    apart = newest(spark, "run-requests-*/set_aside").collect()
    assert rejected and {r.request_id for r in apart} == rejected and all(r.reason for r in apart)
    assert requests.run_select_hourly_fields(spark, odd).count()
    wrong = {r.request_id for r in checked.where("not valid and workflow = 'analytics_pipeline'").collect()}
    assert {r.request_id for r in newest(spark, "field-requests-*/set_aside").collect()} == wrong


def test_typed_readings_are_kept_by_year_without_a_zone_shift(spark, sf001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        typed = observations.run_typed_hourly_readings(spark, sf001)
        got = sorted(r[0] for r in typed.selectExpr("date_format(observed_at, \"yyyy-MM-dd'T'HH:mm:ss\")").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    dates = spark.read.parquet(f"{sf001}/observations.parquet").where("LATITUDE <> 'LATITUDE'").select("DATE")
    assert got == sorted(r.DATE for r in dates.collect())
    assert glob.glob(f"{local_path(checkpoint_root(spark))}/stationlab/typed-readings-*/by_year/year=2004")


def test_backlog_states(spark):
    at = lambda day: datetime(2024, 1, day)
    manifest = spark.createDataFrame([(2001, u) for u in "abc"] + [(2002, "a")], "year int, url string")
    files = spark.createDataFrame(
        [(1, "a", at(1), 200, bytearray(b"x")), (2, "a", at(2), 200, bytearray(b"y")), (3, "a", at(3), 503, None),
         (4, "b", at(4), 200, None), (5, "unlisted", at(5), 200, bytearray(b"z"))],
        "file_id long, url string, fetched_at timestamp_ntz, http_status int, content binary")
    got = sorted(tuple(r) for r in listing_backlog(manifest, files).collect())
    held = ("a", "held", 3, 2, at(3))
    assert got == [(2001, *held), (2001, "b", "failed", 1, None, at(4)), (2001, "c", "untried", 0, None, None),
                   (2002, *held)]
