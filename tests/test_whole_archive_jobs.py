"""Jobs over all readings or all landings: sites, estimates, regions, map history, one store, stale copies."""

from __future__ import annotations

import glob
import gzip
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from stationlab.operators import monthly
from stationlab.operators.observations import observation_cells
from stationlab.operators.sites import resolve_stations
from stationlab.operators.wet_bulb import CHECK_DAYS, estimate_wet_bulb
from stationlab.plans.unify import packed_cells, unify_readings, unpacked_cells
from stationlab.schema import DEFAULT_FIELDS, HEADER_LINE, STATION_COLUMNS, STATION_SCHEMA
from stationlab.session import local_path
from stationlab.sources.region_store import read_region, region_cells, write_region_store
from stationlab.sources.station_files import parse_packed_files
from stationlab.streaming import archives as sa


def observations(spark, rows):
    """Observation rows that hold only the given columns."""
    return spark.createDataFrame([tuple(r.get(c) for c in STATION_COLUMNS) for r in rows], STATION_SCHEMA)


def test_sites_join_over_ids_numbers_and_chains(spark, tmp_out):
    places = [("S5", "33.2", "-80.0"), ("S3", "33.20", "-80"), ("S3", "34", "-81"),  # same numbers, then a shared id
              ("T2", "x", "1"), ("T1", "x", "1"), ("T9", "y", "1"), ("T2", "y", "1"),  # ids only
              ("U1", "0.0", "5"), ("U0", "-0.0", "5"), ("V1", "50", "5"), ("LATITUDE", "LATITUDE", "LONGITUDE")]
    chain = [(f"C{k // 2 + 10}", str(60 + (k + 1) // 2), "7") for k in range(60)]  # 31 places, each id at two
    rows = [{"STATION": s, "LATITUDE": a, "LONGITUDE": o, "DATE": "2020-01-01T00:00:00"} for s, a, o in places + chain]
    got = {(r.latitude, r.longitude): (r.site_id, r.n_locations)
           for r in resolve_stations(observations(spark, rows + rows[:3]), tmp_out).collect()}
    assert len(got) == 8 + 31
    assert {got[p] for p in [("33.2", "-80.0"), ("33.20", "-80"), ("34", "-81")]} == {("S3", 3)}
    assert got["x", "1"] == got["y", "1"] == ("T1", 2)
    assert got["0.0", "5"] == got["-0.0", "5"] == ("U0", 2)
    assert got["50", "5"] == ("V1", 1)
    assert {got[p] for p in got if p[1] == "7"} == {("C10", 31)}


def test_wet_bulb_estimates_are_close_and_never_learn_from_check_days(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    got = estimate_wet_bulb(obs).toPandas()
    errors = (got.estimate - got.reading).abs().dropna()
    assert len(errors) > 200 and got.estimate.notna().all()
    assert (errors <= 1).mean() > 0.8 and (errors <= 2).mean() > 0.97
    changed = obs.withColumn("HourlyWetBulbTemperature", F.when(
        F.substring("DATE", 9, 2).isin(*CHECK_DAYS), "99").otherwise(F.col("HourlyWetBulbTemperature")))
    again = estimate_wet_bulb(changed).where(F.col("reading") == 99)
    assert again.join(estimate_wet_bulb(obs), ["latitude", "longitude", "observed_at", "estimate"], "left_anti").isEmpty()


def test_wet_bulb_without_anything_to_learn_from(spark):
    row = {"LATITUDE": "1", "LONGITUDE": "1", "DATE": "2020-01-01T00:00:00", "HourlyDryBulbTemperature": "60",
           "HourlyDewPointTemperature": "45"}
    assert [(r.reading, r.estimate) for r in estimate_wet_bulb(observations(spark, [row])).collect()] == [(None, 55.0)]


@pytest.mark.parametrize("south, north, west, east, first, last", [
    (35, 72, -25, 45, "2010-01", "2010-12"), (-90, 90, 100, -100, "2003-06", "2005-02"), (0, 10, 0, 10, "1800-01", "1800-02")])
def test_a_region_holds_exactly_its_readings(spark, odd, tmp_out, south, north, west, east, first, last):
    obs = spark.read.parquet(f"{odd}/observations.parquet")
    write_region_store(obs, f"{tmp_out}/store")
    got = region_cells(read_region(spark, f"{tmp_out}/store", south, north, west, east, first, last))
    lat, lon = (F.expr(f"try_cast({c} AS double)") for c in ("LATITUDE", "LONGITUDE"))
    inside = lon.between(west, east) if west <= east else (lon >= west) | (lon <= east)
    expected = observation_cells(obs.where(
        lat.between(south, north) & inside & F.substring("DATE", 1, 7).between(first, last)))
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_one_region_and_month_reads_a_small_share_of_the_store(spark, sf001, tmp_out):
    write_region_store(spark.read.parquet(f"{sf001}/observations.parquet"), f"{tmp_out}/store")
    total = touched = 0
    for path in glob.glob(f"{local_path(tmp_out)}/store/reading_year=*/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        for g in range(meta.num_row_groups):
            group = meta.row_group(g)
            stats = {group.column(i).path_in_schema: group.column(i).statistics for i in range(group.num_columns)}
            north, month = stats["north"], stats["reading_month"]
            total += group.num_rows
            if "reading_year=2010" in path and north.max >= 50 and north.min <= 60 and month.min <= "2010-06" <= month.max:
                touched += group.num_rows
    assert total > 15000 and touched < total / 10


def test_a_reading_in_several_sources_is_kept_once(spark):
    def cells(*rows):
        return spark.createDataFrame([(list(r),) for r in rows], "cells array<string>")

    a, b, header = ("1", "d", "33", None), ("1", "d", "33 ", None), ("STATION", "DATE", "LATITUDE", "LONGITUDE")
    got = unify_readings({"z": cells(a, a, header), "b": cells(a, b)}).collect()
    assert {tuple(r.cells): (r.sources, r.copies) for r in got} == {a: (["b", "z"], 3), b: (["b"], 1)}


def test_packed_cells_are_small_and_come_back_exactly(spark):
    """Made-up cells, some with the characters that packing uses itself."""
    mostly_null = ["7", "d"] + [None] * 123
    odd = [["a", None, ""], ["", "a", None], ["a\x1f", "b", "\x1e"], ["a", "\x1fb", "\x1e1"], ["\x1ee", "\x1e0", "\x1e\x1f1"],
           ["a", " ", "é"], [None, None, None]]
    rows = spark.createDataFrame([(c,) for c in [mostly_null, *odd]], "cells array<string>").select(
        "cells", packed_cells(F.col("cells")).alias("packed"))
    got = rows.select("cells", "packed", unpacked_cells(F.col("packed")).alias("back")).collect()
    assert all(r.back == r.cells for r in got) and len({r.packed for r in got}) == len(got)
    assert len(got[0].packed) == 126


def test_packed_files_are_read_and_damaged_ones_rejected(spark):
    body = f"{HEADER_LINE}\n7,2020-01-01T00:00:00,1,2\n".encode()
    good = gzip.compress(body)
    rows = [(1, "h/a.csv", 1, body), (2, "h/b.csv.gz", 1, good), (3, "h/c.csv.gz", 1, good),
            (4, "h/c.csv.gz", 2, good[:-12]), (5, "h/d.csv.gz", 1, body), (6, "h/e.csv.gz", 2, None)]
    files = spark.createDataFrame([(i, u, 2020, datetime(2024, 1, d), 200, None, c) for i, u, d, c in rows],
                                  "file_id long, url string, year int, fetched_at timestamp_ntz, http_status int, "
                                  "error string, content binary")
    assert sorted((r.file_id, r.line_no, r.cells[0]) for r in parse_packed_files(files).collect()) == [
        (1, 2, "7"), (2, 2, "7")]


def test_streamed_percentiles_of_months_years_and_all_time(spark, sf001, tmp_out):
    archives = spark.read.parquet(f"{sf001}/archives.parquet")
    for r in archives.orderBy("landed_at").select("archive_id").collect():
        sa.apply_landings(spark, archives.where(F.col("archive_id") == r.archive_id), f"{tmp_out}/state")
    rows = sa.current_rows(spark, f"{tmp_out}/state").select(
        *[F.col("cells")[i].alias(c) for i, c in enumerate(STATION_COLUMNS)])
    readings = monthly._keyed(rows, DEFAULT_FIELDS).unpivot(monthly.GROUP_KEYS, DEFAULT_FIELDS, "field", "v").dropna(subset=["v"])
    values = readings.toPandas()
    got = sa.current_percentiles(spark, f"{tmp_out}/state").collect()
    assert {len(r.period) for r in got} == {3, 4, 7}
    for r in got:
        of = values[(values.field == r.field) & (values.latitude == r.latitude) & (values.longitude == r.longitude)
                    & ((values.month.str[:len(r.period)] == r.period) | (r.period == "all"))].v.sort_values().to_numpy()
        assert len(of) == r.n
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            rank, slack = -(-share * r.n // 1), max(1, 0.01 * r.n)
            assert (of < value).sum() + 1 <= rank + slack and (of <= value).sum() >= rank - slack
