"""Streams and merges: with a stop and restart they end at the batch answer."""

from __future__ import annotations

import calendar
import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from stationlab.operators.profiles import station_catalog
from stationlab.schema import DEFAULT_FIELDS, STATION_COLUMNS
from stationlab.session import local_path
from stationlab.streaming import archives as sa
from stationlab.streaming import station_files as ss
from stationlab.streaming.state import Batch, live_folders, merge_folders, read_keyed


def _land_archives(rows, landing):
    base = local_path(landing)
    os.makedirs(base, exist_ok=True)
    for r in rows:
        path = os.path.join(base, f"{r.archive_id}_{r.archive_name}")
        with open(path, "wb") as fh:
            fh.write(bytes(r.content))
        t = calendar.timegm(r.landed_at.timetuple())
        os.utime(path, (t, t))


@pytest.fixture
def stop_after(monkeypatch):
    """Lets a batch write some tables, and its commit if there are that many, and then stops it."""
    put, commit = Batch.put, Batch.commit

    def arm(writes: int) -> None:
        left = [writes]

        def step(real, batch, *args, **kwargs):
            if not left[0]:
                raise InterruptedError("stopped for the test")
            left[0] -= 1
            return real(batch, *args, **kwargs)

        monkeypatch.setattr(Batch, "put", lambda *a, **k: step(put, *a, **k))
        monkeypatch.setattr(Batch, "commit", lambda *a, **k: step(commit, *a, **k))

    def disarm() -> None:
        monkeypatch.setattr(Batch, "put", put)
        monkeypatch.setattr(Batch, "commit", commit)

    return arm, disarm


def test_attempt_batches_stopped_anywhere_lose_nothing(spark, sf001, tmp_out, stop_after):
    files = spark.read.parquet(f"{sf001}/station_files.parquet")
    cut = files.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    ss.apply_attempts(spark, files.filter(F.col("fetched_at") <= cut), f"{tmp_out}/state")
    arm, disarm = stop_after
    for writes in (2, 4):
        arm(writes)
        with pytest.raises(InterruptedError):
            ss.apply_attempts(spark, files, f"{tmp_out}/state")
        disarm()
    ss.apply_attempts(spark, files, f"{tmp_out}/state")
    ss.apply_attempts(spark, files, f"{tmp_out}/whole")
    for read in (ss.current_table, ss.current_catalog):
        assert_same_rows(read(spark, f"{tmp_out}/state").toPandas().astype(str),
                         read(spark, f"{tmp_out}/whole").toPandas().astype(str))


def test_catalogue_does_not_reread_the_readings_of_earlier_batches(spark, sf001, tmp_out, monkeypatch):
    files = spark.read.parquet(f"{sf001}/station_files.parquet")
    cut = files.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    tables = []
    monkeypatch.setattr(ss, "read_keyed", lambda s, state, table: tables.append(table) or read_keyed(s, state, table))
    for part in (files.filter(F.col("fetched_at") <= cut), files.filter(F.col("fetched_at") > cut)):
        ss.apply_attempts(spark, part, tmp_out)
    assert tables and "rows" not in tables
    rows = read_keyed(spark, tmp_out, "rows").filter("LATITUDE is distinct from 'LATITUDE'")
    n_files = rows.groupBy(F.col("STATION").alias("station_id")).agg(F.count_distinct("url").cast("int").alias("n_files"))
    assert_same_rows(ss.current_catalog(spark, tmp_out).toPandas(),
                     station_catalog(rows).join(n_files, "station_id").toPandas())


def test_keyed_table_rows_follow_their_latest_version(spark, tmp_out):
    schema = "k string, v int"
    expected = {}
    for batch in ([("a", 1), ("a", 2), (None, 3)], [("b", 4)], [("a", 5)], [(None, 6), ("c", 7)]):
        tables = Batch(spark, tmp_out)
        tables.put("t", spark.createDataFrame(batch, schema), ["k"])
        tables.commit()
        expected |= {k: [v for own, v in batch if own == k] for k, _ in batch}
    tables = Batch(spark, tmp_out)
    tables.put("t", spark.createDataFrame([], schema), ["k"], replaced=spark.createDataFrame([("b", 0)], schema))
    assert read_keyed(spark, tmp_out, "t").filter("k = 'b'").count() == 1  # not yet committed
    tables.commit()
    del expected["b"]
    live = lambda: sorted((str(r.k), r.v) for r in read_keyed(spark, tmp_out, "t").collect())
    assert live() == sorted((str(k), v) for k, values in expected.items() for v in values)
    before = live()
    merge_folders(spark, tmp_out, at_least=2)
    assert live() == before and len(live_folders(spark, tmp_out, "t")) == 1


def test_percentiles_follow_landings_without_their_rows(spark, sf001, tmp_out):
    archives = spark.read.parquet(f"{sf001}/archives.parquet")
    ids = [r.archive_id for r in archives.orderBy("landed_at", "archive_id").collect()]
    state = f"{tmp_out}/sketches"
    assert sa.current_monthly_percentiles(spark, state).count() == 0
    half = len(ids) // 2
    for part in (ids[:half], ids[half:], ids[:half]):  # the last replays landings that are out of date
        sa.apply_landings(spark, archives.filter(F.col("archive_id").isin(part)), state)
    got = {(r.field, r.month, r.latitude, r.longitude): r for r in
           sa.current_monthly_percentiles(spark, state).collect()}
    readings, times = defaultdict(list), defaultdict(set)
    at = {c: i for i, c in enumerate(STATION_COLUMNS)}
    for r in sa.current_rows(spark, state).collect():
        for field in DEFAULT_FIELDS:
            try:
                value = float(r.cells[at[field]])
            except (TypeError, ValueError):
                continue
            key = (field, r.cells[at["DATE"]][:7], r.cells[at["LATITUDE"]], r.cells[at["LONGITUDE"]])
            readings[key].append(value)
            times[key].add(r.cells[at["DATE"]])
    assert len(readings) > 10 and set(got) == set(readings)
    for key, values in readings.items():
        assert got[key].n == len(values)
        assert got[key].n_times == pytest.approx(len(times[key]), rel=0.06, abs=1)
        for p in (10, 50, 90):
            _assert_near_rank(values, got[key][f"p{p}"], p)


def _assert_near_rank(values, value, percent):
    """`value` lies where at most about `percent` % of `values` are less, and no fewer are up to it."""
    slack = 0.02 * len(values) + 1
    below, up_to = sum(v < value for v in values), sum(v <= value for v in values)
    assert below - slack <= percent / 100 * len(values) <= up_to + slack


def test_merged_sketches_of_a_large_station_stay_near_the_true_percentiles(spark):
    """Made-up readings of one station, in three archives that hold very different ranges."""
    rows = spark.range(60000).select(
        F.concat(F.lit("a"), F.expr("id div 40000 + id div 55000")).alias("archive_name"),
        F.date_format(F.timestamp_seconds(1136500000 + F.col("id") % 20000 * 60), "yyyy-MM-dd'T'HH:mm:ss").alias("DATE"),
        F.lit("1.5").alias("LATITUDE"), F.lit("-2").alias("LONGITUDE"),
        F.when(F.col("id") % 10 == 0, "*").otherwise(F.expr("string(id * id div 1000)")).alias("speed"))
    one = sa.percentiles_from_sketches(sa.reading_sketches(rows, ["speed"]), (1, 50, 99)).collect()
    assert len(one) == 1 and one[0].n == 54000
    assert one[0].n_times == pytest.approx(18000, rel=0.06)
    values = [i * i // 1000 for i in range(60000) if i % 10]
    for p in (1, 50, 99):
        _assert_near_rank(values, one[0][f"p{p}"], p)
