"""Trigger validation and order documents against Python's json module."""

from __future__ import annotations

import json
import math

from stationlab.operators import orders, requests
from stationlab.plans import requests as R


def test_validate_rules(spark):
    # Made-up trigger configurations for the test.
    confs = [
        (1, "fetch_data", None), (2, "fetch_data", '{"year": "1984"}'), (3, "fetch_data", '{"year": 2031}'),
        (4, "fetch_data", '{"year": 1990, "num_files": "7"}'), (5, "fetch_data", '{"num_files": -1}'),
        (6, "fetch_data", '{"year": 1990, "num'), (7, "analytics_pipeline", None),
        (8, "analytics_pipeline", '{"req_fields": "Snow"}'), (9, "analytics_pipeline", '{"req_fields": " , "}'),
        (10, "analytics_pipeline", '{"req_fields": "WINDSPEED", "archive_path": "/a/2001.zip"}'),
        (11, "other", None), (12, "fetch_data", '{"year": 1901, "num_files": 0, "url": "https://h/"}'),
        (13, "fetch_data", "[1, 2]"), (14, "fetch_data", '{"year": 2002.0}'),
    ]
    df = spark.createDataFrame(confs, "request_id bigint, workflow string, conf string")
    got = {r.request_id: r for r in requests.validate_run_requests(df).collect()}
    assert [k for k, r in sorted(got.items()) if r.valid] == [1, 4, 7, 10, 12]
    assert (got[1].year, got[1].num_files, got[1].url) == (2002, 2, requests.DEFAULT_BASE_URL)
    assert (got[4].year, got[4].num_files) == (1990, 7)
    assert (got[7].archive_path, got[7].req_fields) == ("/tmp/archives/2004.zip", "WindSpeed, BulbTemperature")
    assert got[7].year is None and got[1].archive_path is None
    assert all(r.reason for r in got.values() if not r.valid)
    assert all(r.year is None and r.req_fields is None for r in got.values() if not r.valid)
    sel = {(r.request_id, r.position): r.column_name for r in requests.select_hourly_fields(df).collect()}
    assert sel == {(7, 0): "HourlyDryBulbTemperature", (7, 1): "HourlyWetBulbTemperature",
                   (7, 2): "HourlyWindSpeed", (10, 0): "HourlyWindSpeed"}


def _expected_orders(body):
    if body is None:
        return None
    try:
        pairs = json.loads(body, object_pairs_hook=lambda p: p)
    except ValueError:
        return None
    if not isinstance(pairs, list):
        return None
    if not all(isinstance(v, (int, float)) and not isinstance(v, bool) for _, v in pairs):
        return None
    return dict(pairs)


def test_order_documents_brute_force(spark, odd):
    docs = spark.read.parquet(f"{odd}/order_documents.parquet")
    expected = {r.doc_id: _expected_orders(r.body) for r in docs.collect()}
    accepted = {k: v for k, v in expected.items() if v is not None}
    got = {(r.doc_id, r.order_id): r.amount for r in orders.explode_order_documents(orders.parsed_order_documents(docs)).collect()}
    assert got == {(d, k): float(v) for d, m in accepted.items() for k, v in m.items()}
    report = {r.doc_id: r for r in orders.order_total_report(orders.parsed_order_documents(docs)).collect()}
    assert set(report) == set(accepted)
    for d, m in accepted.items():
        assert report[d].n_orders == len(m)
        assert math.isclose(report[d].total, sum(m.values()), abs_tol=1e-6)
        assert report[d].report.startswith("Total order value is: ")
    g = orders.order_grand_total(orders.parsed_order_documents(docs)).first()
    assert g.n_documents == len(accepted) and g.n_orders == sum(len(m) for m in accepted.values())
    assert math.isclose(g.total, sum(sum(m.values()) for m in accepted.values()), abs_tol=1e-4)


def test_report_rounding(spark):
    df = spark.createDataFrame([(1, '{"a": 301.27, "b": 433.21, "c": 502.22}'), (2, "{}"),
                                (3, '{"a": 0.125}'), (4, '{"a": -0.125}'), (5, '{"a": 1234567.5}')],
                               "doc_id bigint, body string")
    got = {r.doc_id: r.report for r in orders.order_total_report(orders.parsed_order_documents(df)).collect()}
    assert got == {1: "Total order value is: 1236.70", 2: "Total order value is: 0.00",
                   3: "Total order value is: 0.13", 4: "Total order value is: -0.13",
                   5: "Total order value is: 1234567.50"}


def test_day_labels(spark, sf001):
    days = spark.read.parquet(f"{sf001}/day_activities.parquet")
    docs = spark.createDataFrame([(1, "2024-01-06 10:00:00"), (2, "2024-01-08 23:59:59")],
                                 "doc_id bigint, received_at string").selectExpr(
        "doc_id", "cast(received_at as timestamp_ntz) received_at")
    got = {r.doc_id: (r.day_name, r.is_weekend, r.task) for r in orders.day_activity_labels(docs, days).collect()}
    assert got[1][:2] == ("saturday", True) and got[1][2].startswith("weekend_activities.")
    assert got[2][:2] == ("monday", False) and got[2][2].startswith("weekday_activities.")


def test_field_request_coverage_counts_stations_per_selected_column(spark, odd):
    from conftest import duck
    from stationlab.operators.sql import numeric_sql
    from stationlab.sources.tables import read_table

    got = R.run_field_request_coverage(spark, odd).toPandas()
    selected = requests.select_hourly_fields(read_table(spark, odd, "run_requests")).toPandas()
    assert sorted(zip(got.request_id, got.column_name)) == sorted(zip(selected.request_id, selected.column_name))
    con = duck(odd)
    n_stations = con.execute("SELECT count(*) FROM (SELECT DISTINCT LATITUDE, LONGITUDE FROM observations "
                             "WHERE LATITUDE IS DISTINCT FROM 'LATITUDE')").fetchone()[0]
    assert (got.n_stations == n_stations).all()
    for col in set(got.column_name):
        expected = con.execute(
            f"SELECT count(*) FROM (SELECT DISTINCT LATITUDE, LONGITUDE FROM observations "
            f"WHERE LATITUDE IS DISTINCT FROM 'LATITUDE' AND {numeric_sql(col)} IS NOT NULL)").fetchone()[0]
        assert (got[got.column_name == col].stations_with_data == expected).all()
