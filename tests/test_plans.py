"""Plan shape: scans read only the needed columns, and the core path stays in the JVM."""

from __future__ import annotations

from stationlab.plans import observations as P


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_means_read_only_needed_columns(spark, sf001):
    # Scan metadata is abbreviated in plan text by default; show it in full.
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(P.run_monthly_averages(spark, sf001))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    schema_line = next(line for line in plan.splitlines() if "ReadSchema" in line)
    read = schema_line.split("ReadSchema: struct<")[1].split(">")[0]
    assert sorted(c.split(":")[0] for c in read.split(",")) == sorted(
        ["DATE", "LATITUDE", "LONGITUDE", "HourlyDryBulbTemperature", "HourlyWetBulbTemperature",
         "HourlyWindSpeed"])


def test_core_path_has_no_python_and_aggregates_partially(spark, sf001):
    for df in (P.run_monthly_averages(spark, sf001), P.run_station_mean_of_months(spark, sf001),
               P.run_station_catalog(spark, sf001), P.run_field_quality_profile(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
    explained = P.run_monthly_averages(spark, sf001)._jdf.queryExecution().toString()
    assert "partial_avg" in explained
