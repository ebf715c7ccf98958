"""Spark plans against their DuckDB specifications, on clean and deliberately odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from stationlab.operators import sql as S
from stationlab.plans import observations as P
from stationlab.plans import requests as R

CASES = {
    "monthly_averages": (P.run_monthly_averages, S.MONTHLY_AVERAGES_SQL),
    "monthly_averages_all_fields": (P.run_monthly_averages_all_fields, S.MONTHLY_AVERAGES_ALL_FIELDS_SQL),
    "monthly_valid_counts": (P.run_monthly_valid_counts, S.MONTHLY_VALID_COUNTS_SQL),
    "month_keyed_readings": (P.run_month_keyed_readings, S.MONTH_KEYED_READINGS_SQL),
    "typed_hourly_readings": (P.run_typed_hourly_readings, S.TYPED_HOURLY_READINGS_SQL),
    "field_quality_profile": (P.run_field_quality_profile, S.FIELD_QUALITY_PROFILE_SQL),
    "station_catalog": (P.run_station_catalog, S.STATION_CATALOG_SQL),
    "station_year_coverage": (P.run_station_year_coverage, S.STATION_YEAR_COVERAGE_SQL),
    "station_mean_of_months": (P.run_station_mean_of_months, S.STATION_MEAN_OF_MONTHS_SQL),
    "station_field_means": (P.run_station_field_means, S.STATION_FIELD_MEANS_SQL),
    "heatmap_points": (P.run_heatmap_points, S.HEATMAP_POINTS_SQL),
    "heatmap_color_scale": (P.run_heatmap_color_scale, S.HEATMAP_COLOR_SCALE_SQL),
    "day_activity_labels": (R.run_day_activity_labels, R.DAY_ACTIVITY_LABELS_SQL),
    "monthly_field_anomalies": (P.run_monthly_field_anomalies, S.MONTHLY_FIELD_ANOMALIES_SQL),
    "station_month_completeness": (P.run_station_month_completeness, S.STATION_MONTH_COMPLETENESS_SQL),
    "station_gap_report": (P.run_station_gap_report, S.STATION_GAP_REPORT_SQL),
    "station_daily_extremes": (P.run_station_daily_extremes, S.STATION_DAILY_EXTREMES_SQL),
    "station_readings": (P.run_station_readings, S.STATION_READINGS_SQL),
    "wind_rose": (P.run_wind_rose, S.WIND_ROSE_SQL),
    "station_trends": (P.run_station_trends, S.STATION_TRENDS_SQL),
    "station_breaks": (P.run_station_breaks, S.STATION_BREAKS_SQL),
    "gridded_monthly_maps": (P.run_gridded_monthly_maps, S.GRIDDED_MONTHLY_MAPS_SQL),
    "neighbour_check": (P.run_neighbour_check, S.NEIGHBOUR_CHECK_SQL),
}


@pytest.mark.parametrize("name", [n for n, (f, _) in CASES.items() if f is not None])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_plan_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    fn, sql = CASES[name]
    got = fn(spark, folder).toPandas()
    expected = duck(folder).execute(sql).df()
    assert_same_rows(got, expected)
