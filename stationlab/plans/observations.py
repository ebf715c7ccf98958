"""Jobs over the observations table: each takes a session and the folder the tables live in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators import climate, maps, monthly, observations, profiles, series, sites, wet_bulb
from stationlab.schema import DEFAULT_FIELDS, DEFAULT_REQ_FIELDS
from stationlab.session import new_work_dir
from stationlab.sources import region_store
from stationlab.sources.tables import landed, read_table


def _obs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "observations")


def run_monthly_averages(spark: SparkSession, folder: str, req_fields: str = DEFAULT_REQ_FIELDS) -> DataFrame:
    """Mean of each requested hourly field per station and month."""
    return monthly.monthly_averages(_obs(spark, folder), req_fields)


def run_monthly_field_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Each station-month mean of the default fields against the station's mean of months."""
    return monthly.monthly_field_anomalies(monthly.monthly_averages(_obs(spark, folder)))


def run_station_month_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's clock hours with a numeric reading, per default field and station."""
    return monthly.station_month_completeness(_obs(spark, folder))


def run_station_gap_report(spark: SparkSession, folder: str, min_hours: int = 6) -> DataFrame:
    """Runs of six or more clock hours in which a station sent no row."""
    return profiles.station_gap_report(_obs(spark, folder), min_hours)


def run_station_daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Least and greatest numeric dry-bulb reading per station and day, with their times."""
    return profiles.station_daily_extremes(_obs(spark, folder))


def run_monthly_averages_all_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly means of all 16 hourly fields per station."""
    return monthly.monthly_averages_all_fields(_obs(spark, folder))


def run_monthly_valid_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and numeric readings behind each monthly mean."""
    return monthly.monthly_valid_counts(_obs(spark, folder))


def run_approx_monthly_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate dry-bulb percentiles per station and month."""
    return monthly.approx_monthly_quantiles(_obs(spark, folder))


def run_approx_distinct_locations_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of reporting stations per month."""
    return monthly.approx_distinct_locations_by_month(_obs(spark, folder))


def run_drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Observation rows without repeated headers, as cell arrays."""
    return observations.observation_cells(_obs(spark, folder))


def run_month_keyed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every row keyed by month and station text with its raw default-field cells."""
    return observations.month_keyed_readings(_obs(spark, folder))


def run_typed_hourly_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Observation rows with a timestamp and the 16 hourly readings as numbers, written by year."""
    path = f"{new_work_dir(spark, 'typed-readings')}/by_year"
    typed = observations.typed_hourly_readings(_obs(spark, folder))
    observations.write_typed_readings(typed, path)
    return spark.read.parquet(path).select(*typed.columns)


def run_field_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, numeric, suspect and other cells per hourly field."""
    return profiles.field_quality_profile(_obs(spark, folder))


def run_station_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per station id with its rows, time range, coordinates and names."""
    return profiles.station_catalog(_obs(spark, folder))


def run_location_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate texts shared by several station ids."""
    return profiles.location_id_conflicts(_obs(spark, folder))


def run_duplicate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows occurring more than once, with their copy counts."""
    return profiles.duplicate_observations(_obs(spark, folder))


def run_station_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, months and time range per station and year."""
    return profiles.station_year_coverage(_obs(spark, folder))


def run_station_series(spark: SparkSession, folder: str) -> DataFrame:
    """All raw default-field readings of each station, in time order."""
    return series.station_series(_obs(spark, folder))


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_means_of(_obs(spark, folder), DEFAULT_FIELDS)


def run_station_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's month-ordered list of monthly mean vectors."""
    return series.station_monthly_series(_monthly(spark, folder))


def run_station_mean_of_months(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and field, the unweighted mean of its monthly means."""
    return series.station_mean_of_months(_monthly(spark, folder))


def station_values(spark: SparkSession, folder: str) -> DataFrame:
    """Long (field, station, value) rows of the means of monthly means."""
    return maps.station_field_means(series.station_mean_of_months(_monthly(spark, folder)))


def run_station_field_means(spark: SparkSession, folder: str) -> DataFrame:
    """Means of monthly means, one row per field and station."""
    return station_values(spark, folder)


def run_heatmap_points(spark: SparkSession, folder: str) -> DataFrame:
    """Plot points of each field's station values."""
    return maps.heatmap_points(station_values(spark, folder))


def run_heatmap_color_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Each station value's place on its field's colour scale."""
    return maps.heatmap_color_scale(station_values(spark, folder))


def run_station_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's raw default-field readings, one row per reading, written as a table.

    The form of a station series for stations too large to hold in one row.
    """
    flat = series.station_readings(_obs(spark, folder)).select(
        "latitude", "longitude", "observed_at", *[F.col("values")[i].alias(f) for i, f in enumerate(DEFAULT_FIELDS)])
    return landed(flat, f"{new_work_dir(spark, 'station-readings')}/rows")


def run_wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how strongly the wind blows from each direction at each station."""
    return climate.wind_rose(_obs(spark, folder))


def run_station_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Long-term trend of each default field at each station, seasons removed."""
    return climate.station_trends(_monthly(spark, folder))


def run_station_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The month in which each station's readings jump most clearly, per default field."""
    return climate.station_breaks(_monthly(spark, folder))


def run_estimate_wet_bulb(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated wet-bulb temperatures where none is reported, and on days kept for checking them."""
    return wet_bulb.estimate_wet_bulb(_obs(spark, folder))


def run_resolve_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Each coordinate text pair with the site it belongs to."""
    return sites.resolve_stations(_obs(spark, folder), new_work_dir(spark, "sites"))


def run_extract_region(spark: SparkSession, folder: str, south: float = 35, north: float = 72, west: float = -25,
                       east: float = 45, first_month: str = "2010-01", last_month: str = "2010-12") -> DataFrame:
    """All readings of a region and period, from a table that is laid out for such extracts."""
    store = f"{new_work_dir(spark, 'region-store')}/readings"
    region_store.write_region_store(_obs(spark, folder), store)
    return region_store.region_cells(
        region_store.read_region(spark, store, south, north, west, east, first_month, last_month))


def run_gridded_monthly_maps(spark: SparkSession, folder: str, cell: int = 5) -> DataFrame:
    """Mean of the stations in each grid cell per field and month, written as one layer per field."""
    return landed(climate.gridded_monthly_maps(_monthly(spark, folder), cell=cell),
                  f"{new_work_dir(spark, 'gridded-maps')}/map_layers", "field")


def run_neighbour_check(spark: SparkSession, folder: str, radius_km: float = 500.0) -> DataFrame:
    """Each station's monthly mean dry-bulb temperature against the stations around it."""
    field = "HourlyDryBulbTemperature"
    means = monthly.monthly_means_of(_obs(spark, folder), [field])
    return climate.neighbour_check(landed(means, f"{new_work_dir(spark, 'neighbour-check')}/means"), field, radius_km)
