"""Monthly aggregates per station: the means behind the maps, and their supporting counts.

A station is its exact (LATITUDE, LONGITUDE) text and a month is DATE's 'yyyy-MM'.
Every aggregate here is algebraic (sum, count, min, max, sketches), so Spark combines it
map-side before the shuffle and a station holding a large share of all rows costs no
more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions import coerce_numeric, is_numeric, month_key
from stationlab.functions.dates import checked_date
from stationlab.operators.observations import drop_header_rows
from stationlab.schema import DEFAULT_FIELDS, DEFAULT_REQ_FIELDS, HOURLY_FIELDS, resolve_fields

GROUP_KEYS = ["month", "latitude", "longitude"]


def _keyed(obs: DataFrame, fields: list[str]) -> DataFrame:
    return drop_header_rows(obs).select(
        month_key("DATE").alias("month"),
        F.col("LATITUDE").alias("latitude"),
        F.col("LONGITUDE").alias("longitude"),
        *[coerce_numeric(f).alias(f) for f in fields],
    )


def monthly_averages(obs: DataFrame, req_fields: str = DEFAULT_REQ_FIELDS) -> DataFrame:
    """Mean of each requested hourly field per (month, latitude, longitude).

    Each field skips its own non-numeric and missing readings; a field with no numeric
    reading in a group is NULL and the group's row stays.
    """
    fields = resolve_fields(req_fields)
    return monthly_means_of(obs, fields)


def monthly_means_of(obs: DataFrame, fields: list[str]) -> DataFrame:
    """:func:`monthly_averages` for an already resolved list of columns."""
    return _keyed(obs, fields).groupBy(*GROUP_KEYS).agg(*[F.avg(f).alias(f) for f in fields])


def monthly_averages_all_fields(obs: DataFrame) -> DataFrame:
    """Monthly means of all 16 hourly fields (the request 'Hourly')."""
    return monthly_averages(obs, "Hourly")


def monthly_valid_counts(obs: DataFrame) -> DataFrame:
    """Rows and numeric readings of each default field per (month, station)."""
    dry, wet, wind = DEFAULT_FIELDS
    keyed = drop_header_rows(obs).select(
        month_key("DATE").alias("month"),
        F.col("LATITUDE").alias("latitude"),
        F.col("LONGITUDE").alias("longitude"),
        *[F.coalesce(is_numeric(f), F.lit(False)).cast("long").alias(f) for f in DEFAULT_FIELDS],
    )
    return keyed.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(dry).alias("n_dry"),
        F.sum(wet).alias("n_wet"),
        F.sum(wind).alias("n_wind"),
    )


def monthly_sums(obs: DataFrame, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Per field and (month, station): the count and sum of numeric readings.

    The long form that means are merged from: sums and counts add across batches,
    where means do not.
    """
    keyed = _keyed(obs, fields)
    agg = keyed.groupBy(*GROUP_KEYS).agg(
        *[F.count(f).alias(f"n_{i}") for i, f in enumerate(fields)],
        *[F.sum(f).alias(f"t_{i}") for i, f in enumerate(fields)],
    )
    stacked = F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"n_{i}").alias("n"),
                 F.coalesce(F.col(f"t_{i}"), F.lit(0.0)).alias("total"))
        for i, f in enumerate(fields)
    ]))
    return agg.select("month", "latitude", "longitude", stacked).select(
        "field", "month", "latitude", "longitude", "n", "total")


def means_from_sums(sums: DataFrame) -> DataFrame:
    """``mean = total / n``, NULL where a group has no numeric reading."""
    return sums.withColumn("mean", F.when(F.col("n") > 0, F.col("total") / F.col("n")))


def pivot_means(long_means: DataFrame, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Long (field, month, station, mean) rows back to one column per field."""
    return long_means.groupBy(*GROUP_KEYS).agg(
        *[F.max(F.when(F.col("field") == f, F.col("mean"))).alias(f) for f in fields])


def approx_monthly_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of dry-bulb temperature per month and station.

    ``percentile_approx`` keeps a bounded-size sketch per group, merged map-side; with
    ``accuracy`` 10000 the rank error is at most n / 10000, well inside 1% of n.
    """
    keyed = _keyed(obs, ["HourlyDryBulbTemperature"]).filter(
        F.col("HourlyDryBulbTemperature").isNotNull())
    q = F.percentile_approx("HourlyDryBulbTemperature", [0.1, 0.5, 0.9], accuracy)
    return keyed.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select(*GROUP_KEYS, "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
             F.col("q")[2].alias("p90"))


def approx_distinct_locations_by_month(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct reporting stations per month (HyperLogLog++)."""
    return drop_header_rows(obs).select(
        F.substring("DATE", 1, 7).alias("month"),
        F.struct("LATITUDE", "LONGITUDE").alias("station"),
    ).groupBy("month").agg(F.approx_count_distinct("station", rsd).alias("n_locations"))


def _long_means(monthly: DataFrame, fields: list[str]) -> DataFrame:
    """One row per field of each (month, station) mean row."""
    return monthly.select(*GROUP_KEYS, F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("mean")) for f in fields])))


def monthly_field_anomalies(monthly: DataFrame, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Each station-month mean next to the station's unweighted mean of months, and their difference.

    ``monthly`` holds one row per (month, station) with a mean column per field. The
    station mean is a window average over that station's months, so the monthly table
    is neither aggregated again nor joined back; a window holds one station's months of
    one field, at most twelve per year of data however many readings the station has.
    """
    station = Window.partitionBy("field", "latitude", "longitude")
    return _long_means(monthly, fields).withColumn(
        "station_mean", F.avg("mean").over(station)
    ).select("field", *GROUP_KEYS, "mean", "station_mean",
             (F.col("mean") - F.col("station_mean")).alias("anomaly"))


def station_month_completeness(obs: DataFrame, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Per field, station and month: how many clock hours hold a numeric reading of the field.

    Hours are DATE's 'yyyy-MM-ddTHH'. Several readings within one hour count once. The
    first aggregate (per station hour) is combined map-side, so the second shuffles at
    most one row per station hour; ``completeness`` is the share of the month's hours.
    """
    keyed = drop_header_rows(obs).select(
        checked_date("DATE").alias("date"),
        F.col("LATITUDE").alias("latitude"),
        F.col("LONGITUDE").alias("longitude"),
        *[coerce_numeric(f).isNotNull().cast("int").alias(f) for f in fields],
    )
    per_hour = keyed.groupBy(
        F.substring("date", 1, 7).alias("month"), "latitude", "longitude",
        F.substring("date", 1, 13).alias("hour"),
    ).agg(*[F.max(f).alias(f) for f in fields])
    per_month = per_hour.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("hours_reported"), *[F.sum(f).alias(f) for f in fields])
    hours_in_month = (F.dayofmonth(F.last_day(F.to_date(F.concat(F.col("month"), F.lit("-01"))))) * 24)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("hours_valid")) for f in fields]))
    return per_month.select(*GROUP_KEYS, hours_in_month.alias("hours_in_month"), "hours_reported", stacked).select(
        "field", *GROUP_KEYS, "hours_in_month", "hours_reported", "hours_valid",
        (F.col("hours_valid") / F.col("hours_in_month")).alias("completeness"))


__all__ = [
    "monthly_field_anomalies", "station_month_completeness",
    "monthly_averages", "monthly_means_of", "monthly_averages_all_fields", "monthly_valid_counts",
    "monthly_sums", "means_from_sums", "pivot_means", "approx_monthly_quantiles",
    "approx_distinct_locations_by_month", "GROUP_KEYS", "HOURLY_FIELDS",
]
