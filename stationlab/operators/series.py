"""Per-station series: raw readings in time order, monthly mean vectors, and means of months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.operators.observations import drop_header_rows
from stationlab.schema import DEFAULT_FIELDS

STATION_KEYS = ["latitude", "longitude"]


def station_readings(obs: DataFrame, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """The flat form of a station series: one row per reading with its raw selected cells."""
    return drop_header_rows(obs).select(
        F.col("LATITUDE").alias("latitude"),
        F.col("LONGITUDE").alias("longitude"),
        F.col("DATE").alias("observed_at"),
        F.array(*[F.col(f) for f in fields]).alias("values"),
    )


def station_series(obs: DataFrame, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """All raw selected readings of each station, ordered by timestamp text, then values.

    Built in two steps so that sorting is spread out: readings are first collected and
    sorted per (station, month) in parallel, then each station's month chunks are put in
    month order and concatenated. The timestamp text starts with its month, so the
    concatenation is in full time order. NULL cells sort first.
    """
    readings = station_readings(obs, fields).withColumn("month", F.substring("observed_at", 1, 7))
    chunks = readings.groupBy(*STATION_KEYS, "month").agg(
        F.sort_array(F.collect_list(F.struct("observed_at", "values"))).alias("chunk"))
    return chunks.groupBy(*STATION_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("month", "chunk"))).alias("chunks")
    ).select(*STATION_KEYS, F.flatten(F.col("chunks.chunk")).alias("readings"))


def station_monthly_series(monthly: DataFrame, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Each station's monthly mean vectors as one month-ordered list (at most one per month)."""
    return monthly.groupBy(*STATION_KEYS).agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("month"), F.array(*[F.col(f) for f in fields]).alias("values")
        ))).alias("months"))


def station_mean_of_months(monthly: DataFrame, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Per station and field, the unweighted mean of its non-NULL monthly means."""
    return monthly.groupBy(*STATION_KEYS).agg(*[F.avg(f).alias(f) for f in fields])
