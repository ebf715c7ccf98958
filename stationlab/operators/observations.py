"""Row-level operators over observation rows (the 125 text columns of a station file)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.functions import coerce_numeric, month_key, observed_at
from stationlab.schema import DEFAULT_FIELDS, HOURLY_FIELDS, STATION_COLUMNS


def is_header_row(latitude: Column | str = "LATITUDE") -> Column:
    """A repeated header row: LATITUDE is exactly the text 'LATITUDE' (NULL is not a header)."""
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    return F.coalesce(lat == F.lit("LATITUDE"), F.lit(False))


def drop_header_rows(obs: DataFrame) -> DataFrame:
    """Remove repeated header rows, keeping every other row (repeats included) unchanged."""
    return obs.filter(~is_header_row("LATITUDE"))


def cells_array(prefix: str | None = None) -> Column:
    """The 125 columns of a row as ``array<string>`` in schema order."""
    cols = [F.col(f"{prefix}.{c}" if prefix else c) for c in STATION_COLUMNS]
    return F.array(*cols)


def cells_to_columns(cells: Column | str = "cells") -> list[Column]:
    """The 125 named string columns of a ``cells`` array."""
    c = F.col(cells) if isinstance(cells, str) else cells
    return [c[i].alias(name) for i, name in enumerate(STATION_COLUMNS)]


def observation_cells(obs: DataFrame) -> DataFrame:
    """Header-free observation rows as one ``cells`` array each."""
    return drop_header_rows(obs).select(cells_array().alias("cells"))


def month_keyed_readings(obs: DataFrame, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Every non-header row keyed by month and station text, with its raw selected cells.

    The month comes from a strictly checked DATE, so a malformed DATE fails the job.
    """
    return drop_header_rows(obs).select(
        month_key("DATE").alias("month"),
        F.col("LATITUDE").alias("latitude"),
        F.col("LONGITUDE").alias("longitude"),
        *[F.col(f) for f in fields],
    )


def typed_hourly_readings(obs: DataFrame) -> DataFrame:
    """Observation text as typed rows: a zone-less timestamp and the 16 readings as doubles."""
    return drop_header_rows(obs).select(
        F.col("STATION").alias("station_id"),
        observed_at("DATE").alias("observed_at"),
        F.col("LATITUDE").alias("latitude"),
        F.col("LONGITUDE").alias("longitude"),
        F.col("REPORT_TYPE").alias("report_type"),
        *[coerce_numeric(f).alias(f) for f in HOURLY_FIELDS],
    )


def write_typed_readings(typed: DataFrame, path: str) -> None:
    """Land typed readings as Parquet partitioned by year, so year filters prune files.

    Rows are clustered by year within each task before writing, so each task writes one
    file per year it holds instead of one per row group of mixed years.
    """
    (typed.withColumn("year", F.year("observed_at"))
     .sortWithinPartitions("year")
     .write.mode("overwrite").partitionBy("year").parquet(path))
