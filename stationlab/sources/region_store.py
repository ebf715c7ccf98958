"""All readings as one table in which any region and period lies close together.

Readings are ordered by year and, within it, along a Z-shaped curve through latitude, longitude and
month: the bits of the three are interleaved, so that neighbours in place and time are neighbours in
the files. Files are partitioned by year, and their statistics on the three columns let a query pass over
most of a year's row groups and pages. A station with very many readings is spread by its months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions import coerce_numeric
from stationlab.operators.observations import cells_array, drop_header_rows
from stationlab.schema import STATION_COLUMNS

STEPS = 1024  # cells along each axis of the curve
STORE_SCHEMA = ", ".join([*[f"`{c}` string" for c in STATION_COLUMNS], "north double", "east double",
                          "reading_month string", "reading_year string"])


def _spread_bits(cell: Column) -> Column:
    """A number below 1024 with two zero bits after each of its bits."""
    for shift, mask in ((16, 0x30000FF), (8, 0x300F00F), (4, 0x30C30C3), (2, 0x9249249)):
        cell = (cell.bitwiseOR(F.shiftleft(cell, shift))).bitwiseAND(F.lit(mask))
    return cell


def curve_position(share_north: Column, share_east: Column, share_year: Column) -> Column:
    """Place along the curve of a point whose coordinates are shares (0 to 1) of each axis."""
    cells = [F.greatest(F.lit(0), F.least(F.lit(STEPS - 1), F.floor(s * STEPS))).cast("long")
             for s in (share_north, share_east, share_year)]
    north, east, time = map(_spread_bits, cells)
    return F.shiftleft(north, 2) + F.shiftleft(east, 1) + time


def write_region_store(obs: DataFrame, path: str) -> None:
    """Write every reading, header rows left out. Those without numeric coordinates come first in their year."""
    rows = drop_header_rows(obs).select(
        *STATION_COLUMNS, coerce_numeric("LATITUDE").alias("north"), coerce_numeric("LONGITUDE").alias("east"),
        F.substring("DATE", 1, 7).alias("reading_month"), F.substring("DATE", 1, 4).alias("reading_year"))
    month = F.coalesce(F.substring("reading_month", 6, 2).try_cast("int"), F.lit(1))
    place = curve_position((F.col("north") + 90) / 180, (F.col("east") + 180) / 360, (month - 1) / 12)
    (rows.withColumn("place", place).repartitionByRange("reading_year", "place")
     .sortWithinPartitions("reading_year", "place").drop("place")
     .write.partitionBy("reading_year").parquet(path))


def read_region(spark: SparkSession, path: str, south: float, north: float, west: float, east: float,
                first_month: str, last_month: str) -> DataFrame:
    """The readings of one region and period, all bounds included, with their 125 text columns.

    With `west` greater than `east` the region runs across the 180th meridian. Months are 'yyyy-MM'.
    """
    rows = spark.read.schema(STORE_SCHEMA).parquet(path)
    if west <= east:
        across = F.col("east").between(west, east)
    else:
        across = (F.col("east") >= west) | (F.col("east") <= east)
    return rows.where(F.col("reading_year").between(first_month[:4], last_month[:4])
                      & F.col("reading_month").between(first_month, last_month)
                      & F.col("north").between(south, north) & across).select(*STATION_COLUMNS)


def region_cells(rows: DataFrame) -> DataFrame:
    """Readings as one `cells` array each, in schema order."""
    return rows.select(cells_array().alias("cells"))
