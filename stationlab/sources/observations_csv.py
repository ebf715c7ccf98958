"""Station CSV files in a folder: bulk reading, line-numbered reading, and landing as Parquet.

:func:`read_station_csv` is the bulk path: Spark's CSV reader with the explicit
125-column schema, no inference, and header checking against the schema, split across
tasks like any CSV. :func:`read_numbered_station_csv` reads each file whole to keep
line numbers and the file it came from, and rejects files whose header is not the
schema; a file is one task, so it suits files of up to a few hundred megabytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions import csv_cells, year_of
from stationlab.operators.observations import cells_to_columns
from stationlab.schema import STATION_SCHEMA
from stationlab.sources.station_files import body_lines, header_matches


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """All station CSV files under ``path`` with the fixed schema; a differing header fails the read."""
    return (spark.read.schema(STATION_SCHEMA)
            .options(header=True, enforceSchema=False, escape='"', mode="PERMISSIVE", inputBufferSize="4096")
            .csv(path))


def read_numbered_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows of '<file_id>.csv' files as (file_id, line_no, cells); files with a bad header give none.

    line_no is the line's place in its file (the header is line 1). Repeated header lines
    inside a file are kept as rows.
    """
    files = spark.read.option("pathGlobFilter", "*.csv").text(path, wholetext=True).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^([0-9]+)\.csv$", 1).try_cast("long").alias("file_id"),
        body_lines(F.encode("value", "UTF-8")).alias("lines"))
    ok = files.filter(F.coalesce(header_matches(F.try_element_at("lines", F.lit(1))), F.lit(False)))
    lines = ok.select("file_id", F.posexplode("lines").alias("pos", "line")).filter(F.col("pos") >= 1)
    return lines.select("file_id", (F.col("pos") + 1).cast("int").alias("line_no"), csv_cells("line").alias("cells"))


def land_observations(rows: DataFrame, path: str) -> DataFrame:
    """Write (file_id, line_no, cells) rows as a Parquet table of the 125 named columns,
    partitioned by the year of DATE; returns the landed table."""
    table = rows.select("file_id", "line_no", *cells_to_columns("cells")).withColumn("year", year_of("DATE"))
    table.sortWithinPartitions("year").write.mode("overwrite").partitionBy("year").parquet(path)
    return rows.sparkSession.read.parquet(path)
