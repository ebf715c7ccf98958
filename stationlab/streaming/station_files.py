"""Download attempts arriving as Parquet files, merged into an observations table by url.

Each micro-batch of attempts changes these keyed tables of one state folder, all at once:

    current      the current (latest successful) attempt per url           (key: url)
    rows         parsed rows of each url's current body, 125 named columns (key: url)
    quarantine   current bodies whose header is not the schema             (key: url)
    variants     how each url's rows describe stations, with row counts    (key: url)
    catalog      the station catalogue over the current rows               (key: station_id)

A later successful attempt of a url replaces all of the url's rows; failed attempts and
attempts older than the stored one change nothing, so replaying a batch is harmless, also after
it was stopped anywhere. The catalogue is recomputed only for the stations whose rows the
batch touched, and from `variants`, so that no batch rereads the readings of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationlab.functions.csv import csv_record
from stationlab.operators.observations import cells_array
from stationlab.operators.profiles import catalog_of_variants, station_variants
from stationlab.sources import station_files as sf
from stationlab.streaming.state import Batch, merge_folders, read_keyed

ATTEMPT_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("url", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("error", T.StringType()),
    T.StructField("content", T.BinaryType()),
])


def read_attempt_stream(spark: SparkSession, folder: str, max_files: int = 1000) -> DataFrame:
    """A stream of download-attempt rows landing as Parquet files in ``folder``, oldest first."""
    return spark.readStream.schema(ATTEMPT_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(folder)


def _newer_successes(spark: SparkSession, batch: DataFrame, state: str) -> DataFrame:
    latest = sf.latest_fetch_per_url(batch).select("url", "file_id", "fetched_at")
    stored = read_keyed(spark, state, "current")
    if stored is None:
        return latest
    s = stored.select("url", F.struct("fetched_at", "file_id").alias("s"))
    return latest.join(s, "url", "left").filter(
        F.col("s").isNull() | (F.struct("fetched_at", "file_id") > F.col("s"))).drop("s")


def apply_attempts(spark: SparkSession, batch: DataFrame, state: str) -> None:
    """Merge one batch of attempts into the state tables. Doing it again changes nothing."""
    tables = Batch(spark, state)
    newer = tables.put("current", _newer_successes(spark, batch, state), ["url"])
    if newer.isEmpty():
        return
    urls = newer.select("url")
    bodies = sf.with_lines(batch.join(newer.select("file_id"), "file_id", "left_semi"))
    tables.put("quarantine", bodies.filter(~F.col("header_ok")).select("file_id", "url", "year", "fetched_at"),
               ["url"], replaced=urls)
    lines = bodies.filter("header_ok").select(
        "url", "file_id", F.posexplode("lines").alias("pos", "line")).filter(F.col("pos") >= 1)
    parsed = lines.select("url", "file_id", (F.col("pos") + 1).cast("int").alias("line_no"),
                          csv_record("line").alias("cells")).select("url", "file_id", "line_no", "cells.*")
    rows = tables.put("rows", parsed, ["url"], replaced=urls)

    variants = tables.put("variants", station_variants(rows, "url"), ["url"], replaced=urls)
    affected, every = variants.select("STATION"), variants
    stored = read_keyed(spark, state, "variants")
    if stored is not None:
        affected = affected.union(stored.join(urls, "url", "left_semi").select("STATION"))
        every = every.unionByName(stored.join(urls, "url", "left_anti"))
    affected = affected.where("STATION is not null").distinct()
    touched = every.join(affected, "STATION", "left_semi")
    n_files = F.count_distinct("url").cast("int").alias("n_files")
    tables.put("catalog", catalog_of_variants(touched, n_files), ["station_id"],
               replaced=affected.toDF("station_id"))
    tables.commit()
    merge_folders(spark, state)


def current_table(spark: SparkSession, state: str) -> DataFrame:
    """The merged observations table: url, attempt id, line number and the 125 cells."""
    rows = read_keyed(spark, state, "rows")
    if rows is None:
        return spark.createDataFrame([], "url string, file_id bigint, line_no int, cells array<string>")
    return rows.select("url", "file_id", "line_no", cells_array().alias("cells"))


def current_catalog(spark: SparkSession, state: str) -> DataFrame:
    """The maintained station catalogue."""
    cat = read_keyed(spark, state, "catalog")
    if cat is None:
        return spark.createDataFrame([], "station_id string, n_rows bigint, first_date string, last_date string, "
                                         "n_locations int, n_names int, n_files int")
    return cat.select("station_id", "n_rows", "first_date", "last_date", "n_locations", "n_names", "n_files")


def stream_station_files(spark: SparkSession, landing: str, state: str, checkpoint: str,
                         available_now: bool = True, max_files: int = 1000) -> StreamingQuery:
    """Start the stream that merges arriving attempts into the observations table and catalogue."""
    def each_batch(df: DataFrame, epoch: int) -> None:
        apply_attempts(df.sparkSession, df, state)

    writer = (read_attempt_stream(spark, landing, max_files).writeStream
              .foreachBatch(each_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
