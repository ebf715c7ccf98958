"""Jobs that serve all triggers at once: analysis of each request's archive, and a mirror of whole years.

Archives are parsed once, whatever number of requests name them. Readings become sums and counts per
archive, month and station before archives are put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions import coerce_numeric, month_key, url_file_name
from stationlab.operators import maps
from stationlab.operators import requests as rq
from stationlab.operators.observations import cells_to_columns
from stationlab.plans.analyse import read_archive_folder
from stationlab.schema import DEFAULT_FIELDS, HOURLY_FIELDS
from stationlab.session import new_work_dir
from stationlab.sources import archives as ar
from stationlab.sources import index_pages as ip
from stationlab.sources import station_files as sf
from stationlab.sources.tables import landed, read_table


def station_values_by_archive(archives: DataFrame, members: DataFrame, fields: list[str]) -> DataFrame:
    """Per ``target``, field and station: the unweighted mean of its monthly means.

    ``members`` says which landings (``archive_id``) make up each target. Stations without a numeric
    reading of a field keep a row with a NULL value.
    """
    parsed = ar.parse_archive_observations(archives.join(members, "archive_id", "left_semi"))
    readings = parsed.select("archive_id", *cells_to_columns("cells")).select(
        "archive_id", month_key("DATE").alias("month"), F.col("LATITUDE").alias("latitude"),
        F.col("LONGITUDE").alias("longitude"), *[coerce_numeric(f).alias(f) for f in fields])
    sums = readings.groupBy("archive_id", "month", "latitude", "longitude").agg(
        *[F.sum(f).alias(f) for f in fields], *[F.count(f).alias(f"n_{f}") for f in fields])
    months = sums.join(members, "archive_id").groupBy("target", "month", "latitude", "longitude").agg(
        *[F.try_divide(F.sum(f), F.sum(f"n_{f}")).alias(f) for f in fields])
    stations = months.groupBy("target", "latitude", "longitude").agg(*[F.avg(f).alias(f) for f in fields])
    return stations.unpivot(["target", "latitude", "longitude"], fields, "column_name", "value")


def analyse_requested_archives(requests: DataFrame, archives: DataFrame, out: str) -> DataFrame:
    """Map values for every valid analysis request: its own archive, its own fields.

    A request for '<year>.zip' takes all archives of that year, split ones included; any other name
    means that archive alone. Requests that share an archive and a field share the rows, and
    ``n_requests`` counts them. Requests whose archive gives no rows are written to ``waiting``.
    """
    valid = rq.validate_run_requests(requests).where(F.col("valid") & (F.col("workflow") == rq.ANALYSIS_WORKFLOW))
    wanted = landed(valid.select(
        "request_id", "archive_path", F.substring_index("archive_path", "/", -1).alias("target"),
        F.explode(rq.selected_fields(F.col("req_fields"))).alias("column_name")), f"{out}/wanted")
    year = F.regexp_extract("archive_name", r"^([0-9]{4})_.*\.zip$", 1)
    names = F.when(year == "", F.array("archive_name")).otherwise(
        F.array(F.col("archive_name"), F.concat(year, F.lit(".zip"))))
    members = archives.select("archive_id", F.explode(names).alias("target")).join(
        wanted.select("target"), "target", "left_semi")
    values = landed(station_values_by_archive(archives, members, HOURLY_FIELDS), f"{out}/values")
    landed(wanted.join(values, "target", "left_anti").select("request_id", "archive_path").distinct(), f"{out}/waiting")
    served = wanted.groupBy("archive_path", "target", "column_name").agg(F.count("*").alias("n_requests"))
    return served.join(values, ["target", "column_name"]).select(
        "archive_path", maps.label_of(F.col("column_name")).alias("field"), "latitude", "longitude", "value",
        "n_requests")


def run_analyse_requested_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Station map values of the archives and fields that the analysis requests ask for."""
    return analyse_requested_archives(read_table(spark, folder, "run_requests"), read_table(spark, folder, "archives"),
                                      new_work_dir(spark, "requested-archives"))


def mirror_and_analyse(requests: DataFrame, pages: DataFrame, files: DataFrame, out: str) -> DataFrame:
    """Pack every listed file of the requested years, then analyse the archives as written.

    Each ``archive_path`` gives one zip file under ``out``, named by the path with its separators
    encoded. It holds each listed url's current body under its safe name; of two with one name the
    later fetched stays. Requests without a listing are written to ``waiting``.
    """
    spark = requests.sparkSession
    wanted = landed(rq.mirror_requests(requests), f"{out}/wanted")
    good = pages.where("http_status = 200")
    same_listing = F.col("listing_url").isNull() | (F.col("listing_url") == F.col("base_url"))
    listings = good.select("year", "base_url").distinct()
    found = wanted.join(listings, "year").where(same_listing).select("request_id")
    landed(wanted.join(found, "request_id", "left_anti"), f"{out}/waiting")
    urls = wanted.select("year", "listing_url", "archive_path").distinct().join(
        ip.listed_files(good), "year").where(same_listing).select("archive_path", "year", "url").distinct()
    named = urls.join(sf.latest_fetch_per_url(files).drop("year"), "url").withColumn("member_name", url_file_name("url"))
    chosen = landed(named.where(sf.is_safe_name(F.col("member_name"), F.col("url")))
                    .groupBy("archive_path", "year", "member_name")
                    .agg(F.max(F.struct("fetched_at", "file_id")).alias("w"))
                    .select("year", "member_name", "w.file_id", F.url_encode("archive_path").alias("archive_name")),
                    f"{out}/chosen")
    ar.write_archives(chosen.join(files.select("file_id", "content"), "file_id"), f"{out}/zips")
    written = read_archive_folder(spark, f"{out}/zips").withColumn("archive_name", F.url_decode("archive_name"))
    values = station_values_by_archive(
        written, written.select("archive_id", F.col("archive_name").alias("target")), DEFAULT_FIELDS)
    return values.select(F.col("target").alias("archive_path"), maps.label_of(F.col("column_name")).alias("field"),
                         "latitude", "longitude", "value")


def run_mirror_and_analyse(spark: SparkSession, folder: str) -> DataFrame:
    """Whole years that fetch requests ask for, packed into archives and analysed."""
    return mirror_and_analyse(*[read_table(spark, folder, t) for t in ("run_requests", "index_pages", "listed_files")],
                              new_work_dir(spark, "mirror"))
