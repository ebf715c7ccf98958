"""The analysis workflow: archives to station series text, monthly averages text and map layers.

The archive members are unpacked and parsed once and landed as a Parquet table under
the run's output folder; every product is then derived from that table, so the Python
unzip step never reruns and each product's lineage starts at a file. All outputs are
written under one output folder:

    <out>/rows/              parsed observation rows (Parquet)
    <out>/station_series/    one text line per station with its raw readings
    <out>/monthly_series/    station monthly mean vectors with month labels (Parquet)
    <out>/averages/          one text line per station with its monthly mean vectors
    <out>/map_layers/        map data, one partition per field label (Parquet)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions import coerce_numeric
from stationlab.operators import maps, monthly, series
from stationlab.schema import DEFAULT_FIELDS, DEFAULT_REQ_FIELDS, resolve_fields
from stationlab.session import new_work_dir
from stationlab.sources import archives as ar
from stationlab.sources import text_io
from stationlab.sources.tables import landed, read_table


def read_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """Zip files under ``path`` as archive landings (id from the path, landed at mtime)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    return files.select(
        F.xxhash64("path").alias("archive_id"),
        F.substring_index("path", "/", -1).alias("archive_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        "content")


def land_archive_rows(archives: DataFrame, out: str) -> DataFrame:
    """Parse current archives once and land the rows as Parquet; returns the landed table."""
    rows = ar.archive_observation_columns(ar.parse_archive_observations(archives))
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    return rows.sparkSession.read.parquet(f"{out}/rows")


def station_series_text(rows: DataFrame, out: str, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Write one station-series line per station and return the lines read back."""
    path = f"{out}/station_series"
    text_io.write_lines(text_io.station_series_lines(series.station_series(rows, fields)), path)
    return text_io.read_station_series_lines(rows.sparkSession, path)


def land_monthly_series(rows: DataFrame, out: str, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Compute the station monthly series and land it as Parquet (a small table)."""
    ms = series.station_monthly_series(monthly.monthly_means_of(rows, fields), fields)
    ms.write.mode("overwrite").parquet(f"{out}/monthly_series")
    return rows.sparkSession.read.parquet(f"{out}/monthly_series")


def monthly_averages_text(rows: DataFrame, out: str, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Write one monthly-averages line per station; return the text read back with month labels."""
    spark = rows.sparkSession
    ms = land_monthly_series(rows, out, fields)
    path = f"{out}/averages"
    text_io.write_lines(text_io.monthly_average_lines(ms), path)
    back = text_io.read_monthly_averages(spark, path, fields)
    labels = ms.select("latitude", "longitude", F.posexplode(F.col("months.month")).alias("position", "month"))
    return back.join(labels.withColumn("position", F.col("position").cast("int")),
                     ["latitude", "longitude", "position"]).select(
        "latitude", "longitude", "position", "month", *fields)


def map_values_from_text(spark: SparkSession, path: str, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Per field and station in a monthly-averages text: the mean of its non-NULL monthly means."""
    back = text_io.read_monthly_averages(spark, path, fields)
    means = back.groupBy("latitude", "longitude").agg(*[F.avg(f).alias(f) for f in fields])
    return maps.station_field_means(means, fields)


def heatmap_layers(values: DataFrame) -> DataFrame:
    """Map layer rows: label, station, value, colour-scale bounds and position, plot point and names."""
    scaled = maps.heatmap_color_scale(values)
    return maps.with_plot_names(scaled.withColumn("label", maps.label_of(F.col("field")))).select(
        "label", "latitude", "longitude", "value", "vmin", "vmax", "position",
        coerce_numeric("longitude").alias("x"), coerce_numeric("latitude").alias("y"),
        "title", "image_name")


def write_map_layers(layers: DataFrame, path: str) -> None:
    """Write map data with one partition (one layer) per field label."""
    layers.write.mode("overwrite").partitionBy("label").parquet(path)


def heatmap_layers_from_text(spark: SparkSession, averages_path: str, out: str,
                             fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Read monthly-averages text, write one map layer per field, return the layer rows."""
    layers = heatmap_layers(map_values_from_text(spark, averages_path, fields))
    write_map_layers(layers, f"{out}/map_layers")
    return spark.read.parquet(f"{out}/map_layers").select(
        "label", "latitude", "longitude", "value", "vmin", "vmax", "position", "x", "y", "title", "image_name")


def analyse_archives(archives: DataFrame, out: str, req_fields: str = DEFAULT_REQ_FIELDS) -> DataFrame:
    """The whole analysis: series text, monthly averages text and map layers from archives.

    Returns one row per selected field label and station: the mean of its monthly means.
    """
    spark = archives.sparkSession
    fields = resolve_fields(req_fields)
    rows = land_archive_rows(archives, out)
    ms = land_monthly_series(rows, out, fields)
    text_io.write_lines(text_io.monthly_average_lines(ms), f"{out}/averages")
    layers = heatmap_layers(map_values_from_text(spark, f"{out}/averages", fields))
    write_map_layers(layers, f"{out}/map_layers")
    # Last, since its one line per station is the product that a very large station can break.
    station_series_text(rows, out, fields)
    return spark.read.parquet(f"{out}/map_layers").select(
        F.col("label").alias("field"), "latitude", "longitude", "value")


def run_analyse_archives(spark: SparkSession, folder: str, req_fields: str = DEFAULT_REQ_FIELDS,
                         archive_path: str | None = None) -> DataFrame:
    """Analyse the archives table (or the zip files under ``archive_path``) into a fresh folder."""
    archives = read_archive_folder(spark, archive_path) if archive_path else read_table(spark, folder, "archives")
    return analyse_archives(archives, new_work_dir(spark, "analysis"), req_fields)


def run_station_series_text(spark: SparkSession, folder: str) -> DataFrame:
    """Station series lines of the current archives."""
    out = new_work_dir(spark, "station-series-text")
    return station_series_text(land_archive_rows(read_table(spark, folder, "archives"), out), out)


def run_monthly_averages_text(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly-averages lines of the current archives, read back with month labels."""
    out = new_work_dir(spark, "monthly-averages-text")
    return monthly_averages_text(land_archive_rows(read_table(spark, folder, "archives"), out), out)


def _obs_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    obs = read_table(spark, folder, "observations")
    return series.station_monthly_series(monthly.monthly_means_of(obs, DEFAULT_FIELDS))


def run_write_station_series(spark: SparkSession, folder: str) -> DataFrame:
    """Write each observation station's raw readings as one line; return the lines written."""
    path = f"{new_work_dir(spark, 'station-series')}/lines"
    obs = read_table(spark, folder, "observations")
    text_io.write_lines(text_io.station_series_lines(series.station_series(obs)), path)
    return text_io.read_station_series_lines(spark, path)


def run_write_monthly_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Write each observation station's monthly mean vectors as one line; return the lines."""
    path = f"{new_work_dir(spark, 'monthly-averages')}/lines"
    text_io.write_lines(text_io.monthly_average_lines(_obs_monthly_series(spark, folder)), path)
    back = text_io.parse_line_keys(spark.read.text(path).withColumnRenamed("value", "line"))
    n_months = F.size(F.from_json(F.regexp_replace("list_text", r"\bnan\b", "null"), "array<array<double>>"))
    return back.select("latitude", "longitude", "line", n_months.cast("int").alias("n_months"))


def run_scan_monthly_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the observations' monthly-averages text, then read it back row by row."""
    path = f"{new_work_dir(spark, 'monthly-averages')}/lines"
    text_io.write_lines(text_io.monthly_average_lines(_obs_monthly_series(spark, folder)), path)
    return text_io.read_monthly_averages(spark, path)


def run_heatmap_layers_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Observations' monthly-averages text to map layers with colour scales and plot names."""
    out = new_work_dir(spark, "heatmap-layers")
    text_io.write_lines(text_io.monthly_average_lines(_obs_monthly_series(spark, folder)), f"{out}/averages")
    return heatmap_layers_from_text(spark, f"{out}/averages", out)


def run_field_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Map layers of the observations, one row per field; the layer data is also written."""
    from stationlab.plans.observations import station_values

    out = new_work_dir(spark, "field-layers")
    values = landed(station_values(spark, folder), f"{out}/values")
    write_map_layers(heatmap_layers(values), f"{out}/map_layers")
    return maps.field_layers(values)
