"""Map data: per-field station values, plot points and a linear colour scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.functions import coerce_numeric
from stationlab.schema import DEFAULT_FIELDS

POINT_KEYS = ["field", "latitude", "longitude"]


def station_field_means(station_means: DataFrame, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Unpivot one row per station into one row per field and station, keeping NULL values."""
    return station_means.unpivot(["latitude", "longitude"], fields, "field", "value").select(
        "field", "latitude", "longitude", F.col("value").cast("double").alias("value"))


def label_of(field_col):
    """The field's label: its column name with 'Hourly' removed."""
    return F.replace(field_col, F.lit("Hourly"), F.lit(""))


def with_plot_names(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Add the plot title '<label> Heatmap' and image name '<label>_heatmap_plot.png'."""
    return df.withColumn("title", F.concat(F.col(label_col), F.lit(" Heatmap"))).withColumn(
        "image_name", F.concat(F.col(label_col), F.lit("_heatmap_plot.png")))


def field_layers(values: DataFrame) -> DataFrame:
    """One layer per field: label, title, image name and every station's point, NULLs kept.

    Points are ordered by latitude then longitude text. A layer holds one small struct
    per station, so its size grows with the station count, not with the readings.
    """
    layers = values.groupBy("field").agg(F.sort_array(F.collect_list(
        F.struct("latitude", "longitude", "value"))).alias("points"))
    return with_plot_names(layers.withColumn("label", label_of(F.col("field")))).select(
        "field", "label", "title", "image_name", "points")


def heatmap_points(values: DataFrame) -> DataFrame:
    """Plot points: x is the longitude text as a number, y the latitude; non-numbers give NULL."""
    return values.select(
        "field", "latitude", "longitude",
        coerce_numeric("longitude").alias("x"),
        coerce_numeric("latitude").alias("y"),
        "value",
    )


def heatmap_color_scale(values: DataFrame) -> DataFrame:
    """Each value's place on its field's linear scale from the least to the greatest value.

    The per-field bounds are one row per field, so joining them back is a broadcast
    of a table whose size is the number of fields, not the data.
    """
    bounds = values.groupBy("field").agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    span = F.col("vmax") - F.col("vmin")
    return values.join(F.broadcast(bounds), "field", "left").select(
        "field", "latitude", "longitude", "value", "vmin", "vmax",
        F.when(span != 0, (F.col("value") - F.col("vmin")) / span).alias("position"),
    )
