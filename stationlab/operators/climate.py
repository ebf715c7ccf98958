"""Climate products from the observations: wind roses, trends, gridded maps and neighbour checks.

All of them first reduce readings to one small row per station and month (or sector), combined
map-side, so a station with a large share of all readings costs no more than a small one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions import coerce_numeric
from stationlab.operators.monthly import GROUP_KEYS
from stationlab.operators.observations import drop_header_rows
from stationlab.schema import DEFAULT_FIELDS

EARTH_RADIUS_KM = 6371.0

# The 16 compass points, clockwise from north.
COMPASS_POINTS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
                  "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]


def wind_sector(direction: Column, speed: Column) -> Column:
    """'calm', 'variable' or the compass point the wind blows from; NULL for any other direction.

    A point spans 22.5 degrees centred on its bearing; a boundary belongs to the next one clockwise.
    """
    degrees = coerce_numeric(direction)
    point = F.pmod(F.floor((degrees + 11.25) / 22.5), F.lit(16)).cast("int")
    return (F.when(speed == 0, F.lit("calm"))
            .when(F.trim(direction) == "VRB", F.lit("variable"))
            .when(degrees.between(0, 360), F.get(F.array(*[F.lit(p) for p in COMPASS_POINTS]), point)))


def wind_rose(obs: DataFrame) -> DataFrame:
    """Per station and wind sector: readings, their share of the station's, and their mean speed.

    Readings without a numeric speed of 0 or more, or without a usable direction, do not count.
    """
    speed = coerce_numeric("HourlyWindSpeed")
    readings = drop_header_rows(obs).select(
        F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"),
        wind_sector(F.col("HourlyWindDirection"), speed).alias("sector"), speed.alias("speed"),
    ).where("speed >= 0 and sector is not null")
    sectors = readings.groupBy("latitude", "longitude", "sector").agg(
        F.count("*").alias("n"), F.avg("speed").alias("mean_speed"))
    station = Window.partitionBy("latitude", "longitude")  # at most 18 rows
    return sectors.select("latitude", "longitude", "sector", "n",
                          (F.col("n") / F.sum("n").over(station)).alias("share"), "mean_speed")


def field_means(monthly: DataFrame, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Monthly means as one row per field, month and station, missing ones left out."""
    return monthly.unpivot(GROUP_KEYS, fields, "field", "mean").where("mean is not null")


def station_trends(monthly: DataFrame, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Per field and station, the trend of its monthly means in units per decade.

    Each mean is taken against the station's mean for that calendar month over all years, which
    removes the seasons; the trend is the least-squares slope of what is left. It is NULL when no
    calendar month has means in two years. Months without a mean stay gaps.
    """
    same_month = Window.partitionBy("latitude", "longitude", "field", F.substring("month", 6, 2))
    year, month = F.substring("month", 1, 4).cast("int"), F.substring("month", 6, 2).cast("int")
    seasonal = field_means(monthly, fields).select(
        "field", "latitude", "longitude", "month",
        (F.col("mean") - F.avg("mean").over(same_month)).alias("anomaly"),
        F.count("*").over(same_month).alias("years"),
        (year - 2000 + (month - 1) / 12).alias("time"))
    return seasonal.groupBy("field", "latitude", "longitude").agg(
        F.count("*").alias("n_months"), F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.when(F.max("years") >= 2, F.regr_slope("anomaly", "time") * 10).alias("trend"))


def station_breaks(monthly: DataFrame, fields: list[str] = DEFAULT_FIELDS, least: int = 12) -> DataFrame:
    """Per field and station, the month from which on its monthly means lie most clearly higher or lower.

    Means are compared without their seasons, as in :func:`station_trends`, and only for calendar months
    with means in two or more years. A split leaves `least` months or more on each side. Its ``strength``
    is the share of all variation that the step between the two sides explains; among equal ones the
    earliest counts. ``shift`` is the later side's mean minus the earlier one's. Stations with too few
    months, or without variation, are left out.
    """
    series = ["field", "latitude", "longitude"]
    same_month = Window.partitionBy(*series, F.substring("month", 6, 2))
    anomalies = field_means(monthly, fields).select(
        *series, "month", (F.col("mean") - F.avg("mean").over(same_month)).alias("anomaly"),
        F.count("*").over(same_month).alias("years")).where("years >= 2")
    whole = Window.partitionBy(*series)  # at most twelve rows a year
    earlier = whole.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    centred = anomalies.select(
        *series, "month", (F.col("anomaly") - F.avg("anomaly").over(whole)).alias("off"),
        F.count("*").over(whole).alias("n"),
        (F.max("anomaly").over(whole) - F.min("anomaly").over(whole)).alias("span"))
    splits = centred.where((F.col("n") >= 2 * least) & (F.col("span") > 1e-9)).select(
        *series, "month", "n", F.count("*").over(earlier).alias("k"), F.sum("off").over(earlier).alias("before"),
        F.sum(F.col("off") * F.col("off")).over(whole).alias("total")).where(
        (F.col("k") >= least) & (F.col("n") - F.col("k") >= least))
    shift = -F.col("before") * F.col("n") / (F.col("k") * (F.col("n") - F.col("k")))
    strength = -shift * F.col("before") / F.col("total")
    # Rounded, so that equal splits are not told apart by the last bits of their sums.
    best = F.max_by(F.struct("n", "month", shift.alias("shift"), strength.alias("strength")),
                    F.struct(F.round(strength, 11), -F.regexp_replace("month", "-", "").cast("int")))
    return splits.groupBy(*series).agg(best.alias("best")).select(
        *series, F.col("best.n").alias("n_months"), F.col("best.month").alias("break_month"),
        "best.shift", "best.strength")


def located(df: DataFrame) -> DataFrame:
    """Rows whose coordinate texts are numbers on the globe, with `lat` and `lon` in degrees."""
    return (df.withColumn("lat", coerce_numeric("latitude")).withColumn("lon", coerce_numeric("longitude"))
            .where("lat between -90 and 90 and lon between -180 and 180"))


def gridded_monthly_maps(monthly: DataFrame, fields: list[str] = DEFAULT_FIELDS, cell: int = 5) -> DataFrame:
    """Per field, month and grid cell of `cell` degrees, the unweighted mean of its stations' means.

    A cell is named by its south-west corner, which belongs to it. The north pole belongs to the
    northernmost cell, and longitude 180 to the cell that starts at -180. `cell` divides 90.
    """
    south = F.when(F.col("lat") == 90, 90 - cell).otherwise(F.floor(F.col("lat") / cell) * cell)
    west = F.when(F.col("lon") == 180, -180).otherwise(F.floor(F.col("lon") / cell) * cell)
    means = located(field_means(monthly, fields)).select(
        "field", "month", south.cast("int").alias("cell_latitude"), west.cast("int").alias("cell_longitude"), "mean")
    return means.groupBy("field", "month", "cell_latitude", "cell_longitude").agg(
        F.avg("mean").alias("value"), F.count("*").alias("n_stations"))


def neighbour_check(monthly: DataFrame, field: str = "HourlyDryBulbTemperature",
                    radius_km: float = 500.0) -> DataFrame:
    """Each station's monthly mean against the unweighted mean of the stations within `radius_km`.

    Stations are points in space, put into cubes as wide as the radius. A neighbour lies in the same
    cube or one next to it, at any longitude and near the poles, so only those pairs are compared.
    Pairs are found once among the stations, and not again for each month.
    """
    means = located(monthly.select(*GROUP_KEYS, F.col(field).alias("mean")).where("mean is not null"))
    reach = 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    edge = max(reach, 1.0)
    lat, lon = F.radians("lat"), F.radians("lon")
    places = means.select("latitude", "longitude", "lat", "lon").distinct().select(
        "latitude", "longitude", (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM).alias("x"),
        (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM).alias("y"), (F.sin(lat) * EARTH_RADIUS_KM).alias("z"))
    cube = {c: F.floor(F.col(c) / edge) for c in "xyz"}
    near = places.select("latitude", "longitude", "x", "y", "z", *[v.alias(f"c{c}") for c, v in cube.items()])
    around = places.select(F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"),
                           *[F.col(c).alias(f"o{c}") for c in "xyz"], *[v.alias(f"c{c}") for c, v in cube.items()])
    for c in "xyz":
        around = around.withColumn(f"c{c}", F.explode(F.array(*[F.col(f"c{c}") + k for k in (-1, 0, 1)])))
    apart = sum(((F.col(c) - F.col(f"o{c}")) ** 2 for c in "xyz"), F.lit(0.0))
    pairs = near.join(around, ["cx", "cy", "cz"]).where(
        (apart <= reach ** 2) & ((F.col("latitude") != F.col("other_latitude"))
                                 | (F.col("longitude") != F.col("other_longitude"))))
    others = means.select("month", F.col("latitude").alias("other_latitude"),
                          F.col("longitude").alias("other_longitude"), F.col("mean").alias("other_mean"))
    beside = (pairs.select("latitude", "longitude", "other_latitude", "other_longitude")
              .join(others, ["other_latitude", "other_longitude"]).groupBy(*GROUP_KEYS)
              .agg(F.count("*").alias("n_neighbours"), F.avg("other_mean").alias("neighbour_mean")))
    return means.join(beside, GROUP_KEYS, "left").select(
        *GROUP_KEYS, "mean", F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"), "neighbour_mean",
        (F.col("mean") - F.col("neighbour_mean")).alias("difference"))
