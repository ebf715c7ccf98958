"""Data-quality profiles and catalogues over observation rows.

Each query pre-aggregates to a small key set before its final grouping, so a station
or a repeated row holding a large share of all rows is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions import coerce_numeric, is_numeric, is_suspect
from stationlab.functions.dates import checked_date
from stationlab.operators.observations import cells_array, drop_header_rows
from stationlab.schema import HOURLY_FIELDS, STATION_COLUMNS


def field_quality_profile(obs: DataFrame) -> DataFrame:
    """Per hourly field: rows, NULL cells, numeric cells, suspect-flagged cells and other text.

    One pass computes all 16 x 4 counts as a single global aggregate, then the one
    result row is unpivoted into 16 rows.
    """
    rows = drop_header_rows(obs)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(HOURLY_FIELDS):
        c = F.col(f)
        aggs += [
            F.count_if(c.isNull()).alias(f"null_{i}"),
            F.count_if(F.coalesce(is_numeric(c), F.lit(False))).alias(f"num_{i}"),
            F.count_if(F.coalesce(is_suspect(c), F.lit(False))).alias(f"sus_{i}"),
        ]
    totals = rows.agg(*aggs)
    per_field = F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col("n_rows").alias("n_rows"),
                 F.col(f"null_{i}").alias("n_null"), F.col(f"num_{i}").alias("n_numeric"),
                 F.col(f"sus_{i}").alias("n_suspect"))
        for i, f in enumerate(HOURLY_FIELDS)
    ]))
    return totals.select(per_field).withColumn(
        "n_other", F.col("n_rows") - F.col("n_null") - F.col("n_numeric") - F.col("n_suspect"))


def station_catalog(obs: DataFrame) -> DataFrame:
    """Per station id: rows, first and last DATE text, distinct coordinate texts and names."""
    return catalog_of_variants(station_variants(obs))


def station_variants(obs: DataFrame, *keep: str) -> DataFrame:
    """Rows and first and last DATE text of each way a station is described, apart for each value of `keep`."""
    return drop_header_rows(obs).groupBy(*keep, "STATION", "LATITUDE", "LONGITUDE", "NAME").agg(
        F.count(F.lit(1)).alias("n"), F.min("DATE").alias("first"), F.max("DATE").alias("last"))


def catalog_of_variants(variants: DataFrame, *more: Column) -> DataFrame:
    """The station catalogue from :func:`station_variants`, with `more` aggregates of them."""
    return variants.groupBy(F.col("STATION").alias("station_id")).agg(
        F.sum("n").alias("n_rows"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        F.count_distinct("LATITUDE", "LONGITUDE").cast("int").alias("n_locations"),
        F.count_distinct("NAME").cast("int").alias("n_names"),
        *more,
    )


def location_id_conflicts(obs: DataFrame) -> DataFrame:
    """Coordinate texts carried by two or more station ids, with those ids and the row count."""
    per_id = drop_header_rows(obs).groupBy("LATITUDE", "LONGITUDE", "STATION").agg(
        F.count(F.lit(1)).alias("n"))
    return per_id.groupBy(F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude")).agg(
        F.sort_array(F.collect_list("STATION")).alias("station_ids"),
        F.sum("n").alias("n_rows"),
        F.count("STATION").alias("n_ids"),
    ).filter(F.col("n_ids") >= 2).drop("n_ids")


def _hour_number(date: Column) -> Column:
    """Clock hours since 1970-01-01T00 of DATE as written (no time zone applied)."""
    days = F.datediff(F.to_date(F.substring(date, 1, 10)), F.lit("1970-01-01").cast("date"))
    return days.cast("long") * 24 + F.substring(date, 12, 2).cast("long")


def _hour_text(n: Column) -> Column:
    """The 'yyyy-MM-ddTHH' text of an hour number."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(n / 24).cast("int"))
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), F.lpad((n % 24).cast("string"), 2, "0"))


def station_gap_report(obs: DataFrame, min_hours: int = 6) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive clock hours in which a station sent no row.

    Only gaps between a station's first and last reported hour count. Rows are first
    reduced to distinct (station, hour), combined map-side, so the window over a station
    holds at most one row per clock hour of its span however many readings it has.
    """
    hours = drop_header_rows(obs).select(
        F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"),
        _hour_number(checked_date("DATE")).alias("hour"),
    ).distinct()
    station = Window.partitionBy("latitude", "longitude").orderBy("hour")
    gaps = hours.withColumn("previous", F.lag("hour").over(station)).filter(
        F.col("hour") - F.col("previous") - 1 >= min_hours)
    return gaps.select(
        "latitude", "longitude",
        _hour_text(F.col("previous") + 1).alias("gap_start"),
        _hour_text(F.col("hour") - 1).alias("gap_end"),
        (F.col("hour") - F.col("previous") - 1).cast("int").alias("missing_hours"),
    )


def station_daily_extremes(obs: DataFrame, field: str = "HourlyDryBulbTemperature") -> DataFrame:
    """Per station and local day (DATE's first ten characters): least and greatest numeric reading.

    Each extreme carries the DATE text of its reading; among equal values the earliest
    reading wins. Both are min/max aggregates over structs, combined map-side, so a
    station with many readings a day costs no more shuffle than one with few.
    """
    keyed = drop_header_rows(obs).select(
        F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"),
        checked_date("DATE").alias("date"), coerce_numeric(field).alias("value"),
    ).filter(F.col("value").isNotNull())
    day = keyed.groupBy("latitude", "longitude", F.substring("date", 1, 10).alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min(F.struct("value", "date")).alias("low"),
        F.max(F.struct("value", (-_hour_number(F.col("date")) * 3600 - _seconds_in_hour(F.col("date"))).alias("t"),
                       "date")).alias("high"),
    )
    return day.select(
        "latitude", "longitude", "day", "n_readings",
        F.col("low.value").alias("min_value"), F.col("low.date").alias("min_at"),
        F.col("high.value").alias("max_value"), F.col("high.date").alias("max_at"),
    )


def _seconds_in_hour(date: Column) -> Column:
    return F.substring(date, 15, 2).cast("long") * 60 + F.substring(date, 18, 2).cast("long")


def duplicate_observations(obs: DataFrame) -> DataFrame:
    """Rows that occur two or more times (all 125 columns equal, NULL equal to NULL).

    A first pass counts a 64-bit hash of each row, shuffling only hashes combined
    map-side. Only rows whose hash repeats go on to the exact grouping on all columns,
    so full rows are shuffled for the candidates alone (the repeated hashes are usually
    few, and adaptive execution then broadcasts them). Collisions only add candidates;
    the exact grouping removes them.
    """
    rows = drop_header_rows(obs).select(*STATION_COLUMNS).withColumn(
        "row_hash", F.xxhash64(*STATION_COLUMNS))
    repeated = rows.groupBy("row_hash").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2").select("row_hash")
    candidates = rows.join(repeated, "row_hash", "left_semi")
    counted = candidates.groupBy(*STATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") >= 2).select(cells_array().alias("cells"), "copies")


def station_year_coverage(obs: DataFrame) -> DataFrame:
    """Per station text and year: rows, months with data, first and last DATE text."""
    per_month = drop_header_rows(obs).groupBy(
        F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"),
        F.substring("DATE", 1, 7).alias("month"),
    ).agg(F.count(F.lit(1)).alias("n"), F.min("DATE").alias("first"), F.max("DATE").alias("last"))
    return per_month.groupBy(
        "latitude", "longitude", F.substring("month", 1, 4).try_cast("int").alias("year")
    ).agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
