"""Archives arriving in a landing folder, processed incrementally as Structured Streaming.

Landing convention: every landing is a new file named '<landing id>_<archive name>'
(for example '5300000000000000002_2006_00001.zip'), with its modification time the
landing time. A re-landed archive therefore never overwrites a file the stream has
already seen, and the file source, which hands files over oldest first, replays the
landings in time order. The stream's checkpoint records which files were processed,
so a stop and restart neither loses nor repeats a landing.

Each micro-batch changes these keyed tables of one state folder, all at once:

    landings     the current landing per archive name
    rows         observation rows of each name's current landing          (key: archive_name)
    contrib      monthly sums and counts per name, field, month, station  (key: archive_name)
    sums         the merged monthly sums, counts and means                (key: field, month, station)
    sketches     of readings and report times, per name, field, month, station  (key: archive_name)
    map_layers   the map data, written anew after every batch

A landing only replaces a name's state when it is later than the stored one, so
batches are idempotent and out-of-date landings change nothing. Sums and counts add
across archives, so only the (field, month, station) keys an archive touches are
recomputed; no batch rereads raw readings of other archives. Percentiles and distinct counts
come from sketches of bounded size, which are merged when they are asked for. A batch that was stopped
anywhere leaves the tables as they were and is done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationlab.functions import coerce_numeric, month_key
from stationlab.operators import maps, monthly, series
from stationlab.schema import DEFAULT_FIELDS
from stationlab.sources import archives as ar
from stationlab.streaming.state import Batch, merge_folders, read_keyed, same_key

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])

SUM_KEYS = ["field", "month", "latitude", "longitude"]
SKETCH_ITEMS = 512  # percentiles then lie within about 1 % of the readings, and are exact for fewer


def landing_archives(files: DataFrame) -> DataFrame:
    """binaryFile rows of a landing folder as archive landings."""
    name = F.substring_index("path", "/", -1)
    return files.select(
        F.coalesce(F.regexp_extract(name, r"^([0-9]+)_", 1).try_cast("long"), F.xxhash64("path")).alias("archive_id"),
        F.regexp_replace(name, r"^[0-9]+_", "").alias("archive_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        "content")


def read_landing_stream(spark: SparkSession, folder: str, max_files: int = 1000) -> DataFrame:
    """A stream of the '.zip' files landing in ``folder``, oldest first."""
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", "*.zip").option("maxFilesPerTrigger", max_files).load(folder))


def _newer_landings(spark: SparkSession, batch: DataFrame, state: str) -> DataFrame:
    latest = batch.groupBy("archive_name").agg(F.max(F.struct("landed_at", "archive_id")).alias("w")).select(
        "archive_name", F.col("w.landed_at").alias("landed_at"), F.col("w.archive_id").alias("archive_id"))
    stored = read_keyed(spark, state, "landings")
    if stored is None:
        return latest
    s = stored.select("archive_name", F.struct("landed_at", "archive_id").alias("s"))
    return latest.join(s, "archive_name", "left").filter(
        F.col("s").isNull() | (F.struct("landed_at", "archive_id") > F.col("s"))).drop("s")


def apply_landings(spark: SparkSession, batch: DataFrame, state: str, fields: list[str] = DEFAULT_FIELDS,
                   write_maps: bool = False) -> None:
    """Merge one batch of landings into the state tables. Doing it again changes nothing."""
    tables = Batch(spark, state)
    newer = tables.put("landings", _newer_landings(spark, batch, state), ["archive_name"])
    if newer.isEmpty():
        return
    names = newer.select("archive_name")
    parsed = ar.parse_archive_observations(batch.join(newer.select("archive_id"), "archive_id", "left_semi"))
    rows = tables.put("rows", parsed.select("archive_id", "archive_name", "member", "line_no", "cells"),
                      ["archive_name"], replaced=names)
    per_name = rows.select("archive_name", *[F.col("cells")[i].alias(c) for i, c in enumerate(ar.STATION_COLUMNS)])
    contrib = tables.put("contrib", _monthly_sums_by_name(per_name, fields), ["archive_name"], replaced=names)
    tables.put("sketches", reading_sketches(per_name, fields), ["archive_name"], replaced=names)

    affected, every = contrib.select(*SUM_KEYS), contrib
    stored = read_keyed(spark, state, "contrib")
    if stored is not None:
        affected = affected.union(stored.join(names, "archive_name", "left_semi").select(*SUM_KEYS))
        every = every.unionByName(stored.join(names, "archive_name", "left_anti"))
    affected = affected.distinct()
    keys = affected.toDF(*[f"{c}_" for c in SUM_KEYS])
    recomputed = every.join(keys, same_key(every, keys, SUM_KEYS), "left_semi").groupBy(*SUM_KEYS).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
    sums = tables.put("sums", monthly.means_from_sums(recomputed), SUM_KEYS, replaced=affected)
    if write_maps:
        before = read_keyed(spark, state, "sums")
        if before is not None:
            sums = sums.unionByName(before.join(keys, same_key(before, keys, SUM_KEYS), "left_anti"))
        tables.put("map_layers", map_values(sums, fields), ["field"], whole=True)
    tables.commit()
    merge_folders(spark, state)


def _keyed(rows: DataFrame, fields: list[str]) -> DataFrame:
    return rows.select("archive_name", "DATE", month_key("DATE").alias("month"), F.col("LATITUDE").alias("latitude"),
                       F.col("LONGITUDE").alias("longitude"), *[coerce_numeric(f).alias(f) for f in fields])


def reading_sketches(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Per archive name, field, month and station: `readings`, a sketch of the numeric readings
    for percentiles, and `times`, one of their report times for distinct counts."""
    each = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("reading")) for f in fields]))
    return (_keyed(rows, fields).select("archive_name", "DATE", "month", "latitude", "longitude", each)
            .where("reading is not null").groupBy("archive_name", *SUM_KEYS)
            .agg(F.kll_sketch_agg_double("reading", F.lit(SKETCH_ITEMS)).alias("readings"),
                 F.hll_sketch_agg("DATE").alias("times")))


def percentiles_from_sketches(sketches: DataFrame, percents: tuple[int, ...] = (10, 50, 90)) -> DataFrame:
    """Per field, month and station: `n` readings, about how many distinct report times (`n_times`)
    they have, and a column for each percentile (`p10` and so on), from sketches of any archives."""
    merged = sketches.groupBy(*SUM_KEYS).agg(F.kll_merge_agg_double("readings").alias("readings"),
                                             F.hll_union_agg("times").alias("times"))
    return merged.select(
        *SUM_KEYS, F.kll_sketch_get_n_double("readings").alias("n"), F.hll_sketch_estimate("times").alias("n_times"),
        *[F.kll_sketch_get_quantile_double("readings", F.lit(p / 100)).alias(f"p{p}") for p in percents])


def _monthly_sums_by_name(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Monthly sums and counts per archive name, field, month and station."""
    agg = _keyed(rows, fields).groupBy("archive_name", "month", "latitude", "longitude").agg(
        *[F.count(f).alias(f"n_{i}") for i, f in enumerate(fields)],
        *[F.sum(f).alias(f"t_{i}") for i, f in enumerate(fields)])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"n_{i}").alias("n"),
                 F.coalesce(F.col(f"t_{i}"), F.lit(0.0)).alias("total")) for i, f in enumerate(fields)]))
    return agg.select("archive_name", "month", "latitude", "longitude", stacked).select(
        "archive_name", "field", "month", "latitude", "longitude", "n", "total")


def merged_sums(spark: SparkSession, state: str) -> DataFrame:
    """The stored monthly sums table: one row per field, month and station."""
    sums = read_keyed(spark, state, "sums")
    if sums is None:
        schema = "field string, month string, latitude string, longitude string, n bigint, total double, mean double"
        return spark.createDataFrame([], schema)
    return sums.select("field", "month", "latitude", "longitude", "n", "total", "mean")


def current_monthly_means(spark: SparkSession, state: str, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Monthly means per (month, station), one column per field, from the merged sums."""
    return monthly.pivot_means(merged_sums(spark, state), fields)


def current_monthly_percentiles(spark: SparkSession, state: str,
                                percents: tuple[int, ...] = (10, 50, 90)) -> DataFrame:
    """Percentiles per field, month and station over the current landings, without their rows."""
    sketches = read_keyed(spark, state, "sketches")
    if sketches is None:
        schema = ", ".join(["field string, month string, latitude string, longitude string, n bigint, n_times bigint",
                            *[f"p{p} double" for p in percents]])
        return spark.createDataFrame([], schema)
    return percentiles_from_sketches(sketches, percents)


def current_percentiles(spark: SparkSession, state: str) -> DataFrame:
    """10th, 50th and 90th percentile per field and station of each month, each year and all time.

    Years and all time come from merging the months' sketches; no reading is looked at again.
    """
    sketches = read_keyed(spark, state, "sketches")
    if sketches is None:
        return spark.createDataFrame([], "field string, latitude string, longitude string, period string, "
                                         "n bigint, p10 double, p50 double, p90 double")
    periods = F.explode(F.array("month", F.substring("month", 1, 4), F.lit("all")))
    of_period = percentiles_from_sketches(sketches.withColumn("month", periods))
    return of_period.select("field", "latitude", "longitude", F.col("month").alias("period"), "n", "p10", "p50", "p90")


def current_rows(spark: SparkSession, state: str) -> DataFrame:
    """Observation rows of each archive name's current landing."""
    rows = read_keyed(spark, state, "rows")
    if rows is None:
        return spark.createDataFrame([], "archive_id bigint, member string, line_no int, cells array<string>")
    return rows.select("archive_id", "member", "line_no", "cells")


def map_values(sums: DataFrame, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Per field label and station, the mean of its monthly means."""
    means = series.station_mean_of_months(monthly.pivot_means(sums, fields), fields)
    values = maps.station_field_means(means, fields)
    return values.select(maps.label_of(F.col("field")).alias("field"), "latitude", "longitude", "value")


def current_map_layers(spark: SparkSession, state: str) -> DataFrame:
    """The stored map data: one row per field label and station."""
    layers = read_keyed(spark, state, "map_layers")
    if layers is None:
        return spark.createDataFrame([], "field string, latitude string, longitude string, value double")
    return layers.select("field", "latitude", "longitude", "value")


def stream_archive_landings(spark: SparkSession, landing: str, state: str, checkpoint: str,
                            available_now: bool = True, max_files: int = 1000,
                            write_maps: bool = True) -> StreamingQuery:
    """Start the stream that keeps rows, monthly sums and (optionally) map data current.

    With ``available_now`` it processes what has landed and stops; otherwise it
    refreshes once a minute. Progress is kept in ``checkpoint``.
    """
    def each_batch(df: DataFrame, epoch: int) -> None:
        apply_landings(df.sparkSession, landing_archives(df), state, write_maps=write_maps)

    writer = (read_landing_stream(spark, landing, max_files).writeStream
              .foreachBatch(each_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
