"""Station maps as they stood at the end of each month in which archives landed.

Every landing is parsed once. What it adds holds from the month it landed until the month another landing
of its name replaced it, so only changes are carried from month to month, never whole maps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlab.functions import coerce_numeric, month_key
from stationlab.operators import maps
from stationlab.schema import DEFAULT_FIELDS
from stationlab.session import new_work_dir
from stationlab.sources import archives as ar
from stationlab.sources.tables import landed, read_table


def landing_periods(archives: DataFrame) -> DataFrame:
    """`archive_id` of each landing that was current at a month's end, `since` that month and `until`
    the month of its replacement (NULL if it is still current)."""
    last = archives.select("archive_name", F.substring(F.col("landed_at").cast("string"), 1, 7).alias("since"),
                           "landed_at", "archive_id").groupBy("archive_name", "since").agg(
        F.max(F.struct("landed_at", "archive_id")).alias("last"))
    of_name = Window.partitionBy("archive_name").orderBy("since")
    return last.select("last.archive_id", "since", F.lead("since").over(of_name).alias("until"))


def sums_over_time(parts: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Sums of `columns` over the parts that hold at a time, one row per key and period without change.

    Each part holds from `since` until before `until`; so do the sums returned.
    """
    ends = F.inline(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")),
                            F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))))
    steps = parts.select(*keys, *columns, ends).where("at is not null").groupBy(*keys, "at").agg(
        *[F.sum(F.col(c) * F.col("sign")).alias(c) for c in columns])
    in_order = Window.partitionBy(*keys).orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(*keys, F.col("at").alias("since"), F.lead("at").over(in_order).alias("until"),
                        *[F.sum(c).over(so_far).alias(c) for c in columns])


def map_value_history(archives: DataFrame, out: str, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Per month `as_of` with landings, field label and station: the map value as it was at that month's end.

    A later landing changes only the months from its own on. A landing that does not open adds nothing
    while it is current, even if an earlier one of its name opens.
    """
    periods = landed(landing_periods(archives), f"{out}/periods")
    each = archives.join(periods.select("archive_id"), "archive_id", "left_semi").withColumn(
        "archive_name", F.col("archive_id").cast("string"))  # every landing counts, so none replaces another
    rows = ar.archive_observation_columns(ar.parse_archive_observations(each), "archive_id")
    sums, counts = [f"sum_{f}" for f in fields], [f"n_{f}" for f in fields]
    station = ["latitude", "longitude"]
    parts = rows.select("archive_id", month_key("DATE").alias("month"), F.col("LATITUDE").alias("latitude"),
                        F.col("LONGITUDE").alias("longitude"), *[coerce_numeric(f).alias(f) for f in fields]).groupBy(
        "archive_id", "month", *station).agg(
        F.count("*").alias("n_rows"), *[F.coalesce(F.sum(f), F.lit(0.0)).alias(s) for f, s in zip(fields, sums)],
        *[F.count(f).alias(n) for f, n in zip(fields, counts)])
    months = sums_over_time(parts.join(periods, "archive_id"), ["month", *station], ["n_rows", *sums, *counts])
    means = months.select(
        *station, "since", "until", "n_rows",
        *[F.when(F.col(n) > 0, F.col(s) / F.col(n)).otherwise(0.0).alias(s) for s, n in zip(sums, counts)],
        *[(F.col(n) > 0).cast("int").alias(n) for n in counts])
    stations = sums_over_time(means, station, ["n_rows", *sums, *counts]).where("n_rows > 0")
    landed_in = [r.since for r in periods.select("since").distinct().collect()]  # calendar months: a short list
    as_of = F.filter(F.array(*map(F.lit, landed_in)).cast("array<string>"), lambda m: (m >= F.col("since"))
                     & (F.col("until").isNull() | (m < F.col("until"))))
    values = [F.when(F.col(n) > 0, F.col(s) / F.col(n)).alias(f) for f, s, n in zip(fields, sums, counts)]
    return (stations.select(F.explode(as_of).alias("as_of"), *station, *values)
            .unpivot(["as_of", *station], fields, "field", "value")
            .select("as_of", maps.label_of(F.col("field")).alias("field"), *station, "value"))


def run_map_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every station map as it was at the end of each month with landings, written by month."""
    out = new_work_dir(spark, "map-history")
    return landed(map_value_history(read_table(spark, folder, "archives"), out), f"{out}/maps", "as_of")
