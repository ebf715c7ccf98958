"""Global positions and running sums over a table of any size, without a single-task sort.

Rows are dealt to partitions by range and sorted there. Each partition is summed by itself, the
few partition totals are added up in order, and each row adds its partition's start to its own
running sum. Only the table of totals, one row for each partition, is ever in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm.landing import land

# A row's number holds its partition above these bits and its place in the partition below.
PLACE_BITS = 33


def in_global_order(df: DataFrame, keys: list[Column], name: str) -> DataFrame:
    """`df` written in the order of `keys`, with `row_key`: a number that rises along that order.

    Rows that tie on all keys are spread like any others, so no key is too frequent. The order
    among ties is settled when the table is written, once.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tied = df.withColumn("row_key", F.monotonically_increasing_id())
    placed = (tied.repartitionByRange(parts, *keys, F.col("row_key"))
              .sortWithinPartitions(*keys, F.col("row_key")))
    return land(placed.withColumn("row_key", F.monotonically_increasing_id()), name)


def with_running_sum(ordered: DataFrame, measure: str) -> DataFrame:
    """`row_key`, `measure`, `row_number` (from 0) and `before`: the sum over all earlier rows."""
    slim = ordered.select("row_key", measure).withColumn(
        "part", F.shiftright("row_key", PLACE_BITS))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = slim.groupBy("part").agg(F.sum(measure).alias("total"), F.count("*").alias("rows"))
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"),
                          F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("base_row"))
    within = (Window.partitionBy("part").orderBy("row_key")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    place = F.col("row_key").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return (slim.withColumn("running", F.sum(measure).over(within) - F.col(measure))
            .join(F.broadcast(bases), "part")  # one row for each partition
            .select("row_key", measure, (F.col("base_row") + place).alias("row_number"),
                    (F.col("base") + F.col("running")).alias("before")))
