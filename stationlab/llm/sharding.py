"""Contiguous shards of nearly equal bytes.

Documents are put in the order of their ids, or in a given one, and the running sum of their sizes is cut at equal
targets: a document belongs to the shard in which its first byte falls. A shard is thus off its
target by less than one document at either end, whatever the sizes are.

A null text has no bytes and counts its fixed overhead alone. Rows without id come first. Repeated
rows and tied ids are separate rows with slots of their own. With fewer rows than shards some
shards stay empty. An empty table gives an empty result. Columns of the input that are called like
a result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm.landing import text_or_empty
from stationlab.llm.ordering import PLACE_BITS, in_global_order, with_running_sum

ROW_OVERHEAD = 16


def text_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD


def shard_by_bytes(docs: DataFrame, shards: int, size: Column | None = None,
                   order: list[Column] | None = None) -> DataFrame:
    """Every row and column of `docs` with `size`, `shard` and `slot`, its place in the shard.

    The texts move once, to be written in shard order. Sums, cuts and slots come from the
    written row numbers and sizes, and a shard's range of row numbers is enough to place a row.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    keys = {f"key_{k}": key for k, key in enumerate(order or [F.col("doc_id")])}
    # Within `row` no column of the input can clash with a helper column.
    packed = docs.select(F.struct(*kept).alias("row"), (text_bytes() if size is None else size).alias("size"),
                         *(key.alias(name) for name, key in keys.items()))
    ordered = in_global_order(packed, [F.col(name) for name in keys], "shards")
    whole = ordered.agg(F.sum("size")).first()[0] or 1
    part = F.shiftright("row_key", PLACE_BITS)
    of_shard = Window.partitionBy("shard")
    # One row for each stretch of a shard within a partition.
    stretches = (with_running_sum(ordered, "size")
                 .withColumn("shard", F.expr(f"cast(before * {shards} div {whole} as int)"))
                 .groupBy(part.alias("part"), "shard")
                 .agg(F.min("row_key").alias("from_key"), F.max("row_key").alias("to_key"),
                      F.min("row_number").alias("from_row"))
                 .withColumn("first_slot", F.col("from_row") - F.min("from_row").over(of_shard)))
    placed = (ordered.withColumn("part", part).join(F.broadcast(stretches), "part")
              .where("row_key between from_key and to_key"))
    slot = F.col("first_slot") + F.col("row_key") - F.col("from_key")
    return placed.select("row.*", "size", "shard", slot.alias("slot"))
