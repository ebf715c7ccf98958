"""A training mix that draws each source up to a target weight, in a low-discrepancy order.

1. **Targets.** Sources share the mix by weight. A source is never drawn more than `max_passes`
   times its size; what it cannot take is shared by the others, by weight.
2. **Blocks.** Each source's documents are shuffled by a hash of their id, laid end to end, and
   cut into blocks of equal tokens.
3. **Schedule.** Slot t of the mix takes the van der Corput point of t, the binary digits of t
   mirrored about the point, and looks it up in the cumulative weights. Any stretch of the mix
   then holds each source in nearly its share. The n-th slot of a source takes its n-th block,
   starting over after the last, until its target is met.
4. **Join.** Slots and blocks meet on source and block, which tells where in the mix, and how often,
   each word is taken.

Nothing depends on chance or on how the rows are stored, so reruns agree.

A null or empty text has no words and is never taken. Rows without source form the last source.
Repeated rows are separate documents. An empty table gives an empty mix. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm.landing import keyed_rows, land, text_or_empty
from stationlab.llm.ordering import in_global_order, with_running_sum

WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_PASSES = 2
BLOCK_TOKENS = 1024
MIN_BLOCKS, MAX_BLOCKS = 1024, 1 << 18  # of one source
POINT_BITS = 40
CHUNK_BITS = 14  # slots are ranked in chunks of this many


def word_count(column: str = "text") -> Column:
    """Number of runs free of ASCII white space."""
    text = F.translate(text_or_empty(column), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.filter(F.split(text, " ", -1), lambda w: w != "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   mix_share: float = MIX_SHARE, max_passes: int = MAX_PASSES) -> DataFrame:
    """`source`, `source_size` with `rank` (by code point, null last), `weight` and `target`.

    Filled like vessels: ordered by how much weight a source's limit bears, the first ones are
    full, and one level (target by weight) holds for all others. One row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.element_at(F.array(*map(F.lit, weights)),
                        (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("rank", F.row_number().over(by_name) - 1)
              .withColumn("weight", pick)
              .withColumn("limit", max_passes * F.col("source_size").cast("double")))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    rest = (mix_share * F.sum("source_size").over(whole)
            - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
    level = F.greatest(rest, F.lit(0.0)) / F.sum("weight").over(onward)
    # The level falls to its true value at the first source that is not full, and rises no more.
    full = F.col("limit") <= level * F.col("weight")
    stepped = ranked.withColumn("level", level).withColumn("full", full)
    true_level = F.min(F.when(~F.col("full"), F.struct(
        F.col("limit") / F.col("weight"), F.col("rank"), F.col("level")))).over(whole)["level"]
    target = F.when(F.col("full"), F.col("limit")).otherwise(true_level * F.col("weight"))
    return stepped.withColumn("target", target).select(
        "source", "source_size", "rank", "weight", "target")


def source_blocks(targets: DataFrame) -> DataFrame:
    """`targets` with `blocks`, a source's number of blocks, and `quota`, how many slots it gets."""
    size = F.col("source_size")
    blocks = F.least(size, F.greatest(F.lit(MIN_BLOCKS), F.least(
        F.lit(MAX_BLOCKS), F.ceil(size / BLOCK_TOKENS))))
    return (targets.withColumn("blocks", blocks)
            .withColumn("quota", F.when(size > 0, F.round(
                F.col("target") * F.col("blocks") / size).cast("long")).otherwise(F.lit(0))))


def slot_schedule(sources: DataFrame) -> DataFrame:
    """`slot`, `rank`, `block`, `pass`: which block of which source each slot of the mix takes."""
    live = sources.where("quota > 0").select("rank", "quota").orderBy("rank").toPandas()
    ranks, ends = live["rank"].to_numpy(np.int64), np.cumsum(live["quota"].to_numpy(np.int64))
    slots = int(ends[-1]) if len(ends) else 0

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            slot = b["id"].to_numpy(np.uint64)
            point = np.zeros(len(slot), np.uint64)
            for k in range(POINT_BITS):
                point |= ((slot >> np.uint64(k)) & np.uint64(1)) << np.uint64(POINT_BITS - 1 - k)
            at = np.searchsorted(ends, point / float(1 << POINT_BITS) * slots, side="right")
            yield pd.DataFrame({"slot": slot.astype(np.int64), "rank": ranks[at]})

    drawn = (sources.sparkSession.range(slots).mapInPandas(draw, "slot long, rank long")
             .withColumn("chunk", F.shiftright("slot", CHUNK_BITS)))
    counts = land(drawn.groupBy("rank", "chunk").agg(F.count("*").alias("n")), "slots")
    bases = counts.select("rank", "chunk", (F.sum("n").over(
        Window.partitionBy("rank").orderBy("chunk")) - F.col("n")).alias("base"))
    place = F.row_number().over(Window.partitionBy("rank", "chunk").orderBy("slot")) - 1
    turns = (drawn.withColumn("place", place).join(bases, ["rank", "chunk"])
             .select("slot", "rank", (F.col("base") + F.col("place")).alias("turn")))
    # A source drawn a few times too often leaves those slots; one short of its quota fills the end.
    drawn_times = counts.groupBy("rank").agg(F.sum("n").alias("n"))
    short = (sources.select("rank", "quota").join(drawn_times, "rank", "left")
             .withColumn("n", F.coalesce("n", F.lit(0))).where("n < quota")
             .select("rank", F.explode(F.sequence(F.col("n"), F.col("quota") - 1)).alias("turn"))
             .select((F.lit(slots) + F.col("turn")).alias("slot"), "rank", "turn"))
    return (turns.unionByName(short).join(sources.select("rank", "blocks", "quota"), "rank")
            .where("turn < quota")
            .select("slot", "rank", (F.col("turn") % F.col("blocks")).alias("block"),
                    F.expr("turn div blocks").alias("pass")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                mix_share: float = MIX_SHARE, max_passes: int = MAX_PASSES) -> DataFrame:
    """`doc_id`, `size`, `source_size`, `target`, `taken` (words the mix takes of the row), `places`.

    The places are the slots that hold words of the row, in order: `slot`, `pass`, `block`, `words`.
    """
    return place_rows(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                                  word_count().alias("size")), weights, mix_share, max_passes)


def place_rows(slim: DataFrame, weights: tuple[float, ...], mix_share: float,
               max_passes: int) -> DataFrame:
    """The result of `mix_sources` for rows of `doc_id`, `source`, `size` and any further ids."""
    ids = [c for c in slim.columns if c not in ("source", "size")]
    ordered = in_global_order(slim, [F.col("source").asc_nulls_last(), F.xxhash64("doc_id"),
                                     F.col("doc_id")], "mix")
    sizes = ordered.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = land(source_blocks(source_targets(sizes, weights, mix_share, max_passes)), "sources")
    starts = (sources.select(F.col("source").alias("of_source"), "rank", "source_size", "target", "blocks",
                             (F.sum("source_size").over(Window.orderBy("rank"))
                              - F.col("source_size")).alias("source_start")))
    rows = (ordered.drop("size").join(with_running_sum(ordered, "size"), "row_key")
            .join(starts, F.col("source").eqNullSafe(F.col("of_source")))
            .select("row_key", *ids, "size", "rank", "source_size", "target", "blocks",
                    (F.col("before") - F.col("source_start")).alias("start")))
    # Word w of a source of s words in n blocks lies in block w * n div s.
    last = F.col("start") + F.greatest("size", F.lit(1)) - 1
    spread = (rows.withColumn("last", last).withColumn("whole", F.greatest("source_size", F.lit(1)))
              .withColumn("block", F.explode(F.expr(
                  "sequence(start * blocks div whole, last * blocks div whole)"))))
    edge = "({} * whole + greatest(blocks, 1) - 1) div greatest(blocks, 1)"
    held = F.expr(f"greatest(0, least(start + size, {edge.format('(block + 1)')})"
                  f" - greatest(start, {edge.format('block')}))")
    place = F.when(F.col("slot").isNotNull() & (F.col("held") > 0), F.struct(
        "slot", "pass", "block", F.col("held").cast("long").alias("words")))
    return (spread.withColumn("held", held).join(slot_schedule(sources), ["rank", "block"], "left")
            .withColumn("place", place)
            .groupBy("row_key").agg(*(F.first(c).alias(c) for c in
                                      (*ids, "size", "source_size", "target")),
                                    F.coalesce(F.sum("place.words"), F.lit(0)).alias("taken"),
                                    F.array_sort(F.collect_list("place")).alias("places"))
            .drop("row_key"))


def mix_in_order(mixed: DataFrame) -> DataFrame:
    """The mix itself, from the rows of `mix_sources`: `slot`, `pass`, `block`, `doc_id`, `words`, by slot."""
    return (mixed.select("doc_id", F.explode("places").alias("place"))
            .select("place.slot", "place.pass", "place.block", "doc_id", "place.words")
            .orderBy("slot", F.xxhash64("doc_id"), "doc_id"))


def apply_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
              mix_share: float = MIX_SHARE, max_passes: int = MAX_PASSES) -> DataFrame:
    """Rows of `docs`, all columns, each as often as the mix takes it, in whole documents.

    `mix_slot` is the slot at which a copy begins; the mix is in its order. The one document of a
    source at which its last pass ends counts if half of it is taken. Rows that share an id, or have
    none, are taken one by one.
    """
    rows = keyed_rows(docs.drop("mix_slot"), "to-mix")
    mixed = place_rows(rows.select("row.doc_id", F.col("row_key").alias("of_row"),
                                   F.col("row.source").cast("string").alias("source"),
                                   word_count("row.text").alias("size")), weights, mix_share, max_passes)
    copies = (mixed.select("of_row", "size", F.explode("places").alias("place"))
              .groupBy("of_row", "size", "place.pass")
              .agg(F.sum("place.words").alias("words"), F.min("place.slot").alias("mix_slot"))
              .where("2 * words >= size").select(F.col("of_row").alias("row_key"), "mix_slot"))
    return rows.join(copies, "row_key").select("row.*", "mix_slot")


def mix_order() -> list[Column]:
    """The order of the mix, for rows of `apply_mix`."""
    return [F.col("mix_slot"), F.xxhash64("doc_id"), F.col("doc_id")]
