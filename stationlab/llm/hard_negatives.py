"""Hard negatives for contrastive training, found with a multiway tree over the vectors.

For an anchor, its positives are the rows of its own label with the highest inner products. A hard
negative of a positive has another label and scores nearly as high, but not higher.

**Tree.** A bounded sample is divided around a few split points that lie far apart, each point going to the
nearest, and every part is divided again: a tree of multiway hyperplane splits. All rows are then
sent down the tree. Each split point keeps, for its own part and for every sibling, the least and
greatest distance from it to the rows of that part.

**Search.** A window of scores is an annulus of distances around the anchor. A sibling whose distances
from a split point cannot meet that annulus, by the triangle inequality, is passed over together with
everything below it. The leaves that remain are searched exactly. The sample already holds a few rows
of every window, and so narrows the windows before the search begins.

**Scale.** The tree and the sample have a fixed size. A leaf is cut into cells of bounded size, and anchors
are taken in blocks of bounded size, so that a vector shared by a third of all rows fills many cells
and no task holds more than one cell and one block.

**Edge cases.** Rows with a null label, id or vector, or with a null or non-finite component, take no
part. A shorter vector counts as ending in zeros. Every row stands for itself: repeats fill several
places, but rows with an anchor's id are never its partners, and a repeated anchor is answered once.
Extra columns are ignored, and an empty table gives an empty result. Scores are exact below 2 ** 53
and components are held to 32 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm.landing import land

POSITIVES = NEGATIVES = 5
LEAST_PERCENT = 80  # of the positive's score

SAMPLE_ROWS = 4096
FANOUT = 8
LEAF_SAMPLE = 128  # parts of the sample this small are not divided
CELL_ROWS = 1 << 15
BLOCK_ANCHORS = 4096
NO_BOUND = 1 << 53


def vectors(rows: DataFrame) -> DataFrame:
    """`vec_id`, `label`, `vector` (256ths, as bytes) of the rows that can take part."""
    whole = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                        F.col("embedding").cast("array<double>").alias("v"))
    usable = whole.where("vec_id is not null and label is not null and v is not null "
                         "and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")

    @F.pandas_udf("binary")
    def in_256ths(column: pd.Series) -> pd.Series:
        return column.map(lambda v: np.clip(np.floor(256 * v), -2**31, 2**31 - 1).astype("<i4").tobytes())

    return usable.select("vec_id", "label", in_256ths("v").alias("vector"))


def matrix(column: pd.Series, width: int) -> np.ndarray:
    """The vectors of a column as rows of doubles, filled up with zeros to `width`."""
    raw = b"".join(v.ljust(4 * width, b"\0") for v in column)
    return np.frombuffer(raw, "<i4").reshape(len(column), width).astype(np.float64)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Split:
    """A node of the tree: where it divides, and what lies below each split point."""

    points: np.ndarray
    below: list  # a Split or the number of a leaf, for each point
    nearest: np.ndarray | None = None  # [i, j]: least distance from point i to a row below point j
    farthest: np.ndarray | None = None


def grow(sample: np.ndarray, leaves: Iterator[int]) -> Split | int:
    """The tree over a sample. Split points are chosen far apart, one after another."""
    if len(sample) <= LEAF_SAMPLE:
        return next(leaves)
    chosen = [int(np.argmax(distances(sample[:1], sample)[0]))]
    gap = distances(sample[chosen], sample)[0]
    while len(chosen) < FANOUT and gap.max() > 0:
        chosen.append(int(np.argmax(gap)))
        gap = np.minimum(gap, distances(sample[chosen[-1:]], sample)[0])
    if len(chosen) == 1:  # all alike
        return next(leaves)
    points = sample[chosen]
    part = distances(sample, points).argmin(axis=1)
    return Split(points, [grow(sample[part == j], leaves) for j in range(len(points))])


def send_down(node: Split | int, rows: np.ndarray, at: np.ndarray, number: Iterator[int],
              leaf: np.ndarray, ranges: list) -> None:
    """Fill in the leaf of each row, and (split, i, j, least, greatest) distances on the way."""
    if isinstance(node, int):
        leaf[at] = node
        return
    own = next(number)
    d = distances(rows[at], node.points)
    part = d.argmin(axis=1)
    for j, below in enumerate(node.below):
        mine = part == j
        if mine.any():
            ranges.extend((own, i, j, float(d[mine, i].min()), float(d[mine, i].max())) for i in range(len(d.T)))
        send_down(below, rows, at[mine], number, leaf, ranges)


def splits(node: Split | int) -> list[Split]:
    """All splits, in the order in which `send_down` numbers them."""
    return [] if isinstance(node, int) else [node, *(s for below in node.below for s in splits(below))]


def reachable(node: Split | int, anchors: np.ndarray, at: np.ndarray, near: np.ndarray, far: np.ndarray,
              found: list) -> None:
    """Fill in (leaf, anchors) where the annulus from `near` to `far` may hold a row of the leaf."""
    if isinstance(node, int):
        found.append((node, at))
        return
    d = distances(anchors[at], node.points)
    for j, below in enumerate(node.below):
        least = np.maximum(d - node.farthest[:, j], node.nearest[:, j] - d).max(axis=1)
        most = (d + node.farthest[:, j]).min(axis=1)
        meets = (least <= far[at] + 1e-6) & (most >= near[at] - 1e-6)
        if meets.any():
            reachable(below, anchors, at[meets], near, far, found)


@dataclass
class Index:
    """The tree with the ranges of all rows, the sample, and the rows by cell."""

    root: Split | int
    sample: np.ndarray
    sample_ids: np.ndarray
    sample_labels: np.ndarray
    norms: tuple[float, float]  # least and greatest squared length of any row
    cells: np.ndarray  # number of cells of each leaf
    width: int


def build_index(rows: DataFrame) -> tuple[DataFrame, Index]:
    """The rows of `vectors` with their `leaf` and `cell`, and the index over them."""
    spark = rows.sparkSession
    width = (rows.agg(F.max(F.length("vector"))).first()[0] or 4) // 4 or 1
    drawn = rows.orderBy(F.xxhash64("vec_id", F.lit("sample")), "vec_id", "label", "vector").limit(SAMPLE_ROWS).toPandas()
    sample = matrix(drawn["vector"], width)
    leaves = iter(range(1 << 30))
    root = grow(sample, leaves)
    count = next(leaves)
    tree = spark.sparkContext.broadcast(root)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            leaf = np.zeros(len(b), np.int32)
            send_down(tree.value, matrix(b["vector"], width), np.arange(len(b)), iter(range(1 << 30)), leaf, [])
            yield b.assign(leaf=leaf)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            m, ranges = matrix(b["vector"], width), []
            send_down(tree.value, m, np.arange(len(b)), iter(range(1 << 30)), np.zeros(len(b), np.int32), ranges)
            lengths = (m * m).sum(axis=1)
            if len(b):
                ranges.append((-1, 0, 0, float(lengths.min()), float(lengths.max())))
            yield pd.DataFrame(ranges, columns=["split", "i", "j", "low", "high"])

    placed = land(rows.mapInPandas(place, "vec_id long, label long, vector binary, leaf int")
                  .withColumn("row", F.monotonically_increasing_id()), "placed-vectors")
    ranges = (rows.mapInPandas(measure, "split int, i int, j int, low double, high double")
              .groupBy("split", "i", "j").agg(F.min("low"), F.max("high")).collect())  # as large as the tree
    every = splits(root)
    for s in every:
        s.nearest = np.full((len(s.points),) * 2, np.inf)
        s.farthest = np.full((len(s.points),) * 2, -np.inf)
    norms = (0.0, 0.0)
    for number, i, j, low, high in ranges:
        if number < 0:
            norms = (low, high)
        else:
            every[number].nearest[i, j], every[number].farthest[i, j] = low, high
    cells = np.zeros(count, np.int64)
    for leaf, n in placed.groupBy("leaf").count().collect():
        cells[leaf] = -(-n // CELL_ROWS)
    sizes = F.array(*[F.lit(int(n)) for n in cells])
    placed = placed.withColumn("cell", F.pmod(F.xxhash64("row"), F.element_at(sizes, F.col("leaf") + 1)).cast("int"))
    return placed, Index(root, sample, drawn["vec_id"].to_numpy(), drawn["label"].to_numpy(), norms, cells, width)


def best_in_windows(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, low: float, high: float,
                    k: int) -> np.ndarray:
    """Places of the `k` best allowed scores from `low` to `high`, equal scores by id."""
    at = np.flatnonzero(allowed & (scores >= low) & (scores <= high))
    if len(at) > k:
        least = np.partition(scores[at], -k)[-k]
        at = at[scores[at] >= least]
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def search(placed: DataFrame, index: Index, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The `k` best rows in each window of each anchor: `anchor`, `window`, `rank`, `found_id`, `score`.

    `anchors` has `anchor` (a key), `vec_id`, `label`, `vector` and the arrays `low` and `high`, one
    window each.
    """
    spark = placed.sparkSession
    known = spark.sparkContext.broadcast(index)
    parts = max(1, -(-anchors.count() // BLOCK_ANCHORS))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ix = known.value
        for b in batches:
            if not len(b):
                continue
            m = matrix(b["vector"], ix.width)
            scores = m @ ix.sample.T
            low, high = np.stack(b["low"]).astype(np.float64), np.stack(b["high"]).astype(np.float64)
            for q, (vec_id, label) in enumerate(zip(b["vec_id"], b["label"])):
                allowed = ((ix.sample_labels == label) == same_label) & (ix.sample_ids != vec_id)
                for w in range(low.shape[1]):
                    best = best_in_windows(scores[q], allowed, ix.sample_ids, low[q, w], high[q, w], k)
                    if len(best) == k:  # the answer is at least as good as what the sample holds
                        low[q, w] = scores[q, best[-1]]
            wanted = low <= high
            length = (m * m).sum(axis=1)
            far = length + ix.norms[1] - 2 * np.where(wanted, low, np.inf).min(axis=1)
            near = length + ix.norms[0] - 2 * np.where(wanted, high, -np.inf).max(axis=1)
            found = []
            reachable(ix.root, m, np.flatnonzero(wanted.any(axis=1)), np.sqrt(np.maximum(near, 0)),
                      np.sqrt(np.maximum(far, 0)), found)
            b = b.assign(low=list(low.astype(np.int64)))
            for leaf, at in found:
                for cell in range(ix.cells[leaf]):
                    yield b.iloc[at].assign(leaf=leaf, cell=cell)

    def look(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(rows):
            width = known.value.width
            m, ids, labels = matrix(rows["vector"], width), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for first in range(0, len(asked), 256):
                some = asked.iloc[first: first + 256]
                for scores, q in zip(matrix(some["vector"], width) @ m.T, some.itertuples()):
                    allowed = ((labels == q.label) == same_label) & (ids != q.vec_id)
                    for w, (low, high) in enumerate(zip(q.low, q.high)):
                        at = best_in_windows(scores, allowed, ids, low, high, k)
                        out.extend((q.anchor, w, ids[i], int(scores[i])) for i in at)
        return pd.DataFrame(out, columns=["anchor", "window", "found_id", "score"])

    asked = (anchors.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(parts)).cast("int"))
             .mapInPandas(route, "anchor long, vec_id long, label long, vector binary, low array<long>, "
                                 "high array<long>, part int, leaf int, cell int"))
    rows = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    keys = ["part", "leaf", "cell"]
    hits = (asked.groupBy(*keys).cogroup(rows.groupBy(*keys))
            .applyInPandas(look, "anchor long, window int, found_id long, score long"))
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: str) -> DataFrame:
    """Negatives of each positive of the rows for which the SQL condition `is_anchor` holds.

    `rows` has `vec_id`, `label` and `embedding`. Returns `anchor_id`, `positive_id`, `rank` (from 1),
    `negative_id`, `positive_score`, `negative_score`.
    """
    usable = land(vectors(rows), "vectors")
    placed, index = build_index(usable)
    anchors = land(usable.where(is_anchor).distinct().withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    anywhere = anchors.withColumns({"low": F.array(F.lit(-NO_BOUND)), "high": F.array(F.lit(NO_BOUND))})
    positives = land(search(placed, index, anywhere, True, POSITIVES), "positives")
    # Scores below 80 % round up to the next whole one; a negative positive score has no window.
    low = F.expr(f"transform(scores, s -> cast(ceil({LEAST_PERCENT} * s / 100) as long))")
    windows = (positives.groupBy("anchor")
               .agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).getField("score").alias("scores"))
               .select("anchor", low.alias("low"), F.col("scores").alias("high")))
    filled = [F.transform(F.sequence(F.lit(1), F.lit(POSITIVES)), lambda i: F.coalesce(F.get(c, i - 1), F.lit(none)))
              for c, none in (("low", 1), ("high", 0))]
    narrowed = anchors.join(windows, "anchor").withColumns({"low": filled[0], "high": filled[1]})
    negatives = search(placed, index, narrowed, False, NEGATIVES)
    return (negatives.select("anchor", (F.col("window") + 1).alias("place"), "rank",
                             F.col("found_id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(positives.select("anchor", F.col("rank").alias("place"), F.col("found_id").alias("positive_id"),
                                   F.col("score").alias("positive_score")), ["anchor", "place"])
            .join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
