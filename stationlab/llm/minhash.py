"""Near-duplicate documents by b-bit MinHash, linked where their word shingles overlap enough.

A document's set holds its distinct 3-word shingles. Two documents are linked when their sets share
at least 85 % of their union, and a group is everything reachable over links.

**Signature.** Each of many hash functions keeps its least value over the set. Five of these minima make
a band key: two sets at the threshold miss all 25 keys once in two million times. Sets that
share a key get a signature of 1024 minima, of which only the lowest two bits are stored, 256 bytes. Two
unrelated minima agree in two bits by chance a quarter of the time; the share of agreeing pairs of
bits, corrected for that, estimates the similarity. Pairs whose estimate is too low by over four
standard errors go no further; the others are compared on their full sets.

**Groups of any size.** Equal sets are merged first. Each set is then compared with the likeliest of its keys'
pivots, one a key, which makes most groups whole. A key whose members are all in one group is done.
Elsewhere only members of different groups are compared: all of them under a key of few, and under a
key of many the members outside the largest group with all others, in blocks of bounded size. Of those pairs only
the promising ones leave the block, at first the best few of each member. None is left out.

**Edge cases.** A text of one or two words is one shingle. A null text or one without words has the
empty set and is linked with nothing. Repeated rows are copies of each other; a row without id takes
part and never names a group. Long texts are read whole, and extra columns are ignored. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.bits import bits_of, has
from stationlab.llm.components import connected_components
from stationlab.llm.landing import land, text_or_empty
from stationlab.llm.tokens import blocks, mix, words_of

SHINGLE_WORDS = 3
MIN_PERCENT = 85  # shared shingles of two linked documents, of their union

BANDS, BAND_MINIMA = 25, 5
MINIMA = 1024
MIN_ESTIMATE = 0.79  # over four standard errors below the threshold

FEW = 32  # members of a key that are compared each with each
BLOCK = 2048
BEST = 8

_draw = np.random.default_rng(11)
_FLIPS = _draw.integers(0, 1 << 63, MINIMA, dtype=np.uint64)
_FACTORS = _draw.integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(size of each text's set, the hashes of all sets one after another, sorted in each)."""
    words = words_of(texts)
    count = np.bincount(words.text, minlength=len(texts))
    text, h = words.grams(SHINGLE_WORDS)
    for few in range(1, SHINGLE_WORDS):
        at, whole = words.grams(few)
        short = count[at] == few
        text, h = np.concatenate([text, at[short]]), np.concatenate([h, whole[short]])
    order = np.lexsort((h, text))
    text, h = text[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (text[1:] != text[:-1]) | (h[1:] != h[:-1])
    return np.bincount(text[new], minlength=len(texts)), h[new]


def set_names(sizes: np.ndarray, h: np.ndarray) -> np.ndarray:
    """One hash for each set that is not empty, equal for equal sets."""
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    return mix(np.add.reduceat(mix(h ^ np.uint64(0x5851F42D4C957F2D)), starts)) if len(h) else h


def minima(sizes: np.ndarray, h: np.ndarray, functions: int = MINIMA) -> np.ndarray:
    """The least value of each hash function over each set that is not empty, one row a set."""
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    least = np.empty((len(starts), functions), np.uint64)
    for k in range(functions if len(h) else 0):
        least[:, k] = np.minimum.reduceat((h ^ _FLIPS[k]) * _FACTORS[k], starts)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """The band keys of each row of minima."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(least), BANDS))
    for k in range(BAND_MINIMA):
        keys = mix(keys * np.uint64(0x100000001B3) ^ least[:, k::BAND_MINIMA])
    return keys


def packed(least: np.ndarray) -> np.ndarray:
    """The lowest two bits of each minimum, 32 to a 64-bit word."""
    low = (least & np.uint64(3)).reshape(len(least), -1, 32)
    return np.bitwise_or.reduce(low << np.arange(0, 64, 2, dtype=np.uint64), axis=2)


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of packed signatures, corrected for bits that agree by chance."""
    unequal = a ^ b
    unequal = (unequal | unequal >> np.uint64(1)) & np.uint64(0x5555555555555555)
    share = 1 - np.bitwise_count(unequal).sum(axis=-1, dtype=np.int64) / MINIMA
    return (share - 0.25) / 0.75


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """`values` cut into lists of the given sizes, as signed longs."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1).view(np.int64)))


def signatures(docs: DataFrame) -> DataFrame:
    """`doc_id`, `row_hash`, `n_shingles`, and for texts with words `node` (names the set) and `keys`."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, texts in blocks(b.column("text").to_pylist()):
                sizes, h = shingle_sets(texts)
                keys, some = band_keys(minima(sizes, h, BANDS * BAND_MINIMA)), sizes > 0
                node = np.zeros(len(texts), np.uint64)
                node[some] = set_names(sizes, h)
                yield pa.RecordBatch.from_arrays([
                    b.column("doc_id").slice(first, len(texts)),
                    b.column("row_hash").slice(first, len(texts)),
                    pa.array(sizes.astype(np.int64)), pa.array(node.view(np.int64), mask=~some),
                    lists(keys, some * BANDS),
                ], ["doc_id", "row_hash", "n_shingles", "node", "keys"])

    return with_row_hash(docs).mapInArrow(
        sign, "doc_id long, row_hash long, n_shingles long, node long, keys array<long>")


def with_row_hash(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    doc_id = F.col("doc_id").cast("long")
    return docs.select(doc_id.alias("doc_id"), text.alias("text"), F.xxhash64(doc_id, text).alias("row_hash"))


def sets_of(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """`node`, `shingles`, packed `bits` and band `keys` of the documents whose `row_hash` is in `rows`.

    A few other documents may be among them.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(bits_of(rows, "row_hash"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = b.column("row_hash").to_numpy().view(np.uint64)
            b = b.filter(pa.array(has(wanted.value, rows)))
            for _, texts in blocks(b.column("text").to_pylist()):
                sizes, h = shingle_sets(texts)
                names, least = set_names(sizes, h), minima(sizes, h)
                keys, bits = band_keys(least[:, : BANDS * BAND_MINIMA]), packed(least)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.view(np.int64)), lists(h, sizes[sizes > 0]),
                     *(pa.array([x.tobytes() for x in rows], pa.binary()) for rows in (bits, keys))],
                    ["node", "shingles", "bits", "keys"])

    return (with_row_hash(docs).mapInArrow(gather, "node long, shingles array<long>, bits binary, keys binary")
            .dropDuplicates(["node"]))


def promising(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """`pairs` (`a`, `b`) that may be linked by their sizes and signatures, with the `estimate`."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("bits").alias(f"{name}_bits"),
                           F.size("shingles").alias(f"{name}_size"))

    @F.pandas_udf("double")
    def estimated(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(c), np.uint64).reshape(len(c), -1) for c in (a, b))
        return pd.Series(similarity(x, y))

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * F.least("a_size", "b_size") >= MIN_PERCENT * F.greatest("a_size", "b_size"))
            .withColumn("estimate", estimated("a_bits", "b_bits"))
            .where(F.col("estimate") >= MIN_ESTIMATE).select("a", "b", "estimate"))


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """`pairs` whose full sets overlap enough."""
    both = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - both
    full = sets.select("node", "shingles")
    return (pairs.select("a", "b").join(full.toDF("b", "b_set"), "b").join(full.toDF("a", "a_set"), "a")
            .where(100 * both >= MIN_PERCENT * union).select("a", "b"))


def apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """`key`, `node`, `root`, `n` under keys whose `n` members are in several groups; `main`: in the largest."""
    placed = (members.select("key", "node").join(roots, "node", "left")
              .select("key", "node", F.coalesce("root", "node").alias("root")))
    groups = placed.groupBy("key", "root").agg(F.count("*").alias("size"))
    largest = (groups.groupBy("key").agg(F.max(F.struct("size", "root")).alias("top"), F.sum("size").alias("n"),
                                         F.count("*").alias("groups"))
               .where("groups > 1").select("key", "n", F.col("top.root").alias("top")))
    return (placed.join(largest, "key")
            .select("key", "node", "root", "n", (F.col("root") == F.col("top")).alias("main")))


def pairs_of_few(members: DataFrame) -> DataFrame:
    """All pairs of different groups under keys of few members."""
    few = members.where(F.col("n") <= FEW).select("key", "node", "root")
    return (few.toDF("key", "a", "a_root").join(few.toDF("key", "b", "b_root"), "key")
            .where("a < b and a_root <> b_root").select("a", "b").distinct())


def pairs_of_many(members: DataFrame, sets: DataFrame, best: int | None) -> DataFrame:
    """Promising pairs of different groups under keys of many members: all, or the `best` of each member.

    A pair that shares several keys comes from the first of them only.
    """
    many = (members.where(F.col("n") > FEW).join(sets.select("node", "bits", "keys"), "node")
            .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
            .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["key", "i", "j", "node", "root", "bits", "keys"]
    left = many.where("not main").select("key", "own", every, "node", "root", "bits", "keys").toDF(*columns)
    right = many.select("key", every, "own", "node", "root", "bits", "keys").toDF(*columns)

    def compare(x: pd.DataFrame, y: pd.DataFrame) -> pd.DataFrame:
        out = [np.zeros((0, 2), np.int64)]
        if len(x) and len(y):
            bits, other_bits, keys, other_keys = (
                np.frombuffer(b"".join(t[c]), np.uint64).reshape(len(t), -1) for c in ("bits", "keys") for t in (x, y))
            ids, roots, this = y["node"].to_numpy(), y["root"].to_numpy(), np.uint64(int(x["key"][0]) & (1 << 64) - 1)
            for k, (node, root) in enumerate(zip(x["node"], x["root"])):
                estimate = np.where(roots == root, 0, similarity(bits[k], other_bits))
                at = np.flatnonzero(estimate >= MIN_ESTIMATE)
                at = at[np.argsort(-estimate[at], kind="stable")][:best]
                at = at[keys[k][(keys[k] == other_keys[at]).argmax(axis=1)] == this]
                out.append(np.stack([np.minimum(ids[at], node), np.maximum(ids[at], node)], axis=1))
        return pd.DataFrame(np.concatenate(out), columns=["a", "b"])

    keys = ["key", "i", "j"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "a long, b long").distinct()


def links(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """`node`, `root`: the group of every set that is linked with another."""
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("pivot")).where("n > 1")
    members = land(keyed.join(shared.select("key", "pivot"), "key"), "band-members", free_shuffles=True)
    involved = nodes.join(members.select("node").distinct(), "node", "left_semi")
    sets = land(sets_of(docs, involved), "shingle-sets", free_shuffles=True)
    stars = promising(members.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
                      .distinct(), sets)
    likeliest = stars.groupBy("b").agg(F.max_by("a", F.struct("estimate", "a")).alias("a"))
    edges = land(linked(likeliest, sets), "links", free_shuffles=True)
    for best in (BEST, None):
        members = land(apart(members, connected_components(edges)), "band-members", free_shuffles=True)
        pairs = pairs_of_many(members, sets, best)
        if best:  # under keys of few, this compares all pairs
            pairs = pairs.union(promising(pairs_of_few(members), sets).select("a", "b")).distinct()
        edges = land(edges.union(linked(pairs, sets).select("a", "b")), "links", free_shuffles=True)
    return connected_components(edges)


def minhash_groups(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` (smallest id of the group) and `kept` for every row."""
    marked = land(signatures(docs), "signatures")
    nodes = land(marked.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("row_hash").alias("row_hash"),
        F.first("keys").alias("keys")), "distinct-sets", free_shuffles=True)
    rooted = (nodes.select("node", "first_id").join(links(docs, nodes), "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = land(rooted.join(ids, "root").select("node", "component_id"), "classes")
    named = marked.select("doc_id", "n_shingles", "node").join(classes, "node", "left")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (named.withColumn("component_id", own)
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))
