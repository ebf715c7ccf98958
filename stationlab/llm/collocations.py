"""Collocations: phrases of two to five words that occur more often than their parts suggest.

**Counting.** The corpus is cut into shards that are scanned in a cycle, over and over. Single words
are counted from the first scan on. As soon as both phrases one word shorter, a phrase's beginning
and its end, have reached the least count, the phrase itself is counted from the next scan on, until it
has seen every shard once. Lengths are thus counted side by side, and a phrase is only ever counted where it
can still be frequent. Scanning ends when a whole cycle has added nothing.

Which phrases count in a scan follows from two bit tables of fixed size: what was frequent before it,
and what was frequent one cycle earlier. The tables may claim a phrase too many; its count is
then too low to matter. Counts are added up within tasks before they are shuffled, so that neither a
frequent word nor a common language meets in one task.

**Choice.** A phrase scores by its least surprising cut in two parts. A phrase that never occurs
outside a longer one is left to the longer one.

**Edge cases.** A null text is empty and a null language is `und`. Phrases never run over punctuation or
line ends. Repeated rows count as often as they occur. Long texts are read whole, extra columns are
ignored, and an empty table gives an empty result. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm.bits import bits_of, has, no_bits
from stationlab.llm.landing import land, text_or_empty
from stationlab.llm.tokens import blocks, mix, substring_hashes
from stationlab.session import new_work_dir

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000  # phrases returned for each language

SHARDS = 4
HELD_HASHES = 1 << 22  # hashes a task gathers before it adds them up
SALTS = 64

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[ord(" "), ord("\t")]] = False


class Phrases:
    """All phrases of a block of texts in one language: one hash for each start and length."""

    def __init__(self, texts: list[bytes], lang: str):
        self.raw = b"\n" + b"\n".join(texts).lower() + b"\n"
        data = np.frombuffer(self.raw, np.uint8)
        inside = _IN_WORD[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[self.starts]
        words = substring_hashes(data)(self.starts, self.ends)
        self.hashes = [mix(words ^ np.uint64(xxhash.xxh64_intdigest(lang)))]
        for k in range(1, min(MAX_WORDS, len(words))):
            shorter = self.hashes[-1]
            self.hashes.append(mix(shorter[:-1] * np.uint64(0x100000001B3) + self.hashes[0][k:]))

    def whole(self, k: int) -> np.ndarray:
        """Which phrases of `k` words lie within one piece of text."""
        return self.piece[: len(self.piece) - k + 1] == self.piece[k - 1:]

    def both_parts(self, k: int, table: np.ndarray) -> np.ndarray:
        """Which phrases of `k` words have their first and last `k` - 1 words in `table`."""
        known = has(table, self.hashes[k - 2])
        return known[:-1] & known[1:]

    def text(self, at: int, k: int) -> str:
        return b" ".join(self.raw[s:e] for s, e in zip(self.starts[at: at + k], self.ends[at: at + k])).decode(
            "utf-8", "replace")


def phrases_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Phrases]]:
    for b in batches:
        for lang, rows in b.groupby("lang"):
            for _, texts in blocks(rows["text"]):
                yield lang, Phrases(texts, lang)


def scan(shard: DataFrame, frequent: np.ndarray, cycle_ago: np.ndarray | None) -> DataFrame:
    """`hash`, `n`: counts, in one shard, of what is active and has not completed its cycle."""
    tables = shard.sparkSession.sparkContext.broadcast((frequent, cycle_ago))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, done = tables.value
        held, size = [], 0

        def added_up() -> pd.DataFrame:
            found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            return pd.DataFrame({"hash": found.view(np.int64), "n": n})

        for _, block in phrases_of(batches):
            if done is None:
                held.append(block.hashes[0])
                size += len(held[-1])
            for k in range(2, len(block.hashes) + 1):
                active = block.whole(k) & block.both_parts(k, now)
                if done is not None:
                    active &= ~block.both_parts(k, done)
                held.append(block.hashes[k - 1][active])
                size += len(held[-1])
            if size > HELD_HASHES:
                yield added_up()
                held, size = [], 0
        yield added_up()

    return shard.mapInPandas(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def in_shards(texts: DataFrame) -> DataFrame:
    """`texts` written by `shard`, so that a scan reads one shard only."""
    spark = texts.sparkSession
    path = f"{new_work_dir(spark, 'phrase-shards')}/table"
    (texts.withColumn("shard", F.pmod(F.xxhash64("lang", "text"), F.lit(SHARDS)).cast("int"))
     .write.partitionBy("shard").parquet(path))
    return spark.read.schema("lang string, text string, shard int").parquet(path)


def frequent_phrases(shards: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, np.ndarray]:
    """`hash`, `n` of every word and phrase that occurs `min_count` times, and their bit table."""

    def total(counts: list[DataFrame]) -> DataFrame:
        every = counts[0]
        for c in counts[1:]:
            every = every.union(c)
        return every.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)

    tables, counts = [no_bits()], []
    while True:
        t = len(counts)
        cycle_ago = tables[t - SHARDS] if t >= SHARDS else None
        if cycle_ago is not None and np.array_equal(tables[t], cycle_ago):
            break
        shard = shards.where(F.col("shard") == t % SHARDS).select("lang", "text")
        counts.append(land(scan(shard, tables[t], cycle_ago), "phrase-counts", free_shuffles=True))
        # A phrase that completes its cycle now was counted in the last scans only.
        tables.append(tables[t] | bits_of(total(counts[-SHARDS:]), "hash"))
    return land(total(counts), "frequent-phrases", free_shuffles=True), tables[-1]


def described(texts: DataFrame, wanted: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """One row for each `wanted` phrase, and with `words` 0 the number of words (`n`) of each language.

    `lang`, `phrase`, `hash`, `words`, and for each cut the hashes of the two parts (`heads`, `tails`).
    A task may repeat what another has found.
    """
    tables = texts.sparkSession.sparkContext.broadcast((wanted, frequent))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros(0, np.uint64), Counter()
        for lang, block in phrases_of(batches):
            n[lang] += len(block.starts)
            for k in range(2, len(block.hashes) + 1):
                h = block.hashes[k - 1]
                at = np.flatnonzero(block.whole(k) & has(tables.value[0], h) & block.both_parts(k, tables.value[1]))
                found, first = np.unique(h[at], return_index=True)
                new = ~np.isin(found, seen, assume_unique=True)
                found, at = found[new], at[first[new]]
                seen = np.concatenate([seen, found])
                if len(found):
                    heads = np.stack([block.hashes[cut - 1][at] for cut in range(1, k)], axis=1)
                    tails = np.stack([block.hashes[k - cut - 1][at + cut] for cut in range(1, k)], axis=1)
                    yield pd.DataFrame({
                        "lang": [lang] * len(at), "phrase": [block.text(i, k) for i in at], "hash": found.view(np.int64),
                        "words": k, "heads": list(heads.view(np.int64)), "tails": list(tails.view(np.int64)), "n": 0})
        yield pd.DataFrame({"lang": list(n), "phrase": None, "hash": 0, "words": 0, "heads": None, "tails": None,
                            "n": list(n.values())})

    return texts.mapInPandas(describe, "lang string, phrase string, hash long, words int, heads array<long>, "
                                       "tails array<long>, n long")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The `top` phrases of each language: `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n`, `score`.

    `a`, `l` and `r` count the phrase and the two parts of its lowest-scoring cut, `n` all words of the
    language. The score is 1000 * a * n / (l * r), rounded down.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        text_or_empty().alias("text"))
    shards = in_shards(texts)
    frequent, table = frequent_phrases(shards, min_count)
    # One shard holds nearly all of them; the others are only searched for the rest.
    first = land(described(shards.where("shard = 0").select("lang", "text"), table, table), "phrases")
    rest = bits_of(frequent.join(first, "hash", "left_anti"), "hash")
    found = first.union(land(described(shards.where("shard > 0").select("lang", "text"), rest, table), "phrases"))
    words = found.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))

    def counted(column: str, name: str) -> DataFrame:
        return frequent.select(F.col("hash").alias(column), F.col("n").alias(name))

    parts = F.explode(F.arrays_zip(F.sequence(F.lit(1), F.col("words") - 1).alias("cut"),
                                   F.col("heads").alias("head"), F.col("tails").alias("tail")))
    cuts = land(found.where("words > 0").dropDuplicates(["hash"]).join(counted("hash", "a"), "hash")
                .select("lang", "phrase", "hash", "words", "a", parts.alias("part"))
                .select("lang", "phrase", "hash", "words", "a", "part.*")
                .join(counted("head", "l"), "head").join(counted("tail", "r"), "tail"), "phrase-cuts",
                free_shuffles=True)
    # What occurs no more often than a phrase one word longer occurs only inside it.
    inner = (cuts.where("words > 2 and cut = 1 and a >= r").select(F.col("tail").alias("hash"))
             .union(cuts.where("words > 2 and cut = words - 1 and a >= l").select("head")).distinct())
    whole = "decimal(20,0)"
    score = F.expr(f"(1000 * cast(a as {whole}) * cast(n as {whole})) div (cast(l as {whole}) * cast(r as {whole}))")
    scored = (cuts.join(F.broadcast(words), "lang").withColumn("score", score)  # one row a language
              .groupBy("hash").agg(F.min(F.struct("score", "cut", "l", "r", "a", "n", "lang", "phrase")).alias("low"))
              .join(inner, "hash", "left_anti").select("hash", "low.*"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    few = (scored.withColumn("salt", F.pmod("hash", F.lit(SALTS)))
           .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order)))
           .where(F.col("rank") <= top))
    return (few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
