"""Near-duplicate documents by SimHash, found through Golay-code keys.

A document's 64-bit fingerprint holds, for each bit, the majority over the hashes of its
3-word shingles. Two documents are linked when their fingerprints differ in at most 3 bits,
and a group is everything reachable over links.

**Search.** A fingerprint is cut into three segments. The binary Golay code splits all 23-bit
words into 4096 balls of radius 3, so a segment decodes to the codeword whose ball it lies in.
Words one bit apart decode alike or to codewords of balls that touch; a segment therefore gets
its own codeword and those which one flipped bit leads to, at most six. Three wrong bits over
three segments leave either one segment intact and another with at most one error, or one error
in each. A key thus joins an intact segment with a codeword of another, or three codewords, and
two linked fingerprints always share one. Keys have 33 bits or more, which keeps chance meetings
rare. Every pair that meets is verified by counting its differing bits.

**Skew.** Equal fingerprints are merged first, so a document copied over a third of the corpus
is one node. Fingerprints that meet under a key give a spanning forest, not all their pairs.

**Edge cases.** A null or empty text has the fingerprint zero and is linked like any other. A text of
one or two words is one shingle. Repeated rows are copies of each other. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.components import connected_components
from stationlab.llm.landing import land

SHINGLE_WORDS = 3
MAX_DISTANCE = 3  # the keys below find every pair up to this distance
SEED = 42

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # lowest bit, bits
GOLAY_POLYNOMIAL = 0b101011100011  # generates the perfect (23, 12) code


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, as an unsigned 64-bit number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    ends = (ends - 1).tolist()
    n = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts, ends[n - 1:])], np.uint64)
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[k: k + 65536].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows of `docs` with `fp`, the fingerprint as a signed long, in place of `text`."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.select(*(c for c in docs.columns if c != "text"),
                       of(F.col("text").cast("string")).alias("fp"))


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits of a word, and the error pattern of each remainder."""
    unit = np.zeros(23, np.int64)
    for bit in range(23):
        rest = 1 << bit
        for high in range(bit, 10, -1):
            if rest >> high & 1:
                rest ^= GOLAY_POLYNOMIAL << (high - 11)
        unit[bit] = rest
    upper = np.zeros(1 << 12, np.int64)
    for bit in range(12):
        upper[1 << bit: 2 << bit] = upper[: 1 << bit] ^ unit[11 + bit]
    errors = np.zeros(1 << 11, np.int64)
    ones = [(1 << i, unit[i]) for i in range(23)]
    for i, (a, ra) in enumerate(ones):
        errors[ra] = a
        for j, (b, rb) in enumerate(ones[:i]):
            errors[ra ^ rb] = a | b
            for c, rc in ones[:j]:
                errors[ra ^ rb ^ rc] = a | b | c
    return upper, errors


def codeword(words: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Index of the codeword within 3 bits of each 23-bit word."""
    upper, errors = tables
    return (words ^ errors[upper[words >> 11] ^ (words & 2047)]) >> 11


def search_keys(fps: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(index into `fps`, key): fingerprints up to 3 bits apart have a key in common."""
    parts, near = [], []
    for low, width in SEGMENTS:
        part = ((fps >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64)
        own = codeword(part, tables)
        flips = np.array([0, *(1 << i for i in range(width))])
        others = np.sort(codeword(part[:, None] ^ flips, tables), axis=1)
        first = np.diff(others, axis=1, prepend=-1) != 0
        # Of two codewords that touch, both sides know the larger: that one is enough.
        keep = np.nonzero(first & (others >= own[:, None]))
        parts.append(part)
        near.append((keep[0], others[keep]))
    rows, keys = [], []
    for a in range(3):
        for b in range(3):
            if a != b:
                row, code = near[b]
                rows.append(row)
                keys.append(((a * 3 + b) << 34) | (parts[a][row] << 12) | code)
    row, code = near[0]
    for b in (1, 2):
        counts = np.bincount(near[b][0], minlength=len(fps))
        starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        times = counts[row]
        at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        row, code = np.repeat(row, times), np.repeat(code, times)
        code = (code << 12) | near[b][1][starts[row] + at]
    rows.append(row)
    keys.append((9 << 36) | code)
    return np.concatenate(rows), np.concatenate(keys)


def forest(keys: np.ndarray, fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join what is linked under each key. `keys` are sorted."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    sizes = np.diff(starts, append=len(keys))
    several = np.repeat((sizes > 1) & (sizes <= 32), sizes)
    k, f = keys[several], fps[several]
    left, right = [], []
    for step in range(1, 32):
        same = np.flatnonzero(k[step:] == k[:-step])
        if not len(same):
            break
        close = same[np.bitwise_count(f[same] ^ f[same + step]) <= MAX_DISTANCE]
        left.append(f[close])
        right.append(f[close + step])
    for at in np.flatnonzero(sizes > 32):
        rest = np.unique(fps[starts[at]: starts[at] + sizes[at]])
        while len(rest):  # what is reached is no longer compared, so a dense group is soon done
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                one = reached.pop()
                close = np.bitwise_count(rest ^ one) <= MAX_DISTANCE
                found, rest = rest[close], rest[~close]
                left.append(np.full(len(found), one))
                right.append(found)
                reached.extend(found)
    empty = fps[:0]
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Edges `a`, `b` between values of `fp` that connect all at most 3 bits apart."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = golay_tables()
        for b in batches:
            fps = b["fp"].to_numpy(np.int64)
            for k in range(0, len(fps), 4096):
                part = fps[k: k + 4096]
                row, key = search_keys(part.view(np.uint64), tables)
                yield pd.DataFrame({"key": key, "fp": part[row]})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_keys, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for b in batches:
            keys = np.concatenate([held_keys, b["key"].to_numpy(np.int64)])
            fps = np.concatenate([held, b["fp"].to_numpy(np.int64).view(np.uint64)])
            cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last may go on
            left, right = forest(keys[:cut], fps[:cut])
            held_keys, held = keys[cut:], fps[cut:]
            yield pd.DataFrame({"a": left.view(np.int64), "b": right.view(np.int64)})
        left, right = forest(held_keys, held)
        yield pd.DataFrame({"a": left.view(np.int64), "b": right.view(np.int64)})

    return (distinct.select("fp").mapInPandas(spread, "key long, fp long")
            .repartition("key").sortWithinPartitions("key")
            .mapInPandas(link, "a long, b long").distinct())


def with_roots(distinct: DataFrame) -> DataFrame:
    """`distinct`, one row for each `fp`, with `root`: one fingerprint that stands for its group."""
    roots = connected_components(fingerprint_links(distinct))
    return (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
            .withColumn("root", F.coalesce("root", "fp")))


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id`, `fingerprint` (hex) and `component_id`, the smallest id of its group, per row."""
    marked = land(fingerprints(docs.select("doc_id", "text"), shingle_words), "fingerprints")
    rooted = with_roots(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = land(rooted.join(ids, "root").select("fp", "component_id"), "classes")
    return (marked.join(classes, "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                    "component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows of `docs`, all columns, without near copies: the smallest id of each group stays.

    A row without id stays only where its whole group has none. Rows that share an id are separate
    documents: one of them goes only if its text is a near copy.
    """
    # Rows of equal id and text are alike, so one of them may stand for all.
    own_key = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")),
                          F.xxhash64("text").cast("string"))
    rows = docs.select(F.struct("*").alias("row"), own_key.alias("row_key"))
    marked = land(fingerprints(rows.select("row.doc_id", "row_key", "row.text"), shingle_words),
                  "fingerprints")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")).alias("first")
    kept = (with_roots(marked.groupBy("fp").agg(first)).groupBy("root").agg(F.min("first").alias("first"))
            .select("first.row_key"))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
