"""Byte strings of a fixed length that an earlier document holds too, removed from later ones.

Most 50-byte strings occur once. Three steps leave the exact comparison to those that may repeat:

1. **Stretches.** Each 50-byte string picks the 20 bytes in it with the least hash, its anchor.
   Neighbours mostly pick the same anchor and form a stretch, of 16 starts on average. Equal strings
   pick equal anchors, so a string whose anchor no other document has is unique.
2. **Whole stretches.** A stretch that a smaller document holds in full is repeated in full.
3. **Strings.** Where an anchor stands in stretches that differ, one copy of each is compared string
   by string. Positions 1 and 2 modulo 3 are sampled, counted from the anchor: triples of bytes there
   get names, and triples of names get longer names, for 9, 27 and then 48 bytes. A string's key is
   made of the 48-byte name at its first sampled position and the two bytes around it. Equal strings
   stand alike to their anchors, so they are sampled alike and one key for each is enough.

Names are 64-bit hashes and not ranks: all tasks agree on them without a global sort in each round.
Equal strings are never missed; a chance match of two unequal ones has odds of one in 2 ** 64.
A document gives each key once, so no key outgrows the number of documents.

Documents are ordered by id, and rows that share an id count as one document. Matches stay within a
text. Null texts are empty. Texts shorter than the length, and rows without id, are left whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm.landing import land
from stationlab.llm.tokens import BLOCK_BYTES, blocks, mix, substring_hashes

MATCH_BYTES = 50
ANCHOR_BYTES = 20
PIECE_STARTS = BLOCK_BYTES  # longer texts are worked on in pieces
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 32) - 1)
_NONE = np.zeros(0, np.int64)


def parts(block: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """A block of texts as it is, or a long text in pieces that hold each 50-byte string once.

    Each part comes with its offset in the joined texts of the block.
    """
    if len(block) > 1:
        yield 0, block
    else:
        for k in range(0, len(block[0]) - MATCH_BYTES + 1, PIECE_STARTS):
            yield k, [block[0][k: k + PIECE_STARTS + MATCH_BYTES - 1]]


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text (index), first start, number of starts, anchor, its hash, and hash of each stretch.

    Starts and anchors count from the first byte of the joined texts.
    """
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < MATCH_BYTES:
        return _NONE, _NONE, _NONE, _NONE, _NONE, _NONE
    hash_of = substring_hashes(data)
    place = np.arange(len(data) - ANCHOR_BYTES + 1)
    least = hash_of(place, place + ANCHOR_BYTES) & ~_PLACE | place.astype(np.uint64)
    width, wanted = 1, MATCH_BYTES - ANCHOR_BYTES + 1
    while width < wanted:  # the least of `width` neighbours, the first of them if hashes tie
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & _PLACE).astype(np.int64)
    text = np.searchsorted(ends, place[: len(at)], side="right")
    inside = np.flatnonzero(place[: len(at)] + MATCH_BYTES <= ends[text])
    at, text = at[inside], text[inside]
    new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    n = np.diff(new, append=len(at))
    start, at, text = inside[new], at[new], text[new]
    whole = mix(hash_of(start, start + n + MATCH_BYTES - 1) ^ n.astype(np.uint64))
    return text, start, n, at, hash_of(at, at + ANCHOR_BYTES).view(np.int64), whole.view(np.int64)


def among(text: np.ndarray, values: np.ndarray, chosen: list[np.ndarray | None]) -> np.ndarray:
    """Whether each of `values` is among those `chosen` for its text."""
    sets = [_NONE if c is None else np.asarray(c, np.int64) for c in chosen]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    tagged = lambda owners, v: v.view(np.uint64) ^ mix(owners.astype(np.uint64) + _ODD)
    return np.isin(tagged(text, values), tagged(owner, np.concatenate([_NONE, *sets])))


def starts_in(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Every start of stretches that have `n` starts from `start` on."""
    return np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())


def named(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """A name for each triple."""
    return mix(mix(mix(first + _ODD) ^ second) * _ODD ^ third)


def string_keys(b: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A key for each of the 50-byte strings of `b` at `starts`."""
    b = b.astype(np.uint64)
    keys = np.zeros(len(starts), np.uint64)
    for residue in (1, 2):  # the names of one residue are a text a third as long
        part = b[residue:]
        part = part[: len(part) // 3 * 3].reshape(-1, 3)
        name3 = named(part[:, 0], part[:, 1], part[:, 2])
        name9 = named(name3[:-2], name3[1:-1], name3[2:])
        name27 = named(name9[:-6], name9[3:-3], name9[6:])
        names = named(name27[:-7], name27[7:], np.zeros(1, np.uint64))  # 48 bytes
        for ahead in (0, 1) if residue == 1 else (0,):
            chosen = np.flatnonzero((starts + ahead) % 3 == residue)
            at = starts[chosen]
            around = [b[at + k] for k in range(ahead)] + [b[at + 48 + k] for k in range(ahead, 2)]
            keys[chosen] = named(names[(at + ahead) // 3], around[0] * np.uint64(256) + around[1],
                                 np.full(1, ahead, np.uint64))
    return keys.view(np.int64)


def compared_keys(texts: list[bytes], found: tuple[np.ndarray, ...],
                  compared: list[np.ndarray | None]) -> tuple[np.ndarray, ...]:
    """Start, text and key of the strings in those stretches `found` that are `compared`."""
    chosen = among(found[0], found[5], compared)
    text, start, n, anchor = (f[chosen] for f in found[:4])
    if not len(text):
        return _NONE, _NONE, _NONE
    # The stretches are laid end to end, each with its anchor at a multiple of 3.
    before = (start - anchor) % 3
    room = before + n + MATCH_BYTES - 1
    room += -room % 3
    data = np.frombuffer(b"".join(texts), np.uint8)
    laid = data[np.clip(starts_in(start - before, room), 0, len(data) - 1)]
    key = string_keys(laid, starts_in(np.cumsum(room) - room + before, n))
    return starts_in(start, n), np.repeat(text, n), key


def stretch_rows(docs: DataFrame) -> DataFrame:
    """`doc_id`, `anchor`, `whole` for the stretches of each text, equal ones of a block once."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ids = b["doc_id"].to_numpy()
            for first, block in blocks(b["text"]):
                for _, part in parts(block):
                    text, _, _, _, anchor, whole = stretches(part)
                    yield pd.DataFrame({"doc_id": ids[first + text], "anchor": anchor,
                                        "whole": whole}).drop_duplicates()

    return docs.mapInPandas(spread, "doc_id long, anchor long, whole long")


def shared_stretches(docs: DataFrame) -> DataFrame:
    """`doc_id`, `repeated` and `compared`: hashes of the stretches that an earlier document holds
    in full, and of those to compare string by string."""
    same_anchor = Window.partitionBy("anchor")
    differ = lambda c: F.min(c).over(same_anchor) < F.max(c).over(same_anchor)
    met = (stretch_rows(docs)
           .withColumn("varied", differ("whole") & differ("doc_id"))
           .withColumn("later", F.col("doc_id") > F.min("doc_id").over(
               Window.partitionBy("anchor", "whole"))))
    return (met.where("later or varied").groupBy("doc_id")
            .agg(F.collect_set(F.when(F.col("later"), F.col("whole"))).alias("repeated"),
                 F.collect_set(F.when(~F.col("later"), F.col("whole"))).alias("compared")))


def repeated_strings(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """`doc_id` and `keys` of the compared strings that an earlier document holds."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ids, compared = b["doc_id"].to_numpy(), b["compared"].tolist()
            for first, block in blocks(b["text"]):
                for _, part in parts(block):
                    _, text, key = compared_keys(part, stretches(part),
                                                 compared[first: first + len(block)])
                    yield pd.DataFrame({"doc_id": ids[first + text], "key": key}).drop_duplicates()

    keyed = (docs.join(shared.where(F.size("compared") > 0).select("doc_id", "compared"), "doc_id")
             .mapInPandas(spread, "doc_id long, key long"))
    return (keyed.withColumn("first", F.min("doc_id").over(Window.partitionBy("key")))
            .where("doc_id > first").groupBy("doc_id").agg(F.collect_set("key").alias("keys")))


def covered(texts: list[bytes], repeated: list, compared: list, keys: list) -> np.ndarray:
    """Whether each byte of the joined texts lies in a string that an earlier document holds."""
    steps = np.zeros(sum(map(len, texts)) + 1, np.int32)
    for offset, part in parts(texts):
        found = text, start, n, _, _, whole = stretches(part)
        full = among(text, whole, repeated)
        steps[offset + start[full]] += 1
        steps[offset + (start + n)[full] + MATCH_BYTES - 1] -= 1
        at, text, key = compared_keys(part, found, [None if k is None else c
                                                    for c, k in zip(compared, keys)])
        at = offset + at[among(text, key, keys)]
        steps[at] += 1
        steps[at + MATCH_BYTES] -= 1
    return np.cumsum(steps)[:-1] > 0


def remaining(raw: bytes, gone: np.ndarray) -> tuple[int, int, int, bytes]:
    """Bytes before, bytes removed, runs removed, and the bytes that stay."""
    removed = int(np.count_nonzero(gone))
    if not removed:
        return len(raw), 0, 0, raw
    runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
    return len(raw), removed, runs, np.frombuffer(raw, np.uint8)[~gone].tobytes()


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_bytes`, `n_removed`, `n_spans` and `kept`, the bytes that stay, for every row."""
    plain = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    known = plain.where("doc_id is not null and text is not null")
    shared = land(shared_stretches(known), "shared-stretches", free_shuffles=True)
    strings = land(repeated_strings(known, shared), "repeated-strings", free_shuffles=True)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sets = [b[c].tolist() for c in ("repeated", "compared", "keys")]
            found = []
            for first, block in blocks(b["text"]):
                gone = covered(block, *(s[first: first + len(block)] for s in sets))
                ends = np.cumsum([len(raw) for raw in block])
                found += [remaining(raw, gone[end - len(raw): end]) for raw, end in zip(block, ends)]
            yield pd.DataFrame(found, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(
                doc_id=b["doc_id"].astype("Int64"))

    return (plain.join(shared.join(strings, "doc_id", "left"), "doc_id", "left")
            .mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
