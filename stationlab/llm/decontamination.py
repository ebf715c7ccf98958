"""Documents that contain items of a benchmark, found by MinHash containment search.

A short item inside a long document has next to no Jaccard similarity with it. So items are
partitioned by size, and for each size class documents are searched in overlapping windows not
much longer than the items of that class. At the required containment an item then has a Jaccard
similarity of at least 0.25 with one of the windows, and one of 32 MinHash values of the two is
equal with a probability above 0.9999. Each candidate is verified: the share of the item's distinct
five-word shingles that the document contains, compared as text, must reach the threshold.

Words are runs of letters and digits, with ASCII letters in lower case, so punctuation and case do
not hide a copy. Items come to the tasks in blocks of bounded size, and each block is compared with
every document, so a benchmark may have any size and no text is shuffled.

Items of fewer than five words have no shingle and match nothing; so do null texts on either side.
Repeated documents or items are reported each. An empty benchmark leaves every document clean.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.llm.tokens import blocks, mix, words_of

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
HASHES = 32
BLOCK_SHINGLES = 200_000  # of the items that are compared in one pass

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SALTS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingles(text: bytes) -> set[bytes]:
    words = _WORD.findall(text.lower())
    return {b" ".join(words[i: i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)}


def permuted(hashes: np.ndarray, k: int) -> np.ndarray:
    """The k-th reordering of the hash values."""
    h = (hashes ^ _SALTS[k]) * (_SALTS[k] | np.uint64(1))
    return h ^ (h >> np.uint64(32))


class ItemIndex:
    """MinHash values of a block of items, by size class."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = [(item, shingles(text)) for item, text in items]
        hashes = [words_of([text], plain=True).grams(SHINGLE_WORDS)[1] for _, text in items]
        classes = defaultdict(list)
        for i, h in enumerate(hashes):
            if len(h):
                classes[len(h).bit_length()].append(i)
        self.classes = {}
        for c, members in classes.items():
            values = []
            for k in range(HASHES):
                least = np.array([permuted(hashes[i], k).min() for i in members], np.uint64)
                order = np.argsort(least, kind="stable")
                values.append((least[order], np.array(members)[order]))
            self.classes[c] = values

    def candidates(self, texts: list[bytes]) -> set[tuple[int, int]]:
        """(text, item) pairs of which a window of the text shares a MinHash value with the item."""
        text, hashes = words_of(texts, plain=True).grams(SHINGLE_WORDS)
        found: set[tuple[int, int]] = set()
        if not len(hashes):
            return found
        steps = {c: 1 << (c - 1) for c in self.classes}  # half of the longest item
        starts = {c: np.arange(0, len(hashes), step) for c, step in steps.items()}
        for k in range(HASHES):
            h = permuted(hashes, k)
            for c, step in steps.items():
                least, members = self.classes[c][k]
                window = np.minimum.reduceat(h, starts[c])
                window = np.minimum(window, np.append(window[1:], window[-1]))
                window = np.minimum(window, np.append(window[1:], window[-1]))
                low = np.searchsorted(least, window)
                hit = np.flatnonzero(least[np.minimum(low, len(least) - 1)] == window)
                for w, at in zip(hit.tolist(), low[hit].tolist()):
                    inside = np.unique(text[w * step: (w + 3) * step]).tolist()
                    while at < len(least) and least[at] == window[w]:
                        found.update((t, int(members[at])) for t in inside)
                        at += 1
        return found

    def search(self, texts: list[bytes], containment: float) -> list[list[dict]]:
        """For each text the items it contains."""
        hits: list[list[dict]] = [[] for _ in texts]
        own: tuple[int, set[bytes]] = (-1, set())
        for t, i in sorted(self.candidates(texts)):
            if own[0] != t:
                own = (t, shingles(texts[t]))
            item, wanted = self.items[i]
            share = len(wanted & own[1]) / len(wanted)
            if share >= containment:
                hits[t].append({"item_id": item, "containment": share})
        return hits


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The items, in lists whose shingles number `BLOCK_SHINGLES` at most, or of one item."""
    held, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        text = row["text"].encode("utf-8", "replace")
        n = len(_WORD.findall(text.lower())) - SHINGLE_WORDS + 1
        if n < 1:
            continue
        if held and size + n > BLOCK_SHINGLES:
            yield held
            held, size = [], 0
        held.append((row["item_id"], text))
        size += n
    if held:
        yield held


def contained_items(docs: DataFrame, items: list[tuple[int, bytes]], containment: float) -> Column:
    """For each text, an array of the items of one block that it contains."""
    sent = docs.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf("array<struct<item_id: long, containment: double>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(sent.value)
        for texts in batches:
            yield pd.Series([hits for _, block in blocks(texts)
                             for hits in index.search(block, containment)], dtype=object)

    return search(F.col("text").cast("string"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame,
                    containment: float = CONTAINMENT) -> DataFrame:
    """`doc_id`, `item_id`, `containment` for each item that a document contains."""
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, containment double")
    for items in item_blocks(benchmark):
        hits = docs.select("doc_id", F.explode(contained_items(docs, items, containment)).alias("hit"))
        found = found.union(hits.select("doc_id", "hit.item_id", "hit.containment"))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Rows of `docs`, all columns, that contain no item of `benchmark`."""
    for items in item_blocks(benchmark):
        docs = docs.where(F.size(contained_items(docs, items, containment)) == 0)
    return docs
