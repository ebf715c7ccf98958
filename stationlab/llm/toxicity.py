"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

The model is fitted with the FTRL-proximal update: each coordinate has its own learning rate,
and the L1 term keeps weights at exactly zero until the evidence for them is strong. What is
left is a short list of (feature, weight) pairs that every task can hold.

- Features: the presence of each word, word pair, and pair of words with one word between,
  hashed into ``2 ** FEATURE_BITS`` slots. No other column is an input of a score.
- Fitting takes at most ``max_labelled`` labelled rows (those with the smallest hash of their
  id), dealt to a few models whose weights are averaged. Scoring covers every row.
- A null or empty text has no features and scores the model's intercept. Repeated rows score
  alike. A row whose id is null is never used for fitting. An id with conflicting labels
  counts as toxic. Without any labelled row to learn from, every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.tokens import blocks, words_of

FEATURE_BITS = 20
MAX_LABELLED = 20_000
MODELS = 2
EPOCHS = 3
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 0.1
TOXIC_WEIGHT = 4.0  # toxic rows are the rarer ones
THRESHOLD = 0.5


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, feature) pairs, each once, ordered by text."""
    words = words_of(texts, plain=True)
    found = [words.grams(1), words.grams(2), words.grams(2, gap=2)]
    shift = np.uint64(64 - FEATURE_BITS)
    both = np.concatenate([(t.astype(np.int64) << FEATURE_BITS) | (h >> shift).astype(np.int64)
                           for t, h in found])
    both.sort()
    both = both[np.flatnonzero(np.diff(both, prepend=-1))]
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """Weights after `epochs` passes over `rows` (feature indices); the last is the intercept."""
    size = (1 << FEATURE_BITS) + 1
    z, n, w = np.zeros(size), np.zeros(size), np.zeros(size)
    for _ in range(epochs):
        for x, y in zip(rows, labels):
            x = np.append(x, size - 1)
            zx, nx = z[x], n[x]
            l1 = np.full(len(x), L1)
            l1[-1] = 0.0
            wx = np.where(np.abs(zx) <= l1, 0.0, -(zx - np.sign(zx) * l1)
                          / ((BETA + np.sqrt(nx)) / ALPHA + L2))
            g = 1.0 / (1.0 + np.exp(-np.clip(wx.sum(), -35, 35))) - y
            g *= TOXIC_WEIGHT if y else 1.0
            z[x] = zx + g - (np.sqrt(nx + g * g) - np.sqrt(nx)) / ALPHA * wx
            n[x] = nx + g * g
    l1 = np.full(size, L1)
    l1[-1] = 0.0
    live = np.abs(z) > l1
    w[live] = -(z - np.sign(z) * l1)[live] / ((BETA + np.sqrt(n[live])) / ALPHA + L2)
    return w


def score_texts(texts: pd.Series, weights: np.ndarray) -> np.ndarray:
    out = np.empty(len(texts))
    for first, block in blocks(texts):
        text, feature = features(block)
        total = np.bincount(text, weights[feature], minlength=len(block)) + weights[-1]
        out[first: first + len(block)] = 1.0 / (1.0 + np.exp(-np.clip(total, -35, 35)))
    return out


def labelled_features(docs: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    """Up to `max_labelled` labelled rows of `docs`: model, order, label and packed features.

    The sample is drawn from the narrow label table, and is small enough to broadcast, so no
    text is shuffled to find its label.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
             .withColumn("turn", F.xxhash64("doc_id"))
             .orderBy("turn", "doc_id").limit(max_labelled))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            packed = []
            for _, block in blocks(b["text"]):
                text, feature = features(block)
                cuts = np.searchsorted(text, np.arange(len(block) + 1))
                packed += [feature[i:j].astype(np.int32).tobytes()
                           for i, j in zip(cuts[:-1], cuts[1:])]
            yield pd.DataFrame({"model": b["turn"] % MODELS, "turn": b["turn"],
                                "toxic": b["toxic"].astype("int32"), "features": packed})

    return texts.mapInPandas(pack, "model long, turn long, toxic int, features binary")


def fit_toxicity(docs: DataFrame, labels: DataFrame,
                 max_labelled: int = MAX_LABELLED) -> dict[int, float]:
    """Averaged weights by feature, without zeros: at most one for each hash slot."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["turn", "features"])
        w = fit_ftrl([np.frombuffer(f, np.int32) for f in rows["features"]],
                     rows["toxic"].to_numpy(float))
        live = np.flatnonzero(w)
        return pd.DataFrame({"feature": np.append(live, -1), "weight": np.append(w[live], 1.0)})

    fitted = (labelled_features(docs, labels, max_labelled).groupBy("model")
              .applyInPandas(fit, "feature long, weight double")
              .groupBy("feature").agg(F.sum("weight").alias("weight")).toPandas())
    weights = dict(zip(fitted["feature"].tolist(), fitted["weight"].tolist()))
    models = weights.pop(-1, 0.0)  # each model adds one here
    return {k: v / models for k, v in weights.items()} if models else {1 << FEATURE_BITS: -35.0}


def toxicity_score(spark: SparkSession, weights: dict[int, float]):
    """A function of a text column giving its score from 0 to 1 under `weights`."""
    held = spark.sparkContext.broadcast((np.array(list(weights), np.int64),
                                         np.array(list(weights.values()))))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        where, values = held.value
        w = np.zeros((1 << FEATURE_BITS) + 1)
        w[where] = values
        for t in texts:
            yield pd.Series(score_texts(t, w))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame,
                   max_labelled: int = MAX_LABELLED) -> DataFrame:
    """`doc_id`, whether its label was held out from fitting, `score` and `predicted`."""
    score = toxicity_score(docs.sparkSession, fit_toxicity(docs, labels, max_labelled))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        score(F.col("text").cast("string")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame,
               max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Rows of `docs` that score below the threshold, with all their columns."""
    score = toxicity_score(docs.sparkSession, fit_toxicity(docs, labels, max_labelled))
    return docs.where(score(F.col("text").cast("string")) < THRESHOLD)
