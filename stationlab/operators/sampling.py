"""Uniform, reproducible sampling of data-file urls.

A sample of n urls from a population is the n urls with the smallest seeded hash of
their text: hashing is a seeded random permutation, so every n-subset is equally
likely and the same seed gives the same set. ``limit`` after the sort is planned as a
per-partition top-n that is merged once, so only n rows per partition move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlab.operators.requests import DEFAULT_NUM_FILES, DEFAULT_YEAR


class SampleSizeError(ValueError):
    """More files were asked for than the listing holds."""


def seeded_rank(seed: int, col: str = "url") -> F.Column:
    return F.xxhash64(F.lit(int(seed)), F.col(col))


def sample_files(manifest: DataFrame, year: int = DEFAULT_YEAR, num_files: int = DEFAULT_NUM_FILES,
                 seed: int = 0) -> DataFrame:
    """Exactly ``num_files`` distinct urls of ``year``, uniformly at random without replacement.

    Raises :class:`SampleSizeError` when the year lists fewer urls than asked for.
    """
    if num_files < 0:
        raise SampleSizeError("num_files must be 0 or more")
    population = manifest.filter(F.col("year") == year).select("url", "file_name").distinct()
    if num_files == 0:
        return population.limit(0)
    size = population.count()
    if num_files > size:
        raise SampleSizeError(f"asked for {num_files} files of {year}, the listing has {size}")
    return population.orderBy(seeded_rank(seed), "url").limit(num_files)


_DRAW = T.ArrayType(T.IntegerType())


def _draw_indices(seed: int):
    @F.pandas_udf(_DRAW)
    def draw(request_id: pd.Series, n: pd.Series, size: pd.Series) -> pd.Series:
        out = []
        for rid, k, m in zip(request_id, n, size):
            rng = np.random.default_rng([int(seed) & 0xFFFFFFFF, int(rid) & 0xFFFFFFFFFFFFFFFF])
            out.append(rng.choice(int(m), size=int(k), replace=False).astype("int32").tolist())
        return pd.Series(out, dtype=object)

    return draw


def plan_acquisition(requests: DataFrame, manifest: DataFrame, seed: int = 0) -> DataFrame:
    """For each fetch request, ``num_files`` distinct urls of its year drawn independently.

    Each year's urls are numbered once in a fixed order; each request then draws
    ``num_files`` distinct numbers below its year's url count from its own seeded
    generator (a small per-request helper), and the draws are joined back to the urls.
    The work is proportional to the urls drawn, never to requests times listings.
    Requests asking for more urls than their year lists give no rows (see
    :func:`oversized_requests`). The per-year counts hold one row per listed year.
    """
    urls = manifest.select("year", "url", "file_name").distinct()
    numbered = urls.withColumn("idx", (F.row_number().over(Window.partitionBy("year").orderBy("url")) - 1).cast("int"))
    sizes = urls.groupBy("year").agg(F.count(F.lit(1)).cast("int").alias("size"))
    wanted = requests.filter(F.col("num_files") > 0).join(F.broadcast(sizes), "year").filter(
        F.col("num_files") <= F.col("size"))
    draws = wanted.select("request_id", "year", F.explode(
        _draw_indices(seed)(F.col("request_id"), F.col("num_files"), F.col("size"))).alias("idx"))
    return draws.join(numbered, ["year", "idx"]).select("request_id", "year", "url", "file_name")


def oversized_requests(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Requests set aside because they ask for more urls than their year's listing holds."""
    sizes = manifest.select("year", "url").distinct().groupBy("year").agg(F.count(F.lit(1)).alias("size"))
    return requests.join(F.broadcast(sizes), "year", "left").filter(
        F.col("num_files") > F.coalesce(F.col("size"), F.lit(0))).select(
        "request_id", "year", "num_files", F.coalesce(F.col("size"), F.lit(0)).alias("listed"))
