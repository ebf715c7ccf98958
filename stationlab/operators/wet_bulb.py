"""Wet-bulb temperatures for readings without one, learnt from the readings that have it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.functions import coerce_numeric
from stationlab.operators.observations import drop_header_rows

CHECK_DAYS = ("10", "20", "30")  # days of the month that are never learnt from, to measure the estimates on
PLAUSIBLE = (-130.0, 140.0)  # degrees Fahrenheit; readings beyond are faults and teach nothing


def third_rule() -> Column:
    """The usual first guess: a third of the way from the dry bulb to the dew point."""
    return F.col("dry") - (F.col("dry") - F.col("dew")) / 3


def terms() -> list[Column]:
    """What a correction of the first guess depends on."""
    gap = F.col("dry") - F.col("dew")
    return [F.lit(1.0), F.col("dry"), gap, F.col("dry") * gap, gap * gap]


def fit_correction(readings: DataFrame) -> list[float]:
    """Least-squares weights of :func:`terms`, from sums that Spark combines in every task.

    Without readings to learn from all weights are 0, which leaves the first guess.
    """
    x, y = terms(), F.col("reading") - third_rule()
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    sums = readings.agg(*[F.sum(x[i] * x[j]) for i, j in pairs], *[F.sum(t * y) for t in x]).first()
    if sums[0] is None:
        return [0.0] * len(x)
    products = np.zeros((len(x), len(x)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    scale = np.sqrt(np.diag(products))
    scale[scale == 0] = 1
    weights = np.linalg.lstsq(products / np.outer(scale, scale), np.array(sums[len(pairs):]) / scale, rcond=1e-12)[0]
    return (weights / scale).tolist()


def estimate_wet_bulb(obs: DataFrame) -> DataFrame:
    """`estimate`, beside the `reading` if there is one, for rows that lack a wet bulb or fall on a check day.

    Only rows with numeric dry-bulb and dew-point temperatures can be estimated. An estimate lies
    between the two, as a wet bulb does.
    """
    rows = drop_header_rows(obs).select(
        F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"), F.col("DATE").alias("observed_at"),
        coerce_numeric("HourlyDryBulbTemperature").alias("dry"),
        coerce_numeric("HourlyDewPointTemperature").alias("dew"),
        coerce_numeric("HourlyWetBulbTemperature").alias("reading")).where("dry is not null and dew is not null")
    check = F.substring("observed_at", 9, 2).isin(*CHECK_DAYS)
    sound = [F.col(c).between(*PLAUSIBLE) for c in ("dry", "dew", "reading")]
    weights = fit_correction(rows.where(~check & sound[0] & sound[1] & sound[2] & (F.col("dew") <= F.col("dry"))))
    learnt = sum((t * w for t, w in zip(terms(), weights)), third_rule())
    between = F.greatest(F.least("dry", "dew"), F.least(F.greatest("dry", "dew"), learnt))
    return rows.where(check | F.col("reading").isNull()).select(
        "latitude", "longitude", "observed_at", "reading", between.alias("estimate"))
