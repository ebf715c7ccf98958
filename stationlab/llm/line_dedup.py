"""Passages of three or more lines that repeat anywhere in the corpus, kept once.

Every run of three consecutive lines is hashed. Of equal runs the first stays, by document id and
then by line; the lines covered by any later one are removed. Overlapping runs cover a longer
passage line by line, so it goes as a whole.

Runs are compared by 128 bits of hash. A run of three blank lines is no passage, whatever white space
they hold. Texts of fewer than three lines, and null texts, stay as they are. Rows that share an id are
separate documents, in the order in which they were read, and rows without id come first. Long texts
are read whole, extra columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stationlab.llm.landing import land

RUN_LINES = 3
BLANKS = " \t\r\x0b\x0c"


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """Each text without the lines that its `runs`, given by their first lines, cover; null without runs."""
    out = []
    for text, starts in zip(texts, runs):
        if text is None:
            out.append(None)
            continue
        lines = text.split("\n")
        keep = np.ones(len(lines), bool)
        for k in range(RUN_LINES):
            keep[np.asarray(starts) + k] = False
        out.append("\n".join(line for line, kept in zip(lines, keep) if kept))
    return pd.Series(out, dtype=object)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` without later copies of passages, `n_lines` and `n_removed`, for every row."""
    plain = land(docs.select("doc_id", F.col("text").cast("string").alias("text"),
                             F.monotonically_increasing_id().alias("row_key")), "texts")
    triples = F.arrays_zip(F.col("l").alias("a"), F.slice("l", 2, F.size("l")).alias("b"),
                           F.slice("l", 3, F.size("l")).alias("c"))
    runs = land(plain.select("doc_id", "row_key", F.split("text", "\n", -1).alias("l"))
                .where(F.size("l") >= RUN_LINES)
                .select("doc_id", "row_key", F.posexplode(triples).alias("line", "run"))
                .where(F.btrim(F.concat("run.a", "run.b", "run.c"), F.lit(BLANKS)) != "")
                .select("doc_id", "row_key", "line", F.xxhash64("run.a", "run.b", "run.c").alias("h"),
                        F.xxhash64(F.lit(1), "run.c", "run.b", "run.a").alias("g")), "line-runs")
    place = F.struct("doc_id", "row_key", "line")
    first = (runs.groupBy("h", "g").agg(F.min(place).alias("first"), F.count("*").alias("n"))
             .where("n > 1"))
    later = (runs.join(first, ["h", "g"]).where(place > F.col("first"))
             .groupBy("row_key").agg(F.array_sort(F.collect_set("line")).alias("runs")))
    n_lines = lambda text: F.coalesce(F.size(F.split(text, "\n", -1)), F.lit(0))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "runs", lambda i: F.sequence(i, i + RUN_LINES - 1)))))
    lines = F.when(F.col("text").isNull(), 0).otherwise(n_lines(F.col("text")))
    # Only texts that lose lines pass through Python; all cross the network once.
    cut = without_lines(F.when(F.col("runs").isNotNull(), F.col("text")), "runs")
    return plain.join(later, "row_key", "left").select(
        "doc_id", F.coalesce(cut, "text").alias("text"), lines.alias("n_lines"),
        F.when(F.col("runs").isNull(), 0).otherwise(covered).alias("n_removed"))
