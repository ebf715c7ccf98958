"""Intermediate tables written once to the cluster's shared folder and read back.

Reading a written table cuts the lineage, so a lost executor costs a re-read and not a
re-computation, and a value derived from row order (a position, a partition) stays fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.session import new_work_dir


# Spark then deletes a job's shuffle files when the job ends, not when its plan is forgotten.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def land(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write `df` as Parquet in a fresh folder under the shared checkpoint folder; read it back.

    `free_shuffles` gives the disk of large shuffles back before the next step needs it.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/table"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, str(free_shuffles or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def keyed_rows(docs: DataFrame, name: str) -> DataFrame:
    """`row`, a whole row of `docs`, and `row_key`, a number of its own, written once.

    Rows that share an id, or have none, are told apart by their keys. Within `row` no column of
    the input can clash with a helper column.
    """
    return land(docs.select(F.struct("*").alias("row"),
                            F.monotonically_increasing_id().alias("row_key")), name)


def text_or_empty(column: str = "text") -> Column:
    """The text of a row, a missing one read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
