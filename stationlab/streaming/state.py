"""Keyed tables that a stream keeps up to date, safe to stop at any point.

A state folder holds several tables. A batch writes new rows beside the old ones, each table into a
folder of its own that nothing writes to again, and then adds one small file to ``commits``. That
file names all the folders of the batch, so its tables change together, and a batch without it never
happened. Nothing that readers follow is ever overwritten, moved or deleted.

    <table>/<version>-<unique>/   rows of one batch
    commits/                      one file a batch: which folders count, and in which order

Rows are replaced by key: a batch marks every key it touches, and only the rows of a key's latest
version are live. Once a table has gathered many folders, its live rows are written as one, which then
replaces the earlier ones in the same kind of commit. A state folder has one writer at a time.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION, TOUCHED = "_version", "_touched"
COMMIT_SCHEMA = "version long, table string, folder string, keys array<string>, whole boolean"
FOLDERS_BEFORE_MERGE = 32


def commits(spark: SparkSession, state: str) -> DataFrame | None:
    """One row for each table of each committed batch, or None before the first."""
    try:
        spark.read.parquet(f"{state}/commits").schema
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return spark.read.schema(COMMIT_SCHEMA).parquet(f"{state}/commits")


def live_folders(spark: SparkSession, state: str, table: str) -> list:
    """Commit records of the folders that hold a table: the last whole one and those after it."""
    found = commits(spark, state)
    if found is None:
        return []
    rows = found.where(F.col("table") == table).orderBy("version").collect()
    first = max((i for i, r in enumerate(rows) if r.whole), default=0)
    return rows[first:]


def same_key(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, (left[c].eqNullSafe(right[f"{c}_"]) for c in columns))


def read_keyed(spark: SparkSession, state: str, table: str) -> DataFrame | None:
    """The live rows of a table as of the last commit, or None if no batch has written it."""
    folders = live_folders(spark, state, table)
    if not folders:
        return None
    stored = spark.read.parquet(*[f"{state}/{r.folder}" for r in folders])
    rows = stored.where(~F.col(TOUCHED))
    if len(folders) > 1:
        keys = folders[-1].keys
        latest = (stored.where(TOUCHED).groupBy(*keys).agg(F.max(VERSION).alias(VERSION))
                  .toDF(*[f"{c}_" for c in [*keys, VERSION]]))
        rows = rows.join(latest, same_key(rows, latest, [*keys, VERSION]), "left_semi")
    return rows.drop(TOUCHED, VERSION)


class Batch:
    """New versions of some tables of a state folder, which take effect together."""

    def __init__(self, spark: SparkSession, state: str):
        self.spark, self.state = spark, state
        found = commits(spark, state)
        self.version = 1 + (0 if found is None else found.agg(F.max("version")).first()[0] or 0)
        self.records: list[tuple] = []

    def put(self, table: str, rows: DataFrame, keys: list[str], replaced: DataFrame | None = None,
            whole: bool = False) -> DataFrame:
        """Write `rows` in place of all earlier rows of their keys; returns them as written.

        `replaced` names the keys where some only lose their rows. It must then hold those of `rows` too,
        which are so computed once and not a second time for their keys. With `whole`, the rows replace
        the entire table.
        """
        folder = f"{table}/{self.version}-{uuid.uuid4().hex}"
        marks = (rows if replaced is None else replaced).select(*keys).distinct().select(*[
            F.col(c) if c in keys else F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns])
        stamped = rows.withColumn(TOUCHED, F.lit(False)).union(marks.withColumn(TOUCHED, F.lit(True)))
        stamped.withColumn(VERSION, F.lit(self.version).cast("long")).write.parquet(f"{self.state}/{folder}")
        self.records.append((self.version, table, folder, keys, whole))
        return self.spark.read.parquet(f"{self.state}/{folder}").where(~F.col(TOUCHED)).drop(TOUCHED, VERSION)

    def commit(self) -> None:
        """Let readers see the batch. One file appears at once, or not at all."""
        if self.records:
            (self.spark.createDataFrame(self.records, COMMIT_SCHEMA).coalesce(1)
             .write.mode("append").parquet(f"{self.state}/commits"))
        self.records = []


def merge_folders(spark: SparkSession, state: str, at_least: int = FOLDERS_BEFORE_MERGE) -> None:
    """Write the live rows of each table that has gathered `at_least` folders as one."""
    found = commits(spark, state)
    tables = [] if found is None else [r.table for r in found.select("table").distinct().collect()]
    batch = Batch(spark, state)
    for table in sorted(tables):
        folders = live_folders(spark, state, table)
        if len(folders) >= at_least:
            batch.put(table, read_keyed(spark, state, table), folders[-1].keys, whole=True)
    batch.commit()
