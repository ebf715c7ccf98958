"""The tables a deployment lands: one Parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "observations", "station_files", "archives", "index_pages", "run_requests",
    "order_documents", "day_activities", "listed_files",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landed(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` as Parquet under `path` and read it back, so that it is computed once."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
