"""Text forms of station series and monthly means, one Python-literal line per station.

Station series line:    ('41.27', '-8.5', [['52', '47', '6'], ['53', '', '0']])
Monthly averages line:  ('41.27', '-8.5', [[52.1, nan, 6.0], [53.0, 47.5, 0.25]])

Lines are built and parsed with Spark string and JSON functions; no Python runs per row.
Numbers are written as Spark's shortest round-trip decimal text (for example '1.0E-4'),
which reads back to the same double. Missing means are written 'nan' and read as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions import python_str_literal, shortest_double_text
from stationlab.schema import DEFAULT_FIELDS

# A Python str literal in either quote style, with backslash escapes.
_PY_STR = r"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")"""
_ESCAPE = r"\\(?:x[0-9a-f]{2}|u[0-9a-f]{4}|U[0-9a-f]{8}|.)"
_LINE = rf"^\({_PY_STR}, {_PY_STR}, (\[.*\])\)$"


def _join(items: Column, render) -> Column:
    return F.concat(F.lit("["), F.array_join(F.transform(items, render), ", "), F.lit("]"))


def _tuple_line(lat: Column, lon: Column, body: Column) -> Column:
    return F.concat(F.lit("("), python_str_literal(lat), F.lit(", "), python_str_literal(lon),
                    F.lit(", "), body, F.lit(")"))


def station_series_lines(series: DataFrame) -> DataFrame:
    """(latitude, longitude, line) from a station series (``readings`` array of structs)."""
    body = _join(F.col("readings"), lambda r: _join(r["values"], lambda v: python_str_literal(v)))
    return series.select("latitude", "longitude",
                         _tuple_line(F.col("latitude"), F.col("longitude"), body).alias("line"))


def monthly_average_lines(monthly_series: DataFrame) -> DataFrame:
    """(latitude, longitude, line, n_months) from a station monthly series (``months`` array)."""
    body = _join(F.col("months"), lambda m: _join(m["values"], lambda v: shortest_double_text(v)))
    return monthly_series.select(
        "latitude", "longitude", _tuple_line(F.col("latitude"), F.col("longitude"), body).alias("line"),
        F.size("months").cast("int").alias("n_months"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files under ``path`` (replacing what is there)."""
    lines.select("line").write.mode("overwrite").text(path)


def py_str_value(lit: Column) -> Column:
    """The text of a Python str literal: without its quotes, and with every escape decoded."""

    def character(escape: Column) -> Column:
        second = F.substring(escape, 2, 1)
        code = F.lpad(F.substring(escape, 3, 8), 8, "0")
        named = F.when(second == "n", "\n").when(second == "t", "\t").when(second == "r", "\r").otherwise(second)
        return F.when(F.length(escape) > 2, F.decode(F.unhex(code), "UTF-32")).otherwise(named)

    inner = F.regexp_extract(lit, r"^.(.*).$", 1)
    escapes = F.transform(F.regexp_extract_all(inner, F.lit(_ESCAPE), F.lit(0)), character)
    parts = F.zip_with(F.split(inner, _ESCAPE, -1), escapes, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.when(inner.contains("\\"), F.array_join(parts, "")).otherwise(inner)


def parse_line_keys(lines: DataFrame) -> DataFrame:
    """Add latitude, longitude and the list text parsed from each ``line``."""
    return lines.select(
        py_str_value(F.regexp_extract("line", _LINE, 1)).alias("latitude"),
        py_str_value(F.regexp_extract("line", _LINE, 2)).alias("longitude"),
        F.regexp_extract("line", _LINE, 3).alias("list_text"),
        "line",
    )


def read_station_series_lines(spark: SparkSession, path: str) -> DataFrame:
    """Station series text back as (latitude, longitude, line)."""
    return parse_line_keys(spark.read.text(path).withColumnRenamed("value", "line")).select(
        "latitude", "longitude", "line")


def read_monthly_averages(spark: SparkSession, path: str, fields: list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Monthly averages text back as one row per station and inner list, 'nan' read as NULL."""
    keyed = parse_line_keys(spark.read.text(path).withColumnRenamed("value", "line"))
    json_text = F.regexp_replace("list_text", r"\bnan\b", "null")
    vectors = F.from_json(json_text, "array<array<double>>")
    exploded = keyed.select("latitude", "longitude", F.posexplode(vectors).alias("position", "values"))
    return exploded.select("latitude", "longitude", F.col("position").cast("int").alias("position"),
                           *[F.col("values")[i].alias(f) for i, f in enumerate(fields)])
