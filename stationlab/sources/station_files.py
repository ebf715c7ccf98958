"""Downloaded station files: one row per download attempt, the body as binary.

The current body of a url is its latest successful attempt (HTTP 200 with content;
ties on time go to the larger attempt id). Bodies are split into lines inside the row
with array functions, so validating and parsing a file needs no shuffle; only the
choice of the current attempt groups by url, and that aggregate carries no content.
"""

from __future__ import annotations

import gzip
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlab.functions import csv_cell_count, csv_cells, url_file_name
from stationlab.functions.csv import CSV_OPTIONS, csv_record
from stationlab.schema import STATION_COLUMNS
from stationlab.operators.observations import cells_to_columns


def is_success() -> Column:
    return (F.col("http_status") == 200) & F.col("content").isNotNull()


def _latest(struct_cols: list[str]) -> Column:
    return F.max(F.struct(*[F.col(c) for c in struct_cols]))


def latest_fetch_per_url(files: DataFrame) -> DataFrame:
    """Per url with a success: the success with the latest fetch time and its size in bytes."""
    ok = files.filter(is_success()).select(
        "url", "fetched_at", "file_id", "year", F.octet_length("content").cast("long").alias("n_bytes"))
    return ok.groupBy("url").agg(_latest(["fetched_at", "file_id", "year", "n_bytes"]).alias("w")).select(
        "url", F.col("w.year").alias("year"), F.col("w.file_id").alias("file_id"),
        F.col("w.fetched_at").alias("fetched_at"), F.col("w.n_bytes").alias("n_bytes"))


def current_attempts(files: DataFrame) -> DataFrame:
    """The full rows (content included) of each url's current attempt.

    The winner per url is chosen by an aggregate over (url, time, id) only, which Spark
    combines map-side even when one url has many attempts; the content is then fetched
    by joining on the unique attempt id.
    """
    winners = latest_fetch_per_url(files).select("file_id")
    return files.join(winners, "file_id", "left_semi")


def fetch_failure_report(files: DataFrame) -> DataFrame:
    """Urls none of whose attempts succeeded, with attempt count and the last failure."""
    per = files.select("url", "year", "fetched_at", "file_id", "http_status", "error",
                       is_success().alias("ok"))
    agg = per.groupBy("url").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(F.col("ok").cast("int")).alias("any_ok"),
        _latest(["fetched_at", "file_id", "http_status", "error", "year"]).alias("last"))
    return agg.filter(F.col("any_ok") == 0).select(
        "url", F.col("last.year").alias("year"), "attempts",
        F.col("last.http_status").alias("last_status"), F.col("last.error").alias("last_error"))


def listing_backlog(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Every listed (year, url) with its download state: 'held', 'failed' or 'untried'.

    A url is held once any attempt succeeded; ``file_id`` is then its current attempt. Attempts are
    reduced to one row per url, without their bodies, before the join.
    """
    per_url = files.select("url", "fetched_at", "file_id", is_success().alias("ok")).groupBy("url").agg(
        F.count("*").alias("attempts"), F.max("fetched_at").alias("last_attempt_at"),
        F.max(F.when(F.col("ok"), F.struct("fetched_at", "file_id"))).alias("held"))
    status = (F.when(F.col("held").isNotNull(), "held").when(F.col("attempts").isNotNull(), "failed")
              .otherwise("untried"))
    return manifest.select("year", "url").join(per_url, "url", "left").select(
        "year", "url", status.alias("status"), F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.col("held.file_id").alias("file_id"), "last_attempt_at")


def is_safe_name(name: Column, url: Column) -> Column:
    """Whether a decoded name can be written under a folder: a plain name from an http(s) url."""
    unsafe = (name.isNull() | name.isin("", ".", "..") | name.contains("/") | name.contains("\\")
              | ~F.lower(url).rlike("^https?://"))
    return ~unsafe


def decode_file_names(files: DataFrame) -> DataFrame:
    """Each attempt's local file name, and whether it is safe to write under a folder."""
    name = url_file_name(F.col("url"))
    return files.select("file_id", name.alias("file_name"), is_safe_name(name, F.col("url")).alias("safe"))


def utf8_text(content: Column) -> Column:
    """A body as text; bytes that are no UTF-8 become U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def first_line(content: Column) -> Column:
    """A body's first line, without splitting the rest."""
    line = F.substring_index(utf8_text(content), "\n", 1)
    return F.regexp_replace(line, r"^\uFEFF|\r$", "")


def body_lines(content: Column) -> Column:
    """A body's lines: split at LF, CR before LF removed, BOM removed from line 1, and the
    text after the last LF kept only when non-empty."""
    parts = F.split(utf8_text(content), "\n", -1)
    n = F.size(parts)
    parts = F.when(F.try_element_at(parts, F.lit(-1)) == "", F.slice(parts, 1, F.greatest(n - 1, F.lit(0)))).otherwise(parts)

    def bare(line: Column, i: Column) -> Column:
        # Most lines have no CR, and looking for one is far cheaper than matching a pattern.
        line = F.when(line.contains("\r"), F.regexp_replace(line, "\r$", "")).otherwise(line)
        return F.when(i == 0, F.regexp_replace(line, r"^\uFEFF", "")).otherwise(line)

    return F.transform(parts, bare)


def header_matches(line: Column) -> Column:
    """True when a line's cells are exactly the 125 schema names in schema order."""
    # Compared as one record: a filter would parse the line again for each cell of an array.
    names = F.struct(*[F.lit(c).alias(c) for c in STATION_COLUMNS])
    return F.coalesce((csv_cell_count(line) == len(STATION_COLUMNS)) & (csv_record(line) == names), F.lit(False))


def with_lines(files: DataFrame) -> DataFrame:
    """Attempts with content, with ``lines`` and ``header_ok`` added."""
    return files.filter(F.col("content").isNotNull()).withColumn(
        "lines", body_lines(F.col("content"))).withColumn(
        "header_ok", header_matches(first_line(F.col("content"))))


def validate_csv_headers(files: DataFrame) -> DataFrame:
    """Per attempt with content: is line 1 the schema header, data lines and short lines."""
    lined = with_lines(files)
    data = F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))
    short = F.size(F.filter(data, lambda l: csv_cell_count(l) < len(STATION_COLUMNS)))
    return lined.select(
        "file_id", "header_ok", F.size(data).cast("int").alias("data_lines"), short.cast("int").alias("short_lines"))


def accepted_bodies(files: DataFrame) -> DataFrame:
    """Current attempts per url whose header is the schema, with their lines."""
    return with_lines(current_attempts(files)).filter("header_ok")


def rejected_bodies(files: DataFrame) -> DataFrame:
    """Current attempts per url whose header is not the schema (to be quarantined)."""
    return with_lines(current_attempts(files)).filter(~F.col("header_ok")).select(
        "file_id", "url", "year", "fetched_at")


def parse_csv_lines(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per line after line 1 of each accepted current body: its 125 cells.

    Repeated header lines are kept as rows; nothing is dropped or de-duplicated.
    """
    return cells_of_bodies(accepted_bodies(files), keep)


def cells_of_bodies(bodies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per line after line 1 of each body that :func:`with_lines` has split."""
    keep = keep or []
    exploded = bodies.select("file_id", *keep, F.posexplode(F.col("lines")).alias("pos", "line")).filter(
        F.col("pos") >= 1)
    return exploded.select("file_id", *keep, (F.col("pos") + 1).cast("int").alias("line_no"),
                           csv_cells("line").alias("cells"))


@F.pandas_udf(T.BinaryType())
def unpack_gzip(contents: pd.Series) -> pd.Series:
    """Unpacked gzip bodies; one that is damaged gives an empty body."""

    def unpacked(content: bytes | None) -> bytes | None:
        try:
            return None if content is None else gzip.decompress(content)
        except (OSError, EOFError, zlib.error):
            return b""

    return contents.map(unpacked)


def parse_packed_files(files: DataFrame) -> DataFrame:
    """:func:`parse_csv_lines` for files of which some, named '.gz', are packed.

    A damaged one is rejected like a body with a bad header; no earlier attempt takes its place.
    """
    packed = F.when(F.col("url").endswith(".gz"), F.col("content"))
    bodies = current_attempts(files).withColumn("content", F.coalesce(unpack_gzip(packed), "content"))
    return cells_of_bodies(with_lines(bodies).where("header_ok"))


def stale_copies(manifest: DataFrame, changes: DataFrame, files: DataFrame) -> DataFrame:
    """Held files of the manifest, each with whether its listing shows a later change than the held copy.

    ``changes`` are :func:`stationlab.sources.index_pages.listed_changes`. ``stale`` is NULL where the
    listing tells no time.
    """
    held = latest_fetch_per_url(files).select("url", "file_id", "fetched_at")
    return manifest.select("year", "url").join(held, "url").join(changes, ["year", "url"], "left").select(
        "year", "url", "file_id", "fetched_at", "modified_at",
        (F.col("modified_at") > F.col("fetched_at")).alias("stale"))


def observations_from_files(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed lines of accepted current bodies as rows of the 125 named columns."""
    keep = keep or []
    return parse_csv_lines(files, keep).select(*keep, "file_id", "line_no", *cells_to_columns("cells"))


def _row_year(r: Column) -> Column:
    return F.substring(r["DATE"], 1, 4).try_cast("int")


def late_readings_by_file(files: DataFrame) -> DataFrame:
    """Per accepted body: rows (header rows excluded) and rows dated before or after its year.

    Counted inside each row with array functions, so no rows are exploded or shuffled.
    """
    bodies = accepted_bodies(files)
    data = F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))
    small = "STATION string, DATE string, LATITUDE string"
    keyed = F.transform(data, lambda l: F.from_csv(l, small, CSV_OPTIONS))
    rows = F.filter(keyed, lambda r: ~F.coalesce(r["LATITUDE"] == "LATITUDE", F.lit(False)))
    return bodies.select("file_id", "url", "year", rows.alias("rows")).select(
        "file_id", "url", "year",
        F.size("rows").cast("int").alias("n_rows"),
        F.size(F.filter("rows", lambda r: _row_year(r) < F.col("year"))).cast("int").alias("n_before_year"),
        F.size(F.filter("rows", lambda r: _row_year(r) > F.col("year"))).cast("int").alias("n_after_year"),
    )
