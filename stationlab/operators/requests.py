"""Workflow trigger configurations: validation with defaults, and field-request resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.functions.jsonvals import parse_conf
from stationlab.schema import DEFAULT_REQ_FIELDS, HOURLY_FIELDS

FETCH_WORKFLOW = "fetch_data"
ANALYSIS_WORKFLOW = "analytics_pipeline"

# Defaults of the fetch workflow: listing base url, year and number of files.
DEFAULT_BASE_URL = "https://www.ncei.noaa.gov/data/local-climatological-data/access/"
DEFAULT_YEAR = 2002
DEFAULT_NUM_FILES = 2
MIN_YEAR, MAX_YEAR = 1901, 2024

# Default archive the analysis workflow reads.
DEFAULT_ARCHIVE_PATH = "/tmp/archives/2004.zip"

# Default folder that the fetch workflow packs archives into.
DEFAULT_ARCHIVE_DIR = "/tmp/archives"


def _hourly() -> Column:
    return F.array(*[F.lit(f) for f in HOURLY_FIELDS])


def field_tokens(req_fields: Column) -> Column:
    """A request split on commas, spaces trimmed, empty tokens dropped."""
    return F.filter(F.transform(F.split(req_fields, ",", -1), lambda t: F.trim(t)), lambda t: t != "")


def selected_fields(req_fields: Column) -> Column:
    """Hourly columns (schema order) whose name contains any token, ignoring case."""
    tokens = field_tokens(req_fields)
    return F.filter(_hourly(), lambda h: F.exists(tokens, lambda t: F.lower(h).contains(F.lower(t))))


def request_rejection(req_fields: Column) -> Column:
    """Why a field request selects nothing usable, or NULL when it is fine."""
    tokens = field_tokens(req_fields)
    unmatched = F.filter(tokens, lambda t: ~F.exists(_hourly(), lambda h: F.lower(h).contains(F.lower(t))))
    return (F.when(req_fields.isNull(), F.lit("req_fields is not text"))
            .when(F.size(tokens) == 0, F.lit("req_fields has no field token"))
            .when(F.size(unmatched) > 0,
                  F.concat(F.lit("tokens match no hourly column: "), F.array_join(unmatched, ", "))))


def _req_fields_value(conf: Column) -> Column:
    f = conf["req_fields"]
    return (F.when(f["kind"].isin("missing", "null"), F.lit(DEFAULT_REQ_FIELDS))
            .when(f["kind"] == "string", f["text"]))


def validate_run_requests(requests: DataFrame) -> DataFrame:
    """One row per trigger: defaults applied, ``valid`` and a ``reason`` for invalid ones."""
    parsed = requests.select("request_id", "workflow", parse_conf(F.col("conf")).alias("c"))
    c = F.col("c")
    year, num, url = c["year"], c["num_files"], c["url"]
    arch = c["archive_path"]
    is_fetch = F.col("workflow") == FETCH_WORKFLOW
    is_analysis = F.col("workflow") == ANALYSIS_WORKFLOW

    year_val = F.when(year["kind"] == "missing", F.lit(DEFAULT_YEAR)).when(
        year["kind"] == "int", year["text"].try_cast("long"))
    num_val = (F.when(num["kind"] == "missing", F.lit(DEFAULT_NUM_FILES))
               .when(num["kind"] == "int", num["text"].try_cast("long"))
               .when((num["kind"] == "string") & num["text"].rlike("^[0-9]+$"), num["text"].try_cast("long")))
    url_val = F.when(url["kind"] == "missing", F.lit(DEFAULT_BASE_URL)).when(url["kind"] == "string", url["text"])
    arch_val = F.when(arch["kind"] == "missing", F.lit(DEFAULT_ARCHIVE_PATH)).when(
        arch["kind"] == "string", arch["text"])
    req_val = _req_fields_value(c)

    fetch_reason = (F.when(year_val.isNull(), F.lit("year is not a JSON integer"))
                    .when((year_val < MIN_YEAR) | (year_val > MAX_YEAR),
                          F.lit(f"year is outside {MIN_YEAR} to {MAX_YEAR}"))
                    .when(num_val.isNull(), F.lit("num_files is not a whole number"))
                    .when(num_val < 0, F.lit("num_files is negative"))
                    .when(num_val > 2147483647, F.lit("num_files is too large"))
                    .when(url_val.isNull(), F.lit("url is not text")))
    analysis_reason = (F.when(arch_val.isNull(), F.lit("archive_path is not text"))
                       .otherwise(request_rejection(req_val)))
    reason = (F.when(~is_fetch & ~is_analysis | F.col("workflow").isNull(), F.lit("unknown workflow"))
              .when(~c["is_object"], F.lit("conf is not one JSON object"))
              .when(is_fetch, fetch_reason)
              .otherwise(analysis_reason))
    valid = reason.isNull()
    return parsed.select(
        "request_id", "workflow", valid.alias("valid"), reason.alias("reason"),
        F.when(valid & is_fetch, year_val.cast("int")).alias("year"),
        F.when(valid & is_fetch, num_val.cast("int")).alias("num_files"),
        F.when(valid & is_fetch, url_val).alias("url"),
        F.when(valid & is_analysis, arch_val).alias("archive_path"),
        F.when(valid & is_analysis, req_val).alias("req_fields"),
    )


def rejected_field_requests(validated: DataFrame) -> DataFrame:
    """Analysis requests that select no columns, with the reason, from :func:`validate_run_requests`."""
    return validated.where(~F.col("valid") & (F.col("workflow") == ANALYSIS_WORKFLOW)).select("request_id", "reason")


def select_hourly_fields(requests: DataFrame) -> DataFrame:
    """Per analysis request, the hourly columns it selects with their 0-based schema-order place.

    Requests whose conf is not one JSON object, or whose field request has no token or
    a token that matches nothing, give no rows.
    """
    parsed = requests.filter(F.col("workflow") == ANALYSIS_WORKFLOW).select(
        "request_id", parse_conf(F.col("conf")).alias("c"))
    req = _req_fields_value(F.col("c"))
    ok = F.col("c")["is_object"] & request_rejection(req).isNull()
    return parsed.filter(ok).select("request_id", F.posexplode(selected_fields(req))).select(
        "request_id", F.col("pos").cast("int").alias("position"), F.col("col").alias("column_name"))


def valid_fetch_requests(requests: DataFrame) -> DataFrame:
    """The valid fetch triggers with their resolved year, num_files and url."""
    return validate_run_requests(requests).filter(
        F.col("valid") & (F.col("workflow") == FETCH_WORKFLOW)).select(
        "request_id", "year", "num_files", "url")


def mirror_requests(requests: DataFrame) -> DataFrame:
    """Valid fetch triggers with the ``archive_path`` they fill and the listing they name.

    ``listing_url`` is NULL when the trigger names no url, which means any listing of its year.
    """
    named = requests.select("request_id", parse_conf(F.col("conf")).alias("c")).select(
        "request_id", F.when(F.col("c.url.kind") == "string", F.col("c.url.text")).alias("listing_url"),
        F.when(F.col("c.archive_dir.kind") == "string", F.col("c.archive_dir.text"))
        .otherwise(DEFAULT_ARCHIVE_DIR).alias("folder"))
    return valid_fetch_requests(requests).select("request_id", "year").join(named, "request_id").select(
        "request_id", "year", "listing_url", F.format_string("%s/%d.zip", "folder", "year").alias("archive_path"))


def valid_analysis_fields(requests: DataFrame) -> DataFrame:
    """The distinct hourly columns any valid analysis request selects (at most 16 rows)."""
    v = validate_run_requests(requests).filter(
        F.col("valid") & (F.col("workflow") == ANALYSIS_WORKFLOW))
    return v.select(F.explode(selected_fields(F.col("req_fields"))).alias("field")).distinct()
