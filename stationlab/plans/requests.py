"""Jobs over trigger configurations, order documents and the day table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions import is_numeric
from stationlab.operators import monthly, orders, requests
from stationlab.operators.observations import drop_header_rows
from stationlab.schema import HOURLY_FIELDS
from stationlab.session import new_work_dir
from stationlab.sources.tables import landed, read_table


def run_validate_run_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every trigger with defaults applied; invalid ones are also written apart, with a reason."""
    out = new_work_dir(spark, "run-requests")
    checked = landed(requests.validate_run_requests(read_table(spark, folder, "run_requests")), f"{out}/checked")
    landed(checked.where("not valid").select("request_id", "workflow", "reason"), f"{out}/set_aside")
    return checked


def run_select_hourly_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly columns each analysis request selects; requests that select none are written apart."""
    triggers = read_table(spark, folder, "run_requests")
    landed(requests.rejected_field_requests(requests.validate_run_requests(triggers)),
           f"{new_work_dir(spark, 'field-requests')}/set_aside")
    return requests.select_hourly_fields(triggers)


def requested_monthly_means(obs: DataFrame, reqs: DataFrame) -> DataFrame:
    """Monthly means of every hourly field any valid analysis request selects, in long form.

    All 16 means come from one aggregation pass; the selected field set has at most 16
    rows, so it is broadcast to keep only the requested fields.
    """
    wide = monthly.monthly_means_of(obs, HOURLY_FIELDS)
    long = wide.unpivot(["month", "latitude", "longitude"], HOURLY_FIELDS, "field", "mean")
    fields = requests.valid_analysis_fields(reqs)
    return long.join(F.broadcast(fields), "field").select("field", "month", "latitude", "longitude", "mean")


def field_request_coverage(obs: DataFrame, reqs: DataFrame) -> DataFrame:
    """Per valid analysis request and selected column: stations with a numeric reading of it.

    Readings are reduced to one flag per station and hourly column (combined map-side),
    then to one count per column; that table has 16 rows, a size fixed by the schema,
    so it is broadcast to the requests' selected columns. ``n_stations`` counts every
    station, so an empty or sparse map layer is visible before it is drawn.
    """
    flags = drop_header_rows(obs).groupBy("LATITUDE", "LONGITUDE").agg(
        *[F.max(F.coalesce(is_numeric(f), F.lit(False)).cast("int")).alias(f) for f in HOURLY_FIELDS])
    counts = flags.agg(F.count(F.lit(1)).alias("n_stations"), *[F.sum(f).alias(f) for f in HOURLY_FIELDS])
    per_field = counts.unpivot(["n_stations"], HOURLY_FIELDS, "column_name", "stations_with_data").select(
        "column_name", F.coalesce("stations_with_data", F.lit(0)).alias("stations_with_data"), "n_stations")
    return requests.select_hourly_fields(reqs).join(F.broadcast(per_field), "column_name").select(
        "request_id", "position", "column_name", "stations_with_data", "n_stations")


def run_field_request_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Station coverage of each column the valid analysis requests select."""
    return field_request_coverage(read_table(spark, folder, "observations"),
                                  read_table(spark, folder, "run_requests"))


def run_requested_monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Serve all valid analysis requests in one pass over the observations."""
    return requested_monthly_means(read_table(spark, folder, "observations"),
                                   read_table(spark, folder, "run_requests"))


def _parsed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order documents parsed once and written; the ids of rejected ones are written apart."""
    out = new_work_dir(spark, "order-documents")
    parsed = landed(orders.parsed_order_documents(read_table(spark, folder, "order_documents")), f"{out}/parsed")
    landed(orders.rejected_order_documents(parsed), f"{out}/set_aside")
    return parsed


def run_explode_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per accepted order document and order id."""
    return orders.explode_order_documents(_parsed_orders(spark, folder))


def run_order_total_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted order document: orders, total and report line."""
    return orders.order_total_report(_parsed_orders(spark, folder))


def run_order_grand_total(spark: SparkSession, folder: str) -> DataFrame:
    """One total over all accepted order documents."""
    return orders.order_grand_total(_parsed_orders(spark, folder))


# DuckDB statement of day_activity_labels: weekday name and weekend flag of received_at
# as written, and the task of that day's row in day_activities.
DAY_ACTIVITY_LABELS_SQL = """SELECT d.doc_id, lower(dayname(d.received_at)) AS day_name,
  isodow(d.received_at) >= 6 AS is_weekend,
  CASE WHEN a.day_name IS NULL THEN NULL
       ELSE (CASE WHEN a.is_weekday THEN 'weekday_activities.' ELSE 'weekend_activities.' END)
            || replace(a.activity, ' ', '_') END AS task
FROM order_documents d
LEFT JOIN day_activities a ON a.day_name = lower(dayname(d.received_at))"""


def run_day_activity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each order document labelled with its day name, weekend flag and task."""
    return orders.day_activity_labels(read_table(spark, folder, "order_documents"),
                                      read_table(spark, folder, "day_activities"))
