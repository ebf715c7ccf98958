"""Order documents (JSON objects of order id to amount) and day-of-week labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.functions import day_name, is_weekend
from stationlab.functions.dates import DAY_NAMES
from stationlab.functions.jsonvals import parse_order_items

REPORT_PREFIX = "Total order value is: "


def parsed_order_documents(docs: DataFrame) -> DataFrame:
    """Each document with its items; ``items`` is NULL for a rejected document."""
    return docs.select("doc_id", parse_order_items(F.col("body")).alias("items"))


def rejected_order_documents(parsed: DataFrame) -> DataFrame:
    """Documents set aside: NULL body, not one complete JSON object, or a non-numeric value."""
    return parsed.filter(F.col("items").isNull()).select("doc_id")


def explode_order_documents(parsed: DataFrame) -> DataFrame:
    """One row per accepted document and distinct order id, with its (last) amount."""
    return parsed.filter(F.col("items").isNotNull()).select(
        "doc_id", F.inline("items"))


def report_line(total) -> F.Column:
    """'Total order value is: ' and the total with two decimals, halves rounded away from zero."""
    # format_number groups thousands with commas; the report writes plain digits.
    return F.concat(F.lit(REPORT_PREFIX), F.replace(F.format_number(F.round(total, 2), 2), F.lit(","), F.lit("")))


def order_total_report(parsed: DataFrame) -> DataFrame:
    """Per accepted document: distinct orders, their total (0 when empty) and the report line."""
    p = parsed.filter(F.col("items").isNotNull())
    total = F.aggregate(F.col("items"), F.lit(0.0), lambda acc, x: acc + x["amount"])
    return p.select("doc_id", F.size("items").cast("int").alias("n_orders"), total.alias("total")).select(
        "doc_id", "n_orders", "total", report_line(F.col("total")).alias("report"))


def order_grand_total(parsed: DataFrame) -> DataFrame:
    """One row: accepted documents, exploded orders, their total and its report line."""
    p = parsed.filter(F.col("items").isNotNull())
    per_doc = p.select(F.size("items").alias("n"),
                       F.aggregate(F.col("items"), F.lit(0.0), lambda acc, x: acc + x["amount"]).alias("t"))
    agg = per_doc.agg(F.count(F.lit(1)).alias("n_documents"),
                      F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_orders"),
                      F.coalesce(F.sum("t"), F.lit(0.0)).alias("total"))
    return agg.select("n_documents", "n_orders", "total", report_line(F.col("total")).alias("report"))


def day_activity_labels(docs: DataFrame, days: DataFrame) -> DataFrame:
    """Label each document with its weekday name, weekend flag and the day's activity task.

    The day table is first restricted to the seven valid day names; with day names
    unique that is at most seven rows, so broadcasting it is bounded.
    """
    valid_days = days.filter(F.col("day_name").isin(*DAY_NAMES)).select(
        "day_name",
        F.concat(F.when(F.col("is_weekday"), F.lit("weekday_activities."))
                 .otherwise(F.lit("weekend_activities.")),
                 F.replace(F.col("activity"), F.lit(" "), F.lit("_"))).alias("task"))
    labelled = docs.select("doc_id", day_name("received_at").alias("day_name"),
                           is_weekend("received_at").alias("is_weekend"))
    return labelled.join(F.broadcast(valid_days), "day_name", "left").select(
        "doc_id", "day_name", "is_weekend", "task")
