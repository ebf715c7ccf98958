"""Exact JSON reading of small documents, batched through Arrow.

Spark's JSON reader cannot tell a quoted number from a bare one, and with its default
settings it rejects an object that repeats a key. Trigger configurations and order
documents need both distinctions, so these two helpers parse each document with
Python's json module inside a pandas UDF; everything around them stays in Spark.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONF_KEYS = ["url", "year", "num_files", "archive_dir", "archive_path", "req_fields"]

_VALUE = T.StructType([
    T.StructField("kind", T.StringType()),   # missing, null, int, float, string, bool, other
    T.StructField("text", T.StringType()),   # the value as text (strings unquoted)
])

CONF_SCHEMA = T.StructType(
    [T.StructField("is_object", T.BooleanType())] + [T.StructField(k, _VALUE) for k in CONF_KEYS])


def _kind(v) -> tuple[str, str | None]:
    if v is None:
        return "null", None
    if isinstance(v, bool):
        return "bool", str(v).lower()
    if isinstance(v, int):
        return "int", str(v)
    if isinstance(v, float):
        return "float", repr(v)
    if isinstance(v, str):
        return "string", v
    return "other", json.dumps(v)


class _Pairs(list):
    """The (key, value) pairs of one parsed JSON object, in document order."""


def _parse_object(text):
    """The JSON object as a list of (key, value) pairs in order, or None if not one object."""
    if text is None:
        return None
    try:
        pairs = json.loads(text, object_pairs_hook=_Pairs)
    except (ValueError, RecursionError):
        return None
    return pairs if isinstance(pairs, _Pairs) else None


@F.pandas_udf(CONF_SCHEMA)
def parse_conf(conf: pd.Series) -> pd.DataFrame:
    """Parse a trigger configuration: is it one JSON object, and each known key's kind and text."""
    out = {k: [] for k in ["is_object"] + CONF_KEYS}
    for text in conf:
        if text is None:
            out["is_object"].append(True)
            for k in CONF_KEYS:
                out[k].append({"kind": "missing", "text": None})
            continue
        pairs = _parse_object(text)
        out["is_object"].append(pairs is not None)
        values = dict(pairs) if pairs is not None else {}
        for k in CONF_KEYS:
            if k in values:
                kind, v = _kind(values[k])
                out[k].append({"kind": kind, "text": v})
            else:
                out[k].append({"kind": "missing", "text": None})
    return pd.DataFrame(out)


def _is_finite(v: int | float) -> bool:
    """Whether the number fits in a double."""
    try:
        return math.isfinite(v)
    except OverflowError:
        return False


ORDER_ITEMS = T.ArrayType(T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("amount", T.DoubleType())]))


@F.pandas_udf(ORDER_ITEMS)
def parse_order_items(body: pd.Series) -> pd.Series:
    """An order document's (order id, amount) items, or NULL when the document is rejected.

    Accepted: one complete JSON object whose values are all JSON numbers (a quoted
    amount rejects the document). A key repeated in the object keeps its last value,
    at the place of its first appearance.
    """
    result = []
    for text in body:
        pairs = _parse_object(text)
        if pairs is None or not all(
                isinstance(v, (int, float)) and not isinstance(v, bool) and _is_finite(v)
                for _, v in pairs):
            result.append(None)
            continue
        merged = dict(pairs)
        result.append([{"order_id": k, "amount": float(v)} for k, v in merged.items()])
    return pd.Series(result, dtype=object)
