"""Downloading urls as a distributed job.

A url table is spread over ``partitions`` tasks (the download concurrency) and each task
fetches its urls with ``urllib`` inside ``mapInPandas``: no shell, an allow-list of url
schemes, a timeout and bounded retries. Bodies leave the task once they reach a bounded size. Every url gives one row with its body or the
failure, so nothing is dropped. Fetching is a side effect Spark would repeat on every
action, so callers land the result as a table once (see :func:`land_fetches`).
"""

from __future__ import annotations

import http.client
import socket
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALLOWED_SCHEMES = ("http://", "https://")
CHUNK_BYTES = 1 << 20
HELD_BYTES = 32 << 20  # bodies a task gathers before it hands them on

FETCH_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("error", T.StringType()),
    T.StructField("content", T.BinaryType()),
])


def fetch_one(url: str, timeout: float = 30.0, retries: int = 2, backoff: float = 1.0,
              opener: Callable = urllib.request.urlopen):
    """(status, error, body) for one url; a failure after the retries is reported, not raised.

    A download that breaks off is resumed where it stopped if the server names the file's version.
    """
    if url is None or not url.lower().startswith(ALLOWED_SCHEMES):
        return None, "url scheme not allowed", None
    body, version, last_err = bytearray(), None, None
    for attempt in range(retries + 1):
        resume = {"Range": f"bytes={len(body)}-", "If-Range": version} if body and version else {}
        try:
            with opener(urllib.request.Request(url, headers=resume), timeout=timeout) as resp:
                status = getattr(resp, "status", None) or 200
                if status != 206 or not resume:
                    body.clear()
                version = resp.headers.get("ETag")
                length = resp.headers.get("Content-Length")
                whole = len(body) + int(length) if length else None
                while chunk := resp.read(CHUNK_BYTES):
                    body += chunk
                if whole is not None and len(body) < whole:
                    raise http.client.IncompleteRead(b"", whole - len(body))
                status = 200 if resume and status == 206 else int(status)
                return status, None if status == 200 else f"HTTP {status}", bytes(body)
        except urllib.error.HTTPError as exc:
            if exc.code < 500:
                return int(exc.code), f"HTTP {exc.code} {exc.reason}", None
            last_err = (int(exc.code), f"HTTP {exc.code} {exc.reason}")
        except urllib.error.URLError as exc:
            last_err = (None, f"URLError: {exc.reason}")
            if isinstance(exc.reason, (socket.gaierror, FileNotFoundError, PermissionError)):
                break
        except Exception as exc:
            last_err = (None, f"{type(exc).__name__}: {exc}")
        if attempt < retries:
            time.sleep(backoff * (2 ** attempt))
    return last_err[0], last_err[1], None


def _fetcher(**options):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0

        def fetched() -> pd.DataFrame:
            return pd.DataFrame(rows, columns=[f.name for f in FETCH_SCHEMA.fields]).astype({"http_status": "Int32"})

        for pdf in batches:
            for url in pdf["url"]:
                status, err, body = fetch_one(url, **options)
                rows.append((url, datetime.now(), status, err, body))
                held += len(body or b"")
                if held >= HELD_BYTES:
                    yield fetched()
                    rows, held = [], 0
        yield fetched()

    return fetch


def fetch_urls(urls: DataFrame, partitions: int = 8, per_host: int = 8, **options) -> DataFrame:
    """One row per distinct url: fetch time, HTTP status (NULL without a response), error, body.

    A host's urls are dealt to `per_host` tasks at most, and a task has one request open, which bounds
    the requests that a host sees at once. `options` go to :func:`fetch_one`.
    """
    host = F.regexp_extract(F.lower("url"), "^https?://([^/?#]+)", 1)
    return (urls.select("url").distinct()
            .repartition(partitions, host, F.pmod(F.xxhash64("url"), F.lit(per_host)))
            .mapInPandas(_fetcher(**options), FETCH_SCHEMA))


def land_fetches(fetched: DataFrame, path: str) -> DataFrame:
    """Write fetched rows once as Parquet and return the landed table, so no action refetches."""
    fetched.write.mode("overwrite").parquet(path)
    return fetched.sparkSession.read.parquet(path)
