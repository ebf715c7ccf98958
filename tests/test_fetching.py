"""Downloads with the network replaced: success, failures, retries, resuming, and the whole job."""

from __future__ import annotations

import glob
import zipfile
from stationlab.sources import fetch

URL = "http://files.example/a.csv"


def network(pages: dict, breaks_at: int | None = None, busy: int = 0, version: str | None = "v1"):
    """An opener that serves `pages`, first answers `busy` times 503, and breaks off one body."""
    asked = []

    def opener(request, timeout):
        import io
        import urllib.error
        from email.message import Message

        asked.append(dict(request.header_items()))
        if len(asked) <= busy:
            raise urllib.error.HTTPError(request.full_url, 503, "Busy", Message(), None)
        if request.full_url not in pages:
            raise urllib.error.HTTPError(request.full_url, 404, "Not Found", Message(), None)

        class Reply(io.BytesIO):
            status, headers = 200, Message()

        body, start = pages[request.full_url], asked[-1].get("Range")
        if start:
            body = body[int(start[6:-1]):]
            Reply.status = 206
        Reply.headers["Content-Length"] = str(len(body))
        if version:
            Reply.headers["ETag"] = version
        return Reply(body[:breaks_at] if breaks_at and len(asked) == busy + 1 else body)

    return opener, asked


def test_one_download():
    body = bytes(range(256)) * 20
    opener, _ = network({URL: body})
    assert fetch.fetch_one(URL, opener=opener) == (200, None, body)
    assert fetch.fetch_one(URL + "x", opener=opener) == (404, "HTTP 404 Not Found", None)
    opener, asked = network({URL: body}, busy=2)
    assert fetch.fetch_one(URL, backoff=0, opener=opener) == (200, None, body) and len(asked) == 3
    opener, asked = network({URL: body}, busy=3)
    assert fetch.fetch_one(URL, backoff=0, opener=opener) == (503, "HTTP 503 Busy", None) and len(asked) == 3


def test_a_broken_download_is_resumed_only_within_one_version():
    body = bytes(range(256)) * 20
    opener, asked = network({URL: body}, breaks_at=1000)
    assert fetch.fetch_one(URL, backoff=0, opener=opener) == (200, None, body)
    assert [a.get("Range") for a in asked] == [None, "bytes=1000-"] and asked[1]["If-range"] == "v1"
    opener, asked = network({URL: body}, breaks_at=1000, version=None)
    assert fetch.fetch_one(URL, backoff=0, opener=opener) == (200, None, body)
    assert [a.get("Range") for a in asked] == [None, None]


def test_bodies_leave_a_task_in_bounded_portions(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(fetch, "HELD_BYTES", 1000)
    urls = [f"{URL}{k}" for k in range(10)]
    opener, _ = network({u: b"x" * 400 for u in urls})
    portions = list(fetch._fetcher(opener=opener)([pd.DataFrame({"url": urls})]))
    assert [len(p) for p in portions] == [3, 3, 3, 1]
