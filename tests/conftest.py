"""Shared fixtures: one local Spark session, the test-data folders, and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest

from stationlab.session import build_session

TABLES = ("observations", "station_files", "archives", "index_pages", "run_requests",
          "order_documents", "day_activities")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="stationlab-test-")
    session = build_session("local[*]", shuffle_partitions=8, checkpoint_dir=ckpt)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture
def tmp_out(spark) -> str:
    """A fresh output folder under the session's checkpoint folder."""
    from stationlab.session import new_work_dir

    return new_work_dir(spark, "test")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(df: pd.DataFrame, digits: int = 6) -> pd.DataFrame:
    """Rows as sorted text, floats rounded, NULLs unified, for order-free comparison."""
    out = df.copy()
    for c in out.columns:
        if out[c].dtype.kind == "f":
            out[c] = out[c].round(digits)
        if str(out[c].dtype).startswith("datetime"):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    out = out.astype(object).where(out.notna(), None).astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    assert list(got.columns) == list(expected.columns)
    a, b = normalise(got, digits), normalise(expected[got.columns], digits)
    assert len(a) == len(b)
    diff = a.merge(b, how="outer", indicator=True)
    assert (diff["_merge"] == "both").all(), diff[diff["_merge"] != "both"].head(10).to_string()
