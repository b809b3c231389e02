"""Shared fixtures: one local Spark session, the input folders, and DuckDB
connections with the input tables registered as views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from matchflow.session import build_session

TABLES = ["match_history", "match_messages", "result_pages", "fixture_requests"]


def data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("matchflow-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="matchflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_folder("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _plain(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 9)
    if isinstance(v, int):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _plain(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        text = v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
        return text[:10] if text.endswith(" 00:00:00") else text
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return str([_plain(x) for x in (v.tolist() if hasattr(v, "tolist") else v)])
    return str(v)


def rows(frame: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples of plain values, comparable across engines."""
    out = [tuple(_plain(v) for v in r) for r in frame.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, "" if x is None else str(x)) for x in r))


def assert_same(spark_frame, sql: str, folder: str, drop: tuple[str, ...] = ()) -> None:
    """A Spark result equals the DuckDB result of ``sql`` over ``folder``'s tables."""
    ours = spark_frame.toPandas()
    theirs = duck(folder).sql(sql).df()
    for c in drop:
        ours, theirs = ours.drop(columns=c), theirs.drop(columns=c)
    assert list(ours.columns) == list(theirs.columns)
    assert len(ours) == len(theirs)
    a, b = rows(ours), rows(theirs)
    if a != b:
        missing = set(b) - set(a)
        extra = set(a) - set(b)
        raise AssertionError(f"differs: {len(extra)} extra, e.g. {sorted(map(str, extra))[:3]}; "
                             f"{len(missing)} missing, e.g. {sorted(map(str, missing))[:3]}")
