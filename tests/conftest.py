"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB connection."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("world_rankings", "college_admissions", "college_data", "applicant_scores", "applicant_outcomes")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or of the odd-rows copy (``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("collegeflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``scale`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = data_dir(scale)
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(value):
    """Comparable form of a cell: NaN as text, decimals as floats, naive UTC timestamps, tuples."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_sort_key)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), sorted((tuple(normalise(v) for v in r) for r in rel.fetchall()), key=_sort_key)


def close_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> bool:
    """Row multisets equal, floats compared with a relative tolerance."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-12):
                    return False
            elif x != y:
                return False
    return True
