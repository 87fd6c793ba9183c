import math
import os

import duckdb
from decimal import Decimal
import pytest

from fleetpulse.session import build_session

TABLES = ["snapshots", "db_instances", "stat_values", "system_events", "iostat_detail",
          "sqlstats", "workload_reports", "stays", "stay_services", "stay_overrides",
          "services", "tariffs", "backup_files", "data_file_usage", "nfs_samples", "collected_lines"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="fleetpulse-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir):
    return f"{data_dir}/odd"


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``root`` registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(v)
    return v


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, con_result):
    """Compare a Spark DataFrame with a DuckDB result (``con.execute(sql)``) as bags of rows."""
    names = [d[0] for d in con_result.description]
    expected = _sorted([tuple(_norm(v) for v in r) for r in con_result.fetchall()])
    assert names == spark_df.columns, (names, spark_df.columns)
    got = _sorted([tuple(_norm(v) for v in r) for r in spark_df.collect()])
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for rg, re_ in zip(got, expected):
        assert all(same_value(x, y) for x, y in zip(rg, re_)), (rg, re_)
