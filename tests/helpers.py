"""Helpers for loading tables into Python and comparing results."""

import itertools
import math
from contextlib import contextmanager
from datetime import datetime, timezone
from unittest import mock

import duckdb
import numpy as np
import pyarrow.parquet as pq

from plaintlake.queries.inputs import TABLES
from plaintlake.session import session_settings
from plaintlake.sources.table import Table


def at(text):
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def read_parquet_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def create_df(spark, schema, rows):
    """Create a DataFrame with the given table ``schema`` from dictionaries. Missing columns are null."""
    return spark.createDataFrame(
        [tuple(row.get(column) for column in schema.columns) for row in rows],
        schema.ddl,
    )


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(statement).to_arrow_table()


def many_small_tasks(spark, batch_rows=7):
    """Make tiny inputs behave like large ones: many partitions, many Arrow batches, no automatic broadcast."""
    return session_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        },
    )


def assert_same_rows(actual, expected):
    """Assert that rows and column order match, ignoring row order and small floating-point differences."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    expected = expected if isinstance(expected, list) else collect_rows(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(left) == list(right)
        assert all(
            _values_equal(left[name], right[name]) for name in left
        ), f"\n{str(left)[:1500]}\n{str(right)[:1500]}"
    assert len(actual) == len(expected)


def _sort_key(row):
    def format_value(value):
        if isinstance(value, float):
            return f"{value + 0.0:.5e}"
        return str(value.timestamp()) if isinstance(value, datetime) else repr(value)

    return [
        format_value(value)
        for value in row.values()
        if not isinstance(value, (list, np.ndarray))
    ]


def _values_equal(actual, expected):
    if isinstance(actual, list):
        return len(actual) == len(expected) and np.allclose(
            actual, expected, rtol=0, atol=2e-7
        )
    if None not in (actual, expected) and (
        isinstance(actual, float) or isinstance(expected, float)
    ):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


class SimulatedCrash(BaseException):
    """Simulate a process crash, bypassing any cleanup in ``except Exception`` blocks."""


@contextmanager
def failing_commit(n, error_type=SimulatedCrash, after=False):
    """Fail the ``n``-th table commit from now: once its data is written or, with ``after``, once it is committed."""
    commit = Table._commit
    call_counter = itertools.count(1)

    def commit_or_fail(*args):
        if next(call_counter) != n:
            return commit(*args)
        if after:
            commit(*args)
        raise error_type("simulated failure")

    with mock.patch.object(Table, "_commit", commit_or_fail):
        yield
