"""Helpers for building small test DataFrames and comparing results as multisets."""

import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema

from rollkeeper import schemas

TABLE_SCHEMAS = {
    "member_feed": schemas.FEED_SCHEMA,
    "feed_backlog": schemas.BACKLOG_SCHEMA,
    "status_current": schemas.STATUS_SCHEMA,
    "status_history": schemas.STATUS_SCHEMA,
    "status_writes": schemas.WRITE_SCHEMA,
    "sponsor_runs": schemas.RUN_ARGUMENTS_SCHEMA,
    "feed_csv_lines": schemas.LINE_SCHEMA,
    "feed_json_lines": schemas.LINE_SCHEMA,
}
SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "INTEGER": "int"}

RUN_TIME = datetime(2024, 1, 1)


def arrow_table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def feed_record(platform_id, flag, sponsor_id="s1", **values):
    """Build a feed record, with `delivered_by` defaulting to `sponsor_id`."""
    key = {"platform_id": platform_id, "sponsor_id": sponsor_id}
    return {**key, "is_terminated": flag, "delivered_by": sponsor_id, **values}


def status_row(platform_id, status, time=None, sponsor_id="s1", **values):
    """Build a row for the current table, the history table or the write queue."""
    return {
        "platform_id": platform_id,
        "sponsor_id": sponsor_id,
        "status": status,
        "transaction_date": time,
        **values,
    }


def make_feed_df(spark, *records):
    return make_df(spark, schemas.FEED_SCHEMA, list(records))


def make_status_df(spark, *rows):
    return make_df(spark, schemas.STATUS_SCHEMA, list(rows))


def make_writes_df(spark, *rows):
    return make_df(spark, schemas.WRITE_SCHEMA, list(rows))


def row_multiset(df, *columns):
    """Collect a DataFrame's rows into a Counter, optionally selecting only the given columns."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_rows(df, *expected):
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    actual = row_multiset(df)
    assert actual == Counter(
        expected
    ), f"surplus: {actual - Counter(expected)}, lacking: {Counter(expected) - actual}"


def status_by_id(df):
    pairs = df.select("platform_id", "status").collect()
    assert len(dict(pairs)) == len(pairs), "a member has several rows"
    return dict(pairs)


def fail_first_attempt(df):
    """Wrap a DataFrame so that every task reading it fails on its first attempt, after yielding its last row."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A failure that is made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def with_scan_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts its completed scans."""
    scan_count = df.sparkSession.sparkContext.accumulator(0)

    def count_scan(batches):
        yield from batches
        scan_count.add(1)

    return df.coalesce(1).mapInArrow(count_scan, df.schema), scan_count


def plan_text(df):
    """Return the physical plan as text, without truncated metadata."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        with redirect_stdout(StringIO()) as stdout:
            df.select("*").explain()
    return stdout.getvalue()


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_rows(data_dir, table_name):
    """Read a Parquet table from `data_dir` as a list of dicts, without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    """Run SQL in DuckDB on the tables in `data_dir` and return the (column, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.sql(statement)
        spark_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(df, data_dir, statement):
    """Assert that a DataFrame matches the SQL result's columns, types and rows, with a tolerance for doubles."""
    dtypes, expected = run_sql(data_dir, statement)
    assert df.dtypes == dtypes
    actual = df.collect()

    def get_row_key(row):
        return tuple(
            value for value, (_, dtype) in zip(row, dtypes) if dtype != "double"
        )

    actual_keys = Counter(map(get_row_key, actual))
    expected_keys = Counter(map(get_row_key, expected))
    extra = list((actual_keys - expected_keys).items())[:5]
    missing = list((expected_keys - actual_keys).items())[:5]
    assert not extra and not missing, f"surplus rows: {extra}\nlacking rows: {missing}"

    expected_by_key = {get_row_key(row): row for row in expected}
    for row in actual:
        for value, expected_value in zip(row, expected_by_key[get_row_key(row)]):
            assert value == expected_value or math.isclose(
                value, expected_value, rel_tol=1e-9, abs_tol=1e-12
            ), row
