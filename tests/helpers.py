"""Helpers for building test inputs and comparing results."""

import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from itertools import count
from operator import itemgetter
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.sources.tables import SCHEMAS, create_local_df


def create_table_df(
    spark: SparkSession, name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from records using a raw table's schema. Missing columns are null."""
    return create_local_df(spark, list(records), SCHEMAS[name])


def assert_maps(
    spark: SparkSession, column: Column, cases: Mapping, data_type: str = "string"
) -> None:
    """Assert that an expression on the `value` column maps each key of `cases` to its expected value."""
    input_df = create_local_df(
        spark, [{"value": value} for value in cases], f"value {data_type}"
    )
    assert dict(input_df.select("value", column).collect()) == cases


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_has_records(df: DataFrame, records: Iterable[Mapping]) -> None:
    """Assert that the DataFrame's rows match `records`, ignoring extra fields in the records."""
    assert_same_rows(df.collect(), map(itemgetter(*df.columns), records))


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_csv_records(csv_dir: Path) -> list[dict]:
    """Read records from a directory of UTF-8 CSV files with headers, in filename order."""
    texts = (path.read_text("utf-8") for path in sorted(csv_dir.glob("*.csv")))
    return [record for text in texts for record in csv.DictReader(io.StringIO(text))]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


@contextmanager
def stopping_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Simulate a crash just before the given call to `owner.name` and assert that the block raises."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise InterruptedError("stopped for the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, fail_on_nth_call), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else str(value)
        for value in row
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-13)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted
