"""Helpers for building small test exports and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sirengrid import sql_twins
from sirengrid.sources.files import Files
from sirengrid.sources.schemas import EXPORT_SCHEMAS

SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def build_export_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the export's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(EXPORT_SCHEMAS[name]))


def write_exports(
    folder: Path, feeds: Iterable[str] = (), **tables: Iterable[dict]
) -> str:
    """Write each export as Parquet (empty by default); `feeds` become empty source directories."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in EXPORT_SCHEMAS:
        if name in feeds:
            (folder / f"{name}.parquet").mkdir()
        else:
            pq.write_table(
                build_export_table(name, tables.get(name, ())),
                folder / f"{name}.parquet",
            )
    return str(folder)


def write_feed_file(data_dir: str, feed: str, rows: Iterable[dict]) -> None:
    """Add one file to a feed atomically, as a running streaming query requires."""
    feed_dir = Path(data_dir, f"{feed}.parquet")
    temp_path = Path(data_dir, "delivery")
    pq.write_table(build_export_table(feed, rows), temp_path)
    temp_path.rename(feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


@contextmanager
def stop_before_note(name: str) -> Iterator[None]:
    """Fail the enclosed job after a unit of work, just before it writes commit marker `name`."""
    original_commit = Files.commit_note

    def commit_or_fail(files: Files, path: str, note: dict) -> None:
        if path.endswith(f"/{name}.json"):
            raise SimulatedFailure(f"stopped before {name}")
        original_commit(files, path, note)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(Files, "commit_note", commit_or_fail)
        yield


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each export in `data_dir`."""
    connection = duckdb.connect()
    for name in EXPORT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(name)
    return connection


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named reference SQL query in DuckDB and return its result."""
    return connect_duckdb(data_dir).execute(sql_twins.build_query(name)).df()


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        exact_first = sorted(value, key=lambda item: isinstance(item, (float, list)))
        return tuple(map(_sort_key, exact_first))
    return (
        type(value).__name__,
        round(value, 6) if isinstance(value, float) else repr(value),
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 float tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected, strict=False) if not _is_close(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; actual and expected: {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_reference(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the reference SQL query."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql_twins.build_query(name))
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(result_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of every operator."""
    explain_string = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain_string(df._jdf.queryExecution(), "formatted")


def count_largest_sort_rows(df: DataFrame) -> int:
    """Execute `df` and return the input row count of the largest sort in its plan."""

    def walk_plan(node) -> Iterator:
        yield node
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    def get_row_count(node) -> int:
        metrics = (
            operator.metrics().get("numOutputRows") for operator in walk_plan(node)
        )
        return next(metric.get().value() for metric in metrics if metric.isDefined())

    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan()
    return max(
        (get_row_count(node) for node in walk_plan(plan) if node.nodeName() == "Sort"),
        default=0,
    )


def read_report(out_dir: Path | str, name: str) -> dict:
    return json.loads(Path(out_dir, "reports", f"{name}.json").read_text())


def read_csv_folder(folder: Path) -> pd.DataFrame:
    """Read a directory of CSV files with pandas, in filename order."""
    return pd.concat(map(pd.read_csv, sorted(folder.glob("*.csv"))), ignore_index=True)


def get_data_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every data file under `folder`, keyed by path."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config values."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
