"""Helpers shared by the tests."""

import contextlib
import datetime
import io
import math
import os
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetrail.queries.inputs import with_clause_sql
from pagetrail.sources import schemas


def data_dir(name: str) -> str:
    """Return the path to a sample dataset, or skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def reference_cleaned_rows(folder: str, table: str, columns: str) -> list[tuple]:
    """Select columns from a cleaned table defined by ``with_clause_sql``, using DuckDB instead of Spark."""
    return as_rows(
        run_sql(f"{with_clause_sql(table)} SELECT {columns} FROM {table}", folder)
    )


def labels_by_page(folder: str, condition: str = "true") -> dict[str, str]:
    """Return the editor-assigned topic labels, keyed by page ID."""
    return dict(
        as_rows(
            run_sql(f"SELECT id, topic FROM article_labels WHERE {condition}", folder)
        )
    )


def split_tokens(text: str) -> list[str]:
    """Tokenise text in pure Python, as a reference for the Spark implementation."""
    tokens = re.split("[ \t\n\x0b\f\r]", text.lower())
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def write_lines(path: Path, lines: Iterable[str]) -> None:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(df),
    )


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema. Naive timestamps are treated as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame that has size statistics, as a stored table would."""
    return spark.createDataFrame(arrow_table(rows, schema))


def write_tables(
    spark: SparkSession, tables: dict[str, list[tuple]], folder: Path
) -> str:
    """Write each table to ``folder`` as Parquet, using its standard schema."""
    for name, rows in tables.items():
        frame(spark, rows, schemas.TABLE_SCHEMAS[name]).coalesce(2).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def edge_frame(spark: SparkSession, links: list[tuple]) -> DataFrame:
    """Create a DataFrame of silver edges from ``(source, target)`` or ``(source, target, n)`` tuples."""
    rows = [
        (
            str(src),
            str(dst),
            str(n[0] if n else 1),
            f"Page_{src}",
            f"Page_{dst}",
            "link",
        )
        for src, dst, *n in links
    ]
    return frame(spark, rows, schemas.CLICKS_SCHEMA)


def report(
    record_id: int,
    day: int,
    n: str = "1",
    target: str | None = "2",
    hours_late: int | None = 0,
) -> tuple:
    """Build a click feed row received on ``day`` of March 2025. The event time is null if ``hours_late`` is None."""
    received_at = datetime.datetime(2025, 3, day)
    event_time = (
        None
        if hours_late is None
        else received_at - datetime.timedelta(hours=hours_late)
    )
    return record_id, event_time, received_at, "1", target, n, "A", "B", "link"


def revision(revision_id: int, page_id: str, day: int, text: str | None) -> tuple:
    """Build a revision row for an edit on ``day`` of March 2025, or a deletion if ``text`` is None."""
    edited_at = datetime.datetime(2025, 3, day)
    return (
        revision_id,
        edited_at,
        edited_at,
        page_id,
        text,
        None if text is None else "T",
        text is None,
    )


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*_) -> None:
    raise SimulatedCrash


def as_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timezone-aware timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def assert_rows(
    actual: DataFrame | pa.Table, expected, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within a relative tolerance."""

    def sort_rows(rows) -> list[tuple]:
        return sorted(
            rows,
            key=lambda row: (
                repr([v for v in row if not isinstance(v, float)]),
                repr(row),
            ),
        )

    actual_rows = sort_rows(as_rows(actual))
    expected_rows = sort_rows(map(tuple, expected))
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} / {expected_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_float = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=tolerance) if both_float else a == b
            ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the reference SQL result."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field.name} is {actual_field.type}, not {expected_field.type}"
    assert_rows(actual, as_rows(expected))
