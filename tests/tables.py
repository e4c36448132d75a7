"""Helpers for writing small input tables and comparing results."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pixelweir.sources.tables import SCHEMAS, get_table_path
from tests.brute_force import parse_image

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<smallint>": pa.list_(pa.int16()),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after a fixed base time aligned to a five-second window."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in fields}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all input tables as Parquet, creating empty tables for those not provided."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            get_table_path(folder, name),
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, name)).to_pylist()


def read_valid_labels(data_dir: str, split: str) -> dict[int, int]:
    """Return labels by record ID for the records in a split that have a valid label and image."""
    labelled_rows = (
        row
        for row in read_table_rows(data_dir, "image_records")
        if row["label"] is not None and row["label"] >= 0
    )
    return {
        row["record_id"]: row["label"]
        for row in labelled_rows
        if row["split"] == split and parse_image(row) is not None
    }


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if "double" in str(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [str(row[name]) for name in exact_columns],
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert [actual_row[name] for name in exact_columns] == [
            expected_row[name] for name in exact_columns
        ]
        for name in float_columns:
            assert (actual_row[name] is None) == (expected_row[name] is None)
            if expected_row[name] is not None:
                np.testing.assert_allclose(
                    actual_row[name],
                    expected_row[name],
                    rtol=1e-9,
                    atol=1e-12,
                    equal_nan=False,
                )
