"""Helpers for building project tables from Python rows and comparing results."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorframe.schemas import CHANNELS, TABLE_SCHEMAS

START = datetime(2026, 3, 2)


def day(offset):
    return START + timedelta(days=offset)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or partial dicts. ``schema`` is a project table name or a DDL string."""
    fields = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(fields.names, r)) for r in rows], fields
    )


def make_dataframe(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema)),
    )


def append_rows(data_dir, table_name, rows):
    """Append rows to a table in ``data_dir`` as a new Parquet part file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(table, table_dir / "_pending", row_group_size=20_000)
    (table_dir / "_pending").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def load_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def make_feed_rows(recording_key, signals, positions=None, received_at=START):
    """Build rows that fit both feed schemas. ``signals`` has shape (sample, channel)."""
    positions = range(len(signals)) if positions is None else positions
    return [
        {
            **dict(zip(("subject_id", "activity", "record_id"), recording_key)),
            **dict(zip(CHANNELS, values)),
            "sample_idx": position,
            "sampled_at": received_at + timedelta(milliseconds=5 * i - 1000),
            "received_at": received_at + timedelta(seconds=i // 200),
        }
        for i, (position, values) in enumerate(
            zip(positions, np.asarray(signals).tolist(), strict=True)
        )
    ]


def make_file_rows(contents, modified_at=START):
    """Build ``recording_files`` rows from a mapping of path to content."""
    return [
        (
            path,
            path.split("/")[0] if "/" in path else None,
            modified_at,
            len(content),
            content,
        )
        for path, content in contents.items()
    ]


def write_files(root, rows):
    """Write ``recording_files`` rows to disk as files under ``root``."""
    for path, _, modified_at, _, content in rows:
        file = Path(root, path)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        os.utime(file, (0, modified_at.replace(tzinfo=UTC).timestamp()))


def channels_by_key(rows, key_cols):
    return {
        tuple(row[name] for name in key_cols): [row[name] for name in CHANNELS]
        for row in rows
    }


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual, expected, tolerance=1e-9):
    """Assert that columns, types and rows match, ignoring row order. Null and NaN are treated as distinct."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        f.name
        for f in actual.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_list(f.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if name in exact_cols:
            mismatches = (
                []
                if col.equals(expected_col)
                else [i for i, (a, b) in enumerate(zip(col, expected_col)) if a != b]
            )
            assert not mismatches, [
                table.select(exact_cols).take(mismatches[:2]).to_pylist()
                for table in (actual, expected)
            ]
            continue
        if pa.types.is_list(col.type):
            assert col.value_lengths().equals(
                expected_col.value_lengths()
            ), f"lengths of {name}"
            col, expected_col = col.flatten(), expected_col.flatten()
        assert col.is_null().equals(expected_col.is_null()), f"nulls of {name}"
        arrays = (array.fill_null(0).to_numpy() for array in (col, expected_col))
        np.testing.assert_allclose(
            *arrays, rtol=tolerance, atol=tolerance, err_msg=name
        )
