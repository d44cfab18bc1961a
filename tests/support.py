"""Shared test helpers."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from itertools import cycle, islice
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordcast.sources.tables import SCHEMAS, table_path

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

# Columns read only by the corpus export, and the values they cycle through.
_FILLER_VALUES = {
    "yearly_ngrams": {"page_count": [2, None, -1, 7], "volume_count": [1, 0, None]}
}
_TO_HEBREW = {ord("a") + offset: 0x05D0 + offset for offset in range(26)}


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def hebrew(text: str | None) -> str | None:
    """Map the letters a to z to the first 26 Hebrew letters, preserving sort order."""
    return text and text.translate(_TO_HEBREW)


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write the input tables as Parquet and return the data directory. Tables not passed in are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        schema = ", ".join(f"{column} {dtype}" for column, dtype in columns.items())
        table = create_arrow_table(rows.get(name, []), schema)
        for column, values in _FILLER_VALUES.get(name, {}).items():
            table = table.append_column(
                column, pa.array(islice(cycle(values), len(table)), pa.int64())
            )
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return to_tuples(
        pq.read_table(table_path(data_dir, name), columns=list(SCHEMAS[name]))
    )


def yearly(
    *weighted_ngrams: tuple[str, int], year: int = 2000, delivery: int = 1
) -> list[tuple]:
    """Build `yearly_ngrams` rows from (n-gram, weight) pairs, mapping the letters a to z to Hebrew."""
    return [
        (*[*hebrew(ngram).split(), None, None][:3], year, weight, delivery)
        for ngram, weight in weighted_ngrams
    ]


def create_corpus_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(
        spark,
        rows,
        ", ".join(
            f"{column} {dtype}" for column, dtype in SCHEMAS["yearly_ngrams"].items()
        ),
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def get_file_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in directory.rglob("*")
        if path.is_file()
    }


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps as naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing doubles with a relative tolerance."""

    def sort_key(row: Sequence) -> tuple:
        return [str(v) for v in row if not isinstance(v, float)], [
            v for v in row if isinstance(v, float)
        ]

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-13)
        return left == right

    actual = sorted(
        to_tuples(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"got {get_dtypes(actual)}, expected {get_dtypes(expected)}"
    assert_rows_equal(to_tuples(actual), to_tuples(expected))
