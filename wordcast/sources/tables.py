"""Read the input tables, each stored as a `<name>.parquet` file or directory under one data directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

_ROW_GROUP_BYTES = 128 << 20
_LINES_SCHEMA = {"file_name": "string", "line": "string"}

# Required columns for each table. Extra columns are ignored.
SCHEMAS = {
    "yearly_ngrams": {
        "w1": "string",
        "w2": "string",
        "w3": "string",
        "pub_year": "int",
        "match_count": "bigint",
        "delivery_id": "bigint",
    },
    "corpus_lines": _LINES_SCHEMA,
    "sequence_records": {"record_key": "bigint", "line": "string"},
    "join_input": _LINES_SCHEMA,
    "calculate_input": _LINES_SCHEMA,
    "sort_input": _LINES_SCHEMA,
    "documents": {"text": "string", "lang": "string"},
    "passages": {
        "passage_id": "bigint",
        "body": "string",
        "genre": "string",
        "pub_year": "int",
        "held_out": "boolean",
    },
    "suggest_requests": {
        "request_id": "bigint",
        "user_id": "bigint",
        "requested_at": "timestamp",
        "received_at": "timestamp",
        "w1": "string",
        "w2": "string",
        "typed": "string",
        "chosen": "string",
    },
    "scan_candidates": {
        "scan_id": "bigint",
        "slot_no": "int",
        "word": "string",
        "confidence": "double",
        "confirmed": "boolean",
    },
    "word_pairs": {"w1": "string", "w2": "string"},
    "deliveries": {"delivery_id": "bigint", "withdrawn_at": "timestamp"},
}

# Maps each expected type to the other types that are accepted and cast to it.
_CASTABLE_TYPES = {
    "int": {"tinyint", "smallint", "bigint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float"},
    "timestamp": {"timestamp_ntz"},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_columns(spark, table_path(data_dir, name), SCHEMAS[name])


def read_columns(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read the `schema` columns from a Parquet table, failing fast if any is missing or has an incompatible type."""
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} must be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in schema.items()
        if actual_types.get(column) not in {dtype, *_CASTABLE_TYPES.get(dtype, ())}
    ]
    if errors:
        raise ValueError(f"{path}: {'; '.join(errors)}")
    return df.selectExpr(
        *(f"CAST({column} AS {dtype}) AS {column}" for column, dtype in schema.items())
    )


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_literal_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Build a single-row DataFrame of literals in the JVM. A generator expression may produce more rows."""
    return spark.range(1, numPartitions=1).select(*columns)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if its estimated row group count is below half the core count.

    The number of input splits is misleading: Spark splits a small file once per core, but a single task reads the
    entire row group.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_row_groups = max(len(df._jdf.inputFiles()), size_bytes // _ROW_GROUP_BYTES)
    return df.repartition(num_cores) if 2 * num_row_groups < num_cores else df
