"""Readers for the site's raw tables. Each is a Parquet file or directory at ``<input_dir>/<table>.parquet``."""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.text import column_key
from rooftally.schema import REQUEST_FIELDS, TABLE_SCHEMAS, to_ddl
from rooftally.sources import folders


class SchemaError(ValueError):
    """A table's columns don't match its declared schema."""


def table_path(input_dir: str, table: str) -> str:
    """Return the path of a raw table."""
    return f"{input_dir}/{table}.parquet"


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
        table_path(input_dir, table)
    )


def check_schema(spark: SparkSession, input_dir: str, table: str) -> None:
    """Raise :class:`SchemaError` unless a raw table has exactly the declared columns and types, in any order."""
    actual = dict(spark.read.parquet(table_path(input_dir, table)).dtypes)
    expected = TABLE_SCHEMAS[table]
    if actual != expected:
        mismatches = [
            f"{name} is {actual.get(name, 'missing')}, expected {expected.get(name, 'no such column')}"
            for name in {**expected, **actual}
            if actual.get(name) != expected.get(name)
        ]
        raise SchemaError(
            f"{table} doesn't have the declared schema: {'; '.join(mismatches)}"
        )


def read_optional_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a table that a new site may not have yet, treating a missing or zero-byte file as empty."""
    if folders.has_data(spark, table_path(input_dir, table)):
        return read_table(spark, input_dir, table)
    return empty_table(spark, TABLE_SCHEMAS[table])


def empty_table(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    nulls = ", ".join(f"cast(NULL AS {dtype})" for dtype in schema.values())
    return spark.sql(
        f"SELECT * FROM VALUES ({nulls}) AS nothing ({', '.join(schema)}) WHERE false"
    )


def build_request_from_form(
    spark: SparkSession, form: Mapping[str, object], request_date: datetime.date
) -> DataFrame:
    """Build a one-row valuation request from a form. Field names are normalized, and failed casts become null."""
    fields = {column_key(name): value for name, value in form.items()}
    if unknown_fields := sorted(fields.keys() - REQUEST_FIELDS.keys()):
        raise SchemaError(
            f"The valuation form has no field {', '.join(unknown_fields)}"
        )
    fields |= {"request_id": 0, "requested_at": request_date}
    columns = (
        F.lit(fields.get(name)).try_cast(dtype).alias(name)
        for name, dtype in TABLE_SCHEMAS["valuation_requests"].items()
    )
    return spark.range(1).select(*columns)


def stream_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a file stream."""
    # With the default maxFileAge, a file moved in with a modification time over a week old would be silently skipped.
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a single-file path, but accepts a glob that matches either a file or a directory.
    return reader.parquet(f"{input_dir}/{{{table}.parquet}}")
