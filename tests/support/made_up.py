"""Helpers for building small test tables. All names, addresses, emails and passwords are synthetic."""

import datetime
import hashlib
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rooftally.schema import TABLE_SCHEMAS

_FILTER_TYPE = pa.struct({"filter_key": pa.string(), "filter_value": pa.string()})
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<filter_key:string,filter_value:string>>": pa.list_(_FILTER_TYPE),
}


def make_timestamp(days: float = 0) -> datetime.datetime:
    """Return the timestamp ``days`` days after 2025-01-01."""
    return datetime.datetime(2025, 1, 1) + datetime.timedelta(days=days)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with a raw table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def append_rows(input_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to a raw table, staging it under a hidden name so streams never read a partial file."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )
