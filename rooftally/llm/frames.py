"""Shared DataFrame helpers: scratch tables, size-checked broadcasts, sampling and row filtering."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.session import default_settings
from rooftally.sources.folders import materialize
from rooftally.sources.tables import table_path

# With a few fixed-width columns, this many rows take about 50 MB as a hash table.
MAX_BROADCAST_ROWS = 500_000

_SCRATCH_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are never reused once a table is written, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read the Parquet table at ``<input_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(input_dir, table))


def scratch_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that reduces scratch table disk usage without overriding explicit session config."""
    return default_settings(spark, _SCRATCH_WRITE_CONF)


def store(df: DataFrame) -> DataFrame:
    """Compute the frame once into a table under ``spark.checkpoint.dir``, which outlives lost executors."""
    with scratch_write_settings(df.sparkSession):
        return materialize(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small enough; otherwise joins shuffle. Assumes fixed-width columns."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(name, F.lit("")))


def text_hash() -> Column:
    """Hash ``text`` so that results can be joined back to rows with a duplicate or null ``doc_id``."""
    return F.xxhash64("text").alias("text_hash")


def _join_on_row_key(
    documents: DataFrame, selected_df: DataFrame, how: str
) -> DataFrame:
    keys = broadcast_if_small(store(selected_df.select("doc_id", "text_hash")))
    condition = documents["doc_id"].eqNullSafe(keys["doc_id"]) & (
        F.xxhash64(documents["text"]) == keys["text_hash"]
    )
    return documents.join(keys, condition, how)


def without(documents: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Anti-join the documents with ``selected_df`` on ``doc_id`` and ``text_hash``, keeping all document columns."""
    return _join_on_row_key(documents, selected_df, "left_anti")


def semi_join_documents(documents: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Keep the documents that match ``selected_df``; the complement of :func:`without`."""
    return _join_on_row_key(documents, selected_df, "left_semi")


def select_labelled_documents(
    documents: DataFrame, labels_df: DataFrame, name: str
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for documents whose label in column ``name`` is 0 or 1."""
    valid_labels_df = labels_df.select(
        "doc_id", F.col(name).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    return documents.select("doc_id", "text").join(
        broadcast_if_small(valid_labels_df), "doc_id"
    )


def bounded_sample(
    df: DataFrame, keys: Sequence[str], max_rows: int, *columns: Column | str
) -> pa.Table:
    """Collect ``columns`` for at most ``max_rows`` rows, sampled by key hash to be independent of partitioning."""
    # Oversample slightly, so the single task that applies the limit gets enough rows without being overloaded.
    fraction = min(1.0, (max_rows + 6 * math.sqrt(max_rows) + 30) / max(df.count(), 1))
    sample_df = df.withColumn(
        "draw", F.pmod(F.xxhash64(*keys), F.lit(2**52)) / 2**52
    ).filter(F.col("draw") < fraction)
    return (
        store(sample_df.select("draw", *columns))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )


def get_num_partitions(num_rows: int, rows_per_partition: int) -> int:
    """Return the number of partitions needed for ``num_rows`` rows, with a minimum of 1."""
    return max(1, math.ceil(num_rows / rows_per_partition))


def hash_partition_id(num_partitions: int | Column, *keys: Column | str) -> Column:
    """Return a zero-based partition id from the hash of the key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int")
