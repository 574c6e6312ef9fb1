"""Splittable reader for external CSV files, returning one row per record.

A quoted value may contain line breaks, so whether a line starts a record depends on all preceding lines. Each line is
therefore matched against both starting states: inside and outside a quoted value. Most lines are valid in only one,
which determines the state for the following lines, and lines valid in both just toggle it. A running count then gives
the quote state of every line, and a stray quote corrupts only its own line.

Lines are materialized once, bucketed by block (the byte range of their input split). Running counts are computed per
block and then offset by the totals of the preceding blocks, so only lines linked by an open quote are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rooftally.functions.parsing import CSV_FIELD, CSV_QUOTED_TEXT
from rooftally.operators.groups import lookup_join
from rooftally.session import default_settings
from rooftally.sources.folders import materialize, materialize_bucketed

# Match the first, middle and last lines of a multiline record. The latter two start inside a quoted value.
_OPENS_QUOTE_PATTERN = rf'\A(?:{CSV_FIELD},)*+"{CSV_QUOTED_TEXT}\z'
_CONTINUES_QUOTE_PATTERN = (
    rf'\A{CSV_QUOTED_TEXT}(?:",(?:{CSV_FIELD},)*+"{CSV_QUOTED_TEXT})?\z'
)
_CLOSES_QUOTE_PATTERN = rf'\A{CSV_QUOTED_TEXT}"(?:,{CSV_FIELD})*+\r?\z'

_BLOCK_KEY = ["file", "block"]
# Blocks are hashed into buckets, so extra buckets reduce collisions. The maximum is Spark's bucket limit.
_BUCKETS_PER_TASK = 4
_MAX_BUCKETS = 100_000


def _preceding_rows_window(
    partition_by: Sequence[Column | str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_over(column: Column | str, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def _materialize_lines(spark: SparkSession, path: str) -> DataFrame:
    """Materialize lines with their quote flags, bucketed by ``block``, the input split read by one task."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "value AS text",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS read_no",
        r"value NOT IN ('', '\r') AS filled",
    )
    text = F.col("text")
    num_buckets = min(
        _BUCKETS_PER_TASK * lines.rdd.getNumPartitions() + 1, _MAX_BUCKETS
    )
    quote_flags = {
        "opens": text.rlike(_OPENS_QUOTE_PATTERN),
        "goes_on": text.rlike(_CONTINUES_QUOTE_PATTERN),
        "closes": text.rlike(_CLOSES_QUOTE_PATTERN),
    }
    with default_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        return materialize_bucketed(
            lines.withColumns(quote_flags), num_buckets, _BLOCK_KEY
        )


def _read_lines_by_block(spark: SparkSession, path: str) -> DataFrame:
    """Return lines with their quote flags and per-block running counts."""
    preceding_rows = _preceding_rows_window(_BLOCK_KEY, ["read_no"])
    is_not_first_line = F.expr("block > 0 OR line_no > 0")
    counts = {
        "line_no": F.count("*"),
        "opened": F.count_if("opens"),
        "filled_no": F.count_if("filled"),
    }
    return (
        _materialize_lines(spark, path)
        .withColumns(
            {name: count.over(preceding_rows) for name, count in counts.items()}
        )
        .withColumns(
            {name: is_not_first_line & F.col(name) for name in ("goes_on", "closes")}
        )
        .selectExpr("*", "if(goes_on OR (opens AND closes), NULL, opened) AS settles")
        .selectExpr("*", "if(opens, filled_no, NULL) AS opening")
        .withColumns(
            {
                "settled": F.max("settles").over(preceding_rows),
                "last_opening": F.max("opening").over(preceding_rows),
            }
        )
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return lines with a global ``line_no`` and a nullable ``chain`` id shared by lines linked by an open quote.

    On the last line of a chain, ``absorbed`` is the number of non-empty continuation lines in that chain.
    """
    lines = _read_lines_by_block(spark, path)
    # There is only one row per input split, so a single-partition window is safe.
    preceding_blocks = _preceding_rows_window([F.lit(0)], _BLOCK_KEY)
    counts = F.count("*").alias("lines"), *(
        F.count_if(name).alias(name) for name in ("opens", "filled")
    )
    block_stats = lines.groupBy(*_BLOCK_KEY).agg(
        *counts, *(F.max(name).alias(name) for name in ("settles", "opening"))
    )
    offsets = (
        block_stats.withColumns(
            {
                f"{name}_before": _sum_over(name, preceding_blocks)
                for name in ("lines", "opens", "filled")
            }
        )
        .withColumn(
            "settled_before",
            F.expr("max(opens_before + settles)").over(preceding_blocks),
        )
        .withColumn(
            "opening_before",
            F.expr("max(filled_before + opening)").over(preceding_blocks),
        )
        .drop("lines", "opens", "filled", "settles", "opening")
    )
    is_quote_open = (
        "coalesce(opened - settled, opens_before + opened - settled_before, 0) % 2 = 1"
    )
    with_offsets = lines.join(F.broadcast(materialize(offsets)), _BLOCK_KEY)
    return with_offsets.withColumn(
        "continues", F.expr(f"{is_quote_open} AND (goes_on OR closes)")
    ).selectExpr(
        *_BLOCK_KEY,
        "read_no",
        "text",
        "filled",
        "lines_before + line_no AS line_no",
        "filled_no",
        "opens_before + opened + CASE WHEN continues THEN 0 WHEN opens THEN 1 END AS chain",
        "continues AND closes AS ends_chain",
        "if(continues AND closes, filled_no - coalesce(last_opening, opening_before - filled_before), 0) AS absorbed",
    )


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's ``file_id``, and the ``record_no`` and ``position`` of a record starting on that line."""
    block_stats = lines.groupBy(*_BLOCK_KEY).agg(
        F.count_if("filled").alias("filled"), F.sum("absorbed").alias("absorbed")
    )
    non_empty_file_blocks = block_stats.withColumn(
        "in_file", F.sum("filled").over(Window.partitionBy("file"))
    ).filter("in_file > 0")
    record_count = F.col("filled") - F.col("absorbed")
    offsets = non_empty_file_blocks.select(
        *_BLOCK_KEY,
        F.dense_rank()
        .over(Window.partitionBy(F.lit(0)).orderBy("file"))
        .cast("bigint")
        .alias("file_id"),
        _sum_over(record_count, _preceding_rows_window(["file"], ["block"])).alias(
            "before_in_file"
        ),
        _sum_over(record_count, _preceding_rows_window([F.lit(0)], _BLOCK_KEY)).alias(
            "before"
        ),
    )
    record_no_in_block = F.col("filled_no") - _sum_over(
        "absorbed", _preceding_rows_window(_BLOCK_KEY, ["read_no"])
    )
    with_offsets = lines.withColumn("in_block", record_no_in_block).join(
        F.broadcast(materialize(offsets)), _BLOCK_KEY
    )
    return with_offsets.selectExpr(
        "*",
        "before_in_file + in_block AS record_no",
        "before + in_block + 1 - file_id AS position",
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw records of a CSV file, or of a directory of CSV files, numbered in file name order.

    Each row has ``file``, ``file_id``, ``record_no`` (its index within the file, 0 for the header) and
    ``record_text``. Data records have a 1-based ``position`` across all files. If a quoted value is never properly
    closed, each line of that record becomes a separate record. Empty lines are skipped.
    """
    lines = _with_record_numbers(_read_lines(spark, path))
    position_columns = ("record_no", "position")
    closed_chains = lines.filter("ends_chain").selectExpr("chain", "-chain AS record")
    chained_lines = lookup_join(
        lines.filter("chain IS NOT NULL"), closed_chains, ["chain"]
    )
    concatenated_text = F.expr(
        r"array_join(sort_array(collect_list((line_no, text))).text, '\n') AS text"
    )
    lines_by_record = chained_lines.groupBy(
        "file", "file_id", F.coalesce("record", "line_no").alias("record")
    )
    reassembled = materialize(
        lines_by_record.agg(
            *(F.min(name).alias(name) for name in position_columns), concatenated_text
        ).drop("record")
    )
    raw_records = (
        lines.filter("chain IS NULL").select(*reassembled.columns).union(reassembled)
    )
    records = raw_records.selectExpr(
        "file",
        "file_id",
        *position_columns,
        r"regexp_replace(text, r'\r\z', '') AS record_text",
    )
    return records.filter("record_text != ''")
