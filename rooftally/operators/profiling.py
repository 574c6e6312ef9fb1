"""Column profiling: counts of null, blank, unnormalized and distinct values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.text import tidy_sql

_COUNT_COLUMNS = (
    "row_count",
    "null_count",
    "blank_count",
    "untidy_count",
    "distinct_count",
)


def _value_counts(df: DataFrame, column_exprs: Mapping[int, str]) -> DataFrame:
    """Count occurrences (``times``) of each ``value`` per ``column_no``. The SQL expressions must share one type."""
    stack_args = ", ".join(
        f"{column_no}, {sql}" for column_no, sql in column_exprs.items()
    )
    unpivoted = df.selectExpr(
        f"stack({len(column_exprs)}, {stack_args}) AS (column_no, value)"
    )
    return unpivoted.groupBy("column_no", "value").agg(F.count("*").alias("times"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact counts per column. Supports strings, 32-bit numbers, doubles and dates.

    Values are pre-aggregated, so each distinct string is normalized once and a heavily skewed value
    reaches the shuffle as one row per task.
    """
    columns = list(enumerate(df.dtypes))
    string_exprs = {
        column_no: name for column_no, (name, dtype) in columns if dtype == "string"
    }
    numeric_exprs = {
        column_no: (
            f"double(unix_date({name}))" if dtype == "date" else f"double({name})"
        )
        for column_no, (name, dtype) in columns
        if dtype != "string"
    }

    string_counts = _value_counts(df, string_exprs).withColumn(
        "tidied", F.expr(tidy_sql("value"))
    )
    string_stats = string_counts.groupBy("column_no", "tidied").agg(
        F.expr("sum(times) AS row_count"),
        F.expr("sum(if(value IS NULL, times, 0)) AS null_count"),
        F.expr(
            "sum(if(value IS NOT NULL AND tidied IS NULL, times, 0)) AS blank_count"
        ),
        F.expr("sum(if(value != tidied, times, 0)) AS untidy_count"),
        F.expr("int(tidied IS NOT NULL) AS distinct_count"),
    )
    numeric_stats = _value_counts(df, numeric_exprs).selectExpr(
        "column_no",
        "times AS row_count",
        "if(value IS NULL, times, 0) AS null_count",
        "int(value IS NOT NULL) AS distinct_count",
    )
    # Emit a row for every column even when the input is empty.
    all_columns = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS column_no"
    )
    totals = (
        string_stats.unionByName(numeric_stats, allowMissingColumns=True)
        .unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS)
        )
    )
    metadata_sql = ", ".join(
        f"('{name}' AS column_name, '{dtype}' AS data_type)"
        for name, dtype in df.dtypes
    )
    return totals.withColumn(
        "column", F.expr(f"array({metadata_sql})[column_no]")
    ).select("column.*", *_COUNT_COLUMNS)
