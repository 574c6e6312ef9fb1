"""Helpers for building small test corpora from synthetic words."""

import os
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ne ru sa ti vo ben dar el fin gor hul im jet".split()

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "block capture count digest entries head host id item_0 label layout n_tokens node outline path position rank row "
    "score shard signed site size spans statistics text_hash total vector weight word"
).split()


def generate_words(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(seed: int, count: int = 80) -> str:
    words = generate_words(seed, count)
    return " ".join(
        f"{' '.join(words[start : start + 9]).capitalize()}."
        for start in range(0, count, 9)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {
            name: F.lit("clutter")
            for name in _CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(
            spark.createDataFrame(list(rows), schema).toArrow()
        ).coalesce(2)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def read_sample_column(table_name: str, column: str) -> dict:
    """Read a column of a sample table into a dict keyed by the table's ID (its first column)."""
    arrow_table = pq.read_table(f"{sample_dir()}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
