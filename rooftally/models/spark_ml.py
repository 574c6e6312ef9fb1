"""Spark ML pipeline stages for the models' feature encoding and regression."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

# Spark ML holds all of a model's category values and coefficients in the memory of a single process.
MAX_CARDINALITY = 5_000_000


def validate_cardinality(
    df: DataFrame, categories: Sequence[str], limit: int = MAX_CARDINALITY
) -> None:
    """Raise ``ValueError`` with the distinct counts if the total cardinality is too high for one-hot encoding."""
    distinct_counts = df.selectExpr(
        *(f"approx_count_distinct({name}) AS {name}" for name in categories)
    ).first()
    if sum(distinct_counts) > limit:
        raise ValueError(
            f"Too many different values for one indicator each: {distinct_counts.asDict()}"
        )


def encoding(numbers: Sequence[str], categories: Sequence[str]) -> Pipeline:
    """Build a pipeline that assembles ``features``: the numeric columns, then a one-hot vector per categorical column.

    Unseen values are encoded as all zeros. Each stage handles all columns at once, so fitting counts the values of
    every column in a single pass.
    """
    index_cols = [f"{name}_index" for name in categories]
    one_hot_cols = [f"{name}_block" for name in categories]
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=categories, outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(inputCols=[*numbers, *one_hot_cols], outputCol="features"),
        ]
    )


def build_linear_regression(solver: str = "auto") -> LinearRegression:
    """Build an unregularized regression of ``label`` on ``features``. Collinear features need extra iterations."""
    return LinearRegression(solver=solver, maxIter=1000, tol=1e-9)


def build_regression_pipeline(
    numbers: Sequence[str], categories: Sequence[str]
) -> Pipeline:
    """Build the end-to-end pipeline from model inputs to ``prediction``."""
    return Pipeline(
        stages=[*encoding(numbers, categories).getStages(), build_linear_regression()]
    )
