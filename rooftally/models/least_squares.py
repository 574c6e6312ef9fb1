"""Ordinary least squares with an intercept, on numeric and one-hot encoded categorical features.

Spark aggregates the cross-products of all terms for all folds in a single pass. The result has one entry per pair of
co-occurring terms, regardless of the row count, and is solved as a sparse system by conjugate gradients.

The features are collinear: a column's indicators sum to one, locality determines city, and the amenity score is a sum
of indicators. When initialized at zero, conjugate gradients never move into the null space, so they converge to the
unique minimum-norm solution. This keeps predictions for unusual requests stable across training runs.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.kernels.cross_products import cross_products
from rooftally.operators.groups import lookup_join
from rooftally.session import WIDE_TABLE_SETTINGS, default_settings
from rooftally.sources.folders import materialize

log = logging.getLogger(__name__)

INTERCEPT = "intercept"

_MAX_ABS_VALUE = 1e100
# Each category value appears in dozens of aggregation keys, so values of at least this size use a short hashed key.
_LONG_VALUE_BYTES = 128
# A term whose variance is below this fraction of its mean square is constant up to rounding error.
_CONSTANT_TOLERANCE = 1e-12
# Residuals relative to the right-hand side: the convergence target, and the maximum attributable to rounding error.
_TARGET_RESIDUAL = 1e-13
_MAX_RESIDUAL = 1e-7
# In exact arithmetic, one iteration per term would be enough.
_STEPS_PER_TERM = 50


class ConvergenceError(ArithmeticError):
    """Raised when fitting fails because the normal equations could not be solved within tolerance."""


class _Solution(NamedTuple):
    """The result of one fit. A term is a numeric feature or ``column=value``; ``totals`` are their training sums."""

    terms: list[str]
    row_count: float
    totals: np.ndarray
    intercept: float
    slopes: np.ndarray


def _empty_solution(terms: list[str]) -> _Solution:
    return _Solution(terms, 0, np.zeros(len(terms)), 0.0, np.zeros(len(terms)))


def number_sql(name: str) -> str:
    """Return SQL for a numeric feature. Infinite or extreme values would corrupt the sums, so they count as missing."""
    return f"if(abs(double({name})) < {_MAX_ABS_VALUE}, double({name}), 0)"


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Return the minimum-norm solution of ``matvec(x) = rhs`` for a positive semi-definite operator ``matvec``."""
    solution = best_solution = np.zeros(len(rhs))
    residual = direction = rhs
    norm_sq = min_norm_sq = rhs_norm_sq = rhs @ rhs
    for _ in range(_STEPS_PER_TERM * len(rhs)):
        product = matvec(direction)
        if (
            norm_sq <= _TARGET_RESIDUAL**2 * rhs_norm_sq
            or (curvature := direction @ product) <= 0
        ):
            break
        solution = solution + norm_sq / curvature * direction
        residual = residual - norm_sq / curvature * product
        direction = residual + residual @ residual / norm_sq * direction
        norm_sq = residual @ residual
        if norm_sq < min_norm_sq:
            best_solution, min_norm_sq = solution, norm_sq
    if not (
        error := np.linalg.norm(rhs - matvec(best_solution))
    ) <= _MAX_RESIDUAL * np.sqrt(rhs_norm_sq):
        raise ConvergenceError(
            f"Least squares stopped at a relative residual of {error / np.sqrt(rhs_norm_sq):.1e}"
        )
    return best_solution


def _solve_normal_equations(
    terms: list[str], left: np.ndarray, right: np.ndarray, sums: np.ndarray
) -> _Solution:
    """Solve the normal equations given the upper triangle of the Gram matrix of ``[ones, label, *terms]``."""
    dim, on_diagonal = len(terms) + 2, left == right
    sum_squares = np.bincount(left[on_diagonal], sums[on_diagonal], dim)
    totals = np.bincount(right[left == 0], sums[left == 0], dim)
    if not (row_count := totals[0]):
        return _empty_solution(terms)
    weights = np.where(on_diagonal, sums / 2, sums)

    def scatter_matvec(vector: np.ndarray) -> np.ndarray:
        products = np.bincount(left, weights * vector[right], dim) + np.bincount(
            right, weights * vector[left], dim
        )
        return products - totals * (totals @ vector / row_count)

    centered_sum_squares = sum_squares - totals**2 / row_count
    non_constant = 2 + np.flatnonzero(
        centered_sum_squares[2:] > _CONSTANT_TOLERANCE * sum_squares[2:]
    )
    scale = np.zeros(dim)
    if centered_sum_squares[1] > _CONSTANT_TOLERANCE * sum_squares[1]:
        scale[non_constant] = centered_sum_squares[non_constant] ** -0.5
    rhs = scatter_matvec(np.arange(dim) == 1)
    slopes = scale * conjugate_gradients(
        lambda vector: scale * scatter_matvec(scale * vector), scale * rhs
    )
    return _Solution(
        terms,
        row_count,
        totals[2:],
        (totals[1] - slopes @ totals) / row_count,
        slopes[2:],
    )


def _key_sql(value: str) -> str:
    """Return SQL for a category key: the value itself or, for a long value, its prefix plus its SHA-256.

    Hashed keys are longer than any unhashed value, so the two cannot collide.
    """
    return f"if(octet_length({value}) < {_LONG_VALUE_BYTES}, {value}, left({value}, 64) || sha2({value}, 256))"


def _restore_long_categories(
    coefficients: DataFrame, df: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Replace hashed keys with the original long category values. This requires another scan of ``df``."""
    values = df.unpivot([], list(categories), "input_name", "whole")
    long_values = values.filter(F.octet_length("whole") >= _LONG_VALUE_BYTES).distinct()
    keyed_values = long_values.withColumn("category", F.expr(_key_sql("whole")))
    joined = lookup_join(
        coefficients, keyed_values.hint("merge"), ["category", "input_name"]
    )
    return materialize(
        joined.withColumn("category", F.coalesce("whole", "category")).drop("whole")
    )


def _aggregate_cross_products(
    df: DataFrame, dense: Sequence[str], categories: Sequence[str]
) -> pa.Table:
    """Return the non-zero ``total`` per ``fold`` and ``left``/``right`` term pair. Warn about out-of-range values."""
    out_of_range_sql = " OR ".join(
        f"abs(nanvl(double({name}), 0)) >= {_MAX_ABS_VALUE}" for name in dense
    )
    inputs = df.selectExpr(
        "fold",
        f"double({out_of_range_sql}) AS unusable",
        *(f"{number_sql(name)} AS {name}" for name in dense),
        *(f"{_key_sql(name)} AS {name}" for name in categories),
    )
    partial_sums = inputs.mapInArrow(
        lambda batches: cross_products(batches, ["unusable", *dense], categories),
        "fold int, left string, right string, total double",
    )
    with default_settings(df.sparkSession, WIDE_TABLE_SETTINGS):
        gram = (
            partial_sums.groupBy("fold", "left", "right")
            .agg(F.sum("total").alias("total"))
            .toArrow()
        )
    if num_invalid := sum(
        gram.filter(pc.equal(gram["right"], "unusable"))["total"].to_pylist()
    ):
        log.warning(
            "%d rows hold an input of %g or more in size, which counts as missing",
            num_invalid,
            _MAX_ABS_VALUE,
        )
    return gram.filter(pc.not_equal(gram["left"], "unusable"))


def _build_coefficient_table(
    fold: int, solution: _Solution, categories: Sequence[str]
) -> pa.Table:
    """Build the table of named coefficients, centering each categorical column's on 0 over the training rows.

    The intercept absorbs the offset, so fitted values are unchanged. An unseen category contributes 0 and is
    therefore treated as an average one.
    """
    inputs, values = zip(*(term.partition("=")[::2] for term in solution.terms))
    input_names = np.array(inputs)
    train_rows = np.where(
        np.isin(input_names, categories), solution.totals, solution.row_count
    ).round()
    intercept = solution.intercept
    slopes = solution.slopes.copy()
    for name in categories:
        seen_mask = (input_names == name) & (train_rows > 0)
        offset = slopes[seen_mask] @ train_rows[seen_mask] / max(solution.row_count, 1)
        slopes[seen_mask] -= offset
        intercept += offset
    return pa.table(
        {
            "held_out_fold": np.full(1 + len(inputs), fold, np.int32),
            "input_name": [INTERCEPT, *inputs],
            "category": ["", *values],
            "coefficient": np.append(intercept, slopes),
            "train_rows": np.append(solution.row_count, train_rows).astype(np.int64),
        }
    )


def fit(
    df: DataFrame,
    numbers: Sequence[str],
    categories: Sequence[str],
    held_out: Sequence[int],
) -> DataFrame:
    """For each fold in ``held_out``, fit a model of ``label`` on the other folds and return its coefficients.

    ``df`` must have a ``fold`` column and no nulls. The result includes every category value in ``df``, with a
    coefficient of 0 if the model did not see it in training.
    """
    # Folds that are never held out are aggregated as a single fold.
    df = df.withColumn(
        "fold", F.when(F.col("fold").isin(*held_out), F.col("fold")).otherwise(-1)
    )
    dense = [INTERCEPT, "label", *numbers]
    gram = _aggregate_cross_products(
        df.withColumn(INTERCEPT, F.lit(1.0)), dense, categories
    )

    names = dense + sorted(set(gram["right"].unique().to_pylist()) - set(dense))
    left, right = (
        pc.index_in(gram[side], pa.array(names)).to_numpy().astype(np.int64)
        for side in ("left", "right")
    )
    pairs, pair_indices = np.unique(left * len(names) + right, return_inverse=True)
    tables = []
    for fold in held_out:
        sums = np.bincount(
            pair_indices,
            np.where(gram["fold"].to_numpy() != fold, gram["total"].to_numpy(), 0),
        )
        tables.append(
            _build_coefficient_table(
                fold,
                _solve_normal_equations(names[2:], *np.divmod(pairs, len(names)), sums),
                categories,
            )
        )
    fitted = pa.concat_tables(tables)
    coefficients = df.sparkSession.createDataFrame(fitted)
    if pc.max(pc.binary_length(fitted["category"])).as_py() < _LONG_VALUE_BYTES:
        return coefficients
    return _restore_long_categories(coefficients, df, categories)
