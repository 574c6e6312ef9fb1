"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, ACL 2012).

Spark computes each n-gram's toxic and clean document frequencies over all labelled rows, and selects the n-grams with
the most significant difference. A logistic regression then fits a coefficient for each log-count ratio. Coefficients
are non-negative, so they can zero out a ratio but never flip its sign. Scoring is a projection.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm import logistic
from rooftally.llm.frames import (
    bounded_sample,
    broadcast_if_small,
    store,
    sanitize_text,
)
from rooftally.llm.kernels.char_grams import (
    count_features_by_label,
    iter_feature_indices,
)
from rooftally.llm.kernels.shingles import min_shingle_hashes

_SMOOTHING = 0.5
# A feature must be at least twice as frequent under one label, with a G statistic significant at about p = 0.0001.
_MIN_LOG_RATIO = math.log(2)
_MIN_G_STATISTIC = 15.0
_SHINGLE_WORDS = 5
_SWEEPS = 40


@dataclass(frozen=True)
class ToxicityModel:
    """The selected features, their log-count ratios, and the logistic regression fitted on the scaled features."""

    orders: Sequence[int]
    features: np.ndarray
    log_ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored by the intercept alone."""
        orders = self.orders
        features = self.features
        weights = self.coefficients * self.log_ratios

        @F.arrow_udf("double")
        def sum_feature_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch_indices in iter_feature_indices(batches, features, orders):
                yield pa.array(
                    [weights[indices].sum() for indices in batch_indices], pa.float64()
                )

        return 1 / (
            1 + F.exp(-self.intercept - sum_feature_weights(sanitize_text(text_col)))
        )


def _downweight_near_duplicates(labelled: DataFrame) -> DataFrame:
    """Add a ``weight`` so each near-duplicate group counts about once and its wording is not mistaken for toxicity."""

    @F.arrow_udf("long")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        return min_shingle_hashes(texts, _SHINGLE_WORDS)

    examples = labelled.select(
        "doc_id", sanitize_text().alias("text"), F.col("label").cast("int")
    ).filter("label IN (0, 1)")
    examples = store(examples.withColumn("family", compute_minhash("text")))
    duplicate_counts = examples.groupBy("family", "label").count().filter("count > 1")
    with_counts = examples.join(
        broadcast_if_small(store(duplicate_counts)), ["family", "label"], "left"
    )
    return with_counts.selectExpr(
        "doc_id", "text", "label", "1 / coalesce(count, 1) AS weight"
    )


def _compute_log_count_ratios(
    examples: DataFrame, orders: Sequence[int], max_features: int
) -> pa.Table:
    """Return the top features by G statistic, each with its ``log_ratio``."""
    label_totals = dict(
        examples.groupBy("label").agg(F.round(F.sum("weight"), 6)).collect()
    )
    total_clean, total_toxic = (
        label_totals.get(label, 0) + 2 * _SMOOTHING for label in (0, 1)
    )
    partial_counts = examples.mapInArrow(
        lambda batches: count_features_by_label(batches, orders),
        "feature int, clean double, toxic double",
    )
    # Round so that the result does not depend on floating-point summation order.
    rounded_sums = (
        F.expr(f"rint(sum({name}) * 1e6) / 1e6 AS {name}")
        for name in ("clean", "toxic")
    )
    counts = partial_counts.groupBy("feature").agg(*rounded_sums)

    clean, toxic = F.col("clean"), F.col("toxic")
    pooled_rate = (clean + toxic) / (total_clean + total_toxic)
    contingency_cells = [
        (clean, total_clean * pooled_rate),
        (total_clean - clean, total_clean * (1 - pooled_rate)),
    ]
    contingency_cells += [
        (toxic, total_toxic * pooled_rate),
        (total_toxic - toxic, total_toxic * (1 - pooled_rate)),
    ]
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in contingency_cells
    )
    log_ratio = F.log((toxic + _SMOOTHING) / total_toxic) - F.log(
        (clean + _SMOOTHING) / total_clean
    )
    feature_stats = counts.select(
        "feature", log_ratio.alias("log_ratio"), g_statistic.alias("g")
    )
    significant_features = feature_stats.filter(
        (F.abs("log_ratio") >= _MIN_LOG_RATIO) & (F.col("g") >= _MIN_G_STATISTIC)
    )
    return (
        significant_features.orderBy(F.desc("g"), "feature")
        .limit(max_features)
        .toArrow()
    )


def train_toxicity(
    labelled: DataFrame,
    orders: Sequence[int] = (4, 5, 6),
    max_features: int = 2048,
    max_fit_rows: int = 30_000,
    l1: float = 0.03,
    l2: float = 2.0,
) -> ToxicityModel:
    """Train on ``doc_id``, ``text`` and ``label`` (1 for toxic, 0 for clean). Rows with other labels are skipped.

    Log-count ratios use all rows, while the regression is fitted on at most ``max_fit_rows``. The id is used only for
    sampling. Duplicate rows count once. If only one class is present the model predicts the base rate for every text,
    and if the input is empty it predicts 1/3.
    """
    examples = _downweight_near_duplicates(labelled)
    selected_features = _compute_log_count_ratios(examples, orders, max_features)
    features = selected_features["feature"].to_numpy()
    log_ratios = selected_features["log_ratio"].to_numpy()

    @F.arrow_udf("array<int>")
    def extract_feature_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_indices in iter_feature_indices(batches, features, orders):
            yield pa.array(batch_indices, pa.list_(pa.int32()))

    sample = bounded_sample(
        examples,
        ["doc_id", "text"],
        max_fit_rows,
        "label",
        "weight",
        extract_feature_indices("text").alias("places"),
    )
    index_lists = sample["places"].combine_chunks()
    feature_indices = index_lists.flatten().to_numpy()
    row_indices = pc.list_parent_indices(index_lists).to_numpy()
    rows_by_feature = np.split(
        row_indices[feature_indices.argsort(kind="stable")],
        np.bincount(feature_indices, minlength=len(features)).cumsum(),
    )
    scaled_columns = [
        (rows, np.full(len(rows), log_ratio))
        for rows, log_ratio in zip(rows_by_feature, log_ratios)
    ]
    labels = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    intercept, coefficients = logistic.fit(
        scaled_columns, labels, weights, l1, l2, least=0.0, sweeps=_SWEEPS
    )
    return ToxicityModel(tuple(orders), features, log_ratios, coefficients, intercept)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``text`` scores below the threshold, preserving all columns."""
    return documents.filter(model.score() < threshold)
