"""Document quality classifier with hierarchical empirical Bayes priors for the source host and path.

A logistic regression on text statistics scores each document, and the scores are aggregated by path and host to
estimate the quality of each site section. Path means are shrunk towards the host mean, and host means towards the
corpus mean, with more shrinkage for smaller groups. Prior strengths are estimated from the variance between paths and
between hosts (Jewell's hierarchical credibility model, with variance components from nested ANOVA). The path's
leave-one-out posterior then serves as the prior, which is updated with the document's own score using Bayes' rule.

Sites are only aggregated and joined, so even one that holds most of the corpus doesn't become a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm import logistic
from rooftally.llm.frames import (
    bounded_sample,
    store,
    text_hash,
    sanitize_text,
    without,
)
from rooftally.llm.kernels.text_statistics import STATISTICS, measure
from rooftally.operators.groups import lookup_join

# Bounds on prior strength, in documents. A level with no between-group variance gets the maximum, so its prior dominates.
_MIN_STRENGTH = 1.0
_MAX_STRENGTH = 1e12
# Weight of the training base rate in the corpus prior, in documents.
_BASE_RATE_STRENGTH = 10.0
_MIN_SPREAD = 0.02


def _text_statistics_column() -> Column:
    @F.arrow_udf("array<double>")
    def statistics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return measure(batches)

    return statistics_udf(sanitize_text()).alias("statistics")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class QualityModel:
    """Linear model on text statistics for the log odds that a text is good, with the training set's base log odds."""

    intercept: float
    coefficients: tuple[float, ...]
    base_log_odds: float

    def log_odds(self, statistics: Column) -> Column:
        """Compute the log odds from an array column of ``STATISTICS``."""
        return sum(
            (
                statistics[idx] * coefficient
                for idx, coefficient in enumerate(self.coefficients)
            ),
            self.intercept,
        )


@dataclass(frozen=True)
class Priors:
    """The fraction of good documents on a typical host, and the host and path prior strengths, in documents."""

    corpus: float
    host_strength: float
    path_strength: float


def train_quality(
    labelled: DataFrame, max_fit_rows: int = 30_000, l2: float = 0.1
) -> QualityModel:
    """Train on at most ``max_fit_rows`` rows of ``doc_id``, ``text`` and ``label`` (1 for good, 0 for junk).

    Rows with any other label or no words are skipped. If either label is missing, the model predicts the base rate for
    every text. With no training rows, the base rate defaults to two thirds good.
    """
    valid_rows = labelled.select("doc_id", "text", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    sample = bounded_sample(
        valid_rows, ["doc_id", "text"], max_fit_rows, "label", _text_statistics_column()
    ).drop_null()
    matrix = (
        pc.list_flatten(sample["statistics"]).to_numpy().reshape(-1, len(STATISTICS))
    )
    is_junk = 1 - sample["label"].to_numpy()
    weights = np.ones(len(sample))
    means = matrix.sum(axis=0) / max(len(matrix), 1)
    stddevs = np.sqrt(((matrix - means) ** 2).sum(axis=0) / max(len(matrix), 1)).clip(
        _MIN_SPREAD
    )
    standardised = [
        (slice(None), values)
        for values in np.ascontiguousarray(((matrix - means) / stddevs).T)
    ]
    intercept, coefficients = logistic.fit(
        standardised, is_junk, weights, l1=0.0, l2=l2
    )
    unscaled_coefficients = -coefficients / stddevs
    base_log_odds = -logistic.base_log_odds(is_junk, weights)
    return QualityModel(
        float(-intercept - unscaled_coefficients @ means),
        tuple(unscaled_coefficients.tolist()),
        base_log_odds,
    )


def _effective_counts(
    doc_count: Column, good_count: Column, strength: float
) -> tuple[Column, Column]:
    """Return the effective total and good counts a group contributes to its parent level, both below ``strength``."""
    shrinkage = strength / (doc_count + strength)
    return doc_count * shrinkage, good_count * shrinkage


def _aggregate_by_host(path_stats: DataFrame, path_strength: float) -> DataFrame:
    doc_count, good_count = _effective_counts(
        F.col("documents"), F.col("good"), path_strength
    )
    return path_stats.groupBy("host").agg(
        F.sum(doc_count).alias("host_documents"), F.sum(good_count).alias("host_good")
    )


def _estimate_prior_strengths(path_stats: DataFrame) -> tuple[float, float]:
    """Return the ratios of within-path variance to between-host variance and to between-path variance within a host."""
    host_aggs = {
        "n": "sum(documents)",
        "good": "sum(good)",
        "squares": "sum(squares)",
        "paths": "count(*)",
        "path_squares": "sum(good * good / documents)",
        "path_sizes": "sum(documents * documents)",
    }
    corpus_aggs = {name: f"sum({name})" for name in host_aggs} | {
        "hosts": "count(*)",
        "host_squares": "sum(good * good / n)",
        "host_sizes": "sum(n * n)",
        "nesting": "sum(path_sizes / n)",
    }
    host_stats = path_stats.groupBy("host").agg(
        *(F.expr(sql).alias(name) for name, sql in host_aggs.items())
    )
    sums = host_stats.agg(
        *(F.expr(sql).alias(name) for name, sql in corpus_aggs.items())
    ).first()
    if not sums.hosts or sums.n == sums.hosts:
        return _MAX_STRENGTH, _MAX_STRENGTH

    # With one document per path, path and document variance are confounded, so between-path variance is set to zero.
    within_var, path_var, host_var = (
        (sums.squares - sums.host_squares) / (sums.n - sums.hosts),
        0.0,
        0.0,
    )
    if sums.hosts < sums.paths < sums.n:
        within_var = (sums.squares - sums.path_squares) / (sums.n - sums.paths)
        excess = (
            sums.path_squares
            - sums.host_squares
            - (sums.paths - sums.hosts) * within_var
        )
        path_var = max(excess / (sums.n - sums.nesting), 0)
    if sums.hosts > 1:
        expected = (sums.nesting - sums.path_sizes / sums.n) * path_var + (
            sums.hosts - 1
        ) * within_var
        host_var = (sums.host_squares - sums.good**2 / sums.n - expected) / (
            sums.n - sums.host_sizes / sums.n
        )

    def compute_strength(between_var: float) -> float:
        return (
            max(within_var / between_var, _MIN_STRENGTH)
            if between_var > 1 / _MAX_STRENGTH
            else _MAX_STRENGTH
        )

    return compute_strength(host_var), compute_strength(path_var)


def estimate_priors(path_stats: DataFrame, base_rate: float) -> Priors:
    """Estimate priors from per-path rows of ``host``, ``documents``, and the score sums ``good`` and ``squares``."""
    host_strength, path_strength = _estimate_prior_strengths(path_stats)
    host_counts = _effective_counts(
        F.col("host_documents"), F.col("host_good"), host_strength
    )
    doc_count, good_count = (
        total or 0.0
        for total in _aggregate_by_host(path_stats, path_strength)
        .agg(*map(F.sum, host_counts))
        .first()
    )
    corpus_prior = (good_count + _BASE_RATE_STRENGTH * base_rate) / (
        doc_count + _BASE_RATE_STRENGTH
    )
    return Priors(corpus_prior, host_strength, path_strength)


def add_site_evidence(scored: DataFrame, base_log_odds: float) -> DataFrame:
    """Add the score columns of :func:`score_quality` to rows of ``host``, ``path`` and classifier ``log_odds``.

    ``base_log_odds`` comes from the classifier's training set. The input is read twice, so it should be materialised.
    """
    doc_score = F.col("classifier_score")
    site = F.col("site")
    scored = scored.withColumn("classifier_score", _sigmoid(F.col("log_odds")))
    path_aggs = (
        F.count("*").cast("double").alias("documents"),
        F.sum(doc_score).alias("good"),
        F.sum(doc_score * doc_score).alias("squares"),
    )
    path_stats = store(
        scored.filter(doc_score.isNotNull()).groupBy("host", "path").agg(*path_aggs)
    )
    priors = estimate_priors(path_stats, float(logistic.sigmoid(base_log_odds)))
    site_stats = lookup_join(
        path_stats, _aggregate_by_host(path_stats, priors.path_strength), ["host"]
    )
    site_stats = store(
        site_stats.selectExpr(
            "host", "path", "struct(documents, good, host_documents, host_good) AS site"
        )
    )

    doc_count = site.documents - doc_score.isNotNull().cast("int")
    good_count = site.good - F.coalesce(doc_score, F.lit(0))
    full_counts = _effective_counts(site.documents, site.good, priors.path_strength)
    leave_one_out = _effective_counts(doc_count, good_count, priors.path_strength)
    host_doc_count = (
        site.host_documents - full_counts[0] + leave_one_out[0] + priors.host_strength
    )
    host_posterior = (
        site.host_good
        - full_counts[1]
        + leave_one_out[1]
        + priors.host_strength * priors.corpus
    ) / host_doc_count
    path_posterior = (good_count + priors.path_strength * F.col("host_posterior")) / (
        doc_count + priors.path_strength
    )
    prior_log_odds = F.expr(
        "ln(greatest(path_posterior, 1e-12) / greatest(1 - path_posterior, 1e-12))"
    )
    return (
        lookup_join(scored, site_stats, ["host", "path"])
        .withColumn("host_posterior", host_posterior)
        .withColumn("path_posterior", path_posterior)
        .withColumn(
            "score",
            F.coalesce(
                _sigmoid(prior_log_odds + F.col("log_odds") - base_log_odds), F.lit(0.0)
            ),
        )
        .drop("site", "log_odds")
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each row of ``doc_id`` and ``text``, returning its ``host``, ``path`` (a section of the host) and:

    - ``classifier_score``: the probability that the document is good, based only on its full text
    - ``host_posterior``, ``path_posterior``: leave-one-out estimates of the fraction of good documents at each level
    - ``score``: the probability based on both text and site; ``keep`` is true if it is at least ``threshold``
    - ``text_hash``: a key for joining back to the source row

    Null or blank texts have a null classifier score, are excluded from site statistics, and score 0. A null host or
    path forms its own group. Duplicate rows are scored and counted separately.
    """
    site_cols = host.cast("string").alias("host"), path.cast("string").alias("path")
    features = documents.select(
        "doc_id", text_hash(), *site_cols, _text_statistics_column()
    )
    scored = store(
        features.withColumn("log_odds", model.log_odds(F.col("statistics"))).drop(
            "statistics"
        )
    )
    return add_site_evidence(scored, model.base_log_odds).withColumn(
        "keep", F.col("score") >= threshold
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows that :func:`score_quality` scores below ``threshold``, preserving all input columns."""
    return without(
        documents,
        score_quality(documents, model, host, path, threshold).filter("NOT keep"),
    )
