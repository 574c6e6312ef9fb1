"""Tests for toxicity and quality classifier accuracy on held-out rows. The insults and junk texts are synthetic."""

import math
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rooftally.llm import frames, logistic, quality, queries, toxicity
from rooftally.llm.frames import read, select_labelled_documents
from rooftally.llm.kernels.char_grams import extract_features
from tests.llm.corpus import (
    documents,
    generate_prose,
    read_sample_column,
    sample_dir,
    table,
    generate_words,
)

_INSULTS = ("zquaxx", "wyprock")


def _labelled(spark, rows):
    return table(spark, rows, "doc_id long, text string, label int")


def test_logistic_regression_minimises_regularised_loss():
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=(3, 500))
    weights = rng.uniform(0.5, 1, 500)
    labels = (rng.random(500) < logistic.sigmoid(2 * inputs[0] - inputs[1] + 1)).astype(
        int
    )
    features = [(slice(None), values) for values in inputs]
    intercept, coefficients = logistic.fit(
        features, labels, weights, l1=20, l2=2, tolerance=1e-9
    )
    residuals = weights * (logistic.sigmoid(intercept + coefficients @ inputs) - labels)
    assert residuals.sum() == pytest.approx(0, abs=1e-6)
    assert (inputs @ residuals + 2 * coefficients)[:2] == pytest.approx([-20, 20])
    assert coefficients[2] == 0
    assert logistic.fit(features, labels, weights, l1=0, l2=2, least=0)[1][1] == 0


@pytest.fixture(scope="module")
def insult_model(spark):
    """Train a model where a third of the rows duplicate one toxic text, whose benign words must not score as toxic."""
    rows = [
        (i, generate_prose(i) + f" {_INSULTS[i % 2]}" * (i % 5 == 0), int(i % 5 == 0))
        for i in range(300)
    ]
    edge_cases = [
        (None, None, 0),
        (400, "", 0),
        (401, _INSULTS[0], None),
        (402, _INSULTS[0], 7),
    ]
    return toxicity.train_toxicity(
        _labelled(spark, [*rows, *[rows[0]] * 150, *edge_cases])
    )


def test_log_count_ratio_ignores_duplicate_texts(insult_model):
    [shared_ngram] = set(extract_features("zquax", [4])) & set(
        extract_features("quaxx", [4])
    )
    [index] = np.flatnonzero(insult_model.features == shared_ngram)
    assert insult_model.log_ratios[index] == pytest.approx(
        math.log((30.5 / 61) / (0.5 / 242))
    )


def test_drop_toxic_detects_words_at_any_position_and_keeps_edge_cases(
    spark, insult_model
):
    long_text = generate_prose(999, 100_000)
    clean = [
        (1, generate_prose(0)),
        (2, long_text),
        (3, None),
        (4, ""),
        (None, generate_prose(500)),
        (1, generate_prose(0)),
    ]
    toxic = [
        (5, f"{long_text} {_INSULTS[0]}"),
        (None, f"{_INSULTS[1].upper()}\n{generate_prose(501)}"),
    ]
    input_df = documents(spark, [*clean, *toxic])
    filtered_df = toxicity.drop_toxic(input_df, insult_model)
    assert filtered_df.dtypes == input_df.dtypes
    assert [row[:2] for row in filtered_df.collect()] == clean


def test_single_class_model_predicts_base_rate(spark):
    model = toxicity.train_toxicity(_labelled(spark, [(1, generate_prose(1), 0)]))
    assert documents(spark, [(1, "any")]).select(model.score()).first()[
        0
    ] == pytest.approx(0.2)


def test_toxicity_is_accurate_on_held_out_rows_without_label_leakage(spark, tmp_path):
    labels = read_sample_column("labels", "toxic")
    held_out = {
        doc_id
        for doc_id in read_sample_column("documents", "text")
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [label ^ (doc_id in held_out) for doc_id, label in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir(), "documents.parquet"))

    scored, rescored = (
        queries.document_toxicity(spark, path).collect()
        for path in (sample_dir(), str(tmp_path))
    )
    assert sorted(scored) == sorted(rescored)
    assert {row.doc_id for row in scored if row.held_out} == held_out
    eval_pairs = [
        (row.predicted, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([predicted == label for predicted, label in eval_pairs]) >= 0.9
    assert np.mean([predicted for predicted, label in eval_pairs if label]) >= 0.5


def test_quality_is_accurate_on_held_out_rows_when_labels_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    corpus_df = read(spark, sample_dir(), "documents")
    labels = read_sample_column("labels", "quality")
    train_labels_df = read(spark, sample_dir(), "labels").filter("doc_id % 3 > 0")
    model = quality.train_quality(
        select_labelled_documents(corpus_df, train_labels_df, "quality")
    )
    retained_ids = {
        row.doc_id
        for row in quality.drop_low_quality(
            corpus_df, model, *queries.get_site_columns()
        ).collect()
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    (doc_id in retained_ids) == label
                    for doc_id in labels
                    if doc_id % 3 == 0 and labels[doc_id] == label
                ]
            )
            >= 0.9
        )


def test_estimate_priors_recovers_generating_parameters(spark):
    rng = np.random.default_rng(1)
    rates = rng.normal(rng.normal(0.6, 0.1, (1500, 1)), 0.05, (1500, 6)).clip(0, 1)
    sizes = rng.integers(1, 200, rates.shape)
    n_good = rng.binomial(sizes, rates).ravel().astype(float)
    path_stats = {
        "host": np.arange(1500).repeat(6),
        "documents": sizes.ravel().astype(float),
        "good": n_good,
        "squares": n_good,
    }
    priors = quality.estimate_priors(spark.createDataFrame(pa.table(path_stats)), 0.5)
    within_variance = (rates * (1 - rates)).mean()
    assert priors.corpus == pytest.approx(0.6, abs=0.01)
    assert priors.host_strength == pytest.approx(within_variance / 0.1**2, rel=0.15)
    assert priors.path_strength == pytest.approx(within_variance / 0.05**2, rel=0.15)


def test_uncertain_scores_shrink_to_site_prior_and_sparse_sites_to_corpus_prior(spark):
    rng = Random(1)
    rates = {
        ("farm", "a"): 0.1,
        ("farm", "b"): 0.15,
        ("news", "a"): 0.95,
        ("news", "b"): 0.95,
        ("news", "forum"): 0.3,
    }
    rates |= {(f"host{i}", path): 0.5 + i / 20 for i in range(10) for path in "ab"}
    rows = [
        ("", *site, 8.0 if rng.random() < rate else -8.0)
        for site, rate in rates.items()
        for _ in range(100)
    ]
    sites = [
        ("farm", "a"),
        ("farm", "new"),
        ("news", "a"),
        ("news", "forum"),
        ("unknown", "a"),
        ("tiny", "a"),
    ]
    rows += [
        *(("doubtful", *site, 0.0) for site in sites),
        ("clear", "farm", "a", 8.0),
        ("", "tiny", "a", -8.0),
    ]
    df = spark.createDataFrame(
        rows, "kind string, host string, path string, log_odds double"
    )
    scores = {
        row[:3]: row.score for row in quality.add_site_evidence(df, 0.0).collect()
    }

    farm, new_path, news, forum, unknown, tiny = (
        scores["doubtful", *site] for site in sites
    )
    assert farm < new_path < 0.5 < unknown < news
    assert forum < 0.5
    assert unknown == pytest.approx(0.65, abs=0.08)
    assert 0.4 < tiny < unknown
    assert scores["clear", "farm", "a"] > 0.99


def test_drop_low_quality_handles_edge_cases(spark):
    def generate_junk(seed: int) -> str:
        return (
            "### ".join(generate_words(seed, 50)),
            "!! ".join(generate_words(seed, 50)).upper(),
            "buy " * 50,
        )[seed % 3]

    rows = [
        (
            i,
            generate_junk(i) if i % 4 == 0 else generate_prose(i, 5 + i * i // 9),
            int(i % 4 > 0),
        )
        for i in range(120)
    ]
    model = quality.train_quality(
        _labelled(spark, [*rows, (None, None, 1), (200, generate_prose(1), None)])
    )
    cases = [(1, generate_prose(300), None, True)] * 2 + [
        (None, generate_prose(301), "a", True),
        (2, generate_prose(302, 50_000), "a", True),
    ]
    cases += [
        (None, generate_junk(1), "a", False),
        (3, None, "b", False),
        (4, " \n", None, False),
    ]
    corpus_df = table(
        spark, cases, "doc_id long, text string, source string, keep boolean"
    )
    filtered_df = quality.drop_low_quality(
        corpus_df, model, F.col("source"), F.lit(None)
    )
    assert filtered_df.dtypes == corpus_df.dtypes
    assert [row.keep for row in filtered_df.collect()] == [True] * 4
