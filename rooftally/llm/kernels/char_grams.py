"""Hashed character n-gram feature extraction and per-label feature counts."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

_HASH_BITS = 21
# Each n-gram has a presence feature and a density feature, to distinguish frequent use from a one-off occurrence.
FEATURES = 2 << _HASH_BITS
_DENSE_COUNT = 2
_DENSE_EVERY_CHARS = 1000

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


def extract_features(text: str, orders: Sequence[int]) -> np.ndarray:
    """Return the distinct features of the full text, lowercased and with line breaks treated as spaces."""
    codes = np.maximum(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32), _SPACE
    )
    rolling, hashes = np.zeros_like(codes), []
    for order in range(1, max(orders) + 1):
        last_codes = codes[order - 1 :]
        rolling = (rolling[: len(last_codes)] ^ last_codes) * _HASH_MULTIPLIER
        if order in orders:
            hashes.append(rolling)
    ngrams = np.sort(np.concatenate(hashes) >> (32 - _HASH_BITS))
    # In the sorted array, an n-gram meets the density threshold if it equals the entry `step` positions later.
    step = max(_DENSE_COUNT, len(codes) // _DENSE_EVERY_CHARS) - 1
    features = np.concatenate(
        [ngrams, ngrams[step:][ngrams[step:] == ngrams[:-step]] + (1 << _HASH_BITS)]
    )
    return np.concatenate(
        [features[:1], features[1:][features[1:] != features[:-1]]], dtype=np.intp
    )


def count_features_by_label(
    batches: Iterable[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Sum the weights of the ``clean`` and ``toxic`` rows containing each feature within one task."""
    counts = np.zeros((2, FEATURES))
    for batch in batches:
        for text, label, weight in zip(
            batch["text"], batch["label"].to_pylist(), batch["weight"].to_pylist()
        ):
            np.add.at(counts[label], extract_features(text.as_py(), orders), weight)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [seen.astype(np.int32), *counts[:, seen]], names=["feature", "clean", "toxic"]
    )


def iter_feature_indices(
    batches: Iterable[pa.Array], selected: np.ndarray, orders: Sequence[int]
) -> Iterator[list[np.ndarray]]:
    """For each batch, yield every text's features as indices into ``selected``, dropping unselected features."""
    indices = np.zeros(FEATURES, np.int32)
    is_selected = np.zeros(FEATURES, bool)
    indices[selected], is_selected[selected] = np.arange(len(selected)), True
    for texts in batches:
        features_per_text = (extract_features(text.as_py(), orders) for text in texts)
        yield [
            indices[features[is_selected.take(features)]]
            for features in features_per_text
        ]
