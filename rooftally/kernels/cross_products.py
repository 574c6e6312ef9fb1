"""Feature cross-product sums (Gram matrix entries) for solving least squares."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of rows per input chunk and per output batch.
_CHUNK_ROWS = 10_000
# Maximum number of terms per accumulator, unless a single row has more.
_MAX_TERMS = 2048

# Sparse matrix entries in COO format: left term indices, right term indices and the sum for each pair.
_Cells = tuple[np.ndarray, np.ndarray, np.ndarray]


class _FoldAccumulator:
    """Sparse running sums for one fold. Only co-occurring terms are stored, so rare values use little memory."""

    def __init__(self) -> None:
        self.places: dict[str, int] = {}
        # Ascending keys that pack the left term index into the high 32 bits and the right into the low 32 bits.
        self._pairs = np.zeros(0, np.int64)
        self._sums = np.zeros(0)

    def add(
        self,
        terms: Sequence[str],
        left: np.ndarray,
        right: np.ndarray,
        sums: np.ndarray,
    ) -> None:
        term_indices = np.array(
            [self.places.setdefault(term, len(self.places)) for term in terms], np.int64
        )
        pair_keys, order = np.unique(
            term_indices[left] << 32 | term_indices[right], return_index=True
        )
        positions = np.searchsorted(self._pairs, pair_keys)
        is_new = np.searchsorted(self._pairs, pair_keys, "right") == positions
        self._sums[positions[~is_new]] += sums[order[~is_new]]
        self._sums = np.insert(self._sums, positions[is_new], sums[order[is_new]])
        self._pairs = np.insert(self._pairs, positions[is_new], pair_keys[is_new])

    def cells(self, fold: pa.Scalar) -> Iterator[pa.RecordBatch]:
        term_names = pa.array(list(self.places))
        for start in range(0, len(self._sums), _CHUNK_ROWS):
            nonzero_idx = start + np.flatnonzero(
                self._sums[start : start + _CHUNK_ROWS]
            )
            left, right = np.divmod(self._pairs[nonzero_idx], 1 << 32)
            columns = {
                "left": term_names.take(left),
                "right": term_names.take(right),
                "total": self._sums[nonzero_idx],
            }
            yield pa.record_batch({"fold": pa.repeat(fold, len(left)), **columns})


def _iter_fold_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    """Lazily split the batches into single-fold chunks, yielding ``(fold, chunk)`` pairs."""
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_ROWS):
            chunk = batch.slice(start, _CHUNK_ROWS)
            for fold in chunk["fold"].unique():
                yield fold, chunk.filter(pc.equal(chunk["fold"], fold))


def _get_nonzero_cells(
    block: np.ndarray, left_offset: int, right_offset: int
) -> _Cells:
    """Return the non-zero entries of a matrix block, with indices shifted by the given term offsets."""
    left, right = np.nonzero(block)
    return left_offset + left, right_offset + right, block[left, right]


def _compute_cross_products(
    batch: pa.RecordBatch,
    numbers: Sequence[str],
    categories: Sequence[str],
    max_terms: int,
) -> Iterator[tuple[list[str], _Cells]]:
    """Yield the batch's terms and their non-zero cross-products, with one entry per pair of terms.

    A batch with more than ``max_terms`` terms is split in half recursively. One-hot columns are never materialized:
    their products are computed as counts and sums per category value.
    """
    terms, indicators = list(numbers), []
    for name in categories:
        encoded = batch[name].dictionary_encode()
        indicators.append(
            (
                encoded.indices.to_numpy().astype(np.intp),
                len(encoded.dictionary),
                len(terms),
            )
        )
        terms += [f"{name}={value}" for value in encoded.dictionary.to_pylist()]
    if len(terms) > max_terms and len(batch) > 1:
        yield from _compute_cross_products(
            batch[: len(batch) // 2], numbers, categories, max_terms
        )
        yield from _compute_cross_products(
            batch[len(batch) // 2 :], numbers, categories, max_terms
        )
        return

    values = np.stack([batch[name].to_numpy() for name in numbers])
    blocks = [_get_nonzero_cells(np.triu(np.einsum("ir,jr->ij", values, values)), 0, 0)]
    for codes, size, offset in indicators:
        blocks.append(
            _get_nonzero_cells(
                np.stack([np.bincount(codes, column, size) for column in values]),
                0,
                offset,
            )
        )
        diagonal_idx = offset + np.arange(size)
        blocks.append((diagonal_idx, diagonal_idx, np.bincount(codes, None, size)))
    for (left, height, left_offset), (right, width, right_offset) in combinations(
        indicators, 2
    ):
        counts = np.bincount(left * width + right, None, height * width).reshape(
            height, width
        )
        blocks.append(_get_nonzero_cells(counts, left_offset, right_offset))
    yield terms, tuple(map(np.concatenate, zip(*blocks)))


def cross_products(
    batches: Iterable[pa.RecordBatch],
    numbers: Sequence[str],
    categories: Sequence[str],
    max_terms: int = _MAX_TERMS,
) -> Iterator[pa.RecordBatch]:
    """Yield partial cross-product sums for every pair of terms, per ``fold``.

    A term is either a double column or a one-hot indicator named ``column=value``. Only the sums are retained
    between batches, so memory usage is independent of the task's row count.
    """
    accumulators: dict[pa.Scalar, _FoldAccumulator] = {}
    for fold, chunk in _iter_fold_chunks(batches):
        for terms, cells in _compute_cross_products(
            chunk, numbers, categories, max_terms
        ):
            if (
                fold in accumulators
                and len(accumulators[fold].places.keys() | terms) > max_terms
            ):
                yield from accumulators.pop(fold).cells(fold)
            accumulators.setdefault(fold, _FoldAccumulator()).add(terms, *cells)
    for fold, accumulator in accumulators.items():
        yield from accumulator.cells(fold)
