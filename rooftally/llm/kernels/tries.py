"""Candidate search over the sorted prefix tries of an LSH forest.

In sorted order, the longest common prefix (LCP) of two entries is the minimum LCP of the adjacent pairs between them.
Each entry is therefore paired with the following entries until the LCP falls below the required depth.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_DIFFERENCE_BITS = 16
_COMPACTION_THRESHOLD = 1 << 21


def _binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(values), -1)


def _iter_prefix_matches(
    paths: np.ndarray, trie_ids: np.ndarray, depths: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of entries in the same trie whose LCP length is in ``depths``, one offset at a time."""
    adjacent_lcp = (paths[1:] == paths[:-1]).cumprod(axis=1, dtype=np.uint8).sum(
        axis=1
    ) * (trie_ids[1:] == trie_ids[:-1])
    adjacent_lcp = np.append(adjacent_lcp, 0).astype(np.int16)
    left = np.arange(len(paths))
    lcp = adjacent_lcp
    offset = 1
    while (is_active := lcp >= depths.start).any():
        left, lcp = left[is_active], lcp[is_active]
        matches = left[lcp < depths.stop]
        yield matches, matches + offset
        lcp = np.minimum(lcp, adjacent_lcp[left + offset])
        offset += 1


def _max_difference_per_key(packed: list[np.ndarray]) -> np.ndarray:
    sorted_values = np.sort(np.concatenate(packed))
    return sorted_values[np.diff(sorted_values >> _DIFFERENCE_BITS, append=-1) != 0]


def find_candidates(
    batch: pa.RecordBatch, depths: range, threshold: float, max_difference: int
) -> pa.RecordBatch:
    """Return each text's candidate blocks, with the maximum sketch Hamming distance to its candidates in each block.

    A candidate pair has an LCP length in ``depths`` and passes the size and sketch filters. If a row holds two pieces
    of a large branch, only entries from different pieces are paired. Pairs within a core or party are always skipped.
    """
    entries = batch["entries"].flatten()
    trie_ids = pc.list_parent_indices(batch["entries"]).to_numpy()
    sizes = entries.field("size").to_numpy()
    pieces = entries.field("piece").to_numpy()
    sketches = _binary_to_matrix(entries.field("sketch"), np.uint64).T.copy()
    sides = np.where(
        batch["two_pieces"].to_numpy(zero_copy_only=False)[trie_ids],
        pieces,
        np.arange(len(trie_ids)),
    )
    cores, parties = (
        pc.coalesce(entries.field(name), entries.field("text_no")).to_numpy()
        for name in ("core", "party")
    )
    text_ids, text_idx = np.unique(
        entries.field("text_no").to_numpy(), return_inverse=True
    )
    block_ids, block_idx = np.unique(
        entries.field("block").to_numpy(), return_inverse=True
    )

    packed, num_pending = [text_idx[:0]], 0
    for left, right in _iter_prefix_matches(
        _binary_to_matrix(entries.field("path"), np.uint16), trie_ids, depths
    ):
        size_ratios = np.minimum(sizes[left], sizes[right]) / np.maximum(
            sizes[left], sizes[right]
        )
        is_cross_group = (
            (sides[left] != sides[right])
            & (cores[left] != cores[right])
            & (parties[left] != parties[right])
        )
        is_eligible = is_cross_group & (size_ratios >= threshold)
        left, right = left[is_eligible], right[is_eligible]
        differences = sum(
            np.bitwise_count(bits[left] ^ bits[right]).astype(np.int16)
            for bits in sketches
        )
        is_candidate = differences <= max_difference
        left, right, differences = (
            left[is_candidate],
            right[is_candidate],
            differences[is_candidate],
        )
        for src, dst in ((left, right), (right, left)):
            packed.append(
                (text_idx[src] * len(block_ids) + block_idx[dst]) << _DIFFERENCE_BITS
                | differences
            )
        if (num_pending := num_pending + 2 * len(left)) > _COMPACTION_THRESHOLD:
            packed = [_max_difference_per_key(packed)]
            num_pending = 0

    keys, differences = np.divmod(
        _max_difference_per_key(packed), 1 << _DIFFERENCE_BITS
    )
    columns = [
        text_ids[keys // len(block_ids)],
        block_ids[keys % len(block_ids)],
        differences,
    ]
    return pa.record_batch(columns, names=["text_no", "other_block", "difference"])
