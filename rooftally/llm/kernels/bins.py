"""Best-fit decreasing bin packing with variable bin sizes, applied to the pieces of one shard."""

from bisect import bisect_left, insort
from collections.abc import Mapping

import numpy as np
import pyarrow as pa


def _choose_bin_size(
    length: int, min_length: int, remaining_tokens: int, costs: Mapping[int, float]
) -> int:
    """Return the bin size with the lowest expected cost per packed token, preferring the smallest on ties."""

    def cost_per_token(size: int) -> float:
        gap = size % length
        return costs[size] / min(
            size - gap if gap < min_length else size, remaining_tokens
        )

    return min((size for size in sorted(costs) if size >= length), key=cost_per_token)


def pack_best_fit(
    lengths: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack lengths sorted in descending order. Return each piece's bin and offset, and each bin's load."""
    bins, offsets, loads = [], [], []
    gaps: list[int] = []
    bins_by_gap: dict[int, list[int]] = {}
    remaining_tokens = sum(lengths)
    for length in lengths:
        if (best_fit_idx := bisect_left(gaps, length)) < len(gaps):
            gap = gaps[best_fit_idx]
            bin_id = bins_by_gap[gap].pop()
            if not bins_by_gap[gap]:
                del bins_by_gap[gap], gaps[best_fit_idx]
        else:
            gap = _choose_bin_size(length, lengths[-1], remaining_tokens, costs)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        remaining_tokens -= length
        if gap - length not in bins_by_gap:
            insort(gaps, gap - length)
        bins_by_gap.setdefault(gap - length, []).append(bin_id)
    return bins, offsets, loads


def downsize_bins(loads: np.ndarray, costs: Mapping[int, float]) -> np.ndarray:
    """Return the cheapest bin size that fits each load."""
    sizes_by_cost = np.array(sorted(costs, key=lambda size: (costs[size], size)))
    return sizes_by_cost[(sizes_by_cost >= loads[:, None]).argmax(axis=1)]


def pack_shard(pieces: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    """Assign each piece to a sequence and offset. The upper 32 bits of ``sequence_id`` hold the shard number."""
    pieces = pieces.sort_by(
        [("n_tokens", "descending"), ("doc_id", "ascending"), ("piece_no", "ascending")]
    )
    bins, offsets, loads = map(
        np.array, pack_best_fit(pieces["n_tokens"].to_pylist(), costs)
    )
    placement_columns = {
        "sequence_id": (pieces["shard"][0].as_py() << 32) + bins,
        "sequence_offset": offsets.astype(np.int32),
        "sequence_tokens": loads[bins].astype(np.int32),
        "capacity": downsize_bins(loads, costs)[bins].astype(np.int32),
    }
    return pa.table(
        {name: pieces[name] for name in pieces.column_names if name != "shard"}
        | placement_columns
    )
