"""Word shingle hashing, MinHash signatures, and exact comparison against a centre or between blocks of texts."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Odd multipliers near 2**64 and 2**32 divided by the golden ratio.
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)

_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 4096


def hash_words(text: str) -> np.ndarray:
    """Lowercase the text, split it on whitespace, and return a 64-bit hash of each word."""
    words = text.lower().split()
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``width``-word shingles.

    Input shorter than ``width`` produces one shingle, and empty input produces none.
    """
    count = max(len(words) - width + 1, 1)
    hashes = words[:count]
    for offset in range(1, min(width, len(words))):
        hashes = hashes * _HASH_MULTIPLIER_64 + words[offset : offset + count]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def min_shingle_hashes(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's minimum shingle hash, which most of its near-duplicates share, or 0 if it has no words."""
    min_hashes = [
        hash_shingles(hash_words(text.as_py()), width)[:1].sum() for text in texts
    ]
    return pa.array(np.array(min_hashes, np.uint64).view(np.int64))


def compute_minhash_signatures(
    texts: pa.Array, width: int, num_hashes: int, seed: int
) -> pa.Array:
    """Return each text's shingle count (``size``), 16-bit MinHash ``signature``, and 1-bit MinHash ``sketch``."""
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=num_hashes, dtype=np.uint32)
        | 1
    )
    min_hashes = np.full((len(texts), num_hashes), 2**32 - 1, np.uint32)
    sizes = []
    for minima, text in zip(min_hashes, texts):
        shingles = (hash_shingles(hash_words(text.as_py()), width) >> 32).astype(
            np.uint32
        )
        sizes.append(len(shingles))
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                (shingles[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers).min(
                    axis=0
                ),
                out=minima,
            )
    signatures = ((min_hashes * _HASH_MULTIPLIER_32) >> 16).astype(np.uint16)
    sketches = np.packbits(
        np.pad(signatures >> 15, ((0, 0), (0, -num_hashes % 64))), axis=1
    )
    as_bytes = (
        pa.array([row.tobytes() for row in matrix], pa.binary())
        for matrix in (signatures, sketches)
    )
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), *as_bytes], ["size", "signature", "sketch"]
    )


def compute_consensus_shingles(texts: pa.Table, width: int) -> pa.Table:
    """Aggregate one ``anchor`` group into a row of its majority ``shingles``, serialized as sorted hashes."""
    shingle_sets = [
        hash_shingles(hash_words(text.as_py()), width) for text in texts["text"]
    ]
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return pa.table(
        {
            "anchor": texts["anchor"][:1],
            "shingles": [shingles[2 * counts > len(shingle_sets)].tobytes()],
        }
    )


def compute_relative_distances(
    texts: pa.Array, centres: pa.Array, width: int, threshold: float
) -> pa.Array:
    """Return each text's distance from its centre as a fraction of the combined distance budget for a linked pair."""

    def relative_distance(text: str, centre: bytes) -> float:
        text_set = hash_shingles(hash_words(text), width)
        centre_set = np.frombuffer(centre, np.uint64)
        overlap = len(np.intersect1d(text_set, centre_set, assume_unique=True))
        budget = (1 - threshold) * len(centre_set)
        return (
            (len(centre_set) - overlap + threshold * (len(text_set) - overlap)) / budget
            if budget
            else np.inf
        )

    return pa.array(
        [
            relative_distance(text.as_py(), centre.as_py())
            for text, centre in zip(texts, centres)
        ],
        pa.float64(),
    )


def _count_shared_shingles(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful."""
    set_ids = np.arange(len(shingle_sets)).repeat(list(map(len, shingle_sets)))
    shingles = np.concatenate(shingle_sets)
    order = shingles.argsort()
    set_ids = set_ids[order]
    shingles = shingles[order]
    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    doc_freqs = np.diff(starts, append=len(shingles))

    # Merge shingles found in the same sets into one weighted column, so a long shared passage costs as little as one.
    set_hashes = np.array(
        [xxh3_64_intdigest(set_id.to_bytes(8)) for set_id in range(len(shingle_sets))],
        np.uint64,
    )
    shared = np.flatnonzero(doc_freqs > 1)
    _, first_idx, weights = np.unique(
        np.add.reduceat(set_hashes[set_ids], starts)[shared],
        return_index=True,
        return_counts=True,
    )
    columns = np.full(len(starts), -1)
    columns[shared[first_idx]] = np.arange(len(first_idx))
    columns = columns.repeat(doc_freqs)

    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)))
    for start in range(0, len(weights), _COLUMN_BATCH_SIZE):
        batch_weights = weights[start : start + _COLUMN_BATCH_SIZE]
        in_batch = (columns >= start) & (columns < start + len(batch_weights))
        incidence = np.zeros((len(shingle_sets), len(batch_weights)))
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence * batch_weights) @ incidence.T
    return overlaps


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]


def verify_block_pair(texts: pa.Table, width: int, threshold: float) -> pa.Table:
    """Compare the texts in blocks ``low`` and ``high``, which may be the same block, by exact Jaccard similarity.

    Return one row per linked text with the lowest text number in its connected component and its ``linked_texts`` and
    ``linked_rows`` (including exact duplicates) counts. All values are local to this block pair.
    """
    texts = texts.sort_by("text_no")
    text_ids = texts["text_no"].to_numpy()
    blocks = texts["block"].to_numpy()
    shingle_sets = [
        hash_shingles(hash_words(text.as_py()), width) for text in texts["text"]
    ]
    sizes = np.array(list(map(len, shingle_sets)))
    overlaps = _count_shared_shingles(shingle_sets)
    group_ids = text_ids if texts["low"][0] == texts["high"][0] else blocks
    adjacency = (overlaps / (sizes[:, None] + sizes - overlaps) >= threshold) & (
        group_ids[:, None] != group_ids
    )
    columns = {
        "text_no": text_ids,
        "lowest": text_ids[_label_connected_components(adjacency)],
        "linked_texts": adjacency.sum(axis=1),
        "linked_rows": adjacency @ texts["copies"].to_numpy(),
    }
    return pa.table(columns).filter(adjacency.any(axis=1))
