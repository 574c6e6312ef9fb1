"""Tests for executor-side kernels against plain Python loops, including inputs that require chunking."""

import tracemalloc
from collections import Counter
from itertools import combinations_with_replacement

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.kernels import cross_products

_VALUES = st.sampled_from(["x", "y", "a=b"])
_INPUTS = st.fixed_dictionaries(
    {
        "fold": st.integers(0, 2),
        "area": st.integers(-9, 9).map(float),
        "city": _VALUES,
        "view": _VALUES,
    }
)


@settings(database=None, deadline=None)
@given(st.lists(_INPUTS, min_size=1), st.sampled_from([3, 1000]))
def test_cross_products_match_explicit_one_hot_encoding(rows, max_terms):
    expected, actual = Counter(), Counter()
    for row in rows:
        terms = {
            "area": row["area"],
            f"city={row['city']}": 1,
            f"view={row['view']}": 1,
        }
        for left, right in combinations_with_replacement(terms, 2):
            expected[row["fold"], left, right] += terms[left] * terms[right]

    batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=4)
    for batch in cross_products.cross_products(
        batches, ["area"], ["city", "view"], max_terms
    ):
        for cell in batch.to_pylist():
            actual[cell["fold"], cell["left"], cell["right"]] += cell["total"]
    assert actual == expected


def test_cross_products_release_input_batches_and_emit_each_sum_once():
    baseline_bytes = pa.total_allocated_bytes()
    retained_bytes = []

    def generate_batches():
        for _ in range(30):
            retained_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            yield pa.record_batch(
                {"fold": [0] * 10_000, "area": [2.0] * 10_000, "city": ["x"] * 10_000}
            )

    cells = pa.Table.from_batches(
        cross_products.cross_products(generate_batches(), ["area"], ["city"])
    )
    assert max(retained_bytes) < 1_000_000
    assert cells["total"].to_pylist() == [1_200_000, 600_000, 300_000]


def test_cross_products_allocate_memory_only_for_cooccurring_values():
    cities = [f"city {i}" for i in range(2000)]
    table = pa.table({"fold": [0] * 2000, "area": [2.0] * 2000, "city": cities})
    for batch_size in (100, 2000):
        tracemalloc.start()
        try:
            batches = list(
                cross_products.cross_products(
                    table.to_batches(batch_size), ["area"], ["city"]
                )
            )
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert peak_bytes < 4_000_000
        assert Counter(pa.Table.from_batches(batches)["total"].to_pylist()) == {
            8000: 1,
            2: 2000,
            1: 2000,
        }


def test_cross_products_limit_output_batch_size():
    pairs = [(f"{city}", f"{view}") for city in range(150) for view in range(150)]
    table = pa.Table.from_pylist(
        [{"fold": 0, "area": 0.0, "city": city, "view": view} for city, view in pairs]
    )
    batches = list(
        cross_products.cross_products(table.to_batches(), ["area"], ["city", "view"])
    )

    expected = [(f"city={city}", f"view={view}", 1) for city, view in pairs]
    expected += [
        (f"{name}={i}", f"{name}={i}", 150)
        for name in ("city", "view")
        for i in range(150)
    ]
    cells = pa.Table.from_batches(batches).to_pylist()
    assert sorted(
        (cell["left"], cell["right"], cell["total"]) for cell in cells
    ) == sorted(expected)
    assert max(map(len, batches)) <= 10_000
