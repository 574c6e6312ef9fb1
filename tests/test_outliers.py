"""Tests that outlier trimming on price bucket aggregates matches a row-by-row reference implementation."""

import statistics
from collections import defaultdict
from itertools import count
from random import Random

import pytest

from rooftally.operators.outliers import trim_outliers
from rooftally.plans import listings
from tests.support import made_up
from tests.support.compare import assert_same_rows, collect_rows


def _trim_outliers_reference(prices: dict[int, float]) -> list[dict]:
    remaining, removed = dict(prices), {}
    for iteration in count(1):
        mean = statistics.fmean(remaining.values())
        threshold = (
            3 * statistics.stdev(remaining.values())
            if len(set(remaining.values())) > 1
            else float("inf")
        )
        outliers = [
            row_no
            for row_no, price in remaining.items()
            if abs(price - mean) > threshold
        ]
        if not outliers:
            break
        for row_no in outliers:
            removed[row_no] = iteration
            del remaining[row_no]
    return [
        {
            "row_no": row_no,
            "unit_price": price,
            "removed_in_round": removed.get(row_no),
            "peer_mean": mean,
        }
        for row_no, price in prices.items()
    ]


def test_outlier_trimming_matches_reference(site):
    groups = defaultdict(dict)
    for row in site.sql("SELECT * FROM offers WHERE unit_price IS NOT NULL"):
        groups[row["property_purpose"], row["locality"], row["house_type"]][
            row["row_no"]
        ] = row["unit_price"]
    expected = [
        row for prices in groups.values() for row in _trim_outliers_reference(prices)
    ]
    assert_same_rows(site.rows(listings.trim_price_outliers), expected)


@pytest.mark.parametrize(
    "resolution", [2, 16_384], ids=["cuts through bands", "fine bands"]
)
def test_long_tail_is_trimmed_over_multiple_iterations(spark, resolution):
    rng = Random(3)
    prices = dict(
        enumerate(float(round(1000 * rng.paretovariate(1.5))) for _ in range(400))
    )
    rows = [
        {
            "row_no": i,
            "property_purpose": "buy",
            "square_feet": 1,
            "owner_price_per_sqft": prices[i],
        }
        for i in prices
    ]
    expected = _trim_outliers_reference(prices)
    assert max(row["removed_in_round"] or 0 for row in expected) > 5
    assert_same_rows(
        collect_rows(
            trim_outliers(made_up.frame(spark, "listings", rows), resolution=resolution)
        ),
        expected,
    )


def test_rejects_threshold_that_could_empty_a_group(spark):
    with pytest.raises(ValueError, match="at least 1"):
        trim_outliers(made_up.frame(spark, "listings", []), deviations=0.5)
