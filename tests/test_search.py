"""Tests for single-customer searches and searches with additional filters."""

import datetime
from random import Random

import pytest

from rooftally.operators.filters import match_searches_with_filters
from rooftally.operators.search import filter_by_criteria
from rooftally.plans import search
from rooftally.schema import CATEGORY_COLUMNS
from tests.support import made_up

_LISTINGS = [
    {
        "row_no": 1,
        "house_type": " Villa\t",
        "bhk": 2,
        "hoa_fees": 7.5,
        "availability_date": datetime.date(2025, 5, 3),
    },
    {"row_no": 2, "house_type": "villa", "bhk": 3},
    {"row_no": 3},
]


@pytest.mark.parametrize(
    ("criteria", "row_nos"),
    [
        ({" House TYPE": "VILLA "}, [1, 2]),
        ({"house_type": "villa", "BHK": "3"}, [2]),
        ({"HOA Fees ": 7.5, "availability date": "2025-05-03"}, [1]),
        ({"house_type": " ", "bhk": None}, [1, 2, 3]),
        ({"bhk": "many"}, []),
        ({"bhk": 2.5}, []),
    ],
)
def test_criteria_column_names_and_values_are_normalized(spark, criteria, row_nos):
    matches_df = filter_by_criteria(
        made_up.frame(spark, "listings", _LISTINGS), criteria
    )
    assert sorted(row.row_no for row in matches_df.collect()) == row_nos


def test_unknown_criterion_raises_unless_ignored(spark):
    listings_df = made_up.frame(spark, "listings", _LISTINGS)
    with pytest.raises(ValueError, match="colour"):
        filter_by_criteria(listings_df, {"Colour": "red"})
    assert (
        filter_by_criteria(listings_df, {"Colour": "red"}, ignore_unknown=True).count()
        == 3
    )


def test_reports_match_count_to_callback(spark, odd_site):
    counts = []
    matches_df = search.search_listings(
        spark, odd_site.input_dir, report_count=counts.append
    )
    assert counts == [len(matches_df.collect())]


def test_variable_length_filters_match_brute_force_search(spark):
    rng = Random(1)
    listings = [
        {name: rng.choice(["x", "x", "x", "1=x", None]) for name in CATEGORY_COLUMNS}
        for _ in range(300)
    ]
    filter_sets = [
        {
            key: row[key] or "x"
            for key in rng.sample(CATEGORY_COLUMNS, rng.randrange(13))
        }
        for row in listings
    ]
    searches = [
        {"search_id": i, "other_filters": list(filters.items())}
        for i, filters in enumerate(filter_sets)
    ]
    listings_df = made_up.frame(
        spark, "listings", [row | {"row_no": i} for i, row in enumerate(listings)]
    )

    expected = []
    for search_id, filters in enumerate(filter_sets):
        matches = [
            i for i, row in enumerate(listings) if filters.items() <= row.items()
        ]
        expected.append((search_id, len(filters), len(matches), matches[:10]))
    result_df = match_searches_with_filters(
        made_up.frame(spark, "customer_searches", searches), listings_df
    )
    assert sorted(result_df.collect()) == expected
