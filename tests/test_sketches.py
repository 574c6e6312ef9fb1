"""Tests that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from rooftally.operators import sketches
from rooftally.plans import dashboards, listings, search
from tests.support.compare import index_by_key


def _is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_column_cardinalities(site):
    estimated = index_by_key(
        site.rows(listings.approx_column_cardinalities), "column_name"
    )
    exact = index_by_key(site.rows(listings.profile_listing_columns), "column_name")
    assert estimated.keys() == exact.keys()
    for name, profile in exact.items():
        assert (
            estimated[name]["value_count"]
            == profile["row_count"] - profile["null_count"] - profile["blank_count"]
        )
        assert _is_within_tolerance(
            estimated[name]["approx_distinct"], profile["distinct_count"]
        )


def test_price_quantiles(site):
    quantiles_by_group = index_by_key(
        site.rows(dashboards.approx_price_quantiles), "property_purpose", "locality"
    )
    groups = site.sql(
        "SELECT property_purpose, locality, list(price) AS prices FROM offers WHERE price > 0 GROUP BY ALL"
    )
    assert len(quantiles_by_group) == len(groups)
    for group in groups:
        quantiles = quantiles_by_group[group["property_purpose"], group["locality"]]
        prices = sorted(group["prices"])
        assert quantiles["listing_count"] == len(prices)
        assert quantiles["p10"] <= quantiles["p50"] <= quantiles["p90"]
        for probability, price in {
            0.1: quantiles["p10"],
            0.5: quantiles["p50"],
            0.9: quantiles["p90"],
        }.items():
            assert price in prices
            assert bisect_left(prices, price) <= (probability + 0.01) * len(prices) + 1
            assert bisect_right(prices, price) >= (probability - 0.01) * len(prices) - 1


def test_active_customers(site):
    estimated = index_by_key(site.rows(search.approx_active_customers), "search_date")
    visits = site.sql(
        "SELECT searched_at::DATE AS day, customer_email FROM tidy_searches WHERE customer_email IS NOT NULL"
    )
    assert estimated.keys() == {visit["day"] for visit in visits}
    for day, row in estimated.items():
        for column, window_days in {
            "daily_customers": 1,
            "weekly_customers": 7,
        }.items():
            customers = {
                visit["customer_email"]
                for visit in visits
                if 0 <= (day - visit["day"]).days < window_days
            }
            assert _is_within_tolerance(row[column], len(customers))


def test_popular_searches(site):
    estimated = {
        row["criteria"]: row["approx_count"]
        for row in site.rows(search.approx_popular_searches)
    }
    count_rows = site.sql("""
        SELECT
            array_to_string(list_transform(
                [s.property_purpose, s.locality, s.house_type, s.bhk::VARCHAR, s.property_age::VARCHAR],
                lambda part: coalesce(part, '*')
            ), '|') AS criteria,
            count(*) AS times
        FROM tidy_searches AS s JOIN customer_searches USING (search_id)
        GROUP BY ALL""")
    exact = {row["criteria"]: row["times"] for row in count_rows}
    total = sum(exact.values())
    assert {
        criteria for criteria, count in exact.items() if count > 0.002 * total
    } <= estimated.keys()
    for criteria, estimate in estimated.items():
        assert exact[criteria] >= 0.001 * total
        assert abs(estimate - exact[criteria]) <= 0.001 * total


def test_finds_frequent_criteria_when_cardinality_exceeds_sketch_capacity(spark):
    searches_df = spark.range(300_000).selectExpr(
        "'rent' AS property_purpose",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 = 1 THEN 'warm' ELSE string(id) END AS locality",
        "string(NULL) AS house_type",
        "2 AS bhk",
        "int(NULL) AS property_age",
    )
    estimated = dict(sketches.find_frequent_criteria(searches_df, 0.0015).collect())
    assert estimated == {
        "rent|hot|*|2|*": pytest.approx(100_000, abs=300),
        "rent|warm|*|2|*": pytest.approx(1000, abs=300),
    }
