"""Select the listing to recommend for a search, computed once per distinct criteria set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.money import percent_below
from rooftally.operators.cleaning import (
    PEER_GROUP,
    select_normalized,
    filter_priced_listings,
    with_prices,
)
from rooftally.operators.groups import top_n_per_group, lookup_join, compute_medians
from rooftally.operators.search import (
    CRITERIA_KEY,
    join_cells_to_criteria,
    get_first_page_listings,
)


def _select_best_bargain(candidates: DataFrame) -> DataFrame:
    return top_n_per_group(
        candidates, CRITERIA_KEY, [F.desc("bargain_pct"), "row_no"], 1
    )


def compute_market_rates(listings: DataFrame) -> DataFrame:
    """Compute the ``median`` price per square foot by purpose, locality and house type."""
    offers = filter_priced_listings(select_normalized(listings)).dropna(
        subset=PEER_GROUP
    )
    return compute_medians(offers, PEER_GROUP, "unit_price").drop("value_count")


def recommend_by_peer_median(listings: DataFrame, criteria: DataFrame) -> DataFrame:
    """For each criteria set, return the first-page listing with the largest discount to its peer median unit price.

    If no listing on the page has a price, fall back to the first one, with a null ``bargain_pct``.
    """
    first_page = get_first_page_listings(listings, criteria).select(
        F.struct(*CRITERIA_KEY).alias("criteria"), "row_no"
    )
    candidates = lookup_join(
        first_page.join(with_prices(select_normalized(listings)), "row_no"),
        compute_market_rates(listings),
        PEER_GROUP,
    )
    discount_pct = percent_below(F.col("unit_price"), F.col("median"))
    return _select_best_bargain(
        candidates.select(
            "criteria.*",
            "row_no",
            "unit_price",
            F.col("median").alias("peer_median"),
            discount_pct.alias("bargain_pct"),
        )
    )


def recommend_by_estimate(estimates: DataFrame, criteria: DataFrame) -> DataFrame:
    """For each criteria set, return the listing with the largest discount to its estimate among all matches.

    ``estimates`` must have the five normalized criteria columns, ``row_no``, ``asked`` and ``predicted``.
    """
    discount_pct = percent_below(F.col("asked"), F.col("predicted"))
    scored = estimates.withColumn(
        "bargain_pct", F.when(F.col("predicted") > 0, discount_pct)
    )
    best_per_cell = _select_best_bargain(scored).filter("bargain_pct IS NOT NULL")
    return _select_best_bargain(join_cells_to_criteria(best_per_cell, among=criteria))
