"""Per-customer shortlists: listings ranked by the number of matching searches, then by recency.

Joining each customer to every listing that matches one of their searches would be quadratic. Instead, compatible
searches are merged into additional criteria sets, each weighted by the number of searches it satisfies. A
shortlisted listing must be among the ten newest of the most specific combination it matches; otherwise ten newer
listings would match as many searches. Only the first page of each combination therefore needs to be ranked.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.operators.groups import lookup_join
from rooftally.operators.search import (
    CRITERIA,
    CRITERIA_KEY,
    PAGE_SIZE,
    get_first_pages,
    aggregate_listing_cells,
    join_cells_to_criteria,
    tidy_searches,
)
from rooftally.session import run_concurrently
from rooftally.sources.folders import materialize

_CUSTOMER_KEY = "customer_email"


def _sum_searches(customer_criteria: DataFrame) -> DataFrame:
    return customer_criteria.groupBy(_CUSTOMER_KEY, *CRITERIA_KEY).agg(
        F.sum("searches").alias("searches")
    )


def _combine_criteria(customer_criteria: DataFrame) -> DataFrame:
    """Build each customer's criteria combinations, with the number of ``searches`` that each satisfies.

    For each criterion in turn, rows that leave it unset are also expanded with every value it takes in the
    customer's rows that share the same preceding criteria.
    """
    for index, name in enumerate(CRITERIA):
        join_keys = [_CUSTOMER_KEY, *CRITERIA[:index]]
        # Force a sort-merge join: both sides scale with customers, and compressed files understate the broadcast size.
        values = (
            customer_criteria.dropna(subset=name)
            .select(*join_keys, name)
            .distinct()
            .hint("merge")
        )
        narrowed = lookup_join(
            customer_criteria.filter(F.col(name).isNull()).drop(name),
            values,
            join_keys,
            "inner",
        )
        customer_criteria = materialize(
            _sum_searches(customer_criteria.unionByName(narrowed))
        )
    return customer_criteria


def build_shortlists(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each customer's top ten listings, with ``recommendation_no`` and the ``matched_searches`` count.

    Searches with no customer or no criteria are excluded.
    """
    customer_searches = (
        tidy_searches(searches, _CUSTOMER_KEY)
        .dropna(subset=_CUSTOMER_KEY)
        .dropna("all", subset=CRITERIA)
    )
    # First pages keep the lowest row numbers, so apply bitwise NOT to sort the newest rows first.
    newest_first = aggregate_listing_cells(
        listings.withColumn("row_no", F.bitwise_not("row_no"))
    )
    tables = [
        _sum_searches(customer_searches.withColumn("searches", F.lit(1))),
        newest_first,
    ]
    customer_criteria, cells = run_concurrently(
        searches.sparkSession, materialize, tables
    )

    # Prune searches with no matches, since any combination containing them has no matches either.
    matched_criteria = join_cells_to_criteria(
        cells.select(*CRITERIA_KEY), customer_criteria.select(*CRITERIA_KEY).distinct()
    ).distinct()
    customer_criteria = _combine_criteria(
        materialize(
            lookup_join(customer_criteria, matched_criteria, CRITERIA_KEY, "left_semi")
        )
    )
    first_pages = get_first_pages(
        cells, customer_criteria.select(*CRITERIA_KEY).distinct()
    )
    customer_pages = lookup_join(
        customer_criteria.hint("merge"), first_pages, CRITERIA_KEY, "inner"
    )
    candidates = customer_pages.selectExpr(
        _CUSTOMER_KEY, "searches", "explode(first_matches) AS flipped"
    )
    scored = candidates.groupBy(_CUSTOMER_KEY, "flipped").agg(
        F.max("searches").alias("matched_searches")
    )
    rank = F.row_number().over(
        Window.partitionBy(_CUSTOMER_KEY).orderBy(F.desc("matched_searches"), "flipped")
    )
    ranked = scored.withColumn("recommendation_no", rank).filter(
        F.col("recommendation_no") <= PAGE_SIZE
    )
    return ranked.selectExpr(
        _CUSTOMER_KEY, "recommendation_no", "~flipped AS row_no", "matched_searches"
    )
