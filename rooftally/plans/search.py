"""Jobs that run customer searches and analyze search activity."""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import filters, search, sketches
from rooftally.operators.privacy import drop_contact_columns
from rooftally.workspace import Workspace

log = logging.getLogger(__name__)

# Default values of the search form.
DEFAULT_SEARCH = MappingProxyType(
    {
        "Property Purpose": "rent",
        "Locality": "Zorvapet",
        "House Type": "apartment",
        "BHK": 2,
        "Property Age": 5,
    }
)


def search_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    criteria: Mapping[str, search.Criterion] = DEFAULT_SEARCH,
    ignore_unknown: bool = False,
    *,
    report_count: Callable[[int], object] | None = partial(
        log.info, "Found %d matching listings"
    ),
) -> DataFrame:
    """Return all listings that match ``criteria``, without the owner contact columns.

    ``report_count`` is called with the number of matches. Pass ``None`` to skip the count and avoid an extra scan.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    matches = drop_contact_columns(
        search.filter_by_criteria(workspace.listings(), criteria, ignore_unknown)
    )
    if report_count:
        report_count(matches.count())
    return matches


def answer_customer_searches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each search on its five criteria and publish the match count and the first ten listings."""
    workspace = Workspace(spark, input_dir, output_dir)
    searches = workspace.table("customer_searches")
    listings = workspace.listings()
    return workspace.outputs.publish(
        "search_answers",
        search.match_searches(searches, search.aggregate_listing_cells(listings)),
    )


def normalize_search_filters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each search into normalized key-value filters and flag keys that don't match a listing column."""
    workspace = Workspace(spark, input_dir, output_dir)
    return filters.flatten_filters(workspace.table("customer_searches"))


def search_with_all_filters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each search to listings using all of its filters, not just the five standard criteria."""
    workspace = Workspace(spark, input_dir, output_dir)
    return filters.match_searches_with_filters(
        workspace.table("customer_searches"), workspace.listings()
    )


def search_result_sets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full result set of each fully specified search, for pagination beyond the first ten results.

    The files are sorted by the criteria, so :func:`~rooftally.operators.search.get_result_page` can skip nearly all
    of the data using column statistics.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    results = search.build_result_sets(
        workspace.table("customer_searches"), workspace.listings()
    )
    sorted_results = results.sortWithinPartitions(*search.CRITERIA_KEY, "result_no")
    return workspace.outputs.publish("search_result_sets", sorted_results)


def relax_empty_searches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For zero-result searches, report which single criterion could be dropped and the resulting matches."""
    workspace = Workspace(spark, input_dir, output_dir)
    return search.find_relaxations(
        workspace.table("customer_searches"), workspace.listings()
    )


def listing_search_exposure(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count search matches and impressions per listing, to identify listings that are never shown."""
    workspace = Workspace(spark, input_dir, output_dir)
    return search.compute_exposure(
        workspace.table("customer_searches"), workspace.listings()
    )


def locality_demand_and_supply(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare search and listing volumes by purpose and locality, to identify unmet demand."""
    workspace = Workspace(spark, input_dir, output_dir)
    return search.compute_demand_and_supply(
        workspace.table("customer_searches"), workspace.listings()
    )


def approx_active_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and rolling seven-day active customer counts from search activity."""
    workspace = Workspace(spark, input_dir, output_dir)
    return sketches.estimate_active_customers(workspace.table("customer_searches"))


def approx_popular_searches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_share: float = 0.0015,
) -> DataFrame:
    """Find frequent search criteria whose results are worth precomputing."""
    workspace = Workspace(spark, input_dir, output_dir)
    return sketches.find_frequent_criteria(
        workspace.table("customer_searches"), min_share
    )
