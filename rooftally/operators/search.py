"""Search listings by the five main criteria, for a single customer or in bulk.

An unset criterion is a wildcard, so joining searches directly to listings would require a nested loop join and
produce one row per match. Instead, listings are aggregated into *cells*, one per combination of the five values.
A cell satisfies at most 32 criteria sets, one per subset of its values, and these can be found with an
equi-join. Cost therefore scales with the sum of listings and searches rather than their product.
"""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.text import column_key, normalize_text, normalize_value
from rooftally.operators.cleaning import select_normalized
from rooftally.operators.groups import (
    MAX_BROADCAST_BYTES,
    with_running_counts_by_id,
    lookup_join,
    lookup_join_exploded,
    deduplicate_events,
    estimate_size_bytes,
    spread,
)
from rooftally.schema import LISTING_FIELDS
from rooftally.session import run_concurrently
from rooftally.sources.folders import materialize

CRITERIA = ("property_purpose", "locality", "house_type", "bhk", "property_age")
# The same columns as a composite key, with the most selective column first for sorting.
CRITERIA_KEY = ("locality", "property_age", "bhk", "property_purpose", "house_type")
# Number of matches shown to a customer per page.
PAGE_SIZE = 10

Criterion = str | int | float | datetime.date | None


def _equals(name: str, value: Criterion) -> Column:
    if LISTING_FIELDS[name] == "string":
        return normalize_text(name) == normalize_value(str(value))
    return F.col(name) == F.lit(value).try_cast(
        "date" if LISTING_FIELDS[name] == "date" else "double"
    )


def filter_by_criteria(
    listings: DataFrame, criteria: Mapping[str, Criterion], ignore_unknown: bool = False
) -> DataFrame:
    """Return the listings that match every non-empty criterion. Any listing column can be a criterion.

    Keys are insensitive to case and spaces. Unknown keys raise ``ValueError`` unless ``ignore_unknown`` is set.
    """
    filters = {
        column_key(key): value
        for key, value in criteria.items()
        if value is not None and normalize_value(str(value))
    }
    unknown_columns = sorted(filters.keys() - LISTING_FIELDS.keys())
    if unknown_columns and not ignore_unknown:
        raise ValueError(f"Listings have no column {', '.join(unknown_columns)}")
    for name in sorted(filters.keys() & LISTING_FIELDS.keys()):
        listings = listings.filter(_equals(name, filters[name]))
    return listings


def tidy_searches(searches: DataFrame, *columns: str) -> DataFrame:
    """Normalize the criteria and any extra columns, and deduplicate by ``search_id`` (batch or streaming)."""
    return deduplicate_events(
        select_normalized(searches, "search_id", *CRITERIA, *columns), "search_id"
    )


def get_distinct_criteria(searches: DataFrame) -> DataFrame:
    """Return the distinct criteria sets used in the searches."""
    return select_normalized(searches, *CRITERIA_KEY).distinct()


def aggregate_matches(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``match_count`` per key and keep the ten lowest row numbers in ``first_matches``.

    Rows are pre-aggregated within each partition, so a hot key contributes only one row per partition.
    """
    agg_exprs = [
        F.expr("sum(match_count) AS match_count"),
        F.expr(
            f"slice(sort_array(flatten(collect_list(first_matches))), 1, {PAGE_SIZE}) AS first_matches"
        ),
    ]
    partial_aggs = (
        matches.withColumn("_task", F.spark_partition_id())
        .groupBy(*keys, "_task")
        .agg(*agg_exprs)
    )
    return partial_aggs.groupBy(*keys).agg(*agg_exprs)


def as_matches(df: DataFrame) -> DataFrame:
    """Convert each row to a single match of its ``row_no``, as input for :func:`aggregate_matches`."""
    return df.selectExpr(
        "* EXCEPT (row_no)", "1L AS match_count", "array(row_no) AS first_matches"
    )


def aggregate_listing_cells(listings: DataFrame) -> DataFrame:
    """Aggregate listings in a single scan to one row per cell, with ``match_count`` and ``first_matches``."""
    return aggregate_matches(
        as_matches(select_normalized(listings, "row_no", *CRITERIA)), CRITERIA_KEY
    )


def join_cells_to_criteria(cells: DataFrame, among: DataFrame) -> DataFrame:
    """Join each cell to every criteria set it satisfies in ``among``, a table of distinct criteria sets.

    The matched criteria replace the cell's values. Only the column combinations used in ``among`` are generated, and
    a null cell value matches only an unset criterion.
    """
    bitmask_sql = " + ".join(
        f"if({name} IS NULL, 0, {1 << bit})" for bit, name in enumerate(CRITERIA)
    )
    used_masks, size_bytes = among.agg(
        F.expr(f"collect_set({bitmask_sql})"), estimate_size_bytes(among)
    ).first()
    subsets = spread(cells).withColumn(
        "_set", F.explode_outer(F.lit(sorted(used_masks)).cast("array<int>"))
    )
    masked_columns = {
        name: F.expr(f"if((_set & {1 << bit}) != 0, {name}, NULL)")
        for bit, name in enumerate(CRITERIA)
    }
    criteria = (
        subsets.filter(f"(_set & ({bitmask_sql})) = _set")
        .withColumns(masked_columns)
        .drop("_set")
    )
    # Spark would estimate the broadcast size from the search files, where a criteria set takes only a few bytes.
    return lookup_join_exploded(
        criteria,
        among.hint("merge") if size_bytes > MAX_BROADCAST_BYTES else among,
        CRITERIA_KEY,
    )


def count_matches(listings: DataFrame, among: DataFrame) -> DataFrame:
    """Return ``match_count`` and ``first_row_no`` for each criteria set with at least one match."""
    agg_exprs = F.sum("match_count").alias("match_count"), F.min("first_row_no").alias(
        "first_row_no"
    )
    matches = select_normalized(listings, "row_no", *CRITERIA).selectExpr(
        "*", "1L AS match_count", "row_no AS first_row_no"
    )
    return (
        join_cells_to_criteria(matches.groupBy(*CRITERIA_KEY).agg(*agg_exprs), among)
        .groupBy(*CRITERIA_KEY)
        .agg(*agg_exprs)
    )


def get_first_pages(cells: DataFrame, among: DataFrame) -> DataFrame:
    """Return ``match_count`` and ``first_matches`` for each criteria set with at least one match."""
    return aggregate_matches(join_cells_to_criteria(cells, among), CRITERIA_KEY)


def get_first_page_listings(listings: DataFrame, among: DataFrame) -> DataFrame:
    """Return the first pages exploded to one ``row_no`` per row. A listing appears on at most 32 pages.

    The result is materialized so that Spark knows it is small and can join it to the listings without shuffling them.
    """
    pages = get_first_pages(aggregate_listing_cells(listings), among)
    return materialize(
        pages.selectExpr(*CRITERIA_KEY, "explode(first_matches) AS row_no")
    )


def match_searches(searches: DataFrame, cells: DataFrame) -> DataFrame:
    """Return a ``found`` flag, ``match_count`` and ``first_matches`` for each search."""
    return lookup_join(
        tidy_searches(searches),
        get_first_pages(cells, get_distinct_criteria(searches)),
        CRITERIA_KEY,
    ).selectExpr(
        "search_id",
        "match_count IS NOT NULL AS found",
        "coalesce(match_count, 0) AS match_count",
        "coalesce(first_matches, array()) AS first_matches",
    )


def join_results_to_searches(searches: DataFrame, results: DataFrame) -> DataFrame:
    """Inner join results computed per criteria set back to the individual searches."""
    return lookup_join(tidy_searches(searches), results, CRITERIA_KEY, "inner").drop(
        *CRITERIA
    )


def _count_searches(searches: DataFrame) -> DataFrame:
    return (
        tidy_searches(searches)
        .groupBy(*CRITERIA_KEY)
        .agg(F.count("*").alias("search_count"))
    )


def build_result_sets(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Build the full, numbered result set for each criteria set that specifies all five criteria."""
    complete_criteria = materialize(_count_searches(searches).dropna())
    results = lookup_join(
        select_normalized(listings, "row_no", *CRITERIA),
        complete_criteria,
        CRITERIA_KEY,
        "inner",
    )
    numbered = with_running_counts_by_id(results, CRITERIA_KEY, "row_no")
    return numbered.selectExpr(
        "row_no",
        *CRITERIA,
        "before + 1 AS result_no",
        "total AS match_count",
        "search_count",
    )


def get_result_page(
    results: DataFrame, criteria: Mapping[str, Criterion], page_no: int = 1
) -> DataFrame:
    """Return a page of stored :func:`build_result_sets` output, whose normalized values allow predicate pushdown."""
    filters = {column_key(key): value for key, value in criteria.items()}
    for name in CRITERIA:
        results = results.filter(
            F.col(name)
            == F.lit(normalize_value(str(filters[name]))).try_cast(LISTING_FIELDS[name])
        )
    return results.filter(
        F.col("result_no").between((page_no - 1) * PAGE_SIZE + 1, page_no * PAGE_SIZE)
    )


def find_relaxations(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """For searches with no matches, find each single criterion whose removal would produce results."""
    drop_options = ", ".join(repr(name) for name in ("nothing", *CRITERIA))
    variants = get_distinct_criteria(searches).selectExpr(
        "struct(*) AS asked", f"explode(array({drop_options})) AS dropped"
    )
    variants = variants.selectExpr(
        "*",
        *(f"if(dropped = '{name}', NULL, asked.{name}) AS {name}" for name in CRITERIA),
    )
    counts = count_matches(listings, among=variants.select(*CRITERIA_KEY).distinct())

    # Dropping an unset criterion is a no-op, so it is never suggested for a search with no matches.
    matched_variants = lookup_join(variants, counts, CRITERIA_KEY, "inner").groupBy(
        "asked"
    )
    candidates = matched_variants.agg(
        F.collect_list(F.struct("dropped", "match_count", "first_row_no")).alias("ways")
    )
    relaxations = candidates.filter(
        "NOT array_contains(ways.dropped, 'nothing')"
    ).selectExpr("asked.*", "inline(ways)")
    return join_results_to_searches(searches, relaxations)


def compute_exposure(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Count the searches each listing matches and those that show it on their first page."""
    demand = materialize(_count_searches(searches))
    normalized = select_normalized(listings, "row_no", *CRITERIA)

    cells = (
        normalized.select(*CRITERIA_KEY).distinct().selectExpr("*", "struct(*) AS cell")
    )
    cell_demand = join_cells_to_criteria(cells, among=demand).select(
        "cell.*", "search_count"
    )
    match_counts = cell_demand.groupBy(*CRITERIA_KEY).agg(
        F.sum("search_count").alias("matched_searches")
    )

    pages = lookup_join(
        get_first_pages(aggregate_listing_cells(listings), among=demand),
        demand,
        CRITERIA_KEY,
        "inner",
    )
    impressions = pages.selectExpr("explode(first_matches) AS row_no", "search_count")
    impression_counts = impressions.groupBy("row_no").agg(
        F.sum("search_count").alias("shown_searches")
    )

    match_counts, impression_counts = run_concurrently(
        listings.sparkSession, materialize, [match_counts, impression_counts]
    )
    return (
        lookup_join(normalized, match_counts, CRITERIA_KEY)
        .drop(*CRITERIA)
        .join(impression_counts, "row_no", "left")
        .fillna(0)
    )


def compute_demand_and_supply(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Count listings, searches, distinct customers and zero-result searches per purpose and locality."""
    market_keys = ["property_purpose", "locality"]
    market_searches = tidy_searches(searches, "customer_email").dropna(
        subset=market_keys
    )
    counts = count_matches(
        listings, among=get_distinct_criteria(searches).dropna(subset=market_keys)
    )
    demand = (
        lookup_join(market_searches, counts, CRITERIA_KEY)
        .groupBy(*market_keys)
        .agg(
            F.count("*").alias("search_count"),
            F.count_distinct("customer_email").alias("customer_count"),
            F.count_if(F.col("match_count").isNull()).alias("empty_searches"),
        )
    )
    supply = (
        select_normalized(listings, *market_keys)
        .dropna()
        .groupBy(*market_keys)
        .agg(F.count("*").alias("listing_count"))
    )
    joined = supply.join(demand, market_keys, "full").fillna(0)
    return joined.withColumn(
        "searches_per_listing", F.try_divide("search_count", "listing_count")
    )
