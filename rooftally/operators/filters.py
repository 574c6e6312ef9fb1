"""Match searches on all their filters: the five standard criteria plus any other listing columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.text import column_key_sql, tidy_sql
from rooftally.operators.bitmaps import match_filter_lists
from rooftally.operators.cleaning import select_normalized
from rooftally.operators.filter_lists import list_id
from rooftally.operators.groups import lookup_join, deduplicate_events
from rooftally.operators.search import CRITERIA
from rooftally.schema import LISTING_FIELDS
from rooftally.sources.folders import materialize

# Filters are compared as strings, and hoa_fees has no canonical string representation.
FILTER_COLUMNS = tuple(name for name in LISTING_FIELDS if name != "hoa_fees")


def _names_sql(names) -> str:
    return ", ".join(repr(name) for name in names)


def _with_normalized_filters(searches: DataFrame) -> DataFrame:
    """Deduplicate searches and build their normalized ``filters``, keeping the last value for each key."""
    criteria_sql = ", ".join(
        f"('{name}' AS filter_key, string({name}) AS filter_value)" for name in CRITERIA
    )
    entry_sql = f"({column_key_sql('given.filter_key')} AS filter_key, {tidy_sql('given.filter_value')} AS filter_value)"
    normalized_sql = f"transform(concat(array({criteria_sql}), coalesce(other_filters, array())), given -> {entry_sql})"
    non_null_sql = f"filter({normalized_sql}, entry -> entry.filter_key IS NOT NULL AND entry.filter_value IS NOT NULL)"
    entries = deduplicate_events(searches, "search_id").selectExpr(
        "search_id", f"reverse({non_null_sql}) AS entries"
    )
    last_entry_sql = "element_at(entries, int(array_position(keys, key)))"
    with_keys = entries.withColumn("keys", F.col("entries.filter_key"))
    return with_keys.selectExpr(
        "search_id",
        f"transform(array_distinct(keys), key -> {last_entry_sql}) AS filters",
    )


def flatten_filters(searches: DataFrame) -> DataFrame:
    """Return one row per search and filter key; ``is_known`` flags keys that are listing columns."""
    exploded = (
        _with_normalized_filters(searches)
        .selectExpr("search_id", "inline_outer(filters)")
        .filter("filter_key IS NOT NULL")
    )
    return exploded.withColumn(
        "is_known", F.expr(f"filter_key IN ({_names_sql(LISTING_FIELDS)})")
    )


def match_searches_with_filters(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Apply each search's filters and return its ``filter_count``, exact ``match_count`` and ``first_matches``."""
    supported_sql = f"map_entries(map_from_entries(filter(filters, own -> own.filter_key IN ({_names_sql(FILTER_COLUMNS)}))))"
    search_filters = materialize(
        _with_normalized_filters(searches).withColumn("filters", F.expr(supported_sql))
    )
    matches = match_filter_lists(
        select_normalized(listings), search_filters.select("filters")
    )
    keyed_searches = search_filters.select(
        "search_id", F.size("filters").alias("filter_count"), list_id()
    )
    return lookup_join(keyed_searches, matches, ["list_id"]).selectExpr(
        "search_id",
        "filter_count",
        "coalesce(match_count, 0) AS match_count",
        "coalesce(first_matches, array()) AS first_matches",
    )
