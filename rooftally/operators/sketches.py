"""Approximate aggregations using fixed-size sketches, for when an exact result isn't worth the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.operators.cleaning import (
    select_normalized,
    select_normalized_or_unknown,
    filter_sales_and_rentals,
)
from rooftally.operators.search import CRITERIA

# HyperLogLog with 2^14 buckets has a standard error of 0.8%.
_HLL_BITS = 14
# The quantile rank error is at most 1/500 of a group's row count.
_QUANTILE_ACCURACY = 500
# A frequent-items sketch of this size has a count error of at most 0.03% of all rows.
_TRACKED_ITEMS = 10_000
_WEEK_DAYS = 7
_MERGE_FAN_IN = 256


def _merge_shard() -> Column:
    """Return a shard key for merging global sketches in two stages, so no task receives one from every partition."""
    return (F.spark_partition_id() % _MERGE_FAN_IN).alias("shard")


def estimate_column_cardinalities(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    hashes = select_normalized(df).selectExpr(
        *(f"nvl2({name}, xxhash64({name}), NULL) AS {name}" for name in df.columns)
    )
    shards = hashes.select("*", _merge_shard()).groupBy("shard")
    shard_sketches = shards.agg(
        *(
            F.expr(
                f"(count({name}) AS n, hll_sketch_agg({name}, {_HLL_BITS}) AS hll) AS {name}"
            )
            for name in df.columns
        )
    )
    by_column = shard_sketches.unpivot([], df.columns, "column_name", "part").groupBy(
        "column_name"
    )
    estimates = by_column.agg(
        F.sum("part.n").alias("value_count"),
        F.hll_sketch_estimate(F.hll_union_agg("part.hll")).alias("approx_distinct"),
    )
    names = ", ".join(repr(name) for name in df.columns)
    all_columns = df.sparkSession.sql(f"SELECT explode(array({names})) AS column_name")
    return all_columns.join(estimates, "column_name", "left").fillna(0)


def estimate_price_percentiles(listings: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per purpose and locality."""
    prices = filter_sales_and_rentals(select_normalized_or_unknown(listings)).filter(
        "price > 0"
    )
    percentiles = prices.groupBy("property_purpose", "locality").agg(
        F.count("*").alias("listing_count"),
        F.percentile_approx("price", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
            "bands"
        ),
    )
    return percentiles.selectExpr(
        "* EXCEPT (bands)", "bands[0] AS p10", "bands[1] AS p50", "bands[2] AS p90"
    )


def estimate_active_customers(searches: DataFrame) -> DataFrame:
    """Estimate the distinct customers who searched on each day and in its trailing seven-day window.

    One sketch is built per day; weekly counts come from the union of the daily sketches.
    """
    customer_searches = select_normalized(
        searches, "searched_at", "customer_email"
    ).filter("customer_email IS NOT NULL")
    daily_sketches = customer_searches.groupBy(
        F.col("searched_at").cast("date").alias("day")
    ).agg(F.hll_sketch_agg("customer_email", _HLL_BITS).alias("customers"))
    windowed_sketches = daily_sketches.withColumn(
        "days_later", F.expr(f"explode(sequence(0, {_WEEK_DAYS - 1}))")
    )
    estimates = windowed_sketches.groupBy(
        F.date_add("day", "days_later").alias("search_date")
    ).agg(
        F.expr(
            "max(if(days_later = 0, hll_sketch_estimate(customers), NULL)) AS daily_customers"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("weekly_customers"),
    )
    return estimates.filter("daily_customers IS NOT NULL")


def find_frequent_criteria(searches: DataFrame, min_share: float) -> DataFrame:
    """Find the criteria sets estimated to make up at least ``min_share`` of rows, with approximate counts."""
    if not 0.001 <= min_share <= 1:
        raise ValueError(
            "min_share must lie between 0.001 and 1; below that the sketch is too coarse"
        )
    key_parts = ", ".join(f"coalesce(string({name}), '*')" for name in CRITERIA)
    criteria = select_normalized(searches, *CRITERIA).select(
        F.expr(f"concat_ws('|', {key_parts}) AS criteria"), _merge_shard()
    )
    shard_sketches = criteria.groupBy("shard").agg(
        F.count("*").alias("searches"),
        F.expr(f"approx_top_k_accumulate(criteria, {_TRACKED_ITEMS}) AS sketch"),
    )
    # Spark can't combine an empty set of sketches. Group by a constant so that empty input yields no rows instead.
    merged = shard_sketches.groupBy(F.lit("all")).agg(
        F.sum("searches").alias("searches"),
        F.expr(f"approx_top_k_combine(sketch, {_TRACKED_ITEMS}) AS sketch"),
    )
    # At most 1 / min_share criteria sets can reach the threshold; fetch twice as many to allow for sketch error.
    top_k = merged.selectExpr(
        "searches", f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)}))"
    )
    frequent = top_k.filter(F.col("count") >= F.col("searches") * min_share)
    return frequent.selectExpr("item AS criteria", "count AS approx_count")
