"""Per-locality market metrics for the dashboards.

Each metric starts with an aggregation, so skewed keys such as a large locality or agency are reduced before any shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.money import price_per_square_foot, multiply_by_area
from rooftally.functions.text import UNKNOWN, normalize_or_unknown, tidy_sql
from rooftally.operators.cleaning import (
    select_normalized,
    select_normalized_or_unknown,
    filter_sales_and_rentals,
    filter_priced_listings,
)
from rooftally.operators.groups import (
    magnitude_bucket,
    compute_medians,
    deduplicate_events,
    with_running_totals,
)
from rooftally.schema import BUY, OWNER_ROLE, RENT
from rooftally.sources.folders import materialize

# Sentinel for a rolled-up column in subtotal rows. Real values are lower-case, so it can't collide with one.
ALL = "ALL"

_SUMMARY_LEVELS = ("property_purpose", "city", "locality", "house_type")
_MARKET_KEY = ("property_purpose", "locality")

# SQL predicates for whether a listing has each amenity; null if unknown.
_AMENITIES = {
    **{
        name: f"CASE {name} WHEN 'yes' THEN true WHEN 'no' THEN false END"
        for name in ("gym", "swimming_pool", "convention_hall")
    },
    **{
        name: f"nullif({name}, '{UNKNOWN}') != 'none'"
        for name in ("security", "it_hub_present")
    },
}


def summarize_localities(listings: DataFrame) -> DataFrame:
    """Roll up counts, prices and area by purpose, city, locality and house type, with a subtotal at each level."""
    offers = filter_sales_and_rentals(
        select_normalized_or_unknown(listings)
    ).selectExpr(
        *_SUMMARY_LEVELS,
        "if(price > 0, price, NULL) AS price",
        "if(square_feet > 0, double(square_feet), NULL) AS area",
    )
    price_counts = offers.groupBy(*_SUMMARY_LEVELS, "price").agg(
        F.count("*").alias("times"),
        F.sum("area").alias("area"),
        F.count("area").alias("areas"),
    )
    rollup_rows = (
        materialize(price_counts)
        .withColumn("depth", F.expr(f"explode(sequence(1, {len(_SUMMARY_LEVELS)}))"))
        .withColumns(
            {
                name: F.expr(f"if(depth > {level}, {name}, '{ALL}')")
                for level, name in enumerate(_SUMMARY_LEVELS)
            }
        )
    )
    totals = rollup_rows.groupBy(*_SUMMARY_LEVELS).agg(
        F.expr("sum(times) AS listing_count"),
        F.expr("sum(nvl2(price, times, 0)) AS priced_count"),
        F.expr("sum(double(price) * times) AS price_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.expr("try_divide(sum(area), sum(areas)) AS avg_square_feet"),
    )
    medians = compute_medians(rollup_rows, _SUMMARY_LEVELS, "price", weight="times")
    return totals.join(medians, list(_SUMMARY_LEVELS), "left").selectExpr(
        *_SUMMARY_LEVELS,
        "listing_count",
        "priced_count",
        "try_divide(price_sum, priced_count) AS avg_price",
        "median AS median_price",
        "min_price",
        "max_price",
        "avg_square_feet",
    )


def compute_markups(listings: DataFrame) -> DataFrame:
    """Compute the markup of asking price over government price per square foot, by locality and house type."""
    keys = ["locality", "house_type"]
    sales = select_normalized_or_unknown(listings).filter(
        f"property_purpose = '{BUY}' AND owner_price_per_sqft > 0 AND gov_price_per_sqft > 0"
    )
    means = sales.groupBy(*keys).agg(
        F.avg("owner_price_per_sqft").alias("avg_owner_price"),
        F.avg("gov_price_per_sqft").alias("avg_gov_price"),
        F.expr(
            "count_if(owner_price_per_sqft < gov_price_per_sqft) AS below_gov_count"
        ),
    )
    ratios = sales.withColumn(
        "markup", F.try_divide("owner_price_per_sqft", "gov_price_per_sqft")
    )
    return means.join(compute_medians(ratios, keys, "markup"), keys).selectExpr(
        *keys,
        "value_count AS listing_count",
        "avg_owner_price",
        "avg_gov_price",
        "median AS median_markup",
        "below_gov_count",
    )


def compute_rental_yields(listings: DataFrame) -> DataFrame:
    """Rank localities by rental yield: median annual rent as a percentage of median sale price, per square foot."""
    offers = filter_sales_and_rentals(select_normalized(listings)).filter(
        f"locality IS NOT NULL AND price > 0 AND (property_purpose = '{BUY}' OR square_feet > 0)"
    )
    medians = compute_medians(
        offers.withColumn("unit_price", price_per_square_foot(F.col("price"))),
        _MARKET_KEY,
        "unit_price",
    )
    localities = medians.groupBy("locality").agg(
        F.expr(f"max(if(property_purpose = '{BUY}', value_count, NULL)) AS buy_count"),
        F.expr(
            f"max(if(property_purpose = '{RENT}', value_count, NULL)) AS rent_count"
        ),
        F.expr(
            f"max(if(property_purpose = '{BUY}', median, NULL)) AS median_price_per_sqft"
        ),
        F.expr(
            f"max(if(property_purpose = '{RENT}', median, NULL)) AS median_rent_per_sqft"
        ),
    )
    yields = localities.dropna().withColumn(
        "yield_pct", F.expr("1200 * median_rent_per_sqft / median_price_per_sqft")
    )
    rounded = materialize(yields).withColumn("rounded", F.round("yield_pct", 6))
    ranked = with_running_totals(
        rounded, [], [F.desc("rounded")], -magnitude_bucket("rounded")
    )
    return ranked.selectExpr(*yields.columns, "int(before + 1) AS yield_rank")


def compute_monthly_availability(listings: DataFrame) -> DataFrame:
    """Count new and cumulative listings per purpose, locality and month, filling in missing months."""
    dated = filter_sales_and_rentals(select_normalized_or_unknown(listings)).filter(
        "availability_date IS NOT NULL"
    )
    monthly_counts = dated.groupBy(
        *_MARKET_KEY, F.trunc("availability_date", "month").alias("month")
    ).count()
    # The window holds one row per calendar month, regardless of how many listings a locality has.
    window = Window.partitionBy(*_MARKET_KEY).orderBy("month")
    months_to_next = F.months_between(F.lead("month").over(window), "month").cast("int")
    cumulative = monthly_counts.withColumns(
        {
            "stock": F.sum("count").over(window),
            "lasts": F.coalesce(months_to_next, F.lit(1)),
        }
    )
    return cumulative.withColumn(
        "later", F.expr("explode(sequence(0, lasts - 1))")
    ).selectExpr(
        *_MARKET_KEY,
        "add_months(month, later) AS month_start",
        "if(later = 0, count, 0) AS new_listings",
        "stock AS available_listings",
    )


def compute_amenity_premiums(listings: DataFrame) -> DataFrame:
    """Compare the mean unit price with and without each amenity, by purpose and locality."""
    offers = filter_priced_listings(select_normalized_or_unknown(listings)).selectExpr(
        *_MARKET_KEY,
        "unit_price",
        *(f"{predicate} AS {name}" for name, predicate in _AMENITIES.items()),
    )
    agg_exprs = (
        F.expr(f"""(count_if({name}) AS with_count,
                 count_if(NOT {name}) AS without_count,
                 avg(if({name}, unit_price, NULL)) AS avg_with,
                 avg(if(NOT {name}, unit_price, NULL)) AS avg_without) AS {name}""")
        for name in _AMENITIES
    )
    market_stats = offers.groupBy(*_MARKET_KEY).agg(*agg_exprs)
    amenity_stats = market_stats.unpivot(
        list(_MARKET_KEY), list(_AMENITIES), "amenity", "sides"
    )
    comparable = amenity_stats.select(*_MARKET_KEY, "amenity", "sides.*").filter(
        "with_count > 0 AND without_count > 0"
    )
    return comparable.withColumn(
        "premium_ratio", F.col("avg_with") / F.col("avg_without")
    )


def _count_features(feature_lists: DataFrame, output_col: str) -> DataFrame:
    """Explode row counts per ``locality`` and ``features`` array into counts per locality and feature."""
    features_sql = f"array_distinct(array_compact(transform(features, item -> {tidy_sql('item')})))"
    exploded = feature_lists.select(
        normalize_or_unknown("locality"),
        F.expr(f"explode({features_sql}) AS feature"),
        "count",
    )
    return exploded.groupBy("locality", "feature").agg(F.sum("count").alias(output_col))


def count_security_features(listings: DataFrame, submissions: DataFrame) -> DataFrame:
    """Count stored listings and submissions per locality and security feature."""
    listing_counts = (
        listings.groupBy("locality", "security")
        .count()
        .withColumn("features", F.split("security", ","))
    )
    unique_submissions = deduplicate_events(submissions, "submission_id")
    submission_counts = unique_submissions.groupBy(
        "locality", F.col("security").alias("features")
    ).count()
    return (
        _count_features(listing_counts, "listing_count")
        .join(
            _count_features(submission_counts, "submission_count"),
            ["locality", "feature"],
            "full",
        )
        .fillna(0)
    )


def summarize_portfolios(listings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate listings by owner email and flag emails that belong to an owner account."""
    is_sale = F.col("property_purpose") == BUY
    is_rental = F.col("property_purpose") == RENT
    asking_value = F.when(
        is_sale & F.expr("owner_price_per_sqft > 0 AND square_feet > 0"),
        multiply_by_area("owner_price_per_sqft"),
    )
    rent = F.when(is_rental & F.expr("rent_montly_cost > 0"), F.col("rent_montly_cost"))
    owners = (
        select_normalized(listings)
        .filter("owner_email IS NOT NULL")
        .groupBy("owner_email")
        .agg(
            F.count("*").alias("listing_count"),
            F.count_if(is_sale).alias("buy_count"),
            F.count_if(is_rental).alias("rent_count"),
            F.count_distinct("property_id").alias("property_count"),
            F.count_distinct("locality").alias("locality_count"),
            F.sum(asking_value.otherwise(0)).alias("asking_value"),
            F.sum(rent.otherwise(0)).alias("monthly_rent"),
        )
    )
    emails = select_normalized(
        accounts.filter(F.col("user_role") == OWNER_ROLE), "email"
    ).distinct()
    joined = owners.join(emails, owners.owner_email == emails.email, "left")
    return joined.withColumn("has_account", F.col("email").isNotNull()).drop("email")
