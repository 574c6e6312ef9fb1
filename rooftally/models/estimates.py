"""Price and rent estimates for owners' requests and submissions. Scoring adds no shuffle."""

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.money import format_rupees, round_to_rupees
from rooftally.functions.text import normalize_text
from rooftally.models.features import (
    amenity_score,
    prepare_listing_inputs,
    prepare_request_inputs,
)
from rooftally.models.pricing import PricingModel, predict_by_purpose
from rooftally.operators.groups import deduplicate_events
from rooftally.operators.search import CRITERIA
from rooftally.operators.submissions import conform
from rooftally.schema import BUY, LISTING_FIELDS, PURPOSES, RENT

# Upgrades suggested to owners, mapping each column to its upgraded value.
UPGRADES = {
    "gym": "yes",
    "swimming_pool": "yes",
    "convention_hall": "yes",
    "furnishing": "full",
}


def filter_by_purpose(requests: DataFrame, *purposes: str) -> DataFrame:
    """Filter raw requests by purpose. Redelivered events are identical, so this can precede the deduplication shuffle."""
    return requests.filter(normalize_text("property_purpose").isin(*purposes))


def estimate_requests(
    requests: DataFrame, models: Sequence[PricingModel], **extra_columns: Column
) -> DataFrame:
    """Deduplicate and score requests, adding ``prediction``, a rounded ``estimate`` and, for sales, ``total_price``.

    Supports batch and streaming input. All three columns are null if no model covers the request's purpose.
    ``extra_columns`` are evaluated against the raw request and included in the output.
    """
    total_price = F.when(
        F.col("property_purpose") == BUY, F.col("prediction") * F.col("stated_area")
    )
    return predict_by_purpose(
        prepare_request_inputs(requests, **extra_columns), models
    ).withColumns(
        {
            "estimate": round_to_rupees(F.col("prediction")),
            "total_price": round_to_rupees(total_price),
        }
    )


def sale_estimates(requests: DataFrame, model: PricingModel) -> DataFrame:
    """Estimate the price per square foot and total price of each buy request, as numbers and formatted strings."""
    return estimate_requests(filter_by_purpose(requests, BUY), [model]).select(
        "request_id",
        F.col("stated_area").alias("square_feet"),
        "prediction",
        F.col("estimate").alias("price_per_sqft"),
        "total_price",
        format_rupees("estimate").alias("price_text"),
        format_rupees("total_price").alias("total_text"),
    )


def rent_estimates(requests: DataFrame, model: PricingModel) -> DataFrame:
    """Estimate the monthly rent of each rent request, as a number and a formatted string."""
    return estimate_requests(filter_by_purpose(requests, RENT), [model]).select(
        "request_id",
        "prediction",
        F.col("estimate").alias("monthly_rent"),
        format_rupees("estimate").alias("rent_text"),
    )


def estimate_listings(listings: DataFrame, models: Sequence[PricingModel]) -> DataFrame:
    """Score listings that have a price, returning their search criteria and the ``asked`` and ``predicted`` prices."""
    # Capture the criteria first: search distinguishes missing text from "unknown", but the models' cleaning does not.
    criteria = F.struct(
        *(
            normalize_text(name) if LISTING_FIELDS[name] == "string" else name
            for name in CRITERIA
        )
    )
    scored_dfs = (
        model.score_listings(listings.withColumn("criteria", criteria)).selectExpr(
            "criteria.*", "row_no", "label AS asked", "prediction AS predicted"
        )
        for model in models
    )
    return reduce(DataFrame.union, scored_dfs)


def estimate_upgrade_gains(
    requests: DataFrame, models: Sequence[PricingModel]
) -> DataFrame:
    """Estimate the gain from each upgrade a request lacks by rescoring it with only that upgrade applied."""
    inputs = prepare_request_inputs(filter_by_purpose(requests, *PURPOSES))
    missing_upgrades_sql = ", ".join(
        f"if({name} != '{value}', '{name}', NULL)" for name, value in UPGRADES.items()
    )
    variants = (
        predict_by_purpose(inputs, models, "base_prediction")
        .withColumn(
            "upgrade", F.expr(f"explode(array_compact(array({missing_upgrades_sql})))")
        )
        .withColumns(
            {
                name: F.expr(f"if(upgrade = '{name}', '{value}', {name})")
                for name, value in UPGRADES.items()
            }
        )
        .withColumn("amenity_score", amenity_score())
    )
    return predict_by_purpose(variants, models, "upgraded_prediction").selectExpr(
        "request_id",
        "upgrade",
        "property_purpose",
        "base_prediction",
        "upgraded_prediction",
        "upgraded_prediction - base_prediction AS gain",
    )


def evaluate_asking_prices(
    submissions: DataFrame, model: PricingModel, as_of: datetime.date
) -> DataFrame:
    """Compare each sale submission's asking price with the model's estimate and suggest a price change."""
    sales = conform(deduplicate_events(submissions, "submission_id")).filter(
        f"property_purpose = '{BUY}' AND square_feet > 0 AND sqft_cost > 0"
    )
    totals = model.predict(prepare_listing_inputs(sales, as_of)).select(
        "submission_id",
        F.col("total_sqft_cost").alias("asked_total"),
        "prediction",
        round_to_rupees(F.col("prediction") * F.col("square_feet")).alias(
            "estimated_total"
        ),
    )
    price_change = F.try_subtract("estimated_total", "asked_total")
    advice = (
        F.when(price_change > 0, "raise")
        .when(price_change < 0, "lower")
        .when(price_change == 0, "keep")
    )
    return totals.withColumns({"suggested_change": price_change, "advice": advice})
