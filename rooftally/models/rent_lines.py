"""A baseline model that is easy to verify by hand: a simple linear regression of rent on area per locality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.cleaning import select_normalized_or_unknown
from rooftally.operators.groups import lookup_join, deduplicate_events
from rooftally.schema import RENT

# A line fits any two points exactly, so a meaningful regression needs at least three distinct areas.
MIN_DISTINCT_AREAS = 3


def _select_rentals(listings: DataFrame) -> DataFrame:
    rentals = select_normalized_or_unknown(listings).filter(
        f"rent_montly_cost > 0 AND square_feet > 0 AND property_purpose = '{RENT}'"
    )
    return rentals.selectExpr("locality", "square_feet", "rent_montly_cost AS rent")


def _fit_regressions_by_group(
    rentals: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    regressions = rentals.groupBy(*group_keys).agg(
        F.count("*").alias("listing_count"),
        F.regr_slope("rent", "square_feet").alias("slope"),
        F.regr_intercept("rent", "square_feet").alias("intercept"),
        F.var_pop("rent").alias("rent_variance"),
        F.count_distinct("square_feet").alias("areas"),
    )
    return regressions.filter(F.col("areas") >= MIN_DISTINCT_AREAS).drop("areas")


def fit_locality_regressions(listings: DataFrame) -> DataFrame:
    """Fit a regression per locality and return its coefficients, RMSE and R-squared.

    Errors are computed directly from the residuals, since subtracting variances loses precision when the fit is good.
    """
    rentals = _select_rentals(listings)
    regressions = _fit_regressions_by_group(rentals, ["locality"])
    area_stats = rentals.groupBy("locality", "square_feet").agg(
        F.count("*").alias("times"),
        F.avg("rent").alias("mean_rent"),
        F.var_pop("rent").alias("spread"),
    )
    sse = F.expr(
        "sum(times * (spread + pow(mean_rent - intercept - slope * square_feet, 2))) AS squares"
    )
    errors = (
        lookup_join(area_stats, regressions, ["locality"], "inner")
        .groupBy(*regressions.columns)
        .agg(sse)
    )
    return errors.selectExpr(
        "locality",
        "listing_count",
        "slope",
        "intercept",
        "sqrt(squares / listing_count) AS rmse",
        "1 - try_divide(squares / listing_count, rent_variance) AS r2",
    )


def estimate_rent_by_locality(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Predict rent for each rent request from its locality's regression, falling back to one fitted on all rentals."""
    rentals = _select_rentals(listings)
    overall = _fit_regressions_by_group(rentals, []).first()
    fallback, slope, intercept = (
        ("overall", overall.slope, overall.intercept)
        if overall
        else ("none", None, None)
    )

    rent_requests = select_normalized_or_unknown(
        deduplicate_events(requests, "request_id")
    ).filter(F.col("property_purpose") == RENT)
    joined = lookup_join(
        rent_requests, _fit_regressions_by_group(rentals, ["locality"]), ["locality"]
    )
    rent = F.coalesce("intercept", F.lit(intercept)) + F.coalesce(
        "slope", F.lit(slope)
    ) * F.col("square_feet")
    basis = F.when(F.col("slope").isNotNull(), "locality").otherwise(fallback)
    return joined.select(
        "request_id", basis.alias("basis"), rent.alias("predicted_rent")
    )
