"""Jobs that produce property valuations for owners.

Scoring uses the models saved in ``output_dir``. A model is trained first only if none has been saved yet, using
``as_of`` as the reference date.
"""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rooftally.models import estimates, rent_lines
from rooftally.models.features import DEFAULT_AS_OF, PRICE_MODEL, RENT_MODEL
from rooftally.operators import peers
from rooftally.sources.tables import build_request_from_form
from rooftally.workspace import Workspace


def predict_sale_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the estimated price per square foot and total price for each sale valuation request."""
    workspace = Workspace(spark, input_dir, output_dir)
    [model] = workspace.models(as_of, [PRICE_MODEL])
    prices = estimates.sale_estimates(workspace.table("valuation_requests"), model)
    return workspace.outputs.publish("price_estimates", prices)


def predict_monthly_rents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the estimated monthly rent for each rental valuation request."""
    workspace = Workspace(spark, input_dir, output_dir)
    [model] = workspace.models(as_of, [RENT_MODEL])
    rents = estimates.rent_estimates(workspace.table("valuation_requests"), model)
    return workspace.outputs.publish("rent_estimates", rents)


def value_one_property(
    spark: SparkSession,
    input_dir: str,
    form: Mapping[str, object],
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Estimate price or rent from one form's values, keyed by column name, using ``as_of`` as the request date."""
    workspace = Workspace(spark, input_dir, output_dir)
    estimate_df = estimates.estimate_requests(
        build_request_from_form(spark, form, as_of), workspace.models(as_of)
    )
    return estimate_df.select(
        "property_purpose", "prediction", "estimate", "total_price"
    )


def amenity_upgrade_gains(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Estimate the change in valuation from adding a gym, a pool, a convention hall or full furnishing."""
    workspace = Workspace(spark, input_dir, output_dir)
    models = workspace.models(as_of)
    return estimates.estimate_upgrade_gains(
        workspace.table("valuation_requests"), models
    )


def advise_submission_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Recommend whether to raise or lower the asking price of each sale submission, and by how much."""
    workspace = Workspace(spark, input_dir, output_dir)
    [model] = workspace.models(as_of, [PRICE_MODEL])
    return estimates.evaluate_asking_prices(
        workspace.table("listing_submissions"), model, as_of
    )


def score_requests_with_locality_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each rent request with its locality's regression of rent on area, falling back to the global fit."""
    workspace = Workspace(spark, input_dir, output_dir)
    return rent_lines.estimate_rent_by_locality(
        workspace.table("valuation_requests"), workspace.listings()
    )


def comparable_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """For each valuation request, find the ``count`` listings in its peer group that are closest in area."""
    workspace = Workspace(spark, input_dir, output_dir)
    return peers.find_nearest_by_area(
        workspace.table("valuation_requests"), workspace.listings(), count
    )
