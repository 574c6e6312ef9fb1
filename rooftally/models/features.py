"""Feature engineering. Listings, requests and submissions share the same steps to prevent training-serving skew."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.parsing import date_sql
from rooftally.functions.text import UNKNOWN, strip_sql
from rooftally.operators.cleaning import clean
from rooftally.operators.groups import deduplicate_events
from rooftally.schema import (
    BUILDING_MEASURES,
    BUY,
    CATEGORY_COLUMNS,
    MEASURES,
    NEARBY_COUNTS,
    RENT,
)

# Default reference date for a listing's months_to_availability; jobs can override it. It is a
# parameter rather than the current date so that reruns produce the same model.
DEFAULT_AS_OF = datetime.date(2025, 4, 1)

FEATURE_COLUMNS = (
    "bhk_sqft",
    "months_to_availability",
    "has_photos",
    "amenity_score",
    "is_near_it_hub",
    "availability_missing",
)
_RAW_INPUTS = {*CATEGORY_COLUMNS, *MEASURES, "deposit_cost", "photos"}


@dataclass(frozen=True)
class ModelSpec:
    """A model's label, the listing purpose it applies to, and its ordered input features."""

    name: str
    purpose: str
    label: str
    numbers: tuple[str, ...]
    categories: tuple[str, ...]


PRICE_MODEL = ModelSpec(
    name="price",
    purpose=BUY,
    label="owner_price_per_sqft",
    numbers=(
        *MEASURES,
        "bhk_sqft",
        "months_to_availability",
        "amenity_score",
        "has_photos",
        "is_near_it_hub",
    ),
    categories=CATEGORY_COLUMNS,
)
RENT_MODEL = ModelSpec(
    name="rent",
    purpose=RENT,
    label="rent_montly_cost",
    numbers=(
        *BUILDING_MEASURES,
        "deposit_cost",
        "hoa_fees",
        *NEARBY_COUNTS,
        "bhk_sqft",
        "months_to_availability",
        "has_photos",
        "amenity_score",
        "is_near_it_hub",
    ),
    categories=tuple(name for name in CATEGORY_COLUMNS if name != "property_purpose"),
)
MODELS = (PRICE_MODEL, RENT_MODEL)


def amenity_score() -> Column:
    """Count the amenities in a cleaned row: gym, pool, convention hall and security."""
    facilities_sql = " + ".join(
        f"int({name} = 'yes')" for name in ("gym", "swimming_pool", "convention_hall")
    )
    return F.expr(f"{facilities_sql} + int(security NOT IN ('none', '{UNKNOWN}'))")


def _prepare_model_inputs(df: DataFrame, as_of: Column) -> DataFrame:
    months = F.months_between("availability_date", as_of, roundOff=False)
    return clean(df, only=_RAW_INPUTS.intersection(df.columns)).withColumns(
        {
            "bhk_sqft": F.expr("bigint(bhk) * square_feet"),
            "months_to_availability": F.coalesce(months, F.lit(0.0)),
            "has_photos": F.expr(f"int(photos NOT IN ('no', '{UNKNOWN}'))"),
            "amenity_score": amenity_score(),
            "is_near_it_hub": F.expr(
                f"int(it_hub_present NOT IN ('none', '{UNKNOWN}'))"
            ),
            "availability_missing": F.expr("availability_date IS NULL"),
        }
    )


def prepare_listing_inputs(listings: DataFrame, as_of: datetime.date) -> DataFrame:
    """Clean the listings' model inputs and add the derived features. Other columns are unchanged."""
    return _prepare_model_inputs(listings, F.lit(as_of))


def prepare_request_inputs(requests: DataFrame, **kept: Column) -> DataFrame:
    """Deduplicate batch or streaming requests and prepare them as in :func:`prepare_listing_inputs`.

    Months to availability are measured from each request's date. ``stated_area`` preserves the raw area, since the
    models fill a missing area with 0. The extra columns in ``kept`` are also computed from the raw request, after
    deduplication.
    """
    availability_date = F.expr(date_sql(strip_sql("availability_date")))
    parsed_requests = deduplicate_events(requests, "request_id").withColumns(
        {
            "availability_date": availability_date,
            "stated_area": F.col("square_feet"),
            **kept,
        }
    )
    return _prepare_model_inputs(parsed_requests, F.col("requested_at").cast("date"))
