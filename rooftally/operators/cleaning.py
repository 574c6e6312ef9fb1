"""Listing cleanup and the base views shared by several jobs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.money import asking_price, price_per_square_foot
from rooftally.functions.text import UNKNOWN, tidy_sql
from rooftally.operators.groups import compute_medians
from rooftally.schema import (
    BUY,
    BUY_MONEY_COLUMNS,
    MEASURES,
    PURPOSES,
    RENT,
    RENT_MONEY_COLUMNS,
)

QUARANTINE = "quarantine"
# The output tables that listings are routed to, and the columns omitted from each.
DESTINATIONS = {BUY: RENT_MONEY_COLUMNS, RENT: BUY_MONEY_COLUMNS, QUARANTINE: ()}

# Grouping key for listings that compete with each other.
PEER_GROUP = ("property_purpose", "locality", "house_type")

_IS_PRICED = "price > 0 AND square_feet > 0"

# SQL templates by column type. Adding zero normalizes -0.0 to 0.0; the two compare equal but format differently.
_NORMALIZE_TEMPLATES = {"string": tidy_sql("{0}"), "double": "{0} + 0"}
_FILL_UNKNOWN_TEMPLATES = {"string": f"coalesce({tidy_sql('{0}')}, '{UNKNOWN}')"}
_CLEAN_TEMPLATES = {
    **_FILL_UNKNOWN_TEMPLATES,
    "int": "coalesce({0}, 0)",
    "double": "nanvl(coalesce({0}, 0), 0)",
}


def _build_column_exprs(
    df: DataFrame, columns: Iterable[str], templates: dict[str, str]
) -> dict[str, str]:
    """Build SQL for each column (default: all) from its type's template. Types without a template are unchanged."""
    dtypes = dict(df.dtypes)
    return {
        name: f"{templates.get(dtypes[name], '{0}').format(name)} AS {name}"
        for name in columns or dtypes
    }


def select_normalized(df: DataFrame, *columns: str) -> DataFrame:
    """Select the columns (default: all), normalized for comparison. Blank strings become null."""
    return df.selectExpr(
        *_build_column_exprs(df, columns, _NORMALIZE_TEMPLATES).values()
    )


def select_normalized_or_unknown(df: DataFrame, *columns: str) -> DataFrame:
    """Select the columns (default: all) with text normalized, or ``'unknown'`` if missing. Numbers are unchanged."""
    return df.selectExpr(
        *_build_column_exprs(df, columns, _FILL_UNKNOWN_TEMPLATES).values()
    )


def clean(df: DataFrame, only: Iterable[str] = ()) -> DataFrame:
    """Normalize text and fill missing values: ``'unknown'`` for strings, 0 for numbers. Dates are unchanged.

    If ``only`` is given, all other columns are unchanged. Cleaning is idempotent.
    """
    cleaned_exprs = _build_column_exprs(df, only, _CLEAN_TEMPLATES)
    return df.selectExpr(*(cleaned_exprs.get(name, name) for name in df.columns))


def destination() -> Column:
    """Return the ``DESTINATIONS`` key that a cleaned listing is routed to."""
    return F.when(
        F.col("property_purpose").isin(*PURPOSES), F.col("property_purpose")
    ).otherwise(QUARANTINE)


def filter_sales_and_rentals(listings: DataFrame) -> DataFrame:
    """Filter normalized listings to sales and rentals, and add the asking ``price``."""
    return listings.filter(F.col("property_purpose").isin(*PURPOSES)).withColumn(
        "price", asking_price()
    )


def with_prices(listings: DataFrame) -> DataFrame:
    """Add the asking ``price`` to normalized listings, plus ``unit_price`` where both price and area are positive."""
    unit_price = F.when(F.expr(_IS_PRICED), price_per_square_foot(F.col("price")))
    return listings.withColumn("price", asking_price()).withColumn(
        "unit_price", unit_price
    )


def filter_priced_listings(listings: DataFrame) -> DataFrame:
    """Apply :func:`with_prices` and keep only the listings that have a unit price."""
    return with_prices(listings).filter(_IS_PRICED)


def fill_with_medians(listings: DataFrame) -> DataFrame:
    """Cast the measures to double and impute nulls and NaNs with each column's exact median."""
    measures = listings.selectExpr(
        "row_no",
        *(f"nanvl(cast({name} AS double), NULL) AS {name}" for name in MEASURES),
    )
    values = measures.select(
        F.posexplode(F.array(*MEASURES)).alias("measure_no", "value")
    )
    medians = {
        MEASURES[row.measure_no]: row.median
        for row in compute_medians(values, ["measure_no"], "value").collect()
    }
    return measures.select(
        "row_no",
        *(
            F.coalesce(name, F.lit(medians.get(name, 0.0))).alias(name)
            for name in MEASURES
        ),
        F.expr(" + ".join(f"int({name} IS NULL)" for name in MEASURES)).alias(
            "filled_count"
        ),
    )
