"""Remove or pseudonymize owner contact data (PII) in customer-facing and dashboard outputs."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.money import multiply_by_area
from rooftally.functions.text import normalize_text
from rooftally.operators.cleaning import clean, filter_sales_and_rentals
from rooftally.schema import BUY, CONTACT_COLUMNS

_EXTRACT_TEXT_COLUMNS = (
    "property_id",
    "city",
    "locality",
    "property_purpose",
    "house_type",
    "furnishing",
)
_EXTRACT_VALUE_COLUMNS = (
    "bhk",
    "property_age",
    "square_feet",
    "availability_date",
    "price",
)


def drop_contact_columns(listings: DataFrame) -> DataFrame:
    """Drop the contact columns from the listings."""
    return listings.drop(*CONTACT_COLUMNS)


def require_no_contact_data(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if it has a contact column."""
    pii_columns = [name for name in df.columns if name.lower() in CONTACT_COLUMNS]
    if pii_columns:
        raise ValueError(
            f"Contact data must not be published: {', '.join(pii_columns)}"
        )
    return df


def owner_pseudonym(spark: SparkSession, secret: str) -> Column:
    """Hash the owner's email into a deterministic pseudonym. A non-empty secret prevents dictionary attacks.

    The secret is passed as a one-row DataFrame because a literal would appear in query plans and event logs.
    """
    prefix = spark.createDataFrame(pa.table({"prefix": [f"owner:{secret}:"]})).scalar()
    return F.sha2(F.concat(prefix, normalize_text("owner_email")), 256)


def dashboard_extract(listings: DataFrame, secret: str = "") -> DataFrame:
    """Select the dashboard columns for sales and rentals, with owners pseudonymized."""
    offers = filter_sales_and_rentals(clean(listings, only=_EXTRACT_TEXT_COLUMNS))
    asking_total = F.when(
        F.col("property_purpose") == BUY, multiply_by_area("price")
    ).otherwise(F.col("price"))
    return offers.select(
        "row_no",
        *_EXTRACT_TEXT_COLUMNS,
        *_EXTRACT_VALUE_COLUMNS,
        asking_total.alias("asking_total"),
        owner_pseudonym(listings.sparkSession, secret).alias("owner_key"),
    )
