"""Deterministic train/test splits for model evaluation."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.hashing import hash_bucket
from rooftally.models.features import ModelSpec, prepare_listing_inputs
from rooftally.operators.cleaning import select_normalized
from rooftally.schema import PURPOSES

FOLDS = 5
# This fold (20% of the rows) is held out when training the saved models.
TEST_FOLD = 0
DEFAULT_SEED = 42


def fold_to_split(fold: Column) -> Column:
    """Map a fold number to ``'test'`` or ``'train'``."""
    return F.when(fold == TEST_FOLD, "test").otherwise("train").alias("split")


def labelled_rows(
    listings: DataFrame, spec: ModelSpec, as_of: datetime.date
) -> DataFrame:
    """Return the listings eligible for training, with the model inputs, ``label`` and a ``fold`` assigned per row.

    Listings without a price are excluded rather than labelled with a price of 0.
    """
    df = prepare_listing_inputs(listings, as_of).filter(
        f"{spec.label} > 0 AND property_purpose = '{spec.purpose}'"
    )
    return df.withColumns(
        {"label": F.col(spec.label), "fold": hash_bucket("row_no", FOLDS, DEFAULT_SEED)}
    )


def split_by_property(listings: DataFrame, seed: int) -> DataFrame:
    """Assign sales and rentals a ``split`` by property ID, so that no property leaks between train and test."""
    sales_and_rentals = select_normalized(listings).filter(
        F.col("property_purpose").isin(*PURPOSES)
    )
    fold = F.nvl2(
        F.col("property_id"),
        hash_bucket("property_id", FOLDS, seed),
        hash_bucket("row_no", FOLDS, seed),
    )
    return sales_and_rentals.withColumn("split", fold_to_split(fold))
