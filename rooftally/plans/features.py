"""Feature engineering and feature inspection jobs."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from rooftally.models import encoding, splits
from rooftally.models.features import (
    DEFAULT_AS_OF,
    FEATURE_COLUMNS,
    prepare_listing_inputs,
    prepare_request_inputs,
)
from rooftally.sources.folders import write_parquet
from rooftally.workspace import Workspace


def listing_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the five derived features of every listing: size, months to availability, photos, amenities, IT hub."""
    workspace = Workspace(spark, input_dir, output_dir)
    features = prepare_listing_inputs(workspace.listings(), as_of).select(
        "row_no", *FEATURE_COLUMNS
    )
    return workspace.outputs.publish("listing_features", features)


def request_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the five listing features for valuation requests, counting months from each request date."""
    workspace = Workspace(spark, input_dir, output_dir)
    return prepare_request_inputs(workspace.table("valuation_requests")).select(
        "request_id", *FEATURE_COLUMNS
    )


def category_indexes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the category encodings for sales and for rentals: each value with its frequency and index."""
    workspace = Workspace(spark, input_dir, output_dir)
    indexes = encoding.index_categories(workspace.listings())
    return workspace.outputs.publish("category_indexes", indexes)


def assemble_feature_vectors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish sales and rentals as labelled Spark ML feature vectors for experimenting with other estimators."""
    workspace = Workspace(spark, input_dir, output_dir)
    encoder = encoding.CategoryEncoder(
        category_indexes(spark, input_dir, workspace.outputs.path)
    )
    vectors = encoder.vectors(prepare_listing_inputs(workspace.listings(), as_of))
    with workspace.outputs.versions("feature_vectors").new() as path:
        write_parquet(vectors, path, "property_purpose")
    return encoding.describe_vectors(encoding.read_vectors(spark, path))


def encode_request_categories(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode valuation requests with the category indexes fitted on listings, and report unseen categories."""
    workspace = Workspace(spark, input_dir, output_dir)
    encoder = encoding.CategoryEncoder(category_indexes(spark, input_dir, output_dir))
    encoded_df = encoder.encode(
        prepare_request_inputs(workspace.table("valuation_requests"))
    )
    return encoded_df.select(
        "request_id", "property_purpose", "label_indexes", "unseen_columns"
    )


def request_category_drift(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure categorical feature drift between valuation requests and the listings used for training."""
    workspace = Workspace(spark, input_dir, output_dir)
    requests = workspace.table("valuation_requests")
    return encoding.compute_category_drift(requests, workspace.listings())


def split_train_test(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = splits.DEFAULT_SEED,
) -> DataFrame:
    """Publish an 80/20 train/test split of sales and rentals, grouped by property to prevent leakage."""
    workspace = Workspace(spark, input_dir, output_dir)
    split_df = splits.split_by_property(workspace.listings(), seed)
    published_df = workspace.outputs.publish("train_test_listings", split_df, "split")
    return published_df.select("row_no", "property_id", "property_purpose", "split")
