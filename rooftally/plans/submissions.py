"""Jobs that process the properties owners submit through the entry form."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import validation
from rooftally.operators.groups import deduplicate_events
from rooftally.operators.submissions import ADDED, CONFORMED_COLUMNS, conform
from rooftally.workspace import Workspace


def _read_deduplicated_submissions(workspace: Workspace) -> DataFrame:
    return deduplicate_events(workspace.table("listing_submissions"), "submission_id")


def conform_submissions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform submissions to the listings' data types and category values, with total cost and maintenance fee."""
    workspace = Workspace(spark, input_dir, output_dir)
    return conform(_read_deduplicated_submissions(workspace)).selectExpr(
        *CONFORMED_COLUMNS
    )


def validate_submissions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the free-text fields that the form doesn't check, and publish submissions partitioned by outcome."""
    workspace = Workspace(spark, input_dir, output_dir)
    validated_df = validation.with_failed_fields(
        _read_deduplicated_submissions(workspace)
    )
    outcome_df = validated_df.selectExpr(
        "*", "if(is_valid, 'valid', 'quarantined') AS outcome"
    )
    published_df = workspace.outputs.publish(
        "validated_submissions", outcome_df, "outcome"
    )
    return published_df.select("submission_id", "is_valid", "failed_fields")


def ingest_submissions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new properties into the listing store with new ids, reject duplicates, and return all outcomes to date."""
    workspace = Workspace(spark, input_dir, output_dir)
    store = workspace.listing_store()
    store.add(workspace.table("listing_submissions"))
    return store.outcomes().selectExpr(
        "submission_id",
        "status",
        f"if(status = '{ADDED}', property_id, NULL) AS property_id",
        "total_sqft_cost",
        "maintenance_fee",
    )
