"""Streaming ingestion jobs for listing submissions and customer sign-ups."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators.groups import deduplicate_events
from rooftally.operators.submissions import EXISTS
from rooftally.schema import CUSTOMER_ROLE
from rooftally.sources.folders import new_temp_path
from rooftally.streaming.runner import StreamRun
from rooftally.workspace import Workspace


def stream_dedupe_submissions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate the at-least-once submission stream into a table with exactly one row per submission."""
    workspace = Workspace(spark, input_dir, output_dir)
    submissions = deduplicate_events(
        workspace.stream("listing_submissions", files_per_batch), "submission_id"
    )
    delivered_df = StreamRun(
        workspace.outputs, "delivered_submissions", poll_seconds
    ).append(submissions)
    return delivered_df.selectExpr(
        "submission_id",
        "date(submitted_at) AS submitted_on",
        "locality",
        "property_purpose",
        "square_feet",
        "sqft_cost",
        "owner_email",
    )


def stream_ingest_submissions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Stream submitted properties into the listing store. Identical submissions map to the same listing and ID."""
    workspace = Workspace(
        spark, input_dir, output_dir or new_temp_path(spark, "output")
    )
    store = workspace.listing_store()
    submissions = workspace.stream("listing_submissions", files_per_batch)
    StreamRun(workspace.outputs, "submitted_listings", poll_seconds).for_each_batch(
        submissions, store.add
    )
    return store.outcomes().selectExpr(
        "submission_id",
        f"status = '{EXISTS}' AS already_listed",
        "property_id",
        "total_sqft_cost",
    )


def stream_register_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Create at most one customer account per email from the sign-up stream and return the new accounts."""
    workspace = Workspace(spark, input_dir, output_dir)
    store = workspace.account_store(CUSTOMER_ROLE)
    signups = workspace.stream("signups", files_per_batch)
    StreamRun(workspace.outputs, "customer_accounts", poll_seconds).for_each_batch(
        signups, store.register
    )
    return store.registrations().select("email", "signup_id", "name", "password_hash")
