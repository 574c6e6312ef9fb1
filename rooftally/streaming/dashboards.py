"""Streaming jobs that keep the live dashboard tables up to date."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.text import UNKNOWN
from rooftally.operators.groups import deduplicate_events
from rooftally.operators.submissions import conform
from rooftally.streaming.runner import StreamRun
from rooftally.workspace import Workspace

# Maps each activity to its (source table, event id column, event time column).
_ACTIVITY_SOURCES = {
    "search": ("customer_searches", "search_id", "searched_at"),
    "valuation": ("valuation_requests", "request_id", "requested_at"),
    "submission": ("listing_submissions", "submission_id", "submitted_at"),
    "signup": ("signups", "signup_id", "signed_up_at"),
    "login": ("login_attempts", "attempt_id", "attempted_at"),
}


def stream_daily_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain counts of searches, valuations, submissions, sign-ups and logins by event date, including late data."""
    workspace = Workspace(spark, input_dir, output_dir)
    streams = (
        workspace.stream(table, files_per_batch).selectExpr(
            f"date({time_column}) AS activity_date",
            f"'{activity}' AS activity",
            f"{id_column} AS event_id",
        )
        for activity, (table, id_column, time_column) in _ACTIVITY_SOURCES.items()
    )
    keys = ["activity_date", "activity"]
    events = reduce(DataFrame.union, streams).dropDuplicates(["activity", "event_id"])
    counts = events.groupBy(*keys).agg(F.count("*").alias("event_count"))
    return StreamRun(workspace.outputs, "daily_activity", poll_seconds).upsert(
        counts, keys
    )


def stream_locality_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the submission count, asking price aggregates and latest submission per locality and purpose."""
    workspace = Workspace(spark, input_dir, output_dir)
    keys = ["locality", "property_purpose"]
    submissions = conform(workspace.stream("listing_submissions", files_per_batch))
    projected = submissions.select(
        "submission_id", "submitted_at", *keys, "sqft_cost", "total_sqft_cost"
    ).fillna(UNKNOWN)
    totals = (
        deduplicate_events(projected, "submission_id")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("submission_count"),
            F.avg("sqft_cost").alias("avg_sqft_cost"),
            F.expr("coalesce(sum(total_sqft_cost), 0) AS total_cost"),
            F.expr("max(struct(submitted_at, submission_id, sqft_cost)) AS latest"),
        )
        .selectExpr(
            "* EXCEPT (latest)",
            "latest.submission_id AS latest_submission_id",
            "latest.sqft_cost AS latest_sqft_cost",
        )
    )
    return StreamRun(workspace.outputs, "locality_totals", poll_seconds).upsert(
        totals, keys
    )
