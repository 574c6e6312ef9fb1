"""Streaming jobs for owners' valuation requests and customers' searches, using the same operators as the batch jobs."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.text import normalize_text
from rooftally.models.estimates import estimate_requests
from rooftally.models.features import DEFAULT_AS_OF
from rooftally.operators import search
from rooftally.schema import PURPOSES
from rooftally.sources.folders import materialize
from rooftally.streaming.runner import StreamRun
from rooftally.workspace import Workspace


def stream_score_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Estimate price or rent for incoming requests using the saved models.

    Requests with a missing or unsupported purpose are quarantined with their original payload and a reason.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    requests = workspace.stream("valuation_requests", files_per_batch)
    purpose = normalize_text("property_purpose")
    reason = F.when(purpose.isNull(), "no_purpose").when(
        ~purpose.isin(*PURPOSES), "other_purpose"
    )
    rejected_request = F.when(reason.isNotNull(), F.struct(*requests.columns))
    scored = estimate_requests(
        requests, workspace.models(as_of), reason=reason, request=rejected_request
    )
    estimate_columns = (
        "request_id",
        "property_purpose",
        "prediction",
        "estimate",
        "total_price",
    )
    output_df = scored.selectExpr(
        *estimate_columns,
        "reason",
        "request",
        "nvl2(reason, 'quarantined', 'estimated') AS outcome"
    )
    table = StreamRun(workspace.outputs, "live_estimates", poll_seconds).append(
        output_df, partition_by="outcome"
    )
    return table.filter("outcome = 'estimated'").select(*estimate_columns)


def stream_answer_searches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Answer each incoming search with the match count and the first ten matching listings.

    Listings are pre-aggregated into cells once at startup, so micro-batches never rescan them.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    listing_cells = materialize(search.aggregate_listing_cells(workspace.listings()))
    searches = search.tidy_searches(
        workspace.stream("customer_searches", files_per_batch)
    )
    run = StreamRun(workspace.outputs, "live_search_answers", poll_seconds)
    return run.append_batches(
        searches,
        lambda batch: search.match_searches(batch, listing_cells).drop("found"),
    )
