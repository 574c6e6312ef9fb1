"""Resumable end-to-end pipeline from raw inputs to estimates."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rooftally.models import estimates, pricing
from rooftally.models.features import (
    DEFAULT_AS_OF,
    MODELS,
    PRICE_MODEL,
    RENT_MODEL,
    ModelSpec,
)
from rooftally.operators import cleaning
from rooftally.session import run_concurrently
from rooftally.sources import folders
from rooftally.sources.tables import table_path
from rooftally.stores.listings import MERGED_OUTPUT
from rooftally.stores.models import ModelStore
from rooftally.workspace import Workspace

_INPUT_TABLES = ("listings", "listing_submissions", "valuation_requests")
_ESTIMATORS = {
    PRICE_MODEL: estimates.sale_estimates,
    RENT_MODEL: estimates.rent_estimates,
}


def _build_refresh_id(workspace: Workspace, as_of: datetime.date) -> str:
    """Build a refresh id from the date, input files and merged uploads. A run resumes only if all are unchanged."""
    paths = [
        *(table_path(workspace.input_dir, table) for table in _INPUT_TABLES),
        workspace.outputs.versions(MERGED_OUTPUT).path,
    ]
    return f"{as_of}-{folders.signature(workspace.spark, paths)}"


def refresh_listing_site(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Ingest submissions, clean and split the stored listings, retrain both models and score all requests.

    Each stage reads the previous stage's output and is skipped if it has already completed for this refresh.
    Returns the row count of each stage.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    refresh_id = _build_refresh_id(workspace, as_of)
    store = workspace.listing_store()
    model_store = ModelStore(workspace.outputs)
    requests = workspace.table("valuation_requests")

    store.add(workspace.table("listing_submissions"), refresh_id)
    cleaned_df = workspace.outputs.publish(
        "clean_listings", cleaning.clean(store.listings()), label=refresh_id
    )
    listings_by_purpose = workspace.outputs.publish_parts(
        "listings_by_purpose",
        cleaned_df,
        cleaning.destination(),
        cleaning.DESTINATIONS,
        refresh_id,
    )

    def retrain_and_score(spec: ModelSpec) -> dict[str, DataFrame]:
        listings = listings_by_purpose[spec.purpose]
        model = model_store.load(spec, refresh_id) or model_store.train(
            spec, listings, as_of, refresh_id
        )
        metrics = pricing.hold_out_metrics(model.score_listings(listings), spec)
        workspace.outputs.publish(f"{spec.name}_metrics", metrics, label=refresh_id)
        scored_df = workspace.outputs.publish(
            f"{spec.name}_estimates",
            _ESTIMATORS[spec](requests, model),
            label=refresh_id,
        )
        return {
            f"{spec.name}_labelled": listings.filter(f"{spec.label} > 0"),
            f"{spec.name}_estimates": scored_df,
        }

    sale_outputs, rent_outputs = run_concurrently(spark, retrain_and_score, MODELS)
    stage_outputs = {
        "added": store.added(),
        "clean": cleaned_df,
        **listings_by_purpose,
        **sale_outputs,
        **rent_outputs,
    }
    row_counts = (
        df.selectExpr(f"'{stage}' AS stage", "count(*) AS row_count")
        for stage, df in stage_outputs.items()
    )
    return reduce(DataFrame.union, row_counts)
