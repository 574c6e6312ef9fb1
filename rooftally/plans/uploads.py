"""Jobs that process the CSV listing files uploaded by agents."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import history, uploads
from rooftally.stores.uploads import UploadStore
from rooftally.workspace import Workspace


def map_listing_file_headers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each upload's known, colliding, unknown and missing columns before it is loaded."""
    workspace = Workspace(spark, input_dir, output_dir)
    return uploads.map_headers(workspace.table("listing_csv"))


def infer_listing_file_schema(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each upload's column types from all of its values, to detect schema drift early."""
    workspace = Workspace(spark, input_dir, output_dir)
    return uploads.infer_types(workspace.table("listing_csv"))


def load_listing_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new uploads using each file's header, quarantine invalid records, and return all accepted to date."""
    workspace = Workspace(spark, input_dir, output_dir)
    store = UploadStore(workspace.outputs)
    store.load(workspace.table("listing_csv"))
    return store.accepted()


def upsert_listing_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the uploads into the listing store by property id, keeping the latest version of each property.

    Rows without an id can't be merged and are quarantined.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    uploads_df = load_listing_files(spark, input_dir, workspace.outputs.path)
    merged_df = workspace.listing_store().merge(uploads_df)
    return merged_df.select(
        "property_id",
        "action",
        "versions",
        "locality",
        "property_purpose",
        "square_feet",
        "owner_price_per_sqft",
        "rent_montly_cost",
        "availability_date",
    )


def build_listing_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each property's version history, including changed columns, from the raw listings and all uploads.

    The table has all columns and is rebuilt on each run. Only the columns needed to track price changes are returned.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    uploads_df = load_listing_files(spark, input_dir, workspace.outputs.path)
    history_df = workspace.outputs.publish(
        "listing_history", history.versions(workspace.table("listings"), uploads_df)
    )
    lineage_columns = ("property_id", "version_no", "row_no", "file_id", "record_no")
    return history_df.select(
        *lineage_columns,
        "changed_columns",
        "owner_price_per_sqft",
        "rent_montly_cost",
        "is_current"
    )
