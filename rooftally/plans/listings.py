"""Jobs that clean, validate, repair and export the stored listings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators import (
    cleaning,
    duplicates,
    identifiers,
    outliers,
    profiling,
    sketches,
    validation,
)
from rooftally.schema import BUY_MONEY_COLUMNS, LISTINGS_SCHEMA, RENT_MONEY_COLUMNS
from rooftally.sources.csv_files import read_csv, write_csv
from rooftally.sources.tables import check_schema
from rooftally.workspace import Workspace


def clean_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the listings with text normalized and missing values filled, to simplify downstream comparisons."""
    workspace = Workspace(spark, input_dir, output_dir)
    check_schema(spark, input_dir, "listings")
    return workspace.outputs.publish(
        "clean_listings", cleaning.clean(workspace.listings())
    )


def publish_buy_and_rent_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish cleaned sales and rentals as separate tables, quarantine the rest, and return each row's destination."""
    workspace = Workspace(spark, input_dir, output_dir)
    cleaned_df = cleaning.clean(workspace.listings())
    tables = workspace.outputs.publish_parts(
        "listings_by_purpose", cleaned_df, cleaning.destination(), cleaning.DESTINATIONS
    )
    tagged_dfs = (
        df.withColumn("destination", F.lit(name)) for name, df in tables.items()
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    base_columns = (
        "row_no",
        "destination",
        "property_id",
        "property_purpose",
        "locality",
        "square_feet",
    )
    return combined_df.select(*base_columns, *BUY_MONEY_COLUMNS, *RENT_MONEY_COLUMNS)


def export_listings_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the listings losslessly to CSV and return the rows read back from the export."""
    workspace = Workspace(spark, input_dir, output_dir)
    with workspace.outputs.versions("listings_csv").new() as path:
        write_csv(workspace.listings(), path)
    return read_csv(spark, [path], LISTINGS_SCHEMA)


def validate_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate listings against the site's form rules, publish them partitioned by outcome, and return violations."""
    workspace = Workspace(spark, input_dir, output_dir)
    validated_df = validation.with_rule_violations(
        workspace.listings(), workspace.table("form_fields")
    )
    outcome_df = validated_df.selectExpr(
        "*", "if(problems IS NULL, 'passed', 'quarantined') AS outcome"
    )
    published_df = workspace.outputs.publish(
        "validated_listings", outcome_df, "outcome"
    )
    return published_df.filter("outcome = 'quarantined'").selectExpr(
        "row_no", "explode(problems) AS (field_name, problem)"
    )


def profile_listing_columns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count null, blank, unnormalized and distinct values per listing column, to preview the effect of cleaning."""
    workspace = Workspace(spark, input_dir, output_dir)
    return profiling.profile_columns(workspace.listings().drop("row_no"))


def approx_column_cardinalities(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the cardinality of each listing column as a quick check before loading or encoding."""
    workspace = Workspace(spark, input_dir, output_dir)
    return sketches.estimate_column_cardinalities(workspace.listings().drop("row_no"))


def fill_listing_medians(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing measures with the column median, which introduces less bias than filling with 0."""
    workspace = Workspace(spark, input_dir, output_dir)
    return cleaning.fill_with_medians(workspace.listings())


def duplicate_listing_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate listings ignoring their ids, publish the result, and return the duplicate groups."""
    workspace = Workspace(spark, input_dir, output_dir)
    listings = workspace.listings()
    groups = workspace.outputs.publish(
        "record_groups", duplicates.group_exact_duplicates(listings)
    )
    deduplicated_df = listings.join(
        groups, listings.row_no == groups.first_row_no, "left_semi"
    )
    workspace.outputs.publish("distinct_listings", deduplicated_df)
    return groups.filter("copies > 1")


def link_relisted_properties(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link records of the same property transitively, across id changes and address corrections."""
    workspace = Workspace(spark, input_dir, output_dir)
    return duplicates.find_relisting_groups(workspace.listings())


def repair_property_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the listings with missing and reused ids replaced, and return the old-to-new id mapping."""
    workspace = Workspace(spark, input_dir, output_dir)
    repaired_df = identifiers.repair_ids(workspace.listings())
    published_df = workspace.outputs.publish("repaired_listings", repaired_df)
    return published_df.selectExpr(
        "row_no", "old_id", "status", "property_id AS new_id"
    )


def trim_price_outliers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deviations: float = 3.0,
) -> DataFrame:
    """Flag likely mistyped prices by sigma clipping within each peer group, iterating until no outliers remain."""
    workspace = Workspace(spark, input_dir, output_dir)
    return outliers.trim_outliers(workspace.listings(), deviations)
