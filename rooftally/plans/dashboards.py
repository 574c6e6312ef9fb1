"""Jobs that build the datasets for the market dashboards."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import market, peers, privacy, sketches, trends
from rooftally.workspace import Workspace


def publish_dashboard_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pseudonym_secret: str = "",
) -> DataFrame:
    """Publish the dashboard extract of sales and rentals, with owners pseudonymized and contact data removed."""
    workspace = Workspace(spark, input_dir, output_dir)
    extract = privacy.dashboard_extract(workspace.listings(), pseudonym_secret)
    return workspace.outputs.publish(
        "dashboard_extract", privacy.require_no_contact_data(extract)
    )


def locality_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the main dashboard table: counts, prices and area by purpose, city, locality and type, with subtotals."""
    workspace = Workspace(spark, input_dir, output_dir)
    summary = market.summarize_localities(workspace.listings())
    return workspace.outputs.publish("locality_summary", summary)


def approx_price_quantiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th price percentiles by purpose and locality."""
    workspace = Workspace(spark, input_dir, output_dir)
    return sketches.estimate_price_percentiles(workspace.listings())


def peer_comparison(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each listing's area and price with its peer group (same purpose, locality and house type)."""
    workspace = Workspace(spark, input_dir, output_dir)
    return peers.compare_with_peers(workspace.listings())


def owner_vs_government_price(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the markup of asking prices over government prices by locality and house type."""
    workspace = Workspace(spark, input_dir, output_dir)
    return market.compute_markups(workspace.listings())


def rental_yield_by_locality(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank localities by gross rental yield for property investors."""
    workspace = Workspace(spark, input_dir, output_dir)
    return market.compute_rental_yields(workspace.listings())


def availability_by_month(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count newly available listings by locality and month, with a running total."""
    workspace = Workspace(spark, input_dir, output_dir)
    return market.compute_monthly_availability(workspace.listings())


def amenity_price_premium(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare prices with and without each amenity within a locality."""
    workspace = Workspace(spark, input_dir, output_dir)
    return market.compute_amenity_premiums(workspace.listings())


def security_feature_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the stored listings and the submissions that mention each security feature, by locality."""
    workspace = Workspace(spark, input_dir, output_dir)
    submissions = workspace.table("listing_submissions")
    return market.count_security_features(workspace.listings(), submissions)


def owner_portfolios(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate listings by owner and flag whether each owner has an account to manage them."""
    workspace = Workspace(spark, input_dir, output_dir)
    accounts = workspace.accounts()
    return market.summarize_portfolios(workspace.listings(), accounts)


def asking_price_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the weekly asking price trend of new sale submissions by locality.

    A submission is new if it duplicates neither a raw listing nor an earlier submission. No output is written.
    """
    workspace = Workspace(spark, input_dir)
    return trends.compute_weekly_prices(
        trends.filter_new_sales(
            workspace.table("listing_submissions"), workspace.table("listings")
        )
    )
