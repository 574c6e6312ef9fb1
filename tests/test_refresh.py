"""Tests for the full site refresh: per-stage row counts and resuming after a failure."""

import pytest
from py4j.protocol import Py4JJavaError

from rooftally.plans import refresh, submissions
from tests.support.compare import assert_same_rows, index_by_key, collect_rows


def test_reports_row_count_per_stage(site):
    added_ids = {
        row["submission_id"]
        for row in site.rows(submissions.ingest_submissions)
        if row["status"] == "added"
    }
    added = [
        row
        for row in site.sql("SELECT * FROM conformed_submissions")
        if row["submission_id"] in added_ids
    ]
    listings = site.sql("SELECT * FROM tidy_listings") + added
    sales, rentals = (
        [row for row in listings if row["property_purpose"] == purpose]
        for purpose in ("buy", "rent")
    )
    request_purposes = [
        row["property_purpose"] for row in site.sql("SELECT * FROM tidy_requests")
    ]

    counts = {
        stage: row["row_count"]
        for stage, row in index_by_key(
            site.rows(refresh.refresh_listing_site), "stage"
        ).items()
    }
    assert counts == {
        "added": len(added),
        "clean": len(listings),
        "buy": len(sales),
        "rent": len(rentals),
        "quarantine": len(listings) - len(sales) - len(rentals),
        "price_labelled": sum((row["owner_price_per_sqft"] or 0) > 0 for row in sales),
        "rent_labelled": sum((row.get("rent_montly_cost") or 0) > 0 for row in rentals),
        "price_estimates": request_purposes.count("buy"),
        "rent_estimates": request_purposes.count("rent"),
    }


def test_resumed_refresh_skips_completed_stages(spark, odd_site, tmp_path):
    def list_completed_stages() -> list[str]:
        return sorted(
            marker.relative_to(tmp_path).parts[0]
            for marker in tmp_path.rglob("_COMPLETE")
        )

    # Create a file at the output directory's path to make the final write fail.
    blocking_file = tmp_path / "rent_estimates"
    blocking_file.touch()
    with pytest.raises(Py4JJavaError):
        refresh.refresh_listing_site(spark, odd_site.input_dir, str(tmp_path))
    completed_stages = list_completed_stages()
    assert {
        "submitted_listings",
        "clean_listings",
        "listings_by_purpose",
        "rent_model",
        "rent_metrics",
    } < set(completed_stages)

    blocking_file.unlink()
    resumed_df = refresh.refresh_listing_site(spark, odd_site.input_dir, str(tmp_path))
    assert list_completed_stages() == sorted([*completed_stages, "rent_estimates"])
    assert_same_rows(
        collect_rows(resumed_df), odd_site.rows(refresh.refresh_listing_site)
    )
