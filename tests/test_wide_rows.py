"""Tests that full listing rows are shuffled only when they must be compared with other rows. All IDs are synthetic."""

from collections import Counter

from rooftally.operators import identifiers, uploads
from tests.support import made_up
from tests.support.plans import session_without_broadcasts, count_shuffled_rows


def _create_listings_df(spark):
    """Create 1,000 listings, including ten with a duplicate property ID and two with a null or blank one."""
    ids = [*(f"RE{i % 988}" for i in range(998)), None, " "]
    rows = [
        {"row_no": i, "property_id": property_id, "address": f"{i} Lane"}
        for i, property_id in enumerate(ids)
    ]
    return made_up.frame(session_without_broadcasts(spark), "listings", rows)


def test_upsert_shuffles_only_uploaded_and_duplicate_properties(spark):
    existing_df = _create_listings_df(spark)
    updates_df = existing_df.filter("row_no BETWEEN 100 AND 104")
    uploaded_df = updates_df.selectExpr(
        "* EXCEPT (row_no)", "1L AS file_id", "int(row_no) AS record_no"
    )
    merged_df = uploads.upsert_listings(existing_df, uploaded_df, 999)
    assert Counter(row[-3:] for row in merged_df.collect()) == {
        ("kept", 1, "merged"): 973,
        ("kept", 2, "merged"): 10,
        ("updated", 2, "merged"): 5,
        ("kept", 1, "quarantined"): 2,
    }
    assert count_shuffled_rows(merged_df, "address") == 30


def test_repair_shuffles_only_rows_with_duplicate_or_missing_ids(spark):
    repaired_df = identifiers.repair_ids(_create_listings_df(spark))
    assert Counter(row.status for row in repaired_df.collect()) == {
        "kept": 988,
        "reused": 10,
        "missing": 2,
    }
    assert count_shuffled_rows(repaired_df, "address") == 22
