"""Tests that jobs sharing an output directory see each other's writes. Users and passwords are synthetic."""

import pytest

from rooftally.plans import (
    accounts,
    listings,
    refresh,
    search,
    submissions,
    uploads,
    valuation,
)
from rooftally.schema import CUSTOMER_ROLE
from rooftally.sources.outputs import OutputStore
from rooftally.sources.tables import SchemaError
from rooftally.stores.uploads import UploadStore
from tests.support.compare import index_by_key
from tests.support.made_up import append_rows, make_timestamp, sha256
from tests.support.plans import noted_plans, find_listing_scans


def test_submitted_and_uploaded_listings_are_searchable_regardless_of_arrival_order(
    spark, tmp_path
):
    job_args = (spark, str(tmp_path), str(tmp_path / "out"))

    def submit(submission_id: int, locality: str) -> None:
        submission = {
            "submission_id": submission_id,
            "submitted_at": make_timestamp(),
            "locality": locality,
            "bhk": 2,
        }
        append_rows(tmp_path, "listing_submissions", [submission])
        submissions.ingest_submissions(*job_args)

    def get_matching_localities() -> list[str]:
        matches = index_by_key(
            search.search_listings(*job_args, criteria={"bhk": 2}).collect(), "row_no"
        )
        return [matches[row_no].locality for row_no in sorted(matches)]

    append_rows(
        tmp_path,
        "listings",
        [{"row_no": 1, "property_id": "re1", "locality": "original", "bhk": 2}],
    )
    append_rows(
        tmp_path,
        "listings",
        [{"row_no": 1_000_000, "locality": "without an id, so the merge drops it"}],
    )
    submit(1, "submitted")
    assert get_matching_localities() == ["original", "submitted"]

    records = enumerate(["property_id,locality,bhk", "RE1,updated,2", "RE2,uploaded,2"])
    append_rows(
        tmp_path,
        "listing_csv",
        [{"file_id": 1, "record_no": i, "record_text": line} for i, line in records],
    )
    uploads.upsert_listing_files(*job_args)
    submit(2, "submitted later")
    assert get_matching_localities() == [
        "updated",
        "submitted",
        "uploaded",
        "submitted later",
    ]


def test_incremental_upload_loads_each_record_exactly_once(spark, tmp_path):
    csv_lines = ["property_id,bhk", "RE1,1", "RE2,two", "RE3,3", "RE4"]
    records = [
        {"file_id": 1, "record_no": i, "record_text": line}
        for i, line in enumerate(csv_lines)
    ]
    for batch in (records[:3], records[3:]):
        append_rows(tmp_path, "listing_csv", batch)
        accepted_df = uploads.load_listing_files(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    quarantined_df = UploadStore(
        OutputStore(spark, str(tmp_path / "out"))
    ).quarantined()
    assert [
        sorted(row.record_no for row in df.collect())
        for df in (accepted_df, quarantined_df)
    ] == [[1, 3], [2, 4]]


def test_raw_listings_appended_after_upsert_are_visible_to_downstream_jobs(
    spark, tmp_path
):
    job_args = (spark, str(tmp_path), str(tmp_path / "out"))
    for table in ("listing_csv", "listing_submissions", "valuation_requests"):
        append_rows(tmp_path, table, [])
    append_rows(
        tmp_path,
        "listings",
        [{"row_no": row_no, "property_id": "re1"} for row_no in (5, 6)],
    )
    uploads.upsert_listing_files(*job_args)
    append_rows(
        tmp_path,
        "listings",
        [{"row_no": row_no, "property_id": f"re{row_no}"} for row_no in (2, 10)],
    )

    assert sorted(
        row.row_no for row in listings.clean_listings(*job_args).collect()
    ) == [2, 6, 10]
    assert dict(refresh.refresh_listing_site(*job_args).collect())["clean"] == 3


def test_listing_keys_are_cached_across_runs_until_listings_change(spark, tmp_path):
    def submit(submission_id: int) -> tuple[str, int]:
        append_rows(
            tmp_path,
            "listing_submissions",
            [{"submission_id": submission_id, "address": f"{submission_id} Road"}],
        )
        with noted_plans(spark) as plans:
            outcomes = submissions.ingest_submissions(
                spark, str(tmp_path), str(tmp_path / "out")
            ).collect()
        return max(outcomes).status, len(find_listing_scans(plans))

    append_rows(tmp_path, "listings", [{"row_no": 1, "address": "2 road"}])
    assert [submit(1), submit(2)] == [("added", 1), ("exists", 0)]
    append_rows(tmp_path, "listings", [{"row_no": 2, "address": "3 road"}])
    assert submit(3) == ("exists", 1)


def test_new_customer_can_log_in_without_shadowing_account_with_same_name(
    spark, tmp_path
):
    job_args = (spark, str(tmp_path), str(tmp_path / "out"))
    append_rows(
        tmp_path,
        "accounts",
        [
            {
                "account_no": 9,
                "user_role": CUSTOMER_ROLE,
                "name": "rog",
                "password_hash": sha256("old"),
            }
        ],
    )
    signup = {
        "signup_id": -5,
        "signed_up_at": make_timestamp(),
        "name": "rog",
        "email": "rog@mail.example",
    }
    append_rows(
        tmp_path, "signups", [signup | {"password": "new", "re_password": "new"}]
    )
    attempts = [
        {"attempt_id": 1, "login_name": "rog@mail.example"},
        {"attempt_id": 2, "login_name": "rog"},
    ]
    append_rows(
        tmp_path,
        "login_attempts",
        [
            attempt | {"user_role": CUSTOMER_ROLE, "password": "new"}
            for attempt in attempts
        ],
    )

    assert not any(row.success for row in accounts.check_logins(*job_args).collect())
    accounts.register_customers(*job_args)
    assert sorted(accounts.check_logins(*job_args).collect()) == [
        (1, 10, True, "rog"),
        (2, 9, False, None),
    ]


def test_single_property_valuation_uses_saved_model(spark, tmp_path):
    sales = [
        {
            "row_no": row_no,
            "property_purpose": "buy",
            "gym": ("no", "yes")[row_no % 2],
            "owner_price_per_sqft": 5000 + row_no % 2 * 700,
        }
        for row_no in range(40)
    ]
    append_rows(tmp_path, "listings", sales)
    form = {
        "Property Purpose": "Buy",
        "Gym": "Yes",
        "Square Feet": "1200",
        "HOA Fees ": 900,
        "BHK": "two",
    }

    result = valuation.value_one_property(spark, str(tmp_path), form).first()
    assert (result.estimate, result.total_price) == (5700, 6_840_000)
    with pytest.raises(SchemaError, match="colour"):
        valuation.value_one_property(spark, str(tmp_path), {"Colour": "red"})
