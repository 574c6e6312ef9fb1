"""Tests for ingestion: uniqueness of new and repaired IDs, deduplication and idempotency."""

import re

import pytest

from rooftally.operators.identifiers import new_id, new_row_no
from rooftally.operators.submissions import SHARED_COLUMNS
from rooftally.plans import accounts, listings, submissions, uploads
from rooftally.schema import CUSTOMER_ROLE, SUBMISSION_FIELDS
from rooftally.sources.outputs import OutputStore
from rooftally.stores.uploads import UploadStore
from rooftally.streaming import intake
from rooftally.workspace import Workspace
from tests.support.compare import assert_same_rows, index_by_key, collect_rows
from tests.support.made_up import append_rows, make_timestamp, sha256

_STORED_IDS_SQL = r"SELECT row_no, nullif(upper(trim(property_id, E' \t\n\x0B\f\r')), '') AS id FROM listings ORDER BY 1"


def _assert_ids_unused(site, ids: list[str]) -> None:
    assert all(re.fullmatch("PROP-[0-9A-F]{6,}", property_id) for property_id in ids)
    assert len(set(ids)) == len(ids)
    assert not set(ids) & {row["id"] for row in site.sql(_STORED_IDS_SQL)}


def _classify_sequentially(site) -> list[dict]:
    """Return the submissions in order, each with its ``form`` values and expected ``status``."""
    listing_keys = {
        tuple(row[name] for name in SHARED_COLUMNS)
        for row in site.sql("SELECT * FROM tidy_listings")
    }
    classified, seen = [], set()
    for row in site.sql(
        "SELECT * FROM conformed_submissions ORDER BY submitted_at, submission_id"
    ):
        form = tuple(row[name] for name in SUBMISSION_FIELDS)
        is_listed = tuple(row[name] for name in SHARED_COLUMNS) in listing_keys
        classified.append(
            row
            | {
                "form": form,
                "status": (
                    "exists" if is_listed else "repeat" if form in seen else "added"
                ),
            }
        )
        seen.add(form)
    return classified


def test_ingest_keeps_first_duplicate_and_skips_existing_listings(site):
    def extract_outcome(row: dict) -> dict:
        return {
            name: row[name]
            for name in (
                "submission_id",
                "status",
                "total_sqft_cost",
                "maintenance_fee",
            )
        }

    outcomes = site.rows(submissions.ingest_submissions)
    assert_same_rows(
        map(extract_outcome, outcomes),
        map(extract_outcome, _classify_sequentially(site)),
    )
    assert all(
        row["property_id"] is None for row in outcomes if row["status"] != "added"
    )
    _assert_ids_unused(
        site, [row["property_id"] for row in outcomes if row["status"] == "added"]
    )


def test_edge_case_data_covers_every_submission_status(odd_site):
    assert {row["status"] for row in _classify_sequentially(odd_site)} == {
        "exists",
        "repeat",
        "added",
    }


def test_streaming_ingest_assigns_same_id_to_duplicates(site):
    outcomes = index_by_key(
        site.rows(intake.stream_ingest_submissions), "submission_id"
    )
    id_by_form = {}
    for row in _classify_sequentially(site):
        outcome = outcomes.pop(row["submission_id"])
        assert outcome["already_listed"] == (row["status"] == "exists")
        assert outcome["total_sqft_cost"] == row["total_sqft_cost"]
        expected = (
            None
            if row["status"] == "exists"
            else id_by_form.setdefault(row["form"], outcome["property_id"])
        )
        assert outcome["property_id"] == expected
    assert not outcomes
    _assert_ids_unused(site, list(id_by_form.values()))


def test_repair_preserves_first_occurrence_of_each_id(site):
    repaired = index_by_key(site.rows(listings.repair_property_ids), "row_no")
    seen = set()
    _assert_ids_unused(
        site, [row["new_id"] for row in repaired.values() if row["status"] != "kept"]
    )
    for stored in site.sql(_STORED_IDS_SQL):
        row = repaired.pop(stored["row_no"])
        status = (
            "missing"
            if stored["id"] is None
            else "reused" if stored["id"] in seen else "kept"
        )
        assert (row["old_id"], row["status"], row["new_id"] == stored["id"]) == (
            stored["id"],
            status,
            status == "kept",
        )
        seen.add(stored["id"])
    assert not repaired


def test_new_ids_are_zero_padded_to_avoid_collisions(spark):
    numbers_df = spark.createDataFrame(
        [(0x10,), (0x20,), (0x21,), (0xABCDEF,), (-1,)], "number bigint"
    )
    ids = numbers_df.select(
        new_id("PROP-A", "number", {5: "00020", 6: "000010", 16: "F" * 16})
    ).collect()
    assert [row[0].removeprefix("PROP-A") for row in ids] == [
        "0000010",
        "000020",
        "00021",
        "ABCDEF",
        "0" + "F" * 16,
    ]


@pytest.mark.parametrize(("last", "lowest"), [(500, 10**15), (2**60, 2**60 + 1)])
def test_new_row_numbers_are_unique_and_above_raw_table_range(spark, last, lowest):
    numbered_df = spark.range(20_000).select(new_row_no(last, "id").alias("row_no"))
    assert numbered_df.selectExpr(
        "count(DISTINCT row_no)", f"min(row_no) >= {lowest}"
    ).first() == (20_000, True)


def _make_submission(submission_id: int, address: str) -> dict:
    return {
        "submission_id": submission_id,
        "submitted_at": make_timestamp(),
        "address": address,
        "sqft_cost": 10,
    }


def test_incremental_ingest_appends_new_properties_and_preserves_existing_rows(
    spark, tmp_path
):
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")

    def ingest() -> list[dict]:
        submissions.ingest_submissions(spark, input_dir, output_dir)
        return sorted(
            collect_rows(Workspace(spark, input_dir, output_dir).listings()),
            key=lambda row: row["row_no"],
        )

    append_rows(tmp_path, "listing_submissions", [_make_submission(5, "1 First Road")])
    [first] = ingest()
    assert (first["address"], first["owner_price_per_sqft"], first["owner_phone"]) == (
        "1 first road",
        10,
        None,
    )
    assert ingest() == [first]

    append_rows(
        tmp_path,
        "listing_submissions",
        [_make_submission(1, " 1 FIRST ROAD"), _make_submission(2, "2 Second Road")],
    )
    existing, second = ingest()
    assert existing == first
    assert second["address"] == "2 second road"
    assert second["property_id"] != first["property_id"]


def test_upload_upsert_is_idempotent_and_quarantines_invalid_records(spark, tmp_path):
    # Synthetic records, deliberately corrupted for this test.
    records = [
        "Property_ID,BHK,bhk ",
        "re1,,2.0",
        "re2,two,2",
        're3,"open',
        "re4,1",
        ",3,",
    ]
    rows = [
        {"file_id": 1, "record_no": i, "record_text": text}
        for i, text in enumerate(records)
    ]
    append_rows(
        tmp_path,
        "listing_csv",
        [*rows, {"file_id": 2, "record_no": 1, "record_text": "re5"}],
    )
    append_rows(
        tmp_path,
        "listings",
        [{"row_no": 1, "property_id": " Re1", "locality": "old"}, {"row_no": 2}],
    )
    outputs = OutputStore(spark, str(tmp_path / "out"))

    first_run, rerun = (
        collect_rows(uploads.upsert_listing_files(spark, str(tmp_path), outputs.path))
        for _ in range(2)
    )
    assert first_run == rerun
    [merged] = rerun
    assert (
        merged.items()
        >= {
            "property_id": "RE1",
            "action": "updated",
            "versions": 2,
            "locality": None,
        }.items()
    )
    written_df = outputs.read("merged_listings", "rows").select("outcome", "bhk")
    assert set(written_df.collect()) == {
        ("merged", 2),
        ("quarantined", 3),
        ("quarantined", None),
    }
    assert {
        row.record_text: row.reason
        for row in UploadStore(outputs).quarantined().collect()
    } == {
        "re2,two,2": "bad_value: bhk",
        're3,"open': "broken_quoting",
        "re4,1": "wrong_field_count",
        "re5": "no_sound_header",
    }


def test_streaming_signups_create_one_account_per_new_email(site):
    valid_signups = site.sql(r"""
        SELECT DISTINCT email, signup_id, name, sha256(password) AS password_hash
        FROM signups ANTI JOIN (SELECT email FROM accounts WHERE user_role = 'Customer') USING (email)
        WHERE password = re_password AND trim(email, E' \t\n\x0B\f\r') != ''""")
    new_accounts = index_by_key(site.rows(intake.stream_register_customers), "email")
    assert new_accounts.keys() == {row["email"] for row in valid_signups}
    assert all(row in valid_signups for row in new_accounts.values())


def test_registration_is_idempotent_and_stores_no_plaintext_password(spark, tmp_path):
    # Dummy password for this test.
    password = "made-up-secret"
    signup = {
        "signup_id": 1,
        "signed_up_at": make_timestamp(),
        "name": 'A, "B"',
        "email": " A@mail.example\r\n",
    }
    append_rows(
        tmp_path, "signups", [signup | {"password": password, "re_password": password}]
    )
    outputs = OutputStore(spark, str(tmp_path / "out"))

    outcomes = [
        accounts.register_customers(spark, str(tmp_path), outputs.path).first()
        for _ in range(2)
    ]
    assert [row.status for row in outcomes] == ["registered", "already_registered"]
    assert password not in repr(outcomes)
    store = Workspace(spark, str(tmp_path), outputs.path).account_store(CUSTOMER_ROLE)
    assert collect_rows(store.read()) == [
        {"name": signup["name"], "email": signup["email"], "password": sha256(password)}
    ]


@pytest.mark.parametrize("is_there", [False, True], ids=["missing", "zero bytes"])
def test_site_without_accounts_creates_header_only_stores_and_rejects_logins(
    spark, tmp_path, is_there
):
    if is_there:
        (tmp_path / "accounts.parquet").touch()
    append_rows(
        tmp_path,
        "login_attempts",
        [
            {
                "attempt_id": 1,
                "user_role": CUSTOMER_ROLE,
                "login_name": "rog",
                "password": "",
            }
        ],
    )

    health_df = accounts.load_account_stores(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert [row.account_count for row in health_df.collect()] == [0, 0]
    assert [path.read_text() for path in tmp_path.rglob("*.csv")] == [
        "name,email,password\n"
    ] * 2
    assert accounts.check_logins(spark, str(tmp_path)).collect() == [
        (1, None, False, None)
    ]
