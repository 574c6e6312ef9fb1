"""Tests that compacting stores between writes loses no data. All users and passwords are synthetic."""

from rooftally.schema import CUSTOMER_ROLE
from rooftally.sources.outputs import OutputStore
from rooftally.stores.accounts import AccountStore
from rooftally.stores.listings import ListingStore
from tests.support import made_up


def test_listing_store_compaction_preserves_data(spark, tmp_path):
    outputs = OutputStore(spark, str(tmp_path))
    store = ListingStore(outputs, made_up.frame(spark, "listings", []), max_folders=1)
    for submission_id, address in enumerate(["1 Road", "2 Road", "1 Road"]):
        store.add(
            made_up.frame(
                spark,
                "listing_submissions",
                [{"submission_id": submission_id, "address": address}],
            )
        )

    assert len(outputs.versions("submitted_listings").appended()) == 1
    assert sorted(row.address for row in store.listings().collect()) == [
        "1 road",
        "2 road",
    ]
    assert [row.status for row in store.outcomes().sort("submission_id").collect()] == [
        "added",
        "added",
        "repeat",
    ]


def test_account_store_compaction_preserves_data(spark, tmp_path):
    outputs = OutputStore(spark, str(tmp_path))
    initial_df = made_up.frame(
        spark,
        "accounts",
        [{"account_no": 1, "user_role": CUSTOMER_ROLE, "email": "old@mail.example"}],
    )
    store = AccountStore(outputs, CUSTOMER_ROLE, initial_df, max_folders=2)
    for signup_id, name in enumerate(["rog", "nia", "rog"]):
        signup = {
            "signup_id": signup_id,
            "email": f"{name}@mail.example",
            "password": "",
            "re_password": "",
        }
        store.register(made_up.frame(spark, "signups", [signup]))

    assert len(outputs.versions("customer_accounts").appended()) == 2
    assert sorted(row.email.partition("@")[0] for row in store.read().collect()) == [
        "nia",
        "old",
        "rog",
    ]
    assert store.registrations().count() == 2
