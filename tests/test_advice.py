"""Tests for prompts, reports and advice, with and without an LLM, and for the privacy of published data."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from rooftally.operators import privacy
from rooftally.plans import dashboards, search
from rooftally.schema import CONTACT_COLUMNS, REQUEST_FIELDS
from tests.support import made_up
from tests.support.compare import assert_same_rows

_LINE_COLUMNS = "property_id locality house_type bhk property_age square_feet furnishing owner_price_per_sqft rent_montly_cost"
_SECTIONS = (
    "Recommendation:",
    "Reasons:",
    "Concerns:",
    "Negotiation advice:",
    "Before you sign:",
)


def _format_details(request: dict) -> str:
    fee = request["hoa_fees"]
    fee = (
        None
        if fee is None or math.isnan(fee)
        else Decimal(repr(fee + 0)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )
    fields = {name: request[name] for name in REQUEST_FIELDS} | {"hoa_fees": fee}
    return "\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )


@pytest.fixture
def small_site(tmp_path):
    peer_fields = {
        "property_purpose": "rent",
        "locality": "Zorvapet",
        "house_type": "villa",
        "square_feet": 1000,
    }
    premium = {
        "property_id": "re9",
        "bhk": 3,
        "rent_montly_cost": 12_000,
        "gym": "yes",
        "property_age": 30,
    }
    baseline = [
        peer_fields | {"row_no": i, "bhk": 2, "rent_montly_cost": 10_000}
        for i in range(20)
    ]
    made_up.append_rows(
        tmp_path,
        "listings",
        baseline + [peer_fields | premium | {"row_no": i} for i in range(20, 30)],
    )
    made_up.append_rows(
        tmp_path,
        "customer_searches",
        [{"search_id": i, "bhk": bhk} for i, bhk in enumerate([3, 3, 2, 7])],
    )
    made_up.append_rows(
        tmp_path,
        "valuation_requests",
        [peer_fields | premium | {"request_id": i} for i in range(3)],
    )
    return str(tmp_path)


def test_dashboard_extract_pseudonymizes_owners(site):
    extract = site.rows(dashboards.publish_dashboard_extract)
    emails = {
        row["row_no"]: row["owner_email"]
        for row in site.sql("SELECT * FROM tidy_listings")
    }
    email_key_pairs = {(emails[row["row_no"]], row.pop("owner_key")) for row in extract}
    assert (
        len(email_key_pairs)
        == len(dict(email_key_pairs))
        == len({key for _, key in email_key_pairs})
    )
    assert all(
        key is None if email is None else email not in key
        for email, key in email_key_pairs
    )
    expected = site.sql("""
        SELECT
            row_no, property_id, city, locality, property_purpose, house_type, furnishing, bhk, property_age,
            square_feet, availability_date, price,
            price::BIGINT * if(property_purpose = 'buy', square_feet, 1) AS asking_total
        FROM offers""")
    assert_same_rows(extract, expected)


def test_pseudonyms_depend_on_secret(spark):
    listings_df = made_up.frame(
        spark,
        "listings",
        [{"row_no": 1, "property_purpose": "buy", "owner_email": "a@b.example"}],
    )
    assert (
        len(
            {
                privacy.dashboard_extract(listings_df, secret).first().owner_key
                for secret in ("", "made up")
            }
        )
        == 2
    )


def test_secret_is_not_exposed_in_query_plans(spark, odd_site, capsys):
    extract = privacy.dashboard_extract(
        spark.read.parquet(f"{odd_site.input_dir}/listings.parquet"), "made-up-secret"
    )
    extract.collect()
    for mode in ("extended", "formatted"):
        extract.explain(mode)
    assert "made-up-secret" not in capsys.readouterr().out


@pytest.mark.parametrize("column", CONTACT_COLUMNS)
def test_privacy_check_rejects_contact_columns(spark, column):
    with pytest.raises(ValueError, match="Contact data"):
        privacy.require_no_contact_data(spark.range(1).toDF(column.title()))
