"""Tests that estimates shown to owners and customers match the exact least-squares fit."""

import datetime

import pytest

from rooftally.models.estimates import UPGRADES
from rooftally.models.features import PRICE_MODEL, RENT_MODEL
from rooftally.plans import training, valuation
from rooftally.streaming import answers
from tests.support.compare import assert_same_rows, index_by_key, collect_rows
from tests.support.least_squares import filled, fit_reference_model, request_inputs
from tests.support.made_up import append_rows
from tests.support.plans import plan_of


def _format_rupees(amount: int | None) -> str | None:
    return None if amount is None else f"₹{amount:,}"


def _amenity_score(row: dict) -> int:
    facility_count = sum(
        row[name] == "yes" for name in ("gym", "swimming_pool", "convention_hall")
    )
    return facility_count + (row["security"] not in ("none", "unknown"))


def _assert_predictions_match(
    site, spec, model_rows, feature_rows, predictions
) -> None:
    if feature_rows:
        fit_reference_model(site, spec, model_rows).assert_predicts(
            feature_rows, predictions
        )


def test_sale_prices_match_reference_model(site):
    requests = {
        key: row
        for key, row in request_inputs(site).items()
        if row["property_purpose"] == "buy"
    }
    estimates = index_by_key(site.rows(valuation.predict_sale_prices), "request_id")
    assert estimates.keys() == requests.keys()
    for key, row in estimates.items():
        area = requests[key]["stated_area"]
        price_per_sqft = round(row["prediction"])
        total = None if area is None else round(row["prediction"] * area)
        assert (row["square_feet"], row["price_per_sqft"], row["total_price"]) == (
            area,
            price_per_sqft,
            total,
        )
        assert (row["price_text"], row["total_text"]) == (
            _format_rupees(price_per_sqft),
            _format_rupees(total),
        )
    predictions = [estimates[key]["prediction"] for key in requests]
    _assert_predictions_match(
        site,
        PRICE_MODEL,
        site.rows(training.train_price_model),
        list(requests.values()),
        predictions,
    )


def test_monthly_rents_match_reference_model(site):
    requests = {
        key: row
        for key, row in request_inputs(site).items()
        if row["property_purpose"] == "rent"
    }
    estimates = index_by_key(site.rows(valuation.predict_monthly_rents), "request_id")
    assert estimates.keys() == requests.keys()
    for row in estimates.values():
        assert (row["monthly_rent"], row["rent_text"]) == (
            round(row["prediction"]),
            _format_rupees(round(row["prediction"])),
        )
    predictions = [estimates[key]["prediction"] for key in requests]
    _assert_predictions_match(
        site,
        RENT_MODEL,
        site.rows(training.train_rent_model),
        list(requests.values()),
        predictions,
    )


def test_streaming_estimates_match_batch_jobs(site):
    def to_stream_row(row: dict, purpose: str) -> dict:
        estimate_fields = {
            "prediction": row["prediction"],
            "estimate": round(row["prediction"]),
        }
        return {
            "request_id": row["request_id"],
            "property_purpose": purpose,
            **estimate_fields,
            "total_price": row.get("total_price"),
        }

    sales = [
        to_stream_row(row, "buy") for row in site.rows(valuation.predict_sale_prices)
    ]
    rentals = [
        to_stream_row(row, "rent") for row in site.rows(valuation.predict_monthly_rents)
    ]
    assert_same_rows(site.rows(answers.stream_score_requests), sales + rentals)


def test_upgrade_gains_change_one_feature_and_recompute_amenity_score(site):
    gains = index_by_key(
        site.rows(valuation.amenity_upgrade_gains), "request_id", "upgrade"
    )
    requests = request_inputs(site)
    jobs = {
        PRICE_MODEL: (training.train_price_model, valuation.predict_sale_prices),
        RENT_MODEL: (training.train_rent_model, valuation.predict_monthly_rents),
    }
    for spec, (train, predict) in jobs.items():
        upgraded_rows, predictions = [], []
        for baseline in site.rows(predict):
            request = requests[baseline["request_id"]]
            for name, value in UPGRADES.items():
                if request[name] != value:
                    row = gains.pop((baseline["request_id"], name))
                    upgraded_request = request | {name: value}
                    assert row["base_prediction"] == pytest.approx(
                        baseline["prediction"]
                    )
                    assert (
                        row["gain"]
                        == row["upgraded_prediction"] - row["base_prediction"]
                    )
                    upgraded_rows.append(
                        upgraded_request
                        | {"amenity_score": _amenity_score(upgraded_request)}
                    )
                    predictions.append(row["upgraded_prediction"])
        _assert_predictions_match(
            site, spec, site.rows(train), upgraded_rows, predictions
        )
    assert not gains


def test_upgrade_gains_join_only_column_too_large_to_inline(spark, tmp_path):
    # Synthetic free text that simulates owners pasting entire brochures into the field.
    views = [f"{'lake ' * 25_000}{i}" for i in range(9)] + ["sea"]
    rentals = [
        {"property_purpose": "rent", "view": view, "gym": gym}
        for view in views
        for gym in ("no", "yes")
    ]
    rents = [
        1000 + 100 * views.index(row["view"]) + 400 * (row["gym"] == "yes")
        for row in rentals
    ]
    listings = (
        rentals[i % 20] | {"row_no": i, "rent_montly_cost": rents[i % 20]}
        for i in range(100)
    )
    append_rows(tmp_path, "listings", listings)
    append_rows(
        tmp_path,
        "valuation_requests",
        [row | {"request_id": i} for i, row in enumerate(rentals)],
    )
    gains_df = valuation.amenity_upgrade_gains(spark, str(tmp_path))

    plan = plan_of(gains_df)
    assert (plan.count("lake lake"), plan.count("LeftOuter")) == (0, 2)
    rows = index_by_key(collect_rows(gains_df), "request_id", "upgrade")
    assert len(rows) == 70
    assert [row["base_prediction"] for row in rows.values()] == pytest.approx(
        [rents[i] for i, _ in rows]
    )
    assert [rows[i, "gym"]["gain"] for i in range(0, 20, 2)] == pytest.approx(
        [400] * 10
    )


def _submission_features(submission: dict) -> dict:
    row = filled(submission)
    available_on = submission["availability_date"] or datetime.date(2025, 4, 1)
    return row | {
        "bhk_sqft": int(row["bhk"]) * int(row["square_feet"]),
        "months_to_availability": 12 * (available_on.year - 2025)
        + available_on.month
        - 4
        + (available_on.day - 1) / 31,
        "has_photos": row["photos"] not in (None, "no", "unknown"),
        "amenity_score": _amenity_score(row),
        "is_near_it_hub": row["it_hub_present"] not in ("none", "unknown"),
    }


def test_submission_price_advice_matches_reference_model(site):
    advice_by_id = index_by_key(
        site.rows(valuation.advise_submission_prices), "submission_id"
    )
    sales = site.sql(
        "SELECT * FROM conformed_submissions WHERE property_purpose = 'buy' AND square_feet > 0 AND sqft_cost > 0"
    )
    assert len(advice_by_id) == len(sales)
    for sale in sales:
        row = advice_by_id[sale["submission_id"]]
        estimate = round(row["prediction"] * sale["square_feet"])
        change = estimate - sale["total_sqft_cost"]
        assert (row["asked_total"], row["estimated_total"]) == (
            sale["total_sqft_cost"],
            estimate,
        )
        assert row["suggested_change"] == change
        assert row["advice"] == (
            "raise" if change > 0 else "lower" if change else "keep"
        )
    predictions = [advice_by_id[sale["submission_id"]]["prediction"] for sale in sales]
    model_rows = site.rows(training.train_price_model)
    _assert_predictions_match(
        site,
        PRICE_MODEL,
        model_rows,
        [_submission_features(sale) for sale in sales],
        predictions,
    )
