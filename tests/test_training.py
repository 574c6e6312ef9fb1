"""Tests that models are exact least-squares fits of the training data and report correct metrics and coefficients."""

import datetime
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel

from rooftally.models import least_squares, spark_ml
from rooftally.models.encoding import CategoryEncoder, index_categories
from rooftally.models.features import (
    DEFAULT_AS_OF,
    MODELS,
    PRICE_MODEL,
    RENT_MODEL,
    prepare_request_inputs,
)
from rooftally.models.pricing import PricingModel, fit_coefficients
from rooftally.plans import features, training, valuation
from rooftally.sources.folders import materialize
from rooftally.sources.outputs import OutputStore
from rooftally.sources.tables import read_table
from tests.support import made_up
from tests.support.compare import assert_same_rows, index_by_key, collect_rows
from tests.support.least_squares import DenseFit, fit_reference_model, listing_inputs


def _is_approx_one_fifth(count: int, total: int, extra_tolerance: int = 0) -> bool:
    return abs(count - total / 5) <= 2 * math.sqrt(total) + extra_tolerance


def _compute_regression_metrics(rows: list[dict]) -> dict:
    if not rows:
        return {"rmse": None, "r2": None}
    mse = np.mean([(row["label"] - row["prediction"]) ** 2 for row in rows])
    return {
        "rmse": math.sqrt(mse),
        "r2": 1 - mse / np.var([row["label"] for row in rows]),
    }


def test_predictions_match_reference_model_for_all_priced_listings(site):
    for spec, job in {
        PRICE_MODEL: training.train_price_model,
        RENT_MODEL: training.train_rent_model,
    }.items():
        scored_rows = site.rows(job)
        priced_rows = site.sql(
            f"SELECT row_no, price FROM offers WHERE price > 0 AND property_purpose = '{spec.purpose}'"
        )
        assert_same_rows(
            ({"row_no": row["row_no"], "price": row["label"]} for row in scored_rows),
            priced_rows,
        )
        assert _is_approx_one_fifth(
            sum(row["split"] == "test" for row in scored_rows), len(scored_rows)
        )
        if scored_rows:
            inputs = listing_inputs(site)
            rows = [inputs[row["row_no"]] for row in scored_rows]
            fit_reference_model(site, spec, scored_rows).assert_predicts(
                rows, [row["prediction"] for row in scored_rows]
            )


def test_evaluation_reports_test_set_metrics(site):
    expected = []
    for purpose, job in {
        "buy": training.train_price_model,
        "rent": training.train_rent_model,
    }.items():
        rows = site.rows(job)
        test_rows = [row for row in rows if row["split"] == "test"]
        counts = {
            "labelled_rows": len(rows),
            "train_rows": len(rows) - len(test_rows),
            "test_rows": len(test_rows),
        }
        expected.append(
            {
                "property_purpose": purpose,
                **counts,
                **_compute_regression_metrics(test_rows),
            }
        )
    assert_same_rows(site.rows(training.evaluate_models), expected)


def test_cross_validation_returns_out_of_fold_predictions(site):
    scored_rows = site.rows(training.cross_validate_models)
    inputs = listing_inputs(site)
    priced_rows = site.sql("SELECT row_no, price AS label FROM offers WHERE price > 0")
    assert (
        index_by_key(scored_rows, "row_no", "label").keys()
        == index_by_key(priced_rows, "row_no", "label").keys()
    )
    for spec in MODELS:
        rows = [row for row in scored_rows if row["property_purpose"] == spec.purpose]
        for fold, size in Counter(row["fold"] for row in rows).items():
            assert _is_approx_one_fifth(size, len(rows))
            held_out = [row for row in rows if row["fold"] == fold]
            model = DenseFit(
                spec, [inputs[row["row_no"]] for row in rows if row["fold"] != fold]
            )
            model.assert_predicts(
                [inputs[row["row_no"]] for row in held_out],
                [row["prediction"] for row in held_out],
            )


def test_exported_coefficients_reproduce_the_predictions(site):
    coefficients = index_by_key(
        site.rows(training.export_model_coefficients),
        "property_purpose",
        "input_name",
        "category",
    )
    inputs, used_terms = listing_inputs(site), set()
    for spec, job in {
        PRICE_MODEL: training.train_price_model,
        RENT_MODEL: training.train_rent_model,
    }.items():
        used_terms |= {
            (spec.purpose, name, "") for name in ("intercept", *spec.numbers)
        }
        for scored_row in site.rows(job):
            row = inputs[scored_row["row_no"]] | {"intercept": 1}
            terms = {
                (spec.purpose, name, ""): row[name]
                for name in ("intercept", *spec.numbers)
            }
            terms |= {(spec.purpose, name, row[name]): 1 for name in spec.categories}
            prediction = sum(
                coefficients[term]["coefficient"] * value
                for term, value in terms.items()
            )
            assert abs(prediction - scored_row["prediction"]) < 1e-4
            used_terms |= terms.keys()
    assert coefficients.keys() == used_terms


def test_split_is_grouped_by_property_and_proportional_per_purpose_and_locality(site):
    rows = site.rows(features.split_train_test)
    offers = site.sql(
        "SELECT * FROM tidy_listings WHERE property_purpose IN ('buy', 'rent')"
    )
    rows_by_key = index_by_key(rows, "row_no", "property_id", "property_purpose")
    assert len(rows) == len(offers)

    split_by_key, keys_by_stratum = {}, {}
    for offer in offers:
        group_key = offer["property_id"] or offer["row_no"]
        split = rows_by_key[
            offer["row_no"], offer["property_id"], offer["property_purpose"]
        ]["split"]
        assert split_by_key.setdefault(group_key, split) == split
        for name in ("property_purpose", "locality"):
            keys_by_stratum.setdefault((name, offer[name]), set()).add(group_key)
    assert all(
        _is_approx_one_fifth(
            sum(split_by_key[key] == "test" for key in keys), len(keys), 1
        )
        for keys in keys_by_stratum.values()
    )


def _make_noiseless_listings(count: int, area_slope: int = 3) -> list[dict]:
    """Generate sale and rental listings whose price is an exact linear function of area and gym availability."""
    rows = []
    for row_no in range(count):
        area = 500 + row_no * 7 % 900
        has_gym = row_no % 3 == 0
        price = 1000 + area_slope * area + 400 * has_gym
        attributes = {
            "square_feet": area,
            "gym": "yes" if has_gym else "no",
            "locality": f"place {row_no % 7}",
        }
        prices = {"owner_price_per_sqft": price, "rent_montly_cost": price}
        rows.append(
            {
                "row_no": row_no,
                "property_purpose": ("buy", "rent")[row_no % 2],
                **attributes,
                **prices,
            }
        )
    return rows


def test_fit_minimizes_squared_error_on_noisy_collinear_high_cardinality_data(spark):
    rng = np.random.default_rng(1)
    locality = (5000 * rng.random(20_000) ** 2).astype(int)
    area = rng.normal(1000, 300, 20_000)
    label = 3 * area + rng.normal(0, 500, 5000)[locality] + rng.normal(0, 200, 20_000)
    inputs = {
        "area": area,
        "twice": 2 * area + locality,
        "locality": locality.astype(str),
        "city": (locality % 9).astype(str),
    }
    df = spark.createDataFrame(
        pa.table({"fold": np.ones(20_000, np.int32), "label": label, **inputs})
    ).coalesce(2)
    coefficients_df = least_squares.fit(
        df, ["area", "twice"], ["locality", "city"], held_out=[0]
    )
    coefficients = {
        (row["input_name"], row["category"]): row["coefficient"]
        for row in collect_rows(coefficients_df)
    }
    predictions = coefficients["intercept", ""] + sum(
        coefficients[name, ""] * inputs[name] for name in ("area", "twice")
    )
    predictions += sum(
        np.array([coefficients[name, value] for value in inputs[name]])
        for name in ("locality", "city")
    )

    # Other features are collinear with area and locality, so regress label on area after demeaning both per locality.
    demeaned_area, demeaned_label = (
        x - (np.bincount(locality, x) / np.bincount(locality).clip(1))[locality]
        for x in (area, label)
    )
    expected_residuals = demeaned_label - demeaned_area * (
        demeaned_area @ demeaned_label
    ) / (demeaned_area @ demeaned_area)
    assert len(coefficients) > 4000
    assert label - predictions == pytest.approx(expected_residuals, abs=1e-3)


def test_fit_preserves_long_categories_without_sending_them_to_python_workers(
    spark, monkeypatch
):
    bytes_transferred = spark.sparkContext.accumulator(0)
    original_cross_products = least_squares.cross_products

    def count_bytes(batches):
        for batch in batches:
            bytes_transferred.add(batch.nbytes)
            yield batch

    monkeypatch.setattr(
        least_squares,
        "cross_products",
        lambda batches, *args: count_bytes(
            original_cross_products(count_bytes(batches), *args)
        ),
    )
    # Synthetic free text: values that differ only in their suffix, plus some near the long-value threshold.
    views = [f"{'lake ' * 20_000}{i}" for i in range(10)] + [
        "sea",
        "x" * 127,
        "x" * 128,
        "झ" * 43,
    ]
    data = [
        (1, 10.0 * i + area, float(area), view, views[0])
        for i, view in enumerate(views)
        for area in range(3)
    ]
    data.append((0, 0.0, 0.0, held_out_view := views[0] + " and hills", views[0]))
    df = spark.createDataFrame(
        data, "fold int, label double, area double, view string, city string"
    ).coalesce(1)
    coefficient_rows = collect_rows(
        least_squares.fit(df, ["area"], ["view", "city"], held_out=[0])
    )

    expected = {
        ("intercept", ""): 65,
        ("area", ""): 1,
        ("city", views[0]): 0,
        ("view", held_out_view): 0,
    }
    expected |= {("view", view): 10 * i - 65 for i, view in enumerate(views)}
    coefficients = {
        term: row["coefficient"]
        for term, row in index_by_key(
            coefficient_rows, "input_name", "category"
        ).items()
    }
    assert coefficients == pytest.approx(expected, abs=1e-6)
    assert 0 < bytes_transferred.value < 100_000


def test_inconsistent_system_raises_convergence_error():
    with pytest.raises(least_squares.ConvergenceError):
        least_squares.conjugate_gradients(lambda vector: vector * [1, 0], np.ones(2))


def test_logs_count_of_rows_with_extreme_inputs(spark, caplog):
    fees = [1.0, 2.0, math.nan, math.inf, -1e300]
    df = spark.createDataFrame(
        [(1, 5.0, fee, "x") for fee in fees],
        "fold int, label double, fee double, gym string",
    )
    least_squares.fit(df, ["fee"], ["gym"], held_out=[0])
    assert "2 rows hold an input of 1e+100 or more" in caplog.text


def test_months_to_availability_is_whole_number_between_month_ends(spark, tmp_path):
    dates = [datetime.date(2025, 5, 31), datetime.date(2025, 5, 29)]
    made_up.append_rows(
        tmp_path,
        "listings",
        [{"row_no": i, "availability_date": date} for i, date in enumerate(dates)],
    )
    feature_rows = (
        features.listing_features(
            spark, str(tmp_path), as_of=datetime.date(2025, 4, 30)
        )
        .sort("row_no")
        .collect()
    )
    assert [row.months_to_availability for row in feature_rows] == pytest.approx(
        [1, 1 - 1 / 31]
    )


def test_spark_ml_validation_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="'view'"):
        spark_ml.validate_cardinality(
            spark.range(100).selectExpr("string(id) AS view"), ["view"], limit=50
        )


def test_joined_category_lookups_match_inlined_lookups(spark, odd_site):
    listings_df = read_table(spark, odd_site.input_dir, "listings")
    coefficients_df = materialize(
        fit_coefficients(listings_df, RENT_MODEL, DEFAULT_AS_OF)
    )
    scored_df = PricingModel(RENT_MODEL, coefficients_df, max_inline=0).score_listings(
        listings_df
    )
    assert_same_rows(
        collect_rows(scored_df.select("row_no", "label", "split", "prediction")),
        odd_site.rows(training.train_rent_model),
    )

    requests_df = prepare_request_inputs(
        read_table(spark, odd_site.input_dir, "valuation_requests")
    )
    encoded_df = CategoryEncoder(
        materialize(index_categories(listings_df)), max_inline=0
    ).encode(requests_df)
    expected = odd_site.table(features.encode_request_categories)
    assert_same_rows(
        collect_rows(encoded_df.select(expected.column_names)), expected.to_pylist()
    )


def test_scoring_reuses_saved_model_until_retrained(spark, tmp_path):
    old_input_dir = tmp_path / "before"
    new_input_dir = tmp_path / "after"
    output_dir = str(tmp_path / "out")
    for input_dir, area_slope in ((old_input_dir, 3), (new_input_dir, 5)):
        made_up.append_rows(
            input_dir, "listings", _make_noiseless_listings(200, area_slope)
        )
        request = {
            "request_id": 1,
            "requested_at": made_up.make_timestamp(),
            "property_purpose": "Rent",
            "square_feet": 1000,
        }
        made_up.append_rows(
            input_dir,
            "valuation_requests",
            [request | {"gym": "no", "locality": "never seen"}],
        )

    training.train_rent_model(spark, str(old_input_dir), output_dir)
    assert (
        valuation.predict_monthly_rents(spark, str(new_input_dir), output_dir)
        .first()
        .rent_text
        == "₹4,000"
    )
    training.train_rent_model(spark, str(new_input_dir), output_dir)
    assert (
        valuation.predict_monthly_rents(spark, str(new_input_dir), output_dir)
        .first()
        .rent_text
        == "₹6,000"
    )
    assert OutputStore(spark, output_dir).read(
        "rent_metrics"
    ).first().r2 == pytest.approx(1)


def test_scoring_without_output_dir_retrains_when_listings_change(spark, tmp_path):
    rentals = [
        {"row_no": row_no, "property_purpose": "rent", "rent_montly_cost": 1000}
        for row_no in range(40)
    ]
    made_up.append_rows(tmp_path, "listings", rentals[:20])
    made_up.append_rows(
        tmp_path, "valuation_requests", [{"request_id": 1, "property_purpose": "rent"}]
    )
    assert (
        valuation.predict_monthly_rents(spark, str(tmp_path)).first().monthly_rent
        == 1000
    )
    made_up.append_rows(
        tmp_path, "listings", [row | {"rent_montly_cost": 9000} for row in rentals[20:]]
    )
    assert (
        valuation.predict_monthly_rents(spark, str(tmp_path)).first().monthly_rent
        > 3000
    )


def test_spark_ml_models_are_accurate_on_held_out_rows_and_load_as_pipelines(
    spark, tmp_path
):
    made_up.append_rows(
        tmp_path,
        "listings",
        [
            row
            for row in _make_noiseless_listings(300)
            if row["property_purpose"] == "buy"
        ],
    )
    outputs = OutputStore(spark, str(tmp_path / "out"))
    metrics = index_by_key(
        collect_rows(
            training.train_spark_ml_models(spark, str(tmp_path), outputs.path)
        ),
        "property_purpose",
    )

    assert metrics["buy"]["test_rows"] > 0
    assert metrics["buy"]["r2"] == pytest.approx(1)
    assert (metrics["rent"]["labelled_rows"], metrics["rent"]["rmse"]) == (0, None)
    stages = PipelineModel.load(
        outputs.versions("price_spark_ml_model").latest()
    ).stages
    assert stages[0].getInputCols() == list(PRICE_MODEL.categories)
    assert (stages[-1].getRegParam(), stages[-1].getFitIntercept()) == (0, True)
