"""A simple, unoptimized dense least-squares implementation used as a reference for the models."""

from collections.abc import Mapping, Sequence
from functools import cache

import numpy as np

from rooftally.definitions import definition
from rooftally.models.features import ModelSpec
from rooftally.plans.features import request_features
from rooftally.schema import CATEGORY_COLUMNS, MEASURES
from tests.support.compare import index_by_key
from tests.support.site import Site


class DenseFit:
    """A least-squares fit with an intercept, numeric features and one-hot encoded categories seen in training."""

    def __init__(self, spec: ModelSpec, train_rows: Sequence[Mapping]):
        self._spec = spec
        self._values = {
            name: np.unique([row[name] for row in train_rows])
            for name in spec.categories
        }
        self._scale = np.maximum(np.abs(self._matrix(train_rows)).max(axis=0), 1)
        matrix = self._matrix(train_rows) / self._scale
        labels = np.array([row[spec.label] for row in train_rows])
        solution = np.linalg.lstsq(
            matrix, np.column_stack([labels, matrix]), rcond=1e-10
        )[0]
        self._weights = solution[:, 0]
        self._onto_known = solution[:, 1:]
        self._label_spread = labels.std()

    def _matrix(self, rows: Sequence[Mapping]) -> np.ndarray:
        numeric_features = np.array(
            [[1, *(row[name] for name in self._spec.numbers)] for row in rows], float
        )
        indicators = (
            np.array([[row[name]] for row in rows]) == values
            for name, values in self._values.items()
        )
        return np.hstack([numeric_features, *indicators])

    def assert_predicts(
        self, rows: Sequence[Mapping], predictions: Sequence[float]
    ) -> None:
        """Assert that predictions are finite and match this fit wherever the training data uniquely determines them."""
        matrix = self._matrix(rows) / self._scale
        is_estimable = np.abs(matrix @ self._onto_known - matrix).max(axis=1) < 1e-7
        assert is_estimable.any()
        assert np.isfinite(predictions).all()
        assert (
            np.abs(matrix @ self._weights - predictions)[is_estimable].max()
            < 1e-4 * self._label_spread
        )


@cache
def listing_inputs(site: Site) -> dict[int, dict]:
    """Return each listing's model inputs, keyed by row number."""
    return index_by_key(site.sql("SELECT * FROM featured_listings"), "row_no")


def fit_reference_model(
    site: Site, spec: ModelSpec, training_output: Sequence[Mapping]
) -> DenseFit:
    """Fit the reference model on the rows that a training job assigned to the train split."""
    inputs = listing_inputs(site)
    return DenseFit(
        spec,
        [inputs[row["row_no"]] for row in training_output if row["split"] == "train"],
    )


def filled(row: Mapping) -> dict:
    """Impute missing model inputs in a row whose text is already normalized."""
    numeric_features = {
        name: np.nan_to_num(row[name] or 0) for name in (*MEASURES, "deposit_cost")
    }
    return {
        **row,
        **numeric_features,
        **{name: row[name] or "unknown" for name in CATEGORY_COLUMNS},
    }


@cache
def request_inputs(site: Site) -> dict[int, dict]:
    """Return each valuation request's model inputs and raw area (``stated_area``), keyed by request ID."""
    raw = index_by_key(
        site.sql(
            "SELECT DISTINCT *, square_feet AS stated_area FROM valuation_requests"
        ),
        "request_id",
    )
    cleaned = index_by_key(site.sql("SELECT * FROM tidy_requests"), "request_id")
    features = index_by_key(
        site.sql_table(definition(request_features)).to_pylist(), "request_id"
    )
    return {
        request_id: filled(raw[request_id] | cleaned[request_id] | features[request_id])
        for request_id in raw
    }
