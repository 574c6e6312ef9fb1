"""Model persistence. Each model is a Parquet table that holds both the category encoding and the coefficients."""

import datetime
import logging

from pyspark.sql import DataFrame

from rooftally.models.features import ModelSpec
from rooftally.models.pricing import PricingModel, fit_coefficients
from rooftally.sources.outputs import OutputStore

log = logging.getLogger(__name__)

_SCHEMA = "held_out_fold int, input_name string, category string, coefficient double, train_rows bigint, as_of date"


class ModelStore:
    """Stores models under ``price_model`` and ``rent_model`` in an output directory."""

    def __init__(self, outputs: OutputStore):
        self._outputs = outputs

    def load(self, spec: ModelSpec, label: str | None = None) -> PricingModel | None:
        """Load the latest saved model, if any, optionally filtered by ``label``."""
        path = self._outputs.versions(f"{spec.name}_model").latest(label)
        return (
            PricingModel(spec, self._outputs.spark.read.schema(_SCHEMA).parquet(path))
            if path
            else None
        )

    def train(
        self,
        spec: ModelSpec,
        listings: DataFrame,
        as_of: datetime.date,
        label: str | None = None,
    ) -> PricingModel:
        """Fit and save a model, then reload it from disk so that evaluation and scoring use the same artifact."""
        coefficients = fit_coefficients(listings, spec, as_of)
        with self._outputs.versions(f"{spec.name}_model").new(label) as path:
            coefficients.hint("rebalance").write.parquet(path)
        log.info("Saved the %s model to %s", spec.name, path)
        return self.load(spec)
