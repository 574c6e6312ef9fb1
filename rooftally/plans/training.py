"""Jobs that train, evaluate and explain the price and rent models."""

import datetime
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.models import pricing, rent_lines, spark_ml, splits
from rooftally.models.features import (
    DEFAULT_AS_OF,
    MODELS,
    PRICE_MODEL,
    RENT_MODEL,
    ModelSpec,
)
from rooftally.models.least_squares import number_sql
from rooftally.session import run_concurrently
from rooftally.sources.folders import materialize
from rooftally.workspace import Workspace

log = logging.getLogger(__name__)


def _train(spec: ModelSpec, workspace: Workspace, as_of: datetime.date) -> DataFrame:
    listings = workspace.listings()
    outputs = workspace.outputs
    model = workspace.model_store(as_of).train(spec, listings, as_of)
    scored_df = model.score_listings(listings).select(
        "row_no", "label", "split", "prediction"
    )
    predictions = outputs.publish(f"{spec.name}_predictions", scored_df)
    metrics = outputs.publish(
        f"{spec.name}_metrics", pricing.hold_out_metrics(predictions, spec)
    ).first()
    log.info(
        "On held-out rows the %s model has RMSE %s and R2 %s",
        spec.name,
        metrics.rmse,
        metrics.r2,
    )
    return predictions


def train_price_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Fit, save and evaluate the model of the asking price per square foot; return its prediction for each sale."""
    return _train(PRICE_MODEL, Workspace(spark, input_dir, output_dir), as_of)


def train_rent_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Fit, save and evaluate the monthly rent model; return its prediction for each rental."""
    return _train(RENT_MODEL, Workspace(spark, input_dir, output_dir), as_of)


def train_spark_ml_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Fit and save both models in Spark ML ``PipelineModel`` format, for serving tools that load it.

    Uses the same features and training rows as the built-in models. Returns the reloaded models' hold-out metrics.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    listings = workspace.listings()

    def train_and_evaluate(spec: ModelSpec) -> DataFrame:
        labelled_df = splits.labelled_rows(listings, spec, as_of).withColumn(
            "split", splits.fold_to_split(F.col("fold"))
        )
        numeric_exprs = (f"{number_sql(name)} AS {name}" for name in spec.numbers)
        features_df = materialize(
            labelled_df.selectExpr("split", "label", *numeric_exprs, *spec.categories)
        )
        train_df = features_df.filter("split = 'train'")
        if train_df.isEmpty():
            return pricing.hold_out_metrics(
                features_df.withColumn("prediction", F.lit(None)), spec
            )
        spark_ml.validate_cardinality(train_df, spec.categories)
        with workspace.outputs.versions(f"{spec.name}_spark_ml_model").new() as path:
            spark_ml.build_regression_pipeline(spec.numbers, spec.categories).fit(
                train_df
            ).save(path)
        return pricing.hold_out_metrics(
            PipelineModel.load(path).transform(features_df), spec
        )

    sale_metrics, rent_metrics = run_concurrently(spark, train_and_evaluate, MODELS)
    return workspace.outputs.publish(
        "spark_ml_metrics", sale_metrics.union(rent_metrics)
    )


def evaluate_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the RMSE and R-squared of both saved models on the hold-out set."""
    workspace = Workspace(spark, input_dir, output_dir)
    listings = workspace.listings()
    sale_metrics, rent_metrics = (
        pricing.hold_out_metrics(model.score_listings(listings), model.spec)
        for model in workspace.models(as_of)
    )
    return workspace.outputs.publish("model_metrics", sale_metrics.union(rent_metrics))


def cross_validate_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run five-fold cross-validation on priced listings; publish the predictions and per-fold RMSE and R-squared.

    Every row gets an out-of-fold prediction, which gives a more stable error estimate than a single hold-out set.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    listings = workspace.listings()

    def predict(spec: ModelSpec) -> DataFrame:
        scored_df = pricing.predict_out_of_fold(listings, spec, as_of)
        return scored_df.select(
            "row_no", "property_purpose", "label", "fold", "prediction"
        )

    sale_predictions, rent_predictions = run_concurrently(spark, predict, MODELS)
    predictions = workspace.outputs.publish(
        "cross_validation_predictions", sale_predictions.union(rent_predictions)
    )
    folds = predictions.groupBy("property_purpose", "fold")
    metrics = folds.agg(F.count("*").alias("test_rows"), *pricing.error_metrics())
    workspace.outputs.publish("cross_validation_metrics", metrics)
    return predictions


def export_model_coefficients(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the coefficients of both saved models, in rupees, as one table for inspection or external scoring."""
    workspace = Workspace(spark, input_dir, output_dir)
    sale_coefficients, rent_coefficients = (
        model.coefficients.select(
            F.lit(model.spec.purpose).alias("property_purpose"),
            "input_name",
            "category",
            "coefficient",
        )
        for model in workspace.models(as_of)
    )
    return workspace.outputs.publish(
        "model_coefficients", sale_coefficients.union(rent_coefficients)
    )


def fit_locality_rent_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear regression of rent on area per locality, as an interpretable baseline for the rent model."""
    workspace = Workspace(spark, input_dir, output_dir)
    return rent_lines.fit_locality_regressions(workspace.listings())
