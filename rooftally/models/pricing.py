"""Fitted price and rent models. A model is a table of named coefficients, and scoring is plain Spark SQL."""

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.models import least_squares
from rooftally.models.features import ModelSpec
from rooftally.models.least_squares import INTERCEPT, number_sql
from rooftally.models.lookup import MAX_INLINE_VALUES, CategoryLookup, constant_sql
from rooftally.models.splits import FOLDS, TEST_FOLD, labelled_rows, fold_to_split


def fit_coefficients(
    listings: DataFrame,
    spec: ModelSpec,
    as_of: datetime.date,
    held_out: Sequence[int] = (TEST_FOLD,),
) -> DataFrame:
    """Fit a model on raw or cleaned listings, once for each held-out fold."""
    fitted = least_squares.fit(
        labelled_rows(listings, spec, as_of), spec.numbers, spec.categories, held_out
    )
    return fitted.withColumn("as_of", F.lit(as_of))


class PricingModel:
    """Scores rows using a coefficient table from :func:`fit_coefficients`."""

    def __init__(
        self,
        spec: ModelSpec,
        coefficients: DataFrame,
        max_inline: int = MAX_INLINE_VALUES,
    ):
        self.spec = spec
        self.coefficients = coefficients

        # Collects one row per fold and numeric feature.
        numeric_terms = coefficients.filter("category = ''").collect()
        term_order = (INTERCEPT, *spec.numbers)
        self.as_of: datetime.date = numeric_terms[0].as_of
        self._weights: dict[int, list[float]] = {}
        for term in sorted(
            numeric_terms, key=lambda term: term_order.index(term.input_name)
        ):
            self._weights.setdefault(term.held_out_fold, []).append(term.coefficient)

        effects = coefficients.filter("category != ''").selectExpr(
            "string(held_out_fold) AS scope",
            "input_name AS column_name",
            "category",
            "train_rows AS frequency",
            "coefficient AS value",
        )
        self._effects = CategoryLookup(effects, spec.categories, max_inline)

    def predict(
        self,
        df: DataFrame,
        output_col: str = "prediction",
        held_out_fold: str | int = TEST_FOLD,
    ) -> DataFrame:
        """Add predictions to a batch or streaming DataFrame of model inputs, as a single compiled sum expression.

        If there are several fits, ``held_out_fold`` may name a column that selects the fit for each row.
        """
        scope = f"string({held_out_fold})"
        exprs = ["1D", *map(number_sql, self.spec.numbers)]
        weight_maps = (
            dict(zip(self._weights, weights))
            for weights in zip(*self._weights.values())
        )
        terms = [
            f"{sql} * {constant_sql(by_fold, 'map<string,double>')}[{scope}]"
            for sql, by_fold in zip(exprs, weight_maps)
        ]
        terms += [
            f"coalesce(_effects[{index}], 0)"
            for index in range(len(self.spec.categories))
        ]
        with_effects = self._effects.apply(df, scope, "_effects")
        return with_effects.withColumn(output_col, F.expr(" + ".join(terms))).drop(
            "_effects"
        )

    def score_listings(self, listings: DataFrame) -> DataFrame:
        """Return the labelled listings for the model's purpose, with ``split`` and ``prediction`` columns."""
        labelled = labelled_rows(listings, self.spec, self.as_of)
        return self.predict(labelled).withColumn("split", fold_to_split(F.col("fold")))


def predict_by_purpose(
    df: DataFrame, models: Iterable[PricingModel], output_col: str = "prediction"
) -> DataFrame:
    """Score each row with the model for its purpose in a single pass. Rows with no matching model get null."""
    columns = {}
    for model in models:
        columns[model.spec.purpose] = f"_{model.spec.name}_prediction"
        df = model.predict(df, columns[model.spec.purpose])
    when_clauses = " ".join(
        f"WHEN '{purpose}' THEN {column}" for purpose, column in columns.items()
    )
    return df.withColumn(
        output_col, F.expr(f"CASE property_purpose {when_clauses} END")
    ).drop(*columns.values())


def predict_out_of_fold(
    listings: DataFrame, spec: ModelSpec, as_of: datetime.date
) -> DataFrame:
    """Return the labelled listings, each with a ``prediction`` from a model fitted on the other folds."""
    model = PricingModel(
        spec, fit_coefficients(listings, spec, as_of, held_out=range(FOLDS))
    )
    return model.predict(labelled_rows(listings, spec, as_of), held_out_fold="fold")


def error_metrics(condition: str = "true") -> list[Column]:
    """Return ``rmse`` and ``r2`` aggregates over scored rows matching a SQL condition. Undefined metrics are null."""
    mse = f"avg(pow(label - prediction, 2)) FILTER (WHERE {condition})"
    variance = f"var_pop(label) FILTER (WHERE {condition})"
    return [
        F.expr(f"sqrt({mse}) AS rmse"),
        F.expr(f"1 - try_divide({mse}, {variance}) AS r2"),
    ]


def hold_out_metrics(scored: DataFrame, spec: ModelSpec) -> DataFrame:
    """Summarize the output of :meth:`PricingModel.score_listings` as one row of split sizes and test set metrics."""
    # Only test predictions are needed, which lets Spark skip scoring 80% of the rows.
    metrics = scored.withColumn(
        "prediction", F.expr("if(split = 'test', prediction, NULL)")
    ).agg(
        F.expr("count(*) AS labelled_rows"),
        F.expr("count_if(split = 'train') AS train_rows"),
        F.expr("count_if(split = 'test') AS test_rows"),
        *error_metrics("split = 'test'"),
    )
    return metrics.select(F.lit(spec.purpose).alias("property_purpose"), "*")
