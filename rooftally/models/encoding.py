"""Frequency-ordered category indexing and one-hot encoding."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftally.functions.money import asking_price
from rooftally.models.features import MODELS, RENT_MODEL, ModelSpec
from rooftally.models.lookup import MAX_INLINE_VALUES, CategoryLookup
from rooftally.operators.cleaning import clean
from rooftally.operators.groups import deduplicate_events, with_running_totals
from rooftally.schema import BUY, CATEGORY_COLUMNS, PURPOSES


def _count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``frequency`` of each ``category`` per ``column_name``, separately for raw sales and rentals.

    Raw values are aggregated before cleaning, so each distinct value is normalized once instead of once per row.
    """
    valid_rows = clean(df, only=["property_purpose"]).filter(
        F.col("property_purpose").isin(*PURPOSES)
    )
    unpivoted = valid_rows.selectExpr(
        "property_purpose",
        f"posexplode(array({', '.join(columns)})) AS (column_no, category)",
    )
    value_counts = clean(
        unpivoted.groupBy(*unpivoted.columns).count(), only=["category"]
    )
    named_counts = value_counts.withColumn(
        "column_name", F.expr(f"array({', '.join(map(repr, columns))})[column_no]")
    )
    return named_counts.groupBy("property_purpose", "column_name", "category").agg(
        F.sum("count").alias("frequency")
    )


def index_categories(listings: DataFrame) -> DataFrame:
    """Index the values of each purpose and category column from 0 by descending frequency, breaking ties by value."""
    counts = _count_categories(listings, CATEGORY_COLUMNS)
    feature_counts = counts.filter(
        f"property_purpose = '{BUY}' OR column_name != 'property_purpose'"
    )
    # One-off typos are the only large frequency tie, so also bucket by first character to avoid skew.
    bucket = F.expr("(-frequency AS rarity, ascii(category) AS initial)")
    indexed = with_running_totals(
        feature_counts,
        ["property_purpose", "column_name"],
        [F.desc("frequency"), "category"],
        bucket,
    )
    return indexed.selectExpr(*counts.columns, "int(before) AS label_index")


def _case_by_purpose(build_sql: Callable[[ModelSpec], str]) -> Column:
    branches = " ".join(
        f"WHEN '{spec.purpose}' THEN {build_sql(spec)}" for spec in MODELS
    )
    return F.expr(f"CASE property_purpose {branches} END")


def _build_category_array(build_sql: Callable[[ModelSpec, str], str]) -> Column:
    """Build an array with one element per category column of the model for the row's purpose."""
    return _case_by_purpose(
        lambda spec: f"array({', '.join(build_sql(spec, name) for name in spec.categories)})"
    )


def _index_sql(column: str) -> str:
    return f"indexes[{CATEGORY_COLUMNS.index(column)}]"


class CategoryEncoder:
    """Encodes cleaned sales and rentals using an index table from :func:`index_categories`."""

    def __init__(self, indexes: DataFrame, max_inline: int = MAX_INLINE_VALUES):
        lookup_table = indexes.withColumnsRenamed(
            {"property_purpose": "scope", "label_index": "value"}
        )
        self._lookup = CategoryLookup(lookup_table, CATEGORY_COLUMNS, max_inline)
        cardinalities = (
            indexes.groupBy("property_purpose", "column_name").count().collect()
        )
        self._sizes = {
            (purpose, column): size for purpose, column, size in cardinalities
        }

    def _size(self, spec: ModelSpec, column: str) -> int:
        return self._sizes.get((spec.purpose, column), 0)

    def _block_starts(self, spec: ModelSpec) -> list[int]:
        """Return the start offset of each one-hot block, followed by the vector size."""
        return list(
            accumulate(
                (self._size(spec, name) for name in spec.categories),
                initial=len(spec.numbers),
            )
        )

    def _with_indexes(self, df: DataFrame) -> DataFrame:
        return self._lookup.apply(
            df.filter(F.col("property_purpose").isin(*PURPOSES)),
            "property_purpose",
            "indexes",
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``label_indexes`` and ``unseen_columns``. Unseen values get the index after the last known value."""
        indexes = _build_category_array(
            lambda spec, name: f"coalesce({_index_sql(name)}, {self._size(spec, name)})"
        )
        unseen = _build_category_array(
            lambda spec, name: f"if({_index_sql(name)} IS NULL, '{name}', NULL)"
        )
        encoded_columns = {
            "label_indexes": indexes,
            "unseen_columns": F.array_compact(unseen),
        }
        return self._with_indexes(df).withColumns(encoded_columns).drop("indexes")

    def vectors(self, inputs: DataFrame) -> DataFrame:
        """Return each listing's ``label`` and sparse ``features``: numeric inputs followed by one-hot blocks.

        The structs match Spark ML's vector storage format, so :func:`read_vectors` can load them as ML vectors.
        """

        def build_indices_sql(spec: ModelSpec) -> str:
            one_hot_indices = (
                f"{start} + {_index_sql(name)}"
                for name, start in zip(spec.categories, self._block_starts(spec))
            )
            return f"array({', '.join([*map(str, range(len(spec.numbers))), *one_hot_indices])})"

        def build_values_sql(spec: ModelSpec) -> str:
            numeric_values = [f"double({name})" for name in spec.numbers]
            one_hot_values = ["1D"] * len(spec.categories)
            return f"array({', '.join(numeric_values + one_hot_values)})"

        features = F.struct(
            F.lit(0).cast("tinyint").alias("type"),
            _case_by_purpose(lambda spec: str(self._block_starts(spec)[-1])).alias(
                "size"
            ),
            _case_by_purpose(build_indices_sql).alias("indices"),
            _case_by_purpose(build_values_sql).alias("values"),
        )
        return self._with_indexes(inputs).select(
            "row_no",
            "property_purpose",
            asking_price().alias("label"),
            features.alias("features"),
        )


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read :meth:`CategoryEncoder.vectors` output from Parquet, with ``features`` usable by any Spark ML estimator."""
    schema = StructType.fromDDL(
        "row_no bigint, property_purpose string, label int"
    ).add("features", VectorUDT())
    return spark.read.schema(schema).parquet(path)


def describe_vectors(vectors: DataFrame) -> DataFrame:
    """Unpack Spark ML feature vectors into columns for their size, numeric values and active one-hot indices."""
    unwrapped = vectors.withColumns(
        {
            "vector": F.unwrap_udt("features"),
            "numbers": _case_by_purpose(lambda spec: str(len(spec.numbers))),
        }
    )
    return unwrapped.selectExpr(
        "row_no",
        "property_purpose",
        "vector.size AS vector_size",
        "slice(vector.values, 1, numbers) AS numeric_values",
        "slice(vector.indices, numbers + 1, size(vector.indices)) AS hot_positions",
    )


def compute_category_drift(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the total variation distance between requests and listings for each purpose and category column."""
    keys = ["property_purpose", "column_name"]
    request_counts = _count_categories(
        deduplicate_events(requests, "request_id"), RENT_MODEL.categories
    )
    listing_counts = _count_categories(listings, RENT_MODEL.categories)
    joined_counts = (
        request_counts.withColumnRenamed("frequency", "asked")
        .join(
            listing_counts.withColumnRenamed("frequency", "listed"),
            [*keys, "category"],
            "full",
        )
        .fillna(0)
    )
    totals = joined_counts.groupBy(*keys).agg(
        F.sum("asked").alias("request_count"), F.sum("listed").alias("listing_count")
    )
    # The totals are safe to broadcast: at most 2 purposes x 18 category columns.
    with_totals = joined_counts.join(
        F.broadcast(totals.filter("request_count > 0 AND listing_count > 0")), keys
    )
    return with_totals.groupBy(*totals.columns).agg(
        F.expr(
            "least(sum(abs(asked / request_count - listed / listing_count)) / 2, 1) AS distance"
        ),
        F.expr("sum(if(listed = 0, asked, 0)) AS unseen_requests"),
    )
