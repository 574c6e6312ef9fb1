"""Build each property's version history from stored listings and uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.text import tidy_sql
from rooftally.operators.groups import id_bucket, with_running_totals
from rooftally.operators.identifiers import canonical_id
from rooftally.schema import LISTING_FIELDS
from rooftally.sources.folders import materialize

_TRACKED_FIELDS = {
    name: dtype for name, dtype in LISTING_FIELDS.items() if name != "property_id"
}
_LINEAGE_COLUMNS = ("file_id", "record_no", "row_no")


def _changed_columns_sql() -> str:
    def normalize_sql(name: str, struct_col: str) -> str:
        return (
            tidy_sql(f"{struct_col}.{name}")
            if _TRACKED_FIELDS[name] == "string"
            else f"{struct_col}.{name}"
        )

    change_exprs = (
        f"if({normalize_sql(name, 'details')} <=> {normalize_sql(name, 'previous')}, NULL, '{name}')"
        for name in _TRACKED_FIELDS
    )
    return f"array_compact(array({', '.join(change_exprs)}))"


def versions(listings: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return each property's first row and every later row that differs from its predecessor, with all columns.

    Stored rows are ordered first, followed by uploaded records. Each version has ``version_no``,
    ``changed_columns`` and ``is_current``. Rows without an id are dropped. Rows are numbered per bucket and
    self-joined to their predecessor on that number, which tolerates skew such as one id on a third of all rows.
    """
    # Stored rows have a null file_id, so they sort before all uploads.
    combined = listings.unionByName(uploads, allowMissingColumns=True)
    records = combined.select(
        canonical_id().alias("property_id"),
        *_LINEAGE_COLUMNS,
        F.struct(*_TRACKED_FIELDS).alias("details"),
    )
    bucket = F.struct("file_id", id_bucket("record_no"), id_bucket("row_no"))
    sequenced = materialize(
        with_running_totals(
            records.dropna(subset="property_id"),
            ["property_id"],
            _LINEAGE_COLUMNS,
            bucket,
        )
    )

    predecessors = sequenced.filter("before + 1 < total")
    lagged = predecessors.selectExpr(
        "property_id", "before + 1 AS before", "details AS previous"
    )
    with_previous = sequenced.filter("before > 0").join(
        lagged, ["property_id", "before"]
    )
    diffs = with_previous.withColumn(
        "changed_columns", F.expr(_changed_columns_sql())
    ).drop("previous")
    initial_versions = sequenced.filter("before = 0").withColumn(
        "changed_columns", F.array().cast("array<string>")
    )
    version_rows = (
        initial_versions.filter("total > 1")
        .unionByName(diffs)
        .withColumnRenamed("before", "place")
        .drop("total")
    )
    version_rows = materialize(version_rows).filter(
        "place = 0 OR size(changed_columns) > 0"
    )

    # Most properties have a single row, which needs no further shuffle.
    numbered = with_running_totals(
        version_rows, ["property_id"], ["place"], id_bucket("place")
    ).drop("place")
    return numbered.unionByName(initial_versions.filter("total = 1")).selectExpr(
        "property_id",
        "int(before + 1) AS version_no",
        "row_no",
        "file_id",
        "record_no",
        "changed_columns",
        "details.*",
        "before + 1 = total AS is_current",
    )
