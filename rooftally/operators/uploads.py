"""Parse and upsert uploaded listing CSV files, whose column layout varies by file.

Input rows have ``file_id``, ``record_no`` and ``record_text``; record 0 is the header. Records are joined to
their header rather than grouped by file, so a single large upload is parsed in parallel across tasks.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.parsing import (
    csv_fields_sql,
    date_sql,
    decimal_sql,
    integer_sql,
    spreadsheet_integer_sql,
)
from rooftally.functions.text import column_key_sql, strip_sql
from rooftally.operators.groups import lookup_join, bloom_lookup_join
from rooftally.operators.identifiers import canonical_id, new_row_no
from rooftally.schema import LISTING_FIELDS

_EXPECTED_COLUMNS_SQL = f"array({', '.join(repr(name) for name in LISTING_FIELDS)})"
_NON_STRING_FIELDS = {
    name: dtype for name, dtype in LISTING_FIELDS.items() if dtype != "string"
}

_Parsers = Mapping[str, Callable[[str], str]]
_UPLOAD_PARSERS = {
    "int": spreadsheet_integer_sql,
    "double": decimal_sql,
    "date": date_sql,
}
# The site's internal file can contain any stored double, including NaN and scientific notation.
INTERNAL_FILE_PARSERS = {**_UPLOAD_PARSERS, "double": "try_cast({} AS double)".format}


def _parse_headers(records: DataFrame) -> DataFrame:
    """Parse each well-formed header into its raw fields and their normalized column ``names``."""
    headers = records.filter("record_no = 0").selectExpr(
        "file_id", f"{csv_fields_sql('record_text')} AS header"
    )
    names = F.expr(
        f"transform(header, field -> coalesce({column_key_sql('field')}, ''))"
    )
    return headers.filter("header IS NOT NULL").withColumn("names", names)


def _field_positions_sql(name: str) -> str:
    """Build SQL for the 1-based positions of a column name in the header."""
    return f"filter(sequence(1, size(names)), field_no -> element_at(names, field_no) = {name})"


def _with_layout(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join data records to their file's layout, if any, and split them into ``fields``."""
    data_records = lookup_join(records.filter("record_no != 0"), layouts, ["file_id"])
    return data_records.withColumn("fields", F.expr(csv_fields_sql("record_text")))


def map_headers(records: DataFrame) -> DataFrame:
    """Check each file's header against the listing schema, marking columns as ok, collision, missing or unknown."""
    columns = _parse_headers(records).withColumn(
        "column_name", F.expr(f"explode(array_union({_EXPECTED_COLUMNS_SQL}, names))")
    )
    column_positions = columns.withColumn(
        "field_nos", F.expr(_field_positions_sql("column_name"))
    )
    status = (
        F.when(
            ~F.expr(f"array_contains({_EXPECTED_COLUMNS_SQL}, column_name)"), "unknown"
        )
        .when(F.size("field_nos") == 0, "missing")
        .when(F.size("field_nos") == 1, "ok")
        .otherwise("collision")
    )
    return column_positions.select(
        "file_id", "column_name", status.alias("status"), "field_nos"
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type for each header field from its values in the file's well-formed records."""
    headers = _parse_headers(records)
    data_records = _with_layout(
        records, headers.selectExpr("file_id", "size(header) AS field_count")
    )
    fields = data_records.selectExpr(
        "file_id",
        "posexplode(if(size(fields) = field_count, fields, NULL)) AS (place, field)",
    )
    values = fields.selectExpr("file_id", "place", f"{strip_sql('field')} AS value")

    # Numeric types widen from int to bigint to double. Any other mix falls back to string.
    types = "array('int', 'bigint', 'double', 'date', 'boolean', 'string')"
    type_index_sql = f"""CASE
        WHEN value IS NULL THEN NULL
        WHEN {decimal_sql("value")} IS NOT NULL THEN CASE
            WHEN {integer_sql("value")} IS NOT NULL THEN 0
            WHEN {integer_sql("value", "bigint")} IS NOT NULL THEN 1
            ELSE 2 END
        WHEN {date_sql("value")} IS NOT NULL THEN 3
        WHEN lower(value) IN ('true', 'false') THEN 4
        ELSE 5 END"""
    type_stats = (
        values.withColumn("type_no", F.expr(type_index_sql))
        .groupBy("file_id", "place")
        .agg(
            F.min("type_no").alias("narrowest"),
            F.max("type_no").alias("widest"),
            F.count("type_no").alias("found"),
        )
    )
    columns = headers.selectExpr("file_id", "posexplode(header) AS (place, header)")
    return columns.join(type_stats, ["file_id", "place"], "left").selectExpr(
        "file_id",
        "place + 1 AS field_no",
        "header",
        f"if(widest <= 2 OR widest = narrowest, {types}[widest], 'string') AS inferred_type",
        "coalesce(found, 0) AS value_count",
    )


def _cast_records(
    records: DataFrame,
    raw_exprs: Mapping[str, str],
    parsers: _Parsers,
    *position_columns: str,
) -> DataFrame:
    """Cast records to typed listing columns, given a SQL expression for each column's raw text.

    Records that are ``malformed`` or fail a cast are quarantined with their ``record_text`` and a ``reason``.
    """
    stripped = records.selectExpr(
        "*",
        *(
            f"{strip_sql(raw_exprs[name])} AS {name}_text"
            for name in _NON_STRING_FIELDS
        ),
    )
    typed_exprs = {
        **raw_exprs,
        **{
            name: parsers[dtype](f"{name}_text")
            for name, dtype in _NON_STRING_FIELDS.items()
        },
    }
    typed = stripped.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in typed_exprs.items())
    )

    failed_casts = ", ".join(
        f"if({name}_text IS NOT NULL AND {name} IS NULL, '{name}', NULL)"
        for name in _NON_STRING_FIELDS
    )
    reason = F.expr(
        f"coalesce(malformed, 'bad_value: ' || nullif(concat_ws(', ', {failed_casts}), ''))"
    )
    return typed.withColumn("reason", reason).selectExpr(
        *position_columns,
        *LISTING_FIELDS,
        "reason",
        "if(reason IS NULL, NULL, record_text) AS record_text",
        "if(reason IS NULL, 'accepted', 'quarantined') AS outcome",
    )


def parse_records(
    records: DataFrame,
    parsers: _Parsers = _UPLOAD_PARSERS,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Parse data records into typed listing columns. Rejected records keep ``record_text`` and get a ``reason``.

    If several header fields map to one column, the leftmost non-empty value is used. Passing the header records
    as a separate small table, ``headers``, lets Spark avoid shuffling the data records.
    """
    layouts = _parse_headers(records if headers is None else headers).selectExpr(
        "file_id",
        "size(names) AS field_count",
        f"transform({_EXPECTED_COLUMNS_SQL}, name -> {_field_positions_sql('name')}) AS layout",
    )
    first_non_empty = "get(filter(transform(field_nos, field_no -> element_at(fields, field_no)), field -> field != ''), 0)"
    ordered_fields = F.expr(
        f"if(size(fields) = field_count, transform(layout, field_nos -> {first_non_empty}), NULL)"
    )
    malformed_reason = (
        F.when(F.col("field_count").isNull(), "no_sound_header")
        .when(F.col("fields").isNull(), "broken_quoting")
        .when(F.size("fields") != F.col("field_count"), "wrong_field_count")
    )
    split_records = _with_layout(records, layouts).withColumns(
        {"texts": ordered_fields, "malformed": malformed_reason}
    )
    raw_exprs = {name: f"texts[{index}]" for index, name in enumerate(LISTING_FIELDS)}
    return _cast_records(
        split_records, raw_exprs, parsers, *records.drop("record_text").columns
    )


def upsert_listings(
    listings: DataFrame, uploaded: DataFrame, last_row_no: int
) -> DataFrame:
    """Return the latest version of each property: its last uploaded record, or else its last stored row.

    Existing properties keep their last stored ``row_no``, and new ones are numbered after ``last_row_no``. Rows with
    no ID pass through with the ``outcome`` quarantined. Latest versions are selected using only IDs and positions,
    so full rows are shuffled only for uploaded or duplicated properties.
    """
    # Stored rows have a null file_id, which sorts before every upload.
    versions = listings.unionByName(uploaded, allowMissingColumns=True).withColumns(
        {
            "property_id": canonical_id(),
            "position": F.expr("struct(file_id, record_no, row_no)"),
        }
    )
    properties = versions.groupBy("property_id").agg(
        F.max("position").alias("newest"),
        F.count("*").alias("versions"),
        F.max("row_no").alias("stored_row_no"),
    )
    changed = properties.filter(
        "property_id IS NOT NULL AND (versions > 1 OR stored_row_no IS NULL)"
    )
    numbered = changed.withColumn("new_row_no", new_row_no(last_row_no, "property_id"))
    latest_versions = bloom_lookup_join(versions, numbered, "property_id").filter(
        "newest IS NULL OR position = newest"
    )
    return latest_versions.selectExpr(
        "coalesce(stored_row_no, new_row_no, row_no) AS row_no",
        *LISTING_FIELDS,
        "file_id",
        "record_no",
        "if(file_id IS NULL, 'kept', nvl2(stored_row_no, 'updated', 'inserted')) AS action",
        "coalesce(versions, 1) AS versions",
        "nvl2(property_id, 'merged', 'quarantined') AS outcome",
    )
