"""Conform and deduplicate owners' entry form submissions for loading into the listings store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.hashing import fingerprint
from rooftally.functions.money import multiply_by_area
from rooftally.functions.parsing import count_sql
from rooftally.functions.text import strip_sql, tidy_sql
from rooftally.operators.cleaning import select_normalized
from rooftally.operators.groups import filter_new_keys, lookup_join
from rooftally.operators.identifiers import (
    SUBMITTED_ID_PREFIX,
    InUse,
    new_id,
    new_row_no,
)
from rooftally.schema import BUY, LISTING_FIELDS, NEARBY_COUNTS, SUBMISSION_FIELDS

EXISTS = "exists"
REPEAT = "repeat"
ADDED = "added"

# Columns common to the form and the store. A submission duplicates a listing if all of them match.
SHARED_COLUMNS = tuple(name for name in LISTING_FIELDS if name in SUBMISSION_FIELDS)
_FORM_ONLY_COLUMNS = tuple(
    name for name in SUBMISSION_FIELDS if name not in LISTING_FIELDS
)

CONFORMED_COLUMNS = (
    "submission_id",
    *(
        name
        for name in LISTING_FIELDS
        if name in SHARED_COLUMNS or name == "owner_price_per_sqft"
    ),
    "property_condition",
    "total_sqft_cost",
    "maintenance_fee",
)


def _checkbox_sql(name: str, unchecked_value: str) -> str:
    return f"CASE {name} WHEN true THEN 'yes' WHEN false THEN '{unchecked_value}' END"


# SQL expressions that convert each form field to the store's data types and categorical values.
_CONVERSIONS = {
    **{
        name: tidy_sql(name) if dtype == "string" else name
        for name, dtype in SUBMISSION_FIELDS.items()
    },
    **{
        name: _checkbox_sql(name, "no")
        for name in ("gym", "convention_hall", "swimming_pool")
    },
    **{name: count_sql(strip_sql(name)) for name in (*NEARBY_COUNTS, "pincode")},
    "it_hub_present": _checkbox_sql("it_hub_present", "none"),
    "property_purpose": f"if({tidy_sql('property_purpose')} = 'sale', '{BUY}', {tidy_sql('property_purpose')})",
    "security": tidy_sql("array_join(security, ', ')"),
    "hoa_fees": "cast(hoa_fees AS double)",
}


def conform(submissions: DataFrame) -> DataFrame:
    """Conform submissions (batch or streaming) to the store's types and values, and derive area-based costs."""
    converted = submissions.selectExpr(
        "submission_id",
        "submitted_at",
        *(f"{sql} AS {name}" for name, sql in _CONVERSIONS.items()),
    )
    return converted.withColumns(
        {
            "owner_price_per_sqft": F.col("sqft_cost"),
            "total_sqft_cost": multiply_by_area("sqft_cost"),
            "maintenance_fee": multiply_by_area("maint_fee"),
        }
    )


def compute_property_keys(listings: DataFrame) -> DataFrame:
    """Return each listing's ``row_no``, ``property_id`` and the ``property_key`` used to match submissions to it."""
    normalized = select_normalized(listings, "row_no", "property_id", *SHARED_COLUMNS)
    return normalized.select(
        "row_no", "property_id", fingerprint(SHARED_COLUMNS).alias("property_key")
    )


def with_dedup_keys(conformed: DataFrame) -> DataFrame:
    """Add ``property_key``, a hash of the shared columns, and ``form_key``, a hash of all form fields."""
    keyed = conformed.withColumn("property_key", fingerprint(SHARED_COLUMNS))
    return keyed.withColumn(
        "form_key", fingerprint(["property_key", *_FORM_ONLY_COLUMNS])
    )


def find_unlisted_forms(submissions: DataFrame, listing_keys: DataFrame) -> DataFrame:
    """Return each ``form_key`` that matches no listing, with its earliest submission as ``added_submission_id``."""
    earliest_id = F.expr(
        "min_by(submission_id, struct(submitted_at, submission_id))"
    ).alias("added_submission_id")
    return filter_new_keys(
        submissions.groupBy("property_key", "form_key").agg(earliest_id),
        listing_keys,
        "property_key",
    )


def classify_submissions(
    submissions: DataFrame,
    listing_keys: DataFrame,
    existing_forms: DataFrame,
    used_ids: InUse,
) -> DataFrame:
    """Assign each submission a ``status``, its form's ``property_id`` and, if it is added, a ``row_no``.

    The status is ``exists`` if the ``property_key`` is in ``listing_keys``. Otherwise the earliest submission per
    ``form_key`` is ``added`` and the rest are ``repeat``. ``existing_forms`` holds the ``form_key`` and
    ``property_id`` of previously added forms, which makes the outcome independent of batch boundaries.
    """
    unlisted_forms = find_unlisted_forms(submissions, listing_keys)
    resubmitted_forms = existing_forms.join(
        submissions.select("form_key").distinct(), "form_key", "left_semi"
    )

    new_forms = unlisted_forms.join(resubmitted_forms, "form_key", "left_anti").select(
        "form_key",
        "added_submission_id",
        new_id(
            SUBMITTED_ID_PREFIX, "added_submission_id", used_ids.highest_digits
        ).alias("property_id"),
        new_row_no(used_ids.last_row_no, "added_submission_id").alias("row_no"),
    )
    joined = lookup_join(
        submissions,
        new_forms.unionByName(resubmitted_forms, allowMissingColumns=True),
        ["form_key"],
    )
    is_added = F.col("submission_id") == F.col("added_submission_id")
    status = (
        F.when(F.col("property_id").isNull(), EXISTS)
        .when(is_added, ADDED)
        .otherwise(REPEAT)
    )
    return joined.withColumns(
        {"status": status, "row_no": F.when(is_added, F.col("row_no"))}
    ).drop("added_submission_id")
