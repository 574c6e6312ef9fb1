"""Validate stored listings and the entry form's free-text fields."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rooftally.functions.parsing import count_sql
from rooftally.functions.text import strip_sql, strip_text, normalize_text, tidy_sql
from rooftally.schema import LISTINGS_SCHEMA, NEARBY_COUNTS

_PINCODE_PATTERN = r"\A[0-9]{6}\z"
_EMAIL_PATTERN = r"\A[^@\s]++@[^@\s]++\z"


def _rule_violation(rule: Row) -> Column:
    """Return ``field:problem`` if a listing's value violates the form rule, otherwise null."""
    name = rule.field_name
    if LISTINGS_SCHEMA[name] == "string":
        # Normalized values are never empty. The "" sentinel keeps nulls from failing when the choice list is empty.
        return F.when(
            ~normalize_text(name).isin("", *rule.choices), f"{name}:not_a_choice"
        )
    # Spark orders NaN above every number, and a comparison with a null bound is never true.
    value = F.col(name)
    return F.when(value < rule.min_value, f"{name}:below_min").when(
        value > rule.max_value, f"{name}:above_max"
    )


def _is_rule_applicable(rule: Row) -> bool:
    dtype = LISTINGS_SCHEMA[rule.field_name]
    return rule.choices is not None if dtype == "string" else dtype != "date"


def with_rule_violations(listings: DataFrame, form_fields: DataFrame) -> DataFrame:
    """Add ``problems``, a map from column name to form rule violation, or null if there are no violations.

    There is at most one rule per column, so rules are compiled to expressions and the listings are never shuffled.
    """
    rules = form_fields.filter(F.col("field_name").isin(*LISTINGS_SCHEMA)).withColumn(
        "choices",
        F.expr(f"array_compact(transform(choices, choice -> {tidy_sql('choice')}))"),
    )
    violations = F.concat_ws(
        ",",
        *(
            _rule_violation(rule)
            for rule in sorted(rules.collect())
            if _is_rule_applicable(rule)
        ),
    )
    validated = listings.withColumn("problems", violations)
    return validated.withColumn("problems", F.expr("str_to_map(nullif(problems, ''))"))


def with_failed_fields(submissions: DataFrame) -> DataFrame:
    """Add ``failed_fields``, the free-text fields that fail validation, and an ``is_valid`` flag."""
    failure_conditions = {
        **{
            name: strip_text(name).isNotNull()
            & F.expr(count_sql(strip_sql(name))).isNull()
            for name in NEARBY_COUNTS
        },
        "pincode": ~strip_text("pincode").rlike(_PINCODE_PATTERN),
        "owner_email": strip_text("owner_email").isNull()
        | ~strip_text("owner_email").rlike(_EMAIL_PATTERN),
        "address": strip_text("address").isNull(),
        "owner_name": strip_text("owner_name").isNull(),
    }
    failed_fields = F.array_compact(
        F.array(
            *(
                F.when(failure_conditions[name], name)
                for name in sorted(failure_conditions)
            )
        )
    )
    return submissions.withColumn("failed_fields", failed_fields).withColumn(
        "is_valid", F.size("failed_fields") == 0
    )
