"""Shared text normalization rules: comparisons ignore case and leading or trailing ASCII whitespace."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Space, tab, line feed, vertical tab, form feed and carriage return. By default, Spark's trim strips only spaces.
WHITE_SPACE_SQL = r"' \t\n\u000B\u000C\r'"


def strip_sql(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace; blank strings become null."""
    return f"nullif(btrim({text}, {WHITE_SPACE_SQL}), '')"


def tidy_sql(text: str) -> str:
    """Return SQL that trims and lowercases the text; blank strings become null."""
    return f"lower({strip_sql(text)})"


def column_key_sql(text: str) -> str:
    """Return SQL that normalizes a header or filter key to a column name, e.g. ``'HOA Fees '`` to ``hoa_fees``."""
    return f"replace({tidy_sql(text)}, ' ', '_')"


def strip_text(col_name: str) -> Column:
    """Trim leading and trailing whitespace from the column; blank strings become null."""
    return F.expr(f"{strip_sql(col_name)} AS {col_name}")


def normalize_text(col_name: str) -> Column:
    """Trim and lowercase the column; blank strings become null."""
    return F.expr(f"{tidy_sql(col_name)} AS {col_name}")


def normalize_or_unknown(col_name: str) -> Column:
    """Trim and lowercase the column; null or blank values become ``'unknown'``."""
    return F.expr(f"coalesce({tidy_sql(col_name)}, '{UNKNOWN}') AS {col_name}")


def normalize_value(text: str) -> str | None:
    """Normalize a parameter value using the same rules as :func:`normalize_text`."""
    return text.strip(string.whitespace).lower() or None


def column_key(text: str) -> str:
    """Normalize a parameter name using the same rules as :func:`column_key_sql`."""
    return (normalize_value(text) or "").replace(" ", "_")
