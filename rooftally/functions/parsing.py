"""Strict parsing of typed values from strings. Malformed input returns null instead of raising an error.

Spark's casts accept formats that are invalid in the site's files (``+1``, ``1e3``, ``NaN``, ``2025-1``), so each
cast is guarded by a regex. All functions take and return SQL strings, and expect trimmed input.
"""

_INTEGER = r"-?[0-9]++"
_DECIMAL = r"-?[0-9]++(\.[0-9]++)?"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Matches one RFC 4180 field. Possessive quantifiers avoid building a backtracking stack on very long fields.
CSV_QUOTED_TEXT = r'(?:[^"]++|"")*+'
CSV_FIELD = rf'(?:"{CSV_QUOTED_TEXT}"|[^",\r\n]*+)'


def _matches(text: str, pattern: str) -> str:
    return rf"({text} RLIKE r'\A{pattern}\z')"


def integer_sql(text: str, kind: str = "int") -> str:
    """Return SQL that parses digits with an optional minus sign as type ``kind``; null if out of range."""
    return f"if({_matches(text, _INTEGER)}, try_cast({text} AS {kind}), NULL)"


def spreadsheet_integer_sql(text: str) -> str:
    """Return SQL that parses a 32-bit integer, allowing the ``.0`` suffix of nullable integers exported as floats."""
    return rf"try_cast(nullif(regexp_extract({text}, r'\A({_INTEGER})(?:\.0)?\z'), '') AS int)"


def count_sql(text: str) -> str:
    """Return SQL that parses a free-text count or pincode of one to nine digits."""
    return f"if({_matches(text, '[0-9]{1,9}')}, try_cast({text} AS int), NULL)"


def decimal_sql(text: str) -> str:
    """Return SQL that parses digits with an optional minus sign and optional fractional part as a double."""
    return f"if({_matches(text, _DECIMAL)}, try_cast({text} AS double), NULL)"


def date_sql(text: str) -> str:
    """Return SQL that parses a valid calendar date in yyyy-MM-dd format."""
    return f"if({_matches(text, _DATE)}, try_cast({text} AS date), NULL)"


def csv_fields_sql(record: str) -> str:
    """Return SQL that splits a CSV record into unquoted fields; null if its quoting is malformed.

    ``from_csv`` is unsuitable because it requires a schema up front and silently repairs unclosed quotes.
    """
    is_valid = _matches(record, f"{CSV_FIELD}(?:,{CSV_FIELD})*+")
    fields = f"regexp_extract_all(concat({record}, ','), r'({CSV_FIELD}),')"
    unquoted = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"if({is_valid}, transform({fields}, field -> {unquoted}), NULL)"
