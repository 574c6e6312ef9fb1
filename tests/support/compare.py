"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(rows: Iterable[Mapping], *key_columns: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = list(rows)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def _order(row: Mapping) -> tuple:
    """Build a sort key with floats and lists last, so rounding errors can't reorder otherwise distinct rows."""
    return tuple(
        sorted(
            (isinstance(value, float | list), name, repr(value))
            for name, value in row.items()
        )
    )


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    actual = sorted(actual, key=_order)
    expected = sorted(expected, key=_order)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert (
            not differences
        ), f"found and wanted differ in {differences}; wanted {expected_row}"
    assert len(actual) == len(expected)
