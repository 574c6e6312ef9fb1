"""Tests that every job with a SQL definition matches it in rows, column names and column types."""

import pyarrow as pa
import pytest

from rooftally.definitions import definition, has_sql_definition
from rooftally.jobs import JOBS
from tests.support.compare import assert_same_rows

JOBS_WITH_DEFINITIONS = [name for name, job in JOBS.items() if has_sql_definition(job)]


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


@pytest.mark.parametrize("job", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(site, job):
    actual = site.table(JOBS[job])
    expected = site.sql_table(definition(JOBS[job]))
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("job", JOBS_WITH_DEFINITIONS)
def test_job_returns_rows_for_edge_case_data(odd_site, job):
    assert odd_site.rows(JOBS[job])
