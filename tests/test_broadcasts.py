"""Tests that tables far larger than Spark's size estimate are never broadcast. All data is synthetic."""

import re

from rooftally.plans import search
from rooftally.streaming import answers
from tests.support.made_up import append_rows
from tests.support.plans import noted_plans


def _run_on_few_cells(spark, input_dir, job) -> tuple[list, str]:
    """Return a job's rows and query plans for input where the unexpanded cells are the smaller side of every join."""
    append_rows(input_dir, "listings", [{"row_no": 7, "locality": "area1", "bhk": 2}])
    searches = [
        {"search_id": i, "customer_email": f"{i}@mail.example", "locality": f"area{i}"}
        for i in range(999)
    ]
    append_rows(input_dir, "customer_searches", searches)
    with noted_plans(spark) as plans:
        rows = job(spark, str(input_dir)).collect()
    return rows, "\n".join(plans)


def test_batch_search_does_not_broadcast_expanded_cells(spark, tmp_path):
    rows, plans = _run_on_few_cells(spark, tmp_path, search.answer_customer_searches)
    assert [row for row in rows if row.found] == [(1, True, 1, [7])]
    assert "BuildLeft" not in plans


def test_streaming_search_does_not_broadcast_expanded_cells(spark, tmp_path):
    rows, plans = _run_on_few_cells(spark, tmp_path, answers.stream_answer_searches)
    assert [row for row in rows if row.match_count] == [(1, 1, [7])]
    assert "BuildLeft" not in plans


def test_micro_batch_with_highly_compressed_criteria_is_not_broadcast(spark, tmp_path):
    # 16 MB of text that Parquet compresses to about 1 MB.
    searches = [
        {"search_id": i, "locality": f"{i}" + " far" * 2000} for i in range(2000)
    ]
    append_rows(tmp_path, "customer_searches", searches)
    append_rows(
        tmp_path, "listings", [{"row_no": 7, "locality": searches[1]["locality"]}]
    )
    with noted_plans(spark) as plans:
        rows = answers.stream_answer_searches(spark, str(tmp_path)).collect()
    assert sorted(rows) == [(1, 1, [7]) if i == 1 else (i, 0, []) for i in range(2000)]
    assert "BroadcastExchange" not in "".join(plans)
