"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from rooftally.jobs import JOBS
from rooftally.streaming.dashboards import stream_locality_totals
from rooftally.streaming.intake import stream_dedupe_submissions
from rooftally.streaming.runner import StreamRun
from rooftally.workspace import Workspace
from tests.support.compare import assert_same_rows, index_by_key, collect_rows
from tests.support.made_up import append_rows, make_timestamp
from tests.support.odd_site import generate_edge_case_tables

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
_STATIC_TABLES = ("listings", "accounts")
# Arrival order determines which duplicate event is kept, so these columns may differ between runs.
_ARRIVAL_ORDER_DEPENDENT_COLUMNS = {
    "stream_ingest_submissions": ("property_id",),
    "stream_register_customers": ("signup_id", "name", "password_hash"),
}


def _delete_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    [commits_dir] = output_dir.glob("_progress/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def _run_with_restart(spark, job: str, folder: Path) -> tuple[list[dict], list[dict]]:
    """Return the job's output after the first third of the events, and after a restart with two more micro-batches."""
    tables, results = generate_edge_case_tables(), []
    for table in _STATIC_TABLES:
        append_rows(folder, table, tables.pop(table))
    for batch_indices in ([0], [1, 2]):
        for table, rows in tables.items():
            for batch_index in batch_indices:
                append_rows(folder, table, rows[batch_index::3])
        results.append(
            collect_rows(
                JOBS[job](spark, str(folder), str(folder / "out"), files_per_batch=1)
            )
        )
        _delete_last_checkpoint_commit(folder / "out")
    return tuple(results)


@pytest.fixture(scope="module")
def stopped_runs(spark, tmp_path_factory):
    with ThreadPoolExecutor(len(STREAMING_JOBS)) as pool:
        yield {
            job: pool.submit(
                _run_with_restart, spark, job, tmp_path_factory.mktemp(job)
            )
            for job in STREAMING_JOBS
        }


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_restarted_stream_matches_single_batch_run(stopped_runs, odd_site, job):
    _, resumed_rows = stopped_runs[job].result()

    def drop_order_dependent(row: dict) -> dict:
        return {
            name: value
            for name, value in row.items()
            if name not in _ARRIVAL_ORDER_DEPENDENT_COLUMNS.get(job, ())
        }

    assert_same_rows(
        map(drop_order_dependent, resumed_rows),
        map(drop_order_dependent, odd_site.rows(JOBS[job])),
    )


@pytest.mark.parametrize("job", _ARRIVAL_ORDER_DEPENDENT_COLUMNS)
def test_ids_and_accounts_are_stable_across_restarts(stopped_runs, job):
    before, after = stopped_runs[job].result()
    assert 0 < len(before) < len(after)
    assert all(row in after for row in before)


def test_duplicate_submissions_share_property_id_across_batches(stopped_runs, odd_site):
    job = "stream_ingest_submissions"
    single_batch_rows = index_by_key(odd_site.rows(JOBS[job]), "submission_id")
    id_pairs = {
        (row["property_id"], single_batch_rows[row["submission_id"]]["property_id"])
        for row in stopped_runs[job].result()[1]
    }
    assert (
        len(id_pairs)
        == len({batched for batched, _ in id_pairs})
        == len({single for _, single in id_pairs})
    )


def test_micro_batch_callbacks_run_with_adaptive_execution(spark, odd_site, tmp_path):
    workspace = Workspace(spark, odd_site.input_dir, str(tmp_path))
    aqe_settings = []

    def record_aqe_setting(batch_df: DataFrame) -> DataFrame:
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )
        return batch_df

    StreamRun(workspace.outputs, "stateless").for_each_batch(
        workspace.stream("signups"), record_aqe_setting
    )
    StreamRun(workspace.outputs, "stateful").append_batches(
        workspace.stream("signups").select("signup_id").distinct(), record_aqe_setting
    )
    assert aqe_settings == ["true", "true"]


def test_appended_batches_are_compacted_and_replay_is_idempotent(spark, tmp_path):
    for signup_id in range(3):
        append_rows(tmp_path, "signups", [{"signup_id": signup_id}])
    workspace = Workspace(spark, str(tmp_path), str(tmp_path / "out"))
    for _ in range(2):
        run = StreamRun(workspace.outputs, "ids", max_folders=2)
        result_df = run.append_batches(
            workspace.stream("signups", files_per_batch=1),
            lambda df: df.select("signup_id"),
        )
        _delete_last_checkpoint_commit(tmp_path / "out")
    assert sorted(result_df.collect()) == [(0,), (1,), (2,)]
    assert len(workspace.outputs.versions("ids").appended()) == 1


def test_request_with_invalid_purpose_is_quarantined_unmodified(spark, tmp_path):
    append_rows(tmp_path, "listings", [])
    lease_request = {"request_id": 1, "property_purpose": " Lease", "bhk": 2}
    append_rows(tmp_path, "valuation_requests", [lease_request, {"request_id": 2}])
    assert JOBS["stream_score_requests"](
        spark, str(tmp_path), str(tmp_path / "out")
    ).isEmpty()
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "live_estimates")).sort(
        "request_id"
    )
    assert quarantined_df.select(
        "reason", "request.property_purpose", "request.bhk"
    ).collect() == [
        ("other_purpose", " Lease", 2),
        ("no_purpose", None, None),
    ]


def test_late_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    for submission_id in (1, 2):
        append_rows(
            tmp_path,
            "listing_submissions",
            [{"submission_id": submission_id, "submitted_at": make_timestamp()}],
        )
        if submission_id == 2:
            os.utime(
                tmp_path / "listing_submissions.parquet" / "part-2.parquet", (1e9, 1e9)
            )
        deduplicated_df = stream_dedupe_submissions(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert deduplicated_df.count() == 2


def test_polling_stream_ingests_new_files_while_running(spark, tmp_path):
    append_rows(
        tmp_path,
        "listing_submissions",
        [{"submission_id": 1, "submitted_at": make_timestamp(50), "sqft_cost": 10}],
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_locality_totals,
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            poll_seconds=1,
        )
        while not (
            active_queries := [
                query for query in spark.streams.active if str(tmp_path) in query.name
            ]
        ):
            assert not wait([future], timeout=0.2).done
        try:
            active_queries[0].processAllAvailable()
            append_rows(
                tmp_path,
                "listing_submissions",
                [
                    {
                        "submission_id": 2,
                        "submitted_at": make_timestamp(),
                        "sqft_cost": 30,
                    }
                ],
            )
            active_queries[0].processAllAvailable()
        finally:
            active_queries[0].stop()
    totals = future.result().first()
    assert (totals.submission_count, totals.avg_sqft_cost, totals.latest_sqft_cost) == (
        2,
        20,
        10,
    )
