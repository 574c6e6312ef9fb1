"""Tests for physical plan properties that the jobs rely on to scale. Names and passwords are synthetic."""

import re

import pytest

from rooftally.jobs import JOBS
from rooftally.operators import cleaning, search, validation
from rooftally.operators.groups import lookup_join
from rooftally.plans import accounts, listings
from rooftally.plans.search import (
    DEFAULT_SEARCH,
    answer_customer_searches,
    search_listings,
    search_result_sets,
    search_with_all_filters,
)
from rooftally.schema import CUSTOMER_ROLE
from rooftally.sources.outputs import OutputStore
from rooftally.sources.tables import read_table
from rooftally.streaming.answers import stream_answer_searches, stream_score_requests
from tests.support.made_up import append_rows
from tests.support.plans import (
    noted_plans,
    plan_of,
    find_listing_scans,
    find_unscalable_operators,
)

_RAW_TABLE_JOBS = [
    name for name in JOBS if not name.startswith(("import_", "value_one_"))
]


@pytest.mark.parametrize("job", _RAW_TABLE_JOBS)
def test_job_has_no_cross_joins_or_row_wise_python_udfs(odd_site, job):
    assert find_unscalable_operators(odd_site.plans(JOBS[job])) == []


def test_detects_cross_join_upstream_of_published_table(spark, tmp_path):
    with noted_plans(spark) as plans:
        published_df = OutputStore(spark, str(tmp_path)).publish(
            "pairs", spark.range(3).crossJoin(spark.range(3).toDF("no"))
        )
    assert (
        find_unscalable_operators([plan_of(published_df)])
        == []
        != find_unscalable_operators(plans)
    )


def test_captures_streaming_and_micro_batch_plans(odd_site):
    assert "StreamingDeduplicate" in "".join(odd_site.plans(stream_score_requests))
    assert "Join" in "".join(odd_site.plans(stream_answer_searches))


def test_single_search_pushes_down_filters_and_prunes_contact_columns(odd_site):
    plan = odd_site.plans(search_listings)[-1]
    assert "EqualTo(bhk,2)" in plan
    assert "EqualTo(property_age,5)" in plan
    assert "owner_email" not in plan


def test_batch_search_scans_six_columns_once_and_explodes_once(odd_site):
    plans = odd_site.plans(answer_customer_searches)
    assert find_listing_scans(plans) == [{"row_no", *search.CRITERIA}]
    assert "".join(plans).count("Generate explode") == 1


def test_cleaning_and_validation_do_not_shuffle(spark, odd_site):
    raw_df = read_table(spark, odd_site.input_dir, "listings")
    validated_df = validation.with_rule_violations(
        raw_df, read_table(spark, odd_site.input_dir, "form_fields")
    )
    assert "Exchange" not in plan_of(cleaning.clean(raw_df)) + plan_of(validated_df)


def test_result_page_lookup_pushes_down_filters(odd_site):
    page_df = search.get_result_page(
        odd_site.frame(search_result_sets), DEFAULT_SEARCH, page_no=2
    )
    matches = sorted(row["row_no"] for row in odd_site.rows(search_listings))
    assert sorted(row.row_no for row in page_df.collect()) == matches[10:20] != []
    assert "EqualTo(locality,zorvapet)" in plan_of(page_df)


def test_identical_lookup_joins_have_same_semantics(spark):
    df, lookup_df = spark.range(5), spark.range(3)
    assert lookup_join(df, lookup_df, ["id"]).sameSemantics(
        lookup_join(df, lookup_df, ["id"])
    )


def test_skew_join_is_optimized_in_caller_provided_session(spark, tmp_path):
    names = ["shared"] * 10_000 + [f"name{i}" for i in range(2000)]
    attempts = [
        {"attempt_id": i, "user_role": CUSTOMER_ROLE, "login_name": name}
        for i, name in enumerate(names)
    ]
    append_rows(tmp_path, "login_attempts", attempts)
    append_rows(
        tmp_path,
        "accounts",
        [{"account_no": 1, "user_role": CUSTOMER_ROLE, "name": "shared"}],
    )
    session = spark.newSession()
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for conf_key in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{conf_key}", "1k")

    logins_df = accounts.check_logins(session, str(tmp_path))
    assert len(logins_df.collect()) == len(names)
    assert "skew=true" in plan_of(logins_df)
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
