"""Tests for the point-in-time join of captures to URL list entries. All hosts and lists are synthetic."""

import datetime
from random import Random

from rooftally.llm.url_lists import match_captures, build_validity_intervals
from tests.llm.corpus import table
from tests.support.made_up import make_timestamp


def _get_matches(
    spark, entries, captures, ttl=None, timestamp_type="timestamp_ntz"
) -> list[tuple]:
    entries_df = table(
        spark,
        entries,
        f"list_name string, pattern string, dated_at {timestamp_type}, listed boolean",
    )
    captures_df = table(
        spark, captures, f"page_id long, url string, fetched_at {timestamp_type}"
    )
    rows = (
        match_captures(captures_df, build_validity_intervals(entries_df, ttl))
        .sort("page_id")
        .collect()
    )
    assert all(row.listed == bool(row.entries) for row in rows)
    return [(row.page_id, [tuple(entry) for entry in row.entries]) for row in rows]


def test_point_in_time_join_matches_list_history_replay(spark):
    rng = Random(1)

    def random_timestamp() -> datetime.datetime:
        """Sample a timestamp, covering gaps from microseconds to a century, pre-1970 values and frequent ties."""
        return make_timestamp() + datetime.timedelta(
            microseconds=rng.randint(-3, 3) * 10 ** rng.randint(0, 15)
        )

    patterns_by_url = {
        "http://www.a.example/x/y": [
            "a.example",
            "www.a.example",
            "a.example/x",
            "www.a.example/x/y",
        ],
        "http://a.example/xy": ["a.example"],
        "http://ba.example/x": [],
    }
    patterns = patterns_by_url["http://www.a.example/x/y"]
    entries = [
        (rng.choice("pq"), rng.choice(patterns), random_timestamp(), rng.random() < 0.5)
        for _ in range(600)
    ]
    captures = [
        (i, rng.choice(list(patterns_by_url)), random_timestamp()) for i in range(400)
    ]

    expected = []
    for page_id, url, fetched_at in captures:
        state = {
            (name, pattern): (valid_from, listed)
            for name, pattern, valid_from, listed in sorted(entries)
            if valid_from <= fetched_at
        }
        active_entries = [
            (*key, valid_from)
            for key, (valid_from, listed) in state.items()
            if listed and key[1] in patterns_by_url[url]
        ]
        expected.append((page_id, active_entries))
    actual = _get_matches(spark, entries, captures)
    assert [
        (page_id, [entry[:3] for entry in matched]) for page_id, matched in actual
    ] == expected


def test_handles_url_normalization_boundaries_expiry_and_invalid_rows(spark):
    entries = [
        *[("spam", "HTTPS://*.Spam.Example./", make_timestamp(1), True)] * 2,
        ("spam", "spam.example", make_timestamp(3), False),
        (None, "[::1]/Admin/", make_timestamp(0), True),
        ("spam", None, make_timestamp(0), True),
        ("spam", " ", make_timestamp(0), True),
        ("spam", "other.example", None, True),
        ("spam", "spam.example", make_timestamp(2), None),
    ]
    spam_matches = [("spam", "spam.example", make_timestamp(1), make_timestamp(3))]
    admin_matches = [(None, "[::1]/Admin", make_timestamp(0), make_timestamp(10))]
    cases = [
        ("http://user@WWW.spam.example:8080?a=/b", make_timestamp(1), spam_matches),
        ("spam.example/" + "deep/" * 50_000, make_timestamp(2.5), spam_matches),
        ("http://spam.example", make_timestamp(3), []),
        ("http://spam.example", None, []),
        ("http://spam.example@other.example", make_timestamp(2), []),
        ("http://[::1]:80//Admin/x#y", make_timestamp(9.9), admin_matches),
        ("http://[::1]/admin", make_timestamp(1), []),
        ("http://[::1]/Admin", make_timestamp(10), []),
        ("", make_timestamp(2), []),
        (None, make_timestamp(2), []),
    ]
    cases_with_ids = [(None, cases[0]), (0, cases[0]), *enumerate(cases)]
    actual = _get_matches(
        spark,
        entries,
        [(page_id, *case[:2]) for page_id, case in cases_with_ids],
        datetime.timedelta(10),
        "timestamp",
    )
    assert actual == [(page_id, case[2]) for page_id, case in cases_with_ids]


def test_handles_empty_tables(spark):
    assert _get_matches(spark, [], [(1, "http://a.example", make_timestamp())]) == [
        (1, [])
    ]
    assert (
        _get_matches(spark, [("spam", "a.example", make_timestamp(), True)], []) == []
    )
