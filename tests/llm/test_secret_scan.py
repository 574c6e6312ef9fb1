"""Tests for secret detection, redaction and false positives. All keys and passwords here are fake."""

import hashlib
import re
import string
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.llm import queries
from rooftally.llm.kernels.secrets import SecretScanner
from rooftally.llm.kernels.token_counts import build_token_counter
from rooftally.llm.secret_scan import (
    TokenEfficiencyConfig,
    find_secrets,
    redact_secrets,
)
from rooftally.llm.vocabularies import RANKS_FILE, resolve_tokenizer_path
from tests.llm.corpus import documents, read_sample_column, sample_dir, table

_KEY = "q7Zx2LmV9rTb4KcW8nHd3YsF6"
_HEX = hashlib.sha1(b"made up").hexdigest()
_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
_FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "AB12CD",
    "0af3b2c9d1e",
    ".",
    "é",
    "😀",
    "x-y_z",
]


def _scan_with_regex(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in _PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner():
    config = TokenEfficiencyConfig()
    return SecretScanner(
        build_token_counter(resolve_tokenizer_path(None, RANKS_FILE).read_bytes()),
        config.min_length,
        config.max_chars_per_token,
        (),
    )


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map("".join))
def test_pattern_spans_match_reference_regex(scanner, text):
    assert [
        span[:3] for span in scanner.spans(text) if span[0] != "random"
    ] == _scan_with_regex(text)


def test_match_below_min_length_still_consumes_input(scanner):
    assert scanner.spans("secret:token: abcdefghij") == []


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters + string.digits + "+/", string.ascii_lowercase + "234567"],
)
def test_token_efficiency_check_detects_random_strings(scanner, alphabet):
    keys = ["".join(Random(seed).choices(alphabet, k=32)) for seed in range(300)]
    assert (
        sum(
            any(span[:3] == ("random", 4, 36) for span in scanner.spans(f"use {key}."))
            for key in keys
        )
        >= 285
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "internationalisation_settings_v2",
        "AbstractSingletonProxyFactoryBean",
        "get_x_by_id_or_y_by_z",
        "usr/local/lib/python3/site-packages",
        "3f2b8c1e-9d4a-4e7b-a1c5-0b6d2e8f7a93",
        _HEX.upper(),
        f"sha256-{_KEY}{_KEY}=",
        "example.com/2024/01/31/my-1st-post-about-3d-printing",
        "libssl1_1-1k-r0_aarch64le",
        "IMG_20240131T101500Z_HDR2x",
        f"commit/{_HEX.upper()}/files",
        "1234567890123456789012345",
        "Donaudampfschifffahrtsgesellschaft",
        "the2quick3brown4foxes5jumping6around",
    ],
)
def test_ignores_digests_identifiers_and_words(scanner, harmless):
    assert scanner.spans(f"See {harmless} here.") == []


def test_detects_key_after_benign_prefix(scanner):
    assert [span[:3] for span in scanner.spans(f"sk_live_{_KEY}")] == [
        ("random", 0, 33)
    ]


def test_find_secrets_handles_edge_cases(spark):
    long_text = "é😀 " * 400_000 + _KEY
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, _HEX),
        (5, f"x {_KEY}"),
        (5, f"x {_KEY}"),
        (6, f"a{_KEY}"),
    ]
    actual = find_secrets(
        documents(spark, rows), TokenEfficiencyConfig(allowed=frozenset({f"a{_KEY}"}))
    ).collect()
    assert [(doc_id, [span[:3] for span in spans]) for doc_id, spans in actual] == [
        (1, []),
        (2, []),
        (3, [("random", 1_200_000, len(long_text))]),
        (None, [("hex", 0, 40)]),
        *[(5, [("random", 2, 27)])] * 2,
        (6, []),
    ]
    assert find_secrets(documents(spark, [])).collect() == []


def test_redaction_masks_overlapping_spans_once_and_preserves_other_data(spark):
    rows = [(1, f"a token = {_HEX} and {_KEY}!", 0), (2, "plain", 99), (3, None, None)]
    input_df = table(spark, rows, "doc_id long, text string, n_chars long")
    redacted_df = redact_secrets(input_df, mask="#")
    assert redacted_df.dtypes == input_df.dtypes
    assert [row[:3] for row in redacted_df.collect()] == [
        (1, "a # and #!", 10),
        *rows[1:],
    ]


def test_sample_documents_match_reference_regex(spark):
    texts = read_sample_column("documents", "text")
    actual = queries.document_secrets(spark, sample_dir()).collect()
    assert len(actual) == len(texts)
    for row in actual:
        expected = _scan_with_regex(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in expected]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in _PATTERNS] == [
            [span[0] for span in expected].count(k) for k in _PATTERNS
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == formatted_spans
