"""Edge-case tests for column expressions."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from rooftally.functions import hashing, money, parsing, text
from rooftally.operators.cleaning import clean
from rooftally.plans import listings
from tests.support.compare import assert_same_rows, collect_rows

# Inputs and expected outputs for each function. The malformed inputs are synthetic.
_CASES = {
    text.tidy_sql: {
        " \tÉa  B\r\n": "éa  b",
        "\x0b\x0c ": None,
        "\xa0a": "\xa0a",
        "v": "v",
        None: None,
    },
    text.column_key_sql: {"HOA Fees ": "hoa_fees", "a  b": "a__b", " ": None},
    parsing.integer_sql: {
        "-007": -7,
        "2147483648": None,
        "+1": None,
        "1.0": None,
        "1\n": None,
        "٣": None,
    },
    parsing.spreadsheet_integer_sql: {
        "8200.0": 8200,
        "-2147483648": -(2**31),
        "1.00": None,
        "1.5": None,
        ".0": None,
    },
    parsing.count_sql: {"0": 0, "123456789": 123456789, "1234567890": None, "-1": None},
    parsing.decimal_sql: {
        "-1.25": -1.25,
        "7": 7.0,
        "1e3": None,
        "NaN": None,
        "1d": None,
    },
    parsing.date_sql: {
        "2024-02-29": datetime.date(2024, 2, 29),
        "2025-02-29": None,
        "2025-1-1": None,
        "2025": None,
    },
    parsing.csv_fields_sql: {
        "": [""],
        'a,,"b,""c""\n",\\': ["a", "", 'b,"c"\n', "\\"],
        '"' + 'ab""' * 50_000 + '"': ['ab"' * 50_000],
        'a,"open': None,
        'a"b': None,
        '"a"b': None,
    },
}


@pytest.mark.parametrize("function", _CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    input_df = spark.createDataFrame(
        [(value,) for value in _CASES[function]], "given string"
    )
    assert (
        dict(input_df.selectExpr("given", function("given")).collect())
        == _CASES[function]
    )


def test_parameter_normalization_matches_column_normalization():
    assert all(
        text.normalize_value(value) == expected
        for value, expected in _CASES[text.tidy_sql].items()
        if value
    )


def test_amounts_are_rounded_half_to_even_and_fees_half_up(spark):
    df = spark.createDataFrame(
        [(2.5,), (3.5,), (-1234567.125,), (-0.001,), (math.nan,), (None,)],
        "amount double",
    )
    formatted_df = df.select(
        money.format_rupees(money.round_to_rupees(F.col("amount"))),
        money.format_two_decimals(F.col("amount")),
    )
    assert formatted_df.collect() == [
        ("₹2", "2.50"),
        ("₹4", "3.50"),
        ("₹-1,234,567", "-1234567.13"),
        ("₹0", "0.00"),
        (None, None),
        (None, None),
    ]


def test_fingerprints_distinguish_field_boundaries_and_nulls(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a,", "b"),
        ("a", ",b"),
        ("null", "a"),
        (None, None),
    ]
    df = spark.createDataFrame(rows * 2, "one string, other string")
    assert df.select(hashing.fingerprint(df.columns)).distinct().count() == len(rows)


def test_hash_buckets_depend_only_on_key_and_seed(spark):
    def assign_buckets(num_partitions: int, seed: int) -> dict:
        return dict(
            spark.range(200)
            .repartition(num_partitions)
            .select("id", hashing.hash_bucket("id", 5, seed))
            .collect()
        )

    assert (
        assign_buckets(1, seed=42)
        == assign_buckets(7, seed=42)
        != assign_buckets(7, seed=43)
    )


def test_cleaning_is_idempotent(odd_site):
    cleaned_df = odd_site.frame(listings.clean_listings)
    assert_same_rows(
        collect_rows(clean(cleaned_df)), odd_site.rows(listings.clean_listings)
    )
