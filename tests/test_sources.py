"""Tests for input validation and atomic writes."""

from collections import Counter
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from rooftally.plans import listings, submissions
from rooftally.schema import (
    BUY_MONEY_COLUMNS,
    LISTINGS_SCHEMA,
    RENT_MONEY_COLUMNS,
    to_ddl,
)
from rooftally.sources import folders
from rooftally.sources.csv_files import read_csv, write_csv
from rooftally.sources.outputs import ConcurrentWriteError, OutputStore
from rooftally.sources.tables import SchemaError
from tests.support import made_up


def test_publish_overwrites_table_atomically(spark, tmp_path):
    outputs = OutputStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        outputs.read("numbers")
    outputs.publish("numbers", spark.range(5))
    outputs.publish("numbers", spark.range(3))
    with pytest.raises(SparkRuntimeException):
        outputs.publish(
            "numbers",
            spark.range(9, numPartitions=1).selectExpr(
                "if(id < 8, id, raise_error('stop')) AS id"
            ),
        )
    assert outputs.read("numbers").count() == 3
    assert (
        outputs.publish("numbers", spark.range(4)).count()
        == outputs.read("numbers").count()
        == 4
    )


def test_concurrent_appends_accept_only_first_commit(spark, tmp_path):
    versions = OutputStore(spark, str(tmp_path)).versions("store")
    with pytest.raises(
        ConcurrentWriteError
    ), versions.append(), versions.append() as committed_path:
        pass
    assert versions.appended() == [committed_path]


def test_finds_latest_version_without_listing_all_directories(
    spark, tmp_path, monkeypatch
):
    for version in range(9000, 10_000):
        (tmp_path / f"store/0000/{version // 100}/{version % 100:02d}.past").mkdir(
            parents=True
        )
    versions = OutputStore(spark, str(tmp_path)).versions("store")
    listed_names = []
    original_names_in = folders.names_in

    def names_in_spy(session, path: str) -> list[str]:
        names = original_names_in(session, path)
        listed_names.extend(names if path.startswith(versions.path) else ())
        return names

    monkeypatch.setattr(folders, "names_in", names_in_spy)
    with versions.new() as path:
        assert "/store/0001/00/00." in path
    assert versions.latest() == path
    assert len(listed_names) < 150


def test_publish_is_idempotent_per_label(spark, tmp_path):
    outputs = OutputStore(spark, str(tmp_path))
    counts = [
        outputs.publish("numbers", spark.range(size), label=label).count()
        for size, label in enumerate("aab", 1)
    ]
    assert counts == [1, 1, 3]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(characters)
        for length in (1, 2, 3)
        for characters in product('a ,"\\\r\n\t#\x00é', repeat=length)
    ]
    rows = [(None, None), *((text, text) for text in texts)]
    schema = {"one": "string", "other": "string"}
    write_csv(spark.createDataFrame(rows, to_ddl(schema)), str(tmp_path / "texts"))
    assert Counter(
        read_csv(spark, [str(tmp_path / "texts")], schema).collect()
    ) == Counter(rows)


def test_cleaning_reports_all_schema_mismatches(spark, tmp_path):
    drifted_df = (
        made_up.frame(spark, "listings", [])
        .drop("gym")
        .selectExpr("* EXCEPT (bhk)", "string(bhk) AS bhk", "1 AS colour")
    )
    drifted_df.write.parquet(str(tmp_path / "listings.parquet"))
    with pytest.raises(
        SchemaError,
        match="bhk is string, expected int; gym is missing.*colour is int, expected no such",
    ):
        listings.clean_listings(spark, str(tmp_path))


def test_buy_and_rent_tables_exclude_each_others_money_columns(spark, tmp_path):
    purposes = {"buy": " Buy", "rent": "RENT", "quarantine": "sale"}
    made_up.append_rows(
        tmp_path,
        "listings",
        [
            {"row_no": i, "property_purpose": text}
            for i, text in enumerate(purposes.values())
        ],
    )
    outputs = OutputStore(spark, str(tmp_path / "out"))
    listings.publish_buy_and_rent_tables(spark, str(tmp_path), outputs.path)

    for row_no, (name, excluded_columns) in enumerate(
        zip(purposes, (RENT_MONEY_COLUMNS, BUY_MONEY_COLUMNS, ()))
    ):
        df = outputs.read("listings_by_purpose", name)
        assert df.columns == [
            column for column in LISTINGS_SCHEMA if column not in excluded_columns
        ]
        assert [row.row_no for row in df.collect()] == [row_no]


def test_validation_accepts_or_quarantines_every_row(spark, tmp_path):
    made_up.append_rows(
        tmp_path,
        "listings",
        [{"row_no": 1, "bhk": 2}, {"row_no": 2, "bhk": 0}, {"row_no": 3}],
    )
    made_up.append_rows(
        tmp_path, "form_fields", [{"field_name": "bhk", "min_value": 1}]
    )
    valid_fields = {
        "address": "1 Road",
        "owner_name": "Rog",
        "owner_email": "rog@mail.example",
    }
    made_up.append_rows(
        tmp_path,
        "listing_submissions",
        [{"submission_id": 1, **valid_fields}, {"submission_id": 2}],
    )
    outputs = OutputStore(spark, str(tmp_path / "out"))
    listings.validate_listings(spark, str(tmp_path), outputs.path)
    submissions.validate_submissions(spark, str(tmp_path), outputs.path)

    listings_df = outputs.read("validated_listings").select("row_no", "outcome")
    submissions_df = outputs.read("validated_submissions").select(
        "submission_id", "outcome"
    )
    assert dict(listings_df.collect()) == {1: "passed", 2: "quarantined", 3: "passed"}
    assert dict(submissions_df.collect()) == {1: "valid", 2: "quarantined"}


def test_deduplication_publishes_only_first_record(spark, tmp_path):
    rows = [
        {"row_no": 4, "city": "A"},
        {"row_no": 2, "city": " a", "property_id": "x"},
        {"row_no": 3, "locality": "a"},
    ]
    made_up.append_rows(tmp_path, "listings", rows)
    outputs = OutputStore(spark, str(tmp_path / "out"))
    listings.duplicate_listing_records(spark, str(tmp_path), outputs.path)
    assert dict(
        outputs.read("distinct_listings").select("row_no", "city").collect()
    ) == {2: " a", 3: None}


def test_scratch_table_uses_checkpoint_root_and_is_deleted_on_exit(spark):
    with folders.scratch_table(spark, spark.range(3)) as scratch_df:
        data_file = Path(urlparse(scratch_df.inputFiles()[0]).path)
        assert data_file.is_relative_to(
            urlparse(folders.get_checkpoint_root(spark)).path
        )
        assert scratch_df.count() == 3
    assert not data_file.parent.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_signature_changes_when_files_are_added(spark, tmp_path):
    paths = [str(tmp_path / "listings.parquet")]
    signatures = [folders.signature(spark, paths)]
    for _ in range(2):
        made_up.append_rows(tmp_path, "listings", [])
        signatures.append(folders.signature(spark, paths))
    assert len(set(signatures)) == 3
    assert folders.signature(spark, paths) == signatures[-1]
