"""Tests for importing a site's CSV files into raw tables. All users, hashes and malformed records are synthetic."""

import csv
import datetime
import io
from random import Random

import pytest

from rooftally.plans import listings, migration
from rooftally.sources.csv_records import read_records
from rooftally.sources.outputs import OutputStore
from rooftally.sources.tables import SchemaError
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import (
    noted_plans,
    session_without_broadcasts,
    count_shuffled_rows,
)

_LISTINGS_CSV = """Property_ID,owner_name,HOA Fees ,BHK,Availability Date,Address,Owner_Name,Total sqft Cost
RE2,Rog,700.5,2.0,2025-05-03,"Rear ""B"",
12 Lane",Ignored,9
RE1,,, 3 ,,back\\,Nia,
RE3,,,three,2025-02-30,,,
RE4,too few
"""


def test_listing_import_maps_columns_by_header_and_preserves_row_order(spark, tmp_path):
    (tmp_path / "site.csv").write_text(_LISTINGS_CSV)
    outputs = OutputStore(spark, str(tmp_path / "out"))
    imported_df = migration.import_listing_file(
        spark, str(tmp_path), str(tmp_path / "site.csv"), outputs.path
    )

    actual_df = imported_df.sort("row_no").select(
        "property_id",
        "owner_name",
        "hoa_fees",
        "bhk",
        "availability_date",
        "address",
        "city",
    )
    assert actual_df.collect() == [
        ("RE2", "Rog", 700.5, 2, datetime.date(2025, 5, 3), 'Rear "B",\n12 Lane', None),
        ("RE1", "Nia", None, 3, None, "back\\", None),
    ]
    quarantined_rows = (
        outputs.read("imported_listings").filter("outcome = 'quarantined'").collect()
    )
    assert {row.reason: row.record_text.strip() for row in quarantined_rows} == {
        "bad_value: bhk, availability_date": "RE3,,,three,2025-02-30,,,",
        "wrong_field_count": "RE4,too few",
    }
    assert listings.clean_listings(spark, str(tmp_path)).count() == 2


def test_import_uses_per_file_headers_and_quarantines_only_unclosed_quote_lines(
    spark, tmp_path
):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        'bhk,square_feet,address\n1,100,A\n2,200,"open\n3,300,C\n4,400,"D\nE"\n5,"'
    )
    (tmp_path / "csv" / "b.csv").write_text(
        '\ufeff"square_feet",bhk\r\n\r\n' + "1500,3\r\n" * 50
    )
    outputs = OutputStore(spark, str(tmp_path / "out"))
    imported_df = migration.import_listing_file(
        spark, str(tmp_path), str(tmp_path / "csv"), outputs.path
    )

    expected = [
        (1, 1, 100, "A"),
        (3, 3, 300, "C"),
        (4, 4, 400, "D\nE"),
        *((i, 3, 1500, None) for i in range(6, 56)),
    ]
    assert (
        sorted(imported_df.select("row_no", "bhk", "square_feet", "address").collect())
        == expected
    )
    quarantined_df = (
        outputs.read("imported_listings")
        .filter("outcome = 'quarantined'")
        .select("record_text", "reason")
    )
    assert dict(quarantined_df.collect()) == {
        '2,200,"open': "broken_quoting",
        '5,"': "broken_quoting",
    }


def test_multiline_csv_is_read_across_multiple_partitions(spark, tmp_path):
    rng, path = Random(1), tmp_path / "site.csv"
    rows = [
        ["".join(rng.choices('a,"\n\n\r', k=rng.randrange(4))) for _ in range(3)]
        for _ in range(600)
    ]
    rows[300][1] = "a long value\n" * 200
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(rows)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    assert (
        session.read.text(str(path))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 15
    )

    records = read_records(session, str(path)).sort("record_no").collect()
    assert [
        next(csv.reader(io.StringIO(record.record_text, newline="")))
        for record in records
    ] == rows


def test_single_line_records_are_numbered_without_shuffle(spark, tmp_path):
    texts = [
        f'{i},"two\n\nlines"' if i % 50 == 7 else f"{i},one line" for i in range(200)
    ]
    (tmp_path / "a.csv").write_text("\n\n")
    for name in ("b.csv", "c.csv"):
        (tmp_path / name).write_text("\n\n".join(texts))
    session = session_without_broadcasts(spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    with noted_plans(spark) as plans:
        records_df = read_records(session, str(tmp_path)).drop("file")
    expected = [
        (file_idx + 1, i, 199 * file_idx + i, text)
        for file_idx in range(2)
        for i, text in enumerate(texts)
    ]
    assert sorted(records_df.collect()) == expected
    assert (
        count_shuffled_rows(records_df, "text")
        == count_shuffled_rows(records_df, "record_text")
        == 0
    )
    assert not [
        plan for plan in plans if "FileScan text" in plan and "Exchange" in plan
    ]


def test_account_import_numbers_rows_in_filename_order_and_quarantines_invalid_records(
    spark, tmp_path
):
    (tmp_path / "csv").mkdir()
    for name, count in (("part-0", 1), ("part-1", 40)):
        account_lines = "".join(f"{name}-{i:02d},,\n" for i in range(count))
        (tmp_path / "csv" / f"{name}.csv").write_text(
            f'name,email,password\n"open,,\n{account_lines}'
        )
    outputs = OutputStore(spark, str(tmp_path / "out"))
    paths = str(tmp_path / "csv"), str(tmp_path / "none")
    rows = (
        migration.import_account_files(spark, str(tmp_path), *paths, outputs.path)
        .sort("account_no")
        .collect()
    )
    assert [row.name for row in rows] == [
        "part-0-00",
        *(f"part-1-{i:02d}" for i in range(40)),
    ]
    assert (
        outputs.read("imported_customers").filter("reason = 'broken_quoting'").count()
        == 2
    )


def test_csv_export_import_round_trip(spark, odd_site, tmp_path):
    exported_df = odd_site.frame(listings.export_listings_csv)
    export_dir = exported_df.inputFiles()[0].rpartition("/")[0]
    imported_df = migration.import_listing_file(spark, str(tmp_path), export_dir)
    assert_same_rows(
        collect_rows(imported_df.drop("row_no")),
        collect_rows(exported_df.drop("row_no")),
    )


def test_account_import_preserves_row_order_and_allows_missing_file(spark, tmp_path):
    (tmp_path / "owners.csv").write_text(
        "name,email,password\nRog,rog@mail.example,aa\n,,bb\n"
    )
    imported_df = migration.import_account_files(
        spark, str(tmp_path), str(tmp_path / "none.csv"), str(tmp_path / "owners.csv")
    )
    assert imported_df.sort("account_no").drop("account_no").collect() == [
        ("Admin Owner", "Rog", "rog@mail.example", "aa"),
        ("Admin Owner", None, None, "bb"),
    ]


def test_account_import_rejects_unexpected_header(spark, tmp_path):
    path = tmp_path / "accounts.csv"
    path.write_text("email,name,password\n")
    with pytest.raises(SchemaError, match="header"):
        migration.import_account_files(spark, str(tmp_path), str(path), str(path))
