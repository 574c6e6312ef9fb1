"""Tests for the version history of a property with a large number of rows."""

from rooftally.plans.uploads import build_listing_history
from rooftally.schema import LISTING_FIELDS
from rooftally.sources.outputs import OutputStore
from tests.support.made_up import append_rows


def test_versioning_spans_buckets_and_uploads_and_is_idempotent(spark, tmp_path):
    rows = [
        {"row_no": i * 20_000, "bhk": i // 3 % 2, "city": "Aa"[i % 2]}
        for i in range(300)
    ]
    append_rows(tmp_path, "listings", [row | {"property_id": "re1"} for row in rows])
    records = enumerate(["property_id,city,bhk", "RE1, a ,1", " Re1,b,0"])
    append_rows(
        tmp_path,
        "listing_csv",
        [{"file_id": -1, "record_no": i, "record_text": text} for i, text in records],
    )
    outputs = OutputStore(spark, str(tmp_path / "out"))
    for _ in range(2):
        history_df = build_listing_history(spark, str(tmp_path), outputs.path)

    stored_versions = [
        (i + 1, i * 60_000, None, ["bhk"] if i else [], False) for i in range(100)
    ]
    actual_df = history_df.select(
        "version_no", "row_no", "record_no", "changed_columns", "is_current"
    )
    assert sorted(actual_df.collect()) == [
        *stored_versions,
        (101, None, 2, ["city", "bhk"], True),
    ]
    assert set(outputs.read("listing_history").columns) > LISTING_FIELDS.keys()
