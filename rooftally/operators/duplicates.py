"""Detect duplicate properties: exact duplicate records and relistings with changed details."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.hashing import fingerprint
from rooftally.operators.cleaning import select_normalized
from rooftally.operators.components import find_connected_components
from rooftally.operators.groups import lookup_join
from rooftally.schema import LISTING_FIELDS

_DETAIL_COLUMNS = tuple(name for name in LISTING_FIELDS if name != "property_id")
# Two rows refer to the same property if they match on either set of keys.
_ID_KEYS = ("property_id",)
_ADDRESS_KEYS = ("address", "locality", "house_floor", "square_feet")


def group_exact_duplicates(listings: DataFrame) -> DataFrame:
    """Return the first and last row number, ``copies`` and ``id_count`` per distinct record, ignoring property ID."""
    records = select_normalized(listings).select(
        "row_no", "property_id", fingerprint(_DETAIL_COLUMNS).alias("record")
    )
    groups = records.groupBy("record").agg(
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
        F.count("*").alias("copies"),
        F.count_distinct("property_id").alias("id_count"),
    )
    return groups.drop("record")


def _link_duplicates(listings: DataFrame, match_keys: Sequence[str]) -> DataFrame:
    """Link each duplicate to the first row with the same keys, producing one edge per row rather than per pair."""
    normalized = select_normalized(listings, "row_no", *match_keys).dropna()
    groups = normalized.groupBy(*match_keys).agg(
        F.min("row_no").alias("parent"), F.count("*").alias("size")
    )
    duplicates = lookup_join(normalized, groups.filter("size > 1"), match_keys, "inner")
    return duplicates.filter("row_no > parent").selectExpr("row_no AS child", "parent")


def find_relisting_groups(listings: DataFrame) -> DataFrame:
    """Assign each row to a group of rows that are transitively connected by a shared property ID or address."""
    members = find_connected_components(
        _link_duplicates(listings, _ID_KEYS).union(
            _link_duplicates(listings, _ADDRESS_KEYS)
        )
    )
    groups = members.groupBy("parent").agg(
        (F.count("*") + 1).alias("size"), F.max("child").alias("last")
    )
    root_rows = groups.withColumn("child", F.col("parent"))
    grouped = (
        lookup_join(members, groups, ["parent"])
        .unionByName(root_rows)
        .withColumnRenamed("child", "row_no")
    )
    return (
        listings.select("row_no")
        .join(grouped, "row_no", "left")
        .selectExpr(
            "row_no",
            "coalesce(parent, row_no) AS group_id",
            "coalesce(size, 1) AS group_size",
            "coalesce(last, row_no) = row_no AS is_latest",
        )
    )
