"""Generate property ids (``PROP-`` plus at least six upper-case hex digits) and row numbers for new listings.

Random ids need collision checks and retries, and six digits are exhausted at 17 million listings. Instead, each id
encodes an already unique number, zero-padded until it sorts after every stored id with the same length and prefix.
This is collision-free and deterministic, and needs neither a join nor a sort.
"""

from collections.abc import Mapping
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.text import strip_sql
from rooftally.operators.groups import bloom_lookup_join

# The first hex digit separates ids derived from submission ids from those derived from row numbers.
SUBMITTED_ID_PREFIX = "PROP-A"
REPAIRED_ID_PREFIX = "PROP-B"

_MIN_DIGITS = 5
_BIGINT_DIGITS = 16
_ROW_NO_LANES = 4096
# Start new row numbers far above those of the raw listings, which may still grow.
_FIRST_NEW_ROW_NO = 10**15


class InUse(NamedTuple):
    """A store's high-water marks: the maximum row number and, for one id prefix, the maximum suffix of each length."""

    last_row_no: int
    highest_digits: Mapping[int, str]

    def including_row(self, row_no: int) -> "InUse":
        """Return a copy whose ``last_row_no`` is at least ``row_no``."""
        return self._replace(last_row_no=max(self.last_row_no, row_no))


def canonical_id() -> Column:
    """Trim and upper-case ``property_id``, converting blanks to null."""
    return F.expr(f"upper({strip_sql('property_id')})")


def get_used_ids(listings: DataFrame, prefix: str) -> InUse:
    """Collect the high-water marks for allocating new row numbers and new ids with ``prefix``."""
    suffix = F.regexp_extract(canonical_id(), rf"\A{prefix}([0-9A-F]++)\z", 1)
    by_length = listings.withColumn("digits", suffix).groupBy(
        F.length("digits").alias("length")
    )
    maxima = by_length.agg(
        F.max("digits").alias("digits"), F.max("row_no").alias("row_no")
    ).collect()
    return InUse(
        max((row.row_no for row in maxima), default=0),
        {row.length: row.digits for row in maxima},
    )


def new_id(prefix: str, number_col: str, highest_digits: Mapping[int, str]) -> Column:
    """Build a property id from ``prefix`` and the unique number in ``number_col``."""
    max_width = next(
        width for width in count(_BIGINT_DIGITS) if width not in highest_digits
    )
    hex_sql = f"hex({number_col})"
    width_cases = " ".join(
        f"WHEN length({hex_sql}) <= {width} AND lpad({hex_sql}, {width}, '0') > '{highest_digits.get(width, '')}' "
        f"THEN {width}"
        for width in range(_MIN_DIGITS, max_width + 1)
    )
    return F.expr(f"'{prefix}' || lpad({hex_sql}, CASE {width_cases} END, '0')")


def last_row_no(listings: DataFrame) -> int:
    """Return the maximum row number, or 0 if there are no rows."""
    return listings.selectExpr("coalesce(max(row_no), 0)").first()[0]


def new_row_no(max_row_no: int, unique_key: str) -> Column:
    """Generate deterministic row numbers above ``max_row_no``, interleaving hash buckets numbered in parallel."""
    bucket = F.pmod(F.xxhash64(unique_key), F.lit(_ROW_NO_LANES))
    bucket_row_no = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(unique_key))
        .cast("bigint")
    )
    return (
        (bucket_row_no - 1) * _ROW_NO_LANES
        + bucket
        + max(max_row_no + 1, _FIRST_NEW_ROW_NO)
    )


def repair_ids(listings: DataFrame) -> DataFrame:
    """Replace missing and duplicate ``property_id`` values, adding ``old_id`` and its ``status``.

    The first row with an id keeps it. Only rows with duplicate ids are shuffled with all their columns.
    """
    generated_id = new_id(
        REPAIRED_ID_PREFIX,
        "row_no",
        get_used_ids(listings, REPAIRED_ID_PREFIX).highest_digits,
    )
    listings = listings.withColumn("old_id", canonical_id())
    id_counts = listings.groupBy("old_id").agg(
        F.min("row_no").alias("first_row_no"), F.count("*").alias("uses")
    )
    status = F.expr(
        "CASE WHEN old_id IS NULL THEN 'missing' WHEN row_no > first_row_no THEN 'reused' ELSE 'kept' END"
    )
    with_status = bloom_lookup_join(
        listings, id_counts.filter("uses > 1"), "old_id"
    ).withColumn("status", status)
    repaired_id = F.when(F.col("status") == "kept", F.col("old_id")).otherwise(
        generated_id
    )
    return with_status.withColumn("property_id", repaired_id).drop(
        "first_row_no", "uses"
    )
