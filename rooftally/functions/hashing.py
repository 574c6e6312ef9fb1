"""Hash digests and deterministic bucketing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def password_hash(password_col: str) -> Column:
    """Return the column's lowercase hex SHA-256 digest, the password format used in the account files."""
    return F.sha2(password_col, 256)


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 32-byte digest of the given columns for null-safe row comparison.

    Comparing records by SHA-256 avoids shuffling long text fields. JSON preserves field boundaries and nulls,
    so distinct records never serialize to the same string. The coalesce marks the digest as non-nullable;
    otherwise Spark computes it a second time to filter out nulls before a join.
    """
    return F.expr(
        f"coalesce(unhex(sha2(to_json(struct({', '.join(columns)})), 256)), X'')"
    )


def hash_bucket(key: Column | str, num_buckets: int, seed: int) -> Column:
    """Return a bucket id from 0 to ``num_buckets - 1`` that depends only on the key and the seed.

    Unlike ``randomSplit``, the assignment is unaffected by partitioning, row order and task retries.
    """
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(num_buckets)).cast("int")
