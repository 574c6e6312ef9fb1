"""Skew-resistant joins and per-group operations.

A plain window or ``collect_list`` sends a whole group to one task. These operators either reduce the group
before the shuffle or split it into buckets.
"""

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.session import get_parallelism
from rooftally.sources.folders import materialize

# Buckets of 65,536 consecutive ids. The remaining bits are split evenly between a bucket's section and its index in it.
_ID_BUCKET_BITS = 16
_SECTION_BITS = 24
# Cap the Bloom filter at 2**19 64-bit words, regardless of the number of keys.
_BLOOM_WORD_BITS = 19
# Spark's default broadcast threshold, for tables whose in-memory size has been measured.
MAX_BROADCAST_BYTES = 10 * 2**20


def deduplicate_events(events: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a batch or stream by event id. Rows with the same id are assumed to be identical.

    In batch mode ``dropDuplicates`` would aggregate each column separately, which is slower than keeping whole rows.
    """
    if events.isStreaming:
        return events.dropDuplicates([id_col])
    return top_n_per_group(events, [id_col], [id_col], 1)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a reduced DataFrame across all cores before a fan-out.

    Adaptive query execution (AQE) sizes tasks by their input, so it would run the fan-out in only a few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession))


def estimate_size_bytes(df: DataFrame) -> Column:
    """Build an aggregate that estimates the size of numeric and string data: 8 bytes per row and value, plus string bytes."""
    string_lengths = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_bytes = " + ".join([f"{8 * (1 + len(df.columns))}L", *string_lengths])
    return F.expr(f"coalesce(sum({row_bytes}), 0)")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key, using null-safe equality.

    Spark broadcasts the lookup table if its measured size allows. Otherwise AQE splits the skewed
    partitions of ``df``, but only if both sides come directly from a shuffle. An extra hash join key,
    unique to this join, prevents Spark from reusing an upstream partitioning. The hash is seeded from
    the join's columns, so the same join always produces the same plan.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    seed = crc32(str([df.columns, lookup_df.columns, how]).encode())
    hash_condition = " = ".join(
        f"hash('{seed}', string({name}))" for name in (keys[0], aliases[keys[0]])
    )
    join_condition = F.expr(
        " AND ".join(
            [hash_condition, *(f"{key} <=> {alias}" for key, alias in aliases.items())]
        )
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def lookup_join_exploded(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner :func:`lookup_join` that never broadcasts ``df``, for inputs whose size Spark underestimates.

    Spark estimates exploded rows at their pre-explode size, and an inner join broadcasts whichever side looks smaller.
    A left join can only broadcast the lookup table, and isn't rewritten to an inner join if its filter compares both sides.
    """
    joined = lookup_join(df, lookup_df.withColumn("_found", F.hash(keys[0])), keys)
    return joined.filter(F.col("_found").eqNullSafe(F.hash(keys[0]))).drop("_found")


def filter_new_keys(new_df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``new_df`` whose key is not in ``existing_df``.

    An anti join can't broadcast its left side, so it would shuffle the whole existing table for a few new rows.
    Semi-joining against the new keys first lets Spark scan the table in place when there are few of them.
    """
    matched_keys = (
        existing_df.select(key)
        .distinct()
        .join(new_df.select(key).distinct(), key, "left_semi")
    )
    return lookup_join(new_df, matched_keys, [key], "left_anti")


def bloom_lookup_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run a left :func:`lookup_join` for wide rows with a low match rate against a lookup table of any size.

    Rows ruled out by a Bloom filter of the lookup keys skip the shuffle, at the cost of scanning ``df`` twice.
    """
    lookup_df = materialize(lookup_df)
    word_index = F.shiftrightunsigned(F.xxhash64(key), 64 - _BLOOM_WORD_BITS)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = df.withColumn("_word", word_index).join(
        F.broadcast(bloom), "_word", "left"
    )
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) == bitmask
    candidates, unmatched = (
        probed.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )
    return lookup_join(candidates, lookup_df.hint("merge"), [key]).unionByName(
        unmatched, allowMissingColumns=True
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group.

    Spark also applies a ``row_number`` filter on the map side, so each task shuffles at most ``limit``
    rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def magnitude_bucket(value_col: str, resolution: int = 128) -> Column:
    """Map values of any sign and magnitude to monotonically non-decreasing log-scale buckets.

    A bucket's relative width is ``1 / resolution``, so all 32-bit prices fit in ``22 * resolution`` buckets. The result
    is non-nullable, so joining on it adds no null filter that would make Spark recompute the input for each side.
    """
    return F.expr(
        f"coalesce(rint(signum({value_col}) * log1p(abs(double({value_col}))) * {resolution}), 0)"
    )


def id_bucket(id_col: str) -> Column:
    """Bucket a unique integer id into fixed-width ranges, which bounds the rows per bucket."""
    return F.shiftright(id_col, _ID_BUCKET_BITS)


def _compute_bucket_offsets(
    bucketed: DataFrame, keys: Sequence[str], weight: str | None
) -> DataFrame:
    """Compute each bucket's weight, the cumulative weight of the preceding buckets, and the group total."""
    ordered_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_weights = bucketed.groupBy(*keys, "_band").agg(
        F.sum(weight or F.lit(1)).alias("_band_weight")
    )
    return bucket_weights.withColumns(
        {
            "_offset": F.sum("_band_weight").over(ordered_window)
            - F.col("_band_weight"),
            "total": F.sum("_band_weight").over(group_window),
        }
    )


def _accumulate_within_buckets(
    bucketed: DataFrame,
    offsets: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: str | None,
) -> DataFrame:
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(*order_by)
    if weight:
        preceding_weight = F.sum(weight).over(
            bucket_window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(weight)
    else:
        preceding_weight = F.rank().over(bucket_window) - 1
    cumulative = bucketed.join(offsets, [*keys, "_band"]).withColumn(
        "before", F.col("_offset") + preceding_weight
    )
    return cumulative.drop("_band", "_band_weight", "_offset")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    weight: str | None = None,
) -> DataFrame:
    """Add ``before``, the cumulative weight of the group's preceding rows, and ``total``, the group's total weight.

    ``bucket`` splits a group into contiguous ranges and must be non-decreasing along ``order_by``. Buckets are summed
    independently, so the group-wide window sees only one row per bucket. Without a weight, rows are counted and
    ties share a rank. Keys must not be null.
    """
    bucketed = df.withColumn("_band", bucket)
    return _accumulate_within_buckets(
        bucketed,
        _compute_bucket_offsets(bucketed, keys, weight),
        keys,
        order_by,
        weight,
    )


def with_running_counts_by_id(
    df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Add running counts like :func:`with_running_totals`, ordered by a unique id that may be sparse.

    Sparse ids, such as hashes, put each row in its own bucket. Bucket counts are therefore accumulated in second-level
    sections, so no task receives more than 2**24 counts per group.
    """
    bucketed = df.withColumn("_band", id_bucket(id_col))
    bucket_counts = bucketed.groupBy(*keys, F.col("_band").alias("band")).count()
    cumulative = with_running_totals(
        bucket_counts, keys, ["band"], F.shiftright("band", _SECTION_BITS), "count"
    )
    offsets = cumulative.selectExpr(
        *keys, "band AS _band", "before AS _offset", "total"
    )
    return _accumulate_within_buckets(bucketed, offsets, keys, [id_col], None)


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute each group's ``value_count`` and exact ``median``, averaging the middle two values for even counts.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This pre-aggregates to value
    counts and sorts only the one or two buckets that contain the median. ``weight`` names an optional frequency
    column. Null values are skipped; keys must not be null.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(weight or F.lit(1)).alias("times"))
    )
    bucketed = counts.withColumn("_band", magnitude_bucket(value_col))
    offsets = _compute_bucket_offsets(bucketed, keys, "times")
    median_buckets = offsets.filter(
        "total BETWEEN 2 * _offset AND 2 * (_offset + _band_weight)"
    )
    cumulative = _accumulate_within_buckets(
        bucketed, median_buckets, keys, [value_col], "times"
    )
    middle_values = cumulative.filter(
        "total BETWEEN 2 * before AND 2 * (before + times)"
    )
    return middle_values.groupBy(*keys).agg(
        F.avg(value_col).alias("median"), F.max("total").alias("value_count")
    )
