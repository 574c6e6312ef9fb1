"""Detect mistyped prices with iterative sigma clipping within each peer group."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.kernels.clipping import clip_bands
from rooftally.operators.cleaning import (
    PEER_GROUP,
    select_normalized_or_unknown,
    filter_priced_listings,
)
from rooftally.operators.groups import lookup_join, magnitude_bucket
from rooftally.sources.folders import materialize

# Price buckets have a relative width of 1/16384, giving at most 360,000 per group regardless of row count.
BUCKET_RESOLUTION = 16_384

_CLIP_BOUNDS_TYPE = "array<struct<centre:double,reach:double>>"
_FIRST_CLIP_ROUND_SQL = "int(nullif(array_position(transform(cuts, cut -> abs(unit_price - cut.centre) > cut.reach), true), 0))"


def _sigma_clip(buckets: Column, deviations: float) -> Column:
    @F.arrow_udf(f"struct<cuts:{_CLIP_BOUNDS_TYPE},peer_mean:double>")
    def clip(groups: pa.Array) -> pa.Array:
        summaries = (
            np.asarray(group.values.flatten()).reshape(len(group), -1)
            for group in groups
        )
        bounds_type = pa.struct([("centre", pa.float64()), ("reach", pa.float64())])
        result_type = pa.struct(
            [("cuts", pa.list_(bounds_type)), ("peer_mean", pa.float64())]
        )
        return pa.array(
            [clip_bands(summary, deviations) for summary in summaries], result_type
        )

    return clip(buckets)


def _run_clipping_pass(
    price_counts: DataFrame, deviations: float, resolution: int
) -> DataFrame:
    """Clip each group's remaining prices, appending new bounds to ``cuts`` and setting ``peer_mean`` on convergence."""
    bucketed = price_counts.withColumn(
        "band", magnitude_bucket("unit_price", resolution)
    )
    # Sum offsets from the bucket center so the variance doesn't lose precision for large prices.
    center_sql = f"expm1(band / {resolution})"
    bucket_stats = bucketed.groupBy(*PEER_GROUP, "cuts", "band").agg(
        F.expr("sum(times) AS n"),
        F.expr(f"sum(times * (unit_price - {center_sql})) AS offsets"),
        F.expr(f"sum(times * pow(unit_price - {center_sql}, 2)) AS squares"),
        F.min("unit_price").alias("low"),
        F.max("unit_price").alias("high"),
    )
    mean_sql = f"if(low = high, low, {center_sql} + offsets / n)"
    sum_squares_sql = "if(low = high, 0, greatest(squares - offsets * offsets / n, 0))"
    summary = F.sort_array(
        F.collect_list(F.expr(f"array(n, {mean_sql}, {sum_squares_sql}, low, high)"))
    )
    groups = bucket_stats.groupBy(*PEER_GROUP, "cuts").agg(summary.alias("bands"))
    clipped = groups.withColumn("clipped", _sigma_clip(F.col("bands"), deviations))
    return clipped.selectExpr(
        *PEER_GROUP, "concat(cuts, clipped.cuts) AS cuts", "clipped.peer_mean"
    )


def trim_outliers(
    listings: DataFrame, deviations: float = 3.0, resolution: int = BUCKET_RESOLUTION
) -> DataFrame:
    """Return the iteration in which each priced listing was clipped, if any, and its peer group's inlier mean.

    The listings are scanned twice. All iterations run on counts per distinct price. One pass over those covers
    consecutive iterations as long as they remove only whole buckets, which most do because the tails are sparse.
    """
    if deviations < 1:
        raise ValueError(
            "deviations must be at least 1, or a group could lose all its rows"
        )
    offers = filter_priced_listings(select_normalized_or_unknown(listings)).select(
        "row_no", *PEER_GROUP, "unit_price"
    )
    price_counts = materialize(
        offers.groupBy(*PEER_GROUP, "unit_price").agg(F.count("*").alias("times"))
    )

    groups = materialize(
        _run_clipping_pass(
            price_counts.withColumn("cuts", F.array().cast(_CLIP_BOUNDS_TYPE)),
            deviations,
            resolution,
        )
    )
    while not (unconverged := groups.filter("peer_mean IS NULL")).isEmpty():
        inliers = lookup_join(price_counts, unconverged, PEER_GROUP, "inner").filter(
            f"{_FIRST_CLIP_ROUND_SQL} IS NULL"
        )
        converged = groups.filter("peer_mean IS NOT NULL")
        groups = materialize(
            converged.unionByName(_run_clipping_pass(inliers, deviations, resolution))
        )
    return lookup_join(offers, groups, PEER_GROUP).selectExpr(
        "row_no",
        "unit_price",
        f"{_FIRST_CLIP_ROUND_SQL} AS removed_in_round",
        "peer_mean",
    )
