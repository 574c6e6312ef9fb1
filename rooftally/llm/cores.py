"""Single-pass verification of near-duplicate candidate clusters, avoiding pairwise comparisons.

A cluster's centre is the set of shingles present in most of its texts. A text missing ``m`` of the centre's ``c``
shingles and containing ``e`` extra ones has relative distance ``(m + t * e) / ((1 - t) * c)``, where ``t`` is the
threshold. Two texts share every centre shingle that neither is missing, so their Jaccard similarity exceeds ``t``
whenever their distances sum to less than 1. This holds for any centre: a poor one shrinks the core but never causes
false positives.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.frames import store
from rooftally.llm.kernels.shingles import (
    compute_consensus_shingles,
    compute_relative_distances,
)
from rooftally.operators.groups import top_n_per_group, lookup_join

# Number of texts sampled per cluster to compute its centre.
_CONSENSUS_SAMPLE_SIZE = 15
# Pairs within rounding error of the threshold fall back to pairwise comparison.
_GUARANTEED_LINK_BOUND = 1 - 1e-9


def _compute_centre_distances(
    clusters: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Compute each text's relative distance (``stray``) to its ``centre``. Clusters with the same centre are merged."""

    @F.arrow_udf("double")
    def distance_udf(texts: pa.Array, centres: pa.Array) -> pa.Array:
        return compute_relative_distances(texts, centres, width, threshold)

    sample_df = top_n_per_group(
        clusters.select("anchor", "digest", "text"),
        ["anchor"],
        ["digest"],
        _CONSENSUS_SAMPLE_SIZE,
    )
    centres_df = sample_df.groupBy("anchor").applyInArrow(
        lambda group: compute_consensus_shingles(group, width),
        "anchor long, shingles binary",
    )
    joined_df = lookup_join(
        clusters,
        store(centres_df.withColumn("centre", F.md5("shingles"))),
        ["anchor"],
        "inner",
    )
    return store(
        joined_df.select(
            "text_no",
            "copies",
            "centre",
            distance_udf("text", "shingles").alias("stray"),
        )
    )


def find_cores(
    clusters: DataFrame, width: int, threshold: float, require_clique: bool
) -> DataFrame:
    """Find cores: groups of texts that need no pairwise comparison. Expects distinct texts clustered by ``anchor``.

    Returns each member with its ``core`` id (the core's minimum ``text_no``) and the core's ``other_texts`` and
    ``other_rows`` counts. With ``require_clique``, every pair in a core is linked. Otherwise, every member is linked to
    the text nearest the centre, which allows up to twice the distance and still gives one connected component.
    """
    distances_df = _compute_centre_distances(clusters, width, threshold)
    if require_clique:
        paired_df = distances_df.withColumn("partner", F.col("stray"))
    else:
        paired_df = lookup_join(
            distances_df,
            distances_df.groupBy("centre").agg(F.min("stray").alias("partner")),
            ["centre"],
        )
    core_df = paired_df.filter(
        F.col("stray") + F.col("partner") < _GUARANTEED_LINK_BOUND
    )
    aggs = (
        F.min("text_no").alias("core"),
        F.count("*").alias("texts"),
        F.sum("copies").alias("rows"),
    )
    members_df = lookup_join(
        core_df,
        core_df.groupBy("centre").agg(*aggs).filter("texts > 1"),
        ["centre"],
        "inner",
    )
    return store(
        members_df.selectExpr(
            "text_no", "core", "texts - 1 AS other_texts", "rows - copies AS other_rows"
        )
    )
