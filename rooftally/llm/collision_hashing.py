"""Approximate nearest neighbours using collision-counting LSH (Gan et al., SIGMOD 2012; Huang et al., VLDB 2015).

Each hash function is a single random projection, stored as a sorted array. A vector collides with a query when it
falls in a window centred on the query's projection. The windows widen iteratively (virtual rehashing), and a vector is
scored exactly once it reaches the collision threshold. Only directions are hashed, and a vector with a smaller norm
needs a smaller angle to the query to reach the same score, so its threshold is higher. The search stops when the
windows cover the radius that would contain any better vector, which guarantees the requested success probability.

A shard's projection arrays are larger than its vectors and cheap to sort, so tasks receive the vectors and build the
sorted arrays locally.
"""

from functools import partial

from pyspark.sql import DataFrame

from rooftally.llm.frames import hash_partition_id, get_num_partitions
from rooftally.llm.kernels.collisions import search_shard
from rooftally.llm.vector_search import best_of_shards, select_valid_vectors


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    """Keep valid, non-zero vectors and assign them all to region 0."""
    return (
        select_valid_vectors(vectors)
        .filter("exists(vector, x -> x != 0)")
        .selectExpr("*", "0 AS region")
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    projections: int = 64,
    success: float = 0.95,
    growth: float = 2.0,
    vectors_per_shard: int = 16_384,
    queries_per_block: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. ``success`` is the minimum probability of finding a true
    neighbour and sets the collision threshold; ``growth`` is the window expansion factor. Scores are exact, in double
    precision, with ties broken by the lowest ``vec_id``. A query never matches its own id, and returns all other
    vectors if there are fewer than ``k``.

    Rows are skipped if the id or vector is null, or the vector is zero or has a null or non-finite component. Duplicate
    ids are resolved by keeping the vector that sorts first. Vectors with fewer dimensions are zero-padded.
    """
    if growth <= 1:
        raise ValueError("Windows must grow by a factor above 1.")
    num_shards = get_num_partitions(vectors.count(), vectors_per_shard)
    index_df = _filter_nonzero_vectors(vectors).withColumn(
        "shard", hash_partition_id(num_shards, "id")
    )
    search = partial(
        search_shard,
        k=k,
        projections=projections,
        success=success,
        growth=growth,
        seed=seed,
    )
    return best_of_shards(
        index_df,
        [num_shards],
        _filter_nonzero_vectors(queries),
        queries_per_block,
        search,
        "double",
        k,
    )
