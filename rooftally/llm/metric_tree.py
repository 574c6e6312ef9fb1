"""Exact top-k search by inner product in M-trees (Ciaccia, Patella and Zezula, VLDB 1997).

The root is a bounded page of routing vectors (routers) that Spark uses to partition the data. Each router has a region
of its nearest vectors and a covering radius. A query first searches one shard of its nearest region to get a lower
bound on its k-th best score, and is then routed only to regions that could reach that bound.

Each shard of a region is a tree of pages whose entries store a covering radius and the distance to their parent. These
are computed on vectors lifted onto a sphere, where a larger inner product means a smaller distance. Pages are visited
best first; stored distances prune entries before any inner product is computed, and radii prune subtrees. Pruning
saves most of the work for clustered vectors, but none for uniformly distributed high-dimensional vectors.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooftally.llm.frames import (
    bounded_sample,
    hash_partition_id,
    get_num_partitions,
    store,
)
from rooftally.llm.kernels.metric_pages import (
    build_shard,
    find_nearest_routers,
    find_candidate_routers,
    search_shard,
)
from rooftally.llm.kernels.vectors import to_matrix
from rooftally.llm.vector_search import (
    IS_FINITE_SQL,
    best_of_shards,
    lookup_region_count,
    select_valid_vectors,
)

# The first page of a shard also stores its region's router and the maximum distance from it to the shard's vectors.
_PAGE_SCHEMA = (
    "region int, shard int, page_no int, scale double, router array<long>, router_radius double, ids array<long>, "
    "vectors array<array<long>>, parent_distances array<double>, radii array<double>, children array<long>"
)
_REGIONS_PER_SHARD = 4


def quantize(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` quantized as ``floor(steps * x)``. Non-finite embeddings become null."""
    return vectors.selectExpr(
        "vec_id",
        f"if({IS_FINITE_SQL}, transform(embedding, x -> floor({steps} * double(x))), NULL) AS embedding",
    )


def _validate_integer_vectors(vectors: DataFrame) -> DataFrame:
    if not dict(vectors.dtypes)["embedding"].endswith("int>"):
        raise TypeError("Exact scores need integer vectors; quantize them first.")
    return select_valid_vectors(vectors)


def _nearest_region(routers: Broadcast) -> Column:
    @F.arrow_udf("int")
    def nearest_router_udf(vectors: pa.Array) -> pa.Array:
        return find_nearest_routers(vectors, routers.value)

    return nearest_router_udf("vector")


def build_index(
    vectors: DataFrame,
    page_size: int = 128,
    vectors_per_shard: int = 16_384,
    max_regions: int = 2048,
) -> DataFrame:
    """Build an M-tree over ``vec_id`` and an integer ``embedding``, as a table of pages that can be saved and reused.

    The root's routers are a sample of at most ``max_regions`` rows. This doesn't limit the rows indexed, as larger
    regions get more shards. Rows with a null id, vector or component are skipped, and duplicate rows are indexed once.
    Short vectors are zero-padded.
    """
    if page_size < 3:
        raise ValueError("A page must hold at least three entries.")
    valid_vectors = _validate_integer_vectors(vectors)
    schema = StructType.fromDDL(_PAGE_SCHEMA)
    num_regions = min(
        max_regions,
        get_num_partitions(_REGIONS_PER_SHARD * vectors.count(), vectors_per_shard),
    )
    sample = bounded_sample(valid_vectors, ["id"], num_regions, "vector")["vector"]
    routers = valid_vectors.sparkSession.sparkContext.broadcast(
        to_matrix(sample) if len(sample) else np.zeros((1, 1), int)
    )

    with_regions = store(valid_vectors.withColumn("region", _nearest_region(routers)))
    region_sizes = dict(with_regions.groupBy("region").count().collect())
    num_shards = lookup_region_count(
        [
            get_num_partitions(region_sizes.get(region, 0), vectors_per_shard)
            for region in range(num_regions)
        ]
    )
    shards = with_regions.withColumn(
        "shard", hash_partition_id(num_shards, "id")
    ).groupBy("region", "shard")
    arrow_schema = to_arrow_schema(schema)
    return store(
        shards.applyInArrow(
            lambda shard: build_shard(shard, routers.value, page_size, arrow_schema),
            schema,
        )
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int, queries_per_block: int = 16_384
) -> DataFrame:
    """Return up to ``k`` largest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries are validated like indexed rows and never match their own id. For duplicate query ids, the lexicographically
    smallest vector is used. Ties are broken by ascending ``vec_id``. Scores are exact as long as they fit in 64 bits.
    """
    root_aggs = map(
        F.expr,
        (
            "any_value(router) AS router",
            "max(router_radius) AS radius",
            "max(shard) AS last",
        ),
    )
    root = (
        index.where("page_no = 0")
        .groupBy("region")
        .agg(*root_aggs)
        .toArrow()
        .sort_by("region")
    )
    regions = root["region"].to_pylist()
    radii = root["radius"].to_numpy()
    routers = index.sparkSession.sparkContext.broadcast(to_matrix(root["router"]))
    shards_per_region = np.bincount(root["region"], root["last"].to_numpy() + 1).astype(
        int
    )

    @F.arrow_udf("array<int>")
    def candidate_routers_udf(vectors: pa.Array, lower_bounds: pa.Array) -> pa.Array:
        return find_candidate_routers(vectors, lower_bounds, routers.value, radii)

    def search(
        pages: DataFrame, shard_counts: np.ndarray, routed_queries: DataFrame
    ) -> DataFrame:
        """Map router indices to region ids, since the root omits empty regions, and search those regions' shards."""
        region_queries = store(
            routed_queries.withColumn("region", lookup_region_count(regions))
        )
        return best_of_shards(
            pages,
            shard_counts,
            region_queries,
            queries_per_block,
            partial(search_shard, k=k),
            "long",
            k,
        )

    valid_queries = (
        _validate_integer_vectors(queries)
        .where(F.lit(bool(regions)))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    probe_queries = valid_queries.withColumns(
        {"region": _nearest_region(routers), "promised": F.lit(None).cast("long")}
    )
    kth_scores = search(
        index.where("shard = 0"), shards_per_region.clip(max=1), probe_queries
    ).where(F.col("rank") == k)
    valid_queries = valid_queries.join(
        kth_scores.selectExpr("query_id AS id", "score AS promised"), "id", "left"
    )
    return search(
        index,
        shards_per_region,
        valid_queries.withColumn(
            "region", F.explode(candidate_routers_udf("vector", "promised"))
        ),
    )
