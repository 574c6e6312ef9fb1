"""Helpers shared by exact and approximate vector search: input validation and top-k search over a sharded index.

Index rows and queries belong to numbered regions. Within a region, index shards and query blocks are hash-partitioned
by id, so their sizes stay balanced even when the vector distribution is skewed.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooftally.llm.frames import hash_partition_id, get_num_partitions
from rooftally.session import get_parallelism

IS_FINITE_SQL = (
    "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
)
# Each query block needs a replica of its region's index, so extra blocks are added only to use idle cores.
_MIN_QUERIES_PER_BLOCK = 512


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null ``vec_id`` and an ``embedding`` of finite values."""
    return vectors.where(f"vec_id IS NOT NULL AND {IS_FINITE_SQL}").selectExpr(
        "bigint(vec_id) AS id", "embedding AS vector"
    )


def lookup_region_count(counts: Sequence[int]) -> Column:
    """Look up the count for each row's ``region``."""
    return F.expr(f"array({', '.join(map(str, [*counts, 0]))})[region]")


def _explode_replica_ids(counts: Sequence[int]) -> Column:
    return F.explode(
        F.when(
            lookup_region_count(counts) > 0,
            F.sequence(F.lit(0), lookup_region_count(counts) - 1),
        )
    )


def best_of_shards(
    index: DataFrame,
    shards: Sequence[int],
    queries: DataFrame,
    queries_per_block: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    k: int,
) -> DataFrame:
    """Run ``search`` for each query block on every ``shard`` of its ``region``, and return the top ``k`` per query.

    ``shards`` holds the shard count of each region. Spark limits each task's results to ``k`` per query before the shuffle.
    """
    schema = StructType.fromDDL(f"query_id long, vec_id long, score {score_type}")
    empty_result = to_arrow_schema(schema).empty_table()
    block_counts = [0] * len(shards)
    cores_per_shard = get_parallelism(index.sparkSession) // max(sum(shards), 1)
    for region, query_count in queries.groupBy("region").count().collect():
        block_counts[region] = max(
            get_num_partitions(query_count, queries_per_block),
            min(cores_per_shard, query_count // _MIN_QUERIES_PER_BLOCK),
        )
    replicated_index = index.withColumn("block", _explode_replica_ids(block_counts))
    replicated_queries = queries.withColumn(
        "block", hash_partition_id(lookup_region_count(block_counts), "id")
    ).withColumn("shard", _explode_replica_ids(shards))
    candidates = (
        replicated_index.groupBy("region", "shard", "block")
        .cogroup(replicated_queries.groupBy("region", "shard", "block"))
        .applyInArrow(
            lambda shard, block: (
                search(shard, block) if len(shard) and len(block) else empty_result
            ),
            schema,
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
