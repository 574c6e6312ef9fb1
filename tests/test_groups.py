"""Tests for per-group operators, covering parity with plain Python and behaviour under key skew."""

import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from rooftally.operators import groups
from rooftally.operators.components import find_connected_components


def test_medians_are_exact_for_any_sign_and_magnitude(spark):
    rng = Random(1)
    values = {
        "one": [7.0],
        "two far apart": [-1e12, 3.0],
        "ties": [5.0] * 6 + [6.0] * 6,
        "one band": [1e6 + rng.random() for _ in range(101)],
        "spread": [rng.gauss(0, 1) * 10 ** rng.randrange(9) for _ in range(200)],
    }
    rows = [
        (name, value) for name, group in values.items() for value in [*group, None]
    ] + [("no values", None)]
    actual = groups.compute_medians(
        spark.createDataFrame(rows, "name string, value double"), ["name"], "value"
    ).collect()
    assert sorted(actual) == sorted(
        (name, statistics.median(group), len(group)) for name, group in values.items()
    )


def test_running_totals_accumulate_across_buckets(spark):
    ids = sorted(Random(2).sample(range(-300_000, 300_000), 200))
    df = spark.createDataFrame(
        [(row_no, 2) for row_no in ids], "row_no bigint, weight int"
    )
    for weight_col, step in {None: 1, "weight": 2}.items():
        totals_df = groups.with_running_totals(
            df, [], ["row_no"], groups.id_bucket("row_no"), weight_col
        )
        expected = [(row_no, step * i, step * len(ids)) for i, row_no in enumerate(ids)]
        assert (
            sorted(totals_df.select("row_no", "before", "total").collect()) == expected
        )


def test_running_counts_follow_id_order_for_dense_and_sparse_ids(spark):
    rng = Random(4)
    ids = {
        "dense": range(-70_000, 70_000, 500),
        "sparse": sorted(
            [-(2**63), 2**63 - 1, *(rng.randrange(-(2**62), 2**62) for _ in range(200))]
        ),
        "clumped": [
            (cluster << 40) + step * 30_000
            for cluster in range(5)
            for step in range(-10, 10)
        ],
    }
    expected = [
        (name, row_no, i, len(group))
        for name, group in ids.items()
        for i, row_no in enumerate(group)
    ]
    df = spark.createDataFrame(
        [row[:2] for row in expected], "name string, row_no bigint"
    )
    counts_df = groups.with_running_counts_by_id(df, ["name"], "row_no").select(
        "name", "row_no", "before", "total"
    )
    assert sorted(counts_df.collect()) == sorted(expected)


@pytest.mark.parametrize("shuffled", [False, True], ids=["in order", "shuffled"])
def test_finds_connected_components_in_large_chain_and_star_graphs(spark, shuffled):
    nodes = Random(3).sample(range(3000), 3000) if shuffled else list(range(3000))
    chain, star = nodes[:2000], nodes[2000:]
    edges = [*zip(chain, chain[1:]), *((star[-1], node) for node in star[:-1])]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "child bigint, parent bigint"
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert sorted(find_connected_components(edges_df).collect()) == sorted(expected)


def test_lookup_join_splits_skewed_key_when_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(300_000, numPartitions=10).selectExpr(
        "xxhash64(id) AS payload", "if(id % 3 = 0, 0, id) AS key"
    )

    joined_df = groups.lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    partitions = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("count").alias("rows"), F.max("payload"))
        .collect()
    )
    assert sum(partition.rows for partition in partitions) == 300_000
    assert max(partition.rows for partition in partitions) < 30_000
