"""Best-fit decreasing bin packing of documents into training sequences of several allowed lengths.

Pieces are assigned, longest first, to the open sequence with the tightest fit, regardless of its capacity. If none has
room, a sequence with the lowest cost per token is opened. Finally, each sequence shrinks to the cheapest length that
fits (based on Crainic et al., "Efficient lower bounds and heuristics for the variable cost and size bin packing
problem", 2011). Only token counts are shuffled. They are hash-partitioned into shards that are packed independently,
at a cost of about one partially filled sequence per shard.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.frames import (
    hash_partition_id,
    get_num_partitions,
    store,
    sanitize_text,
)
from rooftally.llm.kernels.bins import pack_shard
from rooftally.llm.kernels.token_counts import build_token_counter
from rooftally.llm.vocabularies import broadcast_ranks

# Training cost per sequence, in tokens: fixed overhead + sequence length + a quadratic attention term.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096, 8192)
}

_PACKED_SCHEMA = (
    "doc_id long, piece_no int, token_start long, n_tokens int, "
    "sequence_id long, sequence_offset int, sequence_tokens int, capacity int"
)


def count_tokens(
    documents: DataFrame, rank_file: str | None = None, end_tokens: int = 1
) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row, counting its full ``text`` plus the end-of-document tokens.

    A null or empty text has only the end-of-document tokens.
    """
    ranks = broadcast_ranks(documents.sparkSession, rank_file)

    @F.arrow_udf("long")
    def token_count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_counter = build_token_counter(ranks.value)
        for texts in batches:
            yield pa.array([token_counter(text.as_py()) for text in texts], pa.int64())

    return documents.select(
        "doc_id", (token_count_udf(sanitize_text()) + end_tokens).alias("n_tokens")
    )


def pack_documents(
    token_counts: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = 20_000,
) -> DataFrame:
    """Pack documents, given as ``doc_id`` and ``n_tokens``, into sequences. ``costs`` maps allowed lengths to costs.

    Only documents exceeding the maximum length are split, into pieces of that length plus a remainder. Each output row
    describes piece ``piece_no`` of ``doc_id``: ``n_tokens`` tokens starting at ``token_start``, placed at
    ``sequence_offset`` in sequence ``sequence_id``, which holds ``sequence_tokens`` and is padded to ``capacity``.

    Rows with a zero or null token count are skipped. Null ids and duplicate rows are packed like any other row. Pieces
    of equal length are ordered by id, so the result doesn't depend on the input partitioning.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "Packing needs at least one sequence length, and all must be positive."
        )
    max_length = max(costs)
    non_empty = store(
        token_counts.selectExpr("bigint(doc_id) AS doc_id", "bigint(n_tokens) AS total")
    ).filter("total > 0")
    pieces = non_empty.selectExpr(
        "*",
        f"posexplode(sequence(0L, total - 1, {max_length}L)) AS (piece_no, token_start)",
    ).selectExpr(
        "doc_id",
        "piece_no",
        "token_start",
        f"int(least({max_length}, total - token_start)) AS n_tokens",
    )
    shard_id = hash_partition_id(
        get_num_partitions(pieces.count(), pieces_per_shard),
        "doc_id",
        "piece_no",
        "n_tokens",
    )
    shards = pieces.withColumn("shard", shard_id).groupBy("shard")
    return shards.applyInArrow(lambda shard: pack_shard(shard, costs), _PACKED_SCHEMA)


def build_sequences(
    encoded: DataFrame,
    end_id: int,
    pad_id: int,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
) -> DataFrame:
    """Build packed sequences from rows of ``doc_id`` and token ``ids``, appending ``end_id`` to each document.

    Each sequence has a ``sequence_id``, ``ids`` padded with ``pad_id``, and the ``doc_ids`` and ``offsets`` of its pieces
    for attention masking. Null ``ids`` yield only the end token, and rows with the same ``doc_id`` are packed separately.
    """
    terminated_ids = F.array_append(F.coalesce("ids", F.array()), end_id).alias("ids")
    documents = store(
        encoded.select(
            F.col("doc_id").alias("owner"),
            F.monotonically_increasing_id().alias("doc_id"),
            terminated_ids,
        )
    )
    assignments = pack_documents(
        documents.select("doc_id", F.size("ids").alias("n_tokens")), costs
    )
    piece_sql = "struct(sequence_offset, owner, slice(ids, int(token_start) + 1, n_tokens) AS ids)"
    sequences = assignments.join(documents, "doc_id").groupBy(
        "sequence_id", "capacity", "sequence_tokens"
    )
    return sequences.agg(
        F.expr(f"sort_array(collect_list({piece_sql})) AS pieces")
    ).selectExpr(
        "sequence_id",
        f"concat(flatten(pieces.ids), array_repeat({pad_id}, capacity - sequence_tokens)) AS ids",
        "pieces.owner AS doc_ids",
        "pieces.sequence_offset AS offsets",
    )
