"""Tests that sequence packing places every token exactly once with little padding overhead."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rooftally.llm import queries
from rooftally.llm.kernels.bins import pack_best_fit, downsize_bins
from rooftally.llm.packing import (
    SEQUENCE_COSTS,
    build_sequences,
    count_tokens,
    pack_documents,
)
from rooftally.llm.vocabularies import TOKENIZER_FILE, resolve_tokenizer_path
from tests.llm.corpus import documents, read_sample_column, sample_dir, table


def _count_tokens(texts) -> list[int]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(None, TOKENIZER_FILE)))
    tokenizer.encode_special_tokens = True
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch_fast([text or "" for text in texts])
    ]


def _assert_valid_packing(pieces, expected_counts: Counter, capacities) -> None:
    sequences = defaultdict(list)
    packed_counts = Counter()
    for piece in pieces:
        sequences[piece.sequence_id].append(piece)
        packed_counts[piece.doc_id] += piece.n_tokens
        assert piece.token_start == piece.piece_no * max(capacities)
    assert packed_counts == expected_counts
    for sequence_pieces in sequences.values():
        end = 0
        for piece in sorted(sequence_pieces, key=lambda piece: piece.sequence_offset):
            assert piece.sequence_offset == end
            end += piece.n_tokens
        min_capacity = min(capacity for capacity in capacities if capacity >= end)
        assert {
            (piece.sequence_tokens, piece.capacity) for piece in sequence_pieces
        } == {(end, min_capacity)}


def _total_cost(lengths: list[int], costs: dict) -> float:
    _, _, loads = pack_best_fit(sorted(lengths, reverse=True), costs)
    return sum(costs[capacity] for capacity in downsize_bins(np.array(loads), costs))


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1))
def test_single_capacity_matches_best_fit_decreasing(lengths):
    lengths, loads = sorted(lengths, reverse=True), []
    for length in lengths:
        if candidate_loads := [load for load in loads if load + length <= 20]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    assert sorted(pack_best_fit(lengths, {20: 1.0})[2]) == sorted(loads)


def test_selects_least_wasteful_capacity_and_downsizes_last_bin():
    _, _, loads = pack_best_fit([11] * 7, {16: 16, 34: 34, 64: 64})
    assert loads == [33, 33, 11]
    assert downsize_bins(np.array(loads), {16: 16, 34: 34, 64: 64}).tolist() == [
        34,
        34,
        16,
    ]


def test_multiple_capacities_cost_less_than_max_capacity_only():
    rng = Random(1)
    lengths = [min(8192, 1 + int(rng.lognormvariate(6.5, 1))) for _ in range(2000)]
    assert _total_cost(lengths, SEQUENCE_COSTS) < 0.95 * _total_cost(
        lengths, {8192: SEQUENCE_COSTS[8192]}
    )


def test_sharded_packing_handles_edge_cases_regardless_of_partitioning(spark):
    rows = [(i, 1 + i % 9) for i in range(300)] + [
        (1, 2),
        (None, 5),
        (None, 70),
        (400, 64),
        (401, 0),
        (402, None),
    ]
    costs = {8: 10, 16: 18, 32: 34}
    expected_counts = sum(
        (Counter({doc_id: count or 0}) for doc_id, count in rows), Counter()
    )
    lengths_df = table(spark, rows, "doc_id long, n_tokens long")
    pieces, repartitioned = (
        pack_documents(df, costs, pieces_per_shard=40).collect()
        for df in (lengths_df, lengths_df.repartition(5))
    )
    _assert_valid_packing(pieces, expected_counts, costs)
    assert Counter(pieces) == Counter(repartitioned)


def test_sequences_contain_token_ids_followed_by_padding(spark):
    rows = [(1, list(range(10, 22))), (1, [30]), (None, None), (2, [40, 41])]
    encoded_df = table(spark, rows, "doc_id long, ids array<int>")
    sequences_df = build_sequences(
        encoded_df, end_id=9, pad_id=0, costs={4: 5, 8: 9}
    ).drop("sequence_id")
    assert sorted(sequences_df.collect()) == [
        (list(range(10, 18)), [1], [0]),
        ([18, 19, 20, 21, 9, 40, 41, 9], [1, 2], [0, 5]),
        ([30, 9, 9, 0], [1, None], [0, 2]),
    ]


def test_count_tokens_matches_tokenizer_on_full_texts(spark):
    texts = [
        None,
        "",
        "It's <|endoftext|> 12  é\n\n",
        " " * 1_100_000 + "x",
        "ab" * 100_000,
        "a  \x1c b\n" * 30_000,
    ]
    actual = count_tokens(documents(spark, enumerate(texts))).sort("doc_id").collect()
    assert [row.n_tokens - 1 for row in actual] == _count_tokens(texts)


def test_accepts_empty_input_and_rejects_empty_costs(spark):
    empty_df = count_tokens(documents(spark, []))
    assert pack_documents(empty_df).collect() == []
    with pytest.raises(ValueError, match="length"):
        pack_documents(empty_df, {})


def test_sample_documents_pack_with_little_padding(spark):
    texts = read_sample_column("documents", "text")
    pieces = queries.packed_sequences(spark, sample_dir()).collect()
    expected_counts = Counter(
        {
            doc_id: count + 1
            for doc_id, count in zip(texts, _count_tokens(texts.values()))
        }
    )
    _assert_valid_packing(pieces, expected_counts, SEQUENCE_COSTS)
    assert (
        sum({piece.sequence_id: piece.capacity for piece in pieces}.values())
        < 1.02 * expected_counts.total()
    )
