"""Tests that BPE encoding and decoding match the tokenizers library."""

import hashlib
from collections import Counter
from random import Random

import pytest
from tokenizers import Tokenizer

from rooftally.llm import queries
from rooftally.llm.bpe import Vocabulary, decode, encode, split_words, build_word_table
from rooftally.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    generate_prose,
    read_sample_column,
    sample_dir,
    table,
)

_FRAGMENTS = [
    *"aZé7²'s!<|\n\t\xa0\x85\x1c\x00 😀語\U00031350́",
    "'ll",
    " ",
    "  ",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


def test_split_words_matches_pre_tokenizer_across_unicode(spark, vocabulary, tokenizer):
    chars = [
        chr(code)
        for code in [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    ]
    texts = [
        "".join(f"a{char}1" for char in chars[start : start + 5000])
        for start in range(0, len(chars), 5000)
    ]
    texts.append("".join(f"!{char}" for char in chars[:0x3100]))
    actual = (
        documents(spark, enumerate(texts))
        .select("text", split_words(spark, vocabulary))
        .collect()
    )
    for text, words in actual:
        assert words == [
            text[start:end]
            for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def test_edge_cases_round_trip_when_most_words_are_not_broadcast(
    spark, vocabulary, tokenizer
):
    rows = [(i, "".join(Random(i).choices(_FRAGMENTS, k=i % 40))) for i in range(600)]
    rows += [
        rows[39],
        (39, "same id"),
        (None, "no id"),
        (None, "none either"),
        (700, None),
    ]
    rows += [
        (701, generate_prose(1, 130_000)),
        (702, "x" * 50_000 + " " * 50_000 + "!" * 50_000),
    ]
    encoded_df = encode(documents(spark, rows), vocabulary, max_broadcast_words=30)
    actual = (
        decode(encoded_df.selectExpr("*", "ids AS `the.ids`", "1 AS head"), vocabulary)
        .drop("head")
        .collect()
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, tuple(tokenizer.encode(text, add_special_tokens=False).ids), text)
        for doc_id, text in texts
    ]
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in actual
    ) == Counter(expected)


def test_word_table_has_one_row_per_word(spark, vocabulary):
    words = build_word_table(
        documents(spark, [(1, "to be or to be"), (2, "to be")]), vocabulary
    ).collect()
    assert sorted(words) == [
        (" be", 3, [307]),
        (" or", 1, [393]),
        (" to", 1, [284]),
        ("to", 2, [1462]),
    ]


def test_decode_matches_tokenizer_for_arbitrary_ids(spark, vocabulary, tokenizer):
    id_lists = [
        Random(i).choices([*range(90, 260), 50256, 70000], k=i % 30) for i in range(300)
    ]
    encoded_df = table(
        spark, [(ids,) for ids in [*id_lists, None, [None, 64]]], "ids array<int>"
    ).select("ids")
    expected = [*tokenizer.decode_batch(id_lists, skip_special_tokens=False), "", "a"]
    assert [row.text for row in decode(encoded_df, vocabulary).collect()] == expected


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []


def test_rejects_incompatible_pre_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(resolve_tokenizer_path(None, "word_bpe_49k.json")))


def test_sample_documents_round_trip(spark, tokenizer):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = read_sample_column("documents", "text")
    encodings = zip(
        texts,
        tokenizer.encode_batch_fast(list(texts.values()), add_special_tokens=False),
    )
    expected = [
        (
            doc_id,
            len(enc),
            hash_text(",".join(map(str, enc.ids))),
            hash_text(texts[doc_id]),
        )
        for doc_id, enc in encodings
    ]
    assert sorted(queries.token_round_trip(spark, sample_dir()).collect()) == sorted(
        expected
    )
