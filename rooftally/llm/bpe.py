"""Byte-level BPE using a lookup table of distinct words. Token ids match the ``tokenizers`` library.

Merges never cross word boundaries, so Spark pre-tokenizes the text into words, encodes each distinct word once and
joins the ids back by position. Word frequencies are heavily skewed, so the join is split in two. A bounded set of the
most frequent words, which covers most of any text, is broadcast. Only occurrences of the remaining words are shuffled
for the lookup and regrouped by document. Decoding joins each token id to its bytes in the vocabulary.
"""

import functools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Regex, normalizers

from rooftally.llm.frames import scratch_write_settings, store, sanitize_text
from rooftally.llm.kernels.pieces import (
    BYTE_TO_CHAR,
    encode_words,
    gather_text,
    merge_token_ids,
)
from rooftally.llm.vocabularies import TOKENIZER_FILE, resolve_tokenizer_path
from rooftally.operators.groups import lookup_join, magnitude_bucket
from rooftally.session import get_parallelism, apply_default_settings
from rooftally.sources.folders import materialize_bucketed, scratch_table

_MAX_BROADCAST_WORD_BYTES = 32
_IDS_PER_CHUNK = 16
# A task holds several copies of each batch of words and ids, so Spark's default 64 MB batches would use gigabytes.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}
# Unicode has letters and digits only in its first four planes.
_LETTER_PLANES_END = 0x40000
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer: its JSON definition, id-to-bytes mapping and added tokens, which are never split."""

    definition: str
    pieces: dict[int, bytes]
    added_tokens: tuple[str, ...]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizer.json``. Raises ``ValueError`` if this module cannot reproduce its tokenization."""
        definition = resolve_tokenizer_path(path, TOKENIZER_FILE).read_text(
            encoding="utf-8"
        )
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_supported = (
            config["model"].get("type") == "BPE"
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (
                pre_tokenizer["add_prefix_space"]
                or config["normalizer"]
                or config["model"].get("dropout")
            )
            and all(re.match(r"[^\w\s']", token["content"]) for token in added_tokens)
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        )
        if not is_supported:
            raise ValueError(
                "Only byte-level BPE tokenizers that neither normalise nor pad their words are supported."
            )
        char_to_byte = {char: byte for byte, char in BYTE_TO_CHAR.items()}
        entries = config["model"]["vocab"].items()
        pieces = {
            token_id: piece.translate(char_to_byte).encode("latin-1", "replace")
            for piece, token_id in entries
        }
        pieces |= {token["id"]: token["content"].encode() for token in added_tokens}
        return cls(
            definition, pieces, tuple(token["content"] for token in added_tokens)
        )


@functools.cache
def _unicode_class(spark: SparkSession, category: str) -> str:
    """Return the body of a Java regex character class for a Unicode category.

    Includes code points that are in the newer Unicode tables of ``tokenizers`` but unknown to the JVM.
    """
    chars = "".join(
        chr(code) for code in range(0x80, _LETTER_PLANES_END) if code not in _SURROGATES
    )
    category_chars = normalizers.Replace(
        Regex(rf"\P{{{category}}}+"), ""
    ).normalize_str(chars)
    missing_chars = F.regexp_replace(
        F.lit(category_chars), rf"\p{{{category}}}+", ""
    ).alias("unknown")
    missing_codes = set(
        map(ord, spark.sql("VALUES 0").select(missing_chars).first()[0])
    )
    starts, ends = (
        sorted(code for code in missing_codes if code + offset not in missing_codes)
        for offset in (-1, 1)
    )
    ranges = "".join(
        rf"\x{{{start:x}}}-\x{{{end:x}}}" for start, end in zip(starts, ends)
    )
    return rf"\p{{{category}}}" + (rf"[\p{{Cn}}&&[{ranges}]]" if ranges else "")


def split_words(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Pre-tokenize ``text`` into added tokens and runs of one character class with an optional leading space."""
    letter = _unicode_class(spark, "L")
    digit = _unicode_class(spark, "N")
    added_pattern = (
        "|".join(map(re.escape, sorted(vocabulary.added_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    patterns = (
        rf" ?[{letter}]++",
        added_pattern,
        r"'(?:[stmd]|re|ve|ll)",
        rf" ?[{digit}]++",
        rf" ?(?:(?!{added_pattern})[^\s{letter}{digit}])++",
        rf"\s+(?={added_pattern}|\s|\z)",
        r"\s",
    )
    return F.regexp_extract_all(sanitize_text(), F.lit(f"(?U){'|'.join(patterns)}"), 0)


def build_word_table(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the documents with its ``count`` and token ``ids``."""
    spark = documents.sparkSession
    definition_bc = spark.sparkContext.broadcast(vocabulary.definition)

    @F.arrow_udf("array<int>")
    def encode_words_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_words(batches, definition_bc.value)

    words_df = documents.select(F.explode(split_words(spark, vocabulary)).alias("word"))
    return words_df.groupBy("word").count().withColumn("ids", encode_words_udf("word"))


def _frequent_word_condition(words_df: DataFrame, limit: int) -> Column:
    """Return a predicate for at most ``limit`` of the most frequent short words. Uses a histogram to avoid a sort."""
    is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
    bucket = magnitude_bucket("count", 16)
    for cutoff, count in sorted(
        words_df.filter(is_short).groupBy(bucket).agg(F.count("*")).collect(),
        reverse=True,
    ):
        if (limit := limit - count) < 0:
            return is_short & (bucket > cutoff)
    return is_short


def _row_key() -> dict[str, Column]:
    """Return a compact, non-null composite join key that also distinguishes rows with duplicate or null ids."""
    return {
        "id_key": F.coalesce("doc_id", F.xxhash64("text")),
        "text_key": F.hash("text"),
    }


def _split_words_by_frequency(
    df: DataFrame, vocabulary: Vocabulary, max_broadcast_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent-word lookup table, and the ordered ``rare_ids`` of each row's remaining words."""
    spark = df.sparkSession
    key_cols = list(_row_key())
    num_buckets = get_parallelism(spark)
    with scratch_write_settings(spark), scratch_table(
        spark, build_word_table(df, vocabulary)
    ) as words_df:
        is_frequent = _frequent_word_condition(words_df, max_broadcast_words)
        frequent_df = store(words_df.filter(is_frequent).select("word", "ids"))
        exploded_df = df.select(
            *key_cols,
            F.posexplode(split_words(spark, vocabulary)).alias("position", "word"),
        )
        rare_df = exploded_df.join(F.broadcast(frequent_df), "word", "left_anti")
        ids_df = lookup_join(
            rare_df,
            words_df.filter(~is_frequent).select("word", "ids"),
            ["word"],
            "inner",
        ).drop("word")
        with scratch_table(spark, ids_df) as rare_ids_df:
            ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))[
                "ids"
            ].alias("rare_ids")
            grouped_df = (
                rare_ids_df.repartition(num_buckets, *key_cols)
                .groupBy(*key_cols)
                .agg(ordered_ids)
            )
            return frequent_df, materialize_bucketed(grouped_df, num_buckets, key_cols)


def encode(
    documents: DataFrame, vocabulary: Vocabulary, max_broadcast_words: int = 250_000
) -> DataFrame:
    """Tokenize ``text``, returning ``doc_id`` and token ``ids`` with no extra tokens, truncation or padding.

    Null or empty text produces no ids. Every row is encoded, including duplicates and rows with a shared or null id.
    ``max_broadcast_words`` affects only the query plan, not the result. The input is scanned three times. Lowers the
    Arrow batch size for the rest of the session unless it was explicitly configured.
    """
    apply_default_settings(documents.sparkSession, _SMALL_BATCH_CONF)
    keyed_df = documents.select(F.col("doc_id").cast("long"), "text").withColumns(
        _row_key()
    )
    frequent_df, rare_df = _split_words_by_frequency(
        keyed_df, vocabulary, max_broadcast_words
    )
    frequent_bc = documents.sparkSession.sparkContext.broadcast(frequent_df.toArrow())

    @F.arrow_udf("array<int>")
    def merge_token_ids_udf(words: pa.Array, rare_ids: pa.Array) -> pa.Array:
        return merge_token_ids(words, frequent_bc.value, rare_ids)

    ids = merge_token_ids_udf(
        split_words(documents.sparkSession, vocabulary), "rare_ids"
    )
    return keyed_df.join(rare_df, list(_row_key()), "left").select(
        "doc_id", ids.alias("ids")
    )


def _join_vocabulary(df: DataFrame, vocab_df: DataFrame) -> DataFrame:
    """Join each row's ``ids`` to the vocabulary, returning chunks of ``bytes`` with their ``position``.

    Broadcast joins preserve row order, so documents can be reassembled without a shuffle. Reassembly costs far more
    per row than the join, so each row holds a chunk of ids and is joined once per id. The document's ``head`` is
    carried in an array on its first chunk.
    """
    offsets = range(_IDS_PER_CHUNK)
    starts = f"posexplode(sequence(0, greatest(array_size(ids) - 1, 0), {_IDS_PER_CHUNK})) AS (position, start)"
    ids = (f"get(ids, start + {offset}) AS id_{offset}" for offset in offsets)
    chunks_df = df.selectExpr("*", starts).selectExpr(
        "position", "if(position = 0, array(head), array()) AS head", *ids
    )
    for offset in offsets:
        chunks_df = chunks_df.join(
            F.broadcast(vocab_df.toDF(f"id_{offset}", f"piece_{offset}")),
            f"id_{offset}",
            "left",
        )
    pieces_sql = ", ".join(f"coalesce(piece_{offset}, X'')" for offset in offsets)
    return chunks_df.selectExpr("position", "head", f"concat({pieces_sql}) AS bytes")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace token ``ids`` with the decoded ``text``, overwriting any existing ``text`` and keeping other columns.

    Special tokens are included in the output. Null and unknown ids are skipped, rows without ids decode to an empty
    string, and invalid UTF-8 is replaced with U+FFFD.
    """
    spark = encoded_df.sparkSession
    passthrough_df = encoded_df.drop("ids", "text")
    columns = [
        pa.array(list(vocabulary.pieces), pa.int32()),
        pa.array(list(vocabulary.pieces.values()), pa.binary()),
    ]
    vocab_df = store(
        spark.createDataFrame(pa.table(columns, names=["id", "piece"])).coalesce(1)
    )
    # The placeholder field prevents an empty struct when there are no passthrough columns.
    head = F.struct(
        F.lit(0).alias("ids"),
        *(encoded_df[f"`{name}`"] for name in passthrough_df.columns),
    )
    input_df = encoded_df.select(head.alias("head"), "ids")
    schema = (
        StructType().add("head", input_df.schema["head"].dataType).add("text", "string")
    )
    decoded_df = _join_vocabulary(input_df, vocab_df).mapInArrow(gather_text, schema)
    return decoded_df.select("head.*", "text").drop("ids")
