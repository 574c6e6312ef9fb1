"""Queries that apply the LLM data operators to Parquet tables. Each takes a SparkSession and an input directory.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id`` and the binary labels ``quality`` and ``toxic``, for a subset of the documents
- ``pages``: ``page_id``, ``url``, ``html``
- ``embeddings``: ``vec_id``, ``embedding``
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.llm import (
    bpe,
    collision_hashing,
    lsh_forest,
    metric_tree,
    packing,
    quality,
    secret_scan,
    style_tree,
    toxicity,
)
from rooftally.llm.frames import read, select_labelled_documents


def get_site_columns() -> tuple[Column, Column]:
    """Return the host and path columns. Documents have no URL, so ``source`` and ``lang`` are used instead."""
    return F.col("source"), F.col("lang")


def document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and list each document's secrets as ``kind:start:end``, with a digest of the pattern-matched spans."""

    def format_spans_sql(spans_sql: str) -> str:
        fields = "span.kind, string(span.start), string(span.`end`)"
        return (
            f"array_join(transform({spans_sql}, span -> concat_ws(':', {fields})), ',')"
        )

    def count_spans_sql(kind: str) -> str:
        return f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"

    pattern_spans_sql = format_spans_sql("filter(spans, span -> span.kind != 'random')")
    return secret_scan.find_secrets(read(spark, input_dir, "documents")).selectExpr(
        "doc_id",
        *map(count_spans_sql, ("assign", "access", "hex")),
        f"sha2({pattern_spans_sql}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        count_spans_sql("random"),
    )


def exact_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th embedding, on vectors quantized to 1/256."""
    vectors = metric_tree.quantize(read(spark, input_dir, "embeddings"))
    return metric_tree.search_top_k(
        metric_tree.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def page_main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    texts = style_tree.extract_main_text(read(spark, input_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def approximate_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every 20th embedding."""
    vectors = read(spark, input_dir, "embeddings")
    return collision_hashing.nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    )


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document for toxicity, holding 20% out of training for evaluation."""
    documents = read(spark, input_dir, "documents")
    is_held_out = F.expr("crc32(string(doc_id)) % 5 = 0")
    model = toxicity.train_toxicity(
        select_labelled_documents(
            documents, read(spark, input_dir, "labels").filter(~is_held_out), "toxic"
        )
    )
    scored = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents, each with an EOS token, into training sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(
        packing.count_tokens(read(spark, input_dir, "documents"))
    )


def token_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.encode(read(spark, input_dir, "documents"), vocabulary).selectExpr(
        "*",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
    )
    return (
        bpe.decode(encoded, vocabulary)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality from its text and source, and flag whether to keep it."""
    documents = read(spark, input_dir, "documents")
    model = quality.train_quality(
        select_labelled_documents(
            documents, read(spark, input_dir, "labels"), "quality"
        )
    )
    return quality.score_quality(documents, model, *get_site_columns()).drop(
        "text_hash"
    )


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate class (5-word shingles, Jaccard threshold 0.8) and link count."""
    return lsh_forest.assign_similarity_classes(
        read(spark, input_dir, "documents")
    ).select("doc_id", "class_id", "n_links")
