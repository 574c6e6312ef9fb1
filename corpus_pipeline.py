"""Corpus preprocessing pipeline: quality and toxicity filtering, deduplication, secret masking and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the input directory. Every stage except the last
preserves its input columns. The classifiers are trained on the labelled rows of the original ``documents`` table,
because ``labels`` refers to those texts.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftally.llm import lsh_forest, packing, quality, secret_scan, toxicity
from rooftally.llm.frames import read, store, select_labelled_documents
from rooftally.llm.queries import get_site_columns


def _labelled(spark: SparkSession, sf_dir: str, label_col: str) -> DataFrame:
    return select_labelled_documents(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"), label_col
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low-quality probability above 0.5, and those with null or blank text."""
    model = quality.train_quality(_labelled(spark, sf_dir, "quality"))
    return quality.drop_low_quality(docs, model, *get_site_columns())


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null text is scored as an empty string."""
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity(_labelled(spark, sf_dir, "toxic"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each cluster of exact and near duplicates. Documents with no words are kept."""
    return lsh_forest.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute the character count. No documents are dropped, and null text stays null."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, splitting very long ones into chunks. Null text counts as one EOS token."""
    return packing.pack_documents(packing.count_tokens(docs))


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
