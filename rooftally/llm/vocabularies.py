"""Helpers for locating public tokenizer files, which are read on the driver and broadcast to the executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if path:
        return Path(path)
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise FileNotFoundError(
            f"Give a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {default_name}."
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)


def broadcast_ranks(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the bytes of a tiktoken rank file. Its size depends only on the vocabulary."""
    return spark.sparkContext.broadcast(
        resolve_tokenizer_path(path, RANKS_FILE).read_bytes()
    )
