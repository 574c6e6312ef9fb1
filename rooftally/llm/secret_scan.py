"""Secret detection using fixed patterns, plus a token-efficiency test for keys that match no pattern.

A BPE vocabulary is trained on natural text, so it encodes words at three to five characters per token and random
strings at fewer than two. The test is applied to long runs of key characters that are neither digests nor
identifiers. The scan runs in a single pass without a shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rooftally.llm.frames import sanitize_text
from rooftally.llm.kernels.secrets import SecretScanner
from rooftally.llm.kernels.token_counts import build_token_counter
from rooftally.llm.vocabularies import broadcast_ranks

MASK = "[REDACTED]"
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, chars_per_token: double>>"
)


@dataclass(frozen=True)
class TokenEfficiencyConfig:
    """Settings for detecting random strings. ``allowed`` is an allowlist of strings known to be public."""

    min_length: int = 20
    max_chars_per_token: float = 2.0
    allowed: frozenset[str] = frozenset()
    rank_file: str | None = None


def _build_scan_column(
    spark: SparkSession,
    config: TokenEfficiencyConfig,
    scan_fn: Callable[[SecretScanner, str], object],
    return_type: str,
) -> Column:
    ranks = broadcast_ranks(spark, config.rank_file)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    scanner_args = config.min_length, config.max_chars_per_token, config.allowed

    @F.arrow_udf(return_type)
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(build_token_counter(ranks.value), *scanner_args)
        for texts in batches:
            yield pa.array(
                [scan_fn(scanner, text.as_py()) for text in texts], arrow_type
            )

    return scan_texts(sanitize_text())


def find_secrets(
    documents: DataFrame, config: TokenEfficiencyConfig = TokenEfficiencyConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and the secret ``spans`` in its ``text``, sorted by start, then kind as listed below.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans of different kinds may overlap.

    - ``assign``: a keyword such as ``password`` or ``api_key`` assigned a value of 8 or more characters
    - ``access``: an ``AKIA`` access key of 16 or more characters
    - ``hex``: 32 or more lowercase hex digits
    - ``random``: a string that fails the token-efficiency test, with its ``chars_per_token``

    Null or empty text yields no spans. Long text is not truncated, and duplicate rows are preserved.
    """
    return documents.select(
        "doc_id",
        _build_scan_column(
            documents.sparkSession, config, SecretScanner.spans, _SPANS_SCHEMA
        ).alias("spans"),
    )


def redact_secrets(
    documents: DataFrame,
    config: TokenEfficiencyConfig = TokenEfficiencyConfig(),
    mask: str = MASK,
) -> DataFrame:
    """Mask the spans that :func:`find_secrets` detects in ``text``.

    ``n_chars``, if present, is recomputed for redacted rows. All other values, including nulls, are unchanged.
    """
    redacted_text = _build_scan_column(
        documents.sparkSession,
        config,
        lambda scanner, text: scanner.masked(text, mask),
        "string",
    )
    updated_columns = {
        "text": F.coalesce(redacted_text, "text"),
        "n_chars": F.coalesce(F.length(redacted_text), "n_chars"),
    }
    return documents.withColumns(
        {
            name: column
            for name, column in updated_columns.items()
            if name in documents.columns
        }
    )
