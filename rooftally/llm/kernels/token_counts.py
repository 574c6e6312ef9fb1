"""Count tokens using a tiktoken vocabulary."""

import base64
import re
from collections.abc import Callable

import tiktoken

# Byte-level pre-tokenization pattern, written to avoid backtracking on long runs of one character class.
_PRETOKENIZE_PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# A pre-token ends before the last character of a whitespace run. Splitting long texts there keeps very long runs
# from overflowing the regex engine's stack.
_BEFORE_LAST_BLANK = re.compile(r"(?<=[^\S\x1c-\x1f])(?=[^\S\x1c-\x1f][\S\x1c-\x1f])")
_SAFE_CHARS = 1 << 17


def build_token_counter(rank_file: bytes) -> Callable[[str], int]:
    """Build a function that returns a text's exact token count. Special tokens are treated as ordinary text."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    encoding = tiktoken.Encoding(
        "vocabulary",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def count_tokens(text: str) -> int:
        chunks = _BEFORE_LAST_BLANK.split(text) if len(text) > _SAFE_CHARS else [text]
        return sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)

    return count_tokens
