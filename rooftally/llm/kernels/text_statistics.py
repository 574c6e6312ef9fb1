"""Statistics that distinguish prose from low-quality text in any language with whitespace-delimited words."""

import math
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from rooftally.llm.kernels.shingles import hash_shingles, hash_words

STATISTICS = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "stuttered_words",
    "commonest_word",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
    "log_words",
    "log_word_length",
)

_LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _BLANK = range(6)
_PROSE_PUNCTUATION = ".,;:'\"()-–—’“”«»¿¡。、，"
# Characters outside the Basic Multilingual Plane are mostly emoji, so they share the class of its last code point.
_MAX_CODE_POINT = 0xFFFF
_PHRASE_WORDS = 3
# Smoothing terms added to ratio denominators so that very short texts do not look like outliers.
_SMOOTHING_CHARS = 10
_SMOOTHING_WORDS = 2


def _classify_char(char: str) -> int:
    if char.isalpha() or unicodedata.category(char).startswith("M"):
        return _CAPITAL if char.isupper() else _LETTER
    if char.isspace():
        return _BLANK
    return (
        _DIGIT
        if char.isdigit()
        else _PUNCTUATION if char in _PROSE_PUNCTUATION else _SYMBOL
    )


def _compute_text_statistics(text: str, char_classes: np.ndarray) -> list[float] | None:
    words = hash_words(text)
    if not len(words):
        return None
    char_counts = np.bincount(
        char_classes.take(
            np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
        ),
        minlength=6,
    )
    non_space_chars = len(text) - char_counts[_BLANK]
    _, word_counts = np.unique(words, return_counts=True)
    repeat_counts = (
        np.count_nonzero(words[1:] == words[:-1]),
        word_counts.max() - 1,
        len(words) - len(word_counts),
        max(len(words) - _PHRASE_WORDS + 1, 1)
        - len(hash_shingles(words, _PHRASE_WORDS)),
    )
    lines = text.splitlines()
    return [
        *char_counts[_CAPITAL:_BLANK] / (non_space_chars + _SMOOTHING_CHARS),
        *(count / (len(words) + _SMOOTHING_WORDS) for count in repeat_counts),
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / len(text),
        math.log(len(words)),
        math.log(non_space_chars / len(words)),
    ]


def measure(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Compute ``STATISTICS`` over each full text, or null for texts with no words."""
    char_classes = np.array(
        [_classify_char(chr(code)) for code in range(_MAX_CODE_POINT + 1)], np.uint8
    )
    for texts in batches:
        yield pa.array(
            [_compute_text_statistics(text.as_py(), char_classes) for text in texts],
            pa.list_(pa.float64()),
        )
