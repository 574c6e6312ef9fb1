"""Detect and mask secrets in a text."""

import re
from collections.abc import Callable, Container, Iterator

KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.ASCII,
)
_MIN_ASSIGNED_CHARS = 8
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Keys use hex, base64 or URL-safe base64. Access keys and hex strings also occur within these candidates.
_CANDIDATE_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}={0,2}"
_MIN_KEY_CHARS = 16

_ALLOWLIST_PARTS = (
    # A UUID, or an MD5, SHA-1 or SHA-2 digest in hex.
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    r"(?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})",
    # A digest prefixed with its algorithm name.
    r"(?i:md5|sha1|sha256|sha384|sha512)-.++",
    # A lowercase, uppercase or camelCase word with an optional numeric suffix.
    r"[A-Z]*+[a-z]*+(?:[A-Z]++[a-z]{2,}+)*+[A-Z]*+[0-9]*+",
    # A timestamp, or any string too short to be a key, such as "3d" or "aarch64le".
    r"[0-9]++T[0-9]++Z?",
    r"[A-Za-z0-9]{1,9}",
)
# Identifiers and paths consist entirely of allowlisted parts.
_ALLOWLIST_PATTERN = re.compile(
    rf"(?>(?:{'|'.join(_ALLOWLIST_PARTS)})(?:[+/_-]|=*\Z))+"
)

Span = tuple[str, int, int, float | None]


class SecretScanner:
    """Detect secrets as ``(kind, start, end, chars_per_token)`` spans. Only ``random`` spans set the last field."""

    def __init__(
        self,
        count_tokens: Callable[[str], int],
        min_length: int,
        max_chars_per_token: float,
        allowed: Container[str],
    ):
        self.count_tokens = count_tokens
        self.min_length = min_length
        self.max_chars_per_token = max_chars_per_token
        self.allowed = allowed
        self.runs = re.compile(_CANDIDATE_PATTERN % min(min_length, _MIN_KEY_CHARS))

    def _unordered(self, text: str) -> Iterator[Span]:
        if ":" in text or "=" in text:
            for match in _ASSIGNMENT.finditer(text):
                if len(match[2]) >= _MIN_ASSIGNED_CHARS:
                    yield "assign", *match.span(), None
        for candidate_match in self.runs.finditer(text):
            for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX)):
                for match in pattern.finditer(text, *candidate_match.span()):
                    yield kind, *match.span(), None
            candidate = candidate_match[0]
            if len(candidate) >= self.min_length and not (
                _ALLOWLIST_PATTERN.fullmatch(candidate) or candidate in self.allowed
            ):
                chars_per_token = len(candidate) / self.count_tokens(candidate)
                if chars_per_token < self.max_chars_per_token:
                    yield "random", *candidate_match.span(), chars_per_token

    def spans(self, text: str) -> list[Span]:
        """Return the detected spans sorted by start offset, then kind."""
        return sorted(
            self._unordered(text), key=lambda span: (span[1], KINDS.index(span[0]))
        )

    def masked(self, text: str, mask: str) -> str | None:
        """Return the text with each group of overlapping spans replaced by one mask, or None if it has no secrets."""
        segments, cursor = [], 0
        for _, start, end, _ in self.spans(text):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*segments, text[cursor:]]) if segments else None
