"""Column expressions for parsing URLs. They also accept a bare ``host/path`` and never fail on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme, user info, host (a name or a bracketed address), port, path.
_URL = r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/?#]*@)?(\[[^\]/]*+\]|[^:/?#\s]*+)[^/?#]*+([^?#\s]*+)"


def host_labels(url: Column | str) -> Column:
    """Split the host into lowercase labels, dropping ``*`` wildcards."""
    labels = F.split(F.lower(F.regexp_extract(url, _URL, 1)), r"\.")
    return F.array_remove(F.array_remove(labels, ""), "*")


def host(url: Column | str) -> Column:
    """Return the lowercase host without user info, port or leading and trailing dots, or null if there is none."""
    return F.nullif(F.array_join(host_labels(url), "."), F.lit(""))


def path_segments(url: Column | str) -> Column:
    """Return the non-empty path segments verbatim, excluding the query and fragment."""
    return F.array_remove(F.split(F.regexp_extract(url, _URL, 2), "/"), "")
