"""Column expressions for parsing and normalising URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Query parameters that only track where a visitor came from.
_TRACKING_PARAMS = r"(?i)(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|msclkid)=[^&]*&?"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the text from the first `://` to `/`, `?` or `#`, ASCII-lowercased; empty if absent."""
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path between the host and any `?` or `#`; empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if the scheme or host is missing.

    The scheme and host are lowercased and an empty path becomes `/`. The default port, fragment
    and tracking parameters are removed.
    """
    pattern = r"(?s)\A\s*([A-Za-z][A-Za-z0-9+.-]*://[^/?#\s]+)/?([^?#]*)([^#]*)"
    origin, path, query = (
        F.regexp_extract(F.trim(url), pattern, group) for group in (1, 2, 3)
    )
    origin = F.regexp_replace(
        F.lower(origin), r"\A(?:(http:.*):80|(https:.*):443)\z", "$1$2"
    )
    query = F.regexp_replace(
        F.regexp_replace(query, _TRACKING_PARAMS, ""), r"[?&]\z", ""
    )
    return F.nullif(F.concat(origin, F.lit("/"), path, query), F.lit("/"))
