"""Lenient extraction of URL components.

Tracking data often contains URLs without a scheme or with illegal characters, for which a strict
parser returns null. These functions split on delimiters instead; nothing is decoded, trimmed
or lowercased.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.arguments import ColumnOrName, as_column

# Schemes stripped before extracting the path and the host, respectively.
WEB_SCHEMES = ("http://", "https://")
HOST_SCHEMES = ("android-app://", "http://", "https://")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, including any port."""
    return _substring_before(
        _substring_before(_strip_schemes(url, HOST_SCHEMES), "/"), "?"
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, without the leading slash or the query string.

    A URL without a slash has an empty path if it has a query string, and is otherwise treated as
    a bare path.
    """
    # Skip past the first slash if there is one; otherwise skip to the query string, if any.
    return F.regexp_extract(
        _strip_schemes(url, WEB_SCHEMES), r"^(?:[^/]*+/|[^?]*+(?=\?))?([^?]*)", 1
    )


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the value after the first `name=` anywhere in the URL; null if it is missing or empty."""
    url, marker = as_column(url), f"{name}="
    between_markers = F.substring_index(F.substring_index(url, marker, 2), marker, -1)
    return F.when(
        url.contains(marker),
        F.nullif(_substring_before(between_markers, "&"), F.lit("")),
    )


def _strip_schemes(url: ColumnOrName, schemes: Sequence[str]) -> Column:
    text = as_column(url)
    for scheme in schemes:
        text = F.replace(text, F.lit(scheme))
    return text


def _substring_before(text: Column, delimiter: str) -> Column:
    return F.substring_index(text, delimiter, 1)
