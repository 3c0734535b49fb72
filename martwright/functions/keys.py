"""Deterministic surrogate keys derived from column values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.arguments import ColumnOrName, as_column

# The separator between key fields, and the null placeholders for current and legacy keys.
FIELD_SEPARATOR = "-"
NULL_MARKER = "_surrogate_key_null_"
LEGACY_NULL_MARKER = ""


def surrogate_key(
    fields: Sequence[ColumnOrName], null_marker: str = NULL_MARKER
) -> Column:
    """Return the MD5 hex digest of the fields, cast to strings and joined by hyphens. The key is never null.

    To reproduce keys that are already stored elsewhere, pass the null marker they were generated with.
    With `LEGACY_NULL_MARKER`, null and the empty string produce the same key.
    """
    if isinstance(fields, ColumnOrName) or not fields:
        raise ValueError("give the fields as a list with at least one column")
    string_cols = [
        F.coalesce(as_column(field).cast("string"), F.lit(null_marker))
        for field in fields
    ]
    return F.md5(F.concat_ws(FIELD_SEPARATOR, *string_cols))
