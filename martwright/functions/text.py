"""Convert free text to slugs that are safe to use as identifiers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.arguments import ColumnOrName, as_column

# Patterns and replacements that turn lowercase text into a slug, applied in order.
SLUG_REPLACEMENTS = (
    ("[ -]+", "_"),
    ("[^a-z0-9_]+", ""),
    ("^(?=[0-9])", "_"),
)


def slugify(text: ColumnOrName) -> Column:
    """Convert each value to a slug of a-z, 0-9 and underscores that never starts with a digit. Null becomes ''."""
    # Replace capital I explicitly because a Turkish locale would lowercase it to a dotless i.
    slug = F.lower(
        F.replace(F.coalesce(as_column(text), F.lit("")), F.lit("I"), F.lit("i"))
    )
    for pattern, replacement in SLUG_REPLACEMENTS:
        slug = F.regexp_replace(slug, pattern, replacement)
    return slug


def slugify_name(name: str | None) -> str:
    """Apply the `slugify` rules to a Python string, such as a new column name."""
    slug = (name or "").lower()
    for pattern, replacement in SLUG_REPLACEMENTS:
        slug = re.sub(pattern, replacement, slug)
    return slug
