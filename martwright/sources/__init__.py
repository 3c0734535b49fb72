"""Readers for extracts with declared schemas, CSV files, and catalog tables looked up by name."""

from martwright.sources.catalog import (
    Relation,
    find_table,
    inventory,
    relations_by_pattern,
    relations_by_prefix,
    stack_relations,
)
from martwright.sources.extracts import (
    SCHEMAS,
    MissingColumns,
    find_source,
    read_as_delivered,
    read_source,
    require_declared_columns,
    source_in_sql,
    stream_source,
)
from martwright.sources.seeds import parse_lines, read_lines, read_seed

__all__ = [
    "SCHEMAS",
    "MissingColumns",
    "Relation",
    "find_source",
    "find_table",
    "inventory",
    "parse_lines",
    "read_as_delivered",
    "read_lines",
    "read_seed",
    "read_source",
    "relations_by_pattern",
    "relations_by_prefix",
    "require_declared_columns",
    "source_in_sql",
    "stack_relations",
    "stream_source",
]
