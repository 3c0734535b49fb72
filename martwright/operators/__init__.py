"""Generic DataFrame-to-DataFrame transformations, independent of any particular table."""

from martwright.operators.changes import (
    add_up,
    counts_by_side,
    paired,
    replace_keys,
    replace_matching,
    upsert,
)
from martwright.operators.clustering import (
    cluster_centres,
    nearest_centre,
    standardised,
)
from martwright.operators.columns import (
    columns_except,
    empty_text_to_null,
    group_by_leading,
    star,
)
from martwright.operators.deduplicate import (
    ConflictingRows,
    first_per_key,
    latest_per_key,
    one_row_per_key,
    without_copies,
)
from martwright.operators.history import versions, with_version_at
from martwright.operators.introspect import (
    as_arrays,
    as_dict,
    column_values,
    profile,
    ranked_values,
    single_value,
    value_counts,
)
from martwright.operators.joins import has_hot_key, key_join, lookup_join, narrowed_to
from martwright.operators.neighbours import with_neighbour
from martwright.operators.reshape import pivot_columns, stack, union_tables, unpivot
from martwright.operators.series import date_spine, number_series, on_calendar
from martwright.operators.sketches import distinct_by_period, frequent_values

__all__ = [
    "ConflictingRows",
    "add_up",
    "as_arrays",
    "as_dict",
    "cluster_centres",
    "column_values",
    "columns_except",
    "counts_by_side",
    "date_spine",
    "distinct_by_period",
    "empty_text_to_null",
    "first_per_key",
    "frequent_values",
    "group_by_leading",
    "has_hot_key",
    "key_join",
    "latest_per_key",
    "lookup_join",
    "narrowed_to",
    "nearest_centre",
    "number_series",
    "on_calendar",
    "one_row_per_key",
    "paired",
    "pivot_columns",
    "profile",
    "ranked_values",
    "replace_keys",
    "replace_matching",
    "single_value",
    "stack",
    "standardised",
    "star",
    "union_tables",
    "unpivot",
    "upsert",
    "value_counts",
    "versions",
    "with_neighbour",
    "with_version_at",
    "without_copies",
]
