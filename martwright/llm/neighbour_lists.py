"""Lists of the best-scoring nodes, as kept for each node of a graph and for each query of a search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.llm.texts import RaggedArray, concat_ranges

# An entry is fresh until its own neighbours have been looked at.
ENTRIES_TYPE = "array<struct<node: long, score: double, fresh: boolean>>"
_NODE_BITS = 42
_ENTRIES_PER_BATCH = 1 << 16


class NeighbourEntries(NamedTuple):
    node: np.ndarray
    score: np.ndarray
    fresh: np.ndarray

    def at(self, positions: np.ndarray | slice) -> NeighbourEntries:
        return NeighbourEntries(*(column[positions] for column in self))

    def best_lists(self, owners: np.ndarray, lists: int, length: int) -> pa.ListArray:
        """For each owner its best `length` nodes, best first. Of several entries for one node the first counts."""
        _, distinct = np.unique(owners << _NODE_BITS | self.node, return_index=True)
        ranked = distinct[np.lexsort((-self.score[distinct], owners[distinct]))]
        whole = RaggedArray.of_owners(ranked, owners[ranked], lists)
        lengths = np.minimum(whole.lengths, length)
        best = self.at(ranked[concat_ranges(whole.bounds[:-1], lengths)])
        return RaggedArray.of_lengths(
            pa.StructArray.from_arrays(best, self._fields), lengths
        ).to_arrow()


def merge_top_entries(current: Column, offered: Column, length: int) -> Column:
    """The best `length` distinct entries of a list and of what is offered to it, which may be null."""

    @F.arrow_udf(ENTRIES_TYPE)
    def best(column: pa.Array) -> pa.Array:
        lists = []
        for _, some in RaggedArray.of_lengths(
            column.flatten(), column.value_lengths().to_numpy()
        ).slices(_ENTRIES_PER_BATCH):
            entries = NeighbourEntries(
                *(
                    field.to_numpy(zero_copy_only=False)
                    for field in some.values.flatten()
                )
            )
            lists.append(entries.best_lists(some.owners, len(some), length))
        return pa.concat_arrays(lists)

    return best(F.concat(current, F.coalesce(offered, F.array())))


def min_entry_score(entries: Column, length: int) -> Column:
    """The score below which nothing can enter the list."""
    return F.coalesce(F.get(entries, length - 1)["score"], F.lit(-np.inf))


def unexplored_nodes(entries: Column) -> Column:
    return F.filter(entries, lambda entry: entry["fresh"])["node"]


def is_valid_vector(vector: Column) -> Column:
    """Whether it has a direction: it is not null or zero, and all its components are finite numbers."""
    finite = F.forall(vector, lambda component: F.abs(component) < np.inf)
    return F.coalesce(
        finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def resize_vector(vector: Column, dimensions: int) -> Column:
    """In double precision, cut or filled up with zeros, which changes no inner product with a shorter vector."""
    vector = vector.cast("array<double>")
    return F.slice(
        F.concat(vector, F.array_repeat(F.lit(0.0), dimensions - F.size(vector))),
        1,
        dimensions,
    )
