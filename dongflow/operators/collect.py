"""Bounded list aggregates rendered as text, and arg-best picks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_distinct_join(c: Column, sep: str = "; ") -> Column:
    """Distinct non-NULL values sorted by code point, joined with ``sep``."""
    return F.array_join(F.array_sort(F.collect_set(c)), sep)


def ordered_join(value: Column, order: Column, sep: str = "; ") -> Column:
    """Values joined with ``sep`` in ascending ``order``, independent of row order.

    Intended for per-group lists that are already cut to a few entries.
    """
    items = F.array_sort(F.collect_list(F.struct(order.alias("o"), value.alias("v"))))
    return F.array_join(F.transform(items, lambda x: x["v"]), sep)


def best_by(value: Column, ordering: Column) -> Column:
    """The ``value`` of the row with the smallest ``ordering`` (an aggregate)."""
    return F.min_by(value, ordering)
