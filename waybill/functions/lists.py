"""Lineage list helpers: lists are arrays of distinct values in binary order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _nonnull(arr: Column) -> Column:
    return F.coalesce(arr, F.array().cast("array<string>"))


def distinct_desc(arr: Column) -> Column:
    """Distinct elements, descending code-point order."""
    return F.sort_array(F.array_distinct(arr), asc=False)


def distinct_asc(arr: Column) -> Column:
    """Distinct elements, ascending code-point order."""
    return F.sort_array(F.array_distinct(arr), asc=True)


def union_desc(stored: Column, incoming: Column) -> Column:
    """Distinct union of two lists, descending; a NULL list counts as empty."""
    return F.sort_array(F.array_union(_nonnull(stored), _nonnull(incoming)), asc=False)


def union_asc(stored: Column, incoming: Column) -> Column:
    return F.sort_array(F.array_union(_nonnull(stored), _nonnull(incoming)), asc=True)


def union_desc_long(stored: Column, incoming: Column) -> Column:
    empty = F.array().cast("array<bigint>")
    return F.sort_array(F.array_union(F.coalesce(stored, empty), F.coalesce(incoming, empty)), asc=False)
