"""Expressions on ``array<double>`` columns."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_literal(values: Iterable[float]) -> Column:
    """Build a constant vector from one string literal, avoiding a JVM call per element."""
    serialized = ",".join(repr(float(value)) for value in values)
    return (F.split(F.lit(serialized), ",") if serialized else F.array()).cast(
        "array<double>"
    )


def is_valid_vector(vector: Column, length: int) -> Column:
    """Check that the vector has exactly ``length`` values, all finite. Never returns null."""
    # This also rejects null elements: with no match, array_contains returns null if there are any.
    no_missing = ~F.array_contains(vector, math.nan)
    is_bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce(
        (F.size(vector) == length) & no_missing & is_bounded, F.lit(False)
    )


def dot(a: Column, b: Column) -> Column:
    """Return the dot product, or null if either vector is null."""
    return _array_sum(F.zip_with(a, b, lambda x, y: x * y))


def euclidean(a: Column, b: Column) -> Column:
    """Return the Euclidean distance, or null if either vector is null or contains a null."""
    return F.sqrt(_array_sum(F.zip_with(a, b, lambda x, y: (x - y) * (x - y))))


def array_argmin(values: Column) -> Column:
    """Return the 1-based index of the first occurrence of the minimum value."""
    return F.array_position(values, F.array_min(values)).cast("int")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
