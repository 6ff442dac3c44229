"""Helpers for array expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, regardless of how often `body` references it."""
    return transform(array(value), body)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` so that downstream filters read the column instead of re-evaluating the expression.

    Predicate pushdown inlines projected expressions into the filter, which doubles or triples the
    cost of tokenisation. Spark does not inline the output of a generator.
    """
    return explode(array(value))


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of the given SQL type."""
    return from_json(lit(json.dumps(value)), data_type)


def value_counts(values: Column) -> Column:
    """Count each distinct element in O(n log n), returning `array<struct<value, count>>` in ascending value order."""

    def run_length_encode(sorted_values: Column) -> Column:
        indices = sequence(lit(0), size(sorted_values))
        boundaries = F.filter(
            indices,
            lambda i: ~get(sorted_values, i - 1).eqNullSafe(get(sorted_values, i)),
        )
        return bind(boundaries, lambda bounds: build_runs(sorted_values, bounds))

    def build_runs(sorted_values: Column, boundaries: Column) -> Column:
        def build_run(end: Column, i: Column) -> Column:
            return struct(
                sorted_values[end - 1].alias("value"),
                (end - boundaries[i]).cast("bigint").alias("count"),
            )

        return transform(F.slice(boundaries, 2, size(boundaries)), build_run)

    return bind(sort_array(coalesce(values, array())), run_length_encode)
