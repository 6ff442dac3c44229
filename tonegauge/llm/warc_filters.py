"""Convert Spark's pushed-down filters to Python predicates with SQL null semantics."""

import operator
from collections.abc import Callable

from pyspark.sql import datasource

Test = Callable[[object], bool | None]

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, options: value in options
    or (None if None in options else False),
}


def get_filter_column(condition: datasource.Filter) -> str:
    """Return the name of the column that a filter references."""
    return (
        get_filter_column(condition.child)
        if isinstance(condition, datasource.Not)
        else ".".join(condition.attribute)
    )


def to_predicate(condition: datasource.Filter) -> Test | None:
    """Convert a filter to a predicate on the column value, or return None if the filter is unsupported.

    The predicate returns None where SQL would evaluate to null.
    """
    match condition:
        case datasource.Not() if child_predicate := to_predicate(condition.child):
            return lambda value: (
                None if (result := child_predicate(value)) is None else not result
            )
        case datasource.IsNull():
            return lambda value: value is None
        case datasource.IsNotNull():
            return lambda value: value is not None
        case datasource.EqualNullSafe():
            return lambda value: value == condition.value
    compare = _COMPARISONS.get(type(condition))
    return compare and (
        lambda value: None if value is None else compare(value, condition.value)
    )
