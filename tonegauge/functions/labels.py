"""Helpers for the three label encodings: training class, polarity and name."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, count_if, format_string, raise_error, when

NEGATIVE_CLASS = 0
POSITIVE_CLASS = 4
POLARITY_NAMES = {-1: "negative", 0: "neutral", 1: "positive"}


def class_to_polarity(label: Column) -> Column:
    """Map class 0 to -1, class 4 to 1 and anything else to 0."""
    return (
        when(label == NEGATIVE_CLASS, -1).when(label == POSITIVE_CLASS, 1).otherwise(0)
    )


def polarity_to_class(polarity: Column) -> Column:
    """Map polarities -1, 0 and 1 to classes 0, 2 and 4."""
    return 2 * polarity + 2


def polarity_to_name(polarity: Column) -> Column:
    """Map a polarity to `negative`, `neutral` or `positive`. An invalid polarity fails the query."""
    names = [when(polarity == value, name) for value, name in POLARITY_NAMES.items()]
    return coalesce(*names, raise_error(format_string("Not a polarity: %s", polarity)))


def is_polarity_name(name: Column) -> Column:
    """Check whether the value exactly matches a polarity name. Returns null for null input."""
    return name.isin(*POLARITY_NAMES.values())


def match_flag(actual: Column, predicted: Column) -> Column:
    """Return 1 if the prediction matches the label, and 0 if it differs or the label is null."""
    return when(actual == predicted, 1).otherwise(0)


def polarity_counts(polarity: Column) -> list[Column]:
    """Build the aggregate expressions `n_negative`, `n_neutral` and `n_positive`."""
    return [
        count_if(polarity == value).alias(f"n_{name}")
        for value, name in POLARITY_NAMES.items()
    ]
