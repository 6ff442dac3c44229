"""Strict numeric parsing and exact rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, nullif, regexp_extract, when

INTEGER_PATTERN = r"[+-]?[0-9]+"
FRACTION_PATTERN = r"(?:\.[0-9]+)?"


def _extract_full_match(raw: Column, pattern: str) -> Column:
    return regexp_extract(raw.cast("string"), rf"\A *{pattern} *\z", 1)


def parse_integer(raw: Column) -> Column:
    """Parse a 32-bit integer, ignoring surrounding spaces. Returns null for anything else, including `4.0`."""
    return _extract_full_match(raw, f"({INTEGER_PATTERN})").try_cast("int")


def parse_truncated(raw: Column) -> Column:
    """Parse a plain decimal number, truncating toward zero to a 32-bit integer. Returns null for anything else."""
    return _extract_full_match(raw, f"({INTEGER_PATTERN}){FRACTION_PATTERN}").try_cast(
        "int"
    )


def parse_number(raw: Column) -> Column:
    """Parse a plain decimal number as a double. Returns null for anything else, such as `1e3` or `NaN`."""
    return _extract_full_match(raw, f"({INTEGER_PATTERN}{FRACTION_PATTERN})").try_cast(
        "double"
    )


def exact(count: Column) -> Column:
    """Cast a 64-bit count to decimal so that products of counts cannot overflow."""
    return count.cast("decimal(19,0)")


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two integers exactly and round to a decimal, half away from zero. Returns null for a zero denominator.

    Rounding a double would be subject to floating-point error: 23/40 evaluates to just below 0.575.
    """
    scale = 10**decimals
    dividend = numerator.cast("decimal(30,0)") * (2 * scale)
    divisor = exact(nullif(denominator, lit(0)))
    scaled_ratio = call_function(
        "div", dividend + when(numerator < 0, -divisor).otherwise(divisor), 2 * divisor
    )
    return (exact(scaled_ratio) / scale).cast(f"decimal({13 + decimals},{decimals})")
