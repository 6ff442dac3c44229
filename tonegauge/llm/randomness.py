"""A battery of tests for whether a token was drawn at random from an alphabet. Built-in functions only."""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    col,
    create_map,
    exp,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log2,
    position,
    regexp_count,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from tonegauge.functions.arrays import bind, prevent_inlining, value_counts

# Alphabets in which keys are written, smallest first. A token gets the first that holds all its characters.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "upper_base36": digits + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
# A word fits these too, so they are inferred only from a token with a digit. Words are then held against base62,
# where their lack of digits and of one case tells against them.
_ENCODINGS_REQUIRING_DIGIT = ("base32", "upper_base36", "base36")
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")
_MIN_P_VALUE = 1e-300
# Coefficients of the normal tail approximation 26.2.17 in Abramowitz and Stegun's handbook.
_TAIL_SCALE = 0.2316419
_TAIL_POLYNOMIAL = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def with_randomness_stats(tokens: DataFrame) -> DataFrame:
    """Add the inferred `encoding` of `token`, its `bits` if it is random, and the p-values of its being so.

    `p_symbols` and `p_classes` are chi-squared tests for the even use of the alphabet's characters, and of its digits,
    capitals, small letters and signs. `p_runs` tests the number of runs in the alphabet's lower and upper half, and
    `p_serial` the correlation of neighbours. `p_value` combines the four by Fisher's method. Tokens need two
    characters or more; those that fit no alphabet are left out.
    """
    token, codes = col("token"), col("codes")
    alphabet = _lookup_by_encoding(ALPHABETS)
    n_symbols = length(alphabet)
    numbered = bind(
        alphabet,
        lambda letters: transform(split(token, ""), lambda c: position(c, letters) - 1),
    )
    battery = {
        "p_symbols": _symbol_uniformity_p_value(codes, n_symbols),
        "p_classes": _class_uniformity_p_value(token),
        "p_runs": bind(n_symbols, lambda k: _runs_test_p_value(codes, k)),
        "p_serial": bind(n_symbols, lambda k: _serial_correlation_p_value(codes, k)),
    }
    return (
        tokens.withColumn("encoding", prevent_inlining(_infer_encoding(token)))
        .where(col("encoding").isNotNull() & (length(token) > 1))
        .withColumn("codes", prevent_inlining(numbered))
        .select(
            "*", inline(array(struct(*(p.alias(name) for name, p in battery.items()))))
        )
        .withColumns(
            {
                "bits": length(token) * log2(n_symbols),
                "p_value": _fisher_combined_p_value(list(map(col, battery))),
            }
        )
        .drop("codes")
    )


def normal_tail(z: Column) -> Column:
    """The probability that a standard normal value exceeds `z`, to within 1e-7."""

    def tail(value: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(value))
        polynomial = lit(0.0)
        for coefficient in reversed(_TAIL_POLYNOMIAL):
            polynomial = (polynomial + coefficient) * t
        beyond = polynomial * exp(-value * value / 2) / math.sqrt(2 * math.pi)
        return when(value < 0, 1 - beyond).otherwise(beyond)

    return bind(z, tail)


def chi_squared_tail(statistic: Column, degrees: Column) -> Column:
    """The upper tail of the chi-squared distribution, by the cube root transform of Wilson and Hilferty."""
    variance = 2 / (9 * degrees)
    return normal_tail((cbrt(statistic / degrees) - 1 + variance) / sqrt(variance))


def _infer_encoding(token: Column) -> Column:
    def pattern(name: str) -> str:
        return rf"\A{'(?=[^0-9]*+[0-9])' if name in _ENCODINGS_REQUIRING_DIGIT else ''}[{re.escape(ALPHABETS[name])}]++\z"

    return coalesce(*(when(token.rlike(pattern(name)), name) for name in ALPHABETS))


def _lookup_by_encoding(values: dict) -> Column:
    return create_map(*(lit(part) for entry in values.items() for part in entry))[
        col("encoding")
    ]


def _total(values: Column) -> Column:
    return aggregate(
        values, lit(0.0), lambda total, value: total + coalesce(value, lit(0))
    )


def _symbol_uniformity_p_value(codes: Column, k: Column) -> Column:
    n = size(codes)
    squares = _total(
        transform(value_counts(codes), lambda run: run["count"] * run["count"])
    )
    return chi_squared_tail(squares * k / n - n, k - 1)


def _class_uniformity_p_value(token: Column) -> Column:
    statistic, n_classes = lit(0.0), lit(0)
    for members in _CHARACTER_CLASSES:
        share = _lookup_by_encoding(
            {
                name: len(re.findall(members, signs)) / len(signs)
                for name, signs in ALPHABETS.items()
            }
        )
        expected = share * length(token)
        deviation = regexp_count(token, lit(members)) - expected
        statistic += when(share > 0, F.pow(deviation, 2) / expected).otherwise(0)
        n_classes += (share > 0).cast("int")
    return when(n_classes > 1, chi_squared_tail(statistic, n_classes - 1)).otherwise(
        1.0
    )


def _runs_test_p_value(codes: Column, k: Column) -> Column:
    """All alphabets have an even size, so a random token changes halves at each step with probability 1/2."""
    n_steps = size(codes) - 1
    changes = transform(
        codes, lambda code, i: (2 * code < k) != (2 * get(codes, i - 1) < k)
    )
    n_changes = _total(changes.cast("array<int>"))
    return 2 * normal_tail(
        greatest(F.abs(2 * n_changes - n_steps) - 1, lit(0)) / sqrt(n_steps)
    )


def _serial_correlation_p_value(codes: Column, k: Column) -> Column:
    mean, variance = (k - 1) / 2, (k * k - 1) / 12
    products = _total(
        transform(codes, lambda code, i: (code - mean) * (get(codes, i - 1) - mean))
    )
    return 2 * normal_tail(F.abs(products) / variance / sqrt(size(codes) - 1))


def _fisher_combined_p_value(p_values: list[Column]) -> Column:
    """The chi-squared tail of -2 sum(ln p), which has a closed form as its degrees of freedom are even."""

    def tail(half: Column) -> Column:
        return exp(-half) * sum(
            F.pow(half, i) / math.factorial(i) for i in range(len(p_values))
        )

    half_statistic = -sum(log(greatest(p, lit(_MIN_P_VALUE))) for p in p_values)
    return least(greatest(bind(half_statistic, tail), lit(_MIN_P_VALUE)), lit(1.0))
