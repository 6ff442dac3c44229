"""Finding secrets by their form and by their randomness. Built-in functions only.

Three patterns find secrets by form. Any other long token is a secret unless the randomness battery shows it to be
ordinary text. That decision is the Benjamini-Hochberg procedure over all distinct tokens of the corpus, run apart
for each class of length: the tests have far more power on long tokens, whose tiny p-values would otherwise loosen
the bar for short ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    encode,
    floor,
    least,
    length,
    lit,
    log10,
    log2,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tonegauge.functions.arrays import bind
from tonegauge.llm.documents import row_key, join_findings
from tonegauge.llm.joins import salted_join_with_counts
from tonegauge.llm.randomness import with_randomness_stats
from tonegauge.workspace import spill

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
    "random": "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}",
}
_MIN_ASSIGNED_LENGTH = 12
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
# P-values are rounded up to a grid of 20 steps per power of ten, down to 1e-30.
_BINS_PER_DECADE = 20
_MAX_BIN = 30 * _BINS_PER_DECADE
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, min_bits: int = 80
) -> DataFrame:
    """Add `secrets`: the spans `(kind, start, end)` in code points, ends exclusive, by start and then by `KINDS`.

    Spans of different kinds may overlap. A token is `random` if it can hold `min_bits`, is not dismissed as text, and
    does not lie within a span found by form. `false_discovery_rate` bounds the share of truly random tokens among
    those dismissed. Null and empty texts have no secrets. Repeated rows get equal spans; ids may be null or reused.
    """
    matches = spill(_find_pattern_matches(docs))
    candidates = matches.where((col("kind") == "random") & ~col("is_covered"))
    tested = spill(
        with_randomness_stats(
            candidates.groupBy("token").agg(count("*").alias("n_rows"))
        )
    )
    undismissed = filter_not_rejected(tested, false_discovery_rate).where(
        col("bits") >= min_bits
    )
    random = salted_join_with_counts(
        candidates, spill(undismissed.select("token", "n_rows")), ["token"], "key"
    )

    spans = matches.where(col("kind") != "random").unionByName(random.drop("n_rows"))
    ordered = sort_array(collect_list(struct("start", "kind_no", "kind", "end")))
    listed = transform(
        ordered,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    findings = spans.groupBy("key").agg(listed.alias("spans"))
    none = array().cast(_SPANS_TYPE)
    return join_findings(
        docs,
        findings,
        row_key(),
        lambda found: {"secrets": coalesce(found["spans"], none)},
    )


def redact_secrets(scanned: DataFrame, mask: str = "<secret>") -> DataFrame:
    """Put `mask` in the place of each span of `find_secrets` in `text`. Filter `secrets` first to spare a kind.

    Overlapping spans get one mask. `secrets` goes on describing the text as it was. Texts without spans, null and
    empty ones included, stay as they are.
    """
    secrets = col("secrets")
    # With starts and ends sorted apart, text is left exactly where the next start does not precede the last end.
    gap_starts = array_prepend(sort_array(secrets["end"]), 0)
    gap_ends = array_append(sort_array(secrets["start"]), length("text").cast("long"))

    def masked(points: Column) -> Column:
        def gap(start: Column, end: Column) -> Column:
            piece = substring(
                points, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return when(
                start <= end, decode(concat(lit(_BYTE_ORDER_MARK), piece), "UTF-32")
            )

        return array_join(zip_with(gap_starts, gap_ends, gap), mask)

    # Code points of equal width are cut without a scan from the start, so many spans still take linear time.
    redacted = bind(encode(make_valid_utf8("text"), "UTF-32"), masked)
    return scanned.withColumn(
        "text", when(size(secrets) > 0, redacted).otherwise(col("text"))
    )


def filter_not_rejected(tested: DataFrame, false_discovery_rate: float) -> DataFrame:
    """The rows `(token, p_value)` that Benjamini-Hochberg does not reject within their half-octave of length.

    Ranks come from a histogram, so nothing is sorted but a grid of at most 64 lengths by 601 steps.
    """
    step = least(floor(-_BINS_PER_DECADE * log10("p_value")), lit(_MAX_BIN))
    binned = tested.withColumns(
        {"length_class": floor(2 * log2(length("token"))), "step": step}
    )
    of_class = Window.partitionBy("length_class")
    rank = F.sum("count").over(of_class.orderBy(desc("step")))
    p_value = F.pow(10, -col("step") / _BINS_PER_DECADE)
    meets_bar = p_value <= false_discovery_rate * rank / F.sum("count").over(of_class)
    bars = (
        binned.groupBy("length_class", "step")
        .count()
        .select("length_class", when(meets_bar, col("step")).alias("step"))
        .groupBy("length_class")
        .agg(F.min("step").alias("bar"))
    )
    survives = col("bar").isNull() | (col("step") < col("bar"))
    return (
        binned.join(broadcast(bars), "length_class")
        .where(survives)
        .select(*tested.columns)
    )


def _find_pattern_matches(docs: DataFrame) -> DataFrame:
    """Every pattern's matches with their places, which are running sums of the matches and the gaps between them."""

    def of_kind(kind: str) -> Column:
        def with_gaps(tokens: Column) -> Column:
            gaps = transform(
                F.slice(split("text", _PATTERNS[kind]), 1, size(tokens)),
                lambda gap: length(gap),
            )
            return when(
                size(tokens) > 0, arrays_zip(tokens.alias("token"), gaps.alias("gap"))
            )

        return bind(regexp_extract_all("text", lit(_PATTERNS[kind]), 0), with_gaps)

    so_far = Window.partitionBy("key", "kind_no").orderBy("number")
    earlier = (
        Window.partitionBy("key")
        .orderBy("start", "kind_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assigned = regexp_extract("token", _PATTERNS["assign"], 2)
    return (
        docs.select(row_key().alias("key"), "text")
        .select(
            "key",
            posexplode(array(*map(of_kind, SECRET_KINDS))).alias("kind_no", "matches"),
        )
        .select("key", "kind_no", posexplode("matches").alias("number", "match"))
        .select("key", "kind_no", "number", "match.*")
        .distinct()
        .withColumn("end", F.sum(col("gap") + length("token")).over(so_far))
        .withColumns(
            {
                "start": col("end") - length("token"),
                "kind": lit(list(SECRET_KINDS))[col("kind_no")],
            }
        )
        .where((col("kind") != "assign") | (length(assigned) >= _MIN_ASSIGNED_LENGTH))
        .withColumn("is_covered", zeroifnull(F.max("end").over(earlier)) >= col("end"))
        .drop("number", "gap")
    )
