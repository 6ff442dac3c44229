"""Pseudonymize PII with keyed surrogates that preserve readability, entity uniqueness and referential integrity."""

from collections.abc import Iterator
from itertools import compress, count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tonegauge.llm.documents import KEY_TYPE, row_key, join_findings
from tonegauge.llm.entities import DETECTORS, find_mentions
from tonegauge.llm.joins import salted_join_with_counts
from tonegauge.llm.surrogate_values import (
    PERMUTED_KINDS,
    generate_surrogate,
    match_mention_format,
)
from tonegauge.llm.tasks import to_column_batches, map_texts, ship_package
from tonegauge.workspace import spill


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in `text` with surrogates and add an `n_replaced` column.

    Covers names; dates of birth; street, email, IP and MAC addresses; and phone, card, account and social security
    numbers. Surrogates preserve the original's kind, script and format, as well as the gender of given names and name
    suffixes, the decade of dates, and whether check digits are valid. Initials are unchanged. All mentions of an
    entity get the same surrogate across spellings and documents, and no two entities share one. An email address
    derived from its owner's name uses the surrogate name, unless either was regenerated after a collision.

    Texts without personal data, including null and empty texts, are unchanged. Duplicate rows get identical output;
    ids may be null or non-unique. Intermediate tables in the shared folder contain the original values until they are
    released, so that folder needs the same protection as the input.
    """
    keyed = docs.select(row_key().alias("key"), "text")
    schema = f"key {KEY_TYPE}, start int, end int, kind string, value string"
    mentions = spill(
        map_texts(
            keyed, lambda chunk: to_column_batches(_detect_mentions(chunk)), schema
        )
    )
    surrogates = assign_surrogates(
        mentions.groupBy("kind", "value").agg(F.count("*").alias("n_rows")), key
    )
    edits = (
        salted_join_with_counts(mentions, surrogates, ["kind", "value"], "key")
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("start", "end", "kind", "surrogate"))).alias(
                "edits"
            )
        )
    )

    def build_output_columns(findings: Column) -> dict[str, Column]:
        rewritten = arrow_udf(_apply_edits, "string")(
            when(findings.isNotNull(), col("text")), findings["edits"]
        )
        return {
            "text": coalesce(rewritten, "text"),
            "n_replaced": zeroifnull(array_size(findings["edits"])),
        }

    return join_findings(docs, edits, row_key(), build_output_columns)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Add a `surrogate` column to distinct `(kind, value)` rows.

    Surrogates are unique within a kind. They never equal a real value of that kind, except for given names and dates
    of birth, which are permuted. Entities whose candidate collides are retried, and ties go to the smallest value, so
    the result is deterministic for a given key and set of entities.
    """
    if not key:
        raise ValueError("Surrogates need a key")
    ship_package(entities.sparkSession)

    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([generate_surrogate(key, *row) for row in rows], pa.string())

    pending = spill(entities)
    originals = pending.where(~col("kind").isin(*PERMUTED_KINDS)).select(
        "kind", col("value").alias("surrogate")
    )
    assigned = pending.where(lit(False)).withColumn("surrogate", col("value"))
    is_first = (
        row_number().over(Window.partitionBy("kind", "surrogate").orderBy("value")) == 1
    )
    for attempt in count():
        reserved = originals.union(assigned.select("kind", "surrogate")).withColumn(
            "is_taken", lit(True)
        )
        candidates = spill(
            pending.withColumn(
                "surrogate",
                arrow_udf(generate_candidates, "string")("kind", "value", lit(attempt)),
            )
            .join(reserved, ["kind", "surrogate"], "left")
            .withColumn("is_free", col("is_taken").isNull() & is_first)
        )
        assigned = assigned.union(candidates.where("is_free").select(*assigned.columns))
        pending = candidates.where(~col("is_free")).select(*entities.columns)
        if pending.count() == 0:
            return assigned


def _detect_mentions(chunk: pa.RecordBatch) -> Iterator[tuple]:
    prefilter_masks = [
        pc.match_substring_regex(chunk["text"], pattern).to_pylist()
        for pattern in DETECTORS.values()
    ]
    for row_index, detector_mask in enumerate(zip(*prefilter_masks)):
        if any(detector_mask):
            key = chunk["key"][row_index].as_py()
            for mention in find_mentions(
                chunk["text"][row_index].as_py(), compress(DETECTORS, detector_mask)
            ):
                yield key, *mention


def _apply_edits(texts: pa.Array, edits: pa.Array) -> pa.Array:
    def rewrite(text: str, changes: list[dict]) -> str:
        parts, offset = [], 0
        for change in changes:
            start, end = change["start"], change["end"]
            parts += [
                text[offset:start],
                match_mention_format(
                    text[start:end], change["kind"], change["surrogate"]
                ),
            ]
            offset = end
        return "".join([*parts, text[offset:]])

    results = (
        rewrite(text.as_py(), changes.as_py()) if changes.is_valid else None
        for text, changes in zip(texts, edits)
    )
    return pa.array(results, pa.string(), size=len(texts))
