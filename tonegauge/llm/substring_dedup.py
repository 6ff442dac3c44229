"""Substring deduplication using suffix automata built from reference shards.

The corpus is matched against itself. Streaming every document through every shard would be quadratic in corpus size,
so the reference is sharded such that each window is checked against at most one shard:

1. A window's anchor (minimizer) is the minimum hash of its half-window n-grams. Identical windows have the same
   anchor, so a window whose anchor occurs once cannot be a duplicate. Hashes are only used for routing, never to
   decide a match.
2. Every other window is sharded by its anchor's bucket (`home`), one of the text blocks in which the anchor occurs.
   Adjacent windows usually share a bucket and are grouped into a passage. Identical passages are counted and
   deduplicated. Windows with hot anchors are then distributed individually by their own hash, which bounds the size
   of every shard.
3. Each shard is built into a suffix automaton of the sequences that occur at least twice. The documents' passages
   are streamed through it to compute matching statistics, and sufficiently long maximal matches are removed.

The most frequently queried automata are broadcast, up to the broadcast limit. For the rest, the passages are shuffled
to the task that builds the automaton, with the same result.
"""

import pickle
import re
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tonegauge.functions.arrays import bind, prevent_inlining
from tonegauge.llm.documents import KEY_TYPE, WORD_PATTERN, row_key, join_findings
from tonegauge.llm.joins import (
    broadcast_if_small,
    salted_join_with_counts,
    can_broadcast,
)
from tonegauge.llm.suffix_automaton import SuffixAutomaton
from tonegauge.llm.tasks import to_column_batches, map_texts
from tonegauge.llm.tokens import (
    concat_ranges,
    tokenize,
    verbatim_alphabet,
    window_hashes,
)
from tonegauge.workspace import spill

# The maximum number of windows per bucket, and the occurrence count above which an anchor is considered hot.
_WINDOWS_PER_BUCKET = 1024
_HOT_ANCHOR_THRESHOLD = 128
_HOT_PASSAGE_WINDOWS = 24
_AUTOMATON_BYTES_PER_WORD = 64
_MAX_BROADCAST_SHARDS = 1000
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_WORD_SPLIT_REGEX = re.compile(f"({WORD_PATTERN})")


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 35, shard_words: int = 50_000
) -> DataFrame:
    """Remove from `text` every window of `min_words` words that also occurs at another position in the corpus.

    All occurrences are removed, including the first and any repeats within one document. Adds `removed_spans`, the
    maximal ranges of word indices (zero-based, end-exclusive), and `n_removed`. The remaining text keeps its
    whitespace. `shard_words` is the mean size of a reference shard and does not affect the result.

    Null texts, empty texts and texts shorter than `min_words` are unchanged. Duplicate rows count as repeats of each
    other. IDs may be null or non-unique.
    """
    if min_words < 1:
        raise ValueError("A window needs at least one word")
    occurrences_df = spill(
        _extract_candidate_passages(
            docs.select(row_key().alias("key"), "text"), min_words
        )
    )
    passages_df = occurrences_df.groupBy("passage", "home", "n_words", "text").agg(
        count("*").alias("n_copies")
    )
    matches_df = _find_repeated_spans(
        spill(_split_hot_passages(passages_df, min_words)), min_words, shard_words
    )
    passage_spans_df = spill(
        _merge_spans_by_parent(matches_df, "passage", "n_copies").withColumnRenamed(
            "n_copies", "n_rows"
        )
    )
    doc_spans_df = _merge_spans_by_parent(
        salted_join_with_counts(occurrences_df, passage_spans_df, ["passage"], "key"),
        "key",
    )

    def build_output_columns(finding: Column) -> dict[str, Column]:
        removed_spans = coalesce(finding["spans"], array().cast(_SPANS_TYPE))
        deduped_text = arrow_udf(_remove_spans, "string")(
            when(finding.isNotNull(), col("text")), finding["spans"]
        )
        n_removed = aggregate(
            removed_spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        return {
            "text": coalesce(deduped_text, "text"),
            "removed_spans": removed_spans,
            "n_removed": n_removed,
        }

    return join_findings(docs, doc_spans_df, row_key(), build_output_columns)


def _extract_candidate_passages(keyed_df: DataFrame, window_size: int) -> DataFrame:
    """Extract each document's potentially duplicated passages. Each window belongs to at most one passage."""

    def extract_passages(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in batch.to_pylist():
            words = row["text"].encode().split()
            for route in row["routes"]:
                # Use content-defined chunking on hot ranges so that near duplicates share most of their passages.
                candidates = (
                    range(route["start"] + 1, route["end"])
                    if route["home"] is None
                    else ()
                )
                split_points = (
                    i for i in candidates if crc32(words[i]) % _HOT_PASSAGE_WINDOWS == 0
                )
                for start, end in pairwise(
                    [route["start"], *split_points, route["end"]]
                ):
                    passage = words[start : end + window_size - 1]
                    yield row["key"], start, route["home"], len(passage), b" ".join(
                        passage
                    ).decode()

    routed_df = keyed_df.join(
        broadcast_if_small(spill(_assign_window_buckets(keyed_df, window_size))), "key"
    )
    schema = f"key {KEY_TYPE}, offset int, home long, n_words int, text string"
    return map_texts(
        routed_df, lambda batch: to_column_batches(extract_passages(batch)), schema
    ).withColumn("passage", _digest("text"))


def _split_hot_passages(passages_df: DataFrame, window_size: int) -> DataFrame:
    """Explode hot passages (null `home`) into single windows bucketed by their own hash. Other passages stay whole."""
    is_hot = col("home").isNull()
    offsets = sequence(lit(0), when(is_hot, col("n_words") - window_size).otherwise(0))
    window_text = array_join(F.slice("words", col("offset") + 1, window_size), " ")
    return (
        passages_df.withColumn(
            "words", prevent_inlining(when(is_hot, split("text", " ")))
        )
        .withColumn("offset", explode(offsets))
        .withColumns({"text": coalesce(window_text, "text"), "is_single": is_hot})
        .withColumn("n_words", when(is_hot, window_size).otherwise(col("n_words")))
        .withColumns(
            {"home": coalesce("home", xxhash64("text")), "piece": _digest("text")}
        )
        .drop("words")
    )


def _digest(text_col: str) -> Column:
    return unhex(sha2(text_col, 224))


def _merge_spans_by_parent(matches_df: DataFrame, *parent_cols: str) -> DataFrame:
    """Shift each row's `spans` by its `offset`, then merge them into maximal spans per `parent_cols` group."""
    shifted_span = struct(
        (col("start") + col("offset")).alias("start"),
        (col("end") + col("offset")).alias("end"),
    )
    spans = _merge_ranges(
        collect_set(shifted_span), lambda left, right: right["start"] <= left["end"]
    )
    return (
        matches_df.select(*parent_cols, "offset", inline("spans"))
        .groupBy(*parent_cols)
        .agg(spans.alias("spans"))
    )


def _merge_ranges(
    ranges: Column, should_merge: Callable[[Column, Column], Column]
) -> Column:
    """Sort `(start, end, ...)` ranges and merge consecutive ones that satisfy `should_merge`. Ranges must not nest."""

    def merge(sorted_ranges: Column) -> Column:
        run_starts = F.filter(
            sorted_ranges,
            lambda span, i: ~should_merge(get(sorted_ranges, i - 1), span).eqNullSafe(
                True
            ),
        )
        run_ends = F.filter(
            sorted_ranges,
            lambda span, i: ~should_merge(span, get(sorted_ranges, i + 1)).eqNullSafe(
                True
            ),
        )
        return zip_with(
            run_starts,
            run_ends,
            lambda first, last: first.withField("end", last["end"]),
        )

    return bind(sort_array(ranges), merge)


def _assign_window_buckets(keyed_df: DataFrame, window_size: int) -> DataFrame:
    """Return each document's ranges of windows that have repeated anchors and share a bucket (`home`).

    A null `home` marks a range with hot anchors.
    """
    schema = f"key {KEY_TYPE}, anchor long, start int, end int"
    anchors_df = map_texts(
        keyed_df, lambda batch: [_find_anchor_runs(batch, window_size)], schema
    )
    block_hash = xxhash64("key", floor(col("start") / _WINDOWS_PER_BUCKET))
    repeated_df = spill(
        anchors_df.groupBy("anchor")
        .agg(count("*").alias("n_rows"), F.min(block_hash).alias("home"))
        .where(col("n_rows") > 1)
        .withColumn("home", when(col("n_rows") <= _HOT_ANCHOR_THRESHOLD, col("home")))
    )

    def should_merge(left: Column, right: Column) -> Column:
        return (left["end"] == right["start"]) & left["home"].eqNullSafe(right["home"])

    routes = _merge_ranges(collect_set(struct("start", "end", "home")), should_merge)
    return (
        salted_join_with_counts(anchors_df, repeated_df, ["anchor"], "key")
        .groupBy("key")
        .agg(routes.alias("routes"))
    )


def _find_anchor_runs(batch: pa.RecordBatch, window_size: int) -> list:
    """Return columns with one row per anchor occurrence, including the range of windows that share it."""
    tokens = tokenize(batch["text"].to_pylist(), verbatim_alphabet())
    anchor_words = (window_size + 1) // 2
    min_hashes, positions = _sliding_minimum(
        window_hashes(tokens.hashes, anchor_words), window_size - anchor_words + 1
    )
    n_windows = np.maximum(np.diff(tokens.bounds) - window_size + 1, 0)
    local_offsets = concat_ranges(n_windows)
    window_starts = np.repeat(tokens.bounds[:-1], n_windows) + local_offsets
    run_bounds = np.flatnonzero(
        np.diff(positions[window_starts], prepend=-1, append=-1)
    )
    run_starts = run_bounds[:-1]
    run_ends = run_bounds[1:] - 1
    keys = batch["key"].take(tokens.owners(window_starts[run_starts]))
    return [
        keys,
        min_hashes[window_starts[run_starts]].view(np.int64),
        local_offsets[run_starts],
        local_offsets[run_ends] + 1,
    ]


def _sliding_minimum(
    values: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum of each sliding window of `window_size` values, and its leftmost position."""
    positions = np.arange(len(values), dtype=np.int32)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        positions = np.where(
            values[step:] < values[:-step], positions[step:], positions[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_size += step
    return values, positions


def _find_repeated_spans(
    segments_df: DataFrame, window_size: int, shard_words: int
) -> DataFrame:
    """Find the repeated `spans` in each segment (`piece`). The segments serve as both the reference and the queries."""
    reference_df = spill(
        segments_df.groupBy("piece", "home", "is_single", "n_words", "text")
        .agg(F.sum("n_copies").alias("n_occurrences"), count("*").alias("n_rows"))
        .where(~col("is_single") | (col("n_occurrences") > 1))
    )
    shard = pmod(
        "home",
        lit(1 + (reference_df.agg(F.sum("n_words")).first()[0] or 0) // shard_words),
    )
    segments_df = segments_df.withColumn("shard", shard)
    reference_df = reference_df.withColumn("shard", shard)
    is_broadcast = col("shard").isin(_select_broadcast_shards(reference_df))
    return _match_by_broadcast(
        segments_df.where(is_broadcast), reference_df.where(is_broadcast), window_size
    ).unionByName(
        _match_by_shuffle(
            segments_df.where(~is_broadcast),
            reference_df.where(~is_broadcast),
            window_size,
        )
    )


def _select_broadcast_shards(reference_df: DataFrame) -> list[int]:
    n_bytes = F.sum(
        _AUTOMATON_BYTES_PER_WORD * col("n_words").cast("long") + octet_length("text")
    )
    shard_stats_df = reference_df.groupBy("shard").agg(
        n_bytes.alias("n_bytes"), F.sum("n_rows").alias("demand")
    )
    top_shards = shard_stats_df.orderBy(desc("demand"), "shard").take(
        _MAX_BROADCAST_SHARDS
    )
    cumulative_bytes = accumulate(row.n_bytes for row in top_shards)
    return [
        row.shard
        for row, total in zip(top_shards, cumulative_bytes)
        if can_broadcast(reference_df.sparkSession, total)
    ]


def _match_by_broadcast(
    segments_df: DataFrame, reference_df: DataFrame, window_size: int
) -> DataFrame:
    """Build the automata on the executors, broadcast them, and match the segments map-side."""

    def build_serialized_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "automaton": [pickle.dumps(_build_automaton(shard))],
            }
        )

    automaton_rows = (
        reference_df.groupBy("shard")
        .applyInArrow(build_serialized_automaton, "shard long, automaton binary")
        .collect()
    )
    automata = segments_df.sparkSession.sparkContext.broadcast(
        {row.shard: pickle.loads(row.automaton) for row in automaton_rows}
    )

    def match_batch(batch: pa.RecordBatch) -> Iterator[list]:
        queries = zip(batch["shard"].to_pylist(), _split_words(batch["text"]))
        spans = [
            automata.value[shard].maximal_spans(words, window_size)
            for shard, words in queries
        ]
        yield [batch["passage"], batch["n_copies"], batch["offset"], spans]

    schema = f"passage binary, n_copies long, offset int, spans {_SPANS_TYPE}"
    return map_texts(
        segments_df.select("passage", "n_copies", "offset", "shard", "text"),
        match_batch,
        schema,
    )


def _match_by_shuffle(
    segments_df: DataFrame, reference_df: DataFrame, window_size: int
) -> DataFrame:
    """Match each distinct segment in the task that builds its automaton, then join the spans to all its occurrences."""

    def match_shard(shard: pa.Table) -> pa.Table:
        automaton = _build_automaton(shard)
        spans = [
            automaton.maximal_spans(words, window_size)
            for words in _split_words(shard["text"])
        ]
        return shard.select(["piece", "n_rows"]).append_column(
            "spans", pa.array(spans, _ARROW_SPANS)
        )

    spans_df = reference_df.groupBy("shard").applyInArrow(
        match_shard, f"piece binary, n_rows long, spans {_SPANS_TYPE}"
    )
    matches_df = spill(spans_df.where(size("spans") > 0))
    return salted_join_with_counts(
        segments_df, matches_df, ["piece"], "passage"
    ).select("passage", "n_copies", "offset", "spans")


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton(
        zip(_split_words(shard["text"]), shard["n_occurrences"].to_pylist()),
        min_count=2,
    )


def _split_words(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    return map(bytes.split, texts.cast(pa.binary()).to_pylist())


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: str, text_spans: list[dict]) -> str:
        # Word n is at index 2n + 1 and is removed together with its trailing whitespace.
        parts = _WORD_SPLIT_REGEX.split(text)
        bounds = [
            0,
            *(2 * span[field] + 1 for span in text_spans for field in ("start", "end")),
            len(parts),
        ]
        return "".join(
            "".join(parts[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
        )

    deduped_texts = (
        (
            remove_from_text(text.as_py(), text_spans.as_py())
            if text_spans.is_valid
            else None
        )
        for text, text_spans in zip(texts, spans)
    )
    return pa.array(deduped_texts, pa.string(), size=len(texts))
