"""Tests for the built-in report queries on the sample corpus."""

import hashlib
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id
from tonegauge.llm import queries
from tonegauge.llm.__main__ import main


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def table(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assert_matches_sql(result_df, query_name, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            Path(queries.__file__).with_name(f"{query_name}.sql").read_text()
        ).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_archived_pages(spark, data_dir):
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    rows = (
        queries.archived_pages(spark, data_dir)
        .select("page_id", "url", "payload_bytes", "digest_matches")
        .collect()
    )
    assert sorted(rows) == sorted(
        (page["page_id"], page["url"], len(page["html"].encode()), True)
        for page in pages
    )


def test_quality_verdicts(spark, data_dir, table):
    result_df = queries.quality_verdicts(spark, data_dir)
    rows = collect_by_id(result_df, *result_df.columns[1:8])
    assert [row[:5] for row in rows] == [
        brute_force.compute_text_metrics(text) for text in table["text"]
    ]
    verdict_counts = Counter(row[5:] for row in rows)
    assert (
        verdict_counts[True, True] == 0
        and verdict_counts[False, True] > 20 * verdict_counts[False, False]
    )
    assert_matches_sql(result_df, "quality_verdicts", data_dir)


def test_pseudonymised_texts(spark, data_dir, table):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\+1 \(\d+\) \d+-\d+|\b\d+(?:\.\d+){3}\b|\b\d{16}\b"
    )
    original_pii = [pii_pattern.findall(text) for text in table["text"]]
    assert any(original_pii)
    pseudonymised = collect_by_id(queries.pseudonymised_texts(spark, data_dir), "text")
    for before, after, pii_values in zip(
        table["text"], pseudonymised, original_pii, strict=True
    ):
        assert pii_pattern.sub("", after) == pii_pattern.sub("", before) and not any(
            value in after for value in pii_values
        )


def test_source_mix(spark, data_dir, table):
    sizes = [len(brute_force.words_of(text)) for text in table["text"]]
    totals = Counter()
    for source, size in zip(table["source"], sizes):
        totals[source] += size
    targets = brute_force.compute_mix_targets(totals)
    rows = collect_by_id(
        queries.source_mix(spark, data_dir),
        "size",
        "source_size",
        "target",
        "taken",
        "n_copies",
    )
    expected = [
        (size, totals[source], pytest.approx(targets[source]))
        for source, size in zip(table["source"], sizes)
    ]
    assert [row[:3] for row in rows] == expected
    assert all(taken == size * n_copies for size, _, _, taken, n_copies in rows)


def test_shard_placement_via_cli(spark, data_dir, table, tmp_path):
    main(["shard_placement", "--data", data_dir, "--result", str(tmp_path / "out")])
    rows = collect_by_id(
        spark.read.parquet(str(tmp_path / "out")),
        "size",
        "text_crc32",
        "shard",
        "slot",
        "grown_shard",
    )
    assert [row[:2] for row in rows] == [
        (len(text.encode()) + 1, zlib.crc32(text.encode())) for text in table["text"]
    ]
    shard_sizes = Counter(row[2] for row in rows)
    assert {row[2:4] for row in rows} == {
        (shard, slot) for shard in range(16) for slot in range(shard_sizes[shard])
    }
    assert all(new_shard in (shard, 16) for *_, shard, _, new_shard in rows)


def test_repeated_span_removal(spark, data_dir, table):
    word_counts = [len(brute_force.words_of(text)) for text in table["text"]]
    expected_words = brute_force.unrepeated_words(table["text"], 35)
    result_df = queries.repeated_span_removal(spark, data_dir)
    assert_matches_sql(result_df, "repeated_span_removal", data_dir)
    rows = collect_by_id(result_df, "n_words", "n_removed", "kept_sha256")
    assert rows == [
        (count, count - len(words), sha256(" ".join(words)))
        for count, words in zip(word_counts, expected_words)
    ]


def test_near_duplicates(spark, data_dir, table):
    expected = [
        table["doc_id"][first_index]
        for first_index in brute_force.find_near_duplicate_clusters(table["text"])
    ]
    assert (
        collect_by_id(queries.near_duplicates(spark, data_dir), "class_id") == expected
    )


def test_secret_spans(spark, data_dir, table):
    rows = collect_by_id(
        queries.secret_spans(spark, data_dir),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    )
    for (*counts, digest, spans), text in zip(rows, table["text"], strict=True):
        pattern_spans = [
            ":".join(map(str, span))
            for span in brute_force.find_secrets_by_pattern(text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in pattern_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == sha256(",".join(pattern_spans)) and set(pattern_spans) <= set(
            spans.split(",")
        )


def test_predicted_languages(spark, data_dir, table):
    rows = collect_by_id(
        queries.predicted_languages(spark, data_dir), "held_out", "lang_pred", "score"
    )
    assert [row[0] for row in rows] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in table["doc_id"]
    ]
    is_correct = [
        predicted == lang
        for (held_out, predicted, _), lang in zip(rows, table["lang"])
        if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) and all(
        0 <= row[2] <= 1 for row in rows
    )


def test_benchmark_leaks(spark, data_dir, table):
    items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    expected = [
        sum(bool(brute_force.find_contaminated_positions(text, item)) for item in items)
        for text in table["text"]
    ]
    assert (
        any(expected)
        and collect_by_id(queries.benchmark_leaks(spark, data_dir), "n_items")
        == expected
    )
