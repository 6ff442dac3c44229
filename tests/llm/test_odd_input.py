"""Edge cases every operator must handle: nulls, duplicate rows and IDs, empty tables and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text
from tonegauge.llm.decontamination import flag_contaminated
from tonegauge.llm.language_id import identify_language, train_language_model
from tonegauge.llm.line_frequency import apply_quality_rules
from tonegauge.llm.mixing import cycling_weights, plan_mix
from tonegauge.llm.near_dedup import near_duplicate_classes
from tonegauge.llm.secret_scan import find_secrets
from tonegauge.llm.sharding import assign_shards
from tonegauge.llm.substring_dedup import remove_repeated_spans
from tonegauge.llm.subword_model import TrainingConfig
from tonegauge.llm.surrogates import replace_personal_data

COLUMNS = "doc_id long, text string, lang string, source string"
# The email address and password are fake test values.
SENSITIVE_TEXT = f"{generate_text(1, 40)} ada@example.org password=0123456789abcdef"
ROWS = [
    *((i, text, "xx", "a") for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(20, SENSITIVE_TEXT, "xx", "a")] * 2,
    (20, generate_text(2, 50), None, None),
    *[(None, SENSITIVE_TEXT, "yy", "b")] * 2,
    (None, None, None, None),
]
OPERATORS = {
    "quality": apply_quality_rules,
    "surrogates": lambda docs: replace_personal_data(docs, b"made up"),
    "mixing": lambda docs: plan_mix(docs, cycling_weights([1, 2, 3])),
    "sharding": lambda docs: assign_shards(docs, 4),
    "substrings": remove_repeated_spans,
    "near_copies": near_duplicate_classes,
    "secrets": find_secrets,
    "language": lambda docs: identify_language(
        docs, train_language_model(docs, training=TrainingConfig(n_steps=20))
    ),
    "leaks": lambda docs: flag_contaminated(
        docs, docs.withColumn("item_id", col("doc_id"))
    ),
}
INTERNAL_COLUMN_NAMES = "key row n_rows _salt host line words group weight kind value start range number label hash seed".split()
OUTPUT_COLUMN_NAMES = "KEPT n_words n_replaced size shard slot n_removed class_id secrets score contaminated".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_rows_and_columns(spark, name):
    extra_columns = {
        column: lit("mine")
        for column in [*INTERNAL_COLUMN_NAMES, *OUTPUT_COLUMN_NAMES, "a.b"]
    }
    docs = create_df(spark, ROWS, COLUMNS).withColumns(extra_columns)
    result = OPERATORS[name](docs)
    rows = result.collect()
    names = [column.lower() for column in result.columns]
    assert len(set(names)) == len(names) and {
        column.lower() for column in docs.columns
    } <= set(names)
    assert Counter((row.doc_id, row.lang, row.source) for row in rows) == Counter(
        (r[0], *r[2:]) for r in ROWS
    )
    assert all(
        row[column] == "mine"
        for row in rows
        for column in [*INTERNAL_COLUMN_NAMES, "a.b"]
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name](create_df(spark, [], COLUMNS)).collect() == []
