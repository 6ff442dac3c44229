"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "12 34",
    "no break here\x1cor\x00there",
    "😀 漢字 İß ǅ",
    "\n\na\n\n",
]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def words(seed: object, n_words: int) -> list[str]:
    """Generate random words. Different seeds are very unlikely to produce the same word."""
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(4, 8)))
        for _ in range(n_words)
    ]


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def replace_words(text: str, positions: Iterable[int], seed: object = 0) -> str:
    """Replace the words at the given positions with random words."""
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = words((seed, position), 1)[0]
    return " ".join(tokens)


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several columns, ordered by `doc_id`."""
    rows = sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in rows
    ]
