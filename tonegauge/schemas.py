"""Explicit schemas. Reads never use schema inference, so a malformed value cannot change a column's type."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema of nullable columns from `bases`, with `columns` adding fields or overriding their types."""
    types = {field.name: field.dataType for base in bases for field in base} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def string_schema(names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return schema(**dict.fromkeys(names, STRING))


POSTS = schema(
    tweet_id=BIGINT,
    airline_sentiment=STRING,
    sentiment=STRING,
    airline=STRING,
    text=STRING,
    tweet_created=STRING,
)
SCORED_POSTS = schema(POSTS, sentiment=INT, sentiment_computed=INT, is_equal=INT)

# Stored timestamps have no time zone and represent UTC. Declaring TimestampType reads them as UTC instants.
TRAINING_POSTS = schema(
    post_id=BIGINT, sentiment=STRING, posted_at=TIMESTAMP, author=STRING, text=STRING
)
SUBMISSIONS = schema(seq=BIGINT, received_at=TIMESTAMP, text=STRING)

TRAINING_CSV = schema(TRAINING_POSTS, post_id=STRING, posted_at=STRING)
FILE_LINES = schema(file_id=BIGINT, line_no=BIGINT, raw_line=STRING)
STOP_WORDS = schema(list_name=STRING, line_no=BIGINT, word=STRING)

HOURLY_SUMMARY = schema(
    date=STRING,
    hour=INT,
    count=BIGINT,
    average_sentiment=DOUBLE,
    average_sentiment_computed=DOUBLE,
    abs_difference=DOUBLE,
    squared_difference=DOUBLE,
)
