"""Small test datasets. All posts, names and addresses are synthetic, and malformed records are intentional."""

import os
import random
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonegauge import schemas

STOP_WORDS = ("the", "was", "my", "not")
EXAMPLES = [
    (4, ["love", "great", "flight"]),
    (4, ["great", "crew"]),
    (0, ["hate", "delay", "delay"]),
    (0, ["bad", "flight"]),
    (0, ["lost", "bag"]),
]
EXAMPLE_COLUMNS = "label int, tokens array<string>"
POST_HEADER = ",".join(schemas.POSTS.names)
TRAINING_HEADER = ",".join(schemas.TRAINING_CSV.names)

EDGE_CASE_TEXTS = [
    "",
    " ",
    None,
    "@desk #fail",
    "İstanbul Kelvin ΟΔΟΣ café 😀 good",
    'airport\twas\r\nclosed, "really" \\ bad',
    "see http://x.example @a.love then htt//y.example/z hate",
    "love " * 3000 + "hate " * 2500,
    " " * 5000 + "w/o @late",
]
EDGE_CASE_TIMES = [
    "3/10/24 2:30",
    "12/31/69 23:59",
    "1/1/1900 0:00",
    "2/29/2023 1:00",
    "3/1/24 7:5",
    "3/1/24 7:055",
    None,
]
EDGE_CASE_LABELS = ["1", "-1", " +1 ", "-0.9", "7", "2147483648", "1e0", "1.", "٣"]

EDGE_CASE_ROWS = {
    "airline_posts": [
        (
            tweet_id,
            "negative",
            EDGE_CASE_LABELS[n % 9],
            ["Odd Air", " ", "odd air"][n % 3],
            text,
            EDGE_CASE_TIMES[n % 7],
        )
        for tweet_id, offset in ((5, 0), (5, 1), (-(2**63), 2), (2**63 - 1, 4))
        for n, text in enumerate(EDGE_CASE_TEXTS, start=offset)
    ]
    + [(10, "positive", "1", "Hot Air", "#Same #same bad delayed", "3/2/24 9:00")]
    * 450,
    "training_posts": [
        (
            n - 7,
            ["0", "4", "-7", "+4", "4\t", "99999999999"][n % 6],
            datetime(2023, 11, 5, 1, 30),
            "odd",
            text,
        )
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    + [(3, "4", datetime(1969, 12, 28, 23, 59), "early", "lovely")],
    "submissions": [
        (seq, datetime(2024, 3, 10, 2, 30), text)
        for seq, text in zip([-(2**63), -5, *range(2**63 - 7, 2**63)], EDGE_CASE_TEXTS)
    ]
    * 2,
    "post_csv_lines": [
        (-3, line_no, line)
        for line_no, line in enumerate(
            [
                POST_HEADER,
                '+7,negative,-1,"A, B"," a \\"b\\" \\\\ c\\d ",3/9/24 1:00,extra',
                "   ",
                POST_HEADER,
                '8,positive,1.50,X,"',
                'great",3/9/24 1:05',
                '99999999999999999999,neutral,0,X,say "so",3/9/24 1:00',
                ' 9,neutral,"",,',
                "#10",
            ],
            start=1,
        )
    ],
    "training_csv_lines": [
        (-3, 1, TRAINING_HEADER),
        (-3, 2, "x,9,never,odd,novel class"),
    ],
    "stop_words": [
        ("default", 1001, "Bad"),
        ("default", 1002, "it's"),
        ("third", 1, "love"),
    ],
}


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows, treating naive timestamps as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        create_arrow_table(rows, to_arrow_schema(schema)), schema
    )


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and collect the results."""
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(df["value"])).collect()]


def create_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def add_parquet_file(
    directory: Path, rows: Iterable[tuple], schema: StructType
) -> None:
    """Add a Parquet file to a directory, with a later modification time than previously added files."""
    directory.mkdir(exist_ok=True)
    file_index = len(list(directory.iterdir()))
    path = directory / f"{file_index:04d}.parquet"
    pq.write_table(create_arrow_table(rows, to_arrow_schema(schema)), path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
    )
    return str(path)


def generate_random_posts(n_posts: int, seed: int) -> list[tuple]:
    """Generate unordered raw posts spanning three days, with some duplicates, invalid labels and malformed timestamps."""
    rng = random.Random(seed)
    posts = []
    for _ in range(n_posts):
        timestamp = datetime(2024, 3, 1) + timedelta(
            days=rng.randrange(3), minutes=rng.randrange(600)
        )
        words = rng.choices(
            ["love", "great", "bad", "delay", "the", "unseen", "#late", "#win", "#Win"],
            k=3,
        )
        posts.append(
            (
                rng.randrange(n_posts),
                rng.choice(["negative", "neutral", "positive"] * 5 + ["other"]),
                rng.choice(["-1", "0", "1"] * 5 + ["n/a", None]),
                rng.choice(["North", "South"]),
                " ".join(words),
                rng.choice([f"{timestamp:%m/%d/%y %H:%M}"] * 15 + ["junk"]),
            )
        )
    return posts + posts[:3]
