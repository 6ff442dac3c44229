"""Helpers for running NumPy code over small chunks of text inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonegauge.filesystem import Location
from tonegauge.llm.documents import make_temp_column_name
from tonegauge.workspace import get_shared_folder

_CHUNK_BYTES = 1 << 18
_ROWS_PER_BATCH = 4096
_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors without installing it there."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = Location(
        spark, f"{get_shared_folder(spark)}/code{make_temp_column_name()}"
    )
    folder.create_folder_until_exit()
    target = folder / f"{_PACKAGE_DIR.name}{make_temp_column_name()}.zip"
    target.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)
    _shipped_contexts.add(spark.sparkContext)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[list]], schema: str
) -> DataFrame:
    """Apply `func` to chunks of about 256 KiB of `text`. It must yield lists of columns in `schema` order."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"]):
                for columns in func(batch[row_slice]):
                    yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive slices of whole texts, sized so that their working arrays fit in the CPU cache."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 256
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // _CHUNK_BYTES, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def to_column_batches(rows: Iterable[tuple]) -> Iterator[list]:
    """Group rows into batches of bounded size and yield each batch as a list of columns."""
    rows = iter(rows)
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield [list(column) for column in zip(*batch)]
