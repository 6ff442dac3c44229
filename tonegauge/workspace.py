"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tonegauge.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or _get_local_temp_folder(
            spark
        )
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def _get_local_temp_folder(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = Location(spark, f"file:{tempfile.gettempdir()}/tonegauge-{uuid4().hex}")
    folder.create_folder_until_exit()
    return folder.uri


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Open a scope that, on exit, deletes all intermediate results this thread stored inside it.

    Long-running applications wrap each unit of work in a scope. Write durable output elsewhere before it exits.
    """
    with Location(
        spark, f"{get_shared_folder(spark)}/scope-{uuid4().hex}"
    ).temporary_folder() as folder:
        token = _scratch_scope_folder.set(folder.uri)
        try:
            yield
        finally:
            _scratch_scope_folder.reset(token)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder, deleted on `scratch_scope` exit, or application exit if unscoped."""
    if scope_folder := _scratch_scope_folder.get():
        return f"{scope_folder}/{uuid4().hex}/{name}"
    folder = Location(spark, f"{get_shared_folder(spark)}/scratch-{uuid4().hex}")
    folder.create_folder_until_exit()
    return f"{folder.uri}/{name}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate the lineage. Intended for aggregates that are read a few times.

    The files have the same lifetime as a `new_scratch_path`, whether or not Spark's checkpoint cleanup is enabled.
    """
    if _scratch_scope_folder.get():
        return spill(rows)
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    checkpoint_file = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    Location(rows.sparkSession, checkpoint_file.get()).remove_at_exit()
    return checkpointed_df


def spill(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet. Intended for row-level data, as later scans get pruning and predicate pushdown."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)
