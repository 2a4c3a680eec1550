"""Staging and checkpointing of intermediate results on shared storage, to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from heritor.sources.storage import Folder, OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_staged_in_scope: ContextVar[list[OwnFolder] | None] = ContextVar(
    "staged", default=None
)


def get_scratch_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of ``spark.checkpoint.dir``.

    Only a local session may omit the setting, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="heritor-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch folder."""
    return f"{get_scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


def temporary_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or the application ends."""
    folder = Folder(spark, get_scratch_folder(spark)).make_own("staged")
    scope_folders = _staged_in_scope.get()
    if scope_folders is None:
        folder.remove_at_exit()
    else:
        scope_folders.append(folder)
    return folder.path_of("table")


def stage(
    table: DataFrame, split_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Materialise a large table as Parquet and return a DataFrame that reads it back.

    Later passes benefit from column pruning, and from partition pruning on ``split_by``.
    """
    spark = table.sparkSession
    path = temporary_path(spark)
    table.write.partitionBy(*split_by).parquet(path, compression=compression)
    return spark.read.schema(table.schema).parquet(path)


def stage_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``job`` and delete the intermediate tables that it staged."""
    path = temporary_path(spark)
    with scratch_scope():
        result = job()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def checkpoint(table: DataFrame) -> DataFrame:
    """Checkpoint a table of aggregates to compute it once and truncate its lineage."""
    get_scratch_folder(table.sparkSession)
    return table.checkpoint()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables staged inside the block on exit; they cannot be read afterwards."""
    folders: list[OwnFolder] = []
    token = _staged_in_scope.set(folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in folders:
            folder.remove()
