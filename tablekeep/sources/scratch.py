"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tablekeep.sources.folders import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LOCK = threading.Lock()
_settings_to_restore: dict[SparkSession, list[str]] = {}


class UniqueFolder(Folder):
    """A uniquely named folder. This is the only folder type that supports deletion."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[1]

    def remove(self) -> None:
        """Delete the folder and everything this run wrote to it."""
        file_system, path = self.hadoop_path()
        file_system.delete(path, True)


def create_scratch_folder(spark: SparkSession, prefix: str) -> UniqueFolder:
    """A new folder below `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder that lasts as long as the process.
    A cluster does not, because its executors would each see a different one.
    """
    root = _scratch_root(spark)
    if root is None:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return UniqueFolder(root, prefix)


def is_scratch(folder: Folder) -> bool:
    """Return whether `folder` is under the session's scratch root, as dry-run tables are."""
    root = _scratch_root(folder.spark)
    return root is not None and folder.absolute().path.startswith(
        f"{root.absolute().path}/"
    )


def _scratch_root(spark: SparkSession) -> Folder | None:
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir and sc.master.partition("[")[0] == "local":
        with _LOCK:
            base_dir = f"file://{_local_temp_dir().name}"
    return Folder(spark, base_dir) / "tablekeep" if base_dir else None


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tablekeep-", ignore_cleanup_errors=True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` and read it back, so it is computed once and has accurate size statistics."""
    return _write_and_read(df, create_scratch_folder(df.sparkSession, "rows"))


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute aggregate `metrics` in the same pass."""
    df, observation = observed(df, **metrics)
    return materialize(df), observation.get


@contextmanager
def temporarily(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` and delete its files when the `with` block exits."""
    folder = create_scratch_folder(df.sparkSession, "rows")
    try:
        yield _write_and_read(df, folder)
    finally:
        folder.remove()


class CheckpointScope:
    """Context manager that tracks a long computation's checkpoints and deletes them on exit.

    Each checkpoint truncates the lineage, and its shuffle files are freed as soon as it is written.
    A loop therefore only needs disk space for its largest iteration. Checkpoint an aggregate before
    joining it back to its input: only then can adaptive query execution split a skewed join key.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, UniqueFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def write(self, df: DataFrame) -> DataFrame:
        """Checkpoint `df` to Parquet and read it back."""
        spark = df.sparkSession
        folder = create_scratch_folder(df.sparkSession, "step")
        with _shuffle_cleanup_enabled(spark):
            df.write.parquet(folder.path, compression="zstd")
        checkpoint_df = spark.read.schema(df.schema).parquet(folder.path)
        self._folders[checkpoint_df] = folder
        return checkpoint_df

    def write_with(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint `df` and compute aggregate `metrics` in the same pass."""
        df, observation = observed(df, **metrics)
        return self.write(df), observation.get

    def result(self, df: DataFrame) -> DataFrame:
        """Checkpoint `df` if needed and retain its files after the scope exits."""
        checkpoint_df = df if df in self._folders else self.write(df)
        del self._folders[checkpoint_df]
        return checkpoint_df

    def release(self, *checkpoints: DataFrame) -> None:
        """Delete checkpoints that are no longer needed."""
        for df in checkpoints:
            self._folders.pop(df).remove()


def observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate `metrics` to be collected by the next action on the returned DataFrame.

    Attach them after the last shuffle. Otherwise Spark double-counts tasks that are retried,
    for example after executor loss.
    """
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *metric_exprs), observation


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, until the last thread exits this context."""
    with _LOCK:
        previous_values = _settings_to_restore.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        with _LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_values.pop())
            if not previous_values:
                del _settings_to_restore[spark]


def _write_and_read(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
