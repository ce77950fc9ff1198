"""Helpers for running this package's NumPy code in Spark's Python workers."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tablekeep.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, module in _iter_modules(files("tablekeep"), "tablekeep"):
            archive.writestr(name, module.read_bytes())
    folder = create_scratch_folder(spark, "tablekeep")
    folder.create_file(f"{folder.name}.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile((folder / f"{folder.name}.zip").absolute().path)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors, then apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def _iter_modules(package: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
