"""Intermediate tables in the shared folder, and memory of tasks."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ridegrid.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder below the shared checkpoint folder that does not exist yet."""
    return f"{shared_dir(spark)}/text-stages/{uuid.uuid4().hex}-{name}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage of a table that several later steps read: it is computed
    once, keeps column pruning, and outlives lost executors. Every call takes a
    new folder, ``<spark.checkpoint.dir>/text-stages/<id>-<name>``, which can be
    expired once the job that made it has ended.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frugal(run: Callable[[Iterator], Iterator], forget: Callable[[], None] | None = None) -> Callable[[Iterator], Iterator]:
    """``run`` for ``mapInArrow``, giving memory back to the system when a task ends.

    Spark keeps Python workers for later tasks. What an idle one holds is missing
    elsewhere, so ``forget`` drops what ``run`` keeps between batches.
    """
    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            if forget:
                forget()
            pa.default_memory_pool().release_unused()
            # what Python and NumPy have freed stays with the process until the C library is asked for it
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return tidy
