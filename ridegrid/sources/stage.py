"""Writing and reading stage and result tables.

Each write replaces the previous contents of its folder, so a rerun of a job
gives the same table. Reading the written table back also cuts the lineage of
a long plan.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from ridegrid.sources.commits import newest, publish


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "parquet":
        w.parquet(path)
    elif fmt == "csv":
        w.option("header", True).csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def read_versioned(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of a table kept by ``merge_by_keys`` (None if none yet)."""
    v = newest(spark, root)
    return None if v is None else spark.read.parquet(f"{root}/{v}")


def merge_by_keys(spark: SparkSession, root: str, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert ``batch`` into the table at ``root``: rows of the current version
    whose keys occur in the batch are replaced, the rest kept.

    The result is written as a new version folder and only then committed, so
    readers see either the old or the new table, and merging
    the same batch again leaves one row per key.
    """
    batch = batch.dropDuplicates(keys)
    old = read_versioned(spark, root)
    merged = batch if old is None else old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    version = f"v{int(time.time() * 1000)}"
    merged.write.mode("overwrite").parquet(f"{root}/{version}")
    publish(spark, root, version)
    return spark.read.parquet(f"{root}/{version}")
