"""Raw feeds delivered as CSV files inside zip archives.

``ZippedCsv`` is a Spark data source: it lists the members of all archives and
makes each one a partition of its own, so one large archive is read by many
tasks. A task opens its archive at the member it needs and parses that member in
chunks, which bounds its memory whatever the member's size. Archives are opened
through Arrow's file systems, on local, HDFS and object storage alike.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ridegrid.session import ship_package
from ridegrid.sources.feeds import SCHEMAS

CHUNK_ROWS = 50_000


def open_storage(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    return pafs.FileSystem.from_uri(path) if ":/" in path else (pafs.LocalFileSystem(), path)


@dataclass
class Member(InputPartition):
    """One file inside an archive."""

    archive: str
    name: str


class ZippedCsvReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict):
        self.columns = schema.names
        self.path = options["path"]
        self.suffix = options.get("membersuffix", ".csv")

    def partitions(self) -> list[Member]:
        storage, root = open_storage(self.path)
        if storage.get_file_info(root).type == pafs.FileType.File:
            archives = [root]
        else:
            found = storage.get_file_info(pafs.FileSelector(root, recursive=True))
            archives = sorted(f.path for f in found if f.is_file and f.path.lower().endswith(".zip"))
        members = []
        for archive in archives:
            with storage.open_input_file(archive) as file, zipfile.ZipFile(file) as z:
                members += [Member(archive, n) for n in sorted(z.namelist()) if n.lower().endswith(self.suffix)]
        # Spark asks for one partition at least
        return members or [Member("", "")]

    def read(self, partition: Member) -> Iterator[pa.RecordBatch]:
        if not partition.archive:
            return
        schema = pa.schema([(c, pa.string()) for c in self.columns])
        storage, _ = open_storage(self.path)
        with storage.open_input_file(partition.archive) as file, zipfile.ZipFile(file) as z, \
                z.open(partition.name) as text:
            if not z.getinfo(partition.name).file_size:
                return
            for chunk in pd.read_csv(text, dtype=str, keep_default_na=False, na_values=[""], chunksize=CHUNK_ROWS):
                held = {c.strip().lower(): c for c in reversed(chunk.columns)}
                columns = [pa.array(chunk[held[c.lower()]], pa.string(), from_pandas=True) if c.lower() in held
                           else pa.nulls(len(chunk), pa.string()) for c in self.columns]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)


class ZippedCsv(DataSource):
    """``spark.read.format("zipped_csv")``: all CSV members of an archive, or of every archive below a folder.

    The schema must be given and hold text columns only. They are matched with the header of
    each member by name, in any case; columns that a member lacks are null.
    """

    @classmethod
    def name(cls) -> str:
        return "zipped_csv"

    def reader(self, schema: T.StructType) -> ZippedCsvReader:
        return ZippedCsvReader(schema, self.options)


def read_zipped_csv(spark: SparkSession, path: str, name: str, member_suffix: str = ".csv") -> DataFrame:
    """Rows of every ``*.csv`` member of the zip archives at ``path``, as feed ``name``.

    An empty member or a folder without archives gives no rows.
    """
    ship_package(spark)
    spark.dataSource.register(ZippedCsv)
    fields = SCHEMAS[name].fields
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
    raw = spark.read.format("zipped_csv").schema(text).option("memberSuffix", member_suffix).load(path)
    return raw.select([F.col(f.name).try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType()
                       else F.col(f.name) for f in fields])
