"""Spark session defaults and the shared work folder.

Jobs that persist intermediate tables (stage tables, models, streaming
checkpoints) write below ``spark.checkpoint.dir``, the shared folder a cluster
names for lineage cuts. On a local master with no such setting a fresh
temporary folder is taken instead, so tests and laptops work without setup.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Version of the layout of persisted tables, models and stream state; a new
# version starts from empty folders instead of resuming incompatible state.
LAYOUT_VERSION = "6"
LOOKUP_ROWS = 300_000


def build_session(master: str = "local[*]", app_name: str = "ridegrid",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs expect.

    Adaptive execution stays on so that shuffles coalesce, skewed joins split
    and small join sides turn into broadcasts at run time from measured sizes.
    Without ``shuffle_partitions`` a local session takes 8; a cluster keeps its
    own setting.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    extra = dict(extra or {})
    extra.setdefault("spark.driver.memory", "8g")
    for key, value in extra.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a fresh temporary one on a local master only."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster")
        path = tempfile.mkdtemp(prefix="ridegrid-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, *parts: str, key: str | None = None) -> str:
    """A folder below the shared checkpoint folder, optionally namespaced by ``key``.

    ``key`` (typically the input folder) keeps the outputs of different inputs
    apart, so a rerun on the same input replaces its own previous tables.
    """
    base = shared_dir(spark) + f"/ridegrid-{LAYOUT_VERSION}"
    if key is not None:
        base += "/" + hashlib.sha1(key.encode()).hexdigest()[:12]
    path = "/".join([base, *parts])
    if path.startswith("/") and not path.startswith("//"):
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df):
    """Cut the lineage of ``df``: write it as Parquet in the shared folder and read it back.

    Used where a plan would otherwise grow with every step (a table reused by
    several later joins). The files survive the loss of executors, later steps read
    only the columns they need, and Spark knows how large the table is.
    """
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup_table(table):
    """``table``, written once, to be joined with many rows: sent to every task unless
    it is large, so that those rows need no shuffle."""
    table = materialize(table)
    return F.broadcast(table) if table.count() <= LOOKUP_ROWS else table


def tasks_at_once(spark: SparkSession) -> int:
    """How many tasks a barrier stage may have; 1 where executors come and go, as Spark allows no such stage there."""
    if spark.sparkContext.getConf().get("spark.dynamicAllocation.enabled", "false") == "true":
        return 1
    context = spark.sparkContext._jsc.sc()
    return context.maxNumConcurrentTasks(context.resourceProfileManager().defaultResourceProfile())


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python worker processes.

    Jobs with pandas UDFs send functions that refer to package modules; the
    package is zipped once per application and added with ``addPyFile``, which
    distributes it to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import ridegrid
    pkg_dir = os.path.dirname(os.path.abspath(ridegrid.__file__))
    out = tempfile.mkdtemp(prefix="ridegrid-pyfiles-")
    archive = shutil.make_archive(os.path.join(out, "ridegrid"), "zip", os.path.dirname(pkg_dir), "ridegrid")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
