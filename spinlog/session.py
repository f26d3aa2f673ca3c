"""Session helpers: a tuned local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job in the package assumes: adaptive execution re-plans joins and partition counts
# from runtime sizes, splits skewed shuffle partitions, and never forces a broadcast of a side whose
# size it has not measured.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "spinlog", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Return a session with the package's recommended settings (used by tests and tools)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and published versions.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
    fresh folder of its own, which is then recorded in the session so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="spinlog-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work root, for one run of one job."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def ship_by_value(module_name: str) -> None:
    """Pickle the named module's functions by value, so Python workers need not import this package.

    Modules whose functions run inside Python workers (``mapInPandas``, grouped state) call this at
    import time; on a cluster that installs the package on executors it is simply redundant.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def materialize(df, purpose: str = "step"):
    """Write ``df`` once to a fresh Parquet folder under the work root and read it back.

    This cuts lineage like a reliable checkpoint but computes the input only once (a checkpoint of an
    unpersisted DataFrame runs its plan twice: once to count, once to save).
    """
    spark = df.sparkSession
    path = fresh_dir(spark, f"materialized/{purpose}")
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def small_broadcasts(spark: SparkSession, most: str = "256k") -> Iterator[None]:
    """Within it, only tables below ``most`` are broadcast; others are joined by a shuffle.

    Every broadcast table passes through Spark's driver. A job of many joins that run one after another, each just
    below the usual limit, would send it far more than any single join does. Sessions without broadcasts stay so.
    """
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    if usual != "-1":
        spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark runs no generated method that the JVM would leave uncompiled for its length.

    Rows with many computed columns, such as one for each tag, give a method of over 8000 bytes. HotSpot only
    interprets those, which takes about ten times as long; Spark then has a form made of shorter methods.
    """
    setting = "spark.sql.codegen.hugeMethodLimit"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "8000")
    try:
        yield
    finally:
        spark.conf.set(setting, usual)
