"""Session settings and shared storage locations.

All time logic in the library is defined in UTC, so every entry point pins
the session time zone.  Jobs that persist intermediate tables or cut lineage
write under the folder named by ``spark.checkpoint.dir``, which on a cluster
is a shared file system.  Only a session with a local master may go without the
setting; it then gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Session settings that hold for what runs within the block."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _require_local_master(master: str) -> None:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set: on a cluster ({master}) intermediate data needs a folder "
            "that the driver and all executors share"
        )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir`` from the session (or the context's current
    checkpoint folder).  When neither is set, a session with a local master
    gets a private folder; on a cluster that would lose data, so it is an error.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        _require_local_master(spark.sparkContext.master)
        root = tempfile.mkdtemp(prefix="starmart-checkpoints-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    The path is not created; writers create it.  Each call returns a new path,
    so concurrent or repeated runs never share output.
    """
    base = checkpoint_root(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "starmart-work", f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A folder as from ``work_dir`` that is removed once the block has ended without an error.

    Nothing that is read after the block may depend on it.  After an error it stays, so
    that a complete new state in it is not lost.
    """
    path = work_dir(spark, name)
    yield path
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
