"""Where jobs write their tables, checkpoints and stream state.

Everything goes under the shared folder named by the session's ``spark.checkpoint.dir``
(or ``clickmart.output.dir`` when set), so that any executor can read what another wrote and
a lost executor never takes a table with it. Only a local-mode session without either
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    for key in ("clickmart.output.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir (or clickmart.output.dir) to a folder shared by the cluster"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOT:
        _LOCAL_ROOT[app] = tempfile.mkdtemp(prefix="clickmart-")
    return _LOCAL_ROOT[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point reliable checkpoints at the shared folder if the context has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "rdd-checkpoints"))


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's copy of the table ``name``."""
    return os.path.join(shared_root(spark), "clickmart", name, uuid.uuid4().hex)


def lasting_path(spark: SparkSession, name: str, source: str) -> str:
    """The folder that always belongs to the job ``name`` over the input folder ``source``, so
    that a later run goes on where an earlier one stopped."""
    return os.path.join(shared_root(spark), "clickmart", name, hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16])


def matching_paths(spark: SparkSession, pattern: str) -> list[tuple[str, bool]]:
    """The paths that match a glob pattern in any store Spark reads, each with whether it is a
    folder, in order of name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted((x.getPath().toString(), x.isDirectory()) for x in found or [])


def new_version_path(spark: SparkSession, name: str) -> str:
    """Where the next version of the stored table ``name`` is written. It becomes the current
    one in a single step, when its write commits; readers of earlier ones aren't disturbed."""
    return os.path.join(shared_root(spark), "clickmart", "tables", name, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def stored_table(spark: SparkSession, name: str):
    """The current version of a stored table, from this or any earlier session."""
    done = matching_paths(spark, os.path.join(shared_root(spark), "clickmart", "tables", name, "*", "_SUCCESS"))
    if not done:
        raise FileNotFoundError(f"no table named {name} has been stored")
    return spark.read.parquet(os.path.dirname(done[-1][0]))
