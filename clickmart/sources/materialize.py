"""Derived tables that many jobs read, built once per version of their inputs and code.

The per-user experiment mart feeds some twenty readouts and the retention mart several
KPIs. Rebuilding them for every job would rescan the events each time; instead the table is
written once under the shared folder, keyed by a fingerprint of its input files (path, size,
modification time, via the Hadoop FileSystem API so any cluster store works) and of the
source of the modules that compute it. A changed input or changed code gives a new key,
so a stored copy is never stale.
"""

from __future__ import annotations

import hashlib
import inspect
import os
import uuid
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from clickmart.sources.storage import matching_paths, shared_root


def _file_status(spark: SparkSession, path: str) -> str:
    """Path, size and modification time of every file of a table."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return f"{path}:missing"
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return "\n".join([path, *sorted(found)])


def fingerprint(spark: SparkSession, inputs: Sequence[str], modules: Sequence[ModuleType]) -> str:
    """A key that changes when any input file or any of the computing modules changes."""
    h = hashlib.sha256()
    for path in inputs:
        h.update(_file_status(spark, path).encode())
    for module in modules:
        h.update(inspect.getsource(module).encode())
    return h.hexdigest()[:24]


def materialized(spark: SparkSession, name: str, inputs: Sequence[str], modules: Sequence[ModuleType],
                 build: Callable[[], DataFrame], sort_by: Sequence[str] = ()) -> DataFrame:
    """The stored copy of ``name`` for these inputs and code, built and written if absent."""
    target = os.path.join(shared_root(spark), "clickmart", "materialized", name, fingerprint(spark, inputs, modules))
    versions = os.path.join(target, "*", "_SUCCESS")
    if not matching_paths(spark, versions):
        df = build()
        # Each builder writes a folder of its own, which counts once it is complete: none
        # disturbs the readers of another's.
        (df.orderBy(*sort_by) if sort_by else df).write.parquet(os.path.join(target, uuid.uuid4().hex))
    return spark.read.parquet(os.path.dirname(matching_paths(spark, versions)[0][0]))
