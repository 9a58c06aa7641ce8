"""Table sources and sinks: declared-schema scans, full refresh, append, views, previews."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.schemas import TABLES


def scan_source(spark: SparkSession, source: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table by path (Parquet) or by catalog name, with a declared schema.

    A declared schema skips inference and fixes column order and types, so that a
    landed file with a different physical order still reads the same way.
    """
    if os.sep in source or source.endswith(".parquet") or "://" in source:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(source)
    df = spark.table(source)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the clickstream tables stored as ``<base_dir>/<name>.parquet``."""
    return scan_source(spark, os.path.join(base_dir, f"{name}.parquet"), TABLES.get(name))


def with_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Attach comments to the columns of ``df`` that have one; Parquet files keep them."""
    return df.select(*[F.col(c).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(c)
                       for c in df.columns])


def replace_table(df: DataFrame, target: str, sort_by: Sequence[str] = (),
                  partition_by: Sequence[str] = (), name: str | None = None) -> DataFrame:
    """Full refresh: replace the table at ``target`` and return it read back.

    Rows are range-partitioned by the sort key (or clustered by the partition columns) and
    sorted within each file, so readers get min/max statistics that skip row groups.
    """
    out = df
    if partition_by:
        out = out.repartition(*partition_by)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
    elif sort_by:
        out = out.orderBy(*sort_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    back = df.sparkSession.read.parquet(target).select(*df.columns)
    if name:
        define_view(back, name)
    return back


def append_batch(df: DataFrame, target: str, schema: T.StructType,
                 partition_by: Sequence[str] = ()) -> None:
    """Append rows in the table's declared column order and types."""
    out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame by name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def ordered_preview(df: DataFrame, order_by: Sequence[str], n: int | None = None) -> DataFrame:
    """Sort a mart by its key and optionally keep the first ``n`` rows (a top-n report)."""
    out = df.orderBy(*order_by)
    return out.limit(n) if n is not None else out


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Bag union of batches by column name."""
    first, *rest = dfs
    for other in rest:
        first = first.unionByName(other)
    return first
