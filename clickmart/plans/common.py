"""Shared loading and writing for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.schemas import COLUMN_COMMENTS
from clickmart.sources.storage import new_version_path
from clickmart.sources.tables import read_table, replace_table, with_comments


class Tables:
    """The clickstream tables of one folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def write_named(df: DataFrame, name: str, sort_by=(), partition_by=()) -> DataFrame:
    """Replace the stored table ``name``, with its column comments, expose it by name and
    return it read back. Later sessions read it with ``stored_table``."""
    path = new_version_path(df.sparkSession, name)
    return replace_table(with_comments(df, COLUMN_COMMENTS), path, sort_by=sort_by, partition_by=partition_by, name=name)
