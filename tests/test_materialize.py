"""Materialized derived tables are reused for unchanged inputs and rebuilt when they change."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from clickmart.operators import marts
from clickmart.sources.materialize import fingerprint, materialized


def test_reuse_and_rebuild(spark):
    folder = tempfile.mkdtemp(prefix="clickmart-inputs-")
    src = os.path.join(folder, "numbers.parquet")
    spark.range(10).write.parquet(src)
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(src).agg(F.sum("id").alias("total"))

    first = materialized(spark, "numbers_total", [src], [marts], build).collect()
    again = materialized(spark, "numbers_total", [src], [marts], build).collect()
    assert first == again and first[0].total == 45 and len(calls) == 1
    key = fingerprint(spark, [src], [marts])
    time.sleep(1.1)
    spark.range(20).write.mode("overwrite").parquet(src)
    assert fingerprint(spark, [src], [marts]) != key
    changed = materialized(spark, "numbers_total", [src], [marts], build).collect()
    assert changed[0].total == 190 and len(calls) == 2


def test_rewritten_file_of_equal_size_inside_a_partition(spark, tmp_path):
    source = f"{tmp_path}/numbers.parquet"
    spark.range(10).withColumn("part", F.lit(1)).write.partitionBy("part").parquet(source)
    key = fingerprint(spark, [source], [marts])
    file = next((tmp_path / "numbers.parquet" / "part=1").glob("*.parquet"))
    data = file.read_bytes()
    time.sleep(0.05)
    file.write_bytes(data[:100] + bytes([data[100] ^ 1]) + data[101:])
    assert fingerprint(spark, [source], [marts]) != key


def test_stored_tables_are_replaced_in_one_step(spark):
    from clickmart.plans.common import write_named
    from clickmart.sources.storage import stored_table

    first = write_named(spark.range(3).withColumnRenamed("id", "n_clicks"), "numbers_by_name")
    write_named(spark.range(5).withColumnRenamed("id", "n_clicks"), "numbers_by_name")
    assert first.count() == 3 and stored_table(spark, "numbers_by_name").count() == 5
    assert stored_table(spark.newSession(), "numbers_by_name").schema["n_clicks"].metadata["comment"]
