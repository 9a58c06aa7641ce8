"""Global row numbers and neighbours without putting all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.sources.storage import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above and the row below


def with_row_number(rows: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """``rows`` with a gapless bigint from 0 in ascending order of ``order`` (NULLs first).

    Rows are range-partitioned and sorted, numbered inside their partition and shifted by the
    sizes of the partitions before; only one row per partition is ever gathered. The numbered
    rows are checkpointed so that a lost executor can't renumber them. Pass narrow rows. Rows
    equal in all of ``order`` get adjacent numbers in any order; an empty input stays empty.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # Finding the ranges reads all rows once more; checkpointed, they aren't computed again.
    placed = (rows.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_place", _ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift")))
    own = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (placed.withColumn("_part", part).join(F.broadcast(shifts), "_part")
            .select(*rows.columns, (own + F.col("_shift")).alias(name)))


def range_starts(rows: DataFrame, key: str, ranges: int) -> list:
    """The least key of each of up to ``ranges`` ranges that split the rows about evenly."""
    starts = (rows.select(key).repartitionByRange(ranges, key)
              .groupBy(F.spark_partition_id().alias("part")).agg(F.min(key).alias("start")).collect())
    return sorted(r["start"] for r in starts if r["start"] is not None)


def range_of(key: str, starts: list) -> Column:
    """The index of the last of the sorted ``starts`` that is at most ``key`` (0 if none is)."""
    if not starts:
        return F.lit(0)
    steps = [1 << k for k in reversed(range(len(starts).bit_length()))]
    bounds = F.array(*[F.lit(s) for s in starts])
    found = F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda at, step: F.when((at + step <= len(starts))
                                & (F.get(bounds, at + step - 1) <= F.col(key)), at + step).otherwise(at))
    return F.greatest(found - 1, F.lit(0))


def with_next_row(rows: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """``rows`` with columns of the row that follows in ascending order of ``key``; the first
    row follows the last. ``columns`` maps their new names to the names they have there.

    Rows are split into ranges of keys, two for each shuffle partition, and the first row of a
    range also visits the range before, so a single shuffle suffices. Keys should be unique.
    """
    ranges = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = range_starts(rows, key, ranges)
    count = max(len(starts), 1)
    placed = rows.withColumn("_range", range_of(key, starts))
    first = F.coalesce(F.get(F.array(*[F.lit(s) for s in starts]), F.col("_range")) == F.col(key), F.lit(False)) if starts else F.lit(False)
    stay = F.struct(F.col("_range").alias("range"), F.lit(False).alias("visits"))
    visit = F.struct(F.pmod(F.col("_range") - 1, F.lit(count)).alias("range"), F.lit(True).alias("visits"))
    placed = (placed.withColumn("_at", F.explode(F.when(first, F.array(stay, visit)).otherwise(F.array(stay))))
              .withColumns({"_range": F.col("_at.range"), "_visits": F.col("_at.visits")}).drop("_at"))
    window = Window.partitionBy("_range").orderBy("_visits", key)
    return (placed.withColumns({new: F.lead(old).over(window) for new, old in columns.items()})
            .where(~F.col("_visits")).drop("_range", "_visits"))
