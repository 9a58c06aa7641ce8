"""Small join sides: the experiment registry and the grids derived from it.

The registry holds one row per experiment, so it is broadcast to every task. Its size is
checked first against the optimizer's size estimate (no job is run); a side larger than
the limit gets no hint and adaptive execution chooses the join from its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a side only while its estimated size is at most this many bytes.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan, from file sizes and row counts where known."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` if its estimated size is at most ``max_bytes``, else ``df`` unchanged."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def with_quantiles(experiments: DataFrame) -> DataFrame:
    """The registry with the normal quantiles its tests need, as plain columns.

    ``_za`` = z at 1 - alpha/2 and ``_zb`` = z at power, computed once per experiment on the
    registry's rows so no later expression repeats the quantile's expression tree.
    """
    from clickmart.functions.stats import norm_ppf

    return experiments.select("*", norm_ppf("1.0 - alpha / 2").alias("_za"), norm_ppf("power").alias("_zb"))


def experiment_arms(experiments: DataFrame) -> DataFrame:
    """One row per (experiment_id, arm) with its position (0 = control) and planned weight."""
    return experiments.select(
        "experiment_id",
        F.posexplode(F.arrays_zip("arms", "weights")).alias("arm_pos", "aw"),
    ).select(
        "experiment_id",
        F.col("arm_pos").cast("int").alias("arm_pos"),
        F.col("aw.arms").alias("experiment_group"),
        F.col("aw.weights").alias("weight"),
    )
