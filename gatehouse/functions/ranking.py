"""Positions in a total order, computed without funnelling rows through one task.

A window with ``orderBy`` but no ``partitionBy`` runs in a single task, and a
window partitioned by a hot key puts that whole key into one task. These helpers
range-partition the rows instead, number them inside each range, and add the
size of all earlier ranges, like ``zipWithIndex`` on a sorted RDD.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.plans.runtime import materialize

_PART = "__gh_part"
_MID = "__gh_mid"
_OFF = "__gh_off"


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the position
    to be deterministic. The result is range-partitioned and sorted by ``order``.
    """
    # Materialised once: the sizes and the rows must come from the same ranges,
    # and the written copy (in the shared folder) survives the loss of an executor.
    ordered = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id()),
        "ranked",
    )
    # One row per range partition: its size and the number of rows before it.
    # The table is bounded by the partition count, so broadcasting it is safe.
    sizes = ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias("__gh_n"))
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("__gh_n").over(
                Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFF),
    )
    local = F.col(_MID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col(_OFF) + local + F.lit(1))
        .drop(_PART, _MID, _OFF)
    )


def group_rank(
    df: DataFrame, group: list[str], order: list[Column], name: str = "position"
) -> DataFrame:
    """Add ``name``: 1-based position of each row within its group, by ``order``.

    Rows are numbered in the global order (group, order) and each group's first
    number is subtracted. The per-group minimum is a partial aggregate, so a hot
    group never lands in a single task.
    """
    ranked = global_rank(df, [F.col(g) for g in group] + order, "__gh_rank")
    keys = [f"__gh_g{i}" for i in range(len(group))]
    starts = ranked.groupBy(*[F.col(g).alias(k) for g, k in zip(group, keys)]).agg(
        F.min("__gh_rank").alias("__gh_start"))
    return (
        ranked.join(starts, [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)])
        .withColumn(name, F.col("__gh_rank") - F.col("__gh_start") + F.lit(1))
        .drop("__gh_rank", "__gh_start", *keys)
    )


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    name: str = "position") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered from 1.

    ``row_number() <= k`` is planned with a group limit on both sides of the
    shuffle, so each task keeps at most ``k`` rows per group before exchanging.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def previous_in_group(df: DataFrame, group: list[str], order: list[Column], value: str,
                      name: str) -> DataFrame:
    """Add ``name``: ``value`` of the row before each row in its group, by ``order``.

    Rows are numbered with ``group_rank`` and joined to their predecessor on
    (group, position), a key that spreads even a hot group across tasks.
    """
    ranked = group_rank(df, group, order, "__gh_pos")
    keys = [f"__gh_p{i}" for i in range(len(group))]
    before = ranked.select(*[F.col(g).alias(k) for g, k in zip(group, keys)],
                           (F.col("__gh_pos") + 1).alias("__gh_next"),
                           F.col(value).alias(name))
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)]
    cond.append(F.col("__gh_pos") == F.col("__gh_next"))
    return ranked.join(before, cond, "left").drop("__gh_pos", "__gh_next", *keys)
