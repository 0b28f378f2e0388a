"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast by ``bounded_broadcast``.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows. A larger side is returned as it
    is and joins through a shuffle instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Rows that one task should form when events are paired with an audience.
PAIRS_PER_TASK = 2_000_000
# Members of a group's audience that are kept together by ``fan_out``.
MEMBERS_TOGETHER = 1_000


def pair_with_audience(events: DataFrame, audience: DataFrame,
                       max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every event paired with every member of a platform-wide audience.

    Used only where the result is by definition that product (for example,
    every super admin receives every emergency). The audience side is broadcast
    when its size check passes. The events are dealt over as many tasks as the
    product needs, since a few events can lie in one file and still reach millions.
    """
    members = audience.limit(max_rows + 1).count()
    if members > max_rows:
        return events.crossJoin(audience)
    tasks = -(-events.count() * members // PAIRS_PER_TASK) if members > 1 else 1
    return (events.repartition(tasks) if tasks > 1 else events).crossJoin(F.broadcast(audience))


def fan_out(events: DataFrame, audience: DataFrame, group: str) -> DataFrame:
    """Every event paired with every member of the audience of its ``group``.

    A large audience is split into parts and its events go to each part, so that
    the pairs of one busy group are formed by many tasks.
    """
    parts = audience.groupBy(group).agg(
        F.ceil(F.count(F.lit(1)) / MEMBERS_TOGETHER).cast("int").alias("__parts"))
    members = audience.join(parts, group).withColumn(
        "__part", F.pmod(F.xxhash64(*audience.columns), "__parts").cast("int")).drop("__parts")
    sent = events.join(parts, group).withColumn(
        "__part", F.explode(F.sequence(F.lit(0), F.col("__parts") - 1))).drop("__parts")
    # Joined by a shuffle at every size: a broadcast would leave all pairs to the tasks that read the files.
    return sent.join(members.hint("merge"), [group, "__part"]).drop("__part")
