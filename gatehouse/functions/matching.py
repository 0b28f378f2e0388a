"""First-come matching of claims to items, computed in set-based rounds.

Claims are processed in time order and each takes its most preferred eligible
item not yet taken (a scan takes the smallest-id valid pass; a login takes the
newest live invite). When every claim ranks the items of its group in the same
order, the item ranked i-th goes to the earliest eligible claim that no item
ranked before it took. So round i settles the i-th item of every group at once
with a per-item minimum (a partial aggregate, safe on hot groups). The number of
rounds is the largest number of items sharing a group (a handful: codes that
collide, an address invited again).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.plans.runtime import materialize


def match_in_rounds(eligible: DataFrame, group: list[str], item: str, item_order: list[Column],
                    claim: str, claim_order: Column,
                    item_columns: tuple[str, ...] = ()) -> DataFrame:
    """``(claim, item)`` pairs of the first-come matching.

    ``eligible`` holds one row per claim and item the claim may take, with the
    group columns, the claim's order key ``claim_order`` and the
    ``item_columns`` that ``item_order`` reads.
    """
    spark = eligible.sparkSession
    items = eligible.select(*group, item, *item_columns).distinct()
    ranked_items = items.withColumn(
        "__item_rank", F.row_number().over(Window.partitionBy(*group).orderBy(*item_order)))
    pairs = (eligible.select(claim, item, claim_order.alias("__claim_order"))
             .join(ranked_items.select(item, "__item_rank"), item))
    pairs = materialize(pairs, "matching")
    rounds = pairs.agg(F.max("__item_rank")).collect()[0][0] or 0
    taken = None
    for i in range(1, rounds + 1):
        open_pairs = pairs.where(F.col("__item_rank") == i)
        if taken is not None:
            open_pairs = open_pairs.join(taken.select(claim), claim, "left_anti")
        winners = (open_pairs.groupBy(item)
                   .agg(F.min_by(claim, "__claim_order").alias(claim))
                   .select(claim, item))
        taken = winners if taken is None else taken.unionByName(winners)
        taken = materialize(taken, "matching")
    if taken is None:
        return spark.createDataFrame([], eligible.select(claim, item).schema)
    return taken
