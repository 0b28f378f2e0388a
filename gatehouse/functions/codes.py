"""Short upper-case hexadecimal codes that are unique within a table.

Codes are drawn from a salted SHA-256 of the row key and an attempt number, so
a replay draws the same codes. Rows whose draw collides with a taken code, or
with another row's draw, draw again with the next attempt number until no
collision remains. Each round writes its result to the shared folder, so the
lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.plans.runtime import materialize


def draw_code(key: Column, salt: str, attempt: int, length: int) -> Column:
    """Upper-case hex code of ``length`` characters for ``key`` at ``attempt``."""
    digest = F.sha2(F.concat_ws("|", F.lit(salt), key.cast("string"), F.lit(str(attempt))), 256)
    return F.upper(F.substring(digest, 1, length))


def assign_unique_codes(
    rows: DataFrame,
    key: str,
    taken: DataFrame,
    length: int = 6,
    salt: str = "gatehouse",
    max_rounds: int = 64,
) -> DataFrame:
    """Give every ``key`` of ``rows`` a code that is in no row of ``taken`` and unused by others.

    ``taken`` has one column ``code``. Returns ``(key, code)``, one row per distinct key.
    """
    taken = taken.select("code").where(F.col("code").isNotNull()).distinct()
    pending = materialize(rows.select(key).distinct(), "codes")
    assigned = None
    for attempt in range(max_rounds):
        drawn = pending.withColumn("code", draw_code(F.col(key), salt, attempt, length))
        used = taken if assigned is None else taken.unionByName(assigned.select("code"))
        fresh = drawn.join(used, "code", "left_anti")
        # A code drawn by several keys goes to the smallest key; the others retry.
        winners = fresh.groupBy("code").agg(F.min(key).alias(key)).select(key, "code")
        winners = materialize(winners, "codes")
        assigned = winners if assigned is None else materialize(
            assigned.unionByName(winners), "codes")
        pending = materialize(pending.join(winners.select(key), key, "left_anti"), "codes")
        if pending.limit(1).count() == 0:
            return assigned
    raise RuntimeError(f"could not draw unique codes within {max_rounds} rounds")
