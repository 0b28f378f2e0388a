"""Shards of nearly equal size that keep equal texts together.

Equal texts form one atomic group. Groups are laid out in the order of their
text's hash and cut into contiguous shards so that the largest shard is as small
as possible: the smallest feasible capacity is found by binary search, where a
greedy pass tells whether a capacity suffices.

The driver never holds all groups. It starts from the sizes of a few thousand
hash ranges and asks Spark for finer ranges only where a cut may fall, until
the capacity is exact.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.ranking import group_rank
from gatehouse.llm.text import whole
from gatehouse.plans.runtime import materialize

#: Bits of the hash that name a range at first, and bits added where it is refined.
FIRST_BITS, MORE_BITS = 12, 6
#: Bytes that a stored document takes besides its text.
OVERHEAD = 8


@dataclass(frozen=True)
class Span:
    """Neighbouring groups: the prefix of their hashes, its bits, their bytes, first and last hash."""

    prefix: int
    bits: int
    size: int
    first: int
    last: int

    @property
    def atomic(self) -> bool:
        return self.first == self.last


def cuts(sizes: list[int], capacity: int) -> list[int]:
    """Greedy shards: the index after the last item of each, every shard within ``capacity``."""
    ends = list(accumulate(sizes))
    at, out = 0, []
    while at < len(sizes):
        at = max(bisect_right(ends, (ends[at - 1] if at else 0) + capacity), at + 1)
        out.append(at)
    return out


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ``sizes``, kept in order, fit ``shards`` shards."""
    low, high = max([0, *sizes, -(-sum(sizes) // shards)]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if len(cuts(sizes, middle)) <= shards else (middle + 1, high)
    return low


def _spans(groups: DataFrame, bits: int, inside: list[Span] | None = None) -> list[Span]:
    prefix = lambda n: F.shiftright("atom", 64 - n)
    if inside is not None:
        groups = groups.where(prefix(inside[0].bits).isin([s.prefix for s in inside]))
    rows = groups.groupBy(prefix(bits).alias("p")).agg(
        F.sum("size").alias("size"), F.min("atom").alias("a"), F.max("atom").alias("b")).collect()
    return sorted((Span(r.p, bits, r["size"], r.a, r.b) for r in rows), key=lambda s: s.first)


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """First hash of every shard but the first, for groups (``atom``, ``size``)."""
    spans = _spans(groups, FIRST_BITS)
    while True:
        sizes = [s.size for s in spans]
        high = smallest_capacity(sizes, shards)
        low = max([-(-sum(sizes) // shards), *(s.size for s in spans if s.atomic)], default=0)
        ends = list(accumulate(sizes))
        # The n-th cut lies between the greedy one at the lower bound and n full shards.
        early = [ends[i - 1] for i in cuts(sizes, low)]
        near = [(early[n] if n < len(early) else ends[-1], (n + 1) * high) for n in range(shards - 1)]
        coarse = [s for s, end in zip(spans, ends) if not s.atomic
                  and any(end - s.size <= b and end >= a for a, b in near)]
        if low == high or not coarse:
            return [spans[i].first for i in cuts(sizes, high) if i < len(spans)]
        level = min(s.bits for s in coarse)
        again = [s for s in coarse if s.bits == level]
        finer = _spans(groups, min(64, level + MORE_BITS), again)
        spans = sorted([s for s in spans if s not in set(again)] + finer, key=lambda s: s.first)


def assign_shards(docs: DataFrame, shards: int = 24, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    Sizes are the text's UTF-8 bytes plus ``OVERHEAD``; null counts as the empty
    text. Equal texts share a shard, unless they alone outweigh an even share: such
    a group is dealt out by document id into small pieces that stay neighbours.
    Slots number a shard's rows from 0 without gaps. Fewer groups than shards leave
    shards empty, and an empty table gives no rows.
    """
    body = whole(F.col(text))
    rows = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + OVERHEAD).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("atom")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    # Fewer than ``shards`` groups can each hold more than an even share.
    large = (rows.groupBy("atom").agg(F.sum("size").alias("size"))
             .where(F.col("size") * shards > total).collect() if total else [])
    rows = rows.withColumn("atom", _dealt({r.atom: min(4096, 64 * r["size"] * shards // total + 1) for r in large}))
    starts = shard_starts(rows, shards) if total else []
    shard = sum((F.when(F.col("atom") >= s, 1).otherwise(0) for s in starts), F.lit(0))
    placed = rows.withColumn("shard", shard.cast("int"))
    ranked = group_rank(placed, ["shard"], [F.col("atom"), F.col("doc_id")], "slot")
    return ranked.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))


def _dealt(pieces: dict[int, int]) -> Column:
    """The hash that orders a row; a large group's last 12 bits number its pieces."""
    atom = F.col("atom")
    for key, n in pieces.items():
        piece = F.pmod(F.xxhash64("doc_id"), F.lit(n))
        atom = F.when(F.col("atom") == key, F.lit(key >> 12 << 12) + piece).otherwise(atom)
    return atom


def write_shards(docs: DataFrame, path: str, shards: int = 24) -> None:
    """Write ``docs`` to ``path`` in one folder per shard, each row with its slot."""
    placed = assign_shards(docs, shards).select("doc_id", "shard", "slot").dropDuplicates(["doc_id"])
    docs.drop("shard", "slot").join(placed, "doc_id").write.partitionBy("shard").parquet(path)
