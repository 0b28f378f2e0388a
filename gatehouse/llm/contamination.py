"""Finds benchmark items inside documents by the fingerprints of item-sized windows.

A window is a run of as many word shingles as some item has. Only windows that
share enough shingles with the benchmark to be similar to an item are looked at.
Their SimHash fingerprints are searched by blocks of bits: fingerprints within
``RADIUS`` differing bits differ in at most ``RADIUS // 10`` bits of one of ten
blocks, so a lookup of each block and its near values misses none of them. Similar
lists of shingles also share one of their first few in sorted order, which is part
of the lookup and keeps unrelated texts apart. Shingles, weighted by how often
they occur, then give the exact similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.text import shingles, terms
from gatehouse.plans.runtime import materialize

SIZE, SIMILARITY = 5, 0.8
#: Differing bits among 64. Windows at the least similarity differ in 10, give or take 3.
RADIUS = 19
#: Benchmark shingles up to this number are sent to all tasks (16 bytes each); more are joined by a shuffle.
SENT_SHINGLES = 2_000_000

#: Bits of each block. Ten blocks and 19 bits leave one differing bit in the nearest block.
BLOCKS = [range(k, 64, 10) for k in range(10)]


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint(hashes: Column) -> Column:
    """64-bit SimHash: bit by bit, what most of the hashes have."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
        return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("bigint"), b)).otherwise(F.lit(0).cast("bigint"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda x, b: x.bitwiseOR(bit(b)))


def blocks(mark: Column, near: bool) -> Column:
    """The parts of a fingerprint, each with its number; with ``near`` also all parts that differ in one bit."""
    return F.array(*[F.struct(F.lit(k).alias("block"), mark.bitwiseAND(F.lit(signed(sum(1 << b for b in bits))))
                              .bitwiseXOR(F.lit(signed(flip))).alias("bits"))
                     for k, bits in enumerate(BLOCKS) for flip in [0, *(1 << b for b in bits if near)]])


def common(a: Column, b: Column) -> Column:
    """Shingles that two lists share, counted as often as both have them."""
    often = lambda x, h: F.size(F.filter(x, lambda y: y == h))
    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(often(a, h), often(b, h)))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and ``first_word`` for each item that a document holds.

    Upper and lower case and punctuation make no difference. ``first_word`` counts
    from 0 and belongs to the most similar window. Items of fewer than five words
    and null or empty texts match nothing. Rows that share an id count as one
    document; those without an id are passed over.
    """
    items = benchmark.select("item_id", terms(F.col("text")).alias("w")).where(F.size("w") >= SIZE).select(
        "item_id", shingles(F.col("w"), SIZE).alias("item"))
    items = materialize(items.withColumns({"m": F.size("item"), "mark": fingerprint(F.col("item"))}), "items")
    known = items.select(F.explode("item").alias("h")).distinct()
    lengths = F.array(*[F.lit(r.m) for r in items.select("m").distinct().orderBy("m").collect()]).cast("array<int>")
    if known.count() <= SENT_SHINGLES:
        known = F.broadcast(known)

    # Places where a document has a shingle of the benchmark.
    hits = (docs.where("doc_id is not null").select("doc_id", F.posexplode(shingles(terms(F.col("text")), SIZE)).alias("at", "h"))
            .join(known, "h").groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("at", "h"))).alias("hits")))
    # Lists of m shingles that are similar enough have so many in common.
    least = lambda m: F.ceil(2 * m * similarity / (1 + similarity) - 1e-9).cast("int")
    enough = lambda m: F.filter(F.sequence(F.lit(0), F.size("hits") - 1), lambda i:
                                F.coalesce(F.get("hits", i + least(m) - 1).at < F.get("hits", i).at + m, F.lit(False)))
    window = lambda m, i: F.struct(m.alias("m"), F.get("hits", i).at.alias("at"), F.transform(
        F.filter(F.slice("hits", i + 1, m), lambda x: x.at < F.get("hits", i).at + m), lambda x: x.h).alias("held"))
    windows = hits.withColumn("m", F.explode(lengths))
    windows = windows.select("doc_id", F.explode(F.transform(enough(F.col("m")), lambda i: window(F.col("m"), i))).alias("w"))
    windows = materialize(windows.select("doc_id", "w.m", "w.at", "w.held", F.xxhash64("w.held").alias("content")), "windows")

    # Leaked passages repeat, so each distinct window is searched once.
    distinct = windows.groupBy("m", "content").agg(F.first("held").alias("held")).withColumn("mark", fingerprint(F.col("held")))
    distinct = materialize(distinct, "fingerprints")
    # The smallest shingle that both lists have is followed by all others they share.
    first = lambda held: F.array_distinct(F.slice(F.array_sort(held), 1, F.greatest(F.size(held) - least(F.col("m")) + 1, F.lit(0))))
    split = lambda x, held, near: (x.withColumn("h", F.explode(first(F.col(held)))).drop(held)
                                   .withColumn("b", F.explode(blocks(F.col("mark"), near))).select("*", "b.*").drop("b"))
    near = (split(distinct, "held", False).join(split(items, "item", True).withColumnRenamed("mark", "other"), ["m", "h", "block", "bits"])
            .where(F.bit_count(F.col("mark").bitwiseXOR(F.col("other"))) <= RADIUS).select("m", "content", "item_id").distinct())
    both = near.join(distinct.select("m", "content", "held"), ["m", "content"]).join(items.select("item_id", "item"), "item_id")
    shared = both.withColumn("n", common(F.col("held"), F.col("item")))
    alike = shared.withColumn("similarity", F.col("n") / (2 * F.col("m") - F.col("n"))).where(F.col("similarity") >= similarity)
    return (windows.select("doc_id", "m", "at", "content").join(alike.select("m", "content", "item_id", "similarity"), ["m", "content"])
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"),
                                              F.max_by("at", F.struct("similarity", -F.col("at"))).alias("first_word")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = find_benchmark_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
