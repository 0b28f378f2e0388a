"""Near duplicates by a chosen-path similarity join.

Two texts are linked if their sets of word shingles have a Jaccard similarity of
at least ``similarity``. Every set is sketched by minwise tokens. From the root
of a random tree, a document follows the branches of the few tokens that the
tree's hash selects from its sketch, so similar documents are likely to meet in
the same node and others are not. Nodes that are still large branch again. Small
nodes are compared exhaustively, and independent trees repeat the search until a
link at the threshold is missed about once in ten thousand times.

Links found on sketches are confirmed on the full shingle sets. Only classes of
linked documents are wanted, so a first pass confirms each document's best partner
in a node, which joins most of every class. The second tests all pairs of a node
that are still in different classes. Their number can grow with the square of a
node, so they are never written out: the sets come to the task that tests them, and
it returns only links that join classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.text import whole
from gatehouse.plans.runtime import materialize

#: Minwise tokens in a sketch, random trees, and levels at which nodes branch.
TOKENS, TREES, LEVELS = 64, 16, 3
#: Documents of a node that are compared with one another at once.
NODE = 64
#: Documents of a large node's block that meet as many others at once.
BLOCK = 2000
#: Sketches are compared at this much below the wanted similarity, 3.5 deviations of its estimate.
MARGIN = 0.175

#: Ids of candidate documents up to this number are sent to all tasks (8 bytes each); more are joined by a shuffle.
SENT_IDS = 5_000_000

ODD = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.random.default_rng(1).integers(1, 1 << 63, (2, TOKENS), np.uint64) | np.uint64(1)
#: A random value for each byte, and powers of an odd number with their inverses, for hashes of words.
BYTES = np.random.default_rng(2).integers(1, 1 << 63, 256, np.uint64)
BASE = 6364136223846793005
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values scrambled so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(31))) * ODD
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of a text, in order, whatever surrounds the word."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    power = np.cumprod(np.full(len(data), BASE, np.uint64))
    undo = np.cumprod(np.full(len(data), pow(BASE, -1, 1 << 64), np.uint64))
    total = np.append(np.uint64(0), np.cumsum(BYTES[data] * power, dtype=np.uint64))
    return mixed((total[end] - total[start]) * undo[start])


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size``-word shingles; ASCII letters count as lower case."""
    words = word_hashes(text.lower()) if text else np.empty(0, np.uint64)
    if len(words) == 0:
        return words
    runs = max(len(words) - size + 1, 1)
    out = np.zeros(runs, np.uint64)
    for k in range(min(size, len(words))):
        out = mixed(out * ODD + words[k:k + runs])
    return np.unique(out)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The least hashed shingle under each of ``TOKENS`` hash functions."""
    x = shingles.astype(np.uint32)
    return np.array([(x * a + b).min() for a, b in zip(*SEEDS.astype(np.uint32))], np.uint32)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, the set's size, a digest that equal sets share, and the sketch."""
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"]):
                s = shingle_set(text, size)
                digest = (int(s.sum(dtype=np.uint64)), int(mixed(s * ODD).sum(dtype=np.uint64)))
                rows.append((doc_id, len(s), "%016x%016x" % digest if len(s) else None,
                             sketch(s).tobytes() if len(s) else None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "tokens"])

    return _texts(docs).mapInPandas(make, "doc_id long, n_shingles long, digest string, tokens binary")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       whole(F.col("text")).cast("binary").alias("text"))


def branches(nodes: DataFrame, similarity: float) -> DataFrame:
    """The child nodes of each document (``node``, ``doc_id``, ``tokens``).

    A token is chosen with probability 1 / (similarity * TOKENS): a pair at the
    threshold shares one chosen token on average, and a less similar pair fewer.
    """
    limit = np.uint64(int((1 << 64) / (similarity * TOKENS)))
    place = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64) * ODD)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            tokens = np.frombuffer(b"".join(b["tokens"]), np.uint32).reshape(-1, TOKENS)
            at = b["node"].to_numpy(np.int64).view(np.uint64)[:, None]
            hashed = mixed(mixed(tokens.astype(np.uint64) + place) + at * ODD)
            row, _ = np.nonzero(hashed < limit)
            child = mixed(hashed[hashed < limit] + ODD).view(np.int64)
            yield pd.DataFrame({"node": child, "doc_id": b["doc_id"].to_numpy()[row]})

    return nodes.mapInPandas(choose, "node long, doc_id long")


def leaves(sets: DataFrame, similarity: float, trees: int) -> DataFrame:
    """Nodes (``node``, ``doc_id``, ``members``) that hold several documents and branch no further.

    Of those with the same documents one is kept. Nodes that branch on all stay, since
    each may end without a child and only independent trees make up for that. A node
    that is large at the last level holds near copies, which no token can part.
    """
    spark, found = sets.sparkSession, None
    roots = spark.range(1, trees + 1).select(F.xxhash64("id").alias("node"))
    # The roots are a few numbers, one per tree.
    level = sets.select("doc_id", "tokens").join(F.broadcast(roots))
    for depth in range(LEVELS):
        rows = materialize(branches(level, similarity), "nodes")
        sizes = rows.groupBy("node").agg(F.count("*").alias("members"),
                                         F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("who")).where("members > 1")
        leaf = F.lit(depth == LEVELS - 1) | (F.col("members") <= NODE)
        sizes = sizes.groupBy("members", "who", F.when(~leaf, F.col("node")).alias("apart")).agg(
            F.min("node").alias("node")).drop("who", "apart")
        kept = materialize(rows.join(sizes, "node"), "nodes")
        done = kept if depth == LEVELS - 1 else kept.where(F.col("members") <= NODE)
        found = done if found is None else found.unionByName(done)
        level = kept.where(F.col("members") > NODE).join(sets.select("doc_id", "tokens"), "doc_id")
    return found


def in_blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` with a ``block`` and whether a document is a ``head`` that the others of its block meet.

    Small nodes are one block of heads. Large ones have several blocks, each with the
    node's first ``NODE`` documents as heads.
    """
    large, blocks = F.col("members") > NODE, F.ceil(F.col("members") / 1000).cast("int")
    order = Window.partitionBy("node").orderBy(F.xxhash64("doc_id"), "doc_id")
    heads = (nodes.where(large).withColumn("place", F.row_number().over(order)).where(F.col("place") <= NODE)
             .drop("place").withColumns({"block": F.explode(F.sequence(F.lit(0), blocks - 1)), "head": F.lit(True)}))
    block = F.when(large, F.pmod(F.xxhash64("doc_id", "node"), blocks)).otherwise(0).cast("int")
    return nodes.withColumns({"block": block, "head": ~large}).union(heads)


def compare(rows: DataFrame, least: float) -> DataFrame:
    """Each document's best partner in a block, if their sketches agree on a share of ``least``, as ``a``, ``b``.

    In ``rows`` (``node``, ``block``, ``head``, ``doc_id``, ``tokens``) each document meets the
    heads of its block, the order of which is the same in all blocks. The first of the
    most similar is taken, so that the members of a large class choose the same few
    documents everywhere.
    """
    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for b in batches:
            b = b if held is None else pd.concat([held, b], ignore_index=True)
            key, head, doc = (b[c].to_numpy() for c in ("key", "head", "doc_id"))
            tokens = np.frombuffer(b"".join(b["tokens"]), np.uint32).reshape(-1, TOKENS)
            begins = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(b) else np.empty(0, np.int64)
            start = np.repeat(begins, np.diff(np.append(begins, len(b))))
            later, place = np.arange(0 if held is None else len(held), len(b)), 0
            most, partner = np.zeros(len(b)), np.zeros(len(b), np.int64)
            while len(later := later[(start[later] + place < later) & head[np.minimum(start[later] + place, len(b) - 1)]]):
                other = start[later] + place
                same = (tokens[later] == tokens[other]).mean(axis=1)
                better = (same >= least) & (same > most[later]) & (doc[later] != doc[other])
                most[later[better]], partner[later[better]] = same[better], other[better]
                place += 1
            a, c = doc[most > 0], doc[partner[most > 0]]
            yield pd.DataFrame({"a": np.minimum(a, c), "b": np.maximum(a, c)})
            if len(b):
                held = b[begins[-1]:][head[begins[-1]:]]

    keyed = rows.select(F.xxhash64("node", "block").alias("key"), "head", "doc_id", "tokens")
    ordered = keyed.repartition("key").sortWithinPartitions("key", F.desc("head"), F.xxhash64("doc_id"), "doc_id")
    return ordered.mapInPandas(pairs, "a long, b long").distinct()


def apart(nodes: DataFrame) -> DataFrame:
    """``nodes`` in blocks (``key``) in which all documents of a node with different ``component_id`` meet.

    Heads, which the others of their block meet, are the documents outside their node's
    largest class. A node of up to ``BLOCK`` documents is one block, and a larger one is
    dealt out in blocks of about so many heads and others. Nodes of one class are left out.
    """
    sizes = nodes.groupBy("node", "component_id").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("node").agg(F.max_by("component_id", F.struct("n", "component_id")).alias("main"),
                                        F.ceil(F.sum("n") / BLOCK).alias("parts"),
                                        (F.sum("n") - F.max("n")).alias("others")).where("others > 0")
    split = nodes.join(largest, "node").withColumns({
        "blocks": F.ceil(F.col("others") / BLOCK), "head": F.col("component_id") != F.col("main")})
    to = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    of = lambda n: F.pmod(F.xxhash64("doc_id", F.lit(n)), F.col(n))
    heads = split.where("head").withColumns({"b": of("blocks"), "p": to("parts")})
    # The heads of a single block meet one another there.
    rest = split.where("parts > 1 or not head").withColumns({"b": to("blocks"), "p": of("parts"), "head": F.lit(False)})
    return heads.union(rest).select(F.xxhash64("node", "b", "p").alias("key"), *nodes.columns, "head")


def by_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one block after another, from batches in the order of ``key``."""
    held = None
    for b in batches:
        b = b if held is None else pd.concat([held, b], ignore_index=True)
        key = b["key"].to_numpy()
        ends = np.flatnonzero(key[1:] != key[:-1]) + 1
        for start, end in zip(np.append(0, ends), ends):
            yield b.iloc[start:end]
        held = b.iloc[ends[-1]:] if len(ends) else b
    if held is not None and len(held):
        yield held


def undecided(nodes: DataFrame, least: float) -> DataFrame:
    """The documents of each node (``node``, ``doc_id``) whose sketch is similar to one of another class.

    Of nodes with the same such documents one is kept.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in by_block(batches):
            tokens = np.frombuffer(b"".join(b["tokens"]), np.uint32).reshape(-1, TOKENS)
            classes, found = b["component_id"].to_numpy(), np.zeros(len(b), bool)
            for h in np.flatnonzero(b["head"]):
                others = np.flatnonzero(classes != classes[h])
                similar = others[(tokens[others] == tokens[h]).mean(axis=1) >= least]
                found[similar] = True
                found[h] |= len(similar) > 0
            if found.any():
                yield b.loc[found, ["node", "doc_id"]]

    ordered = apart(nodes).repartition("key").sortWithinPartitions("key")
    rows = materialize(ordered.mapInPandas(find, "node long, doc_id long").distinct(), "undecided")
    who = rows.groupBy("node").agg(F.count("*").alias("members"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("who"))
    return rows.join(who.groupBy("members", "who").agg(F.min("node").alias("node")), "node").select("node", "doc_id")


def joining_links(nodes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that join the classes of each node, found on the full ``sets``.

    All pairs of different classes are tested, but classes that a link has joined count
    as one from then on, so a block returns fewer links than it has documents.
    """
    percent = round(100 * similarity)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in by_block(batches):
            doc, classes = b["doc_id"].to_numpy(), b["component_id"].to_numpy().copy()
            size = b["shingles"].map(len).to_numpy()
            start = np.cumsum(size) - size
            distinct, place = np.unique(np.concatenate(b["shingles"].to_list()), return_inverse=True)
            held, out = np.zeros(len(distinct), bool), []
            for h in np.flatnonzero(b["head"]):
                mine = place[start[h]:start[h] + size[h]]
                held[mine] = True
                both = np.add.reduceat(held[place], start, dtype=np.int64)
                held[mine] = False
                linked = (100 * both >= percent * (size + size[h] - both)) & (classes != classes[h])
                joined, first = np.unique(classes[linked], return_index=True)
                out += [(doc[h], other) for other in doc[linked][first]]
                classes[np.isin(classes, joined)] = classes[h]
            if out:
                yield pd.DataFrame(out, columns=["a", "b"])

    rows = apart(nodes).select("key", "head", "doc_id", "component_id").join(sets, "doc_id")
    return rows.repartition("key").sortWithinPartitions("key").mapInPandas(find, "a long, b long").distinct()


def full_sets(ids: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and all ``shingles`` of the documents whose ``doc_id`` is in ``ids``."""
    wanted = materialize(ids.select("doc_id").distinct(), "candidates")
    if wanted.count() <= SENT_IDS:
        wanted = F.broadcast(wanted)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for part in (b[i:i + 500] for i in range(0, len(b), 500)):
                yield pd.DataFrame({"doc_id": part["doc_id"], "shingles": [shingle_set(t, size).view(np.int64) for t in part["text"]]})

    return materialize(_texts(docs).join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                       .mapInPandas(sets, "doc_id long, shingles array<long>"), "shingles")


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    percent = round(100 * similarity)
    found = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs, size)
    x, y = (found.select(F.col("doc_id").alias(k), F.col("shingles").alias(v)) for k, v in (("a", "x"), ("b", "y")))
    # The sets of a pair may be long, so they are compared row by row and not in batches.
    both = pairs.join(x, "a").join(y, "b").withColumn("both", F.size(F.array_intersect("x", "y")))
    return both.where(100 * F.col("both") >= percent * (F.size("x") + F.size("y") - F.col("both"))).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id reachable over ``links`` (``a``, ``b``).

    In each round every document points to the smallest id around it and its
    other neighbours are handed to that one, which halves long chains.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        # Larger neighbours move to the smallest one, then smaller ones do.
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lows = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lows, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                             F.col("m").alias("v")).where("u <> v").distinct()
        after = materialize(small, "links")
        same = after.count() == edges.count() and after.exceptAll(edges).isEmpty()
        edges = after
        if same:
            break
    stars = edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id"))
    return stars.union(stars.select("component_id", "component_id").distinct())


def find_near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8, trees: int = TREES) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to. Null and empty texts
    and those without words have no shingles and are linked with nothing; texts
    shorter than a shingle are one. Rows that repeat an id get one component, and a
    row without an id none. An empty table gives no rows.
    """
    every = materialize(sketches(docs, size), "sketches")
    copies = every.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.min("tokens").alias("tokens"))
    sets = materialize(copies.select(F.col("first").alias("doc_id"), "tokens").dropDuplicates(["doc_id"]), "sets")
    nodes = materialize(leaves(sets, similarity, trees).join(sets, "doc_id"), "leaves")

    pairs = materialize(compare(in_blocks(nodes), similarity - MARGIN), "pairs")
    links = materialize(confirmed(pairs, docs, size, similarity), "links")
    classes = components(links)
    classed = lambda rows: rows.join(classes, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    left = materialize(undecided(classed(nodes), similarity - MARGIN), "undecided")
    links = links.union(joining_links(classed(left), full_sets(left, docs, size), similarity))

    same = every.where("digest is not null").join(copies.select("digest", "first"), "digest").where("doc_id <> first")
    all_links = links.union(same.select("first", "doc_id"))
    return every.join(components(all_links), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
