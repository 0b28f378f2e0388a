"""Approximate nearest neighbours by largest inner product.

Vectors are projected to a few random directions whose weights are normally
distributed, a stable distribution: the squared distance of two projections,
divided by that of the vectors themselves, follows a chi-square law. A kd-tree
over the projections sorts vectors into buckets. A query meets the buckets nearest
to its projection first and verifies their vectors exactly. It stops when the
remaining buckets are so far away that a vector in them is nearer than the
neighbours found so far only with a small probability.

A vector whose inner product is larger than a given one lies within a distance that
follows from its length, so the longest vector of a bucket turns the neighbours
found so far into a distance for this test. Queries are sent to the buckets in blocks and
rounds. Each round reaches up to eight times as many vectors as those before it,
and only what betters a query's neighbours leaves the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.ranking import top_k_per_group
from gatehouse.llm.vectors import finite, longest, stacked
from gatehouse.plans.runtime import materialize

#: Random directions (an even number), vectors in a bucket, and growth from round to round.
DIRECTIONS, BUCKET, GROWTH = 8, 1024, 8
#: Vectors from which the tree's planes are fitted, at most, and its levels, at most.
SAMPLE, LEVELS = 1 << 17, 12
#: Probability that a neighbour found is nearer than any vector in the buckets left out.
CONFIDENCE = 0.99
#: Queries that are sent to the tasks at once.
QUERIES = 1 << 15


def chi_square_limit(share: float, freedom: int) -> float:
    """The value that a chi-square variable with an even ``freedom`` exceeds with probability 1 - ``share``."""
    tail = lambda x: math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if tail(middle) > 1 - share else (low, middle)
    return high


class Tree:
    """Planes that part projected space into ``2 ** levels`` leaves of about equally many vectors."""

    def __init__(self, points: np.ndarray, levels: int):
        self.levels = levels
        self.axis, self.cut = np.zeros(2 ** levels, np.int64), np.zeros(2 ** levels)
        self.low = np.full((2 ** levels, points.shape[1]), -np.inf)
        self.high = -self.low
        self._split(points, 1, self.low, self.high)

    def _split(self, points: np.ndarray, node: int, low: np.ndarray, high: np.ndarray) -> None:
        """``low`` and ``high`` are the rows of the leaves below ``node``."""
        if len(low) == 1:
            return
        axis = int(np.argmax(points.max(axis=0) - points.min(axis=0))) if len(points) else 0
        cut = float(np.median(points[:, axis])) if len(points) else 0.0
        self.axis[node], self.cut[node], half = axis, cut, len(low) // 2
        high[:half, axis] = np.minimum(high[:half, axis], cut)
        low[half:, axis] = np.maximum(low[half:, axis], cut)
        right = points[:, axis] > cut
        self._split(points[~right], 2 * node, low[:half], high[:half])
        self._split(points[right], 2 * node + 1, low[half:], high[half:])

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.levels):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - 2 ** self.levels


class Space:
    """What places vectors among one another: their usual length, the directions and the tree."""

    def __init__(self, width: int, length: float, kind: type = np.float64):
        self.width, self.length, self.kind = width, length, kind
        self.directions = np.random.default_rng(11).normal(size=(width, DIRECTIONS))

    def packed(self, vectors) -> list[bytes]:
        """Vectors as bytes, in their own precision."""
        return [v.tobytes() for v in stacked(vectors, self.width, self.kind)]

    def unpacked(self, data: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(data), self.kind).reshape(-1, self.width).astype(float)

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Projections, and the vectors' lengths as a last coordinate."""
        return np.column_stack([vectors @ self.directions, np.sqrt((vectors ** 2).sum(axis=1))])

    def gap(self, queries: np.ndarray, length: float, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Squared distance from each query (rows), scaled to ``length``, to each box (columns)."""
        out = np.zeros((len(queries), len(low)))
        for axis in range(DIRECTIONS):
            x = (queries[:, axis] * (length / queries[:, -1]))[:, None]
            out += np.maximum(np.maximum(low[:, axis] - x, x - high[:, axis]), 0) ** 2
        return out


def build(rows: DataFrame) -> tuple[DataFrame, Space, int]:
    """The index of ``rows`` (``vec_id``, ``vector``): a row for each bucket, with its leaf and its box."""
    squares = F.aggregate("vector", F.lit(0.0), lambda t, x: t + x.cast("double") * x)
    n, length = rows.agg(F.count("*"), F.sqrt(F.avg(squares))).first()
    space = Space(longest(rows), length or 0.0, np.float32 if "float" in dict(rows.dtypes)["vector"] else np.float64)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"point": list(space.points(stacked(b["vector"], space.width)))})

    # Taking twice the share and then a fixed number fills the sample nearly always.
    share = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(1 << 30)) < F.lit(math.ceil((1 << 31) * SAMPLE / max(n, 1)))
    sample = rows.where(share).select("vector").limit(SAMPLE).mapInPandas(project, "point array<double>").toPandas()
    levels = min(LEVELS, max(0, math.ceil(math.log2(max(n, 1) / BUCKET))))
    space.tree = Tree(stacked(sample["point"], DIRECTIONS + 1), levels)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            leaf = space.tree.leaf(space.points(stacked(b["vector"], space.width)))
            yield pd.DataFrame({"leaf": leaf, "vec_id": b["vec_id"], "data": space.packed(b["vector"])})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for b in batches:
            held = b if held is None else pd.concat([held, b], ignore_index=True)
            leaves = held["leaf"].to_numpy()
            ends = np.flatnonzero(np.append(leaves[1:] != leaves[:-1], False)) + 1
            cuts = sorted({0, *ends.tolist()} | {i for a, z in zip([0, *ends], [*ends, len(held)]) for i in range(a, z, BUCKET)})
            yield pd.DataFrame([bucket(held[a:z]) for a, z in zip(cuts, cuts[1:])], columns=names)
            held = held[cuts[-1]:]
        if held is not None and len(held):
            yield pd.DataFrame([bucket(held)], columns=names)

    names = ["leaf", "share", "low", "high", "ids", "vectors"]

    def bucket(part: pd.DataFrame) -> tuple:
        part = part.sort_values("vec_id")
        points = space.points(space.unpacked(part["data"]))
        return (part["leaf"].iloc[0], part["place"].min(), points.min(axis=0), points.max(axis=0),
                part["vec_id"].to_numpy(np.int64).tobytes(), b"".join(part["data"]))

    # Ranges over a hash split even a leaf that holds most rows, and make each bucket a random part of its leaf.
    placed = rows.select("vec_id", "vector").mapInPandas(place, "leaf int, vec_id long, data binary").withColumn(
        "place", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30))
    ordered = placed.repartitionByRange("leaf", "place").sortWithinPartitions("leaf", "place")
    index = ordered.mapInPandas(pack, "leaf int, share double, low array<double>, high array<double>, ids binary, vectors binary")
    return materialize(index, "buckets"), space, n


def better(scores: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` largest ``scores`` of at least ``least``; the first of equal ones."""
    scores = np.where(scores >= least[:, None], scores, -np.inf)
    if scores.shape[1] > k:
        edge = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
        above, equal = scores > edge, scores == edge
        scores[~above & ~(equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)))] = -np.inf
    return np.nonzero(scores > -np.inf)


def search(index: DataFrame, space: Space, queries: pd.DataFrame, k: int, step: int, steps: int) -> DataFrame:
    """Neighbours (``query_id``, ``vec_id``, ``score``) that one round finds for a block of queries.

    ``queries`` has for each query ``query_id``, ``vector``, ``reach`` (how far its leaves
    are away that belong to each round) and ``least``, the score to reach.
    """
    limit = chi_square_limit(CONFIDENCE, DIRECTIONS)
    vectors = space.unpacked(queries["vector"])
    sent = index.sparkSession.sparkContext.broadcast((queries["query_id"].to_numpy(), vectors, space.points(vectors),
                                                      stacked(queries["reach"], steps), queries["least"].to_numpy(float)))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, vectors, points, reach, least = sent.value
        least = least.copy()
        for b in batches:
            for leaf, share, low, high, bucket_ids, data in b.itertuples(index=False, name=None):
                away = space.gap(points, space.length, space.tree.low[leaf:leaf + 1], space.tree.high[leaf:leaf + 1])[:, 0]
                # The round in which a query meets the bucket: that of the leaf or, in a large leaf, of its part.
                turn = np.maximum((away[:, None] > reach).sum(axis=1), sum(share > GROWTH ** float(i + 1 - steps) for i in range(steps - 1)))
                # Queries are scaled to the bucket's longest vector. One that betters a query's neighbours is within this distance.
                longest_ = high[-1]
                within = 2 * longest_ * (longest_ - least / points[:, -1])
                open_ = space.gap(points, longest_, np.array([low]), np.array([high]))[:, 0] <= limit * np.maximum(within, 0) + 1e-9
                rows = np.flatnonzero((turn == step) & (open_ | (least == -np.inf)))
                others = np.frombuffer(bucket_ids, np.int64)
                theirs = space.unpacked([data])
                for part in np.array_split(rows, len(rows) // 1024 + 1):
                    # Rounded, so that equal vectors tie whatever the order of the sum.
                    scores = np.round(vectors[part] @ theirs.T, 12)
                    scores[ids[part, None] == others] = -np.inf
                    q, v = better(scores, least[part], k)
                    if not len(q):
                        continue
                    full = np.bincount(q, minlength=len(part)) >= k
                    lowest = np.full(len(part), np.inf)
                    np.minimum.at(lowest, q, scores[q, v])
                    least[part[full]] = np.maximum(least[part[full]], lowest[full])
                    exact = (vectors[part[q]] * theirs[v]).sum(axis=1)
                    yield pd.DataFrame({"query_id": ids[part[q]], "vec_id": others[v], "score": exact})

    return index.mapInPandas(look, "query_id long, vec_id long, score double")


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 20, vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` rows of largest inner product for each query.

    ``is_query`` picks the queries by ``vec_id``; all rows but a query itself are candidates. Equal scores are
    ranked by ``vec_id``. Vectors that are null, empty, zero or hold null or
    non-finite components take no part, nor do rows without an id; shorter vectors
    are filled up with zeros. Repeated rows count as one. An empty table gives no
    rows, and so does a single vector.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).alias("vector")).where(
        finite(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
    index, space, n = build(rows)
    # Rounds reach 1, 8, 64 ... buckets.
    steps = 1 + math.ceil(math.log(max(n / BUCKET, 1), GROWTH))
    leaves = 2 ** space.tree.levels

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = [min(GROWTH ** i, leaves) - 1 for i in range(steps - 1)]
        for b in batches:
            points = space.points(stacked(b["vector"], space.width))
            far = [np.sort(space.gap(p, space.length, space.tree.low, space.tree.high), axis=1)[:, wanted] for p in np.array_split(points, len(b) // 256 + 1)]
            yield b.assign(vector=space.packed(b["vector"]), reach=[[*r, np.inf] for r in np.concatenate(far)])

    queries = rows.where(is_query).dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "query_id")
    total = queries.count()
    block = F.pmod(F.xxhash64("query_id"), F.lit(-(-total // (QUERIES // 2)) or 1)).alias("block")
    queries = materialize(queries.mapInPandas(reach, "query_id long, vector binary, reach array<double>").select("*", block), "queries")

    results = []
    for number in range(-(-total // (QUERIES // 2))):
        sent, best = queries.where(F.col("block") == number).drop("block").toPandas(), None
        sent["least"] = -np.inf
        for step in range(steps):
            found = search(index, space, sent, k, step, steps)
            found = (found if best is None else best.drop("rank").union(found)).distinct()
            best = materialize(top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"), "neighbours")
            last = best.where(F.col("rank") == k).select("query_id", "score").toPandas().set_index("query_id")["score"]
            sent["least"] = np.round(sent["query_id"].map(last).fillna(-np.inf).to_numpy(float), 12)
        results.append(best)
    if not results:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out.select("query_id", "rank", "vec_id", "score")
