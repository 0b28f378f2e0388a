"""Vector codes and nearest neighbours against plain versions, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from gatehouse.llm import neighbours, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, vector string, score int"


def table(spark, vectors, labels=None):
    """Vectors with ids 0, 1, ... and columns whose names the operators use themselves."""
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], labels[i] if labels else i % 3, "c", "v", 1)
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_vectors(width):
    return [None, [], [math.nan] * width, [1.0] * (width - 1) + [None], [math.inf] + [0.0] * (width - 1)]


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry, in Python integers."""
    units = [[math.floor(256 * float(np.float32(x))) for x in v] for v in vectors]
    width = len(units[0]) // parts
    cut = [[tuple(u[p * width:(p + 1) * width]) for p in range(parts)] for u in units]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, x: min((far(x, e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            own = {}
            for c in cut:
                own.setdefault(nearest(p, c[p])[1], []).append(c[p])
            books[p] = [tuple(sum(x) // len(own[i]) for x in zip(*own[i])) if i in own else e for i, e in enumerate(books[p])]
    found = [[nearest(p, c[p]) for p in range(parts)] for c in cut]
    return ["".join(f"{i:02x}" for _, i in f) for f in found], [sum(d for d, _ in f) for f in found], books


@pytest.mark.parametrize("n, spread", [(300, 0.2), (5, 1.0), (200, 0.01)])
def test_codes_equal_a_full_comparison(spark, n, spread):
    rng = np.random.default_rng(n)
    vectors = [v.tolist() for v in rng.normal(0, spread, (n, 8)).astype(np.float32)]
    vectors += vectors[:3] + [[0.0] * 8]
    codes, errors, books = plain_codes(vectors, 4, 16, 2)
    labels = [None if i % 4 == 0 else i % 3 for i in range(n + 9)]
    docs = table(spark, vectors + odd_vectors(8), labels)
    coded, found = vector_codes.compress(docs, parts=4, entries=16)
    assert found.tolist() == [[list(e) for e in b] for b in books]
    by_label = {}
    for label, e in zip(labels, errors):
        by_label[label] = by_label.get(label, 0) + e
    rows = sorted(vector_codes.with_label_error(coded).collect())
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in rows] == [
        (i, c, e, by_label[labels[i]]) for i, (c, e) in enumerate(zip(codes, errors))]


def test_cells_that_share_a_hash_are_compared_with_all_entries():
    rng = np.random.default_rng(3)
    book = vector_codes.Codebook(rng.integers(-300, 300, (16, 2)))
    book.seed = np.array([1, 1])
    parts = rng.integers(-300, 300, (500, 2))
    distance = ((parts[:, None] - book.entries) ** 2).sum(axis=2)
    best, error = book.nearest(parts)
    assert (best == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()


def test_codes_of_uneven_missing_and_empty_vectors(spark):
    docs = table(spark, [[1, 2, 3, 4, 5], [1, 2], [1e30] * 5])
    coded, books = vector_codes.compress(docs, parts=4)
    assert books.shape == (4, 3, 2) and [r.error for r in coded.collect()] == [0, 0, 0]
    for none in (docs.limit(0), table(spark, odd_vectors(4))):
        assert vector_codes.compress(none)[0].count() == 0


def plain_neighbours(vectors, queries, k):
    """Ranked neighbours by every inner product."""
    scores = vectors @ vectors.T
    return {q: sorted((-round(s, 10), i) for i, s in enumerate(scores[q]) if i != q)[:k] for q in queries}


def test_neighbours_of_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET", 64)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 12))
    vectors = (centres[rng.integers(0, 40, 3000)] + rng.normal(0, 0.15, (3000, 12)))
    # A third of all vectors are the same one, and a few are far longer than the others.
    vectors[::3] = vectors[0]
    vectors[1:40:3] *= 5
    vectors = vectors.astype(np.float32).astype(float)
    rows = table(spark, [*vectors.tolist(), *odd_vectors(12), [0.0] * 12])
    found = neighbours.nearest_neighbours(rows.union(rows.limit(30)), F.col("vec_id") % 50 == 0, 10).collect()
    wanted = plain_neighbours(vectors, range(0, 3000, 50), 10)
    assert sorted((r.query_id, r.rank) for r in found) == [(q, i + 1) for q in wanted for i in range(10)]
    hits = sum((-round(r.score, 10), r.vec_id) in wanted[r.query_id] for r in found)
    assert hits >= 0.9 * len(found)
    for r in found:
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])


def test_few_vectors_are_all_neighbours(spark):
    vectors = np.array([[1.0, 0], [0, 2], [1, 1], [1, 1]])
    found = neighbours.nearest_neighbours(table(spark, vectors.tolist()), F.col("vec_id") < 2).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, 0.0), (1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 0, 0.0)]
    for none in (table(spark, []), table(spark, odd_vectors(3)), table(spark, [[1.0, 2.0]])):
        assert neighbours.nearest_neighbours(none, F.lit(True)).count() == 0
