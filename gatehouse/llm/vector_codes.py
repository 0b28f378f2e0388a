"""Vectors compressed to short codes: one byte for each of their parts.

Every part of a vector is replaced by the number of the nearest entry in its
part's codebook. Neighbouring parts have few nearest entries in common use, so
space is cut into grid cells. For each cell that occurs, the entries that can be
nearest to any point in it are kept in a hash table: one is left out if even its
nearest point of the cell is farther than the farthest point of another entry.
Only the entries that stay are compared exactly.

All arithmetic is on integers, so results don't depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.vectors import finite, longest, stacked
from gatehouse.plans.runtime import materialize

#: A component is a whole number of units of 1 / ``UNIT``, and lies within ``FAR`` units of 0.
UNIT, FAR = 256, 1 << 26
#: Units along the side of a grid cell, as a power of two.
CELL_BITS = 5
#: Cells that a task remembers for each part before it starts afresh.
MOST_CELLS = 1 << 17


def whole_units(vectors, width: int) -> np.ndarray:
    return np.clip(np.floor(stacked(vectors, width) * UNIT), -FAR, FAR).astype(np.int64)


class Codebook:
    """Entries for one part, and the grid cells seen so far with the entries that count there."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.seed = np.random.default_rng(7).integers(1, 1 << 62, entries.shape[1]) | 1
        self.forget()

    def forget(self) -> None:
        self.hashes = np.empty(0, np.int64)
        self.cells = np.empty((0, self.entries.shape[1]), np.int64)
        self.near = np.empty((0, len(self.entries)), np.uint8)
        self.count = np.empty(0, np.int64)

    def add(self, hashes: np.ndarray, cells: np.ndarray) -> None:
        """Work out the entries of new cells."""
        if len(self.hashes) + len(hashes) > MOST_CELLS:
            self.forget()
        low = cells[:, None, :] << CELL_BITS
        to_low, to_high = low - self.entries, self.entries - low - (1 << CELL_BITS) + 1
        least = (np.maximum(np.maximum(to_low, to_high), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(to_low), np.abs(to_high)) ** 2).sum(axis=2)
        near = least <= most.min(axis=1, keepdims=True)
        # Entries that count come first, in their order.
        order = np.argsort(~near, axis=1, kind="stable").astype(np.uint8)
        everything = [np.concatenate(x) for x in ((self.hashes, hashes), (self.cells, cells), (self.near, order), (self.count, near.sum(axis=1)))]
        place = np.argsort(everything[0], kind="stable")
        self.hashes, self.cells, self.near, self.count = (x[place] for x in everything)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each part's nearest entry; the first of equally near ones."""
        cells = parts >> CELL_BITS
        hashes = (cells * self.seed).sum(axis=1)
        fresh, first = np.unique(hashes, return_index=True)
        known = np.isin(fresh, self.hashes)
        if len(self.hashes) + len(fresh) > MOST_CELLS:
            self.forget()
            known[:] = False
        self.add(fresh[~known], cells[first[~known]])
        at = np.searchsorted(self.hashes, hashes)
        # Two cells may share a hash; the one that isn't in the table is compared with all entries.
        other = (self.cells[at] != cells).any(axis=1)
        count = np.where(other, len(self.entries), self.count[at])
        best, error = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        for k in range(len(self.entries)):
            rows = np.flatnonzero(count > k)
            if not len(rows):
                break
            entry = np.where(other[rows], k, self.near[at[rows], k])
            distance = ((parts[rows] - self.entries[entry]) ** 2).sum(axis=1)
            closer = distance < error[rows]
            best[rows[closer]], error[rows[closer]] = entry[closer], distance[closer]
        return best, error


def encode(vectors: np.ndarray, books: list[Codebook]) -> tuple[np.ndarray, np.ndarray]:
    """Codes (one column for each part) and the squared distances summed over parts."""
    found = [b.nearest(part) for b, part in zip(books, np.split(vectors, len(books), axis=1))]
    return np.stack([f[0] for f in found], axis=1), sum(f[1] for f in found)


def improve(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks (part, entry, component) whose used entries moved to the mean of their parts, rounded down."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables, total = [Codebook(b) for b in books], np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            vectors = whole_units(batch["vector"], parts * width)
            code, _ = encode(vectors, tables)
            split = vectors.reshape(-1, width)
            np.add.at(total, (code + np.arange(parts) * entries).reshape(-1), np.column_stack([split, np.ones(len(split), np.int64)]))
        used = np.flatnonzero(total[:, -1])
        if len(used):
            yield pd.DataFrame({"entry": used, "n": total[used, -1], "sums": list(total[used, :-1])})

    sums = rows.select("vector").mapInPandas(add_up, "entry long, n long, sums array<long>").groupBy("entry").agg(
        F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"sum{i}") for i in range(width)])
    after = books.reshape(-1, width).copy()
    # One row for each entry.
    for r in sums.collect():
        after[r.entry] = [r[f"sum{i}"] // r.n for i in range(width)]
    return after.reshape(books.shape)


def compress(embeddings: DataFrame, vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` and ``error`` for each vector, and the codebooks (part, entry, component).

    Codebooks begin with the vectors of the smallest ids and are improved in
    ``rounds``. ``code`` has two hex digits for each part, ``error`` is the squared
    distance between vector and code in units of 1 / 256. Vectors that are null,
    empty or hold null or non-finite components are left out. Shorter vectors, and a
    length that can't be split evenly, are filled up with zeros; components beyond
    2^18 count as 2^18. Repeated rows are coded each time, ids and labels may be
    null, and an empty table gives no rows and no codebooks.
    """
    rows = embeddings.select("vec_id", "label", F.col(vector).alias("vector")).where(finite(F.col("vector")))
    width = max(1, -(-longest(rows) // parts))
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).toPandas()
    books = whole_units(first["vector"], parts * width).reshape(-1, parts, width).transpose(1, 0, 2)
    if len(first):
        for _ in range(rounds):
            books = improve(rows, books)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = [Codebook(b) for b in books]
        for batch in batches:
            codes, error = encode(whole_units(batch["vector"], parts * width), tables)
            yield batch[["vec_id", "label"]].assign(code=[c.tobytes().hex() for c in codes.astype(np.uint8)], error=error)

    types = dict(rows.dtypes)
    return rows.mapInPandas(code, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"), books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components, comma-separated, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the errors of all its rows of the same label; nulls are one label."""
    coded = materialize(coded, "codes")
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")
