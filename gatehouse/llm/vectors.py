"""Tables of embeddings as numpy arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is not null, not empty and all its components are finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(x * 0 == 0, F.lit(False)))


def longest(rows: DataFrame) -> int:
    """Components of the longest ``vector``; 0 without rows."""
    return rows.agg(F.max(F.size("vector"))).first()[0] or 0


def stacked(vectors, width: int, kind: type = np.float64) -> np.ndarray:
    """One row for each vector, filled up with zeros to ``width``."""
    sizes = np.fromiter(map(len, vectors), np.int64, len(vectors))
    out = np.zeros((len(vectors), width), kind)
    if len(vectors):
        out[np.arange(width) < sizes[:, None]] = np.concatenate(list(vectors))
    return out
