"""Text expressions shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of anything but the space and the control characters 9 to 13.
GAP = r"[\x20\x09-\x0D]+"


def whole(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(whole(text), GAP), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once per row.

    A column that a lambda refers to may be put into the lambda's body by the
    optimizer and then runs for each element; a lambda's own variable does not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingles(tokens: Column, size: int) -> Column:
    """64-bit hashes of the runs of ``size`` neighbouring words, one for each start.

    A shorter text is a single run; a text without words has none.
    """
    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - size, F.lit(0)))
        return F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)])))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), runs)


def terms(text: Column) -> Column:
    """Runs of letters and digits in lower case, in order; none for null."""
    return F.array_remove(F.split(F.lower(whole(text)), r"[^\p{L}\p{N}]+"), "")
