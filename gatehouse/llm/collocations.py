"""Phrases whose words occur together far more often than apart, by language.

The texts are parsed without a fixed grid: a word whose checksum says so starts a
new chunk, wherever it stands, and every chunk runs on over the first two words of
the next one. Repeated prose therefore falls into the same chunks, which form a
dictionary with the number of times that each was parsed. Phrases are counted
inside the distinct chunks, weighted by these numbers. One that lies within the
two shared words is left to the later chunk, so each occurrence counts once.

Phrases are counted from short to long. A frequent phrase consists of frequent
ones, and a bitmap of their checksums, of a fixed size, spares most others the way
through the shuffle. Checksums only sort out; the counts are those of the words.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.ranking import top_k_per_group
from gatehouse.llm.text import whole
from gatehouse.plans.runtime import materialize

#: One word in so many starts a chunk.
EVERY = 8
#: Bytes of text that a task parses at once, about.
BLOCK_BYTES = 6 << 20
#: Largest place in the bitmap that marks frequent phrases; it takes 16 MB.
MARKS = (1 << 27) - 1

#: No UTF-8 text holds these bytes. One ends a piece, the other a chunk that runs on.
PIECE, CHUNK = b"\xff", b"\xfe"
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", PIECE * 10)


def blocks(batches: Iterator[pd.DataFrame], text: str) -> Iterator[tuple[str, pd.DataFrame]]:
    """Rows of one language at a time, gathered until they hold about ``BLOCK_BYTES``."""
    held, size = [], 0
    for batch in batches:
        step = max(1, len(batch) * BLOCK_BYTES // max(1, sum(map(len, batch[text]))))
        for part in (batch[i:i + step] for i in range(0, len(batch), step)):
            held.append(part)
            size += sum(map(len, part[text]))
            if size >= BLOCK_BYTES:
                yield from pd.concat(held, ignore_index=True).groupby("lang")
                held, size = [], 0
    if held:
        yield from pd.concat(held, ignore_index=True).groupby("lang")


def coded(tokens: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """A number for each token, and the tokens by number; ``CHUNK`` is 0 and ``PIECE`` 1."""
    numbers = defaultdict(count().__next__)
    for mark in (CHUNK, PIECE):
        numbers[mark]
    codes = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
    return codes, list(numbers)


def parse(texts: list[bytes]) -> Counter:
    """The chunks of lower-case texts and how often each occurs.

    A chunk that ends with its piece carries the mark of the piece's end.
    """
    between = b" " + PIECE + b" "
    tokens = between.join([b"", *(t.translate(PIECE_ENDS) for t in texts), b""]).replace(PIECE, between).split()
    codes, known = coded(tokens)
    starts_chunk = np.array([zlib.crc32(w) % EVERY == 0 for w in known])
    word = codes > 1
    # Pieces are closed on both sides. Their last word starts no chunk, so two words are always shared.
    opens, closes = ~np.roll(word, 1), ~np.roll(word, -1)
    start = np.flatnonzero(word & (opens | starts_chunk[codes] & ~closes))
    ends = np.flatnonzero(~word)
    stop = ends[np.searchsorted(ends, start)] + 1
    following = np.append(start[1:], len(codes))[:len(start)]
    stop = np.where(following < stop, following + 2, stop)
    return Counter(b" ".join(tokens[a:b]) for a, b in zip(start.tolist(), stop.tolist()))


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """``lang``, ``chunk`` and ``n``: every distinct chunk and how often the texts hold it."""
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, rows in blocks(batches, "text"):
            found = parse([t.lower() for t in rows["text"]])
            yield pd.DataFrame({"lang": lang, "chunk": list(found), "n": list(found.values())})

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole(F.col("text")).cast("binary").alias("text"))
    return texts.mapInPandas(chunks, "lang string, chunk binary, n long").groupBy("lang", "chunk").agg(F.sum("n").alias("n"))


def occurrences(chunks: list[bytes], n: np.ndarray, size: int, frequent: np.ndarray | None) -> tuple[list[bytes], np.ndarray]:
    """Phrases of ``size`` words in ``chunks`` and their occurrences, where chunk i stands for ``n[i]``.

    ``frequent`` is the bitmap for phrases of one word less; a phrase with a part outside it is left out.
    """
    codes, known = coded((b" " + CHUNK + b" ").join([*chunks, b"", b""]).split())
    word, ahead = codes > 1, lambda x, k: np.append(x[k:], np.zeros(k, x.dtype))
    # The two words before a chunk's end belong to the next chunk.
    here = word & (ahead(codes, 1) != 0) & ~(ahead(word, 1) & (ahead(codes, 2) == 0))
    for k in range(1, size):
        here &= ahead(word, k)
    if size > 1:
        # The two phrases of one word less: that from here on, and that from the next word on.
        sums = np.fromiter(map(zlib.crc32, known), np.int64, len(known))[codes]
        place = sums & MARKS
        for k in range(1, size - 1):
            place = joined(place, ahead(sums, k))
        ok = frequent[place >> 3] >> (place & 7) & 1 == 1
        here &= ok & ahead(ok, 1)
    at = np.flatnonzero(here)
    phrases, names = codes[at], known
    for k in range(1, size):
        pairs, phrases = np.unique(phrases * len(known) + codes[at + k], return_inverse=True)
        names = [names[a] + b" " + known[b] for a, b in zip(*(x.tolist() for x in np.divmod(pairs, len(known))))]
    totals = np.zeros(len(names), np.int64)
    np.add.at(totals, phrases, n[np.cumsum(codes == 0)[at]])
    seen = np.flatnonzero(totals)
    return [names[i] for i in seen.tolist()], totals[seen]


def joined(place, word):
    """The place in the bitmap of a phrase and one more word, from the place of the one and the checksum of the other."""
    return (place * 31 + word) & MARKS


def bitmap_of(phrases: DataFrame) -> np.ndarray:
    """The places of ``phrase`` as a bitmap; Spark joins the bits, in rows of 4 KB."""
    sums = F.transform(F.split(F.col("phrase").cast("string"), " "), lambda w: F.crc32(w.cast("binary")))
    place = F.aggregate(sums, F.lit(0).cast("bigint"), lambda p, w: (p * 31 + w).bitwiseAND(F.lit(MARKS)))
    rows = phrases.select(place.alias("p")).groupBy(F.shiftright("p", 15).alias("row")).agg(
        F.bitmap_construct_agg(F.col("p").bitwiseAND(F.lit(0x7FFF))).alias("bits"))
    out = np.zeros(((MARKS + 1) >> 15, 4096), np.uint8)
    for r in rows.toLocalIterator():
        out[r.row] = np.frombuffer(r.bits, np.uint8)
    return out.reshape(-1)


def count_phrases(dictionary: DataFrame, size: int, frequent: DataFrame | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` for phrases of ``size`` words that consist of ``frequent`` ones."""
    bitmap = None if frequent is None else dictionary.sparkSession.sparkContext.broadcast(bitmap_of(frequent))

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, rows in blocks(batches, "chunk"):
            names, totals = occurrences(list(rows["chunk"]), rows["n"].to_numpy(np.int64), size, bitmap and bitmap.value)
            yield pd.DataFrame({"lang": lang, "phrase": names, "f": totals})

    return dictionary.mapInPandas(phrases, "lang string, phrase binary, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def find_collocations(docs: DataFrame, least: int = 10, top: int = 2000, inside: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words for each language of ``docs`` (``text``, ``lang``).

    Upper- and lower-case ASCII letters are the same. Phrases don't reach over
    punctuation or line ends. Of ``a`` occurrences of a phrase, ``l`` of its first part and ``r`` of the rest,
    ``score`` is a million times a * a / (l * r), rounded down, at the cut where it is
    lowest. Phrases with fewer than ``least`` occurrences are left out, and so are
    those that lie in a longer one for ``inside`` percent of their occurrences.
    ``n`` counts the words of the language. Null and empty texts hold no words, a
    null language is ``und``, repeated rows count each time, and other columns
    don't matter.
    """
    dictionary = materialize(chunk_dictionary(docs), "chunks")
    words = materialize(count_phrases(dictionary, 1), "phrases")
    often = {1: words.where(F.col("f") >= least)}
    for size in (2, 3):
        often[size] = materialize(count_phrases(dictionary, size, often[size - 1]).where(F.col("f") >= least), "phrases")

    text = lambda size: often[size].select("lang", F.col("phrase").cast("string").alias("phrase"), "f")
    counts = text(1).union(text(2)).union(text(3))
    split = text(2).union(text(3)).withColumn("w", F.split("phrase", " "))
    part = lambda first, n: F.array_join(F.slice("w", first, n), " ")
    cuts = split.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("w") - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "k", part(F.lit(1), F.col("k")).alias("first"),
        part(F.col("k") + 1, F.size("w") - F.col("k")).alias("rest"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
              # Decimals of 38 digits hold these products, and div rounds down.
              .withColumn("score", F.expr("(1000000 * (cast(a as decimal(19)) * a)) div (cast(l as decimal(19)) * r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # Only phrases of two words can lie in a longer one.
    longer = text(3).withColumn("w", F.split("phrase", " ")).select(
        "lang", F.explode(F.array(part(F.lit(1), 2), part(F.lit(2), 2))).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("f"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(f"f is null or 100 * f < {inside} * a")
    best = top_k_per_group(free.select("lang", "phrase", "a", "cut.*"), ["lang"],
                           [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank")
    return best.join(words.groupBy("lang").agg(F.sum("f").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
