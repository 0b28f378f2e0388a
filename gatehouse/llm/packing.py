"""Documents packed into fixed-length token sequences, with as little padding as possible.

Only a piece's length matters for packing, so the packing is solved on the
number of pieces of each length, which is bounded by the sequence length however
many documents there are. First the dominance rules of Martello and Toth fix sets
of pieces that some optimal packing holds; best fit in decreasing order places
the rest. The solution is a short list of runs ("pieces 0 to 999 of length 700 go
to sequences 0 to 499, two each"); Spark numbers the pieces of each length and
looks their places up.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.text import whole
from gatehouse.plans.runtime import materialize

#: Words whose token ids a worker remembers before it starts anew.
CACHED_WORDS = 1_000_000
#: Pieces that share a length and are numbered in one task, about.
PIECES_PER_BUCKET = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
RUNS = "length long, first long, n long, each long, sequence long, place long"


#: Lower-case Latin letters, which need no Unicode normalization, and what may follow them.
LATIN = re.compile("([a-zß-öø-ÿ]+)([.,;:!?]*)")


class WordEncoder(dict):
    """Token ids of words, as little-endian 32-bit integers.

    The vocabulary's tokens never span white space, so a text's ids are those of
    its words in a row, and each distinct word is encoded once. Words of Latin
    letters go straight to the merges; all others take the tokenizer's full way.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {n: spell(chr(n))[0][0] for n in range(0xDF, 0x100) if n != 0xF7}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        text = word.decode("utf-8", "replace")
        if latin := LATIN.fullmatch(text.lower()):
            letters, marks = latin.groups()
            out = _packed([t.id for t in self.tokenizer.model.tokenize(letters.translate(self.letters))])
            if marks:
                out += self[marks.encode()]
        else:
            out = _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = out
        return out

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder, which keeps its words from one task to the next."""
    return WordEncoder(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                     with_ids: bool) -> DataFrame:
    """Each document's ids, ended by ``end_id`` and cut after every ``capacity`` ids."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end, width = word_encoder(tokenizer), _packed([end_id]), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                for n, at in enumerate(range(0, len(ids), width)):
                    piece = ids[at:at + width]
                    rows.append((doc_id, n, at // 4, len(piece) // 4, zlib.crc32(piece),
                                 piece if with_ids else None))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole(F.col("text")).cast("binary").alias("text"))
    return rows.mapInPandas(encode, PIECES)


@dataclass(frozen=True)
class Run:
    """``n`` pieces of one length, from number ``first`` on, ``each`` to a sequence at ``place``."""

    length: int
    first: int
    n: int
    each: int
    sequence: int
    place: int


class Packer:
    """Solves a packing given as the number of pieces of each length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.capacity = dict(counts), capacity
        self.used = dict.fromkeys(counts, 0)
        self.sequences, self.runs = 0, []

    def take(self, length: int, n: int, each: int, sequence: int, place: int) -> None:
        self.runs.append(Run(length, self.used[length], n, each, sequence, place))
        self.used[length] += n
        self.left[length] -= n

    def fix(self, n: int, *lengths: int) -> None:
        """``n`` new sequences that hold one piece of each of ``lengths``."""
        place = 0
        for length in lengths:
            self.take(length, n, 1, self.sequences, place)
            place += length
        self.sequences += n

    def reduce(self) -> None:
        """Fix the sets that dominate every other set with the same longest piece.

        A pair that fills a sequence dominates, since whatever else would lie
        beside the longer piece can trade places with the shorter one. Where at
        most one piece fits beside another, the longest that fits dominates, and so it
        does where two may fit if it is at least as long as any two of them together.
        """
        sizes = sorted(k for k, n in self.left.items() if n)
        for a in reversed(sizes):
            b = self.capacity - a
            if b == 0:
                self.fix(self.left[a], a)
            elif b <= a and self.left.get(b):
                self.fix(self.left[a] // 2 if a == b else min(self.left[a], self.left[b]), a, b)
        for a in reversed(sizes):
            while self.left[a]:
                rest = [k for k in sizes if self.left[k] - (k == a) > 0]
                room = self.capacity - a
                shortest = [k for k in rest[:3] for _ in range(min(3, self.left[k] - (k == a)))][:3]
                if len(shortest) == 3 and sum(shortest) <= room:
                    return  # three may fit beside it, and beside every shorter piece
                fits = [k for k in rest if k <= room]
                if sum(shortest[:2]) <= room and len(shortest) > 1 and fits[-1] < self.best_pair(fits, a, room):
                    break
                if not fits:
                    self.fix(self.left[a] if a not in rest or 2 * a > self.capacity else 1, a)
                else:
                    b = fits[-1]
                    self.fix(max(1, self.left[a] // 2) if a == b else min(self.left[a], self.left[b]), a, b)

    def best_pair(self, lengths: list[int], a: int, room: int) -> int:
        """The most that two pieces of the sorted ``lengths`` fill of the ``room`` beside one of length ``a``."""
        low, high, best = 0, len(lengths) - 1, 0
        while low < high or low == high and self.left[lengths[low]] - (lengths[low] == a) > 1:
            both = lengths[low] + lengths[high]
            if both <= room:
                best, low = max(best, both), low + 1
            else:
                high -= 1
        # Two pieces of one length may be passed over above.
        return max([best, *(2 * k for k in lengths if 2 * k <= room and self.left[k] - (k == a) > 1)])

    def best_fit(self) -> None:
        """Longest first, each piece where it leaves the least room."""
        open_: list[tuple[int, int, int]] = []  # room, first sequence, sequences
        for length in sorted((k for k, n in self.left.items() if n), reverse=True):
            while n := self.left[length]:
                at = bisect_left(open_, (length,))
                if at == len(open_):
                    each = self.capacity // length
                    room, first, many = self.capacity, self.sequences, -(-n // each)
                    self.sequences += many
                else:
                    room, first, many = open_.pop(at)
                    each = room // length
                full = min(many, n // each)
                place = self.capacity - room
                if full:
                    self.take(length, full * each, each, first, place)
                    insort(open_, (room - each * length, first, full))
                if full < many:
                    if some := self.left[length] if full * each < n else 0:
                        self.take(length, some, some, first + full, place)
                        insort(open_, (room - some * length, first + full, 1))
                    if many - full - bool(some):
                        insort(open_, (room, first + full + bool(some), many - full - bool(some)))

    def solve(self) -> list[Run]:
        self.reduce()
        self.best_fit()
        return self.runs


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0,
         with_ids: bool = False) -> DataFrame:
    """The pieces of ``docs`` (``doc_id``, ``text``) with ``sequence_id`` and ``offset``.

    ``tokenizer`` is a tokenizers file whose tokens don't span white space; by
    default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. Null
    counts as the empty text, a document of ``end_id`` alone. Repeated rows are
    packed as often as they occur, and no documents give no pieces. ``with_ids``
    keeps each piece's ids, little-endian 32-bit integers.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = materialize(tokenized_pieces(docs, path, capacity, end_id, with_ids), "pieces")
    # At most one row for each length up to the capacity.
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = Packer(counts, capacity).solve()
    table = docs.sparkSession.createDataFrame(
        [(r.length, r.first, r.n, r.each, r.sequence, r.place) for r in runs], RUNS)

    # Pieces are numbered within a length; a common length is dealt over many buckets.
    buckets = sum(counts.values()) // PIECES_PER_BUCKET + 16
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n")).select(
        "length", "bucket", (F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")).alias("before"))
    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "start", "ids_crc32")
    numbered = (dealt.withColumn("row", F.row_number().over(order)).join(before, ["length", "bucket"])
                .withColumn("number", F.col("before") + F.col("row") - 1))
    # The runs' number depends on the capacity, not on the number of documents.
    within = F.col("number") - F.col("first")
    placed = numbered.join(F.broadcast(table.withColumnRenamed("length", "of")),
                           (F.col("length") == F.col("of")) & within.between(0, F.col("n") - 1))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(within / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("place") + F.pmod(within, F.col("each")) * F.col("length")).cast("long").alias("offset"),
        *["ids"] * with_ids)
