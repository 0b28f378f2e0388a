"""Language-model scores by prediction with partial matching (PPM).

The model counts how often each byte followed the up to ``ORDER`` bytes before it,
across words, in texts of the same language. A byte that the longest known context
has not seen costs an escape to the next shorter one, where the symbols of the
longer context are excluded; the last resort is an even choice among the bytes
left. A text's score is the sum of the log10 probabilities of its bytes, its end
and its language.

All contexts are kept. Documents are dealt into blocks, and a block lists each of
its distinct contexts with the byte behind it once, so the table of contexts
grows far slower than the text. It stays distributed: every part of it holds all
contexts with the same last two bytes, which is enough to price what follows them.
A block's list travels to each part as one packed column of sorted keys, and only
the prices come back, in the same order. Words, which the base score needs, are
counted in the same table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.text import whole
from gatehouse.plans.runtime import scratch_location

#: Longest context in bytes.
ORDER = 5
#: Bytes of text in a block, about, and symbols of it handled at once.
BLOCK_BYTES, SLICE = 16 << 20, 1 << 20
#: Bytes of text for each part of the table, about.
PART_BYTES = 8 << 20
#: Keys of a part that are gathered before equal ones are merged.
GATHERED = 1 << 20

#: What stands before and behind a text. No UTF-8 text holds these bytes.
START, END = b"\xfe", b"\xff"


def low(count: int) -> int:
    """Mask of a key's last ``count`` bytes and of the language above ``ORDER`` + 1 bytes."""
    return (1 << 8 * count) - 1 | 0x7FFF << 8 * (ORDER + 1)


def symbols(texts: list[bytes], languages: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A key for each coded symbol, and its text's number, for one slice after another.

    The key holds the language, the bytes before the symbol and the symbol itself.
    """
    data = np.frombuffer(b"".join(START * ORDER + t + END for t in texts), np.uint8)
    stops = np.cumsum([ORDER + len(t) + 1 for t in texts])
    tongues = languages.astype(np.int64) << 8 * (ORDER + 1)
    for at in range(ORDER, len(data), SLICE):
        part = data[at - ORDER:at + SLICE].astype(np.int64)
        key = part[ORDER:].copy()
        for back in range(1, ORDER + 1):
            key |= part[ORDER - back:len(part) - back] << 8 * back
        coded = np.flatnonzero(part[ORDER:] != START[0])
        of = np.searchsorted(stops, coded + at, "right")
        yield key[coded] | tongues[of], of


def word_keys(words: list[bytes]) -> np.ndarray:
    """A 63-bit checksum for each word, as a negative number to tell it from contexts."""
    sums = b"".join(blake2b(w, digest_size=8).digest() for w in words)
    return np.frombuffer(sums, np.int64) | np.int64(-1 << 63)


class Model:
    """Probabilities of symbols behind their contexts.

    ``keys`` were counted ``n`` times. Contexts of less than two bytes are counted
    from ``short``, the keys and counts of all single bytes and what followed them.
    """

    def __init__(self, keys: np.ndarray, n: np.ndarray, short: tuple[np.ndarray, np.ndarray]):
        self.orders = []
        for k in range(ORDER + 1):
            longest, times = (keys, n) if k > 1 else short
            listed, at = np.unique(longest & low(k + 1), return_inverse=True)
            # Half an occurrence of each symbol goes to the escape; all is counted in halves.
            weight = 2 * np.bincount(at, times, len(listed)) - 1
            contexts, first = np.unique(listed >> 8, return_index=True)
            seen = np.diff(np.append(first, len(listed))).astype(float)
            total = np.add.reduceat(weight, first) if len(first) else weight
            # What the shorter context holds besides the symbols seen here.
            rest, new = np.zeros(len(contexts)), 256 - seen
            if k and len(listed):
                shorter, weights, parents, totals, others = self.orders[-1][:5]
                below = weights[np.searchsorted(shorter, listed & low(k))]
                parent = np.searchsorted(parents, contexts & low(k) >> 8)
                rest = totals[parent] - np.add.reduceat(below, first)
                new = others[parent] - seen
            self.orders.append((listed, weight, contexts, total, seen, rest, new))

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """Log10 probability of each key's symbol behind its context."""
        out, left = np.zeros(len(keys)), np.arange(len(keys))
        escaped = np.zeros(len(keys), bool)
        total, new = np.zeros(len(keys)), np.full(len(keys), 256.0)
        for k in range(ORDER, -1, -1):
            listed, weight, contexts, totals, seen, rest, rest_new = self.orders[k]
            if not len(listed) or not len(left):
                continue
            key = keys[left] & low(k + 1)
            at = np.minimum(np.searchsorted(contexts, key >> 8), len(contexts) - 1)
            known = contexts[at] == key >> 8
            t = np.where(escaped[left], total[left], totals[at])
            d = np.where(escaped[left], new[left], seen[at])
            s = np.minimum(np.searchsorted(listed, key), len(listed) - 1)
            hit = listed[s] == key
            out[left[hit]] += np.log10(weight[s[hit]] / (t[hit] + d[hit]))
            miss = known & ~hit
            costs = miss & (d > 0)
            out[left[costs]] += np.log10(d[costs] / (t[costs] + d[costs]))
            escaped[left[miss]], total[left[miss]], new[left[miss]] = True, rest[at[miss]], rest_new[at[miss]]
            left = left[~hit]
        out[left] -= np.log10(np.maximum(new[left], 1))
        return out


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back. Sorted keys take half the space with this codec."""
    path = scratch_location(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers as their differences, all first bytes before all second ones.

    Differences of sorted keys are small, so that most of these bytes are zeros in a row.
    """
    return np.diff(numbers, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.int64).ravel())


def merge(keys: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of several lists in order, and the sum of each one's counts."""
    at, listed = pd.factorize(np.concatenate(keys))
    total, order = np.bincount(at, np.concatenate(n), len(listed)).astype(np.int64), np.argsort(listed)
    return listed[order], total[order]


def parts_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of the table that holds each key: contexts go by their last two bytes."""
    ending = np.where(keys < 0, keys, (keys & low(3)) >> 8).astype(np.uint64)
    return (ending * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % parts


def count_words(texts: list[bytes], learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all words, and how often the training rows hold each."""
    learned, others = Counter(), set()
    for text, use in zip(texts, learn):
        (learned if use else others).update([*text.split(), END])
    words = list(others.union(learned))
    return word_keys(words), np.fromiter(map(learned.__getitem__, words), np.int64, len(words))


def list_keys(block: pd.DataFrame, parts: int) -> pd.DataFrame:
    """The distinct words and contexts of a block by part, and how often its training rows hold each."""
    texts, learn = [t.lower() for t in block["text"]], block["learn"].to_numpy(bool)
    counts = [count_words(texts, learn)]
    for keys, of in symbols(texts, block["language"].to_numpy()):
        at, listed = pd.factorize(keys)
        counts.append((listed, np.bincount(at, learn[of], len(listed))))
    keys, n = merge(*zip(*counts))
    part = parts_of(keys, parts)
    order = np.argsort(part, kind="stable")
    used, first = np.unique(part[order], return_index=True)
    return pd.DataFrame({"block": block["block"].iloc[0], "part": used,
                         "keys": [pack(keys[x]) for x in np.split(order, first[1:])],
                         "n": [pack(n[x]) for x in np.split(order, first[1:])]})


def count_pairs(lists: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often the training rows hold each byte behind the one before it."""
    for rows in lists:
        for packed, times in zip(rows["keys"], rows["n"]):
            keys, n = unpack(packed), unpack(times)
            pairs, at = np.unique(keys[(keys >= 0) & (n > 0)] & low(2), return_inverse=True)
            yield pd.DataFrame({"key": pairs, "n": np.bincount(at, n[(keys >= 0) & (n > 0)], len(pairs)).astype(np.int64)})


def price_part(part: pd.DataFrame, short: tuple[np.ndarray, np.ndarray]) -> pd.DataFrame:
    """For each block's keys in a part, the log10 probability of contexts and the count of words.

    The part's first row also holds the number and the count of all its training words.
    """
    keys, n, size = [], [], 0
    for packed, times in zip(part["keys"], part["n"]):
        keys.append(unpack(packed))
        n.append(unpack(times))
        size += len(keys[-1])
        if size > GATHERED + 2 * len(keys[0]):
            keys, n = ([x] for x in merge(keys, n))
            size = len(keys[0])
    keys, n = merge(keys, n)
    words = np.searchsorted(keys, 0)
    counted = n[words:] > 0
    model = Model(keys[words:][counted], n[words:][counted].astype(float), short)
    # Single precision is exact for counts up to 16 million and to seven digits beyond.
    values = np.concatenate([n[:words], model.log10(keys[words:])]).astype(np.float32)
    out = part[["block", "part"]].assign(
        prices=[values[np.searchsorted(keys, unpack(packed))].tobytes() for packed in part["keys"]], tokens=0, distinct=0)
    out.iloc[0, 3:] = n[:words].sum(), (n[:words] > 0).sum()
    return out


def score(docs: DataFrame, learn: Column, text: str = "text", language: str = "lang") -> DataFrame:
    """Scores of every row of ``docs``, from a model of the rows where ``learn`` is true.

    ASCII letters count as lower case. Besides ``score`` there are the number of
    tokens (words and one end), how many of them the training rows hold, the
    training rows' tokens, and ``base_score``, the text's log10 probability under
    word frequencies with one added to each. Null counts as the empty text, which
    is one end, and as a language of its own. Repeated rows are scored and learned
    from each time. Without training rows all bytes are equally likely, and without
    documents there are no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.pmod(F.xxhash64(language), F.lit(0x7FFF)).cast("int").alias("language"),
                       whole(F.col(text)).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)).cast("int"))
    parts = size // PART_BYTES + 1
    used = store(blocks.groupBy("block").applyInPandas(
        lambda block: list_keys(block, parts), "block int, part int, keys binary, n binary"), "contexts-by-block")

    # At most 65,536 rows for each language.
    pairs = used.mapInPandas(count_pairs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    short = pairs["key"].to_numpy(np.int64), pairs["n"].to_numpy(float)
    ends = pairs[pairs["key"] % 256 == END[0]]
    texts = ends["n"].groupby(ends["key"] // 256 ** (ORDER + 1)).sum().to_dict()
    known = docs.sparkSession.sparkContext.broadcast(short)
    prices = store(used.groupBy("part").applyInPandas(
        lambda part: price_part(part, known.value), "block int, part int, prices binary, tokens long, distinct long"), "prices-by-block")
    tokens, distinct = prices.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct"))).first()

    def score_block(block: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        lowered, languages = [t.lower() for t in block["text"]], block["language"].to_numpy()
        words = list({END}.union(*(t.split() for t in lowered)))
        slices = []
        for keys, of in symbols(lowered, languages):
            at, found = pd.factorize(keys)
            slices.append((at.astype(np.int32), found, of.astype(np.int32)))
        lists = [word_keys(words), *(found for _, found, _ in slices)]
        place, listed = pd.factorize(np.concatenate(lists))
        # Prices come by part, and within a part in the order of the keys.
        order = np.argsort(listed)
        value = np.empty(len(listed))
        value[order[np.argsort(parts_of(listed[order], parts), kind="stable")]] = np.frombuffer(
            b"".join(values.sort_values("part")["prices"]), np.float32)
        of_words, *of_slices = np.split(value[place], np.cumsum([len(x) for x in lists[:-1]]))
        total = np.log10([(texts.get(x, 0) + 1) / (sum(texts.values()) + len(texts) + 1) for x in languages])
        for (at, _, of), value in zip(slices, of_slices):
            total += np.bincount(of, value[at], len(lowered))
        count = dict(zip(words, of_words.tolist()))
        out = []
        for text in lowered:
            n = np.array([count[w] for w in (*text.split(), END)])
            out.append((len(n), int((n > 0).sum()), tokens, np.log10((n + 1) / (tokens + distinct + 1)).sum()))
        scores = pd.DataFrame(out, columns=["n_tokens", "n_known", "train_tokens", "base_score"])
        return pd.concat([block[["doc_id", "learn"]].reset_index(drop=True), scores.assign(score=total)], axis=1)

    return blocks.groupBy("block").cogroup(prices.select("block", "part", "prices").groupBy("block")).applyInPandas(
        score_block, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
