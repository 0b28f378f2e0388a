"""Collocations against plain counts, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from gatehouse.llm.collocations import find_collocations, occurrences, parse


def plain(rows, least, top):
    """The same result from all phrases of all texts."""
    f, out = Counter(), []
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            w = re.findall(r"[^\x20\x09]+", piece)
            f.update((lang or "und", *w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1))
    for lang in {k[0] for k in f}:
        found = []
        for phrase, a in f.items():
            if phrase[0] != lang or len(phrase) < 3 or a < least:
                continue
            w = phrase[1:]
            if any(len(x) == 4 and x[0] == lang and w in (x[1:3], x[2:4]) and n >= least and 100 * n >= 50 * a for x, n in f.items()):
                continue
            score, k = min((1000000 * a * a // (f[(lang, *w[:k])] * f[(lang, *w[k:])]), k) for k in range(1, len(w)))
            found.append((-score, -a, " ".join(w).encode(), f[(lang, *w[:k])], f[(lang, *w[k:])]))
        n = sum(c for x, c in f.items() if x[0] == lang and len(x) == 2)
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(4)
    words = ["New", "york", "é", "漢字", "a\x1cb", *"abcdefgh"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "!"]) for _ in range(rng.randint(0, 60)))
    rows = [(i, text(), rng.choice(["en", "en", "fr", None])) for i in range(80)]
    rows += [(80, None, "en"), (81, "", None), (82, " \n ", "de"), (83, "x y " * 5000, "en"), rows[0], (None, "one two " * 12, "de")]
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "doc_id long, text string, lang string, f long, phrase string")
    for top in (5, 2000):
        found = [tuple(r) for r in find_collocations(docs, top=top).collect()]
        assert sorted(found) == plain(rows, 10, top)
    assert find_collocations(docs.limit(0)).count() == 0


def test_chunks_hold_every_phrase_once():
    rng = random.Random(5)
    texts = [" ".join(str(rng.randint(0, 40)) for _ in range(rng.randint(0, 90))).encode() for _ in range(50)] * 2
    chunks = parse(texts)
    assert sum(chunks.values()) > len(chunks) > len(set(texts))
    everything = np.full(1 << 24, 255, np.uint8)
    for size in (1, 2, 3):
        words = [t.split() for t in texts]
        names, n = occurrences(list(chunks), np.array(list(chunks.values())), size, everything)
        assert dict(zip(names, n.tolist())) == Counter(b" ".join(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
