"""Quality rules as a cascade: each document meets the rule that rejects most per second first.

All rules must hold for a document to stay, so their order changes only the
work. Every rule is timed on a sample, together with the share of documents it
rejects, and the rules then run as nested conditions: a document that one rule
rejects is not looked at by the later ones.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.text import let, whole, words
from gatehouse.plans.runtime import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Documents looked at to order the rules. The sample decides no document's fate.
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a document to drop; it sees the text and the measures."""

    name: str
    rejects: Callable[[Column, Column], Column]


def count_of(text: Column, letters: str) -> Column:
    """Characters of the text in the regular expression's class ``letters``."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{letters}]", ""))


RULES = (
    Rule("symbols", lambda text, m: m.n_symbols > 0.1 * m.n_words),
    Rule("repeated lines", lambda text, m: m.n_dup_lines > 0.3 * F.size(F.split(text, "\n"))),
    Rule("word length", lambda text, m: ~m.word_chars.between(2 * m.n_words, 20 * m.n_words)),
    Rule("exclamations", lambda text, m: count_of(text, "!") > 0.05 * F.length(text)),
    Rule("capitals", lambda text, m: count_of(text, r"\p{Lu}") > 0.4 * F.length(text)),
)


def repeated_words(tokens: Column) -> Column:
    """Words inside ``WINDOW``-word windows that the text holds twice or more."""
    def covered(marked: Column) -> Column:
        # marked: starts of repeated windows in order; each adds the words up to the next start.
        reach = F.transform(marked, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(marked, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeats(windows: Column) -> Column:
        by_hash = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        marked = let(by_hash, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: (x.h == F.get(s, k + 1).h) | ((k > 0) & (x.h == F.get(s, F.greatest(k - 1, F.lit(0))).h))),
            lambda x: x.i)))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            let(marked, covered))

    def windows_of(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    return F.when(F.size(tokens) <= WINDOW, F.lit(0)).otherwise(
        let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: let(windows_of(h), repeats)))


def measures(text: Column) -> Column:
    """Counts that the rules use, as one struct; all are 0 for null and for empty texts."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words")))


def order_rules(texts: DataFrame, rules: tuple[Rule, ...] = RULES,
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejected documents per second on about ``sample_rows`` documents."""
    total = texts.count()
    sample = texts.sample(min(1.0, sample_rows / max(total, 1)), seed=7)
    sample = materialize(sample.withColumn("m", measures(F.col("text"))), "rule-sample")
    scores = {}
    # A first pass over an expression that rejects nothing compiles and warms the scan.
    for rule in (Rule("warm-up", lambda text, m: F.length(text) < 0), *rules):
        began = time.perf_counter()
        rejected = sample.agg(F.avg(rule.rejects(F.col("text"), F.col("m")).cast("int"))).first()[0] or 0.0
        scores[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda r: -scores[r.name])


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Every row of ``docs`` with its measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words or with over 30 % of their
    words in repeated windows. Null and empty texts fail it. Rows are judged one
    by one, so repeated rows get equal verdicts and an empty table stays empty.
    Columns of ``docs`` that have the name of an added column are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    body = whole(F.col(text))
    kept = F.lit(True)
    for rule in reversed(order_rules(docs.select(F.col(text).alias("text")).where("text is not null"), rules, sample_rows)):
        kept = F.when(F.coalesce(rule.rejects(body, F.col("__m")), F.lit(False)), False).otherwise(kept)
    failed = (F.col("__m.n_words") < 20) | (100 * F.col("__m.n_repeat_words") > 30 * F.col("__m.n_words"))
    return (docs.withColumn("__m", measures(body))
            .withColumns({"base_failed": failed, "kept": F.when(failed, False).otherwise(kept)})
            .withColumns({c: F.col(f"__m.{c}") for c in added}).drop("__m"))
