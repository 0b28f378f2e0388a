"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder of the other tables. Its result is written as Parquet and
read again, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.llm import contamination, near_duplicates, packing, repeated_lines, toxicity
from gatehouse.llm.queries import table
from gatehouse.plans.runtime import materialize

#: Probability from which a document counts as toxic.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that a classifier, learned from the labelled ones, doesn't call toxic."""
    weights = toxicity.learn(docs, table(spark, location, "labels"))
    return toxicity.score(docs, weights, name="toxicity").where(f"toxicity < {TOXIC}").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without repeated passages; those that held nothing else go."""
    return repeated_lines.remove_repeated_lines(docs).where("removed_lines = 0 or text <> ''").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each class of near duplicates, that with the smallest id."""
    others = near_duplicates.find_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.remove_contaminated(docs, table(spark, location, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents of ``location``."""
    docs = table(spark, location, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
