"""Jobs that run this package's operators over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm import (collocations, compression_model, contamination, licenses, near_duplicates,
                           neighbours, packing, quality, shards, toxicity, vector_codes, warc)
from gatehouse.plans.runtime import materialize, scratch_location


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == part


def decontamination(spark: SparkSession, location: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return contamination.find_benchmark_items(table(spark, location, "documents"), table(spark, location, "benchmark"))


def license_scan(spark: SparkSession, location: str) -> DataFrame:
    """The licences that documents state."""
    return licenses.find_licenses(table(spark, location, "documents"))


def quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge_quality(table(spark, location, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def sharding(spark: SparkSession, location: str) -> DataFrame:
    """24 shards of nearly equal bytes over all documents."""
    placed = shards.assign_shards(table(spark, location, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, held = table(spark, location, "documents"), held_out(3, 1)
    weights = toxicity.learn(docs, table(spark, location, "labels").where(~held))
    return toxicity.score(docs, weights).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def sequence_packing(spark: SparkSession, location: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 2048 tokens."""
    return packing.pack(table(spark, location, "documents"))


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    return compression_model.score(table(spark, location, "documents"), ~held_out(7, 2)).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_archives(spark: SparkSession, location: str) -> DataFrame:
    """Writes all pages to WARC archives, reads these back and lists their records."""
    folder = scratch_location(spark, "archives")
    index = materialize(warc.write_archives(table(spark, location, "pages"), folder), "archive-index")
    return warc.read_archives(index, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Classes of documents that share 80 % of their four-word shingles."""
    return near_duplicates.find_near_duplicates(table(spark, location, "documents"), size=4)


def phrase_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations.find_collocations(table(spark, location, "documents"))


def compressed_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding as 16 one-byte codes, with its error and that of its label."""
    coded, books = vector_codes.compress(table(spark, location, "embeddings"))
    return vector_codes.with_label_error(coded).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return neighbours.nearest_neighbours(table(spark, location, "embeddings"), F.col("vec_id") % 20 == 0)
