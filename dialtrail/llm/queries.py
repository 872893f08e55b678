"""Queries over a folder of Parquet tables, each a thin use of one operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtrail.llm.decontamination import find_leaks
from dialtrail.llm.divergence import source_divergence
from dialtrail.llm.jaccard import similar_groups
from dialtrail.llm.labelled import fold
from dialtrail.llm.language_model import score_documents
from dialtrail.llm.near_vectors import near_vectors
from dialtrail.llm.packing import pack
from dialtrail.llm.pii import fit_tagger, personal_spans
from dialtrail.llm.quality import fit_quality, quality_score
from dialtrail.llm.repeats import remove_repeats
from dialtrail.llm.sharding import shard_documents
from dialtrail.llm.toxicity import fit_toxicity, toxicity_score


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels is kept out of training."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = fit_toxicity(documents, labels.filter(fold(F.col("doc_id"), 3) != 1))
    scored = documents.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), toxicity_score(documents, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a third of the labels is kept out of training."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = fit_quality(documents, labels.filter(fold(F.col("doc_id"), 3) != 1))
    scored = documents.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), quality_score(documents, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most, equal texts together."""
    sharded = shard_documents(read(spark, folder, "documents"), 24)
    return sharded.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(read(spark, folder, "documents"), os.environ["TOKENIZER_DIR"], 1024)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, whole or with few edits, and where."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by pattern, and all spans as kind:start:end."""
    documents = read(spark, folder, "documents")
    found = documents.select("doc_id", personal_spans(documents, fit_tagger(documents)).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["pattern"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def near_vectors_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.9."""
    return near_vectors(read(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return similar_groups(read(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return remove_repeats(read(spark, folder, "documents")).drop("kept")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model that a tenth of them is kept out of."""
    held_out = fold(F.col("doc_id"), 10) == 0
    scores = score_documents(read(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in their words, and by which words most."""
    return source_divergence(read(spark, folder, "documents"))
