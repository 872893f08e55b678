"""From raw documents to packed training sequences, one stored table after another.

Each stage takes (spark, docs, folder), works on everything the stage before it
kept and returns a DataFrame; all but the last return the columns of ``docs``.
``run`` writes each result as Parquet in the shared checkpoint folder and reads it
back for the next stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtrail.llm.decontamination import find_leaks
from dialtrail.llm.jaccard import similar_groups
from dialtrail.llm.packing import pack
from dialtrail.llm.pii import fit_tagger, personal_spans, redacted
from dialtrail.llm.quality import fit_quality, quality_score
from dialtrail.session import checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(quality_score(docs, model) >= 0.5)


def spare_name(docs: DataFrame, name: str) -> str:
    """``name``, longer if ``docs`` has a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that is the doc_id or, without one, a number of the row's own above all ids."""
    key = spare_name(docs, "row_key")
    return docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), F.lit(1 << 62) + F.monotonically_increasing_id())), key


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of similar texts.

    Rows that repeat both doc_id and text are one document. A row without a doc_id stays only if no similar one has an id.
    """
    keyed, key = with_row_key(docs)
    groups = similar_groups(keyed.select(F.col(key).alias("doc_id"), "text"))
    surplus = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(surplus, key, "left_anti").dropDuplicates([key, "text"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    keyed, key = with_row_key(docs)
    leaks = find_leaks(keyed.select(F.col(key).alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in the place of all personal data; ``n_chars`` follows the new text."""
    spans = spare_name(docs, "spans")
    found = docs.withColumn(spans, personal_spans(docs, fit_tagger(docs)))
    changed = F.size(spans) > 0
    out = found.withColumn("text", redacted(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all remaining texts into sequences of 1024 tokens."""
    return pack(docs, os.environ["TOKENIZER_DIR"], 1024)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder`` and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
