"""Concatenate tokenized documents and cut them into sequences of one length.

Documents are laid end to end in the order of the stored token table. Its tasks
number their own tokens in a first pass; prefix sums over the tasks' totals (one
row for each task) turn those numbers into places in the whole corpus. A
document's tokens are then cut wherever a multiple of the sequence length falls,
so only the last sequence can hold fewer tokens. A document that crosses a
boundary gives one record for each sequence that it reaches into.
"""

from __future__ import annotations

import base64
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtrail.session import checkpoint_dir, ship_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the byte-level vocabulary divides text before merging bytes."""

END_OF_TEXT = "<|endoftext|>"
"""The one string that is a token of its own wherever a text holds it."""

RANK_FILE = "byte_bpe_50k.tiktoken"
END = 0
NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content; the first free id is that of ``END_OF_TEXT``."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def token_table(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Tokenize every whole text once and store its ids, each text followed by the end id.

    Returns doc_id, part (the task that wrote the row), start (tokens before the
    document in its task) and ids. Null texts count as empty. Ids are
    kept in 16 bits, which hold the whole vocabulary. The table lies in the
    checkpoint folder, so later passes read the same order even after an executor is lost.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(os.path.join(tokenizer_dir, RANK_FILE), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, start = load_encoding(ranks.value), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                ids = [np.append(encoding.encode_to_numpy(t or "", allowed_special="all"), END).astype("<u4") for t in rows.column("text").to_pylist()]
                counts = np.fromiter(map(len, ids), np.int64, len(ids))
                starts = start + np.cumsum(counts) - counts
                start += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("part"), pa.array(starts), pa.array([i.astype("<u2").tobytes() for i in ids])],
                    ["doc_id", "part", "start", "ids"],
                )

    path = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    rows = documents.select(F.col("doc_id").cast("long"), F.spark_partition_id().alias("part"), F.col("text").cast("string"))
    rows.mapInArrow(encode, "doc_id long, part int, start long, ids binary").write.parquet(path)
    return spark.read.parquet(path)


def pack(documents: DataFrame, tokenizer_dir: str, length: int = 1024) -> DataFrame:
    """One row for each piece of a document that lies in one sequence of ``length`` tokens.

    Columns: doc_id, start (the document's tokens before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id, offset (place in the sequence). Every document has at least its end
    token, so empty and null texts appear too; equal rows are packed one by one; an
    empty table gives no rows.
    """
    tokens = token_table(documents, tokenizer_dir)
    totals = tokens.groupBy("part").agg(F.sum(F.octet_length("ids") / 2).cast("long").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("start")).alias("place"), "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, place, data in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(data, "<u2").astype("<u4")
                edges = [0, *range(length - place % length, len(ids), length), len(ids)]
                for first, last in zip(edges, edges[1:]):
                    sequence, offset = divmod(place + first, length)
                    out.append((doc_id, first, last - first, zlib.crc32(ids[first:last]), len(ids), sequence, offset))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 7, NAMES)

    return placed.mapInArrow(cut, ", ".join(f"{n} long" for n in NAMES))

