"""Pack documents into training sequences by power-of-two decomposition.

A document's token ids are cut into pieces whose lengths are powers of two,
longest first, as in the binary form of its length.  Every piece is a
sequence of its own, so no sequence crosses documents and none needs padding.
Batches of equal shape come from sequences of equal length (``bucket``).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkspark.llm.tokens import shared_encoder
from rinkspark.session import ship_package

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Power-of-two lengths, in falling order, that add up to ``tokens``; none exceeds ``longest``."""
    lengths = [longest] * (tokens // longest)
    rest = tokens % longest
    return lengths + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut the token ids of every document into pieces that are sequences of their own.

    ``tokenizer_path`` is a tokenizer's JSON file, readable by the driver.  Each
    document ends with ``end_id``, so a null or empty text gives one piece of
    one token.  Returns, per piece: doc_id, start (ids before it in its
    document), length, doc_tokens, ids (little-endian unsigned 32-bit
    integers), bucket (the length's power of two), sequence_id and offset,
    which is 0.  Sequences of equal length stand together, in runs from about
    16 MB of ids, so batches of one shape are read in one go.  Repeated rows
    are packed each for itself; an empty table gives no rows; further columns
    are ignored.  ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value)
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                ids = np.append(ids, end_id)
                data, start = ids.astype("<u4").tobytes(), 0
                for length in piece_lengths(len(ids), longest):
                    rows.append((doc_id, start, length, len(ids), data[4 * start:4 * (start + length)]))
                    start += length
                size += len(data)
                if size > 16 << 20:
                    yield piece_batch(rows)
                    rows, size = [], 0
            if rows:
                yield piece_batch(rows)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)
    return pieces.select("*", F.log2("length").cast("int").alias("bucket"),
                         F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    """The pieces as an Arrow batch, those of equal length side by side."""
    rows.sort(key=lambda row: row[2], reverse=True)
    doc_id, start, length, doc_tokens, ids = zip(*rows, strict=True)
    return pa.record_batch(
        [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
         pa.array(doc_tokens, pa.int64()), pa.array(ids, pa.binary())],
        names=["doc_id", "start", "length", "doc_tokens", "ids"])


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; token ids are returned as a checksum.

    ``tokenizer_dir`` holds the tokenizer file and defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(folder, "byte_bpe_50k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "bucket")
