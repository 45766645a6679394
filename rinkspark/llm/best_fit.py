"""Pack documents into as few fixed-size token sequences as possible.

Only documents longer than a sequence are cut.  Pieces above a third of a
sequence fit at most twice into one, so they are matched first: from the
longest on, each gets the longest partner that still fits.  Smaller pieces
follow in falling length, each into the sequence with the smallest sufficient
gap.

How pieces are packed depends only on how many there are of each length.  So
the plan is made from these counts, at most one per possible length, and covers
any number of documents: it says where the pieces of one length go, from the
first to the last.  Each piece then looks up its place by its number among the
pieces of its length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkspark.llm.store import sized, written
from rinkspark.llm.tokens import shared_encoder
from rinkspark.session import ship_package

#: Results are passed on whenever ids of about this many bytes are ready.
BATCH_BYTES = 16 << 20


class Plan:
    """Where pieces go, in lines of (length, first number, first sequence, pieces per sequence, offset).

    A line holds for the pieces of its length from its first number to the
    next line's.  Sequences with equal gaps are handled together, so there
    are a few lines per length however many pieces there are.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left, self.sequences = capacity, dict(counts), 0
        self.numbers = dict.fromkeys(counts, 0)
        self.lines: list[tuple[int, int, int, int, int]] = []
        #: Sequences with space left: gap -> [(first sequence, how many)], and the gaps in order.
        self.open: dict[int, list[tuple[int, int]]] = {}
        self.gaps: list[int] = []
        lengths = sorted(length for length, count in counts.items() if count)
        large = [length for length in lengths if 3 * length > capacity]
        self.match(large)
        for length in reversed(lengths[:len(lengths) - len(large)]):
            self.fit(length)

    def put(self, length: int, first: int, sequences: int, each: int, gap: int) -> None:
        """Put ``each`` pieces of a length into every one of some sequences with the same gap."""
        self.lines.append((length, self.numbers[length], first, each, self.capacity - gap))
        self.numbers[length] += sequences * each
        self.left[length] -= sequences * each

    def leave(self, first: int, sequences: int, gap: int) -> None:
        if sequences and gap:
            if gap not in self.open:
                self.open[gap] = []
                insort(self.gaps, gap)
            self.open[gap].append((first, sequences))

    def match(self, large: list[int]) -> None:
        """Pair large pieces, from the longest on, each with the longest that fits beside it."""
        while large:
            length = large[-1]
            at = bisect_left(large, self.capacity - length + 1) - 1
            partner = large[at] if at >= 0 else None
            if partner == length and self.left[length] == 1:
                partner = large[at - 1] if at else None
            if partner == length:
                sequences, each, gap = self.left[length] // 2, 2, self.capacity - 2 * length
            else:
                sequences, each, gap = self.left[length], 1, self.capacity - length
                if partner:
                    sequences, gap = min(sequences, self.left[partner]), gap - partner
            self.put(length, self.sequences, sequences, each, self.capacity)
            if partner not in (None, length):
                self.put(partner, self.sequences, sequences, 1, self.capacity - length)
            self.leave(self.sequences, sequences, gap)
            self.sequences += sequences
            for done in {length, partner} - {None}:
                if not self.left[done]:
                    large.pop(bisect_left(large, done))

    def fit(self, length: int) -> None:
        """Put all pieces of a length where they leave the smallest gap; open new sequences if none has space."""
        while self.left[length]:
            at = bisect_left(self.gaps, length)
            if at == len(self.gaps):
                new = -(-self.left[length] // (self.capacity // length))
                self.leave(self.sequences, new, self.capacity)
                self.sequences += new
                continue
            gap = self.gaps[at]
            first, sequences = self.open[gap].pop()
            if not self.open[gap]:
                del self.open[gap], self.gaps[at]
            # The sequence that has just taken a piece has the smallest gap, so it is filled first.
            each = min(gap // length, self.left[length])
            used = min(sequences, self.left[length] // each)
            self.put(length, first, used, each, gap)
            self.leave(first, used, gap - each * length)
            self.leave(first + used, sequences - used, gap)

    def table(self) -> np.ndarray:
        """The lines as columns, in order of length and first number."""
        return np.array(sorted(self.lines), dtype=np.int64).reshape(-1, 5).T


def find_places(plan: np.ndarray, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, given by their length and their number among those of that length."""
    lengths, numbers, sequences, each, offsets = plan
    line = np.searchsorted(lengths << 44 | numbers, length << 44 | number, side="right") - 1
    inside = number - numbers[line]
    return sequences[line] + inside // each[line], offsets[line] + inside % each[line] * length


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Documents as token ids, cut where they exceed a sequence.

    ``task`` and ``number`` count the pieces of each length within the task that wrote them."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = shared_encoder(tokenizer.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows, size = [], 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                data = np.append(ids, end_id).astype("<u4").tobytes()
                for piece, start in enumerate(range(0, len(data) // 4, capacity)):
                    part = data[4 * start:4 * (start + capacity)]
                    length = len(part) // 4
                    rows.append((doc_id, piece, start, length, part, task, int(seen[length])))
                    seen[length] += 1
                size += len(data)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), TYPES)), names=NAMES)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), TYPES)), names=NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary, task int, number long")


NAMES = ["doc_id", "piece", "start", "length", "ids", "task", "number"]
TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]


def pack_best_fit(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``capacity`` ids.

    ``tokenizer_path`` is a tokenizer's JSON file, readable by the driver.
    Each document ends with ``end_id``, so a null or empty text gives a piece
    of one id.  Returns, per piece: doc_id, piece (from 0), start (ids before
    it in its document), length, ids (little-endian unsigned 32-bit integers),
    sequence_id, and offset, its place in the sequence.  Repeated rows are
    packed each for itself; an empty table gives no rows; further columns are
    ignored.
    """
    pieces = written(token_pieces(docs, tokenizer_path, capacity, end_id), "token-pieces")
    found = written(pieces.groupBy("task", "length").agg(F.count("*").alias("pieces")), "piece-counts")
    # One row for each possible length at most.
    counts = {row.length: row.pieces for row in found.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(Plan(counts, capacity).table())

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = find_places(plan.value, length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = written(found.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before")),
                     "pieces-before")
    return (pieces.join(sized(before), ["task", "length"])
            .withColumn("place", place("length", F.col("before") + F.col("number")))
            .select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset"))


def best_fit_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; token ids are returned as a checksum.

    ``tokenizer_dir`` holds the tokenizer file and defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_best_fit(docs, os.path.join(folder, "word_bpe_49k.json")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
