"""Document fingerprints by consistent weighted sampling.

Every distinct word of a text, weighted by how often it occurs, takes part in
a fixed number of draws.  A draw gives each term a gamma-based random value
that depends only on the term, the draw and the term's weight level, and
keeps the term with the smallest.  Two texts keep the same term at the same
level with a probability equal to their generalised Jaccard similarity (the
sum of smaller weights over the sum of larger ones), so the share of equal
draws estimates it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkspark.llm.store import written
from rinkspark.llm.text import mix, pieces, word_hashes
from rinkspark.session import ship_package

DRAWS = 128
#: Random numbers of at most this many terms are held at a time.
BLOCK_TERMS = 1 << 15
#: Short texts are drawn together in runs of about this many words, so that common terms are prepared once.
RUN_WORDS = 1 << 17

_DRAW_KEYS = mix(np.arange(1, DRAWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_SECOND = np.uint64(0xD1B54A32D192ED03)


def uniform(bits: np.ndarray) -> np.ndarray:
    """Two numbers above 0 and below 1 from the halves of each 64-bit hash."""
    numbers = bits.view(np.int32).astype(np.float32)
    numbers *= np.float32(2.0 ** -32 * (1 - 2.0 ** -20))
    numbers += np.float32(0.5)
    return numbers


@cache
def room() -> np.ndarray:
    """Memory for the random numbers of one block of terms, used again for every block."""
    return np.empty((4, BLOCK_TERMS, DRAWS), dtype=np.float32)


def random_numbers(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per term and draw: gamma(2) scale r, log of gamma(2) c, uniform shift b, and the value at weight 1.

    They follow from the whole 64-bit hash of the term and the number of the draw, and hold until the next call.
    """
    scale, log_c, shift, at_one = room()[:, :len(terms)]
    scrambled = mix(mix(terms))
    for low in range(0, len(terms), 64):
        rows = slice(low, low + 64)
        first = mix(scrambled[rows, None] ^ _DRAW_KEYS)
        second = mix(first + _SECOND)
        r, c, b = scale[rows], log_c[rows], shift[rows]
        # Minus the log of the product of two uniform numbers has a gamma(2) distribution.
        for bits, gamma in ((first, r), (second, c)):
            numbers = uniform(bits)
            np.log(numbers[:, ::2] * numbers[:, 1::2], out=gamma)
            np.negative(gamma, out=gamma)
        np.log(c, out=c)
        b[:] = uniform(mix(second[:, ::2] + _SECOND))
        np.subtract(c, r * (1 - b), out=at_one[rows])
    return scale, log_c, shift, at_one


def draw(words: np.ndarray, before: np.ndarray) -> list[bytes]:
    """For each text of a run, one byte per draw: a hash of the kept term and its weight level.

    ``before`` has the number of words before each text, and of all words.  A text without words gives no bytes.
    """
    terms, places = np.unique(words, return_inverse=True)
    bags = [np.unique(places[low:high], return_counts=True)
            for low, high in zip(before[:-1].tolist(), before[1:].tolist(), strict=True)]
    lowest = np.full((len(bags), DRAWS), np.inf, dtype=np.float32)
    kept = np.zeros((len(bags), DRAWS), dtype=np.uint64)
    every = np.arange(DRAWS)
    for start in range(0, len(terms), BLOCK_TERMS):
        scale, log_c, shift, at_one = random_numbers(terms[start:start + BLOCK_TERMS])
        for bag, (held, counts) in enumerate(bags):
            low, high = np.searchsorted(held, (start, start + BLOCK_TERMS))
            if low == high:
                continue
            at, weights = held[low:high] - start, counts[low:high]
            values, heavy = at_one[at], np.flatnonzero(weights > 1)
            levels = np.zeros((len(heavy) + 1, DRAWS), dtype=np.float32)
            if len(heavy):
                r, b = scale[at[heavy]], shift[at[heavy]]
                levels[1:] = np.floor(np.log(weights[heavy])[:, None].astype(np.float32) / r + b)
                values[heavy] = log_c[at[heavy]] - r * (levels[1:] - b) - r
            best = values.argmin(axis=0)
            level_rows = np.zeros(len(at), dtype=np.int64)
            level_rows[heavy] = np.arange(1, len(heavy) + 1)
            found = mix(terms[start + at[best]] + levels[level_rows[best], every].astype(np.uint64) * _SECOND)
            value = values[best, every]
            kept[bag] = np.where(value < lowest[bag], found, kept[bag])
            lowest[bag] = np.minimum(value, lowest[bag])
    prints = (kept >> np.uint64(56)).astype(np.uint8)
    return [row.tobytes() if len(held) else b"" for row, (held, _) in zip(prints, bags, strict=True)]


def fingerprints(texts: list[str]) -> list[bytes]:
    """DRAWS bytes per text; a text without words has an empty fingerprint."""
    prints = []
    for _, data, offsets in pieces(pa.array(texts, pa.large_string())):
        words, before = word_hashes(data, offsets)
        first = 0
        while first < len(before) - 1:
            last = max(first + 1, int(np.searchsorted(before, before[first] + RUN_WORDS, side="right")) - 1)
            prints += draw(words[before[first]:before[last]], before[first:last + 1] - before[first])
            first = last
    return prints


def likeness(a: bytes, b: bytes) -> float:
    """Estimated similarity: the share of equal bytes, less what one-byte hashes share by chance."""
    if not a or not b:
        return float(a == b)
    equal = np.count_nonzero(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)) / len(a)
    return max(0.0, (equal - 1 / 256) / (1 - 1 / 256))


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the beginning of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
    ("fingerprint", pa.binary()), ("edited_fingerprint", pa.binary()),
    ("near_edited", pa.float64()), ("near_next", pa.float64())])
RESULT_DDL = ("doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
              "near_edited double, near_next double")
EDGES = pa.schema([*RESULT, ("part", pa.int64()), ("edge", pa.string()), ("edge_text", pa.string())])


def compare(ids: list, texts: list[str]) -> pa.RecordBatch:
    """Result rows for all texts but the last, each compared with the one after it."""
    changed = [edited(a, b) for a, b in zip(texts, texts[1:], strict=False)]
    # A text and its edited one stand side by side, as they share most of their terms.
    prints = fingerprints([t for pair in zip(texts, changed, strict=False) for t in pair] + texts[-1:])
    own, other = prints[::2], prints[1::2]
    return pa.RecordBatch.from_arrays([
        pa.array(ids[:len(changed)], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
        pa.array(own[:-1], pa.binary()), pa.array(other, pa.binary()),
        pa.array([likeness(a, b) for a, b in zip(own, other, strict=False)], pa.float64()),
        pa.array([likeness(a, b) for a, b in zip(own, own[1:], strict=False)], pa.float64())], schema=RESULT)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, its edited text, and compare it with the next document by doc_id.

    Documents are sorted in ranges of ids.  The last one of a range needs the
    first one of the next: these few rows are set aside with their texts and
    matched afterwards.  After the last document comes the first.  Null texts
    are empty, null ids come first, and rows with equal ids follow by text hash.
    """
    ship_package(docs.sparkSession)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, texts, first = TaskContext.get().partitionId(), [], [], True
        for batch in batches:
            ids += batch.column(0).to_pylist()
            texts += batch.column(1).to_pylist()
            if first and texts:
                yield edge_row(part, "first", ids[0], texts[0])
                first = False
            if len(texts) > 1:
                rows = compare(ids, texts)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.string()),
                     pa.nulls(len(rows), pa.string())], schema=EDGES)
                ids, texts = ids[-1:], texts[-1:]
        if texts:
            yield edge_row(part, "last", ids[0], texts[0])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield compare([doc_id], [text, following])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    walked = written(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(walk, RESULT_DDL + ", part long, edge string, edge_text string"), "fingerprints")
    firsts = walked.where("edge = 'first'").select("part", F.col("edge_text").alias("following"))
    parts = walked.where("edge = 'first'").select("part")
    line = Window.orderBy("part")
    following = parts.select("part", F.coalesce(F.lead("part").over(line), F.min("part").over(Window.partitionBy()))
                             .alias("next_part"))
    lasts = (walked.where("edge = 'last'").join(following, "part").select("next_part", "doc_id", "edge_text")
             .join(firsts.withColumnRenamed("part", "next_part"), "next_part")
             .select("doc_id", "edge_text", "following"))
    return walked.where("edge is null").select(*RESULT.names).unionByName(lasts.mapInArrow(finish, RESULT_DDL))


def edge_row(part: int, edge: str, doc_id: int | None, text: str) -> pa.RecordBatch:
    """A row that sets aside the first or last document of a range."""
    return pa.RecordBatch.from_pylist([{"doc_id": doc_id, "part": part, "edge": edge, "edge_text": text}], schema=EDGES)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all documents and their edited texts; fingerprints are written in hexadecimal."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return compare_with_next(docs).select(
        "doc_id", "n_chars", "edited_sha256", F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next")
