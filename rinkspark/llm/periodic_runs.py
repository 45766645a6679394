"""Find stretches of text that repeat themselves, such as a phrase printed over and over, and collapse them.

A run is a longest possible stretch of words in which words one period apart
are equal, with at least four periods.  Every word of a run stands at least
four times in it.  So words that are rarer than that within the text cannot be
part of a run and split the text into segments; within a segment, further
words become too rare and split it again, until nothing changes.  Ordinary
prose falls apart this way.  Only what survives is scanned for each lag.

The scan looks at every lag q in blocks of q words: a run covers three whole
blocks with equal contents, which sums over word codes tell at once.  Each
find is then followed to both ends, word by word, so results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkspark.llm.text import mix
from rinkspark.session import ship_package

MIN_PERIODS = 4
MIN_WORDS = 6
#: Splitting a text stops once this many times its words were counted; the scan needs no fully split text.
SPLIT_EFFORT = 64
#: Results are passed on whenever texts of about this many bytes are done.
BATCH_BYTES = 16 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def segments(words: np.ndarray) -> list[tuple[int, int]]:
    """The stretches (start, stop) of a text's word numbers that may hold runs."""
    places, effort, found = np.arange(len(words)), SPLIT_EFFORT * len(words), []
    while len(places):
        segment = np.cumsum(np.diff(places, prepend=places[0]) > 1)
        lengths = np.bincount(segment)
        long = lengths[segment] >= MIN_WORDS
        if not long.all():
            places = places[long]
            continue
        effort -= len(places)
        _, word, count = np.unique(segment * (words.max() + 1) + words[places], return_inverse=True, return_counts=True)
        frequent = count[word] >= MIN_PERIODS
        split = np.bincount(segment[~frequent], minlength=len(lengths)) > 0
        if effort < 0:
            split[:] = False
        stops = np.cumsum(lengths)
        found += [(int(places[stop - length]), int(places[stop - 1]) + 1)
                  for stop, length in zip(stops[~split], lengths[~split], strict=True)]
        places = places[frequent & split[segment]]
    return sorted(found)


def equal_words(one: np.ndarray, other: np.ndarray) -> int:
    """How many words at the beginning of two sequences agree."""
    at, step = 0, 64
    while at < min(len(one), len(other)):
        stop = min(at + step, len(one), len(other))
        differ = one[at:stop] != other[at:stop]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = stop, 2 * step
    return at


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of one segment."""
    size, longest = len(words), len(words) // MIN_PERIODS
    powers = np.cumprod(np.full(size + 1, _BASE | np.uint64(1)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.astype(np.uint64) + _BASE) * powers[:size])])
    covered_to = np.zeros(size + 1, dtype=np.int64)
    runs = []

    def follow(lag: int, places: np.ndarray) -> None:
        # What lies whole within a run of a shorter period repeats that one.
        places = places[covered_to[places] < places + 3 * lag]
        while len(places):
            at = int(places[0])
            stop = at + lag + equal_words(words[at:], words[at + lag:])
            start = at - equal_words(words[:at][::-1], words[lag:at + lag][::-1])
            if stop - start >= max(MIN_WORDS, MIN_PERIODS * lag):
                runs.append((start, stop - start, lag))
                np.maximum(covered_to[start:stop], stop, out=covered_to[start:stop])
            places = places[max(1, int(np.searchsorted(places, stop - lag))):]

    # Short lags have many blocks and are taken one by one; long ones have few, so all lags are tried block by block.
    short = min(longest, math.isqrt(size))
    for lag in range(1, short + 1):
        blocks = np.diff(sums[::lag])
        same = blocks[:-1] * powers[lag - 1] == blocks[1:]
        places = np.flatnonzero(same[:-1] & same[1:]) * lag
        if len(places):
            follow(lag, places)
    hits = []
    for block in range(size // (short + 1) - 2):
        lags = np.arange(short + 1, min(longest, size // (block + 3)) + 1)
        first, second, third = (sums[(block + k + 1) * lags] - sums[(block + k) * lags] for k in range(3))
        factor, places = powers[lags - 1], block * lags
        same = (first * factor == second) & (second * factor == third) & (covered_to[places] < places + 3 * lags)
        hits.append(np.stack([lags[same], places[same]]))
    if hits:
        lags, places = np.concatenate(hits, axis=1)
        order = np.lexsort((places, lags))
        for group in np.split(order, np.flatnonzero(np.diff(lags[order])) + 1):
            if len(group):
                follow(int(lags[group[0]]), places[group])
    return runs


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text's words, by start and then period."""
    known: dict = {}
    codes = np.array([known.setdefault(word, len(known)) for word in words], dtype=np.int64)
    return sorted((low + start, length, period) for low, high in segments(codes)
                  for start, length, period in scan_lags(codes[low:high]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that any run repeats: each run keeps its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def with_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, runs (array of start, length, period in words) and the collapsed text.

    Words are separated by ASCII white space and compared exactly, over the
    whole text.  The collapsed text joins the kept words by single spaces.  A
    null or empty text has no runs and an empty collapsed text; repeated rows
    are treated each for itself; an empty table gives no rows; further
    columns are ignored.  Every row is worked on alone, so nothing is shuffled.
    """
    ship_package(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size, runs, ends, texts = 0, 0, [], [0], []
            for row, text in enumerate(batch.column(1)):
                words = (text.as_py() or "").encode().split()
                found = find_runs(words)
                runs += found
                ends.append(len(runs))
                texts.append(b" ".join(collapse(words, found)))
                size += len(texts[-1])
                if size > BATCH_BYTES or row == batch.num_rows - 1:
                    columns = np.array(runs, dtype=np.int64).reshape(-1, 3).T
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, row + 1 - first),
                         pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                  pa.StructArray.from_arrays(list(map(pa.array, columns)), fields=list(_RUN))),
                         pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])
                    first, size, runs, ends, texts = row + 1, 0, [], [0], []

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and checksums of all runs and of the collapsed text.

    The longest run has the greatest length, then the smallest start, then
    the smallest period; without runs its four columns are null.
    ``exponent_milli`` is its length in thousandths of a period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    found = with_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
        F.expr("longest.length * 1000 div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
