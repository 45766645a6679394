"""Quality rules whose cutoffs carry a proven limit on false rejections.

A rule rejects documents whose signal lies above a cutoff.  For each stratum
(language) and signal the cutoff is lowered step by step.  A step is taken
only while an exact binomial test on labelled good documents rules out that
more than the allowed share of good documents would be rejected.  Testing in
that fixed order needs no correction between steps; the error probability is
divided among all strata and signals.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkspark.llm.store import null_key, written
from rinkspark.llm.text import SPACES, byte_class, pieces, window_hashes, word_hashes
from rinkspark.session import ship_package

SYMBOLS = byte_class(*[(ord(c), ord(c)) for c in "#*$%&|<>"])
#: First bytes of UTF-8 characters, white space apart.
WORD_CHARACTERS = byte_class((0x00, 0x7F), (0xC0, 0xFF)) & ~SPACES
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Cutoffs are tried on a grid of this many steps from 1 down to 0.
STEPS = 200

SIGNALS = {
    "symbol_share": "least(n_symbols / greatest(word_chars, 1), 1D)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in a window of 8 words that occurs twice or more."""
    windows = window_hashes(words, WINDOW)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    gaps = np.diff(starts, append=starts[-1] + WINDOW)
    return int(np.minimum(gaps, WINDOW).sum())


def repeated_lines(text: bytes) -> int:
    """How many lines with a word are equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def count_signals(column: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of every row of a string column; null rows are empty."""
    counts = {name: np.zeros(len(column), dtype=np.int64) for name in COUNTS}
    for first, data, offsets in pieces(column):
        rows = slice(first, first + len(offsets) - 1)
        words, before = word_hashes(data, offsets)
        counts["n_words"][rows] = np.diff(before)
        for name, table in (("word_chars", WORD_CHARACTERS), ("n_symbols", SYMBOLS)):
            counts[name][rows] = np.diff(np.concatenate([[0], np.cumsum(table[data])])[offsets])
        for row in range(len(offsets) - 1):
            counts["n_dup_lines"][first + row] = repeated_lines(data[offsets[row]:offsets[row + 1]].tobytes())
            counts["n_repeat_words"][first + row] = repeated_words(words[before[row]:before[row + 1]])
    return counts


def quality_counts(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, stratum (its language) and the COUNTS of its whole text."""
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_signals(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *map(pa.array, counts.values())],
                names=["doc_id", "stratum", *counts])

    schema = "doc_id long, stratum string, " + ", ".join(f"{name} long" for name in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), null_key("lang"), "text").mapInArrow(measure, schema)


def failed_base() -> Column:
    """Fewer than 20 words, or over 30 % of words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def at_most(successes: int, trials: int, chance: float) -> float:
    """The exact probability of at most so many successes in independent trials."""
    logs = [math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
            + k * math.log(chance) + (trials - k) * math.log1p(-chance) for k in range(successes + 1)]
    return min(1.0, math.fsum(map(math.exp, logs)))


def lowest_cutoff(above: list[int], total: int, rate: float, error: float) -> float:
    """The lowest cutoff certified to reject at most ``rate`` of good documents.

    ``above[s]`` is the number of good documents with a signal above s / STEPS.
    Without enough documents to certify any cutoff, 1.0 is returned: nothing is rejected.
    """
    cutoff = STEPS
    for step in range(STEPS - 1, -1, -1):
        if above[step] > rate * total or at_most(above[step], total, rate) > error:
            break
        cutoff = step
    return cutoff / STEPS


def fit_cutoffs(good: DataFrame, rate: float = 0.01, error: float = 0.05) -> dict[str, dict[str, float]]:
    """Cutoffs by stratum and signal from a table of good documents' counts.

    With probability 1 - ``error``, no stratum loses more than ``rate`` of its
    good documents to all rules together.  The driver sees one small histogram
    per stratum and signal.
    """
    bins = F.array(*[F.struct(F.lit(name).alias("signal"), F.ceil(F.expr(signal) * STEPS).alias("bin"))
                     for name, signal in SIGNALS.items()])
    histogram: dict = defaultdict(lambda: [0] * (STEPS + 1))
    for row in (good.select("stratum", F.inline(bins)).groupBy("stratum", "signal", "bin")
                .agg(F.count("*").alias("documents")).collect()):
        histogram[row.stratum, row.signal][int(row.bin)] += row.documents
    cutoffs: dict[str, dict[str, float]] = defaultdict(dict)
    for (stratum, signal), counts in histogram.items():
        above = [sum(counts[step + 1:]) for step in range(STEPS)]
        cutoffs[stratum][signal] = lowest_cutoff(above, sum(counts), rate / len(SIGNALS), error / len(histogram))
    return dict(cutoffs)


def judge(counted: DataFrame, cutoffs: dict[str, dict[str, float]]) -> DataFrame:
    """Add base_failed and kept; a stratum without cutoffs loses documents to the base rule only."""
    spark = counted.sparkSession
    rows = [(stratum, *[signals.get(name, 1.0) for name in SIGNALS]) for stratum, signals in cutoffs.items()]
    limits = spark.createDataFrame(rows, "stratum string, " + ", ".join(f"{name}_cutoff double" for name in SIGNALS))
    passes = F.lit(True)
    for name, signal in SIGNALS.items():
        passes = passes & (F.expr(signal) <= F.coalesce(f"{name}_cutoff", F.lit(1.0)))
    return (counted.join(F.broadcast(limits), "stratum", "left").withColumn("base_failed", failed_base())
            .withColumn("kept", ~F.col("base_failed") & passes))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the base rule and by cutoffs fitted to the labelled good documents.

    A null text has no words and fails the base rule.  If an id is labelled
    more than once, it counts as good when any label says so.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    counted = written(quality_counts(docs), "quality-counts")
    good_ids = labels.where("quality = 1").select("doc_id").distinct()
    good = counted.where(~failed_base()).join(good_ids, "doc_id", "left_semi")
    return judge(counted, fit_cutoffs(good)).select("doc_id", *COUNTS, "base_failed", "kept")
