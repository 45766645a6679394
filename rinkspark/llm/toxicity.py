"""Score texts for toxicity with a factorization machine over hashed terms.

A term is a word or the beginning of a word, so inflected forms share what is
learned.  Besides a weight, every term has a short vector; the products of
these vectors score pairs of terms.  A pair can thus be toxic where neither
term is, such as a mild insult together with the name of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkspark.llm.text import byte_class, pieces, word_hashes
from rinkspark.session import ship_package

#: All ASCII but letters parts words.
NOT_LETTERS = byte_class((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Word beginnings of these many bytes are terms too.
BEGINNINGS = (4, 6)

#: At most this many labelled documents are used to fit the model.
SAMPLE_ROWS = 12_000
REJECT_FROM = 0.7


class Machine(NamedTuple):
    """Sorted term hashes with their weights and vectors, and the score of a text without known terms."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float


def term_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its terms; null rows have none."""
    for _, data, offsets in pieces(column):
        words, before = word_hashes(data, offsets, lower=True, between=NOT_LETTERS)
        kinds = [words] + [word_hashes(data, offsets, True, NOT_LETTERS, size)[0] for size in BEGINNINGS]
        for low, high in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
            yield np.unique(np.concatenate([kind[low:high] for kind in kinds]))


def raw_scores(machine: Machine, known: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of a batch of documents and the sums of their vectors.

    ``known`` holds the places of all documents' terms, one document after the
    other; ``starts`` says where each begins.  Every document needs a term.
    """
    vectors = machine.vectors[known]
    sums = np.add.reduceat(vectors, starts)
    pairs = 0.5 * ((sums ** 2).sum(axis=1) - np.add.reduceat((vectors ** 2).sum(axis=1), starts))
    return machine.bias + np.add.reduceat(machine.weights[known], starts) + pairs, sums


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def fit(documents: list[np.ndarray], toxic: np.ndarray, size: int = 4, epochs: int = 12, rate: float = 0.03,
        decay: float = 1e-3, least: int = 5, seed: int = 5) -> Machine:
    """Fit a machine to term sets and 0/1 labels by batched gradient steps with adaptive rates.

    Terms in fewer than ``least`` documents are left out.  Frequent ones stay,
    as they may be insults or names of groups; the decay keeps the weights of
    those that tell nothing small.  With labels of one kind only, the machine
    knows no terms and gives every text the share of toxic labels.
    """
    share = float(np.clip(toxic.mean(), 1e-3, 1 - 1e-3)) if len(toxic) else 1e-3
    bias = float(np.log(share / (1 - share)))
    none = Machine(np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, size)), bias)
    if not len(toxic) or toxic.min() == toxic.max():
        return none
    terms = frequent_terms(documents, least)
    if not len(terms):
        return none
    places = all_places(terms, documents)
    used = np.array([i for i, known in enumerate(places) if len(known)])
    random = np.random.default_rng(seed)
    # Columns: the weight, then the vector.
    values = np.concatenate([np.zeros((len(terms), 1)), random.normal(0, 0.01, (len(terms), size))], axis=1)
    mean, square, step = np.zeros_like(values), np.zeros_like(values), 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(used), max(1, len(used) // 256)):
            lengths = np.array([len(places[i]) for i in batch])
            known, starts = np.concatenate([places[i] for i in batch]), np.cumsum(lengths) - lengths
            scores, sums = raw_scores(Machine(terms, values[:, 0], values[:, 1:], bias), known, starts)
            error = np.repeat((probability(scores) - toxic[batch]) / len(batch), lengths)
            pull = np.concatenate([error[:, None], error[:, None] * (np.repeat(sums, lengths, axis=0)
                                                                     - values[known, 1:])], axis=1)
            slope = np.stack([np.bincount(known, column, len(terms)) for column in pull.T], axis=1)
            step += 1
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope ** 2
            values -= rate * (mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-4) + decay * values)
    return Machine(terms, values[:, 0], values[:, 1:], bias)


def frequent_terms(documents: list[np.ndarray], least: int) -> np.ndarray:
    """The sorted terms that at least ``least`` documents have."""
    # Sorted in place: the terms of all documents are the largest array of a fit.
    every = np.concatenate(documents)
    every.sort()
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(every)), bool), every[1:] != every[:-1]]))
    return every[starts[np.diff(starts, append=len(every)) >= least]]


def all_places(terms: np.ndarray, documents: list[np.ndarray]) -> list[np.ndarray]:
    """``find_terms`` of each document, as parts of one array, whose memory is given back as a whole."""
    flat, end, places = np.empty(sum(map(len, documents)), np.int32), 0, []
    for document in documents:
        known = find_terms(terms, document)
        places.append(flat[end:end + len(known)])
        places[-1][:] = known
        end += len(known)
    return places


def find_terms(terms: np.ndarray, document: np.ndarray) -> np.ndarray:
    """The places in ``terms`` of those terms that the document has."""
    at = np.minimum(np.searchsorted(terms, document), len(terms) - 1)
    return at[terms[at] == document] if len(terms) else at[:0]


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Machine:
    """Fit a machine to a seeded sample of at most ``sample_rows`` labelled documents.

    An id labelled more than once is toxic if any of its labels says so.  The
    driver receives term hashes of the sampled documents only.
    """
    ship_package(docs.sparkSession)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [terms.tobytes() for terms in term_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["toxic", "terms"])

    chosen = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # An id may have many rows, so the rows found are bounded as well.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic_label", "text")
              .mapInArrow(terms, "toxic int, terms binary")
              .orderBy(F.xxhash64("terms"), "terms", "toxic").limit(sample_rows).toArrow())
    order = pc.sort_indices(sample, [("toxic", "ascending"), ("terms", "ascending")])
    # The documents are views of the received table, not copies.
    rows = sample["terms"]
    return fit([np.frombuffer(rows[place].as_buffer(), np.uint64) for place in order.to_pylist()],
               sample["toxic"].to_numpy()[order.to_numpy()].astype(float))


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """All rows of ``docs`` in the struct column ``row``, beside ``score`` (0 to 1, higher: more likely toxic).

    Whole texts are scored; a null or empty text gets the score of a text
    without known terms.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tuple(machine))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Machine(*shared.value)
        for batch in batches:
            scores = np.full(len(batch), probability(np.array(model.bias)))
            for row, terms in enumerate(term_sets(batch.column(1))):
                known = find_terms(model.terms, terms) if len(model.terms) else terms[:0]
                if len(known):
                    scores[row] = probability(raw_scores(model, known, np.zeros(1, np.int64))[0])[0]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["row", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return rows.mapInArrow(rate, rows.select("row").schema.add("score", "double"))


def held_out() -> Column:
    """True for the third of ids that no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a machine fitted to the labels of two thirds of the ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return score(docs, learn(docs, labels)).select(
        "row.doc_id", "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted")).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")
