"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, private
values become pseudonyms, sources are mixed to their weights, and the result
is packed into token sequences.  Every stage's output is written to the
session's shared folder before the next stage reads it, so a lost executor
costs at most the work of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rinkspark.llm.jaccard_join import without_near_copies
from rinkspark.llm.mixing import cycled_weights, measure, mixed_documents, mixing_plan
from rinkspark.llm.packing import pack_documents
from rinkspark.llm.pseudonyms import pseudonym_key, with_pseudonyms
from rinkspark.llm.store import written
from rinkspark.llm.toxicity import REJECT_FROM, held_out, learn, score


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model fitted to the labelled ones among them calls toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return score(docs, learn(docs, labels)).where(f"score < {REJECT_FROM}").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by five-word shingles at a similarity of 0.8 or more."""
    return without_near_copies(docs, width=5, percent=80)


def hide_private_values(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace private values by pseudonyms of the same format."""
    return with_pseudonyms(docs, pseudonym_key(spark)).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or sample documents so that sources reach their target weights."""
    measured = written(measure(docs), "mix-sizes")
    return mixed_documents(docs, mixing_plan(measured, cycled_weights(measured)))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut token ids into sequences of power-of-two lengths up to 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("private_values", hide_private_values),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
