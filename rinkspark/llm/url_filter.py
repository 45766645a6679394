"""Judge URLs by host and path rules held in a sorted digest array.

Rules are stored as 64-bit xxhash digests in rising order, with the rule
texts beside them.  The file is written once to shared storage, handed to
every executor, and memory-mapped, so all workers of a machine share one copy.
A URL is probed once for each suffix of its host and each rule path length;
a batch of probes is one vectorised binary search, and a digest that is found
counts only if the stored text is equal.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from rinkspark.session import new_run_dir, ship_package

#: Verdict, host, path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text)


def build_index(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """A one-dimensional array file of (digest, text, block) records sorted by digest.

    A rule's text is its host and path joined.  Of equal rules the last one counts.
    """
    verdicts = {host + path: verdict == "block" for verdict, host, path in rules}
    texts = {text: text.encode() for text in verdicts}
    width = max((len(t) for t in texts.values()), default=1)
    records = np.array(
        sorted((digest(text), data, verdicts[text]) for text, data in texts.items()),
        dtype=[("digest", "<u8"), ("text", f"S{max(width, 1)}"), ("block", "?")])
    file = io.BytesIO()
    np.save(file, records)
    return file.getvalue()


def probe(index: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The index position of each text, or -1; a digest that matches another text is not a hit."""
    found = np.full(len(texts), -1)
    if not len(index) or not len(texts):
        return found
    digests = np.fromiter((digest(t) for t in texts), dtype=np.uint64, count=len(texts))
    at = np.searchsorted(index["digest"], digests, side="left")
    open_ = np.flatnonzero(at < len(index))
    while len(open_):
        open_ = open_[index["digest"][at[open_]] == digests[open_]]
        same = np.array([index["text"][at[i]].decode() == texts[i] for i in open_], dtype=bool)
        found[open_[same]] = at[open_[same]]
        open_ = open_[~same]
        at[open_] += 1
        open_ = open_[at[open_] < len(index)]
    return found


def best_rules(index: np.ndarray, path_lengths: list[int], hosts: list[str], paths: list[str]) -> np.ndarray:
    """For each URL the index position of its longest fitting rule, or -1."""
    keys, owners = [], []
    for row, (host, path) in enumerate(zip(hosts, paths, strict=True)):
        labels = host.split(".")
        for first in range(len(labels)):
            suffix = ".".join(labels[first:])
            for length in path_lengths:
                if length <= len(path):
                    keys.append(suffix + path[:length])
                    owners.append(row)
    best = np.full(len(hosts), -1)
    if not keys:
        return best
    texts, which = np.unique(np.array(keys, dtype=object), return_inverse=True)
    found = probe(index, texts)[which]
    lengths = np.array([len(k) for k in keys])
    hits = np.flatnonzero(found >= 0)
    hits = hits[np.argsort(lengths[hits], kind="stable")]
    best[np.array(owners)[hits]] = found[hits]
    return best


def store_index(spark: SparkSession, data: bytes) -> str:
    """Write an index to the session's shared folder and hand it to all executors; returns its file name."""
    name = f"url-rules-{uuid.uuid4().hex[:12]}.npy"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{new_run_dir(spark, 'url-rules')}/{name}")
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    stream.write(bytearray(data))
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, default: str = "allow",
               url: str = "url") -> DataFrame:
    """Give each row's host, path, rule and verdict beside the row itself, in the column ``row``.

    A rule (verdict, host, path) fits its host and all subdomains if the URL's
    path starts with the rule's.  The longest rule wins, and of equally long
    ones that with the longer path; URLs without a rule get ``default`` and a
    null rule.  A null URL, or one without ``://``, has an empty host and path.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rules = list(rules)
    path_lengths = sorted({len(path) for _, _, path in rules})
    name = store_index(spark, build_index(rules))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = np.load(SparkFiles.get(name), mmap_mode="r")
        for batch in batches:
            best = best_rules(index, path_lengths, batch["host"].to_pylist(), batch["path"].to_pylist())
            rule = [index["text"][i].decode() if i >= 0 else None for i in best]
            block = [None if i < 0 else bool(index["block"][i]) for i in best]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rule, pa.string()), pa.array(block, pa.bool_())],
                names=[*batch.schema.names, "rule", "blocked"])

    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"),
                        host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    schema = StructType(list(rows.schema.fields)).add("rule", StringType()).add("blocked", BooleanType())
    judged = rows.mapInArrow(match, schema)
    verdict = F.when(F.col("blocked"), "block").when(~F.col("blocked"), "allow").otherwise(default)
    return judged.select("row", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the built-in rules."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("row.page_id", "host", "path", "rule", "verdict")
