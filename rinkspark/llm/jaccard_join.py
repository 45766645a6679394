"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Families first: a set's shingle hashes, in rising order, are cut at fixed
positions into blocks.  Two similar sets differ in fewer shingles than there
are blocks, so a known number of blocks is equal in both.  If that number is c,
each set can skip its c - 1 most frequent blocks, such as those of passages that
many texts quote, and the two still meet in a rarer one.  Sets that share such a
block, directly or through others, form a family; links exist only within families.

A family is joined over an index with one list of sets per shingle.  Lists
are in order of set size, so a search jumps over all positions with sets too
small or too large.  Once a set's overlaps are known, those of a very similar
set are bounded by them: whatever the second set shares with a third is at most
what the first shares with it, plus the shingles only the second has.  So most
sets of a group of near copies need no search of their own.  Large families
are dealt in parts, and every two parts meet in one task of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkspark.llm.store import BROADCAST_ROWS, sized, written
from rinkspark.llm.text import mix, shingle_sets
from rinkspark.session import ship_package

#: Sets per part of a family; a task joins two parts.
PART_SETS = 250

KEYS_TYPE = pa.list_(pa.struct([("shares", pa.int64()), ("keys", pa.list_(pa.int64()))]))

_ODD = np.uint64(0x9E3779B97F4A7C15)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit id that equal sets share."""
    return int((mix(shingles + _ODD).sum(dtype=np.uint64) + np.uint64(len(shingles))).astype(np.int64))


def block_keys(shingles: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """Groups of index keys of a set: the contents of its blocks, with the number of keys that it shares.

    Sets of sizes from half a power of two up to that power have the same
    number of blocks.  A set that may be similar to a larger one beyond its
    power is indexed with both numbers.  Similar sets of which the smaller has
    n shingles differ in at most (100 - percent) / percent * n.  Where empty
    blocks could use up all equal ones, the set's smallest shingles become
    keys as well: similar sets share one of these.
    """
    size, power = len(shingles), 1 << len(shingles).bit_length()
    differ = (100 - percent) * size // percent
    if not differ:
        return []
    groups = []
    for power in (power, 2 * power) if 100 * size >= percent * power else (power,):
        blocks = (100 - percent) * power // percent * 4 // 3 + 1
        block = (shingles >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(block, prepend=np.uint64(blocks)))
        groups.append((max(1, len(starts) - differ),
                       mix(np.add.reduceat(mix(shingles ^ _ODD), starts) + np.uint64(power))))
        if len(starts) - differ < 1:
            groups.append((1, mix(shingles[:size - (percent * size + 99) // 100 + 1] + np.uint64(3))))
    return groups


def index_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id, n_shingles and set_id."""
    ship_package(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(shingles), set_id(shingles)) for shingles in shingle_sets(batch.column(1), width)]
            sizes, ids = zip(*sets, strict=True) if sets else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                                             names=["doc_id", "n_shingles", "set_id"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, "doc_id long, n_shingles long, set_id long")


def key_lists(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per index key of every text: set_id, group, shares and key.

    Keys outweigh the texts that they come from, so they are made anew for each use rather than stored."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for shingles in shingle_sets(batch.column(0), width):
                ids.append(set_id(shingles))
                keys.append([{"shares": shares, "keys": group.view(np.int64)}
                             for shares, group in block_keys(shingles, percent)])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, KEYS_TYPE)], names=["set_id", "groups"])

    return (docs.select("text").mapInArrow(index, "set_id long, groups array<struct<shares:long,keys:array<long>>>")
            .select("set_id", F.posexplode("groups").alias("group", "g"))
            .select("set_id", "group", "g.shares", F.explode("g.keys").alias("key")))


def one_per_set(docs: DataFrame, indexed: DataFrame) -> DataFrame:
    """The documents without most repeated sets, if the list of spare ids is small enough to go to every task."""
    first = indexed.groupBy("set_id").agg(F.min("doc_id").alias("first"))
    spare = written(indexed.join(first, "set_id").groupBy("doc_id").agg(F.every(F.col("doc_id") != F.col("first")).alias("spare"))
                    .where("spare").select("doc_id"), "spare-ids")
    return docs.join(F.broadcast(spare), "doc_id", "left_anti") if spare.count() <= BROADCAST_ROWS else docs


def wanted_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The shingles of the sets in ``wanted`` (set_id, doc_id), one row per set_id."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0), width))
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(set_id, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["set_id", "shingles"])

    ids = wanted.select(F.col("doc_id").alias("wanted_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(sized(ids), F.col("doc_id").eqNullSafe(F.col("wanted_id")))
    return texts.select("text").mapInArrow(build, "set_id long, shingles binary").dropDuplicates(["set_id"])


def ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All integers of the ranges from each start to its stop, one range after the other."""
    lengths = np.maximum(stops - starts, 0)
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def join_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets (sorted distinct hashes) that connect all similar ones, by their places in ``sets``.

    Sets that are connected already are not linked again.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    # A list entry is token * len(sets) + set, so entries are in order of token and then of set size.
    entries = np.sort(tokens * len(sets) + np.repeat(np.arange(len(sets)), sizes))
    group = np.arange(len(sets))
    links = []

    def overlaps(one: int) -> tuple[np.ndarray, int, int]:
        low = np.searchsorted(sizes, -(-percent * sizes[one] // 100))
        high = np.searchsorted(sizes, 100 * sizes[one] // percent, side="right")
        base = tokens[bounds[one]:bounds[one + 1]] * len(sets)
        hits = entries[ranges(np.searchsorted(entries, base + low), np.searchsorted(entries, base + high))]
        return np.bincount(hits % len(sets), minlength=len(sets)), low, high

    def similar(one: int, shared: np.ndarray) -> np.ndarray:
        return 100 * shared >= percent * (sizes[one] + sizes - shared)

    def search(one: int) -> tuple[np.ndarray, np.ndarray, int, int]:
        shared, low, high = overlaps(one)
        near = np.flatnonzero(similar(one, shared))
        for other in near[np.unique(group[near], return_index=True)[1]]:
            if group[other] != group[one]:
                links.append((order[one], order[other]))
                group[group == group[other]] = group[one]
        return near, shared, low, high

    done = np.zeros(len(sets), dtype=bool)
    for first in range(len(sets)):
        if done[first]:
            continue
        done[first] = True
        near, shared, low, high = search(first)
        for other in near[~done[near]]:
            # Sets outside the searched sizes may share all of their shingles.
            most = np.minimum(shared + sizes[other] - shared[other], np.minimum(sizes, sizes[other]))
            most[:low], most[high:] = np.minimum(sizes[:low], sizes[other]), np.minimum(sizes[high:], sizes[other])
            if (similar(other, most) & (group != group[other])).any():
                search(other)
            done[other] = True
    return links


def family_links(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of each family.

    ``families`` has set_id and family; ``sets`` has set_id and shingles.
    """
    parts = families.groupBy("family").agg(F.ceil(F.count("*") / PART_SETS).alias("parts"))
    part = F.pmod(F.xxhash64("set_id"), "parts")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                           lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    dealt = (sets.join(families.join(parts, "family").withColumn("part", part), "set_id")
             .select("family", "set_id", "shingles", F.explode(meetings).alias("meeting")))

    def join(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_pylist()
        links = join_sets([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], percent)
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()),
                         "b": pa.array([ids[b] for _, b in links], pa.int64())})

    return dealt.groupBy("family", "meeting").applyInArrow(join, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): one row per linked node with its component's smallest node.

    Every round hangs each node's larger neighbours, and then its smaller
    ones, on the smallest; this ends in stars after about log(n) rounds.
    A round shuffles three times: by node for each half, and to drop repeated links.
    """
    edges = written(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                    .where("node <> component").distinct(), "links")
    state, by_node = None, Window.partitionBy("node")
    while True:
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        large = (both.withColumn("low", F.least(F.min("component").over(by_node), "node")).where("component > node")
                 .select(F.col("component").alias("node"), F.col("low").alias("component")))
        small = large.withColumn("low", F.min("component").over(by_node)).select(
            F.explode(F.array(F.struct("node", F.col("low").alias("component")),
                              F.struct(F.col("component").alias("node"), F.col("low").alias("component")))).alias("e"))
        edges = written(small.select("e.*").where("node <> component").distinct(), "links")
        before, state = state, edges.agg(
            F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return edges


def similarity_links(docs: DataFrame, indexed: DataFrame, width: int, percent: int) -> DataFrame:
    """Components (node, component) of the similarity graph over distinct sets, by set id."""
    lists = key_lists(one_per_set(docs, indexed), width, percent)
    shared = written(lists.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1"), "shared-blocks")
    # Many keys are shared, so this is a shuffled join at every size.
    by_set = (lists.join(shared.hint("merge"), "key").groupBy("set_id", "group", "shares")
              .agg(F.sort_array(F.collect_set(F.struct("rows", "key")), asc=False).alias("keys")))
    rare = written(by_set.where("size(keys) >= shares").select(
        "set_id", F.explode(F.expr("slice(keys, int(shares), size(keys))")).alias("k")).select("set_id", "k.key"), "rare-blocks")
    near = rare.join(rare.groupBy("key").agg(F.min("set_id").alias("b")), "key").select(F.col("set_id").alias("a"), "b")
    families = components(near)
    families = written(families.select(F.col("node").alias("set_id"), F.col("component").alias("family")).unionByName(
        families.select(F.col("component").alias("set_id"), F.col("component").alias("family")).distinct()), "families")
    wanted = written(families.join(indexed.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "set_id"), "wanted")
    return components(family_links(families, wanted_sets(docs, wanted, width), percent))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest doc_id reachable by links), set_id and group_id.

    Two documents are linked if their sets of lower-cased ``width``-word
    shingles have a Jaccard similarity of at least ``percent`` percent.  A
    shorter text has its whole word sequence as its one shingle.  A null text
    or one without words has no shingles and no links; its component is its
    own id.  Repeated rows are documents of their own with equal texts.
    Linked documents share ``group_id``, also where ids repeat or are null.
    """
    indexed = written(index_sets(docs, width), "shingle-index")
    filled = indexed.where("n_shingles > 0")
    groups = similarity_links(docs, filled, width, percent)
    roots = groups.select(F.col("component").alias("node"), "component").distinct()
    classes = filled.groupBy("set_id").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("copies"))
    placed = classes.join(groups.unionByName(roots), F.col("set_id") == F.col("node"), "left").select(
        "set_id", "lowest", "copies", F.coalesce("component", "set_id").alias("group_id"))
    lowest = placed.groupBy("group_id").agg(F.min("lowest").alias("component_id"), F.sum("copies").alias("together"))
    linked = written(placed.join(lowest.where("together > 1"), "group_id")
                     .select("set_id", "group_id", "component_id"), "groups")
    return indexed.join(sized(linked), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        "set_id", F.coalesce("group_id", "set_id").alias("group_id"))


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one row of each group of linked ones, the one with the smallest id.

    All columns stay.  Texts without words are linked with nothing and stay.
    Rows that share an id are told apart by their texts.
    """
    grouped = written(similar_groups(docs, width, percent), "grouped")
    filled = grouped.where("n_shingles > 0")
    first = filled.groupBy("group_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "set_id")).alias("first"))
    first = written(first.select("first.doc_id", "first.set_id"), "first-of-groups")
    repeated = written(grouped.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id"),
                       "repeated-ids")
    kept_ids = first.select("doc_id").unionByName(grouped.where("n_shingles = 0").select("doc_id")).distinct()
    dropped = written(filled.select("doc_id").distinct().exceptAll(kept_ids.intersect(filled.select("doc_id")))
                      .unionByName(repeated).distinct(), "dropped-ids")
    same_id = lambda other: docs["doc_id"].eqNullSafe(other["doc_id"])
    single = docs.join(sized(dropped), same_id(dropped), "left_anti")

    @F.pandas_udf("long")
    def id_of_set(texts: pd.Series) -> pd.Series:
        sets = shingle_sets(pa.array(texts, pa.large_string()), width)
        return pd.Series([set_id(s) if len(s) else None for s in sets], dtype="Int64")

    several = docs.join(sized(repeated), same_id(repeated), "left_semi").select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), id_of_set("text").alias("row_set"))
    chosen = (several.where("row_set is not null")
              .join(first, F.col("row.doc_id").eqNullSafe(first["doc_id"]) & (F.col("row_set") == first["set_id"]), "left_semi")
              .groupBy("row.doc_id", "row_set").agg(F.first("row").alias("row")))
    return single.unionByName(several.where("row_set is null").select("row.*")).unionByName(chosen.select("row.*"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose sets of four-word shingles are similar to at least 85 percent."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")
