"""Merkle manifest of a dataset: a root digest for all documents and a short proof for each one.

Every document is a leaf.  The leaves of a source, by doc_id, are hashed in
runs of three, level by level, to the source's subroot; the subroots are
hashed in the same way to the root.  A document's proof is the list of
sibling digests on its way to the root: whoever holds the root can check a
received document with nothing else.

Proofs are not built one by one.  A partition of neighbouring leaves works out
which nodes it cannot derive itself, fetches each of them once, hashes the
inner nodes that its leaves share once, and writes all its proofs from these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkspark.llm.store import null_key, sized, written
from rinkspark.session import ship_package

#: Nodes that are hashed together.
ARITY = 3
#: A partition holds at most ARITY ** BLOCK_LEVELS leaves of a source: 6561.
BLOCK_LEVELS = 8
#: Name of the tree over the sources' subroots; names of sources' trees are empty or begin with "=".
TOP = "top"

DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes before it, or "-" if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def parents(nodes: list[str]) -> list[str]:
    return [digest(nodes[i:i + ARITY]) for i in range(0, len(nodes), ARITY)]


def missing_nodes(low: int, high: int, width: int) -> Iterator[tuple[int, int]]:
    """The nodes (level, place) that proofs for leaves ``low`` to ``high`` - 1 need but cannot derive from them.

    ``width`` is the number of leaves of the tree."""
    level = 0
    while width > 1:
        first, stop = low - low % ARITY, min(width, high + -high % ARITY)
        yield from ((level, place) for place in [*range(first, low), *range(high, stop)])
        low, high, width, level = first // ARITY, -(-stop // ARITY), -(-width // ARITY), level + 1


def climb(nodes: list[str], low: int, width: int, fetched: dict[tuple[int, int], str]) -> tuple[list[tuple], str]:
    """Hash neighbouring leaves, the first of which has the place ``low``, up to the root.

    Returns, per level, the first node's place and each node's siblings
    (those before it, those after it, as joined digests), and the root."""
    steps, level = [], 0
    while width > 1:
        high = low + len(nodes)
        first, stop = low - low % ARITY, min(width, high + -high % ARITY)
        run = [fetched[level, i] for i in range(first, low)] + nodes + [fetched[level, i] for i in range(high, stop)]
        siblings = []
        for at in range(low - first, high - first):
            start = at - at % ARITY
            siblings.append(("".join(run[start:at]), "".join(run[at + 1:start + ARITY])))
        steps.append((low, siblings))
        nodes, low, width, level = parents(run), first // ARITY, -(-width // ARITY), level + 1
    return steps, nodes[0]


def placed_leaves(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its tree and the tree's number of leaves, ``width``.

    ``leaves`` has tree, doc_id, leaf; they are lined up in this order."""
    order = ["tree", "doc_id", "leaf"]
    lined = written(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("line", F.monotonically_increasing_id()), "manifest-line")
    part, inside = F.shiftright("line", 33).alias("part"), F.col("line").bitwiseAND(F.lit((1 << 33) - 1))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written(lined.groupBy(part).agg(F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before")), "manifest-parts")
    numbered = lambda rows: rows.join(sized(parts), F.shiftright("line", 33) == F.col("part")).withColumn(
        "line", F.col("rows_before") + inside).drop("part", "rows_before")
    trees = written(numbered(lined.groupBy("tree").agg(F.min("line").alias("line"), F.count("*").alias("width")))
                    .withColumnRenamed("line", "first"), "manifest-trees")
    return numbered(lined).join(sized(trees), "tree").withColumn("place", F.col("line") - F.col("first")).drop("line", "first")


def upper_nodes(leaves: DataFrame, widest: int, from_level: int, block_levels: int) -> DataFrame:
    """Nodes (tree, level, place, width, digest) of levels from ``from_level`` on, and the root of each tree.

    ``leaves`` has tree, place, width (number of leaves of the tree) and leaf;
    ``widest`` is the largest width.  Each pass hashes blocks of neighbouring
    nodes up by ``block_levels`` levels; a root is the node of width 1.
    """
    block = ARITY ** block_levels

    def hashed(level: int):
        def hash_block(table: pa.Table) -> pa.Table:
            table = table.sort_by("place")
            tree, low, width = (table[c][0].as_py() for c in ("tree", "place", "width"))
            run, above = table["digest"].to_pylist(), level
            levels = [(level, low, width, run)] if level == 0 and (from_level == 0 or width == 1) else []
            while width > 1 and above < level + block_levels:
                run, low, width, above = parents(run), low // ARITY, -(-width // ARITY), above + 1
                if above >= from_level or width == 1:
                    levels.append((above, low, width, run))
            rows = [(tree, above, low + i, width, node) for above, low, width, run in levels for i, node in enumerate(run)]
            return node_table(rows)
        return hash_block

    level, nodes = 0, []
    rows = leaves.select("tree", "place", "width", F.col("leaf").alias("digest"))
    while not nodes or widest > 1:
        found = written(rows.groupBy("tree", F.expr(f"place div {block}").alias("block")).applyInArrow(
            hashed(level), "tree string, level int, place long, width long, digest string"), "manifest-nodes")
        nodes.append(found)
        level, widest = level + block_levels, -(-widest // block)
        rows = found.where(F.col("level") == level).select("tree", "place", "width", "digest")
    return reduce(DataFrame.unionByName, nodes)


def node_table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    types = [("tree", pa.string()), ("level", pa.int32()), ("place", pa.int64()), ("width", pa.int64()), ("digest", pa.string())]
    return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(types, columns, strict=True)})


def with_proofs(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to a table of leaves.

    ``leaves`` has source_key, doc_id and leaf; further columns stay.
    ``proof`` lists, from the leaf to the root, the joined digests of the
    siblings before and after each node; levels without siblings have two
    empty texts.  Rows with equal ids follow by digest, null ids come first.
    """
    ship_package(leaves.sparkSession)
    block_leaves = ARITY ** block_levels
    carried = [c for c in leaves.columns if c != "source_key"]
    placed = placed_leaves(leaves.withColumnRenamed("source_key", "tree"))
    widest = placed.agg(F.max("width")).first()[0] or 0
    nodes = upper_nodes(placed, widest, block_levels, block_levels)
    subroots = written(nodes.where("width = 1").select(
        F.lit(TOP).alias("tree"), F.col("tree").alias("source_key"), F.col("digest").alias("leaf"),
        (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"),
        F.count("*").over(Window.partitionBy()).alias("width")), "manifest-subroots")
    sources = subroots.count()
    nodes = sized(written(nodes.unionByName(upper_nodes(subroots, sources, 0, block_levels)).select(
        F.col("tree").alias("node_tree"), "level", F.col("place").alias("node"), "digest"), "manifest-upper"))

    def want(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tree, block, width, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = missing_nodes(block * block_leaves, min(width, (block + 1) * block_leaves), width)
                rows += [(tree, block, tree, *node) for node in own]
                rows += [(tree, block, TOP, *node) for node in missing_nodes(source, source + 1, sources)]
            types = (pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64())
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["tree", "block", "node_tree", "level", "node"])

    blocked = placed.withColumn("block", F.expr(f"place div {block_leaves}")).join(
        sized(subroots.select(F.col("source_key").alias("tree"), F.col("place").alias("source_place"))), "tree")
    wanted = (blocked.select("tree", "block", "width", "source_place").where(F.col("place") % block_leaves == 0)
              .mapInArrow(want, "tree string, block long, node_tree string, level int, node long"))
    fetched = wanted.join(nodes, ["node_tree", "level", "node"])

    def prove(leaves: pa.Table, nodes: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        low, width, source = (leaves[c][0].as_py() for c in ("place", "width", "source_place"))
        known: dict[bool, dict] = {True: {}, False: {}}
        for tree, level, node, value in zip(*(nodes[c].to_pylist() for c in ("node_tree", "level", "node", "digest")),
                                            strict=True):
            known[tree == TOP][level, node] = value
        steps, subroot = climb(leaves["leaf"].to_pylist(), low, width, known[False])
        top_steps, root = climb([subroot], source, sources, known[True])
        places = low + np.arange(len(leaves))
        taken, siblings = [], []
        for level, (first, pairs) in enumerate(steps):
            taken.append(len(siblings) + places // ARITY ** level - first)
            siblings += pairs
        for _, pairs in top_steps:
            taken.append(np.full(len(leaves), len(siblings)))
            siblings += pairs
        before, after = zip(*siblings, strict=True) if siblings else ((), ())
        pairs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(_STEP))
        flat = np.stack(taken, axis=1).ravel() if taken else np.zeros(0, dtype=np.int64)
        ends = np.arange(len(leaves) + 1, dtype=np.int32) * len(taken)
        return pa.table({
            "source_key": leaves["tree"], **{c: leaves[c] for c in carried},
            "subroot": pa.array([subroot] * len(leaves), pa.string()), "root": pa.array([root] * len(leaves), pa.string()),
            "proof": pa.ListArray.from_arrays(pa.array(ends), pairs.take(pa.array(flat)))})

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema if f.name != "source_key")
    return blocked.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(
        prove, f"source_key string, {fields}, subroot string, root string, proof array<struct<before:string,after:string>>")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def check_received(docs: DataFrame) -> DataFrame:
    """Check received texts of documents against the manifest of the originals.

    ``docs`` has doc_id, source, lang, n_chars, text and ``received_text``;
    further columns are ignored.  Returned per row: doc_id, its leaf digest,
    its source's subroot, the root, a checksum of its proof, the root that the
    received text and the proof lead to, and whether that is the root.  Any
    field may be null; rows that repeat are leaves of their own; an empty
    table gives no rows.
    """
    fields = [F.col(c) for c in DOCUMENT_FIELDS]
    leaves = written(docs.select(
        null_key("source").alias("source_key"), F.col("doc_id").cast("long"), leaf_digest(fields).alias("leaf"),
        leaf_digest([*fields[:-1], F.col("received_text")]).alias("received")), "manifest-leaves")
    siblings = F.array_join(F.flatten(F.transform("proof", lambda step: F.array(step["before"], step["after"]))), "")
    return with_proofs(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded_root(F.col("received"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
