"""Mix text sources to target weights by capped water-filling.

Each source gets a share of the word budget in proportion to its weight, but
at most ``max_epochs`` times its own words.  What capped sources cannot use
goes to the others by weight until no source is above its cap.  A source's
target is then met with whole repetitions of all its documents plus one
seeded partial repetition.  Only DataFrame functions are used.

The per-source plan is a few numbers: how often every document repeats, and
the seeded position up to which documents are taken once more.  It applies to
documents with a comparison, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkspark.llm.store import null_key, written

WORD = r"[^\x20\x09-\x0D]+"
#: Documents per hash range when the partial repetition's end is located.
RANGE_ROWS = 4096


def seeded_position(seed: int) -> Column:
    """A reproducible pseudo-random 64-bit position for each document; equal rows share one."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def measure(docs: DataFrame, seed: int = 17) -> DataFrame:
    """Per document: doc_id, source key, words in the text (null text: 0) and seeded position."""
    return docs.select(
        "doc_id", null_key("source").alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        seeded_position(seed).alias("position"))


def cycled_weights(measured: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights for sources in code-point order, a null source last, repeating ``cycle``."""
    order = Window.orderBy(F.col("source_key") == "", "source_key")
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return measured.select("source_key").distinct().select(
        "source_key", F.get(weights, (F.row_number().over(order) - 1) % len(cycle)).alias("weight"))


def fill(sources: DataFrame, max_epochs: float = 3.0, budget: float | None = None) -> DataFrame:
    """Capped water-filling over a table with one row per source: source_key, source_size, weight.

    Adds ``target``.  Sources are lined up by the water level at which each is
    full; the level that spends the budget follows from running sums over that
    line.  ``budget`` defaults to all words.  If all caps together do not
    exceed it, every source gets its cap.  Sources without weight get 0.
    """
    line = Window.orderBy("full_at", "source_key")
    all_rows = Window.partitionBy()
    total = F.lit(float(budget)) if budget is not None else F.sum("source_size").over(all_rows).cast("double")
    leveled = (
        sources.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
        .withColumn("cap", F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(max_epochs))).otherwise(0.0))
        .withColumn("full_at", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).otherwise(0.0))
        .withColumn("left", total - F.coalesce(F.sum("cap").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(line.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.when(F.col("open") > 0, F.col("left") / F.col("open"))))
    level = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(all_rows)
    return leveled.select(
        "source_key", "source_size",
        F.when(level.isNull(), F.col("cap"))
        .otherwise(F.least("cap", F.greatest(level, F.lit(0.0)) * F.col("weight"))).alias("target"))


def mixing_plan(measured: DataFrame, weights: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """One row per source: its size, target, whole repetitions, and where its partial repetition ends.

    Documents with a position below ``cut`` are taken once more; those at
    ``cut`` give ``cut_words`` words each, which brings the source to its
    target to within a word per such document.  ``measured`` should be a
    written table, as it is read several times.
    """
    sources = (measured.groupBy("source_key").agg(F.sum("size").alias("source_size"))
               .join(weights, "source_key", "left"))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = written(
        fill(sources, max_epochs).withColumn("repeats", repeats.cast("long"))
        .withColumn("rest", F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("long")),
        "mix-targets")

    # Locate the cut in two steps, first by ranges of positions and then inside one range per source.
    ranges = measured.count() // RANGE_ROWS + 1
    ranged = measured.withColumn("range", F.floor((F.col("position") / F.lit(2.0 ** 64) + 0.5) * ranges))
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut_range = (
        ranged.groupBy("source_key", "range").agg(F.sum("size").alias("words"))
        .withColumn("words_before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(targets.select("source_key", "rest"), "source_key")
        .where((F.col("words_before") < F.col("rest")) & (F.col("rest") <= F.col("words_before") + F.col("words")))
        .select("source_key", "range", "words_before", "rest"))
    inside = Window.partitionBy("source_key").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        ranged.join(written(cut_range, "mix-ranges"), ["source_key", "range"])
        .groupBy("source_key", "position", "words_before", "rest")
        .agg(F.sum("size").alias("words"), F.count("*").alias("equal_rows"))
        .withColumn("start", F.col("words_before") + F.coalesce(F.sum("words").over(inside), F.lit(0)))
        .where((F.col("start") < F.col("rest")) & (F.col("rest") <= F.col("start") + F.col("words")))
        .select("source_key", F.col("position").alias("cut"),
                F.floor((F.col("rest") - F.col("start")) / F.col("equal_rows")).alias("cut_words")))
    return written(targets.join(cut, "source_key", "left"), "mix-plan")


def taken_words(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """The words that the mix takes from each document, repeats counted."""
    part = (F.when(F.col("position") < F.col("cut"), F.col("size"))
            .when(F.col("position") == F.col("cut"), F.col("cut_words")).otherwise(0))
    return measured.join(plan, "source_key").select(
        "doc_id", "size", "source_size", "target",
        (F.col("repeats") * F.col("size") + part).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """The documents of the mix, each repeated as planned, with the columns of ``docs``.

    Texts stay whole, so the document at the cut is taken once more only if
    the plan asks for at least half of it.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       null_key("source").alias("source_key"), seeded_position(seed).alias("position"))
    size = F.coalesce(F.regexp_count("row.text", F.lit(WORD)), F.lit(0))
    more = (F.col("position") < F.col("cut")) | (
        (F.col("position") == F.col("cut")) & (F.col("cut_words") * 2 >= size))
    times = F.col("repeats") + F.coalesce(more, F.lit(False)).cast("long")
    return (rows.join(plan, "source_key").where(times > 0)
            .select("row", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("row.*"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents at weights 1, 2, 3 by source, spending as many words as there are, at most 3 epochs.

    Rows with null texts or sources take part; a text without words has size 0
    and gives nothing.  An empty table gives no rows.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    measured = written(measure(docs), "mix-sizes")
    return taken_words(measured, mixing_plan(measured, cycled_weights(measured)))
