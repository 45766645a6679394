"""Divide documents into shards that each match the mixture of sources.

Rows are shuffled by a seed within each source, and a row's place in its
source is expressed as a fraction of the source.  Sorting all rows by that
fraction interleaves the sources in proportion to their sizes, so cutting the
line into runs of equal length gives shards with equal shares of each source.

Places are exact counts.  They come from counts of small ranges, running
sums over those counts, and a sort inside each range, so no task ever sorts a
whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkspark.llm.store import null_key, written

#: Rows per range when places are counted.
RANGE_ROWS = 4096


def with_place(rows: DataFrame, keys: list[str], order: list[str], range_column: str, name: str) -> DataFrame:
    """Add each row's place, from 0, among the rows of its key.

    ``range_column`` must rise with ``order``; it splits a key's rows into
    small runs.  Rows equal in ``order`` take neighbouring places.
    """
    earlier = Window.partitionBy(*keys).orderBy(range_column).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys, range_column).agg(F.count("*").alias("range_rows"))
              .select(*keys, range_column, F.coalesce(F.sum("range_rows").over(earlier), F.lit(0)).alias("range_start")))
    inside = Window.partitionBy(*keys, range_column).orderBy(*order)
    return (rows.join(starts, [*keys, range_column])
            .withColumn(name, F.col("range_start") + F.row_number().over(inside) - 1)
            .drop("range_start", range_column))


def assign_shards(rows: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Add ``shard`` and ``slot`` to a written table with one row per document.

    ``rows`` needs doc_id, source_key, size and text_crc32.  Shards differ by
    at most one row, and slots count from 0 without gaps.  Rows that agree in
    all four columns are interchangeable.
    """
    total = rows.count()
    ranges = total // RANGE_ROWS + 1
    position = F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size")
    shuffled = rows.withColumn("position", position).withColumn(
        "range", F.floor((F.col("position") / F.lit(2.0 ** 64) + 0.5) * ranges))
    ranked = with_place(shuffled, ["source_key"], ["position", "doc_id", "text_crc32", "size"], "range", "place")
    sources = written(rows.groupBy("source_key").agg(F.count("*").alias("source_rows")), "shard-sources")
    fraction = (F.col("place") + F.lit(0.5)) / F.col("source_rows")
    line = written(
        ranked.join(sources, "source_key").withColumn("fraction", fraction)
        .withColumn("range", F.floor(F.col("fraction") * ranges)), "shard-line")
    placed = with_place(line, [], ["fraction", "source_key"], "range", "line_place")
    return placed.withColumn("shard", F.expr(f"int(line_place * {shards} div {max(total, 1)})")).withColumn(
        "slot", F.expr(f"line_place - (shard * {total}L + {shards - 1}) div {shards}"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Put all documents into shards of equal row counts that match the mixture of sources.

    A null text has size 16 and the checksum of an empty text; a null source
    is a source of its own.  Returned per document: doc_id, size (UTF-8 bytes
    plus 16), text_crc32, law ("rows": shard counts differ by at most one),
    shard, slot and grown_shard, which is null because adding a shard deals
    all rows anew.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(
        spark.read.parquet(f"{tables_dir}/documents.parquet").select(
            "doc_id", null_key("source").alias("source_key"),
            (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")),
        "shard-rows")
    return assign_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
