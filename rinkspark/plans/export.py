"""Export of clean shots in files that each cover a small part of the rink and one month.

Shots of a month are ordered along a curve that visits neighbouring parts of
the rink one after another, and cut into files in that order.  Parquet keeps
the least and greatest coordinates of every file, so a reader that filters by
month and area skips most files.  A catalogue names each file's month and
bounds for tools that choose files themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkspark.session import stored

#: Each axis of the rink is cut into 2 ** AXIS_BITS strips.
AXIS_BITS = 5


def _strip(coordinate: str, half_length: float) -> Column:
    """Number of the strip that a coordinate falls in; values beyond the rink belong to the outermost strips."""
    strips = 2 ** AXIS_BITS
    place = F.floor((F.col(coordinate) + half_length) * (strips / (2 * half_length)))
    return F.coalesce(F.greatest(F.lit(0), F.least(F.lit(strips - 1), place)), F.lit(0)).cast("int")


def rink_cell() -> Column:
    """Place on a curve through the rink's cells: the bits of both strip numbers in turn."""
    x, y = _strip("x_cord_adjusted", 100.0), _strip("y_cord_adjusted", 42.5)
    bits = [F.shiftleft(F.shiftright(strip, bit).bitwiseAND(F.lit(1)), 2 * bit + side)
            for bit in range(AXIS_BITS) for side, strip in enumerate((x, y))]
    return sum(bits[1:], bits[0])


def export_shots(dated_shots: DataFrame, folder: str, shots_per_file: int = 500_000) -> DataFrame:
    """Write shots to ``folder`` and return its catalogue.

    ``dated_shots`` have game_date, shot_id, x_cord_adjusted and
    y_cord_adjusted beside other columns.  There is a folder per month; shots
    without a date are in the month null.  A month's files hold about
    ``shots_per_file`` shots each, and a busy part of the rink is spread over
    several.  The catalogue has one row per file: month, file_name, n_shots
    and the least and greatest coordinates."""
    spark = dated_shots.sparkSession
    rows = stored(dated_shots.withColumn("month", F.trunc("game_date", "month")).withColumn("cell", rink_cell()), "export-rows")
    order = ["month", "cell", "shot_id"]
    files = max(1, -(-rows.count() // shots_per_file))
    (rows.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("cell")
     .write.partitionBy("month").option("maxRecordsPerFile", shots_per_file).parquet(folder))
    written = spark.read.schema(rows.drop("cell").schema).parquet(folder)
    bounds = [f(c).alias(f"{name}_{c[0]}") for c in ("x_cord_adjusted", "y_cord_adjusted")
              for name, f in (("least", F.min), ("greatest", F.max))]
    return written.groupBy("month", F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name")).agg(
        F.count(F.lit(1)).alias("n_shots"), *bounds)
