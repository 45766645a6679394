"""Shot feed rows: conforming to the raw shot table, CSV and ZIP scans.

A shot file is identified by its ``source_file`` name, and its season is the
number in that name.  Rows of another season are quarantined, never loaded.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkspark.functions.seasons import file_season

#: Feed column -> (raw column, type) for the ten bound columns, in table order.
BOUND_COLUMNS = [
    ("shotID", "shot_id", "bigint"),
    ("season", "season", "int"),
    ("game_id", "game_id", "bigint"),
    ("team", "team", "string"),
    ("shooterPlayerId", "shooter_id", "bigint"),
    ("xCordAdjusted", "x_cord_adjusted", "double"),
    ("yCordAdjusted", "y_cord_adjusted", "double"),
    ("shotType", "shot_type", "string"),
    ("xGoal", "x_goal", "double"),
    ("goal", "goal", "int"),
]
LOADED_COLUMNS = [dst for _, dst, _ in BOUND_COLUMNS] + ["source_file"]


def _whole(c):
    # Ids arrive as floats ('8480002.0'); go through a decimal so ANSI casts accept them.
    return F.col(c).cast("decimal(38,6)").cast("bigint")


def conform(feed: DataFrame) -> DataFrame:
    """Rename and cast the bound feed columns; keep ``source_file`` and the
    file's own season as ``file_season``.  Extra feed columns are dropped."""
    cols = []
    for src, dst, typ in BOUND_COLUMNS:
        if typ == "bigint" and src == "shooterPlayerId":
            cols.append(_whole(src).alias(dst))
        else:
            cols.append(F.col(src).cast(typ).alias(dst))
    return feed.select(*cols, F.col("source_file"), file_season("source_file").alias("file_season"))


def split_quarantine(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(loaded, quarantined)``: rows whose season equals their file's season,
    and the others.  A row with no season is quarantined too."""
    ok = F.coalesce(F.col("season") == F.col("file_season"), F.lit(False))
    return conformed.filter(ok).drop("file_season"), conformed.filter(~ok)


def loaded_shots(shot_rows: DataFrame) -> DataFrame:
    """The rows a shot load stores, without writing them: conformed, in their
    file's season, exact repeats kept."""
    loaded, _ = split_quarantine(conform(shot_rows))
    return loaded


def feed_in_season(shot_rows: DataFrame) -> DataFrame:
    """Feed rows (all columns) whose season equals their file's season."""
    return shot_rows.filter(F.col("season") == file_season("source_file"))


# ----------------------------------------------------------------- CSV files
BOUND_NAMES = [src for src, _, _ in BOUND_COLUMNS]


def conform_text(feed: DataFrame) -> DataFrame:
    """:func:`conform` for feed columns that are still text, with each row's ``fault``.

    ``fault`` names the first column whose text its type cannot take, or says
    that the row was ``broken``; it is null for a good row.  Whole numbers may
    be written with a zero fraction."""
    cols, faults = [], [F.when(F.col("broken"), F.lit("number of fields"))]
    for src, dst, typ in BOUND_COLUMNS:
        text = F.col(src)
        if typ == "string":
            cols.append(text.alias(dst))
            continue
        value = text.try_cast(typ)
        if typ != "double":
            number = text.try_cast("decimal(38,6)")
            value = F.when(number == F.floor(number), number.try_cast(typ))
        cols.append(value.alias(dst))
        faults.append(F.when(text.isNotNull() & value.isNull(), F.lit(src)))
    return feed.select(*cols, "source_file", file_season("source_file").alias("file_season"),
                       F.coalesce(*faults).alias("fault"))


def _open_folder(spark: SparkSession, folder: str):
    """A folder's file system, its Hadoop path, and its plain path with a slash at the end."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files, root, files.makeQualified(root).toUri().getPath().rstrip("/") + "/"


def csv_files(spark: SparkSession, folder: str, suffix: str = ".csv") -> dict[str, list[str]]:
    """The CSV files below a folder: name relative to the folder -> column names of its header.

    Only the first line of each file is read."""
    jvm = spark.sparkContext._jvm
    files, root, base = _open_folder(spark, folder)
    found, listing = {}, files.listFiles(root, True)
    while listing.hasNext():
        path = listing.next().getPath()
        name = path.toUri().getPath()[len(base):]
        if not name.endswith(suffix) or any(part.startswith(("_", ".")) for part in name.split("/")):
            continue
        stream = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(files.open(path), "UTF-8"))
        line = stream.readLine()
        stream.close()
        found[name] = next(csv.reader([(line or "").removeprefix("\ufeff")]), [])
    return found


def read_shot_csv(spark: SparkSession, folder: str, headers: dict[str, list[str]]) -> DataFrame:
    """Rows of headed CSV files below a folder, the bound columns as text, with their ``source_file``.

    ``headers`` has the files to read, as :func:`csv_files` gives them.  Files
    with the same columns in the same order are one scan, so there are as many
    scans as there are kinds of header.  An empty field is null, a quoted
    empty one is empty text; all other text stays as it is.  A row with too
    few or too many fields has ``broken`` set.
    """
    kinds: dict[tuple, list[str]] = {}
    for name, header in headers.items():
        kinds.setdefault(tuple(header), []).append(name)
    base = F.lit(_open_folder(spark, folder)[2])
    scans = []
    for header, names in kinds.items():
        # Columns are bound by place within one kind of header; names outside the bound ones may repeat.
        columns = [c if c in BOUND_NAMES else f"other_{i}" for i, c in enumerate(header)]
        schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "broken"]])
        # The reader puts the null value in place of empty fields; one that no text has keeps quoted empty ones apart.
        rows = (spark.read.schema(schema).option("nullValue", "\0").option("emptyValue", "")
                .option("header", True).option("enforceSchema", True).option("multiLine", True).option("escape", '"')
                .option("columnNameOfCorruptRecord", "broken")
                .csv([f"{folder.rstrip('/')}/{name}" for name in names]))
        # Paths in file metadata are escaped as in URLs, but a plus sign is itself.
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        scans.append(rows.select(*BOUND_NAMES, F.col("broken").isNotNull().alias("broken"),
                                 F.substring(path, F.instr(path, base) + F.length(base), F.length(path)).alias("source_file")))
    empty = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in BOUND_NAMES) + ", broken boolean, source_file string")
    return reduce(DataFrame.unionByName, scans, empty)


# ----------------------------------------------------------------- ZIP files
_ZIP_OUT = T.StructType(
    [T.StructField(src, T.StringType()) for src, _, _ in BOUND_COLUMNS]
    + [T.StructField("archive", T.StringType()), T.StructField("member", T.StringType()),
       T.StructField("error", T.StringType())])


def _unzip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [src for src, _, _ in BOUND_COLUMNS]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for member in zf.namelist():
                    if not member.lower().endswith(".csv"):
                        continue
                    with zf.open(member) as fh:
                        reader = csv.reader(io.TextIOWrapper(fh, encoding="utf-8", newline=""))
                        header = next(reader, None) or []
                        missing = [n for n in names if n not in header]
                        if missing:
                            yield pd.DataFrame([{**{n: None for n in names}, "archive": path,
                                                 "member": member, "error": f"missing columns {missing}"}],
                                               columns=list(_ZIP_OUT.names))
                            continue
                        idx = [header.index(n) for n in names]
                        chunk = []
                        for row in reader:
                            if not row:
                                continue
                            chunk.append([row[i] if i < len(row) else None for i in idx] + [path, member, None])
                            if len(chunk) >= 50_000:
                                yield pd.DataFrame(chunk, columns=list(_ZIP_OUT.names))
                                chunk = []
                        if chunk:
                            yield pd.DataFrame(chunk, columns=list(_ZIP_OUT.names))


def read_zipped_csv(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """Scan the ZIP archives of headed CSV shot files in a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return unzipped_shots(files)


def unzipped_shots(archives: DataFrame) -> DataFrame:
    """Shot rows of the ZIP archives in a table of ``path`` and ``content``.

    Each archive is read in the task that holds it, and its CSV members are
    streamed out in Arrow batches; members that are not CSV are ignored.  Columns bind by header name.  A member missing a bound column
    fails the job, naming the archive.  Text cells that are empty become
    NULL.  The result is shaped like the feed: bound columns as text plus
    ``source_file`` (the member's path inside the archive).
    """
    from rinkspark.session import ship_package
    ship_package(archives.sparkSession)
    rows = archives.select("path", "content").mapInPandas(_unzip_batches, _ZIP_OUT)
    checked = rows.withColumn(
        "_fail", F.when(F.col("error").isNotNull(),
                        F.raise_error(F.concat(F.lit("archive "), F.col("archive"), F.lit(": "), F.col("error")))))
    names = [src for src, _, _ in BOUND_COLUMNS]
    return checked.filter(F.col("_fail").isNull()).select(
        *[F.when(F.col(n) != "", F.col(n)).alias(n) for n in names],
        F.col("member").alias("source_file"))
