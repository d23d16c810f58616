"""Readers for delivered files: meter reading blocks, holiday and weather CSVs.

Each reader passes an explicit schema (no inference over large inputs), tags
reading rows with the stem of their file, and skips files that cannot be read
instead of failing the whole load; finding no readable rows is an error.
``files_without_rows`` names the reading files that gave nothing.
"""

from __future__ import annotations

import bz2
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.covariates import holiday_calendar, numeric_covariates
from panelcast.session import ship_package
from panelcast.sources.store import EXACT_CSV

# Column names of the delivered half-hourly block files.
READING_FILE_SCHEMA = T.StructType(
    [
        T.StructField("LCLid", T.StringType()),
        T.StructField("tstp", T.StringType()),
        T.StructField("energy(kWh/hh)", T.StringType()),
    ]
)


def naive_utc(spark: SparkSession, text, time_format: str | None = None):
    """Parses time text without a zone as a UTC wall-clock time, whatever the
    session time zone. Text with a zone of its own keeps it; unparseable text gives null."""
    parsed = F.try_to_timestamp(text, F.lit(time_format)) if time_format else F.try_to_timestamp(text)
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    # parsing read the wall clock in the session zone; shifting by that zone's
    # offset gives the instant of the same wall clock in UTC
    own_zone = F.rtrim(text).rlike(r"(Z|UTC|GMT|[0-9][+-][0-9]{2}:?[0-9]{2})$")
    return F.when(own_zone, parsed).otherwise(F.from_utc_timestamp(parsed, session_zone))


def _list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().toString() for s in fs.listStatus(path) if s.getPath().getName().endswith(suffix)]
    return sorted(names)


def read_readings(spark: SparkSession, folder: str, n_files: int | None = None,
                  time_format: str | None = None) -> DataFrame:
    """The block files of a folder, or the first ``n_files`` of them by name.

    Output columns: ``meter_id``, ``ts`` (null when the time cannot be parsed),
    ``energy_raw`` (the reading text as delivered), ``file_name`` (file stem)
    and ``load_seq`` (unique, increasing by file name and then by line).
    """
    files = _list_files(spark, folder, ".csv")
    if n_files is not None:
        files = files[:n_files]
    if not files:
        raise FileNotFoundError(f"no .csv reading files in {folder}")
    df = (
        spark.read.schema(READING_FILE_SCHEMA)
        .option("header", True)
        .option("ignoreCorruptFiles", True)
        .option("mode", "PERMISSIVE")
        .csv(files)
    )
    ts = naive_utc(spark, F.col("tstp"), time_format)
    stem = F.substring_index(F.element_at(F.split(F.col("_metadata.file_name"), "/"), -1), ".", 1)
    # The place of the file, then of the split in it, then of the line in the task: a split has more bytes than lines.
    file_place = F.array_position(F.array(*[F.lit(f.rpartition("/")[2]) for f in files]), F.col("_metadata.file_name"))
    line_place = F.col("_metadata.file_block_start") + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    out = df.select(
        F.col("LCLid").alias("meter_id"),
        ts.alias("ts"),
        F.col("energy(kWh/hh)").alias("energy_raw"),
        stem.alias("file_name"),
        (F.shiftleft(file_place, 44) + line_place).alias("load_seq"),
    )
    if not out.limit(1).collect():
        raise ValueError(f"no readable reading rows in {folder}")
    return out


def files_without_rows(spark: SparkSession, folder: str) -> list[str]:
    """Names of the reading files in a folder that give no row, because they are empty or cannot be read."""
    delivered = {f.rpartition("/")[2].partition(".")[0] for f in _list_files(spark, folder, ".csv")}
    read = read_readings(spark, folder).select("file_name").distinct().collect()
    return sorted(delivered - {r["file_name"] for r in read})


DELIVERY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("meter_id", "ts", "energy_raw")])
# What reads a compressed file to its end, by the ending of its name.
DECOMPRESSORS = {".gz": lambda: zlib.decompressobj(31), ".deflate": lambda: zlib.decompressobj(15), ".bz2": bz2.BZ2Decompressor}


def ends_well(path: str, content: bytes) -> bool:
    """Whether a compressed file can be read to its end. It may consist of several compressed parts."""
    new = next((make for ending, make in DECOMPRESSORS.items() if path.endswith(ending)), None)
    try:
        while new and content:
            part, rest = new(), memoryview(content)
            while len(rest) and not part.eof:
                part.decompress(rest[: 1 << 20])
                rest = rest[1 << 20 :]
            if not part.eof:
                return False
            content = part.unused_data + bytes(rest)
    except (zlib.error, OSError):
        return False
    return True


def delivered_files(spark: SparkSession, folder: str) -> tuple[dict[str, str], set[str]]:
    """The CSV files of a delivery with their stems, and those among them that can't be read to their end.

    Spark skips the rest of a damaged file without a word, so compressed files are tried first, each by one task.
    """
    names = {path: path.rpartition("/")[2].partition(".")[0] for suffix in (".csv", *(f".csv{e}" for e in DECOMPRESSORS))
             for path in _list_files(spark, folder, suffix)}
    packed = [path for path in names if not path.endswith(".csv")]
    if not packed:
        return names, set()

    @F.udf("boolean")
    def readable(path, content):
        return ends_well(path, bytes(content))

    ship_package(spark)
    tried = spark.read.format("binaryFile").load(packed).select(F.col("path"), readable("path", "content").alias("readable"))
    damaged = {r["path"].rpartition("/")[2] for r in tried.where("not readable").collect()}
    return names, {path for path in packed if path.rpartition("/")[2] in damaged}


def read_delivery(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of delivered CSV files: ``meter_id``, ``ts``, ``energy_raw`` as text, and the stem of the file as ``file_name``."""
    rows = spark.read.schema(DELIVERY_SCHEMA).options(**EXACT_CSV).csv(paths)
    return rows.select("meter_id", naive_utc(spark, F.col("ts")).alias("ts"), "energy_raw",
                       F.substring_index(F.col("_metadata.file_name"), ".", 1).alias("file_name"))


def read_holidays_csv(spark: SparkSession, path: str, date_col: str = "Bank holidays") -> DataFrame:
    """Holiday CSV to distinct ``(date, is_holiday = 1)``; a missing file is an error."""
    raw = spark.read.option("header", True).csv(path)
    if date_col not in raw.columns:
        raise ValueError(f"{path} has no column {date_col!r}")
    return holiday_calendar(raw.select(F.to_date(F.col(date_col)).alias("holiday_date")))


def read_covariates_csv(spark: SparkSession, path: str, time_col: str = "time") -> DataFrame:
    """Weather CSV to ``ds`` plus every integer or floating column."""
    raw = spark.read.option("header", True).option("inferSchema", True).csv(path)
    if time_col not in raw.columns:
        raise ValueError(f"{path} has no column {time_col!r}")
    raw = raw.withColumn(time_col, naive_utc(spark, F.col(time_col).cast("string")))
    return numeric_covariates(raw, time_col)
