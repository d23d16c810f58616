"""Writable tables: atomic replacement, forecast upserts and run snapshots.

All paths may be on any Hadoop-compatible file system. A replaced table is a
folder of immutable versions; a version is published by a marker file only
after Spark has committed it and its row count was read back, so readers never
see a half-written table and a failed job leaves the previous version current.
"""

from __future__ import annotations

import json
import time
import uuid
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_PUBLISHED"
APPLIED = "_APPLIED"


def hadoop_path(spark: SparkSession, path: str):
    """The file system of a path, the path as an object of it, and the gateway to the JVM."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, target, _ = hadoop_path(spark, path)
    return fs.exists(target) and fs.getFileStatus(target).isDirectory()


def _touch(spark: SparkSession, path: str) -> None:
    fs, target, _ = hadoop_path(spark, path)
    fs.create(target, False).close()


def _published_versions(spark: SparkSession, table_dir: str) -> list[str]:
    fs, root, jvm = hadoop_path(spark, table_dir)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v-") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
            names.append(name)
    return sorted(names)


def is_published(spark: SparkSession, table_dir: str) -> bool:
    """Whether a version of the table has been published."""
    return bool(_published_versions(spark, table_dir))


def replace_table(df: DataFrame, table_dir: str, expect_rows: bool = True) -> str:
    """Writes ``df`` as a new immutable version of the table and publishes it.

    The rows written are counted by an observation on the write itself (no
    second pass over the source), the version is read back and its row count
    compared, and only then does a marker file publish it; readers take the
    newest published version. A failed or partial write is never published,
    and no earlier version is modified or removed. Returns the version folder.
    """
    from pyspark.sql import Observation

    spark = df.sparkSession
    stamp = f"{time.time_ns() // 1000:020d}"
    version = f"v-{stamp}-{uuid.uuid4().hex[:8]}"
    path = f"{table_dir.rstrip('/')}/{version}"
    written = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    n_src = written.get["rows"]
    n_read = spark.read.parquet(path).count()
    if n_read != n_src:
        raise RuntimeError(f"table version {path}: wrote {n_src} rows, read back {n_read}")
    if expect_rows and n_read == 0:
        raise RuntimeError(f"table version {path} is empty")
    _touch(spark, f"{path}/{MARKER}")
    return path


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads the newest published version of a replaced table."""
    versions = _published_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no published version under {table_dir}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table_dir.rstrip('/')}/{versions[-1]}")


FORECAST_KEY = ["unique_id", "ds", "forecast_origin_ts"]
FORECAST_COLUMNS = [
    "unique_id", "ds", "forecast_origin_ts", "y_pred", "horizon_index",
    "model_alias", "written_at", "id",
]


def _origin_part(col: str = "forecast_origin_ts"):
    """Partition value of an origin: its epoch hour, a plain integer."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(3_600_000_000)).cast("long")


def merge_partitions(new: DataFrame, target_dir: str, keys: list[str], order: str,
                     partition_cols: list[str]) -> None:
    """Upserts ``new`` into a partitioned Parquet table: per key, the row with the
    largest ``order`` wins (a struct or scalar column carried in the table).

    Only partitions that ``new`` touches are read, merged and rewritten (dynamic partition
    overwrite); their values reach the scan as literals, one for each partition that the batch
    touches. Because the winner depends only on ``order``, replaying a batch changes nothing.

    The merged partitions are written to a staging folder first, because Spark cannot overwrite
    partitions it is reading from. If a job dies while it replaces them, the next merge finds the
    complete staging folder and finishes the replacement before it reads. One writer at a time is
    assumed.
    """
    spark = new.sparkSession
    base = target_dir.rstrip("/")
    cols = new.columns
    others = [c for c in cols if c not in keys]

    def by_partition(rows: DataFrame) -> DataFrame:
        # a partition's rows come together, and adaptive execution splits a large partition among several tasks
        return rows.hint("rebalance", *[F.col(c) for c in partition_cols])

    def winners(rows: DataFrame) -> DataFrame:
        best = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_w")).select(*keys, "_w.*")
        return by_partition(best)

    def put(staging: str) -> None:
        (
            by_partition(spark.read.parquet(staging).select(*cols))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(f"{base}/data")
        )
        _touch(spark, f"{staging}/{APPLIED}")

    fs, root, _ = hadoop_path(spark, f"{base}/data")
    if not fs.exists(root):
        # a new table: nothing to merge with, so the winners are written in place
        winners(new).write.mode("errorifexists").partitionBy(*partition_cols).parquet(f"{base}/data")
        return
    for unfinished in _complete_staging(spark, f"{base}/_staging"):
        put(unfinished)
    touched = new.select(*partition_cols).distinct().collect()
    if not touched:
        return
    if len(partition_cols) == 1:
        in_touched = F.col(partition_cols[0]).isin([r[0] for r in touched])
    else:
        in_touched = reduce(or_, [reduce(and_, [F.col(c) == r[c] for c in partition_cols]) for r in touched])
    old = spark.read.parquet(f"{base}/data").where(in_touched).select(*cols)
    staging = f"{base}/_staging/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    winners(old.unionByName(new)).write.mode("errorifexists").partitionBy(*partition_cols).parquet(staging)
    put(staging)
    fs_s, staging_path, _ = hadoop_path(spark, staging)
    fs_s.delete(staging_path, True)


def _complete_staging(spark: SparkSession, folder: str) -> list[str]:
    """Staging folders that were written completely but not yet put in place, oldest first."""
    fs, root, jvm = hadoop_path(spark, folder)
    if not fs.exists(root):
        return []
    has = lambda status, name: fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), name))
    return sorted(s.getPath().toString() for s in fs.listStatus(root) if has(s, "_SUCCESS") and not has(s, APPLIED))


def read_merged(spark: SparkSession, target_dir: str) -> DataFrame:
    return spark.read.parquet(f"{target_dir.rstrip('/')}/data")


def upsert_forecasts(batch: DataFrame, store_dir: str) -> None:
    """Merges a batch into the forecast store on (unique_id, ds, forecast_origin_ts).

    The store is partitioned by origin hour, so only origins the batch touches
    are rewritten and rows of other origins are kept. Within a key the row with
    the latest ``written_at`` (then largest ``id``) wins, so replaying any batch
    changes nothing.
    """
    new = batch.select(*FORECAST_COLUMNS).withColumns(
        {"origin_hour": _origin_part(), "_order": F.struct("written_at", "id")}
    )
    merge_partitions(new, store_dir, FORECAST_KEY, "_order", ["origin_hour"])


def read_forecasts(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.parquet(f"{store_dir.rstrip('/')}/data").select(*FORECAST_COLUMNS)


def snapshot_tables(tables: dict[str, DataFrame], run_dir: str) -> dict[str, DataFrame]:
    """Writes each table under the run folder and reads it back with its saved schema.

    The folder must be new; an existing run is never overwritten.
    """
    out = {}
    for name, df in tables.items():
        path = f"{run_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        out[name] = df.sparkSession.read.schema(df.schema).parquet(path)
    return out


# Nulls stay apart from empty text, white space and line breaks stay, and times keep their zone and microseconds.
EXACT_CSV = {
    "nullValue": "\\N",
    "header": "true", "multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def snapshot_csv(tables: dict[str, DataFrame], run_dir: str) -> dict[str, DataFrame]:
    """Writes each table as CSV with its schema beside it, and reads it back unchanged.

    The tables can be opened by any tool, while ``read_csv_snapshot`` needs no guess at their types. The folder must be new.
    """
    out = {}
    for name, df in tables.items():
        path = f"{run_dir.rstrip('/')}/{name}"
        if len(df.columns) < 2:
            raise ValueError(f"{name}: a null in a table of one column would be an empty line, which CSV readers skip")
        # a leading backslash is doubled, so that no text looks like the sign for null
        texts = {c: F.when(F.col(f"`{c}`").startswith("\\"), F.concat(F.lit("\\"), F.col(f"`{c}`"))).otherwise(F.col(f"`{c}`"))
                 for c in text_columns(df.schema)}
        df.withColumns(texts).write.mode("errorifexists").options(**EXACT_CSV).csv(f"{path}/rows")
        df.sparkSession.createDataFrame([(df.schema.json(),)], "schema string").coalesce(1).write.text(f"{path}/schema")
        out[name] = read_csv_snapshot(df.sparkSession, path)
    return out


def read_csv_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A table that ``snapshot_csv`` wrote."""
    schema = T.StructType.fromJson(json.loads(spark.read.text(f"{path}/schema").first()[0]))
    rows = spark.read.schema(schema).options(**EXACT_CSV).option("mode", "FAILFAST").csv(f"{path}/rows")
    return rows.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), r"^\\", "") for c in text_columns(schema)})


def text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, T.StringType)]
