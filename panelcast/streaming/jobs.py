"""Structured Streaming jobs over arriving files.

Every job reads files as a stream with a declared schema, keeps its progress in
a checkpoint folder, and applies each micro-batch with ``foreachBatch`` as an
idempotent merge into a partitioned Parquet table. Nothing here uses a
watermark: late rows must still change their result. Instead of an
ever-growing streaming state store, the merged table is the state; a batch
rewrites only the partitions it touches, and a replayed batch (after a
restart between writing and committing) merges to the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.time import floor_hour, hours_between, utc_date
from panelcast.operators import panel as pn
from panelcast.operators import readings as rd
from panelcast.sources import store
from panelcast.sources.tables import SCHEMAS, table_path

# Layout of the streaming reading and hourly tables: partitions of whole weeks
# of reading days times hash buckets of meters. A micro-batch rewrites only the
# (week, bucket) partitions its rows touch. A new table takes its bucket count as
# a setting, to be raised with the number of meters so that a partition stays a
# few hundred megabytes; the count is stored with the table and holds for its life.
METER_BUCKETS = 8
DAYS_PER_PARTITION = 7


def file_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of one table in ``folder`` read as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stored table, a folder of part files or a single file, read as a stream of its files."""
    path = table_path(data_dir, table)
    if store.is_folder(spark, path):
        return file_stream(spark, path, table)
    return file_stream(spark, data_dir, table, glob=path.rpartition("/")[2])


def start_stream(stream: DataFrame, process, checkpoint: str, every: str = "10 minutes",
                 output_mode: str = "append"):
    """Starts a long-running stream that applies ``process`` to each micro-batch on a
    fixed interval (the scheduled refresh), and returns the running query."""
    return (
        stream.writeStream.foreachBatch(process)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start()
    )


def run_to_end(stream: DataFrame, process, checkpoint: str, output_mode: str = "append") -> None:
    """Processes everything available now, then stops (restartable from the checkpoint)."""
    query = (
        stream.writeStream.foreachBatch(process)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------- panel merge

def _history_rows(history: DataFrame) -> DataFrame:
    return history.select(
        *pn.PANEL_COLUMNS, F.lit("history").alias("source"),
        F.struct(F.lit(0).alias("side"), F.col("id").alias("seq")).alias("_rank"),
        utc_date("ds").alias("day"),
    )


def _arrival_rows(arrivals: DataFrame) -> DataFrame:
    return arrivals.where(F.col("y").isNotNull()).select(
        *pn.PANEL_COLUMNS, F.lit("arrival").alias("source"),
        F.struct(F.lit(1).alias("side"), F.col("arrival_id").alias("seq")).alias("_rank"),
        utc_date("ds").alias("day"),
    )


def seed_panel(history: DataFrame, target: str) -> None:
    """Loads the stored panel into the merged table (history side)."""
    store.merge_partitions(_history_rows(history), target, pn.KEY, "_rank", ["day"])


def merge_arrival_batch(batch: DataFrame, target: str) -> None:
    """Merges one micro-batch of arrivals: a key takes its arrival with the largest
    ``arrival_id``; arrivals with a null target are ignored."""
    rows = _arrival_rows(batch)
    if rows.limit(1).count():
        store.merge_partitions(rows, target, pn.KEY, "_rank", ["day"])


def read_panel(spark: SparkSession, target: str) -> DataFrame:
    return store.read_merged(spark, target).select(*pn.PANEL_COLUMNS, "source")


def stream_merge_panel(history: DataFrame, arrivals: DataFrame, target: str, checkpoint: str,
                       seed: bool = True) -> DataFrame:
    """Streams arrivals into the stored panel and returns the merged panel."""
    if seed:
        seed_panel(history, target)
    run_to_end(arrivals, lambda df, _batch_id: merge_arrival_batch(df, target), checkpoint)
    return read_panel(arrivals.sparkSession, target)


# ---------------------------------------------------------- meter hourly sums

def meter_buckets(spark: SparkSession, base: str, wanted: int = METER_BUCKETS) -> int:
    """The bucket count that the tables under ``base`` were created with; new tables get ``wanted``."""
    if wanted < 1:
        raise ValueError("at least one bucket is needed")
    layout = f"{base}/layout"
    if not store.is_published(spark, layout):
        store.replace_table(spark.createDataFrame([(wanted,)], "buckets int"), layout)
    return store.read_current(spark, layout).first()["buckets"]


def _reading_rows(batch: DataFrame, buckets: int,
                  days_per_partition: int = DAYS_PER_PARTITION) -> DataFrame:
    return rd.clean_readings(batch).select(
        "meter_id", "ts", "value", "load_seq",
        F.floor(F.unix_date(utc_date("ts")) / F.lit(days_per_partition)).cast("int").alias("week"),
        F.pmod(F.xxhash64(F.col("meter_id")), F.lit(buckets)).cast("int").alias("bucket"),
    )


def meter_hourly_batch(batch: DataFrame, batch_id: int, base: str, buckets: int) -> None:
    """One micro-batch of raw readings:

    1. bad rows go to the quarantine table under the batch id (a replay rewrites
       the same folder);
    2. good rows merge into the latest-reading table, keyed by (meter, time),
       the largest ``load_seq`` winning;
    3. hourly totals of the touched (week, meter bucket) partitions are recomputed
       from the latest readings and replace those partitions of the hourly table.
    """
    batch = batch.persist()
    try:
        bad = rd.quarantine(batch)
        bad.write.mode("overwrite").parquet(f"{base}/quarantine/batch_id={batch_id}")
        good = _reading_rows(batch, buckets)
        if not good.limit(1).count():
            return
        store.merge_partitions(good, f"{base}/readings", ["meter_id", "ts"], "load_seq",
                               ["week", "bucket"])
        touched = good.select("week", "bucket").distinct()
        latest = store.read_merged(batch.sparkSession, f"{base}/readings").join(
            F.broadcast(touched), ["week", "bucket"], "left_semi"
        )
        hourly = (
            latest.groupBy("meter_id", floor_hour("ts").alias("hour"), "week", "bucket")
            .agg(F.sum("value").alias("y"), F.count(F.lit(1)).alias("n_readings"))
        )
        target = f"{base}/hourly/data"
        (
            hourly.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("week", "bucket")
            .parquet(target)
        )
    finally:
        batch.unpersist()


def read_meter_hourly(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/hourly/data").select("meter_id", "hour", "y", "n_readings")


def read_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/quarantine")


def stream_meter_hourly(readings_stream: DataFrame, base: str, checkpoint: str,
                        buckets: int = METER_BUCKETS) -> DataFrame:
    """Streams raw reading files into hourly totals per meter and returns them.

    ``buckets`` is the layout of new tables; existing ones keep theirs.
    """
    buckets = meter_buckets(readings_stream.sparkSession, base, buckets)
    run_to_end(readings_stream, lambda df, bid: meter_hourly_batch(df, bid, base, buckets), checkpoint)
    return read_meter_hourly(readings_stream.sparkSession, base)


# ------------------------------------------------------------ arrival lateness

def lateness_counts(arrivals: DataFrame, late_hours: float = 6.0) -> DataFrame:
    """Per series: arrivals, arrivals later than ``late_hours`` after their hour
    ended, and the largest delay in hours. Works on a batch or a stream."""
    delay = hours_between(F.col("arrived_at"), F.col("ds")) - F.lit(1.0)
    return arrivals.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("n_arrivals"),
        F.count_if(delay > F.lit(late_hours)).alias("n_late"),
        F.max(delay).alias("max_delay_hours"),
    )


def stream_arrival_lateness(arrivals: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Streaming aggregation (one state row per series, complete output) whose
    latest result replaces a small table after every batch."""
    def write(df: DataFrame, _batch_id: int) -> None:
        store.replace_table(df, target, expect_rows=False)

    run_to_end(lateness_counts(arrivals), write, checkpoint, output_mode="complete")
    return store.read_current(arrivals.sparkSession, target)


# ---------------------------------------------------------------- load alerts

def watch_batch(batch: DataFrame, target: str) -> None:
    """Puts the newest arrival of every watched hour beside its range.

    The table has one row per range, however many arrivals there are. It is replaced as a whole, and an arrival counts
    only if no later one did, so a batch that is processed again changes nothing.
    """
    newest = pn.latest_by(batch.where("y is not null").select(*pn.KEY, F.col("y").alias("_y"), F.col("arrival_id").alias("_id")),
                          pn.KEY, "_id")
    later = F.col("_id") > F.coalesce("arrival_id", F.lit(-(2**63)))
    watched = store.read_current(batch.sparkSession, target).join(newest, pn.KEY, "left").select(
        *pn.KEY, "lower", "upper", F.when(later, F.col("_y")).otherwise(F.col("y")).alias("y"),
        F.when(later, F.col("_id")).otherwise(F.col("arrival_id")).alias("arrival_id"),
    )
    store.replace_table(watched, target, expect_rows=False)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Every watched hour with a load, and whether that lies above or below its range; the bounds are within it."""
    alert = F.when(F.col("y") > F.col("upper"), "high").when(F.col("y") < F.col("lower"), "low").otherwise("none")
    return store.read_current(spark, target).where("arrival_id is not null").select(
        *pn.KEY, "y", "lower", "upper", alert.alias("alert"))


def stream_load_alerts(arrivals: DataFrame, ranges: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Streams arriving loads past the ranges that a forecast allows, and returns the alerts.

    The ranges are stored at the first start; a restart goes on with them and with the loads seen so far. Corrections
    and late rows count whenever they arrive.
    """
    spark = arrivals.sparkSession
    if not store.is_published(spark, target):
        known = ranges.where("lower is not null and upper is not null").select(
            *pn.KEY, "lower", "upper", F.lit(None).cast("double").alias("y"), F.lit(None).cast("long").alias("arrival_id"))
        store.replace_table(known, target, expect_rows=False)
    run_to_end(arrivals, lambda df, _batch_id: watch_batch(df, target), checkpoint)
    return read_alerts(spark, target)
