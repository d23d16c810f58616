"""Global positions of sorted rows without a task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import new_run_folder


def positions(rows: DataFrame, by: list[str], name: str = "position") -> DataFrame:
    """Adds the 0-based position of every row in the order of ``by``.

    The rows are range partitioned, sorted and written once, each with its partition and its place in it. Counts per
    partition, read from that table, give the offsets, so both always belong to the same partitioning.
    """
    spark = rows.sparkSession
    folder = new_run_folder(spark, "ranked")
    (
        rows.repartitionByRange(*by).sortWithinPartitions(*by)
        .withColumns({"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
        .write.parquet(folder)
    )
    ranked = spark.read.parquet(folder)
    # one row per partition
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    offsets = counts.select("_part", "_first", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return ranked.join(offsets, "_part").select(*rows.columns, (F.col("_offset") + F.col("_id") - F.col("_first")).alias(name))
