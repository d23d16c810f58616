"""What the text operators share: session settings, vocabularies and tables a job writes for itself."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import new_run_folder, ship_package

# Rows sent to a Python worker at once. Documents run to megabytes, so this is far below Spark's default.
ROWS_PER_BATCH = 2000


def prepare(spark: SparkSession) -> None:
    """Readies a session for operators that run Python on the executors."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def send_file(spark: SparkSession, path: str) -> Broadcast:
    """Sends the bytes of a vocabulary file, a megabyte or two, from the driver to every executor."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def written(df: DataFrame, kind: str) -> DataFrame:
    """The same rows, written once to the job's shared folder and read from there.

    Later steps then reread a table that outlives lost executors instead of computing it again.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, kind)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def numbered(docs: DataFrame, kind: str) -> tuple[DataFrame, str]:
    """The documents, written once with a number for every row, and the name of its column, which no other column has.

    Rows without an id, or equal in id and text, are told apart by it.
    """
    taken, name = {c.lower() for c in docs.columns}, "row_number"
    while name in taken:
        name += "_"
    return written(docs.withColumn(name, F.monotonically_increasing_id()), kind), name


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one fold of a fixed split by the checksum of its id; one without id does not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents that are not among the rejected rows of ``doc_id`` and ``text_hash``.

    The hash of the text tells rows apart that share an id or have none.
    """
    out = rejected.select(F.col("doc_id").alias("_rejected_id"), F.col("text_hash").alias("_rejected_text")).distinct()
    same = docs["doc_id"].eqNullSafe(out["_rejected_id"]) & (F.xxhash64(docs["text"]) == out["_rejected_text"])
    return docs.join(out, same, "left_anti")
