"""Document quality by regularised quadratic discriminant analysis.

Each class of labelled documents, good and bad, is a normal distribution over
transformed text statistics. Its covariance is shrunk towards the pooled one
and towards a multiple of the identity, so that classes with few documents or
constant statistics stay usable. A document's score is the probability of the
good class from the difference of the two log densities.

Null and empty texts have the statistics of an empty text and get a score like
any other. Without labelled documents of both classes every score is the share
of good ones, or 0.5 if there are none at all.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.pretokens import text_blocks
from panelcast.llm.runtime import in_fold, prepare, read_documents, written

# Byte values counted together.
DIGITS = list(b"0123456789")
SENTENCE_MARKS = list(b".,;:?")
EXCLAMATIONS = list(b"!")
SYMBOLS = list(b"#*$%&<>{}[]=_~^\\/@")
TABLE_BARS = list(b"|")

STATISTICS = (
    "words", "word_length", "upper_case", "digits", "sentence_marks", "exclamations", "symbols", "table_bars",
    "byte_entropy", "distinct_words", "distinct_lines", "lines", "longest_word",
)


def text_statistics(text: str) -> list[float]:
    """The statistics of one text, shares as square roots and counts as logarithms so that they spread evenly."""
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    words = raw.split()
    distinct = set(words)
    lines = text.split("\n")
    size = max(1, len(raw))
    upper = int(counts[65:91].sum())
    ascii_letters = upper + int(counts[97:123].sum())
    share = counts / size
    present = share[share > 0]
    return [
        math.log1p(len(words)),
        math.log1p(size / max(1, len(words))),
        math.sqrt(upper / max(1, ascii_letters)),
        math.sqrt(share[DIGITS].sum()),
        math.sqrt(share[SENTENCE_MARKS].sum()),
        math.sqrt(share[EXCLAMATIONS].sum()),
        math.sqrt(share[SYMBOLS].sum()),
        math.sqrt(share[TABLE_BARS].sum()),
        float(-(present * np.log2(present)).sum()),
        math.log1p(len(distinct)) / math.log(2 + len(words)),
        len(set(lines)) / len(lines),
        math.log1p(len(lines)),
        math.log1p(max(map(len, distinct), default=0)),
    ]


def statistics_of(text: Column) -> Column:
    """The statistics of a text column."""

    @F.arrow_udf("array<double>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_statistics(t) for block in text_blocks(texts) for t in block], pa.list_(pa.float64()))

    return describe(text)


@dataclass
class Discriminant:
    """Means and shrunk covariances of the two classes, in units of the pooled spread."""

    share_good: float
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    means: tuple[np.ndarray, ...] = ()
    covariances: tuple[np.ndarray, ...] = ()

    @cached_property
    def factors(self) -> list[tuple[np.ndarray, float]]:
        """Per class, the inverse Cholesky factor of the covariance and half the log of its determinant."""
        roots = [np.linalg.cholesky(c) for c in self.covariances]
        return [(np.linalg.inv(r), float(np.log(np.diag(r)).sum())) for r in roots]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        if not self.means:
            return np.full(len(rows), self.share_good)
        scaled = (rows - self.centre) / self.spread
        bad, good = (
            -0.5 * (((scaled - mean) @ inverse.T) ** 2).sum(axis=1) - half_log
            for mean, (inverse, half_log) in zip(self.means, self.factors)
        )
        odds = good - bad + math.log(self.share_good / (1 - self.share_good))
        return 1 / (1 + np.exp(-np.clip(odds, -60, 60)))


def moments(rows: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, sum and sum of products of the statistics per class, over all rows of ``quality`` and ``statistics``.

    Tasks add up their rows first, so a few hundred numbers per task are all that moves.
    """
    p = len(STATISTICS)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {0: np.zeros(1 + p + p * p), 1: np.zeros(1 + p + p * p)}
        for batch in batches:
            for label, part in batch.groupby("quality"):
                x = np.stack(part["statistics"].to_numpy())
                sums[int(label)] += np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])
        yield pd.DataFrame({"quality": list(sums), "sums": [s.tolist() for s in sums.values()]})

    parts = rows.mapInPandas(partial, "quality int, sums array<double>")
    flat = parts.select("quality", F.posexplode("sums").alias("at", "value")).groupBy("quality", "at").agg(F.sum("value").alias("value"))
    found = {0: np.zeros(1 + p + p * p), 1: np.zeros(1 + p + p * p)}
    for row in flat.collect():
        found[row["quality"]][row["at"]] = row["value"]
    return {k: (v[0], v[1 : 1 + p], v[1 + p :].reshape(p, p)) for k, v in found.items()}


def fit_discriminant(labelled: DataFrame, towards_pooled: float = 0.1, towards_identity: float = 0.05) -> Discriminant:
    """Fits both classes on rows of ``quality`` (0 or 1) and ``statistics``; other and null labels are left out."""
    found = moments(labelled.where("quality in (0, 1) and statistics is not null").select(F.col("quality").cast("int"), "statistics"))
    counts = [found[k][0] for k in (0, 1)]
    total = sum(counts)
    if min(counts) < 2:
        return Discriminant(counts[1] / total if total else 0.5)
    centre = sum(found[k][1] for k in (0, 1)) / total
    spread = np.sqrt(np.maximum(np.diag(sum(found[k][2] for k in (0, 1))) / total - centre**2, 0))
    spread[spread < 1e-6] = 1.0
    means, own = [], []
    for n, sums, products in (found[k] for k in (0, 1)):
        mean = sums / n
        means.append((mean - centre) / spread)
        own.append((products / n - np.outer(mean, mean)) / np.outer(spread, spread))
    pooled = (counts[0] * own[0] + counts[1] * own[1]) / total
    shrunk = []
    for covariance in own:
        mixed = (1 - towards_pooled) * covariance + towards_pooled * pooled
        size = max(float(np.trace(mixed)) / len(mixed), 1e-6)
        shrunk.append((1 - towards_identity) * mixed + towards_identity * size * np.eye(len(mixed)))
    return Discriminant(counts[1] / total, centre, spread, tuple(means), tuple(shrunk))


def scorer(model: Broadcast) -> Callable[[Column], Column]:
    """Column function from statistics to the probability that a document is good."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            flat = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.array(model.value.scores(flat), pa.float64())

    return score


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    prepare(spark)
    docs = read_documents(spark, data_dir)
    described = written(docs.select("doc_id", statistics_of(F.col("text")).alias("statistics")), "text-statistics")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality").where(~held_out)
    model = fit_discriminant(described.join(labels, "doc_id"))
    score = scorer(spark.sparkContext.broadcast(model))
    scored = described.select("doc_id", held_out.alias("held_out"), score(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
