"""How text filters depend on each other and on the order in which they run.

Every document has a mask of the filters it fails. In an order of filters, it is removed at the earliest position of a
failed one: the min-plus product of the masks and the positions of all orders gives these steps at once. Documents are
counted by mask, so the audit of all orders costs no more than that of one.

Null and empty texts have no words and equal each other. A document counts as a repeat if the same text stands under a
smaller id; one without an id neither is a repeat nor makes others repeats. Repeated rows of the same id don't make each
other repeats either. Null and empty sources are one part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.runtime import prepare, read_documents, written

FILTERS = "ABCDE"
REPEAT = 1 << FILTERS.index("E")
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: Column) -> Column:
    """Mask of the filters that look at a text alone: short (A), repetitive (B), upper case (C), symbols (D)."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, "[ \\x09-\\x0D]+"), lambda w: w != "")
    n_words = F.size(words)
    failed = [
        n_words < 200,
        100 * F.size(F.array_distinct(words)) < 50 * n_words,
        100 * (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))).cast("long") > 2 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per source and mask of failed filters (``part``, ``mask``): all, good and toxic ones.

    Of each text, the rows with the smallest id are no repeats. They are found by an aggregation that combines before
    its shuffle, and all other rows are the rest of the totals; so copies of one text never meet in one task.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    rows = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text_failures(F.col("text")).alias("mask"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"))
    rows = written(rows.join(marks, F.col("doc_id") == F.col("_labelled"), "left").select(
        "doc_id", "part", "mask", "digest", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")),
        "filter_masks")

    kind = ["part", "mask", "good", "toxic"]
    has_id = F.col("doc_id").isNotNull()
    totals = rows.groupBy(*kind).agg(F.count_if(has_id).alias("with_id"), F.count_if(~has_id).alias("no_id"))
    alike = rows.where(has_id).groupBy("digest", "doc_id", *kind).count()
    same_id = alike.groupBy("digest", "doc_id").agg(F.collect_list(F.struct(*kind, "count")).alias("rows"))
    firsts = same_id.groupBy("digest").agg(F.min_by("rows", "doc_id").alias("rows")).select(F.inline("rows"))
    firsts = firsts.groupBy(*kind).agg(F.sum("count").alias("first"))
    first = F.coalesce("first", F.lit(0))
    both = totals.join(firsts, kind, "left").select(*kind, F.inline(F.array(
        F.struct((F.col("no_id") + first).alias("n"), F.lit(0).alias("repeat")),
        F.struct((F.col("with_id") - first).alias("n"), F.lit(REPEAT).alias("repeat")))))
    return both.groupBy("part", F.col("mask").bitwiseOR(F.col("repeat")).alias("mask")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


@lru_cache(maxsize=1)
def removal_steps() -> tuple[list[str], np.ndarray, np.ndarray]:
    """All filter orders; the step at which each removes every mask; and the filter at each of its steps."""
    size = len(FILTERS)
    orders = np.array(list(permutations(range(size))))
    positions = np.argsort(orders, axis=1) + 1  # the inverse permutations: the step of every filter
    failed = (np.arange(2**size)[:, None] >> np.arange(size)) & 1
    never = size + 1
    mask_cost = np.where(failed == 1, 0, never)
    steps = np.minimum((mask_cost[:, None, :] + positions[None, :, :]).min(axis=2), never)
    return ["".join(FILTERS[f] for f in order) for order in orders], steps, orders


def audit(counts: np.ndarray) -> dict[str, np.ndarray]:
    """The measures of every order and step, from the counts of a part by mask (rows: all, good, toxic)."""
    _, steps, orders = removal_steps()
    n_orders, size = orders.shape
    of_order = np.arange(n_orders)
    lost = np.zeros((3, n_orders, size + 2), dtype=np.int64)
    for mask, at in enumerate(steps):
        lost[:, of_order, at] += counts[:, mask, None]
    lost = lost[:, :, 1 : size + 1]
    removed = lost[0]
    masks = np.arange(2**size)
    failing = np.array([counts[0, masks >> f & 1 == 1].sum() for f in range(size)])
    total_removed = np.zeros(size, dtype=np.int64)
    np.add.at(total_removed, orders, removed)
    return {
        "kept": counts[0].sum() - removed.cumsum(axis=1),
        "removed": removed,
        # whatever fails a filter and isn't removed by it was removed before
        "redundant": failing[orders] - removed,
        "unique_fails": counts[0, 1 << np.arange(size)][orders],
        "good_lost": lost[1],
        "toxic_lost": lost[2],
        "shapley": total_removed[orders],
    }


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, order of the five filters and step: what the filter at that step removes, and what it costs."""
    prepare(docs.sparkSession)
    entry = F.struct("mask", "n", "good", "toxic")
    # at most 32 entries a part
    by_part = failure_counts(docs, labels).groupBy("part").agg(F.collect_list(entry).alias("masks"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, _, orders = removal_steps()
        n_orders, size = orders.shape
        for batch in batches:
            for part, masks in zip(batch["part"], batch["masks"]):
                counts = np.zeros((3, 2**size), dtype=np.int64)
                for m in masks:
                    counts[:, m["mask"]] = m["n"], m["good"], m["toxic"]
                yield pd.DataFrame({
                    "part": part, "filter_order": np.repeat(names, size), "step": np.tile(np.arange(1, size + 1), n_orders),
                    **{name: values.ravel() for name, values in audit(counts).items()}})

    return by_part.mapInPandas(measure, "part string, filter_order string, step int, " + ", ".join(f"{m} bigint" for m in MEASURES))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all stored documents, with their quality labels."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return audit_filters(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
