"""Mixing sources to target weights by balanced sampling.

Every source gets a share of all words by its weight, at most a given number of
times its own size. To reach it, each of its documents is taken a whole number
of times, and a random part of them once more. The cube method draws that part:
all documents start with the same fractional probability and move, a few at a
time, in directions that change neither the expected words nor the expected
number of documents, until each is taken or not.

Sources are cut into blocks of bounded size, which run side by side. A block
leaves two documents open at most; these meet again in the next round, until
one block per source is left. There the last ones are drawn by chance. What that
adds or takes in words is made good by swapping a few documents in the sample
for others of the source, out of a hundred or so that were kept for it.

The draw depends only on the documents, so reruns agree. Documents without
words have size 0. A null source is a source of its own, the last in order.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.runtime import numbered, prepare, read_documents, written

WEIGHTS = (1.0, 2.0, 3.0)
MAX_TIMES = 3
# Documents drawn together. The expected number; blocks are dealt by hash.
BLOCK_DOCUMENTS = 5000
# Documents per source that the last step may swap. Also an expected number.
SWAP_DOCUMENTS = 100


def capped_targets(sizes: list[int], weights: list[float], max_times: int = MAX_TIMES) -> list[float]:
    """Shares the sum of all sizes by weight, at most ``max_times`` its own size for each.

    What a capped one leaves is shared again by weight among the others, until none is above its cap.
    """
    left = float(sum(sizes))
    targets = [0.0] * len(sizes)
    open_ = set(range(len(sizes)))
    while open_:
        per_weight = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if per_weight * weights[i] > max_times * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_times * sizes[i]) if full else per_weight * weights[i]
        left -= sum(targets[i] for i in full)
        open_ -= full or open_
    return targets


def draw_block(sizes: np.ndarray, chances: np.ndarray, settle: bool, rng: np.random.Generator) -> np.ndarray:
    """Moves probabilities to 0 or 1, keeping their sum and the expected size; up to two stay open unless settled."""
    expected = float(sizes @ chances)
    size, chance = sizes.tolist(), chances.tolist()
    draws = iter(rng.random(2 * len(size) + 4).tolist())

    def move(units: list[int], direction: list[float]) -> list[int]:
        """Takes one random step along a direction, to where a unit is decided; returns those still open."""
        up = min((1 - chance[i]) / d if d > 0 else -chance[i] / d for i, d in zip(units, direction) if d)
        down = min(chance[i] / d if d > 0 else (chance[i] - 1) / d for i, d in zip(units, direction) if d)
        step = up if next(draws) * (up + down) < down else -down
        for i, d in zip(units, direction):
            moved = chance[i] + step * d
            chance[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        return [i for i in units if 0 < chance[i] < 1]

    active: list[int] = []
    for unit in (i for i in range(len(size)) if 0 < chance[i] < 1):
        active.append(unit)
        if len(active) == 3:
            a, b, c = (size[i] for i in active)
            active = move(active, [b - c, c - a, a - b] if a != b or b != c else [1, -1, 0])
    if len(active) == 2 and size[active[0]] == size[active[1]]:
        active = move(active, [1, -1])
    if settle:
        for i in active:
            chance[i] = float(next(draws) < chance[i])
        return swap(sizes, np.array(chance), expected)
    return np.array(chance)


def swap(sizes: np.ndarray, taken: np.ndarray, expected: float) -> np.ndarray:
    """Swaps documents in the sample for others as long as that brings its size closer to the expected one."""
    error = float(sizes @ taken) - expected
    while abs(error) >= 1:
        inside, outside = np.flatnonzero(taken == 1), np.flatnonzero(taken == 0)
        if not len(inside) or not len(outside):
            break
        after = np.abs(error + sizes[outside][None, :] - sizes[inside][:, None])
        i, j = np.unravel_index(after.argmin(), after.shape)
        if after[i, j] >= abs(error):
            break
        taken[inside[i]], taken[outside[j]] = 0.0, 1.0
        error = float(sizes @ taken) - expected
    return taken


def draw(units: DataFrame, settle: bool) -> DataFrame:
    """Runs the draw in every ``block`` of every source; returns ``unit``, its new ``chance`` and whether it may be swapped."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "order", "doc_id"], ascending=[False, True, True])
        rng = np.random.default_rng([zlib.crc32(repr(key).encode()), len(rows)])
        rows["chance"] = draw_block(rows["size"].to_numpy(), rows["chance"].to_numpy(), settle, rng)
        return rows[["unit", "chance", "spare"]]

    columns = units.select("unit", "doc_id", "source_number", "block", "size", "order", "chance", "spare")
    return columns.groupBy("source_number", "block").applyInPandas(run, "unit bigint, chance double, spare boolean")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_times: int = MAX_TIMES,
                row_number: str | None = None) -> DataFrame:
    """How often to take every document of ``doc_id``, ``text`` and ``source``.

    ``weights`` repeat over the sources in order. Returns doc_id, ``size`` in words, ``source_size`` and
    ``target`` of its source, and ``times``; with the name of a column that numbers the rows, also that number as ``unit``.
    """
    spark = docs.sparkSession
    prepare(spark)
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = written(
        docs.select(
            "doc_id", "source", words.alias("size"), F.xxhash64("text").alias("text_hash"),
            (F.col(row_number) if row_number else F.monotonically_increasing_id()).alias("unit"),
        ),
        "document-sizes",
    )
    # One row per source, the list that the weights are given for.
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"]))
    sizes = [r["size"] for r in found]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], max_times)
    ratios = [min(float(max_times), t / s) if s else 0.0 for t, s in zip(targets, sizes)]
    plan = spark.createDataFrame(
        [
            (r["source"], i, r["size"], target, int(ratio), ratio - int(ratio), math.ceil(r["n"] / BLOCK_DOCUMENTS), math.ceil(r["n"] / SWAP_DOCUMENTS))
            for i, (r, target, ratio) in enumerate(zip(found, targets, ratios))
        ],
        "plan_source string, source_number int, source_size long, target double, whole int, chance double, blocks int, swap_every int",
    )
    planned = sized.join(plan, sized["source"].eqNullSafe(plan["plan_source"])).withColumn("order", F.xxhash64("doc_id", "text_hash"))
    planned = planned.withColumn("spare", F.pmod("order", F.col("swap_every")) == 0)
    blocks = max((math.ceil(r["n"] / BLOCK_DOCUMENTS) for r in found), default=1)
    drawn = written(draw(planned.withColumn("block", F.pmod(F.hash("order"), F.col("blocks"))), settle=False), "draw")
    is_open = F.col("chance").between(0, 1) & ~F.col("chance").isin(0.0, 1.0)
    spare = drawn.where(~is_open & F.col("spare"))
    decided = drawn.where(~is_open & ~F.col("spare"))
    while (blocks := math.ceil(2 * blocks / BLOCK_DOCUMENTS)) > 1:
        rest = drawn.where(is_open).drop("spare").join(planned.drop("chance"), "unit")
        drawn = written(draw(rest.withColumn("block", F.pmod(F.hash("order"), F.lit(blocks))), settle=False), "draw")
        decided = decided.union(drawn.where(~is_open))
    rest = drawn.where(is_open).union(spare).drop("spare").join(planned.drop("chance"), "unit").withColumn("block", F.lit(0))
    last = decided.union(written(draw(rest, settle=True), "draw")).drop("spare")
    times = (F.col("whole") + F.col("drawn")).cast("int").alias("times")
    return planned.join(last.withColumnRenamed("chance", "drawn"), "unit").select(
        *(["unit"] if row_number else []), "doc_id", "size", "source_size", "target", times
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside the size and target of its source."""
    mixed = mix_sources(read_documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def take_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_times: int = MAX_TIMES) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns they came with.

    Every row is drawn on its own, also where rows repeat a document.
    """
    rows, number = numbered(docs, "source-mix")
    mixed = mix_sources(rows, weights, max_times, number).where("times > 0")
    # one item per time that the row is taken
    copies = mixed.select(F.col("unit").alias(number), F.explode(F.sequence(F.lit(1), "times"))).select(number)
    return rows.join(copies, number).select(*[F.col(f"`{c}`") for c in docs.columns])
