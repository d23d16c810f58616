"""Near-duplicate documents by SimHash fingerprints and a Golay code.

A document's 64-bit fingerprint has each bit set that is set in more than half
the hashes of its word shingles. Documents whose fingerprints differ in at most
three bits are linked, and linked documents form groups.

Finding the links: three differing bits spread over three segments leave two
segments with at most one differing bit each. Each segment decodes to its
nearby Golay codewords, which two such segments share, so a pair of segments
gives a fingerprint several keys, one of which every linked fingerprint has
too. Fingerprints that share a key are compared bit by bit.

Equal fingerprints count once, so exact copies cost nothing. Among the
fingerprints of one key, the groups are found without listing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import lowest_reachable
from panelcast.llm.golay import NONE, near_codewords
from panelcast.llm.pretokens import text_blocks
from panelcast.llm.runtime import numbered, prepare, read_documents, written

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# First bit and length of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Keys with more fingerprints than this have their groups traced; in smaller ones all pairs are compared at once.
TRACED_FROM = 16


def fingerprint(text: str) -> int:
    """The fingerprint of one text; a text without words has fingerprint 0, one with fewer than three is one shingle."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    last = ends[min(SHINGLE_WORDS, len(words)) - 1 :]
    first = np.concatenate([[0], ends[: len(last) - 1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(first.tolist(), last.tolist())], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprint_of(text: Column) -> Column:
    """The fingerprints of a text column as signed longs; null counts as an empty text."""

    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t) for block in text_blocks(texts) for t in block], pa.int64())

    return fingerprints(text)


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of some fingerprints, and the position of the fingerprint each belongs to."""
    bits = prints.view(np.uint64)
    near = [near_codewords((bits >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64), n).astype(np.int32) for at, n in SEGMENTS]
    keys, owners = [], []
    for pair, (left, right) in enumerate(((0, 1), (0, 2), (1, 2))):
        a, b = near[left][:, :, None], near[right][:, None, :]
        owner, i, j = np.nonzero((a != NONE) & (b != NONE))
        keys.append(pair << 24 | near[left][owner, i] << 12 | near[right][owner, j])
        owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns rows of ``print`` and ``node`` into a row for every key of the fingerprint."""
    for batch in batches:
        prints = batch["print"].to_numpy()
        nodes = batch["node"].to_numpy()
        for at in range(0, len(prints), 4096):
            keys, owner = segment_keys(prints[at : at + 4096])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int32()), pa.array(prints[at + owner]), pa.array(nodes[at + owner])], names=["key", "print", "node"]
            )


def near(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether unsigned fingerprints differ in few enough bits."""
    return np.bitwise_count(left ^ right) <= MAX_BITS


def trace_groups(prints: np.ndarray, nodes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links every fingerprint to the lowest node of its group, for one key.

    A group grows by comparing each of its members with those not yet in any group. In a dense group nearly all
    join at the first comparison, so thousands of near copies take little more than one pass.
    """
    found = []
    rest = np.arange(len(prints))
    while len(rest):
        members, rest = [rest[:1]], rest[1:]
        waiting = [members[0][0]]
        while waiting and len(rest):
            close = near(prints[rest], prints[waiting.pop()])
            if close.any():
                members.append(rest[close])
                waiting.extend(members[-1].tolist())
                rest = rest[~close]
        if len(group := np.concatenate(members)) > 1:
            own = nodes[group]
            found.append((own, np.full(len(own), own.min())))
    return found


def links_in(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints that share a key; rows are sorted by key."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    starts = np.concatenate([[0], cuts])
    sizes = np.diff(np.concatenate([starts, [len(keys)]]))
    found = []
    small = np.repeat(sizes <= TRACED_FROM, sizes)
    for shift in range(1, min(TRACED_FROM, int(sizes.max(initial=1)))):
        left = np.flatnonzero((keys[:-shift] == keys[shift:]) & small[:-shift])
        left = left[near(prints[left], prints[left + shift])]
        found.append((nodes[left], nodes[left + shift]))
    for group in np.flatnonzero(sizes > TRACED_FROM):
        part = slice(starts[group], starts[group] + sizes[group])
        found.extend(trace_groups(prints[part], nodes[part]))
    if not found:
        return nodes[:0], nodes[:0]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by ``key``. The last key of a batch waits for the rest of its rows."""

    def linked(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        a, b = links_in(*(np.concatenate(c) for c in zip(*parts)))
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    open_: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        columns = (batch["key"].to_numpy(), batch["print"].to_numpy().view(np.uint64), batch["node"].to_numpy())
        if not len(columns[0]):
            continue
        cut = int(np.searchsorted(columns[0], columns[0][-1]))
        if cut or (open_ and open_[-1][0][-1] != columns[0][0]):
            yield linked([*open_, tuple(c[:cut] for c in columns)])
            open_ = []
        open_.append(tuple(c[cut:] for c in columns))
    if open_:
        yield linked(open_)


def group_fingerprints(prints: DataFrame) -> DataFrame:
    """The group of every distinct fingerprint, from rows of ``doc_id`` and ``print``.

    Fingerprints are the nodes that links join, so documents without an id link others too. Returns ``print``, the
    lowest fingerprint of its group as ``root``, and ``component_id``, the smallest doc_id in the group; null if none
    of its documents has an id.
    """
    distinct = written(prints.groupBy("print").agg(F.min("doc_id").cast("long").alias("first_id")), "fingerprints")
    keyed = distinct.select("print", F.col("print").alias("node")).mapInArrow(emit_keys, "key int, print bigint, node bigint")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(find_links, "a bigint, b bigint")
    lowest = lowest_reachable(links).select(F.col("a").alias("print"), F.col("b").alias("low"))
    rooted = distinct.join(lowest, "print", "left").withColumn("root", F.coalesce("low", "print"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.select("print", "root").join(first, "root")


def group_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, fingerprint ``print`` and ``component_id`` of every document of ``doc_id`` and ``text``."""
    prepare(docs.sparkSession)
    prints = written(docs.select("doc_id", fingerprint_of(F.col("text")).alias("print")), "fingerprints")
    return prints.join(group_fingerprints(prints), "print").drop("root")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = group_documents(read_documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every group with the columns it came with: the one with the smallest id.

    A document without an id stays only in a group without ids. Of rows that are equal in this, one stays.
    """
    prepare(docs.sparkSession)
    rows, number = numbered(docs, "near-duplicates")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(number).alias("number"))
    prints = written(rows.select("doc_id", order.alias("order"), fingerprint_of(F.col("text")).alias("print")), "fingerprints")
    # the first of every fingerprint is found before the join, so copies don't meet in one task
    first = prints.groupBy("print").agg(F.min("order").alias("order")).join(group_fingerprints(prints), "print")
    kept = first.groupBy("root").agg(F.min("order").alias("order")).select(F.col("order.number").alias(number))
    return rows.join(kept, number, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
