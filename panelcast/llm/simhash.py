"""SimHash fingerprints of documents and the search for those within a few bits.

A fingerprint sums up the terms of a text, pairs of neighbouring words in lower
case. The hash of every term votes for or against each bit with the term's
weight, which grows with the logarithm of its count. Texts that share most of
their terms agree in most bits.

To find all fingerprints within a radius, their bits are cut into two blocks
more than the radius. At least two blocks of a match are free of errors, so a
table for every pair of blocks, looked up by the bits of both, misses none.

Null and empty texts have the fingerprint 0, which is like itself only.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.runtime import prepare, read_documents, written

BITS = 128
RADIUS = 3
ASKED_IDS = 50  # every document whose id this number divides is looked up among all
ROWS_AT_ONCE = 256


def fingerprint(text: str) -> bytes:
    """The 128-bit fingerprint of one text."""
    words = text.lower().encode("utf-8", "surrogatepass").split()
    if not words:
        return bytes(BITS // 8)
    terms = Counter(zip(words, words[1:])) if len(words) > 1 else Counter([(words[0],)])
    digest = xxhash.xxh3_128_digest
    hashes = np.frombuffer(b"".join([digest(b" ".join(t)) for t in terms]), dtype=np.uint8).reshape(-1, BITS // 8)
    weights = 1 + np.log(np.fromiter(terms.values(), dtype=np.float32, count=len(terms)))
    votes = np.zeros(BITS, dtype=np.float64)
    for at in range(0, len(hashes), 1 << 14):
        votes += weights[at : at + (1 << 14)] @ np.unpackbits(hashes[at : at + (1 << 14)], axis=1).astype(np.float32)
    return np.packbits(2 * votes > weights.sum(dtype=np.float64)).tobytes()


def likeness(left: bytes, right: bytes) -> float:
    """Share of bits in which two fingerprints agree."""
    return 1 - (int.from_bytes(left, "big") ^ int.from_bytes(right, "big")).bit_count() / BITS


def block_keys(prints: list[bytes], radius: int) -> Iterator[tuple[int, bytes]]:
    """The position of each fingerprint with each of its table keys."""
    edges = np.linspace(0, BITS, radius + 3).round().astype(int)
    bits = np.unpackbits(np.frombuffer(b"".join(prints), dtype=np.uint8).reshape(-1, BITS // 8), axis=1)
    blocks = [np.packbits(bits[:, a:b], axis=1) for a, b in zip(edges, edges[1:])]
    for table, (i, j) in enumerate(combinations(range(len(blocks)), 2)):
        for row, (left, right) in enumerate(zip(blocks[i], blocks[j])):
            yield row, bytes([table]) + left.tobytes() + right.tobytes()


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of different values of ``fingerprint``, one asked for and one known, that differ in at most ``radius`` bits.

    Both inputs hold them as binary; nulls are left out. Returns ``asked``, ``found`` and ``distance``. Copies share one
    fingerprint, so a group of them is looked up once, and whoever needs its documents joins them to their fingerprint.
    """
    prepare(prints.sparkSession)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["fingerprint"].to_pylist()
            rows, keys = zip(*block_keys(found, radius)) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array([found[r] for r in rows], pa.binary())], names=["key", "fingerprint"]
            )

    def table(rows: DataFrame, name: str) -> DataFrame:
        distinct = rows.where("fingerprint is not null").select("fingerprint").distinct()
        return distinct.mapInArrow(keyed, "key binary, fingerprint binary").withColumnRenamed("fingerprint", name)

    word = lambda name, at: F.conv(F.hex(F.substring(name, at, 8)), 16, -10).cast("long")
    distance = F.bit_count(word("asked", 1).bitwiseXOR(word("found", 1))) + F.bit_count(word("asked", 9).bitwiseXOR(word("found", 9)))
    pairs = table(queries, "asked").join(table(prints, "found"), "key").where("asked != found")
    return pairs.select("asked", "found", distance.alias("distance")).where(F.col("distance") <= radius).distinct()


RESULTS = {
    "doc_id": pa.int64(),
    "n_chars": pa.int64(),
    "edited_sha256": pa.string(),
    "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(),
    "near_edited": pa.float64(),
    "near_next": pa.float64(),
}
FIELDS = [*(pa.field(n, t) for n, t in RESULTS.items()), pa.field("end", pa.string()), pa.field("text", pa.string())]
SCHEMA = ", ".join(f"{f.name} { {pa.int64(): 'bigint', pa.float64(): 'double', pa.string(): 'string'}[f.type]}" for f in FIELDS)


class Document:
    """A document with its fingerprint, computed once although two comparisons need it."""

    def __init__(self, doc_id: int | None, text: str | None):
        self.doc_id, self.text = doc_id, text or ""
        self.fingerprint = fingerprint(self.text)

    def compared(self, following: Document) -> tuple:
        """Results for this document, its second half replaced by the start of the one that follows."""
        size = len(self.text)
        edited = self.text[: size - size // 2] + following.text[: size // 2]
        changed = fingerprint(edited)
        return (
            self.doc_id,
            size,
            hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            self.fingerprint.hex(),
            changed.hex(),
            likeness(self.fingerprint, changed),
            likeness(self.fingerprint, following.fingerprint),
        )


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FIELDS)], schema=pa.schema(FIELDS))


def documents_in(batches: Iterator[pa.RecordBatch]) -> Iterator[Document]:
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield from map(Document, part["doc_id"].to_pylist(), part["text"].to_pylist())


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares every document of a sorted partition with the next; hands on the first and the last document."""
    rows: list[tuple] = []
    current = None
    for following in documents_in(batches):
        if current is None:
            rows.append((following.doc_id, *[None] * 6, "first", following.text))
        else:
            rows.append((*current.compared(following), None, None))
        current = following
        if len(rows) == ROWS_AT_ONCE:
            yield to_batch(rows)
            rows = []
    if current is not None:
        rows.append((current.doc_id, *[None] * 6, "last", current.text))
    yield to_batch(rows)


def compare_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the last document of every partition with the first of the next, and the very last with the very first."""
    ends = [(end, d) for batch in batches for end, d in zip(batch["end"].to_pylist(), documents_in([batch]))]
    following = [d for end, d in ends if end == "first"]
    last = [d for end, d in ends if end == "last"]
    yield to_batch([(*d.compared(n), None, None) for d, n in zip(last, following[1:] + following[:1])])


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document of ``doc_id`` and ``text``, and its likeness to an edited text and to the next document.

    Documents follow each other by id, then text; null ids come first. One shuffle sorts them. Of every partition
    only the first and the last document go to the task that closes the ring.
    """
    prepare(docs.sparkSession)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    compared = written(ordered.mapInArrow(compare_neighbours, SCHEMA).withColumn("part", F.spark_partition_id()), "fingerprints")
    ends = compared.where("end is not null").repartition(1).sortWithinPartitions("part", "end").drop("part").mapInArrow(compare_ends, SCHEMA)
    return compared.where("end is null").drop("part").union(ends).select(*RESULTS)


def count_near(compared: DataFrame, radius: int = RADIUS, every: int = ASKED_IDS) -> DataFrame:
    """Adds ``n_near``: how many other fingerprints lie within the radius, for documents whose id ``every`` divides.

    It is null for all other documents. They are searched, but don't search.
    """
    asks = F.coalesce(F.col("doc_id") % every == 0, F.lit(False))
    prints = compared.select("doc_id", F.unhex("fingerprint").alias("fingerprint"))
    near = within_radius(prints.where(asks), prints, radius).groupBy(F.lower(F.hex("asked")).alias("fingerprint")).agg(F.count("*").alias("n_near"))
    asking = compared.where(asks).join(near, "fingerprint", "left").select(*compared.columns, F.coalesce("n_near", F.lit(0)).alias("n_near"))
    return asking.unionByName(compared.where(~asks).withColumn("n_near", F.lit(None).cast("long")))


def edited_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints tell an edited copy from an unrelated document, for every document, and how many lie near."""
    return count_near(compare_with_next(read_documents(spark, data_dir)))
