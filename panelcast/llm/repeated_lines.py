"""Removal of lines that many documents share, such as menus, footers and notices.

Two Bloom filters, of line keys seen once and seen twice, tell which keys may repeat. Only those are shuffled, as
digests, to count their documents exactly and to find the first of them. A key is the line without white space at its
ends and in lower case.

The filters grow with the number of lines up to ``MAX_BITS``. Past that they fill up, more keys than necessary are
counted, and the result stays the same. Null and empty texts have one empty line, repeats of a line within a document
count once, and repeated rows count as documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.runtime import prepare, read_documents, written

BITS_PER_LINE = 16
SEGMENT_BITS = 2**16
MAX_BITS = 2**29  # 64 MB a filter
# Shared lines sent to every executor; with more of them, documents are joined to the list of their own.
MAX_BROADCAST_KEYS = 500_000


def line_keys(text: bytes, min_chars: int) -> list[bytes]:
    """Digest of the key of every line, empty for keys of under ``min_chars`` characters.

    Methods of bytes change and strip ASCII characters only.
    """
    keys = [line.strip().lower() for line in text.split(b"\n")]
    return [xxhash.xxh3_128_digest(k) if len(k) >= min_chars and len(k.decode()) >= min_chars else b"" for k in keys]


class RepeatFilter:
    """Bloom filters of keys seen once and seen twice.

    A key sets two bits within one segment, so that segments can be merged apart from each other.
    """

    def __init__(self, n_bits: int):
        self.segments = n_bits // SEGMENT_BITS
        self.once = np.zeros(n_bits // 8, dtype=np.uint8)
        self.twice = np.zeros(n_bits // 8, dtype=np.uint8)

    def places(self, keys: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Byte and bit of both places of every key."""
        base = (keys >> np.uint64(32)) % np.uint64(self.segments) * np.uint64(SEGMENT_BITS)
        bits = [base + (keys >> np.uint64(shift)) % np.uint64(SEGMENT_BITS) for shift in (0, 16)]
        return [((b >> np.uint64(3)).astype(np.int64), (1 << (b & np.uint64(7))).astype(np.uint8)) for b in bits]

    def holds(self, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
        (at, bit), (at2, bit2) = self.places(keys)
        return (bits[at] & bit > 0) & (bits[at2] & bit2 > 0)

    def add(self, keys: np.ndarray) -> None:
        distinct, counts = np.unique(keys, return_counts=True)
        again = distinct[(counts > 1) | self.holds(self.once, distinct)]
        for bits, new in ((self.twice, again), (self.once, distinct)):
            for at, bit in self.places(new):
                np.bitwise_or.at(bits, at, bit)


def first_halves(keys: list[bytes]) -> np.ndarray:
    """The first eight bytes of every digest as a number."""
    return np.frombuffer(b"".join(keys), dtype="<u8")[::2]


def repeat_filter(docs: DataFrame, min_chars: int) -> Broadcast:
    """The filter of keys that at least two documents may have, merged from those of all tasks."""
    spark = docs.sparkSession
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    n_lines = docs.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    n_bits = SEGMENT_BITS
    while n_bits < min(n_lines * BITS_PER_LINE, MAX_BITS):
        n_bits *= 2

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = RepeatFilter(n_bits)
        for batch in batches:
            keys = [k for text in batch.column(0).to_pylist() for k in set(line_keys(text or b"", min_chars)) if k]
            if keys:
                seen.add(first_halves(keys))
        size = SEGMENT_BITS // 8
        for at in np.flatnonzero(seen.once.reshape(-1, size).any(axis=1)).tolist():
            part = slice(at * size, (at + 1) * size)
            yield pa.RecordBatch.from_pydict(
                {"segment": pa.array([at], pa.int32()), "once": [seen.once[part].tobytes()], "twice": [seen.twice[part].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows come in order of their segment, so one segment is held at a time
        current, once, twice = None, None, None
        for batch in batches:
            for segment, o, t in zip(*(c.to_pylist() for c in batch.columns)):
                o, t = np.frombuffer(o, np.uint8), np.frombuffer(t, np.uint8)
                if segment == current:
                    twice = twice | t | (once & o)
                    once = once | o
                    continue
                if current is not None:
                    yield pa.RecordBatch.from_pydict({"segment": pa.array([current], pa.int32()), "twice": [twice.tobytes()]})
                current, once, twice = segment, o, t
        if current is not None:
            yield pa.RecordBatch.from_pydict({"segment": pa.array([current], pa.int32()), "twice": [twice.tobytes()]})

    filled = docs.select(F.col("text").cast("binary")).mapInArrow(fill, "segment int, once binary, twice binary")
    merged = filled.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, "segment int, twice binary")
    twice = np.zeros((n_bits // SEGMENT_BITS, SEGMENT_BITS // 8), dtype=np.uint8)
    for row in merged.toLocalIterator():
        twice[row["segment"]] = np.frombuffer(row["twice"], np.uint8)
    return spark.sparkContext.broadcast(twice.ravel())


def suspected_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc``, a document's id and text hash, and ``key`` of every line that may repeat, once per document."""
    shared = repeat_filter(docs, min_chars)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = RepeatFilter(SEGMENT_BITS)
        seen.segments = len(shared.value) * 8 // SEGMENT_BITS
        for batch in batches:
            keys, rows = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                own = sorted(set(line_keys(text or b"", min_chars)) - {b""})
                keys += own
                rows += [row] * len(own)
            if keys:
                hit = np.flatnonzero(seen.holds(shared.value, first_halves(keys)))
                docs_hit = batch.column("doc").take(pa.array(np.array(rows)[hit]))
                yield pa.RecordBatch.from_arrays([docs_hit, pa.array([keys[i] for i in hit.tolist()], pa.binary())], ["doc", "key"])

    rows = docs.select(document_key(docs).alias("doc"), F.col("text").cast("binary").alias("text"))
    schema = T.StructType([rows.schema["doc"], T.StructField("key", T.BinaryType())])
    return rows.mapInArrow(suspects, schema)


def document_key(docs: DataFrame):
    """What tells documents apart and orders them: those without an id come last, and text decides on equal ids."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))


def shared_lines(suspects: DataFrame, min_docs: int) -> DataFrame:
    """Keys that at least ``min_docs`` documents have, with the first of these documents."""
    return suspects.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("first")).where(
        F.col("n") >= min_docs).select("key", "first")


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` of them have.

    Adds ``n_lines``, the lines before, and ``n_dropped``; columns of these names are replaced. With ``keep_first`` the
    first document by id keeps the first such line. Lines with a key of under ``min_chars`` characters always stay.
    """
    spark = docs.sparkSession
    prepare(spark)
    suspects = suspected_lines(docs, min_chars)
    shared = written(shared_lines(suspects, min_docs), "shared_lines")

    def clean(text: bytes | None, dropped, kept_once) -> tuple[bytes | None, int, int]:
        lines = (text or b"").split(b"\n")
        stay = []
        for line, key in zip(lines, line_keys(text or b"", min_chars)):
            if key not in dropped:
                stay.append(line)
            elif key in kept_once:
                kept_once.discard(key)
                stay.append(line)
        same = len(stay) == len(lines)
        return text if same else b"\n".join(stay), len(lines), len(lines) - len(stay)

    result = T.StructType.fromDDL("text string, n_lines bigint, n_dropped bigint")

    def table(rows: list[tuple]) -> pa.Array:
        texts, before, gone = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())],
            ["text", "n_lines", "n_dropped"])

    if shared.count() <= MAX_BROADCAST_KEYS:
        first_of = {r["key"]: tuple(r["first"]) for r in shared.toLocalIterator()}
        known = spark.sparkContext.broadcast({bytes(k): v if keep_first else None for k, v in first_of.items()})

        @F.arrow_udf(result)
        def cleaned(texts: pa.Array, doc: pa.Array) -> pa.Array:
            first = known.value
            rows = []
            for text, own in zip(texts.to_pylist(), doc.to_pylist()):
                own = tuple(own.values())
                kept = {k for k in set(line_keys(text or b"", min_chars)) if first.get(k) == own} if keep_first else set()
                rows.append(clean(text, first, kept))
            return table(rows)

        out = docs.withColumn("_cleaned", cleaned(F.col("text").cast("binary"), document_key(docs)))
    else:
        @F.arrow_udf(result)
        def cleaned_by_list(texts: pa.Array, dropped: pa.Array, kept: pa.Array) -> pa.Array:
            return table([clean(text, set(gone or ()), set(once or ()))
                          for text, gone, once in zip(texts.to_pylist(), dropped.to_pylist(), kept.to_pylist())])

        is_first = (F.col("first") == F.col("doc")) & F.lit(keep_first)
        own = suspects.join(shared, "key").groupBy("doc").agg(
            F.collect_set("key").alias("_gone"), F.collect_set(F.when(is_first, F.col("key"))).alias("_once"))
        out = docs.withColumn("_doc", document_key(docs)).join(own, F.col("_doc").eqNullSafe(F.col("doc")), "left").withColumn(
            "_cleaned", cleaned_by_list(F.col("text").cast("binary"), "_gone", "_once"))
    return out.select(*[F.col(f"_cleaned.{c}" if c == "text" else f"`{c}`").alias(c)
                        for c in docs.columns if c not in ("n_lines", "n_dropped")],
                      "_cleaned.n_lines", "_cleaned.n_dropped")


def line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines, how many of them ten or more documents share, and a digest of the rest."""
    docs = drop_shared_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return docs.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
