"""Alignment of two tokenizers over a corpus: which tokens of one stand for the same text as which of the other.

Both tokenizers cut a text, with a space before it, into tokens. Where tokens of both end at the same byte, a group
ends. An occurrence pair whose bytes overlap is a link. An inverted index holds, for every pair of ids, compressed
bitmaps of the documents that link it, and one more bitmap for each binary digit of the further links in a document.
Their set bits give the corpus-wide counts, and reading the index back gives each document the scores of its links.

Documents are dealt to blocks of bounded length, whose bitmaps are merged apart from each other, so no task holds all
documents of a pair. Null and empty texts have no tokens, nor have texts that a tokenizer doesn't give back exactly.
Repeated rows count as documents of their own. The index of a block holds at least one whole text, however long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.bpe import vocabulary
from panelcast.llm.pretokens import split_block, text_blocks
from panelcast.llm.runtime import prepare, read_documents, send_file, vocabulary_file, written

SLOT_BITS = 13  # up to 8,192 documents a block
BLOCK_CHARS = 16_000_000
B_BITS = 20  # token ids of the second tokenizer are below 2 ** 20
ROWS_OUT = 50_000
DENSE_BYTES = 2**SLOT_BITS // 8


@dataclass
class Alignment:
    """The alignment of some texts, end to end. Texts without tokens have zeros and an empty group text."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[bytes]
    link_doc: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def digits_of(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of 0 to ``size``, each with room for a separator, and their lengths."""
    texts = np.array([str(i) for i in range(size)], dtype=f"S{len(str(size)) + 1}")
    return texts.view(np.uint8).reshape(size, -1), np.char.str_len(texts)


class Aligner:
    """Aligns texts by a byte-level vocabulary (A) and a sentencepiece model (B)."""

    def __init__(self, ranks: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor

        self.words = vocabulary(ranks)
        self.model = SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [
            bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
            else self.model.id_to_piece(i).replace("▁", " ").encode() for i in range(self.model.get_piece_size())]
        self.b_lengths = np.array([len(b) for b in self.b_bytes])
        self.digits, self.n_digits = digits_of(2**17)

    def align(self, texts: list[str]) -> Alignment:
        b_lists = self.model.encode(texts, num_threads=1) if texts else []
        spaced = [" " + t if t else "" for t in texts]
        sizes = np.zeros(len(texts), dtype=np.int64)
        for i, (text, ids) in enumerate(zip(spaced, b_lists)):
            raw = text.encode()
            if b"".join(map(self.b_bytes.__getitem__, ids)) == raw:
                sizes[i] = len(raw)
            else:
                spaced[i], b_lists[i] = "", []

        # the byte-level tokenizer gives back every text exactly
        pieces, per_text = split_block(spaced)
        a, per_piece = self.words.encode_pieces(pieces)
        n_a = np.diff(np.concatenate([[0], np.cumsum(per_piece)])[np.cumsum(per_text)], prepend=0)
        n_b = np.array([len(ids) for ids in b_lists], dtype=np.int64)
        b = np.fromiter((i for ids in b_lists for i in ids), dtype=np.int64, count=int(n_b.sum()))

        _, a_lengths = self.words.decode(a)
        a_ends, b_ends, text_ends = np.cumsum(a_lengths), np.cumsum(self.b_lengths[b]), np.cumsum(sizes)
        # each stretch between neighbouring ends lies in one token of either side: it is their link
        ends = np.union1d(a_ends, b_ends)
        a_closes, b_closes = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
        link_doc = np.searchsorted(text_ends, ends)
        group_doc = np.searchsorted(text_ends, a_ends[a_closes])
        return Alignment(
            n_a, n_b, np.bincount(group_doc, minlength=len(texts)), np.bincount(link_doc, minlength=len(texts)),
            self.group_texts(a, a_closes, n_a, b, b_closes, n_b),
            link_doc, a[np.searchsorted(a_ends, ends)].astype(np.int64), b[np.searchsorted(b_ends, ends)])

    def group_texts(self, a, a_closes, n_a, b, b_closes, n_b) -> list[bytes]:
        """The groups of every text, as ``a1,a2|b1;a3|b2,b3``."""
        if not len(a):
            return [b""] * len(n_a)
        a_upto = np.flatnonzero(a_closes) + 1
        b_before = np.concatenate([[0], np.flatnonzero(b_closes) + 1])
        a_group = np.cumsum(a_closes) - a_closes
        b_group = np.cumsum(b_closes) - b_closes
        ids = np.empty(len(a) + len(b), dtype=np.int64)
        separators = np.empty(len(ids), dtype=np.uint8)
        for at, own, closes, mark in ((np.arange(len(a)) + b_before[a_group], a, a_closes, "|"),
                                      (np.arange(len(b)) + a_upto[b_group], b, b_closes, ";")):
            ids[at] = own
            separators[at] = np.where(closes, ord(mark), ord(","))
        rows, lengths = self.digits[ids], self.n_digits[ids]
        rows[np.arange(len(ids)), lengths] = separators
        text = rows[np.arange(rows.shape[1]) <= lengths[:, None]].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths + 1)])[np.cumsum(n_a + n_b)].tolist()
        return [text[start : end - 1] if end > start else b"" for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def aligner(ranks: bytes, pieces: bytes) -> Aligner:
    return Aligner(ranks, pieces)


def pack(slots: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """Compressed bitmaps of the ascending slots from each start to the next: a list of slots, or bits where shorter."""
    raw = slots.astype("<u2").tobytes()
    bounds = [*starts.tolist(), len(slots)]
    out = []
    for start, end in zip(bounds, bounds[1:]):
        if 2 * (end - start) < DENSE_BYTES:
            out.append(raw[2 * start : 2 * end])
        else:
            bits = np.zeros(8 * DENSE_BYTES, dtype=bool)
            bits[slots[start:end]] = True
            out.append(np.packbits(bits).tobytes())
    return out


def unpack(bitmaps: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All slots of some bitmaps, and the position of the bitmap that each comes from."""
    sparse = [i for i, b in enumerate(bitmaps) if len(b) < DENSE_BYTES]
    slots = [np.frombuffer(b"".join([bitmaps[i] for i in sparse]), dtype="<u2").astype(np.int64)]
    owners = [np.repeat(np.array(sparse, dtype=np.int64), [len(bitmaps[i]) // 2 for i in sparse])]
    for i, bitmap in enumerate(bitmaps):
        if len(bitmap) == DENSE_BYTES:
            slots.append(np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, dtype=np.uint8))))
            owners.append(np.full(len(slots[-1]), i))
    return np.concatenate(slots), np.concatenate(owners)


def postings(keys: np.ndarray, counts: np.ndarray) -> Iterator[dict]:
    """Index columns of a block from sorted keys (pair, slot) and how often each is linked.

    The bitmap with ``weight`` 0 holds all documents of a pair. Those with weights 1, 2, 4 and so on hold the binary
    digits of the links beyond a document's first.
    """
    further = counts - 1
    digits = range(int(further.max(initial=0)).bit_length())
    for weight, linked in [(0, keys), *((2**i, keys[further >> i & 1 == 1]) for i in digits)]:
        if not len(linked):
            continue
        pairs, slots = linked >> SLOT_BITS, linked & (2**SLOT_BITS - 1)
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        bounds = np.append(starts, len(linked))
        for at in range(0, len(starts), ROWS_OUT):
            part = bounds[at : at + ROWS_OUT + 1]
            yield {"pair": pairs[part[:-1]], "weight": np.full(len(part) - 1, weight), "n": np.diff(part),
                   "docs": pack(slots[part[0] : part[-1]], part[:-1] - part[0])}


MEASURES = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


def build_index(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """The written index: a row for every document, with its block, slot and measures, and one for every bitmap."""
    spark = docs.sparkSession
    prepare(spark)
    ranks, pieces = send_file(spark, rank_file), send_file(spark, piece_file)
    rows = docs.select("doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL(
        f"block bigint, slot int, {MEASURES}, pair bigint, weight bigint, n bigint, docs binary")])
    schema["doc_id"].nullable = True

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(ranks.value, pieces.value)
        block, slot, chars, kept = TaskContext.get().partitionId() << 32, 0, 0, []
        out_schema = None

        def record(columns: dict) -> pa.RecordBatch:
            size = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in out_schema],
                schema=out_schema)

        def close() -> Iterator[pa.RecordBatch]:
            if kept:
                keys, counts = (np.concatenate(c) for c in zip(*kept))
                order = np.argsort(keys, kind="stable")
                for columns in postings(keys[order], counts[order]):
                    yield record(columns | {"block": np.full(len(columns["pair"]), block)})

        for batch in batches:
            if out_schema is None:
                out_schema = pa.schema([
                    ("doc_id", batch.schema.field("doc_id").type), ("block", pa.int64()), ("slot", pa.int32()),
                    ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                    ("groups_sha256", pa.string()), ("pair", pa.int64()), ("weight", pa.int64()), ("n", pa.int64()),
                    ("docs", pa.binary())])
            done = 0
            for texts in text_blocks(batch.column("text")):
                size = sum(map(len, texts))
                if slot + len(texts) > 2**SLOT_BITS or (slot and chars + size > BLOCK_CHARS):
                    yield from close()
                    block, slot, chars, kept = block + 1, 0, 0, []
                found = tool.align(texts)
                pairs = (found.link_a << B_BITS) | found.link_b
                kept.append(np.unique((pairs << SLOT_BITS) | (slot + found.link_doc), return_counts=True))
                yield record({
                    "doc_id": batch.column("doc_id").slice(done, len(texts)), "block": np.full(len(texts), block),
                    "slot": np.arange(slot, slot + len(texts)), "n_a": found.n_a, "n_b": found.n_b,
                    "n_groups": found.n_groups, "n_links": found.n_links,
                    "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in found.groups]})
                done, slot, chars = done + len(texts), slot + len(texts), chars + size
        yield from close()

    return written(rows.mapInArrow(index, schema), "token_alignment")


def pair_counts(index: DataFrame) -> DataFrame:
    """Every linked pair of token ids: documents with it, all its links, and whether no other pair of ``a`` has more documents."""
    bitmaps = index.where("pair is not null")
    counts = bitmaps.groupBy("pair").agg(
        F.sum(F.when(F.col("weight") == 0, F.col("n")).otherwise(0)).alias("n_docs"),
        F.sum(F.greatest("weight", F.lit(1)) * F.col("n")).alias("n_links"))
    a = F.shiftright("pair", B_BITS)
    # the pairs of one token number at most the other vocabulary
    most = F.max("n_docs").over(Window.partitionBy("a"))
    return counts.withColumns({"a": a, "b": F.col("pair") - F.shiftleft(a, B_BITS)}).withColumn("is_best", F.col("n_docs") == most)


def score_documents(index: DataFrame) -> DataFrame:
    """Every document's measures with ``n_best``, its links that are the best of their ``a``, and ``count_sum``, the
    document counts of all its links together."""
    scores = pair_counts(index).select("pair", "n_docs", "is_best")
    bitmaps = index.where("pair is not null").select("pair", "block", "weight", "docs").join(scores, "pair").select(
        "block", F.greatest("weight", F.lit(1)).alias("weight"), "docs", "n_docs", "is_best")
    names = ["doc_id", *[c.split()[0] for c in MEASURES.split(", ")]]
    docs = index.where("slot is not null").select(F.col("block").alias("own_block"), "slot", *names)

    def add_up(links: pa.Table, own: pa.Table) -> pa.Table:
        best, total = np.zeros(2**SLOT_BITS, dtype=np.int64), np.zeros(2**SLOT_BITS, dtype=np.int64)
        for part in links.to_batches(max_chunksize=ROWS_OUT):
            slots, owners = unpack(part.column("docs").to_pylist())
            weight = part.column("weight").to_numpy()
            np.add.at(total, slots, (weight * part.column("n_docs").to_numpy())[owners])
            np.add.at(best, slots, (weight * part.column("is_best").to_numpy(zero_copy_only=False))[owners])
        slots = own.column("slot").to_numpy()
        return own.select(names).append_column("n_best", pa.array(best[slots])).append_column("count_sum", pa.array(total[slots]))

    schema = T.StructType([docs.schema[c] for c in names] + [T.StructField(c, T.LongType()) for c in ("n_best", "count_sum")])
    return bitmaps.groupBy("block").cogroup(docs.groupBy("own_block")).applyInArrow(add_up, schema)


def tokenizer_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every stored document, and how usual its links are."""
    index = build_index(read_documents(spark, data_dir), vocabulary_file("byte_bpe_50k.tiktoken", tokenizer_dir),
                        vocabulary_file("piece_bpe_32k.model", tokenizer_dir))
    return score_documents(index).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
