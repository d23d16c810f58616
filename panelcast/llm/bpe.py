"""Byte-level BPE encoding and decoding with public vocabularies.

A text is cut into pre-tokens and each one becomes token ids: it starts as its
single bytes, and the leftmost pair of neighbours with the lowest rank merges
until no pair has a rank. Pre-tokens are encoded together, as rows of padded
matrices grouped by length. Each round merges one pair in every row, moves the
rest of the row up and drops the rows that are done. Ranks of pairs come from a
hash table held in arrays.

Null and empty texts have no ids; null ids decode to no bytes.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.pretokens import split_block, text_blocks
from panelcast.llm.runtime import prepare, read_documents, send_file, vocabulary_file

NO_RANK = np.iinfo(np.int32).max
PAD = -1
# Pre-tokens up to this many bytes are encoded in matrices; longer ones, which need as many rounds, by a heap.
MATRIX_BYTES = 256
# Encoded pre-tokens that a worker remembers before it starts afresh.
REMEMBERED = 300_000


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of their merge."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = int(len(merged) * 4).bit_length()
        size = 1 << self.bits
        self.keys = np.full(size, -1, dtype=np.int64)
        self.values = np.full(size, NO_RANK, dtype=np.int32)
        keys = self._key(left, right)
        slots = self._slot(keys)
        waiting = np.arange(len(keys))
        while len(waiting):
            free = waiting[self.keys[slots[waiting]] == -1]
            self.keys[slots[free]] = keys[free]  # of several pairs for one slot the last stays
            placed = self.keys[slots[waiting]] == keys[waiting]
            self.values[slots[waiting[placed]]] = merged[waiting[placed]]
            waiting = waiting[~placed]
            slots[waiting] = (slots[waiting] + 1) & (size - 1)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right.astype(np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, NO_RANK where the pair does not merge."""
        keys = self._key(left, right)
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.values[slots], NO_RANK)
        open_ = np.flatnonzero((found != keys) & (found != -1) & (left >= 0) & (right >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


class Vocabulary:
    """Token ids by rank, with what encoding and decoding need of them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.pairs = PairTable(*np.array(pairs, dtype=np.int32).reshape(-1, 3).T)
        by_id = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        self.token_lengths = np.fromiter(map(len, by_id), dtype=np.int64, count=len(by_id))
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(by_id), dtype=np.uint8)
        self.forget()

    def forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.zeros(0, dtype=np.int32)
        self._starts = np.zeros(0, dtype=np.int64)
        self._lengths = np.zeros(0, dtype=np.int64)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens end to end, and how many each has; every distinct one is encoded once."""
        if len(self._known) > REMEMBERED:
            self.forget()
        if new := set(pieces).difference(self._known):
            order, ids, lengths = self._encode_new(new)
            self._known.update(zip(order, range(len(self._known), len(self._known) + len(order))))
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._ids = np.concatenate([self._ids, ids])
        at = np.fromiter(map(self._known.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        lengths = self._lengths[at]
        return self._ids[spread(self._starts[at], lengths)], lengths

    def _encode_new(self, pieces: set[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The pre-tokens in the order they were encoded, their ids end to end, and how many each has."""
        whole: list[int] = []
        order: list[str] = []
        long: list[tuple[str, bytes]] = []
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "surrogatepass")
            if (rank := self.ranks.get(raw)) is not None:
                order.append(piece)
                whole.append(rank)
            elif len(raw) > MATRIX_BYTES:
                long.append((piece, raw))
            else:
                by_length.setdefault((len(raw) + 3) // 4 * 4, []).append((piece, raw))
        ids, lengths = [np.array(whole, dtype=np.int32)], [np.ones(len(whole), dtype=np.int64)]
        for piece, raw in long:
            order.append(piece)
            ids.append(self._encode_long(raw))
            lengths.append(np.array([len(ids[-1])]))
        for width, members in by_length.items():
            rows = max(1, 400_000 // width)
            for at in range(0, len(members), rows):
                part = members[at : at + rows]
                order.extend(piece for piece, _ in part)
                merged, counts = self._merge_matrix([raw for _, raw in part], width)
                ids.append(merged)
                lengths.append(counts)
        return order, np.concatenate(ids), np.concatenate(lengths)

    def _merge_matrix(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(-1, width)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        ids = np.where(np.arange(width) < lengths[:, None], self.byte_ids[raw], PAD).astype(np.int32)
        rank = self.pairs.ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), width - 1)
        rank[ids[:, 1:] == PAD] = NO_RANK
        row = np.arange(len(pieces))
        done = np.full((len(pieces), width), PAD, dtype=np.int32)
        while len(row):
            at = rank.argmin(axis=1)
            every = np.arange(len(row))
            best = rank[every, at]
            if (finished := best == NO_RANK).any():
                done[row[finished], : ids.shape[1]] = ids[finished]
                going = ~finished
                ids, rank, row, at, best = ids[going], rank[going], row[going], at[going], best[going]
                every = every[: len(row)]
                if not len(row):
                    break
            # Join the pair and move what follows one place up.
            keep = np.arange(ids.shape[1] - 1) <= at[:, None]
            ids = np.where(keep, ids[:, :-1], ids[:, 1:])
            ids[every, at] = best
            if ids.shape[1] == 1:
                done[row, :1] = ids
                break
            rank = np.where(keep[:, :-1], rank[:, :-1], rank[:, 1:])
            for side in (at - 1, at):
                ok = (side >= 0) & (side < rank.shape[1])
                r, s = every[ok], side[ok]
                right = ids[r, s + 1]
                rank[r, s] = np.where(right == PAD, NO_RANK, self.pairs.ranks(ids[r, s], right))
        return done[done != PAD], (done != PAD).sum(axis=1)

    def _encode_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long pre-token, in order of rank and place, from a heap."""
        tokens = [piece[i : i + 1] for i in range(len(piece))]
        after = list(range(1, len(piece) + 1))
        before = list(range(-1, len(piece) - 1))
        get = self.ranks.get
        heap = [(r, i, 2) for i in range(len(piece) - 1) if (r := get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, length = heapq.heappop(heap)
            j = after[i]
            if not tokens[i] or j >= len(tokens) or len(tokens[i]) + len(tokens[j]) != length:
                continue  # one of the two has merged since
            tokens[i] += tokens[j]
            tokens[j] = b""
            after[i] = after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(tokens):
                    joined = tokens[left] + tokens[after[left]]
                    if (r := get(joined)) is not None:
                        heapq.heappush(heap, (r, left, len(joined)))
        return np.array([self.ranks[t] for t in tokens if t], dtype=np.int32)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens end to end, and how many each token has."""
        lengths = self.token_lengths[ids]
        return self.token_bytes[spread(self.token_starts[ids], lengths)], lengths


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every stretch, end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Reads lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(parse_ranks(content))


def encode_texts(texts: pa.Array, content: bytes) -> pa.Array:
    """Token ids of every text of an Arrow column."""
    words = vocabulary(content)
    all_ids, all_counts = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)]
    for block in text_blocks(texts):
        pieces, per_text = split_block(block)
        ids, per_piece = words.encode_pieces(pieces)
        ends = np.concatenate([[0], np.cumsum(per_piece)])[np.cumsum(per_text)]
        all_ids.append(ids)
        all_counts.append(np.diff(ends, prepend=0))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(all_counts))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(all_ids))


def decode_ids(ids: pa.Array, content: bytes) -> pa.Array:
    """The bytes that every list of token ids stands for."""
    words = vocabulary(content)
    parts, counts = [], [0]
    for at in range(0, len(ids), 256):
        part = ids.slice(at, 256)
        flat = part.flatten().to_numpy(zero_copy_only=False)
        found, lengths = words.decode(flat)
        per_row = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(per_row)]
        counts.extend(np.diff(ends, prepend=0).tolist())
        parts.append(found.tobytes())
    offsets = np.cumsum(counts).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(parts))])


def encoder(ranks: Broadcast) -> Callable[[Column], Column]:
    """Column function from text to its token ids, an array of int."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield encode_texts(texts, ranks.value)

    return encode


def decoder(ranks: Broadcast) -> Callable[[Column], Column]:
    """Column function from an array of token ids to the bytes they stand for."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield decode_ids(ids, ranks.value)

    return decode


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Adds ``token_ids`` to documents; a column of that name is replaced."""
    spark = docs.sparkSession
    prepare(spark)
    return docs.withColumn("token_ids", encoder(send_file(spark, rank_file))(F.col(text)))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document and decodes the ids again; digests of both show that a rebuild agrees and loses nothing."""
    prepare(spark)
    ranks = send_file(spark, vocabulary_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    encoded = read_documents(spark, data_dir).select("doc_id", encoder(ranks)(F.col("text")).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decoder(ranks)(F.col("ids")).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
