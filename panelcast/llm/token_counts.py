"""Token counts of documents without encoding them.

A byte-level BPE tokenizer cuts a text into pre-tokens and encodes each on its
own, so the number of tokens of a pre-token never depends on its text. Each
task counts the pieces of a distinct pre-token once with the tokenizer's own
library, joins them to how often each document uses the pre-token, and sums.
No token ids are kept and no rows are shuffled.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate
from operator import mul

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.pretokens import split_block, text_blocks
from panelcast.llm.runtime import prepare, read_documents, send_file, vocabulary_file

# Distinct pre-tokens whose counts a worker remembers before it starts afresh.
REMEMBERED = 500_000


class PieceCounter:
    """Counts the tokens of texts for one tokenizer file."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        settings = json.loads(content)
        splitter = settings.get("pre_tokenizer") or {}
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
        added = settings.get("added_tokens") or []
        if not plain or settings.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("counting by pre-token needs a plain byte-level tokenizer")
        self.tokenizer = Tokenizer.from_str(content.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Added tokens are single tokens wherever their text occurs; the text around them is cut on its own.
        self.added = re.compile("|".join(re.escape(t["content"]) for t in added)) if added else None
        self.pieces: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of every text."""
        special = [0] * len(texts)
        parts, owner = texts, range(len(texts))
        if self.added and any(self.added.search(t) for t in texts):
            cut = [self.added.split(t) for t in texts]
            special = [len(c) - 1 for c in cut]
            parts = [p for c in cut for p in c]
            owner = [i for i, c in enumerate(cut) for _ in c]
        pre_tokens, per_part = split_block(parts)
        self._learn(set(pre_tokens))
        totals = special
        ends = list(accumulate(per_part.tolist(), initial=0))
        known = self.pieces.__getitem__
        for i, start, end in zip(owner, ends, ends[1:]):
            frequency = Counter(pre_tokens[start:end])
            totals[i] += sum(map(mul, frequency.values(), map(known, frequency)))
        return totals

    def _learn(self, pre_tokens: set[str]) -> None:
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        new = list(pre_tokens.difference(self.pieces))
        for at in range(0, len(new), 20_000):
            part = new[at : at + 20_000]
            self.pieces.update(zip(part, map(len, self.tokenizer.encode_batch_fast(part, add_special_tokens=False))))


@lru_cache(maxsize=2)
def piece_counter(content: bytes) -> PieceCounter:
    return PieceCounter(content)


def token_counter(tokenizer: Broadcast) -> Callable[[Column], Column]:
    """Column function from text to its number of tokens; a null text has none."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            pieces = piece_counter(tokenizer.value)
            yield pa.array([n for block in text_blocks(texts) for n in pieces.count(block)], pa.int64())

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Adds ``n_tokens`` to documents; a column of that name is replaced."""
    spark = docs.sparkSession
    prepare(spark)
    return docs.withColumn("n_tokens", token_counter(send_file(spark, tokenizer_file))(F.col(text)))


def context_fit(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context window of ``limit`` tokens."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    counted = count_tokens(docs, vocabulary_file("byte_bpe_50k.json", tokenizer_dir))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
