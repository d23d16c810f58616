"""Quality rules from how a public tokenizer splits a text.

Clean text in a language has a typical fertility under a given vocabulary.
Three figures show it: characters per token, the share of tokens that are
single fallback bytes, and the entropy of the token distribution. The bands of
each language come from the quartiles of its distinct texts, so copies don't
narrow them; a document outside any band is rejected. A language with few texts,
or none given, goes by the bands of the text's script, and where that has few
texts too, no band applies. Simple counts of words, symbols and repeats come along, and documents that are too short or repeat
themselves are rejected whatever their tokens.

Null and empty texts have no words and are rejected as too short.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.pretokens import text_blocks
from panelcast.llm.runtime import prepare, read_documents, send_file, vocabulary_file, without, written

ASCII_SPACE = b"\t\n\v\f\r "
SYMBOLS = b"#*$%&|<>"

MEASURES = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "n_tokens": pa.int64(),
    "chars_per_token": pa.float64(),
    "byte_share": pa.float64(),
    "token_entropy": pa.float64(),
    "script": pa.string(),
}
DDL_TYPES = {pa.int64(): "bigint", pa.float64(): "double", pa.string(): "string"}


@dataclass(frozen=True)
class Rules:
    """Limits of the rules.

    ``width`` is the distance of a band's edge from the quartiles, in interquartile ranges. Figures of a short text
    stray further by chance, so below ``full_tokens`` tokens the distance grows with one over the root of their number.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    width: float = 4.0
    full_tokens: int = 500


def repeated_window_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of neighbouring words which the text has at least twice."""
    if len(words) <= window:
        return 0
    known: dict[bytes, int] = {}
    codes = np.array([known.setdefault(w, len(known)) for w in words], dtype=np.int64)
    keys = codes[: len(codes) - window + 1]
    kinds = len(known)
    for shift in range(1, window):
        if kinds * len(known) >= 2**62:
            _, keys = np.unique(keys, return_inverse=True)
            kinds = len(keys)
        keys = keys * len(known) + codes[shift : len(codes) - window + 1 + shift]
        kinds *= len(known)
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.isin(keys, again)
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(window):
        covered[shift : len(keys) + shift] |= starts
    return int(covered.sum())


def text_measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(ASCII_SPACE)]
    spaces = len(raw) - len(raw.translate(None, ASCII_SPACE))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_window_words(words)


@lru_cache(maxsize=1)
def script_table() -> tuple[list[str | None], np.ndarray]:
    """Names of scripts, and for every code point the position of its script; position 0 is for all but letters."""
    known: dict[str | None, int] = {None: 0}
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint8)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            # A letter's name begins with its script, as in GREEK SMALL LETTER ALPHA.
            name = re.split("[ -]", unicodedata.name(char, "").removeprefix("FULLWIDTH ").removeprefix("HALFWIDTH "))[0]
            table[code] = known.setdefault(name, len(known)) if name else 0
    return list(known), table


def script_of(text: str) -> str | None:
    """The script of most letters of a text; None without letters."""
    if text.isascii():
        return "LATIN" if any(map(str.isalpha, text)) else None
    names, table = script_table()
    counts = np.bincount(table[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")], minlength=2)
    return names[1 + int(counts[1:].argmax())] if counts[1:].any() else None


@lru_cache(maxsize=2)
def piece_model(content: bytes):
    """The tokenizer, and which of its tokens are single fallback bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    return model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def token_measures(text: str, ids: list[int], is_byte: np.ndarray) -> tuple[int, float, float, float]:
    """Tokens, characters per token, share of fallback bytes and entropy in bits; zeros for a text without tokens."""
    if not ids:
        return 0, 0.0, 0.0, 0.0
    pieces, counts = np.unique(np.array(ids), return_counts=True)
    share = counts / len(ids)
    return len(ids), len(text) / len(ids), float(share[is_byte[pieces]].sum()), -float((share * np.log2(share)).sum())


def measures_of(text: Column, tokenizer: Broadcast) -> Column:
    """A struct of all ``MEASURES`` of a text column."""
    fields = [pa.field(name, kind) for name, kind in MEASURES.items()]
    ddl = ", ".join(f"{name} {DDL_TYPES[kind]}" for name, kind in MEASURES.items())

    @F.arrow_udf(ddl)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            model, is_byte = piece_model(tokenizer.value)
            rows = [
                (*text_measures(t), *token_measures(t, model.encode(t.encode("utf-8", "replace")), is_byte), script_of(t))
                for block in text_blocks(texts)
                for t in block
            ]
            columns = zip(*rows) if rows else [()] * len(fields)
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)

    return measure(text)


# Figures that have a band, each with the least interquartile range to assume. It is a little under that of varied prose:
# many near copies of one text would otherwise leave a band that only they fit.
FIGURES = {"chars_per_token": 0.05, "byte_share": 0.004, "token_entropy": 0.3}


def fertility_quartiles(measured: DataFrame) -> dict[str, dict[str, dict[str, list[float]]]]:
    """Lower and upper quartile of each figure over the distinct texts of each language and of each script.

    Those with under 50 distinct texts have too few for quartiles. The result has one entry per language or
    script, a short list even for a corpus of every language there is.
    """
    quartiles = [F.percentile_approx(name, [0.25, 0.75], 1000).alias(name) for name in FIGURES]
    found = {}
    for group in ("lang", "script"):
        texts = measured.where(F.col(group).isNotNull()).select(group, "text_hash", *FIGURES).dropDuplicates([group, "text_hash"])
        rows = texts.groupBy(group).agg(F.count("*").alias("n"), *quartiles).where("n >= 50").collect()
        found[group] = {r[group]: {name: r[name] for name in FIGURES} for r in rows}
    return found


def inside_bands(quartiles: dict[str, dict[str, dict[str, list[float]]]], rules: Rules) -> Column:
    """Whether the figures of a document lie in the bands of its language, or else of its script; true without either."""
    stray = rules.width * F.sqrt(F.greatest(F.lit(1.0), rules.full_tokens / F.greatest(F.col("n_tokens"), F.lit(1))))

    def edge(name: str, side: int) -> Column:
        def of(value: Callable[[list[float]], float]) -> Column:
            known = [
                F.create_map([F.lit(x) for key, found in groups.items() for x in (key, float(value(found[name])))])[F.col(group)]
                for group, groups in quartiles.items()
                if groups
            ]
            return F.coalesce(*known, F.lit(None).cast("double"))

        return of(lambda q: q[side]) + (2 * side - 1) * stray * of(lambda q: max(q[1] - q[0], FIGURES[name]))

    inside = (
        F.col("chars_per_token").between(edge("chars_per_token", 0), edge("chars_per_token", 1))
        & (F.col("byte_share") <= edge("byte_share", 1))
        & (F.col("token_entropy") >= edge("token_entropy", 0))
    )
    return F.coalesce(inside, F.lit(True))


def judge(docs: DataFrame, tokenizer_file: str, rules: Rules = Rules()) -> DataFrame:
    """Measures and verdict of every document of ``doc_id``, ``text`` and ``lang``.

    Returns doc_id, lang, the hash of the text, all measures, ``base_failed`` and ``kept``.
    """
    spark = docs.sparkSession
    prepare(spark)
    measured = written(
        docs.select(
            "doc_id", "lang", F.xxhash64("text").alias("text_hash"), measures_of(F.col("text"), send_file(spark, tokenizer_file)).alias("m")
        ).select("doc_id", "lang", "text_hash", "m.*"),
        "text-measures",
    ).withColumn(
        "base_failed",
        (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")),
    )
    inside = inside_bands(fertility_quartiles(measured.where("not base_failed")), rules)
    return measured.withColumn("kept", ~F.col("base_failed") & inside)


def judge_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts, fertility and verdict of every document."""
    judged = judge(read_documents(spark, data_dir), vocabulary_file("piece_bpe_32k.model", tokenizer_dir))
    return judged.select("doc_id", *list(MEASURES)[:5], "base_failed", "kept", *list(MEASURES)[5:-1])


def keep_good(docs: DataFrame, tokenizer_file: str, rules: Rules = Rules()) -> DataFrame:
    """The documents that pass the rules, with the columns they came with."""
    return without(docs, judge(docs, tokenizer_file, rules).where(~F.col("kept")))
