"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language's
dictionary is raw text from labelled documents; a document is compressed with
every dictionary, and the smallest result names its language. Texts are
lower-cased and reduced to letters first, so that markup and digits don't count.

A text without a letter, or null, is ``und`` with score 0 and is not accepted.
On equal sizes the language with more labelled documents wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.pretokens import text_blocks
from panelcast.llm.runtime import in_fold, prepare, read_documents

UNKNOWN = "und"
# ASCII characters other than letters become spaces; bytes of other scripts stay.
LETTERS_ONLY = bytes(b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """One raw-content dictionary per language, languages with more labelled documents first."""

    dictionaries: tuple[tuple[str, bytes], ...]
    level: int = 6
    min_margin: float = 0.01


def letters(text: str) -> bytes:
    return b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split())


def fit_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", documents: int = 100, dictionary_bytes: int = 100_000
) -> LanguageModel:
    """Builds the dictionaries from a bounded sample of labelled documents.

    ``documents`` bounds the distinct texts per language and ``dictionary_bytes`` the size of each dictionary, and so how
    much a dictionary takes of a long text. The sample is the texts with the smallest hashes, so it doesn't depend on order or partitions.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    rows = rows.withColumn("hash", F.xxhash64("text")).withColumn("text", F.substring("text", 1, dictionary_bytes))
    texts = rows.groupBy("lang", "hash").agg(F.count("*").alias("n"))
    found = texts.groupBy("lang").agg(F.sum("n").alias("n"), F.count("*").alias("texts")).collect()
    sizes = {r["lang"]: r["n"] for r in found}
    if not sizes:
        return LanguageModel(())
    # Twice the wanted share of the distinct texts, so that a chance shortfall is out of the question.
    share = F.create_map([F.lit(x) for r in found for x in (r["lang"], min(1.0, 2.0 * documents / r["texts"]))])
    picked = (
        rows.where(F.col("hash") / 2.0**64 + 0.5 <= share[F.col("lang")])
        .groupBy("lang", "hash")
        .agg(F.first("text").alias("text"))
        .orderBy("lang", "hash")
    )
    content = {name: b"" for name in sizes}
    taken = dict.fromkeys(sizes, 0)
    for row in picked.toLocalIterator():
        if taken[row["lang"]] < documents:
            taken[row["lang"]] += 1
            content[row["lang"]] += letters(row["text"]) + b" "
    # Zstandard reads dictionaries of eight bytes and more.
    usable = [(name, content[name][:dictionary_bytes]) for name in sizes if len(content[name]) >= 8]
    return LanguageModel(tuple(sorted(usable, key=lambda x: (-sizes[x[0]], x[0]))))


@lru_cache(maxsize=2)
def compressors(model: LanguageModel) -> list[tuple[str, zstandard.ZstdCompressor]]:
    found = []
    for name, content in model.dictionaries:
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=model.level)
        plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        found.append((name, zstandard.ZstdCompressor(dict_data=words, **plain)))
    return found


def identify(text: str, model: LanguageModel) -> tuple[str, float, bool]:
    """The language of one text, its probability by compressed size, and whether the lead is wide enough."""
    if not model.dictionaries or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, False
    content = letters(text)
    sizes = [len(c.compress(content)) for _, c in compressors(model)]
    best = min(sizes)
    lead = (min([s for i, s in enumerate(sizes) if i != sizes.index(best)], default=2 * best) - best) / best
    score = 1 / sum(2.0 ** max(-60, best - s) for s in sizes)
    return model.dictionaries[sizes.index(best)][0], score, lead >= model.min_margin


def identifier(model: Broadcast) -> Callable[[Column], Column]:
    """Column function from text to ``lang_pred``, ``score`` and ``accepted``."""

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def identify_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [identify(t, model.value) for block in text_blocks(texts) for t in block]
            names, scores, accepted = zip(*found) if found else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                names=["lang_pred", "score", "accepted"],
            )

    return identify_all


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    prepare(spark)
    docs = read_documents(spark, data_dir)
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit_languages(docs.where(~held_out))
    identify_text = identifier(spark.sparkContext.broadcast(model))
    return docs.select("doc_id", held_out.alias("held_out"), identify_text(F.col("text")).alias("found")).select("doc_id", "held_out", "found.*")
