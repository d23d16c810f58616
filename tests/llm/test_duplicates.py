"""Fingerprints, near-duplicate groups and the search within a radius against brute force."""

import hashlib
import math
from collections import Counter
from functools import cache

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from panelcast.llm import components, golay, near_duplicates, simhash


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@cache
def slow_simhash(text):
    """Weighted votes of word pairs on 128 bits, one at a time."""
    words = (text or "").lower().split()
    terms = Counter(zip(words, words[1:])) if len(words) > 1 else Counter((w,) for w in words)
    weight = {xxhash.xxh3_128_intdigest(" ".join(t)): 1 + math.log(n) for t, n in terms.items()}
    return sum(1 << b for b in range(128) if sum(w if h >> b & 1 else -w for h, w in weight.items()) > 1e-6)


@pytest.mark.parametrize("bits", [21, 22, 23])
def test_neighbours_share_a_codeword(bits):
    random = np.random.default_rng(bits)
    words = random.integers(0, 1 << bits, 5000)
    left, right = (golay.near_codewords(w, bits) for w in (words, words ^ (1 << random.integers(0, bits, 5000))))
    assert ((left[:, :, None] == right[:, None, :]) & (left[:, :, None] >= 0)).any(axis=(1, 2)).all()


def test_every_link_within_three_bits_is_found(spark):
    random = np.random.default_rng(5)
    prints = [int(p) for p in random.integers(-(2**63), 2**63 - 1, 60)]
    rows = []
    for p in prints:  # chains and dense clusters of made-up fingerprints
        for _ in range(int(random.integers(1, 40))):
            rows.append(p)
            for bit in random.integers(0, 63, random.integers(1, 6)):
                p ^= 1 << int(bit)
    table = [(i, p) for i, p in enumerate(rows)] + [(None, rows[0]), (None, 1)]
    found = near_duplicates.group_fingerprints(spark.createDataFrame(table, "doc_id long, print long")).collect()
    unsigned = np.array(rows, dtype=np.int64).view(np.uint64)
    lowest = np.arange(len(rows))
    close = np.bitwise_count(unsigned[:, None] ^ unsigned[None, :]) <= 3
    while True:
        lower = np.where(close, lowest[None, :], len(rows)).min(axis=1)
        if (lower == lowest).all():
            break
        lowest = lower
    expected = {p: int(c) for p, c in zip(rows, lowest)} | {1: None}
    assert {r["print"]: r["component_id"] for r in found} == expected


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", "One", "one two", "ONE TWO three", "é É a b c", "x y z " * 50, "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["print"] % 2**64 for r in near_duplicates.group_documents(docs).collect()}
    assert found == {i: slow_fingerprint(t) for i, t in enumerate(texts)}


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long), (3, long), (8, long + " end"), (9, "quite another text here"), (9, "quite another text here"), (None, "no id at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit("clash"))
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 3, 9]


def test_components_of_a_long_path(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["a"]: r["b"] for r in components.lowest_reachable(links).collect()} == {i: 0 for i in range(1, 41)}
    assert components.lowest_reachable(links.limit(0)).count() == 0


def test_edited_texts_and_neighbours(spark):
    texts = ["a b c d e f", None, "", "é" * 5, "same text", "same text", "x" * 3000]
    docs = spark.createDataFrame([(10 * i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    rows = {r["doc_id"]: r for r in simhash.compare_with_next(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        row = rows[10 * i]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row["edited_fingerprint"] == simhash.fingerprint(edited).hex()
    assert rows[40]["near_next"] == 1.0


def test_search_finds_all_within_the_radius(spark):
    random = np.random.default_rng(3)
    prints = [random.bytes(16) for _ in range(50)]
    for p in prints[:40]:
        value = int.from_bytes(p, "big")
        for bit in random.integers(0, 128, random.integers(0, 7)):
            value ^= 1 << int(bit)
        prints.append(value.to_bytes(16, "big"))
    table = spark.createDataFrame([(i, bytearray(p)) for i, p in enumerate(prints)], "id long, fingerprint binary")
    found = simhash.within_radius(table.where("id % 5 = 0"), table, 4).collect()
    values = [int.from_bytes(p, "big") for p in prints]
    assert sorted((int.from_bytes(a, "big"), int.from_bytes(b, "big"), d) for a, b, d in found) == sorted({
        (a, b, d) for a in values[::5] for b in values if 0 < (d := (a ^ b).bit_count()) <= 4
    })


def test_documents_know_how_many_fingerprints_are_near(spark):
    random = np.random.default_rng(8)
    words = [f"w{i}" for i in random.integers(0, 900, 1200)]
    # made-up texts: one with few changed words each, copies of two of them, and odd rows
    texts = [" ".join([*words[:at], "changed", *words[at + 1 :]]) for at in range(0, 1200, 30)] + [" ".join(words)] * 20 + ["", None, "alone"]
    ids = [*range(len(texts) - 1), None]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    rows = simhash.count_near(simhash.compare_with_next(docs), 3, 10).collect()
    assert len(rows) == len(texts)
    prints = {slow_simhash(t) for t in texts}
    for doc_id, text in zip(ids, texts):
        row = next(r for r in rows if r["doc_id"] == doc_id)
        assert int(row["fingerprint"], 16) == slow_simhash(text)
        near = sum(0 < (slow_simhash(text) ^ p).bit_count() <= 3 for p in prints)
        assert row["n_near"] == (near if doc_id is not None and doc_id % 10 == 0 else None)
    assert max(r["n_near"] or 0 for r in rows) > 0
