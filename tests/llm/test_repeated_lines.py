"""Lines that documents share, against a plain count over all lines."""

import hashlib
import random
import string
from collections import defaultdict

import pytest

from panelcast.llm import repeated_lines

SPACE = " \t\n\v\f\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_drop(rows, min_docs, min_chars=1, keep_first=False):
    """What stays of every text, by counting the documents of every line."""
    key = lambda line: line.strip(SPACE).translate(LOWER)
    owners = defaultdict(list)
    for at, (_, text) in enumerate(rows):
        for k in {key(line) for line in (text or "").split("\n")}:
            owners[k].append(at)
    out = []
    for at, (doc_id, text) in enumerate(rows):
        kept, met = [], set()
        for line in (text or "").split("\n"):
            k = key(line)
            first = min(owners[k], key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
            shared = len(k) >= min_chars and len(owners[k]) >= min_docs
            if not shared or (keep_first and first == at and k not in met):
                kept.append(line)
            met.add(k)
        out.append((doc_id, "\n".join(kept), len((text or "").split("\n")), len((text or "").split("\n")) - len(kept)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(4)
    lines = ["Home | About", " home | ABOUT\t", "", "  ", "É", "é", "x", " x", "one two", "a" * 5000] + [f"line {i}" for i in range(60)]
    texts = ["\n".join(dice.choices(lines, k=dice.randint(1, 12))) for _ in range(80)]
    return [(i, t) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, "\n\n"), (None, "x\nown line\nx")]


@pytest.mark.parametrize("limit", [repeated_lines.MAX_BROADCAST_KEYS, 0])
@pytest.mark.parametrize("keep_first", [False, True])
def test_equals_a_plain_count(spark, rows, monkeypatch, limit, keep_first):
    monkeypatch.setattr(repeated_lines, "MAX_BROADCAST_KEYS", limit)
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, n_lines string").repartition(5)
    found = repeated_lines.drop_shared_lines(docs, 4, 1, keep_first).collect()
    assert sorted(((r["doc_id"], r["text"] or "", r["n_lines"], r["n_dropped"]) for r in found), key=str) == plain_drop(
        rows, 4, 1, keep_first)


def test_short_keys_stay(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_lines.drop_shared_lines(docs, 4, 2).collect()
    assert sorted(((r["doc_id"], r["text"] or "", r["n_lines"], r["n_dropped"]) for r in found), key=str) == plain_drop(rows, 4, 2)


def test_stored_documents(spark, data_root):
    stored = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()]
    found = repeated_lines.line_digests(spark, f"{data_root}/sf0.01").collect()
    assert any(r["n_dropped"] for r in found)
    assert sorted((tuple(r) for r in found), key=str) == sorted(
        ((i, before, gone, hashlib.sha256(t.encode()).hexdigest()) for i, t, before, gone in plain_drop(stored, 10)), key=str)


def test_no_documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").limit(0)
    assert repeated_lines.drop_shared_lines(docs).count() == 0
