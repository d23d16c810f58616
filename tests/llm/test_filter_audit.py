"""The filter audit against a simulation that runs every order over every document."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from panelcast.llm import filter_audit


def failures(rows):
    """Names of the filters that each row fails, by their plain definitions."""
    out = []
    for doc_id, _, text in rows:
        text = text or ""
        words = re.findall("[^ \x09-\x0d]+", text)
        failed = ""
        failed += "A" * (len(words) < 200)
        failed += "B" * (100 * len(set(words)) < 50 * len(words))
        failed += "C" * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text))
        failed += "D" * bool(re.search(r"[#$%&*|]", text))
        smaller = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, _, t in rows)
        out.append(failed + "E" * smaller)
    return out


def simulate(rows, labels):
    failed, good, toxic = failures(rows), {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    found = {}
    for part in {s or "" for _, s, _ in rows}:
        docs = [(i, f) for (i, s, _), f in zip(rows, failed) if (s or "") == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[name] += len(gone)
                found[part, order, step] = [
                    len(left), len(gone), sum(name in f for _, f in docs) - len(gone), sum(f == name for _, f in docs),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), row in found.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {key: tuple(row) for key, row in found.items()}


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(2)
    texts = [None, "", "A", "é É\x0bx", "x # y"]
    for _ in range(25):
        n = dice.choice([5, 199, 200, 230])
        texts.append(" ".join(dice.choice(["word", "Word", "#", "tab\tx", "é"]) if dice.random() < 0.3 else f"w{i}" for i in range(n)))
        texts.append(" ".join(f"w{i % dice.choice([90, 100, 110])}" for i in range(200)))
    out = [(i, dice.choice(["web", "books", None, ""]), dice.choice(texts)) for i in range(150)]
    return out + [(3, "web", out[3][2]), (None, "web", texts[5]), (None, None, "own text")]


def as_dict(df):
    return {(r["part"], r["filter_order"], r["step"]): tuple(r[m] for m in filter_audit.MEASURES) for r in df.collect()}


def test_equals_a_simulation_of_every_order(spark, rows):
    labels = [(i, i % 2, int(i % 7 == 0)) for i in range(0, 150, 3)] + [(1, None, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, good int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert as_dict(filter_audit.audit_filters(docs.repartition(4), marks)) == simulate(rows, labels)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_documents(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    assert as_dict(filter_audit.filter_interactions(spark, folder)) == simulate(rows, labels)


def test_no_documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").limit(0)
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
