"""Odd documents that the text operators must handle: long runs, missing and shared ids, repeated rows, clashing names."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from panelcast.llm import language, mixing, near_duplicates, personal_data

KINDS = ["email", "ip", "card", "phone"]
PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == 0 or (kind == 1 and all(int(p) <= 255 for p in m.group().split(".")))
                    or (kind == 2 and 12 <= len(digits) <= 19 and luhn(digits)) or (kind == 3 and 9 <= len(digits) <= 15)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_personal_data_equals_plain_patterns(spark, tmp_path):
    dice = random.Random(5)
    # invented fragments; no address, number or card belongs to anyone
    parts = ["a.b@c.de", "x@y", "@", ".", "1.2.3.4", "1.2.3.4.5.6.7.8.9", "001.2.3.256", "255", "4111 1111 1111 1111", "+1 (555) 010-0199",
             "+49 30 1234567", " ", "-", "é", "7", "0" * 30, "555-010-0199", "joe [at] example [dot] org", "+", "(", "\n"]
    texts = ["".join(dice.choices(parts, k=dice.randint(1, 25))) for _ in range(400)] + [None, "", "mail " + "0" * 5000 + "1.1.1.1"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in personal_data.personal_data(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        spans = plain_spans((text or "").replace("0" * 5000, "0" * 4000))
        if len(text or "") > 5000:
            assert rows[i]["n_ip"] == len([s for s in spans if s[1] == 1]) == 1
            continue
        written = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert rows[i]["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert [rows[i][f"n_{k}"] for k in KINDS] == [sum(s[1] == n for s in spans) for n in range(4)]
        assert not spans or set(written.split(",")) <= set(rows[i]["spans"].split(","))


@pytest.mark.parametrize("text", ["1" * 1_000_000, "555-010-0199 " * 100_000, "1." * 500_000, "a@" * 500_000])
def test_time_for_spans_grows_with_the_text(text):
    start = time.process_time()
    personal_data.find_spans(text)
    assert time.process_time() - start < 30


def test_groups_link_through_documents_without_an_id(spark, monkeypatch):
    # fingerprints 0 and 63 differ in six bits; 7 lies between them
    prints = spark.createDataFrame([(5, 0), (3, 63), (None, 7), (9, -1), (None, 1 << 40)], "doc_id long, print long")
    found = {r["print"]: r["component_id"] for r in near_duplicates.group_fingerprints(prints).collect()}
    assert found[0] == found[63] == found[7] == 3 and found[-1] == 9
    assert found[1 << 40] == 3  # one bit from 0


def test_one_document_stays_of_every_group(spark):
    text = " ".join(f"word{i}" for i in range(300))
    other = " ".join(f"other{i * i}" for i in range(300))
    rows = [(None, text, 1), (None, text, 1), (7, other, 2), (7, other, 2), (7, "a third text of its own", 3), (4, other, 4), (None, other, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_number int").repartition(3)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[4], rows[5]], key=str)


def test_repeated_rows_do_not_overshoot_the_mix(spark):
    rows = [(i % 40, "word " * 50, "a", "x") for i in range(200)] + [(1000 + i, "word " * 50, "b", "x") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _times string")
    taken = {r["source"]: r["count"] for r in mixing.take_mix(docs).groupBy("source").count().collect()}
    assert mixing.take_mix(docs).columns == docs.columns
    targets = {r["source"]: r["n"] for r in mixing.mix_sources(docs).join(
        docs.select("doc_id", "source").distinct(), "doc_id").groupBy("source").agg((F.max("target") / 50).alias("n")).collect()}
    assert taken == pytest.approx(targets, abs=1)


def test_a_language_of_long_texts_has_a_dictionary(spark):
    long, short = "palabras muy largas de prueba " * 5000, "some words in another language "
    rows = spark.createDataFrame([(long, "es"), (short, "en")], "text string, lang string")
    model = language.fit_languages(rows)
    assert {name for name, _ in model.dictionaries} == {"es", "en"}
    assert max(len(d) for _, d in model.dictionaries) <= 100_000
