"""Quality, language, personal data, licences and mixing on small tables and on held-out rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from panelcast.llm import fertility, language, licences, mixing, personal_data, quality
from panelcast.llm.runtime import vocabulary_file


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = quality.score_quality(spark, folder)
    held_out = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    shares = {r["quality"]: r["right"] for r in held_out.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("right")).collect()}
    assert min(shares.values()) > 0.95
    assert scored.where("score is null or score < 0 or score > 1").count() == 0


def test_quality_without_labels():
    assert quality.Discriminant(0.5).scores([[0.0] * 13]).tolist() == [0.5]


def test_language_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.predict_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([("hello there world " * 20, "en"), ("bonjour tout le monde " * 20, "fr"), (None, "en"), ("x", None)], "text string, lang string")
    model = language.fit_languages(docs)
    assert language.identify("Hello WORLD", model)[0] == "en" and language.identify("12 34 !", model) == ("und", 0.0, False)
    assert language.identify("text", language.fit_languages(docs.limit(0))) == ("und", 0.0, False)


def test_language_of_copies_only(spark):
    copies = spark.range(20_000).select(F.lit("bonjour tout le monde " * 20).alias("text"), F.lit("fr").alias("lang"))
    others = spark.range(300).select(F.concat(F.lit("hello there world " * 20), F.col("id").cast("string")), F.lit("en"))
    model = language.fit_languages(copies.union(others))
    assert [name for name, _ in model.dictionaries] == ["fr", "en"]
    assert language.identify("bonjour le monde", model)[0] == "fr"


RULES = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]
# Made-up addresses and numbers.
PRIVATE = [
    "write to a.b@mail.example.com_x@y.org, or call +1 (555) 010-9999.",
    "card 4111 1111 1111 1111 and 4111 1111 1111 1112; host 10.0.0.1 not 300.1.1.1 é@x.de a@b",
    "1.2.3.4.5.6 @@ a@@b.c +12", "",
]


@pytest.mark.parametrize("text", PRIVATE)
def test_rules_find_what_the_patterns_match(text):
    expected = []
    for kind, rule in enumerate(RULES):
        for m in re.finditer(rule, text):
            digits = re.sub("[^0-9]", "", m.group())
            if kind == 1 and max(map(int, m.group().split("."))) > 255:
                continue
            if kind == 2 and not (12 <= len(digits) <= 19 and personal_data.passes_luhn(digits)):
                continue
            if kind == 3 and not 9 <= len(digits) <= 15:
                continue
            expected.append((kind, *m.span()))
    assert sorted(personal_data.rule_spans(text)[0]) == sorted(expected)


def test_masking_keeps_the_rest_of_the_text(spark):
    docs = spark.createDataFrame([(1, PRIVATE[0], 9), (2, None, 9), (3, "no data", 9)], "doc_id long, text string, n_chars int")
    rows = {r["doc_id"]: (r["text"], r["n_chars"]) for r in personal_data.mask_documents(docs).collect()}
    assert rows[1][0].startswith("write to [EMAIL]") and rows[1][0].endswith("or call [PHONE].")
    assert rows[2] == (None, None) and rows[3] == ("no data", 7)


def test_counts_of_words_lines_and_repeats():
    text = "a b c\na b c\n\n x a b c # $"
    assert fertility.text_measures(text) == (12, 12, 2, 1, 9)
    assert fertility.text_measures("") == (0, 0, 0, 0, 0)
    assert fertility.text_measures("a a a a") == (4, 4, 0, 0, 4)


def test_repetitive_and_short_texts_are_rejected(spark, data_root):
    good = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang = 'en' and n_chars > 2000").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, "word " * 500, "en"), (-2, None, None), (-3, "short", "xx")], good.schema)
    path = vocabulary_file("piece_bpe_32k.model")
    verdicts = {r["doc_id"]: r["kept"] for r in fertility.judge(good.union(odd), path).collect()}
    assert not any(verdicts[i] for i in (-1, -2, -3)) and sum(verdicts.values()) > 0.8 * good.count()
    assert fertility.judge(good.limit(0), path).count() == 0


def test_copies_do_not_narrow_the_bands(spark, data_root):
    path = vocabulary_file("piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang").cache()
    before = {r["doc_id"]: r["kept"] for r in fertility.judge(docs, path).collect()}
    spanish = docs.where("lang = 'es' and length(text) between 3000 and 6000").orderBy("doc_id").collect()
    text = next(r["text"] for r in spanish if before[r["doc_id"]])
    numbers = spark.range(docs.count() // 2).select((-1 - F.col("id")).alias("doc_id"))
    copies = numbers.select("doc_id", F.lit(text).alias("text"), F.lit("es").alias("lang"))
    assert {r["doc_id"]: r["kept"] for r in fertility.judge(docs.union(copies), path).where("doc_id >= 0").collect()} == before
    near = copies.withColumn("text", F.concat("text", F.lit(" "), F.col("doc_id").cast("string")))
    after = {r["doc_id"]: r["kept"] for r in fertility.judge(docs.union(near), path).where("doc_id >= 0").collect()}
    assert sum(before[i] and not after[i] for i in before) < 0.01 * len(before)


def test_scripts():
    assert [fertility.script_of(t) for t in ("", "12 !", "abc", "é1", "Ωμέγα a", "한국어", "हिन्दी", "日本 x")] == [None, None, "LATIN", "LATIN", "GREEK", "HANGUL", "DEVANAGARI", "CJK"]


def test_rare_languages_go_by_their_script(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    words = "η θάλασσα ήταν ήρεμη και το καράβι έφευγε από λιμάνι με πολλούς ανθρώπους που κοιτούσαν πίσω τους μικρά σπίτια στην ακτή".split()
    rng = random.Random(1)
    greek = [(-1 - i, " ".join(rng.choice(words) for _ in range(400)), "el" if i % 2 else None) for i in range(60)]
    path = vocabulary_file("piece_bpe_32k.model")
    for n in (20, 60):
        few = spark.createDataFrame(greek[:n], docs.schema)
        assert fertility.judge(docs.union(few), path).where("doc_id < 0 and kept").count() == n
    # Latin letters that the vocabulary lacks, where other Latin texts have few fallback bytes: rejected without a language too.
    odd = spark.createDataFrame([(-1, " ".join(f"ꬰꭀ{chr(0xA722 + i % 60)}" for i in range(400)), None)], docs.schema)
    assert fertility.judge(docs.union(odd), path).where("doc_id < 0 and kept").count() == 0


def test_licences(spark):
    texts = ["Intro\nReleased under the MIT license!\nmore", None, "", "nothing of that kind here at all", "All rights reserved. " * 3, "Licensed under\nCC BY-NC 4.0"]
    rows = {r["doc_id"]: (r["licence"], r["dice"]) for r in licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert rows[0] == ("MIT", 1.0) and rows[5] == ("CC-BY-NC-4.0", 1.0)
    assert all(rows[i] == (None, None) for i in (1, 2, 3))


MIT_PARAGRAPH = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice."""
BSD_NAMES = """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
GPL_NOTICE = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""


def test_licence_texts_versions_and_sentences(spark):
    # The copyright holder is made up.
    owner = "Copyright (c) 2020 Jane Doe. "
    expected = {
        f"MIT License\n\n{owner}\n\n{MIT_PARAGRAPH}\n\nThe above": ["MIT"],
        owner + MIT_PARAGRAPH.replace("\n", " "): ["MIT"],
        owner + "Released under the MIT License.": ["MIT"],
        owner + "Released under\nthe MIT License. Some more words follow it.": ["MIT"],
        BSD_CONDITIONS: ["BSD-2-Clause"],
        BSD_CONDITIONS + BSD_NAMES: ["BSD-3-Clause"],
        GPL_NOTICE: ["GPL-2.0"],
        GPL_NOTICE.replace("version 2", "version 3"): ["GPL-3.0"],
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": ["CC-BY-3.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {r["doc_id"]: r["licences"] for r in licences.scan_licences(docs).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def slow_notices(text, least=0.8):
    """The closest licence of every line, sentence and paragraph, each compared with all templates."""
    pairs = lambda t: (lambda w: list(zip(w, w[1:])))(re.findall(r"[^\W_]+", t.lower()))
    parts = lambda t: [*t.split("\n"), *re.split(r"\n\n+", t)]
    units = {u for u in parts(text) + parts(re.sub(r"(?:[.!?]|\s[-\u2013\u2014])\s(?!\d)", "\n\n", text))}
    known = [(name, set(pairs(w))) for name, wordings in licences.TEMPLATES.items() for w in wordings]
    best = [max((2 * len(own.intersection(pairs(u))) / (len(pairs(u)) + len(own)), name) for name, own in known) for u in units if pairs(u)]
    return sorted({name for dice, name in best if dice >= least})


def test_altered_notices_agree_with_all_comparisons(spark):
    rng = random.Random(4)
    texts = []
    for name, wordings in licences.TEMPLATES.items():
        for wording in wordings if name != licences.BSD else []:
            words = wording.split()
            for _ in range(rng.randint(1, 2)):
                words[rng.randrange(len(words))] = rng.choice(["walrus", "under", ""])
            texts.append("He came by.\n" + " ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["licences"] for r in licences.scan_licences(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [slow_notices(t) for t in texts]
    assert 0 < sum(map(bool, found.values())) < len(texts)


def test_usual_sentences_and_tags(spark):
    expected = {
        "Licensed under the MIT license": ["MIT"],
        "This project is licensed under the MIT License - see the LICENSE file for details": ["MIT"],
        "This file is licensed under the Apache License 2.0": ["Apache-2.0"],
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "This project is licensed under the Eclipse Public License 2.0.": ["EPL-2.0"],
        "Licensed under the GNU Free Documentation License, Version 1.3.": ["GFDL-1.3"],
        # sentences about licences, and licences that are not known
        "The MIT license is shorter than the Apache license, as the lecture showed.": [],
        "This project is licensed under the Walrus License - see the LICENSE file for details": [],
        "He was licensed under the law of the state to sell fish.": [],
        "SPDX-License-Identifier: Walrus": [],
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {r["doc_id"]: r["licences"] for r in licences.scan_licences(docs).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values()) == [slow_notices(t) for t in expected]


def test_targets_are_capped():
    assert mixing.capped_targets([10, 1000, 10, 0], [1, 2, 3, 1]) == [30.0, 960.0, 30.0, 0.0]
    assert mixing.capped_targets([], []) == []


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), None if i % 5 == 4 else f"s{i % 5}") for i in range(1500)]
    docs = spark.createDataFrame([*rows, (None, None, "s0"), (1, rows[1][1], "s1")], "doc_id long, text string, source string")
    weights = (1.0, 2.0, 3.0, 4.0, 5.0)
    mixed = mixing.mix_sources(docs, weights)
    assert mixed.count() == 1502 and mixed.where("times > 3 or times < 0").count() == 0
    for r in mixed.groupBy("target").agg(F.sum(F.col("size") * F.col("times")).alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) < 0.01 * r["target"]
    assert mixed.exceptAll(mixing.mix_sources(docs.repartition(5), weights)).count() == 0
    assert mixing.take_mix(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0
