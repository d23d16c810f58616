"""Licence notices in documents, by likeness to known notices.

Every line, sentence and paragraph of a text is normalised to lower-case words and
compared with licence templates by the Dice coefficient of their word pairs:
twice the shared pairs over the pairs of both, where a repeated pair is shared
once. A given coefficient bounds how far the numbers of pairs can lie apart, so
only templates of a fitting size are compared.

All of it is column expressions on the row of the document; nothing is joined
or shuffled. Null and empty texts have no notices. Rows that repeat a document
each get the same result.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.runtime import read_documents

# The conditions that the BSD licences share. Which of them a document has shows in its further clauses.
BSD = "BSD"
RESERVED = "all-rights-reserved"


def gnu_notices(name: str, title: str, version: str, published: str, library: bool = False) -> list[str]:
    """The short notice of a GNU licence, the notice of its files, and the heading of its full text."""
    subject = "This library" if library else "This program"
    return [
        f"This work is licensed under the {title}, version {version}.",
        f"{subject} is free software: you can redistribute it and/or modify it under the terms of the {title} as published by "
        f"the Free Software Foundation, either version {version} of the License, or any later version.",
        f"{title} Version {version}, {published}",
        f"Licensed under the {name} {version}.",
    ]


def creative_commons() -> dict[str, list[str]]:
    """Notices of the Creative Commons licences of all kinds and versions."""
    kinds = {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-NC": "Attribution-NonCommercial",
        "BY-ND": "Attribution-NoDerivatives",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }
    ports = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
    return {
        f"CC-{kind}-{version}": [
            f"Licensed under CC {kind} {version}.",
            f"This work is licensed under a Creative Commons {title} {version} {port} License.",
        ]
        for kind, title in kinds.items()
        for version, port in ports.items()
    }


# Titles by which READMEs and file headers name a licence, by SPDX identifier.
TITLES = {
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "EPL-1.0": ["Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License v2.0", "GPL v2 License"],
    "GPL-3.0": ["GNU General Public License v3.0", "GPL v3 License"],
    "LGPL-3.0": ["GNU Lesser General Public License v3.0"],
    "AGPL-3.0": ["GNU Affero General Public License v3.0"],
    "Unlicense": ["Unlicense"],
}
SENTENCES = [
    "Licensed under the {}.",
    "Distributed under the {}.",
    "This project is licensed under the {}.",
    "This software is licensed under the {}.",
    "This file is licensed under the {}.",
    "This code is released under the {}.",
]


def with_usual_sentences(templates: dict[str, list[str]]) -> dict[str, list[str]]:
    """Adds the tag of every licence and the sentences that name it by a title."""
    return {
        name: wordings + ([f"SPDX-License-Identifier: {name}"] if name not in (BSD, RESERVED) else [])
        + [sentence.format(title) for title in TITLES.get(name, []) for sentence in SENTENCES]
        for name, wordings in templates.items()
    }


GPL, LESSER = "GNU General Public License", "GNU Lesser General Public License"

# Licences by SPDX identifier, with the usual wordings of their notices and the paragraphs that tell their texts.
TEMPLATES = with_usual_sentences({
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    BSD: [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ],
    "GPL-2.0": gnu_notices("GPL", GPL, "2", "June 1991"),
    "GPL-3.0": gnu_notices("GPL", GPL, "3", "29 June 2007"),
    "LGPL-2.1": gnu_notices("LGPL", LESSER, "2.1", "February 1999", library=True),
    "LGPL-3.0": gnu_notices("LGPL", LESSER, "3", "29 June 2007", library=True),
    "AGPL-3.0": gnu_notices("AGPL", "GNU Affero General Public License", "3", "19 November 2007"),
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    **creative_commons(),
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    **{
        f"EPL-{version}": [
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
            f"v{version} which accompanies this distribution",
        ]
        for version in ("1.0", "2.0")
    },
    **{
        f"GFDL-{version}": [
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation "
            f"License, Version {version} or any later version published by the Free Software Foundation",
            f"Licensed under the GNU Free Documentation License, Version {version}.",
        ]
        for version in ("1.1", "1.2", "1.3")
    },
    RESERVED: ["All rights reserved."],
})


# Words of the templates that most texts have, and so tell nothing.
COMMON = {"all", "any", "available", "by", "following", "general", "in", "is", "of", "or", "possible", "public", "that", "the", "this", "to", "under", "with", "work"}


def pairs_of(text: str) -> list[str]:
    """The distinct pairs of neighbouring words of a template."""
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({" ".join(p) for p in zip(words, words[1:])})


def size_bounds(pairs: int, least: float) -> tuple[int, int]:
    """The fewest and the most pairs with which a text can still reach the coefficient ``least`` with a template."""
    fewest = next(n for n in range(1, pairs + 1) if 2 * n / (n + pairs) >= least)
    most = next(n for n in count(pairs) if 2 * pairs / (n + 1 + pairs) < least)
    return fewest, most


def telling_words(templates: list[list[str]], least: float) -> list[str]:
    """Words of which every match of a template has at least one.

    A match shares at least as many pairs as the shortest text that can match has. So it has one of the chosen words as
    soon as fewer pairs are without them. Words chosen for an earlier template come first, then the longest, which are rarest in
    other text. ``COMMON`` words come last.
    """
    chosen: set[str] = set()
    for pairs in templates:
        shared, _ = size_bounds(len(pairs), least)
        for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (w in COMMON, w not in chosen, -len(w), w)):
            if sum(chosen.isdisjoint(p.split()) for p in pairs) < shared:
                break
            chosen.add(word)
    return sorted(chosen)


def notices(text: Column, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.8) -> Column:
    """Licence notices of a text column: an array of ``licence`` and ``dice``, the best match of each line or paragraph."""
    known = [(name, pairs) for name, wordings in templates.items() for pairs in map(pairs_of, wordings)]
    bounds = [size_bounds(len(pairs), least) for _, pairs in known]

    def lines_and_paragraphs(lower: Column) -> Column:
        normal = F.regexp_replace(lower, r"[^\p{L}\p{N}\n]+", " ")
        for edge in (" \n", "\n "):
            normal = F.replace(normal, F.lit(edge), F.lit("\n"))
        paragraphs = F.transform(F.split(normal, r"\n\n+"), lambda p: F.replace(p, F.lit("\n"), F.lit(" ")))
        return F.concat(F.split(normal, r"\n"), paragraphs)

    telling = telling_words([pairs for _, pairs in known], least)
    # With a blank line after each sentence, sentences are paragraphs, also those that run over several lines.
    # A dash between words ends a sentence too.
    sentences = F.regexp_replace(F.lower(text), r"(?:[.!?][\"')\]]?|\s[-\u2013\u2014])\s(?!\p{N})", "\n\n")
    units = F.transform(F.array_distinct(F.concat(lines_and_paragraphs(F.lower(text)), lines_and_paragraphs(sentences))), lambda u: F.trim(u))
    # A unit has one pair less than words. Only those of a size that some template fits go on.
    spaces = lambda u: F.length(u) - F.length(F.replace(u, F.lit(" "), F.lit("")))
    fitting = F.filter(units, lambda u: spaces(u).between(min(few for few, _ in bounds), max(most for _, most in bounds)))
    words = F.filter(F.transform(fitting, lambda u: F.split(u, " ")), lambda w: F.exists(w, lambda x: x.isin(telling)))
    small = F.transform(
        words,
        lambda w: F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w) - 1), lambda a, b: F.concat_ws(" ", a, b)),
    )

    # One constant for all templates keeps the plan small.
    rows = [{"licence": name, "pairs": own, "fewest": few, "most": most} for (name, own), (few, most) in zip(known, bounds)]
    table = F.from_json(F.lit(json.dumps(rows)), "array<struct<licence string, pairs array<string>, fewest int, most int>>")

    def match(unit: Column) -> Column:
        """The best of the templates whose size allows a match."""
        allowed = F.filter(table, lambda t: F.size(unit).between(t["fewest"], t["most"]))
        return F.array_max(F.transform(allowed, lambda t: F.struct(
            (2 * F.size(F.array_intersect(unit, t["pairs"])) / (F.size(unit) + F.size(t["pairs"]))).alias("dice"),
            t["licence"].alias("licence"),
        )))

    found = F.filter(F.transform(small, match), lambda m: m["dice"] >= least)

    def with_clauses(found: Column) -> Column:
        """The BSD licence that the clauses of the whole text tell."""
        bsd = F.when(F.array_contains(found["licence"], "BSD-3-Clause"), F.lit("BSD-3-Clause")).otherwise(F.lit("BSD-2-Clause"))
        return F.transform(
            found, lambda m: F.struct(m["dice"].alias("dice"), F.when(m["licence"] == BSD, bsd).otherwise(m["licence"]).alias("licence"))
        )

    # Most texts have no telling word at all and are not taken apart.
    # A short word is also part of many others, so it counts only by itself.
    alone = r"(?<![\p{L}\p{N}])(?:" + "|".join(w for w in telling if len(w) < 4) + r")(?![\p{L}\p{N}])"
    may_match = reduce(or_, [F.contains(F.lower(text), F.lit(w)) for w in telling if len(w) >= 4], F.lower(text).rlike(alone))
    # As the only element of an array, the notices are computed once for both of their uses.
    return F.when(may_match, F.transform(F.array(found), with_clauses)[0])


def scan_licences(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Licences of every document of ``doc_id`` and ``text``.

    Returns doc_id, the ``licence`` of the closest notice and its ``dice``, both null without a notice, and all
    ``licences`` in order of name.
    """
    found = docs.select("doc_id", F.coalesce(notices(F.col("text"), templates, least), F.array()).alias("notices"))
    best = F.array_max("notices")
    return found.select(
        "doc_id", best["licence"].alias("licence"), best["dice"].alias("dice"), F.array_sort(F.array_distinct("notices.licence")).alias("licences")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licences(read_documents(spark, data_dir))
