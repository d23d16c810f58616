"""Personal data in text, by weak supervision.

Plain rules find e-mail and IP addresses, payment cards and phone numbers; what
they find always counts. Looser patterns propose further spans. On every span
four labelers vote yes, no or not at all: its form, lists of known beginnings
and endings, the words before it, and its surroundings. Expectation-maximisation
estimates from all votes of the corpus how reliable each labeler is for each
kind, and so how likely each span is personal data. A logistic classifier of
the spans' shapes and votes learns these likelihoods and decides about the
proposed spans.

Votes and shapes take few values, so the corpus is summed up in a table of
combinations, which is all the fit needs. Null and empty texts have no spans.
Proposed spans that overlap go to the one that starts first, then by kind. The
time for a text grows with its length, whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.pretokens import text_blocks
from panelcast.llm.runtime import prepare, read_documents, written

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DOTTED_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
DIGITS = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE_NUMBER = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Looser forms: a phone number without its country, and an address that hides its @.
LOCAL_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9]{3,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![\w-])")
HIDDEN_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}(\x20?(\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,63})+")

# Known endings of mail domains, and first digits of card issuers and of country calling codes.
DOMAIN_ENDINGS = frozenset("com org net edu gov info io de fr es uk it nl eu ch at be pt pl br mx ar ca au jp cn in ru".split())
CARD_BEGINNINGS = ("34", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65")
CALLING_CODES = ("1", "20", "27", "30", "31", "32", "33", "34", "39", "41", "43", "44", "45", "46", "47", "48", "49", "5", "6", "7", "8", "9")

# Words before a span that speak for its kind, and words that speak against any.
CONTEXT = (
    re.compile(r"mail|contact|write|correo|courriel|kontakt", re.I),
    re.compile(r"\bip\b|address|host|server|adresse|direcci", re.I),
    re.compile(r"card|visa|master|credit|pay|karte|carte|tarjeta", re.I),
    re.compile(r"phone|call|tel|mobile|fax|handy|num[eé]ro|llam", re.I),
)
AGAINST = re.compile(r"version|isbn|issn|doi|order|serial|section|figure|table|\bid\b", re.I)
CONTEXT_CHARS = 30

YES, NO, ABSTAIN = 1, 2, 0
LABELERS = 4
SHAPES = 4 * 3 * 2


class Span(NamedTuple):
    kind: int
    start: int
    end: int
    found_by_rule: bool
    votes: int
    shape: int


def passes_luhn(digits: str) -> bool:
    doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(int(c) for c in reversed(digits))]
    return sum(doubled) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Each has one @, so the search goes from one to the next and looks back."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """IP addresses from left to right: four numbers at a time from every chain of numbers joined by dots."""
    for chain in DOTTED_NUMBERS.finditer(text):
        numbers = chain.group().split(".")
        start = chain.start()
        for at in range(0, len(numbers) - 3, 4):
            own = numbers[at : at + 4]
            end = start + sum(map(len, own)) + 3
            values = [n.lstrip("0") for n in own]
            if all(len(v) < 3 or (len(v) == 3 and v <= "255") for v in values):
                yield start, end
            start = end + 1


def digits_of(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def rule_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans that the plain rules find, and card-like numbers that only fail the check digit."""
    found = [(EMAIL, a, b) for a, b in emails(text)]
    found.extend((IP, a, b) for a, b in addresses(text))
    failed = []
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := digits_of(m.group())) <= 19:
            (found if passes_luhn(digits) else failed).append((CARD, *m.span()))
    if "+" in text:
        found.extend((PHONE, *m.span()) for m in PHONE_NUMBER.finditer(text) if 9 <= len(digits_of(m.group())) <= 15)
    return found, failed


def find_spans(text: str) -> list[Span]:
    """All candidate spans of a text with their votes, by start and then kind. Proposed ones never overlap others."""
    ruled, proposed = rule_spans(text)
    proposed.extend((PHONE, *m.span()) for m in LOCAL_NUMBER.finditer(text))
    if "at]" in text or "at)" in text:
        proposed.extend((EMAIL, *m.span()) for m in HIDDEN_EMAIL.finditer(text))
    spans = [judged(text, kind, a, b, True) for kind, a, b in ruled]
    # both lists are walked once, in order of their starts
    taken = sorted((a, b) for _, a, b in ruled)
    at = last = 0
    for kind, a, b in sorted(proposed, key=lambda s: (s[1], s[0])):
        while at < len(taken) and taken[at][0] < b:
            last = max(last, taken[at][1])
            at += 1
        if a >= last:
            last = b
            spans.append(judged(text, kind, a, b, False))
    return sorted(spans, key=lambda s: (s.start, s.kind, s.end))


def judged(text: str, kind: int, start: int, end: int, ruled: bool) -> Span:
    """Collects the labelers' votes on a span and its coarse shape."""
    content, before = text[start:end], text[max(0, start - CONTEXT_CHARS) : start]
    digits = digits_of(content)
    if kind == EMAIL:
        known = content.rpartition(".")[2].strip(" )]").lower() in DOMAIN_ENDINGS
    elif kind == IP:
        known = not content.startswith(("0.", "127.", "255."))
    else:
        known = digits.startswith(CARD_BEGINNINGS if kind == CARD else CALLING_CODES)
    context = YES if CONTEXT[kind].search(before) else NO if AGAINST.search(before) else ABSTAIN
    inside_word = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    votes = 0
    for vote in (YES if ruled else NO, YES if known else NO, context, NO if inside_word else YES):
        votes = votes * 3 + vote
    separators = min(2, len(set(content) & set(" -().")))
    length = min(3, len(content) // 6)
    return Span(kind, start, end, ruled, votes, (length * 3 + separators) * 2 + (len(set(digits)) > 3))


def spans_of(text: Column) -> Column:
    """The candidate spans of a text column."""

    @F.arrow_udf("array<struct<kind:int,start:int,end:int,found_by_rule:boolean,votes:int,shape:int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([(f, pa.bool_() if f == "found_by_rule" else pa.int32()) for f in Span._fields]))
        for texts in batches:
            yield pa.array([[s._asdict() for s in find_spans(t)] for block in text_blocks(texts) for t in block], kind)

    return find(text)


def votes_table(votes: np.ndarray) -> np.ndarray:
    """The single votes of coded combinations, one column per labeler."""
    return np.stack([votes // 3 ** (LABELERS - 1 - i) % 3 for i in range(LABELERS)], axis=1)


def span_likelihoods(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Estimates by expectation-maximisation how likely each combination of votes marks personal data.

    A labeler's reliability is how often it gives each vote on true and on false spans. The estimate starts from
    labelers that are right four times out of five.
    """
    table = votes_table(votes)
    given = np.array([[[0.4, 0.12, 0.48], [0.4, 0.48, 0.12]]] * LABELERS)  # labeler, truth, vote
    prior = 0.5
    likely = np.full(len(votes), 0.5)
    for _ in range(steps):
        log = np.log([1 - prior, prior])[:, None] + sum(np.log(given[i][:, table[:, i]]) for i in range(LABELERS))
        likely = 1 / (1 + np.exp(np.clip(log[0] - log[1], -60, 60)))
        weight = np.stack([counts * (1 - likely), counts * likely])
        prior = float(np.clip(weight[1].sum() / counts.sum(), 0.01, 0.99))
        for i in range(LABELERS):
            seen = np.stack([weight[:, table[:, i] == v].sum(axis=1) for v in range(3)], axis=1) + 1
            given[i] = seen / seen.sum(axis=1, keepdims=True)
    return likely


def features(votes: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """One-hot votes and shapes with a constant."""
    table = votes_table(votes)
    parts = [np.eye(3)[table[:, i]] for i in range(LABELERS)]
    return np.concatenate([np.ones((len(votes), 1)), *parts, np.eye(SHAPES)[shapes]], axis=1)


def fit_classifier(rows: np.ndarray, likely: np.ndarray, counts: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression on the estimated likelihoods, by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (counts * (p - likely)) + penalty * weights
        curve = (rows * (counts * p * (1 - p))[:, None]).T @ rows + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def accepted_codes(spans: DataFrame, threshold: float = 0.9) -> list[int]:
    """Codes of the combinations of kind, votes and shape that count as personal data.

    ``spans`` has one row per candidate. At most 4 x 81 x 24 combinations exist, whatever the corpus.
    """
    table = spans.groupBy("kind", "votes", "shape").count().toPandas().sort_values(["kind", "votes", "shape"])
    accepted: list[int] = []
    for kind, part in table.groupby("kind"):
        votes, shapes, counts = (part[c].to_numpy() for c in ("votes", "shape", "count"))
        rows = features(votes, shapes)
        weights = fit_classifier(rows, span_likelihoods(votes, counts.astype(float)), counts)
        sure = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))) >= threshold
        accepted.extend(int(c) for c in (int(kind) * 81 + votes[sure]) * SHAPES + shapes[sure])
    return accepted


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of what the plain rules find, and all spans."""
    prepare(spark)
    docs = read_documents(spark, data_dir)
    found = written(docs.select("doc_id", spans_of(F.col("text")).alias("spans")), "spans")
    accepted = accepted_codes(found.select(F.explode("spans").alias("s")).select("s.*"))

    def listed(spans: Column) -> Column:
        name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")

    code = lambda s: (s["kind"] * 81 + s["votes"]) * SHAPES + s["shape"]
    ruled = F.filter("spans", lambda s: s["found_by_rule"])
    every = F.filter("spans", lambda s: s["found_by_rule"] | code(s).isin(accepted)) if accepted else ruled
    kinds = F.transform(ruled, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(ruled), 256).alias("base_sha256"), listed(every).alias("spans"))


def mask(text: str, accepted: frozenset[int]) -> str:
    """Replaces personal data by the name of its kind in brackets; of overlapping spans the first names them all."""
    out, done = [], 0
    for s in find_spans(text):
        if not s.found_by_rule and (s.kind * 81 + s.votes) * SHAPES + s.shape not in accepted:
            continue
        if s.start >= done:
            out += [text[done : s.start], f"[{KINDS[s.kind].upper()}]"]
        done = max(done, s.end)
    return "".join(out) + text[done:] if out else text


def mask_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text``; ``n_chars``, if there, is counted anew. Null stays null."""
    spark = docs.sparkSession
    prepare(spark)
    found = written(docs.select(F.explode(spans_of(F.col("text"))).alias("s")).select("s.kind", "s.votes", "s.shape"), "spans")
    accepted = frozenset(accepted_codes(found))

    @F.arrow_udf("string")
    def mask_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([mask(t, accepted) for block in text_blocks(texts) for t in block], pa.string())

    masked = docs.withColumn("text", F.when(F.col("text").isNotNull(), mask_all(F.col("text"))))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked
