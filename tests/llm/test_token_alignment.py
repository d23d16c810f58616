"""Token alignment against a plain version that compares all tokens of both libraries by their bytes."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelcast.llm import token_alignment
from panelcast.llm.runtime import vocabulary_file

FILES = ["byte_bpe_50k.tiktoken", "piece_bpe_32k.model"]
TEXTS = [
    None, "", " ", "word", "word word word word", "The tokenizers disagree here; don't they?", "  two  spaces\n\n\tand tabs ",
    "é中文 😀🏽 ½ ² ​", "a▁b", "<|endoftext|> <s> <unk> <0x41>", "unfathomable " * 700, "12345 67", "word", "x" * 3000,
]


def plain_alignment(texts):
    """Per text: n_a, n_b, n_groups, n_links, n_best, count_sum, groups."""
    first = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=vocabulary_file("piece_bpe_32k.model"))
    alphabet = {}
    for code in range(256):  # the byte-level alphabet: printable characters stand for themselves, others follow from 256 on
        plain = 33 <= code <= 126 or 161 <= code <= 172 or 174 <= code
        alphabet[chr(code) if plain else chr(256 + sum(not v[1] for v in alphabet.values()))] = (code, plain)
    found = []
    for text in texts:
        raw = b" " + (text or "").encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(alphabet[c][0] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            found.append(([], [], [], []))
            continue
        a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            i2, j2 = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[i:i2])) + "|" + ",".join(map(str, b[j:j2])))
            i, j = i2, j2
        links, at = [], 0
        for token, size, end in zip(a, map(len, a_bytes), a_ends):
            while b_ends[at] <= end - size:
                at += 1
            k = at
            while k < len(b) and b_ends[k] - len(b_bytes[k]) < end:
                links.append((token, b[k]))
                k += 1
        found.append((a, b, groups, links))
    docs = Counter(pair for *_, links in found for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    return [(len(a), len(b), len(g), len(links), sum(docs[p] == most[p[0]] for p in links), sum(docs[p] for p in links),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for a, b, g, links in found]


def measures(df):
    return {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"])
            for r in df.collect()}


@pytest.mark.parametrize("block_chars", [token_alignment.BLOCK_CHARS, 50])
def test_equals_the_plain_version(spark, monkeypatch, block_chars):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", block_chars)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, pair int").repartition(3)
    index = token_alignment.build_index(docs, *map(vocabulary_file, FILES))
    assert measures(token_alignment.score_documents(index)) == dict(enumerate(plain_alignment(TEXTS)))


def test_stored_documents(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    expected = dict(zip([r["doc_id"] for r in rows], plain_alignment([r["text"] for r in rows])))
    assert measures(token_alignment.tokenizer_links(spark, f"{data_root}/sf0.001")) == expected


def test_bitmaps_give_back_counts():
    dice = np.random.default_rng(1)
    pair = dice.integers(0, 4, 20000) ** 3
    slot = np.where(pair == 27, dice.integers(0, 3, 20000), dice.integers(0, 8192, 20000))
    keys, counts = np.unique((pair << token_alignment.SLOT_BITS) | slot, return_counts=True)
    back = Counter()
    for rows in token_alignment.postings(keys, counts):
        slots, owners = token_alignment.unpack(rows["docs"])
        for s, o in zip(slots.tolist(), owners.tolist()):
            back[int(rows["pair"][o]) << token_alignment.SLOT_BITS | s] += max(1, int(rows["weight"][o]))
    assert back == dict(zip(keys.tolist(), counts.tolist()))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.score_documents(token_alignment.build_index(docs, *map(vocabulary_file, FILES))).count() == 0
