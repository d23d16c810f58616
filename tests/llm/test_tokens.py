"""Token ids and counts against the tokenizers' own libraries, with odd and empty texts."""

import hashlib

import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from panelcast.llm import bpe, token_counts
from panelcast.llm.pretokens import split_block
from panelcast.llm.runtime import vocabulary_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    None, "", " ", "it's we'll 'tis x're'", "tab\t\tnew\n\n  line ", "é中文 😀🏽 ½ ²", "a" * 700, "ab" * 400 + " end",
    "<|endoftext|>x <|endoftext|>", "12345 67 8-9_0", "word " * 300, "  x", "it's we'll 'tis x're'",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")


def test_pre_tokens_follow_the_pattern():
    texts = [t or "" for t in TEXTS]
    pieces, counts = split_block(texts)
    assert pieces == [p for t in texts for p in regex.findall(PATTERN, t)]
    assert counts.tolist() == [len(regex.findall(PATTERN, t)) for t in texts]


def test_ids_equal_the_library_and_decode_to_the_text(docs):
    path = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    ranks = bpe.parse_ranks(open(path, "rb").read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.encode_documents(docs, path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
    words = bpe.vocabulary(open(path, "rb").read())
    for text in filter(None, TEXTS):
        found, _ = words.decode(words.encode_pieces(split_block([text])[0])[0])
        assert found.tobytes() == text.encode()


def test_counts_equal_the_library(docs):
    path = vocabulary_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(docs, path).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {
        i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(TEXTS)
    }


def test_digests_of_stored_documents(spark, data_root):
    rows = bpe.token_digests(spark, f"{data_root}/odd").collect()
    texts = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text").collect()
    assert sorted(r["decoded_sha256"] for r in rows) == sorted(hashlib.sha256((t[0] or "").encode()).hexdigest() for t in texts)


def test_no_documents(docs):
    assert bpe.encode_documents(docs.limit(0), vocabulary_file("byte_bpe_multi_50k.tiktoken")).count() == 0
