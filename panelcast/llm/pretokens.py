"""Splitting text into pre-tokens, many texts at a time.

Byte-level BPE vocabularies of the GPT-2 family first cut a text into
pre-tokens: a few English contractions, then runs of letters, of numbers or of
other characters, each with at most one leading space, and runs of white space.
As a regular expression:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

``cut_points`` finds the same cuts with array operations over the code points
of a whole block of texts, several times faster than matching text by text.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

LETTER, NUMBER, OTHER, SPACE = 1, 2, 3, 4

# Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Code points handled at once; bounds the working memory whatever the batch holds.
BLOCK_CHARS = 1_000_000


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point: letter, number, white space or other."""
    kinds = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    for point in range(sys.maxunicode + 1):
        major = unicodedata.category(chr(point))[0]
        if major == "L":
            kinds[point] = LETTER
        elif major == "N":
            kinds[point] = NUMBER
    kinds[WHITE_SPACE] = SPACE
    return kinds


def cut_points(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Positions where a pre-token starts, for texts laid end to end.

    ``points`` holds the code points of all texts and ``text_starts`` the start
    of every text that is not empty.
    """
    if not len(points):
        return np.zeros(0, dtype=np.int64)
    kind = character_kinds()[points]
    start = np.empty(len(points), dtype=bool)
    start[0] = True
    np.not_equal(kind[1:], kind[:-1], out=start[1:])
    start[text_starts] = True
    first_of_text = np.zeros(len(points), dtype=bool)
    first_of_text[text_starts] = True

    # The last white space before a word leaves its run: a plain space joins the word, any other stands alone.
    after_space = np.flatnonzero(start[1:] & (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first_of_text[1:]) + 1
    start[after_space - 1] = True
    start[after_space[points[after_space - 1] == 0x20]] = False

    # An apostrophe that starts a pre-token and stands before s, t, m, d, re, ve or ll takes those letters.
    quote = np.flatnonzero((points[:-1] == 0x27) & start[:-1] & ~first_of_text[1:] & (kind[1:] == LETTER))
    if len(quote):
        one = points[quote + 1]
        has_two = quote + 2 < len(points)
        after = np.minimum(quote + 2, len(points) - 1)
        two = np.where(has_two & ~first_of_text[after], points[after], 0)
        single = np.isin(one, [ord(c) for c in "stmd"])
        double = np.zeros(len(quote), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            double |= (one == ord(a)) & (two == ord(b))
        for hit, length in ((single, 1), (double & ~single, 2)):
            at = quote[hit]
            start[at + 1] = False
            rest = at + 1 + length
            start[rest[rest < len(points)]] = True
    return np.flatnonzero(start)


def split_block(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The pre-tokens of some texts in order, and how many each text has."""
    joined = "".join(texts)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    cuts = cut_points(points, starts[lengths > 0])
    counts = np.searchsorted(cuts, ends) - np.searchsorted(cuts, starts)
    bounds = cuts.tolist()
    bounds.append(len(joined))
    return [joined[a:b] for a, b in zip(bounds, bounds[1:])], counts


def text_blocks(column: pa.Array, block_chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """The texts of an Arrow column in order, in lists of bounded total length; null is an empty text.

    One text is never divided, so a block exceeds the bound only by its last text.
    """
    block: list[str] = []
    size = 0
    for at in range(0, len(column), 256):
        for text in column.slice(at, 256).to_pylist():
            block.append(text or "")
            size += len(block[-1])
            if size >= block_chars:
                yield block
                block, size = [], 0
    if block:
        yield block
