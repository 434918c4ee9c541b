"""Fingerprints of documents from their Lempel-Ziv phrases.

A document is parsed into phrases as a compressor would: each is the longest
sequence of words seen before plus one new word. Two documents that would
compress well together share phrases; their MinHash signatures tell how many.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharelens.llm import kernels

VALUES = 64
#: Words, single signs, and single characters of scripts that are written without spaces.
TOKEN = re.compile(r"[぀-ヿ㐀-鿿]|[^\W぀-ヿ㐀-鿿]+|[^\w\s]")


def phrases(tokens: list[int]) -> np.ndarray:
    """Hashes of the distinct phrases of an LZ78 parse; a phrase's hash is made of all its tokens."""
    known: set[int] = set()
    phrase = 0
    for token in tokens:
        phrase = (phrase * 0x9E3779B97F4A7C15 + token) & 0xFFFFFFFFFFFFFFFF
        if phrase not in known:
            known.add(phrase)
            phrase = 0
    return np.fromiter(known, np.uint64, len(known))


def fingerprint_texts(texts: list[str | None]) -> list[str]:
    """``VALUES`` MinHash values of 16 bits in hexadecimal; the empty string for texts without tokens."""
    numbers: dict[str, int] = {}
    factors = kernels.random_words(VALUES, 9, np.uint32) | np.uint32(1)
    shifts = kernels.random_words(VALUES, 10, np.uint32)
    out = []
    for first in range(0, len(texts), 256):
        parsed = [TOKEN.findall(text or "") for text in texts[first : first + 256]]
        if len(numbers) > 300_000:
            numbers.clear()
        new = [t for t in set().union(*parsed) if t not in numbers]
        if new:
            data, offsets = kernels.utf8(pa.array(new, pa.string()))
            numbers.update(zip(new, kernels.word_hashes(data, offsets)[0].tolist(), strict=True))
        for tokens in parsed:
            found = phrases([numbers[t] for t in tokens])
            if not len(found):
                out.append("")
                continue
            narrow = (kernels.mix(found) >> np.uint64(32)).astype(np.uint32)
            least, step = np.empty(VALUES, np.uint32), VALUES if len(found) < 10_000 else 1
            for k in range(0, VALUES, step):
                least[k : k + step] = ((narrow ^ shifts[k : k + step, None]) * factors[k : k + step, None]).min(1)
            out.append(((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2").tobytes().hex())
    return out


@F.arrow_udf(T.StringType())
def fingerprint(text: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Fingerprint of a text column. Equal texts have equal ones; null counts as empty."""
    for column in text:
        yield pa.array(fingerprint_texts(column.to_pylist()), pa.string())


def text_likeness(left: str, right: str) -> float:
    """``likeness`` of two fingerprints in plain Python."""
    if left == right or not (left and right):
        return float(left == right)
    a, b = (np.frombuffer(bytes.fromhex(f), np.uint16) for f in (left, right))
    return float((a == b).mean())


def likeness(left: str | Column, right: str | Column) -> Column:
    """Share of equal values of two fingerprints, from 0 to 1; two empty texts are alike, one is like no other."""
    left, right = (F.col(c) if isinstance(c, str) else c for c in (left, right))
    places = F.sequence(F.lit(0), F.lit(VALUES - 1))
    equal = F.size(F.filter(places, lambda k: F.substr(left, 4 * k + 1, F.lit(4)) == F.substr(right, 4 * k + 1, F.lit(4))))
    return F.when(left == right, 1.0).when((left == "") | (right == ""), 0.0).otherwise(equal / F.lit(VALUES))
