"""Token counts of the sections of documents.

A document is encoded once as a whole, because cutting it first would change tokens at the
cuts. The byte spans of its tokens are then joined with those of its
sections. A token that crosses a border belongs to the section that holds most of its bytes,
and to the earlier one if they hold as many.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm import kernels

#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encodings: dict[str, tuple] = {}


def _encoding(ranks_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file's content and the number of bytes of each token."""
    key = str(hash(ranks_file))
    if key not in _encodings:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            sizes[rank] = len(token)
        _encodings[key] = tiktoken.Encoding(key, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes
    return _encodings[key]


def section_tokens(sizes: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Tokens of each section, given the bytes of the tokens in order and where sections begin and end.

    ``borders`` rises from 0 to the number of bytes.
    """
    ends = np.cumsum(sizes)
    begins = ends - sizes
    first = np.searchsorted(borders, begins, side="right") - 1
    last = np.searchsorted(borders, ends, side="left") - 1
    owner = first.copy()
    for i in np.flatnonzero(last > first).tolist():
        inner = np.clip(borders[first[i] : last[i] + 2], begins[i], ends[i])
        owner[i] = first[i] + int(np.diff(inner).argmax())
    return np.bincount(owner, minlength=len(borders) - 1)


def count_section_tokens(docs: DataFrame, ranks_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, section, start, stop, n_tokens)`` for every line of every document.

    ``ranks_file`` is the path of a ``.tiktoken`` vocabulary. Sections are lines with their
    line feed; ``start`` and ``stop`` are byte offsets. The counts of a document add up to those of
    its whole text. Empty and null texts have one empty section.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, token_sizes = _encoding(ranks.value)
        for batch in batches:
            data, offsets = kernels.utf8(batch.column("text"))
            found, rows = [], []
            for i, value in enumerate(batch.column("text")):
                raw = data[offsets[i] : offsets[i + 1]]
                borders = np.unique(np.concatenate([[0], np.flatnonzero(raw == 10) + 1, [len(raw)]]))
                borders = borders if len(borders) > 1 else np.array([0, 0])
                tokens = np.array(encoding.encode_ordinary(value.as_py() or ""), np.int64)
                counts = section_tokens(token_sizes[tokens], borders) if len(tokens) else np.zeros(1, np.int64)
                found.append((np.arange(len(counts)), borders[:-1], borders[1:], counts))
                rows.append(len(counts))
            owner = np.repeat(np.arange(batch.num_rows), rows)
            columns = [batch.column("id").take(pa.array(owner)), *(pa.array(np.concatenate(c)) for c in zip(*found, strict=True))]
            yield from pa.Table.from_arrays(columns, [id, "section", "start", "stop", "n_tokens"]).to_batches(1 << 16)

    plain = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    return plain.mapInArrow(count, f"`{id}` {kind}, section long, start long, stop long, n_tokens long")
