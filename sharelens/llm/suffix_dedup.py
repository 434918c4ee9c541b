"""Removal of long repeated byte strings with a sparse, range-partitioned suffix array.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else in the corpus is removed, in all of its copies; matches never cross
documents. Sorting a suffix for every byte would multiply the corpus, so the
work goes in two passes over much fewer suffixes, without losing any match:

1. In each window of ``length`` bytes the piece of ``length / 2`` bytes with the
   least hash is its anchor. Equal windows have equal anchors, and neighbouring
   windows mostly share one, so a document needs one suffix for each anchor and
   the run of windows that chose it. Its leading tokens are a hash of the anchor
   and a digest of all bytes of the run. Neighbours in sorted order that agree in
   both are repeats from end to end; those that agree in the anchor only
   are where a repeat begins or ends.
2. For the latter alone, every window becomes a suffix of its own, with a
   128-bit hash of its bytes as leading tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm import kernels
from sharelens.llm.rows import join_counted, neighbours, row_key, staged
from sharelens.llm.spans import cut_spans, cut_texts

#: The place of an anchor in its piece of text is packed below the upper bits of its hash.
_PLACE_BITS = 24


def _anchor_runs(data: np.ndarray, windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of each run of ``windows`` that share an anchor."""
    piece = length // 2
    least = kernels.window_hashes(data, piece, seed=3).view(np.int64)
    least &= -(1 << _PLACE_BITS)
    least |= np.arange(len(least))
    size, span = 1, length - piece + 1
    while size < span:
        step = min(size, span - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    anchor = least[windows] & ((1 << _PLACE_BITS) - 1)
    changed = np.ones(len(windows), bool)
    changed[1:] = (anchor[1:] != anchor[:-1]) | (windows[1:] != windows[:-1] + 1)
    first = np.flatnonzero(changed)
    return windows[first], np.diff(np.append(first, len(windows))), anchor[first]


def _digests(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int, size: int) -> np.ndarray:
    view, stops = memoryview(data), (starts + sizes).tolist()
    digests = b"".join([blake2b(view[a:b], digest_size=size).digest() for a, b in zip(starts.tolist(), stops, strict=True)])
    return np.frombuffer(digests, np.int64)


def _anchor_suffixes(docs: DataFrame, length: int) -> DataFrame:
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = kernels.utf8(batch.column("text"))
            document = batch.column("document").to_numpy()
            for low, windows in kernels.window_slabs(offsets, length):
                text = data[low : low + int(windows[-1]) + length]
                first, count, anchor = _anchor_runs(text, windows, length)
                body = _digests(text, first, count + length - 1, 16)
                owner = np.searchsorted(offsets, first + low, side="right") - 1
                columns = [_digests(text, anchor, length // 2, 8), body[::2], body[1::2], document[owner], first + low - offsets[owner], count]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "body_a", "body_b", "document", "start", "windows"])

    return docs.mapInArrow(suffixes, "anchor long, body_a long, body_b long, document long, start long, windows long")


def _window_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """A suffix for every window of the runs ``(start, windows)`` listed in ``runs``."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = kernels.utf8(batch.column("text"))
            runs = batch.column("runs")
            owner = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
            start, windows = (runs.flatten().field(f).to_numpy() for f in ("start", "windows"))
            pieces = np.concatenate([[0], np.cumsum(windows + length - 1)])
            document = batch.column("document").to_numpy()
            for first, last in kernels.slabs(pieces):
                begins = offsets[owner[first:last]] + start[first:last]
                sizes = windows[first:last] + length - 1
                text = np.concatenate([data[a:b] for a, b in zip(begins.tolist(), (begins + sizes).tolist(), strict=True)])
                within = np.arange(int(windows[first:last].sum())) - np.repeat(np.cumsum(windows[first:last]) - windows[first:last], windows[first:last])
                at = np.repeat(pieces[first:last] - pieces[first], windows[first:last]) + within
                tokens = [kernels.window_hashes(text, length, seed)[at].view(np.int64) for seed in (4, 5)]
                columns = [*tokens, np.repeat(document[owner[first:last]], windows[first:last]), np.repeat(start[first:last], windows[first:last]) + within]
                yield from pa.Table.from_arrays([pa.array(c) for c in columns], ["token_a", "token_b", "document", "start"]).to_batches(1 << 16)

    return docs.mapInArrow(suffixes, "token_a long, token_b long, document long, start long")


def repeated_spans(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Byte ranges ``(document, spans array<struct<start, stop>>)`` of all repeated strings.

    ``document`` is ``row_key(id, text)``.
    """
    keyed = docs.select(row_key(id, text).alias("document"), F.col(text).alias("text"))
    long_enough = keyed.where(F.octet_length("text") >= length)
    if not 16 <= length <= 8000:
        raise ValueError("length must lie between 16 and 8000")
    packed = F.col("start") * (1 << 12) + F.col("windows")
    suffixes = _anchor_suffixes(long_enough, length).withColumn("run", packed)
    sorted_runs = staged(neighbours(suffixes, ["anchor", "body_a", "body_b", "document", "run"]).select(
        "document",
        F.shiftright("run", 12).alias("start"),
        F.col("run").bitwiseAND((1 << 12) - 1).alias("windows"),
        ((F.col("before") >= 3) | (F.col("after") >= 3)).alias("repeated"),
        (F.col("before").between(1, 2) | F.col("after").between(1, 2)).alias("border"),
    ))
    partly = (staged(
        sorted_runs.where("border").groupBy("document")
        .agg(F.collect_set(F.struct("start", "windows")).alias("runs")))
    )
    windows = neighbours(
        _window_suffixes(join_counted(long_enough, partly, "document", weight="size(runs)"), length), ["token_a", "token_b", "document", "start"]
    )
    found = sorted_runs.where("repeated").select("document", "start", (F.col("start") + F.col("windows") + length - 1).alias("stop"))
    found = found.union(
        windows.where("before >= 2 or after >= 2").select("document", "start", F.col("start") + length)
    )
    return found.groupBy("document").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def remove_repeated_strings(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """All documents with what is left of their bytes after repeated strings are cut out.

    Adds ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` to the
    columns of ``docs``. Texts shorter than ``length`` bytes, empty and null texts
    stay as they are. Repeated rows count as separate documents, so a long
    text that comes twice is removed from both.
    """
    return cut_spans(docs, repeated_spans(docs, id, text, length), id, text)


def without_repeated_strings(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """``docs`` with repeated strings cut out of their texts; documents of which nothing is left go.

    Characters that a cut goes through are dropped. The columns stay the same.
    """
    return cut_texts(docs, repeated_spans(docs, id, text, length), id, text)
