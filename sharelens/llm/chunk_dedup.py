"""Removal of repeated passages by content-defined chunking.

A gear rolling hash over the last 32 bytes cuts every document where the hash
meets a condition, so an insertion moves cuts only near itself and the chunks
after it stay the same. Equal chunks are found by digest; all but the first
copy of a repeated passage are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharelens.llm import kernels
from sharelens.llm.rows import neighbours, row_key
from sharelens.llm.spans import cut_spans


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash ``h = 2 h + gear[byte]`` (32 bits) after every byte."""
    h = kernels.random_words(256, 6, np.uint32)[data]
    for size in (1, 2, 4, 8, 16):
        h[size:] += h[:-size] << np.uint32(size)
    return h


def chunk_cuts(data: np.ndarray, bits: int, least: int, most: int) -> list[int]:
    """Borders of the chunks of one text, from 0 to its end.

    A chunk ends where the upper ``bits`` of the hash are 0, once it has ``least``
    bytes; a chunk of ``most`` bytes ends in any case.
    """
    cuts = [0]
    for at in (np.flatnonzero(gear_hashes(data) >> np.uint32(32 - bits) == 0) + 1).tolist():
        while at - cuts[-1] > most:
            cuts.append(cuts[-1] + most)
        if at - cuts[-1] >= least:
            cuts.append(at)
    while len(data) - cuts[-1] > most:
        cuts.append(cuts[-1] + most)
    if cuts[-1] < len(data):
        cuts.append(len(data))
    return cuts


def chunks(docs: DataFrame, bits: int = 5, least: int = 16, most: int = 512) -> DataFrame:
    """Chunks of ``docs (document long, place long, text string)`` with a 128-bit digest each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = kernels.utf8(batch.column("text"))
            document, place = batch.column("document").to_numpy(), batch.column("place").to_numpy()
            for first, last in kernels.slabs(offsets, 1 << 22):
                digests, starts, sizes, counts = [], [], [], []
                for i in range(first, last):
                    text = data[offsets[i] : offsets[i + 1]]
                    cuts, view = chunk_cuts(text, bits, least, most), memoryview(text)
                    digests += [blake2b(view[a:b], digest_size=16).digest() for a, b in zip(cuts, cuts[1:], strict=False)]
                    starts += cuts[:-1]
                    sizes.append(np.diff(cuts))
                    counts.append(len(cuts) - 1)
                if not starts:
                    continue
                digest = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                owner = np.repeat(np.arange(first, last), counts)
                columns = [digest[:, 0], digest[:, 1], place[owner], document[owner], np.array(starts), np.concatenate(sizes)]
                names = ["digest_a", "digest_b", "place", "document", "start", "size"]
                yield from pa.Table.from_arrays([pa.array(c) for c in columns], names).to_batches(1 << 16)

    return docs.mapInArrow(cut, "digest_a long, digest_b long, place long, document long, start long, size long")


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", min_bytes: int = 100) -> DataFrame:
    """All documents without the passages that came before, in them or in others.

    The copy in the document of the lowest id stays (null ids come first). A passage is a
    run of repeated chunks of at least ``min_bytes``; shorter ones, such as common phrases,
    stay. Adds ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.
    Empty and null texts have no chunks. Rows with equal id and text are one
    document and get one result.
    """
    keyed = docs.select(
        row_key(id, text).alias("document"),
        F.coalesce(F.col(id).cast("long"), F.lit(-(2**63))).alias("place"),
        F.col(text).alias("text"),
    ).where(F.octet_length("text") > 0)
    packed = chunks(keyed).withColumn("chunk", F.col("start") * (1 << 12) + F.col("size"))
    copies = neighbours(packed, ["digest_a", "digest_b", "place", "document", "chunk"]).where("before between 2 and 4")
    copies = copies.select(
        "document", F.shiftright("chunk", 12).alias("start"), F.col("chunk").bitwiseAND((1 << 12) - 1).alias("size")
    ).distinct()
    # Chunks that touch make one passage: those share the sum of the sizes before them less their start.
    in_order = Window.partitionBy("document").orderBy("start")
    before = F.coalesce(F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    passages = (
        copies.withColumn("passage", F.col("start") - before).groupBy("document", "passage")
        .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("size")).alias("stop"))
        .where(F.col("stop") - F.col("start") >= min_bytes)
    )
    spans = passages.groupBy("document").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return cut_spans(docs, spans, id, text)
