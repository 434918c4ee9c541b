"""Cutting byte ranges out of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharelens.llm import kernels
from sharelens.llm.rows import join_counted, row_key, staged

CUT = T.StructType().add("kept", T.BinaryType()).add("n_bytes", T.LongType()).add("n_removed", T.LongType()).add("n_spans", T.LongType())
SPANS = T.ArrayType(T.StructType().add("start", T.LongType()).add("stop", T.LongType()))


def _left(raw: np.ndarray, ranges: pa.ListScalar) -> tuple[np.ndarray, int]:
    """The bytes outside ``ranges``, and the number of runs cut out."""
    depth = np.zeros(len(raw) + 1, np.int64)
    np.add.at(depth, ranges.values.field("start").to_numpy(), 1)
    np.add.at(depth, ranges.values.field("stop").to_numpy(), -1)
    gone = np.cumsum(depth[:-1]) > 0
    return raw[~gone], np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)


@F.arrow_udf(CUT)
def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = kernels.utf8(text)
    kept, runs = [], np.zeros(len(text), np.int64)
    for i, ranges in enumerate(spans):
        raw = data[offsets[i] : offsets[i + 1]]
        if ranges.is_valid and len(ranges):
            raw, runs[i] = _left(raw, ranges)
        kept.append(raw.tobytes())
    sizes = np.diff(offsets)
    removed = sizes - np.array([len(k) for k in kept], np.int64)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(sizes), pa.array(removed), pa.array(runs)], ["kept", "n_bytes", "n_removed", "n_spans"]
    )


def _cut_text(text: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of texts with spans; null if nothing is."""
    data, offsets = kernels.utf8(text)
    kept = [_left(data[offsets[i] : offsets[i + 1]], ranges)[0].tobytes().decode("utf-8", "ignore") if ranges.is_valid else None for i, ranges in enumerate(spans)]
    return pa.array([k or None for k in kept], pa.string())


# Marked as nondeterministic so that a filter on the result does not call it again.
cut_text = F.arrow_udf(_cut_text, T.StringType()).asNondeterministic()


@F.arrow_udf(SPANS)
def merged(spans: pa.Array) -> pa.Array:
    """The same ranges with those that touch or overlap made one."""
    out = []
    for ranges in spans:
        start, stop = (ranges.values.field(f).to_numpy() for f in ("start", "stop"))
        order = np.argsort(start, kind="stable")
        start, reach = start[order], np.maximum.accumulate(stop[order])
        new = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
        ends = reach[np.append(new[1:] - 1, len(start) - 1)]
        out.append([{"start": a, "stop": b} for a, b in zip(start[new].tolist(), ends.tolist(), strict=True)])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))


def _with_spans(docs: DataFrame, spans: DataFrame, id: str, text: str) -> DataFrame:
    """``docs`` with ``_spans``, merged; null where a document has none."""
    keyed = docs.withColumn("_document", row_key(id, text))
    spans = staged(spans.select(F.col("document").alias("_document"), merged("spans").alias("_spans")))
    return join_counted(keyed, spans, "_document", "left", weight="size(_spans)")


def cut_spans(docs: DataFrame, spans: DataFrame, id: str, text: str) -> DataFrame:
    """``docs`` with ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``spans`` has ``document`` (``row_key(id, text)``) and ``spans``, an array of byte
    ranges that may overlap. Columns of ``docs`` with a name of the result give way to it.
    """
    names = ["kept", "n_bytes", "n_removed", "n_spans"]
    own = [c for c in docs.columns if c not in names]
    cut = _with_spans(docs.select(*own), spans, id, text).withColumn("_cut", _cut(F.col(text), F.col("_spans")))
    return cut.select(*own, *[F.col(f"_cut.{n}").alias(n) for n in names])


def cut_texts(docs: DataFrame, spans: DataFrame, id: str, text: str) -> DataFrame:
    """``docs`` without the ``spans`` of their texts; documents of which nothing is left go."""
    cut = _with_spans(docs, spans, id, text).withColumn("_left", cut_text(F.col(text), F.col("_spans"))).where("_spans is null or _left is not null")
    return cut.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(F.col("_left"))).select(*docs.columns)
