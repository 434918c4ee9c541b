"""Similarity join of documents by the Jaccard index of their word n-grams.

Texts meet if their MinHash signatures agree in one of the bands. Each
meeting pair is then compared value by value, and dropped as soon as the
posterior probability of reaching the threshold falls below a tolerance. What
remains is verified on the whole n-gram sets. Pairs are never written out:
blocks of texts are compared inside tasks, which return the number of links of
each text and a spanning forest of the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm import kernels
from sharelens.llm.rows import components, join_counted, plain_words, staged, text_key, whole_groups

#: 32 bands of 4 values: a pair at similarity 0.8 meets in none of them once in 20 million.
BANDS, BAND_VALUES = 32, 4
#: Texts of a band, and n-grams of a cluster, that one block holds.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 500_000


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """128 MinHash values of 16 bits for each set; sets must not be empty."""
    narrow = (shingles >> np.uint64(32)).astype(np.uint32)
    factors = kernels.random_words(BANDS * BAND_VALUES, 7, np.uint32) | np.uint32(1)
    shifts = kernels.random_words(BANDS * BAND_VALUES, 8, np.uint32)
    out = np.empty((len(bounds) - 1, BANDS * BAND_VALUES), np.uint16)
    for k, (factor, shift) in enumerate(zip(factors, shifts, strict=True)):
        least = np.minimum.reduceat((narrow ^ shift) * factor, bounds[:-1])
        out[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def least_matches(threshold: float, tolerance: float, step: int = 16) -> list[tuple[int, int]]:
    """``(compared, matches)``: with fewer matches a pair is dropped.

    With a uniform prior, the similarity after ``m`` matches of ``n`` values reaches the
    threshold with the probability that ``n + 1`` draws at the threshold hit ``m`` times at most.
    """
    rules = []
    for n in range(step, BANDS * BAND_VALUES + 1, step):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        rules.append((n, m))
    return rules


def _roots(parent: dict, a: int) -> int:
    while parent.setdefault(a, a) != a:
        parent[a] = a = parent[parent[a]]
    return a


def _link(parent: dict, keys: np.ndarray, a: int, b: int) -> None:
    """Join two trees under the root with the lesser key, so that other tiles name the same root."""
    a, b = _roots(parent, a), _roots(parent, b)
    if a != b:
        a, b = (a, b) if keys[a] < keys[b] else (b, a)
        parent[b] = a


def _forest(parent: dict, keys: np.ndarray) -> list[tuple[int, int]]:
    return [(keys[_roots(parent, i)], keys[i]) for i in parent if parent[i] != i]


def _still_likely(values: np.ndarray, i: int, others: np.ndarray, rules: list[tuple[int, int]]) -> np.ndarray:
    matches, done = np.zeros(len(others), np.int64), 0
    for compared, least in rules:
        matches += (values[others, done:compared] == values[i, done:compared]).sum(1)
        alive = matches >= least
        others, matches, done = others[alive], matches[alive], compared
        if not len(others):
            break
    return others


def _blocks(rows: DataFrame, count: str, key: str) -> DataFrame:
    """Deal groups of ``count`` blocks out so that every two blocks meet in one tile ``(low, high)``."""
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(key), F.col(count)).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col(count).cast("int") - 1))
    return dealt.withColumn("other", other).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )


def _sign(n: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = kernels.utf8(batch.column("words"))
            keys = batch.column("text_key").to_numpy()
            for first, last in kernels.slabs(offsets):
                part = offsets[first : last + 1]
                words, bounds = kernels.word_hashes(data[part[0] : part[-1]], part - part[0])
                shingles, bounds = kernels.shingle_hashes(words, bounds, n)
                full = np.flatnonzero(np.diff(bounds))
                if len(full):
                    values = signatures(shingles, np.append(bounds[full], bounds[-1]))
                    signs = pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(2 * BANDS * BAND_VALUES), len(full), [None, pa.py_buffer(values.tobytes())]
                    )
                    yield pa.RecordBatch.from_arrays([pa.array(keys[first:last][full]), signs.cast(pa.binary())], ["text_key", "signature"])

    return sign


def _meet(rules: list[tuple[int, int]]):
    """Links between texts of one bucket whose first common band it is, as a spanning forest."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "low", "high"]):
            bucket, low, high, block, band, keys = (
                table.column(c).to_numpy() for c in ("bucket", "low", "high", "block", "band", "text_key")
            )
            values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(len(keys), -1)
            bands = values.view(np.uint64)
            new = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
            edges: list[tuple[int, int]] = []
            for start, stop in zip([0, *new.tolist()], [*new.tolist(), len(keys)], strict=True):
                parent: dict[int, int] = {}
                for i in range(start, stop - 1):
                    others = np.arange(i + 1, stop)
                    if low[start] != high[start]:
                        others = others[block[others] != block[i]]
                    same = bands[others] == bands[i]
                    others = others[same.any(1) & (same.argmax(1) == band[start])]
                    for j in _still_likely(values, i, others, rules).tolist():
                        _link(parent, keys, i, j)
                edges += _forest(parent, keys)
            if edges:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*edges, strict=True)], ["a", "b"])

    return meet


def _sets(n: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = kernels.utf8(batch.column("words"))
            out = []
            for i in range(batch.num_rows):
                text = data[offsets[i] : offsets[i + 1]]
                words, bounds = kernels.word_hashes(text, np.array([0, len(text)]))
                out.append(np.unique(kernels.shingle_hashes(words, bounds, n)[0]).view(np.int64))
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in out])]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(out) if out else np.empty(0, np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("cluster", "text_key", "copies")), column], ["cluster", "text_key", "copies", "shingles"]
            )

    return sets


def _verify(threshold: float, rules: list[tuple[int, int]]):
    """Exact links of each text of a tile, and a spanning forest of them."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cluster", "low", "high"]):
            cluster, low, high, block, keys, copies = (
                table.column(c).to_numpy() for c in ("cluster", "low", "high", "block", "text_key", "copies")
            )
            column = table.column("shingles").combine_chunks()
            shingles, bounds = column.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(column.value_lengths())])
            new = np.flatnonzero((np.diff(cluster) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
            found: list[tuple[int, int, int]] = []
            for start, stop in zip([0, *new.tolist()], [*new.tolist(), len(keys)], strict=True):
                own, sizes = shingles[bounds[start] : bounds[stop]], np.diff(bounds[start : stop + 1])
                at = bounds[start:stop] - bounds[start]
                values = signatures(own, np.append(at, len(own)))
                _, number = np.unique(own, return_inverse=True)
                marked = np.zeros(len(number) + 1, np.uint8)
                links, parent = np.zeros(stop - start, np.int64), {}
                for i in range(stop - start - 1):
                    others = np.arange(i + 1, stop - start)
                    others = others[keys[start + others] != keys[start + i]]
                    if low[start] != high[start]:
                        others = others[block[start + others] != block[start + i]]
                    others = _still_likely(values, i, others, rules)
                    if not len(others):
                        continue
                    marked[number[at[i] : at[i] + sizes[i]]] = 1
                    if len(others) > 16:
                        common = np.add.reduceat(marked[number], at, dtype=np.int64)[others]
                    else:
                        common = np.array([np.count_nonzero(marked[number[at[j] : at[j] + sizes[j]]]) for j in others.tolist()])
                    marked[number[at[i] : at[i] + sizes[i]]] = 0
                    others = others[common >= threshold * (sizes[i] + sizes[others] - common) - 1e-9]
                    links[i] += copies[start + others].sum()
                    links[others] += copies[start + i]
                    for j in others.tolist():
                        _link(parent, keys[start:stop], i, j)
                found += [(a, b, 0) for a, b in _forest(parent, keys[start:stop])]
                found += [(keys[start + i], keys[start + i], int(links[i])) for i in np.flatnonzero(links).tolist()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["a", "b", "links"])

    return verify


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", n: int = 5,
                      threshold: float = 0.8, tolerance: float = 1e-9) -> DataFrame:
    """``(id, class_id, links)`` for every document.

    ``links`` is the number of other documents with the same text or a Jaccard index of at least
    ``threshold`` between the sets of ``n`` consecutive words. ``class_id`` is the least id of all
    documents that links connect. Words are runs of letters and digits in lower
    case; a text with fewer than ``n`` has one n-gram, and a text without any is like its
    exact copies only. Null counts as an empty text. A null id stays null and
    never names a class while the class has another one. Repeated rows are documents of their own.
    """
    rules = least_matches(threshold, tolerance)
    keyed = docs.select(F.col(id), text_key(text).alias("text_key"))
    texts = staged(keyed.groupBy("text_key").agg(F.count("*").alias("copies"), F.min(id).alias("first")))
    words = docs.select(F.col(id), text_key(text).alias("text_key"), F.col(text).alias("text"))

    signed = (staged(
        words.select("text_key", plain_words("text").alias("words")).where("words <> ''")
        .mapInArrow(_sign(n), "text_key long, signature binary")
        .groupBy("text_key").agg(F.max("signature").alias("signature")))
    )
    values = [F.substring("signature", 1 + 2 * BAND_VALUES * b, 2 * BAND_VALUES) for b in range(BANDS)]
    bands = signed.select("text_key", F.posexplode(F.array(*values)).alias("band", "value")).select(
        "text_key", "band", F.xxhash64("band", "value").alias("bucket")
    )
    shared = staged(bands.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1").withColumn(
        "blocks", F.ceil(F.col("texts") / BLOCK_TEXTS)
    ))
    met = staged(join_counted(bands, shared, "bucket"))
    tiles = _blocks(met.join(signed, "text_key"), "blocks", "text_key")
    likely = (
        tiles.select("bucket", "low", "high", "block", "band", "text_key", "signature")
        .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
        .mapInArrow(_meet(rules), "a long, b long")
    )
    clusters = components(likely)

    members = staged(clusters.join(texts, clusters["node"] == texts["text_key"]).select(
        F.col("component").alias("cluster"), "text_key", "copies", F.col("first").alias(id)
    ))
    on = [words["text_key"] == members["text_key"], words[id].eqNullSafe(members[id])]
    sets = (staged(
        join_counted(words, members, reduce(lambda a, b: a & b, on))
        .select(members["cluster"], members["text_key"], members["copies"], plain_words(words["text"]).alias("words"))
        .mapInArrow(_sets(n), "cluster long, text_key long, copies long, shingles array<long>")
        .dropDuplicates(["text_key"]))
    )
    sizes = sets.groupBy("cluster").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).alias("blocks"))
    verified = (staged(
        _blocks(sets.join(sizes, "cluster"), "blocks", "text_key")
        .select("cluster", "low", "high", "block", "text_key", "copies", "shingles")
        .repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
        .mapInArrow(_verify(threshold, rules), "a long, b long, links long"))
    )
    linked = verified.groupBy(F.col("a").alias("text_key")).agg(F.sum("links").alias("others"))
    classes = components(verified.where("a <> b").select("a", "b"))
    first = (
        classes.join(texts, classes["node"] == texts["text_key"])
        .groupBy("component").agg(F.min("first").alias("class_id"))
    )
    classes = classes.join(first, "component").select(F.col("node").alias("text_key"), "class_id")
    told = staged(texts.join(linked, "text_key", "left").join(classes, "text_key", "left").select(
        "text_key",
        F.coalesce("class_id", "first").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
    ).where("links > 0"))
    return join_counted(keyed, told, "text_key", "left").select(
        id, F.coalesce("class_id", id).alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )


def one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with the document of the least id of each class only.

    Rows that repeat that id with different texts of one class all stay, as do rows with
    a null id that are like no other; a null id that is like others goes.
    """
    classes = similar_documents(docs, id, text, **options).where("links > 0")
    gone = staged(classes.where(F.col(id).isNull() | (F.col(id) != F.col("class_id"))).select(F.col(id).alias("_gone")).distinct())
    return join_counted(docs, gone, docs[id].eqNullSafe(gone["_gone"]), "left_anti")
