"""Finding benchmark passages in training documents.

Word n-grams of the benchmark lead from a document to the items it may hold; a
Smith-Waterman alignment of words then scores how much of an item the document
repeats in order, so edited and paraphrased copies count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm import kernels
from sharelens.llm.rows import join_counted, plain_words, row_key, staged

#: Benchmark words that one pass over the documents looks for; a larger benchmark takes more passes.
PASS_WORDS = 1_000_000


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = kernels.utf8(batch.column("words"))
        words, bounds = kernels.word_hashes(data[offsets[0] : offsets[-1]], offsets - offsets[0])
        column = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(words.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("item"), column], ["item", "item_words"])


def _find(items: pa.Table, n: int, min_score: float):
    """Scores of the passages of documents that share n-grams with an item."""
    words = items.column("item_words").combine_chunks()
    item_bounds = np.concatenate([[0], np.cumsum(words.value_lengths())]).astype(np.int64)
    item_words = words.flatten().to_numpy().view(np.uint64)
    seeds, seed_bounds = kernels.shingle_hashes(item_words, item_bounds, n)
    owner = np.repeat(np.arange(len(items)), np.diff(seed_bounds))
    place = np.arange(len(seeds)) - seed_bounds[owner]
    order = np.lexsort((place, owner, seeds))
    seeds, owner, place = seeds[order], owner[order], place[order]
    # Of an n-gram that an item repeats, the first and the last place tell where copies can begin.
    new = np.append(True, (seeds[1:] != seeds[:-1]) | (owner[1:] != owner[:-1]))[: len(seeds)]
    ends = np.append(new[1:], True)[: len(seeds)]
    seeds, owner, first_place, last_place = seeds[new], owner[new].tolist(), place[new].tolist(), place[ends].tolist()
    names = items.column("item").to_numpy()
    known = np.zeros(1 << 22, bool)
    known[seeds >> np.uint64(42)] = True

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = kernels.utf8(batch.column("words"))
            document = batch.column("document").to_numpy()
            out: list[tuple] = []
            for first, last in kernels.slabs(offsets):
                part = offsets[first : last + 1]
                text, bounds = kernels.word_hashes(data[part[0] : part[-1]], part - part[0])
                grams, gram_bounds = kernels.shingle_hashes(text, bounds, n)
                maybe = np.flatnonzero(known[grams >> np.uint64(42)])
                low, high = (np.searchsorted(seeds, grams[maybe], side) for side in ("left", "right"))
                # The passage that is open for each document and item: its last hit, and where a copy may begin.
                passages: dict[tuple[int, int], tuple[int, int, int]] = {}

                def scored(i: int, item: int, low: int, high: int) -> Iterator[tuple]:
                    wanted = item_words[item_bounds[item] : item_bounds[item + 1]]
                    room = int((1 - min_score) * len(wanted))  # more words put in or left out cost too much
                    a, b = max(0, low - room) + bounds[i], min(bounds[i + 1], high + len(wanted) + room + bounds[i])
                    if (score := best_alignment(text[a:b], wanted, min_score)) >= min_score:
                        yield document[first + i], names[item], score

                hit = high > low
                where = np.searchsorted(gram_bounds, maybe[hit], side="right") - 1
                for i, at, a, b in zip(where.tolist(), (maybe[hit] - gram_bounds[where]).tolist(), low[hit].tolist(), high[hit].tolist(), strict=True):
                    for k in range(a, b):
                        item, begin, end = owner[k], at - last_place[k], at - first_place[k]
                        last_hit, least, most = passages.get((i, item), (at, begin, end))
                        # Hits further apart than two lengths of the item are separate copies.
                        if at - last_hit > 2 * (item_bounds[item + 1] - item_bounds[item]):
                            out += scored(i, item, least, most)
                            least, most = begin, end
                        passages[i, item] = at, min(least, begin), max(most, end)
                for (i, item), (_, least, most) in passages.items():
                    out += scored(i, item, least, most)
            if out:
                columns = [pa.array(c) for c in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["document", "item", "score"])

    return find


def best_alignment(passage: np.ndarray, item: np.ndarray, min_score: float) -> float:
    """The best ``align`` score of an item anywhere in a passage of any length, if it can reach ``min_score``.

    A copy that scores above 0 is shorter than two lengths of the item, so long passages are
    aligned in pieces that overlap by as much.
    """
    overlap = 2 * len(item)
    step, best = max(4096, overlap), 0.0
    for start in range(0, max(1, len(passage) - overlap), step):
        piece = passage[start : start + step + overlap]
        # No alignment scores more than the item's words that the piece has at all.
        if np.isin(item, piece).sum() >= min_score * len(item):
            best = max(best, align(piece, item))
    return best


def align(passage: np.ndarray, item: np.ndarray) -> float:
    """Smith-Waterman score of two word sequences over the item's length: 1 a match, -1 a change or gap."""
    places = np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        step = np.maximum(row - 1, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(step + places) - places
        best = max(best, int(row.max()))
    return best / max(len(item), 1)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id",
                    item_text: str = "text", n: int = 5, min_score: float = 0.5) -> DataFrame:
    """``(id, document, item, score)`` of every document and benchmark item it holds a copy of.

    ``score`` is the share of the item's words that an alignment finds in the
    document, less changes and gaps; pairs below ``min_score`` are left out.
    Every passage that shares ``n`` consecutive words with an item is compared with it,
    however many documents hold the same words. Null and empty texts match nothing; an item
    of fewer than ``n`` words only matches texts that consist of it. Rows with equal id and
    text are one document. Long texts are aligned piece by piece; other columns are ignored.
    """
    items = benchmark.select(F.xxhash64(item, item_text).alias("item"), F.col(item).alias("_item"), plain_words(item_text).alias("words"))
    named = staged(items.where("words <> ''").dropDuplicates(["item"]))
    hashed = staged(named.select("item", "words").mapInArrow(_items, "item long, item_words array<long>"))
    total = hashed.agg(F.sum(F.size("item_words"))).first()[0] or 0
    passes = total // PASS_WORDS + 1
    keyed = docs.select(row_key(id, text).alias("document"), plain_words(text).alias("words")).where("words <> ''")
    found = []
    for k in range(passes):
        block = hashed.where(F.pmod("item", F.lit(passes)) == k).toArrow()
        found.append(keyed.mapInArrow(_find(block, n, min_score), "document long, item long, score double"))
    scored = staged(
        reduce(DataFrame.union, found).groupBy("document", "item").agg(F.max("score").alias("score"))
        .join(named.select("item", F.col("_item").alias(item)), "item").select("document", item, "score")
    )
    ids = docs.select(F.col(id), row_key(id, text).alias("document"))
    return join_counted(ids, scored, "document").select(id, "document", item, "score").distinct()


def without_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    leaks = staged(benchmark_leaks(docs, benchmark, id, text, **options).select(F.col("document").alias("_leak")).distinct())
    return join_counted(docs, leaks, row_key(id, text) == leaks["_leak"], "left_anti")
