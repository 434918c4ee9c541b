"""Spelling variants: each word is tied to the common word that it is probably a slip of.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Near words are found with an index of variable-length grams:

1. The gram dictionary holds the frequent grams of all words. A gram that starts at
   some place of a word is extended until it is no longer frequent, or half as long as the
   word, so that the lists of the index stay short.
2. Where a gram ends depends on its own characters alone. An edit therefore affects only
   the grams that it falls into, and of two grams that do not overlap at most one.
   A word looks up the two such grams with the shortest lists; merged, these two
   lists hold every near word.
3. The pairs that meet in a list are verified by their edit distance.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.rows import staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORTEST, LONGEST = 3, 8
#: The dictionary holds fewer grams than this, however many words there are.
DICTIONARY = 1 << 15
#: Lists of the index above this length are cut into parts.
PART = 4096


def grams(word: str, size: int, frequent: dict[str, int]) -> Iterator[tuple[int, str]]:
    """Place and text of the grams of ``word``; ``size`` is the length of the shorter word of a pair."""
    most = min(size // 2, LONGEST)
    for start in range(len(word) - SHORTEST + 1):
        for stop in range(start + SHORTEST, min(start + most, len(word)) + 1):
            gram = word[start:stop]
            if stop - start == most or gram not in frequent:
                yield start, gram
                break


def cover(word: str, frequent: dict[str, int]) -> tuple[tuple[int, str], tuple[int, str]]:
    """The two grams without common characters whose lists are shortest."""
    found = [(frequent.get(g, 0), -len(g), start, g) for start, g in grams(word, len(word), frequent)]
    pairs = ((a[0] + b[0], a[1] + b[1], a[2:], b[2:]) for a in found for b in found if a[2] - a[1] <= b[2])
    return min(pairs)[2:]


def _frequent_grams(words: DataFrame) -> dict[str, int]:
    most = F.least(F.floor(F.length("word") / 2), F.lit(LONGEST)).cast("int")
    sizes = words.select("word", F.explode(F.sequence(F.lit(SHORTEST), most)).alias("size"))
    starts = F.sequence(F.lit(1), F.length("word") - F.col("size") + 1)
    total = sizes.agg(F.sum(F.length("word") - F.col("size") + 1)).first()[0] or 0
    counted = sizes.select("word", "size", F.explode(starts).alias("start")).groupBy(F.expr("substring(word, start, size)").alias("gram")).count()
    return {r["gram"]: r["count"] for r in counted.where(F.col("count") > total / DICTIONARY).collect()}


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``(word, near, near_n)`` of near words, in both directions, from ``words (word, n)``.

    Words are distinct and have at least ``2 * SHORTEST`` characters.
    """
    words = words.select("word", "n")
    frequent = words.sparkSession.sparkContext.broadcast(_frequent_grams(words))
    names = ["word", "n", "longer", "place", "gram", "part"]
    schema = "word string, n long, longer boolean, place int, gram string, part int"

    def parts(gram: str) -> int:
        return 1 + frequent.value.get(gram, 0) // PART

    def listed(word: str) -> Iterator[tuple]:
        for longer in (False, True):
            for start, gram in grams(word, len(word) - longer, frequent.value):
                yield longer, (len(word) - longer) << 16 | start, gram, crc32(word.encode()) % parts(gram)

    def looked_up(word: str) -> Iterator[tuple]:
        for start, gram in cover(word, frequent.value):
            for part in range(parts(gram)):
                yield False, len(word) << 16 | start, gram, part
                # In a longer word the gram stands where it was, or one further.
                yield True, len(word) << 16 | start, gram, part
                yield True, len(word) << 16 | start + 1, gram, part

    def rows_of(entries):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in range(0, batch.num_rows, 2048):
                    some = batch.slice(piece, 2048)
                    pairs = zip(some.column("word").to_pylist(), some.column("n").to_pylist(), strict=True)
                    out = [(word, n, *entry) for word, n in pairs for entry in entries(word)]
                    if out:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names).cast(ARROW)

        return words.mapInArrow(rows, schema).withColumn("key", F.xxhash64("longer", "place", "gram", "part"))

    index = rows_of(listed).select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    queries = rows_of(looked_up).select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    met = queries.join(index, (queries["key"] == index["key"]) & once & (F.levenshtein("a", "b", 1) == 1))
    both = F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    ))
    return met.select(both.alias("pair")).select("pair.*").repartition("word").distinct()


ARROW = pa.schema([("word", pa.string()), ("n", pa.int64()), ("longer", pa.bool_()), ("place", pa.int32()), ("gram", pa.string()), ("part", pa.int32())])


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of each word lead. Each round doubles the steps taken."""
    roots = staged(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = staged(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(tokens: DataFrame, word: str = "word", min_chars: int = 6, min_count: int = 5, ratio: float = 5) -> DataFrame:
    """Group the spellings of ``tokens``, which has a row for each occurrence of a word.

    Words of at least ``min_chars`` characters and ``min_count`` occurrences (``n``) are
    compared. The ``form`` of a word is the near word with the largest ``n`` (the first in
    code-point order on a tie) if that is at least ``ratio`` times its own; ``root`` is where
    forms lead in the end, the word itself if it has none.

    Returns ``word, form, root, n, n_near, form_n``. Null and short words are left out, other
    columns ignored; an empty table gives no rows. A word of any length is compared whole.
    """
    if min_chars < 2 * SHORTEST or ratio <= 1:
        raise ValueError(f"min_chars must be at least {2 * SHORTEST} and ratio above 1")
    kept = tokens.select(F.col(word).alias("word")).where(F.length("word") >= min_chars)
    words = staged(kept.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= F.lit(ratio) * F.col("n")
    formed = staged(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    ))
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
