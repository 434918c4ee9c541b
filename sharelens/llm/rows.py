"""Spark building blocks shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharelens.llm import kernels
from sharelens.session import shared_dir

#: A side of a join is broadcast up to this many rows or array items, counted first; above it both sides are shuffled.
BROADCAST_ROWS = 200_000
#: Size of the key filter of a shuffled join; 2^27 bits are 16 MB.
FILTER_BITS = 1 << 27


def staged(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder of ``spark.checkpoint.dir`` and read it back.

    This cuts lineage: an executor that is lost costs no more than reading files again.
    The files stay until the folder is cleared.
    """
    path = shared_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str | Column) -> Column:
    """A 64-bit key of a whole text; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def row_key(id: str, text: str) -> Column:
    """A 64-bit key of a document: rows with equal id and text are one document."""
    return F.xxhash64(F.col(id), F.coalesce(F.col(text), F.lit("")))


def plain_words(text: str | Column) -> Column:
    """Lower-cased runs of letters and digits, separated by single spaces."""
    text = F.col(text) if isinstance(text, str) else text
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))


def split_by_keys(left: DataFrame, right: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``left`` whose ``key`` may occur in ``right``, and rows whose key surely does not.

    The keys of ``right`` set bits in a table of ``FILTER_BITS``, so what is broadcast
    never exceeds 16 MB. The more keys, the more rows may match by chance; none is missed.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bits = right.select(place.alias("_place")).groupBy(F.expr("_place div 32768").alias("_page")).agg(
        F.bitmap_construct_agg(F.expr("_place % 32768")).alias("_bits")
    )
    bits = F.broadcast(staged(bits))
    placed = left.withColumn("_place", place)
    met = F.expr(
        "_place div 32768 = _page and "
        "shiftright(cast(conv(hex(substring(_bits, cast(_place % 32768 div 8 + 1 as int), 1)), 16, 10) as int),"
        " cast(_place % 8 as int)) % 2 = 1"
    )
    return placed.join(bits, met, "left_semi").drop("_place"), placed.join(bits, met, "left_anti").drop("_place")


def join_counted(left: DataFrame, right: DataFrame, on, how: str = "inner", weight: str = "1", limit: int = BROADCAST_ROWS) -> DataFrame:
    """Join a staged table, broadcasting it only if it is small.

    ``weight`` is an SQL expression for the size of a row, such as that of an array in it; the
    sum over all rows must not exceed ``limit``. Above it, an inner or left join on one
    column shuffles only those rows of ``left`` that may have a partner.
    """
    if (right.agg(F.sum(F.expr(weight))).first()[0] or 0) <= limit:
        return left.join(F.broadcast(right), on, how)
    if not isinstance(on, str) or how not in ("inner", "left"):
        return left.join(right, on, how)
    partnered, alone = split_by_keys(left, right, on)
    joined = partnered.join(right, on, how)
    return joined if how == "inner" else joined.unionByName(alone, allowMissingColumns=True)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal ``keys`` is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for key in keys:
            column = batch.column(key).to_numpy(zero_copy_only=False)
            changed[1:] |= column[1:] != column[:-1]
            if held:
                changed[0] |= column[0] != held[-1].column(key)[-1].as_py()
        borders = np.flatnonzero(changed)
        if len(borders):
            cut = int(borders[-1])
            done = [*held, batch.slice(0, cut)] if cut else held
            if done:
                yield pa.Table.from_batches(done)
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def neighbours(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort rows by several ``long`` columns and compare each with the rows beside it.

    Returns the rows that share their first key with a neighbour, with
    ``before`` and ``after``: how many leading keys they share with the row
    before and after them. Spark samples splitters of the whole key and deals
    the rows out by range, so that a value held by a third of all rows fills
    several buckets. Each bucket is sorted by multikey quicksort; its first and
    last row are compared with those of the buckets beside it.
    """
    keys = list(keys)
    schema = ", ".join([*(f"{k} long" for k in keys), "before int", "after int", "bucket int", "head boolean", "tail boolean"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        columns = [table.column(k).to_numpy() for k in keys]
        order = kernels.multikey_order(columns)
        columns = [c[order] for c in columns]
        shared = kernels.shared_prefix(columns)
        before, after = np.concatenate([[0], shared]), np.concatenate([shared, [0]])
        head, tail = np.zeros(len(order), bool), np.zeros(len(order), bool)
        head[0] = tail[-1] = True
        kept = np.flatnonzero((before > 0) | (after > 0) | head | tail)
        out = [pa.array(c[kept]) for c in columns]
        out += [pa.array(x[kept].astype(np.int32)) for x in (before, after)]
        out += [pa.array(np.full(len(kept), TaskContext.get().partitionId(), np.int32)), pa.array(head[kept]), pa.array(tail[kept])]
        names = [*keys, "before", "after", "bucket", "head", "tail"]
        yield from pa.Table.from_arrays(out, names).to_batches(max_chunksize=1 << 16)

    compared = staged(rows.select(*keys).repartitionByRange(*keys).mapInArrow(compare, schema))
    # Two rows a bucket at most, so one task is enough for them.
    beside = Window.orderBy("bucket", F.col("tail").cast("int"))

    def shared_with(row: Callable[[Column], Column]) -> Column:
        count = F.lit(0)
        for k in reversed(keys):
            count = F.when(F.col(k) == row(F.col(k)), count + 1).otherwise(0)
        return count

    borders = (
        compared.where("head or tail")
        .withColumn("across_before", shared_with(lambda c: F.lag(c).over(beside)))
        .withColumn("across_after", shared_with(lambda c: F.lead(c).over(beside)))
        .withColumn("before", F.when(F.col("head"), F.col("across_before")).otherwise(F.col("before")))
        .withColumn("after", F.when(F.col("tail"), F.col("across_after")).otherwise(F.col("after")))
    )
    columns = [*keys, "before", "after"]
    return (
        compared.where("not head and not tail").select(*columns)
        .unionByName(borders.select(*columns))
        .where("before > 0 or after > 0")
    )


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges (a long, b long)`` as ``(node, component)``.

    Each round gives a node the least label around it and then that label's own
    label, so that long chains halve. ``component`` is the least node reached.
    """
    both = staged(edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).distinct())
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("component")
    ))
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        nearer = staged(labels.join(around, labels["node"] == around["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next")
        ))
        hop = nearer.select(F.col("node").alias("next"), F.col("next").alias("hop"))
        moved = staged(nearer.join(hop, "next").select("node", "old", F.least("next", "hop").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels


def labelled_sample(docs: DataFrame, id: str, label: str, per_label: int) -> DataFrame:
    """All rows of labels with up to ``per_label`` ids, and about ``per_label`` of every other label.

    Ids are chosen by a hash, the same on every run: those below the share of the label's ids
    that is wanted. The choice reads ids and labels only; texts are fetched for chosen rows.
    """
    known = docs.select(id, label).where(F.col(label).isNotNull() & F.col(id).isNotNull()).distinct()
    sizes = staged(known.groupBy(label).agg(F.count("*").alias("_ids")))
    place = F.pmod(F.xxhash64(id), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = staged(join_counted(known, sizes, label).where(place * F.col("_ids") < per_label).select(id, label))
    return join_counted(docs, chosen, [id, label])
