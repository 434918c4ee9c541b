"""The prefix trie of conversations: which openings they share, and what storing each once would save.

Distinct sequences of turns are sorted and cut into shards by range, so that a very common opening
fills many shards. In a shard, each node is built as the sorted sequences pass by. Totals of
subtrees are then found by time-forward processing: nodes are sorted from the deepest level
up, and each sends its totals to its parent through a priority queue that spills. Nodes
that reach into several shards send theirs on to be summed across shards. A last pass from
the root down tells nodes who their parent is, by the same queue.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharelens.llm.rows import staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Messages of a priority queue that stay in memory.
IN_MEMORY = 1 << 18
#: Ids that are joined to one piece of text before they are hashed in order.
PIECE = 1024

PLACE = "shard int, depth long, place long, parent_place long, owned boolean, key binary, sequence string"
BUILT = PLACE + ", size long, ends long, first long, leaf boolean"
SUMMED = PLACE + ", conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
TOTALS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``most`` of them in memory.

    The rest lies in sorted runs in files of this task, which vanish with it; when an
    executor is lost, the task starts anew.
    """

    def __init__(self, most: int = IN_MEMORY):
        self.most, self.free, self.heap, self.runs = most, 0, [], []

    def push(self, item: tuple) -> None:
        heappush(self.heap, (item, -1))
        self.free += 1
        if self.free > self.most:
            run = TemporaryFile()
            for loose, _ in sorted(entry for entry in self.heap if entry[1] < 0):
                pickle.dump(loose, run)
            run.seek(0)
            self.heap = sorted(entry for entry in self.heap if entry[1] >= 0)
            self.free = 0
            self.runs.append(run)
            self._next(len(self.runs) - 1)

    def _next(self, run: int) -> None:
        try:
            heappush(self.heap, (pickle.load(self.runs[run]), run))
        except EOFError:
            self.runs[run].close()

    def first(self) -> tuple | None:
        return self.heap[0][0] if self.heap else None

    def pop(self) -> tuple:
        item, run = heappop(self.heap)
        if run < 0:
            self.free -= 1
        else:
            self._next(run)
        return item


@dataclass
class _Open:
    """A node whose sequences are still passing by."""

    place: int
    size: int
    ends: int = 0
    first: int | None = None
    sequence: str | None = None
    leaf: bool = True
    inside: bool = False
    owned: bool = True
    key: bytes | None = None


def _prefix_keys(path: list[int]) -> list[bytes]:
    """A digest of every prefix of ``path``, the empty one first."""
    from hashlib import blake2b

    digest = blake2b(digest_size=16)
    keys = [digest.digest()]
    for turn in path:
        digest.update(turn.to_bytes(8, "little", signed=True))
        keys.append(digest.digest())
    return keys


def build_nodes(rows: Iterator[dict]) -> Iterator[tuple]:
    """Nodes of sorted sequences ``(shard, side, path, sizes, n, first, sequence)``, each as its last sequence has passed.

    ``side`` is -1 for the last sequence of the shard before, 1 for the first of the one after, else 0.
    Nodes on those get a ``key``; they are ``owned`` by the first shard that has them.
    """
    opened: list[_Open] = []
    shard, path, count = None, [], 0

    def closed(depth: int) -> Iterator[tuple]:
        while len(opened) > depth:
            node = opened.pop()
            if node.inside:
                parent = opened[-1].place if opened else -1
                yield shard, len(opened), node.place, parent, node.owned, node.key, node.sequence, node.size, node.ends, node.first, node.leaf

    for row in rows:
        if row["shard"] != shard:
            yield from closed(0)
            shard, path, count = row["shard"], [], 0
        common = next((i for i, (a, b) in enumerate(zip(path, row["path"], strict=False)) if a != b), min(len(path), len(row["path"])))
        yield from closed(common + 1)
        path = row["path"]
        while len(opened) <= len(path):
            if opened:
                opened[-1].leaf = False
            opened.append(_Open(count, row["sizes"][len(opened) - 1] if opened else 0))
            count += 1
        if row["side"]:
            for node, key in zip(opened, _prefix_keys(path), strict=True):
                node.key, node.owned = key, node.owned and row["side"] > 0
            continue
        for node in reversed(opened):
            if node.inside:
                break
            node.inside = True
        opened[-1].ends, opened[-1].first, opened[-1].sequence = row["n"], row["first"], row["sequence"]
    yield from closed(0)


def sum_subtrees(rows: Iterator[dict], most: int = IN_MEMORY) -> Iterator[tuple]:
    """Totals of the subtree of each node, from nodes sorted by shard, deepest level and place."""
    queue = SpillingQueue(most)
    for row in rows:
        n, first, children, leaves, saved = row["ends"], row["first"], 0, int(row["leaf"]), 0
        here = (row["shard"], -row["depth"], row["place"])
        while queue.heap and queue.first()[:3] == here:
            *_, child_n, child_first, owned, child_leaves, child_saved = queue.pop()
            n, first = n + child_n, child_first if first is None else min(first, child_first)
            children, leaves, saved = children + owned, leaves + child_leaves, saved + child_saved
        saved += (n - row["owned"]) * row["size"]
        if row["depth"]:
            queue.push((row["shard"], 1 - row["depth"], row["parent_place"], row["place"], n, first, int(row["owned"]), leaves, saved))
        yield *(row[c.split()[0]] for c in PLACE.split(", ")), first, n, children, leaves, saved


def name_parents(rows: Iterator[dict], most: int = IN_MEMORY) -> Iterator[tuple]:
    """Owned nodes with the ``conv_id`` of their parent, from nodes sorted by shard, level from the root and place."""
    queue = SpillingQueue(most)
    for row in rows:
        above = (row["shard"], row["depth"], row["parent_place"])
        while queue.heap and queue.first()[:3] < above:
            queue.pop()
        if row["owned"]:
            yield row["conv_id"], row["depth"], queue.first()[3] if row["depth"] else None, *(row[c] for c in TOTALS), row["sequence"]
        if row["n_children"]:
            queue.push((row["shard"], row["depth"] + 1, row["place"], row["conv_id"]))


def _mapped(df: DataFrame, function: Callable[[Iterator[dict]], Iterator[tuple]], schema: str) -> DataFrame:
    """``df`` with its sorted partitions passed through ``function`` as a stream of rows."""
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}
    arrow = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from itertools import islice

        rows = function(row for batch in batches for piece in range(0, batch.num_rows, 1024) for row in batch.slice(piece, 1024).to_pylist())
        while some := list(islice(rows, 8192)):
            columns = [pa.array(c, t) for c, t in zip(zip(*some, strict=True), arrow.types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return df.mapInArrow(run, schema)


@dataclass
class PrefixTrie:
    """``nodes``: a row for each distinct opening of a conversation, the empty one included.

    ``conv_id`` is the smallest conversation that starts so, ``depth`` its number of turns, ``parent_conv_id``
    the ``conv_id`` of the opening without the last turn. ``n_convs`` counts the conversations,
    ``n_children`` the ways to go on, ``n_leaves`` the openings below that none continues, and ``saved_tokens``
    the bytes that repeat in the subtree. ``sequence`` is set where conversations end.

    ``ends``: ``(conv_id, sequence)`` of every conversation.
    """

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, id: str = "conv_id", position: str = "position", role: str = "role", text: str = "text") -> PrefixTrie:
    """The trie of all conversations in ``turns``, which has a row for each turn.

    Turns are equal if role and text are; a null role or text is empty. A row with a null ``position`` is no turn but
    makes its conversation exist, if only as an empty one. Turns that share a position are ordered by a hash.
    Rows with a null ``id`` are left out, other columns ignored. No rows give no nodes. Texts
    are hashed where they are read: 16 bytes a turn are kept for a conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    turn = F.struct(F.col(position).alias("position"), F.xxhash64(role, text).alias("turn"), F.octet_length(text).cast("long").alias("size"))
    known = turns.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("conv_id"), F.when(F.col(position).isNotNull(), turn).alias("turn"))
    paths = known.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.col("turns.turn").alias("path"), F.col("turns.size").alias("sizes")
    )
    sequence = F.concat(F.hex(F.xxhash64("path")), F.hex(F.xxhash64(F.lit(1), "path")))
    paths = staged(paths.withColumn("sequence", sequence))

    distinct = paths.groupBy("path", "sizes", "sequence").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"))
    ordered = staged(distinct.repartitionByRange("path").withColumn("shard", F.spark_partition_id()))
    sequences = F.struct("path", "sizes")
    by_shard = Window.orderBy("shard")
    # Two rows a shard: the sequences that its neighbours end and begin with.
    ranges = ordered.groupBy("shard").agg(F.min(sequences).alias("low"), F.max(sequences).alias("high"))
    beside = ranges.select("shard", F.lag("high").over(by_shard).alias("before"), F.lead("low").over(by_shard).alias("after"))
    borders = beside.select("shard", F.lit(-1).alias("side"), "before.*").unionByName(beside.select("shard", F.lit(1).alias("side"), "after.*"))
    shards = ordered.withColumn("side", F.lit(0)).unionByName(borders.where("path is not null"), allowMissingColumns=True)
    built = _mapped(shards.repartition("shard").sortWithinPartitions("shard", "path", "side"), build_nodes, BUILT)
    summed = staged(_mapped(built.sortWithinPartitions("shard", F.desc("depth"), "place"), sum_subtrees, SUMMED))

    across = summed.where("key is not null")
    merged = across.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.max("sequence").alias("sequence"), *[F.sum(c).alias(c) for c in TOTALS])
    across = across.drop("conv_id", "sequence", *TOTALS).join(merged, "key")
    whole = summed.where("key is null").unionByName(across)
    nodes = _mapped(
        whole.repartition("shard").sortWithinPartitions("shard", "depth", "place"), name_parents,
        "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, sequence string",
    )
    return PrefixTrie(nodes, paths.select("conv_id", "sequence"))


def _joined_pieces(rows: Iterator[dict]) -> Iterator[tuple]:
    from itertools import batched, groupby

    for sequence, group in groupby(rows, key=lambda row: row["sequence"]):
        for piece in batched((row["conv_id"] for row in group), PIECE):
            yield sequence, piece[0], ",".join(map(str, piece))


def _hashed_pieces(rows: Iterator[dict]) -> Iterator[tuple]:
    from hashlib import sha256
    from itertools import groupby

    for sequence, pieces in groupby(rows, key=lambda row: row["sequence"]):
        digest = sha256(next(pieces)["ids"].encode())
        for piece in pieces:
            digest.update(b"," + piece["ids"].encode())
        yield sequence, digest.hexdigest()


def ends_sha256(ends: DataFrame) -> DataFrame:
    """``(sequence, ends_sha256)``: SHA-256 of the ascending ids of each sequence, joined by commas.

    Ids are joined to pieces in range order first, so that those of a very common sequence are dealt out over
    tasks; only its pieces are hashed one after another, as a stream.
    """
    pieces = _mapped(ends.repartitionByRange("sequence", "conv_id").sortWithinPartitions("sequence", "conv_id"), _joined_pieces,
                     "sequence string, low long, ids string")
    return _mapped(pieces.repartition("sequence").sortWithinPartitions("sequence", "low"), _hashed_pieces, "sequence string, ends_sha256 string")


def trie_report(trie: PrefixTrie) -> DataFrame:
    """All nodes with a digest of the conversations that end at each."""
    columns = [c for c in trie.nodes.columns if c != "sequence"]
    digest = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return trie.nodes.join(ends_sha256(trie.ends), "sequence", "left").select(*columns, digest)
