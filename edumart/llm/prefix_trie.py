"""Which conversations share their first turns: a prefix tree of all conversations.

The distinct turn sequences are sorted over the cluster, so every stretch of the order is a
part of the tree.  A stretch is packed as a double-array trie over dense turn ids, and
its nodes are counted there.  Only the nodes on the first and the last path of a stretch can
go on in its neighbours; those few are merged over all stretches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir
from .batches import prepare

#: Turns of a stretch that is packed at once; only a single longer conversation exceeds it.
STRETCH_TURNS = 300_000
#: Conversations with the same turns are listed in blocks of 2 ** 12 consecutive ids.
ID_BLOCK_BITS = 12
#: The digest where no conversation ends.
NO_ENDS = hashlib.sha256().hexdigest()

_FREE = -1
_NODES = (
    "stretch long, place binary, parent_place binary, first boolean, last boolean, tail boolean, conv_id long, depth long,"
    " parent_conv_id long, n_convs long, n_children long, n_leaves long, paid long, needed long, words long, reach long, ends_sha256 string"
)


class DoubleArray:
    """A trie in two arrays: the child of slot ``s`` by id ``i`` is slot ``base[s] + i``, if ``check`` there says ``s``.

    Slot 0 is the root, and ``levels`` lists the slots of every depth.
    """

    def __init__(self, ids: np.ndarray, bounds: np.ndarray):
        """Pack sorted sequences of dense ids; sequence ``k`` is ``ids[bounds[k]:bounds[k + 1]]``."""
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, _FREE)
        self.check[0], self.size, self._low = 0, 1, 1
        self.levels = [np.zeros(1, np.int64)]
        lengths, at = np.diff(bounds), np.zeros(len(bounds) - 1, np.int64)
        rows = np.flatnonzero(lengths)
        while len(rows):
            parent, step = at[rows], ids[bounds[rows] + len(self.levels) - 1]
            new = np.ones(len(rows), bool)
            new[1:] = (parent[1:] != parent[:-1]) | (step[1:] != step[:-1])
            slots = self._add(parent[new], step[new])
            at[rows] = slots[np.cumsum(new) - 1]
            rows = rows[lengths[rows] > len(self.levels)]
            self.levels.append(slots)

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, _FREE))

    def _add(self, parents: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Slots for the children of some nodes; the children of one node are neighbours."""
        begin = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        count = np.diff(np.append(begin, len(parents)))
        slots = np.zeros(len(parents), np.int64)
        for b, n in zip(begin[count > 1], count[count > 1], strict=True):
            pattern = steps[b : b + n] - steps[b : b + n].min()
            slots[b : b + n] = self._fit(pattern) + pattern
            self.check[slots[b : b + n]] = parents[b]
        alone = begin[count == 1]
        self._reserve(self.size + len(alone))
        slots[alone] = self.size + np.arange(len(alone))
        self.size += len(alone)
        self.check[slots] = parents
        self.base[parents] = slots - steps
        return slots

    def _fit(self, pattern: np.ndarray) -> int:
        """The first place where all slots of a pattern are free."""
        span, tries = int(pattern.max()) + 1, max(1, (1 << 16) // len(pattern))
        self._reserve(self.size + span)
        while self._low < self.size and self.check[self._low] != _FREE:
            self._low += 1
        for at in range(self._low, self.size, 4096):
            free = at + np.flatnonzero(self.check[at : min(at + 4096, self.size)] == _FREE)[:tries]
            fits = (self.check[free[:, None] + pattern] == _FREE).all(axis=1)
            if fits.any():
                start = int(free[fits.argmax()])
                self.size = max(self.size, start + span)
                return start
        start, self.size = self.size, self.size + span
        return start

    def walk(self, ids: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every depth from 1, the sequences that the trie holds so far, and their slots."""
        lengths, at = np.diff(bounds), np.zeros(len(bounds) - 1, np.int64)
        rows, depth = np.flatnonzero(lengths), 0
        while len(rows):
            slots = self.base[at[rows]] + ids[bounds[rows] + depth]
            held = (slots > 0) & (slots < self.size)
            held[held] = self.check[slots[held]] == at[rows][held]
            rows, depth = rows[held], depth + 1
            at[rows] = slots[held]
            yield rows, at[rows]
            rows = rows[lengths[rows] > depth]


def _dense(turns: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Ids from 0 for equal pairs of hashes, given in breadth-first order so that siblings get near ids."""
    order = np.lexsort((turns[:, 1], turns[:, 0]))
    new = np.any(np.diff(turns[order], axis=0, prepend=turns[order[:1]]) != 0, axis=1)
    ids = np.empty(len(turns), np.int64)
    ids[order] = np.cumsum(new)
    by_depth = np.argsort(depth, kind="stable")
    _, seen = np.unique(ids[by_depth], return_index=True)
    rank = np.empty(len(seen), np.int64)
    rank[np.argsort(seen)] = np.arange(len(seen))
    return rank[ids]


def _places(turns: bytes, length: int) -> list[bytes]:
    """A digest of every prefix of a sequence, the empty one included."""
    digest = hashlib.blake2b(digest_size=16)
    out = [digest.digest()]
    for i in range(length):
        digest.update(turns[16 * i : 16 * i + 16])
        out.append(digest.digest())
    return out


def _count_stretch(number: int, sequences: list[tuple[bytes, np.ndarray, int, int, str]]) -> pa.RecordBatch:
    """The nodes of some sorted, distinct sequences (turn hashes, words, smallest id, conversations, digest of their ids)."""
    keys, words, first, n, ends = zip(*sequences, strict=True)
    turns = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
    lengths = np.array([len(w) for w in words])
    bounds = np.append(0, np.cumsum(lengths))
    ids = _dense(turns, np.arange(len(turns)) - np.repeat(bounds[:-1], lengths)) if len(turns) else np.zeros(0, np.int64)
    trie = DoubleArray(ids, bounds)
    size = trie.size
    convs, own, reach, children, leaves, paid, depth = np.zeros((7, size), np.int64)
    smallest = np.full(size, np.iinfo(np.int64).max)
    ended = np.full(size, NO_ENDS, object)
    # Words of a node's last turn are noted on the way down; all else is summed up on the way to the root.
    flat, at = np.concatenate(words), np.zeros(len(lengths), np.int64)
    for d, (rows, slots) in enumerate(trie.walk(ids, bounds), 1):
        at[rows], own[slots] = slots, flat[bounds[rows] + d - 1]
        depth[slots], reach[slots] = d, reach[trie.check[slots]] + own[slots]
    convs[at], smallest[at], ended[at] = n, first, ends
    needed = own.copy()
    for here in reversed(trie.levels):
        paid[here] += convs[here] * own[here]
        leaves[here[children[here] == 0]] = 1
        if here[0]:
            up = trie.check[here]
            for total in (convs, leaves, paid, needed):
                np.add.at(total, up, total[here])
            np.add.at(children, up, 1)
            np.minimum.at(smallest, up, smallest[here])

    on_path = np.zeros((2, size), bool)
    place = np.full(size, None, object)
    for side, k in enumerate((0, len(at) - 1)):
        path = _places(keys[k], int(lengths[k]))
        s = at[k]
        for digest in reversed(path):
            on_path[side, s], place[s] = True, digest
            s = trie.check[s]
    nodes = np.concatenate(trie.levels)
    up = trie.check[nodes]
    shared_parent = on_path.any(axis=0)[up] & (nodes > 0)
    tail = np.zeros(size, bool)
    tail[at[-1]] = True
    columns = [
        pa.array(np.full(len(nodes), number)), pa.array(place[nodes], pa.binary()),
        pa.array(np.where(shared_parent, place[up], None), pa.binary()),
        pa.array(on_path[0][nodes]), pa.array(on_path[1][nodes]), pa.array(tail[nodes]),
        pa.array(smallest[nodes]), pa.array(depth[nodes]), pa.array(smallest[up], mask=shared_parent | (nodes == 0)),
        *(pa.array(c[nodes]) for c in (convs, children, leaves, paid, needed, own, reach)), pa.array(ended[nodes], pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _NODES.split(",")])


def _stretches(batches: Iterator[pa.RecordBatch], stretch_turns: int) -> Iterator[pa.RecordBatch]:
    """Cut a partition's sorted sequences into stretches and count the nodes of each."""
    number = TaskContext.get().partitionId() << 32
    held, turns, key = [], 0, None
    digest, words, first, n = hashlib.sha256(), None, 0, 0
    for batch in batches:
        keys, counts = batch.column("key"), batch.column("words")
        hashes, at = keys.values.to_numpy(), keys.offsets.to_numpy()
        flat = counts.values.to_numpy()
        ids, firsts, sizes = (batch.column(c).to_pylist() for c in ("ids", "first", "n"))
        for i in range(batch.num_rows):
            own = hashes[at[i] : at[i + 1]].tobytes()
            if own != key:
                if key is not None:
                    held.append((key, words, first, n, digest.hexdigest()))
                    turns += len(words)
                    if turns >= stretch_turns:
                        yield _count_stretch(number, held)
                        held, turns, number = [], 0, number + 1
                key, words, first, n, digest = own, flat[at[i] // 2 : at[i + 1] // 2], firsts[i], 0, hashlib.sha256()
            digest.update((b"," if n else b"") + ids[i].encode())
            n += sizes[i]
    if key is not None:
        yield _count_stretch(number, [*held, (key, words, first, n, digest.hexdigest())])


def _overlaps(shared: DataFrame) -> DataFrame:
    """What neighbouring stretches both counted, as negative amounts: the path that one ends and the next begins with."""
    # One row per stretch.
    follows = shared.where("depth = 0").select("stretch", F.lead("stretch").over(Window.orderBy("stretch")).alias("next"))
    ending = shared.where(F.col("last")).join(follows, "stretch").select("next", "place", "depth", "tail", "words", "reach")
    beginning = shared.where(F.col("first")).select(F.col("stretch").alias("next"), "place")
    at_cut = Window.partitionBy("next")
    return (
        ending.join(beginning, ["next", "place"])
        .withColumns({"deepest": F.max("depth").over(at_cut), "end": F.max("reach").over(at_cut), "goes_on": F.max("tail").over(at_cut)})
        .select(
            "place",
            (-(F.col("depth") < F.col("deepest")).cast("long")).alias("n_children"),
            (-F.col("goes_on").cast("long")).alias("n_leaves"),
            (F.col("reach") - F.col("words") - F.col("end")).alias("needed"),
        )
    )


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, stretch_turns: int = STRETCH_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), as a node of their tree.

    A node is named by ``conv_id``, the smallest conversation that begins so, and ``depth``, its
    number of turns.  ``n_convs`` counts the conversations that begin so; ``n_children`` and ``n_leaves`` the next nodes
    and the ends below it.  ``saved_tokens`` are the words that a cache of every shared beginning
    below it would not read again, and ``ends_sha256`` digests the ids that end there, ascending, joined by commas.

    Turns are ordered by ``turn``, NULL first, then by a hash of role and text; repeated rows are turns of their own.
    A NULL role or text is empty.  Rows without conv_id don't count.  ``conversations`` may name further
    conv_ids, which have no turn and end at the root.  Without any conversation there is no node.  Of a
    conversation, 24 bytes a turn are held at once, not its texts.
    """
    spark = turns.sparkSession
    prepare(spark)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    hashed = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        hashed = hashed.union(conversations.select("conv_id", F.lit(None).cast(hashed.schema["t"].dataType)))
    whole = hashed.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    alike = (
        whole.select(
            F.col("conv_id").cast("long").alias("conv_id"), F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"]))).alias("key"), F.col("t.words").alias("words")
        )
        .groupBy("key", "words", F.shiftright("conv_id", ID_BLOCK_BITS).alias("block"))
        .agg(ids.alias("ids"), F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n"))
    )
    folder = run_dir(spark, "prefix-nodes")
    in_order = alike.repartitionByRange("key").sortWithinPartitions("key", "block")
    in_order.mapInArrow(partial(_stretches, stretch_turns=stretch_turns), _NODES).write.parquet(folder)
    nodes = spark.read.schema(_NODES).parquet(folder)

    sums = ["n_convs", "n_children", "n_leaves", "paid", "needed"]
    shared = nodes.where("place IS NOT NULL")
    merged = (
        shared.select("place", "parent_place", "conv_id", "depth", *sums, "ends_sha256")
        .unionByName(_overlaps(shared), allowMissingColumns=True)
        .groupBy("place")
        .agg(
            F.max("parent_place").alias("parent_place"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
            *(F.sum(c).alias(c) for c in sums),
            F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"),
        )
        .checkpoint()
    )
    parents = merged.select(F.col("place").alias("parent_place"), F.col("conv_id").alias("merged_parent"))
    # A stretch's share of a merged parent keeps the many children of one node apart.
    parents_here = shared.select("stretch", F.col("place").alias("parent_place")).join(parents, "parent_place")
    inner = nodes.where("place IS NULL").join(parents_here, ["stretch", "parent_place"], "left")
    upper = merged.join(parents, "parent_place", "left").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return _report(upper).union(_report(inner))


def _report(nodes: DataFrame) -> DataFrame:
    parent: Column = F.coalesce("merged_parent", "parent_conv_id")
    return nodes.select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("paid") - F.col("needed")).alias("saved_tokens"), "ends_sha256",
    )
