"""Near-duplicate documents by SetSketch registers, likelihood estimates and full-set checks.

A document is the set of its distinct five-word shingles.  Each document gets a
SetSketch: registers that keep the smallest of exponentially distributed values,
truncated to exponentially spaced levels, so a register fits two bytes, sketches of
parts merge by an element-wise maximum, and equal registers get likelier with
similarity.

1. Documents with equal shingle sets collapse to one.
2. Bands of register values bring documents together; within a band the joint
   likelihood of two sketches tells which may be similar.  Documents that such pairs
   connect form a family.  Only a spanning forest leaves a task, never all pairs.
3. Inside each family every link is decided on the complete shingle sets.  A large
   family is cut into blocks, and pairs of blocks are separate groups of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .batches import prepare
from .bytetext import U64, mix, text_buffer, text_slices, word_hashes
from .components import components
from .grouping import run_bounds, sorted_groups

SHINGLE_WORDS = 5
#: Percent of the union that two sets must share to be linked.
SIMILARITY_PERCENT = 75
#: 32 bands of 4 registers miss a pair of similarity 0.75 about 5 times in a million.
BANDS, BAND_REGISTERS = 32, 4
REGISTERS = BANDS * BAND_REGISTERS
#: Ratio of neighbouring register levels, and rate of the exponential values.
LEVEL_BASE, RATE = 1.001, 20.0
#: Pairs whose estimate is below the threshold by more than this many standard errors are dropped.
ESTIMATE_ERRORS = 5.0
#: Shingles in a block of a family; two blocks are compared in one group of work.
BLOCK_SHINGLES = 500_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_WORD_FACTORS = mix(np.arange(1001, 1001 + SHINGLE_WORDS, dtype=U64)) | U64(1)
_REGISTER_FACTORS = mix(np.arange(2001, 2001 + REGISTERS, dtype=U64)) | U64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and the offsets of each text's.

    A text with fewer than five words is one shingle; one without words has none.
    """
    words, first = word_hashes(data, offsets, _SPACE)
    n_words = np.diff(first)
    grams = np.zeros(len(words), dtype=U64)
    for j, factor in enumerate(_WORD_FACTORS):
        grams[: len(words) - j] += words[j:] * factor
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    for i in short:  # the whole text, told apart by its length
        w = words[first[i] : first[i + 1]]
        grams[first[i]] = (w * _WORD_FACTORS[: len(w)]).sum(dtype=U64) + U64(len(w))
    grams = mix(grams)
    n_grams = np.where(n_words >= SHINGLE_WORDS, n_words - SHINGLE_WORDS + 1, np.minimum(n_words, 1))
    sets = [np.unique(grams[a : a + n]) for a, n in zip(first[:-1], n_grams, strict=True)]
    ends = np.zeros(len(sets) + 1, dtype=np.int64)
    np.cumsum([len(s) for s in sets], out=ends[1:])
    return (np.concatenate(sets) if sets else grams[:0]), ends


def _sliced_sets(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """``shingle_sets`` of a whole column, worked out slice by slice to save memory."""
    data, offsets = text_buffer(texts)
    parts = [shingle_sets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]) for i, j in text_slices(offsets)]
    sizes = np.concatenate([np.diff(ends) for _, ends in parts])
    return np.concatenate([sets for sets, _ in parts]), np.append(0, np.cumsum(sizes))


def sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Register values (texts by registers, uint16) of non-empty shingle sets."""
    lowest = np.empty((len(offsets) - 1, REGISTERS), dtype=U64)
    scratch = np.empty_like(shingles)
    for r, factor in enumerate(_REGISTER_FACTORS):
        np.multiply(shingles, factor, out=scratch)
        lowest[:, r] = np.minimum.reduceat(scratch, offsets[:-1])
    # The smallest uniform value gives the smallest exponential one, whose level is kept.
    smallest = -np.log1p(-(lowest.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(LEVEL_BASE)), 0, 65535).astype(np.uint16)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        data, offsets = text_buffer(batch.column(1))
        for i, j in text_slices(offsets):
            shingles, ends = shingle_sets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            sizes = np.diff(ends)
            full = np.flatnonzero(sizes)
            registers, marks = [None] * (j - i), np.zeros((2, j - i), dtype=np.int64)
            if len(full):
                starts = np.append(ends[full], len(shingles))
                found = sketches(shingles, starts)
                for k, row in zip(full, found, strict=True):
                    registers[k] = row.tobytes()
                marks[0, full] = np.add.reduceat(shingles, starts[:-1]).view(np.int64)
                marks[1, full] = np.add.reduceat(mix(shingles + U64(1)), starts[:-1]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids[i:j], pa.array(sizes), pa.array(marks[0]), pa.array(marks[1]), pa.array(registers, pa.binary())],
                names=["doc_id", "n_shingles", "mark_a", "mark_b", "registers"],
            )


def sketch_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, mark_a, mark_b, registers) of every document.

    The marks identify the set: equal sets have equal marks.  ``registers`` is NULL
    for a document without words.
    """
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _sketch_batches, "doc_id long, n_shingles long, mark_a long, mark_b long, registers binary"
    )


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of sketched sets of known sizes, one per row.

    The counts of registers that are larger in ``a``, larger in ``b`` and equal are
    one multinomial draw whose probabilities follow from the similarity.
    """
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    same = a.shape[1] - above - below
    share_a = (size_a / (size_a + size_b))[:, None]
    share_b = 1 - share_a
    most = np.minimum(share_a / share_b, share_b / share_a)
    guess = most * np.linspace(0, 1, 201)[None, :]

    def larger(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.maximum(x, 0) * (LEVEL_BASE - 1) / LEVEL_BASE) / np.log(LEVEL_BASE), 1e-12)

    p, q = larger(share_a - share_b * guess), larger(share_b - share_a * guess)
    fit = above * np.log(p) + below * np.log(q) + same * np.log(np.maximum(1 - p - q, 1e-12))
    return np.take_along_axis(guess, fit.argmax(axis=1)[:, None], axis=1)[:, 0]


class _Forest:
    """Union-find over the members of one group."""

    def __init__(self, n: int):
        self.up = list(range(n))
        self.parts = n

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def link(self, i: int, j: int) -> bool:
        """True if the two were apart."""
        i, j = self.root(i), self.root(j)
        if i == j:
            return False
        self.up[max(i, j)] = min(i, j)
        self.parts -= 1
        return True


def _pair_table(a: list, b: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket, pairs that connect its members that may be similar.

    A member found near an earlier one isn't compared with the rest itself.  So two similar members that were found
    near different ones can stay apart in this bucket; then another bucket that both share must connect them.
    """
    goal = SIMILARITY_PERCENT / 100
    least = goal - ESTIMATE_ERRORS * (goal * (1 - goal) / REGISTERS) ** 0.5
    for table in sorted_groups(batches, ["bucket"]):
        ids = table.column("doc_id").to_numpy()
        sizes = table.column("n_shingles").to_numpy().astype(np.float64)
        levels = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        bounds = run_bounds(table.column("bucket").to_numpy())
        width = np.diff(bounds)
        out_a, out_b = [], []
        two = bounds[:-1][width == 2]
        for i in range(0, len(two), 1000):
            at = two[i : i + 1000]
            near = estimated_similarity(levels[at], levels[at + 1], sizes[at], sizes[at + 1]) >= least
            out_a += ids[at[near]].tolist()
            out_b += ids[at[near] + 1].tolist()
        for lo, n in zip(bounds[:-1][width > 2].tolist(), width[width > 2].tolist(), strict=True):
            forest = _Forest(n)
            for i in range(n):
                if forest.parts == 1:
                    break
                if i and forest.root(i) != i:  # a member found near an earlier one
                    continue
                for j0 in range(0, n, 1000):
                    rest = np.arange(lo + j0, lo + min(n, j0 + 1000))
                    me = np.full(len(rest), lo + i)
                    near = estimated_similarity(levels[me], levels[rest], sizes[me], sizes[rest]) >= least
                    for j in rest[near].tolist():
                        if forest.link(i, j - lo):
                            out_a.append(ids[lo + i])
                            out_b.append(ids[j])
        yield _pair_table(out_a, out_b)


def _linked_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks of a family, links of complete sets that connect all linked members."""
    for table in sorted_groups(batches, ["family", "block_a", "block_b"]):
        keys = [table.column(c).to_numpy() for c in ("family", "block_a", "block_b")]
        ids, own = table.column("doc_id").to_numpy(), table.column("block").to_numpy()
        sets, ends = _sliced_sets(table.column("text"))
        out_a, out_b = [], []
        for lo, hi in zip(*(lambda x: (x[:-1].tolist(), x[1:].tolist()))(run_bounds(*keys)), strict=True):
            for i, j in _links(sets[ends[lo] : ends[hi]], ends[lo : hi + 1] - ends[lo], own[lo:hi]):
                out_a.append(ids[lo + i])
                out_b.append(ids[lo + j])
        yield _pair_table(out_a, out_b)


def _links(sets: np.ndarray, ends: np.ndarray, blocks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what all links connect, by counting common shingles in an inverted index.

    With members of two blocks only links across them are looked for.
    """
    sizes, n = np.diff(ends), len(ends) - 1
    member = np.repeat(np.arange(n), sizes)
    order = np.argsort(sets, kind="stable")
    starts = run_bounds(sets[order])
    place = np.empty(len(sets), dtype=np.int64)
    place[order] = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    posts, first, count = member[order], starts[:-1], np.diff(starts)
    across = len(np.unique(blocks)) > 1
    forest = _Forest(n)
    for i in np.flatnonzero(blocks == blocks.min()).tolist():
        if forest.parts == 1:
            return
        terms = place[ends[i] : ends[i + 1]]
        terms = terms[count[terms] > 1]
        each = count[terms]
        if not len(terms):
            continue
        jumps = np.repeat(first[terms] - np.concatenate([[0], np.cumsum(each)[:-1]]), each)
        common = np.bincount(posts[jumps + np.arange(len(jumps))], minlength=n)
        linked = 100 * common >= SIMILARITY_PERCENT * (sizes + sizes[i] - common)
        linked[i] = False
        if across:
            linked &= blocks != blocks[i]
        for j in np.flatnonzero(linked).tolist():
            if forest.link(i, j):
                yield i, j


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    ``component_id`` is the smallest doc_id that links lead to; ``kept`` marks it.  A
    NULL, empty or blank text has an empty set and is linked with nothing.  Repeated
    rows of one doc_id count as one document each and share its component.  Columns other than
    doc_id and text aren't read.
    """
    prepare(docs.sparkSession)
    sketched = sketch_documents(docs).checkpoint()
    mark = ["mark_a", "mark_b", "n_shingles"]
    sets = sketched.where("n_shingles > 0").groupBy(*mark).agg(F.min("doc_id").alias("doc_id"))
    one_each = sketched.select("doc_id", "registers").dropDuplicates(["doc_id"])
    distinct = sets.join(one_each, "doc_id").select("doc_id", "n_shingles", "registers").checkpoint()

    size = 2 * BAND_REGISTERS
    bands = F.expr(
        f"transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, substring(registers, i * {size} + 1, {size})))"
    )
    banded = distinct.select("doc_id", F.explode(bands).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    likely = (
        banded.join(shared, "bucket")
        .join(distinct, "doc_id")
        .select("bucket", "doc_id", "n_shingles", "registers")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id")
        .mapInArrow(_likely_pairs, "a long, b long")
    )
    families = components(likely).withColumnRenamed("component", "family")

    before = Window.partitionBy("family").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy("family")
    blocks = (
        families.join(distinct.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
        .withColumn("block", F.floor(F.coalesce(F.sum("n_shingles").over(before), F.lit(0)) / BLOCK_SHINGLES))
        .withColumn("last", F.max("block").over(everyone))
        .select("id", "family", "block", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other"))
        .select(
            F.col("id").alias("doc_id"), "family", "block",
            F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"),
        )
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    links = (
        blocks.join(texts, "doc_id")
        .repartition("family", "block_a", "block_b")
        .sortWithinPartitions("family", "block_a", "block_b", "doc_id")
        .mapInArrow(_linked_pairs, "a long, b long")
    )
    linked = components(links)
    groups = (
        sets.join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select(*mark, F.coalesce("component", "doc_id").alias("component_id"))
    )
    return (
        sketched.drop("registers")
        .join(groups, mark, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
