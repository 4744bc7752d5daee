"""Removal of byte strings that occur earlier in the corpus, with suffix arrays.

A string of ``length`` bytes is removed wherever an equal one starts earlier (smaller
doc_id, or same document and earlier start).  To let equal strings meet without
shipping every suffix, each window of ``length`` bytes goes to the smallest hash
among its short substrings (its anchor), which equal windows share.

1. Runs of windows with one anchor are compared by the hash of all their bytes: runs
   that are equal in full are repeats of the earliest one.
2. Anchors with differing runs, where repeats begin or end, get the runs' bytes.  A
   suffix array over them, built by two-stage sorting, and the common prefixes of its
   neighbours tell exactly which windows occur earlier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import prepare
from .bytetext import U64, PrefixHash, mix, text_buffer
from .grouping import run_bounds, sorted_groups

#: Bytes of a string that counts as a repeat.
LENGTH = 100
#: Bytes of the substrings that anchors are chosen from.
ANCHOR = 24
# Runs that a task gathers before it passes them on.
_HELD_RUNS = 300_000
# Windows are handled in stretches of this many; the low bits of a packed hash hold a position in one.
_STRETCH, _POSITION = 1 << 19, U64((1 << 20) - 1)

_RUNS = "anchor long, content long, doc_id long, start long, n long"


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix array of a byte array by two-stage sorting.

    Only suffixes smaller than their successors are sorted directly, on their first
    ``depth`` bytes; scanning the buckets of first bytes in order then puts every
    other suffix in place, because its successor already has one.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    # A run of one byte is smaller than what follows it if the next byte is larger.
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rising = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    small = np.flatnonzero(np.repeat(rising, np.diff(ends, prepend=-1)))
    small = _sort_directly(text, small, depth)
    small_from = np.searchsorted(text[small], np.arange(257))

    placed: list[np.ndarray] = []
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[n - 1]].append(np.array([n - 1]))
    for c in range(256):
        layer = np.concatenate(waiting[c]) if waiting[c] else small[:0]
        bucket = []
        while len(layer):  # suffixes that begin with a longer run of c follow
            bucket.append(layer)
            before = layer[layer > 0] - 1
            layer = before[text[before] == c]
        bucket.append(small[small_from[c] : small_from[c + 1]])
        done = np.concatenate(bucket)
        placed.append(done)
        before = done[done > 0] - 1
        before = before[text[before] > c]
        if len(before):
            first = text[before]
            order = np.argsort(first, kind="stable")
            cuts = run_bounds(first[order])
            for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
                waiting[first[order[lo]]].append(before[order[lo:hi]])
    return np.concatenate(placed)


def _words(text: np.ndarray, margin: int) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts as they do."""
    padded = np.append(text, np.zeros(margin + 8, dtype=np.uint8))
    out = np.zeros(len(text) + margin, dtype=U64)
    for j in range(8):
        out = (out << U64(8)) | padded[j : j + len(out)]
    return out


def _sort_directly(text: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    words = _words(text, depth)
    at = at[np.argsort(words[at], kind="stable")]
    group = np.cumsum(np.append(0, words[at[1:]] != words[at[:-1]])) if len(at) else at
    for d in range(8, depth, 8):
        tied = np.zeros(len(at), dtype=bool)
        tied[1:] = group[1:] == group[:-1]
        tied[:-1] |= tied[1:]
        where = np.flatnonzero(tied)
        if not len(where):
            break
        own, value = group[where], words[at[where] + d]
        order = np.lexsort((value, own))
        at[where], value = at[where[order]], value[order]
        new = np.append(False, (own[1:] == own[:-1]) & (value[1:] != value[:-1]))
        split = np.zeros(len(at), dtype=np.int64)
        split[where] = new
        group = group + np.cumsum(split)
    return at


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in the array, up to ``most``."""
    words = _words(text, most)
    shared = np.zeros(len(suffixes), dtype=np.int64)
    live = np.arange(1, len(suffixes))
    for d in range(0, most, 8):
        differ = words[suffixes[live] + d] ^ words[suffixes[live - 1] + d]
        shared[live] += sum((differ < U64(1 << (64 - 8 * j))).astype(np.int64) for j in range(1, 8)) + (differ == 0)
        live = live[differ == 0]
    return np.minimum(shared, most)


def _anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of one text that share their anchor: first window, count, anchor and content hash."""
    prefix = PrefixHash(data)
    at = np.arange(len(data) - ANCHOR + 1)
    grams = prefix.spans(at, at + ANCHOR)
    packed = (grams & ~_POSITION) | at.astype(U64)
    # Smallest value of every stretch of `span` grams: blockwise minima from the left and from the right.
    span, n = length - ANCHOR + 1, len(data) - length + 1
    full = np.append(packed, np.full(-len(packed) % span, ~U64(0))).reshape(-1, span)
    left = np.minimum.accumulate(full, axis=1).ravel()
    right = np.minimum.accumulate(full[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(right[:n], left[span - 1 : span - 1 + n]) & _POSITION).astype(np.int64)
    cuts = run_bounds(anchor)
    first, last = cuts[:-1], cuts[1:] - 1
    content = mix(prefix.spans(first, last + length) + (anchor[first] - first).astype(U64))
    return first, last - first + 1, grams[anchor[first]], content


def _run_batches(length: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, ...]] = []
        held = 0
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                lo, hi = int(offsets[i]), int(offsets[i + 1])
                for at in range(lo, hi - length + 1, _STRETCH):
                    first, n, anchor, content = _anchor_runs(data[at : min(hi, at + _STRETCH + length - 1)], length)
                    found.append((np.full(len(first), doc_id), first + (at - lo), n, anchor, content))
                    held += len(first)
                if held >= _HELD_RUNS:
                    yield _run_table(found)
                    found, held = [], 0
        if found:
            yield _run_table(found)

    return runs


def _run_table(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    ids, start, n, anchor, content = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((content, start, ids))
    # A document that comes in several equal rows has each run once.
    order = order[run_bounds(ids[order], start[order], content[order])[:-1]]
    ids, start, n, anchor, content = (x[order] for x in (ids, start, n, anchor, content))
    # Runs seen before in this table are certain repeats: they only need to get to their document, so
    # they get a key of their own and a frequent text doesn't pile up under one anchor.
    _, firsts = np.unique(content, return_index=True)
    again = np.ones(len(content), dtype=bool)
    again[firsts] = False
    anchor = np.where(again, mix(ids.astype(U64) * U64(0x9E3779B97F4A7C15) + start.astype(U64)), anchor)
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (anchor.view(np.int64), content.view(np.int64), ids, start, np.where(again, -n, n))],
        names=["anchor", "content", "doc_id", "start", "n"],
    )


def _sort_out_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that repeat an earlier one in full (n < 0), and the first of each content under a shared anchor."""
    for table in sorted_groups(batches, ["anchor"]):
        once = run_bounds(*(table.column(c).to_numpy() for c in ("anchor", "content", "doc_id", "start")))[:-1]
        if len(once) < len(table):
            table = table.take(pa.array(once))
        anchor, content, n = (table.column(c).to_numpy() for c in ("anchor", "content", "n"))
        known = n < 0
        cuts = run_bounds(anchor)
        first = np.ones(len(anchor), dtype=bool)
        first[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1]) | known[:-1]
        first &= ~known
        contents = np.repeat(np.add.reduceat(first.astype(np.int64), cuts[:-1]), np.diff(cuts))
        keep = ~first | (contents > 1)
        marked = np.where(first, n, -np.abs(n))
        out = table.set_column(table.schema.get_field_index("n"), "n", pa.array(marked)).filter(pa.array(keep))
        yield from out.to_batches()


def _repeated_windows(length: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["anchor"]):
            ids, start = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
            data, offsets = text_buffer(table.column("bytes"))
            # One text, each run followed by a byte that UTF-8 never uses.
            text = np.insert(data, offsets[1:], 0xFF)
            begin = offsets[:-1] + np.arange(len(ids))
            size = np.diff(offsets)
            suffixes = sort_suffixes(text, length)
            left = np.repeat(begin + size, size + 1) - np.arange(len(text))
            shared = common_prefixes(text, suffixes, length)
            shared[left[suffixes] < length] = 0
            # Neighbours that share a whole window form a run; its first occurrence stays.
            cuts = np.append(np.flatnonzero(shared < length), len(suffixes))
            again = np.zeros(len(text), dtype=bool)
            several = np.flatnonzero(np.diff(cuts) > 1)
            inside = np.repeat(np.diff(cuts) > 1, np.diff(cuts))
            firsts = np.minimum.reduceat(suffixes, cuts[:-1])[several]
            again[suffixes[inside]] = True
            again[firsts] = False
            if np.any((ids[1:] == ids[:-1]) & (start[1:] == start[:-1])):
                # Rows that repeat a document hold the same occurrence, which stays in all of them.
                at, first = suffixes[inside], np.repeat(firsts, np.diff(cuts)[several])
                run, of = (np.searchsorted(begin, x, side="right") - 1 for x in (at, first))
                same = (ids[run] == ids[of]) & (start[run] + at - begin[run] == start[of] + first - begin[of])
                again[at[same]] = False
            edge = np.flatnonzero(np.diff(again.astype(np.int8), prepend=0, append=0))
            lo, hi = edge[::2], edge[1::2]
            own = np.searchsorted(begin, lo, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[own]), pa.array(start[own] + lo - begin[own]), pa.array(hi - lo)],
                names=["doc_id", "start", "n"],
            )

    return windows


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id and text.  Texts that are strings stay plain columns: an alias would keep joins from sharing one shuffle."""
    is_string = docs.schema["text"].dataType.simpleString() == "string"
    return docs.select("doc_id", "text" if is_string else F.col("text").cast("string").alias("text"))


def repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, n): runs of n windows of ``length`` bytes, from byte ``start`` on, that occur earlier."""
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    prepare(docs.sparkSession)
    texts = _texts(docs).where("doc_id IS NOT NULL")
    runs = (
        texts.mapInArrow(_run_batches(length), _RUNS)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "content", "doc_id", "start")
        .mapInArrow(_sort_out_runs, _RUNS)
        .checkpoint()
    )
    window_bytes = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("n").cast("int") + length - 1)
    partial = (
        runs.where("n > 0")
        .join(texts, "doc_id")
        .select("anchor", "doc_id", "start", window_bytes.alias("bytes"))
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(_repeated_windows(length), "doc_id long, start long, n long")
    )
    return runs.where("n < 0").select("doc_id", "start", (-F.col("n")).alias("n")).union(partial)


def _cut(text: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, int]:
    """What is left of a text without its spans [start, end), and how many gaps that makes."""
    edges = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(edges, np.minimum(spans[:, 0], len(text)), 1)
    np.add.at(edges, np.minimum(spans[:, 1], len(text)), -1)
    gone = np.cumsum(edges[:-1]) > 0
    return text[~gone], int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        spans = batch.column("spans")
        rows: list[tuple] = []
        for i in range(batch.num_rows):
            text, gaps = data[offsets[i] : offsets[i + 1]], 0
            if spans[i].is_valid:
                packed = spans[i].values.to_numpy()
                text, gaps = _cut(text, np.stack([packed >> 32, packed & 0xFFFFFFFF], axis=1))
            kept = text.tobytes()
            rows.append((kept.decode("utf-8", "ignore"), int(offsets[i + 1] - offsets[i]), len(kept), gaps, hashlib.sha256(kept).hexdigest()))
        text, n_bytes, n_kept, n_spans, digest = zip(*rows, strict=True) if rows else ((),) * 5
        removed = np.array(n_bytes, dtype=np.int64) - np.array(n_kept, dtype=np.int64)
        made = [pa.array(text, pa.string()), pa.array(n_bytes, pa.int64()), pa.array(removed), pa.array(n_spans, pa.int64()), pa.array(digest, pa.string())]
        rest = batch.drop_columns(["text", "spans"])
        yield pa.RecordBatch.from_arrays(
            [*rest.columns, *made], names=[*rest.schema.names, "kept_text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        )


def remove_repeats(docs: DataFrame, length: int = LENGTH, others: list[str] | None = None) -> DataFrame:
    """(doc_id, kept_text, n_bytes, n_removed, n_spans, kept_sha256) of every document.

    Texts count as UTF-8 bytes and matches never cross documents.  ``kept_sha256`` is
    the digest of the remaining bytes; ``kept_text`` leaves out characters that a cut
    has split.  A NULL text is empty, and texts shorter than ``length`` bytes stay whole.  Rows
    that repeat a doc_id are judged as one document: they lose the same bytes and
    don't count as repeats of each other.  A row without doc_id stays whole.

    ``others`` names further columns to return, as a struct of that name; doc_id must then be unique and not NULL.
    """
    # A span is packed as start * 2**32 + end, so a document's spans are one array of numbers.
    packed = F.shiftleft("start", 32).bitwiseOR(F.col("start") + F.col("n") + (length - 1))
    spans = repeated_runs(docs, length).groupBy("doc_id").agg(F.collect_list(packed).alias("spans"))
    texts = _texts(docs)
    rows = texts.where("doc_id IS NOT NULL").join(spans, "doc_id", "left")
    if others:
        rows = rows.join(docs.select("doc_id", F.struct(*others).alias("others")), "doc_id")
    else:
        rows = rows.unionByName(texts.where("doc_id IS NULL"), allowMissingColumns=True)
    kind = f", others {rows.schema['others'].dataType.simpleString()}" if others else ""
    return rows.mapInArrow(
        _cut_batches,
        f"doc_id long{kind}, kept_text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    )
