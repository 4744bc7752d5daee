"""Packing tokenized documents into as few fixed-length sequences as possible.

Documents become token pieces of at most one sequence.  Pieces are dealt into shards
of bounded size.  In each shard they are first laid out one after the other; then a local
search exchanges or moves pieces between underfull bins so that the sum of squared fills
grows and bins run empty.  The emptiest bins of every shard are opened again and packed with
those of other shards.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import prepare


#: Tokens in a sequence, and the id that ends each document.
SEQUENCE_TOKENS, END_ID = 4096, 1
#: Pieces that one shard packs, on average.
SHARD_PIECES = 5_000
#: Each shard's emptiest bins that are opened again, and shards whose bins are then packed together.
OPEN_BINS, SHARDS_TOGETHER = 4, 64

# Words of these characters alone are split as the tokenizer's own pattern splits them.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
# These count as white space in Python or in some Unicode versions but not for every tokenizer.
_ODD_SPACE = re.compile("[\x1c-\x1f᠎​]")
_CACHED_WORDS = 300_000


class WordTokenizer:
    """Token ids of texts for a tokenizer that never joins words across white space.

    The ids equal ``Tokenizer.encode(text, add_special_tokens=False).ids``.  Words repeat,
    so each is encoded once and kept.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._words = _Words(self._tokenizer)

    def encode(self, text: str) -> np.ndarray:
        if _ODD_SPACE.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        ids = b"".join(map(self._words.__getitem__, text.split()))
        self._words.trim(_CACHED_WORDS)
        return np.frombuffer(ids, dtype="<u4")


class _Words(dict):
    """The packed ids of words, worked out when first asked for."""

    def __init__(self, tokenizer):
        super().__init__()
        self._encode, self._parts = tokenizer.encode, _Parts(tokenizer.model.tokenize)

    def __missing__(self, word: str) -> bytes:
        if (word.isascii() and word.isprintable() or _PLAIN.fullmatch(word)) and "<|" not in word:
            lower = word.lower()
            parts = [lower] if lower.isalpha() else _PARTS.findall(lower)
            self[word] = packed = b"".join(map(self._parts.__getitem__, parts))
        else:
            self[word] = packed = _pack(self._encode(word, add_special_tokens=False).ids)
        return packed

    def trim(self, most: int) -> None:
        for known in (self, self._parts):
            if len(known) > most:
                known.clear()


class _Parts(dict):
    """The packed ids of runs of letters and of punctuation."""

    def __init__(self, tokenize):
        super().__init__()
        self._tokenize = tokenize
        # The printable stand-ins that byte-level tokenizers use for bytes.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in own]
        shown = {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}
        self._latin = {ord(c): "".join(shown[b] for b in c.encode()) for c in map(chr, range(128, 256))}

    def __missing__(self, part: str) -> bytes:
        shown = part if part.isascii() else part.translate(self._latin)
        self[part] = packed = _pack([t.id for t in self._tokenize(shown)])
        return packed


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def token_pieces(docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of every document's token pieces.

    A document is its ids and then ``END_ID``; NULL counts as an empty text.  Only documents
    longer than ``tokens`` are cut.  ``tokenizer_path`` must exist on every machine.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        end = np.array([END_ID], dtype="<u4")
        for part in parts:
            rows: list[tuple] = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), pc.fill_null(part.column("text"), ""), strict=True):
                ids = np.concatenate([tokenizer.encode(text.as_py()), end])
                for i, at in enumerate(range(0, len(ids), tokens)):
                    piece = ids[at : at + tokens]
                    rows.append((doc_id, i, at, len(piece), zlib.crc32(piece.tobytes()), piece.tolist() if with_ids else None))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            n = 5 + with_ids
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns[:n], kinds, strict=False)], names=names[:n])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(batches, schema)


def next_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Bins of item numbers, in the given order: an item that doesn't fit the last bin begins a new one."""
    bins: list[list[int]] = []
    left = 0
    for i, length in enumerate(lengths):
        if not bins or length > left:
            bins.append([])
            left = room
        bins[-1].append(i)
        left -= length
    return bins


def local_search(bins: list[list[int]], lengths: list[int], room: int) -> list[list[int]]:
    """Fewer bins, by exchanges between underfull ones.

    From the emptiest bin on, each moves a piece to another bin, exchanges one for one, or two for one.  An exchange
    must increase the sum of squared fills, and the search ends when none does.  Of all exchanges of a bin, one is made
    that moves much and leaves little room in the other bin.
    """
    bins, n = [list(b) for b in bins if b], len(lengths)
    # What a bin can hand back: one of its pieces or, at the end, nothing.  ``limit`` is the size that would then fit there.
    back = np.append(np.array(lengths, np.int64), np.zeros(len(bins), np.int64))
    owner = np.append(np.zeros(n, np.int64), np.arange(len(bins)))
    space, limit = np.zeros(len(bins), np.int64), np.zeros(len(back), np.int64)

    def note(k: int) -> None:
        own = [*bins[k], n + k]
        space[k] = room - back[own].sum()
        owner[own], limit[own] = k, back[own] + space[k]

    for k in range(len(bins)):
        note(k)
    changed = True
    while changed:
        changed = False
        for giver in np.argsort(-space, kind="stable").tolist():
            while bins[giver] and space[giver]:
                limit[[*bins[giver], n + giver]] = 0
                size = _offers(back[bins[giver]], room)[limit]
                rest = limit - size
                helps = np.flatnonzero((size > back) & (rest < space[giver]))
                if not len(helps):
                    note(giver)
                    break
                best = int(helps[(4 * rest[helps] - size[helps] + back[helps]).argmin()])
                taker, out = int(owner[best]), _pieces_of_size(bins[giver], lengths, int(size[best]))
                returned = [best] if best < n else []
                bins[giver] = [i for i in bins[giver] if i not in out] + returned
                bins[taker] = [i for i in bins[taker] if i not in returned] + out
                note(giver)
                note(taker)
                changed = True
    return [b for b in bins if b]


def _offers(sizes: np.ndarray, room: int) -> np.ndarray:
    """For every size up to ``room``, the largest one within it that one or two of the pieces have."""
    distinct, times = np.unique(sizes, return_counts=True)
    pairs = np.add.outer(distinct, distinct)
    np.fill_diagonal(pairs, np.where(times > 1, 2 * distinct, distinct))
    offers = np.zeros(room + 1, np.int64)
    for found in (distinct, pairs[pairs <= room]):
        offers[found] = found
    return np.maximum.accumulate(offers)


def _pieces_of_size(pieces: list[int], lengths: list[int], size: int) -> list[int]:
    """One or two of the pieces that have this size together."""
    seen: dict[int, int] = {}
    for i in pieces:
        if lengths[i] == size:
            return [i]
        seen.setdefault(lengths[i], i)
    return next([seen[size - lengths[i]], i] for i in pieces if seen.get(size - lengths[i], i) != i)


def _pack_shard(tokens: int, reopen: bool):
    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "piece", "start", "length", "ids_crc32"], ignore_index=True)
        lengths = shard["length"].tolist()
        bins = local_search(next_fit(lengths, tokens), lengths, tokens)
        bins.sort(key=lambda b: -sum(lengths[i] for i in b))
        order = np.array([i for b in bins for i in b])
        sizes = [len(b) for b in bins]
        out = shard.iloc[order].copy()
        ends = out["length"].cumsum()
        before = (ends - out["length"]).to_numpy()
        first = np.cumsum([0, *sizes[:-1]])
        out["offset"] = before - np.repeat(before[first], sizes)
        out["sequence_id"] = out["shard"] * (1 << 32) + np.repeat(np.arange(len(bins)), sizes)
        out["again"] = np.repeat(np.arange(len(bins)) >= len(bins) - OPEN_BINS, sizes) & reopen
        return out

    return pack


def pack_pieces(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, piece, start, length, ids_crc32) with the sequence and offset of each.

    Offsets in a sequence follow each other without gaps from 0.  Sequence ids are unique, not dense.
    Rows that repeat a piece are pieces of their own.
    """
    prepare(pieces.sparkSession)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    pieces = pieces.select(*names).checkpoint()
    shards = max(1, pieces.count() // SHARD_PIECES)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, shard long, offset long, sequence_id long, again boolean"
    packed = (
        pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
        .groupBy("shard").applyInPandas(_pack_shard(tokens, reopen=True), schema)
        .checkpoint()
    )
    # Second-round shards are numbered on from the first.
    together = F.floor(F.col("shard") / SHARDS_TOGETHER) + shards
    reopened = (
        packed.where("again").select(*names, together.alias("shard"))
        .groupBy("shard").applyInPandas(_pack_shard(tokens, reopen=False), schema)
    )
    return packed.where("NOT again").union(reopened).select(*names, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every token piece of every document lies in the packed sequences."""
    return pack_pieces(token_pieces(docs, tokenizer_path, tokens), tokens)
