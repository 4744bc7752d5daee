"""Language identification by prediction by partial matching (PPM).

Each language keeps, for contexts of up to three bytes, how often each next byte
followed.  A text's code length in a language is the sum over its bytes of the
cost in the longest known context, with an escape to a shorter context where the
byte is new there.  The language that codes the text shortest wins.  Statistics
are frozen after training: scoring a text never changes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import prepare
from .bytetext import text_buffer, text_slices

#: Bytes of a context plus the byte it predicts.
ORDER = 4
#: Whole documents per language that a model learns from at most.
DOCUMENTS_PER_LANGUAGE = 4000
#: The label of texts without any letter.
UNDETERMINED = "und"

_SLICE = 1 << 19
# Hashes of texts are counted in 2 ** 16 ranges.
_BIN_BITS = 48


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A code for every byte with the three before it, and each text's offsets; texts follow three spaces."""
    data, ends = text_buffer(pa.array([" " * (ORDER - 1) + t.lower() for t in texts], pa.large_string()))
    codes = np.zeros(len(data), dtype=np.uint32)
    for back in range(ORDER):
        codes[back:] |= data[: len(data) - back].astype(np.uint32) << np.uint32(8 * back)
    real = np.ones(len(data), dtype=bool)
    for i in range(ORDER - 1):
        real[ends[:-1] + i] = False
    return codes[real], ends - (ORDER - 1) * np.arange(len(ends))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        for lang in set(langs):
            codes, _ = _grams(batch.column("text").filter(pa.array(langs == lang)).to_pylist())
            gram, n = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n)],
                names=["lang", "gram", "n"],
            )


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class _Level:
    """Code lengths (bits, one column per language) of known grams, and of escapes from known contexts."""

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


class PPMModel:
    """Frozen byte-context statistics of several languages."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        """``counts``: for each language its grams of ``ORDER`` bytes and how often each occurred."""
        self.languages = sorted(counts)
        self.levels: list[_Level] = []
        for width in range(1, ORDER + 1) if counts else ():
            self.levels.append(self._level(width, counts))

    def _level(self, width: int, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> _Level:
        mask = np.uint32((1 << (8 * width)) - 1)
        own = {}
        for lang, (gram, n) in counts.items():
            keys, place = np.unique(gram & mask, return_inverse=True)
            own[lang] = keys, np.bincount(place, weights=n)
        grams = np.unique(np.concatenate([k for k, _ in own.values()]))
        contexts = np.unique(grams >> np.uint32(8))
        escapes = np.zeros((len(contexts), len(own)), dtype=np.float32)
        bits = np.zeros((len(grams), len(own)), dtype=np.float32)
        shorter = self._bits(grams & (mask >> np.uint32(8)), width - 1)
        for j, lang in enumerate(self.languages):
            keys, n = own[lang]
            at = np.searchsorted(contexts, keys >> np.uint32(8))
            total = np.bincount(at, weights=n, minlength=len(contexts))
            kinds = np.bincount(at, minlength=len(contexts))
            known = kinds > 0
            escapes[known, j] = np.log2((total + kinds)[known] / kinds[known])
            bits[:, j] = escapes[np.searchsorted(contexts, grams >> np.uint32(8)), j] + shorter[:, j]
            bits[np.searchsorted(grams, keys), j] = np.log2((total + kinds)[at] / n)
        return _Level(grams, bits, contexts, escapes)

    def _bits(self, grams: np.ndarray, width: int) -> np.ndarray:
        if width == 0:  # every byte value is as likely as any other
            return np.full((len(grams), len(self.languages)), 8, dtype=np.float32)
        level = self.levels[width - 1]
        at, known = _find(level.grams, grams)
        out = level.bits[at]
        new = np.flatnonzero(~known)
        if len(new):
            out[new] = self._bits(grams[new] & np.uint32((1 << (8 * (width - 1))) - 1), width - 1)
            at, seen = _find(level.contexts, grams[new] >> np.uint32(8))
            out[new[seen]] += level.escapes[at[seen]]
        return out

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each text takes in each language."""
        codes, ends = _grams(texts)
        grams, place = np.unique(codes, return_inverse=True)
        bits = self._bits(grams, ORDER)
        total = np.zeros((len(texts), len(self.languages)))
        for j in range(len(self.languages)):
            sums = np.append(0, np.cumsum(bits[place, j], dtype=np.float64))
            total[:, j] = sums[ends[1:]] - sums[ends[:-1]]
        return total

    def classify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its share of the probability of all languages."""
        labels, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if self.languages and any(map(str.isalpha, t))]
        if known:
            bits = self.code_lengths([texts[i] for i in known])
            best = bits.argmin(axis=1)
            scores[known] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            for i, b in zip(known, best, strict=True):
                labels[i] = self.languages[b]
        return labels, scores


def train(labelled: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> PPMModel:
    """Learn from whole texts with a language; rows with a NULL in either don't count.

    At most ``documents_per_language`` texts of each language are used, picked by a hash of the
    text, so the model's size doesn't grow with the corpus.  Without any labelled
    text the model knows no language and finds every text undetermined.
    """
    prepare(labelled.sparkSession)
    rows = labelled.select(F.col("text").cast("string").alias("text"), "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    hashes = rows.select("lang", F.xxhash64("text").alias("h")).distinct().withColumn("bin", F.shiftright("h", _BIN_BITS))
    # Counts by hash range say where each language's limit lies, so that only the texts around it are ranked.
    bins = hashes.groupBy("lang", "bin").count()
    before = F.sum("count").over(Window.partitionBy("lang").orderBy("bin")) - F.col("count")
    near = bins.withColumn("before", before).where(F.col("before") < documents_per_language).groupBy("lang").agg(F.max("bin").alias("last"))
    picked = (
        hashes.join(F.broadcast(near), "lang").where("bin <= last")  # one row per language
        .withColumn("r", F.row_number().over(Window.partitionBy("lang").orderBy("h"))).where(F.col("r") <= documents_per_language)
        .groupBy("lang").agg(F.max("h").alias("top"))
    )
    counted = (
        rows.join(F.broadcast(picked), "lang")  # one row per language
        .where(F.xxhash64("text") <= F.col("top"))
        .select("text", "lang")
        .mapInArrow(_count_batches, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = {}
    for lang in pc.unique(counted.column("lang")).to_pylist():
        part = counted.filter(pc.equal(counted.column("lang"), lang))
        counts[lang] = part.column("gram").to_numpy().astype(np.uint32), part.column("n").to_numpy()
    return PPMModel(counts)


def language_of(text: Column, model: PPMModel) -> Column:
    """A struct (lang_pred, score) from a whole text: the best language and its probability.

    ``lang_pred`` is ``und`` with score 0 where the text is NULL or has no letter.
    """

    @F.arrow_udf("lang_pred string, score double")
    def classify(column: pa.Array) -> pa.Array:
        column = pc.fill_null(column, "")
        _, offsets = text_buffer(column)
        parts = [model.classify(column[i:j].to_pylist()) for i, j in text_slices(offsets, _SLICE)]
        labels = [label for part, _ in parts for label in part]
        scores = np.concatenate([np.zeros(0), *(score for _, score in parts)])
        return pa.StructArray.from_arrays([pa.array(labels, pa.string()), pa.array(scores)], names=["lang_pred", "score"])

    return classify(text.cast("string"))


def identify(docs: DataFrame, model: PPMModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every document.  Columns other than doc_id and text aren't read."""
    return docs.select("doc_id", language_of(F.col("text"), model).alias("found")).select("doc_id", "found.*")
