"""Document quality from supervised subword embeddings.

Words and short character strings are hashed to learned vectors.  A document is the
average of its vectors, and a softmax over that average gives the probability of
good quality.  Vectors and output weights are trained together by stochastic
gradient descent.  A trained model keeps one number per hashed vector, because the
average and the output weights are both linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import prepare
from .bytetext import FOLDED_BYTE_VALUES, U64, PrefixHash, text_buffer, text_slices, word_hashes

#: Hashed vectors (a power of two), their length, and bytes of the character strings.
BUCKETS, DIMENSIONS, STRING_BYTES = 1 << 17, 8, (3, 5)
#: Labelled documents that a model learns from at most.
TRAINING_ROWS = 4000
EPOCHS, RATE = 6, 2.0
#: Features of texts that training keeps between epochs; those of further texts are made anew.
KEPT_FEATURES = 30_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SHIFT = U64(64 - BUCKETS.bit_length() + 1)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vector numbers of all words and character strings, and the text that each belongs to."""
    words, ends = word_hashes(data, offsets, _SPACE, FOLDED_BYTE_VALUES)
    found, owner = [words], [np.repeat(np.arange(len(offsets) - 1), np.diff(ends))]
    prefix = PrefixHash(data, FOLDED_BYTE_VALUES)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for n in STRING_BYTES:
        at = np.arange(max(0, len(data) - n + 1))
        at = at[text[at] == text[at + n - 1]]
        found.append(prefix.spans(at, at + n) + U64(n))
        owner.append(text[at])
    return (np.concatenate(found) >> _SHIFT).astype(np.int64), np.concatenate(owner)


@dataclass
class QualityModel:
    """``weights``: what each hashed vector adds to a text's log-odds of label 1."""

    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        which, owner = features(data, offsets)
        n = len(offsets) - 1
        mean = np.bincount(owner, weights=self.weights[which], minlength=n) / np.maximum(1, np.bincount(owner, minlength=n))
        return 1 / (1 + np.exp(-(mean + self.bias)))


def fit(texts: list[str], labels: np.ndarray, seed: int = 5) -> QualityModel:
    """Train on whole texts.  With one label only, every score is that label's share, smoothed."""
    rng = np.random.default_rng(seed)
    odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS), float(odds))
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    out, bias = np.zeros((DIMENSIONS, 2)), np.array([0.0, odds])
    column = pa.array(texts, pa.large_string())
    kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    room = KEPT_FEATURES
    steps, step = EPOCHS * len(texts), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(texts)):
            rate = RATE * (1 - step / steps)
            step += 1
            if i in kept:
                which, share = kept[i]
            else:
                which, times = np.unique(features(*text_buffer(column[i : i + 1]))[0], return_counts=True)
                which, share = which.astype(np.int32), (times / max(1, times.sum())).astype(np.float32)[:, None]
                if len(which) <= room:
                    kept[i], room = (which, share), room - len(which)
            if not len(which):
                continue
            mean = (vectors[which] * share).sum(axis=0)
            logits = mean @ out + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            vectors[which] -= rate * share * (out @ error)[None, :] * min(len(which), 50)
            out -= 0.1 * rate * np.outer(mean, error)
            bias -= 0.01 * rate * error
    return QualityModel(vectors @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn ``labels`` (doc_id, quality 0 or 1) from the texts of ``docs``.

    At most ``TRAINING_ROWS`` labelled documents are used, picked by a hash of their ids.  Rows
    with a NULL label or text don't count.  Training runs in one task of bounded size.
    """
    prepare(docs.sparkSession)
    picked = (
        labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    )

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "quality": []}), *frames]).sort_values(["doc_id", "text"])
        model = fit(rows["text"].tolist(), rows["quality"].to_numpy(dtype=np.int64))
        yield pd.DataFrame({"weights": [model.weights.astype("<f4").tobytes()], "bias": [model.bias]})

    row = (
        docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
        .join(F.broadcast(picked), "doc_id")  # at most TRAINING_ROWS short rows
        .repartition(1).mapInPandas(learn, "weights binary, bias double").collect()
    )
    if not row:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    return QualityModel(np.frombuffer(row[0].weights, "<f4").astype(np.float64), row[0].bias)


def quality_of(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a whole text has label 1.  A NULL text scores as an empty one."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        data, offsets = text_buffer(column)
        parts = [model.scores(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]) for i, j in text_slices(offsets)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text.cast("string"))
