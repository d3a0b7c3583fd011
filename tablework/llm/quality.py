"""Text quality from hashed word n-grams and logistic regression.

Words are runs of letters and digits or runs of other marks. Beside the words and word
pairs themselves there are features of a word's form: its length, its letter case and
whether it repeats the word before it. A text's features are hashed into a fixed number
of weights; its score is the sparse dot product of the weights with the features' shares.
The weights are learned by follow-the-regularised-leader updates, which keep the weights
of uninformative features at exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablework.llm import textarrays as ta
from tablework.llm.labelled import sample_rows, texts_of


@dataclass
class FollowTheLeader:
    """Logistic regression with per-coordinate follow-the-regularised-leader updates."""

    size: int
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01
    z: np.ndarray = field(init=False)
    n: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.z, self.n = np.zeros(self.size), np.zeros(self.size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int, importance: float) -> None:
        """One update from a text with ``values`` at the distinct features ``at``."""
        w = self.weights(at)
        p = 1 / (1 + np.exp(-np.clip(w @ values, -30, 30)))
        g = (p - label) * values * importance
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += g * g


def features(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of concatenated texts, four for each word: the word, the pair with
    the word before, its form, and its form with the form before. Feature 0 stands for
    the text itself. Returns the features and the offsets of each text's features."""
    starts, ends, words = ta.runs(data, offsets, split_marks=True)
    if not len(starts):
        return np.zeros(0, np.int64), words
    h = ta.word_hashes(ta.LOWER[data], starts, ends)
    before = np.concatenate([[np.uint64(1)], h[:-1]])
    first = words[:-1][words[:-1] < len(h)]
    before[first] = 1
    lead, last = data[starts], data[ends - 1]
    upper = ((lead >= 65) & (lead <= 90)).astype(np.uint64) + 2 * ((last >= 65) & (last <= 90)).astype(np.uint64)
    mark = np.where(ta._CLASS[lead] == 2, lead, 0).astype(np.uint64)
    form = ((np.minimum(ends - starts, 15).astype(np.uint64) * np.uint64(4) + upper) * np.uint64(2)
            + (h == before)) * np.uint64(256) + mark
    form_before = np.concatenate([[np.uint64(0)], form[:-1]])
    form_before[first] = 0
    salt = np.uint64(0x5851F42D4C957F2D)
    found = np.stack([h, ta.mix(before * salt + h), ta.mix(form + np.uint64(7)),
                      ta.mix((form + np.uint64(1)) * salt + form_before)], axis=1)
    return (found % np.uint64(size - 1)).astype(np.int64).ravel() + 1, words * 4


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; NULL and empty texts have a score too."""
        out = np.zeros(len(texts))
        for first, stop, data, offsets in ta.text_slices(texts, 1 << 19):
            found, per_text = features(data, offsets, len(self.weights))
            shares = ta.sums_by_text(self.weights[found], per_text) / np.maximum(np.diff(per_text), 1)
            out[first:stop] = 1 / (1 + np.exp(-np.clip(self.bias + shares * SCALE, -30, 30)))
        return out


#: Feature shares are small for long texts; this brings them to the order of 1.
SCALE = 20.0


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality", most_per_class: int = 3000, size: int = 1 << 18,
                passes: int = 4) -> QualityModel:
    """Learn from at most ``most_per_class`` labelled documents of each class.

    Tasks hash the sampled texts; only their features (each text's distinct ones with
    their shares) come to the driver, whose memory this bound keeps small. Without any
    labelled text, every score is 0.5.
    """
    chosen = texts_of(docs, sample_rows(labels, key, [label], most_per_class), key, text)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, at, shares = batch.column(1).to_numpy(zero_copy_only=False), [], []
            for _, _, data, offsets in ta.text_slices(batch.column(0), 1):
                found, _ = features(data, offsets, size)
                places, counts = np.unique(found, return_counts=True)
                at.append(places.astype(np.int32).tobytes())
                shares.append((counts / max(len(found), 1) * SCALE).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(marks.astype(np.int32)), pa.array(at, pa.binary()),
                                              pa.array(shares, pa.binary())], names=["label", "at", "shares"])

    rows = sorted(chosen.mapInArrow(hashed, "label int, at binary, shares binary").collect())
    model = FollowTheLeader(size)
    if not rows:
        return QualityModel(np.zeros(size), 0.0)
    share = {c: sum(r.label == c for r in rows) / len(rows) for c in (0, 1)}
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            r = rows[i]
            at = np.concatenate([[0], np.frombuffer(r.at, np.int32)])
            values = np.concatenate([[1.0], np.frombuffer(r.shares, np.float32)])
            model.learn(at, values, r.label, 0.5 / max(share[r.label], 0.01))
    weights = model.weights()
    return QualityModel(weights, float(weights[0]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add column ``name``, the probability of label 1. The text column itself is dropped,
    as are columns already called ``name``; all other columns stay."""
    keep = [c for c in docs.columns if c not in (text, name)]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            yield ta.with_columns(batch, keep, {name: shared.value.scores(texts)})

    schema = docs.select(*keep).schema.add(name, "double")
    return docs.select(*keep, text).mapInArrow(score, schema)
