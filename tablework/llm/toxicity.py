"""Toxic texts found by a small convolutional network over hashed word embeddings.

A word's embedding is the sum of two, picked by the hashes of the word and of its first
four bytes, so inflected and unseen forms share what their stem has learned. Filters over one, two and three words
slide along the whole text, and each filter's largest value counts, wherever it occurs.
Because a filter is a sum of one product per word, products are looked up per hash rather
than computed per word when texts are scored. Languages have thresholds of their own; the
language is guessed from the words, never read from a column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablework.llm import textarrays as ta
from tablework.llm.labelled import sample_rows, texts_of

WIDTHS = (1, 2, 3)
STEM = 4


def word_places(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Embedding places of all lower-cased words, two each (the word's and its stem's), with
    two empty rows (0) after each text, so that no filter reaches into the next; and the
    offsets of the texts."""
    starts, ends, words = ta.runs(data, offsets, split_marks=True)
    letters = ta._CLASS[data[starts]] == 1 if len(starts) else np.zeros(0, bool)
    kept = np.concatenate([[0], np.cumsum(letters)])
    starts, ends, lower = starts[letters], ends[letters], ta.LOWER[data]
    h = np.stack([ta.word_hashes(lower, starts, ends),
                  ta.mix(ta.word_hashes(lower, starts, np.minimum(ends, starts + STEM)))], axis=1)
    per_text = kept[words]
    gap = 2 * np.arange(len(per_text))
    out = np.zeros((len(h) + gap[-1], 2), np.int64)
    out[np.arange(len(h)) + np.repeat(gap[:-1], np.diff(per_text))] = (h % np.uint64(size - 1)).astype(np.int64) + 1
    return out, per_text + gap


@dataclass
class ToxicityModel:
    """``products[w][j]``: for each place, the products with word j of the filters of width w."""

    products: list[list[np.ndarray]]
    filter_bias: np.ndarray
    out: np.ndarray
    bias: float
    languages: np.ndarray
    thresholds: np.ndarray

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The network's output and the guessed language of each text."""
        size = len(self.languages)
        logit, language = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for first, stop, data, offsets in ta.text_slices(texts, 1 << 19):
            places, per_text = word_places(data, offsets, size)
            best = []
            for parts in self.products:
                total = parts[0][places[:, 0]] + parts[0][places[:, 1]]
                for j, part in enumerate(parts[1:], 1):
                    total[:-j] += part[places[j:, 0]]
                    total[:-j] += part[places[j:, 1]]
                best.append(np.maximum.reduceat(total, per_text[:-1], axis=0))
            pooled = np.maximum(np.concatenate(best, axis=1) + self.filter_bias, 0)
            logit[first:stop] = pooled @ self.out + self.bias
            language[first:stop] = np.add.reduceat(self.languages[places[:, 0]], per_text[:-1], axis=0).argmax(axis=1)
        return logit, language

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity; 0.5 lies at the threshold of the text's language."""
        logit, language = self.logits(texts)
        return 1 / (1 + np.exp(-np.clip(logit - self.thresholds[language], -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", lang: str = "lang", most_per_class: int = 2500,
                 size: int = 1 << 16, width: int = 8, filters: int = 6, passes: int = 4) -> ToxicityModel:
    """Learn from at most ``most_per_class`` labelled documents of each class.

    Tasks turn the sampled texts into embedding places; only those come to the driver.
    A fifth of the sample sets the languages' thresholds and trains nothing. ``lang``
    teaches which words belong to which language. Without labelled texts of both classes
    every score is below 0.5.
    """
    chosen = sample_rows(labels, key, [label], most_per_class)
    with_lang = docs.select(key, lang).join(chosen.hint("broadcast"), key).dropDuplicates([key])
    rows = texts_of(docs, with_lang.fillna("", [lang]), key, text).select(text, label, lang)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_places(data, offsets, size)[0].astype(np.int32).tobytes()
                     for _, _, data, offsets in ta.text_slices(batch.column(0), 1)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1), batch.column(2)],
                                             names=["at", "label", "lang"])

    sample = sorted(rows.mapInArrow(placed, "at binary, label int, lang string").collect())
    names = sorted({r.lang for r in sample}) or [""]
    texts = [np.frombuffer(r.at, np.int32).reshape(-1, 2) for r in sample]
    y = np.array([r.label for r in sample], np.float64)
    spoken = np.array([names.index(r.lang) for r in sample], np.int64)
    held = np.arange(len(y)) % 5 == 4
    rng = np.random.default_rng(11)

    by_lang, by_class = np.ones((size, len(names))), np.ones((size, 2))
    for t, c, s, h in zip(texts, y, spoken, held, strict=True):
        seen = np.unique(t)
        by_lang[seen, s] += 1
        if not h:
            by_class[seen, int(c)] += 1
    languages = np.log(by_lang / by_lang.sum(axis=0)) - np.log(by_lang.sum(axis=1, keepdims=True))
    languages[0] = 0
    seen = np.array([(y[~held] == c).sum() + 2 for c in (0, 1)])
    lean = np.log(by_class[:, 1] / seen[1]) - np.log(by_class[:, 0] / seen[0])

    # The first number of an embedding starts as the word's lean towards toxic texts.
    embed = rng.normal(0, 0.05, (size, width))
    embed[:, 0] = lean - 1
    embed[0] = 0
    kernels = [rng.normal(0, 0.1, (w, width, filters)) for w in WIDTHS]
    for k in kernels:
        k[0, 0, 0] = 1.0
    filter_bias, out, bias = np.zeros(len(WIDTHS) * filters), rng.normal(0, 0.1, len(WIDTHS) * filters), -1.0
    out[::filters] = 0.5
    train = np.flatnonzero(~held)
    weight = np.where(y == 1, 0.5 / max(y.mean(), 0.01), 0.5 / max(1 - y.mean(), 0.01)) if len(y) else y
    for step in range(passes):
        rate = 0.05 / (1 + step)
        for i in rng.permutation(train):
            t = texts[i]
            x = embed[t].sum(axis=1)
            values, tops = [], []
            for k in kernels:
                total = x @ k[0]
                for j in range(1, len(k)):
                    total[:-j] += x[j:] @ k[j]
                tops.append(total.argmax(axis=0))
                values.append(total[tops[-1], np.arange(filters)])
            z = np.concatenate(values) + filter_bias
            pooled = np.maximum(z, 0)
            p = 1 / (1 + np.exp(-np.clip(pooled @ out + bias, -30, 30)))
            g = rate * (p - y[i]) * weight[i]
            back = g * out * (z > 0)
            out -= g * pooled
            bias -= g
            filter_bias -= back
            for w, (k, top) in enumerate(zip(kernels, tops, strict=True)):
                own = back[w * filters:(w + 1) * filters]
                for j in range(len(k)):
                    at = np.minimum(top + j, len(t) - 1)
                    change = own[:, None] * k[j].T
                    k[j] -= own * x[at].T
                    np.subtract.at(embed, t[at], change[:, None])
            embed[0] = 0

    model = ToxicityModel([[(embed @ part).astype(np.float32) for part in k] for k in kernels],
                          filter_bias, out, bias, languages.astype(np.float32), np.zeros(len(names)))
    if len(set(y)) == 2:
        model.thresholds = _thresholds(model, texts, y, spoken, held, len(names))
    return model


def _thresholds(model: ToxicityModel, texts: list[np.ndarray], y: np.ndarray, spoken: np.ndarray,
                held: np.ndarray, languages: int) -> np.ndarray:
    """For each language, the logit that parts the held classes with the fewest errors,
    mid-way between neighbouring texts; a language with few texts uses those of all."""
    logit = np.zeros(len(y))
    for i in np.flatnonzero(held):
        best = [np.max(sum(np.concatenate([part[texts[i][j:]].sum(axis=1), np.zeros((j, part.shape[1]))])
                           for j, part in enumerate(parts)), axis=0) for parts in model.products]
        logit[i] = np.maximum(np.concatenate(best) + model.filter_bias, 0) @ model.out + model.bias

    def cut(rows: np.ndarray) -> float:
        order = rows[np.argsort(logit[rows])]
        wrong = np.concatenate([[0], np.cumsum(y[order])]) + np.concatenate([np.cumsum((1 - y[order])[::-1])[::-1], [0]])
        edges = np.concatenate([[logit[order[0]] - 1], logit[order], [logit[order[-1]] + 1]])
        best = np.flatnonzero(wrong == wrong.min())
        widest = best[np.argmax(edges[best + 1] - edges[best])]
        return float((edges[widest] + edges[widest + 1]) / 2)

    overall = cut(np.flatnonzero(held))
    own = [np.flatnonzero(held & (spoken == s)) for s in range(languages)]
    return np.array([cut(r) if min((y[r] == 1).sum(), (y[r] == 0).sum()) >= 20 else overall for r in own])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score",
                   keep_text: bool = False) -> DataFrame:
    """Add column ``name``, the probability of toxicity; NULL and empty texts score low.

    Other columns stay; the text only with ``keep_text``. A column already called
    ``name`` is replaced.
    """
    keep = [c for c in docs.columns if c != name and (keep_text or c != text)]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            yield ta.with_columns(batch, keep, {name: shared.value.scores(texts)})

    schema = docs.select(*keep).schema.add(name, "double")
    return docs.select(*keep, *([] if keep_text else [text])).mapInArrow(score, schema)
