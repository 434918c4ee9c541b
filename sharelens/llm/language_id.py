"""Language identification with a convolutional network over bytes.

The network slides filters of several widths over one-hot bytes, keeps the
largest response of each filter in a window of fixed length and feeds them to a
softmax. A filter is a table of 256 weights for each of its places, so a
convolution is a sum of table rows. It is trained in NumPy on the driver, on a bounded
sample, and applied to every window of every text on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.llm import kernels
from sharelens.llm.rows import labelled_sample

WIDTHS, FILTERS, WINDOW = (2, 3, 4), 8, 256
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Filter tables ``(width, 256, filters)`` by width, and the softmax layer on top."""

    languages: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Responses ``(place, window, filter)`` of the filters of each width."""
        rows = windows.T.astype(np.intp)
        for table in self.tables:
            span = len(rows) - len(table) + 1
            response = np.take(table[0], rows[:span], axis=0)
            for j in range(1, len(table)):
                response += np.take(table[j], rows[j : j + span], axis=0)
            yield response

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """The largest response of each filter in each window of bytes."""
        return np.concatenate([r.max(0) for r in self.responses(windows)], 1)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of some documents in windows of ``WINDOW`` bytes, padded with 0, and the document of each."""
    counts = -(-np.diff(offsets) // WINDOW)
    owner = np.repeat(np.arange(len(counts)), counts)
    begins = offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    places = begins[:, None] + np.arange(WINDOW)
    inside = places < offsets[owner + 1][:, None]
    return np.where(inside, data[np.minimum(places, max(len(data) - 1, 0))], 0).astype(np.uint8), owner


def train(texts: list[str], labels: list[str], epochs: int = 6, windows_per_text: int = 4, seed: int = 0) -> ByteNetwork:
    """Fit a network to labelled texts with Adam on the cross-entropy of single windows."""
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    data, offsets = kernels.utf8(pa.array([t.lower() for t in texts], pa.string()))
    windows, owner = text_windows(data, offsets)
    order = rng.permutation(len(owner))
    rank = pd.Series(order).groupby(owner[order]).cumcount().to_numpy()
    chosen = order[rank < windows_per_text]
    windows, target = windows[chosen], np.array([languages.index(x) for x in labels])[owner[chosen]]

    count = FILTERS * len(WIDTHS)
    parts = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    parts += [rng.normal(0, 0.3, (count, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    first, second, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    net = ByteNetwork(languages, parts[:-2], parts[-2], parts[-1])
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 64)):
            responses = list(net.responses(windows[batch]))
            pooled, places = (np.concatenate(x, 1) for x in ([r.max(0) for r in responses], [r.argmax(0) for r in responses]))
            error = net.probabilities(pooled)
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= max(len(batch), 1)
            back = (error @ net.weights.T) * (pooled > 0)
            slopes = []
            for k, table in enumerate(net.tables):
                slope, own = np.zeros_like(table), slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(len(table)):
                    byte = np.take_along_axis(windows[batch], places[:, own] + j, 1)
                    np.add.at(slope[j], (byte, np.arange(FILTERS)), back[:, own])
                slopes.append(slope)
            slopes += [np.maximum(pooled, 0).T @ error, error.sum(0)]
            step += 1
            for part, slope, m, v in zip(parts, slopes, first, second, strict=True):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                part -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_languages(labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 600) -> ByteNetwork | None:
    """Train on about ``per_language`` documents of each language; None if no row has a text and a language."""
    sample = labelled_sample(labelled.select(id, text, lang).where(F.length(text) > 0), id, lang, per_language).toPandas()
    sample = sample.sort_values([id, text])
    return train(sample[text].tolist(), sample[lang].tolist()) if len(sample) else None


def language_of(net: ByteNetwork | None, text: str | Column) -> Column:
    """Struct column ``(lang, score)``: the likeliest language of a whole text and its mean probability.

    The language is ``und`` with score 0 where the text is null or has no letter, or
    where there is no network.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(lowered: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in lowered:
            data, offsets = kernels.utf8(column)
            lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names, scores = np.full(len(column), UNKNOWN, object), np.zeros(len(column))
            for first, last in kernels.slabs(offsets, 1 << 16) if net else ():
                sums = np.zeros((last - first, len(net.languages)))
                # A long document comes alone and goes through the network in parts.
                step = max(WINDOW, 1 << 16) if last - first == 1 else 1 << 62
                windows_seen = np.zeros(last - first)
                for low in range(int(offsets[first]), int(offsets[last]), step):
                    bounds = offsets[first : last + 1] if step > 1 << 61 else np.array([low, min(low + step, offsets[last])])
                    windows, owner = text_windows(data, bounds)
                    np.add.at(sums, owner, net.probabilities(net.pooled(windows)))
                    windows_seen += np.bincount(owner, minlength=last - first)
                means = sums / np.maximum(windows_seen, 1)[:, None]
                names[first:last], scores[first:last] = np.array(net.languages, object)[means.argmax(1)], means.max(1)
            names[~lettered], scores[~lettered] = UNKNOWN, 0
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.clip(scores, 0, 1))], ["lang", "score"])

    return identify(F.lower(text))


def with_known_language(docs: DataFrame, net: ByteNetwork | None, text: str = "text", min_score: float = 0.3) -> DataFrame:
    """``docs`` without texts whose language is unknown or has a score below ``min_score``."""
    told = docs.withColumn("_language", language_of(net, text))
    return told.where((F.col("_language.lang") != UNKNOWN) & (F.col("_language.score") >= min_score)).drop("_language")
