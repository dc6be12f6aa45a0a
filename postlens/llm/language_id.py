"""Language identification by a small convolutional network over bytes.

A text is cut into overlapping windows of a fixed number of bytes.  Filters of
several widths slide over the embedded bytes of a window, the largest answer of
each filter is kept, and a softmax layer turns those into a probability for
every language.  A text's probabilities are the mean over all of its windows,
weighted by the letters in them, so that a quotation in another language does
not decide.  The network is trained in numpy on labelled excerpts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.sampling import balanced_sample, class_sizes, excerpt, held_out
from postlens.llm.words import FOLDED, Texts, slices

WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8

#: What stands for a text without any letter.
UNDETERMINED = "und"

#: Training texts for each language, and characters taken from each.
SAMPLE_PER_CLASS = 1000
SAMPLE_CHARS = 600

STEPS = 900
BATCH = 96
RATE = 4e-3

#: Windows that go through the network at once.
_AT_ONCE = 512


def windows_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and folded bytes of every window.

    Neighbouring windows share the bytes that the widest filter needs, so no
    place is missed; the last window of a text is padded with blanks.
    """
    step, length = WINDOW - max(WIDTHS) + 1, np.diff(texts.bounds)
    count = np.maximum(1, -(-np.maximum(length - max(WIDTHS) + 1, 1) // step))
    text = np.repeat(np.arange(len(texts)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = (texts.bounds[:-1][text] + nth * step)[:, None] + np.arange(WINDOW)
    inside = at < texts.bounds[1:][text][:, None]
    data = np.append(FOLDED[texts.data], np.uint8(0))
    return text, np.where(inside, data[np.where(inside, at, 0)], 0).astype(np.uint8)


@dataclass
class ByteNetwork:
    """Weights: bytes to vectors, one bank of filters for each width, and the softmax layer."""

    languages: list[str]
    embedding: np.ndarray
    banks: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], random: np.random.Generator) -> ByteNetwork:
        def draw(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        return cls(
            languages,
            random.standard_normal((256, EMBEDDING)).astype(np.float32) * np.float32(0.5),
            [draw(w * EMBEDDING, FILTERS) for w in WIDTHS],
            [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
            draw(FILTERS * len(WIDTHS), len(languages)),
            np.zeros(len(languages), np.float32),
        )

    def parts(self) -> list[np.ndarray]:
        return [self.embedding, *self.banks, *self.biases, self.weights, self.bias]

    def _stretches(self, embedded: np.ndarray, width: int) -> np.ndarray:
        """Every run of `width` byte vectors as one row."""
        n, length, size = embedded.shape
        view = np.lib.stride_tricks.sliding_window_view(embedded.reshape(n, length * size), width * size, axis=1)
        return view[:, ::size].reshape(-1, width * size)

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Largest answer of each filter; the stretches and where the answers were, for learning."""
        embedded, tops, runs, places = self.embedding[windows], [], [], []
        for width, bank, bias in zip(WIDTHS, self.banks, self.biases):
            run = self._stretches(embedded, width)
            answers = (run @ bank).reshape(len(windows), -1, FILTERS)
            tops.append(answers.max(axis=1) + bias)
            runs.append(run)
            places.append(answers)
        return np.concatenate(tops, axis=1), runs, places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for at in range(0, len(windows), _AT_ONCE):
            top = self.pooled(windows[at : at + _AT_ONCE])[0]
            out[at : at + _AT_ONCE] = _softmax(np.maximum(top, 0) @ self.weights + self.bias)
        return out

    def gradients(self, windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross entropy, in the order of parts()."""
        n = len(windows)
        top, runs, places = self.pooled(windows)
        active = np.maximum(top, 0)
        error = _softmax(active @ self.weights + self.bias)
        error[np.arange(n), target] -= 1
        error /= n
        back = (error @ self.weights.T) * (top > 0)
        embedding, banks, biases = np.zeros_like(self.embedding), [], []
        for k, (width, bank, run, answers) in enumerate(zip(WIDTHS, self.banks, runs, places)):
            own, place = back[:, k * FILTERS : (k + 1) * FILTERS], answers.argmax(axis=1)
            rows = run.reshape(n, -1, width * EMBEDDING)[np.arange(n)[:, None], place]
            banks.append(np.einsum("nfi,nf->if", rows, own))
            biases.append(own.sum(axis=0))
            to_bytes = np.einsum("nf,if->nfi", own, bank).reshape(n, FILTERS, width, EMBEDDING)
            letters = windows[np.arange(n)[:, None, None], place[:, :, None] + np.arange(width)]
            np.add.at(embedding, letters.ravel(), to_bytes.reshape(-1, EMBEDDING))
        return [embedding, *banks, *biases, active.T @ error, error.sum(axis=0)]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text; texts without a letter are undetermined with 0.

        So is every text if no language was learnt.
        """
        if not self.languages:
            return [UNDETERMINED] * len(column), np.zeros(len(column))
        names, scores = [], np.zeros(len(column))
        known = np.array([t.is_valid and any(map(str.isalpha, t.as_py())) for t in column], bool)
        for first, texts in slices(column):
            text, windows = windows_of(texts)
            weight = (windows != 0).sum(axis=1) + 1e-3
            total = np.zeros((len(texts), len(self.languages)))
            np.add.at(total, text, self.probabilities(windows) * weight[:, None])
            total /= total.sum(axis=1, keepdims=True)
            names += [self.languages[i] for i in total.argmax(axis=1)]
            scores[first : first + len(texts)] = total.max(axis=1)
        return [n if k else UNDETERMINED for n, k in zip(names, known)], np.where(known, np.clip(scores, 0, 1), 0.0)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(examples: list[tuple[str, str]], seed: int = 7) -> ByteNetwork:
    """Fit a network to (text, language) pairs with Adam; the same pairs give the same network."""
    languages = sorted({language for _, language in examples})
    random = np.random.default_rng(seed)
    network = ByteNetwork.new(languages, random)
    groups = [[] for _ in languages]
    for first, texts in slices(pa.array([t for t, _ in examples], pa.string())):
        text, windows = windows_of(texts)
        filled = (windows != 0).sum(axis=1) >= min(20, WINDOW)
        for t, window in zip(text[filled], windows[filled]):
            groups[languages.index(examples[first + t][1])].append(window)
    present = [k for k, group in enumerate(groups) if group]
    if len(present) < 2:
        return network
    groups = [np.array(group) for group in groups]
    first, second = ([np.zeros_like(p) for p in network.parts()] for _ in range(2))
    for step in range(1, STEPS + 1):
        target = random.choice(present, BATCH)
        windows = np.array([groups[k][random.integers(len(groups[k]))] for k in target])
        rate = RATE * (1 - step / (STEPS + 1))
        for part, gradient, m, v in zip(network.parts(), network.gradients(windows, target), first, second):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            part -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def fit(documents: DataFrame) -> ByteNetwork:
    """Learn from text and lang of the documents that are not held out."""
    known = documents.select("doc_id", "text", "lang").where(~held_out(F.col("doc_id")) & F.length("text").isNotNull())
    sizes = class_sizes(known, "lang")
    picked = balanced_sample(known, "doc_id", "lang", SAMPLE_PER_CLASS, sizes)
    rows = picked.select("doc_id", "lang", excerpt(F.col("text"), F.col("doc_id"), SAMPLE_CHARS).alias("text")).collect()
    return train([(r.text, r.lang) for r in sorted(rows, key=lambda r: (r.doc_id, r.text))])


def identifier(network: ByteNetwork) -> Callable[[Column], Column]:
    """A column function: text to struct(lang, score). Null or letterless texts are `und` with score 0."""

    @F.arrow_udf("lang string, score double")
    def language(text: pa.Array) -> pa.Array:
        names, scores = network.predict(text)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return language
