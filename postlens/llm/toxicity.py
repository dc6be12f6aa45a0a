"""Toxicity scores from boosted trees over a few dense features of the text.

The lexicon is learnt: words, and beginnings of words, that toxic training
texts use far more often than clean ones, so that inflected insults of any
language count.  Other training texts then fit the trees over densities of
lexicon words, their nearness to second-person words, capitals, punctuation and
obfuscated spelling; a third part calibrates the result to a probability.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.sampling import labelled_excerpts
from postlens.llm.words import FOLDED, Hasher, Texts, Words, slices, split_words

#: Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos "
    "du dich dir dein deine ihr euch euer sie ihnen tú ti usted ustedes vosotros"
).split()

#: A lexicon word this many words or fewer from a second-person word counts as aimed at the reader.
NEAR = 5

#: Beginnings of words, in bytes, that the lexicon may hold; 0 is the whole word.
STEMS = (0, 4, 5, 6, 7, 8)

#: A term needs so many toxic training texts, and must be so many times likelier there.
LEAST_TEXTS = 4
LEAST_RATIO = 5.0
STRONG_RATIO = 25.0

FEATURES = (
    "log_words", "lexicon_density", "strong_density", "lexicon_count", "strong_count", "mean_weight",
    "near_reader", "capital_share", "exclamation_rate", "punctuation_rate", "obfuscation_rate",
)

#: Training texts for each label, and characters taken from each.
SAMPLE_PER_CLASS = 1800
SAMPLE_CHARS = 6000

TREES = 15
DEPTH = 3

_VECTOR, _RAW, _CHANCE, _VOTE, _SCORE = (f"__toxicity_{x}" for x in ("vector", "raw", "chance", "vote", "score"))


def _hashes(terms: list[str]) -> np.ndarray:
    words, _ = split_words(next(slices(pa.array(terms)))[1])
    return np.unique(words.hash)


def _terms(words: Words, hasher: Hasher, stem: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words are at least `stem` bytes long, and the hash of that beginning."""
    if stem == 0:
        return np.arange(len(words.start)), words.hash
    at = np.flatnonzero(words.end - words.start > stem)
    return at, hasher(words.start[at], words.start[at] + stem)


@dataclass
class Lexicon:
    """Term hashes in order, with the log of how much likelier they are in toxic texts."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, words: Words, hasher: Hasher) -> np.ndarray:
        """The largest weight among each word's terms; 0 if it has none."""
        found = np.zeros(len(words.start))
        if len(self.terms):
            for stem in STEMS:
                at, h = _terms(words, hasher, stem)
                place = np.minimum(np.searchsorted(self.terms, h), len(self.terms) - 1)
                found[at] = np.maximum(found[at], np.where(self.terms[place] == h, self.weights[place], 0))
        return found


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> Lexicon:
    """Terms by the share of toxic and of clean texts that use them."""
    found = []
    for first, part in slices(pa.array(texts, pa.string())):
        words, hasher = split_words(part)
        for stem in STEMS:
            at, h = _terms(words, hasher, stem)
            found.append(np.unique(np.column_stack([h, (words.text[at] + first).astype(np.uint64)]), axis=0))
    if not found:
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0))
    pairs = np.unique(np.concatenate(found), axis=0)
    terms, which = np.unique(pairs[:, 0], return_inverse=True)
    is_toxic = toxic[pairs[:, 1].astype(np.int64)] == 1
    with_toxic, with_clean = (np.bincount(which[m], minlength=len(terms)) for m in (is_toxic, ~is_toxic))
    ratio = (with_toxic + 0.1) / ((toxic == 1).sum() + 1) * ((toxic == 0).sum() + 1) / (with_clean + 0.5)
    kept = (with_toxic >= LEAST_TEXTS) & (ratio >= LEAST_RATIO)
    return Lexicon(terms[kept], np.log(ratio[kept]))


def features(texts: Texts, lexicon: Lexicon, readers: np.ndarray) -> np.ndarray:
    """One row of FEATURES for each text; all are 0 for a text without words."""
    n = len(texts)
    words, hasher = split_words(texts)
    weight = lexicon.weigh(words, hasher)
    hit, strong = weight > 0, weight >= np.log(STRONG_RATIO)
    addressed = np.concatenate([[0], np.cumsum(np.isin(words.hash, readers))])
    place = np.arange(len(words.text))
    first, last = (np.searchsorted(words.text, words.text, side=side) for side in ("left", "right"))
    near = addressed[np.minimum(place + NEAR + 1, last)] - addressed[np.maximum(place - NEAR, first)] > 0

    data = texts.data
    letter = FOLDED[data] >= 97
    between = np.zeros(len(data), bool)
    between[1:-1] = letter[:-2] & letter[2:] & ~letter[1:-1] & np.isin(data[1:-1], np.frombuffer(b"0134578@$*!+", np.uint8))

    def bytes_of(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marked)])
        return total[texts.bounds[1:]] - total[texts.bounds[:-1]]

    def words_of(marked: np.ndarray) -> np.ndarray:
        return np.bincount(words.text[marked], minlength=n)

    total = words_of(np.ones(len(words.text), bool))
    least = np.maximum(total, 1)
    capitals = (data >= 65) & (data <= 90)
    marks = (data > 32) & (data < 127) & (FOLDED[data] == 0)
    rows = np.column_stack([
        np.log1p(total),
        words_of(hit) / least,
        words_of(strong) / least,
        np.log1p(words_of(hit)),
        np.log1p(words_of(strong)),
        np.bincount(words.text, weights=weight, minlength=n) / least,
        words_of(hit & near) / least,
        bytes_of(capitals) / np.maximum(bytes_of(letter), 1),
        bytes_of(data == 33) / least,
        bytes_of(marks) / least,
        bytes_of(between) / least,
    ])
    return np.where(total[:, None] > 0, rows, 0.0)


def _features(column: pa.Array, lexicon: Lexicon) -> np.ndarray:
    readers = _hashes(SECOND_PERSON)
    parts = [features(texts, lexicon, readers) for _, texts in slices(column)]
    return np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))


def featurizer(lexicon: Lexicon) -> Callable[[Column], Column]:
    """A column function: text to its FEATURES as an array. Null counts as an empty text."""

    @F.arrow_udf("array<double>")
    def dense(text: pa.Array) -> pa.Array:
        rows = _features(text, lexicon)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES), rows.ravel())

    return dense


@dataclass
class ToxicityModel:
    """The lexicon, and the trees with their calibration; without those every text scores `share`."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float = 0.0

    def score(self, documents: DataFrame, text: str = "text", output: str = "toxicity") -> DataFrame:
        """The rows with one more column: the chance, 0 to 1, that the text is toxic."""
        if self.trees is None or self.calibration is None:
            return documents.withColumn(output, F.lit(self.share))
        kept = [c for c in documents.columns if c != output]
        rows = documents.withColumn(_VECTOR, array_to_vector(featurizer(self.lexicon)(F.col(text))))
        rows = self.trees.transform(rows).withColumn(_CHANCE, vector_to_array(_CHANCE)[1])
        score = F.least(F.greatest(F.col(_SCORE), F.lit(0.0)), F.lit(1.0))
        return self.calibration.transform(rows).select(*kept, score.alias(output))


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from labels.toxic; held-out documents are not used."""
    examples, sizes = labelled_excerpts(documents, labels, "toxic", SAMPLE_PER_CLASS, SAMPLE_CHARS)
    texts, toxic = [t for t, _ in examples], np.array([label for _, label in examples], int)
    part = np.arange(len(texts)) % 5
    for_words = part < 2
    lexicon = learn_lexicon([t for t, x in zip(texts, for_words) if x], toxic[for_words])
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    if any(len(set(toxic[x].tolist())) < 2 for x in (for_words, (part == 2) | (part == 3), part == 4)):
        return ToxicityModel(lexicon, None, None, share)

    rows = _features(pa.array(texts, pa.string()), lexicon)
    weight = np.array([sizes[k] / (toxic == k).sum() for k in (0, 1)])
    weight /= weight.max()
    learnt = documents.sparkSession.createDataFrame(
        [(int(p), float(y), float(weight[y]), r.tolist()) for p, y, r in zip(part, toxic, rows) if p >= 2],
        "part int, label double, weight double, dense array<double>",
    )
    learnt = learnt.coalesce(1).withColumn(_VECTOR, array_to_vector("dense")).cache()
    trees = GBTClassifier(
        featuresCol=_VECTOR, labelCol="label", weightCol="weight", predictionCol=_VOTE,
        maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1,
    ).setProbabilityCol(_CHANCE).setRawPredictionCol(_RAW).fit(learnt.where("part < 4"))
    judged = trees.transform(learnt.where("part = 4")).withColumn(_CHANCE, vector_to_array(_CHANCE)[1])
    calibration = IsotonicRegression(
        featuresCol=_CHANCE, labelCol="label", weightCol="weight", predictionCol=_SCORE
    ).fit(judged)
    learnt.unpersist()
    return ToxicityModel(lexicon, trees, calibration, share)
