"""Text quality by compression: a text is good if good examples help more to compress it than bad ones.

Two zstandard dictionaries hold excerpts of good and of bad labelled texts.
Texts are first reduced to their layout (letters, capitals, digits, marks and
repeated words), so that the dictionaries learn form rather than vocabulary
and serve every language.  A text is compressed in short blocks, each on its
own: otherwise a long text would mostly be compressed by its own beginning.
The difference of the two sizes, divided by the larger, is turned into a
probability by a logistic curve fitted on labelled texts of which no part is
in a dictionary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.sampling import labelled_excerpts

#: Bytes of text in a dictionary, of one excerpt in it, and of a block compressed on its own.
DICTIONARY_BYTES = 1 << 19
EXCERPT_BYTES = 1000
BLOCK_BYTES = 256

#: A text is kept if its chance of being good is at least this.
GOOD_FROM = 0.3

#: Training texts for each label, and characters taken from each.
SAMPLE_PER_CLASS = 1200
SAMPLE_CHARS = 4000

#: What a frame takes even for an empty block.
_FRAME_BYTES = 6

_LAYOUT = bytes(
    ord("a") if 97 <= b <= 122 or b >= 128 else ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else b
    for b in range(256)
)


def layout(text: str) -> bytes:
    """The text's form: letters as a or A, digits as 0, a word equal to the one before it as =."""
    words = text.encode("utf-8", "replace").split(b" ")
    marked = [b"=" if word == before else word.translate(_LAYOUT) for before, word in zip([None, *words], words)]
    return b" ".join(marked)


@dataclass
class CompressionModel:
    """Dictionary contents and the logistic curve: chance of good = 1 / (1 + exp(-(slope * d + shift)))."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    shift: float = 0.0

    def differences(self, texts: Iterable[str]) -> np.ndarray:
        """(size with the bad dictionary - size with the good one) / the larger, for each text."""
        good, bad = (
            zstandard.ZstdCompressor(
                level=3,
                write_content_size=False,
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            )
            for content in (self.good, self.bad)
        )
        out = []
        for text in texts:
            form, with_good, with_bad = layout(text), 0, 0
            for at in range(0, len(form), BLOCK_BYTES):
                block = form[at : at + BLOCK_BYTES]
                with_good += len(good.compress(block)) - _FRAME_BYTES
                with_bad += len(bad.compress(block)) - _FRAME_BYTES
            out.append((with_bad - with_good) / max(with_good, with_bad, 1))
        return np.array(out, float)

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.shift, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the weighted logistic curve, by Newton steps with a little shrinkage."""
    rows, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - 1e-3 * beta
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += step / max(1.0, np.abs(step).max() / 5)
    return float(beta[0]), float(beta[1])


def _dictionary(texts: list[str], seed: int) -> bytes:
    """Excerpts at random places of the texts, up to DICTIONARY_BYTES."""
    forms, random, parts, total = [layout(t) for t in texts if t], np.random.default_rng(seed), [], 0
    most = min(DICTIONARY_BYTES, 4 * sum(map(len, forms)))
    while forms and total < most:
        form = forms[random.integers(len(forms))]
        at = int(random.integers(max(1, len(form) - EXCERPT_BYTES + 1)))
        parts.append(form[at : at + EXCERPT_BYTES])
        total += len(parts[-1]) + 1
    return b"\n".join(parts) or b"\n" * 8


def train(examples: list[tuple[str, int]], sizes: dict) -> CompressionModel:
    """Learn from (text, 0 or 1) pairs; `sizes` has how many rows each label has in all.

    Two thirds of the texts fill the dictionaries, the others set the curve.
    With one label only, every text gets that label's share as its score.
    """
    inside = [x for i, x in enumerate(examples) if i % 3]
    outside = [x for i, x in enumerate(examples) if i % 3 == 0]
    model = CompressionModel(*(_dictionary([t for t, label in inside if label == k], k) for k in (1, 0)))
    x, y = model.differences([t for t, _ in outside]), np.array([label for _, label in outside])
    total = sum(sizes.values())
    if len(set(y.tolist())) < 2:
        share = (sizes.get(1, 0) + 0.5) / (total + 1)
        model.shift = float(np.log(share / (1 - share)))
        return model
    weight = np.where(y == 1, sizes[1] / (y == 1).sum(), sizes[0] / (y == 0).sum()) * len(y) / total
    model.slope, model.shift = fit_logistic(x, y, weight)
    return model


def fit(documents: DataFrame, labels: DataFrame) -> CompressionModel:
    """Learn from labels.quality; held-out documents are not used."""
    return train(*labelled_excerpts(documents, labels, "quality", SAMPLE_PER_CLASS, SAMPLE_CHARS))


def scorer(model: CompressionModel) -> Callable[[Column], Column]:
    """A column function: text to the chance, 0 to 1, that it is good. Null counts as an empty text."""

    @F.arrow_udf("double")
    def quality(text: pa.Array) -> pa.Array:
        return pa.array(model.scores(t.as_py() or "" for t in text), pa.float64())

    return quality
