"""Text quality by compression.

Two zstandard dictionaries are built from good and from bad labelled text. A text that shares
its words and form with good text gets smaller with the good dictionary, and the reverse. The
difference of the two compressed sizes, over the text's length, is calibrated to a probability
together with the mean compressed size, which tells endless repetition from prose.

Texts are compressed in short blocks. Over a long run a compressor learns from the text itself
and the dictionaries would stop to matter.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from forecastle.llm.common import fit_logistic, labelled_sample, per_text, text_rows

DICTIONARY_BYTES = 1_000_000
# A text's share of a dictionary is taken in slices of about this size or, if it is less, in one.
SLICE_BYTES = 256
BLOCK_BYTES = 1024
LEVEL = 3
MAX_LABELLED = 12_000
# Multiples of the golden ratio spread evenly between whole numbers.
GOLDEN = 0.6180339887498949


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False)


def slices(data: bytes, share: int, shift: float) -> Iterator[bytes]:
    """``share`` bytes of ``data`` in evenly spaced slices; ``shift`` (0 to 1) moves them along."""
    if len(data) <= share:
        yield data
        return
    n = max(1, share // SLICE_BYTES)
    size, step = share // n, len(data) / n
    for i in range(n):
        start = int(i * step + shift * (step - size))
        yield data[start : start + size]


def build_dictionary(texts: list[str]) -> bytes:
    """An even share of every text, taken from all over it, up to the size of a dictionary."""
    share = max(1, DICTIONARY_BYTES // max(1, len(texts)))
    found = (part for i, text in enumerate(texts) for part in slices(text.encode(), share, i * GOLDEN % 1))
    return b"".join(found)[:DICTIONARY_BYTES] or b" "


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of a logistic calibration."""

    good: bytes
    bad: bytes
    centre: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]

    def features(self, text: str) -> tuple[float, float]:
        """Difference and mean of the compressed sizes, per byte of the whole text."""
        data = text.encode() or b" "
        sizes = [0, 0]
        for i, compressor in enumerate((_compressor(self.good), _compressor(self.bad))):
            for at in range(0, len(data), BLOCK_BYTES):
                sizes[i] += len(compressor.compress(data[at : at + BLOCK_BYTES]))
        return (sizes[0] - sizes[1]) / len(data), (sizes[0] + sizes[1]) / 2 / len(data)

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is good."""
        found = np.array([self.features(text) for text in texts]).reshape(-1, 2)
        z = (found - self.centre) / self.scale @ np.array(self.weights[1:]) + self.weights[0]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_quality(examples: list[tuple[str, int]]) -> QualityModel:
    """Fit on (text, label) pairs in random order, label 1 for good text.

    Half of the pairs fill the dictionaries and the other half calibrate, since a text is
    always small under a dictionary that contains it. Without examples every text scores 0.5.
    """
    first, second = examples[::2], examples[1::2]
    good = build_dictionary([t for t, label in first if label == 1])
    bad = build_dictionary([t for t, label in first if label != 1])
    if not second:
        return QualityModel(good, bad, (0.0, 0.0), (1.0, 1.0), (0.0, 0.0, 0.0))
    raw = QualityModel(good, bad, (0.0, 0.0), (1.0, 1.0), (0.0, 0.0, 0.0))
    x = np.array([raw.features(text) for text, _ in second])
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    weights = fit_logistic((x - centre) / scale, np.array([label == 1 for _, label in second], float))
    return QualityModel(good, bad, tuple(centre), tuple(scale), tuple(weights))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled: int = MAX_LABELLED,
) -> QualityModel:
    """Fit on at most ``max_labelled`` rows of ``labels``, chosen by a hash of their id.

    Each dictionary holds at most ``DICTIONARY_BYTES`` of the texts with its label: with more
    texts, every one gives a smaller part.
    """
    return fit_quality(labelled_sample(docs, labels, id_col, text_col, label_col, max_labelled))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id`` and ``score``, the probability that the whole text is good.

    A null text counts as empty; empty texts are scored like any other. Repeated rows are
    scored one by one; further columns are ignored.
    """
    return per_text(
        text_rows(docs, id_col, text_col), "score double", lambda texts: {"score": pa.array(model.score(texts), pa.float64())}
    )
