"""Toxicity by a convolutional text classifier.

A word's embedding is the mean of hashed embeddings of the word and of its beginnings, so that
inflected and compounded forms share what is learned. Filters of several widths slide over the
words, and each reports its highest response anywhere in the text: a single insult counts as
much in a long document as in a short one. The network is trained in NumPy.

The decision threshold is calibrated for each language. The language is guessed from the
text's own function words, so nothing but the text enters a score.
"""

from __future__ import annotations

import functools
import uuid
import zlib
from array import array
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecastle.llm.common import fit_logistic, labelled_sample, per_text, text_rows

BUCKETS = 1 << 18
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4  # for each width
PREFIXES = (3, 4, 5, 6)
BUCKETS_PER_WORD = 1 + len(PREFIXES)
EPOCHS = 4
LEARNING_RATE = 0.05
MAX_LABELLED = 12_000
REMEMBERED_WORDS = 300_000
# A language gets its own threshold from this many labelled texts of either kind.
LABELLED_PER_LANGUAGE = 20
# Function words by which a text's language is guessed.
FUNCTION_WORDS = {
    "en": "a and are as at be by for from in is it of on or that the this to was with",
    "de": "auf das dem den der des die ein eine für ist mit nicht sich und von zu",
    "fr": "au dans des du elle est et la le les par pour que qui sur un une",
    "es": "con del el en es las los no para por que se su una y",
}
LANGUAGES = tuple(FUNCTION_WORDS)


@functools.cache
def _language_votes() -> dict[str, np.ndarray]:
    """For each function word, its vote per language; a shared word's vote is divided."""
    votes: dict[str, np.ndarray] = {}
    for i, words in enumerate(FUNCTION_WORDS.values()):
        for word in words.split():
            votes.setdefault(word, np.zeros(len(LANGUAGES), np.float32))[i] = 1
    return {word: vote / vote.sum() for word, vote in votes.items()}


def normal_word(token: str) -> str:
    """Lower case, without what is neither a letter nor a digit at either end."""
    word = token.lower()
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while start < end and not word[end - 1].isalnum():
        end -= 1
    return word[start:end]


def word_buckets(word: str) -> list[int]:
    """Embedding rows of a word: one for itself and one for each of its beginnings."""
    parts = [f"{word}$", *(word[:n] for n in PREFIXES)]
    return [zlib.crc32(part.encode()) % BUCKETS for part in parts]


class Vocabulary:
    """Numbers words as they come. Number 0 is padding."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}
        self.flat_buckets = array("i", [0] * BUCKETS_PER_WORD)
        self.votes: list[np.ndarray] = [np.zeros(len(LANGUAGES), np.float32)]

    def buckets(self, start: int = 0) -> np.ndarray:
        """The embedding rows of each word from number ``start`` on."""
        return np.array(self.flat_buckets[start * BUCKETS_PER_WORD :]).reshape(-1, BUCKETS_PER_WORD)

    def read(self, text: str) -> np.ndarray:
        """The text's words as numbers, padded so that every filter fits."""
        tokens = text.split()
        numbers = self.numbers
        for token in set(tokens).difference(numbers):
            word = normal_word(token)
            numbers[token] = len(self.votes)
            self.flat_buckets.extend(word_buckets(word))
            self.votes.append(_language_votes().get(word, self.votes[0]))
        padding = max(WIDTHS)
        return np.fromiter([*map(numbers.__getitem__, tokens), *[0] * padding], np.int32, len(tokens) + padding)


@dataclass
class ToxicityModel:
    """Weights of the network, its calibration, and a threshold for each language."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]  # width: (width, dimensions, filters)
    output: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shifts: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES) + 1))
    key: str = field(default_factory=lambda: uuid.uuid4().hex)  # the same in every task

    def word_responses(self, buckets: np.ndarray) -> np.ndarray:
        """What each word adds to every filter at every place in it."""
        vectors = self.embeddings[buckets].mean(axis=1)
        return np.concatenate([vectors @ w for width in WIDTHS for w in self.filters[width]], axis=1)

    def pooled(self, responses: np.ndarray) -> np.ndarray:
        """Each filter's highest response over a text, at least zero."""
        highest, column = [], 0
        for width in WIDTHS:
            places = len(responses) - width + 1
            total = responses[:places, column : column + FILTERS]
            for j in range(1, width):
                column += FILTERS
                total = total + responses[j : j + places, column : column + FILTERS]
            column += FILTERS
            highest.append(total.max(axis=0))
        return np.maximum(np.concatenate(highest), 0)

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic; 0.5 is its language's threshold."""
        reader = _reader(self)
        raw, language = reader.run(texts)
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.shifts[language], -30, 30)))


class Reader:
    """Runs a model over texts and remembers each word's responses."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.words = Vocabulary()
        self.responses = np.zeros((0, FILTERS * sum(WIDTHS)), np.float32)
        self.votes = np.zeros((0, len(LANGUAGES)), np.float32)

    def look_up(self) -> None:
        """Compute the responses of words that are new; padding has none."""
        known = len(self.responses)
        new = self.model.word_responses(self.words.buckets(known))
        if not known:
            new[0] = 0
        self.responses = np.concatenate([self.responses, new.astype(np.float32)])
        self.votes = np.concatenate([self.votes, np.array(self.words.votes[known:])])

    def run(self, texts: list[str], at_once: int = 500) -> tuple[np.ndarray, np.ndarray]:
        """The network's output for each text, and its language's number."""
        raw, language = [], []
        for start in range(0, len(texts), at_once):
            if len(self.responses) > REMEMBERED_WORDS:
                self.forget()
            numbers = [self.words.read(text) for text in texts[start : start + at_once]]
            if len(self.words.votes) > len(self.responses):
                self.look_up()
            for own in numbers:
                raw.append(float(self.model.pooled(self.responses[own]) @ self.model.output) + self.model.bias)
                votes = self.votes[own].sum(axis=0)
                language.append(int(votes.argmax()) if votes.any() else len(LANGUAGES))
        return np.array(raw, float), np.array(language, int)


_READERS: dict[str, Reader] = {}


def _reader(model: ToxicityModel) -> Reader:
    """One reader per model and process, so that tasks share the words they have seen."""
    if model.key not in _READERS:
        _READERS.clear()
        _READERS[model.key] = Reader(model)
    return _READERS[model.key]


def evidence(documents: list[np.ndarray], labels: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """How surely each embedding row speaks for toxic text, zero if it does not.

    The lower end of the Wilson interval for the share of toxic texts among those with the
    row, as log-odds above the overall share. Rare rows get little, whatever their share.
    """
    toxic, total = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for words, label in zip(documents, labels, strict=True):
        rows = np.unique(buckets[np.unique(words)])
        total[rows] += 1
        toxic[rows] += label
    n, z = np.maximum(total, 1), 1.96
    share = toxic / n
    low = (share + z * z / (2 * n) - z * np.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    low = np.clip(low, 1e-3, 1 - 1e-3)
    base = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    return np.maximum(np.log(low / (1 - low)) - np.log(base / (1 - base)), 0)


def train_network(
    documents: list[np.ndarray], labels: np.ndarray, buckets: np.ndarray, start: np.ndarray, seed: int = 7
) -> ToxicityModel:
    """Stochastic gradient descent (Adagrad) from embeddings whose first dimension is ``start``."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = start
    filters = {w: rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    filters[1][0, 0, 0] = 1
    output = np.full(len(WIDTHS) * FILTERS, 0.1)
    output[0] = 1
    model = ToxicityModel(embeddings, filters, output, bias=-2.0)
    seen = {"e": np.full(BUCKETS, 1e-2), "o": np.full(len(output), 1e-2), "b": 1e-2}
    seen_filters = {w: np.full(f.shape, 1e-2) for w, f in filters.items()}
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-3), 0.5 / max(1 - labels.mean(), 1e-3))
    for _ in range(EPOCHS):
        for d in rng.permutation(len(documents)):
            words = documents[d]
            x = model.embeddings[buckets[words]].mean(axis=1)
            x[words == 0] = 0
            highest, places = [], []
            for width in WIDTHS:
                n = len(x) - width + 1
                total = sum(x[j : j + n] @ filters[width][j] for j in range(width))
                places.append(total.argmax(axis=0))
                highest.append(total.max(axis=0))
            pooled = np.maximum(np.concatenate(highest), 0)
            error = weight[d] * (1 / (1 + np.exp(-np.clip(pooled @ output + model.bias, -30, 30))) - labels[d])
            back = error * output * (pooled > 0)
            step = error * pooled
            seen["o"] += step**2
            output -= LEARNING_RATE * step / np.sqrt(seen["o"])
            seen["b"] += error**2
            model.bias -= LEARNING_RATE * error / np.sqrt(seen["b"])
            for i, width in enumerate(WIDTHS):
                own = back[i * FILTERS : (i + 1) * FILTERS]
                if not own.any():
                    continue
                for j in range(width):
                    at = places[i] + j
                    to_words = own[:, None] * filters[width][j].T
                    step = x[at].T * own
                    seen_filters[width][j] += step**2
                    filters[width][j] -= LEARNING_RATE * step / np.sqrt(seen_filters[width][j])
                    real = words[at] > 0
                    rows = buckets[words[at[real]]]
                    change = np.repeat(to_words[real][:, None, :] / rows.shape[1], rows.shape[1], axis=1)
                    np.add.at(seen["e"], rows, (change**2).sum(axis=2))
                    np.subtract.at(model.embeddings, rows, LEARNING_RATE * change / np.sqrt(seen["e"][rows])[..., None])
    return model


def best_cut(raw: np.ndarray, toxic: np.ndarray) -> float:
    """The output at which the most texts are told apart rightly, midway between neighbours."""
    order = np.argsort(raw)
    raw, toxic = raw[order], toxic[order]
    right = np.r_[0, np.cumsum(~toxic)] + np.r_[np.cumsum(toxic[::-1])[::-1], 0]
    best = np.flatnonzero(right == right.max())
    edges = np.r_[raw[0] - 1, raw, raw[-1] + 1]
    return float(np.median([(edges[i] + edges[i + 1]) / 2 for i in best]))


def fit_toxicity(examples: list[tuple[str, int]]) -> ToxicityModel:
    """Fit on (text, label) pairs in random order, label 1 for toxic text.

    Half of the pairs give the first embeddings, a quarter trains the network and a quarter
    calibrates, so no step is judged by texts it has seen. A language with too few labelled
    texts shares the overall threshold. Without labels of both kinds every text scores alike.
    """
    words = Vocabulary()
    documents = [words.read(text) for text, _ in examples]
    labels = np.array([label == 1 for _, label in examples], float)
    buckets = words.buckets()
    del words
    first, second, third = (np.flatnonzero(np.isin(np.arange(len(examples)) % 4, k)) for k in ((0, 1), (2,), (3,)))
    if min(labels[first].sum(), labels[second].sum(), labels[third].sum()) == 0 or labels.all():
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        empty = {w: np.zeros((w, DIMENSIONS, FILTERS), np.float32) for w in WIDTHS}
        model = ToxicityModel(np.zeros((BUCKETS, DIMENSIONS), np.float32), empty, np.zeros(len(WIDTHS) * FILTERS))
        model.shifts[:] = np.log(share / (1 - share))
        return model
    start = evidence([documents[i] for i in first], labels[first], buckets)
    model = train_network([documents[i] for i in second], labels[second], buckets, start)
    raw, language = Reader(model).run([examples[i][0] for i in third])
    toxic = labels[third] == 1
    model.slope = max(float(fit_logistic(raw[:, None], toxic.astype(float), ridge=1.0)[1]), 0.1)
    model.shifts[:] = -model.slope * best_cut(raw, toxic)
    for i in range(len(LANGUAGES)):
        own = language == i
        if min((toxic & own).sum(), (~toxic & own).sum()) >= LABELLED_PER_LANGUAGE:
            model.shifts[i] = -model.slope * best_cut(raw[own], toxic[own])
    return model


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labelled: int = MAX_LABELLED,
) -> ToxicityModel:
    """Fit on at most ``max_labelled`` rows of ``labels``, chosen by a hash of their id."""
    return fit_toxicity(labelled_sample(docs, labels, id_col, text_col, label_col, max_labelled))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id`` and ``score``, the probability that the whole text is toxic.

    A null text counts as empty; empty texts are scored like any other. Repeated rows are
    scored one by one; further columns are ignored.
    """
    return per_text(
        text_rows(docs, id_col, text_col), "score double", lambda texts: {"score": pa.array(model.score(texts), pa.float64())}
    )
