"""Groups of spelling variants: words that differ by one letter from a far more frequent one.

Near words are found with bit sets. For every position and letter, one bit per word of a
vocabulary tells whether the word has that letter there. Reading another word letter by letter,
a few operations on these sets follow all vocabulary words at once: those that agree so far, and
those with one replaced, one additional or one missing letter, whose later letters stand at the
same, the next or the previous position.

Two words that differ by one letter share the first or the second half of the shorter one. Only
words with such a half in common are compared, in blocks of bounded size, so the work grows
with the vocabulary and not with its square.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastle.llm.common import stored

# Latin-1 holds all letters from A to ÿ in one byte each. A to Z are lowered, and every other
# character parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
# Words of a block that one task compares, and the words that are followed at once.
BLOCK_WORDS = 4096
QUERIES = 512


def spelling_variants(
    docs: DataFrame, text_col: str = "text", least_chars: int = 6, least_count: int = 5, ratio: int = 5
) -> DataFrame:
    """One row per ``word`` of the texts: ``n``, ``n_near``, ``form``, ``form_n`` and ``root``.

    Words are runs of letters with A to Z lowered. Those of at least ``least_chars`` characters
    that occur ``least_count`` times or more are compared; ``n_near`` counts the words at one
    inserted, deleted or replaced character. ``form`` is the most frequent of them (ties: the
    smallest in code point order) if it is at least ``ratio`` times as frequent as the word, else
    null. ``root`` is where following the forms ends, the word itself if it has none.

    A null text has no words, an empty table gives an empty result, and repeated rows count
    each time. Further columns are ignored.
    """
    vocabulary = stored(count_words(docs, text_col, least_chars).where(F.col("n") >= least_count), "spelling")

    pairs = near_words(vocabulary.select("word"))
    # The smallest of (-n, word) is the most frequent, then the first in code point order.
    near = (
        pairs.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    )
    best_n = -F.col("best.rank")
    better = best_n >= ratio * F.col("n")
    forms = stored(
        vocabulary.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(better, F.col("best.near")).alias("form"),
            F.when(better, best_n).alias("form_n"),
        ),
        "spelling",
    )
    return forms.join(roots(forms), "word", "left").withColumn("root", F.coalesce("root", "word"))


def letter_runs(text: str) -> list[bytes]:
    """The words of ``text`` in Latin-1: maximal runs of the letters A to ÿ, with A to Z lowered."""
    return text.encode("latin-1", "replace").translate(WORD_BYTES).split()


def count_words(docs: DataFrame, text_col: str, least_chars: int) -> DataFrame:
    """``word`` and ``n`` for all words of at least ``least_chars`` characters."""

    def as_rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update([w for w in letter_runs(text or "") if len(w) >= least_chars])
                if len(counts) > COUNTED_WORDS:
                    yield as_rows(counts)
                    counts = Counter()
        yield as_rows(counts)

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every word with a form.

    A form is more frequent than its word, so there are no circles. Each round doubles the
    distance that a word looks ahead.
    """
    links = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "spelling")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling")
        links = followed.select("word", "root")
        if followed.where("next is not null").isEmpty():
            return links


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (``word``, ``near``) of distinct words that differ by one character."""
    length = F.length("word")

    def halves(shorter: Column) -> list[Column]:
        """What a word shares with one that differs by a character, if ``shorter`` is the lesser length."""
        half = (shorter / 2).cast("int")
        return [
            F.struct(shorter.alias("chars"), F.lit(side).alias("side"), part.alias("part"))
            for side, part in (("start", F.substring("word", F.lit(1), half)), ("end", F.right("word", half)))
        ]

    keyed = words.select("word", F.explode(F.array(*halves(length), *halves(length - 1))).alias("key"))
    keyed = keyed.select("word", F.xxhash64("key").alias("key"))

    # A half that very many words share is cut into parts, and every two parts meet in one cell.
    # Few halves can be that frequent: at most four for every BLOCK_WORDS words.
    sizes = stored(keyed.groupBy("key").count(), "spelling")
    total = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n")).first().n
    frequent = sizes.where(F.col("count") > BLOCK_WORDS).select("key", F.ceil(F.col("count") / BLOCK_WORDS).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("word"), parts).cast("int")
    cells = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(part, other), F.greatest(part, other)))
    n_blocks = total // BLOCK_WORDS + 1
    return (
        keyed.join(F.broadcast(frequent), "key", "left")
        .select("word", "key", F.explode(cells).alias("cell"))
        .select("word", F.pmod(F.xxhash64("key", "cell"), F.lit(n_blocks)).alias("block"))
        .groupBy("block")
        .applyInPandas(_compare_block, "word string, near string")
        .distinct()
    )


def _compare_block(block: pd.DataFrame) -> pd.DataFrame:
    words = sorted(block["word"].unique(), key=len)
    found = [(words[a], words[b]) for a, b in one_apart(words)]
    return pd.DataFrame(found, columns=["word", "near"])


def one_apart(words: list[str]) -> Iterator[tuple[int, int]]:
    """Index pairs of distinct ``words``, given by length, that differ by exactly one character."""
    lengths = np.array([len(w) for w in words])
    for n in np.unique(lengths):
        queries = np.flatnonzero(lengths == n)
        near = np.flatnonzero(np.abs(lengths - n) <= 1)
        index = PositionIndex([words[i] for i in near])
        for start in range(0, len(queries), QUERIES):
            some = queries[start : start + QUERIES]
            for a, b in zip(*index.search([words[i] for i in some])):
                yield int(some[a]), int(near[b])


class PositionIndex:
    """Bit sets over a vocabulary, one per position and letter."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words])
        self.n_words = len(words)
        padded = np.zeros((len(words), self.lengths.max() + 1), dtype=np.uint32)
        for i, word in enumerate(words):
            padded[i, : len(word)] = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32)
        # 0 stands behind the end of a word and matches no letter.
        self.letters = np.unique(padded)
        codes = np.searchsorted(self.letters, padded)
        self.sets = [self._bits(codes[:, p] == np.arange(len(self.letters))[:, None]) for p in range(padded.shape[1])]
        self.nothing = np.zeros_like(self.sets[0])

    @staticmethod
    def _bits(flags: np.ndarray) -> np.ndarray:
        """The last axis packed into words of 64 bits."""
        packed = np.packbits(flags, axis=-1, bitorder="little")
        spare = -packed.shape[-1] % 8
        return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, spare)]).view(np.uint64)

    def at(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each of ``letters``, the words that have it at ``position``."""
        inside = 0 <= position < len(self.sets)
        return (self.sets[position] if inside else self.nothing)[letters]

    def search(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) one character apart; the queries must be of equal length and in the vocabulary."""
        size = len(queries[0])
        text = np.frombuffer("".join(queries).encode("utf-32-le"), dtype=np.uint32).reshape(len(queries), size)
        text = np.searchsorted(self.letters, text)
        equal = np.broadcast_to(self._bits(np.ones(self.n_words, dtype=bool)), (len(queries), self.nothing.shape[1]))
        replaced = added = missing = np.zeros(equal.shape, dtype=np.uint64)
        for p in range(size):
            letter = text[:, p]
            here = self.at(p, letter)
            # A letter of the query is replaced or missing in the word, or one was added before it.
            replaced, added, missing, equal = (
                (replaced & here) | equal,
                (added | equal) & self.at(p + 1, letter),
                (missing & self.at(p - 1, letter)) | equal,
                equal & here,
            )
        added = added | equal
        same, longer, shorter = (self._bits(self.lengths == n) for n in (size, size + 1, size - 1))
        found = (replaced & same & ~equal) | (added & longer) | (missing & shorter)
        query, cell = np.nonzero(found)
        which, bit = np.nonzero(np.unpackbits(found[query, cell][:, None].view(np.uint8), axis=1, bitorder="little"))
        return query[which], cell[which] * 64 + bit
