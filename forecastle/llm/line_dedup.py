"""Removal of lines, paragraphs and passages inside them that repeat across documents.

A copied passage often starts or ends in the middle of a line, so each line or paragraph is
taken apart at its sentence ends. Each part is normalised and hashed to 128 bits. Grouping the
digests finds parts that occur more than once; the occurrence that ranks first stays. Of the
others, those that lie side by side and are long enough together are cut out of their
document, with their place in the original text on record.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastle.llm.common import stored

SEPARATORS = {"line": "\n", "paragraph": "\n\n"}
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|(?<=[。！？])\s*")
# A shorter sentence goes with the one after it.
SENTENCE_WORDS = 4
# Characters of scripts written without spaces: Chinese and Japanese, where about two make a word,
# and Thai, Lao, Tibetan, Burmese and Khmer, where about five do.
DENSE = re.compile(r"[\u3000-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff]")
LOOSE = re.compile(r"[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff]")
UNSPACED = re.compile(f"{DENSE.pattern}|{LOOSE.pattern}")
# Other text without a space for longer than this counts as one word for every ten characters.
LONG_WORD = 40
# Parts that a task holds before it hands them on.
PARTS_AT_ONCE = 20_000
PARTS = "id long, version long, start int, length int, words int, digest binary"
SPANS = "array<struct<start:int,length:int>>"


def split_units(text: str, separator: str) -> Iterator[tuple[int, str]]:
    """(offset, unit) for every piece of ``text`` between separators."""
    start = 0
    for unit in text.split(separator):
        yield start, unit
        start += len(unit) + len(separator)


def word_size(word: str) -> int:
    """How many words a stretch of text without white space stands for."""
    dense, loose = len(DENSE.findall(word)), len(LOOSE.findall(word))
    other = len(word) - dense - loose
    return max(1, dense // 2 + loose // 5 + (other // 10 if other > LONG_WORD else 0))


def count_words(words: list[str]) -> int:
    """The length in words of text split at white space, whether its script uses spaces or not."""
    text = " ".join(words)
    if max(map(len, words), default=0) <= LONG_WORD and (text.isascii() or not UNSPACED.search(text)):
        return len(words)
    return sum(map(word_size, words))


def split_sentences(unit: str) -> Iterator[tuple[int, int, list[str]]]:
    """(offset, length, words in lower case) of the parts of a unit, which follow without a gap.

    Where a part ends depends on its last sentence alone, so that a copied passage falls into
    the same parts wherever it stands.
    """
    start = at = 0
    words: list[str] = []
    for end in (*(m.end() for m in SENTENCE_END.finditer(unit)), len(unit)):
        sentence = unit[at:end].lower().split()
        words += sentence
        at = end
        if words and (count_words(sentence) >= SENTENCE_WORDS or end == len(unit)):
            yield start, end - start, words
            start, words = end, []


def long_runs(parts: list[tuple[int, int, int]], min_words: int) -> list[tuple[int, int]]:
    """(start, length) of adjacent (start, length, words) parts with ``min_words`` words together."""
    runs: list[list[int]] = []
    for start, length, words in sorted(parts):
        if runs and start == runs[-1][0] + runs[-1][1]:
            runs[-1][1] += length
            runs[-1][2] += words
        else:
            runs.append([start, length, words])
    return [(start, length) for start, length, words in runs if words >= min_words]


def cut_spans(text: str, spans: list[tuple[int, int]], separator: str) -> str:
    """``text`` without the given (start, length) spans; a whole unit's separator goes with it."""
    kept, at = [], 0
    last_unit_cut = False
    for start, length in sorted(spans):
        kept.append(text[at:start])
        at = start + length
        if start == 0 or text.endswith(separator, 0, start):
            last_unit_cut = at == len(text)
            if text.startswith(separator, at):
                at += len(separator)
    kept.append(text[at:])
    joined = "".join(kept)
    return joined.removesuffix(separator) if last_unit_cut else joined


def remove_repeated_units(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    unit: str = "line",
    min_words: int = 20,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per input row: ``id``, ``text`` without repeats, ``removed`` spans.

    Columns named in ``carry`` are returned too, as the fields of a struct ``carried``.

    A repeat is cut if it has ``min_words`` words or more within one unit, so short headings and
    licence lines stay. Text written without spaces counts by its characters. A repeat is a whole
    unit or some adjacent sentences of one. Sentences are equal when they agree in lower case with
    white space collapsed. Of equal ones the one in the smallest id stays, and within a document
    the first. ``removed`` lists each cut span's start and length in the original text, in order.

    A null text counts as empty. A document that consists of repeats stays with an empty text.
    Rows with the same id and text count as one document, and the same spans are cut from each;
    rows with the same id and different texts are different documents. Ids must be whole
    numbers; rows with a null id are returned unchanged.
    """
    separator = SEPARATORS[unit]
    carried = [F.struct(*carry).alias("carried")] if carry else []
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *carried)
    rows = rows.withColumn("version", F.xxhash64("text"))

    def parts_of(batch: pd.DataFrame) -> Iterator[tuple]:
        for key, version, text in zip(batch["id"], batch["version"], batch["text"], strict=True):
            for offset, piece in split_units(text, separator):
                if count_words(piece.split()) >= min_words:
                    for start, length, words in split_sentences(piece):
                        yield key, version, offset + start, length, count_words(words), xxhash.xxh3_128_digest(" ".join(words))

    def hash_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for found in itertools.batched(parts_of(batch), PARTS_AT_ONCE):
                yield pd.DataFrame(list(found), columns=["id", "version", "start", "length", "words", "digest"])

    identified = rows.where("id is not null").select("id", "version", "text")
    parts = stored(identified.mapInPandas(hash_parts, PARTS), "line-dedup")
    place = F.struct("id", "version", "start")
    # Stored, so that the join exchanges both sides and Spark can split a very common sentence.
    repeated = stored(
        parts.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "line-dedup",
    )

    @F.pandas_udf(SPANS)
    def joined(repeats: pd.Series) -> pd.Series:
        runs = (long_runs([(p["start"], p["length"], p["words"]) for p in own], min_words) for own in repeats)
        return pd.Series([[{"start": start, "length": length} for start, length in own] for own in runs], dtype=object)

    spans = (
        parts.join(repeated, "digest")
        .where(place != F.col("first"))
        .groupBy("id", "version")
        .agg(F.collect_set(F.struct("start", "length", "words")).alias("repeats"))
        .select("id", "version", joined("repeats").alias("removed"))
        .where(F.size("removed") > 0)
    )

    @F.pandas_udf("string")
    def without_spans(text: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series(
            [t if r is None else cut_spans(t, [(s["start"], s["length"]) for s in r], separator) for t, r in zip(text, removed, strict=True)],
            dtype=object,
        )

    marked = rows.join(spans, ["id", "version"], "left")
    return marked.select(
        "id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(without_spans("text", "removed")).alias("text"),
        F.coalesce("removed", F.array().cast(SPANS)).alias("removed"),
        *(["carried"] if carry else []),
    )
