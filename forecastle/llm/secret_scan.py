"""Secrets in texts: known forms by pattern, unknown ones by the entropy of their characters.

Rules find passwords, tokens and keys by how they are written. Other secrets show as long
strings of letters and digits without any order. For these a window slides along each
candidate string and keeps a count per character; its Shannon entropy follows from the counts
with one step per character. A string is reported if its highest window reaches the limit of
its character class, unless the allow list knows it as harmless.

Everything is column expressions over one row at a time, so texts are never moved.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastle.llm.common import text_rows


@dataclass(frozen=True)
class Rule:
    """A known form. The group ``secret`` of ``pattern`` needs ``least`` characters, or the match is dropped."""

    kind: str
    pattern: str
    least: int
    secret: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Strings made of ``characters`` throughout are random from ``least_bits`` of entropy on."""

    characters: str
    least_bits: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        secret=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)

# Each window of 24 random characters has about 3.5 bits in hexadecimal, 4.0 with one case of
# letters and 4.2 in base64. Words and paths stay below 3.9 and seldom mix digits with both cases.
WINDOW = 24
CLASSES = (
    CharacterClass("[0-9A-Fa-f]", 3.0),
    CharacterClass("[0-9a-z]", 3.6),
    CharacterClass("[0-9A-Z]", 3.6),
    CharacterClass("[0-9A-Za-z+/_-]", 4.0),
)
CANDIDATE = rf"(?<![0-9A-Za-z+/_-])[0-9A-Za-z+/_-]{{{WINDOW},}}"
# A secret of either case of letters has digits too; long words and names of files often don't.
MIXED = r"^(?=.*[0-9])(?=.*[A-Za-z])"

# Harmless strings: identifiers in the usual grouping, digests that pages publish to check a
# download, and placeholders.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^sha(256|384|512)-",
    r"(?i)example|placeholder|changeme|your[_-]?(api|key|token|secret)",
    r"(?i)abcdefghij|0123456789|1234567890",
    r"(.)\1{7}",
)
# The same for what stands before the string.
ALLOWED_BEFORE = (r"(?i)(fingerprint|checksum|digest|md5|sha-?[0-9]{1,3}|commit|revision)[^0-9A-Za-z]{0,4}$",)
BEFORE_CHARS = 24

# The character codes that a candidate can hold run from '+' to 'z'.
FIRST_CODE = ord("+")
N_CODES = ord("z") - FIRST_CODE + 1
BLOCK = 512


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: Sequence[str] = ALLOWED,
    allowed_before: Sequence[str] = ALLOWED_BEFORE,
) -> DataFrame:
    """One row per input row: ``id`` and ``spans``, an array of (``kind``, ``start``, ``end``).

    Positions count code points from 0, the end is exclusive. Spans are ordered by start, then
    by the order of ``rules``; strings found by entropy alone have the kind 'entropy' and come
    last. Matches of one rule do not overlap, those of different rules may. A string that ends
    where a rule's match ends is not reported again. The allow lists hold for entropy only.

    A null or empty text has no spans. Null ids and repeated rows pass through, an empty table
    gives an empty result, and further columns are ignored.
    """
    found = text_rows(docs, id_col, text_col)
    patterns = {f"rule_{i}": r.pattern for i, r in enumerate(rules)} | {"candidates": CANDIDATE}
    found = found.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(c) for c, p in patterns.items()])

    parts = []
    for i, rule in enumerate(rules):
        matches = F.col(f"rule_{i}")
        secrets = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.secret)) if rule.secret else matches
        spans = _located(matches, rule.pattern, secrets)
        parts.append(_if_any(matches, _labelled(_long_enough(spans, rule.least), rule.kind, i)))

    candidates = F.col("candidates")
    spans = _located(candidates, CANDIDATE, candidates, BEFORE_CHARS)
    random = F.filter(spans, lambda s: _looks_random(s["text"], s["before"], classes, allowed, allowed_before))
    parts.append(_if_any(candidates, _labelled(random, "entropy", len(rules))))

    found = found.select("id", F.array_sort(F.concat(*parts)).alias("spans"))
    return found.select("id", F.when(F.size("spans") > 0, _in_order(F.col("spans"), len(rules))).otherwise(_no_spans()).alias("spans"))


def _long_enough(spans: Column, least: int) -> Column:
    return F.filter(spans, lambda s: F.length(s["text"]) >= least)


def _no_spans() -> Column:
    return F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")


def _if_any(matches: Column, spans: Column) -> Column:
    """Most texts have no match, and need no second look for positions."""
    empty = F.array().cast("array<struct<end:bigint,rank:int,start:bigint,kind:string>>")
    return F.when(F.size(matches) > 0, spans).otherwise(empty)


def _labelled(spans: Column, kind: str, rank: int) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(s["end"].alias("end"), F.lit(rank).alias("rank"), s["start"].alias("start"), F.lit(kind).alias("kind")),
    )


def _in_order(spans: Column, entropy_rank: int) -> Column:
    """Spans sorted by start, without strings found by entropy that end where a rule's match does."""
    previous = F.concat(F.array(F.lit(None).cast("bigint")), F.transform(spans, lambda s: s["end"]))
    fresh = F.filter(
        F.arrays_zip(spans.alias("span"), F.slice(previous, F.lit(1), F.size(spans)).alias("previous")),
        lambda x: (x["span"]["rank"] < entropy_rank) | ~x["span"]["end"].eqNullSafe(x["previous"]),
    )
    by_start = F.array_sort(
        F.transform(fresh, lambda x: F.struct(x["span"]["start"], x["span"]["rank"], x["span"]["end"], x["span"]["kind"]))
    )
    return F.transform(by_start, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where Spark works out ``value`` once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _located(matches: Column, pattern: str, secrets: Column, before_chars: int = 0) -> Column:
    """The matches of ``pattern`` as (``text``, ``before``, ``start``, ``end``).

    What ``split`` leaves between the matches gives their positions: a match ends after all
    pieces and matches up to it.
    """

    def locate(gaps: Column) -> Column:
        lengths = F.zip_with(gaps, matches, lambda g, m: (F.length(g) + F.length(m)).cast("bigint"))
        pairs = F.arrays_zip(
            secrets.alias("text"),
            F.transform(gaps, lambda g: F.right(g, F.lit(before_chars))).alias("before"),
            F.transform(matches, F.length).alias("chars"),
            running_totals(lengths).alias("end"),
        )
        return F.transform(
            pairs, lambda p: F.struct(p["text"], p["before"], (p["end"] - p["chars"]).alias("start"), p["end"].alias("end"))
        )

    return _once(F.slice(F.split("text", pattern, -1), F.lit(1), F.size(matches)), locate)


def running_totals(values: Column) -> Column:
    """Running totals of a non-empty array of bigint.

    Totals are made in blocks and the blocks shifted afterwards, because appending to one long
    array would copy it each time.
    """

    def totals(array: Column) -> Column:
        zero = F.array(F.lit(0).cast("bigint"))
        return F.aggregate(array, zero, lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))

    def in_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array), F.lit(BLOCK))
        return F.transform(starts, lambda s: totals(F.slice(array, s, F.lit(BLOCK))))

    def joined(blocks: Column) -> Column:
        offsets = totals(F.transform(blocks, lambda b: F.element_at(b, -1)))
        pairs = F.arrays_zip(blocks.alias("block"), F.slice(offsets, F.lit(1), F.size(blocks)).alias("offset"))
        return F.flatten(
            F.transform(pairs, lambda p: F.transform(F.slice(p["block"], F.lit(2), F.lit(BLOCK)), lambda x: x + p["offset"]))
        )

    return _once(_once(values, in_blocks), joined)


def _looks_random(
    text: Column, before: Column, classes: Sequence[CharacterClass], allowed: Sequence[str], allowed_before: Sequence[str]
) -> Column:
    limit = F.lit(None).cast("double")
    for group in reversed(classes):
        limit = F.when(text.rlike(f"^{group.characters}+$"), F.lit(group.least_bits)).otherwise(limit)
    harmless = F.lit(False)
    for pattern in allowed:
        harmless = harmless | text.rlike(pattern)
    for pattern in allowed_before:
        harmless = harmless | before.rlike(pattern)
    return F.when(text.rlike(MIXED) & ~harmless, highest_entropy(text) >= limit).otherwise(F.lit(False))


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row of ``text``.

    With c the count of each character in the window, the entropy is log2(window) less the sum
    of c * log2(c) over the window's length. A character that enters or leaves changes one term
    of that sum. Null for shorter texts; all characters must lie between '+' and 'z'.
    """

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def slide(acc: Column, step: Column) -> Column:
        enters, leaves = step["enters"], step["leaves"]
        counts = acc["counts"]
        gained, lost = F.get(counts, enters), F.get(counts, F.greatest(leaves, F.lit(0)))
        moved = F.transform(counts, lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int"))
        change = term(gained + 1) - term(gained) + F.when(leaves >= 0, term(lost - 1) - term(lost)).otherwise(F.lit(0.0))
        total = F.when(enters == leaves, acc["total"]).otherwise(acc["total"] + change)
        full = acc["seen"] + 1 >= window
        return F.struct(
            moved.alias("counts"),
            total.alias("total"),
            F.when(full, F.least(acc["least"], total)).otherwise(acc["least"]).alias("least"),
            (acc["seen"] + 1).alias("seen"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), N_CODES).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(None).cast("double").alias("least"),
        F.lit(0).alias("seen"),
    )

    def steps(codes: Column) -> Column:
        leaving = F.slice(F.concat(F.array_repeat(F.lit(-1), window), codes), F.lit(1), F.size(codes))
        return F.arrays_zip(codes.alias("enters"), leaving.alias("leaves"))

    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c) - FIRST_CODE)
    return F.aggregate(_once(codes, steps), start, slide, lambda acc: math.log2(window) - acc["least"] / window)
