"""Importance resampling against a plain version that counts and sorts everything in one place."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from forecastle.llm import importance_sampling
from forecastle.llm.importance_sampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string"


def plain_features(text: str | None) -> list[int]:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = WORD.findall(lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [crc32(r.encode()) % 10_000 for r in runs]


def plain_resample(docs: list[tuple], target: list[str], percent: int, least_words: int) -> list[tuple]:
    source = Counter(b for _, text in docs for b in plain_features(text))
    wanted = Counter(b for text in target for b in plain_features(text))
    n_source, n_wanted = sum(source.values()), sum(wanted.values())
    scored = []
    for key, text in docs:
        features = plain_features(text)
        weight = sum(
            math.floor(1000 * math.log((wanted[b] + 1) * (n_source + 10_000) / ((source[b] + 1) * (n_wanted + 10_000)))) for b in features
        )
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((key, len(features), weight, score))
    # n words give 3n - 3 features if there are at least two.
    able = sorted((s for s in scored if s[1] >= 3 * least_words - 3), key=lambda s: (-s[3], s[0] is None, s[0]))
    ranked = [(*s, i + 1) for i, s in enumerate(able[: percent * len(able) // 100])]
    rest = list((Counter(scored) - Counter(r[:4] for r in ranked)).elements())
    return ranked + [(*s, None) for s in rest]


def in_order(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: [(v is None, v or 0) for v in r])


@pytest.mark.parametrize("range_rows", [4_000_000, 10])
def test_draw_matches_a_plain_sort(spark, monkeypatch, range_rows):
    monkeypatch.setattr(importance_sampling, "RANGE_ROWS", range_rows)
    rng = random.Random(8)
    words = ["The", "cat", "sat", "ÀB", "x9", "漢字", "on", "a_b", "É"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(500)]
    docs += [(None, docs[3][1]), (600, None), (601, ""), (7, docs[7][1])]
    # One document repeated often holds a third of all rows.
    docs += [(9, "cat sat on the " * 8)] * 250
    target = [" ".join(rng.choices(words[:4], k=40)) for _ in range(30)]
    found = resample(
        spark.createDataFrame(docs, SCHEMA).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), percent=40
    )
    assert in_order(found.collect()) == in_order(plain_resample(docs, target, 40, 20))


def test_awkward_rows_and_empty_tables(spark, awkward, no_rows):
    found = resample(awkward, awkward, percent=100, least_words=1)
    assert found.count() == awkward.count()
    ranks = sorted(r.rank for r in found.collect() if r.rank is not None)
    assert ranks == list(range(1, len(ranks) + 1))
    assert {r.weight for r in found.collect() if r.n_features == 0} == {0}
    assert resample(no_rows, awkward).collect() == []
    assert resample(awkward, no_rows).count() == awkward.count()
