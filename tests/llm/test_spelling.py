"""Spelling variants against a comparison of every two words. All misspelt words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from forecastle.llm import spelling
from forecastle.llm.spelling import near_words, one_apart, spelling_variants


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def made_up_words(rng: random.Random, n: int, letters: str = "abcé", least: int = 6) -> list[str]:
    words = {"".join(rng.choices(letters, k=rng.randint(least, least + 4))) for _ in range(n)}
    for word in sorted(words)[: n // 2]:
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1 :]}
    return sorted(words)


def test_bit_sets_find_every_word_one_character_apart():
    words = sorted(made_up_words(random.Random(1), 500, "ab", 1) + ["a" * 300, "a" * 301], key=len)
    expected = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_edit(a, b)}
    found = list(one_apart(words))
    assert len(found) == len(set(found)) and set(found) == expected


@pytest.mark.parametrize("block_words", [4096, 20])
def test_blocks_lose_no_pair(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    rng = random.Random(2)
    # Many words share their first half, which fills several blocks.
    words = sorted({w for w in made_up_words(rng, 150)} | {"common" + w for w in made_up_words(rng, 60)})
    found = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    expected = {(a, b) for a in words for b in words if one_edit(a, b)}
    assert len(found) == len(expected) and {(r.word, r.near) for r in found} == expected


def test_forms_and_roots_match_a_plain_version(spark):
    rng = random.Random(3)
    words = made_up_words(rng, 80)
    texts = [" ".join(w.upper().replace("É", "é") for w in rng.choices(words, [5 ** (i % 6) for i in range(len(words))], k=400)) for _ in range(150)]
    texts += [None, "", "abcdef", "straße1straße " * 5]
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or "")))
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v)) for w in kept if near[w]}
    form = {w: v for w, v in best.items() if kept[v] >= 5 * kept[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    found = spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(form) > 20 and any(v in form for v in form.values())
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == {
        w: (n, len(near[w]), form.get(w), kept.get(form.get(w)), root(w)) for w, n in kept.items()
    }
    assert len(found) == len(kept)


def test_awkward_rows(spark, awkward, no_rows):
    assert spelling_variants(awkward).collect() == []
    long_word = "x" * 30_000
    docs = spark.createDataFrame([(long_word,)] * 50 + [(long_word + "y",)] * 5, "text string")
    assert {r.word[-1]: (r.n_near, r.root == long_word) for r in spelling_variants(docs).collect()} == {"x": (1, True), "y": (1, True)}
    assert spelling_variants(no_rows).collect() == []
