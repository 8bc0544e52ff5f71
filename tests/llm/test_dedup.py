"""Exact, near and line-level duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from forecastle.llm import simhash
from forecastle.llm.components import connected_components
from forecastle.llm.exact_dedup import exact_duplicates
from forecastle.llm.line_dedup import remove_repeated_units, split_sentences


def expected_groups(rows, choose):
    groups = defaultdict(list)
    for key, text in rows:
        groups[text or ""].append(key)
    return sorted(
        (key, choose(groups[text or ""]), len(groups[text or ""]), hashlib.sha256((text or "").encode()).hexdigest())
        for key, text in rows
    )


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_exact_duplicates_match_grouping_by_text(spark, keep, choose):
    rng = random.Random(1)
    same_start = "the same beginning of many texts, longer than the sort key's head "
    texts = [None, "", "A", "a", "a ", *(f"{same_start}{i}" for i in range(40))]
    # One text holds a third of all rows.
    rows = [(i, "hot" if i % 3 == 0 else rng.choice(texts)) for i in range(900)]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), keep=keep).collect()
    assert sorted((r.id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected_groups(rows, choose)
    assert all(r.kept == (r.id == r.keep_id) for r in found)


def test_exact_duplicates_under_a_normalisation(spark):
    docs = spark.createDataFrame([(1, "A  b"), (2, "a b"), (3, "ab")], "doc_id long, text string")
    squeezed = F.regexp_replace(F.lower("text"), r"\s+", " ")
    assert {r.id: r.keep_id for r in exact_duplicates(docs, normalise=squeezed).collect()} == {1: 1, 2: 1, 3: 3}


def test_exact_duplicates_of_awkward_rows(awkward, no_rows):
    found = {r.id: (r.keep_id, r.group_size) for r in exact_duplicates(awkward).collect()}
    assert found == {0: (0, 2), 1: (0, 2), 2: (2, 1), 3: (3, 3), 4: (3, 3), 5: (5, 1), 6: (6, 2), 7: (6, 2), 8: (8, 1)}
    assert exact_duplicates(awkward).count() == awkward.count()
    assert exact_duplicates(no_rows).count() == 0


def slow_fingerprint(text: str, n: int) -> int:
    words = text.lower().split()
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_every_shingle():
    rng = random.Random(2)
    for size in (0, 1, 2, 3, 4, 50):
        text = " \n".join(rng.choice(["The", "cat", "sat", "on", "é"]) for _ in range(size))
        assert simhash.fingerprint(text, 3) == slow_fingerprint(text, 3)


def slow_components(values: dict[int, int], max_bits: int) -> dict[int, int]:
    label = {node: node for node in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= max_bits and label[b] < label[a]:
                    label[a] = label[b]
                    changed = True
    return label


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, max_bits):
    """Random fingerprints, chains of small steps, and a dense group longer than a short run."""
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(60)}
    at = rng.getrandbits(64)
    for _ in range(40):
        at ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4])))
        values.add(at)
    centre = rng.getrandbits(64)
    values |= {centre ^ (1 << a) ^ (1 << b) for a in range(0, 16) for b in range(a, 16)}
    nodes = {i: value for i, value in enumerate(sorted(values))}
    rows = [(i, simhash.signed(value)) for i, value in nodes.items()]
    distinct = spark.createDataFrame(rows, "node long, fingerprint long")
    linked = connected_components(simhash.link_fingerprints(distinct, max_bits)).collect()
    found = {node: node for node in nodes} | {r.node: r.component for r in linked}
    assert found == slow_components(nodes, max_bits)


def test_links_of_long_run_equal_pairwise_comparison():
    rng = np.random.default_rng(3)
    centre = np.uint64(rng.integers(1 << 62))
    values = np.unique([centre ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 20, 4))) for _ in range(400)])
    for max_bits in (1, 2, 3):
        a, b = simhash.links_of_long_run(values, max_bits)
        assert (np.bitwise_count(values[a] ^ values[b]) <= max_bits).all()
        roots, others = simhash.spanning_links(a, b)
        found = {i: i for i in range(len(values))} | dict(zip(others.tolist(), roots.tolist(), strict=True))
        assert found == slow_components(dict(enumerate(values.tolist())), max_bits)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 400)]
    links = spark.createDataFrame([*chain, *star, (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 400)}


def test_near_duplicates_of_awkward_rows(awkward, no_rows):
    found = simhash.near_duplicates(awkward).collect()
    assert len(found) == awkward.count()
    component = {r.id: r.component_id for r in found}
    assert component[0] == component[1] == component[2] == 0 and component[4] == 3 and component[7] == 6
    assert {r.fingerprint for r in found if r.id < 3} == {0}
    assert simhash.near_duplicates(no_rows).count() == 0


def test_repeated_lines_are_cut_once_kept(spark):
    passage, other = "This passage is long enough to count .", "Another passage that is long enough ."
    docs = [
        (1, f"Intro\n{passage}\nshort line"),
        (2, f"{passage.upper()}\nshort line\n{other}"),
        (3, f"{other}\nmine\n{other}"),
        (4, passage),
        (5, None),
    ]
    found = remove_repeated_units(spark.createDataFrame(docs, "doc_id long, text string"), min_words=6)
    rows = {r.id: r for r in found.collect()}
    assert {i: r.text for i, r in rows.items()} == {1: docs[0][1], 2: f"short line\n{other}", 3: "mine", 4: "", 5: ""}
    for key, text in docs:
        cut = [text[s.start : s.start + s.length] for s in rows[key].removed]
        assert all(piece.lower() in (passage.lower(), other.lower()) for piece in cut)
    assert [len(rows[i].removed) for i in range(1, 6)] == [0, 1, 2, 1, 0]


def test_passages_inside_lines_are_cut(spark):
    passage = "First of all of it. The second sentence is longer. Yes! And a third one ends it all."
    docs = [
        (1, f"Here it stands alone. {passage} More of one."),
        (2, f"Some words before and {passage} then words after.\nThe second sentence is longer."),
        (2, "Another text of the same number, which has no words in common with others."),
        (3, f"Own start of a line. {passage}\nnext line"),
    ]
    found = remove_repeated_units(spark.createDataFrame(docs, "doc_id long, text string"), min_words=10).collect()
    assert {r.text for r in found} == {
        docs[0][1],
        "Some words before and First of all of it. then words after.\nThe second sentence is longer.",
        docs[2][1],
        "Own start of a line. \nnext line",
    }
    originals = {key: text for key, text in docs if passage in text}
    for row in found:
        for span in row.removed:
            assert originals[row.id][span.start : span.start + span.length].strip() in passage


def test_passages_without_spaces_are_cut(spark):
    # All made up for the test.
    chinese = "这家小店开在老城区的河边已经有三十多年了。每天清晨店主都会亲手烤制新鲜的面包和点心。附近的居民常常排着长队等候开门。"
    thai = "ร้านเล็กๆแห่งนี้เปิดอยู่ริมแม่น้ำในย่านเมืองเก่ามานานกว่าสามสิบปีแล้วและเจ้าของร้านอบขนมปังสดใหม่ทุกเช้าให้คนในละแวกนั้นมาต่อแถวรอซื้อก่อนร้านเปิด"
    unbroken = "0123456789abcdef" * 20
    docs = [
        (1, f"{chinese}\n{thai}\n{unbroken}\n版权所有。"),
        (2, f"今天的天气很好我们去公园。{chinese}\nown\n{thai}\n{unbroken}\n版权所有。"),
    ]
    found = remove_repeated_units(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.id: r.text for r in found.collect()} == {1: docs[0][1], 2: "今天的天气很好我们去公园。\nown\n版权所有。"}


def test_sentences_follow_without_a_gap():
    for unit in (" One two three four.  Five. Six seven eight nine ten! ", "", " ", "漢字。漢字。", "no end", "a. b. c."):
        parts = list(split_sentences(unit))
        assert "".join(unit[start : start + length] for start, length, _ in parts) == (unit if unit.strip() else "")
        assert [w for _, _, words in parts for w in words] == unit.lower().replace("。漢", "。 漢").split()


def test_repeated_paragraphs_and_carried_columns(spark):
    docs = spark.createDataFrame([(1, "a b\nc\n\nown", "x"), (2, "more\n\nA  b c", "y")], "doc_id long, text string, lang string")
    found = remove_repeated_units(docs, unit="paragraph", min_words=3, carry=("lang",)).collect()
    assert sorted((r.id, r.text, r.carried.lang) for r in found) == [(1, "a b\nc\n\nown", "x"), (2, "more", "y")]


def test_repeated_lines_of_awkward_rows(awkward, no_rows):
    found = remove_repeated_units(awkward)
    assert found.count() == awkward.count()
    assert {r.id: len(r.text) for r in found.collect() if r.id > 5} == {6: 760_000, 7: 0, 8: 20_000}
    assert remove_repeated_units(no_rows).count() == 0
