"""The corpus pipeline on a small table of documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from forecastle.llm.common import stored


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Made-up prose, junk, copies and a shared passage, with labels for the first documents."""
    rng = random.Random(10)
    syllables = ["ta", "ro", "ni", "se", "lo", "ma", "vi", "ku"]

    def prose(n: int) -> str:
        return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n))

    texts = [prose(rng.randint(80, 200)) if i % 4 else "!! ".join(prose(60).upper().split()) for i in range(400)]
    passage = prose(60)
    texts[301], texts[302] = f"{prose(90)}\n{passage}", f"{passage}\n{prose(90)}"
    texts[303] = texts[305]
    long_text = prose(3000)
    texts[306], texts[307] = long_text, f"{long_text} end"
    texts[309] = None
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = list(enumerate(texts))
    # A row loaded twice, copies without an id, and an id whose second text is a copy.
    rows += [(310, texts[310]), (None, texts[311]), *[(None, prose(100))] * 2, (313, texts[305])]
    # Near copies without an id, and an id whose second text is a near copy.
    rows += [(None, f"{long_text} last"), (314, f"{long_text} over")]
    # A passage that a document without an id repeats.
    rows += [(None, f"{prose(70)}\n{passage}")]
    docs = [(i, t, "xx", "s", len(t or "")) for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [(i, int(i % 4 != 0), 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_takes_effect(spark, root):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept, rows = docs.columns, {}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "test")
        assert docs.columns == columns
        rows[name] = [(r.doc_id, r.text) for r in docs.collect()]
        kept[name] = {i: text for i, text in rows[name] if i is not None}
    good, unique, distinct, cut = kept.values()
    assert sum(i % 4 == 0 for i in good) <= 5 and sum(i % 4 != 0 for i in good) >= 295
    assert set(good) - set(unique) == {305}
    assert 306 in distinct and 307 not in distinct
    assert "\n" in cut[301] and "\n" not in cut[302] and cut[302]
    _, unique_rows, distinct_rows, cut_rows = rows.values()
    assert len({text for _, text in unique_rows}) == len(unique_rows)
    assert [sum(i == n for i, _ in distinct_rows) for n in (310, 311, 313, 314, None)] == [1, 1, 1, 1, 2]
    assert all("\n" not in text for i, text in cut_rows if i is None)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {i for i, _ in cut_rows}


def test_stages_keep_columns_with_any_name_and_take_empty_tables(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    named = docs.selectExpr("*", "doc_id as row", "'k' as key", "source as doc", "1 as id").where("doc_id between 300 and 305")
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        found = stage(spark, named, root)
        assert found.columns == named.columns, name
        assert all(r.row == r.doc_id and (r.key, r.doc, r.id) == ("k", "s", 1) for r in found.collect()), name
        assert found.count() >= 5, name
        assert stage(spark, named.limit(0), root).count() == 0, name
