"""Tokenising, packing, page text, address rules and classifiers."""

from __future__ import annotations

import os
import random
import time
import zlib
from collections import defaultdict

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from forecastle.llm import bpe, html_text, packing, quality, toxicity, url_filter


def tokenizer_file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder():
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return bpe.BytePairEncoder(file.read())


@pytest.fixture(scope="module")
def expected_encoder(encoder):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=80) | st.text(alphabet="abeinst '\n", max_size=200))
def test_encoding_equals_tiktoken_and_decodes(encoder, expected_encoder, text):
    (ids,) = encoder.encode([text])
    assert ids == ",".join(map(str, expected_encoder.encode_ordinary(text)))
    assert encoder.decode(ids) == text.encode()


def test_encoding_of_long_pieces(encoder, expected_encoder):
    texts = ["!" * 3000, "ab" * 700, " " * 100, "x" * 1025]
    assert list(encoder.encode(texts)) == [",".join(map(str, expected_encoder.encode_ordinary(t))) for t in texts]


def test_encoding_of_awkward_rows(awkward, no_rows, expected_encoder):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    expected = sorted((r.doc_id, expected_encoder.encode_ordinary(r.text or "")) for r in awkward.collect())
    assert sorted((r.id, r.token_ids) for r in bpe.encode_texts(awkward, path).collect()) == expected
    counts = sorted((r.id, r.n_tokens) for r in bpe.round_trip(awkward, path).collect())
    assert counts == [(i, len(ids)) for i, ids in expected]
    assert bpe.round_trip(no_rows, path).count() == 0


def check_sequences(pieces, capacity):
    """Every sequence is filled from its start without gaps or overlaps."""
    by_sequence = defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for own in by_sequence.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_packing_is_tight_and_complete(spark):
    rng = random.Random(4)
    lengths = [min(64, int(rng.lognormvariate(2.5, 1)) + 1) for _ in range(3000)]
    rows = [(i, 0, 0, n, 0) for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "id long, piece int, start long, length long, ids_crc32 long")
    packed = packing.pack(pieces, 64).collect()
    assert sorted((p.id, p.length) for p in packed) == list(enumerate(lengths))
    assert check_sequences(packed, 64) <= -(-sum(lengths) // 64) + 1


def test_evolution_improves_on_best_fit():
    """Sixths and thirds that best fit decreasing splits badly, though they fill every sequence."""
    rng = random.Random(5)
    lengths = []
    for _ in range(30):
        a, b = rng.randint(20, 45), rng.randint(10, 30)
        lengths += [a, b, 100 - a - b]
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    start = max(packing.best_fit(lengths, order, 100)) + 1
    solutions = packing.evolve(lengths, [], 100, seed=1)
    for _ in range(10):
        solutions = packing.evolve(lengths, solutions, 100, seed=2)
    assert 30 <= max(solutions[0]) + 1 <= start
    child = packing.crossover(packing.np.array(lengths), solutions[0], solutions[-1], 100, rng)
    assert len(child) == len(lengths) and packing.fills(packing.np.array(lengths), child).max() <= 100


def test_very_long_blanks_are_encoded_as_a_direct_merge_does():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        tokenizer = packing._tokenizer(file.read())
    for text in ("a" + " " * 300_000 + "b c", "\n" * 150_000, "x" + " \n" * 120_000 + "y" + "\t" * 100_000 + "\nz"):
        assert packing.encode(tokenizer, text) == tokenizer.encode_ordinary(text)
    assert len(packing.encode(tokenizer, "a" + " " * 5_000_000 + "b")) == 5_000_001


def test_documents_are_cut_and_packed_whole(awkward, no_rows):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        encode = packing._tokenizer(file.read()).encode_ordinary
    packed = packing.pack_documents(awkward, path, capacity=256).collect()
    check_sequences(packed, 256)
    expected = []
    for row in awkward.collect():
        ids = packing.np.array([*encode(row.text or ""), 0], "<u4")
        for piece, (start, length) in enumerate(packing.cut(len(ids), 256)):
            expected.append((row.doc_id, piece, start, length, zlib.crc32(ids[start : start + length].tobytes())))
    assert sorted((p.id, p.piece, p.start, p.length, p.ids_crc32) for p in packed) == sorted(expected)
    assert packing.pack_documents(no_rows, path).count() == 0


@pytest.mark.parametrize(("n", "pieces"), [(1, [(0, 1)]), (4, [(0, 4)]), (5, [(0, 1), (1, 4)]), (8, [(0, 4), (4, 4)])])
def test_only_the_first_piece_is_shorter(n, pieces):
    assert packing.cut(n, 4) == pieces


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


LONG = "A sentence of the article that is long enough to stand out from what surrounds it. " * 4


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            page(
                f"<header>Site</header><nav><ul><li><a href='/'>Home</a></ul></nav><div class='ad'>Buy {LONG}</div>"
                f"<article><header><h1>Title &amp; more</h1></header><p><b>{LONG}<br>\n next<p>Short.</p><script>x('<p>')</script>"
                f"<section id='comments'><p>{LONG}</p></section></article><aside>{LONG}</aside><footer>&copy; me</footer>"
            ),
            f"Title & more\n\n{LONG}next\n\nShort.",
        ),
        (
            page(
                f"<div class='top-menu'>Menu</div><div id='content'><h2>Head</h2><p>{LONG}</p><p>Tiny</p><p>{LONG}</p></div>"
                "<div><a href='a'>One</a> <a href='b'>Two</a></div><form>Name <input></form><div class='cookie-notice'>OK?</div>"
            ),
            f"Head\n\n{LONG.strip()}\n\nTiny\n\n{LONG.strip()}",
        ),
        ("just text &lt;", "just text <"),
        ("", ""),
        ("<p>", ""),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize(
    "wrapper", ["div class='site-content has-sidebar'", "div class='no-sidebar'", "form id='page'", "div role='form'"]
)
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_names_on_wrappers_do_not_hide_the_page(wrapper, inner):
    around = f"<div class='sidebar'><p>{LONG}</p></div><div class='comments'><p>{LONG}</p></div>"
    body = f"<{wrapper}><{inner}><h1>Head</h1><p>{LONG}</p><p>Tiny</p><p>{LONG}</p></{inner}>{around}</{wrapper.split()[0]}>"
    text = html_text.main_text(page(f"<div><a href='/'>Home</a></div>{body}<footer>Me</footer>"))
    assert text == f"Head\n\n{LONG.strip()}\n\nTiny\n\n{LONG.strip()}"


def test_an_article_of_many_widgets_is_whole():
    widgets = "".join(f"<div class='elementor-widget-container'><p>{i} {LONG}</p></div>" for i in range(6))
    text = html_text.main_text(page(f"<div>{widgets}</div><div class='widget'><p>{LONG}</p></div>"))
    assert text.split("\n\n") == [f"{i} {LONG}".strip() for i in range(6)]


def test_long_comments_are_not_the_article():
    comments = "".join(f"<article><p>{LONG}</p></article>" for _ in range(8))
    text = html_text.main_text(page(f"<div><h2>Head</h2><p>{LONG}</p></div><div id='comments'>{comments}</div>"))
    assert text == f"Head\n\n{LONG.strip()}"


def test_an_article_without_its_own_element_is_whole():
    links = "<div><a href='a'>One</a> <a href='b'>Two</a></div>"
    long = LONG.strip()
    sections = f"<section><h2>First</h2>{f'<p>{LONG}</p>' * 6}</section><section><h2>Second</h2><p>{LONG}</p><p>End.</p></section>"
    text = html_text.main_text(page(f"{links}<div><h1>Head</h1><p>{LONG}</p><div>{sections}</div></div>{links}"))
    assert text.split("\n\n") == ["Head", long, "First", *[long] * 6, "Second", long, "End."]
    items = [f"Item {i} of the list is a line of its own." for i in range(30)]
    listed = f"<ul>{''.join(f'<li>{item}</li>' for item in items)}</ul>"
    text = html_text.main_text(page(f"{links}<div><h2>Head</h2><p>{LONG}</p>{listed}<p>Last words.</p></div>{links}"))
    assert text.split("\n\n") == ["Head", long, *items, "Last words."]


def test_an_article_keeps_sections_named_for_their_subject():
    inside = f"""<h1>T</h1><p>{LONG}</p><section id="related-work"><h2 id="social-impact">Impact</h2><p>{LONG}</p></section>
        <h2 id="notice-period">Period</h2><div class="share-price">It cost <math><mi>x</mi><mo>+</mo><mn>5</mn></math>.</div>"""
    around = "<div class='share-buttons'>Send</div><div id='related-posts'>More</div><ul class='comment-list'><li>First!</li></ul>"
    text = html_text.main_text(page(f"<article>{inside}{around}</article>"))
    assert text.split("\n\n") == ["T", LONG.strip(), "Impact", LONG.strip(), "Period", "It cost x+5."]


def test_deeply_nested_pages_take_linear_time():
    started = time.monotonic()
    for html in ("<div>x" * 100_000, "<div>" * 100_000 + "end", "<div class='sidebar'>" + "<b>x" * 100_000):
        html_text.main_text(html)
    assert time.monotonic() - started < 60


def test_main_text_of_awkward_rows(awkward, no_rows):
    found = {r.id: r.n_chars for r in html_text.extract_main_text(awkward, "doc_id", "text").collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 1, 4: 1, 5: 14, 6: 759_999, 7: 759_999, 8: 20_000}
    assert html_text.extract_main_text(no_rows, "doc_id", "text").count() == 0


RULES = [("org/", "allow"), ("a.org/x/", "block"), ("a.org/x/y", "allow"), ("com/", "block")]


def test_address_rules_match_a_plain_search(spark):
    rng = random.Random(6)
    hosts = ["a.org", "b.a.org", "aa.org", "org", "x.com", "com.net", "ORG", "", "c.d.e.a.org"]
    tails = ["", "/", "/x", "/x/", "/x/y", "/x/yz?q=/z", "/X/", "#/x/", "?://org/"]
    urls = [f"{rng.choice(['http://', 'https://', ''])}{h}{t}" for h in hosts for t in tails] + [None, "://"]
    found = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()
    for row in found:
        fits = []
        for rule, verdict in RULES:
            host, _, path = rule.partition("/")
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(f"/{path}"):
                fits.append((len(rule), rule, verdict))
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (row.rule, row.verdict) == (rule, verdict), urls[row.id]
    assert url_filter.split_url("HTTP://Ex.ORG:80/A?b#c") == ("ex.org:80", "/A")
    assert url_filter.split_url("http://a.org#b") == ("a.org", "")


def test_colliding_digests_are_told_apart(monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda key: 1)
    index = url_filter.RuleIndex(url_filter.RuleIndex.pack(RULES))
    found = index.find([b"com/", b"org/", b"net/"])
    assert [index.blocks[i] for i in found[:2]] == [1, 0] and found[2] == -1


def test_contradictory_rules_are_refused():
    with pytest.raises(ValueError, match="both allowed and blocked"):
        url_filter.RuleIndex.pack([("a.org/", "allow"), ("A.org/", "block")])


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ta", "ro", "ni", "se", "lo", "ma"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_quality_of_held_out_text():
    """Made-up prose against shouted and endlessly repeated text."""
    rng = random.Random(7)

    def example() -> tuple[str, int]:
        if rng.random() < 0.7:
            return prose(rng, rng.randint(20, 300)), 1
        junk = "!! ".join(prose(rng, 40).upper().split()) if rng.random() < 0.5 else f"{prose(rng, 1)} " * 60
        return junk, 0

    model = quality.fit_quality([example() for _ in range(600)])
    held_out = [example() for _ in range(300)]
    right = (model.score([t for t, _ in held_out]) >= 0.5) == [label == 1 for _, label in held_out]
    assert right.mean() > 0.95


def test_dictionaries_hold_a_part_of_every_text():
    texts = [f"{i:04}" * 1000 for i in range(5000)]
    assert all(text[:4] in quality.build_dictionary(texts).decode() for text in texts)
    late = ["a" * 500_000 + "b" * 500_000 + "c" * 500_000] * 3
    found = quality.build_dictionary(late)
    assert len(found) <= quality.DICTIONARY_BYTES and min(found.count(x) for x in b"abc") > len(found) / 4


def test_toxicity_of_held_out_text():
    """Made-up insults, one of them with changing endings, anywhere in made-up prose."""
    rng = random.Random(8)

    def example() -> tuple[str, int]:
        words = prose(rng, rng.randint(5, 300)).split()
        toxic = rng.random() < 0.25
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["Zugbat!", "zugbat", f"krivol{prose(rng, 1)}"]))
        return " ".join(words), int(toxic)

    model = toxicity.fit_toxicity([example() for _ in range(1600)])
    held_out = [example() for _ in range(400)]
    right = (model.score([t for t, _ in held_out]) >= 0.5) == [label == 1 for _, label in held_out]
    assert right.mean() > 0.97


def test_classifiers_score_awkward_rows(awkward, no_rows):
    for score, fit in ((quality.score_quality, quality.fit_quality), (toxicity.score_toxicity, toxicity.fit_toxicity)):
        for examples in ([], [("good text", 1), ("bad", 0), ("", 0), ("fine text", 1)] * 5):
            found = score(awkward, fit(examples)).collect()
            assert len(found) == awkward.count() and all(0 <= r.score <= 1 for r in found)
        assert score(no_rows, fit([])).count() == 0
