"""Operators on single texts, pages and URLs."""

import os

import pytest
import tiktoken

from ledgerline.llm import bpe, jobs
from ledgerline.llm.html import _shared_with_neighbour, extract_text, page_blocks, shared_lines
from ledgerline.llm.licenses import find_licenses
from ledgerline.llm.quality import judge_quality
from ledgerline.llm.sharding import assign_shards
from ledgerline.llm.urlfilter import judge_urls

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCS = "doc_id long, text string, ids string"


def test_encoding_equals_the_library_and_decodes_back(spark):
    texts = [None, "", "\x1c\x1d a", "a  b\n\n c ", "　 x\x85", "x" * 5000, "it's 12 é\U0001f600", "it's 12 é\U0001f600"]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], DOCS)
    ranks = jobs.ranks_file()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.load_ranks(ranks), special_tokens={})
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(rows, ranks), ranks).collect()}
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
    assert bpe.encode(rows.limit(0), ranks).count() == 0


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = spark.createDataFrame([(None if i % 5 == 0 else i, i) for i in range(1001)], "doc_id long, n long")
    first = assign_shards(rows, ["doc_id", "n"], 7).collect()
    again = assign_shards(rows.repartition(5), ["doc_id", "n"], 7).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    slots = {}
    for r in first:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted({len(s) for s in slots.values()}) == [143]
    assert assign_shards(rows.limit(0), ["doc_id"], 7).count() == 0


@pytest.mark.parametrize(
    ("url", "rule", "verdict"),
    [
        ("http://A.Example.com/en/1?x", "example.com/en/", "block"),
        ("http://www.example.com/en/1", "www.example.com/en/", "allow"),
        ("http://example.com/de/1", "com/", "allow"),
        ("http://example.com", None, "allow"),
        ("https://x.net/es/#a", "net/es/", "block"),
        ("no scheme", None, "allow"),
        (None, None, "allow"),
    ],
)
def test_longest_url_rule_decides(spark, url, rule, verdict):
    rules = spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, url, "old"), (1, url, "old")], "page_id long, url string, verdict string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, rules).collect()] == [(rule, verdict)] * 2


def _repeat_words(words):
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


def test_quality_measures_by_hand(spark):
    clean = "the cat and the dog walk to the old house by the sea in the rain and see a ship of wood"
    twice = "one two three four five six seven eight nine ten " * 2 + clean
    texts = [clean, twice, "a # b\nx\n\nx\n " * 9, "", None, "w" * 100_000]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in judge_quality(rows).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), _repeat_words(words))
        assert got[i].word_chars == sum(map(len, words))
    assert (got[2].n_symbols, got[2].n_dup_lines) == (9, 24)
    assert [got[i].kept for i in range(6)] == [True, False, False, False, False, False]


def test_licenses(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0. Also the Apache  LICENSE",
        "Released under MIT; the mit-license",
        "apache software license",
        None,
    ]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in find_licenses(rows.union(rows)).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].labels) == (2, 3, 10, "apache,apache-2.0")
    assert (got[1].n_base, got[1].base_labels) == (1, "mit")
    assert (got[2].n_words, got[2].labels, got[2].score) == (3, "", 0.0)
    assert (got[3].n_words, got[3].first_word) == (0, None)


def test_page_text(spark):
    page = "<nav>Menu</nav><article><header><h1>A &amp; B</h1></header><p>one\n two<br><p class='ad'>buy</p><p>end</article><footer>f"
    site = "<div>Site</div><div>{}</div><div>Contact</div>"
    rows = [(1, None, page), (2, "http://a.b/1", site.format("x")), (3, "http://a.b/2", site.format("y")), (4, None, None)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B\none two\nend", 2: "x", 3: "y", 4: ""}
    assert len(shared_lines(list("abcbdab"), list("bdcaba"))) == 4


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<div class='layout has-sidebar'><article>a</article><div class='left-sidebar'>b</div></div>", ["a"]),
        ("<article>a<section id='related-work'>b</section><p class='big ad'>c</p></article>", ["a", "b"]),
        ("<main>a</main><div class='related-posts'><article>b</article></div>", ["a"]),
        ("<div id='social-app'><main>a</main><div class='related'><article>b</article></div></div>", ["a"]),
        ("<div class='site-menu'>a</div><p>b", ["b"]),
        ("<article>a<div class='comment-list'>b</div><div id='ad-slot'>c</div><p class='newsletter-signup'>d</p></article>", ["a"]),
        # End tags of paragraphs, items and cells are often left out.
        ("<article><p class='ad'>buy<p>end</article>", ["end"]),
        ("<article><ul><li class='ad'><b>buy<li>a<ul><li>b</ul><li>c</ul></article>", ["a", "b", "c"]),
        ("<article><table><tr><td class='ad'>buy<td>a<tr><td>b</table></article>", ["a", "b"]),
    ],
)
def test_names_do_not_hide_the_article(page, texts):
    assert [text for text, _ in page_blocks(page)] == texts


def test_copies_of_a_page_keep_their_text(spark):
    page = "<div>Site</div><div>{}</div><div>Contact</div>"
    urls = ["http://a.b/1", "http://a.b/1", "http://a.b/1?x", "http://c.d/1", "http://c.d/1", "http://c.d/2", None, None]
    rows = [(i, u, page.format("y" if u == "http://c.d/2" else "x")) for i, u in enumerate(urls)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    whole = "Site\nx\nContact"
    assert {r.page_id: r.text for r in got} == dict(enumerate([whole, whole, whole, "x", "x", "y", whole, whole]))


def test_articles_are_compared_too_and_keep_shared_lines(spark):
    columns = "host string, path string, content long, lines array<string>, main array<boolean>"
    rows = [("a.b", f"/{i}", i, ["Intro", x], [True, True]) for i, x in enumerate("xy")]
    got = _shared_with_neighbour(spark.createDataFrame(rows, columns)).collect()
    assert {r.content: r.shared for r in got} == {0: [0], 1: [0]}
    pages = [(i, f"http://a.b/{i}", f"<article><p>Intro<p>{x}</article>") for i, x in enumerate("xy")]
    texts = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in texts} == {0: "Intro\nx", 1: "Intro\ny"}


def test_tokenizer_folder_is_named():
    assert os.path.exists(jobs.ranks_file())
