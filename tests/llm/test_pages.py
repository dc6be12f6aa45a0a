"""Main text of web pages and verdicts on their addresses."""

from __future__ import annotations

import html
import random

from made_up import prose

from postlens.llm.dom import parse
from postlens.llm.html_extraction import extract_run, main_texts, match
from postlens.llm.url_filter import UrlRule, judge_urls


def _page(i: int, blocks: list[str], frame: str = "article") -> str:
    body = "".join(f"<p>{html.escape(b)}</p>" for b in blocks)
    return f"""<!doctype html><html><head><title>t {i}</title><style>p{{}}</style><script>var a = "</p><p>no";</script></head>
        <body><header>Site {i}</header><nav><ul><li><a href="/">Home {i}<li>About</ul></nav>
        <div class="cookie-notice">We use cookies {i}</div><{frame}>{body}</{frame}>
        <p>Follow our newsletter every week</p><section id="comments"><p>First! {i}</p></section>
        <form><input value="x">Search {i}</form><footer>&copy; {i}</footer></body></html>"""


def test_blocks_come_out_whole_and_in_order():
    texts = [[prose((i, k), 15) for k in range(1 + i % 5)] for i in range(40)]
    assert extract_run([_page(i, t) for i, t in enumerate(texts)]) == ["\n\n".join(t) for t in texts]


def test_article_is_found_without_an_article_element():
    texts = [[prose((i, k), 40) for k in range(3)] for i in range(40)]
    assert extract_run([_page(i, t, "div") for i, t in enumerate(texts)]) == ["\n\n".join(t) for t in texts]


def test_text_that_every_page_repeats_is_template_unless_it_is_all_there_is():
    pages = [f"<article><h1>Daily news of the town</h1><p>{prose(i, 12)}</p></article>" for i in range(20)]
    assert extract_run(pages) == [prose(i, 12) for i in range(20)]
    assert extract_run(["<article><p>Same</p></article>"] * 30) == ["Same"] * 30


def test_markup_of_all_kinds():
    cases = {
        "<p>a &amp;amp; b&nbsp;<b>c</b>\n d<br>e<p>f<ul><li>g<li>h</ul>": "a &amp; b c d e\n\nf\n\ng\n\nh",
        "1 < 2 <i>x</i>": "1 < 2 x",
        "<table><tr><td>a<td>b<tr><td>c</table>": "a\n\nb\n\nc",
        "<article><p>cut off": "cut off",
        "<p>a<!-- no --><p>b<!-- never closed <p>c": "a\n\nb",
        "<script>never closed <p>c": "",
        "</div></p>x</b>": "x",
        "": "",
        "<p title='a > b'>x</p>": "x",
    }
    for page, text in cases.items():
        assert extract_run([page]) == [text], page


def test_matching_pairs_as_many_nodes_as_possible():
    one, other = parse("<div><p>a</p><ul><li>b</ul><p>c</p></div>"), parse("<div><p>a</p><p>c</p></div>")
    size, pairs = match(one, other)
    assert [(a.text, b.text) for a, b in pairs if a.label == "#"] in ([("a", "a"), ("c", "c")], [("c", "c"), ("a", "a")])
    assert size == 8


def test_long_lists_are_matched_in_full():
    items = [f"<li>entry {i}<p>read on</p></li>" for i in range(700)]
    one, other = parse(f"<ul>{''.join(items)}</ul>"), parse(f"<ul><li>new</li>{''.join(items[:300] + items[310:])}<li>last</li></ul>")
    size, pairs = match(one, other)
    assert [a.text for a, b in pairs if a.label == "#" and a.text == b.text].count("read on") == 690
    assert {a.text for a, b in pairs if a.text == b.text} >= {f"entry {i}" for i in range(700) if not 300 <= i < 310}
    # The page, the list, and for each entry that both have: itself, its paragraph and two equal texts.
    assert size >= 2 + 690 * 6


def test_every_page_comes_back_once(spark):
    pick = random.Random(1)
    rows = [(i, f"http://{pick.choice(['a.example', 'a.example', 'b.example'])}/{i}", _page(i, [prose(i, 20)])) for i in range(300)]
    rows += [(300, None, None), (300, None, None), (301, "nowhere", "<p>x</p>"), (302, "http://c.example", "<p>" + "long " * 100_000)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.url or "") for r in found) == sorted((r[0], r[1] or "") for r in rows)
    texts = {r.page_id: r.text for r in found}
    assert all(texts[i] == prose(i, 20) for i in range(300)) and texts[300] == "" and texts[301] == "x"
    assert len(texts[302]) == 499_999
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


RULES = [UrlRule("allow", "org/"), UrlRule("block", "example.org/bad/"), UrlRule("block", "spam.example/"), UrlRule("allow", "org/bad/1")]


def _judged(spark, urls) -> list:
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return sorted(judge_urls(rows, RULES).collect(), key=lambda r: r.page_id)


def test_longest_rule_that_fits_wins(spark):
    urls = [
        "https://EXAMPLE.org/good?x=/bad/", "http://www.example.org/bad/x#y", "http://example.org/bad/1", "http://notexample.org/bad/x",
        "http://example.org", "http://example.org?/bad/", "nothing", None, "x://ÄB.org/é", "a://b.org/c://d",
    ]
    assert [(r.host, r.path, r.rule) for r in _judged(spark, urls)] == [
        ("example.org", "/good", "org/"), ("www.example.org", "/bad/x", "example.org/bad/"), ("example.org", "/bad/1", "example.org/bad/"),
        ("notexample.org", "/bad/x", "org/"), ("example.org", "", None), ("example.org", "", None), ("", "", None), ("", "", None),
        ("Äb.org", "/é", "org/"), ("b.org", "/c://d", "org/"),
    ]


def test_templates_learn_from_the_rules(spark):
    rules = [UrlRule("block", f"shop.example/offer/{i}") for i in range(1, 8)] + [UrlRule("allow", "shop.example/about/")]
    urls = [f"http://shop.example/offer/{i}" for i in range(10, 100)] + [f"http://shop.example/about/{i}" for i in range(50)]
    urls += ["http://shop.example/offer/9", "http://other.example/a"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {urls[r.page_id]: r for r in judge_urls(rows, rules).collect()}
    assert len(found) == len(urls)
    offer, other = found["http://shop.example/offer/9"], found["http://other.example/a"]
    assert (offer.rule, offer.verdict, offer.template) == (None, "block", "/offer/*")
    assert found["http://shop.example/about/3"].verdict == "allow" and other.rule is None


def test_undecided_paths_of_one_host_follow_the_same_places_elsewhere(spark):
    """Made-up addresses; no rule decides any of news.net, nor the branch b of mixed.com."""
    rules = [UrlRule("allow", "com/en/"), UrlRule("block", "com/de/"), UrlRule("block", "mixed.com/a/x/"), UrlRule("allow", "mixed.com/a/y/")]
    urls = [f"http://h{i % 9}.com/{lang}/{i}" for i in range(90) for lang in ("en", "de")]
    urls += [f"http://mixed.com/a/{b}/{i}" for i in range(40) for b in "xyz"]
    urls += [f"http://news.net/{lang}/{i}.html" for i in range(5) for lang in ("en", "de")]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {urls[r.page_id]: r for r in judge_urls(rows, rules).collect()}
    assert len(found) == len(set(urls))
    assert {found[f"http://news.net/en/{i}.html"].verdict for i in range(5)} == {"allow"}
    assert {found[f"http://news.net/de/{i}.html"].verdict for i in range(5)} == {"block"}
    assert all(found[u].rule is None for u in urls if "news.net" in u)


def test_many_branches_become_a_wildcard(spark):
    urls = [f"http://a.example/user/{chr(97 + i % 26)}{chr(97 + i // 26)}/home" for i in range(120)] + ["http://a.example/" + "x/" * 50]
    found = _judged(spark, urls)
    assert {r.template for r in found} == {"/user/*/home", "/x/x/x/x/x/x/**"}
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def _text(*pages: str) -> str:
    return extract_run(list(pages))[0]


def test_broken_and_very_large_pages_end_in_time():
    """Made-up pages that real crawls resemble: endless nesting, long lists, quotes that never close."""
    nested = "<div>" * 20_000 + "deep" + "</div>" * 20_000 + "<p>after"
    assert _text(nested, nested) == "deep\n\nafter"
    listed = ["<ul>" + "".join(f"<li>item {k} {i}</li>" for i in range(20_000)) + "</ul>" for k in range(2)]
    assert _text(*listed).startswith("item 0 0\n\nitem 0 1\n\n") and _text(*listed).endswith("item 0 19999")
    quoted = '<p title="odd>one</p>' + "<p>two</p>" * 20_000
    assert _text(quoted).startswith("one\n\ntwo\n\ntwo")
    assert _text("</b></div>" * 20_000 + "<div>" * 5_000 + "text" + "</p>" * 20_000) == "text"


def test_only_marks_in_names_count():
    assert _text('<p title="the hidden valley">Valley</p><p data-id="ad">Data</p><p hidden>no</p><p class="ad">no</p>') == "Valley\n\nData"
    inline = 'Before <span class="advert">Buy <span>two</span> now</span>after<b> that</b>'
    assert _text(f"<p>{inline}</p><p>Next</p>") == "Before after that\n\nNext"
    assert _text('<p>Open <span class="advert">buy</p><p>Next</p>') == "Open\n\nNext"
    assert _text('<p>A <span class="advert"><div>buy</div> it</span> b</p>') == "A b"
