"""Page wrappers: articles come out whole, and the site's own parts stay out. All pages are made up."""

from __future__ import annotations

from cohortkit.llm import wrappers

PAGE = """<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a><li>News</ul></nav><div class="cookie-notice">We use cookies</div>
<{tag} {attributes}><h1>Title {n}</h1><!-- an <p>old</p> draft --><p>First &amp; <b>bo</b>ld&nbsp;{n}<br>line<p>Second  {n}
para that goes on for a while, as the paragraphs of articles do, about the number {n}</p>{more}<p>Share this page</p><form><p>Your name</p></form></{tag}>
<aside>Related {n}</aside><section id="comments"><p>Reader {n} says no</p></section><script>var a = "<p>no</p>";</script>
<footer>&copy; {n}</footer></body></html>"""


def page(n, tag="article", attributes=""):
    more = "<ul>" + "".join(f"<li>item {n}.{i}</li>" for i in range(n)) + "</ul>" if n else ""
    return PAGE.format(n=n, tag=tag, attributes=attributes, more=more)


def expected(n):
    items = " ".join(f"item {n}.{i}" for i in range(n))
    return " ".join(f"Title {n} First & bold {n} line Second {n} para that goes on for a while, as the paragraphs of articles do, about the number {n} {items} Share this page".split())


def test_article_without_the_sites_own_parts(spark):
    rows = [(i, f"https://one.example/{i}", page(i)) for i in range(7)]
    rows += [(10 + i, f"http://TWO.example:80/{i}", page(i, "div", 'class="text"')) for i in range(7)]
    rows += [(20, None, None), (21, "no url", ""), (22, "https://three.example", "just text"), (23, "https://one.example/x", "<p>a<b")]
    frame = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string").selectExpr("*", "1 AS region")
    found = [(r.page_id, r.text, r.n_chars) for r in wrappers.extract_text(frame).collect()]
    assert len(found) == len(rows) + 1
    texts = {i: t for i, t, _ in found}
    assert [texts[i] for i in range(7)] == [expected(i) for i in range(7)]
    assert [texts[10 + i] for i in range(7)] == [expected(i) for i in range(7)]
    assert (texts[20], texts[21], texts[22]) == ("", "", "just text")
    assert all(n == len(t) for _, t, n in found)
    assert wrappers.extract_text(frame.where("false")).count() == 0


def test_wrapper_generalises_repeats_and_optional_parts():
    found = wrappers.infer_wrapper(["<main><p>a</p></main>", "<main><p>a</p><p>b</p><p>c</p></main>", "<main><h1>x</h1><p>d</p></main>"])
    assert "(<p> # </p>)+" in found.expression and "(<h1>)?" in found.expression
    assert found.region == "<main>"


def test_copies_of_one_page_keep_their_text():
    same = page(3)
    found = wrappers.infer_wrapper([same] * 12)
    assert wrappers.main_text(same, *found[1:]) == expected(3)


def test_very_long_and_unclosed_markup():
    html = "<article>" + "<p>word " * 20_000 + "<a href='" + "x" * 1000
    assert wrappers.main_text(html).split()[:20_000] == ["word"] * 20_000


def test_articles_marked_by_ids_and_classes_of_one_page(spark):
    kinds = ["post", "post", "photo", "video", "poll"]
    layout = '<div>Unmarked {n}</div><article id="post-{n}" class="post-{n} {kind} topic-{word}"><p>Text {n}</p></article><div>More {n}</div>'
    rows = [(n, "https://one.example", layout.format(n=n, kind=kinds[n % 5], word="abcdefgh"[n % 8])) for n in range(60)]
    found = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {n: f"Text {n}" for n in range(60)}


def texts_of(spark, pages):
    rows = [(i, "https://one.example", html) for i, html in enumerate(pages)]
    found = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_articles_within_and_with_telling_class_words(spark):
    inside = '<div class="layout with-sidebar"><article><p>Text {n}</p></article><aside>Side {n}</aside></div>'
    own = '<article class="post comments-open"><p>Text {n}</p></article><section class="comments"><article>Reply {n} that is longer</article></section>'
    for layout in (inside, own):
        assert texts_of(spark, [layout.format(n=n) for n in range(9)]) == [f"Text {n}" for n in range(9)]


def test_headings_that_all_recipes_share_stay(spark):
    layout = "<article><h1>Cake {n}</h1><h2>Ingredients</h2><p>{n} eggs</p><h2>Method</h2><p>Bake {n} times</p></article>"
    for count in (1, 4, 8):
        expected = [f"Cake {n} Ingredients {n} eggs Method Bake {n} times" for n in range(count)]
        assert texts_of(spark, [layout.format(n=n) for n in range(count)]) == expected


def test_wrappers_find_articles_without_telling_names(spark):
    layout = (
        "<body><div><div>Our site</div><div><a href='/'>Start</a></div></div>{banner}<div><div><h1>Title {n}</h1><p>Summary</p>{text}</div>"
        "<div>Posted by user{n}</div></div><div><div>All rights reserved</div></div></body>"
    )
    pages, expected = [], []
    for n in range(30):
        paragraphs = [f"Paragraph {i} of page {n} says some words of its own" for i in range(1 + n % 5)]
        banner = "<div><p>Sale today</p></div>" if n % 3 == 0 else ""
        pages.append(layout.format(n=n, banner=banner, text="".join(f"<p>{p}</p>" for p in paragraphs)))
        expected.append(" ".join([f"Title {n}", "Summary", *paragraphs]))
    assert texts_of(spark, pages) == expected
