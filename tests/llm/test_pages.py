"""Articles of pages whose layout is known."""

from __future__ import annotations

import re
import time

from menulytics.llm.pages import article, with_article

PARAGRAPH = "This is a sentence of the article, with some words. " * 6


def test_layouts():
    around = ('<header><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="sidebar"><p>Other stories and more of them</p></div>'
              '<div id="cookie-notice">We use cookies</div><form>Name <input></form>')
    after = f'<div class="comments"><p>{PARAGRAPH}</p></div><footer>&copy; Site</footer>'
    text = PARAGRAPH.strip()
    for tag in ("article", "div", "main", "section"):
        html = f"<html><head><title>T</title></head><body>{around}<{tag}><h1>A &amp;\n title</h1><p>{PARAGRAPH}<b>bold</b>&nbsp;x</p><p>{PARAGRAPH}<script>if (1 < 2) x('</p>')</script></{tag}>{after}</body></html>"
        assert article(html) == f"A & title\n{text} bold x\n{text}"
    assert article("") == article("<p></p>") == article("<nav>menu</nav>") == ""
    assert article("<p>one<script>x()</script> two <button>press</button>three</p>") == "one two three"
    assert article("only text") == "only text"
    assert article("<article><header><h1>Title</h1></header><p>Ed.</p></article><footer>a much longer footer text</footer>") == "Title\nEd."
    assert article("<div>" * 3000 + "deep") == "deep"


def test_all_sections_and_the_title_are_kept():
    long, short = "word " * 59 + "words", "text " * 39 + "texts"
    sections = f"<section>{f'<p>{long}</p>' * 5}</section><section>{f'<p>{short}</p>' * 5}</section>"
    links = '<div><a href="/a">Another story</a> <a href="/b">One more story</a></div>'
    for tag in ("article", "main", "div"):
        html = f'<body>{links}<{tag}><h1>A title of an article</h1><div class="body">{sections}</div></{tag}>{links}</body>'
        assert article(html).split("\n") == ["A title of an article"] + [long] * 5 + [short] * 5


def test_wrappers_named_like_surroundings_keep_their_article():
    text = PARAGRAPH.strip()
    inner = f'<div><p>{text}</p><p>{text}</p></div><div class="sidebar"><p>Other stories</p></div>'
    for name in ("content with-sidebar", "layout right-sidebar", "post no-comments", "elementor-widget-container"):
        assert article(f'<body><div class="{name}">{inner}</div></body>') == f"{text}\n{text}"
    assert article(f'<body><form id="page">{inner}</form></body>') == f"{text}\n{text}"
    comments = f'<div id="comments"><article class="comment"><p>{text}</p></article></div>'
    assert article(f'<body><div class="with-sidebar"><h1>Title</h1>{inner}</div>{comments}</body>') == f"Title\n{text}\n{text}"


def test_names_inside_an_article_and_parts_after_it():
    text = PARAGRAPH.strip()
    p = f"<p>{text}</p>"
    kept = f'<section class="related-work">{p}</section><p class="share-price">{text}</p><div id="notice-period">{p}</div>'
    assert article(f"<article><h1>Title</h1>{p}{kept}</article>") == "\n".join(["Title"] + [text] * 4)
    assert article(f"<main><header><h1>Title</h1></header>{p}{p}</main>") == f"Title\n{text}\n{text}"
    for name in ("commentSection", "relatedPosts", "siteFooter", "comments", "reader-comments"):
        for inner in (p, f"<h1>Comments</h1>{p}", f"<article>{p}</article>"):
            assert article(f'<body><article><h1>Title</h1>{p}{p}<div class="{name}">{inner}</div></article></body>') == f"Title\n{text}\n{text}"
            assert article(f'<body><main><article><h1>Title</h1>{p}{p}</article><div class="{name}">{inner}</div></main></body>') == f"Title\n{text}\n{text}"
    stories = '<ul><li><a href="/a">Another story</a></li><li><a href="/b">One more story</a></li></ul>'
    assert article(f"<main><h1>Title</h1>{p}{p}{stories}</main>") == f"Title\n{text}\n{text}"


def test_many_stray_end_tags_take_little_time():
    start = time.process_time()
    assert article("<div>" * 20_000 + "</p>" * 20_000 + "deep") == "deep"
    assert time.process_time() - start < 5


def test_sample_pages_keep_exactly_their_article(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    import html as decoder
    for r in with_article(pages).join(pages.select("page_id", "html"), "page_id").collect():
        inner = re.search("<article>(.*?)</article>", r.html, re.S)[1]
        lines = [re.sub(r"\s+", " ", decoder.unescape(re.sub("<[^>]*>", "", re.sub("<br>", " ", x)))).strip() for x in re.split("</?(?:p|h1)>", inner)]
        assert r.text == "\n".join(x for x in lines if x)


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (2, "u", "", "x"), (None, "u", "<p>a</p>", "x")]
    found = with_article(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted(r.text for r in found) == ["", "", "a"]
