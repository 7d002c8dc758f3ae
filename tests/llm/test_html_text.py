"""Main text of small made-up pages."""

from pyspark.sql import functions as F

from posy.llm.html_text import extract_main_text, main_text

SHOP = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Menu</a></li></ul></nav><!-- <p>no --><div class="ad">Buy</div><article><h1>A &amp; {0}</h1>
<p><b>First  {0}<br><p>Second&nbsp;&lt;i&gt; 2 < 3</p><div class="comments"><p>First!</p></div></article><footer>&copy; me"""
BLOG = """<body><header>Site</header><div id="top">{0}</div><div class='post-{0}'><h2>Head {0}</h2><div><p>Body {0} says a lot of words
on {0}.</div></div><aside>More</aside><form><p>Mail</form></body>"""


def test_layouts():
    assert main_text(SHOP.format("b"), None) == "A & b\n\nFirst b\n\nSecond <i> 2 < 3"
    assert main_text(None, None) == main_text("", "/x") == main_text("<p", None).strip("<p") == ""
    assert main_text("just text", None) == "just text"


def test_listed_names_do_not_hide_the_article():
    article = '<article class="post {0}"><header class="entry-header header"><h1>Head</h1></header><p>Body of it</p><div class="comments-area">No</div></article>'
    for name in ("", "no-sidebar", "sidebar", "widget"):
        assert main_text(article.format(name), None) == "Head\n\nBody of it"
        for inner in (article.format(""), f"<main>{article.format('')}</main>"):
            assert main_text(f'<header>Site</header><div class="content {name}">{inner}</div><div class="ad-slot">Buy</div>', None) == "Head\n\nBody of it"
    assert main_text('<div class="content with-sidebar"><p>Text</div><div class="sidebar">No</div>', None) == "Text"
    comments = '<div class="comments"><article><p>First, and longer than the text</article></div>'
    assert main_text(article.format("") + comments.replace("First", "First " * 20), None) == "Head\n\nBody of it"
    assert main_text(f"<div><p>{'Text ' * 20}</div>{comments}", None) == ("Text " * 20).strip()


def test_all_articles_with_text():
    assert main_text("<main></main><div><p>Beside</div>", None) == "Beside"
    assert main_text('<article class="a"><p>One</article><div><article class="b"><p>Two</article></div>', None) == "One\n\nTwo"


def test_articles_of_a_host(spark):
    pages = [(k, f"http://a.example/{k}", f"<main><p>Loading</main><div id=app><p>Page {k}</div>") for k in range(4)]
    pages += [(10 + k, f"http://b.example/{k}", f"<main></main><div id=app><p>Page {k}</div>") for k in range(4)]
    pages += [(20 + k, f"http://c.example/{k}", f"<article class=lead><p>Lead {k}</article>" + "<article class=more><p>More</article>" * (k == 2)) for k in range(4)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i + k: f"Page {k}" for i in (0, 10) for k in range(4)} | {20 + k: f"Lead {k}" + "\n\nMore" * (k == 2) for k in range(4)}


def test_hosts(spark):
    rows = [(k, f"http://shop.example/{k}", SHOP.format(k)) for k in range(5)]
    rows += [(10 + k, f"http://blog.example/{k}", BLOG.format(k)) for k in range(5)]
    rows += [(20, None, None), (21, "http://shop.example/odd", "<div>Only this</div>"), (22, "x", "<p>a</p>" * 20_000), (0, rows[0][1], rows[0][2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.col("page_id"))
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    want = {k: f"A & {k}\n\nFirst {k}\n\nSecond <i> 2 < 3" for k in range(5)}
    want |= {10 + k: f"Head {k}\n\nBody {k} says a lot of words on {k}." for k in range(5)}
    want |= {20: "", 21: "Only this", 22: "\n\n".join("a" * 20_000)}
    assert got == want
    assert extract_main_text(pages.limit(0)).count() == 0


