import pytest

from tradelake.llm.main_text import extract_main_text, main_text

# The pages in this file are made up for the tests.
LONG = "This sentence is part of the article, which has commas, and goes on for a while, as articles do."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head><body class="has-sidebar">
    <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy, buy, buy now.</div>
    <div class="cookie-notice">We use cookies, many of them, and partners, too.</div>
    <article><h1>Title &amp; more</h1><p><b>Lead<br><p>{LONG}</p><p>Caf&eacute;&nbsp;au&#32;lait,
    un<b>broken</b>.<ul><li>one<li>two</ul><form><input name=q><p>Search</p></form>
    <div id="comments"><p>{LONG} says a reader.</p></div></article>
    <aside><p>{LONG}</p></aside><footer>&copy; Someone</footer></body></html>"""
    assert main_text(page) == f"Title & more Lead {LONG} Café au lait, unbroken. one two"


def test_pages_without_an_article_element():
    body = "".join(f"<p>{LONG} {i}</p>" for i in range(4))
    links = "".join(f'<li><a href="/{i}">A linked headline, number {i}</a></li>' for i in range(30))
    page = f"<body><div><ul>{links}</ul></div><div><h1>Head</h1><div>{body}<p>Short end.</p></div></div></body>"
    assert main_text(page) == "Head " + " ".join(f"{LONG} {i}" for i in range(4)) + " Short end."
    table = f"<table><tr><td><a href=x>One</a> <a href=y>Two</a><td>{LONG}<br>{LONG}</table>"
    assert LONG + " " + LONG in main_text(table)


@pytest.mark.parametrize(
    "page,text",
    [
        (f'<article><p>{LONG}<section id="search-trees"><p>One</section><section id="related-work"><p>Two</section></article>', f"{LONG} One Two"),
        (f'<article><h2 id="comments-in-python">Title</h2><p>{LONG}</article>', f"Title {LONG}"),
        (f'<body><nav>menu</nav><div class="social-science"><p>{LONG}<p>{LONG}</div>', f"{LONG} {LONG}"),
        (f"<body><form><nav>menu</nav><div><p>{LONG}<p>{LONG}</div></form>", f"{LONG} {LONG}"),
        (f"<main><section>{f'<p>{LONG}' * 5}</section><section><p>Short</section></main>", f"{LONG} " * 5 + "Short"),
        (f"<div><div><p>{LONG}<p>{LONG}</div><blockquote>Quoted</blockquote></div>", f"{LONG} {LONG} Quoted"),
        (f"<article><p>{LONG}<ul><li><a href=a>One</a><li><a href=b>Two</a><li><a href=c>Three</a></ul></article>", f"{LONG} One Two Three"),
        (f"<article><p>{LONG} <math><mi>x</mi><mo>=</mo><mn>2</mn></math> so</article>", f"{LONG} x=2 so"),
    ],
)
def test_article_text_stays_whatever_its_elements_are_called(page, text):
    assert main_text(page) == text


def test_what_readers_and_advertisers_add_goes_even_if_it_is_long():
    rest = f'<div class="comments">{f"<p>{LONG}" * 9}</div><div class="ad-banner"><p>{LONG}</div><form class="newsletter"><p>Your address, please.</form>'
    assert main_text(f"<body><div><p>{LONG}</div>{rest}</body>") == LONG
    assert main_text(f"<body><main><h1>Title</h1><p>{LONG}{rest}</main></body>") == f"Title {LONG}"


def test_odd_pages(spark):
    pages = [(1, "u", None), (1, "u", None), (2, None, ""), (3, "u", "just text, no tags"), (4, "u", "<p>a < b & c</p><p"), (5, "u", "<script>endless"), (None, "u", '<div class="x>y">in</div>')]
    pages += [(6, "u", "<div>" * 20_000 + "deep"), (7, "u", "<article><p>" + "word, " * 50_000 + "</p></article>"), (8, "u", '<a "' * 20_000), (9, "u", "<center>" * 20_000 + "low" + "</nothing>" * 20_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'clash' as text")
    out = extract_main_text(frame)
    assert out.columns == ["page_id", "url", "text", "n_chars"]
    got = {r.page_id: r.text for r in out.collect()}
    assert out.count() == len(pages) and all(r.n_chars == len(r.text) for r in out.collect())
    assert got[1] == got[2] == got[5] == "" and got[3] == "just text, no tags" and got[4].startswith("a < b & c") and got[None] == "in"
    assert got[6] == "deep" and got[9] == "low" and got[7] == ("word, " * 50_000).strip()
    assert extract_main_text(frame.where("false")).count() == 0
