import pytest

from dotmend.llm import templates
from dotmend.llm.markup import Page
from dotmend.llm.templates import TemplateThresholds, extract_text, main_text
from tests.llm.corpora import with_clashing_columns


def extract_texts(spark, rows):
    pages = spark.createDataFrame(
        list(enumerate(rows)), "n int, p struct<url:string, html:string>"
    )
    pages = with_clashing_columns(
        pages.selectExpr("n", "p.*", "7 AS text", "8 AS template")
    )
    result_df = extract_text(pages).orderBy("n")
    assert result_df.drop("text").collect() == pages.drop("text").collect()
    return [row.text for row in result_df.collect()]


@pytest.mark.parametrize(
    "markup, text",
    [
        ("plain  text\n here", "plain text here"),
        ("<p>a &amp; b&nbsp;&#233;&#x41; &lt;p&gt; &amp;lt;</p>", "a & b éA <p> &lt;"),
        (
            "<p>un<b>bro</b>ken <i>words</i></p><P>next<br>line",
            "unbroken words\nnext\nline",
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- <p>x -->a",
            "a",
        ),
        ("<p title='a > b' class=x>1 < 2</p><noscript>no</noscript>", "1 < 2"),
        (
            "<ul><li>a<ul><li>b<li>c</ul><li>d</ul><table><tr><td>e<td>f",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<header><h1>Site</h1></header><nav>m</nav><p>a</p><aside>s</aside><footer>f",
            "a",
        ),
        (
            "<div class='ad top'>x</div><p class=add>a</p><form><label>y</label></form>",
            "a",
        ),
        (
            "<p>a <span hidden>x</span><button>y</button>b<p style='display: none'>z<p>c",
            "a b\nc",
        ),
        ("<p>x</p><article><h1>T</h1><p><b>a<br><p>b</article>y", "T\na\nb"),
        (
            "<article><header><h1>T</h1>by x</header>a<footer>tags</footer></article>",
            "T\na",
        ),
        ("<article>a</article><div id=comments><article>first!</article></div>", "a"),
        (
            "<form><div class=sidebar-left><main>a<div class=cookie-bar>x</div></main></div>",
            "a",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>Blog</a></div><p>see <a>this</a>",
            "see this",
        ),
        (
            "<p>Buy<div><div><h1>T</h1></div><p>a long story</div><p>first!",
            "T\na long story",
        ),
        (
            "<div><h1>T</h1>lead</div><div>the longer story</div>",
            "T\nlead\nthe longer story",
        ),
        ("<p class=ad>x<p>a</div></b><script>never closed", "a"),
    ],
)
def test_extracts_main_text_without_site_templates(markup, text):
    assert main_text(Page(markup), {}, TemplateThresholds()) == text


@pytest.mark.parametrize(
    "junk", ["<div>", "</p>", "<li>", "<a b='", "<!--", "<", "&#" + "1" * 50]
)
def test_parses_long_malformed_html_in_linear_time(junk):
    assert main_text(
        Page("<p>start</p>" + junk * 100_000), {}, TemplateThresholds()
    ).startswith("start")


def make_unstructured_page(page_number, content):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    return (
        f"<div class=a{page_number}><div>Welcome to the <b>site</b></div><div>Open daily</div></div>"
        f"<div><div>{content}</div><div>Write to us</div></div>"
    )


@pytest.mark.parametrize("broadcast_limit", [-1, 10**6])
def test_removes_repeated_subtrees_per_host(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(templates, "MAX_BROADCAST_SUBTREES", broadcast_limit)
    site_pages = [
        (
            f"https://{'A' if n % 2 else 'a'}.test/{n}",
            make_unstructured_page(n, f"story {n}"),
        )
        for n in range(4)
    ]
    other_pages = [
        (url, make_unstructured_page(0, "other"))
        for url in ("https://b.test/", "no host", None)
    ]
    full_text = "Welcome to the site\nOpen daily\nother\nWrite to us"
    assert (
        extract_texts(spark, site_pages + other_pages)
        == [f"story {n}" for n in range(4)] + [full_text] * 3
    )


def test_duplicate_pages_and_quotes_are_not_treated_as_boilerplate(spark):
    def make_article(n):
        quote = "<p>A famous saying</p>" * (n % 2)
        return f"<article><p>story {n}</p>{quote}<p>Thanks for reading</p></article>"

    site_pages = [(f"http://a.test/{n}", make_article(n)) for n in range(10)]
    duplicate_pages = [
        ("http://b.test/", f"<div class=ad>{n // 2}</div><p>the same</p>")
        for n in range(8)
    ]
    article_texts = [f"story {n}" + "\nA famous saying" * (n % 2) for n in range(10)]
    assert (
        extract_texts(spark, site_pages + duplicate_pages)
        == article_texts + ["the same"] * 8
    )


def test_handles_null_blank_and_long_pages_and_empty_input(spark):
    long_html = "".join(f"<p>line {n}" for n in range(50_000))
    actual = extract_texts(
        spark,
        [("http://a.test/", markup) for markup in (None, "", "<p> </p>", long_html)],
    )
    assert actual == ["", "", "", "\n".join(f"line {n}" for n in range(50_000))]
    assert extract_texts(spark, []) == []
