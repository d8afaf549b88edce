"""Tests for main text extraction. All pages and hosts are synthetic."""

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.rows import collect_sorted
from tillstar.llm.extraction import extract_main_text, select_content_paths
from tillstar.llm.markup import parse_page


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c\n\t d<br>e<p>f", ["a bc d", "e", "f"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x41; &amp 1 < 2</p>",
            ["<p> &amp; éA & 1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c -->a<style>p{}</style>',
            ["a"],
        ),
        (
            "<nav>n</nav><HEADER>h</HEADER>a<aside>s</aside><form>f</form><footer>z",
            ["a"],
        ),
        (
            '<div class="top-ad"><div>x</div>y</div><p id=comments>c<p hidden>h<p>a',
            ["a"],
        ),
        ('<div class="has-sidebar road" title="a > b">a</div>', ["a"]),
        (
            "<ul><li><a>x</a><li><a>y</a></ul><ul><li>one<li>see <a>it</a></ul>",
            ["one", "see it"],
        ),
        (
            "<div>" * 5000 + "deep</i></div>&#" + "9" * 5000 + "; <a href=",
            ["deep", "�"],
        ),
    ],
    ids=[
        "blanks",
        "references",
        "code",
        "tags",
        "classes",
        "layout",
        "menus",
        "broken",
    ],
)
def test_parse_page_extracts_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_host_content_path_takes_precedence_over_longer_boilerplate(spark):
    def make_page(page_id, story):
        story = (
            f'<div class="story-{page_id} x{page_id}"><h1>Title</h1><p>{story}</div>'
        )
        return f'{story}<div class="talk">{"chat " * 20}</div>'

    rows = [
        (i, f"https://www.News.example/{i}", make_page(i, "word " * 200))
        for i in range(6)
    ]
    rows.append((6, "http://news.example:80/6", make_page(6, "Brief.")))
    rows.append((7, "//lone.example", make_page(7, "Hi")))
    rows.append(
        (8, "//news.example", '<div class="story"></div><div class="talk">chat</div>')
    )
    rows.append(
        (
            9,
            None,
            f"<div><div>Home</div><div>{'story ' * 9}</div><div>Legal</div></div>",
        )
    )
    pages_df = create_pages_df(spark, rows)
    content_paths = collect_sorted(select_content_paths(pages_df), "host", "paths")
    assert content_paths == [("news.example", ["div.story", "div.talk"])]
    assert collect_sorted(extract_main_text(pages_df), "page_id", "text")[6:] == [
        (6, "Title\nBrief."),
        (7, " ".join(["chat"] * 20)),
        (8, ""),
        (9, " ".join(["story"] * 9)),
    ]


def test_keeps_headline_above_content_but_drops_site_name(spark):
    story = " ".join(["word"] * 50)

    def make_page(heading, body_prefix=""):
        title = "<title>Cats &amp;  dogs | Daily</title>"
        return f'{title}<div class="top"><h1>{heading}</h1></div><div class="text">{body_prefix}{story}'

    html_pages = (
        make_page("Cats & <i>dogs</i>"),
        make_page("Daily"),
        make_page("Cats & dogs", "<h1>Cats & dogs</h1>"),
    )
    pages_df = create_pages_df(
        spark, [(i, "//daily.example", html) for i, html in enumerate(html_pages)]
    )
    story_with_headline = f"Cats & dogs\n{story}"
    texts = collect_sorted(extract_main_text(pages_df), "page_id", "text")
    assert texts == [(0, story_with_headline), (1, story), (2, story_with_headline)]


def test_handles_edge_case_pages(spark, as_if_large):
    long_text = "x" * 3_000_000
    tied_html = '<div class="one">same</div><div class="two">size</div>'
    rows = [
        (1, None, "plain"),
        (2, "http://a.example", None),
        (3, "nonsense", ""),
        (4, "", tied_html),
    ]
    rows += [(5, "http://a.example", f"<article>{long_text}</article><p>rest")] * 2
    texts = collect_sorted(
        extract_main_text(create_pages_df(spark, rows)), "page_id", "text"
    )
    assert texts == [
        (1, "plain"),
        (2, ""),
        (3, ""),
        (4, "same\nsize"),
        (5, long_text),
        (5, long_text),
    ]
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()
