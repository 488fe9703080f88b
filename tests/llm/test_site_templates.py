"""Tests for main text extraction. All pages and hosts are synthetic, and some are deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import sort_rows, add_conflicting_columns
from tripflow.llm.html_page import Page
from tripflow.llm.site_templates import extract_main_text, learn_templates

ARTICLE_HTML = (
    "<h1>Title</h1><p>The first paragraph of the story.</p><p>And the second one.</p>"
)
ARTICLE_TEXT = "Title\nThe first paragraph of the story.\nAnd the second one."
LINKS = '<a href="/a">Home</a> <a href="/b">News</a>'
HTML_FRAGMENTS = '< > </ <p> </p> <li> <td> <div> </div> <a> </a> <h1> <nav> <main> <!-- =" x &'.split()


def pages(spark, rows):
    return make_df(spark, rows, page_id="bigint", url="string", html="string")


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><aside>More</aside><footer>c",
        f'<div class="top-menu">x</div><div id="content">{ARTICLE_HTML}<div class="adSlot">Buy</div></div><p class=notice>n',
        f'<main>{ARTICLE_HTML}<section id="comments"><article>{"A long opinion. " * 50}</article></section></main>',
        f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div>Small print</div>",
        f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>Small print</table>",
        f'<form><div class="has-sidebar">{ARTICLE_HTML}<button>Send</button></div></form>',
        f"<article>A teaser</article><article>{ARTICLE_HTML}<form>Your mail</form>"
        "<p hidden>x</p><footer>Tags</footer></article>",
        f'<title>T</title><script>var t="</p><p>x";</script><STYLE>p{{}}</style ><!-- <p>x -->{ARTICLE_HTML}<!-- cut off',
    ],
)
def test_extracts_article_from_markup_without_site_template(html):
    assert Page(html).main_text(()) == (ARTICLE_TEXT, 0)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain  text\n only", "plain text only"),
        (
            "<p>a &amp; b &lt;p&gt; &#233;&#x1F600; &amp;amp;",
            "a & b <p> é\U0001f600 &amp;",
        ),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd", id="endless references"
        ),
        ("<p> in<b>line</b> <i> kept </i>\t</p><p>&nbsp;</p>", "inline kept"),
        ("<p><b>open<br><p>next</b> one</i></p></p></div>", "open\nnext one"),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>1 < 2", "a\nb\nc\n1 < 2"),
        ("<p title='a > b' data-x=\"it's\">quoted</p><svg/>after<p", "quoted\nafter"),
        (
            "<article><header><h1>Own</h1></header>same<p>same</article>",
            "Own\nsame\nsame",
        ),
    ],
)
def test_text_is_decoded_and_split_into_blocks(html, text):
    assert Page(html).main_text(())[0] == text


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_lines(fragments):
    page = Page("".join(fragments))
    text, _ = page.main_text({digest for _, digest, _ in page.subtrees()})
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_removes_unmarked_boilerplate_repeated_within_host(spark):
    rows, expected = [], []

    def add_page(url, html, expected_text):
        rows.append((len(rows), url, html))
        expected.append((len(expected), expected_text))

    for i in range(24):
        story_id = 0 if i % 3 == 0 else i
        quote = ["A line that many stories quote."] * (story_id % 4 == 0)
        lines = [
            f"Story {story_id} begins.",
            *quote,
            f"Story {story_id} goes on.",
            f"Story {story_id} ends.",
        ]
        body = "".join(f"<p>{line}</p>" for line in lines)
        html = f"<div>Welcome</div><div>Offer {i % 4}</div><div>{body}<p>Tell a friend.</p></div>"
        add_page(f"https://NEWS.example/{i}", html, "\n".join(lines))
    full_text = "\n".join(["Welcome", "Offer 3", *lines, "Tell a friend."])
    for url in ("https://other.example/", "no address", None):
        add_page(url, html, full_text)
    for i in range(6):
        add_page(f"https://mirror.example/{i}", ARTICLE_HTML, ARTICLE_TEXT)
    add_page("https://news.example/none", None, "")
    add_page(
        "https://deep.example/",
        "<div>" * 20_000 + "word " * 200_000,
        " ".join(["word"] * 200_000),
    )
    rows += [(None, None, "<p>twice")] * 2
    pages_df = add_conflicting_columns(pages(spark, rows), "text", "host", "template")
    extracted_df = extract_main_text(pages_df, learn_templates(pages_df))
    assert collect_sorted_rows(extracted_df, "page_id", "text") == sort_rows(
        [*expected, (None, "twice"), (None, "twice")]
    )
    assert extracted_df.columns[-4:] == [
        "host",
        "template",
        "text",
        "template_subtrees",
    ]


def test_empty_table(spark):
    assert (
        extract_main_text(pages(spark, []), learn_templates(pages(spark, []))).collect()
        == []
    )
