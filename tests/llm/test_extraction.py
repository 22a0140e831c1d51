import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, random_text, read_table_rows
from tillstream.llm import queries
from tillstream.llm.extraction import extract_page_text

FIRST, SECOND, OTHER = (
    f"{random_text(n, 12)}, {random_text(-n, 12)}, and so on." for n in (1, 2, 3)
)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "".join(f'<li><a href="/{n}">{random_text(n, 9)}, more</a>' for n in range(9))
# Synthetic fragments for generating malformed HTML.
MARKUP_FRAGMENTS = (
    "<p>|</p>|<div>|</div>|<li>|<td>|<br>|<a href>|</a>|<b hidden>|</b>|<nav>|<article class>|"
    '</body>|<script>|</script>|<svg/>|<!--|-->|<![|<!|<?|</|<|>|"|&|&#xD800;|\0| |\n|word,'
).split("|")


def test_extracts_article_blocks_from_each_page(spark, sample_data):
    rows = collect_by_id(queries.page_texts(spark, sample_data), "page_id")
    for page in read_table_rows(sample_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        row = rows[page["page_id"]]
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            expected,
            len(expected),
        )


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>Contact us</div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{FIRST}<br> <br>{SECOND}<td>Today</table>",
        f'<div class="post">{BODY}</div><div id="readerComments">{f"<p>{OTHER}" * 9}</div>',
        f'<article><p>{FIRST}<div class="ad-slot">{OTHER}</div><ul>{LINKS}</ul><p>{SECOND}',
        f"<article><section><p>{FIRST}</section><section><div><p>{SECOND}</div></section>",
        f'<div class="has-sidebar"><main>{BODY}<form>{OTHER}</form></main><aside>{OTHER}</aside>',
        f'<div>{BODY}<p hidden>{OTHER}<div style="display: none">{OTHER}</div><!-- {OTHER} -->',
        f'<title>T</title><script>"</p>{OTHER}"</script><style>p{{}}</style><![odd]>{BODY}</div>',
        f"<header><h1>Site</h1></header><div><p><b>{FIRST}<p>{SECOND}</b></div><footer>{OTHER}",
        f"<article>{BODY}<section><article><p>{OTHER}</article></section></article>",
        f"<div><p>{OTHER}</p></div><div>{BODY}</div>",
        "<div>" * 5000 + BODY,
    ],
    ids=range(12),
)
def test_extracts_only_main_content(page):
    assert extract_page_text(page) == f"{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    "page",
    [
        f"<form><nav>{LINKS}</nav><div><h1>Title</h1>{BODY}</div></form>",
        f"<article><header><h1>Title</h1></header><div>{BODY}</div></article><p>Imprint</p>",
        f"<div><h2>Title</h2><div>{BODY}</div></div><div>Imprint</div>",
    ],
    ids=range(3),
)
def test_preserves_article_heading(page):
    assert extract_page_text(page) == f"Title\n{FIRST}\n{SECOND}"


def test_includes_sibling_that_continues_main_container():
    page = f'<div class="part">{BODY}</div><div>Buy</div><div class="part"><p>The end</div>'
    assert extract_page_text(page) == f"{FIRST}\n{SECOND}\nThe end"


def test_normalizes_entities_whitespace_and_inline_markup():
    page = '<article><p> a&amp;b &#x1F600;&nbsp;\n&lt;i&gt; un<b>cut</b><br>c <a href="/">d</a>'
    assert (
        extract_page_text(f"{page}<ul><li>e<li>f</ul>") == "a&b 😀 <i> uncut c d\ne\nf"
    )


def test_handles_missing_articles_and_very_long_pages():
    assert [
        extract_page_text(page) for page in ("", "<p> </p>", f"<nav>{LINKS}</nav>")
    ] == [""] * 3
    assert extract_page_text("plain  text") == "plain text"
    assert extract_page_text(BODY * 3000) == "\n".join([FIRST, SECOND] * 3000)


@given(st.lists(st.sampled_from([*MARKUP_FRAGMENTS, "&#" + "9" * 5000]), max_size=25))
@settings(deadline=None, database=None, max_examples=500)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert all(
        block and block == " ".join(block.split()) for block in text.splitlines()
    )
