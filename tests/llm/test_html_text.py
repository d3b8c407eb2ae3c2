"""Tests for extracting the main text from HTML. All pages, including the malformed ones, are synthetic."""

import random

import pytest

from pagetrail.llm.html_text import extract_main_text, html_to_main_text
from pagetrail.llm.tables import SCHEMAS
from tests.llm.corpora import generate_text, create_df_with_conflicting_columns
from tests.support import assert_rows, frame

FIRST, SECOND, ASIDE = (
    generate_text(random.Random(num_words), num_words) for num_words in (60, 45, 12)
)
BODY = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE = f"Title\n{FIRST}\nShort.\n{SECOND}"
LINKS = "".join(f'<li><a href="/{word}">{word}</a>' for word in ASIDE.split())
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header>{BODY}"
    f"<footer>{ASIDE}</footer></article></main><aside><p>{FIRST * 3}</p></aside><footer>{ASIDE}</footer>",
    "named": f'<div class="has-sidebar"><div id="cookieNotice">{ASIDE}</div><div><h1>Title</h1>{BODY}'
    f'<div class="ad">{ASIDE}</div><form><p>{ASIDE}</form></div><div class="sidebar">{ASIDE}</div></div>',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div>{ASIDE}</div><div><h1>Title</h1><div>{BODY}</div></div>"
    f"<div>{ASIDE} <a href=/>more</a></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{BODY}<tr><td>{ASIDE}</table>",
    "interrupted": f"<div><h1>Title</h1><p>{FIRST}<p>Short.</div><ul>{LINKS}</ul><div><p>{SECOND}</div>",
    "sections": f"<article><h1>Title</h1><section><p>{FIRST}</section><div><p>Short.</div>{SECOND}</article>{ASIDE}",
    "long comments": f'<article><h1>Title</h1>{BODY}</article><div id="comments">{f"<article>{BODY}</article>" * 5}',
    "unclosed": f"<div class=ad>{ASIDE}</div><article><h1>Title</h1><p><b>{FIRST}<br><p>Short.</b><p>{SECOND}"
    f"</article><footer>{ASIDE}",
    "unread": f'<title>No</title><style>p{{}}</style><script>t="</p>{FIRST}"</script><!-- <p>{FIRST} --><h1>Title</h1>'
    f'{BODY}<p hidden>{FIRST}</p><div style="display: none">{FIRST}</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        html_to_main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE
    )


def test_handles_block_elements_entities_and_whitespace():
    html = '<article><p> a\n\t<i>b</i>c &amp;lt; <a title="x>y">&#233;&euro;</a> <ul><li>one<li>two</ul>end</article>'
    assert html_to_main_text(html) == "a bc &lt; é€\none\ntwo\nend"


def test_handles_malformed_and_deeply_nested_html():
    rng = random.Random(1)
    tags = "p a b div article li td h1 nav script svg title br body".split()
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    fragments += ["<", "<![", "<!--", "&#", '"', *["text "] * 9]
    for _ in range(2000):
        assert "\n\n" not in html_to_main_text("".join(rng.choices(fragments, k=15)))
    assert html_to_main_text("<div><b>" * 5000 + "deep") == "deep"


def test_extracts_text_for_every_row(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>menu</nav>", ""),
        ("bare 😀", "bare 😀"),
        (LAYOUTS["semantic"], ARTICLE),
    ]
    cases.append((f"<p>{FIRST}" * 2000, "\n".join([FIRST] * 2000)))
    rows = [(page_id, f"u{page_id}", *case) for page_id, case in enumerate(cases)] + [
        (None, None, "x", "x")
    ] * 2
    pages = create_df_with_conflicting_columns(
        spark, [row[:3] for row in rows], SCHEMAS["pages"]
    ).selectExpr("*", "1 AS text", "2 n_chars")
    assert_rows(
        extract_main_text(pages),
        [(page_id, url, text, len(text)) for page_id, url, _, text in rows],
    )
    assert_rows(extract_main_text(frame(spark, [], SCHEMAS["pages"])), [])
