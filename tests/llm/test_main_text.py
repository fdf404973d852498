"""Tests for main-text extraction, using synthetic pages."""

import html
import re

import numpy as np

from shipmatch.llm.corpus import read_corpus
from shipmatch.llm.main_text import find_content_spans, extract_main_text, page_texts
from tests.llm.support import make_corpus_df, with_conflicting_columns
from tests.support import rows

LONG_PARAGRAPH = "Sentences that go on for a good while. " * 5 + "End."
MENU_HTML = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(30))
EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "just text": "just text",
    f"<nav>{LONG_PARAGRAPH}</nav><footer>{LONG_PARAGRAPH}": "",
    "<p>1 &lt; 2 < 3 &amp;amp; &#x1F600;&eacute;\n\t so<b>on</b> </p>": "1 < 2 < 3 &amp; 😀é soon",
    "<p>a<br>b<BR/> <br>c<p>d": "a b\n\nc\n\nd",
    '<title>T</title><script>x="</p><p>"</script><!-- <p>no --><p title="a>b">yes<style>p{}': "yes",
    '<p>cut <a href="off': "cut",
    f"<div>{LONG_PARAGRAPH}</div><article><header><h1><a>Head</a></h1></header><p>Of.</article>": "Head\n\nOf.",
    f'<article><p>a<div class="x ad-slot">{LONG_PARAGRAPH}</div><p>b<form>Mail</form><p hidden>c</p>'
    f'<section id="comments"><article>{LONG_PARAGRAPH}</article></section></article>': "a\n\nb",
    '<form>Search<article class="tag-social"><p>Wrapped</article>Send</form>': "Wrapped",
    f'<body class="sidebar"><div class="has-sidebar"><p>{LONG_PARAGRAPH}</div>': LONG_PARAGRAPH,
    f"<div><div><ul>{MENU_HTML}</ul></div><div>Welcome</div></div>"
    f"<div><div><h2>Head</h2><p>{LONG_PARAGRAPH}<p>Ok.<p><a>A link.</a><p>{LONG_PARAGRAPH}</div></div>"
    "<div><div>Nice post!</div></div><div><div>Imprint</div></div>": f"Head\n\n{LONG_PARAGRAPH}\n\nOk.\n\nA link.\n\n{LONG_PARAGRAPH}",
    "<div>" * 50_000 + "deep" + "</span>" * 50_000: "deep",
    f"<p>{LONG_PARAGRAPH}" * 10_000: "\n\n".join([LONG_PARAGRAPH] * 10_000),
}


def test_extracts_main_text_without_boilerplate(spark):
    pages_df = with_conflicting_columns(
        make_corpus_df(
            spark, "pages", [(None, None, page) for page in EXPECTED_TEXT_BY_HTML] * 2
        ),
        "text",
    )
    extracted_rows = extract_main_text(pages_df).collect()
    assert len(extracted_rows) == 2 * len(EXPECTED_TEXT_BY_HTML)
    for row in extracted_rows:
        assert row.text == EXPECTED_TEXT_BY_HTML[row.html]
    assert extract_main_text(make_corpus_df(spark, "pages", [])).isEmpty()


def test_content_span_ends_only_at_empty_window():
    assert find_content_spans(np.array([9, 0, 0, 0, 5, 0, 0, 200, 1, 0, 0, 0, 60])) == [
        slice(4, 9)
    ]
    assert find_content_spans(np.array([100, 0, 0, 0, 200])) == [
        slice(0, 1),
        slice(4, 5),
    ]
    assert find_content_spans(np.array([7, 0, 0, 0, 7])) == [slice(0, 1)]


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:h1|p)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = rows(read_corpus(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert rows(page_texts(spark, sample_dir)) == expected
