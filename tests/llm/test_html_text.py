"""Main texts of made-up pages: whole articles, odd tags, and pages that never close a tag."""

from __future__ import annotations

import time

import pytest

from paddock.llm.html_text import extract, learn, main_text


@pytest.fixture(scope="module")
def learned(spark, data_root):
    return learn(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))


@pytest.mark.parametrize("links", [5, 60, 400])
@pytest.mark.parametrize("holder", ["article", "div class=post"])
def test_links_before_the_end_do_not_cut_an_article(learned, links, holder):
    related = "".join(f"<li><a href=/{i}>Another story number {i}</a></li>" for i in range(links))
    page = (
        f"<body><nav><a href=/>Home</a></nav><{holder}><h1>Title here</h1><p>{'Some words of the story. ' * 12}</p>"
        f"<div class=related><ul>{related}</ul></div><h2>To finish</h2><ul><li>one</li><li>two</li></ul><p>The end.</p>"
        f"</{holder.split()[0]}><footer>All rights reserved</footer></body>"
    )
    text = main_text(page, learned)
    assert text.startswith("Title here\n\nSome words") and text.endswith("To finish\n\none\n\ntwo\n\nThe end.")
    assert "Another story" not in text and "rights" not in text


def test_custom_elements_are_not_the_elements_they_are_named_after():
    page = "<main><template-card><object-list><p>One two three</p></object-list></template-card><template><p>four</p></template></main>"
    assert main_text(page, {}) == "One two three"


def test_quotes_around_values_and_others():
    page = """<main><p title="a > b">One</p><p title=it's>two</p><p data-x='>"'>three</p><p title="never closed>four</p></main>"""
    assert main_text(page, {}) == "One\n\ntwo\n\nthree\n\nfour"


@pytest.mark.parametrize(
    "piece",
    ["<script ", "<div ", "<div>x ", "<div>x</p>", "<h1>x ", "<a b=\"", "<a b='>", "<a \"\" ", "<!", "<!--", "<", "</b", "<p>x</script>", "<svg>", "&", "<form>x "],
)
def test_a_megabyte_of_unclosed_tags_takes_seconds_at_most(piece):
    began = time.process_time()
    main_text(piece * (1_000_000 // len(piece)) + ">", {})
    assert time.process_time() - began < 10


def test_no_pages(spark):
    pages = spark.createDataFrame([(1, "u", None)], "page_id long, url string, html string")
    assert [row.text for row in extract(pages).collect()] == [""]
    assert extract(pages.where("false")).count() == 0
