"""Main text of pages made up for the test: article text that stays, and odd pages."""

import pytest

from landed_margin.llm.page_text import extract_main_text, page_blocks


@pytest.mark.parametrize(
    "html, text",
    [
        ("<article>first<hr>second</article>", "first second"),
        ("<article><p class='share-price'>up</p><section id='notice-period'>a month</section></article>", "up a month"),
        ("<article>a<div class='share-buttons'>tweet</div><div class='comments'>no</div><ul class='related-posts'><li>b</li></ul>c</article>", "a c"),
        ("<p class='ad'>buy <b>now<div>story</div>", "story"),
        ("<p class='ad'>buy <button>now</button> or never</p>story", "story"),
        ("<ul><li>one<li>two &lt;3</ul><p>th<i>r</i>ee\n  four", "one two <3 three four"),
        ("<div>" * 3000 + "deep", "deep"),
        ("a < b <!-- no --> & c", "a < b & c"),
    ],
)
def test_blocks(html, text):
    assert " ".join(block.text for block in page_blocks(html)) == text


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, host string, template string")


def test_a_node_with_two_texts_stays_on_a_host_of_any_size(spark):
    html = "<div class='top'>Same everywhere</div><div class='kind'>{}</div><p>story {}</p>"
    rows = [(i, f"http://large.example/{i}", html.format("News" if i % 2 else "Sport", i), None, None) for i in range(3000)]
    found = {r.page_id: r.text for r in extract_main_text(pages(spark, rows)).collect()}
    assert found == {i: f"{'News' if i % 2 else 'Sport'} story {i}" for i in range(3000)}


def test_odd_pages(spark):
    long = "<p>" + "word " * 400_000
    rows = [(1, None, None, "h", "t"), (2, "odd", "", None, None), (3, None, long, None, None), (3, None, long, None, None), (None, "http://a.example", "<p>x", None, None)]
    found = sorted((r.page_id or 0, r.url, r.n_chars) for r in extract_main_text(pages(spark, rows)).collect())
    assert found == [(0, "http://a.example", 1), (1, None, 0), (2, "odd", 0), (3, None, 1_999_999), (3, None, 1_999_999)]
    assert extract_main_text(pages(spark, [])).count() == 0
