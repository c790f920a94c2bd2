"""Main texts of small pages made up for the test, and of the table against its article elements."""

from __future__ import annotations

import html
import re
import time

import pytest

from fxpanes.llm.main_text import main_text, with_main_text

PROSE = "Some words of quite ordinary prose stand here. " * 5
LINE = PROSE.strip()


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<nav><a href=x>Home</a></nav><footer>&copy; us</footer>", ""),
        ("plain text &amp; more,\n one<br>block&nbsp;only", "plain text & more, one block only"),
        (f"<p>{PROSE}<p>Short.<p>{PROSE}<!-- never ended <p>gone", f"{LINE}\nShort.\n{LINE}"),
        (
            # No article element: only the text for each tag tells the regions apart.
            f"<div><a href=a>Home</a> <a href=b>News</a></div><div class='has-sidebar'><div>Title</div><div>{PROSE}</div>"
            f"<div>No.</div><div>{PROSE}</div></div><div><ul><li><a href=c>Another story</a><li><a href=d>One more</a></ul></div>",
            f"Title\n{LINE}\nNo.\n{LINE}",
        ),
        (
            f"<form><div>Menu</div><article><h1>Title</h1><p>Yes.</p><aside>{PROSE * 9}</aside><div class='ad-slot'>{PROSE * 9}</div>"
            f"<script>var x = '<p>no</p>';</script><section id=comments><article><p>{PROSE * 9}</article></section></article></form>",
            "Title\nYes.",
        ),
        ("<nav><a>x</a><article><ul><li>one<li>two</ul><table><tr><td>a<td>b</table><footer>me</footer></article>", "one\ntwo\na\nb"),
    ],
)
def test_small_pages(page, text):
    assert main_text(page) == text


def test_pages_give_their_articles(spark, small_tables):
    pages = spark.read.parquet(f"{small_tables}/pages.parquet").withColumnRenamed("url", "text")
    rows = with_main_text(pages).collect()
    assert len(rows) == pages.count() and rows
    for row in rows:
        article = re.search("<article>(.*?)</article>", row.html, re.S)[1]
        blocks = [html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n".join(" ".join(words) for words in blocks if words)


def test_no_pages(spark):
    assert with_main_text(spark.createDataFrame([], "html string")).isEmpty()


@pytest.mark.parametrize("part", ["<b>x", "<div>x", "<p><i>a<div></i>", "<!--", "x "])
def test_long_pages_take_linear_time(part):
    def seconds(n: int) -> float:
        began = time.process_time()
        main_text(part * n)
        return time.process_time() - began

    assert seconds(80_000) < 10 * max(seconds(20_000), 0.05)
