"""The pages in these tests are synthetic."""

from __future__ import annotations

import random
import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from intentcast.llm.html_lines import extract_content_lines
from intentcast.llm.jobs import page_texts
from intentcast.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from intentcast.session import session_settings
from tests.compare import assert_rows
from tests.llm import corpora
from tests.llm.corpora import LARGE_DATA_CONF, collect_by_id, make_df, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
SEQUENCES = st.lists(st.integers(0, 4), max_size=25)


@given(SEQUENCES, SEQUENCES)
@settings(database=None, deadline=None)
def test_alignment_is_longest_common_subsequence(first, second):
    lcs_lengths = [[0] * (len(second) + 1) for _ in range(len(first) + 1)]
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            lcs_lengths[i + 1][j + 1] = max(
                lcs_lengths[i][j] + (a == b),
                lcs_lengths[i][j + 1],
                lcs_lengths[i + 1][j],
            )
    indices = longest_common_subsequence(first, second)
    second_iter = iter(second)
    assert len(indices) == lcs_lengths[-1][-1]
    assert indices == sorted(set(indices))
    assert all(first[index] in second_iter for index in indices)


@pytest.mark.parametrize(
    "html, expected",
    [
        ("plain  text &amp;amp; 1 < 2&nbsp;&#x41;", ["plain text &amp; 1 < 2 A"]),
        (
            "<P>un<B>clo</i>sed<br>line<p>next<br><br>last",
            ["unclosed line", "next", "last"],
        ),
        ('<script>x="</p><p>no"</script><!-- <p>no --><p title="a>b">yes', ["yes"]),
        (
            "<head><title>no</title><style>p{}</style></head>yes<script>never closed",
            ["yes"],
        ),
        (
            "<header>no</header><article><header><h1>A</h1></header>B</article>no",
            ["A", "B"],
        ),
        (
            '<article>A<div class="ad-slot">no</div><form>no<input></form>B</article>',
            ["A", "B"],
        ),
        ('<main>A<div id="comments"><article>no</article></div></main>', ["A"]),
        (
            '<div class="has-sidebar"><p>A<p hidden>no<p style="display: none">no</div>',
            ["A"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div><p>See <a>this</a>",
            ["See this"],
        ),
        ("<ul><li class=promo>no<li>A</ul><table><td>B<td>C</table>", ["A", "B", "C"]),
        ("<hr>", []),
        ("<h1>A</h1><article>Body<ul><li><a>no</a></ul></article>", ["A", "Body"]),
        ("<p>A long story<article>B</article>", ["A long story", "B"]),
        ('<h2 id="search">A</h2><pre>b <i class="comment">c</i></pre>', ["A", "b c"]),
        pytest.param("<div>" * 50_000 + "A" + "</i>" * 50_000, ["A"], id="deep"),
        pytest.param("&#" + "9" * 5_000 + ";<p " + "a='" * 50_001, ["�"], id="endless"),
    ],
)
def test_extracts_content_lines_from_html(html, expected):
    assert [line.text for line in extract_content_lines(html)] == expected


def make_non_semantic_page(section: str, paragraphs: list[str]) -> str:
    """Build a page whose markup does not distinguish boilerplate from article content."""
    lines = [
        "Welcome to our site",
        f"News from {section}",
        *paragraphs,
        "We bake cookies.",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    "options", [{}, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}]
)
def test_removes_boilerplate_using_nearest_url_path_across_range_partitions(
    spark, options
):
    rng, pages, expected = random.Random(0), [], []
    for page_id in range(60):
        section = f"part{page_id // 2}"
        paragraphs = [generate_text(rng, 30), generate_text(rng, 9)]
        url = f"http://hot.example/{section}/{page_id}"
        pages.append((page_id, url, make_non_semantic_page(section, paragraphs)))
        expected.append((page_id, url, "\n\n".join(paragraphs), 3))
    with session_settings(spark, options):
        assert_rows(extract_main_text(make_df(spark, pages, PAGES_SCHEMA)), expected)


def test_duplicate_pages_cross_host_matches_and_quotes_are_not_boilerplate(spark):
    def make_article(unique_text: str) -> str:
        return f"<article><h1>Title</h1><p>{unique_text}<p>Quoted.</p><div>Follow us</div></article>"

    pages = [
        (0, "http://a.example/1", "<p>The same story"),
        (1, "http://a.example/1?print", "<p>The same story"),
        (2, "http://b.example/1", "<p>The same story<p>And more"),
        (3, "http://c.example/1", make_article("First.")),
        (4, "http://c.example/2", make_article("Second.")),
    ]
    rows = collect_by_id(extract_main_text(make_df(spark, pages, PAGES_SCHEMA)))
    assert [rows[page_id].text.split("\n\n") for page_id in range(5)] == [
        ["The same story"],
        ["The same story"],
        ["The same story", "And more"],
        ["Title", "First.", "Quoted."],
        ["Title", "Second.", "Quoted."],
    ]


def test_removes_unmarked_comments_and_preserves_split_article(spark):
    first, second, third, comment = (
        generate_text(random.Random(n), n) for n in (40, 30, 20, 25)
    )
    html = (
        f"<div class=x1><h1>Title</h1><p>{first}<p>{second}</div><div class=x1><p>{third}</div>"
        f"<div class=x2><div><b>A reader</b><p>{comment}</div></div>"
    )
    (row,) = extract_main_text(
        make_df(spark, [(1, None, html)], PAGES_SCHEMA)
    ).collect()
    assert row.text.split("\n\n") == ["Title", first, second, third]


def test_handles_nulls_duplicates_long_page_and_conflicting_columns(spark):
    lines = [f"line {number}" for number in range(30_000)]
    cases = [
        (None, None, None, ""),
        (1, None, "<p>A<p>B", "A\n\nB"),
        (2, "no scheme", "<p>A<p>C", "A\n\nC"),
        (3, "http://h/0", "", ""),
        (4, "http://h/1", "<p>Top<p>D", "D"),
        (4, "http://h/1", "<p>Top<p>D", "D"),
        (4, "http://h/2", "<p>".join(["Top", *lines]), "\n\n".join(lines)),
    ]
    pages_df = corpora.with_conflicting_columns(
        make_df(spark, cases, PAGES_SCHEMA), "text", "host", "page", "shared"
    )
    extracted_df = extract_main_text(pages_df).drop("n_shared")
    assert_rows(extracted_df, [(page_id, url, text) for page_id, url, _, text in cases])


def test_sample_page_texts_match_article_content(spark, sample_dir):
    rows = collect_by_id(page_texts(spark, sample_dir))
    for page in corpora.read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        assert rows[page["page_id"]][1:4] == (page["url"], text, len(text))
