"""Tests for main text extraction. All HTML pages are synthetic."""

from __future__ import annotations

import time
from functools import cache
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import prose, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, to_tuples
from wordcast.llm.extraction import longest_common_subsequence, extract_text
from wordcast.llm.html_lines import parse_page
from wordcast.session import configured

PAGES_SCHEMA = "page_id long, url string, html string"


def build_non_semantic_page(section: str, paragraphs: list[str]) -> str:
    """Build a page whose markup does not distinguish template boilerplate from article content."""
    article = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<title>{paragraphs[0]}</title><div>Welcome to {section}</div>{article}<div>All about {section}</div>"


def run_extraction(spark, rows: list[tuple]) -> list[tuple]:
    return to_tuples(
        extract_text(
            with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA))
        ).select("page_id", "text")
    )


@given(*[st.lists(st.integers(0, 4), max_size=25)] * 2)
@settings(deadline=None)
def test_alignment_is_longest_common_subsequence(a, b):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(a) or j == len(b):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if a[i] == b[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    mask_a, mask_b = longest_common_subsequence(np.array(a), np.array(b))
    assert np.array(a)[mask_a].tolist() == np.array(b)[
        mask_b
    ].tolist() and mask_a.sum() == lcs_length(0, 0)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<p>a &amp;amp;\n b&#33; <b>c</b>d<br>e<p>&lt;f&gt;",
            ["a &amp; b! cd", "e", "<f>"],
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- c -->a<p hidden>b</p>',
            ["a"],
        ),
        (
            '<nav><li>m</nav><p class="topAd">x<p class="lead">a<span class=ad>y</span><div id=comments>c',
            ["a"],
        ),
        (
            "<div>site</div><article><header><h1>h</h1></header><p>a</p><aside>s</aside></article>",
            ["h", "a"],
        ),
        (
            '<form class="has-sidebar"><main><p>a</p></main></form><form>search</form>',
            ["a"],
        ),
        (
            '<ul><li><a href="/">Home</a> | <a href="/a">About</a></ul><p>see <a href="/">this</a>',
            ["see this"],
        ),
        (
            '<article class="tag-social"><h1>h</h1></article><footer>a much longer footer</footer>',
            ["h"],
        ),
        (
            '<a name="top"><h2 id="social-life">h</h2><pre>x <span class="comment"># y</span></pre>',
            ["h", "x # y"],
        ),
        ("</div><![bogus <p>a < b</i><div>" + "<b>" * 5000 + "c", ["a < b", "c"]),
    ],
    ids=[
        "text",
        "unseen",
        "furniture",
        "article",
        "wrapper",
        "menu",
        "tagged",
        "misleading names",
        "broken",
    ],
)
def test_parse_page_extracts_content_lines(html, lines):
    assert parse_page(html).lines == lines


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            f"a &#{'1' * 5000}; &#{'0' * 5000}66; &#x{'f' * 5000};",
            ["a \ufffd B \ufffd"],
        ),
        ("""<P TITLE="1 > 0" lang='<p>'>a<p CLASS = ad>b""", ["a"]),
        ("<script src='s'/>a<svg/>b<br/><a href=/menu/>c</a>", ["ab"]),
        ("<div>a<textarea></div><!--</TEXTAREA>b<!-->c<?xml?></div>", ["abc"]),
        ("<p>a <a href='cut", ["a"]),
        ("<p>a <!-- <p>b", ["a"]),
    ],
    ids=[
        "long references",
        "attributes",
        "self-closing",
        "raw text",
        "cut in a tag",
        "cut in a comment",
    ],
)
def test_parse_page_handles_markup_edge_cases(html, lines):
    assert parse_page(html).lines == lines


@pytest.mark.parametrize(
    "unit",
    ["<a ", "<!--", "</", "<", '<a b="', "<a b='>", "<script>", "&#", "&a", "<a b= "],
)
def test_unclosed_markup_parses_in_subquadratic_time(unit):
    start_time = time.process_time()
    assert parse_page(f"<p>first</p>{unit * 100_000}").lines[0] == "first"
    assert time.process_time() - start_time < 10


def test_diffing_removes_section_templates_on_skewed_host(spark):
    rng = Random(0)
    sections = rng.choices(["hot/news", "hot/shop", "hot/blog", "other/news"], k=700)
    articles = [
        [" ".join(prose(rng, 8)) for _ in range(rng.randint(1, 4))] for _ in sections
    ]
    rows = [
        (n, f"http://{section}/{n}", build_non_semantic_page(section, articles[n]))
        for n, section in enumerate(sections)
    ]
    result = to_tuples(
        extract_text(create_df(spark, rows, PAGES_SCHEMA)).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert_rows_equal(
        [(row[0], *row[2:4]) for row in result],
        [(n, "\n".join(lines), 2) for n, lines in enumerate(articles)],
    )
    assert (
        len({partition_id for _, url, *_, partition_id in result if "hot" in url}) >= 4
    )


def test_removes_teasers_outside_article_with_headline():
    assert parse_page(
        "<article><h1>h</h1><article>a</article></article><article><h2>more"
    ).lines == ["h", "a"]
    assert parse_page("<h1>h</h1><article>a</article><article>b</article>").lines == [
        "h",
        "a",
        "b",
    ]


def test_removes_dynamic_boilerplate_with_opaque_class_names(spark):
    def story(n: int) -> str:
        body = f"<div class=x2><h1>Story {n}</h1><p>The long opening of story {n}</div><div class=x2><p>End {n}</div>"
        return f"<div class=x1>Buy {n}</div>{body}<div class=x3><div>I agree {n}</div><div>Me too {n}</div></div>"

    def under_a_logo(n: int) -> str:
        return f"<title>{n}</title><div class=x1><h1>Site</h1><p>A motto longer than any note</div><p>Note {n}"

    page_specs = [
        (build_page, n) for build_page in (story, under_a_logo) for n in range(3)
    ]
    rows = [
        (n, f"x://{build_page.__name__}/{n}", build_page(n))
        for build_page, n in page_specs
    ]
    expected_stories = [
        (n, f"Story {n}\nThe long opening of story {n}\nEnd {n}") for n in range(3)
    ]
    assert_rows_equal(
        run_extraction(spark, rows),
        expected_stories + [(n, f"Note {n}") for n in range(3)],
    )


def test_result_is_independent_of_partitioning(spark):
    rng = Random(1)
    rows = [
        (
            n % 500,
            f"x://h/{n % 250}",
            build_non_semantic_page("s", prose(rng, 6, vocabulary=9)),
        )
        for n in range(600)
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": 1}):
        single_partition_result = run_extraction(spark, rows)
    assert_rows_equal(run_extraction(spark, rows), single_partition_result)


def test_keeps_duplicate_articles_and_text_not_shared_by_all_neighbours(spark):
    def build_semantic_page(n: int) -> str:
        return f"<article><h1>Story {n}</h1><p>{f'told {n} ' * 20}<p>{'A quote.' if n < 3 else n}<p>Join us!</article>"

    rows = [(n, f"x://marked/{n}", build_semantic_page(n)) for n in range(5)]
    rows += [
        (10 + n, f"x://plain/{n}", build_non_semantic_page("s", [text]))
        for n, text in enumerate(["same", "same", "other"])
    ]
    text_by_id = dict(run_extraction(spark, rows))
    assert text_by_id[2].endswith("2\nA quote.")
    assert [text_by_id[10], text_by_id[11], text_by_id[12]] == ["same", "same", "other"]


def test_edge_case_rows(spark):
    lines = [f"line {n}" for n in range(20_000)]
    rows = [
        (1, None, "<p>a<p>b"),
        (2, None, "<p>a<p>c"),
        (3, "x://h/", None),
        (None, "x://h/1", ""),
    ]
    rows += [(None, None, None), (4, "x://twice/", "<p>a"), (4, "x://twice/", "<p>a")]
    rows += [
        (5, "x://long/", build_non_semantic_page("s", lines)),
        (6, "x://long/", build_non_semantic_page("s", ["b"])),
    ]
    expected = [
        (1, "a\nb"),
        (2, "a\nc"),
        (3, ""),
        (None, ""),
        (None, ""),
        (4, "a"),
        (4, "a"),
        (5, "\n".join(lines)),
    ]
    assert_rows_equal(run_extraction(spark, rows), [*expected, (6, "b")])


def test_empty_input(spark):
    assert not run_extraction(spark, [])


@pytest.mark.parametrize("tasks", [1, 16])
def test_keeps_passage_quoted_by_some_neighbours_and_removes_template_text(
    spark, tasks
):
    def build_article_lines(page_id: int) -> list[str]:
        quotes = ["A much-quoted passage."] if page_id % 15 < 5 else []
        return [
            f"Headline {page_id}",
            f"Story {page_id} goes on at some length. " * 4 + "It ends.",
            *quotes,
        ]

    def build_html(page_id: int) -> str:
        headline, *paragraphs = [
            *build_article_lines(page_id),
            "Thank you for reading.",
        ]
        return f"<article><h1>{headline}</h1><p>{'<p>'.join(paragraphs)}</article>"

    rows = [
        (page_id, f"https://news.example/{page_id:03d}", build_html(page_id))
        for page_id in range(300)
    ]
    expected = [
        (page_id, url, "\n".join(build_article_lines(page_id)), 1)
        for page_id, url, _ in rows[1:-1]
    ]
    # The first and last pages have only two neighbours, too few to classify body text as boilerplate.
    for page_id, url, _ in (rows[0], rows[-1]):
        expected.append(
            (
                page_id,
                url,
                "\n".join([*build_article_lines(page_id), "Thank you for reading."]),
                0,
            )
        )
    with configured(spark, {"spark.sql.shuffle.partitions": tasks}):
        assert_rows_equal(extract_text(create_df(spark, rows, PAGES_SCHEMA)), expected)
