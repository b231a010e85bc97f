"""Tests for main-text extraction: HTML parsing, line alignment and page pairing."""

from __future__ import annotations

import re
from functools import cache
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from uptally.llm import presets
from uptally.llm.alignment import lcs_indices
from uptally.llm.html_blocks import BlockRole, extract_blocks
from uptally.llm.main_text import extract_main_text

PAGES_SCHEMA = "page_id long, url string, html string"


def build_non_semantic_page(section: str, *paragraphs: str) -> str:
    """Build an HTML page with no semantic markup to identify its main text."""
    lines = [
        f"Welcome to {section}",
        "Our offers",
        *paragraphs,
        f"More in {section}",
        "Imprint",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def run_extraction(spark, rows: list[tuple]):
    return extract_main_text(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    )


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        diagonal = (left[i] == right[j]) + lcs_length(i + 1, j + 1)
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = lcs_indices(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<P>a<B>b</b> \n c<br>d<p>&lt;e&gt;&nbsp;&#233;&amp;amp;",
            ["ab c d", "<e> é&amp;"],
        ),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>x --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<nav>n</nav><header>h</header>text<aside>s</aside><form>f</form><footer>f",
            ["text"],
        ),
        ("<p class=ad>buy<p>kept <span class='cookie-notice'>no</span>on", ["kept on"]),
        ("<ul><li><a href=/>Home</a><li>see <a href=/>this</a></ul>", ["see this"]),
        (
            "<p>out<article><header><h1>T</h1></header><p>in</article><p>out",
            ["T", "in"],
        ),
        (
            "<div class=has-sidebar><p>a</p><div id=comments><article>b</article></div>",
            ["a"],
        ),
        ("<form><main><p>wrapped</p><p hidden>no</p></main></form>", ["wrapped"]),
        (
            "<article class='post tag-cookies'><h1>T</h1><p>bake<p class=ad>buy",
            ["T", "bake"],
        ),
        (
            "<form><article><h1>T</h1>in</article><ul id=comments><article>no",
            ["T", "in"],
        ),
        (
            "<div class=sidebar-left><nav>n</nav><article><h1>T</h1>in</article>o",
            ["T", "in"],
        ),
        (
            "<div class=related><article><h1>Teaser</h1></div><p>the story",
            ["the story"],
        ),
        ("<aside><article><h1>Teaser</h1></article></aside>", []),
        (
            "<p>out<main><a href=/>Home</a><h1>T</h1><article><p>in</article></main>",
            ["T", "in"],
        ),
        ("</div></p>stray<div" + "<" * 5000, ["stray"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<div>" * 50_000 + "deep<style>never closed", ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_html_into_blocks(html, expected):
    assert [
        text for text, role in extract_blocks(html) if role != BlockRole.FURNITURE
    ] == expected


def test_extracts_exact_article_text_from_sample_data(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    pages = presets.read_table(spark, sf_dir, "pages")
    rows = (
        presets.page_main_text(spark, sf_dir).join(pages, ["page_id", "url"]).collect()
    )
    assert len(rows) == pages.count()
    for row in rows:
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        assert (row.text, row.n_chars) == (
            "\n\n".join(filter(None, texts)),
            len(row.text),
        )


def test_removes_section_templates_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "13"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows, expected = [], []
    for n in range(24):
        section = ["news", "shop", "wiki"][n % 3]
        paragraphs = [generate_text(n), generate_text(100 + n, 5)]
        for url in (
            f"https://Example.org/{section}/{n}",
            f"//example.org:80/{section}/{n}?ref=x",
        ):
            rows.append((n, url, build_non_semantic_page(section, *paragraphs)))
            expected.append((n, "\n\n".join(paragraphs), 4))
    assert_same_rows(
        run_extraction(spark, rows).select("page_id", "text", "n_shared"), expected
    )


def test_consecutive_near_duplicates_are_compared_with_distinct_sibling(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "7"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pages = [("news", "a", [generate_text(1)]), ("shop", "z", [generate_text(2)])]
    for seed, section in enumerate(["news", "shop"], 3):
        pages += [
            (section, f"m{n:02d}", [generate_text(seed), f"Version {n}"])
            for n in range(20)
        ]
    rows = [
        (
            n,
            f"http://a.example/{section}/{name}",
            build_non_semantic_page(section, *paragraphs),
        )
        for n, (section, name, paragraphs) in enumerate(pages)
    ]
    expected = [
        (n, "\n\n".join(paragraphs), 4) for n, (*_, paragraphs) in enumerate(pages)
    ]
    assert_same_rows(
        run_extraction(spark, rows).select("page_id", "text", "n_shared"), expected
    )


def test_n_shared_excludes_boilerplate_identified_by_markup(spark):
    rows = [
        (n, f"//a.example/{n}", f"<nav>Menu</nav><p>{generate_text(n)}<p>Imprint")
        for n in (1, 2)
    ]
    expected = [(generate_text(1), 1), (generate_text(2), 1)]
    assert_same_rows(run_extraction(spark, rows).select("text", "n_shared"), expected)


def test_handles_edge_case_rows(spark):
    lines = [[f"{prefix} {n}" for n in range(20_000)] for prefix in "ab"]
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (None, None, "<p>no address", "no address"),
        (3, "http://alone.example/", "<p>same<p>page", "same\n\npage"),
        (3, "http://alone.example/", "<p>same<p>page", "same\n\npage"),
        (
            4,
            "http://b.example/1",
            f"<p>{generate_text(1)}<p>one",
            f"{generate_text(1)}\n\none",
        ),
        (
            5,
            "http://b.example/2",
            f"<p>{generate_text(1)}<p>two",
            f"{generate_text(1)}\n\ntwo",
        ),
        (
            6,
            "http://c.example/1",
            "<article><p>ours<p>mine!<div>Like</div>",
            "ours\n\nmine!",
        ),
        (
            7,
            "http://c.example/2",
            "<article><p>ours<p>yours<div>Like</div>",
            "ours\n\nyours",
        ),
        (
            10,
            "http://e.example/1",
            f"<main><p>{generate_text(2)}<p>Follow us",
            generate_text(2),
        ),
        (
            11,
            "http://e.example/2",
            f"<main><p>{generate_text(3)}<p>Follow us",
            generate_text(3),
        ),
        (
            8,
            "http://d.example/1",
            build_non_semantic_page("d", *lines[0]),
            "\n\n".join(lines[0]),
        ),
        (
            9,
            "http://d.example/2",
            build_non_semantic_page("d", *lines[1]),
            "\n\n".join(lines[1]),
        ),
    ]
    result = run_extraction(spark, [case[:3] for case in cases]).drop("n_shared")
    assert_same_rows(
        result, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []).isEmpty()
