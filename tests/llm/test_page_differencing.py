"""Tests that main text is extracted in full and without boilerplate. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import jobs, subsequence
from forecourt.llm.html_lines import extract_visible_lines
from forecourt.llm.page_differencing import extract_main_text
from tests.helpers import column, records
from tests.llm import made_up


def article(seed: object) -> list[str]:
    return [made_up.generate_text(f"{seed} {block}", 24) for block in range(3)]


def make_plain_page(template: str, blocks: list[str]) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    lines = [
        f"Welcome to {template}",
        "Home, news, contact",
        *blocks,
        f"Copyright {template}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def run_extraction(spark, pages, **options) -> list[str]:
    pages_df = made_up.table(
        spark, "pages", [(i, *page) for i, page in enumerate(pages)]
    )
    texts = column(extract_main_text(pages_df, **options), "text", by="page_id")
    return [texts[i] for i in range(len(pages))]


def reference_lcs_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for i, right_item in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_item == right_item
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(0, 4), max_size=30)] * 2, st.booleans())
def test_alignment_is_longest_common_subsequence(left, right, simulate_long_input):
    with pytest.MonkeyPatch.context() as patch:
        if simulate_long_input:
            patch.setattr(subsequence, "_MOST_CELLS", 6)
            patch.setattr(subsequence, "_COLUMNS_AT_ONCE", 3)
        indices = subsequence.longest_common_subsequence(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and all(
        left[i] in remaining for i in indices
    )
    assert len(indices) == reference_lcs_length(left, right)


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("<P> a\n\tb<B>c</B>&nbsp;d <p>e<br>f", ["a bc d", "e", "f"]),
        (
            "&lt;b&gt; &amp;amp; &#233;&#x1F642; &copy &nope;",
            ["<b> &amp; é🙂 © &nope;"],
        ),
        (f"&#{'9' * 5000}; 1 < 2 <3", ["� 1 < 2 <3"]),
        ('<script>x = "</p><p>no"</script>a<style>p{}</style><!-- <p>no -->b', ["ab"]),
        ("﻿<!DOCTYPE html><title>no</title><p title='a>b' it's>yes</p>", ["yes"]),
        (
            '<p hidden>no<p style="display: none">no</p><svg><text>no</text></svg><svg/>a',
            ["a"],
        ),
        ("</div></p>a<ul><li hidden>no<li>b</ul>c<div class=", ["a", "b", "c"]),
        ("a<script>never closed", ["a"]),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, ["deep"]),
        ("a" + '<a b="' * 50_000, ["a"]),
    ],
    ids=range(10),
)
def test_extracts_visible_lines(markup, lines):
    assert [line.text for line in extract_visible_lines(markup)] == lines


def test_removes_template_per_site_section(spark, at_any_size):
    sites = ["a.example/blog", "a.example/shop", "b.example/blog"]
    url_formats = ["http://{}/{}", "HTTPS://{}:443/{}", "//user@{}/{}"]
    pages = [
        (
            f"{url_format.format(*site.split('/'))}/{i}",
            make_plain_page(site, article((site, i))),
        )
        for site in sites
        for i, url_format in enumerate(url_formats)
    ]
    expected = ["\n".join(article((site, i))) for site in sites for i in range(3)]
    assert run_extraction(spark, pages) == expected


def test_alignment_preserves_template_line_quoted_in_article(spark):
    blocks_with_quote = [*article(1)[:2], "Welcome to a", article(1)[2]]
    pages = [
        ("//a/1", make_plain_page("a", blocks_with_quote)),
        ("//a/2", make_plain_page("a", article(2))),
    ]
    assert run_extraction(spark, pages)[0] == "\n".join(blocks_with_quote)


def test_page_is_not_diffed_against_its_duplicate(spark):
    articles = [article(0), article(1), article(1), article(2)]
    urls = ["//a/a", "//a/story", "//a/story?print", "//a/z"]
    pages = [(url, make_plain_page("a", blocks)) for url, blocks in zip(urls, articles)]
    assert run_extraction(spark, pages) == list(map("\n".join, articles))


def test_removes_template_from_all_consecutive_duplicates(spark, at_any_size):
    story = make_plain_page("a", article(1))
    duplicates = [story] * 3 + [
        f'{story}<div class="ad">Buy {i}</div>' for i in range(3)
    ]
    pages = [(f"//a/story?{i}", duplicate) for i, duplicate in enumerate(duplicates)]
    actual = run_extraction(
        spark,
        [*pages, ("//a/z", make_plain_page("a", article(2))), ("//b/story", story)],
    )
    assert actual[:-1] == [
        "\n".join(article(seed)) for seed in [1] * len(duplicates) + [2]
    ]
    assert actual[-1].startswith("Welcome to a")


def test_markup_hints_correct_differencing_errors(spark):
    def make_page(page_id):
        return f"""<body class="has-sidebar"><header><h1>Site {page_id}</h1></header>
            <div id="cookieBanner">Cookies {page_id}</div><nav><a href="/">Link {page_id}</a></nav>
            <main><article class="tag-cookies"><header><h1>Title {page_id}</h1></header>
            <p>Both say this.<div class="ad-slot">Buy {page_id}</div><div>Print this page</div>
            <h2 id="comments-on-style">Part {page_id}</h2><p>See <a href="/">this</a> now, {page_id}.
            <form><p>Sign up {page_id}</form></article>
            <section class="comments"><article><p>Reader {page_id}</p></article></section></main>
            <aside>More {page_id}</aside><div>Stray {page_id}</div><footer>End {page_id}</footer>"""

    pages = [(f"//a/{page_id}", make_page(page_id)) for page_id in range(2)]
    assert (
        run_extraction(spark, pages)[1]
        == "Title 1\nBoth say this.\nPart 1\nSee this now, 1."
    )
    diff_only_text = run_extraction(spark, pages, trust_markup=False)[1]
    assert "Buy 1" in diff_only_text and "Both say this." not in diff_only_text


def test_preserves_article_inside_boilerplate_like_wrapper(spark):
    story = '<article><h1>Title</h1><p>Story</p><div class="ad">Buy</div></article>'
    pages = [
        f"<form><div>Log in</div>{story}</form>",
        f'<p>Cookies</p><div class="sidebar-left">{story}<aside>More</aside></div>',
        "<form><h1>Title</h1><p>Story<footer>End</footer></form>",
        "<nav>Nothing but</nav><footer>furniture</footer>",
    ]
    assert run_extraction(spark, [(None, page) for page in pages]) == [
        "Title\nStory"
    ] * 3 + [""]


@pytest.mark.parametrize("region", ["main", "body"])
def test_preserves_article_split_across_sibling_elements(spark, region):
    def make_page(title, first, second):
        return f"""<{region}><div><h1>{title}</h1><p>{first}</p></div><div><p>{second}</p></div>
            <div>Print this page</div></{region}>"""

    stories = [
        [f"Title {n}", made_up.generate_text(n, 60), made_up.generate_text(-n, 40)]
        for n in (1, 2)
    ]
    pages = [(f"//a/{i}", make_page(*story)) for i, story in enumerate(stories)]
    assert run_extraction(spark, pages) == list(map("\n".join, stories))


def test_removes_unmarked_blocks_only_if_shared_with_adjacent_page(spark):
    def make_page(page_id):
        title, first, second = article(page_id)
        return f"""<div>Offer {page_id}</div><div><div><h1>{title}</h1></div>
            <section><p>{first}</p></section><div>Print</div><section><p>{second}</p></section>
            </div><div><p>Reader {page_id} agrees.</p></div>"""

    actual = run_extraction(
        spark, [(f"//a/{page_id}", make_page(page_id)) for page_id in range(2)]
    )
    assert actual == [
        "\n".join([f"Offer {n}", *article(n), f"Reader {n} agrees."]) for n in (0, 1)
    ]


def test_handles_edge_case_rows_and_extra_columns(spark):
    long_article = [f"line {i}" for i in range(20_000)]
    rows = [
        (1, None, "<p>no url"),
        (2, "not a url", "<p>no host"),
        (3, "//a/empty", None),
        *[(None, "//a/1", make_plain_page("a", ["one"]))] * 2,
        (5, "//a/2", make_plain_page("a", long_article)),
    ]
    pages_df = made_up.with_extra_columns(
        made_up.table(spark, "pages", rows), "text", "parsed", "deleted"
    )
    actual = records(extract_main_text(pages_df))
    assert len(actual) == 6 and made_up.extra_columns_preserved(actual)
    assert {(row["page_id"], row["text"], row["template_lines"]) for row in actual} == {
        (1, "no url", 0),
        (2, "no host", 0),
        (3, "", 0),
        (None, "one", 3),
        (5, "\n".join(long_article), 3),
    }
    assert not extract_main_text(pages_df.limit(0)).collect()


def test_job_output_matches_sample_articles(spark, samples):
    def get_expected_text(markup):
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", markup)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = made_up.sample_rows(samples / "sf0.01", "pages")
    actual = records(jobs.extract_pages(spark, str(samples / "sf0.01")))
    assert all(row["n_chars"] == len(row["text"]) for row in actual)
    assert {row["page_id"]: (row["url"], row["text"]) for row in actual} == {
        page["page_id"]: (page["url"], get_expected_text(page["html"]))
        for page in pages
    }
