"""Tests for main text extraction from HTML pages. All sites are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.html_text import extract_main_text
from barloom.llm.kernels import alignment
from barloom.llm.kernels.markup import FURNITURE, text_lines
from tests.llm.corpora import to_multiset, generate_text, table, with_colliding_columns

PAGE_SCHEMA = "page_id long, url string, html string"
SEQUENCES = st.lists(st.integers(0, 4), max_size=25)


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for item in left:
        prev_row = list(row)
        for j, candidate in enumerate(right):
            row[j + 1] = (
                prev_row[j] + 1 if item == candidate else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def make_unlabelled_page(site, *lines):
    """Build a page whose markup does not distinguish boilerplate from article content."""
    blocks = [f"Welcome to {site}", "Home", *lines, "We use cookies", f"Made by {site}"]
    return "".join(f"<div class='x{i}'>{block}</div>" for i, block in enumerate(blocks))


@given(SEQUENCES, SEQUENCES, st.sampled_from([1, 40, 10_000]))
def test_alignment_is_a_longest_common_subsequence(left, right, max_cells):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "STRIPE_BITS", 7)
        positions = alignment.lcs_positions(left, right, max_cells)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[i] in right_iter for i in positions
    )
    assert len(positions) == lcs_length(left, right)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a <b>b</b>c<br>d\n &amp;amp; &#233;&nbsp;</i><p>1 < 2",
            ["a bc", "d &amp; é", "1 < 2"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</SCRIPT><style>p{}</style><!-- <p>c --><a href="a>b">k</a>',
            ["k"],
        ),
        (
            "<nav><ul><li>a<li>b</nav><div id='user-comments'><div>c</div>d</div>e<form>f</form>",
            ["e"],
        ),
        (
            "<p>one <span class='ad'>buy</span>two</p><p class='headline shadow'>three",
            ["one two", "three"],
        ),
        (
            "<header>site</header><article><header><h1>title</h1>by me</header>text",
            ["title", "text"],
        ),
        ("<body class='has-sidebar'>kept<script>never closed", ["kept"]),
        (
            "<div class='with-sidebar'>kept</div><form>field<main>too</main></form>",
            ["kept", "too"],
        ),
    ],
)
def test_extracts_text_lines_from_markup(page, expected):
    assert [
        line for line, zone in zip(*text_lines(page)) if zone != FURNITURE
    ] == expected


@pytest.mark.parametrize("block_pages", [1, 256])
def test_page_diffing_alone_removes_section_templates(spark, block_pages):
    cases = []
    for site in ("http://a.test/news", "https://A.test:443/shop", "http://b.test/news"):
        for i in range(6):
            lines = [generate_text(len(cases), 8), generate_text(-len(cases) - 500, 30)]
            lines += ["Shared by chance."] * (i in (2, 3)) + ["Home"] * (i == 5)
            cases.append(
                (
                    f"{site}/{i}#top",
                    make_unlabelled_page(site, *lines),
                    "\n".join(lines),
                )
            )
    cases.append((cases[1][0].replace("#top", "?print"), *cases[1][1:]))
    pages = table(
        spark, ((i, url, page) for i, (url, page, _) in enumerate(cases)), PAGE_SCHEMA
    )
    actual = extract_main_text(pages, block_pages)[
        "page_id", "text", "n_shared_lines", "n_marked_lines"
    ]
    assert to_multiset(actual) == to_multiset(
        (i, text, 4, 0) for i, (_, _, text) in enumerate(cases)
    )


def test_extracts_text_from_edge_case_pages(spark):
    long_article = [f"line {i}" for i in range(20_000)]
    labelled_template = "<p>Notice<div class=ad>{0}</div><article><p>Common words.<p>Own {0}</p>Like us</article><p>Aside {0}"
    cases = [
        (1, None, "<nav>menu</nav><p>no url", "no url"),
        (None, "not a url", "<p>no id", "no id"),
        (None, "not a url", "<p>no id", "no id"),
        (2, "http://c.test", None, ""),
        (2, "http://c.test", "", ""),
        *(
            (
                3 + n,
                f"http://d.test/{n}",
                labelled_template.format(n),
                f"Common words.\nOwn {n}",
            )
            for n in range(3)
        ),
        (
            7,
            "http://e.test/1",
            make_unlabelled_page("e", *long_article),
            "\n".join(long_article),
        ),
        (8, "http://e.test/1", make_unlabelled_page("e", "short"), "short"),
    ]
    actual = extract_main_text(
        with_colliding_columns(table(spark, cases, PAGE_SCHEMA))
    )["page_id", "url", "text"]
    assert to_multiset(actual) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).isEmpty()


def test_extracted_text_matches_article_for_every_crawled_page(spark, medium_tables):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|br|h1)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = spark.read.parquet(f"{medium_tables}/pages.parquet").collect()
    expected = [
        (page.page_id, extract_article(page.html), len(extract_article(page.html)))
        for page in pages
    ]
    assert to_multiset(
        queries.page_texts(spark, medium_tables)["page_id", "text", "n_chars"]
    ) == to_multiset(expected)


def test_tag_and_category_classes_do_not_mark_article_as_boilerplate(spark):
    html = (
        '<div class="category-menu"><p>Cakes</p></div>'
        '<article class="post tag-cookies category-social"><p>Bake them.</p></article>'
        '<article class="comment tag-cookies"><p>Tasty!</p></article>'
    )
    pages = spark.createDataFrame(
        [(1, "https://example.org/a", html)], "page_id long, url string, html string"
    )
    assert extract_main_text(pages).first().text == "Bake them."


def assert_only_boilerplate_removed(spark, articles, block_pages, plain_pages=()):
    """Check extraction for ``articles``, (path, lines) in one unlabelled template, and ``plain_pages``, (path, text) without it."""
    cases = [
        (path, make_unlabelled_page("a", *lines), "\n".join(lines))
        for path, lines in articles
    ]
    cases += [(path, f"<p>{text}", text) for path, text in plain_pages]
    pages = table(
        spark,
        ((n, f"http://a.test/{path}", page) for n, (path, page, _) in enumerate(cases)),
        PAGE_SCHEMA,
    )
    actual = extract_main_text(pages, block_pages)["page_id", "text"]
    assert to_multiset(actual) == to_multiset(
        (n, text) for n, (_, _, text) in enumerate(cases)
    )


@pytest.mark.parametrize("block_pages", [3, 256])
def test_removes_only_boilerplate_from_consecutive_exact_and_near_duplicates(
    spark, block_pages
):
    articles = [(path, [generate_text(n, 40)]) for n, path in enumerate("az")]
    articles += [("again", [generate_text(2, 40)])] * 7
    articles += [(f"copy?utm={n}", [generate_text(3, 40)]) for n in range(80)]
    articles += [
        (f"near?utm={n}", [generate_text(4, 60), f"Seen {n} times"]) for n in range(80)
    ]
    assert_only_boilerplate_removed(
        spark, articles, block_pages, [("copy?print", generate_text(3, 40))]
    )


def test_finds_pages_sharing_a_template_at_any_distance(spark):
    articles = [
        ("a", [generate_text(1, 40), "By chance."]),
        ("m", [generate_text(2, 40), "By chance."]),
        ("z", [generate_text(3, 40)]),
    ]
    plain_pages = [
        (f"{folder}/{n}", f"File {n} of {folder}")
        for folder in "gt"
        for n in range(100)
    ]
    assert_only_boilerplate_removed(spark, articles, 16, plain_pages)


def test_removes_boilerplate_when_all_articles_are_very_short(spark):
    assert_only_boilerplate_removed(spark, [(n, [str(n)]) for n in range(8)], 3)
