from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dunlake.llm.html_blocks import parse_blocks
from dunlake.llm.html_text import (
    extract_main_text,
    extract_host_texts,
    build_suffix_array,
)
from dunlake.llm.queries import read_corpus_table, page_texts
from tests.llm.support import open_corpus_database, generate_words, table
from tests.support import assert_rows_equal

# All pages in this module are synthetic.
PAGES_SCHEMA = "page_id long, url string, html string"
COOKIE_NOTICE = "This site stores small files on your device to count its visitors"


def generate_text(seed, num_words=40):
    return " ".join(generate_words(seed, num_words))


def make_unmarked_page(*paragraphs):
    """Build a page with no semantic tags or classes to distinguish boilerplate from content."""
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<body><div>Home</div><div>News</div><div>About us</div>{body}<div>{COOKIE_NOTICE}</div></body>"


def extract_page_texts(*pages):
    return extract_host_texts([parse_blocks(page) for page in pages])


@pytest.mark.parametrize("depth", [1, 2, 5, 8, 400])
def test_suffix_array_matches_naive_sort(depth):
    tokens = np.random.default_rng(7).integers(0, 2, 300)
    suffix_array, prefix_differs = build_suffix_array(tokens, depth)
    prefixes = [tokens[start : start + depth].tolist() for start in range(300)]
    assert suffix_array.tolist() == sorted(range(300), key=prefixes.__getitem__)
    assert prefix_differs[1:].tolist() == [
        prefixes[i] != prefixes[j] for i, j in zip(suffix_array, suffix_array[1:])
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<P>caf&eacute;  &amp;lt;\n<b>t</b>&#233;<p>1 < 2<br>3",
            "café &lt; té\n1 < 2\n3",
        ),
        (
            "<title>T</title><script>a='</p>'</script><style>p{}</style><!-- <p>x --><p title='a>b'>kept",
            "kept",
        ),
        (
            "<header>h</header><nav>n</nav><p>kept</p><aside>a</aside><form>f</form><footer>f",
            "kept",
        ),
        (
            "<div class='x cookie-bar'>c</div><div id=comments><article>c</article></div><p hidden>h<p>kept",
            "kept",
        ),
        (
            "<div class=has-sidebar><p>kept <button>Buy</button> whole</div></div></span>",
            "kept whole",
        ),
        (
            "<p>teaser</p><article><header><h1>Title</h1>by me</header><p class=ad>a<p>text</article>",
            "Title\ntext",
        ),
        ("<form><main>kept</main></form><p>other", "kept"),
        ("<ul><li><a href=/>Home</a><li>An item</ul>", "An item"),
        (f"<p>a&#{'9' * 5000};b<!-- never closed", "a\ufffdb"),
        ("<div>" * 50_000 + "deep" + "<a " * 50_000, "deep"),
    ],
    ids=range(10),
)
def test_extracts_single_page_text_from_markup(page, expected):
    assert extract_page_texts(page) == [expected]


def test_republished_article_is_not_treated_as_boilerplate():
    articles = [
        [generate_text(0), generate_text(1), generate_text(2)],
        [generate_text(0), generate_text(1), generate_text(3)],
        *([generate_text(n)] for n in range(4, 9)),
    ]
    assert extract_page_texts(
        *(make_unmarked_page(*article) for article in articles)
    ) == ["\n".join(article) for article in articles]


def test_article_text_is_removed_only_when_repeated_on_nearly_all_pages():
    articles = [
        (
            [generate_text(seed, 200), generate_text(99)]
            if seed % 2
            else [generate_text(seed)]
        )
        for seed in range(20)
    ]
    pages = [
        f"<article><p>{'<p>'.join(article)}<p>{COOKIE_NOTICE}</article>"
        for article in articles
    ]
    assert extract_page_texts(*pages) == ["\n".join(article) for article in articles]


def test_repeated_quote_is_kept_in_unmarked_article_but_removed_when_standalone():
    articles = [
        (
            [generate_text(seed, 200), generate_text(99)]
            if seed % 2
            else [generate_text(seed)]
        )
        for seed in range(20)
    ]
    teasers = [[generate_text(99)] if seed % 4 == 0 else [] for seed in range(20)]
    pages = [
        make_unmarked_page(f"<p>{'<p>'.join(article)}", *teaser)
        for article, teaser in zip(articles, teasers)
    ]
    assert extract_page_texts(*pages) == ["\n".join(article) for article in articles]


def test_detects_boilerplate_per_host_in_every_shard(spark, spread_out):
    cases = [
        (
            page_id,
            f"http://Big.org/{page_id}",
            make_unmarked_page(generate_text(page_id)),
            generate_text(page_id),
        )
        for page_id in range(300)
    ]
    cases += [cases[0], cases[0], (None, *cases[1][1:])]
    cases += [
        (300, "http://other.org/", f"<p>{COOKIE_NOTICE}", COOKIE_NOTICE),
        (301, None, None, ""),
        (302, "x", "", ""),
    ]
    cases.append(
        (
            303,
            "http://long.org/",
            f"<p>{generate_text(0, 200_000)}",
            generate_text(0, 200_000),
        )
    )
    extracted_df = extract_main_text(
        table(spark, [case[:3] for case in cases], PAGES_SCHEMA), shard_bytes=40_000
    )
    assert_rows_equal(
        extracted_df,
        [(page_id, url, text, len(text)) for page_id, url, _, text in cases],
    )
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize("shard_bytes", [500, 9000])
def test_sharded_extraction_matches_unsharded(spark, spread_out, shard_bytes):
    articles = [
        f"<article><p>{generate_text(seed)}<p>{COOKIE_NOTICE}</article>"
        for seed in range(20)
    ]
    # A teaser on 5 of 100 distinct pages is boilerplate, but one on 4 is not. Duplicate pages count only once.
    teasers = (
        [[generate_text(200, 12)]] * 5 + [[generate_text(201, 12)]] * 4 + [[]] * 85
    )
    teaser_pages = [
        make_unmarked_page(generate_text(seed), *teaser)
        for seed, teaser in enumerate(teasers)
    ]
    republished_pages = [
        make_unmarked_page(generate_text(300), generate_text(seed, 10))
        for seed in range(301, 307)
    ]
    pages_by_host = {
        "a.org": articles,
        "b.org": [*teaser_pages, *republished_pages, *[teaser_pages[5]] * 30],
        "c.org": [articles[0]] * 30,
    }
    rows = [
        (page_id, f"http://{host}/", page)
        for host, pages in pages_by_host.items()
        for page_id, page in enumerate(pages)
    ]

    unsharded_rows = extract_main_text(table(spark, rows, PAGES_SCHEMA)).collect()
    assert {row.url for row in unsharded_rows if COOKIE_NOTICE in row.text} == {
        "http://c.org/"
    }
    assert [
        sum(generate_text(seed, 12) in row.text for row in unsharded_rows)
        for seed in (200, 201, 300)
    ] == [0, 34, 6]
    assert_rows_equal(
        extract_main_text(table(spark, rows, PAGES_SCHEMA), shard_bytes=shard_bytes),
        list(map(tuple, unsharded_rows)),
    )


def test_extracts_article_text_from_corpus(spark, corpus):
    expected = []
    for page_id, url, page in (
        open_corpus_database(corpus)
        .sql("SELECT page_id, url, html FROM pages")
        .fetchall()
    ):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_texts(spark, corpus), expected)


def test_boilerplate_detection_recovers_corpus_articles_without_semantic_markup(
    spark, large_portfolio
):
    pages_df = read_corpus_table(spark, large_portfolio, "pages")
    unmarked_html = F.regexp_replace(
        "html", r"<(/?)(?:article|aside|div|footer|header|main|nav)\b[^>]*>", "<$1div>"
    )
    expected_blocks, actual_blocks = (
        Counter(
            (row.page_id, block)
            for row in extract_main_text(df).collect()
            for block in row.text.splitlines()
        )
        for df in (pages_df, pages_df.withColumn("html", unmarked_html))
    )

    def count_chars(blocks):
        return sum(len(block) for _, block in blocks.elements())

    assert count_chars(expected_blocks - actual_blocks) < 0.002 * count_chars(
        expected_blocks
    )
    assert count_chars(actual_blocks - expected_blocks) < 0.05 * count_chars(
        expected_blocks
    )
