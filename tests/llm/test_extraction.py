"""Test main text extraction from HTML, and check the suffix array against brute force."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm import queries
from meterbook.llm.extraction import BoilerplateRules, extract_main_text
from meterbook.llm.markup import FURNITURE, parse_page
from meterbook.llm.suffixes import shared_substrings, suffix_array
from tests.llm.texts import prose, with_clashing_columns
from tests.support import collect_sorted_rows

STREAMS = st.lists(st.lists(st.integers(0, 3), max_size=25), min_size=1, max_size=6)
WELCOME_BOILERPLATE = "Welcome to the finest little site that there is"
SHARE_BOILERPLATE = "If you liked this piece then tell all your friends about it"


def pages(spark, rows):
    """Build pages from (id, url, html) tuples or HTML strings (one host, ids from 0)."""
    normalized_rows = [
        (
            row
            if isinstance(row, tuple)
            else (page_id, f"https://one.invalid/{page_id}", row)
        )
        for page_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        normalized_rows, "page_id long, url string, html string"
    )


def extract_texts(spark, rows, rules=None) -> list[str]:
    return [
        text
        for _, _, text in collect_sorted_rows(
            extract_main_text(pages(spark, rows), rules)
        )
    ]


def make_html_paragraphs(*texts: str) -> str:
    return "".join(f"<p>{line}</p>" for text in texts for line in text.split("\n"))


@settings(deadline=None, database=None)
@given(STREAMS, st.integers(1, 7), st.integers(1, 3))
def test_shared_substrings_match_brute_force_ngram_counts(streams, length, min_streams):
    counts = Counter(
        ngram
        for stream in streams
        for ngram in set(zip(*(stream[i:] for i in range(length))))
    )
    actual = shared_substrings(
        [np.array(stream, np.uint64) for stream in streams], length, min_streams
    )
    assert sorted(map(tuple, actual.tolist())) == sorted(
        ngram for ngram in counts if counts[ngram] >= min_streams
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_full_depth_suffix_array_matches_sorted_suffixes(tokens):
    order, _ = suffix_array(np.array(tokens), len(tokens) + 1)
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("part_pages", [256, 4])
def test_removes_boilerplate_by_repetition_alone_regardless_of_partition_size(
    spark, part_pages
):
    rows, expected = [], []
    for page_id in range(30):
        first = prose(page_id, 40)
        second = prose(100 + page_id, 40)
        ad_html = f"<div>Only today our offer number {page_id % 10} is half price</div>"
        rows.append(
            make_html_paragraphs(WELCOME_BOILERPLATE, first)
            + ad_html
            + make_html_paragraphs(SHARE_BOILERPLATE, second, WELCOME_BOILERPLATE)
        )
        expected.append(f"{first}\n{second}")
    other_host_row = (
        99,
        "http://user@Two.invalid:80/",
        make_html_paragraphs(WELCOME_BOILERPLATE, prose(99)),
    )

    texts = extract_texts(
        spark, [*rows, other_host_row], BoilerplateRules(part_pages=part_pages)
    )

    assert texts == [*expected, f"{WELCOME_BOILERPLATE}\n{prose(99)}"]


@pytest.mark.parametrize("part_pages", [1000, 256, 16])
def test_removes_ad_shared_by_two_pages_of_a_large_host(spark, part_pages):
    rows, expected = [], []
    for page_id in range(600):
        first = prose(page_id, 40)
        second = prose(1000 + page_id, 40)
        ad_text = prose((page_id + 1) // 2, 6, "south")
        rows.append(
            f"{make_html_paragraphs(WELCOME_BOILERPLATE, first)}<div>{ad_text}</div>{make_html_paragraphs(second)}"
        )
        is_unique = page_id in (0, 599)
        expected.append("\n".join([first, *[ad_text] * is_unique, second]))

    assert (
        extract_texts(spark, rows, BoilerplateRules(part_pages=part_pages)) == expected
    )


def test_preserves_duplicate_pages_and_quotations_across_host_partitions(spark):
    articles = [prose(1)] * 6 + [
        f"{prose(n)}\n{prose(500 + n % 40, 30)}" for n in range(2, 300)
    ]
    rows = [make_html_paragraphs(WELCOME_BOILERPLATE, text) for text in articles]
    assert extract_texts(spark, rows, BoilerplateRules(part_pages=16)) == articles


def test_keeps_linked_headlines_and_removes_shared_headlines(spark):
    titles = [prose(min(page_id, 50), 6, "south") for page_id in range(60)]
    rows = [
        f'<h1>{title}</h1><div>{make_html_paragraphs(prose(n))}</div><nav><a href="/">{titles[n - 1]}</a>'
        for n, title in enumerate(titles)
    ]
    expected = [
        f"{title}\n{prose(n)}" if n < 50 else prose(n) for n, title in enumerate(titles)
    ]
    assert extract_texts(spark, rows) == expected


def test_preserves_duplicate_pages_and_quotations(spark):
    articles = [prose(1)] * 6 + [f"{prose(n)}\n{prose(50, 30)}" for n in (2, 3)]
    assert (
        extract_texts(
            spark,
            [make_html_paragraphs(WELCOME_BOILERPLATE, text) for text in articles],
        )
        == articles
    )


def test_removes_boilerplate_identified_by_markup_on_single_page_host(spark):
    page = """<html><head><title>Tab</title><style>p{}</style></head><body class="has-sidebar">
        <form id="page"><header><h1>Site</h1></header><div id="cookieNotice">We use cookies</div>
        <ul><li><a href="/">Home</a><li><a href="/a">About</a></ul>
        <main><article><header><h1>Big &amp; small</h1>by someone</header>
        <p>First   <b>bold
        words</b> &lt;here&#62; in a paragraph that is a good deal longer than all the furniture.
        <div class="ad-slot">Buy</div><p hidden>Unseen<p><a href="/x">A linked line</a></p>
        <table><tr><td>cell<td>other</table><form><label>Mail</label><input></form>
        <section class="comments"><article><p>First!</p></article></section></article></main>
        <aside>More</aside><footer>Bye</footer></form></body></html>"""
    assert extract_texts(spark, [page])[0].split("\n") == [
        "Big & small",
        "First bold words <here> in a paragraph that is a good deal longer than all the furniture.",
        "A linked line",
        "cell",
        "other",
    ]


def test_falls_back_to_body_after_headline_without_markup_hints_or_repetition(spark):
    first, second, comment = (prose(seed, 30).replace("\n", " ") for seed in range(3))
    title = "<h1>Title</h1>"
    menu = '<a href="/">Home</a>'
    comments = make_html_paragraphs(*[comment] * 4)
    layouts = [
        f'<div class="a">{menu}</div><div class="b">One-off offer</div><div class="c">{title}'
        f'<div class="d">{make_html_paragraphs(first, second)}</div></div><div class="e">{comments}</div>',
        f"<div>{title}<div><p>{first}</p></div><div><p>{second}</p></div></div><div>{comments}</div>",
        f"<table><tr><td>{menu}<td>{title}{first}<br>{second}<td>{comment}</table>",
        f'<main><div>{title}<p class="x">{first}<p class="y">{second}</div><div>{comments}</div></main>',
        f"<div>{title}<p>{first}<table><tr><td>{second}</table></div><div>{comment}</div>",
        f'<article class="tag-social">{title}{make_html_paragraphs(first, second)}<article>{comments}</article>',
    ]
    rows = [
        (page_id, f"https://{page_id}.invalid/", page)
        for page_id, page in enumerate(layouts)
    ]
    assert extract_texts(spark, rows) == [f"Title\n{first}\n{second}"] * len(layouts)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ('<script>x="</p><p>no"</script>a<!-- <p>no -->b', "ab"),
        ('<P title="a > b">one<BR>two</i></div> 1 < 2', "one\ntwo\n1 < 2"),
        (
            "<svg><title>no</title><path/></svg>a&nbsp;\tb<select><option>no</select>",
            "a b",
        ),
        ("<b><p>a</b>b</p>c<a href='x", "ab\nc"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"&#{'9' * 5000};&#xD800;", "\ufffd\ufffd"),
    ],
    ids=["hidden code", "stray tags", "invisible", "unclosed", "deep", "no characters"],
)
def test_parses_malformed_html_like_a_browser(markup, text):
    assert parse_page(markup).text == text


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ('<script src="a.js"/><iframe src=b /><p>a', ["a"]),
        ('<script src=b/>no</script><script>x="<br />"</script>a', ["a"]),
        (
            '<p>a <span class="Ad">no</span> b<ins class="wide adsbygoogle">no</ins>',
            ["a b"],
        ),
        ('<p><span class="css-1ad9">a</span> <code class="comment">b</code>', ["a b"]),
        ('<p style="DISPLAY: none">no<p style="top:0;visibility:hidden">no<p>a', ["a"]),
        ('<p style="backface-visibility:hidden">a', ["a"]),
        (
            '<h2 id="search-and-rescue">a</h2><h3 class="section-header">b</h3>',
            ["a", "b"],
        ),
        ('<p>a<h2 id="comments">no</h2><h3 class="widget-header">no</h3>', ["a"]),
    ],
)
def test_removes_ads_and_hidden_text_without_false_positives(markup, blocks):
    page = parse_page(markup)
    blocks_with_roles = zip(page.text.split("\n"), page.roles, strict=True)
    assert [text for text, role in blocks_with_roles if role != FURNITURE] == blocks


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 60_000)
    rows = [
        (1, None, None),
        (2, "not a url", ""),
        (3, None, "<nav>Only a menu</nav><article></article>"),
        *[(4, "https://a.invalid/", make_html_paragraphs(SHARE_BOILERPLATE))] * 3,
        (5, "https://b.invalid/", make_html_paragraphs(long_text)),
        (None, "", "bare text"),
    ]
    extracted_df = extract_main_text(
        with_clashing_columns(pages(spark, rows)).withColumnRenamed("ids", "text")
    )
    assert collect_sorted_rows(extracted_df, "page_id", "text") == [
        *[(page_id, "") for page_id in (1, 2, 3)],
        *[(4, SHARE_BOILERPLATE)] * 3,
        (5, long_text),
        (None, "bare text"),
    ]
    assert extract_texts(spark, []) == []


def test_job_extracts_exact_article_text_from_sample(spark, corpus_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    input_pages = collect_sorted_rows(spark.read.parquet(f"{corpus_dir}/pages.parquet"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in input_pages
    ]
    assert collect_sorted_rows(queries.html_extraction(spark, corpus_dir)) == expected
