"""Tests for main text extraction, using synthetic web pages."""

import html
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import queries
from starcast.llm.extraction import (
    ExtractionSettings,
    _group_pages_by_host,
    extract_text,
    extract_main_texts,
)
from starcast.llm.suffix_array import max_pages_per_token
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import create_test_df, prose, read_rows

MENU = "".join(f"<div>{word}</div>" for word in "Home News Shop About Contact".split())
NOTICE = prose(-1000, 12)


def make_non_semantic_html(body: str) -> str:
    return f"<div>{MENU}</div><div><p>{body}</div><div>{NOTICE}</div>"


def pages(spark, rows):
    return create_test_df(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )


@pytest.mark.parametrize("min_run", [1, 2, 3, 6, 8])
def test_suffix_array_matches_brute_force(min_run):
    rng = random.Random(min_run)
    streams = [bytes(rng.choices(range(2), k=rng.randrange(40))) for _ in range(12)]
    expected = []
    for stream in streams:
        page_counts = [
            sum(stream[i : i + min_run] in other for other in streams)
            for i in range(len(stream) - min_run + 1)
        ]
        expected += [
            max(page_counts[max(i - min_run + 1, 0) : i + 1], default=1)
            for i in range(len(stream))
        ]
    actual = max_pages_per_token(
        np.array([*b"".join(streams)]), np.array([*map(len, streams)]), min_run
    )
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;\n b&nbsp;&#233;<b>c</b></p><p> </p><p>&lt;p&gt;<br>d",
            "a & b éc\n<p>\nd",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->plain',
            "plain",
        ),
        (
            "<header>h</header><p>out<article><header><h1>T</h1></header><p>b<footer>f</footer></article>",
            "T\nb",
        ),
        (
            '<article><p>a<div class="ad-slot">x</div><p>b <span class=share>s</span>c<form>f</form></article>',
            "a\nb c",
        ),
        (
            '<main class="has-sidebar"><p>a</p><aside>s</aside><div id="comments"><article>c</article></div></main>',
            "a",
        ),
        (
            "<ul><li><a href=x>menu</a><li>one <a>link</a> inside</ul><div hidden>h</div></i></div>",
            "one link inside",
        ),
        ("<p class=notice>n<p>kept<![odd[ x ]]>", "kept"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_extracts_main_text_from_single_page(page, text):
    assert extract_main_texts([page], ExtractionSettings()) == [text]


def test_removes_host_boilerplate_but_keeps_quotations_and_reprints():
    quotation = prose(-5000, 20)
    articles = [[prose(i), quotation] if i < 4 else [prose(i % 9)] for i in range(10)]
    html_pages = [
        f"<p>{i}<article><p>{'<p>'.join(blocks)}<p>{NOTICE}</article>"
        for i, blocks in enumerate(articles)
    ]
    assert extract_main_texts(html_pages, ExtractionSettings()) == [
        "\n".join(blocks) for blocks in articles
    ]


@pytest.mark.parametrize(
    "settings",
    [ExtractionSettings(use_markup=False), ExtractionSettings(group_bytes=20_000)],
)
def test_detects_boilerplate_per_host_from_repetition_alone(spark, settings):
    rows = [
        (i, f"https://user@Big.example:80/{i}", make_non_semantic_html(prose(i)))
        for i in range(90)
    ]
    rows += [
        rows[0],
        (100, "http://big.example/copy", rows[1][2]),
        (101, "//small.example", f"<p>{NOTICE}"),
    ]
    texts = [*map(prose, range(90)), prose(0), prose(1), NOTICE]
    assert_same_rows(
        extract_text(pages(spark, rows), settings),
        [(*row[:2], text) for row, text in zip(rows, texts)],
    )


@pytest.mark.parametrize("group_bytes", [12_000, 60_000])
def test_split_host_counts_repeats_across_all_distinct_pages(
    spark, capsys, group_bytes
):
    """Across 200 distinct pages, the ad just meets the threshold; the quotation is one short despite duplicates."""
    ad, quotation = prose(-2000, 10), prose(-3000, 10)
    extras = [[ad]] * 20 + [[quotation]] * 19 + [[]] * 161
    bodies = [[prose(i, 30), *extra] for i, extra in enumerate(extras)]
    bodies += [bodies[20]] * 100
    rows = [
        (i, "//big.example", make_non_semantic_html("<p>".join(body)))
        for i, body in enumerate(bodies)
    ]
    texts = ["\n".join(block for block in body if block != ad) for body in bodies]

    result_df = extract_text(
        pages(spark, rows),
        ExtractionSettings(repeated_share=0.1, group_bytes=group_bytes),
    )
    assert sorted(result_df.collect()) == [
        (*row[:2], text) for row, text in zip(rows, texts)
    ]
    result_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (
        final_plan.count("MapInArrow") <= 2
    ), "whole and split hosts are each parsed once"


@pytest.mark.parametrize(
    "settings", [ExtractionSettings(), ExtractionSettings(group_bytes=300_000)]
)
def test_handles_null_empty_and_large_pages(spark, settings):
    large_row = (4, "http://b.example", prose(1, 200_000))
    blank_rows = [(1, None, None), (None, "no url", ""), (3, "http://a.example", "<p>")]
    blank_rows += [(i, "http://c.example", None) for i in range(10, 1500)]
    expected = [large_row, *[(*row[:2], "") for row in blank_rows]]
    assert_same_rows(
        extract_text(pages(spark, [large_row, *blank_rows]), settings), expected
    )
    assert to_tuples(extract_text(pages(spark, []), settings)) == []


def test_duplicate_rows_and_null_keys_do_not_skew_groups(spark):
    rows = [(1, "//a.example", prose(-1))] * 500 + [
        (None, None, prose(i)) for i in range(500)
    ]
    pages_df = pages(
        spark, [(page_id, url, f"<p>{text}") for page_id, url, text in rows]
    )
    _, split_hosts = _group_pages_by_host(pages_df, group_bytes=40_000)
    assert (
        max(
            size
            for *_, size in to_tuples(
                split_hosts.pages.groupBy("host", "group").count()
            )
        )
        < 100
    )
    assert_same_rows(
        extract_text(pages_df, ExtractionSettings(group_bytes=40_000)), rows
    )


def test_extracts_article_text_from_sample_pages(spark, sample_tables):
    expected = []
    for page_id, url, page in read_rows(
        sample_tables, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.extract_page_texts(spark, sample_tables), expected)
