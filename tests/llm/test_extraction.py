"""Tests for main text extraction. All pages and URLs are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hirelens.llm import ordering
from hirelens.llm.extraction import find_lcs_indices, extract_main_text
from hirelens.llm.markup import parse_page
from hirelens.llm.queries import page_articles
from tests.llm.brute_force import common_subsequence_length
from tests.llm.corpora import generate_text, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
STORY = [generate_text(1, 5), generate_text(2, 40), generate_text(3, 30)]
ARTICLE = f"<h1>{STORY[0]}</h1><p>{STORY[1]}<p>{STORY[2]}</p>"


def extract_texts(spark, pages: list[tuple], **options) -> list[str]:
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        row.text for row in sorted(extract_main_text(pages_df, **options).collect())
    ]


def wrap_in_divs(*lines: str) -> str:
    return "".join(f"<div>{line}</div>" for line in lines)


@given(
    st.lists(st.integers(0, 4), max_size=20), st.lists(st.integers(0, 4), max_size=20)
)
def test_lcs_indices_form_a_longest_common_subsequence(left, right):
    indices = find_lcs_indices(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and all(
        left[index] in right_iter for index in indices
    )
    assert len(indices) == common_subsequence_length(left, right)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>Up</nav><article>{ARTICLE}<aside>Buy</aside></article><footer>c</footer>",
        f"<title>T</title><script>a = '</p>'</script><style>p {{}}</style><!-- <p>no --><body>{ARTICLE}<p hidden>no",
        f"<div class='has-sidebar'><div id=topMenu>Home</div><div>{ARTICLE}</div><div class='ad_slot'>Buy</div></div>",
        f"<form><div class=x1><a href=/>Home</a></div><div class=x2>{ARTICLE}</div><div class=x3><p>Nice!</div></form>",
        f"<article>{ARTICLE}<section><article>Nice!</article></section></article><article><p>A teaser</article>",
        f"<table><tr><td><a href=/a>A</a> | <a href=/b>Beta section</a><td>{ARTICLE}<form>Name <input></form></table>",
        f"<main>{ARTICLE}<div id=comments><article>{generate_text(4, 300)}</article></div></main><div>Imprint</div>",
    ],
)
def test_extracts_article_from_common_layouts_using_only_markup(page):
    assert [line.text for line in parse_page(page).lines] == STORY


def test_merges_inline_elements_and_decodes_html_entities():
    page = "<p> a<b>b</b>\n\t<a href=/>c</a><br>d &amp;&#233; &lt;p&gt;</P><ul><li>one<li>two</ul><i><p>re</i>st"
    assert [line.text for line in parse_page(page).lines] == [
        "ab c d &é <p>",
        "one",
        "two",
        "rest",
    ]


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? -- & &#x 9 p li a article script h1 = ' x".split()
            + [" ", "</p>"]
        )
    )
)
def test_parses_malformed_html(fragments):
    assert all(line.text for line in parse_page("".join(fragments)).lines)


def test_removes_lines_shared_with_pages_at_adjacent_url_paths(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 3)
    sections = [
        "HTTPS://One.example:8080/news",
        "http://me@one.example/shop",
        "two.example/news",
    ]
    pages = [
        (
            f"{sections[k % 3]}/{k}?q#f",
            wrap_in_divs(f"Top {k % 3}", generate_text(k, 9), f"End {k % 3}"),
        )
        for k in range(18)
    ]
    assert (
        extract_texts(spark, pages, trust_markup=False)
        == extract_texts(spark, pages)
        == [generate_text(k, 9) for k in range(18)]
    )


def test_keeps_lines_shared_only_with_other_hosts_or_duplicate_pages(spark):
    page, other_page = (
        f"<title>{k}</title>{wrap_in_divs('Top', generate_text(k, 20))}" for k in (1, 2)
    )
    pages = [
        ("//a.example/1", page),
        ("//b.example/1", page),
        ("//b.example/1?again", page + "Advert"),
    ]
    pages += [(None, page), (None, other_page)]
    full_texts = [f"Top\n\n{generate_text(k, 20)}" for k in (1, 2)]
    assert extract_texts(spark, pages) == [
        full_texts[0],
        full_texts[0],
        f"{full_texts[0]}\n\nAdvert",
        *full_texts,
    ]


@pytest.mark.parametrize("container", ["article", "div"])
def test_keeps_shared_article_sentence_and_removes_shared_boilerplate_div(
    spark, container
):
    template = "<{0}><p>{1}</p><div class=x7>Sign up now</div><p>Police declined to comment.</p></{0}>"
    pages = [
        (f"//a.example/{k}", template.format(container, generate_text(k, 20)))
        for k in range(2)
    ]
    assert extract_texts(spark, pages) == [
        f"{generate_text(k, 20)}\n\nPolice declined to comment." for k in range(2)
    ]


def test_query_returns_article_text_blocks(spark, tables):
    expected = []
    for page_id, url, page in spark.read.parquet(f"{tables}/pages.parquet").collect():
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(page_articles(spark, tables).collect()) == sorted(expected)


def test_edge_case_rows(spark):
    shared_lines = [str(k) for k in range(30_000)]
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "::", "<p>a"),
        (3, "::", "<p>a"),
        (3, None, "<p>b"),
        (None, "x", "<p>c"),
    ]
    rows += [
        (4, "//a/1", wrap_in_divs("own", *shared_lines)),
        (5, "//a/2", wrap_in_divs(*shared_lines, "other")),
    ]
    rows += [(6, "b", "<div>" * 30_000 + "d"), (7, "c", "&#" + "9" * 5000 + ";")]
    result_df = extract_main_text(
        with_clashing_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    ).select("page_id", "text")
    assert sorted(result_df.collect()) == [
        (1, ""),
        (2, ""),
        (3, "b"),
        (4, "own"),
        (5, "other"),
        (6, "d"),
        (7, "�"),
    ]


def test_empty_input(spark):
    assert extract_texts(spark, []) == []
