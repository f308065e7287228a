"""Tests for main-text extraction on pages with known article text. All sites and comments are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df
from tests.llm.corpora import prose, with_conflicting_columns
from tickvane.llm.html_blocks import blocks_of
from tickvane.llm.html_extraction import (
    ExtractionSettings,
    select_article_blocks,
    extract_main_text,
    detect_template_blocks,
)
from tickvane.llm.suffix_array import RepeatedNgrams, build_suffix_array

PAGES_SCHEMA = "page_id bigint, url string, html string"
TAG_SOUP_FRAGMENTS = [
    *(
        f"<{slash}{tag}>"
        for slash in ("", "/")
        for tag in "a article br div h1 h2 li main nav p script".split()
    ),
    *["<a href=x>", "<", ">", "<!--", "&#", '="', "word ", "other words"],
]


def article(seed: int) -> list[str]:
    return [
        prose(num_words, 10 * seed + i) for i, num_words in enumerate([5, 40, 3, 60])
    ]


def render_paragraphs(texts: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def render_plain_page(texts: list[str], number: int, site: int = 0) -> str:
    """Render a page without semantic markup, so boilerplate can only be detected by repetition across pages."""
    header, notice, footer, advert = (
        prose(12, 9000 + 10 * site + part) for part in (0, 1, 2, 3 + number % 3)
    )
    body = render_paragraphs([*texts[:2], notice, *texts[2:]])
    return f"<div>{header}</div><div class=k>{body}</div><div class=z>{advert}</div><div>{footer} {number}</div>"


def marked_page(texts: list[str], number: int) -> str:
    boilerplate = [prose(15, 5000 + 10 * number + part) for part in range(7)]
    return f"""<!DOCTYPE html><head><title>{boilerplate[0]}</title><script>x = "</p><p>no"</script></head>
        <body class="has-sidebar"><header>{boilerplate[1]}</header><div id="cookieNotice">{boilerplate[2]}</div>
        <main><article><header><h1>{texts[0]}</h1></header>{render_paragraphs(texts[1:2])}<div class="ad">{boilerplate[3]}</div>
        {render_paragraphs(texts[2:])}<form><label>Mail</label></form></article>
        <section class="comments"><article><p>{boilerplate[4]}</article></section></main>
        <aside>{boilerplate[5]}</aside><footer>{boilerplate[6]}"""


def nested_page(texts: list[str], number: int) -> str:
    comments = "".join(
        f"<div class=r><p>{prose(20, 7000 + 10 * number + n)}</p></div>"
        for n in range(8)
    )
    content = f"<div class=p><h1>{texts[0]}</h1><div class=q>{render_paragraphs(texts[1:])}</div></div>"
    return f"<div><ul><li><a href=/x>{prose(4, number)}</a></ul>{content}<div>{comments}</div></div>"


def page_with_teasers(texts: list[str], number: int) -> str:
    teasers = "".join(
        f"<article><p>{prose(20, 8000 + 10 * number + n)}</p></article>"
        for n in range(3)
    )
    return f"<div><div class=post-header><h1>{texts[0]}</h1></div>{render_paragraphs(texts[1:])}</div>{teasers}"


def page_inside_a_form(texts: list[str], number: int) -> str:
    reply = prose(500, 6000 + number)
    aside = prose(20, 6500 + number)
    content = f"<article><h1>{texts[0]}</h1>{render_paragraphs(texts[1:])}<article><p>{reply}</p></article></article>"
    return f"<form><div class='layout sidebar-left'>{content}<aside>{aside}</aside></div></form>"


def table_page(texts: list[str], number: int) -> str:
    sidebar = prose(10, 4000 + number)
    reply = prose(10, 4500 + number)
    content = f"<h2>{texts[0]}</h2><div>{'<br><br>'.join(texts[1:])}</div>"
    return f"<table><tr><td>{sidebar}<td>{content}</tr><tr><td>{reply}</table>"


def run_extraction(spark, rows: list[tuple], **options) -> list[tuple]:
    result = extract_main_text(
        with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA), "host", "text"),
        ExtractionSettings(**options),
    )
    return sorted(((row.page_id, row.text) for row in result.collect()), key=str)


def build_expected_rows(articles: dict[int, list[str]]) -> list[tuple]:
    return sorted(
        ((page_id, "\n\n".join(texts)) for page_id, texts in articles.items()), key=str
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_suffix_array_matches_brute_force_sort(tokens, depth):
    order, ranks = build_suffix_array(np.array(tokens, int), depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in order]
    assert sorted(order) == list(range(len(tokens)))
    assert prefixes == sorted(prefixes)
    assert list(ranks) == [
        sorted(set(prefixes)).index(prefix) + 1 for prefix in prefixes
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("01", max_size=14), min_size=1, max_size=5), st.integers(1, 5))
def test_support_counts_distinct_pages_sharing_an_ngram(pages, length):
    page_ids = np.repeat(np.arange(len(pages)), [len(page) for page in pages])
    repeated_ngrams = RepeatedNgrams(
        np.array([int(token) for token in "".join(pages)], int), page_ids, length
    )
    expected = []
    for page in pages:
        ngrams = {
            start: page[start : start + length]
            for start in range(len(page) - length + 1)
        }
        for position in range(len(page)):
            covering_ngrams = [
                ngram
                for start, ngram in ngrams.items()
                if start <= position < start + length
            ]
            expected.append(
                max(
                    [
                        1,
                        *(
                            sum(ngram in other for other in pages)
                            for ngram in covering_ngrams
                        ),
                    ]
                )
            )
    assert list(np.maximum(repeated_ngrams.support(np.ones(len(pages))), 1)) == expected


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a<b>b</b>\n\t c<br>d<p>e", ["ab c d", "e"]),
        ("a<br/> <br>b<br>c<br>d", ["a", "b c d"]),
        ("<P title='1>2'>&lt;b&gt; &amp;amp; &#233;&#x1F600;</P>", ["<b> &amp; é😀"]),
        pytest.param(f"&#{'9' * 5000};", ["\ufffd"], id="overlong reference"),
        (
            "1 < 2<!-- <p>no -->!<STYLE>p{}</style ><script>never closed<p>no",
            ["1 < 2!"],
        ),
        (
            "</div>a<span hidden>no</span><hr>b<table><tr><td>c<td>d</table><a href='",
            ["a", "b", "c", "d"],
        ),
    ],
)
def test_parses_blocks_from_edge_case_markup(markup, texts):
    assert [block.text for block in blocks_of(markup)] == texts


@pytest.mark.parametrize("group_pages", [1000, 50], ids=["whole hosts", "split hosts"])
def test_detects_per_host_template_from_repetition_alone(spark, group_pages):
    articles = {page_id: article(page_id) for page_id in range(160)}
    sites = {page_id: int(page_id < 10) for page_id in articles}
    rows = [
        (n, f"https://Site{sites[n]}.test/{n}", render_plain_page(texts, n, sites[n]))
        for n, texts in articles.items()
    ]
    assert run_extraction(spark, rows, group_pages=group_pages) == build_expected_rows(
        articles
    )


def test_removes_sidebar_shared_by_two_pages_but_keeps_shared_quotation(spark):
    articles = {n: article(n) + [prose(30, 1)] * (n < 2) for n in range(9)}
    sidebars = {n: f"<div class=m>{prose(9, 2)}</div>" * (n < 2) for n in articles}
    rows = [
        (n, "http://small.test/", render_plain_page(texts, n) + sidebars[n])
        for n, texts in articles.items()
    ]
    assert run_extraction(spark, rows) == build_expected_rows(articles)


@pytest.mark.parametrize(
    "options", [{}, {"group_bytes": 20_000}], ids=["split by pages", "split by bytes"]
)
def test_removes_sidebars_shared_by_two_pages_of_a_large_host(spark, options):
    articles = {
        n: article(1000 + n) + [prose(30, 1)] * (n % 640 == 0) for n in range(1280)
    }
    sidebars = {
        n: f"<div class=m>{prose(9, 2 + n % 640)}</div>" * (n % 640 < 10)
        for n in articles
    }
    rows = [
        (n, "http://large.test/", render_plain_page(texts, n) + sidebars[n])
        for n, texts in articles.items()
    ]
    assert run_extraction(spark, rows, **options) == build_expected_rows(articles)


def test_split_hosts_match_in_memory_extraction_per_host(spark):
    sidebars = {n: f"<div class=m>{prose(5 + n % 7, n % 23)}</div>" for n in range(90)}
    pages = {
        n: render_plain_page(article(n % 72), n) + sidebar
        for n, sidebar in sidebars.items()
    }
    expected = {}
    for host in range(3):
        parsed = {n: blocks_of(page) for n, page in pages.items() if n % 3 == host}
        for n, is_template in zip(
            parsed,
            detect_template_blocks(list(parsed.values()), ExtractionSettings()),
            strict=True,
        ):
            expected[n] = [
                parsed[n][i].text
                for i in select_article_blocks(
                    parsed[n], np.flatnonzero(~is_template).tolist()
                )
            ]
    rows = [(n, f"http://host{n % 3}.test/", page) for n, page in pages.items()]
    assert run_extraction(
        spark, rows, group_pages=2, group_bytes=5000
    ) == build_expected_rows(expected)


def remove_template_blocks(pages: list[str]) -> list[list[str]]:
    parsed = list(map(blocks_of, pages))
    blocks_with_masks = zip(
        parsed, detect_template_blocks(parsed, ExtractionSettings()), strict=True
    )
    return [
        [blocks[i].text for i in np.flatnonzero(~is_template)]
        for blocks, is_template in blocks_with_masks
    ]


def version(article_id: int, number: int) -> list[str]:
    """Generate one version of an article. Versions of the same article share 85 of their 100 words."""
    return [
        prose(10, 10 * article_id),
        *(prose(25, 10 * article_id + part) for part in (1, 2, 3)),
        prose(15, 900 + number),
    ]


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_keeps_text_shared_by_two_versions_of_an_article(wrapper):
    versions = [version(0, number) for number in range(2)]
    assert (
        remove_template_blocks(
            [f"<{wrapper}>{render_paragraphs(texts)}" for texts in versions]
        )
        == versions
    )


def test_removes_only_rotating_adverts_from_versions_in_article_tags():
    versions = [version(number // 2, number) for number in range(8)]
    pages = [
        f"<article><h1>{texts[0]}</h1>{render_paragraphs(texts[1:])}<div class=z>{prose(10, 800 + n % 3)}</div></article>"
        for n, texts in enumerate(versions)
    ]
    assert remove_template_blocks(pages) == versions


def test_duplicates_and_shared_passages_are_not_classified_as_template(spark):
    articles = {n: article(n) + [prose(30, 1)] * (n % 4 == 0) for n in range(12)}
    articles |= {n: article(99) for n in range(12, 60)} | {
        n: [*article(99), f"edit{n}"] for n in range(60, 120)
    }
    rows = [
        (page_id, "http://copies.test/", render_plain_page(texts, page_id))
        for page_id, texts in articles.items()
    ]
    assert run_extraction(spark, rows) == build_expected_rows(articles)


@pytest.mark.parametrize(
    "layout",
    [marked_page, nested_page, page_with_teasers, page_inside_a_form, table_page],
)
def test_detects_non_repeating_boilerplate_from_markup(spark, layout):
    articles = {page_id: article(page_id) for page_id in range(8)}
    rows = [
        (n, f"http://host{min(n, 1)}.test", layout(texts, n))
        for n, texts in articles.items()
    ]
    assert run_extraction(spark, rows) == build_expected_rows(articles)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_tag_soup_yields_ordered_subset_of_blocks(pages):
    parsed = list(map(blocks_of, pages))
    for blocks, is_template in zip(
        parsed, detect_template_blocks(parsed, ExtractionSettings()), strict=True
    ):
        candidate_indices = np.flatnonzero(~is_template).tolist()
        selected_indices = select_article_blocks(blocks, candidate_indices)
        assert selected_indices == sorted(
            set(selected_indices) & set(candidate_indices)
        )


def test_handles_edge_case_pages(spark):
    long_text = prose(400_000, 1)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "x", "<div>" * 20_000 + long_text),
        *[(None, None, "<p>twice")] * 2,
    ]
    expected = [
        (1, ""),
        (2, ""),
        (3, long_text),
        (4, ""),
        (None, "twice"),
        (None, "twice"),
    ]
    assert (
        run_extraction(
            spark, [*rows, (4, "http://blank.test", "<br>")], group_bytes=1000
        )
        == expected
    )
    assert run_extraction(spark, []) == []
