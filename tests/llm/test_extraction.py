"""Tests for main text extraction on synthetic pages, and for the minimum cut against brute force."""

from __future__ import annotations

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmill.llm.extraction import Weights, extract_main_text, extract_page_text
from matchmill.llm.mincut import find_min_cut
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text, add_conflicting_columns

FIRST, SECOND, CHATTER, NOTICE = (
    f"{generate_text(seed, num_words)}."
    for seed, num_words in enumerate((50, 40, 300, 20))
)
ARTICLE = f"<h1>Headline</h1><p>{FIRST}</p><p>Yes</p><h2>More</h2><ul><li>one<li>two</ul><p>{SECOND}</p>"
EXPECTED = "\n\n".join(["Headline", FIRST, "Yes", "More", "one", "two", SECOND])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 3)}</a>' for i in range(6))
    + "</ul>"
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}</article>
        <section id="comments"><article><p>{CHATTER}</p></article></section></main>
        <aside><p>{NOTICE}</p></aside><footer><p>{NOTICE}</p></footer>""",
    "class names": f"""<div class="cookie-notice"><p>{NOTICE}</p></div><div id="mainMenu">{LINKS}</div>
        <div class="post-content">{ARTICLE}</div><div class="comment"><p>{CHATTER}</p></div>""",
    "no hints": f"""<div><div>{LINKS}</div><div><p>{NOTICE}</p></div></div><div class="a">{ARTICLE}</div>
        <div><div>{LINKS}</div><div>{NOTICE}</div></div>""",
    "unmarked long comments": f"<div>{LINKS}</div><div>{ARTICLE}</div><div><p>{CHATTER}</p><p>{CHATTER}</p></div>",
    "a wrapper around each paragraph": f"""<div>{LINKS}</div>
        <div>{ARTICLE.replace("<p>", "<div><p>").replace("</p>", "</p></div>")}</div><div><p>{NOTICE}</p></div>""",
    "unmarked sections": f"""<div>{LINKS}</div>
        <div>{ARTICLE.replace("</h1>", '</h1><div class="x">').replace("<h2>", '</div><div class="y"><h2>')}</div></div>
        <div><p>{NOTICE}</p></div>""",
    "headline apart": f"""<div>{LINKS}</div><div>{ARTICLE.replace("</h1>", "</h1></div><div>")}</div>
        <div><h3>Responses</h3><div><a href="/u">Ann</a><p>{CHATTER}</p></div></div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>{NOTICE}</table>",
    "misleading wrappers": f'<form><div class="with-sidebar"><article>{ARTICLE}</article>{LINKS}</div></form>',
    "clutter inside": "<article>{}</article>".format(
        ARTICLE.replace(
            "<h1>Headline</h1>", "<header><h1>Headline</h1><p>By someone</p></header>"
        ).replace(
            "<h2>",
            f'<div class="ad">{NOTICE}</div><form><p>{NOTICE}</form>{LINKS}<p hidden>{NOTICE}</p><h2>',
        )
    ),
    "cut off": f"<title>Site</title><script>if (a < b) x = '</p>'</script><article>{ARTICLE}<!-- {NOTICE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == EXPECTED
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = """<ARTICLE><P title="a > b">Caf&eacute; &amp;amp;\n <b>b</b>ar&#33;<br>1 < 2&nbsp; &lt;p&gt;
        <a href=x>here</a>.<button>Share</button><p>Next"""

    assert extract_page_text(page) == "Café &amp; bar! 1 < 2 <p> here.\n\nNext"


def test_neighbour_weights_retain_block_rejected_by_classifier():
    page = f'<article><p>{FIRST}<p><a href="/">See this.</a><p>{SECOND}</article>'

    assert "See this." in extract_page_text(page)
    assert "See this." not in extract_page_text(page, Weights(adjacent=0, sibling=0))


@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 5)), max_size=14
    ),
)
@settings(deadline=None)
def test_min_cut_matches_brute_force_and_assigns_ties_to_sink(terminals, edges):
    def cost(labels: tuple[bool, ...]) -> tuple[int, int]:
        cut_capacity = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return cut_capacity - sum(
            terminal for terminal, label in zip(terminals, labels) if label
        ), sum(labels)

    assert tuple(find_min_cut(terminals, edges)) == min(
        product([False, True], repeat=7), key=cost
    )


@given(
    st.lists(
        st.sampled_from(
            "< > / ! - = \" ' &# 9 p a div h1 li br svg script article nav".split()
            + [" "]
        )
    )
)
@settings(deadline=None)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


def test_handles_edge_case_pages_and_preserves_extra_columns(spark):
    cases = [
        (None, None, ""),
        (1, "", ""),
        (2, f"<nav>{LINKS}</nav>", ""),
        (3, ARTICLE, EXPECTED),
        (3, ARTICLE, EXPECTED),
        (4, "Just text.", "Just text."),
        (5, "<div>" * 20_000 + ARTICLE, EXPECTED),
        (6, f"<p>{FIRST}" * 10_000, "\n\n".join([FIRST] * 10_000)),
    ]
    rows = [(*case[:2], "old") for case in cases]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, "id long, html string, text string")
    )

    extracted_df = extract_main_text(pages_df)

    assert extracted_df.columns == [
        "id",
        "text",
        *CONFLICTING_COLUMNS,
    ] and "Exchange" not in get_physical_plan(extracted_df)
    assert_same_rows(extracted_df.select("id", "text"), [case[::2] for case in cases])
    assert extract_main_text(pages_df.limit(0)).isEmpty()
