"""Tests for HTML block parsing, the linear-chain CRF and main text extraction on unseen pages."""

from html import escape
from itertools import product

import numpy as np
import pytest

from forecourt.llm.chain_crf import ChainModel
from forecourt.llm.main_text import (
    extract_main_text,
    train_from_labels,
    train_from_markup,
    predict_main_texts,
)
from forecourt.llm.page_blocks import leaf_blocks
from forecourt.llm.page_layouts import Layout
from forecourt.session import create_small_df
from forecourt.sources.extract import Extract
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal

PAGES_DDL = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a <b>b</b>c<br>d\n e<p>f &amp;lt; &#233;", ["a bc d e", "f &lt; é"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        ("<div>a<p>b</p>c<hr>d</div></span></div>e", ["a", "b", "c", "d", "e"]),
        ("<p>a<script>x</script> b<svg><path/><text>c</text></svg> d", ["a b d"]),
        ("<p hidden>a<p>b<div style='display: none'><p>c</div>d", ["b", "d"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        ("<![odd]>a < b <", ["a < b <"]),
    ],
)
def test_leaf_blocks_contain_only_visible_text(html, expected):
    assert [block.text for block in leaf_blocks(html)] == expected


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(17)
    weights = np.vstack([rng.normal(size=(4, 3)), np.zeros(3)])
    transitions = rng.normal(size=(3, 3))
    model = ChainModel(
        {name: row for row, name in enumerate("abcd")}, weights, transitions
    )
    chains = [
        [list(rng.choice(list("abcdz"), 2)) for _ in range(n)] for n in (3, 0, 6, 1, 5)
    ]

    def score_path(chain, path):
        emission_score = sum(
            weights["abcdz".index(f), label]
            for features, label in zip(chain, path)
            for f in features
        )
        return emission_score + sum(transitions[a, b] for a, b in zip(path, path[1:]))

    for chain, decoded_path in zip(chains, model.decode(chains), strict=True):
        best_score = max(
            score_path(chain, path) for path in product(range(3), repeat=len(chain))
        )
        assert score_path(chain, decoded_path) == pytest.approx(best_score)


def test_learns_transitions_when_features_are_uninformative():
    chains = [[[f"starts {first}"], *[["same"]] * 5] for first in (0, 1)] * 10
    model = ChainModel.fit(chains, [[0, 1] * 3, [1, 0] * 3] * 10, 2)
    assert model.decode([[["starts 1"], *[["same"]] * 7]])[0].tolist() == [1, 0] * 4


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_from_markup(Extract(spark, sample_dir).read("pages"))


# The article, reader comments and site layouts are synthetic.
STORY = [
    "Ferry returns to the lake",
    "After two winters in the yard, the old ferry crossed the lake again on Monday with forty"
    " people and a goat on board.",
    "A long repair",
    "The hull needed new planks & the engine a new boiler, which volunteers paid for by selling"
    " cakes at every market in the valley.",
    "Nobody was seasick.",
]
MENU = (
    "<ul>"
    + "".join(f"<li><a href=/>{name}</a>" for name in ("Home", "News", "Sport"))
    + "</ul>"
)
COMMENT_HTML = "<p>I went on that ferry as a child and I am glad to hear that it is running once more.</p>"
ABOUT_HTML = "<h3>About us</h3><p>We have reported from the valley for many years, in all weathers.</p>"
AD_HTML = "<p>Buy two boats and get the third for half the price.</p>"
COOKIE_NOTICE = "We store data on your device to improve this site."


def render_article(
    insert="", layout="<h1>{}</h1><p>{}</p><h2>{}</h2>{insert}<p>{}</p><p>{}</p>"
):
    return layout.format(*map(escape, STORY), insert=insert)


SITE_LAYOUTS = {
    "semantic": f"""
        <header><h1>Valley News</h1><p>All the news from the valley.</p></header><nav>{MENU}</nav>
        <main><article>{render_article(f"<aside>{ABOUT_HTML}</aside>")}</article>
        <section id=comments><h2>Comments</h2><article>{COMMENT_HTML * 3}</article></section></main>
        <aside>{ABOUT_HTML}</aside><footer><p>Printed and published in the valley.</p></footer>""",
    "named": f"""
        <body class=has-sidebar><div id=cookieBar>{COOKIE_NOTICE}</div><div class=site-nav>{MENU}</div>
        <div class=post-content>{render_article(f"<div class=ad-slot>{AD_HTML}</div>")}
        <div class=comment-list>{COMMENT_HTML * 3}</div></div><div class=sidebar>{ABOUT_HTML}</div>""",
    "misleading wrappers": f"""
        <form><div class="layout with-sidebar"><div role=navigation>{MENU}</div>
        <div class="entry has-comments">{render_article()}</div>
        <div class=widget>{ABOUT_HTML}</div></div></form>""",
    "form inside": f"""
        <article>{render_article("<form><p>Get our letter every week by mail.</p><input></form>")}
        <footer>Filed under boats</footer></article>""",
    "teasers": f"""
        <main><article>{render_article()}</article>
        <section>{f"<article><h3><a href=/>Other news</a></h3>{AD_HTML}</article>" * 3}</section>""",
    "bare": f"""
        <div class=x1>{MENU}</div><div class=x2>{render_article()}</div>
        <div class=x3><h3>More</h3>{MENU}</div><div class=x4>© Valley News</div>""",
    "bare with a comment": f"""
        <div>{MENU}</div><div><div>{render_article()}</div>
        <div><h3>1 comment</h3><div><div>Kim</div>{COMMENT_HTML}</div></div></div>""",
    "bare with more comments than story": f"""
        <div>{COOKIE_NOTICE}</div><div>{MENU}</div><div>{render_article()}</div><div>{COMMENT_HTML * 9}</div>""",
    "bare without a headline tag": f"""
        <div>{MENU}</div><div>{render_article(layout="<h2>{}</h2><p>{}<h3>{}</h3><p>{}<p>{}")}</div>
        <div>{ABOUT_HTML}</div>""",
    "sections": f"""
        <div>{MENU}</div><div>
        {render_article(layout="<div><h1>{}</h1></div><div><p>{}</div><div><h2>{}</h2><p>{}<p>{}</div>")}
        </div><div>{ABOUT_HTML}</div>""",
    "table": f"<table><tr><td>{MENU}</td><td>{render_article()}</td><td>{ABOUT_HTML}{MENU}</td></tr></table>",
    "article only": render_article(),
}


def test_extracts_exact_text_from_most_unseen_layouts(model):
    pages = [Layout(STORY[1::2], seed) for seed in range(10_000, 10_300)]
    texts = predict_main_texts([page.html for page in pages], model)
    assert (
        sum(text == "\n\n".join(page.article) for text, page in zip(texts, pages))
        > 0.85 * 300
    )


def test_learns_custom_main_text_definition_from_labels(spark):
    rows = [
        (f"<p>skip {n}</p><footer>take {n}</footer><p>skip</p>", f"take {n}")
        for n in range(9)
    ]
    labelled_df = create_small_df(
        spark, [*rows, rows[0], (None, "a"), ("a", None)], "html string, text string"
    )
    custom_model = train_from_labels(with_conflicting_columns(labelled_df), layouts=0)
    assert predict_main_texts(
        ["<p>no</p><footer>yes</footer><p>no</p>"], custom_model
    ) == ["yes"]


def test_returns_text_for_every_edge_case_page(spark, model):
    long_page = "<article>" + f"<p>{STORY[1]}" * 5000
    cases = [(None, ""), ("", ""), (f"<nav>{MENU}</nav>", ""), (STORY[1], STORY[1])]
    cases += [
        ("<div>" * 5000 + STORY[1], STORY[1]),
        (long_page, "\n\n".join([STORY[1]] * 5000)),
    ]
    rows = [(n or None, None, html) for n, (html, _) in enumerate(cases)] * 2
    texts_df = extract_main_text(
        with_conflicting_columns(create_small_df(spark, rows, PAGES_DDL)), model
    )
    assert_rows_equal(
        texts_df, [(n or None, None, text) for n, (_, text) in enumerate(cases)] * 2
    )
