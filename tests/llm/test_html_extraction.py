"""Test malformed HTML parsing, exact marginals, and a content model trained on synthetic pages."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.dom import TEXT, DomForest
from riskloom.llm.html_extraction import extract_main_text, train_content_model
from riskloom.llm.tree_model import sum_product
from tests.llm.corpus import prose


def page(seed, paragraphs=None, comments=None):
    rng = random.Random(seed)

    def make_text(max_words):
        return prose(rng.random(), rng.randint(1, max_words))

    title, *lines = [
        make_text(6),
        *(make_text(60) for _ in range(paragraphs or rng.randint(1, 7))),
    ]
    body = [f"<p>{line}" for line in lines]
    body.insert(rng.randint(0, len(body)), f'<div class="promo">{make_text(30)}</div>')
    replies = "".join(
        f"<p>{make_text(60)}</p>" for _ in range(comments or rng.randint(0, 9))
    )
    html = (
        f"<title>{title}</title><nav><a href=/>{make_text(2)}</a></nav><div id=story><h1>{title}</h1>{''.join(body)}</div>"
        f'<div class="readerReplies">{replies}</div><footer>{make_text(20)}</footer>'
    )
    return html, "\n".join([title, *lines])


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(page, range(80)), (None, "x"), ("<p>x", None), ("", "")]
    return train_content_model(
        spark.createDataFrame(rows, "html string, main_text string")
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p><b>a\n\t b<br>c<p>d&amp;<i>e</i>&#233;&nbsp;</p>f",
            ["a b c", "d&eé", "f"],
        ),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes',
            ["yes"],
        ),
        (
            "<ul><li>a<li>b</ul></div></span><table><tr><td>c<td>d<tr><td>e",
            list("abcde"),
        ),
        (
            '<div hidden><p>no</div><p>a<span style="display: none">no</span>b<button>no</button>',
            ["ab"],
        ),
        ("<p>a<span hidden>no<span>no</span>no</span>b<hr>c", ["ab", "c"]),
        ("<head><title>no</title><body>1 < 2 <![if old]>&bogus;", ["1 < 2 &bogus;"]),
        ("a<br>b<br>\n<br/>c", ["a b", "c"]),
        ("<div>" * 3000 + "deep", ["deep"]),
        (None, []),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [text for text in DomForest.parse([html]).texts if text] == blocks


@given(
    st.lists(
        st.sampled_from(
            ["a", "b ", " ", *"<p> </p> <li> <br> <i@> <i> </i> <b@> </b>".split()]
        )
    )
)
def test_class_attribute_on_inline_elements_does_not_change_text(fragments):
    with_class, without_class = (
        DomForest.parse(["".join(fragments).replace("@", attr)])
        for attr in (" class=x", "")
    )
    assert (
        len(
            {
                forest.joined(np.flatnonzero(forest.tags == TEXT))
                for forest in (with_class, without_class)
            }
        )
        == 1
    )


def test_marginals_match_brute_force_enumeration():
    forest = DomForest.parse(["<div><p>a<p>b</div><p>c", "", "d"])
    n_nodes = len(forest.parents)
    rng = np.random.default_rng(0)
    unary = rng.normal(size=(n_nodes, 2))
    pairwise = rng.normal(size=(n_nodes, 2, 2))
    nodes = np.arange(n_nodes)
    expected = np.zeros((n_nodes, 2, 2))
    for states in map(np.array, itertools.product((0, 1), repeat=n_nodes)):
        parent_states = np.where(forest.parents < 0, 1, states[forest.parents])
        expected[nodes, parent_states, states] += np.exp(
            unary[nodes, states].sum() + pairwise[nodes, parent_states, states].sum()
        )
    np.testing.assert_allclose(
        sum_product(forest, unary, pairwise), expected / expected[0].sum()
    )


def test_extracts_main_text_from_unseen_and_edge_case_pages(spark, model):
    cases = [
        *map(page, range(100, 140)),
        page(1, paragraphs=3000),
        page(2, 2, 300),
        (None, ""),
        ("", ""),
        ("", ""),
    ]
    pages_df = spark.createDataFrame(
        [(*case, 7) for case in cases], "html string, expected string, text int"
    )
    assert [row.text for row in extract_main_text(pages_df, model).collect()] == [
        text for _, text in cases
    ]
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_training_raises_without_labelled_pages(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        train_content_model(
            spark.createDataFrame([("<p>x", None)], "html string, main_text string")
        )
