"""Tests for leaf block parsing, the BiLSTM, and main text extraction on held-out layouts."""

import html
import re
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadpulse.llm.html_blocks import extract_leaf_blocks
from roadpulse.llm.main_text import train_block_labeller, with_main_text
from roadpulse.llm.page_examples import infer_labels_from_markup
from roadpulse.llm.recurrent import BiLstm
from tests.builders import frame
from tests.llm.site_layouts import LAYOUTS, generate_page
from tests.llm.texts import generate_prose, add_conflicting_columns
from tests.support import rows, require_sample_data_dir

PAGES_SCHEMA = "page_id bigint, html string"


@pytest.fixture(scope="module")
def labeller(spark):
    rng = Random(0)
    return train_block_labeller(
        frame(spark, PAGES_SCHEMA, [(i, generate_prose(rng, 300)) for i in range(40)])
    )


@pytest.mark.parametrize(
    "page, texts",
    [
        (None, []),
        ("<p> a \n\t b<b>c</b> </p>d<br>e<br> <br>f", ["a bc", "d e", "f"]),
        (
            "<p>&lt;p&gt; &amp;amp; &eacute;&#x41;&#10;&copy x&nbsp;y<p>&nbsp;",
            ["<p> &amp; éA © x\xa0y"],
        ),
        (
            '<title>t</title><SCRIPT>a = "</p>"</SCRIPT ><style>p{}</style><!-- <p>c</p> -->x',
            ["x"],
        ),
        (
            '<div title="a > b" x=it\'s>1 < 2 <3</div></div></p><li>a<li>b',
            ["1 < 2 <3", "a", "b"],
        ),
        ("a<svg/>b<p>c<script>never closed", ["ab", "c"]),
        pytest.param("a" + "<b " * 100_000, ["a"], id="open tags"),
        pytest.param(
            "<div class=x>" * 20_000 + "deep &#" + "9" * 9_000,
            ["deep �"],
            id="deep nesting",
        ),
    ],
)
def test_block_text_is_decoded_and_normalized(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_ambiguous_markup_is_left_unlabelled():
    page = "<nav>a</nav><article><p>the longest text here</p><div class=ad>b</div><div class=x1>c</div></article>"
    assert infer_labels_from_markup(extract_leaf_blocks(page)) == pytest.approx(
        [0, 1, 0, np.nan], nan_ok=True
    )
    assert np.isnan(
        infer_labels_from_markup(
            extract_leaf_blocks(
                "<article><p>a teaser</article><p>and the real, longer text"
            )
        )
    ).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(
        {
            name: values.astype(float)
            for name, values in BiLstm.untrained(5, rng).weights.items()
        }
    )
    features = rng.integers(256, size=(9, 5), dtype=np.uint8)
    lengths = np.array([2, 0, 6, 1])
    labels = np.array([1, 0, 1, np.nan, 0, 1, 1, 0, 1])

    def compute_loss() -> float:
        return -np.nansum(
            np.log(np.abs(1 - labels - model.chances(features, lengths)))
        ) / len(labels)

    for name, gradient in model.gradients(features, lengths, labels).items():
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.standard_normal(gradient.shape)
        model.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_learns_labels_that_depend_on_both_sequence_ends():
    rng = np.random.default_rng(0)
    sequences = [np.zeros((6, 2), np.uint8) for _ in range(60)]
    for sequence in sequences:
        sequence[0, 0], sequence[-1, 1] = 255 * rng.integers(2, size=2)
    labels = [
        np.full(6, float(sequence[0, 0] & sequence[-1, 1] > 0))
        for sequence in sequences
    ]
    probabilities = BiLstm.fit(sequences, labels, 150, 0).chances(
        np.concatenate(sequences), np.full(60, 6)
    )
    assert (probabilities.round() == np.concatenate(labels)).all()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_held_out_layouts(labeller, layout):
    rng = Random(layout)
    pages, articles = zip(*[generate_page(layout, rng) for _ in range(40)])
    exact_matches = [
        text == "\n".join(blocks)
        for text, blocks in zip(labeller.main_texts(pages), articles)
    ]
    assert np.mean(exact_matches) >= 0.85


def test_extracts_articles_from_sample_pages(labeller):
    pages = pq.read_table(f"{require_sample_data_dir('sf0.01')}/pages.parquet")[
        "html"
    ].to_pylist()
    exact_matches = []
    for page, text in zip(pages, labeller.main_texts(pages)):
        parts = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        ]
        exact_matches.append(text == "\n".join(filter(None, blocks)))
    assert np.mean(exact_matches) >= 0.98


def test_returns_text_for_every_edge_case_page(spark, labeller):
    paragraphs = [generate_prose(Random(seed), 60) for seed in range(5000)]
    long_page = (
        "<nav><a href=/>Home</a></nav><article>"
        + "".join(f"<p>{text}" for text in paragraphs)
        + "</article>"
    )
    pages = [
        (None, "<p>No id</p>"),
        (1, None),
        (2, ""),
        (3, "<script>x</script>"),
        (4, long_page),
        (4, long_page),
    ]
    result_df = with_main_text(
        add_conflicting_columns(frame(spark, PAGES_SCHEMA, pages), "text"), labeller
    )
    long_row = (4, "\n".join(paragraphs))
    assert rows(result_df, "page_id", "text") == [
        (None, "No id"),
        (1, ""),
        (2, ""),
        (3, ""),
        long_row,
        long_row,
    ]
