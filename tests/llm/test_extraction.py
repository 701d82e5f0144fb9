"""Tests for main-text extraction from HTML. The hand-written pages are synthetic."""

import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_df, read_input_rows
from tremorgrid.llm import lstm
from tremorgrid.llm.extraction import fit_block_labeller
from tremorgrid.llm.frames import read_table
from tremorgrid.llm.html_blocks import extract_leaf_blocks
from tremorgrid.llm.queries import main_texts

ARTICLE = [
    "A harbour rebuilt",
    "The storm took the old pier in one night, and for two years the boats had to land their "
    "catch on the open beach, where every crate was carried up the shingle by hand.",
    "Nobody complained.",
    "The new wall is twice as high as the last. It was paid for by the town itself, which sold a "
    "wood and borrowed the rest, and it was finished a month before the autumn gales returned.",
]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{text}</p>" for text in ARTICLE[1:])
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
COMMENT_HTML = "<p>I remember that storm well, and I never thought that they would build it again.</p>"
LAYOUTS = {
    "elements": f"""<header><h1>The Gazette</h1></header><nav><ul>{LINKS}</ul></nav>
        <main><article>{BODY}<aside>{COMMENT_HTML}</aside><form><label>Your name</label></form>
        </article></main><footer>{COMMENT_HTML}</footer>""",
    "classes": f"""<body class="has-sidebar"><div id="cookieBar">{COMMENT_HTML}</div>
        <div class="entry-content tag-social">{BODY}<div class="ad_slot">{COMMENT_HTML}</div></div>
        <section id="comments"><article>{COMMENT_HTML * 9}</article></section>""",
    "only_furniture_named": f"""<div class="menu">{LINKS}</div><div class="q1">{BODY}</div>
        <div class="sidebar">{COMMENT_HTML}</div><div class="comments">{COMMENT_HTML * 9}</div>""",
    "unnamed": f"""<div><ul>{LINKS}</ul></div><div><p>This site stores small files.</p></div>
        <div>{BODY}</div><div><h3>Replies</h3><div><div>Sam</div>{COMMENT_HTML}</div>
        <div><div>Kim</div>{COMMENT_HTML}</div></div><div>&copy; The Gazette</div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>&copy; The Gazette</table>",
    "bare": BODY,
}


@pytest.fixture(scope="module")
def labeller(spark, data_dir):
    return fit_block_labeller(read_table(spark, data_dir, "pages"))


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<P>a <B>b</B>c\n\t d<br/>e<p>f", ["a bc d", "e", "f"]),
        (
            "x &amp;lt; &#x41;&#66;&nbsp;&eacute; 1 < 2 &#" + "9" * 5000,
            ["x &lt; AB é 1 < 2 �"],
        ),
        (
            '<script>t="</p>x"</script ><style>p{}</style><!-- <p>no -->yes<!-- open',
            ["yes"],
        ),
        ("<head><title>no</title><p title='a>b'>yes</div></i><a href=x", ["yes"]),
        (
            "a<span hidden>no</span><svg/><svg><text>no</text></svg>b<p style='display:none'>no",
            ["ab"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "references", "scripts", "broken", "hidden", "deep"],
)
def test_extract_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_arbitrary_markup_yields_non_empty_normalized_lines(labeller):
    parts = [
        *"<>/&;='\" \na",
        "<p>",
        "</p>",
        "<a href>",
        "</b>",
        "<li>",
        "<!--",
        "<svg>",
        "<td>",
    ]

    @settings(deadline=None, database=None)
    @given(st.lists(st.sampled_from(parts), max_size=30).map("".join))
    def assert_lines_normalized(html):
        (text,) = labeller.main_texts([html])
        assert all(
            line and line == " ".join(line.split()) for line in text.splitlines()
        )

    assert_lines_normalized()


def test_loss_gradients_match_finite_differences():
    rng = np.random.default_rng(15)
    lengths = np.array([2, 0, 5, 1])
    inputs = rng.normal(size=(8, 4))
    labels = rng.integers(2, size=8)
    weights = {
        name: w.astype(float) for name, w in lstm.init_weights(4, 3, rng).items()
    }

    def loss(params):
        return np.logaddexp(
            0, (1 - 2 * labels) * lstm.predict_log_odds(params, inputs, lengths)
        ).mean()

    gradients = lstm.loss_gradients(weights, inputs, labels, lengths)
    for name, value in weights.items():
        step = 1e-7 * rng.normal(size=value.shape)
        loss_delta = loss({**weights, name: value + step}) - loss(weights)
        assert loss_delta == pytest.approx((gradients[name] * step).sum(), rel=1e-3)


def test_input_change_affects_all_predictions_in_its_sequence_only():
    rng = np.random.default_rng(16)
    lengths = np.array([2, 5, 2])
    weights = lstm.init_weights(4, 3, rng)
    inputs = rng.normal(size=(9, 4))
    baseline = lstm.predict_log_odds(weights, inputs, lengths)
    inputs[4] += 1
    changed = lstm.predict_log_odds(weights, inputs, lengths) != baseline
    assert changed.tolist() == [False] * 2 + [True] * 5 + [False] * 2


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert labeller.main_texts([LAYOUTS[layout]])[0].split("\n") == ARTICLE


def test_extract_handles_edge_case_rows(spark, labeller):
    long_page = (
        f"<nav>{LINKS}</nav><article>{BODY * 3000}</article><footer>{COMMENT_HTML}"
    )
    htmls = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        LAYOUTS["elements"],
        LAYOUTS["elements"],
        long_page,
    ]
    pages_df = make_df(
        spark,
        [(None, html, "old") for html in htmls],
        "id int, html string, text string",
    )
    rows = labeller.extract(pages_df).collect()

    expected = ["\n".join(ARTICLE * repeats) for repeats in (0, 0, 0, 1, 1, 3000)]
    assert sorted(row.text for row in rows) == expected
    assert {(row.id, row["a.b"]) for row in rows} == {(None, "extra")}


def test_labeller_trains_on_layouts_alone_when_input_is_empty(spark):
    empty_df = make_df(spark, [], "html string")
    labeller = fit_block_labeller(empty_df)
    assert labeller.extract(empty_df).count() == 0
    assert labeller.main_texts([LAYOUTS["elements"]]) == ["\n".join(ARTICLE)]


def test_extracts_article_from_every_input_page(spark, data_dir):
    expected = []
    for page in read_input_rows(data_dir, "pages"):
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = re.split("</?p>|<br>|</?h1>", article.replace("<b>", ""))
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(main_texts(spark, data_dir).collect()) == sorted(expected)
