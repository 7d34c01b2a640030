"""Tests for HTML main-text extraction. All pages are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import random_text, table
from troylake.llm.bilstm import BiLstm, ExampleBatch
from troylake.llm.html_blocks import vectorize_blocks, extract_leaf_blocks
from troylake.llm.html_extraction import BlockLabeller

SCHEMA = "page_id long, url string, html string"
LAYOUTS = [
    "<header>{0}</header><nav>{menu}</nav><article>{article}</article><aside><p>{1}</p></aside>"
    "<section id=comments><article><p>{2}</p></article></section><footer>{3}</footer>",
    "<div class=cookie-notice>{0}</div><div id=menu>{menu}</div><div class='post has-sidebar'>"
    "{article}<div class=ad>{1}</div><form><label>{2}</label></form></div><div id=footer>{3}</div>",
    "<div role=navigation>{menu}</div><main>{article}</main><div class=commentList><p>{2}</div>",
]


def make_page(
    seed: int, layout: str | None = None, paragraphs: int | None = None
) -> tuple[str, str]:
    """Generate a page and return its HTML and expected main text."""
    rng = random.Random(seed)

    def random_words(min_words, max_words):
        return random_text(rng.getrandbits(32), rng.randint(min_words, max_words))

    title = random_words(3, 8)
    body = [random_words(15, 60) for _ in range(paragraphs or rng.randint(1, 8))]
    menu = "".join(
        f"<li><a href=/>{random_words(1, 1)}</a>" for _ in range(rng.randint(3, 6))
    )
    article = f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in body)
    boilerplate = (
        random_words(2, 6),
        random_words(5, 40),
        random_words(15, 60),
        random_words(2, 6),
    )
    layout = layout or LAYOUTS[seed % 3]
    html = layout.format(*boilerplate, menu=f"<ul>{menu}</ul>", article=article)
    return f"<title>{title}</title><script>a = '</p>'</script>{html}", "\n\n".join(
        [title, *body]
    )


def make_pages_df(spark, html_pages):
    return table(
        spark,
        [(page_id, None, html) for page_id, html in enumerate(html_pages)],
        SCHEMA,
    )


def extract_texts(spark, labeller, html_pages):
    return [
        row.text for row in labeller.extract(make_pages_df(spark, html_pages)).collect()
    ]


@pytest.fixture(scope="module")
def labeller(spark) -> BlockLabeller:
    training_pages = [None, "", *(make_page(seed % 150)[0] for seed in range(200))]
    return BlockLabeller.fit(make_pages_df(spark, training_pages))


def test_extracts_exact_article_text_from_held_out_pages(spark, labeller):
    held_out = [make_page(seed) for seed in range(1000, 1090)] + [
        make_page(3, paragraphs=3000)
    ]
    html_pages, texts = zip(*held_out, (None, ""), ("", ""), ("<script>x</script>", ""))
    assert extract_texts(spark, labeller, html_pages) == list(texts)


def test_separates_menu_from_article_without_semantic_markup(spark, labeller):
    html_pages, texts = zip(
        *(make_page(seed, "<div>{menu}</div>{article}", 6) for seed in range(30))
    )
    for actual, expected in zip(extract_texts(spark, labeller, html_pages), texts):
        actual_blocks = set(actual.split("\n\n"))
        expected_blocks = set(expected.split("\n\n"))
        assert (
            actual_blocks <= expected_blocks
            and len(actual_blocks) > len(expected_blocks) / 2
        )


def test_empty_training_set_keeps_all_blocks(spark):
    labeller = BlockLabeller.fit(make_pages_df(spark, []))
    assert extract_texts(spark, labeller, ["<nav>a</nav>b"]) == ["a\n\nb"]
    assert extract_texts(spark, labeller, []) == []


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp;&amp;amp; &#233;&eacute;<br>d", ["a bc &amp; éé d"]),
        ("<p><b>a<p>b</div></b>c<!-- <p>d -->", ["a", "b", "c"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
        (
            "a<style>p {}</style><noscript><p>b</p></noscript><span hidden>c</span>d",
            ["ad"],
        ),
        ("<![unknown[ a ]]>1 < 2", ["1 < 2"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["references", "misnested", "table", "unshown", "not tags", "deep"],
)
def test_extract_leaf_blocks(html, blocks):
    assert [block.text for block in extract_leaf_blocks(html)] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/&#;![]-= \0\x1cx", "<p>", "</p>", "<li>", "<svg>", "<a "])
    )
)
def test_malformed_html_yields_finite_features(fragments):
    assert np.isfinite(vectorize_blocks(extract_leaf_blocks("".join(fragments)))).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = BiLstm.untrained(3, 2, rng).parameters
    network = BiLstm(
        {name: rng.normal(size=values.shape) for name, values in initial_params.items()}
    )
    batch = ExampleBatch(
        rng.normal(size=(7, 3)), np.array([0, 2, 2, 6, 7]), rng.random(7) < 0.5
    )

    def compute_loss():
        logits = network.logits(batch.inputs, batch.offsets)
        return np.mean(np.logaddexp(0, logits) - batch.labels * logits)

    baseline_loss = compute_loss()
    for name, gradient in network.gradients(batch).items():
        for index in np.ndindex(gradient.shape):
            network.parameters[name][index] += 1e-6
            assert (compute_loss() - baseline_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-5
            )
            network.parameters[name][index] -= 1e-6
