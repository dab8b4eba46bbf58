import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from gaugeflow.llm.html_examples import generate_example_pages
from gaugeflow.llm.html_extraction import extract_main_text, fit_extractor, sum_product
from gaugeflow.llm.html_tree import levels
from gaugeflow.llm.queries import extract_articles
from tests.helpers import to_multiset
from tests.llm import corpora

# Synthetic test pages.
ONE = "The river rose by two metres overnight, and the gauges along the lower valley all agreed."
SECOND_PARAGRAPH = "Engineers opened the second sluice at dawn. By noon the level had begun to fall again."
OTHER_PARAGRAPH = "I have lived beside this river for forty years, and I never saw anything like it before."
ARTICLE_HTML = f"<h1>High water</h1><p>{ONE}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/w">Weather</a><li><a href="/s">Sport</a></ul>'
LAYOUTS = [
    f"<header><p>The Gazette</p><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><h2>Comments</h2><article><p>{OTHER_PARAGRAPH * 6}</p></article></section>'
    f"</main><aside><p>{OTHER_PARAGRAPH}</p></aside><footer><p>{OTHER_PARAGRAPH}</p></footer>",
    f'<div class="cookieBanner"><p>{OTHER_PARAGRAPH}</p></div><div id="menu">{NAV_LINKS_HTML}</div>'
    f'<div class="wrap with-sidebar"><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="sidebar"><p>{OTHER_PARAGRAPH}</p></div></div><div class="footer">{OTHER_PARAGRAPH}</div>',
    f'<div class="x1">{NAV_LINKS_HTML}</div><div class="x2">{ARTICLE_HTML}</div>'
    f'<div class="x3">© Gazette {NAV_LINKS_HTML}</div>',
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    f'<article><h1>High water</h1><p>{ONE}<div class="ad">{OTHER_PARAGRAPH}</div><aside>{OTHER_PARAGRAPH}</aside>'
    f'<p>{SECOND_PARAGRAPH}<p style="display: none">{OTHER_PARAGRAPH}<form><p>{OTHER_PARAGRAPH}</p><input><button>Join</button>'
    f'</form><footer>Filed in Rivers</footer><div class="comments"><p>{OTHER_PARAGRAPH}</p></div></article>',
    f'<form id="page"><nav>{NAV_LINKS_HTML}</nav><div id="content">{ARTICLE_HTML}</div></form>',
    ARTICLE_HTML,
    f"<article>{ARTICLE_HTML}<section><h2>Comments</h2><article><p>{OTHER_PARAGRAPH}</p></article>"
    f"<article><p>{OTHER_PARAGRAPH}</p></article></section></article>",
    f'<div>{NAV_LINKS_HTML}</div><div class="x1">{ARTICLE_HTML}</div><div class="x2"><h3>Comments</h3>'
    + f'<div class="x3"><b>A reader</b><p>{OTHER_PARAGRAPH}</p></div>' * 5
    + "</div>",
    f"<nav>{NAV_LINKS_HTML}</nav><article><article>{ARTICLE_HTML}</article></article>",
    f'<article><h1 id="related-news">High water</h1><p>{ONE}<i aria-hidden="true">icon</i></p>'
    f'<ins class="adsbygoogle">Advert</ins><p>{SECOND_PARAGRAPH}</p></article>',
]


@pytest.fixture(scope="module")
def weights() -> np.ndarray:
    return fit_extractor()


def extract_texts(spark, weights, pages: list[str | None]) -> list[str]:
    pages_df = corpora.documents(spark, enumerate(pages)).withColumnRenamed(
        "text", "html"
    )
    return [
        row.text
        for row in extract_main_text(pages_df, weights).orderBy("doc_id").collect()
    ]


def test_sum_product_matches_brute_force_enumeration():
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = [0, 1, 2, 2, 1, 0, 1]
    potentials = np.random.default_rng(0).normal(0, 2, (7, 3, 3))
    nodes = np.arange(7)
    mass = np.zeros_like(potentials)
    for states in map(np.array, product(range(3), repeat=7)):
        indices = nodes, np.where(parents < 0, 0, states[parents]), states
        mass[indices] += np.exp(potentials[indices].sum())
    log_partition, marginals = sum_product(parents, levels(depths), potentials)
    assert log_partition == pytest.approx(np.log(mass[0].sum()))
    assert marginals == pytest.approx(mass / mass[0].sum())


def test_query_extracts_article_text_from_each_page(spark, recordings):
    expected = []
    for page_id, url, html in corpora.read_table_rows(
        recordings / "sf0.1", "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(
        extract_articles(spark, str(recordings / "sf0.1")).drop("confidence")
    ) == to_multiset(expected)


def test_generalizes_to_unseen_layouts(spark, weights):
    assert extract_texts(spark, weights, LAYOUTS) == [
        f"High water\n{ONE}\n{SECOND_PARAGRAPH}"
    ] * len(LAYOUTS)


def test_precision_and_recall_on_held_out_pages(spark, weights):
    pages, texts = zip(*generate_example_pages(300, seed=7))
    actual, expected = (
        {
            (page_index, line)
            for page_index, text in enumerate(page_texts)
            for line in text.split("\n")
        }
        for page_texts in (extract_texts(spark, weights, pages), texts)
    )
    assert len(actual & expected) / len(actual) > 0.97
    assert len(actual & expected) / len(expected) > 0.97


def test_strips_markup_and_decodes_html_entities(spark, weights):
    page = (
        '<title>No</title><script>if (a<b) x = "</p>"</script><style>p{}</style><article>'
        f'<P title="a > b">{ONE} 1 &lt; 2 &amp;&#32;3<b>4</b> <i>5</i>\n\t&nbsp;6 < 7<!-- <p>no -->'
        f"<p><b>{SECOND_PARAGRAPH}<br>caf&eacute; &#x1F600; &#{'9' * 5000};</article><p class='"
    )
    assert extract_texts(spark, weights, [page]) == [
        f"{ONE} 1 < 2 & 34 5 6 < 7\n{SECOND_PARAGRAPH}\ncafé 😀 �"
    ]


def test_extracts_short_articles(spark, weights):
    pages = [
        f'{NAV_LINKS_HTML}<article><p>Sluice closed</p></article><div class="comments"><p>{OTHER_PARAGRAPH}</p></div>',
        f"{NAV_LINKS_HTML}<article><ul><li>Sluice<li>Weir</ul></article><footer>Imprint</footer>",
    ]
    assert extract_texts(spark, weights, pages) == ["Sluice closed", "Sluice\nWeir"]


def test_preserves_comments_in_code_blocks(spark, weights):
    code_block = (
        '<pre><code>level = 1 <span class="token comment"># metres</span></code></pre>'
    )
    (text,) = extract_texts(
        spark, weights, [f"<article>{ARTICLE_HTML}{code_block}</article>"]
    )
    assert text == f"High water\n{ONE}\n{SECOND_PARAGRAPH}\nlevel = 1 # metres"


def test_handles_long_deeply_nested_and_malformed_pages(spark, weights):
    pages = [
        "<article>" + f"<p>{ONE}" * 20_000,
        "<div>" * 3000 + ARTICLE_HTML,
        f"<article>{ARTICLE_HTML}" + "</i><b><a " * 50_000,
        f"<article>{ARTICLE_HTML}" + "<!--" * 50_000,
    ]
    article = f"High water\n{ONE}\n{SECOND_PARAGRAPH}"
    assert extract_texts(spark, weights, pages) == [
        "\n".join([ONE] * 20_000),
        article,
        article,
        article,
    ]


def test_handles_edge_case_rows_and_empty_input(spark, weights):
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
        (None, ARTICLE_HTML),
        (None, ARTICLE_HTML),
    ]
    pages_df = corpora.with_conflicting_columns(
        corpora.documents(spark, rows).selectExpr("*", "text AS html")
    )
    actual = extract_main_text(pages_df, weights).collect()
    assert sorted(row.text for row in actual) == [
        "",
        "",
        "",
        *[f"High water\n{ONE}\n{SECOND_PARAGRAPH}"] * 2,
    ]
    assert all((row.confidence > 0.5) == bool(row.text) for row in actual)
    assert corpora.conflicting_columns_preserved(actual)
    assert (
        extract_main_text(
            pages_df.limit(0), fit_extractor(pages_df.limit(0), made_up_pages=5)
        ).count()
        == 0
    )


def test_custom_labels_determine_extracted_content(spark):
    page = f"<article><p>{ONE}</p></article><aside><p>{SECOND_PARAGRAPH}</p></aside>"
    labelled_df = spark.createDataFrame(
        [(page, SECOND_PARAGRAPH), (None, "x"), (page, None)],
        "html string, text string",
    )
    assert extract_texts(
        spark, fit_extractor(labelled_df, made_up_pages=0), [page]
    ) == [SECOND_PARAGRAPH]
