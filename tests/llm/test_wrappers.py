"""Tests for wrapper induction on synthetic websites."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sirengrid.llm.dom import match_trees, parse_page
from sirengrid.llm.queries import page_main_text
from sirengrid.llm.wrappers import extract_main_text, induce_wrappers
from sirengrid.runtime import BROADCAST_LIMIT, create_small_dataframe
from tests import support
from tests.llm.corpus import generate_text, add_conflicting_columns

SINGLE_PAGE_CASES = {
    "<nav><a href=/>Home</a></nav><header>Site</header><article><header><h1>T &amp; U</h1></header>"
    "<p>one\n  <b>two</b><br>three<p>fo<i>ur</i>&nbsp;&#x41; <span class=ad>buy</span>&lt;p&gt;"
    "<aside>more</aside><div id='comments'><article>rude</article></div></article>"
    "<form><label>Mail</label></form><footer>c</footer>": "T & U\n\none two three\n\nfour A <p>",
    "<title>t</title><script>if (a<b) '</p>'</script><style>p{}</style><!-- <p>x -->a < b": "a < b",
    "<div class='has-sidebar'><p title='a>b'>x</p></div><div class='cookie-bar'>OK</div>": "x",
    "<form><main><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></main>": "a\n\nb\n\nc\n\nd",
    "<div>" * 5000 + "deep": "deep",
    "<p>x</p>" * 20_000: "\n\n".join("x" * 20_000),
    "</p></div><p hidden>gone</p><p unclosed='": "",
    "": "",
    None: "",
}


def extract(spark, rows):
    input_df = create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )
    pages_df = add_conflicting_columns(input_df.repartition(3))
    return extract_main_text(pages_df, induce_wrappers(pages_df)).select(
        "page_id", "text"
    )


def generate_non_semantic_page(rng, paragraphs):
    """Generate a page with no semantic markup to distinguish boilerplate from content."""
    promotion = "<section><h2>Only today</h2></section>" if rng.random() < 0.8 else ""
    titles = generate_text(rng, rng.randint(1, 4)).split()
    links = "".join(f"<div><a href=/{title}>{title}</a></div>" for title in titles)
    body = "".join(
        f"<p>{paragraph}</p>" for paragraph in [*paragraphs, "Thanks for reading."]
    )
    return (
        f"<div><span>Welcome to our site</span></div>{promotion}<ul>{links}</ul>{body}"
    )


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_learns_boilerplate_text_and_link_slots_per_host(spark, broadcast_limit):
    rng = random.Random(7)
    articles = [
        [generate_text(rng, 12) for _ in range(rng.randint(1, 4))] for _ in range(100)
    ]
    pages = [generate_non_semantic_page(rng, article) for article in articles]
    pages, articles = pages + pages[:1] * 300, articles + articles[:1] * 300
    rows = [(n, f"https://Hot.example:80/{n}", page) for n, page in enumerate(pages)]
    rows.append((-1, "https://other.example/", "<p>Thanks for reading.</p>"))
    expected = [*enumerate(map("\n\n".join, articles)), (-1, "Thanks for reading.")]
    with support.settings(spark, {BROADCAST_LIMIT.setting: broadcast_limit}):
        support.assert_same_rows(extract(spark, rows), expected)


def test_preserves_text_shared_across_article_versions(spark):
    shared_text = generate_text(random.Random(8), 80)
    rows = [
        (n, "//a.example", f"<article><p>{shared_text}<p>v{n}</article>")
        for n in range(9)
    ]
    support.assert_same_rows(
        extract(spark, rows), [(n, f"{shared_text}\n\nv{n}") for n in range(9)]
    )


def test_pages_without_host_fall_back_to_markup_heuristics(spark):
    rows = [(n, None, page) for n, page in enumerate(SINGLE_PAGE_CASES)] + [
        (None, "junk", "x")
    ] * 2
    expected = [*enumerate(SINGLE_PAGE_CASES.values()), (None, "x"), (None, "x")]
    support.assert_same_rows(extract(spark, rows), expected)
    assert extract(spark, []).isEmpty()


def test_tree_matching_preserves_order_and_depth():
    page = parse_page("<h1>a</h1><div><p>b</p><h2>c</h2></div><p>d</p>").shape
    template = parse_page("<div><h2>c</h2></div><h1>a</h1><p>d</p>").shape
    n_nodes, leaf_pairs = match_trees(page, template)
    assert (n_nodes, sorted(leaf_pairs)) == (6, [(2, 0), (3, 2)])


FRAGMENTS = (
    "<p> </p> <div> </div> <li> <td> <h1> </h1> <b> </b> <br> <hr> </article> x &amp;"
)


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS.split())))
def test_parsing_malformed_html_preserves_text_and_order(fragments):
    blocks = sorted(
        block for leaf in parse_page("".join(fragments)).leaves for block in leaf
    )
    expected_text = "".join(
        html.unescape(part) for part in fragments if not part.startswith("<")
    )
    assert "".join(block.text for block in blocks).replace(" ", "") == expected_text


def test_job_extracts_article_from_each_sample_page(spark, sample_dir):
    expected = []
    for page_id, url, page in spark.read.parquet(
        f"{sample_dir}/pages.parquet"
    ).collect():
        blocks = re.split(
            "<p>|<h1>", page[page.index("<article>") : page.index("</article>")]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text), 0))
    support.assert_same_rows(page_main_text(spark, sample_dir), expected)
